"""Toxic spans by a linear-chain conditional random field, and document scores from its marginals.

Documents are labelled as a whole, so token labels come first: a word, or a beginning that several words share, is
a candidate if documents with it are labelled toxic far more often than chance allows. Its occurrences in toxic
documents are the labelled tokens. The field has two tags, a weight for each candidate and one for each pair of
neighbouring tags. Forward-backward gives
the probability that each token is toxic. Their largest value and their sum, calibrated on the labelled documents,
make the document's score; tokens of at least one half are reported with their places in the text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.batches import offsets, raw, slices
from ledgerlake.llm.decontamination import words
from ledgerlake.llm.language import is_held_out
from ledgerlake.llm.linear import fit_logistic, sigmoid
from ledgerlake.llm.samples import sample_texts, text_key
from ledgerlake.session import table_path

LEXICON_DOCS = 4_000
SEQUENCE_DOCS = 600
CHANCE = 0.05 / 100_000
PREDICT_FROM = 0.3

# Shortest and longest beginning of a word, in bytes, that can be a candidate.
PREFIXES = range(5, 9)
CACHED_WORDS = 500_000

_TOKEN = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _forms(word: bytes) -> set[bytes]:
    """The word itself, marked by a final space, and its beginnings."""
    return {word + b" ", *(word[:n] for n in PREFIXES if n <= len(word))}


class Kinds(dict):
    """Kind of each word: the place of its strongest candidate form, 0 if it has none. Remembers words it has seen."""

    def __init__(self, candidates: dict[bytes, int]):
        self.candidates = candidates

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        kind = self[word] = min((self.candidates[f] for f in _forms(word) if f in self.candidates), default=0)
        return kind

    def __reduce__(self):
        return Kinds, (self.candidates,)


def _scan(steps: np.ndarray, width: int = 512) -> np.ndarray:
    """Row vectors v[t] ∝ v[t-1] · steps[t] for 2x2 ``steps``, each scaled to sum to 1.

    The chain is cut into blocks that advance side by side: first their products, then the vectors between blocks,
    then every vector inside them.
    """
    count = -(-len(steps) // width)
    padded = np.broadcast_to(np.eye(2), (count * width, 2, 2)).copy()
    padded[:len(steps)] = steps
    columns = np.ascontiguousarray(padded.reshape(count, width, 4).transpose(1, 2, 0))
    a, b, c, d = np.ones(count), np.zeros(count), np.zeros(count), np.ones(count)
    for p, q, r, s in columns:
        a, b, c, d = a * p + b * r, a * q + b * s, c * p + d * r, c * q + d * s
        scale = 1 / (a + b + c + d)
        a, b, c, d = a * scale, b * scale, c * scale, d * scale
    x = np.empty(count)
    share = 0.5
    for k, (p, q, r, s) in enumerate(zip(a.tolist(), b.tolist(), c.tolist(), d.tolist())):
        x[k] = share
        zero, one = share * p + (1 - share) * r, share * q + (1 - share) * s
        share = zero / (zero + one)
    out = np.empty((width, count))
    for t, (p, q, r, s) in enumerate(columns):
        zero, one = x * p + (1 - x) * r, x * q + (1 - x) * s
        x = out[t] = zero / (zero + one)
    zero = out.T.ravel()[:len(steps)]
    return np.stack([zero, 1 - zero], 1)


@dataclass
class Field:
    """Weights of the field: ``emit`` of each token kind for the toxic tag, ``move`` from tag to tag."""

    emit: np.ndarray
    move: np.ndarray

    def marginals(self, kinds: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of the toxic tag for each token, and of each tag pair for each token and the one before.

        ``starts`` marks the first token of each text, where nothing of the text before counts.
        """
        toxic = np.exp(self.emit[kinds])
        steps = np.broadcast_to(np.exp(self.move), (len(kinds), 2, 2)).copy()
        steps[starts] = 1
        steps[:, :, 1] *= toxic[:, None]
        forward = _scan(steps)
        backward = np.full((len(kinds), 2), 0.5)
        if len(kinds) > 1:
            backward[:-1] = _scan(steps[:0:-1].transpose(0, 2, 1))[::-1]
        both = forward * backward
        pairs = np.zeros((len(kinds), 2, 2))
        pairs[1:] = forward[:-1, :, None] * steps[1:] * backward[1:, None, :]
        pairs[starts] = 0
        total = pairs.sum((1, 2), keepdims=True)
        return both[:, 1] / both.sum(1), pairs / np.where(total > 0, total, 1)


def _fit_field(kinds: np.ndarray, starts: np.ndarray, tags: np.ndarray, size: int, rounds: int = 60) -> Field:
    """Maximum likelihood with a small ridge penalty, by gradient steps scaled for each weight (Adam)."""
    seen = np.bincount(kinds[tags], minlength=size)
    linked = np.flatnonzero(~starts[1:]) + 1
    moved = np.bincount(2 * tags[linked - 1] + tags[linked], minlength=4).reshape(2, 2)
    theta = np.concatenate([np.full(size, -1.0), np.zeros(4)])
    theta[0] = -6.0
    m, v = np.zeros_like(theta), np.zeros_like(theta)
    for k in range(1, rounds + 1):
        field = Field(theta[:size], theta[size:].reshape(2, 2))
        p, pairs = field.marginals(kinds, starts)
        slope = np.concatenate([seen - np.bincount(kinds, p, size), (moved - pairs.sum(0)).ravel()]) - 0.1 * theta
        m, v = 0.8 * m + 0.2 * slope, 0.95 * v + 0.05 * slope**2
        theta = theta + 0.3 * (m / (1 - 0.8**k)) / (np.sqrt(v / (1 - 0.95**k)) + 1e-6)
    return Field(theta[:size], theta[size:].reshape(2, 2))


@dataclass
class Tagger:
    kinds: Kinds
    field: Field
    calibration: np.ndarray

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token kinds of all texts in a row, and where each text begins and the last ends."""
        split = [np.fromiter(map(self.kinds.__getitem__, ws), np.int32, len(ws)) for ws in map(words, texts)]
        return np.concatenate(split or [np.zeros(0, np.int32)]), offsets([len(s) for s in split])

    def tag(self, kinds: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Features of each text (largest marginal, log of their sum) and the marginal of each token."""
        starts = np.zeros(len(kinds), bool)
        starts[bounds[:-1][np.diff(bounds) > 0]] = True
        p = self.field.marginals(kinds, starts)[0] if len(kinds) else np.zeros(0)
        full = np.flatnonzero(np.diff(bounds))
        features = np.zeros((len(bounds) - 1, 2))
        if len(full):
            features[full, 0] = np.maximum.reduceat(p, bounds[full])
            features[full, 1] = np.log1p(np.add.reduceat(np.where(p >= 0.05, p, 0), bounds[full]))
        return features, p

    def score(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(features @ self.calibration[:-1] + self.calibration[-1])


def fit_tagger(docs: DataFrame, labels: DataFrame, lexicon_docs: int = LEXICON_DOCS, sequence_docs: int = SEQUENCE_DOCS) -> Tagger:
    """Learn from the texts of ``docs`` that ``labels`` has by ``doc_id`` with ``toxic`` 1 or 0; nulls are left out.

    Candidate words are counted over up to ``lexicon_docs`` distinct texts, half of each label where there are enough, and
    the field and the calibration are fitted on up to ``sequence_docs`` of them, of which only coded tokens reach the
    driver. Repeated rows count as one text. Without labelled rows every score is one half of the prediction threshold at most.
    """
    known = labels.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    labelled = docs.select("doc_id", text_key()).filter("text is not null").join(known, "doc_id").select("key", "toxic").dropna()

    def distinct(batches):
        for batch in slices(batches, "text"):
            found = [sorted(set().union(*map(_forms, set(words(t))))) for t in raw(batch, "text")]
            toxic = np.repeat(batch.column("toxic").to_numpy(zero_copy_only=False), [len(f) for f in found])
            yield pa.RecordBatch.from_arrays([pa.array([w for f in found for w in f], pa.binary()),
                                              pa.array(toxic, pa.int32())], names=["word", "toxic"])

    sample = sample_texts(docs, labelled, "toxic", lexicon_docs // 2)
    total = sample.agg(F.avg("toxic").alias("share")).first()["share"]
    candidates: list[bytes] = []
    if total and total < 1:
        rate = F.col("toxic") / F.col("n")
        gain = rate * F.log(rate / total) + F.when(rate < 1, (1 - rate) * F.log((1 - rate) / (1 - total))).otherwise(0.0)
        counts = sample.mapInArrow(distinct, "word binary, toxic int").groupBy("word").agg(
            F.sum("toxic").alias("toxic"), F.count("*").alias("n"))
        likely = counts.filter(rate > total).withColumn("gain", F.col("n") * gain).filter(F.col("gain") >= -log(CHANCE))
        candidates = [bytes(r["word"]) for r in likely.orderBy(F.desc("gain"), "word").collect()]
    tagger = Tagger(Kinds({w: k + 1 for k, w in enumerate(candidates)}), Field(np.full(len(candidates) + 1, -6.0), np.zeros((2, 2))),
                    np.array([0.0, 0.0, -4.0]))
    if not candidates:
        return tagger

    def code(batches):
        for batch in slices(batches, "text"):
            kinds, bounds = tagger.encode(raw(batch, "text"))
            coded = [kinds[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(coded, pa.binary())], names=["toxic", "kinds"])

    few = reduce(DataFrame.union, [sample.filter(F.col("toxic") == v).orderBy(text_key()).limit(sequence_docs // 2) for v in (0, 1)])
    rows = few.mapInArrow(code, "toxic int, kinds binary").collect()
    kinds = [np.frombuffer(bytes(r["kinds"]), np.int32) for r in rows]
    toxic = np.array([r["toxic"] for r in rows])
    full = [k for k in range(len(rows)) if len(kinds[k])]
    joined = np.concatenate([kinds[k] for k in full])
    starts = np.zeros(len(joined), bool)
    starts[offsets([len(kinds[k]) for k in full])[:-1]] = True
    tags = (joined > 0) & np.repeat(toxic[full] == 1, [len(kinds[k]) for k in full])
    tagger.field = _fit_field(joined, starts, tags, len(candidates) + 1)
    features, _ = tagger.tag(np.concatenate(kinds), offsets([len(k) for k in kinds]))
    tagger.calibration = fit_logistic(features, toxic, steps=2000)
    base = labelled.agg(F.avg("toxic").alias("share")).first()["share"]
    shown = toxic.mean()
    tagger.calibration[-1] += log(base / (1 - base)) - log(shown / (1 - shown))
    return tagger


SPANS = "array<struct<start:int,end:int,probability:double>>"
_SPAN_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("probability", pa.float64())]))


def score_toxicity(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and toxic ``spans`` (code points, end exclusive) of every row, whole texts.

    A null or empty text has no token; its score is that of a text without any toxic one. Other columns are ignored.
    """

    def score(batches):
        for batch in slices(batches, "text"):
            texts = raw(batch, "text")
            kinds, bounds = tagger.encode(texts)
            features, p = tagger.tag(kinds, bounds)
            spans: list[list[dict]] = [[] for _ in texts]
            hits = np.flatnonzero(p >= 0.5)
            owner = np.searchsorted(bounds, hits, "right") - 1
            for doc in np.unique(owner).tolist():
                places = [m.span() for m in _TOKEN.finditer(texts[doc].decode("utf-8", "replace"))]
                for k in hits[owner == doc].tolist():
                    start, end = places[k - int(bounds[doc])]
                    spans[doc].append({"start": start, "end": end, "probability": float(p[k])})
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "score": pa.array(tagger.score(features)),
                                              "spans": pa.array(spans, _SPAN_TYPE)})

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double, spans {SPANS}")


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that learned from the labelled documents that aren't held out."""
    docs = spark.read.parquet(table_path(source_dir, "documents"))
    labels = spark.read.parquet(table_path(source_dir, "labels")).filter(~is_held_out())
    found = score_toxicity(docs, fit_tagger(docs, labels))
    return found.select("doc_id", is_held_out().alias("held_out"), "score",
                        (F.col("score") >= PREDICT_FROM).cast("int").alias("predicted"), "spans")
