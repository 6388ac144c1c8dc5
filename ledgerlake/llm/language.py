"""Hierarchical language identification.

A text's byte 2- and 3-grams (ASCII letters lower-cased, other ASCII characters read as spaces) are hashed into a
histogram whose square root has length one. Linear support vector machines first vote on the language family,
then one-versus-one machines separate the languages within that family.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.batches import raw, slices
from ledgerlake.llm.linear import fit_svm, sigmoid
from ledgerlake.llm.samples import sample_texts, text_key
from ledgerlake.session import table_path

UNKNOWN = "und"
ROWS_PER_LANGUAGE = 500
BUCKET_BITS = 11

# Language codes by family; a language that is not listed is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
}

_LETTERS = bytes(
    c + 32 if 0x41 <= c <= 0x5A else c if 0x61 <= c <= 0x7A or c >= 0x80 else 0x20 for c in range(256)
)


def histograms(texts: list[bytes], bits: int = BUCKET_BITS) -> np.ndarray:
    """One unit-length row of hashed n-gram frequencies for each text."""
    out = np.zeros((len(texts), 1 << bits), np.float32)
    shift = np.uint32(32 - bits)
    for row, text in zip(out, texts):
        letters = b" ".join(text.translate(_LETTERS).split())
        b = np.frombuffer(b" " + letters + b" ", np.uint8).astype(np.uint32)
        pairs = b[:-1] << np.uint32(8) | b[1:]
        triples = pairs[:-1] << np.uint32(8) | b[2:]
        grams = np.concatenate([pairs * np.uint32(0x9E3779B1), triples * np.uint32(0x85EBCA6B)]) >> shift
        row[:] = np.bincount(grams, minlength=len(row))
        row /= row.sum()
    return np.sqrt(out)


def has_letter(text: bytes) -> bool:
    letters = text.translate(_LETTERS, b" \t\n\r\x0b\x0c").replace(b" ", b"")
    return letters != b"" and any(map(str.isalpha, letters.decode("utf-8", "ignore")))


@dataclass
class Vote:
    """One-versus-one machines over ``labels``; with a single label there is nothing to decide."""

    labels: list[str]
    weights: np.ndarray

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray) -> Vote:
        labels = sorted(set(y.tolist()))
        weights = []
        for a, b in combinations(labels, 2):
            rows = (y == a) | (y == b)
            weights.append(fit_svm(x[rows], np.where(y[rows] == a, 1.0, -1.0)))
        return cls(labels, np.array(weights, np.float32).reshape(len(weights), x.shape[1] + 1))

    def decide(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Winning label of each row and the mean confidence of the machines that it took part in."""
        share = np.ones((len(x), len(self.labels)))
        if len(self.labels) > 1:
            margins = sigmoid(3 * (x @ self.weights[:, :-1].T + self.weights[:, -1]))
            share[:] = 0
            for k, (a, b) in enumerate(combinations(range(len(self.labels)), 2)):
                share[:, a] += margins[:, k]
                share[:, b] += 1 - margins[:, k]
            share /= len(self.labels) - 1
        best = share.argmax(1)
        return np.array(self.labels, object)[best], share[np.arange(len(x)), best]


@dataclass
class LanguageModel:
    family: Vote | None
    within: dict[str, Vote]

    def predict(self, texts: list[bytes]) -> tuple[list[str], list[float]]:
        names, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
        rows = [k for k, t in enumerate(texts) if has_letter(t)]
        if self.family and rows:
            x = histograms([texts[k] for k in rows])
            families, sure = self.family.decide(x)
            for family in set(families.tolist()):
                own = np.flatnonzero(families == family)
                found, score = self.within[family].decide(x[own])
                for k, name, s in zip(own.tolist(), found, score * sure[own]):
                    names[rows[k]], scores[rows[k]] = name, float(s)
        return names, scores


def fit_language_model(labelled: DataFrame, rows_per_language: int = ROWS_PER_LANGUAGE) -> LanguageModel:
    """Learn from the ``text`` and ``lang`` of labelled rows; rows without either are left out.

    The model is fitted on a bounded sample: up to ``rows_per_language`` distinct texts of each language. Only their
    histograms reach the driver. Repeated rows count as one text. Without any labelled row every text is ``und``.
    """
    labelled = labelled.select("text", "lang").dropna()
    sample = sample_texts(labelled, labelled.select(text_key(), "lang"), "lang", rows_per_language)

    def features(batches):
        for batch in slices(batches, "text"):
            texts = raw(batch, "text")
            known = [k for k, t in enumerate(texts) if has_letter(t)]
            x = histograms([texts[k] for k in known])
            yield pa.RecordBatch.from_pydict({"lang": batch.column("lang").take(pa.array(known, pa.int64())),
                                              "x": pa.array([row.tobytes() for row in x], pa.binary())})

    rows = sample.select("text", "lang").mapInArrow(features, "lang string, x binary").collect()
    if not rows:
        return LanguageModel(None, {})
    x = np.frombuffer(b"".join(bytes(r["x"]) for r in rows), np.float32).reshape(len(rows), -1)
    lang = np.array([r["lang"] for r in rows], object)
    family_of = {code: family for family, codes in FAMILIES.items() for code in codes}
    family = np.array([family_of.get(code, code) for code in lang], object)
    return LanguageModel(Vote.fit(x, family), {f: Vote.fit(x[family == f], lang[family == f]) for f in set(family)})


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) of every row, from its whole text alone.

    A text that is null, empty or without any letter is ``und`` with score 0. Other columns are ignored.
    """

    def predict(batches):
        for batch in slices(batches, "text"):
            names, scores = model.predict(raw(batch, "text"))
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "lang_pred": pa.array(names, pa.string()),
                                              "score": pa.array(scores, pa.float64())})

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double")


def is_held_out(doc_id="doc_id"):
    """True for the quarter of documents, by a checksum of the id, that no model of this package learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document, by a model that learned from the labelled documents that aren't held out."""
    docs = spark.read.parquet(table_path(source_dir, "documents"))
    found = identify_language(docs, fit_language_model(docs.filter(~is_held_out())))
    return found.select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score")
