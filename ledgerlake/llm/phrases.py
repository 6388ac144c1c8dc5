"""Collocations: phrases whose words occur together far more often than their parts would by chance.

Every part of a frequent phrase is at least as frequent, so phrases are found from short to long, for each language:

1. Words become 63-bit numbers, a salted hash of language and word. The number of each distinct word is checked against
   all others, and the salt changed if two share one, so numbers stand for words exactly. The numbered texts are stored.
2. Phrases of ``k`` words are counted by their hash where their first and last ``k - 1`` words are frequent. Frequent
   phrases are known by marks in a bitmap of fixed size; a mark set by chance only adds a hash to count.
3. The words of each frequent hash are listed by one part of the texts that holds it, not by all of them: most parts hold
   most frequent phrases, so lists of every part would grow with the number of parts times that of phrases.
4. The listed phrases are counted again, by their words. Blocks of bounded size become double-array tries, which are
   broadcast one after another. All places of a text advance through a trie together, one word at a time. A phrase never
   occurs more often than its hash. So if all phrases together occur as often as all hashes, every single count is exact,
   and one number from each task is enough to know it. Otherwise two phrases share a hash, and all starts anew with
   another salt.

A phrase scores by its weakest cut in two: how often it occurs against how often its parts would meet by chance.
Phrases that occur only inside one longer candidate are left out.
"""

from __future__ import annotations

from collections import Counter
from functools import reduce
from hashlib import blake2b
from itertools import count, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm.batches import raw, slices
from ledgerlake.session import stage, table_path

LEAST_COUNT = 100
LONGEST = 5
TOP = 2000
UNKNOWN = "und"
BLOCK_PHRASES = 1_000_000
MARK_BITS = 26
SLICE_BYTES = 4 << 20
CHUNK_CODES = 1 << 7
BATCH_CHUNKS = 1 << 12
BATCH_ROWS = 1 << 16
TOP_GROUPS = 64
HELD_HASHES = 1 << 21
HELD_PHRASES = 1 << 18
TURN_BITS = 10

# Ends of pieces, which no phrase crosses; as a byte that UTF-8 never has.
_END = b"\xff"
_FOLD = bytes(0xFF if c in b".,;:!?\n\x0b\x0c\r" else c + 32 if 0x41 <= c <= 0x5A else c for c in range(256))
_ODD = np.uint64(0x9E3779B97F4A7C15)


def numbered_texts(docs: DataFrame, salt: int) -> DataFrame:
    """Texts of each slice as ``codes`` with a 0 after each piece, by language, and the distinct ``words`` of each slice.

    Codes come in rows of about ``CHUNK_CODES``, cut between pieces, so that tasks never have to hold many at once.
    ``part`` numbers the parts of the texts that are stored together.
    """

    def number(batches):
        for batch in slices(batches, "text", SLICE_BYTES):
            by_language: dict[str, list[bytes]] = {}
            for lang, text in zip(batch.column("lang").to_pylist(), raw(batch, "text")):
                by_language.setdefault(lang, []).append(text)
            for lang, texts in by_language.items():
                words = (_END.join(texts) + _END).translate(_FOLD).replace(_END, b" " + _END + b" ").split()
                counts = Counter(words)
                counts.pop(_END, None)
                prefix, key = lang.encode() + b"\0", salt.to_bytes(8, "big")
                numbers = {w: int.from_bytes(blake2b(prefix + w, digest_size=8, key=key).digest(), "big") >> 1 or 1 for w in counts}
                held = pa.StructArray.from_arrays(
                    [pa.array(list(counts), pa.binary()), pa.array(list(numbers.values()), pa.int64()), pa.array(list(counts.values()), pa.int64())],
                    names=["word", "code", "n"])
                numbers[_END] = 0
                codes = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
                ends = np.flatnonzero(codes == 0) + 1
                cuts = np.unique(np.append(ends[np.searchsorted(ends, np.arange(CHUNK_CODES, len(codes), CHUNK_CODES))], len(codes)))
                chunks = [part.tobytes() for part in np.split(codes, cuts[:-1])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(chunks)), pa.array(chunks, pa.binary()),
                     pa.ListArray.from_arrays(pa.array([0] + [len(held)] * len(chunks), pa.int32()), held)], names=["lang", "codes", "words"])

    rows = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), "text")
    numbered = rows.mapInArrow(number, "lang string, codes binary, words array<struct<word:binary,code:bigint,n:bigint>>")
    return numbered.withColumn("part", F.spark_partition_id())


def _slots(hashes: np.ndarray) -> np.ndarray:
    """Place of each phrase in a bitmap."""
    return (hashes >> np.uint64(63 - MARK_BITS)).astype(np.int64)


def _turns(hashes: np.ndarray, part: int) -> np.ndarray:
    """Turn of a part to list each phrase. The first of those that hold it lists it; hashes differ in who comes first."""
    return (hashes >> np.uint64(63 - TURN_BITS)).astype(np.int64) ^ int(part)


def _turn_slots(hashes, turns):
    """Place of a phrase and a turn in a bitmap; takes arrays or columns. Independent of the phrase's own place."""
    return (hashes % (1 << MARK_BITS) + turns * 40_503) % (1 << MARK_BITS)


def _longer(hashes: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Hashes (63 bits) of phrases that go on by one word."""
    mixed = (hashes ^ (hashes >> np.uint64(29))) * _ODD + codes.astype(np.uint64)
    return ((mixed ^ (mixed >> np.uint64(32))) * _ODD) >> np.uint64(1)


def phrase_hashes(codes: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each place on, whatever they are."""
    hashes = codes.astype(np.uint64)
    for k in range(1, size):
        hashes = _longer(hashes[:-1], codes[k:])
    return hashes


class Marks:
    """A bitmap of phrases; bounded, whatever their number."""

    def __init__(self, slots: DataFrame):
        """``slots`` has a ``slot`` for each phrase. Spark joins them into words of 64 bits before they are collected."""
        found = slots.groupBy(F.shiftright("slot", 6).alias("at")).agg(
            F.bit_or(F.expr("shiftleft(1L, cast(slot % 64 as int))")).alias("bits")).toArrow()
        bits = np.zeros(1 << MARK_BITS - 6, np.int64)
        bits[found.column("at").to_numpy()] = found.column("bits").to_numpy()
        self.bits = bits.view(np.uint8)

    def __getitem__(self, slots: np.ndarray) -> np.ndarray:
        return (self.bits[slots >> 3] >> (slots & 7).astype(np.uint8) & 1).astype(bool)


def _all_codes(batches):
    """Part and codes of up to ``BATCH_CHUNKS`` rows of one part at a time, which lie one after another in the batch."""
    for batch in batches:
        column, parts = batch.column("codes"), batch.column("part").to_numpy()
        _, bounds, data = column.buffers()
        bounds = np.frombuffer(bounds, np.int32)[column.offset:column.offset + len(column) + 1] // 8
        cuts = np.union1d(np.arange(0, len(column), BATCH_CHUNKS), np.flatnonzero(np.diff(parts)) + 1).astype(np.int64)
        for at, end in pairwise([*cuts.tolist(), len(column)]):
            yield parts[at], np.frombuffer(data, np.int64, bounds[end] - bounds[at], 8 * bounds[at])


def _phrases_at(codes: np.ndarray, size: int, frequent: Marks) -> tuple[np.ndarray, np.ndarray]:
    """Where phrases of ``size`` words begin whose first and last ``size - 1`` words are marked, and their hashes."""
    if len(codes) < size:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    good = frequent[_slots(phrase_hashes(codes, size - 1))]
    at = np.flatnonzero(good[:-1] & good[1:])
    for k in range(size):
        at = at[codes[at + k] > 0]
    hashes = codes[at].astype(np.uint64)
    for k in range(1, size):
        hashes = _longer(hashes, codes[at + k])
    return at, hashes


def _totals(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and the sum of the counts of each."""
    keys, counts = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=keys[:1] - np.uint64(1)))
    return keys[first], np.add.reduceat(counts[order], first) if len(first) else counts


def busy_phrases(texts: DataFrame, size: int, frequent: Marks, least: int) -> DataFrame:
    """Each ``hash`` of phrases with frequent parts that occurs often enough, how often (``n``), and the first ``turn`` to list it.

    A task adds up the counts of its batches before it gives them away, and holds about ``HELD_HASHES`` at most.
    """
    shared = texts.sparkSession.sparkContext.broadcast(frequent)

    def rows(part, hashes, n):
        for at in range(0, len(hashes), BATCH_ROWS):
            some = hashes[at:at + BATCH_ROWS]
            yield pa.RecordBatch.from_arrays(
                [pa.array(some.astype(np.int64)), pa.array(n[at:at + BATCH_ROWS]), pa.array(_turns(some, part))], names=["hash", "n", "turn"])

    def tally(batches):
        for part, batch in groupby(_all_codes(batches), itemgetter(0)):
            keys, counts = [], []
            for _, codes in batch:
                found, n = np.unique(_phrases_at(codes, size, shared.value)[1], return_counts=True)
                keys.append(found)
                counts.append(n)
                if sum(map(len, keys)) > HELD_HASHES:
                    found, n = _totals(keys, counts)
                    keys, counts = [found], [n]
                    if 2 * len(found) > HELD_HASHES:
                        yield from rows(part, found, n)
                        keys, counts = [], []
            if keys:
                yield from rows(part, *_totals(keys, counts))

    sums = texts.select("part", "codes").mapInArrow(tally, "hash bigint, n bigint, turn bigint").groupBy("hash").agg(
        F.sum("n").alias("n"), F.min("turn").alias("turn"))
    busy = stage(sums.filter(F.col("n") >= least), "busy_phrases")
    shared.destroy()
    return busy


class SeenPhrases:
    """Phrases that a task has listed already, up to about ``HELD_PHRASES`` of them; each is found by its hash."""

    def __init__(self, size: int):
        self.hashes, self.phrases = np.zeros(0, np.uint64), np.zeros((0, size), np.int64)

    def new(self, codes: np.ndarray, at: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distinct phrases that begin at the places ``at`` and are not held, and their hashes. They are held from now on."""
        size = self.phrases.shape[1]
        if len(self.hashes):
            place = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
            held = self.hashes[place] == hashes
            # Equal hashes are checked for equal words.
            for k in range(size):
                held &= self.phrases[place, k] == codes[at + k]
            at, hashes = at[~held], hashes[~held]
        phrases, one = np.unique(np.stack([codes[at + k] for k in range(size)], 1), axis=0, return_index=True)
        hashes = hashes[one]
        if len(phrases) and len(self.hashes) < HELD_PHRASES:
            both = np.concatenate([self.hashes, hashes])
            order = np.argsort(both, kind="stable")
            self.hashes, self.phrases = both[order], np.concatenate([self.phrases, phrases])[order]
        return phrases, hashes


def _slot(hashes: str) -> Column:
    """``_slots`` of a column."""
    return F.shiftright(hashes, 63 - MARK_BITS).alias("slot")


def marks_of_busy(busy: DataFrame) -> tuple[Marks, Marks]:
    """Marks of busy hashes, and of each with the turn that lists it."""
    return Marks(busy.select(_slot("hash"))), Marks(busy.select(_turn_slots(F.col("hash"), F.col("turn")).alias("slot")))


def own_phrases(batches, size: int, frequent: Marks, busy: Marks, turns: Marks):
    """``phrase`` codes and ``hash`` of the busy phrases that are for the part of these batches to list."""
    seen = SeenPhrases(size)
    for part, codes in _all_codes(batches):
        at, hashes = _phrases_at(codes, size, frequent)
        marked = busy[_slots(hashes)]
        at, hashes = at[marked], hashes[marked]
        own = turns[_turn_slots(hashes.astype(np.int64), _turns(hashes, part))]
        phrases, hashes = seen.new(codes, at[own], hashes[own])
        yield pa.RecordBatch.from_arrays(
            [pa.FixedSizeListArray.from_arrays(pa.array(phrases.ravel()), size).cast(pa.list_(pa.int64())),
             pa.array(hashes.astype(np.int64))], names=["phrase", "hash"])


def listed_phrases(texts: DataFrame, size: int, frequent: Marks, busy: DataFrame) -> DataFrame:
    """The ``phrase`` codes of each ``busy`` hash, stored with ``hash`` and ``n``."""
    shared = texts.sparkSession.sparkContext.broadcast((frequent, *marks_of_busy(busy)))
    found = texts.select("part", "codes").mapInArrow(
        lambda batches: own_phrases(batches, size, *shared.value), "phrase array<bigint>, hash bigint")
    found = stage(found.join(busy.select("hash", "n"), "hash").distinct(), "listed_phrases")
    shared.destroy()
    return found


class DoubleArrayTrie:
    """Phrases of one length. From ``state``, word ``w`` leads to ``next = base[state] + w`` if ``check[next] == state``."""

    def __init__(self, phrases: np.ndarray):
        """``phrases`` has a row of codes for each distinct phrase."""
        self.words, dense = np.unique(phrases, return_inverse=True)
        # Frequent words get the smallest numbers, so that the children of a state lie close together.
        self.numbers = np.empty(len(self.words), np.int32)
        self.numbers[np.argsort(-np.bincount(dense.ravel()), kind="stable")] = np.arange(len(self.words))
        dense = self.numbers[dense.reshape(phrases.shape)]
        order = np.lexsort(dense.T[::-1])
        self.phrases, dense = phrases[order], dense[order]
        width = len(self.words)
        # Both ends stay free, so that steps beyond them find no child. The root's children come first.
        self.base, self.check = np.zeros(2 * width + 2, np.int32), np.full(2 * width + 2, -1, np.int32)
        self.check[1:width + 1] = 0
        state = dense[:, 0] + 1
        pick = np.random.default_rng(0)
        for k in range(1, dense.shape[1]):
            new = np.ones(len(dense), bool)
            new[1:] = (dense[1:, :k + 1] != dense[:-1, :k + 1]).any(1)
            parent, word = state[new], dense[new, k]
            first = np.flatnonzero(np.concatenate([[True], parent[1:] != parent[:-1]]))
            children = np.diff(np.append(first, len(parent)))
            for at in np.argsort(-children, kind="stable")[:int((children > 1).sum())].tolist():
                own = word[first[at]:first[at] + children[at]]
                self._place(parent[first[at]], own, pick)
            single = first[children == 1]
            free = np.flatnonzero(self.check[1:-1] < 0)[:len(single)] + 1
            if len(free) < len(single):
                self._grow(len(single))
                free = np.flatnonzero(self.check[1:-1] < 0)[:len(single)] + 1
            self.base[parent[single]] = free - word[single]
            self.check[free] = parent[single]
            state = (self.base[parent] + word)[np.cumsum(new) - 1]
        self.leaves = state

    def _grow(self, room: int) -> None:
        self.base = np.concatenate([self.base, np.zeros(room, np.int32)])
        self.check = np.concatenate([self.check, np.full(room, -1, np.int32)])

    def _place(self, parent: int, words: np.ndarray, pick: np.random.Generator) -> None:
        """Children of one state where all their places are free: some random offsets are tried, then new room is made."""
        words = np.sort(words)
        spread = words - words[0]
        for _ in range(4):
            starts = pick.integers(1, len(self.check) - 1 - spread[-1], 64) if len(self.check) - 2 > spread[-1] else np.zeros(0, np.int64)
            fits = np.flatnonzero((self.check[starts[:, None] + spread] < 0).all(1))
            if len(fits):
                start = starts[fits[0]]
                break
        else:
            start = len(self.check) - 1
            self._grow(int(spread[-1]) + 1 + len(self.check) // 8)
        self.base[parent] = start - words[0]
        self.check[start + spread] = parent

    def count(self, codes: np.ndarray) -> np.ndarray:
        """How often each of ``phrases`` occurs in ``codes``."""
        found = np.minimum(np.searchsorted(self.words, codes), len(self.words) - 1)
        word = np.where(self.words[found] == codes, self.numbers[found], -1)
        at = np.flatnonzero(word >= 0)
        state = word[at] + 1
        for k in range(1, self.phrases.shape[1]):
            inside = at + k < len(word)
            at, state = at[inside], state[inside]
            step = word[at + k]
            after = np.clip(self.base[state] + step, 0, len(self.check) - 1)
            real = (self.check[after] == state) & (step >= 0)
            at, state = at[real], after[real]
        return np.bincount(state, minlength=len(self.check))[self.leaves]


def count_phrases(texts: DataFrame, wanted: DataFrame, block_phrases: int = BLOCK_PHRASES) -> int:
    """How often the stored ``wanted`` phrases, all of one length, occur in all; compared by their words."""
    blocks = 1 + wanted.count() // block_phrases
    occurrences = 0
    for block in range(blocks):
        held = wanted.filter(F.pmod(F.xxhash64("phrase"), F.lit(blocks)) == block).select("phrase").toArrow().column("phrase")
        if not len(held):
            continue
        phrases = np.concatenate([c.flatten().to_numpy() for c in held.chunks]).reshape(len(held), -1)
        trie = texts.sparkSession.sparkContext.broadcast(DoubleArrayTrie(phrases))

        def tally(batches, trie=trie):
            total = sum(int(trie.value.count(codes).sum()) for _, codes in _all_codes(batches))
            yield pa.RecordBatch.from_arrays([pa.array([total])], names=["n"])

        occurrences += texts.select("part", "codes").mapInArrow(tally, "n bigint").agg(F.sum("n")).first()[0]
        trie.destroy()
    return occurrences


def longer_phrases(texts: DataFrame, single: DataFrame, least: int, longest: int, block_phrases: int) -> list[DataFrame] | None:
    """Frequent phrases (``phrase, f``) of each length from two words on, or None if two phrases share a hash."""
    found = []
    frequent = Marks(single.select(_slot("code")))
    for size in range(2, longest + 1):
        busy = busy_phrases(texts, size, frequent, least)
        hashes, occurrences = busy.agg(F.count("*"), F.sum("n")).first()
        if not hashes:
            break
        listed = listed_phrases(texts, size, frequent, busy)
        if listed.count() != hashes or count_phrases(texts, listed, block_phrases) != occurrences:
            return None
        found.append(listed.select("phrase", F.col("n").alias("f")))
        frequent = Marks(listed.select(_slot("hash")))
    return found


def frequent_phrases(docs: DataFrame, least: int = LEAST_COUNT, longest: int = LONGEST,
                     block_phrases: int = BLOCK_PHRASES) -> tuple[DataFrame, DataFrame]:
    """All words (``lang, word, code, f``), and all phrases of up to ``longest`` words that occur ``least`` times (``phrase, f``)."""
    for salt in count():
        texts = stage(numbered_texts(docs, salt), "numbered_texts")
        words = stage(texts.select("lang", F.inline("words")).groupBy("lang", "word", "code").agg(F.sum("n").alias("f")), "words")
        if words.groupBy("code").count().filter("count > 1").take(1):
            continue
        single = words.filter(F.col("f") >= least)
        found = longer_phrases(texts, single, least, longest, block_phrases)
        if found is not None:
            return words, reduce(DataFrame.union, found, single.select(F.array("code").alias("phrase"), "f"))


def collocations(docs: DataFrame, least: int = LEAST_COUNT, longest: int = LONGEST, top: int = TOP,
                 block_phrases: int = BLOCK_PHRASES) -> DataFrame:
    """The ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    ``docs`` has ``text`` and ``lang``; a null language is ``UNKNOWN``, a null text is empty. Texts end a phrase at
    ``. , ; : ! ?`` and line ends; words lie between spaces and tabs, with A-Z lower-cased. ``a`` counts the phrase, ``l``
    and ``r`` its two parts at the weakest cut, ``n`` all words of the language; the score is ``1000 a n / (l r)``, rounded
    down. Repeated rows count each time. Other columns are ignored. Without frequent phrases the result is empty.
    """
    words, frequent = frequent_phrases(docs, least, longest, block_phrases)
    totals = words.groupBy("lang").agg(F.sum("f").alias("n"))
    long = frequent.filter(F.size("phrase") > 1).withColumnRenamed("f", "a")
    part = lambda side: frequent.select(F.col("phrase").alias(side + "_part"), F.col("f").alias(side))
    cuts = long.select("phrase", "a", F.explode(F.expr("sequence(1, size(phrase) - 1)")).alias("k")).select(
        "*", F.expr("slice(phrase, 1, k)").alias("l_part"), F.expr("slice(phrase, k + 1, size(phrase))").alias("r_part"))
    cuts = cuts.join(part("l"), "l_part").join(part("r"), "r_part").select("phrase", "a", "k", "l", "r", F.col("phrase")[0].alias("code"))
    exact = lambda name: F.col(name).cast("decimal(19,0)")
    score = F.call_function("div", (exact("a") * exact("n")).cast("decimal(34,0)") * F.lit(1000).cast("decimal(4,0)"), exact("l") * exact("r"))
    scored = cuts.join(words.select("code", "lang"), "code").join(totals, "lang").withColumn("score", score)
    weakest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    # A longer phrase is never more frequent, so one that is as frequent holds every occurrence of its parts.
    longer = long.filter(F.size("phrase") > 2)
    inner = longer.select(F.expr("slice(phrase, 1, size(phrase) - 1)").alias("phrase"), "a").union(
        longer.select(F.expr("slice(phrase, 2, size(phrase) - 1)").alias("phrase"), "a"))
    kept = weakest.join(inner, ["phrase", "a"], "left_anti")

    named = kept.select("phrase", F.posexplode("phrase").alias("at", "code")).join(words.select("code", "word"), "code").groupBy(
        "phrase").agg(F.sort_array(F.collect_list(F.struct("at", F.col("word").cast("string").alias("word")))).alias("words"))
    rows = kept.join(named, "phrase").select(
        "lang", F.array_join("words.word", " ").alias("phrase"), "a", "cut.l", "cut.r", "n", "cut.score")
    best = [F.desc("score"), F.desc("a"), "phrase"]
    # Each of several groups of a language is cut to the top first, so that none has to be sorted whole in one task.
    some = rows.withColumn("group", F.pmod(F.xxhash64("phrase"), F.lit(TOP_GROUPS))).withColumn(
        "place", F.row_number().over(Window.partitionBy("lang", "group").orderBy(*best))).filter(F.col("place") <= top)
    ranked = some.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("bigint"))
    return ranked.filter(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top phrases of each language over all documents."""
    return collocations(spark.read.parquet(table_path(source_dir, "documents")))
