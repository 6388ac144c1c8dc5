"""Benchmark decontamination with suffix arrays over the training text.

Each task takes a shard of documents at a time, maps its words to the vocabulary of the test items, and sorts
the shard's word suffixes. Every suffix of every test item is then looked up by binary search. Hits that follow
each other on one diagonal (same item, same distance between item and document position) join into the longest
verbatim match, which is reported with its location. Suffixes whose first words include one that no item has
cannot hold a match and are left out of the array.

Words are runs of ASCII letters and digits and of all other non-ASCII characters, with A-Z lower-cased. A match
is at least ``window`` words long; an item with fewer words has to occur whole.

Only the test items are sent to the tasks. They are split into blocks of at most about ``block_bytes`` by their
measured size, and each block is searched in a pass of its own.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.batches import offsets, raw, slices
from ledgerlake.session import table_path

WINDOW = 10
BLOCK_BYTES = 32 << 20

_WORDS = bytes(
    c + 32 if 0x41 <= c <= 0x5A else c if 0x30 <= c <= 0x39 or 0x61 <= c <= 0x7A or c >= 0x80 else 0x20
    for c in range(256)
)

MATCHES = "array<struct<item_id:string,item_start:int,start:int,length:int>>"
_MATCH_TYPE = pa.list_(pa.struct([("item_id", pa.string()), ("item_start", pa.int32()), ("start", pa.int32()),
                                  ("length", pa.int32())]))


def words(text: bytes) -> list[bytes]:
    return text.translate(_WORDS).split()


class TestSuffixes:
    """The test items of one block: their vocabulary, and each distinct window with the places it comes from."""

    __test__ = False

    def __init__(self, items: list[tuple[str | None, bytes]], window: int = WINDOW):
        split = [(item_id, words(text)) for item_id, text in items]
        vocabulary = sorted({w for _, ws in split for w in ws})
        self.rank = {w: i + 1 for i, w in enumerate(vocabulary)}
        self.kind = np.dtype(">u2" if len(vocabulary) < 1 << 16 else ">u4")
        self.ids = [item_id for item_id, _ in split]
        sizes = np.array([len(ws) for _, ws in split], np.int64)
        ranks, starts = self.encode([w for _, ws in split for w in ws]), offsets(sizes)
        lengths = np.minimum(sizes, window)
        self.by_length = {int(n): self._windows(ranks, starts, np.flatnonzero(lengths == n), int(n)) for n in np.unique(lengths[lengths > 0])}

    def _windows(self, ranks: np.ndarray, starts: np.ndarray, items: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
        """Distinct windows of some items in order, where the places of each begin, and the places: item and first word."""
        counts = starts[items + 1] - starts[items] - length + 1
        item = np.repeat(items, counts).astype(np.int32)
        at = (np.arange(len(item)) - np.repeat(offsets(counts)[:-1], counts)).astype(np.int32)
        every = np.lib.stride_tricks.sliding_window_view(ranks, length)[starts[item] + at]
        every = np.ascontiguousarray(every).view(f"S{length * self.kind.itemsize}").ravel()
        order = np.argsort(every, kind="stable")
        every = every[order]
        first = np.flatnonzero(np.concatenate([[True], every[1:] != every[:-1]]))
        return every[first], np.append(first, len(every)), item[order], at[order]

    def encode(self, ws: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.rank.get, ws, repeat(0)), dtype=self.kind, count=len(ws))

    def search(self, texts: list[bytes]) -> tuple[np.ndarray, list[list[dict]]]:
        """Number of words, and the longest matches, of each text of a shard."""
        coded = [self.encode(words(t)) for t in texts]
        counts = np.array([len(c) for c in coded], dtype=np.int64)
        stop = np.zeros(1, self.kind)
        shard = np.concatenate([x for c in coded for x in (c, stop)] or [stop], dtype=self.kind)
        starts = offsets(counts + 1)
        unknown = offsets(shard == 0)
        matches: list[list[dict]] = [[] for _ in texts]
        for length, (windows, bounds, items, firsts) in self.by_length.items():
            if len(shard) < length:
                continue
            at = np.flatnonzero(unknown[length:] == unknown[:-length])
            prefixes = np.lib.stride_tricks.sliding_window_view(shard, length)[at]
            prefixes = np.ascontiguousarray(prefixes).view(windows.dtype).ravel()
            order = np.argsort(prefixes, kind="stable")
            suffixes, prefixes = at[order], prefixes[order]
            low, high = np.searchsorted(prefixes, windows, "left"), np.searchsorted(prefixes, windows, "right")
            diagonals = defaultdict(list)
            for w in np.flatnonzero(high > low):
                found = suffixes[low[w]:high[w]]
                places = [(self.ids[i], at) for i, at in zip(items[bounds[w]:bounds[w + 1]].tolist(), firsts[bounds[w]:bounds[w + 1]].tolist())]
                for doc, position in zip((np.searchsorted(starts, found, "right") - 1).tolist(), found.tolist()):
                    position -= int(starts[doc])
                    for item_id, item_at in places:
                        diagonals[doc, item_id, position - item_at].append(item_at)
            for (doc, item_id, shift), hits in diagonals.items():
                hits = np.unique(hits)
                for run in np.split(hits, np.flatnonzero(np.diff(hits) > 1) + 1):
                    matches[doc].append({"item_id": item_id, "item_start": int(run[0]), "start": int(run[0]) + shift,
                                         "length": int(run[-1] - run[0]) + length})
        return counts, matches


def _blocks(items: DataFrame, window: int, block_bytes: int) -> Iterator[tuple[TestSuffixes, bool]]:
    """Blocks of test items, each with whether it is the last; one is built at a time, so that the driver holds no more."""
    items = items.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("binary").alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = 1 + size // block_bytes
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(count))
    for k in range(count):
        rows = items.filter(part == k).collect()
        yield TestSuffixes([(r[0], bytes(r[1] or b"")) for r in rows], window), k == count - 1


def _covered(matches: list[dict], n_words: int) -> int:
    edges = np.zeros(n_words + 1, np.int64)
    for m in matches:
        edges[m["start"]] += 1
        edges[m["start"] + m["length"]] -= 1
    return int(np.count_nonzero(np.cumsum(edges)[:-1]))


def find_matches(docs: DataFrame, items: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Longest verbatim matches between each document and the test items.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside any match) and ``matches`` (item, first word in the
    item, first word in the document, length in words), one row per row of ``docs``. Other columns of either
    table are ignored. A null text has no words; an item without words matches nothing; an item with a null id
    matches like any other and is listed with that null id; repeated rows each get their result.
    """
    found = docs.select("doc_id", "text", F.lit(0).cast("bigint").alias("n_words"), F.lit(0).cast("bigint").alias("n_hit"),
                        F.array().cast(MATCHES).alias("matches"))
    for block, last in _blocks(items, window, block_bytes):

        def search(batches, block=block, last=last):
            for batch in slices(batches, "text"):
                counts, new = block.search(raw(batch, "text"))
                joined = [a + b for a, b in zip(batch.column("matches").to_pylist(), new)]
                hit = [_covered(m, n) if m and last else 0 for m, n in zip(joined, counts.tolist())]
                columns = {"doc_id": batch.column("doc_id"), "text": batch.column("text"), "n_words": pa.array(counts),
                           "n_hit": pa.array(hit, pa.int64()), "matches": pa.array(joined, _MATCH_TYPE)}
                if last:
                    del columns["text"]
                yield pa.RecordBatch.from_pydict(columns)

        kind = dict(docs.dtypes)["doc_id"]
        text = "" if last else "text string, "
        found = found.mapInArrow(search, f"doc_id {kind}, {text}n_words bigint, n_hit bigint, matches {MATCHES}")
    return found


def remove_contaminated(docs: DataFrame, items: DataFrame, window: int = WINDOW,
                        block_bytes: int = BLOCK_BYTES, short_items: bool = True) -> DataFrame:
    """The rows of ``docs``, all columns as they are, whose text holds no match with any test item.

    Without ``short_items`` only matches of a full window count: an item of a few words also occurs in clean texts.
    """
    for block, _ in _blocks(items, window, block_bytes):
        if not short_items:
            block.by_length = {length: found for length, found in block.by_length.items() if length == window}

        def keep(batches, block=block):
            for batch in slices(batches, "text"):
                _, matches = block.search(raw(batch, "text"))
                yield batch.filter(pa.array([not m for m in matches], pa.bool_()))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs


def benchmark_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Overlap of every document with the benchmark: words hit, and the number and digest of the items found."""
    found = find_matches(spark.read.parquet(table_path(source_dir, "documents")),
                         spark.read.parquet(table_path(source_dir, "benchmark")))
    ids = F.array_sort(F.array_distinct(F.array_compact(F.transform("matches", lambda m: m["item_id"]))))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size(ids).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
        F.array_max(F.transform("matches", lambda m: m["length"])).alias("longest_match"),
    )
