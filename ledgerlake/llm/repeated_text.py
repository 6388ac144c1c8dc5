"""Removal of passages that an earlier document already holds, by sorting suffixes.

A repeat is a string of ``LENGTH`` bytes that also starts in a document with a smaller id. Most suffixes can't be one,
and they are never moved:

1. The start of every ``LENGTH``-byte string belongs to the anchor inside it: the ``GRAM``-byte string of least hash.
   Neighbouring starts with one anchor form a region. Equal strings have equal anchors, so only regions with the same
   anchor can share a repeat, and only hashes of anchors and regions are exchanged to find those.
2. A region that an earlier document holds byte for byte is a repeat as a whole.
3. For the others with a shared anchor (about the edges of a repeat) the text itself is exchanged, and their suffixes
   are sorted deep-shallow: multikey quicksort on eight bytes at a time down to ``SHALLOW`` bytes, then a blind trie
   for each group that still agrees. Suffixes that agree in all ``LENGTH`` bytes are repeats of the earliest.
4. An anchor with more than ``HOT_REGIONS`` such regions would overload the part it belongs to. Its suffixes are dealt
   over all parts by a hash of their ``LENGTH`` bytes instead, each distinct one once for every slice of text. Rows of
   a document that share an id are told apart by a number of their own.

Hashes travel as packed arrays, one for each slice of text and part, so their number of rows stays small. The number
of parts follows the measured size of the text, with a few more so that a small input keeps all cores busy.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.batches import offsets, raw, slices
from ledgerlake.session import stage, table_path

LENGTH = 50
GRAM = 20
SHALLOW = 24
PART_BYTES = 48 << 20
LEAST_PARTS = 16
HOT_REGIONS = 1000
SLICE = 4 << 20

_BASE = 0xD6E8FEB86659FD93
_ODD = np.uint64(0x9E3779B97F4A7C15)
_CODE_BITS = 40
_LAST = (1 << 63) - 1
# Marks of a region that may repeat in part, and of one whose anchor is hot besides.
_PARTLY, _HOT = np.uint64(1 << 63), np.uint64(3 << 62)


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


class Regions:
    """Regions of all texts of a slice: ``doc`` (its row), ``start`` in the slice, ``size``, ``anchor`` and ``code``."""

    def __init__(self, texts: list[bytes]):
        self.bounds = offsets([len(t) for t in texts])
        self.text = np.frombuffer(b"".join(texts), np.uint8)
        count = len(self.text)
        if count < LENGTH:
            self.doc = self.start = self.size = np.zeros(0, np.int64)
            self.anchor = self.code = np.zeros(0, np.uint64)
            return
        inverse = _powers(pow(_BASE, -1, 1 << 64), count)
        sums = np.zeros(count + 1, np.uint64)
        np.cumsum((self.text + np.uint64(1)) * _powers(_BASE, count), out=sums[1:])
        grams = (sums[GRAM:] - sums[:-GRAM]) * inverse[:count - GRAM + 1] * _ODD
        least = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
        reach, span = LENGTH - GRAM + 1, 1
        while 2 * span <= reach:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        if span < reach:
            least = np.minimum(least[:span - reach], least[reach - span:])
        owner = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
        inside = np.ones(len(owner) + LENGTH, np.int8)
        for end in self.bounds[1:].tolist():
            inside[max(0, end - LENGTH + 1):end] = 0
        owner[inside[:len(owner)] == 0] = -1
        edges = np.concatenate([[0], np.flatnonzero(np.diff(owner)) + 1, [len(owner)]])
        real = owner[edges[:-1]] >= 0
        self.start = edges[:-1][real]
        self.size = edges[1:][real] - self.start + LENGTH - 1
        self.doc = np.searchsorted(self.bounds, self.start, "right") - 1
        self.anchor = grams[owner[self.start]]
        code = (sums[self.start + self.size] - sums[self.start]) * inverse[self.start] + self.size.astype(np.uint64)
        self.code = ((code ^ (code >> np.uint64(31))) * _ODD) >> np.uint64(64 - _CODE_BITS)


def _anchor_hash(regions: Regions) -> np.ndarray:
    return ((regions.anchor * _ODD) >> np.uint64(32)).astype(np.uint32)


def _full_code(code: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """62 bits that tell regions apart: the code and part of the anchor's hash."""
    return code | (anchor.astype(np.uint64) & np.uint64((1 << 62 - _CODE_BITS) - 1)) << np.uint64(_CODE_BITS)


def _shared_regions(table: pa.Table, hot_regions: int) -> pa.Table:
    """Of one part: which regions of which document repeat as a whole (full code), or may in part (with a mark)."""
    blobs = [[bytes(v) for v in table.column(c).to_pylist()] for c in ("anchors", "codes", "tails", "ids")]
    anchor = np.frombuffer(b"".join(blobs[0]), np.uint32)
    code = np.frombuffer(b"".join(blobs[1]), np.uint32).astype(np.uint64) << np.uint64(8) | np.frombuffer(b"".join(blobs[2]), np.uint8)
    ids = np.frombuffer(b"".join(blobs[3]), np.int64)
    if not len(ids):
        return pa.table({"id": pa.array([], pa.int64()), "found": pa.array([], pa.binary())})
    order = np.lexsort((ids, code, anchor))
    anchor, code, ids = anchor[order], code[order], ids[order]
    new_anchor = np.concatenate([[True], anchor[1:] != anchor[:-1]])
    new_code = new_anchor | np.concatenate([[True], code[1:] != code[:-1]])
    first = ids[np.flatnonzero(new_code)][np.cumsum(new_code) - 1]
    at = np.flatnonzero(new_anchor)
    group = np.cumsum(new_anchor) - 1
    several = (np.add.reduceat(new_code, at, dtype=np.int64) > 1) & (np.minimum.reduceat(ids, at) < np.maximum.reduceat(ids, at))
    whole = ids > first
    partly = ~whole & several[group]
    hot = partly & (np.add.reduceat(partly, at, dtype=np.int64) > hot_regions)[group]
    found = whole | partly
    mark = np.where(hot, _HOT, np.where(partly, _PARTLY, np.uint64(0)))
    ids, code = ids[found], (_full_code(code, anchor) | mark)[found]
    order = np.argsort(ids, kind="stable")
    ids, code = ids[order], code[order]
    cuts = np.concatenate([[0], np.flatnonzero(np.diff(ids)) + 1, [len(ids)]]) if len(ids) else np.zeros(1, np.int64)
    return pa.table({"id": pa.array(ids[cuts[:-1]], pa.int64()),
                     "found": pa.array([code[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())})


class BlindTrie:
    """Strings of one length by branching positions only; each distinct string keeps the smallest id it came with."""

    def __init__(self):
        self.root: list | None = None

    def add(self, text: bytes, doc: int) -> list:
        """Leaf ``[None, string, smallest id]`` of ``text``. Ids must not fall from one call to the next."""
        node = self.root
        if node is None:
            self.root = leaf = [None, text, doc]
            return leaf
        while node[0] is not None:
            node = node[1].get(text[node[0]]) or next(iter(node[1].values()))
        if node[1] == text:
            return node
        other = node[1]
        split = next(k for k in range(len(text)) if text[k] != other[k])
        leaf = [None, text, doc]
        above, node = None, self.root
        while node[0] is not None and node[0] < split:
            above, node = node, node[1][text[node[0]]]
        if node[0] == split:
            node[1][text[split]] = leaf
            return leaf
        branch = [split, {other[split]: node, text[split]: leaf}]
        if above is None:
            self.root = branch
        else:
            above[1][text[above[0]]] = branch
        return leaf


def earliest(text: np.ndarray, suffixes: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each suffix the smallest id of those that agree with it in the first ``LENGTH`` bytes."""
    text = np.ascontiguousarray(text)
    words = np.lib.stride_tricks.as_strided(text[:8].view(">u8"), (max(0, len(text) - 7),), (1,))
    best = ids.copy()
    left, group = np.argsort(ids, kind="stable"), np.zeros(len(ids), np.int64)
    for depth in range(0, SHALLOW, 8):
        word = words[suffixes[left] + depth].astype(np.uint64)
        order = np.lexsort((word, group))
        left, group, word = left[order], group[order], word[order]
        new = np.concatenate([[True], (group[1:] != group[:-1]) | (word[1:] != word[:-1])])[:len(left)]
        group = np.cumsum(new) - 1
        at = np.flatnonzero(new)
        if not len(at):
            return best
        own = ids[left]
        mixed = np.minimum.reduceat(own, at) < np.maximum.reduceat(own, at)
        left, group = left[mixed[group]], group[mixed[group]]
    data, trie, current = text.tobytes(), BlindTrie(), -1
    for k, g, at, doc in zip(left.tolist(), group.tolist(), suffixes[left].tolist(), ids[left].tolist()):
        if g != current:
            trie, current = BlindTrie(), g
        best[k] = trie.add(data[at + SHALLOW:at + LENGTH], doc)[2]
    return best


def _sort_part(table: pa.Table) -> pa.Table:
    """Of one part: the repeats inside its regions, as first and last start of each run, by document and region."""
    texts = [bytes(t) for t in table.column("region").to_pylist()]
    ids, sizes = table.column("id").to_numpy(), np.array([len(t) for t in texts])
    starts = sizes - LENGTH + 1
    owner = np.repeat(np.arange(len(texts)), starts)
    place = np.arange(len(owner)) - np.repeat(offsets(starts)[:-1], starts)
    text = np.frombuffer(b"".join(texts), np.uint8)
    repeat = earliest(text, offsets(sizes)[owner] + place, ids[owner]) < ids[owner]
    owner, place = owner[repeat], place[repeat]
    cut = np.flatnonzero((np.diff(owner) != 0) | (np.diff(place) != 1)) + 1
    first, last = np.concatenate([[0], cut])[:len(owner)], np.concatenate([cut, [len(owner)]])[:len(owner)] - 1
    return pa.table({"id": pa.array(ids[owner[first]], pa.int64()), "code": table.column("code").take(pa.array(owner[first])),
                     "first": pa.array(place[first], pa.int64()), "last": pa.array(place[last], pa.int64())})


def _hot_strings(parts: int):
    """Distinct strings at the starts of hot regions, packed for each slice and part, with all their places."""
    def strings(batches):
        for batch in slices(batches, "text", SLICE):
            texts = raw(batch, "text")
            spans = [(k, s["start"], s["end"] - LENGTH + 1) for k, of in enumerate(batch.column("hot").to_pylist()) for s in of]
            doc = np.repeat([k for k, _, _ in spans], [b - a for _, a, b in spans])
            start = np.concatenate([np.arange(a, b) for _, a, b in spans])
            text = np.frombuffer(b"".join(texts), np.uint8)
            windows = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(text, LENGTH)[offsets([len(t) for t in texts])[doc] + start])
            _, one, string = np.unique(windows.view(f"S{LENGTH}").ravel(), return_index=True, return_inverse=True)
            part = np.array([crc32(windows[k]) % parts for k in one])[string]
            order = np.lexsort((string, part))
            doc, start, string, part = doc[order], start[order], string[order], part[order]
            ids, rows = batch.column("id").to_numpy()[doc], batch.column("row").to_numpy()[doc]
            cuts = np.append(np.flatnonzero(np.diff(part, prepend=-1)), len(part))
            packed = []
            for a, b in zip(cuts[:-1], cuts[1:]):
                own, count = np.unique(string[a:b], return_counts=True)
                packed.append({"part": int(part[a]), "strings": windows[one[own]].tobytes(), "counts": count.astype(np.int32).tobytes(),
                               "ids": ids[a:b].tobytes(), "rows": rows[a:b].tobytes(), "starts": start[a:b].astype(np.int32).tobytes()})
            yield pa.RecordBatch.from_pylist(packed, pa.schema([("part", pa.int32()), *[(c, pa.binary()) for c in (
                "strings", "counts", "ids", "rows", "starts")]]))
    return strings


def _sort_strings(table: pa.Table) -> pa.Table:
    """Of one part: where documents after the first one hold its strings, as runs of neighbouring starts."""
    text, count, ids, rows, starts = (np.frombuffer(b"".join(map(bytes, table.column(c).to_pylist())), kind) for c, kind in (
        ("strings", np.uint8), ("counts", np.int32), ("ids", np.int64), ("rows", np.int64), ("starts", np.int32)))
    least = np.minimum.reduceat(ids, offsets(count)[:-1])
    later = ids > np.repeat(earliest(text, np.arange(len(count)) * LENGTH, least), count)
    rows, starts = rows[later], starts[later]
    order = np.lexsort((starts, rows))
    rows, starts = rows[order], starts[order]
    new = np.ones(len(rows), bool)
    new[1:] = (np.diff(rows) != 0) | (np.diff(starts) != 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(rows))[:len(first)] - 1
    return pa.table({"row": pa.array(rows[first]), "start": pa.array(starts[first]), "end": pa.array(starts[last] + np.int32(LENGTH))})


def _exchange(parts: int):
    def pack(batches) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE):
            regions = Regions(raw(batch, "text"))
            ids = batch.column("id").to_numpy()
            part = (regions.anchor >> np.uint64(32)) % np.uint64(parts)
            anchor = _anchor_hash(regions)
            rows = []
            for k in range(parts):
                own = np.flatnonzero(part == k)
                code = regions.code[own]
                rows.append({"part": k, "anchors": anchor[own].tobytes(), "ids": ids[regions.doc[own]].tobytes(),
                             "codes": (code >> np.uint64(8)).astype(np.uint32).tobytes(),
                             "tails": (code & np.uint64(255)).astype(np.uint8).tobytes()})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("part", pa.int32()), *[(c, pa.binary()) for c in (
                "anchors", "codes", "tails", "ids")]]))
    return pack


_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
_OPEN = pa.list_(pa.struct([("code", pa.int64()), ("part", pa.int32()), ("start", pa.int32()), ("size", pa.int32())]))


def _locate(parts: int):
    """Places of whole repeats, and of the regions to be sorted, in each text."""
    def locate(batches):
        for batch in slices(batches, "text", SLICE):
            texts = raw(batch, "text")
            regions = Regions(texts)
            rows = np.searchsorted(regions.doc, np.arange(len(texts) + 1))
            codes = _full_code(regions.code, _anchor_hash(regions))
            spans, opened, hot = [], [], []
            for k, blobs in enumerate(batch.column("found").to_pylist()):
                spans.append([])
                opened.append([])
                hot.append([])
                if not blobs:
                    continue
                found = np.frombuffer(b"".join(map(bytes, blobs)), np.uint64)
                own = slice(rows[k], rows[k + 1])
                code, start, size = codes[own], regions.start[own] - regions.bounds[k], regions.size[own]
                whole = np.isin(code, found)
                spans[k] = [{"start": a, "end": a + n} for a, n in zip(start[whole].tolist(), size[whole].tolist())]
                often = np.isin(code | _HOT, found)
                hot[k] = [{"start": a, "end": a + n} for a, n in zip(start[often].tolist(), size[often].tolist())]
                some = np.isin(code | _PARTLY, found)
                part = (regions.anchor[own][some] >> np.uint64(20)) % np.uint64(parts)
                opened[k] = [{"code": c, "part": p, "start": a, "size": n} for c, p, a, n in zip(
                    code[some].tolist(), part.tolist(), start[some].tolist(), size[some].tolist())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("id"), batch.column("text"),
                                              pa.array(spans, _SPANS), pa.array(opened, _OPEN), pa.array(hot, _SPANS)],
                                             names=["doc_id", "id", "text", "spans", "opened", "hot"])
    return locate


def _cut(batches):
    """Removes the spans from each text."""
    for batch in slices(batches, "text", SLICE):
        kept, removed, runs = [], [], []
        for text, spans in zip(raw(batch, "text"), batch.column("spans").to_pylist()):
            if not spans:
                kept.append(text)
                removed.append(0)
                runs.append(0)
                continue
            edges = np.zeros(len(text) + 1, np.int64)
            np.add.at(edges, [s["start"] for s in spans], 1)
            np.add.at(edges, [s["end"] for s in spans], -1)
            gone = np.cumsum(edges)[:-1] > 0
            kept.append(np.frombuffer(text, np.uint8)[~gone].tobytes())
            removed.append(int(gone.sum()))
            runs.append(int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()))
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), pa.array([len(k) + r for k, r in zip(kept, removed)], pa.int64()),
            pa.array(removed, pa.int64()), pa.array(runs, pa.int64()), pa.array(kept, pa.binary())],
            names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame, hot_regions: int = HOT_REGIONS) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and the ``kept`` bytes of every row of ``docs``.

    A null text is empty; a text under ``LENGTH`` bytes is kept whole. Rows that share an id are one document: none
    of them is earlier than another. Rows with a null id come after all others. Other columns are ignored.
    """
    kind = dict(docs.dtypes)["doc_id"]
    rows = docs.select("doc_id", F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_LAST)).alias("id"),
                       F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    parts = LEAST_PARTS + (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES
    packed = rows.select("id", "text").mapInArrow(
        _exchange(parts), "part int, anchors binary, codes binary, tails binary, ids binary")
    shared = packed.groupBy("part").applyInArrow(
        lambda table: _shared_regions(table, hot_regions), "id bigint, found binary")
    found = shared.groupBy("id").agg(F.collect_list("found").alias("found"))
    spans = "array<struct<start:int,end:int>>"
    located = stage(rows.join(found, "id", "left").mapInArrow(
        _locate(parts), f"doc_id {kind}, id bigint, text binary, spans {spans}, "
        f"opened array<struct<code:bigint,part:int,start:int,size:int>>, hot {spans}").withColumn(
        "row", F.monotonically_increasing_id()), "located")
    opened = located.select("id", "text", F.explode("opened").alias("r")).select(
        "id", "r.code", "r.part", F.substring("text", F.col("r.start") + 1, F.col("r.size")).alias("region"))
    runs = opened.dropDuplicates(["id", "code"]).groupBy("part").applyInArrow(
        _sort_part, "id bigint, code bigint, first bigint, last bigint")
    places = located.select("id", "row", F.explode("opened").alias("r")).select("id", "row", "r.code", "r.start").distinct()
    start = F.col("start") + F.col("first")
    found_edges = runs.join(places, ["id", "code"]).select(
        "row", start.cast("int").alias("start"), (F.col("start") + F.col("last") + LENGTH).cast("int").alias("end"))
    strings = located.filter(F.size("hot") > 0).select("id", "row", "text", "hot").mapInArrow(
        _hot_strings(parts), "part int, strings binary, counts binary, ids binary, rows binary, starts binary")
    hot_edges = strings.groupBy("part").applyInArrow(_sort_strings, "row bigint, start int, end int")
    edges = stage(found_edges.union(hot_edges).groupBy("row").agg(F.collect_list(F.struct("start", "end")).alias("edges")), "edges")
    is_open = F.size("opened") + F.size("hot") > 0
    closed = located.filter(~is_open).select("doc_id", "text", "spans")
    both = located.filter(is_open).join(edges, "row", "left").select(
        "doc_id", "text", F.concat("spans", F.coalesce("edges", F.array().cast(spans))).alias("spans"))
    return closed.union(both).mapInArrow(
        _cut, f"doc_id {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What earlier documents leave of every document: sizes, removed runs and a digest of the remaining bytes."""
    left = remove_repeats(spark.read.parquet(table_path(source_dir, "documents")))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
