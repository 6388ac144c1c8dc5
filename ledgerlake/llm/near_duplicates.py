"""Near-duplicate detection: MinHash with banding, verification, and connected components.

1. Each text becomes its set of hashed five-word shingles (64 bits to count them and to find equal sets, 32 of them
   to intersect two sets) and a signature of universal hash minima.
2. Documents with equal sets form a class, represented by the smallest id. Copies are never paired.
3. Representatives that agree on all minima of a band share a bucket. Its most central member, the one that meets most
   others over all buckets, is the pivot, and all others are tested against it.
4. Two members A and B that the pivot P leaves in different components can only be similar if they differ from P in the
   same shingles. (If they shared no difference, A and B would be further apart than each is from P, so both would be
   linked with P.) Members are therefore joined on the rarest of their differences from P, as many as any partner
   requires. This finds every link of a bucket without pairing all its members.
5. Pairs whose signatures can't reach the threshold are dismissed; the rest are confirmed on the full sets.
6. Links are reduced to components by alternating large-star and small-star steps.
"""

from __future__ import annotations

from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.batches import offsets, raw, slices
from ledgerlake.session import stage, table_path

SHINGLE = 5
MINIMA = 100
SIMILARITY_PCT = 85
# Highest odds that a pair at the threshold shares no bucket, and that it has too few equal minima to be compared.
MISSED_BUCKETS = 1e-5
MISSED_MINIMA = 1e-6
# Text hashed at once in a task; hashing takes about 50 bytes of memory for each of its bytes.
SLICE = 1 << 20

_LOWER = bytes(c + 32 if 0x41 <= c <= 0x5A else c for c in range(256))
_WHITE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_ODD = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD6E8FEB86659FD93


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count + 1, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _ODD
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def shingle_sets(texts: list[bytes], size: int = SHINGLE) -> list[np.ndarray]:
    """Sorted distinct hashes of the ``size``-word shingles of each text, A-Z lower-cased.

    A text with fewer words has one shingle, all its words; without words the set is empty.
    """
    joined = np.frombuffer(b" ".join(texts).translate(_LOWER) + b" ", np.uint8)
    white = _WHITE[joined]
    ends = np.flatnonzero(white[1:] & ~white[:-1]) + 1
    begins = np.flatnonzero(~white & np.concatenate([[True], white[:-1]]))
    sums = np.zeros(len(joined) + 1, np.uint64)
    powers = _powers(_BASE, len(joined))
    np.cumsum((joined.astype(np.uint64) + np.uint64(1)) * powers[:-1], out=sums[1:])
    inverse = _powers(pow(_BASE, -1, 1 << 64), len(joined))
    codes = _mix((sums[ends] - sums[begins]) * inverse[begins] + (ends - begins).astype(np.uint64))
    factors = _powers(int(_ODD), size)
    grams = sum((codes[k:len(codes) - size + 1 + k] * factors[k] for k in range(size)), np.uint64(0)) \
        if len(codes) >= size else codes[:0]
    grams = _mix(grams)
    bounds = np.searchsorted(begins, offsets([len(t) + 1 for t in texts]))
    sets = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a >= size:
            sets.append(np.unique(grams[a:b - size + 1]))
        else:
            sets.append(_mix((codes[a:b] * factors[:b - a]).sum(keepdims=True) + np.uint64(b - a))[:b - a])
    return sets


def banding(similarity_pct: int) -> tuple[int, int]:
    """Bands, and minima in each, that let a pair at the threshold share a bucket; the longest such bands.

    Long bands bring few unlike documents together. Under 11 percent even single minima miss too many pairs.
    """
    for rows in range(MINIMA, 0, -1):
        if (1 - (similarity_pct / 100) ** rows) ** (MINIMA // rows) <= MISSED_BUCKETS:
            return MINIMA // rows, rows
    raise ValueError(f"similarity_pct is {similarity_pct}; {MINIMA} minima find pairs from 11 percent on")


def least_equal(similarity_pct: int) -> int:
    """Equal minima that a pair at the threshold reaches but for negligible odds."""
    s, below = similarity_pct / 100, 0.0
    for equal in range(MINIMA + 1):
        below += comb(MINIMA, equal) * s ** equal * (1 - s) ** (MINIMA - equal)
        if below > MISSED_MINIMA:
            return equal
    return MINIMA


_FACTORS = _mix(np.arange(1, MINIMA + 1, dtype=np.uint64)) | np.uint64(1)
_SHIFTS = _mix(_FACTORS)


def signature(shingles: np.ndarray) -> np.ndarray:
    """Minimum of each universal hash (multiply, add, keep the upper half) over a set that isn't empty."""
    least = np.full(len(_FACTORS), np.iinfo(np.uint64).max, np.uint64)
    for k in range(0, len(shingles), 1024):
        part = shingles[k:k + 1024]
        np.minimum(least, (_FACTORS[:, None] * part + _SHIFTS[:, None]).min(1), out=least)
    return (least >> np.uint64(32)).astype(np.uint32)


def _sketch(batches):
    for batch in slices(batches, "text", SLICE):
        sets = shingle_sets(raw(batch, "text"))
        minima = [signature(s) if len(s) else None for s in sets]
        code = [None if m is None else int(s.sum().view(np.int64)) for s, m in zip(sets, minima)]
        check = [None if m is None else int(_mix(s ^ _ODD).sum().view(np.int64)) for s, m in zip(sets, minima)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(code, pa.int64()),
             pa.array(check, pa.int64()), pa.array([None if m is None else m.view(np.int32) for m in minima], pa.list_(pa.int32())),
             pa.array([(s >> np.uint64(32)).astype(np.uint32).view(np.int32) for s in sets], pa.list_(pa.int32()))],
            names=["doc_id", "n_shingles", "code", "check", "minima", "shingles"])


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) from undirected ``a``-``b`` links.

    Large-star links every larger neighbour of a node to the smallest one, small-star the node itself and its smaller
    neighbours; they alternate until nothing changes. A hub costs partial aggregates and one join on its key.
    """

    def star(edges: DataFrame, large: bool) -> DataFrame:
        near = edges.select(F.col("a").alias("u"), F.col("b").alias("v"))
        if large:
            near = near.union(near.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = near.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        joined = near.join(least, "u")
        moved = joined.filter("v > u") if large else joined.filter("v <> m").select("v", "m").union(least.select("u", "m"))
        return moved.select(F.col("v").alias("a"), F.col("m").alias("b")).filter("a > b").distinct()

    edges = stage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct(), "links")
    state = None
    while True:
        edges = stage(star(star(edges, True), False), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now


def _confirm(pairs: DataFrame, sets: DataFrame, pct: int) -> DataFrame:
    """The pairs ``a``-``b`` whose sets reach the similarity; signatures dismiss most others before sets are moved."""
    side = lambda name: sets.select(F.col("doc_id").alias(name), F.col("n_shingles").alias(f"n_{name}"),
                                    F.col("minima").alias(f"m_{name}"))
    same = F.size(F.filter(F.zip_with("m_a", "m_b", lambda x, y: x == y), lambda e: e))
    sizes = 100 * F.least("n_a", "n_b") >= pct * F.greatest("n_a", "n_b")
    likely = stage(pairs.join(side("a"), "a").join(side("b"), "b").filter(sizes & (same >= least_equal(pct)))
                   .select("a", "b", "n_a", "n_b"), "likely")
    full = lambda name: sets.select(F.col("doc_id").alias(name), F.col("shingles").alias(f"s_{name}"))
    shared = F.size(F.array_intersect("s_a", "s_b"))
    return (likely.join(full("a"), "a").join(full("b"), "b").withColumn("shared", shared)
            .filter(100 * F.col("shared") >= pct * (F.col("n_a") + F.col("n_b") - F.col("shared"))).select("a", "b"))


def _apart(groups: DataFrame, components: DataFrame, sets: DataFrame, pct: int) -> DataFrame:
    """Pairs ``a``-``b`` of members of one pivot that may be similar though they are in different components.

    Sets A and B are similar if they differ in at most ``(100 - pct) / (100 + pct) * (|A| + |B|)`` shingles. With d(A)
    and d(B) differences from the pivot, of which c are common, they differ in ``d(A) + d(B) - 2c``. That gives the
    least c, and so how far down A's ordered differences the first common one can be. The order changes only the cost.
    """
    placed = groups.join(components.toDF("member", "component"), "member", "left").withColumn(
        "component", F.coalesce("component", "member"))
    centre = components.toDF("pivot", "centre")
    placed = placed.join(centre, "pivot", "left").withColumn("outside", F.col("component") != F.coalesce("centre", "pivot"))
    # One member outside the pivot's component needs a second member to be linked with.
    open_groups = placed.groupBy("pivot").agg(F.count("*").alias("members"), F.max("outside").alias("open")) \
        .filter("open and members > 1")
    full = lambda name: sets.select(F.col("doc_id").alias(name), F.col("shingles").alias(f"s_{name}"))
    differences = stage(
        placed.join(open_groups.select("pivot", "members"), "pivot").join(full("pivot"), "pivot")
        .join(full("member").join(sets.select(F.col("doc_id").alias("member"), "n_shingles"), "member"), "member")
        .select("pivot", "member", "component", "outside", "members", "n_shingles", F.concat(
            F.array_except("s_member", "s_pivot"), F.array_except("s_pivot", "s_member")).alias("differences")), "differences")
    usual = (differences.select("pivot", "members", F.explode("differences").alias("shingle")).groupBy("pivot", "shingle")
             .agg(F.count("*").alias("n"), F.first("members").alias("members")).filter("n > 2 and 4 * n > members")
             .groupBy("pivot").agg(F.collect_list("shingle").alias("usual")))
    usual_ones = F.coalesce("usual", F.array().cast("array<int>"))
    ordered = F.concat(F.array_except("differences", usual_ones), F.array_intersect("differences", usual_ones))
    reach = F.floor((100 - pct) * F.col("n_shingles") / pct).cast("int") + 1
    keyed = differences.join(usual, "pivot", "left").select(
        "pivot", "member", "component", "outside", "n_shingles", F.size("differences").alias("d"),
        F.posexplode(F.slice(ordered, 1, reach)).alias("at", "shingle"))
    x, y = keyed.filter("outside").alias("x"), keyed.alias("y")
    common = F.least(F.col("x.d") - F.col("x.at"), F.col("y.d") - F.col("y.at"))
    enough = 2 * (100 + pct) * common >= (100 + pct) * (F.col("x.d") + F.col("y.d")) \
        - (100 - pct) * (F.col("x.n_shingles") + F.col("y.n_shingles"))
    met = x.join(y, (F.col("x.pivot") == F.col("y.pivot")) & (F.col("x.shingle") == F.col("y.shingle"))
                 & (F.col("x.component") != F.col("y.component")) & enough)
    return met.select(F.least("x.member", "y.member").alias("a"), F.greatest("x.member", "y.member").alias("b")).distinct()


def near_duplicates(docs: DataFrame, similarity_pct: int = SIMILARITY_PCT) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``.

    Two documents are linked if their shingle sets have at least ``similarity_pct`` percent in common, and a component
    is all that links reach; its id is the smallest ``doc_id`` in it, and that document is kept. A text without words
    (or null) is linked with nothing. A row with a null id is linked with nothing and kept. Rows that repeat an id
    share its component if their sets are equal or similar. Other columns are ignored.
    """
    bands, rows = banding(similarity_pct)
    kind = dict(docs.dtypes)["doc_id"]
    sketches = stage(docs.select("doc_id", "text").mapInArrow(
        _sketch, f"doc_id {kind}, n_shingles bigint, code bigint, check bigint, minima array<int>, shingles array<int>"),
        "sketches")
    known = sketches.filter("code is not null and doc_id is not null")
    classes = stage(known.groupBy("code", "check").agg(F.min("doc_id").alias("first")), "classes")
    firsts = known.select("code", "check", "doc_id", "minima").join(
        classes.withColumnRenamed("first", "doc_id"), ["code", "check", "doc_id"], "left_semi")

    band = F.explode(F.transform(F.sequence(F.lit(0), F.lit(bands - 1)), lambda b: F.xxhash64(
        b, *[F.get("minima", b * rows + k) for k in range(rows)])))
    members = firsts.select(F.col("doc_id").alias("member"), band.alias("bucket")).distinct()
    sizes = members.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1")
    buckets = stage(members.join(sizes, "bucket"), "buckets")
    met = buckets.groupBy("member").agg(F.sum("n").alias("met"))
    pivots = buckets.join(met, "member").groupBy("bucket").agg(F.max_by("member", F.struct("met", "member")).alias("pivot"))
    groups = stage(buckets.join(pivots, "bucket").filter("member <> pivot").select("pivot", "member").distinct(), "groups")
    # Only sets of documents that have a candidate go further. Storing their ids first lets Spark know their size, and
    # send them to the sets instead of moving all sets while they are few.
    paired = stage(met.select(F.col("member").alias("doc_id")), "paired")
    sets = stage(known.select("doc_id", "n_shingles", "minima", "shingles").join(paired, "doc_id", "left_semi"), "sets")

    components = connected_components(_confirm(groups.toDF("a", "b"), sets, similarity_pct))
    more = stage(_confirm(_apart(groups, components, sets, similarity_pct), sets, similarity_pct), "more")
    if not more.isEmpty():
        # Components stand for all links found before, so only new links are reduced.
        components = connected_components(components.toDF("a", "b").union(more))

    reached = classes.join(components.withColumnRenamed("node", "first"), "first", "left").select(
        "code", "check", F.coalesce("component", "first").alias("component_id"))
    found = sketches.select("doc_id", "n_shingles", "code", "check").join(reached, ["code", "check"], "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"),
                        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def remove_duplicates(docs: DataFrame, similarity_pct: int = SIMILARITY_PCT) -> DataFrame:
    """``docs`` with one document of each component, all columns as they are.

    Of rows that repeat both id and text one stays. The texts themselves are moved only if the ids to drop are too
    many to be sent to every task.
    """
    dropped = stage(near_duplicates(docs, similarity_pct).filter("not kept").select("doc_id").distinct(), "dropped")
    repeated = stage(docs.filter("doc_id is not null").groupBy("doc_id").count().filter("count > 1").select("doc_id"), "repeated")
    left = docs.join(dropped, "doc_id", "left_anti")
    if repeated.isEmpty():
        return left
    once = left.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return left.join(repeated, "doc_id", "left_anti").unionByName(once)


def duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate component of every document."""
    return near_duplicates(spark.read.parquet(table_path(source_dir, "documents")))
