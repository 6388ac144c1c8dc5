"""Pairs of owners whose names are nearly alike, by a set-similarity join with prefix filtering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.text import WHITE_SPACE, col

PIECE = 3
FINGERPRINT_WORDS = 4
SHARES = 8


def plain_name(c: str | Column) -> Column:
    """Lower case, each run of white space one space, none at the ends."""
    return F.btrim(F.regexp_replace(F.lower(col(c)), f"[{WHITE_SPACE}]+", " "))


def name_pieces(name: str) -> Column:
    """Distinct runs of ``PIECE`` successive characters; a shorter name is its own single piece."""
    runs = F.transform(F.sequence(F.lit(1), F.length(name) - PIECE + 1), lambda at: F.substring(F.col(name), at, F.lit(PIECE)))
    return F.when(F.length(name) < PIECE, F.array(name)).otherwise(F.array_distinct(runs))


def fingerprint(piece: str) -> list[Column]:
    """Aggregates that make ``FINGERPRINT_WORDS`` longs of a set of pieces; each piece turns one of their bits over.

    Pieces that two sets share turn the same bits, so the fingerprints differ in no more bits than the sets do in pieces.
    """
    bit = F.pmod(F.xxhash64(piece), F.lit(64 * FINGERPRINT_WORDS)).cast("int")
    turned = lambda word: F.when(F.floor(bit / 64) == word, F.call_function("shiftleft", F.lit(1).cast("long"), bit % 64)).otherwise(F.lit(0).cast("long"))
    return [F.bit_xor(turned(word)).alias(f"bits{word}") for word in range(FINGERPRINT_WORDS)]


def similar_names(names: DataFrame, threshold: float) -> DataFrame:
    """``one``, ``other`` and ``similarity`` of all pairs of distinct names that share enough of their pieces.

    ``names`` has a ``name`` column without repeats. Two sets that are similar enough share one of their rarest pieces,
    so only those are joined, and common pieces never meet. Names that meet are first compared by their fingerprints,
    which can't miss a similar pair, so that few pairs are left whose pieces have to be compared. A name is also paired
    with itself.
    """
    # Few bytes mean much work here, so rows are dealt over all partitions whatever their size.
    partitions = int(names.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = names.repartition(partitions, "name")
    # Exploding a column that holds the pieces would let Spark make them twice, for every row that the names come from.
    pieces = dealt.select("name", F.explode(name_pieces("name")).alias("piece")).repartition(partitions, "piece")
    common = pieces.groupBy("piece").agg(F.count("*").alias("n"))
    needed = F.ceil(F.col("size") * F.lit(threshold) - 1e-9)
    words = [f"bits{word}" for word in range(FINGERPRINT_WORDS)]
    rare = pieces.join(common, "piece").groupBy("name").agg(
        F.count("*").alias("size"), F.sort_array(F.collect_list(F.struct("n", "piece"))).alias("ranked"), *fingerprint("piece")).select(
        "name", "size", *words, F.explode(F.slice("ranked.piece", F.lit(1), (F.col("size") - needed + 1).cast("int"))).alias("piece"))
    # The names of one piece are split into shares, each of which meets all of them, so that no piece is left to one task.
    a = rare.withColumn("share", F.pmod(F.xxhash64("name"), F.lit(SHARES))).repartition(partitions, "piece", "share").alias("a")
    b = rare.withColumn("share", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SHARES - 1).cast("long")))).repartition(
        partitions, "piece", "share").alias("b")
    in_size = F.least("a.size", "b.size") >= F.greatest("a.size", "b.size") * threshold - 1e-9
    differing = sum(F.bit_count(F.col(f"a.{word}").bitwiseXOR(F.col(f"b.{word}"))) for word in words)
    # Of all pieces of two similar sets, counted in each, this share at most is in one set only.
    alike = differing <= (F.col("a.size") + F.col("b.size")) * ((1 - threshold) / (1 + threshold)) + 1e-9
    same_piece = (F.col("a.piece") == F.col("b.piece")) & (F.col("a.share") == F.col("b.share"))
    met = a.join(b, same_piece & in_size & alike & (F.col("a.name") < F.col("b.name"))).select(
        F.col("a.name").alias("one"), F.col("b.name").alias("other")).distinct()
    held = lambda name: dealt.select(F.col("name").alias(name), name_pieces("name").alias(name + "_pieces"))
    shared = F.size(F.array_intersect("one_pieces", "other_pieces"))
    pairs = met.join(held("one"), "one").join(held("other"), "other").withColumn(
        "similarity", shared / (F.size("one_pieces") + F.size("other_pieces") - shared)).where(F.col("similarity") >= threshold)
    return pairs.select("one", "other", "similarity").union(names.select("name", "name", F.lit(1.0)))


def match_names(owners: DataFrame, threshold: float) -> DataFrame:
    """``owner_a < owner_b`` with their most similar names, for all pairs that reach the threshold.

    ``owners`` has ``owner`` and ``name``, one row for each name of an owner; nulls and empty names don't count.
    """
    named = owners.select("owner", plain_name("name").alias("name")).where("owner is not null and name <> ''").distinct()
    pairs = similar_names(named.select("name").distinct(), threshold)
    of = lambda side: named.select(F.col("owner").alias(side + "_owner"), F.col("name").alias(side))
    met = pairs.join(of("one"), "one").join(of("other"), "other").where("one_owner <> other_owner")
    turned = F.col("one_owner") > F.col("other_owner")
    pick = lambda a, b: F.when(turned, F.col(b)).otherwise(F.col(a))
    return met.groupBy(pick("one_owner", "other_owner").alias("owner_a"), pick("other_owner", "one_owner").alias("owner_b")).agg(
        F.max(F.struct("similarity", pick("one", "other").alias("name_a"), pick("other", "one").alias("name_b"))).alias("best")).select(
        "owner_a", "owner_b", "best.similarity", "best.name_a", "best.name_b")
