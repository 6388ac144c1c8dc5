"""Every reported version of a panel's lines, with the period in which it was the valid one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.text import col
from ledgerlake.operators.dedupe import line_hashes


def line_versions(lines: DataFrame, dates: DataFrame, grain: list[str] | tuple[str, ...]) -> DataFrame:
    """``lines`` of each file that started a version of their grain, with ``valid_from`` and ``valid_to``.

    ``dates`` has ``file_id`` and ``modified_at``; a file without a date is older than all others, and its versions have no
    ``valid_from``. A file replaces all earlier lines of each grain it holds. Of files with equal dates only the largest
    ``file_id`` counts for a grain. A file that brings a grain's lines unchanged starts no version. Exact copies count once,
    and lines with a null in the grain are left out. ``valid_to`` is null for the latest version.

    Files are compared by a digest of a grain's lines that Spark sums inside each task, so no grain has to be gathered.
    """
    grain = list(grain)
    kept = lines.dropna(subset=grain)
    hashes = line_hashes(lines, [c for c in lines.columns if c != "file_id"])
    hashed = kept.select(*map(col, grain), "file_id", *hashes).distinct()
    digest = lambda seed: F.sum(col(f"hash {seed}").cast("decimal(20,0)"))
    held = hashed.groupBy(*map(col, grain), "file_id").agg(F.struct(F.count("*"), digest(1), digest(2)).alias("lines"))
    dated = held.join(dates.groupBy("file_id").agg(F.max("modified_at").alias("valid_from")), "file_id", "left")
    last = dated.groupBy(*map(col, grain), "valid_from").agg(F.max_by(F.struct("file_id", "lines"), "file_id").alias("last"))
    in_time = Window.partitionBy(*map(col, grain)).orderBy(F.asc_nulls_first("valid_from"))
    started = last.select(*map(col, grain), "valid_from", "last.*").withColumn("before", F.lag("lines").over(in_time)).where(
        ~F.col("lines").eqNullSafe(F.col("before")))
    versions = started.select(*map(col, grain), "file_id", "valid_from", F.lead("valid_from").over(in_time).alias("valid_to"))
    return kept.join(versions, [*grain, "file_id"]).select(*map(col, lines.columns), "valid_from", "valid_to").distinct()


def valid_at(history: DataFrame, moment) -> DataFrame:
    """Lines of a history as they stood at ``moment``, without their period."""
    begun = F.col("valid_from").isNull() | (F.col("valid_from") <= F.lit(moment))
    return history.where(begun & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(moment)))).drop("valid_from", "valid_to")
