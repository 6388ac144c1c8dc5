"""Data-quality profiles of text tables, returned as DataFrames.

A full profile of a table takes two scans: one fused aggregate (row count, per-column null counts and
type-inference tests) and one whole-row grouping for duplicates. Both aggregate partially on the map side,
so a value repeated across a third of the table costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.text import col
from ledgerlake.operators.contract import count_misfits, inferred_type, inferred_type_tests, text_type
from ledgerlake.operators.dedupe import line_hashes

PROFILE_SCHEMA = (
    "table_name string, column_name string, rows bigint, columns bigint, inferred_type string, "
    "nulls bigint, misfits bigint"
)


def column_stats(df: DataFrame, table_name: str, read: Callable[[Column], Column] | None = None,
                 int_columns: Collection[str] = ()) -> DataFrame:
    """One row per column: table_name, column_name, rows, columns, inferred_type, nulls, misfits.

    ``misfits`` are the numbers of an ``int_columns`` column that are not whole 64-bit integers; it is 0 for other columns.

    One pass: the table is read in long form (column, value) and aggregated per column; every row gives
    each column one cell, so a column's cell count is the table's row count. A table without rows still
    reports every column (with zero rows). ``read`` is applied to each cell first, by one expression for all columns.
    """
    cols = df.columns
    if not cols:
        return df.sparkSession.createDataFrame([], PROFILE_SCHEMA)
    cells = df.select(F.posexplode(F.array(*map(col, cols))).alias("place", "value"))
    if read is not None:
        cells = cells.select("place", read(F.col("value")).alias("value"))
    a, n, b = inferred_type_tests("type")
    is_int = F.col("place").isin([k for k, c in enumerate(cols) if c in int_columns])
    cells = cells.select("place", F.when(is_int, F.col("value")).alias("number"), text_type("value").alias("type"))
    per_column = cells.groupBy("place").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("type").isNull()).alias("nulls"),
        a.alias("a"), n.alias("n"), b.alias("b"), count_misfits("number", "type").alias("misfits"))
    names = df.sparkSession.createDataFrame(list(enumerate(cols)), "place int, column_name string")
    return names.join(per_column, "place", "left").select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.lit(len(cols)).cast("bigint").alias("columns"),
        inferred_type(F.col("a"), F.col("n"), F.col("b")).alias("inferred_type"),
        F.coalesce(F.col("nulls"), F.lit(0)).cast("bigint").alias("nulls"),
        F.coalesce(F.col("misfits"), F.lit(0)).cast("bigint").alias("misfits"),
    )


def profile_shape(df: DataFrame, table_name: str) -> DataFrame:
    """Row and column count of a table."""
    return df.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(table_name).alias("table_name"), "rows", F.lit(len(df.columns)).cast("bigint").alias("columns"))


def profile_types(df: DataFrame) -> DataFrame:
    """Type a default CSV read would infer for each column."""
    return column_stats(df, "").select("column_name", "inferred_type")


def profile_null_pct(df: DataFrame) -> DataFrame:
    """Percent of nulls per column, only columns with nulls, highest first (none for an empty table)."""
    stats = column_stats(df, "")
    return (
        stats.where((F.col("nulls") > 0) & (F.col("rows") > 0))
        .select("column_name", (F.col("nulls") * F.lit(100.0) / F.col("rows")).alias("null_pct"))
        .orderBy(F.col("null_pct").desc(), F.col("column_name"))
    )


def profile_empty_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Columns holding no value at all; every column of a table without rows."""
    stats = column_stats(df, table_name)
    return stats.where(F.col("nulls") == F.col("rows")).select("table_name", "column_name")


def duplicate_row_count(df: DataFrame, read: Callable[[Column], Column] | None = None) -> DataFrame:
    """One row: surplus copies of whole rows (three equal rows count 2; nulls equal nulls).

    Hashes stand for whole rows. Grouping by them aggregates partially before the shuffle, so heavy repetition shrinks
    early. ``read`` is applied to each value first.
    """
    counts = df.select(*line_hashes(df, read=read)).groupBy("hash 1", "hash 2").count()
    return counts.agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"))


def profile_table(df: DataFrame, table_name: str, read: Callable[[Column], Column] | None = None,
                  stats: DataFrame | None = None) -> DataFrame:
    """The full report for one table: shape, type, null percent, emptiness and duplicate count per column.

    ``stats`` are the stored :func:`column_stats` of several tables, this one among them.
    """
    stats = column_stats(df, table_name, read) if stats is None else stats.where(F.col("table_name") == table_name)
    dups = duplicate_row_count(df, read)
    return stats.crossJoin(dups).select(
        "table_name",
        "column_name",
        "rows",
        "columns",
        "duplicate_rows",
        "inferred_type",
        F.when(F.col("rows") > 0, F.col("nulls") * F.lit(100.0) / F.col("rows")).alias("null_pct"),
        (F.col("nulls") == F.col("rows")).alias("is_empty"),
    )


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)
