"""Diagnostics over bronze and silver tables: flag tokens, grain checks, conformance and date spellings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.dates import coerce_timestamp, date_spelling
from ledgerlake.functions.flags import coerce_flag, flag_token, is_unknown_flag
from ledgerlake.functions.numbers import BARE_NUMBER, parse_number
from ledgerlake.functions.text import col, csv_missing_to_null, null_sentinels
from ledgerlake.operators.contract import KINDS, Contract

MAX_REPORTED_TOKENS = 10
"""Unknown flag tokens reported per column: the smallest ones in code-point order."""


def unexpected_flag_tokens(df: DataFrame, flag_columns: list[str], per_column: int = MAX_REPORTED_TOKENS) -> DataFrame:
    """Flag tokens that mean neither yes, no nor missing: column_name, token, occurrences.

    Counting per (column, token) aggregates map-side first; the per-column limit is a top-k window that
    Spark evaluates partially before its shuffle.
    """
    cols = [c for c in flag_columns if c in df.columns]
    if not cols:
        return df.sparkSession.createDataFrame([], "column_name string, token string, occurrences bigint")
    cells = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), col(c).alias("value")) for c in cols
    ])).alias("cell")).select("cell.column_name", "cell.value")
    counts = (
        cells.where(is_unknown_flag("value"))
        .groupBy("column_name", flag_token("value").alias("token"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )
    w = Window.partitionBy("column_name").orderBy("token")
    return counts.withColumn("n", F.row_number().over(w)).where(F.col("n") <= per_column).drop("n")


def grain_violations(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key groups (nulls forming their own group) holding more than one row, with their row count."""
    return df.groupBy(*keys).count().where(F.col("count") > 1)


CONFORMANCE_SCHEMA = ("dataset string, column_name string, kind string, cells bigint, nulls bigint, "
                      "missing_tokens bigint, rejected bigint")


def coerces_to_null(cleaned: Column, kind: Column, after_int: Column) -> Column:
    """Whether the coercion of ``kind`` loses a cleaned value; ``after_int`` marks flags of a column that is int-kind as well."""
    d = parse_number(cleaned)
    return (
        F.when(kind.isin("float", "int"), d.isNull())
        # The flag pass of an int-and-flag column reads the int pass's result: only a parsed 0 or 1 survives.
        .when(after_int, ~d.isin(0.0, 1.0) | d.isNull())
        .when(kind == "boolean", coerce_flag(cleaned).isNull())
        .otherwise(coerce_timestamp(cleaned).isNull())
    )


def conformance_counts(tables: list[tuple[DataFrame, Contract]]) -> DataFrame:
    """Per dataset, declared column and kind: cells, nulls after CSV reading, missing-token cells, rejected cells.

    Each ``DataFrame`` is raw bronze text. Rejected cells are non-missing text that the kind's coercion
    turns into null; a column declared both int and boolean is judged as a flag after its int pass. The
    cells of every table are stacked in long form and counted by one aggregate. Most cells are plain numbers
    in columns of numbers; one pattern match settles those, and only the others are cleaned and coerced.
    """
    declared, parts = [], []
    for df, contract in tables:
        found = [(contract.dataset, c, kind) for kind in KINDS for c in contract.of_kind(kind) if c in df.columns]
        if found:
            cells = df.select(F.posexplode(F.array(*[col(c) for _, c, _ in found])).alias("place", "value"))
            parts.append(cells.withColumn("place", F.col("place") + len(declared)))
            declared += [(*f, f[2] == "boolean" and "int" in contract.kinds_of(f[1])) for f in found]
    if not parts:
        return tables[0][0].sparkSession.createDataFrame([], CONFORMANCE_SCHEMA) if tables else None
    kind, after_int = (F.array(*[F.lit(d[k]) for d in declared])[F.col("place")] for k in (2, 3))
    is_number = kind.isin("float", "int") & F.col("value").rlike(BARE_NUMBER)
    cells = (
        reduce(DataFrame.unionByName, parts)
        .withColumn("plain", F.coalesce(is_number, F.lit(False)))
        .withColumn("read", F.when(~F.col("plain"), csv_missing_to_null("value")))
        .withColumn("cleaned", null_sentinels("read"))
    )
    read, cleaned = F.col("read"), F.col("cleaned")
    counts = cells.groupBy("place").agg(
        F.count(F.lit(1)).alias("cells"),
        F.count_if(~F.col("plain") & read.isNull()).alias("nulls"),
        F.count_if(read.isNotNull() & cleaned.isNull()).alias("missing_tokens"),
        F.count_if(cleaned.isNotNull() & coerces_to_null(cleaned, kind, after_int)).alias("rejected"),
    )
    # Columns of a table without rows have no cells, but they are reported too.
    names = F.array(*[F.struct(F.lit(d).alias("dataset"), F.lit(c).alias("column_name"), F.lit(k).alias("kind")) for d, c, k, _ in declared])
    keys = parts[0].sparkSession.range(1).select(F.posexplode(names).alias("place", "name")).select("place", "name.*")
    return keys.join(counts, "place", "left").na.fill(0).select(
        "dataset", "column_name", "kind", "cells", "nulls", "missing_tokens", "rejected")


def date_format_mix(df: DataFrame, date_columns: list[str]) -> DataFrame:
    """Count of each date spelling per date column (after cleaning missing-value spellings)."""
    cols = [c for c in date_columns if c in df.columns]
    cells = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), date_spelling(null_sentinels(c)).alias("format")) for c in cols
    ])).alias("cell")).select("cell.*")
    return cells.groupBy("column_name", "format").agg(F.count(F.lit(1)).alias("values"))


__all__ = ["coerces_to_null", "conformance_counts", "date_format_mix", "grain_violations", "unexpected_flag_tokens"]
