"""Data-quality jobs over the bronze tables: shape, inferred types, nulls, duplicates, empty columns.

Tables are profiled as their CSV would read: ``file_id`` (added at conversion) is left out and the 19
missing tokens are null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.functions.text import csv_missing_to_null
from ledgerlake.operators.contract import csv_scan
from ledgerlake.operators.profiling import (
    column_stats, duplicate_row_count, profile_empty_columns, profile_null_pct, profile_shape, profile_table, profile_types,
    union_all,
)
from ledgerlake.pensions.datasets import BRONZE_TABLES, read_table
from ledgerlake.session import warehouse_root
from ledgerlake.sources.files import write_parquet


def as_read(df: DataFrame) -> DataFrame:
    """A bronze table as its CSV reads: without ``file_id``, missing tokens null."""
    return csv_scan(df.drop("file_id"))


def bronze_as_read(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return as_read(read_table(spark, source_dir, table))


def bronze_shapes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and columns of every bronze table."""
    return union_all([profile_shape(bronze_as_read(spark, source_dir, t), t) for t in BRONZE_TABLES])


def finance_column_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type a default CSV read would infer for each column of the finance panel."""
    return profile_types(bronze_as_read(spark, source_dir, "finance_full_raw"))


def finance_null_pct(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null percentage of each finance-panel column that has nulls, highest first."""
    return profile_null_pct(bronze_as_read(spark, source_dir, "finance_full_raw"))


def finance_duplicate_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Surplus copies of whole rows in the finance panel; missing tokens equal nulls."""
    return duplicate_row_count(bronze_as_read(spark, source_dir, "finance_full_raw"))


def empty_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Entirely empty columns of the finance panel and the liability sheet."""
    return union_all([profile_empty_columns(bronze_as_read(spark, source_dir, t), t)
                      for t in ("finance_full_raw", "unfunded_liabilities_raw")])


def store_column_stats(spark: SparkSession, tables: dict[str, DataFrame], int_columns: dict[str, set[str]], warehouse: str) -> DataFrame:
    """Column statistics of the given bronze tables, stored for the profile and for typing; ``int_columns`` are by table."""
    stats = [column_stats(df.drop("file_id"), name, csv_missing_to_null, int_columns.get(name, ())) for name, df in tables.items()]
    return spark.read.parquet(write_parquet(union_all(stats), f"{warehouse}/staging/column_stats"))


def profile_tables(tables: dict[str, DataFrame], stats: DataFrame | None = None) -> DataFrame:
    """The combined report: one row per table and column."""
    return union_all([profile_table(df.drop("file_id"), name, csv_missing_to_null, stats) for name, df in tables.items()])


def run_profile(spark: SparkSession, tables: dict[str, DataFrame], warehouse: str, stats: DataFrame | None = None) -> DataFrame:
    """Profile the given bronze tables and store the report; findings never fail the run.

    With ``stats`` from :func:`store_column_stats`, the tables are only read for their duplicates.
    """
    path = write_parquet(profile_tables(tables, stats), f"{warehouse}/reports/bronze_profile")
    return spark.read.parquet(path)


def profile_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality report over every delivered bronze table, stored in the run's warehouse."""
    tables = {t: read_table(spark, source_dir, t) for t in BRONZE_TABLES}
    return run_profile(spark, tables, warehouse_root(spark))
