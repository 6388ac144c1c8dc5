"""CSV and Parquet sinks and scans with the conventions of the bronze, silver and gold layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledgerlake.functions.text import col
from ledgerlake.operators.contract import csv_scan, truncate_timestamps

# Options shared by the CSV writer and reader: RFC 4180 quote doubling, values kept byte for byte
# (no trimming), and quoted newlines allowed inside values.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str, partition_by: list[str] | None = None, dynamic: bool = False) -> str:
    """Write a headed CSV table, replacing earlier output (only the written partitions when ``dynamic``).

    Nulls are written as empty fields; each task writes its own part so the write stays parallel.
    """
    w = df.write.mode("overwrite").options(**CSV_OPTIONS)
    if partition_by:
        w = w.partitionBy(*partition_by)
        if dynamic:
            w = w.option("partitionOverwriteMode", "dynamic")
    w.csv(path)
    return path


def read_csv(spark: SparkSession, path: str, columns: list[str], multiline: bool = True,
             missing_tokens: bool = True) -> DataFrame:
    """Read a headed CSV table written by :func:`write_csv` as text, the 19 missing tokens becoming null.

    Without ``missing_tokens`` only empty fields are null.

    ``multiline`` allows newlines inside quoted values; such files cannot be split, so parallelism comes from
    the number of parts.
    """
    schema = StructType([StructField(c, StringType()) for c in columns])
    df = (spark.read.options(**CSV_OPTIONS).option("multiLine", str(multiline).lower())
          .option("enforceSchema", "true").schema(schema).csv(path))
    return csv_scan(df) if missing_tokens else df


def write_parquet(df: DataFrame, path: str, truncate_millis: bool = True) -> str:
    """Replace the Parquet table at ``path``; zone-less timestamps are truncated to milliseconds first."""
    (truncate_timestamps(df) if truncate_millis else df).write.mode("overwrite").parquet(path)
    return path


def write_partitioned(df: DataFrame, path: str, column: str = "year") -> str:
    """Replace every partition of a table laid out by ``column`` (static overwrite; null values kept).

    The rebalance hint lets adaptive execution size the output files per partition value, so one busy year
    is split over several files instead of one task.
    """
    (df.hint("rebalance", column).write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy(column).parquet(path))
    return path


def read_partitioned(spark: SparkSession, path: str, like: DataFrame | StructType, where=None) -> DataFrame:
    """Read a table written by :func:`write_partitioned` with its original schema and column order.

    ``where`` (a Column on the partition column) prunes partitions at listing time.
    """
    schema = like if isinstance(like, StructType) else like.schema
    df = spark.read.schema(schema).parquet(path)
    if where is not None:
        df = df.where(where)
    return df.select(*[col(f.name) for f in schema.fields])


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def row_count(spark: SparkSession, path: str, name: str, label: str = "table_name") -> DataFrame:
    """One-row DataFrame: ``name`` and the row count of the Parquet table at ``path``."""
    return spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(name).alias(label), "rows")
