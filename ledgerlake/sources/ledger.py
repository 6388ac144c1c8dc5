"""The ingestion ledger: which deliveries have been converted, so reruns and retries do no repeated work.

A delivery is identified by ``(path, modified_at, size_bytes)``: a changed file re-delivered under an old
name is new, and one delivery listed twice is one delivery. Source files are never moved; the ledger is an
append-only table of delivery keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.session import is_missing_path

DELIVERY_KEY = ["path", "modified_at", "size_bytes"]
LEDGER_SCHEMA = "path string, modified_at timestamp, size_bytes bigint, file_id bigint, converted boolean"


def ledger_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.schema(LEDGER_SCHEMA).parquet(path)
        return True
    except Exception as error:
        if is_missing_path(error):
            return False
        raise


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The ledger at ``path`` (empty when nothing was recorded yet)."""
    if ledger_exists(spark, path):
        return spark.read.schema(LEDGER_SCHEMA).parquet(path)
    return spark.createDataFrame([], LEDGER_SCHEMA)


def ingested_keys(listings: DataFrame, bronze_file_ids: list[DataFrame]) -> DataFrame:
    """Deliveries that some bronze row names by its ``file_id``: one row per key, with the smallest such id."""
    ids = reduce(lambda a, b: a.unionByName(b), [df.select("file_id") for df in bronze_file_ids]).distinct()
    return listings.join(ids, "file_id", "left_semi").groupBy(*DELIVERY_KEY).agg(F.min("file_id").alias("file_id"))


def pending_deliveries(listings: DataFrame, ingested: DataFrame) -> DataFrame:
    """Deliveries not yet ingested: one row per key, with the smallest ``file_id`` listing it."""
    fresh = listings.join(ingested, DELIVERY_KEY, "left_anti")
    return fresh.groupBy(*DELIVERY_KEY).agg(F.min("file_id").alias("file_id"))


def append_to_ledger(deliveries: DataFrame, path: str, converted: bool) -> None:
    """Record deliveries, ``converted`` or only seen. A key may be recorded again: readers ask whether it is there."""
    deliveries.select(*DELIVERY_KEY, "file_id", F.lit(converted).alias("converted")).write.mode("append").parquet(path)
