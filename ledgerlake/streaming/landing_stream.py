"""Workbook listings as a stream: each new delivery is converted to bronze exactly once.

Listings arrive as Parquet files, ``landing_files*.parquet`` (each a file or a folder). The stream reads them with a
checkpoint, so a restart resumes after the last committed micro-batch, and hands each micro-batch to the same
conversion as the batch job. A micro-batch may run again after a failure; that changes nothing, because

* before the first batch the ledger gets every delivery that bronze already holds;
* deliveries that the ledger has as converted are skipped, however often they are listed again;
* conversions, and their rows in the report, overwrite only the partitions of their own ``file_id``, so a batch that
  finds nothing left to do removes nothing;
* the ledger is appended after the conversion and its report are stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.pensions.datasets import read_table
from ledgerlake.plans.landing import REPORT_SCHEMA, Landing, convert_listed, open_ledger
from ledgerlake.session import is_missing_path, warehouse_root


def listing_stream(spark: SparkSession, pattern: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """Streaming read of the listing files or folders whose path matches ``pattern``."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(pattern)


def run_landing_stream(spark: SparkSession, source_dir: str, landing: Landing, checkpoint: str) -> DataFrame:
    """Process every listing available now, then stop; returns all conversions the stream has made."""
    results = f"{landing.warehouse}/reports/stream_conversions"
    sheet_rows = read_table(spark, source_dir, "sheet_rows")
    manifest = read_table(spark, source_dir, "sheet_manifest")
    schema = read_table(spark, source_dir, "landing_files").schema
    open_ledger(spark, source_dir, landing)

    def micro_batch(batch: DataFrame, batch_id: int) -> None:
        def store(report: DataFrame) -> None:
            report.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("file_id").parquet(results)

        convert_listed(batch.sparkSession, batch, sheet_rows, manifest, landing, f"stream/batch_id={batch_id}", store)

    query = (listing_stream(spark, f"{source_dir.rstrip('/')}/landing_files*.parquet", schema).writeStream
             .foreachBatch(micro_batch)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    try:
        return spark.read.schema(REPORT_SCHEMA).parquet(results).select(*[c.split()[0] for c in REPORT_SCHEMA.split(", ")])
    except Exception as error:
        if is_missing_path(error):
            return spark.createDataFrame([], REPORT_SCHEMA)
        raise


def landing_stream_to_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the listing stream to completion in the run's warehouse; returns one row per converted sheet."""
    warehouse = warehouse_root(spark)
    return run_landing_stream(spark, source_dir, Landing(warehouse), f"{warehouse}/checkpoints/landing_stream")
