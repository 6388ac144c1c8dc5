"""The daily refresh: new deliveries to bronze, a bronze quality report, then every silver table.

Every step is restartable: conversions overwrite their own ``file_id`` partitions, the ledger is updated
only after a conversion is stored, and profile and silver tables are replaced whole. A run stopped part-way
and started again ends with the same tables and ledger as an uninterrupted run; a run with no new delivery
converts nothing and rebuilds identical tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators.contract import Contract
from ledgerlake.operators.profiling import union_all
from ledgerlake.pensions.datasets import DATASETS, load_contracts
from ledgerlake.plans.landing import Landing, bronze_lines, listed_sheets, run_landing
from ledgerlake.plans.quality import run_profile, store_column_stats
from ledgerlake.plans.silver import build_silver, write_silver
from ledgerlake.session import run_concurrently, warehouse_root


def run_refresh(spark: SparkSession, source_dir: str, warehouse: str) -> DataFrame:
    landing = Landing(warehouse)
    run_landing(spark, source_dir, landing)
    sheets = listed_sheets(spark, source_dir)
    bronze = dict(zip(DATASETS, run_concurrently(
        [lambda n=n: bronze_lines(spark, source_dir, landing, n, sheets) for n in DATASETS], max_workers=8)))

    tables: dict[str, DataFrame] = {}
    for name, ds in DATASETS.items():
        df = bronze[name]
        tables[ds.bronze_table] = df if ds.bronze_table not in tables else \
            tables[ds.bronze_table].unionByName(df, allowMissingColumns=True)
    contracts = load_contracts(spark, source_dir)
    contract = {name: contracts.get(name, Contract(name)) for name in DATASETS}
    # A table that feeds one dataset has just that dataset's rows, so its column statistics settle the silver types as well.
    alone = {ds.bronze_table: name for name, ds in DATASETS.items() if ds.sheet is None}
    stats = store_column_stats(spark, tables, {t: set(contract[n].of_kind("int")) for t, n in alone.items()}, warehouse)
    run_profile(spark, tables, warehouse, stats)

    known: dict[str, dict[str, Row]] = {name: {} for name in DATASETS}
    for r in stats.where(F.col("table_name").isin(*alone)).collect():
        known[alone[r["table_name"]]][r["column_name"]] = r
    run_concurrently([
        lambda name=name: write_silver(build_silver(bronze[name], contract[name], known[name]), warehouse)
        for name in DATASETS
    ])
    return union_all([
        spark.read.parquet(f"{warehouse}/silver/{name}").agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("dataset"), "rows")
        for name in DATASETS
    ])


def daily_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """One daily run into the run's warehouse; returns each dataset's bronze row count after ingestion."""
    return run_refresh(spark, source_dir, warehouse_root(spark))
