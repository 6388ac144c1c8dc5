"""Serving load: publish the gold tables in the Spark SQL catalog so analysts query them with ``spark.sql``.

The tables stay where the gold jobs wrote them; the catalog only records their locations, so loading is
cheap and repeatable (an existing entry is replaced).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators.profiling import union_all
from ledgerlake.pensions import gold
from ledgerlake.plans.gold import run_benefit_gold, run_finance_gold
from ledgerlake.plans.silver import full_build, write_silver
from ledgerlake.session import run_concurrently, warehouse_root

SERVING_DATABASE = "pension_gold"


def publish(spark: SparkSession, warehouse: str, tables: list[str], database: str = SERVING_DATABASE) -> DataFrame:
    """Register each gold table of ``warehouse`` in ``database``; returns table name and row count."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{warehouse}/catalog/{database}'")
    out = []
    for name in tables:
        qualified = f"`{database}`.`{name}`"
        spark.sql(f"DROP TABLE IF EXISTS {qualified}")
        spark.sql(f"CREATE TABLE {qualified} USING parquet LOCATION '{warehouse}/gold/{name}'")
        if name in gold.FACTS:
            spark.sql(f"ALTER TABLE {qualified} RECOVER PARTITIONS")
        out.append(spark.table(qualified).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(f"{database}.{name}").alias("table_name"), "rows"))
    return union_all(out)


def serving_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the finance and benefit gold tables and publish them for analysts."""
    warehouse = warehouse_root(spark)

    def finance_layer():
        finance = spark.read.parquet(write_silver(full_build(spark, source_dir, "finance_full", warehouse), warehouse))
        return run_finance_gold(spark, finance, warehouse)

    def benefit_layer():
        benefits = spark.read.parquet(
            write_silver(full_build(spark, source_dir, "benefits_benefit_general", warehouse), warehouse))
        return run_benefit_gold(spark, benefits, warehouse)

    run_concurrently([finance_layer, benefit_layer])
    tables = ["dim_actuarial_firm", *gold.FINANCE_FULL_FACTS, "dim_plan_features", "dim_plan_multipliers"]
    return publish(spark, warehouse, tables)
