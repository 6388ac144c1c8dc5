"""Silver to gold: the dimensions and year-partitioned facts, and the two gold jobs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.features import (
    max_employee_contribution_pct, plan_type_normalized, risk_score, vesting_category,
)
from ledgerlake.operators.dedupe import dedupe_by_key, distinct_values, head_rows
from ledgerlake.operators.diagnostics import grain_violations
from ledgerlake.operators.profiling import union_all
from ledgerlake.operators.contract import csv_scan
from ledgerlake.pensions import gold
from ledgerlake.pensions.datasets import BENEFIT_GENERAL_SUMMARY, FINANCE_GRAIN, dataset, summary
from ledgerlake.plans.silver import full_build, has_silver, silver, write_silver
from ledgerlake.session import run_concurrently, warehouse_root
from ledgerlake.sources.files import read_partitioned, row_count, write_parquet, write_partitioned

log = logging.getLogger(__name__)

BENEFIT_SUMMARY_WITH_FEATURES = ("plan_type_normalized", "max_employee_contribution_pct", "vesting_category",
                                 "risk_score")


def write_fact(spark: SparkSession, fact: DataFrame, path: str) -> DataFrame:
    """Write a fact laid out by year, replacing every year, and return it read back in its own column order."""
    write_partitioned(fact, path, "year")
    return read_partitioned(spark, path, fact)


def _fact_job(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    spec = gold.FACTS[name]
    source = silver(spark, source_dir, spec.dataset, columns=list(spec.columns))
    return write_fact(spark, spec.project(source), f"{warehouse_root(spark)}/gold/{name}")


def fact_funding_status(spark: SparkSession, source_dir: str) -> DataFrame:
    return _fact_job(spark, source_dir, "fact_funding_status")


def fact_investment_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    return _fact_job(spark, source_dir, "fact_investment_returns")


def fact_membership(spark: SparkSession, source_dir: str) -> DataFrame:
    return _fact_job(spark, source_dir, "fact_membership")


def fact_macro_indicators(spark: SparkSession, source_dir: str) -> DataFrame:
    return _fact_job(spark, source_dir, "fact_macro_indicators")


def fact_contributions(spark: SparkSession, source_dir: str) -> DataFrame:
    return _fact_job(spark, source_dir, "fact_contributions")


def fact_investment_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return _fact_job(spark, source_dir, "fact_investment_performance")


def fact_unfunded_liabilities(spark: SparkSession, source_dir: str) -> DataFrame:
    return _fact_job(spark, source_dir, "fact_unfunded_liabilities")


def funding_status_for_years(spark: SparkSession, source_dir: str, first_year: int = 2010,
                             last_year: int = 2019) -> DataFrame:
    """Funding fact rows of fiscal years ``first_year`` to ``last_year``, reading only those partitions."""
    return _fact_job(spark, source_dir, "fact_funding_status").where(F.col("year").between(first_year, last_year))


def head_rows_funding(spark: SparkSession, source_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` funding-fact rows by plan, year, fiscal-year end, then the remaining columns."""
    spec = gold.FACTS["fact_funding_status"]
    fact = spec.project(silver(spark, source_dir, spec.dataset, columns=list(spec.columns)))
    return head_rows(fact, n, ["equableid", "year", "datefye"])


def cola_preview(spark: SparkSession, source_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` rows of the 2022 cost-of-living silver table, ordered by every column."""
    return head_rows(silver(spark, source_dir, "benefits_cola_2022"), n)


def finance_grain_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plan, year and month groups with more than one finance line; nothing is removed."""
    return grain_violations(silver(spark, source_dir, "finance_full", columns=list(FINANCE_GRAIN)),
                            list(FINANCE_GRAIN))


def return_classifications(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct return classifications of the finance panel as spelled, null included."""
    raw = dataset("finance_full").read_bronze(spark, source_dir).select("returnclassification")
    return distinct_values(csv_scan(raw), "returnclassification")


def contributions_one_per_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """One whole contributions row per plan id."""
    return dedupe_by_key(silver(spark, source_dir, "finance_contributions"), ["equableid"])


def _write_dim(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    path = f"{warehouse_root(spark)}/gold/{name}"
    write_parquet(df, path)
    return spark.read.parquet(path)


def dim_actuarial_firm(spark: SparkSession, source_dir: str) -> DataFrame:
    return _write_dim(spark, gold.dim_actuarial_firm(silver(spark, source_dir, "finance_full",
                                                            columns=["actuarialfirm"])), "dim_actuarial_firm")


def dim_contributions(spark: SparkSession, source_dir: str) -> DataFrame:
    source = silver(spark, source_dir, "finance_contributions", columns=list(gold.CONTRIBUTION_NAMES))
    return _write_dim(spark, gold.dim_contributions(source), "dim_contributions")


def _benefit_summary(df: DataFrame) -> DataFrame:
    return summary(df, BENEFIT_GENERAL_SUMMARY, BENEFIT_SUMMARY_WITH_FEATURES)


def dim_plan_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plan-features dimension written in full; returns its headline columns and the four features."""
    written = _write_dim(spark, gold.dim_plan_features(silver(spark, source_dir, "benefits_benefit_general")),
                         "dim_plan_features")
    return _benefit_summary(written)


def dim_plan_multipliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Multiplier schedule of the plan-features dimension, seven rows per tier."""
    features = gold.dim_plan_features(silver(spark, source_dir, "benefits_benefit_general"))
    features_path = write_parquet(features, f"{warehouse_root(spark)}/gold/dim_plan_features")
    stored = spark.read.parquet(features_path)
    return _write_dim(spark, gold.dim_plan_multipliers(stored), "dim_plan_multipliers")


def _benefit_rows(spark: SparkSession, source_dir: str, columns: list[str]) -> DataFrame:
    return silver(spark, source_dir, "benefits_benefit_general", columns=["equable_class_id", *columns])


def plan_type_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each benefit row's plan type and its lower-cased form."""
    rows = _benefit_rows(spark, source_dir, ["plan_type"])
    return rows.select("equable_class_id", "plan_type", plan_type_normalized().alias("plan_type_normalized"))


def legacy_plan_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each benefit row's legacy-plan flag as a boolean."""
    rows = _benefit_rows(spark, source_dir, ["legacy_plan"])
    return rows.select("equable_class_id", F.col("legacy_plan").cast("boolean").alias("legacy_plan"))


def top_employee_rate_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each benefit row's largest employee contribution rate."""
    rows = _benefit_rows(spark, source_dir, gold.EMPLOYEE_RATES)
    rates = [r for r in gold.EMPLOYEE_RATES if r in rows.columns]
    return rows.select("equable_class_id",
                       max_employee_contribution_pct(rates).alias("max_employee_contribution_pct"))


def vesting_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each benefit row's vesting years and vesting band."""
    rows = _benefit_rows(spark, source_dir, ["fas_vest"])
    return rows.select("equable_class_id", "fas_vest", vesting_category().alias("vesting_category"))


def risk_score_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each benefit row's risk score from its three risk-sharing flags."""
    rows = _benefit_rows(spark, source_dir, gold.RISK_FLAGS)
    return rows.select("equable_class_id", risk_score(gold.RISK_FLAGS).alias("risk_score"))


def tier_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every benefit row's seven multiplier / years-of-service pairs as seven rows."""
    cols = [c for pair in gold.MULTIPLIER_TIERS for c in pair]
    return gold.dim_plan_multipliers(_benefit_rows(spark, source_dir, cols))


def run_finance_gold(spark: SparkSession, finance: DataFrame, warehouse: str) -> DataFrame:
    """Firm dimension and the four finance-panel facts from a silver finance table; returns grain violations."""
    writes = [lambda: write_parquet(gold.dim_actuarial_firm(finance), f"{warehouse}/gold/dim_actuarial_firm")]
    writes += [lambda name=name: write_partitioned(gold.FACTS[name].project(finance), f"{warehouse}/gold/{name}", "year")
               for name in gold.FINANCE_FULL_FACTS]
    run_concurrently(writes, max_workers=5)
    violations = grain_violations(finance, list(FINANCE_GRAIN))
    for r in violations.agg(F.count(F.lit(1)).alias("groups"), F.sum("count").alias("rows")).collect():
        if r["groups"]:
            log.warning("finance_full: %d plan/year/month groups hold %d rows; facts keep them all",
                        r["groups"], r["rows"])
    return violations


def finance_full_gold_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver finance panel, then its gold layer; returns the grain violations, read from stored silver."""
    warehouse = warehouse_root(spark)
    path = write_silver(full_build(spark, source_dir, "finance_full", warehouse), warehouse)
    return run_finance_gold(spark, spark.read.parquet(path), warehouse)


def run_benefit_gold(spark: SparkSession, benefits: DataFrame, warehouse: str) -> DataFrame:
    """Plan-features and multiplier dimensions from silver benefit rows; returns each table's row count.

    The distinct vesting categories are reported before deduplication. The multiplier schedule is built
    from the stored features table, so both dimensions hold the same surviving rows.
    """
    categories = benefits.select(vesting_category().alias("vesting_category")).distinct()
    categories_path = write_parquet(categories, f"{warehouse}/reports/vesting_categories")
    seen = sorted(r[0] for r in spark.read.parquet(categories_path).collect())
    log.info("benefit tiers fall in vesting categories: %s", ", ".join(seen))
    features_path = write_parquet(gold.dim_plan_features(benefits), f"{warehouse}/gold/dim_plan_features")
    multipliers = gold.dim_plan_multipliers(spark.read.parquet(features_path))
    multipliers_path = write_parquet(multipliers, f"{warehouse}/gold/dim_plan_multipliers")
    return union_all([row_count(spark, features_path, "dim_plan_features"),
                      row_count(spark, multipliers_path, "dim_plan_multipliers")])


def benefit_gold_job(spark: SparkSession, source_dir: str) -> DataFrame:
    warehouse = warehouse_root(spark)
    path = write_silver(full_build(spark, source_dir, "benefits_benefit_general", warehouse), warehouse)
    return run_benefit_gold(spark, spark.read.parquet(path), warehouse)


def run_contributions_gold(spark: SparkSession, contributions: DataFrame, warehouse: str) -> None:
    """Plan-name dimension and contribution fact from silver contributions."""
    write_parquet(gold.dim_contributions(contributions), f"{warehouse}/gold/dim_contributions")
    write_partitioned(gold.FACTS["fact_contributions"].project(contributions), f"{warehouse}/gold/fact_contributions")


def run_fact_gold(spark: SparkSession, source: DataFrame, warehouse: str, fact: str) -> None:
    """One fact from its silver table."""
    write_partitioned(gold.FACTS[fact].project(source), f"{warehouse}/gold/{fact}")


# The gold job of each dataset; each reads one stored silver table and can run alone.
GOLD_JOBS = {
    "benefits_benefit_general": run_benefit_gold,
    "finance_full": run_finance_gold,
    "finance_contributions": run_contributions_gold,
    "finance_investments": lambda s, df, w: run_fact_gold(s, df, w, "fact_investment_performance"),
    "unfunded_liabilities": lambda s, df, w: run_fact_gold(s, df, w, "fact_unfunded_liabilities"),
}
DIMENSIONS = ("dim_plan_features", "dim_plan_multipliers", "dim_actuarial_firm", "dim_contributions")


def run_gold(spark: SparkSession, warehouse: str, names=tuple(GOLD_JOBS)) -> None:
    """Rebuild the gold tables of the named datasets from the silver tables stored in ``warehouse``."""
    run_concurrently([lambda n=n: GOLD_JOBS[n](spark, spark.read.parquet(f"{warehouse}/silver/{n}"), warehouse)
                      for n in names])


def gold_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """All gold tables from stored silver; returns rows per dimension, and per fact and fiscal year.

    Silver is built only where the warehouse holds none yet.
    """
    warehouse = warehouse_root(spark)
    run_concurrently([lambda n=n: write_silver(full_build(spark, source_dir, n, warehouse), warehouse)
                      for n in GOLD_JOBS if not has_silver(spark, warehouse, n)])
    run_gold(spark, warehouse)
    read = lambda name: spark.read.parquet(f"{warehouse}/gold/{name}")
    counts = [read(d).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(d).alias("table_name"), F.lit(None).cast("bigint").alias("year"), "rows") for d in DIMENSIONS]
    counts += [read(f).groupBy(F.col("year").cast("bigint").alias("year")).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(f).alias("table_name"), "year", "rows") for f in gold.FACTS]
    return union_all(counts)
