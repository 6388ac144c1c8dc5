"""Report jobs: analytic reports over silver tables built from the delivered bronze tables.

Each job types only the columns its report reads (a column's type depends only on its own values, so this
equals reading those columns of the full silver table) and takes current rows where deliveries restate
earlier lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators.current import current_rows
from ledgerlake.operators.name_matching import match_names
from ledgerlake.pensions import analytics as A
from ledgerlake.pensions.datasets import DATASETS, FINANCE_FULL_SUMMARY, load_contracts, read_table, summary
from ledgerlake.pensions.gold import CONTRIBUTION_NAMES, dim_contributions
from ledgerlake.plans.silver import silver
from ledgerlake.session import warehouse_root
from ledgerlake.sources.files import write_parquet


def listings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered workbook listings: one row per ``file_id`` with its modification time."""
    return read_table(spark, source_dir, "landing_files")


def current(spark: SparkSession, source_dir: str, name: str, columns: list[str] | None = None,
            copies_matter: bool = True) -> DataFrame:
    """Current rows of a silver table: per grain, the latest delivery's distinct rows.

    Exact copies are judged on the whole typed row, so all columns are read even when only ``columns`` (plus the
    grain and ``file_id``) are returned. A report that copies can't change, such as a maximum or a distinct count,
    says so; only its own columns are read then, and copies stay.
    """
    ds = DATASETS[name]
    read = None if copies_matter or columns is None else list(dict.fromkeys([*ds.grain, *columns]))
    typed = silver(spark, source_dir, name, read)
    return current_rows(typed, listings(spark, source_dir), ds.grain, columns, copies=not copies_matter)


def latest_delivery_per_grain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert view of the finance panel, written in full; returns its headline columns."""
    typed = silver(spark, source_dir, "finance_full")
    table = current_rows(typed, listings(spark, source_dir), DATASETS["finance_full"].grain)
    path = f"{warehouse_root(spark)}/current/finance_full"
    table.write.mode("overwrite").parquet(path)
    return summary(spark.read.parquet(path), FINANCE_FULL_SUMMARY)


def plan_funding_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    contracts = load_contracts(spark, source_dir)
    finance = current(spark, source_dir, "finance_full", ["ava", "aal"])
    names = dim_contributions(silver(spark, source_dir, "finance_contributions", list(CONTRIBUTION_NAMES), contracts))
    return A.plan_funding_by_year(finance, names)


def funded_ratio_by_state_year(spark: SparkSession, source_dir: str) -> DataFrame:
    finance = current(spark, source_dir, "finance_full", ["ava", "aal"])
    states = A.plan_states(silver(spark, source_dir, "finance_contributions", ["equableid", "stateabbrev"]))
    return A.funded_ratio_by_state_year(finance, states)


def contribution_shortfall(spark: SparkSession, source_dir: str) -> DataFrame:
    rows = current(spark, source_dir, "finance_contributions",
                   ["requiredemployercontribution", "paidemployercontribution"])
    return A.contribution_shortfall(rows)


def gain_loss_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    cols = ["equableid", "year", "aggtotal", *A.RECONCILED_SOURCES]
    return A.gain_loss_reconciliation(silver(spark, source_dir, "unfunded_liabilities", cols))


def gain_loss_by_source_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.gain_loss_by_source_year(current(spark, source_dir, "unfunded_liabilities", list(A.AGG_SOURCES)))


def returns_vs_assumed(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.returns_vs_assumed(current(spark, source_dir, "finance_full", ["returns_10year", "arr"], copies_matter=False))


def allocation_total_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.allocation_total_check(silver(spark, source_dir, "finance_allocations"))


def allocation_mix_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    shares = [f"{a}allocationactual" for a in A.ASSET_CLASSES]
    return A.allocation_mix_by_year(current(spark, source_dir, "finance_allocations", shares))


def cola_year_over_year(spark: SparkSession, source_dir: str) -> DataFrame:
    contracts = load_contracts(spark, source_dir)
    cols = ["equableclassid", "cola_actual"]
    return A.cola_year_over_year(silver(spark, source_dir, "benefits_cola_2022", cols, contracts),
                                 silver(spark, source_dir, "benefits_cola_2023", cols, contracts))


def vesting_mix_by_plan_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.vesting_mix_by_plan_type(
        silver(spark, source_dir, "benefits_benefit_general", ["equable_class_id", "plan_type", "fas_vest"]))


def membership_yoy_change(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.membership_yoy_change(current(spark, source_dir, "finance_full", ["activemembertotal"], copies_matter=False))


def top_funded_plans_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.top_funded_plans_by_year(current(spark, source_dir, "finance_full", ["fundedratio_actuarial"], copies_matter=False))


def actuarial_firm_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.actuarial_firm_share(current(spark, source_dir, "finance_full", ["actuarialfirm"], copies_matter=False))


def plan_coverage_across_datasets(spark: SparkSession, source_dir: str) -> DataFrame:
    contracts = load_contracts(spark, source_dir)
    frames = {
        short: silver(spark, source_dir, name, ["equableid", "year"], contracts)
        for short, name in (("full", "finance_full"), ("contributions", "finance_contributions"),
                            ("investments", "finance_investments"), ("allocations", "finance_allocations"),
                            ("unfunded", "unfunded_liabilities"))
    }
    return A.plan_coverage(frames)


def restatement_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    finance = silver(spark, source_dir, "finance_full", ["equableid", "year", "month", "ava"])
    return A.restatement_changes(finance, listings(spark, source_dir))


def rate_unit_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.rate_unit_check(silver(spark, source_dir, "finance_full", ["equableid", "arr", "discountrate"]))


def uaal_identity_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.uaal_identity_check(silver(spark, source_dir, "finance_full", ["equableid", "year", "uaal", "aal", "ava"]))


def discount_rate_quantiles_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.discount_rate_quantiles(current(spark, source_dir, "finance_full", ["discountrate"]))


def distinct_plans_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.distinct_plans_by_state(
        silver(spark, source_dir, "finance_contributions", ["equableid", "stateabbrev"]))


def fund_return_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.fund_return_summary(current(spark, source_dir, "finance_investments",
                                         ["investment_fund", "returns_1year", "returns_10year"]))


def plan_year_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Funding, contributions, members, returns, allocation and liability change of every plan and fiscal year."""
    contributions = silver(spark, source_dir, "finance_contributions", list(CONTRIBUTION_NAMES))
    return A.plan_year_scorecard(
        current(spark, source_dir, "finance_full", ["ava", "aal", "activemembertotal"]),
        current(spark, source_dir, "finance_contributions", ["requiredemployercontribution", "paidemployercontribution"]),
        current(spark, source_dir, "finance_investments", ["returns_10year"]),
        current(spark, source_dir, "finance_allocations", ["equityallocationactual"]),
        current(spark, source_dir, "unfunded_liabilities", ["aggtotal"]),
        dim_contributions(contributions),
        A.plan_states(silver(spark, source_dir, "finance_contributions", ["equableid", "stateabbrev"])))


def shared_measure_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Do the finance panel and the four specialised finance datasets report the same values?"""
    contracts = load_contracts(spark, source_dir)
    floats = {name: [c for c in contract.of_kind("float") if c != "month"] for name, contract in contracts.items()}
    measures = {name: [c for c in floats["finance_full"] if c in floats.get(name, [])] for name in (
        "finance_contributions", "finance_investments", "finance_allocations", "unfunded_liabilities")}

    def rows(name: str, columns: list[str]) -> DataFrame:
        held = DATASETS[name].read_bronze(spark, source_dir).columns
        return current(spark, source_dir, name, [c for c in columns if c in held], copies_matter=False)

    panel = rows("finance_full", list(dict.fromkeys(c for columns in measures.values() for c in columns)))
    return A.shared_measure_reconciliation(panel, {name: rows(name, columns) for name, columns in measures.items()}, measures)


def funded_ratio_yoy_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Year-over-year change of each plan's funded ratio, from current finance lines."""
    return A.funded_ratio_yoy_change(current(spark, source_dir, "finance_full", ["ava", "aal"]))


def funding_in_all_years(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each plan's funding for every fiscal year between its first and last; missing years are filled and marked."""
    return A.complete_years(plan_funding_by_year(spark, source_dir))


def plans_of_similar_name(spark: SparkSession, source_dir: str, threshold: float = 0.85) -> DataFrame:
    """Pairs of plan ids whose names are nearly alike, as when a plan was entered twice."""
    names = silver(spark, source_dir, "finance_contributions", ["equableid", "plan_fullname"])
    pairs = match_names(names.select(F.col("equableid").alias("owner"), F.col("plan_fullname").alias("name")), threshold)
    return pairs.withColumnsRenamed({"owner_a": "plan_a", "owner_b": "plan_b"})


def panel_in_fractions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The finance panel with all rates as fractions, written in full; returns its keys and main rates."""
    path = write_parquet(A.in_fractions(silver(spark, source_dir, "finance_full")), f"{warehouse_root(spark)}/reports/panel_in_fractions")
    return spark.read.parquet(path).select(
        "equableid", "year", "month", "file_id", "in_percent", "mem_tot", "emp_tot", "nc_tot", "uaal_tot", "fundedratio_actuarial",
        "fundedratio_gasb", "fundedratio_mva", "arr", "discountrate", "percentreqcontpaidcontpaidasper", "payrollgrowthassumption",
        "returns_1year", "returns_10year", "equityallocationactual")
