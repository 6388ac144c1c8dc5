"""Registry of the pension datasets: which bronze table feeds each silver table, and its grain."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.session import table_path

FINANCE_GRAIN = ("equableid", "year", "month")
"""One plan, fiscal year and fiscal-year-end month: the intended grain of the finance panels."""

LIABILITY_GRAIN = ("equableid", "year")
"""The gain/loss sheet has no month; a plan and fiscal year is its grain."""


@dataclass(frozen=True)
class Dataset:
    name: str
    bronze_table: str
    sheet: str | None = None
    grain: tuple[str, ...] = ()

    def read_bronze(self, spark: SparkSession, source_dir: str) -> DataFrame:
        """The dataset's bronze text rows (every column a string except ``file_id``)."""
        df = spark.read.parquet(table_path(source_dir, self.bronze_table))
        if self.sheet is not None:
            df = df.where(F.col("sheet") == F.lit(self.sheet))
        return df


DATASETS: dict[str, Dataset] = {
    d.name: d
    for d in (
        Dataset("benefits_benefit_general", "benefit_general_raw", grain=("equable_class_id",)),
        Dataset("benefits_cola_2022", "cola_actuals_raw", sheet="COLA Actuals 2022", grain=("equableclassid",)),
        Dataset("benefits_cola_2023", "cola_actuals_raw", sheet="COLA Actuals 2023", grain=("equableclassid",)),
        Dataset("finance_full", "finance_full_raw", grain=FINANCE_GRAIN),
        Dataset("finance_investments", "finance_investments_raw", grain=FINANCE_GRAIN),
        Dataset("finance_contributions", "finance_contributions_raw", grain=FINANCE_GRAIN),
        Dataset("unfunded_liabilities", "unfunded_liabilities_raw", grain=LIABILITY_GRAIN),
        Dataset("finance_allocations", "finance_allocations_raw", grain=FINANCE_GRAIN),
    )
}

BRONZE_TABLES = (
    "finance_full_raw", "finance_contributions_raw", "finance_investments_raw", "finance_allocations_raw",
    "unfunded_liabilities_raw", "benefit_general_raw", "cola_actuals_raw",
)
"""The delivered bronze tables, one per converted sheet family."""


def dataset(name: str) -> Dataset:
    """Look a dataset up by name; an unknown name fails with the list of valid names."""
    try:
        return DATASETS[name]
    except KeyError:
        valid = ", ".join(sorted(DATASETS))
        raise ValueError(f"unknown dataset {name!r}; valid datasets are: {valid}") from None


def read_table(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, table))


def load_contracts(spark: SparkSession, source_dir: str) -> dict[str, "Contract"]:
    """Every dataset's type contract from the ``column_kinds`` configuration table.

    The table is fixed-size configuration (a few hundred rows), so it is read in one small job and ordered
    on the driver; repeated rows are copies and count once.
    """
    from ledgerlake.operators.contract import Contract

    rows = read_table(spark, source_dir, "column_kinds").select("dataset", "column_name", "kind", "position").collect()
    by_dataset: dict[str, dict[str, list[str]]] = {}
    for r in sorted(set(map(tuple, rows)), key=lambda r: (r[0], r[3], r[2], r[1])):
        dataset_name, column, kind, _ = r
        names = by_dataset.setdefault(dataset_name, {}).setdefault(kind, [])
        if column not in names:
            names.append(column)
    return {d: Contract(d, {k: tuple(v) for k, v in kinds.items()}) for d, kinds in by_dataset.items()}


# Headline columns of the finance panel: keys, dates, labels, head counts and the main funding, rate and
# contribution measures. Job summaries show these; the written tables keep every column.
FINANCE_FULL_SUMMARY = (
    "equableid", "year", "month", "datefye", "actrptdate", "returnasof", "actuarialfirm",
    "returnclassification", "municipaltag", "activemembertotal", "inactivevestedmembers", "inactivenonvested",
    "beneficiariestotal", "mem_tot", "emp_tot", "nc_tot", "uaal_tot", "fundedratio_actuarial",
    "fundedratio_gasb", "fundedratio_mva", "arr", "discountrate", "payrollgrowthassumption", "returns_1year",
    "returns_10year", "assetallocationtotal", "ava", "aal", "uaal", "mva", "coveredpayroll_sfp", "adec",
    "requiredemployercontribution", "paidemployercontribution", "amortperiodr", "file_id",
)

# Headline columns of the benefit provisions: tier keys and span, vesting, the first multipliers, return
# assumptions, the eight employee rates, every flag and the plan type.
BENEFIT_GENERAL_SUMMARY = (
    "equable_class_id", "system_start", "tier_start", "tier_end", "fas_vest", "fas_multiplier1_yos",
    "fas_multiplier3_yos", "dc_fullvest", "arr", "disc_rate", "fas_eecont1", "fas_eecont2", "fas_eecont3",
    "fas_eecont4", "fas_eecont5", "fas_eecont6", "fas_eecont7", "fas_eecont8", "fas_multiplier1",
    "rsr_exclude", "compound_cola", "risk_sharing_tools", "choice_offerings", "dc_default",
    "supplemental_benefits", "legacy_plan", "municipal_plan", "annuity_access", "fas_has", "fas_consecutive",
    "fas_additive_multipliers", "fas_compoundcola", "dc_gradevest", "gr_gradevest", "plan_type", "file_id",
)


def summary(df: DataFrame, columns: tuple[str, ...], extra: tuple[str, ...] = ()) -> DataFrame:
    """Project a table to its headline columns (those present), followed by ``extra``."""
    present = set(df.columns)
    return df.select(*[F.col(f"`{c}`") for c in (*columns, *extra) if c in present])
