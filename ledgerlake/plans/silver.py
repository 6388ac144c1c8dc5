"""Bronze to silver: typed tables built from bronze text by each dataset's declared contract."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators.contract import (
    Contract, Resolution, apply_contract, csv_scan, flag_stage, resolve, truncate_timestamps,
)
from ledgerlake.operators.diagnostics import unexpected_flag_tokens
from ledgerlake.operators.profiling import union_all
from ledgerlake.pensions.datasets import (
    BENEFIT_GENERAL_SUMMARY, DATASETS, FINANCE_FULL_SUMMARY, dataset, load_contracts, summary,
)
from ledgerlake.plans.landing import Landing, bronze_lines
from ledgerlake.session import is_missing_path, run_concurrently, warehouse_root
from ledgerlake.sources.files import write_parquet

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SilverBuild:
    """A typed silver table (lazy), with its contract and the data-dependent type decisions."""

    dataset: str
    table: DataFrame
    text: DataFrame
    contract: Contract
    resolution: Resolution

    def flag_report(self) -> DataFrame:
        """Unknown flag tokens per boolean-kind column, as the flag pass sees them (first ten per column).

        Plain flag columns were already counted while resolving types; a column that is also int-kind is
        counted here on the text its int pass produced.
        """
        spark = self.text.sparkSession
        found = spark.createDataFrame(list(self.resolution.unknown_flags),
                                      "column_name string, token string, occurrences bigint")
        chained = [c for c in self.contract.of_kind("boolean")
                   if c in self.text.columns and "int" in self.contract.kinds_of(c)]
        if not chained:
            return found
        staged = flag_stage(self.text, self.contract, self.resolution).select(*chained)
        return found.unionByName(unexpected_flag_tokens(staged, chained))


def build_silver(bronze: DataFrame, contract: Contract, stats: Mapping[str, Row] | None = None) -> SilverBuild:
    """CSV missing tokens to null, the contract applied, timestamps truncated to milliseconds.

    ``stats`` are column statistics of just these rows, if there are any already (see :func:`resolve`).
    """
    text = csv_scan(bronze)
    resolution = resolve(text, contract, flag_tokens=10, stats=stats)
    keys = DATASETS[contract.dataset].grain if contract.dataset in DATASETS else ()
    table = truncate_timestamps(apply_contract(text, contract, resolution, keys))
    return SilverBuild(contract.dataset, table, text, contract, resolution)


def silver_build(spark: SparkSession, source_dir: str, name: str, columns: list[str] | None = None,
                 contracts: dict[str, Contract] | None = None) -> SilverBuild:
    """Silver table of one dataset from its delivered bronze table.

    With ``columns``, only those columns (and ``file_id``) are read and typed; each column's type depends
    only on its own values, so the result equals that projection of the full silver table.
    """
    ds = dataset(name)
    contracts = contracts if contracts is not None else load_contracts(spark, source_dir)
    bronze = ds.read_bronze(spark, source_dir)
    if columns is not None:
        bronze = bronze.select(*[F.col(f"`{c}`") for c in dict.fromkeys([*columns, "file_id"]) if c in bronze.columns])
    return build_silver(bronze, contracts.get(name, Contract(name)))


def silver(spark: SparkSession, source_dir: str, name: str, columns: list[str] | None = None,
           contracts: dict[str, Contract] | None = None) -> DataFrame:
    return silver_build(spark, source_dir, name, columns, contracts).table


def full_build(spark: SparkSession, source_dir: str, name: str, warehouse: str,
               contracts: dict[str, Contract] | None = None) -> SilverBuild:
    """Silver table of one dataset from all its bronze lines, those that ``warehouse`` holds from landing runs included.

    Jobs that write silver use this, so that none of them loses what an earlier run has landed.
    """
    contracts = contracts if contracts is not None else load_contracts(spark, source_dir)
    return build_silver(bronze_lines(spark, source_dir, Landing(warehouse), name), contracts.get(name, Contract(name)))


def write_silver(build: SilverBuild, warehouse: str) -> str:
    """Write the silver table (replacing the previous one) and its unknown-flag report.

    Int-kind columns kept as double were already reported when the types were resolved.
    """
    path = f"{warehouse}/silver/{build.dataset}"
    write_parquet(build.table, path)
    report_path = f"{warehouse}/reports/unknown_flag_tokens/{build.dataset}"
    if build.contract.of_kind("boolean"):
        write_parquet(build.flag_report(), report_path)
        columns = sorted({c for c, _, _ in build.resolution.unknown_flags})
        if columns:
            log.warning("%s: unknown flag tokens in %s; see %s", build.dataset, ", ".join(columns), report_path)
    return path


def has_silver(spark: SparkSession, warehouse: str, name: str) -> bool:
    """Whether the warehouse holds a silver table of the dataset."""
    try:
        spark.read.parquet(f"{warehouse}/silver/{name}")
        return True
    except Exception as error:
        if is_missing_path(error):
            return False
        raise


def _silver_job(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    warehouse = warehouse_root(spark)
    return spark.read.parquet(write_silver(full_build(spark, source_dir, name, warehouse), warehouse))


def silver_finance_full(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed finance panel, written in full; returns its headline columns."""
    return summary(_silver_job(spark, source_dir, "finance_full"), FINANCE_FULL_SUMMARY)


def silver_finance_contributions(spark: SparkSession, source_dir: str) -> DataFrame:
    return _silver_job(spark, source_dir, "finance_contributions")


def silver_finance_investments(spark: SparkSession, source_dir: str) -> DataFrame:
    return _silver_job(spark, source_dir, "finance_investments")


def silver_finance_allocations(spark: SparkSession, source_dir: str) -> DataFrame:
    return _silver_job(spark, source_dir, "finance_allocations")


def silver_unfunded_liabilities(spark: SparkSession, source_dir: str) -> DataFrame:
    return _silver_job(spark, source_dir, "unfunded_liabilities")


def silver_benefit_general(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed benefit provisions, written in full; returns its headline columns."""
    return summary(_silver_job(spark, source_dir, "benefits_benefit_general"), BENEFIT_GENERAL_SUMMARY)


def silver_cola_2022(spark: SparkSession, source_dir: str) -> DataFrame:
    return _silver_job(spark, source_dir, "benefits_cola_2022")


def silver_cola_2023(spark: SparkSession, source_dir: str) -> DataFrame:
    return _silver_job(spark, source_dir, "benefits_cola_2023")


def run_silver(spark: SparkSession, source_dir: str, warehouse: str, name: str | None = None) -> DataFrame:
    """Build and write silver for one dataset, or all when ``name`` is None.

    An unknown name fails before anything is written, listing the valid names. Returns one row per dataset
    built: its row count and column count, read from the written tables.
    """
    names = [dataset(name).name] if name is not None else list(DATASETS)
    contracts = load_contracts(spark, source_dir)

    def build_and_write(n: str):
        return write_silver(full_build(spark, source_dir, n, warehouse, contracts), warehouse)

    paths = run_concurrently([lambda n=n: build_and_write(n) for n in names])
    reports = []
    for n, path in zip(names, paths):
        written = spark.read.parquet(path)
        reports.append(written.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(n).alias("dataset"), "rows", F.lit(len(written.columns)).cast("bigint").alias("columns")))
    return union_all(reports)


def bronze_to_silver(spark: SparkSession, source_dir: str, name: str | None = None) -> DataFrame:
    """The silver build for every dataset (or the named one) into the run's warehouse."""
    return run_silver(spark, source_dir, warehouse_root(spark), name)
