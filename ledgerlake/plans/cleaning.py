"""Views of each cleaning step on a delivered bronze table, for inspecting what a step does to real data.

Every view keeps one row per input row (duplicates included) and the input's column order; only the
columns a step addresses change. Finance and benefit views return their headline columns.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.functions.dates import coerce_timestamp
from ledgerlake.functions.flags import coerce_flag
from ledgerlake.functions.numbers import parse_number
from ledgerlake.functions.text import col, null_sentinels
from ledgerlake.operators.contract import (
    Contract, Resolution, apply_contract, csv_scan, int_resolution_report, resolve,
)
from ledgerlake.operators.diagnostics import conformance_counts, date_format_mix as spelling_counts
from ledgerlake.operators.diagnostics import unexpected_flag_tokens
from ledgerlake.operators.profiling import union_all
from ledgerlake.pensions.datasets import (
    BENEFIT_GENERAL_SUMMARY, DATASETS, FINANCE_FULL_SUMMARY, dataset, load_contracts, summary,
)
from ledgerlake.session import warehouse_root
from ledgerlake.sources.files import read_csv, write_csv, write_parquet

log = logging.getLogger(__name__)


def _bronze(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return dataset(name).read_bronze(spark, source_dir)


def _replace(df: DataFrame, columns: tuple[str, ...] | list[str], fn) -> DataFrame:
    targets = set(columns)
    return df.select(*[fn(c).alias(c) if c in targets else col(c) for c in df.columns])


def finance_csv_read(spark: SparkSession, source_dir: str) -> DataFrame:
    """The finance panel as a default CSV read sees it: the 19 missing tokens null in every text column."""
    return summary(csv_scan(_bronze(spark, source_dir, "finance_full")), FINANCE_FULL_SUMMARY)


def finance_missing_markers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The finance panel with outer white space stripped and workbook missing markers nulled."""
    df = _bronze(spark, source_dir, "finance_full")
    text = [c for c, t in df.dtypes if t == "string"]
    return summary(_replace(df, text, null_sentinels), FINANCE_FULL_SUMMARY)


def finance_numbers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Float-kind columns of the finance panel parsed to doubles; other columns unchanged."""
    contract = load_contracts(spark, source_dir).get("finance_full", Contract("finance_full"))
    df = _bronze(spark, source_dir, "finance_full")
    return summary(_replace(df, contract.of_kind("float"), parse_number), FINANCE_FULL_SUMMARY)


def finance_integers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Int-kind columns of the finance panel parsed, each bigint when all its values are whole, else double."""
    contract = load_contracts(spark, source_dir).get("finance_full", Contract("finance_full"))
    only_ints = Contract("finance_full", {"int": contract.of_kind("int")})
    df = _bronze(spark, source_dir, "finance_full")
    text_cols = [c for c, t in df.dtypes if t == "string" and c not in only_ints.listed]
    resolution = resolve(df.select(*[col(c) for c in only_ints.of_kind("int") if c in df.columns]), only_ints)
    typed = apply_contract(df, only_ints, Resolution(resolution.int_types, {c: "string" for c in text_cols}))
    return summary(typed, FINANCE_FULL_SUMMARY)


def benefit_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Boolean-kind columns of the benefit provisions mapped to 0/1; other columns unchanged.

    Unknown flag spellings are reported per column: stored with the run and named in the log.
    """
    contract = load_contracts(spark, source_dir).get("benefits_benefit_general", Contract(""))
    df = _bronze(spark, source_dir, "benefits_benefit_general")
    flags = list(contract.of_kind("boolean"))
    report = write_parquet(unexpected_flag_tokens(csv_scan(df), flags),
                           f"{warehouse_root(spark)}/reports/unknown_flag_tokens/benefits_benefit_general")
    for r in spark.read.parquet(report).groupBy("column_name").count().collect():
        log.warning("benefits_benefit_general: column %r holds unknown flag tokens (%d shown in %s)",
                    r["column_name"], r["count"], report)
    return summary(_replace(df, flags, coerce_flag), BENEFIT_GENERAL_SUMMARY)


def finance_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Date-kind columns of the finance panel parsed to zone-less timestamps; other columns unchanged."""
    contract = load_contracts(spark, source_dir).get("finance_full", Contract("finance_full"))
    df = _bronze(spark, source_dir, "finance_full")
    return summary(_replace(df, contract.of_kind("date"), coerce_timestamp), FINANCE_FULL_SUMMARY)


def finance_contract(spark: SparkSession, source_dir: str) -> DataFrame:
    """The finance panel's full contract applied after CSV reading (timestamps keep microseconds)."""
    contract = load_contracts(spark, source_dir).get("finance_full", Contract("finance_full"))
    return summary(apply_contract(csv_scan(_bronze(spark, source_dir, "finance_full")), contract),
                   FINANCE_FULL_SUMMARY)


def int_type_resolution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per dataset and int-kind column: bigint or double, with the counts that decided it."""
    contracts = load_contracts(spark, source_dir)
    frames = []
    for name in DATASETS:
        if name in contracts:
            frames.append(int_resolution_report(csv_scan(_bronze(spark, source_dir, name)), contracts[name]))
    return union_all(frames)


def contract_conformance_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per dataset, declared column and kind: cells, nulls, missing markers and cells cleaning rejected."""
    contracts = load_contracts(spark, source_dir)
    return conformance_counts([(_bronze(spark, source_dir, n), contracts[n]) for n in DATASETS if n in contracts])


def finance_date_spellings(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often each date spelling occurs in the finance panel's date columns."""
    contract = load_contracts(spark, source_dir).get("finance_full", Contract("finance_full"))
    return spelling_counts(_bronze(spark, source_dir, "finance_full"), list(contract.of_kind("date")))


def benefit_flag_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unknown flag spellings in the benefit provisions, the ten smallest per column."""
    contract = load_contracts(spark, source_dir).get("benefits_benefit_general", Contract(""))
    df = _bronze(spark, source_dir, "benefits_benefit_general")
    return unexpected_flag_tokens(csv_scan(df), list(contract.of_kind("boolean")))


def finance_contract_stored(spark: SparkSession, source_dir: str) -> DataFrame:
    """The contract-applied finance panel written as Parquet (timestamps truncated to milliseconds) and
    read back; the stored table keeps every column, the result shows the headline ones."""
    contract = load_contracts(spark, source_dir).get("finance_full", Contract("finance_full"))
    typed = apply_contract(csv_scan(_bronze(spark, source_dir, "finance_full")), contract)
    path = write_parquet(typed, f"{warehouse_root(spark)}/silver/finance_full")
    return summary(spark.read.parquet(path), FINANCE_FULL_SUMMARY)


def contributions_csv_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """The contributions bronze table written as headed CSV (replacing earlier output) and read back."""
    df = _bronze(spark, source_dir, "finance_contributions").drop("file_id")
    path = write_csv(df, f"{warehouse_root(spark)}/bronze/finance_contributions__Combined")
    return read_csv(spark, path, df.columns)
