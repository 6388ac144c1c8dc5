"""Landing to bronze: convert allow-listed sheets of not-yet-ingested deliveries into bronze text tables.

Steps, each a Spark job over whole tables:

1. pending deliveries: listings minus the keys that the ledger holds. A new ledger is filled once with the
   deliveries that the delivered bronze tables name;
2. sheet selection against the allow-list; listed sheets a workbook lacks are reported and skipped;
3. header check: two headers normalising to one name stop the conversion, naming both;
4. conversion: each data row is matched to its sheet's header map (one small row per sheet) and written as
   a headed CSV table per dataset and sheet, partitioned by ``file_id`` with dynamic overwrite, so a
   restarted run rewrites the same partitions instead of adding copies;
5. the conversion report is stored, then the deliveries join the ledger, marked as converted if their cells were
   there. A delivery without cells is tried again by later runs.

The columns of each bronze table keep their place for good: names seen first in a later delivery go to the end. The
stored order, not the header of some file, tells readers which value is which.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.text import normalize_header
from ledgerlake.pensions.datasets import BRONZE_TABLES, dataset, read_table
from ledgerlake.session import is_missing_path, run_concurrently, warehouse_root
from ledgerlake.sources.files import read_csv, write_csv, write_parquet
from ledgerlake.sources.ledger import (
    DELIVERY_KEY, append_to_ledger, ledger_exists, ingested_keys, pending_deliveries, read_ledger,
)
from ledgerlake.sources.workbooks import (
    display_headers, header_cells, header_collisions, scan_sheets, select_sheets,
)
from ledgerlake.sources.xlsx import read_workbooks, sheet_rows_for_listings

log = logging.getLogger(__name__)

# Place of a row in its sheet. Normalised headers hold no space, so none can clash with it.
ROW_NUMBER = "row number"

REPORT_SCHEMA = "file_id bigint, sheet string, dataset string, data_rows bigint, columns bigint"


class HeaderCollisionError(ValueError):
    """Two display headers of one sheet normalise to the same column name."""


@dataclass(frozen=True)
class Landing:
    """Where a landing run reads and writes."""

    warehouse: str

    @property
    def ledger(self) -> str:
        return f"{self.warehouse}/ledger/deliveries"

    def bronze(self, dataset: str, sheet: str) -> str:
        return f"{self.warehouse}/bronze/{dataset}__{sheet}"

    def columns(self, dataset: str, sheet: str) -> str:
        return f"{self.warehouse}/bronze_columns/{dataset}__{sheet}"

    @property
    def report(self) -> str:
        return f"{self.warehouse}/reports/landing_conversions"


def open_ledger(spark: SparkSession, source_dir: str, landing: Landing) -> None:
    """Fill a ledger that doesn't exist yet with the deliveries that the delivered bronze tables already hold."""
    if not ledger_exists(spark, landing.ledger):
        bronze = [read_table(spark, source_dir, t).select("file_id") for t in BRONZE_TABLES]
        append_to_ledger(ingested_keys(read_table(spark, source_dir, "landing_files"), bronze), landing.ledger, True)


def stored_columns(spark: SparkSession, landing: Landing, dataset: str, sheet: str) -> list[str]:
    """Columns of a bronze table in the order in which its files hold them; empty if it has none yet."""
    try:
        rows = spark.read.schema("position int, column_name string").parquet(landing.columns(dataset, sheet)).collect()
    except Exception as error:
        if is_missing_path(error):
            return []
        raise
    return list(dict.fromkeys(r["column_name"] for r in sorted(rows, key=lambda r: r["position"])))


def extend_columns(spark: SparkSession, landing: Landing, dataset: str, sheet: str, names: list[str]) -> list[str]:
    """The stored columns with those of ``names`` that are new at the end, stored before any row that uses them."""
    known = stored_columns(spark, landing, dataset, sheet)
    new = [n for n in names if n not in known]
    if new:
        rows = [(len(known) + k, n) for k, n in enumerate(new)]
        spark.createDataFrame(rows, "position int, column_name string").coalesce(1).write.mode("append").parquet(
            landing.columns(dataset, sheet))
    return known + new


def _chosen_files(listings: DataFrame, todo: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """For each pending delivery, the smallest of its listings whose cells are available."""
    decoded = sheet_rows.select("file_id").distinct()
    candidates = listings.join(todo.select(*DELIVERY_KEY), DELIVERY_KEY, "left_semi").join(decoded, "file_id", "left_semi")
    return candidates.groupBy(*DELIVERY_KEY).agg(F.min("file_id").alias("file_id"))


def convert(spark: SparkSession, listings: DataFrame, sheet_rows: DataFrame, manifest: DataFrame,
            todo: DataFrame, landing: Landing, numbered: bool = False) -> DataFrame:
    """Convert the found sheets of the ``todo`` deliveries; returns the stored conversion report.

    With ``numbered``, the bronze tables also hold each row's number in its sheet.

    Sheet status and the per-sheet header table (one row per sheet) are stored first; every later step reads
    them, so each per-dataset write is a scan of the cells joined to that small table, with no shuffle.
    """
    run = landing.warehouse
    chosen = _chosen_files(listings, todo, sheet_rows).select("file_id")
    status_path = write_parquet(select_sheets(listings.join(chosen, "file_id", "left_semi"), manifest),
                                f"{run}/reports/sheet_status")
    status = spark.read.parquet(status_path)
    missing = status.where(F.col("status") == "missing").count()
    if missing:
        log.warning("%d listed sheets are missing from their workbooks and skipped; see %s", missing, status_path)
    found = status.where(F.col("status") == "found").select("file_id", "sheet", "dataset")
    rows = sheet_rows.join(found, ["file_id", "sheet"], "left_semi")

    clashes_path = write_parquet(header_collisions(rows), f"{run}/reports/header_collisions")
    clashes = spark.read.parquet(clashes_path)
    c = clashes.orderBy("file_id", "sheet").first()
    if c:
        raise HeaderCollisionError(
            f"{clashes.count()} header collisions, listed in {clashes_path}; the first: file {c['file_id']} sheet {c['sheet']!r}: headers {c['raw_headers'][0]!r} and "
            f"{c['raw_headers'][1]!r} (positions {c['positions'][0]} and {c['positions'][1]}) both become "
            f"column {c['column_name']!r}")

    heads = display_headers(rows).join(found, ["file_id", "sheet"]).select(
        "file_id", "sheet", "dataset", "last_row", "headers",
        F.map_from_entries(F.transform("headers", lambda h: F.struct(
            normalize_header(h["header"]), (h["pos"] + 1).cast("int")))).alias("where"),
        F.size("headers").cast("bigint").alias("columns"))
    heads_path = write_parquet(heads, f"{run}/staging/sheet_headers")
    heads = spark.read.parquet(heads_path)

    # Column names per dataset and sheet, in first-seen order, reduced in Spark to one row per distinct
    # name, so what reaches the driver is bounded by the width of the tables, not by the number of sheets.
    names = (heads.select("dataset", "sheet", F.inline("headers"))
             .groupBy("dataset", "sheet", normalize_header("header").alias("column_name"))
             .agg(F.min("pos").alias("pos")).collect())
    layout: dict[tuple[str, str], dict[str, int]] = {}
    for r in names:
        layout.setdefault((r["dataset"], r["sheet"]), {})[r["column_name"]] = r["pos"]

    # Data rows (up to each sheet's last non-blank row) are stored once, laid out by dataset and sheet, so
    # each table's write reads only its own part; the per-sheet header map is joined back at write time
    # (one small row per sheet) instead of being copied onto every stored row.
    joined = sheet_rows.where(F.col("row_number") > 1).join(
        heads.select("file_id", "sheet", "dataset", "last_row"), ["file_id", "sheet"]).where(
        F.col("row_number") <= F.col("last_row")).select("file_id", "sheet", "dataset", "row_number", "cells")
    data_path = f"{run}/staging/sheet_data"
    joined.write.mode("overwrite").partitionBy("dataset", "sheet").parquet(data_path)
    data = spark.read.schema(joined.schema).parquet(data_path)
    maps = heads.select("file_id", "sheet", "where")

    def write_table(ds: str, sheet: str, cols: dict[str, int]) -> str:
        names = [c for c, _ in sorted(cols.items(), key=lambda kv: (kv[1], kv[0]))]
        columns = extend_columns(spark, landing, ds, sheet, names + [ROW_NUMBER] * numbered)
        part = data.where((F.col("dataset") == ds) & (F.col("sheet") == sheet)).join(maps, ["file_id", "sheet"])
        value = {c: F.try_element_at("cells", F.element_at("where", F.lit(c))) for c in columns}
        if ROW_NUMBER in value:
            value[ROW_NUMBER] = F.col("row_number").cast("string")
        part = part.select(*[v.alias(c) for c, v in value.items()], "file_id")
        return write_csv(part.hint("rebalance", "file_id"), landing.bronze(ds, sheet), partition_by=["file_id"], dynamic=True)

    run_concurrently([lambda k=k, v=v: write_table(k[0], k[1], v) for k, v in sorted(layout.items())])

    counts = data.groupBy("file_id", "sheet").agg(F.count(F.lit(1)).alias("data_rows"))
    report = heads.join(counts, ["file_id", "sheet"], "left").select(
        "file_id", "sheet", "dataset", F.coalesce("data_rows", F.lit(0)).cast("bigint").alias("data_rows"),
        "columns")
    write_parquet(report, landing.report)
    return spark.read.parquet(landing.report)


def run_landing(spark: SparkSession, source_dir: str, landing: Landing,
                sheet_rows: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """One landing run: returns (pending deliveries, conversion report), both stored before the ledger update.

    ``sheet_rows`` are the decoded cells to convert; by default the delivered ``sheet_rows`` table.
    """
    cells = sheet_rows if sheet_rows is not None else read_table(spark, source_dir, "sheet_rows")
    open_ledger(spark, source_dir, landing)
    return convert_listed(spark, read_table(spark, source_dir, "landing_files"), cells,
                read_table(spark, source_dir, "sheet_manifest"), landing)


def convert_listed(spark: SparkSession, listings: DataFrame, cells: DataFrame, manifest: DataFrame, landing: Landing,
                   reports: str = "reports", store=None, numbered: bool = False) -> tuple[DataFrame, DataFrame]:
    """Convert what the ledger doesn't hold as converted; returns (deliveries new to the ledger, conversion report).

    ``store`` gets the report before the ledger is written.
    """
    ledger = read_ledger(spark, landing.ledger)
    new_path = write_parquet(pending_deliveries(listings, ledger), f"{landing.warehouse}/{reports}/pending_deliveries")
    todo_path = write_parquet(pending_deliveries(listings, ledger.where("converted")),
                              f"{landing.warehouse}/{reports}/unconverted_deliveries")
    new, todo = spark.read.parquet(new_path), spark.read.parquet(todo_path)
    report = convert(spark, listings, cells, manifest, todo, landing, numbered)
    if store is not None:
        store(report)
    converted = _chosen_files(listings, todo, cells)
    append_to_ledger(new.join(converted, DELIVERY_KEY, "left_anti"), landing.ledger, False)
    append_to_ledger(converted, landing.ledger, True)
    return new, report


def landing_to_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    """Convert every allow-listed sheet of not-yet-ingested deliveries; returns one row per converted sheet."""
    _, report = run_landing(spark, source_dir, Landing(warehouse_root(spark)))
    return report


def ingest_once(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deliveries that needed ingestion in this run; they are converted, then recorded in the ledger."""
    todo, _ = run_landing(spark, source_dir, Landing(warehouse_root(spark)))
    return todo.select(*DELIVERY_KEY, "file_id")


def converted_bronze(spark: SparkSession, landing: Landing, dataset: str, sheet: str) -> DataFrame | None:
    """Rows converted into the bronze store for one dataset and sheet (None when there are none)."""
    columns = stored_columns(spark, landing, dataset, sheet)
    if not columns:
        return None
    return read_csv(spark, landing.bronze(dataset, sheet), columns).withColumn(
        "file_id", F.col("file_id").cast("bigint")).drop(ROW_NUMBER)


def listed_sheets(spark: SparkSession, source_dir: str) -> dict[str, list[str]]:
    """The sheets that feed each dataset, from the allow-list."""
    sheets: dict[str, list[str]] = {}
    for r in sorted(read_table(spark, source_dir, "sheet_manifest").select("dataset", "sheet").distinct().collect()):
        sheets.setdefault(r["dataset"], []).append(r["sheet"])
    return sheets


def converted_lines(spark: SparkSession, landing: Landing, name: str, sheets: list[str]) -> DataFrame | None:
    """Rows of a dataset that landing runs have converted, from all its sheets (None when there are none)."""
    parts = [(s, converted_bronze(spark, landing, name, s)) for s in sheets]
    parts = [t.withColumn("sheet", F.lit(s)) if dataset(name).sheet is not None else t for s, t in parts if t is not None]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts) if parts else None


def bronze_lines(spark: SparkSession, source_dir: str, landing: Landing, name: str,
                 sheets: dict[str, list[str]] | None = None) -> DataFrame:
    """All bronze rows of a dataset: the delivered ones and those that landing runs have converted in the warehouse.

    Converted sheets may carry extra columns (notes, unnamed cells); columns are matched by name and a column missing on
    one side reads as null.
    """
    delivered = dataset(name).read_bronze(spark, source_dir)
    if sheets is None:
        sheets = listed_sheets(spark, source_dir) if ledger_exists(spark, landing.ledger) else {}
    converted = converted_lines(spark, landing, name, sheets.get(name, []))
    return delivered if converted is None else delivered.unionByName(converted, allowMissingColumns=True)


def sheet_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every delivered workbook's sheets sorted into found, missing and unlisted against the allow-list."""
    return select_sheets(read_table(spark, source_dir, "landing_files"), read_table(spark, source_dir, "sheet_manifest"))


def sheet_cells(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decoded sheets read as tables, first row as header: one row per data cell."""
    return scan_sheets(read_table(spark, source_dir, "sheet_rows"))


def sheet_headers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every header cell with the column name it becomes and whether that name collides."""
    return header_cells(read_table(spark, source_dir, "sheet_rows"))


def sheet_header_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sheets whose display headers normalise to the same column name, which stops their conversion."""
    return header_collisions(read_table(spark, source_dir, "sheet_rows"))


def decoded_sheet_rows(spark: SparkSession, source_dir: str, workbook_root: str) -> DataFrame:
    """Cells of the delivered workbook files under ``workbook_root``, decoded on the executors.

    Only allow-listed sheet names are decoded; rows are attached to their listings by path and size.
    """
    manifest = read_table(spark, source_dir, "sheet_manifest").select("sheet").distinct().collect()
    decoded = read_workbooks(spark, workbook_root, sheets=sorted(r["sheet"] for r in manifest))
    return sheet_rows_for_listings(decoded, read_table(spark, source_dir, "landing_files"), workbook_root)


def landing_from_workbooks(spark: SparkSession, source_dir: str, workbook_root: str, landing: Landing) -> DataFrame:
    """Landing run that reads the workbook files themselves instead of pre-decoded cells."""
    _, report = run_landing(spark, source_dir, landing, decoded_sheet_rows(spark, source_dir, workbook_root))
    return report
