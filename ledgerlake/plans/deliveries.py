"""Newly delivered workbooks: adding them to stored silver tables, and watching for those that are overdue."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.functions.text import col
from ledgerlake.operators.contract import (
    Contract, Resolution, apply_contract, csv_scan, long_cells, resolve, truncate_timestamps,
)
from ledgerlake.operators.profiling import union_all
from ledgerlake.operators.versions import line_versions
from ledgerlake.pensions.datasets import DATASETS, load_contracts, read_table
from ledgerlake.plans.landing import Landing, converted_lines, listed_sheets
from ledgerlake.plans.refresh import run_refresh
from ledgerlake.plans.silver import full_build, has_silver, write_silver
from ledgerlake.plans.workbook_files import land_workbooks
from ledgerlake.session import run_concurrently, stage, warehouse_root
from ledgerlake.sources.files import write_parquet

log = logging.getLogger(__name__)

MAX_DAYS = 8
HISTORY_SUMMARY = ("equableid", "year", "month", "valid_from", "valid_to", "file_id", "ava", "aal", "uaal", "mva", "adec",
                   "fundedratio_actuarial", "arr", "discountrate")


def joint_type(stored: str | None, new: str, stored_empty, new_empty) -> str | None:
    """Type that CSV inference gives old and new lines of a column together, from the type of each part.

    ``stored`` is None if the old lines lack the column; the other two arguments tell whether a part has no value. None
    means that the old lines would have to be text again.
    """
    if stored is None:
        return "double" if new == "bigint" else new
    if stored == new or stored == "string":
        return stored
    if {stored, new} == {"bigint", "double"}:
        return "double"
    if new == "double" and new_empty():
        return stored
    return new if stored == "double" and stored_empty() else None


def joint_resolution(stored: DataFrame, text: DataFrame, contract: Contract) -> Resolution | None:
    """Types for new lines that fit both them and the stored table; None if the table has to be typed again."""
    own, before = resolve(text, contract), dict(stored.dtypes)
    empty = lambda df, c: lambda: not df.where(col(c).isNotNull()).take(1)
    inferred = {c: joint_type(before.get(c), t, empty(stored, c), empty(text, c)) for c, t in own.inferred.items()}
    if None in inferred.values():
        return None
    return Resolution({c: "double" if before.get(c) == "double" else t for c, t in own.int_types.items()}, inferred)


def add_deliveries(spark: SparkSession, source_dir: str, warehouse: str, name: str, contract: Contract, sheets: list[str]) -> None:
    """Add converted lines to a stored silver table that holds none of their delivery yet; old lines aren't typed again.

    The result equals a full build over all lines. New types of stored columns are casts (whole numbers to fractions). Only
    when a column of numbers turns out to be text does the table need its bronze lines again.
    """
    path = f"{warehouse}/silver/{name}"
    stored, lines = spark.read.parquet(path), converted_lines(spark, Landing(warehouse), name, sheets)
    if lines is None:
        return
    new = csv_scan(lines.join(stored.select("file_id").distinct(), "file_id", "left_anti").select(*map(col, lines.columns)))
    for c in set(stored.columns) - set(new.columns):
        new = new.withColumn(c, F.lit(None).cast("string"))
    text = stage(new, "new_lines")
    if not text.take(1):
        return
    resolution = joint_resolution(stored, text, contract) if stored.take(1) else None
    if resolution is None:
        log.warning("%s: a column changed to text; building the table again", name)
        write_silver(full_build(spark, source_dir, name, warehouse), warehouse)
        return
    typed = truncate_timestamps(apply_contract(text, contract, resolution))
    if dict(typed.dtypes) == dict(stored.dtypes):
        typed.select(*map(col, stored.columns)).write.mode("append").parquet(path)
        return
    types = dict(typed.dtypes)
    widened = stored.select(*[col(c).cast(types[c]).alias(c) for c in stored.columns])
    # Stored first, since a table can't be replaced while it is read.
    write_parquet(stage(widened.unionByName(typed, allowMissingColumns=True), "widened"), path)


def column_contents(table: DataFrame, dataset: str, columns: list[str]) -> DataFrame:
    """``dataset, column_name, column_type, value_count, distinct_count`` of the given columns."""
    types = dict(table.dtypes)
    # Adding zero turns -0.0 into 0.0, which is the same number but other text.
    value = lambda c: (col(c) + F.lit(0.0) if types[c] == "double" else col(c)).cast("string")
    cells = long_cells(table, [(c, value(c)) for c in columns]).where("value is not null")
    counts = cells.groupBy("column_name", "value").count().groupBy("column_name").agg(
        F.sum("count").alias("value_count"), F.count("*").alias("distinct_count"))
    names = table.sparkSession.createDataFrame([(dataset, c, types[c]) for c in columns],
                                               "dataset string, column_name string, column_type string")
    return names.join(counts, "column_name", "left").na.fill(0, ["value_count", "distinct_count"]).select(
        "dataset", "column_name", "column_type", "value_count", "distinct_count")


def add_workbooks(spark: SparkSession, source_dir: str, warehouse: str, names: list[str] | None = None) -> dict[str, Contract]:
    """Land delivered workbook files and add their lines to stored silver (all tables, or ``names``); returns the contracts.

    Without stored silver tables, a daily refresh builds them first. Workbooks that can't be read are reported and
    skipped. A rerun without new workbooks changes nothing.
    """
    if not all(has_silver(spark, warehouse, n) for n in DATASETS):
        run_refresh(spark, source_dir, warehouse)
    land_workbooks(spark, read_table(spark, source_dir, "workbook_files"), read_table(spark, source_dir, "sheet_manifest"),
                   Landing(warehouse))
    contracts, sheets = load_contracts(spark, source_dir), listed_sheets(spark, source_dir)
    run_concurrently([lambda n=n: add_deliveries(spark, source_dir, warehouse, n, contracts.get(n, Contract(n)), sheets.get(n, []))
                      for n in names or DATASETS])
    return contracts


def incremental_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Add delivered workbook files to stored silver; returns what each declared column holds."""
    warehouse = warehouse_root(spark)
    contracts = add_workbooks(spark, source_dir, warehouse)
    contents = []
    for name in DATASETS:
        table = spark.read.parquet(f"{warehouse}/silver/{name}")
        listed = contracts.get(name, Contract(name)).listed
        if columns := [c for c in table.columns if c in listed]:
            contents.append(column_contents(table, name, columns))
    return union_all(contents)


def plan_line_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every reported version of the finance panel's lines, written in full; returns the main funding measures.

    :func:`ledgerlake.operators.versions.valid_at` reads the lines of any date from the stored history.
    """
    warehouse = warehouse_root(spark)
    add_workbooks(spark, source_dir, warehouse, ["finance_full"])
    dates = union_all([read_table(spark, source_dir, t).select("file_id", "modified_at") for t in ("landing_files", "workbook_files")])
    panel = spark.read.parquet(f"{warehouse}/silver/finance_full")
    path = write_parquet(line_versions(panel, dates, DATASETS["finance_full"].grain), f"{warehouse}/history/finance_full")
    return spark.read.parquet(path).select(*HISTORY_SUMMARY)


def overdue_deliveries(deliveries: DataFrame, max_days: int = MAX_DAYS) -> DataFrame:
    """Deliveries (``path``, ``modified_at``) whose successor of the same path came later than ``max_days``, or not at all.

    A missing successor is overdue once any path has a delivery after the due time. Repeated listings count once.
    """
    listed = deliveries.select("path", "modified_at").distinct()
    due = F.col("modified_at") + F.make_dt_interval(hours=F.lit(24 * max_days))
    following = F.lead("modified_at").over(Window.partitionBy("path").orderBy("modified_at"))
    latest = listed.agg(F.max("modified_at").alias("latest"))
    return listed.select("path", F.col("modified_at").alias("delivered_at"), due.alias("due_at"), following.alias("following")).join(
        F.broadcast(latest)).where(F.coalesce("following", "latest") > F.col("due_at")).select("path", "delivered_at", "due_at")


def watch_deliveries(spark: SparkSession, source_dir: str, warehouse: str, max_days: int = MAX_DAYS,
                     files_per_batch: int | None = None) -> DataFrame:
    """Read all listings available now as a stream, then stop; returns the overdue deliveries found so far.

    Each micro-batch stores its deliveries under its own number and replaces the report, so a restart neither repeats nor
    loses any, and the order of arrival doesn't matter.
    """
    seen, report = f"{warehouse}/deliveries_seen", f"{warehouse}/reports/overdue_deliveries"

    def micro_batch(batch: DataFrame, number: int) -> None:
        batch.distinct().write.mode("overwrite").parquet(f"{seen}/batch={number}")
        write_parquet(overdue_deliveries(batch.sparkSession.read.parquet(seen), max_days), report)

    def listings(table: str) -> DataFrame:
        reader = spark.readStream.schema("path string, modified_at timestamp")
        reader = reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader
        return reader.parquet(f"{source_dir.rstrip('/')}/{table}*.parquet")

    both = listings("landing_files").union(listings("workbook_files"))
    both.writeStream.foreachBatch(micro_batch).option("checkpointLocation", f"{warehouse}/checkpoints/deliveries").trigger(
        availableNow=True).start().awaitTermination()
    return spark.read.parquet(report)


def late_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deliveries whose successor is overdue, from all listings and workbook files."""
    return watch_deliveries(spark, source_dir, warehouse_root(spark))
