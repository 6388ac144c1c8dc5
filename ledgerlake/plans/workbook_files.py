"""Jobs over workbooks delivered as files: landing their sheets as text tables, and changes of their columns."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ledgerlake.functions.numbers import fits_bigint
from ledgerlake.functions.text import col, csv_missing_to_null, normalize_header, null_sentinels, strip
from ledgerlake.operators.diagnostics import coerces_to_null
from ledgerlake.pensions.datasets import read_table
from ledgerlake.plans.landing import ROW_NUMBER, Landing, convert_listed, stored_columns
from ledgerlake.session import stage, warehouse_root
from ledgerlake.sources.files import read_csv, write_parquet
from ledgerlake.sources.ledger import DELIVERY_KEY, read_ledger
from ledgerlake.sources.workbooks import workbook_name
from ledgerlake.sources.xlsx import decode_deliveries

log = logging.getLogger(__name__)

CELLS_SCHEMA = "file_id bigint, sheet string, dataset string, row_number bigint, column_name string, value string"


def _with_listed_sheets(files: DataFrame, manifest: DataFrame) -> DataFrame:
    """``files`` with the names of the sheets that the allow-list has for each workbook."""
    listed = manifest.groupBy("workbook").agg(F.collect_set("sheet").alias("sheets"))
    return files.withColumn("workbook", workbook_name()).join(listed, "workbook", "left").withColumn(
        "sheets", F.coalesce("sheets", F.array().cast("array<string>")))


def land_workbooks(spark: SparkSession, files: DataFrame, manifest: DataFrame, landing: Landing) -> DataFrame:
    """Convert the listed sheets of workbooks that the ledger doesn't hold as converted; returns the conversion report.

    ``files`` has ``file_id, path, modified_at, content``. Unreadable workbooks are stored in a report and tried again
    by later runs.
    """
    sized = files.withColumn("size_bytes", F.octet_length("content").cast("bigint"))
    pending = sized.join(read_ledger(spark, landing.ledger).where("converted"), DELIVERY_KEY, "left_anti")
    decoded = stage(decode_deliveries(_with_listed_sheets(pending, manifest)), "decoded_workbooks")

    keys = pending.select("file_id", *DELIVERY_KEY)
    broken_path = write_parquet(keys.join(decoded.where("problem is not null").select("file_id", "problem"), "file_id"),
                                f"{landing.warehouse}/reports/unreadable_workbooks")
    broken = spark.read.parquet(broken_path).count()
    if broken:
        log.warning("%d workbooks can't be read and are skipped; see %s", broken, broken_path)

    sheets = decoded.where("row_number = 0").groupBy("file_id").agg(F.collect_set("sheet").alias("sheet_names"))
    listings = stage(keys.join(sheets, "file_id", "left").withColumn(
        "sheet_names", F.coalesce("sheet_names", F.array().cast("array<string>"))), "workbook_listings")
    cells = decoded.where("problem is null").drop("problem")
    _, report = convert_listed(spark, listings, cells, manifest, landing, numbered=True)
    return report


def stored_cells(spark: SparkSession, landing: Landing, dataset: str, sheet: str) -> DataFrame | None:
    """Non-empty cells of one bronze table with their row numbers and column names (None without such a table)."""
    columns = stored_columns(spark, landing, dataset, sheet)
    if ROW_NUMBER not in columns:
        return None
    table = read_csv(spark, landing.bronze(dataset, sheet), columns, missing_tokens=False)
    if "file_id" not in table.columns:
        return None
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), col(c).alias("value")) for c in columns if c != ROW_NUMBER])
    return table.select(
        F.col("file_id").cast("bigint").alias("file_id"), F.lit(sheet).alias("sheet"), F.lit(dataset).alias("dataset"),
        col(ROW_NUMBER).cast("bigint").alias("row_number"), F.inline(cells)).where("value is not null")


def workbook_cells(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the delivered workbook files, then read every non-empty cell of their listed sheets back from bronze."""
    files, manifest = read_table(spark, source_dir, "workbook_files"), read_table(spark, source_dir, "sheet_manifest")
    landing = Landing(warehouse_root(spark))
    land_workbooks(spark, files, manifest, landing)
    tables = [stored_cells(spark, landing, r["dataset"], r["sheet"])
              for r in manifest.select("dataset", "sheet").distinct().collect()]
    cells = reduce(DataFrame.unionByName, [t for t in tables if t is not None], spark.createDataFrame([], CELLS_SCHEMA))
    return cells.join(files.select("file_id"), "file_id", "left_semi")


def header_places(decoded: DataFrame) -> DataFrame:
    """``file_id, sheet, column_name, place`` (from 1) of every header in decoded workbooks; blank headers are left out."""
    return decoded.where("row_number = 1").select("file_id", "sheet", F.posexplode("cells").alias("at", "header")).where(
        strip("header") != "").select("file_id", "sheet", normalize_header("header").alias("column_name"),
                                      (F.col("at") + 1).cast("bigint").alias("place"))


def column_changes(files: DataFrame, manifest: DataFrame, kinds: DataFrame) -> DataFrame:
    """Columns that a sheet gained, lost or moved since the previous readable delivery of the same path.

    A sheet's first delivery has nothing to compare with and gives no rows; blank headers are left out.
    """
    decoded = stage(decode_deliveries(_with_listed_sheets(files, manifest), headers_only=True), "workbook_headers")
    listed = manifest.select("workbook", "sheet", "dataset").distinct()
    held = decoded.where("row_number = 0").select("file_id", "sheet").join(
        files.select("file_id", "path", "modified_at", workbook_name().alias("workbook")), "file_id").join(
        listed, ["workbook", "sheet"])
    earlier = W.partitionBy("path", "sheet").orderBy(F.unix_micros("modified_at")).rangeBetween(W.unboundedPreceding, -1)
    pairs = held.select("file_id", "sheet", "dataset", F.max(F.struct("modified_at", "file_id")).over(earlier)["file_id"].alias(
        "previous_id")).where("previous_id is not null")

    headers = header_places(decoded)
    nowhere = F.lit(None).cast("bigint")
    now = pairs.join(headers, ["file_id", "sheet"]).select(
        "file_id", "sheet", "dataset", "column_name", nowhere.alias("before"), F.col("place").alias("after"))
    then = pairs.join(headers.withColumnRenamed("file_id", "previous_id"), ["previous_id", "sheet"]).select(
        "file_id", "sheet", "dataset", "column_name", F.col("place").alias("before"), nowhere.alias("after"))
    both = now.unionByName(then).groupBy("file_id", "sheet", "dataset", "column_name").agg(
        F.min("before").alias("previous_position"), F.min("after").alias("position"))
    change = F.when(F.col("previous_position").isNull(), "added").when(F.col("position").isNull(), "removed").otherwise("moved")
    declared = kinds.select("dataset", "column_name").distinct().withColumn("declared", F.lit(True))
    return both.where(~F.col("previous_position").eqNullSafe(F.col("position"))).join(
        declared, ["dataset", "column_name"], "left").select(
        "file_id", "sheet", "column_name", "dataset", change.alias("change"), "previous_position", "position",
        F.coalesce("declared", F.lit(False)).alias("declared"))


def workbook_column_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each delivered sheet's columns differ from its previous delivery."""
    return column_changes(*[read_table(spark, source_dir, t) for t in ("workbook_files", "sheet_manifest", "column_kinds")])


def column_letters(place: Column) -> Column:
    """Name of a sheet's column, such as AB for the 28th; a sheet has no column beyond XFD."""
    letter = lambda n: F.char(65 + n % 26)
    tens = F.floor((place - 1) / 26)
    hundreds = F.floor((tens - 1) / 26)
    return F.concat_ws("", F.when(hundreds > 0, letter(hundreds - 1)), F.when(tens > 0, letter(tens - 1)), letter(place - 1))


def cells_to_correct(cells: DataFrame, places: DataFrame, kinds: DataFrame) -> DataFrame:
    """Cells whose value cleaning would lose (``rejected``) or that turn a column of whole numbers into fractions (``not whole``).

    ``cells`` are those of :func:`workbook_cells`, ``places`` those of :func:`header_places`. There is one row for each cell
    and declared kind with a problem. Missing markers are no problem. Only the cell and its column's kinds decide.
    """
    declared = kinds.groupBy("dataset", "column_name").agg(F.collect_set("kind").alias("kinds")).select(
        "dataset", "column_name", F.explode("kinds").alias("kind"), F.array_contains("kinds", "int").alias("has_int"))
    cleaned, kind = null_sentinels(csv_missing_to_null("value")), F.col("kind")
    lost = coerces_to_null(cleaned, kind, F.col("has_int") & (kind == "boolean"))
    problem = F.when(lost, "rejected").when((kind == "int") & ~fits_bigint(cleaned), "not whole")
    found = cells.join(declared, ["dataset", "column_name"]).where(cleaned.isNotNull()).withColumn("problem", problem).where(
        "problem is not null")
    return found.join(places, ["file_id", "sheet", "column_name"]).select(
        "file_id", "sheet", F.concat(column_letters(F.col("place")), F.col("row_number").cast("string")).alias("cell"), "dataset",
        "column_name", "kind", "problem", "value")


def workbook_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the keepers of delivered workbooks should correct, each cell with its address in the sheet."""
    files, manifest, kinds = [read_table(spark, source_dir, t) for t in ("workbook_files", "sheet_manifest", "column_kinds")]
    headers = stage(decode_deliveries(_with_listed_sheets(files, manifest), headers_only=True), "workbook_headers")
    found = cells_to_correct(workbook_cells(spark, source_dir), header_places(headers).distinct(), kinds)
    return found.join(files.select("file_id", "path").distinct(), "file_id").select(
        "file_id", "path", "sheet", "cell", "dataset", "column_name", "kind", "problem", "value")
