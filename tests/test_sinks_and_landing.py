"""Sinks, the ingestion ledger, landing conversion and the listing stream, on small hand-built inputs."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerlake.plans.landing import HeaderCollisionError, Landing, run_landing
from ledgerlake.pensions.datasets import BRONZE_TABLES
from ledgerlake.sources.files import read_csv, read_partitioned, write_csv, write_parquet, write_partitioned
from ledgerlake.operators.contract import Contract
from ledgerlake.plans.landing import converted_bronze
from ledgerlake.plans.silver import build_silver
from ledgerlake.sources.ledger import read_ledger
from ledgerlake.streaming.landing_stream import run_landing_stream


def test_partitioned_overwrite_replaces_all_years_and_keeps_null(spark, scratch):
    path = os.path.join(scratch, "fact")
    first = spark.createDataFrame([(1, 2020, 1.0), (2, 2021, 2.0)], "equableid bigint, year bigint, ava double")
    write_partitioned(first, path)
    second = spark.createDataFrame([(3, 2021, 3.0), (4, None, 4.0)], "equableid bigint, year bigint, ava double")
    write_partitioned(second, path)
    back = read_partitioned(spark, path, second)
    assert back.columns == ["equableid", "year", "ava"]
    assert sorted(tuple(r) for r in back.collect()) == [(3, 2021, 3.0), (4, None, 4.0)]
    pruned = read_partitioned(spark, path, second, where=F.col("year").between(2021, 2021))
    plan = pruned._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "year" in plan
    assert [tuple(r) for r in pruned.collect()] == [(3, 2021, 3.0)]


def test_parquet_sink_truncates_to_millis(spark, scratch):
    df = spark.sql("SELECT timestamp_ntz'2020-01-01 01:02:03.123999' AS t, 1 AS k")
    back = spark.read.parquet(write_parquet(df, os.path.join(scratch, "t")))
    assert back.collect()[0]["t"] == dt.datetime(2020, 1, 1, 1, 2, 3, 123000)
    assert dict(back.dtypes)["t"] == "timestamp_ntz"


def test_csv_round_trip_keeps_awkward_values(spark, scratch):
    # Made-up cell values chosen to stress quoting, white space and line breaks.
    values = ['a,b', 'say "hi"', "two\nlines", "  padded  ", "\ttab", "naïve – ü", "", "NA", None, "N/R", '"', "\\"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i string, v string").repartition(3)
    path = write_csv(df, os.path.join(scratch, "csv"))
    write_csv(df, path)
    back = {r["i"]: r["v"] for r in read_csv(spark, path, ["i", "v"]).collect()}
    expected = {str(i): (None if v in ("", "NA", None) else v) for i, v in enumerate(values)}
    assert back == expected


def _write(path, rows, schema):
    pq.write_table(pa.Table.from_pylist(rows, schema=schema), path)


def _deliveries(root, listings, sheets, bronze_ids=()):
    """Write made-up delivery tables (listings, decoded cells, allow-list, bronze ids) for one test."""
    listing_schema = pa.schema([("file_id", pa.int64()), ("path", pa.string()), ("modified_at", pa.timestamp("us", tz="UTC")),
                                ("size_bytes", pa.int64()), ("content_hash", pa.string()), ("sheet_names", pa.list_(pa.string()))])
    _write(os.path.join(root, "landing_files.parquet"), listings, listing_schema)
    rows_schema = pa.schema([("file_id", pa.int64()), ("sheet", pa.string()), ("row_number", pa.int64()),
                             ("cells", pa.list_(pa.string()))])
    _write(os.path.join(root, "sheet_rows.parquet"), sheets, rows_schema)
    manifest = [{"workbook": "Plan Finance Full.xlsx", "sheet": "Combined", "dataset": "finance_full"},
                {"workbook": "Plan Finance Full.xlsx", "sheet": "Extra", "dataset": "finance_full"}]
    _write(os.path.join(root, "sheet_manifest.parquet"), manifest,
           pa.schema([("workbook", pa.string()), ("sheet", pa.string()), ("dataset", pa.string())]))
    for t in BRONZE_TABLES:
        _write(os.path.join(root, f"{t}.parquet"), [{"equableid": "1", "file_id": i} for i in bronze_ids],
               pa.schema([("equableid", pa.string()), ("file_id", pa.int64())]))


def _listing(file_id, when, size, sheets=("Combined",)):
    """A made-up listing of one workbook delivery."""
    return {"file_id": file_id, "path": "landing/incoming/Plan Finance Full.xlsx",
            "modified_at": dt.datetime(2026, 1, when, tzinfo=dt.timezone.utc), "size_bytes": size,
            "content_hash": f"h{size}", "sheet_names": list(sheets)}


# Made-up decoded cells of one delivered sheet: display headers (one blank), a short row, a blank last row.
SHEET = [
    {"file_id": 2, "sheet": "Combined", "row_number": 1, "cells": [" EquableId ", "Year", None, "AVA"]},
    {"file_id": 2, "sheet": "Combined", "row_number": 2, "cells": ["7301", "2020", "x", "5"]},
    {"file_id": 2, "sheet": "Combined", "row_number": 3, "cells": ["7301", "2021"]},
    {"file_id": 2, "sheet": "Combined", "row_number": 4, "cells": [None, None, None, None]},
]


def test_landing_converts_once_and_picks_up_redelivery(spark, scratch):
    source = os.path.join(scratch, "in")
    os.makedirs(source)
    # File 1 is already in bronze; file 3 lists the same delivery as file 1; file 2 is new.
    _deliveries(source, [_listing(1, 1, 10), _listing(3, 1, 10), _listing(2, 2, 20, ("Combined", "Notes"))], SHEET,
                bronze_ids=[1])
    landing = Landing(os.path.join(scratch, "wh"))
    todo, report = run_landing(spark, source, landing)
    assert [(r["file_id"], r["size_bytes"]) for r in todo.collect()] == [(2, 20)]
    assert [tuple(r) for r in report.collect()] == [(2, "Combined", "finance_full", 2, 4)]
    bronze = read_csv(spark, landing.bronze("finance_full", "Combined"),
                      ["equableid", "year", "unnamed:_2", "ava"]).orderBy("year")
    assert [tuple(r) for r in bronze.collect()] == [("7301", "2020", "x", "5", 2), ("7301", "2021", None, None, 2)]
    missing = spark.read.parquet(f"{landing.warehouse}/reports/sheet_status").where("status = 'missing'").collect()
    assert [(r["file_id"], r["sheet"]) for r in missing] == [(2, "Extra")]

    todo2, report2 = run_landing(spark, source, landing)
    assert todo2.count() == 0 and report2.count() == 0
    # The delivery that bronze already held and the converted one, each once.
    ledger = [(r["file_id"], r["converted"]) for r in read_ledger(spark, landing.ledger).orderBy("file_id").collect()]
    assert ledger == [(1, True), (2, True)]

    # A changed file delivered again under the same name is a new delivery.
    _deliveries(source, [_listing(1, 1, 10), _listing(3, 1, 10), _listing(2, 2, 20), _listing(4, 3, 30)],
                SHEET + [dict(r, file_id=4) for r in SHEET], bronze_ids=[1])
    todo3, report3 = run_landing(spark, source, landing)
    assert [r["file_id"] for r in todo3.collect()] == [4]
    assert [r["data_rows"] for r in report3.collect()] == [2]


def test_landing_stops_on_header_collision(spark, scratch):
    source = os.path.join(scratch, "in")
    os.makedirs(source)
    clash = [{"file_id": 2, "sheet": "Combined", "row_number": 1, "cells": ["A B", "a/b"]},
             {"file_id": 2, "sheet": "Combined", "row_number": 2, "cells": ["1", "2"]}]
    _deliveries(source, [_listing(2, 2, 20)], clash)
    with pytest.raises(HeaderCollisionError, match="'A B' and 'a/b'"):
        run_landing(spark, source, Landing(os.path.join(scratch, "wh")))


def test_stream_converts_each_delivery_once_across_restarts(spark, scratch):
    source = os.path.join(scratch, "in")
    os.makedirs(source)
    _deliveries(source, [_listing(1, 1, 10), _listing(2, 2, 20)], SHEET, bronze_ids=[1])
    landing = Landing(os.path.join(scratch, "wh"))
    checkpoint = os.path.join(scratch, "cp")
    first = run_landing_stream(spark, source, landing, checkpoint)
    assert [tuple(r) for r in first.collect()] == [(2, "Combined", "finance_full", 2, 4)]
    again = run_landing_stream(spark, source, landing, checkpoint)
    assert again.count() == 1
    # The same listings arriving again in a new file add nothing.
    pq.write_table(pq.read_table(os.path.join(source, "landing_files.parquet")),
                   os.path.join(source, "landing_files_2.parquet"))
    third = run_landing_stream(spark, source, landing, checkpoint)
    assert third.count() == 1


def test_unknown_dataset_fails_listing_valid_names(spark, sf001, scratch):
    from ledgerlake.plans.silver import run_silver

    target = os.path.join(scratch, "wh")
    with pytest.raises(ValueError, match="finance_full.*unfunded_liabilities|valid datasets are"):
        run_silver(spark, sf001, target, "no_such_dataset")
    assert not os.path.exists(os.path.join(target, "silver"))


def test_silver_rerun_gives_identical_tables(spark, sf001, scratch):
    from ledgerlake.plans.silver import run_silver

    target = os.path.join(scratch, "wh")
    run_silver(spark, sf001, target, "finance_investments").collect()
    first = sorted(map(tuple, spark.read.parquet(os.path.join(target, "silver", "finance_investments")).collect()), key=repr)
    run_silver(spark, sf001, target, "finance_investments").collect()
    second = sorted(map(tuple, spark.read.parquet(os.path.join(target, "silver", "finance_investments")).collect()), key=repr)
    assert first == second and len(first) > 0


def test_columns_keep_their_place_when_a_later_delivery_moves_them(spark, scratch):
    source = os.path.join(scratch, "in")
    os.makedirs(source)
    landing = Landing(os.path.join(scratch, "wh"))
    # Made-up deliveries: the second has other columns in another order, one header with a line break.
    moved = [{"file_id": 4, "sheet": "Combined", "row_number": 1, "cells": ["AVA", "Note\nof plan", "EquableId", "Year"]},
             {"file_id": 4, "sheet": "Combined", "row_number": 2, "cells": ["9", "n", "7302", "2022"]}]
    _deliveries(source, [_listing(2, 2, 20)], SHEET)
    run_landing(spark, source, landing)
    _deliveries(source, [_listing(2, 2, 20), _listing(4, 3, 30)], SHEET + moved)
    run_landing(spark, source, landing)
    rows = converted_bronze(spark, landing, "finance_full", "Combined").orderBy("year")
    assert [(r["equableid"], r["year"], r["ava"], r["file_id"]) for r in rows.collect()] == [
        ("7301", "2020", "5", 2), ("7301", "2021", None, 2), ("7302", "2022", "9", 4)]
    note = next(c for c in rows.columns if c.startswith("note"))
    assert [r[note] for r in rows.collect()] == [None, None, "n"]
    typed = build_silver(rows, Contract("finance_full", {"int": ("year",), "float": ("ava",)})).table.orderBy("year")
    assert [(r["year"], r["ava"]) for r in typed.collect()] == [(2020, 5.0), (2021, None), (2022, 9.0)]


def test_delivery_whose_cells_come_later_is_converted_once(spark, scratch):
    source = os.path.join(scratch, "in")
    os.makedirs(source)
    landing = Landing(os.path.join(scratch, "wh"))
    _deliveries(source, [_listing(2, 2, 20)], [dict(r, file_id=99) for r in SHEET])
    new, report = run_landing(spark, source, landing)
    assert (new.count(), report.count()) == (1, 0)
    _deliveries(source, [_listing(2, 2, 20)], SHEET)
    new, report = run_landing(spark, source, landing)
    assert (new.count(), report.count()) == (0, 1)
    new, report = run_landing(spark, source, landing)
    assert (new.count(), report.count()) == (0, 0)


def test_stream_replay_after_a_stop_keeps_its_report(spark, scratch):
    source = os.path.join(scratch, "in")
    os.makedirs(source)
    _deliveries(source, [_listing(1, 1, 10), _listing(2, 2, 20)], SHEET, bronze_ids=[1])
    listing = os.path.join(source, "landing_files.parquet")
    os.rename(listing, os.path.join(source, "part"))
    os.makedirs(listing)
    os.rename(os.path.join(source, "part"), os.path.join(listing, "part-0.parquet"))
    landing, checkpoint = Landing(os.path.join(scratch, "wh")), os.path.join(scratch, "cp")
    assert run_landing_stream(spark, source, landing, checkpoint).count() == 1
    # As if the run had ended after the ledger was written and before the batch was committed.
    os.remove(os.path.join(checkpoint, "commits", "0"))
    if os.path.exists(os.path.join(checkpoint, "commits", ".0.crc")):
        os.remove(os.path.join(checkpoint, "commits", ".0.crc"))
    assert run_landing_stream(spark, source, landing, checkpoint).count() == 1
    # A delivery that bronze held from the start is listed again under a new id.
    pq.write_table(pa.Table.from_pylist([_listing(7, 1, 10)], pq.read_schema(os.path.join(listing, "part-0.parquet"))),
                   os.path.join(listing, "part-1.parquet"))
    assert run_landing_stream(spark, source, landing, checkpoint).count() == 1
