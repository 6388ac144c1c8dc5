"""Workbooks delivered as files, compared with plain loops over the decoder's rows."""

import os

import pyarrow.parquet as pq

from ledgerlake.functions.text import normalize_header_name
from ledgerlake.pensions.datasets import read_table
from ledgerlake.plans.landing import Landing
from ledgerlake.plans.workbook_files import land_workbooks, workbook_cells, workbook_column_changes
from ledgerlake.sources.xlsx import _number, decode_workbook


def delivered(source):
    """Readable workbooks of ``source``: file, and the decoded lines of each listed sheet by number."""
    table = lambda name: pq.read_table(os.path.join(source, f"{name}.parquet")).to_pylist()
    for file in table("workbook_files"):
        listed = {m["sheet"]: m["dataset"] for m in table("sheet_manifest") if m["workbook"] == file["path"].split("/")[-1]}
        try:
            lines = list(decode_workbook(file["content"], set(listed)))
        except Exception:
            continue
        for sheet in dict.fromkeys(s for s, _, _ in lines):
            yield file, sheet, listed[sheet], {n: cells for s, n, cells in lines if s == sheet}


def test_numbers_are_plain_and_short():
    assert [_number(v) for v in ("3.0", "1E-5", "12345678901234567", "0.10000000000000001", "1.5e3", "-2")] == [
        "3", "0.00001", "12345678901234568", "0.1", "1500", "-2"]


def test_cells_of_all_deliveries(spark, sf001):
    expected = set()
    for file, sheet, dataset, lines in delivered(sf001):
        for number, cells in lines.items():
            for k, value in enumerate(cells):
                if number > 1 and value:
                    header = lines[1][k] if k < len(lines[1]) and lines[1][k] else f"Unnamed: {k}"
                    expected.add((file["file_id"], sheet, dataset, number, normalize_header_name(header), value))
    rows = [tuple(r) for r in workbook_cells(spark, sf001).collect()]
    assert len(rows) == len(expected) and set(rows) == expected


def test_column_changes(spark, sf001):
    seen, expected = {}, set()
    for file, sheet, dataset, lines in sorted(delivered(sf001), key=lambda d: (d[0]["modified_at"], d[0]["file_id"])):
        now = {normalize_header_name(h): k + 1 for k, h in enumerate(lines[1]) if h and h.strip()}
        then = seen.get((file["path"], sheet))
        if then is not None:
            expected |= {(file["file_id"], sheet, c, then.get(c), now.get(c)) for c in then.keys() | now.keys()
                         if then.get(c) != now.get(c)}
        seen[file["path"], sheet] = now
    rows = workbook_column_changes(spark, sf001).collect()
    assert expected and {(r.file_id, r.sheet, r.column_name, r.previous_position, r.position) for r in rows} == expected
    assert all(r.change == ("added" if r.previous_position is None else "removed" if r.position is None else "moved") for r in rows)


def test_rerun_converts_nothing_and_damage_is_reported(spark, sf001, scratch):
    landing = Landing(scratch)
    files, manifest = read_table(spark, sf001, "workbook_files"), read_table(spark, sf001, "sheet_manifest")
    assert land_workbooks(spark, files, manifest, landing).count() > 0
    damaged = {r.file_id for r in spark.read.parquet(f"{scratch}/reports/unreadable_workbooks").collect()}
    assert damaged == {r.file_id for r in files.select("file_id").collect()} - {f["file_id"] for f, *_ in delivered(sf001)}
    assert land_workbooks(spark, files, manifest, landing).count() == 0
