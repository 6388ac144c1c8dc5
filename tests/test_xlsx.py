"""Workbook decoding, checked against a small workbook whose XML is written by hand in the test."""

import os
import zipfile

from ledgerlake.sources.xlsx import decode_workbook

MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RELNS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def make_workbook(path, date1904=False):
    """A made-up two-sheet workbook covering the cell kinds a reader must handle."""
    workbook = (f'<workbook {MAIN} {RELNS}><workbookPr date1904="{1 if date1904 else 0}"/><sheets>'
                '<sheet name="Combined" sheetId="1" r:id="rId1"/><sheet name="Notes" sheetId="2" r:id="rId2"/>'
                '</sheets></workbook>')
    rels = ('<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Target="worksheets/sheet1.xml" Type="ws"/>'
            '<Relationship Id="rId2" Target="/xl/worksheets/sheet2.xml" Type="ws"/></Relationships>')
    shared = (f'<sst {MAIN}><si><t>Plan Id</t></si><si><t xml:space="preserve"> AVA </t></si>'
              '<si><r><t>Rich</t></r><r><t> text</t></r></si><si><t>Date</t></si></sst>')
    styles = (f'<styleSheet {MAIN}><numFmts><numFmt numFmtId="164" formatCode="m/d/yyyy"/></numFmts>'
              '<cellXfs><xf numFmtId="0"/><xf numFmtId="164"/><xf numFmtId="14"/><xf numFmtId="10"/></cellXfs></styleSheet>')
    sheet1 = (f'<worksheet {MAIN}><sheetData>'
              '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="D1" t="s"><v>3</v></c></row>'
              '<row r="2"><c r="A2"><v>7301</v></c><c r="B2"><v>25587651201.5</v></c>'
              '<c r="C2" t="inlineStr"><is><t>inline</t></is></c><c r="D2" s="1"><v>44742</v></c></row>'
              '<row r="3"><c r="A3" t="b"><v>1</v></c><c r="B3" t="e"><v>#DIV/0!</v></c>'
              '<c r="C3" t="s"><v>2</v></c><c r="D3" s="2"><f>TODAY()</f><v>44742.5</v></c></row>'
              '<row r="5"><c r="B5" s="3"><v>0.07</v></c></row>'
              '<row r="6"/></sheetData></worksheet>')
    sheet2 = f'<worksheet {MAIN}><sheetData><row r="1"><c r="A1" t="str"><v>note</v></c></row></sheetData></worksheet>'
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", workbook)
        z.writestr("xl/_rels/workbook.xml.rels", rels)
        z.writestr("xl/sharedStrings.xml", shared)
        z.writestr("xl/styles.xml", styles)
        z.writestr("xl/worksheets/sheet1.xml", sheet1)
        z.writestr("xl/worksheets/sheet2.xml", sheet2)


def test_decode_cell_kinds(scratch):
    path = os.path.join(scratch, "Plan Finance Full.xlsx")
    make_workbook(path)
    with open(path, "rb") as fh:
        rows = list(decode_workbook(fh.read(), {"Combined"}))
    assert rows == [
        ("Combined", 1, ["Plan Id", " AVA ", None, "Date"]),
        ("Combined", 2, ["7301", "25587651201.5", "inline", "2022-06-30 00:00:00"]),
        ("Combined", 3, ["True", None, "Rich text", "2022-06-30 12:00:00"]),
        ("Combined", 4, []),
        ("Combined", 5, [None, "0.07"]),
        ("Combined", 6, []),
    ]


def test_1904_dates(scratch):
    path = os.path.join(scratch, "b.xlsx")
    make_workbook(path, date1904=True)
    with open(path, "rb") as fh:
        rows = {r[1]: r[2] for r in decode_workbook(fh.read())}
    assert rows[2][3] == "2026-07-01 00:00:00"


def test_landing_from_workbook_files(spark, scratch):
    import datetime as dt

    import pyarrow as pa
    import pyarrow.parquet as pq

    from ledgerlake.pensions.datasets import BRONZE_TABLES
    from ledgerlake.plans.landing import Landing, landing_from_workbooks
    from ledgerlake.sources.files import read_csv

    root = os.path.join(scratch, "deliveries")
    os.makedirs(os.path.join(root, "landing", "incoming"))
    book = os.path.join(root, "landing", "incoming", "Plan Finance Full.xlsx")
    make_workbook(book)
    source = os.path.join(scratch, "in")
    os.makedirs(source)
    # Made-up listing of the workbook written above, plus an allow-list and empty bronze tables.
    listing = [{"file_id": 7, "path": "landing/incoming/Plan Finance Full.xlsx",
                "modified_at": dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc), "size_bytes": os.path.getsize(book),
                "content_hash": "made-up", "sheet_names": ["Combined", "Notes"]}]
    pq.write_table(pa.Table.from_pylist(listing, schema=pa.schema([
        ("file_id", pa.int64()), ("path", pa.string()), ("modified_at", pa.timestamp("us", tz="UTC")),
        ("size_bytes", pa.int64()), ("content_hash", pa.string()), ("sheet_names", pa.list_(pa.string()))])),
        os.path.join(source, "landing_files.parquet"))
    pq.write_table(pa.Table.from_pylist([{"workbook": "Plan Finance Full.xlsx", "sheet": "Combined", "dataset": "finance_full"}]),
                   os.path.join(source, "sheet_manifest.parquet"))
    for t in BRONZE_TABLES:
        pq.write_table(pa.Table.from_pylist([], schema=pa.schema([("equableid", pa.string()), ("file_id", pa.int64())])),
                       os.path.join(source, f"{t}.parquet"))
    landing = Landing(os.path.join(scratch, "wh"))
    report = landing_from_workbooks(spark, source, root, landing)
    assert [tuple(r) for r in report.collect()] == [(7, "Combined", "finance_full", 4, 4)]
    bronze = read_csv(spark, landing.bronze("finance_full", "Combined"), ["plan_id", "ava", "unnamed:_2", "date"])
    rows = sorted((tuple(r) for r in bronze.collect()), key=repr)
    assert ("7301", "25587651201.5", "inline", "2022-06-30 00:00:00", 7) in rows
