"""Workbook files (.xlsx) decoded into sheet cell rows on the executors.

Spark has no spreadsheet source, so workbooks are read with the ``binaryFile`` source (one row per file)
and each file is decoded inside ``mapInPandas`` with the standard library's ``zipfile`` and
``xml.etree.ElementTree``. A workbook cannot be split, so parallelism comes from the number of files;
output is yielded in bounded batches, so a large sheet never sits in memory as one frame.

Cell text follows what a spreadsheet reader shows: shared, inline and rich-text strings as text; numbers in
the fewest digits that give the same 64-bit float, never with an exponent; date-styled numbers as
``YYYY-MM-DD HH:MM:SS`` (1900 and 1904 date systems); booleans as ``True``/``False``; error cells and
empty cells as null; formulas as their cached values.
"""

from __future__ import annotations

import datetime as dt
import io
import itertools
import posixpath
import re
import zipfile
from collections.abc import Iterator
from decimal import Decimal
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
OUTPUT_SCHEMA = "path string, size_bytes bigint, sheet string, row_number bigint, cells array<string>"
BATCH_ROWS = 5000

# Built-in number formats that show dates or times.
BUILTIN_DATE_FORMATS = set(range(14, 23)) | {45, 46, 47}

_COLUMN = re.compile(r"([A-Z]+)")


def _column_index(ref: str) -> int:
    letters = _COLUMN.match(ref).group(1)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _is_date_format(code: str) -> bool:
    text = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", code.lower())
    return bool(re.search(r"[ymdhs]", text)) and "general" not in text


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{NS['m']}}}t"))


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    root = ET.fromstring(z.read("xl/sharedStrings.xml"))
    out = []
    for si in root.findall("m:si", NS):
        out.append("".join(t.text or "" for t in si.iter(f"{{{NS['m']}}}t")
                           if not _inside_phonetic(si, t)))
    return out


def _inside_phonetic(si, t) -> bool:
    return any(t in list(ph.iter()) for ph in si.findall("m:rPh", NS))


def _date_styles(z: zipfile.ZipFile) -> set[int]:
    if "xl/styles.xml" not in z.namelist():
        return set()
    root = ET.fromstring(z.read("xl/styles.xml"))
    custom = {int(f.get("numFmtId")): f.get("formatCode", "") for f in root.findall("m:numFmts/m:numFmt", NS)}
    dated = set()
    for i, xf in enumerate(root.findall("m:cellXfs/m:xf", NS)):
        fmt = int(xf.get("numFmtId", "0"))
        if fmt in BUILTIN_DATE_FORMATS or (fmt in custom and _is_date_format(custom[fmt])):
            dated.add(i)
    return dated


def _sheets(z: zipfile.ZipFile) -> tuple[list[tuple[str, str]], bool]:
    book = ET.fromstring(z.read("xl/workbook.xml"))
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels}
    sheets = []
    for s in book.findall("m:sheets/m:sheet", NS):
        target = targets[s.get(REL)]
        path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
        sheets.append((s.get("name"), path))
    pr = book.find("m:workbookPr", NS)
    date1904 = pr is not None and pr.get("date1904") in ("1", "true")
    return sheets, date1904


def _as_date(serial: float, date1904: bool) -> str:
    if date1904:
        base = dt.datetime(1904, 1, 1)
    else:
        base = dt.datetime(1899, 12, 30) if serial >= 60 else dt.datetime(1899, 12, 31)
    return (base + dt.timedelta(seconds=round(serial * 86400))).strftime("%Y-%m-%d %H:%M:%S")


def _number(v: str) -> str:
    text = format(Decimal(repr(float(v))), "f")
    return text.rstrip("0").rstrip(".") if "." in text else text


def sheet_names(data: bytes) -> list[str]:
    """Names of all sheets of a workbook, in its order."""
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        return [name for name, _ in _sheets(z)[0]]


def decode_workbook(data: bytes, sheets: set[str] | None = None) -> Iterator[tuple[str, int, list]]:
    """Yield ``(sheet, row_number, cells)`` for every stored row of the workbook's (selected) sheets."""
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        strings = _shared_strings(z)
        dated = _date_styles(z)
        listed, date1904 = _sheets(z)
        for name, part in listed:
            if sheets is not None and name not in sheets:
                continue
            with z.open(part) as fh:
                last = 0
                for _, row in ET.iterparse(fh, events=("end",)):
                    if row.tag != f"{{{NS['m']}}}row":
                        continue
                    number = int(row.get("r", last + 1))
                    for gap in range(last + 1, number):
                        yield name, gap, []
                    last = number
                    cells: list = []
                    for i, c in enumerate(row.findall("m:c", NS)):
                        col = _column_index(c.get("r")) if c.get("r") else i
                        kind = c.get("t", "n")
                        v = c.find("m:v", NS)
                        raw = v.text if v is not None else None
                        if kind == "s" and raw is not None:
                            value = strings[int(raw)]
                        elif kind == "inlineStr":
                            node = c.find("m:is", NS)
                            value = _text(node) if node is not None else None
                        elif kind == "b" and raw is not None:
                            value = "True" if raw == "1" else "False"
                        elif kind == "e" or raw is None:
                            value = None
                        elif kind in ("str", "d"):
                            value = raw
                        elif int(c.get("s", "0")) in dated:
                            value = _as_date(float(raw), date1904)
                        else:
                            value = _number(raw)
                        cells.extend([None] * (col - len(cells)))
                        cells.append(value)
                    yield name, number, cells
                    row.clear()


def _decode_batches(sheets: set[str] | None):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            columns = ["path", "size_bytes", "sheet", "row_number", "cells"]
            for path, size, content in zip(batch["path"], batch["length"], batch["content"]):
                rows = []
                for sheet, number, cells in decode_workbook(bytes(content), sheets):
                    rows.append((path, int(size), sheet, number, cells))
                    if len(rows) >= BATCH_ROWS:
                        yield pd.DataFrame(rows, columns=columns)
                        rows = []
                if rows:
                    yield pd.DataFrame(rows, columns=columns)
    return run


def _decode_deliveries(headers_only: bool):
    columns = ["file_id", "sheet", "row_number", "cells", "problem"]

    def rows_of(file_id: int, content: bytes, sheets: set[str]) -> Iterator[tuple]:
        try:
            names = sheet_names(content)
            for _ in decode_workbook(content, sheets):
                pass
        except Exception as error:
            yield file_id, None, None, None, f"{type(error).__name__}: {error}"
            return
        for name in names:
            yield file_id, name, 0, [], None
        for sheet, number, cells in decode_workbook(content, sheets):
            if number == 1 or (not headers_only and any(cells)):
                yield file_id, sheet, number, [c or None for c in cells], None

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file_id, content, sheets in zip(batch["file_id"], batch["content"], batch["sheets"]):
                rows = rows_of(int(file_id), bytes(content), set(sheets))
                while part := list(itertools.islice(rows, BATCH_ROWS)):
                    yield pd.DataFrame(part, columns=columns).astype({"row_number": "Int64"})
    return run


def decode_deliveries(files: DataFrame, headers_only: bool = False) -> DataFrame:
    """Decoded rows of workbooks held in a table: ``file_id, sheet, row_number, cells, problem``.

    ``files`` has ``file_id``, ``content`` (the workbook's bytes) and ``sheets`` (the names to decode). Every sheet of a
    workbook, decoded or not, also has a row 0 without cells, so that sheets are known even when empty. Blank lines are
    left out. Each workbook is read to its end before any row is given: one that can't be read gives a single row with
    only its ``file_id`` and ``problem``, and the others go on.
    """
    return files.select("file_id", "content", "sheets").mapInPandas(
        _decode_deliveries(headers_only),
        "file_id bigint, sheet string, row_number bigint, cells array<string>, problem string")


def read_workbooks(spark: SparkSession, location: str, sheets: list[str] | None = None,
                   glob: str = "*.xlsx") -> DataFrame:
    """Decoded rows of every workbook under ``location``: path, size_bytes, sheet, row_number, cells.

    With ``sheets``, only those sheet names are decoded (the allow-list is applied inside the decode).
    One file per record keeps files independent, so a cluster decodes as many workbooks at once as it
    has cores.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true")
             .load(location).select("path", "length", "content"))
    files = files.repartition("path")
    return files.mapInPandas(_decode_batches(set(sheets) if sheets else None), OUTPUT_SCHEMA)


def sheet_rows_for_listings(workbook_rows: DataFrame, listings: DataFrame, root: str) -> DataFrame:
    """Attach each decoded row to the listing (``file_id``) of the same file path and size.

    Listing paths are relative to ``root``; decoded paths are the full file URIs the file source gives.
    Matching on size as well keeps an older listing of a re-delivered name from taking the newer bytes.
    """
    keyed = listings.select("file_id", "size_bytes",
                            F.concat(F.lit(root.rstrip("/") + "/"), F.col("path")).alias("full"))
    decoded = workbook_rows.withColumn("full", F.regexp_replace("path", "^file:", ""))
    return decoded.join(keyed, ["full", "size_bytes"]).select("file_id", "sheet", "row_number", "cells")
