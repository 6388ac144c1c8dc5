"""Archives read back in ranges of many sizes. All pages are made up for the tests."""

import gzip
import io
import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import warc


@pytest.fixture(scope="module")
def pages(spark):
    pick = random.Random(4)
    body = lambda n: "".join(chr(pick.choice([9, 10, 60, 62, 97, 98, 233, 8364])) for _ in range(n))
    shared, short = body(300), "<p>short</p>"
    html = {k: body(pick.randrange(0, 3000)) for k in range(1, 40)} | {50: shared, 51: shared, 52: short, 53: short, 54: None, 55: ""}
    html[60] = "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n" * 5
    rows = [(k, f"http://example.org/{k}", h, "x") for k, h in html.items()]
    # Odd rows: a copy of a row, an id with two payloads, no id, no address, and an address with a line break.
    rows += [(50, "http://example.org/50", shared, "y"), (1, "http://example.org/1", "other " * 40, "y"), (None, "u", shared, None),
             (70, None, body(10), None), (71, "http://example.org/\r\nWARC-Type: broken", body(200), None)]
    return spark.createDataFrame(rows, "page_id long, url string, html string, payload string")


def by_hand(pages):
    rows = [(r["page_id"], (r["html"] or "").encode()) for r in pages.collect()]
    first = {}
    for page, html in rows:
        if page is not None and len(html) >= 100:
            first[html] = min(page, first.get(html, page))
    return sorted(((p, len(h), sha256(h).hexdigest(), *(("revisit", first[h]) if first.get(h, p) != p else ("response", None)))
                   for p, h in rows), key=str)


def test_report_of_archived_pages(spark, pages, scratch):
    pages.write.parquet(f"{scratch}/pages.parquet")
    found = warc.archived_pages(spark, scratch)
    assert found.columns[:5] == ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    assert sorted(map(tuple, found.collect()), key=str) == by_hand(pages)


@pytest.mark.parametrize("split", [37, 1000, 1 << 20])
def test_every_record_is_read_once_whatever_the_ranges(spark, pages, scratch, split):
    archives = warc.write_archives(warc.page_records(pages), scratch, archive_bytes=5000)
    assert archives.count() > 3
    found = warc.read_archives(archives, split).filter("record_type = 'response'")
    key = F.concat_ws(" ", "record_id", F.sha2("payload", 256))
    expected = warc.page_records(pages).filter("refers_to is null")
    assert sorted(r[0] for r in found.select(key).collect()) == sorted(r[0] for r in expected.select(key).collect())


def test_files_are_plain_gzip_members(spark, pages, scratch):
    archives = warc.write_archives(warc.page_records(pages).limit(5), scratch).collect()
    text = b"".join(gzip.open(row["path"]).read() for row in archives)
    assert text.count(b"WARC/1.1\r\nWARC-Type: ") == 5 + len(archives)


def test_chance_magic_and_broken_ends():
    records = [b"WARC/1.1\r\nWARC-Type: resource\r\nContent-Length: 9\r\n\r\n" + warc.GZIP_MAGIC * 3 + b"\r\n\r\n"] * 3
    members = [warc.zlib.compress(r, 0, warc.GZIP_WBITS) for r in records]
    data = b"".join(members)
    for start in range(len(data)):
        expected = sum(a >= start for a in (0, len(members[0]), 2 * len(members[0])))
        assert len(list(warc.scan_range(io.BufferedReader(io.BytesIO(data)), len(data), start, len(data)))) == expected
    cut = data[:-5]
    assert len(list(warc.scan_range(io.BufferedReader(io.BytesIO(cut)), len(cut), 0, len(cut)))) == 2


def test_empty_table(spark, pages, scratch):
    archives = warc.write_archives(warc.page_records(pages.limit(0)), scratch)
    assert warc.read_archives(archives).filter("record_type = 'response'").count() == 0
