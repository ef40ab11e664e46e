"""Web archives with required headers, in the usual forms of compression; pages are made up."""

import gzip
import re

import pytest
from pyspark.sql import functions as F

from reelframe.llm import warc
from reelframe.runtime import work_dir

ROWS = [(1, "u", "x" * 1200), (2, "u", "x" * 1200), (3, None, None), (4, "v", "y" * 3_000_000), (5, "v", "z" * 70_000)]


@pytest.mark.parametrize("compression", ["none", "gzip"])
def test_archives_hold_required_headers(spark, tmp_path, compression):
    path = f"{tmp_path}/archives"
    warc.write_archives(spark.createDataFrame(ROWS, "page_id long, url string, html string"), path, compression)
    files = [x.read_bytes() for x in (tmp_path / "archives").glob("part-*")]
    text = b"".join(gzip.decompress(x) if compression == "gzip" else x for x in files).decode()
    assert len(re.findall(r"\r\nWARC-Date: \d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\r\n", text)) == len(ROWS)
    assert text.count("\r\nWARC-Profile: ") == text.count("WARC-Type: revisit") == 1
    records = {r["page_id"]: r for r in warc.read_archives(spark, path).collect()}
    assert {int(k): len(r["payload"]) for k, r in records.items()} == {1: 0, 2: 1200, 3: 0, 4: 3_000_000, 5: 70_000}


def test_archives_compressed_record_by_record(spark, tmp_path):
    record = "WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:{0}>\r\nContent-Length: 3\r\n\r\nab{0}\r\n\r\n"
    (tmp_path / "some.warc.gz").write_bytes(b"".join(gzip.compress(record.format(i).encode()) for i in range(4)))
    found = warc.read_archives(spark, str(tmp_path)).select(F.col("payload").cast("string")).collect()
    assert sorted(r[0] for r in found) == ["ab0", "ab1", "ab2", "ab3"]


def test_no_pages_give_no_records(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.round_trip(pages, work_dir(spark, "archives")).count() == 0
