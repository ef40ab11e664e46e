"""Web archives (WARC): writing pages and reading them back with verified record boundaries.

Archives are written by Spark's text writer, one record per line with the
format's own separator as line end, so they go to any storage Spark knows.
Equal payloads are stored once; the other pages refer to that record.

A page may itself contain text that looks like the start of a record.  When
reading, tasks therefore report every place that could start a record and
where its successor would start.  Following these links from the start of the
file, by pointer jumping, reaches exactly the real records; starts inside a
payload are not on that chain and are dropped.
"""

from __future__ import annotations

import gzip
import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.llm.tables import stored

SEPARATOR = "\r\n\r\n"
MIN_SHARED_BYTES = 1000

#: One task reads a file as a whole, so files hold at most so many bytes of payload, or a single larger page.
FILE_BYTES = 64_000_000
#: Pages of up to this size share files; larger ones go to files with fewer records.
USUAL_BYTES = 64_000

#: A revisit's statement that its payload has the same digest as the record that it refers to.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_START = re.compile(rb"WARC/1\.\d\r\n")
_CANDIDATE = (
    "path string, at long, next long, type string, page_id string, url string, refers_to string, "
    "payload_bytes long, payload_digest string, payload binary"
)


def _header(name: str, value: Column) -> Column:
    """A header line, or nothing for a null value; line breaks in the value become blanks."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), F.regexp_replace(value.cast("string"), r"[\r\n]+", " "), F.lit("\r\n")), F.lit(""))


def write_archives(pages: DataFrame, path: str, compression: str = "none") -> None:
    """Write a record for each row of ``pages`` (``page_id, url, html``) to archives in the new folder ``path``.

    Of the pages with an equal payload of at least ``MIN_SHARED_BYTES`` bytes,
    the one with the largest id holds it; rows that repeat that id hold it too.
    The others are revisits without a payload.  A null page is an empty one.
    ``compression`` is "none" or "gzip".
    """
    page = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    page = page.withColumn("size", F.octet_length("html")).withColumn("digest", F.sha1("html"))
    large = page.filter(F.col("size") >= MIN_SHARED_BYTES).groupBy("digest")
    shared = large.agg(F.max("page_id").alias("holder"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    planned = page.join(stored(shared, "shared-payloads"), "digest", "left")
    revisit = F.coalesce(F.col("holder") != F.coalesce("page_id", F.lit(-1)), F.lit(False))
    payload = F.when(revisit, "").otherwise(F.col("html"))
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        _header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _header("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _header("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.col("page_id"), F.lit(">"))),
        _header("WARC-Refers-To", F.when(revisit, F.concat(F.lit("<urn:page:"), F.col("holder"), F.lit(">")))),
        _header("WARC-Profile", F.when(revisit, SAME_PAYLOAD)),
        _header("WARC-Target-URI", F.col("url")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.lit("Content-Type: text/html; charset=utf-8\r\n"),
        _header("Content-Length", F.octet_length(payload)),
        F.lit("\r\n"),
        payload,
    )
    largest = page.agg(F.max("size")).first()[0] or 0
    bounds = [-1, USUAL_BYTES]
    while bounds[-1] < largest:
        bounds.append(bounds[-1] * 32)
    for above, most in zip(bounds, bounds[1:]):
        writer = planned.filter((F.col("size") > above) & (F.col("size") <= most)).select(record.alias("value")).write
        writer = writer.mode("append").option("lineSep", SEPARATOR).option("compression", compression)
        writer.option("maxRecordsPerFile", max(1, FILE_BYTES // most)).text(path)


def record_candidates(path: str, data: bytes) -> Iterator[tuple]:
    """Every place in an archive that could start a record, with the record it would be."""
    for found in _START.finditer(data):
        end = data.find(b"\r\n\r\n", found.end())
        lines = data[found.end() : end].decode("utf-8", "replace").split("\r\n") if end >= 0 else []
        fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        size = fields.get("content-length", "")
        if not size.isdecimal() or end + 4 + int(size) > len(data):
            continue
        payload = data[end + 4 : end + 4 + int(size)]
        number = {key: re.sub(r"^<urn:page:|>$", "", fields[key]) if key in fields else None for key in ("warc-record-id", "warc-refers-to")}
        digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
        if fields.get("warc-type") != "revisit":
            digest = hashlib.sha1(payload).hexdigest()
        yield (
            path, found.start(), end + 4 + len(payload) + len(SEPARATOR), fields.get("warc-type"),
            number["warc-record-id"], fields.get("warc-target-uri"), number["warc-refers-to"], len(payload), digest, payload,
        )


def reachable(at: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Which of the ascending places ``at`` lie on the chain that starts at place 0."""
    size = len(at)
    place = np.searchsorted(at, following)
    jump = np.where((place < size) & (at[np.minimum(place, size - 1)] == following), place, size)
    jump = np.append(jump, size)
    reached = np.append(at == 0, False)
    while True:
        more = reached.copy()
        more[jump[np.flatnonzero(reached)]] = True
        more[size] = False
        if np.array_equal(more, reached) and (jump[np.flatnonzero(reached)] == size).all():
            return reached[:size]
        reached, jump = more, jump[jump]


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The records of all archives in ``path``: ``page_id, url, type, refers_to, payload_bytes, payload_digest, payload``.

    For a revisit, ``payload`` is empty and the digest is that of the page it
    refers to.  ``payloads=False`` leaves the payloads out.  Files end in
    ``.txt`` or ``.warc``, or with ``.gz`` after that if they are compressed,
    as a whole or record by record.  Without files there are no records.
    """
    names = [field.split()[0] for field in _CANDIDATE.split(", ")]

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file, data in zip(batch["path"], batch["content"]):
                data = gzip.decompress(data) if data.startswith(b"\x1f\x8b") else data
                found = pd.DataFrame(record_candidates(file, data), columns=names)
                if not payloads:
                    found["payload"] = None
                yield found

    def keep_chain(file: pd.DataFrame) -> pd.DataFrame:
        file = file.sort_values("at")
        return file[reachable(file["at"].to_numpy(), file["next"].to_numpy())]

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.{txt,warc,txt.gz,warc.gz}").load(path).select("path", "content")
    candidates = files.mapInPandas(scan, _CANDIDATE)
    return candidates.groupBy("path").applyInPandas(keep_chain, _CANDIDATE).drop("path", "at", "next")


def round_trip(pages: DataFrame, path: str) -> DataFrame:
    """Write ``pages`` to archives in ``path`` and describe the records read back.

    Columns: ``page_id, payload_bytes, payload_digest, record_type, refers_to``,
    one row per row of ``pages``; a revisit has the size of the payload it refers to.
    """
    write_archives(pages, path)
    records = stored(read_archives(pages.sparkSession, path, payloads=False).drop("payload", "url"), "archive-records")
    # Only revisits look for their payload's size, so the many equal small pages meet no single key.
    response = F.col("type") == "response"
    held = records.filter(response & (F.col("payload_bytes") >= MIN_SHARED_BYTES)).groupBy("payload_digest")
    held = stored(held.agg(F.max("payload_bytes").alias("full_bytes")), "payload-sizes")
    revisits = records.filter(~response).join(held, "payload_digest", "left")
    whole = revisits.unionByName(records.filter(response).withColumn("full_bytes", F.lit(None).cast("long")))
    return whole.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.when(F.col("type") == "revisit", F.col("full_bytes")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        "payload_digest",
        F.col("type").alias("record_type"),
        F.col("refers_to").cast("long").alias("refers_to"),
    )
