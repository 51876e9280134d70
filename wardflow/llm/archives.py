"""Web archives (WARC 1.1): writing pages as records and reading records back safely.

A page may quote the text that begins a record, so the begin mark alone does not
show where records are.  Reading therefore takes every mark with a readable header as
a candidate, links it to the place where its stated length ends, and follows these
links from the start of the file by pointer jumping.  Only candidates on that chain are
records; marks inside payloads are not.
"""

from __future__ import annotations

import base64
import hashlib
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.scratch import light, stored

#: Most records in one archive file; each file is read whole by one task.
RECORDS = 10_000
#: Most bytes of pages in one archive file, unless a single page is larger.
FILE_BYTES = 1 << 29
#: References up to this number (20 MB) are broadcast, so that pages need no shuffle.
BROADCAST_REVISITS = 200_000
_MARK = re.compile(rb"WARC/1\.[01]\r\n")
_END = "\r\n\r\n"
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAGE = "urn:page:"


def payload_digest(payload: Column) -> Column:
    """SHA-1 of a text or binary column in base 32: five hexadecimal digits are four base-32 digits."""
    code = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(code, k, 5), 16, 32), 4, "0") for k in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0, records: int = RECORDS,
                   file_bytes: int = FILE_BYTES) -> None:
    """Write a record for every row of ``pages`` (page_id, url, html) to new archive files below ``path``.

    The payload is the html in UTF-8, null counting as empty.  Of equal payloads with at least
    ``least_bytes`` bytes, the one with the smallest page_id is stored and the others refer to it.
    Rows without a page_id are left out; a missing url becomes the page's own name.

    A file holds at most ``records`` records and about ``file_bytes`` bytes.  Pages larger than a file's
    even share go to files of their own with a tenth of the records, those ten times as large to files with a
    hundredth, and so on.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.where("page_id is not null").withColumn("digest", payload_digest(F.col("html")))
    sizes = rows.where(F.octet_length("html") >= least_bytes).select("page_id", "digest")
    first = sizes.groupBy("digest").agg(F.min("page_id").alias("first"))
    revisits = light(stored(sizes.join(first, "digest").where("page_id > first").distinct()), BROADCAST_REVISITS)

    again = F.col("first").isNotNull()
    block = F.concat(F.lit(_HTTP), F.when(again, "").otherwise(F.col("html")))
    name = F.concat(F.lit(_PAGE), "page_id")
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(again, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <"), name,
        F.lit(">\r\nWARC-Date: "), F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.lit("\r\nWARC-Target-URI: "), F.coalesce(F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20"), name),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest"),
        F.when(again, F.concat(F.lit(f"\r\nWARC-Profile: {_REVISIT}\r\nWARC-Refers-To: <{_PAGE}"), "first", F.lit(">"))).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "), F.octet_length(block), F.lit(_END), block,
    )
    share = F.lit(max(1, file_bytes // records))
    size = F.octet_length("html") + F.coalesce(F.octet_length("url"), F.lit(0))
    rows = rows.withColumn("tenths", F.when(size <= share, 0).otherwise(F.ceil(F.log10(size / share))).cast("int"))
    found = {row.tenths for row in rows.select("tenths").distinct().collect()}
    for tenths in sorted(found | {0}):
        (rows.where(F.col("tenths") == tenths).join(revisits, ["page_id", "digest"], "left").select(record.alias("value"))
         .write.mode("append" if tenths else "errorifexists").option("lineSep", _END)
         .option("maxRecordsPerFile", max(1, records // 10**tenths)).text(path))


def reachable(start: np.ndarray, following: np.ndarray, size: int) -> np.ndarray:
    """Which candidates lie on the chain from the start of a file of ``size`` bytes.

    ``start`` holds the candidates' offsets in ascending order and ``following`` the offsets where
    the next record should begin.  Every round doubles the length of the jumps.
    """
    n = len(start)
    jump = np.minimum(np.searchsorted(start, following), max(n - 1, 0))
    jump = np.r_[np.where(start[jump] == following, jump, n) if n else jump, n]
    found = np.zeros(n + 1, bool)
    if n and start[0] == 0:
        found[0] = True
        for _ in range(max(n, 2).bit_length()):
            found[jump[found]] = True
            jump = jump[jump]
    return found[:n]


def records(content: bytes):
    """Headers and HTTP bodies of the records in an archive, in order.

    A record begins the file or follows an empty line, so no header is read past the next candidate.
    """
    start, body, following, fields = [], [], [], []
    for mark in _MARK.finditer(content):
        if mark.start() and content[max(0, mark.start() - 4) : mark.start()] != b"\r\n\r\n":
            continue
        end = content.find(b"\r\n\r\n", mark.end())
        lines = content[mark.end() : end].split(b"\r\n") if end >= 0 else []
        header = {k.strip().lower().decode("latin-1"): v.strip().decode("utf-8", "replace") for k, c, v in (x.partition(b":") for x in lines) if c}
        length = header.get("content-length", "")
        if length.isdecimal() and len(length) < 19:
            start.append(mark.start())
            body.append((end + 4, end + 4 + int(length)))
            following.append(end + 8 + int(length))
            fields.append(header)
    kept = reachable(np.array(start, np.int64), np.array(following, np.int64), len(content))
    for k in np.flatnonzero(kept).tolist():
        block = content[slice(*body[k])]
        yield fields[k], block[block.find(b"\r\n\r\n") + 4 :] if fields[k].get("content-type", "").startswith("application/http") else block


def read_archives(spark: SparkSession, path: str, payloads: bool = False) -> DataFrame:
    """The records below ``path``: record_id, record_type, target_uri, refers_to, and size and digest of the payload.

    With ``payloads`` the bytes follow as ``payload``.  A revisit has the stated digest of its full payload,
    and no size or bytes of its own.  What follows a damaged record in a file cannot be told from
    payload and is left out.
    """

    def emit(batches):
        for batch in batches:
            for content in batch.column("content"):
                rows = []
                for header, payload in records(content.as_buffer().to_pybytes()):
                    own = header.get("warc-type") != "revisit"
                    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode() if own else header.get("warc-payload-digest", "").removeprefix("sha1:")
                    rows.append((header.get("warc-record-id", "").strip("<>"), header.get("warc-type"), header.get("warc-target-uri"),
                                 header["warc-refers-to"].strip("<>") if "warc-refers-to" in header else None,
                                 len(payload) if own else None, digest, payload if own and payloads else None))
                if rows:
                    kinds = [pa.string()] * 4 + [pa.int64(), pa.string(), pa.binary()]
                    columns = [pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)]
                    yield pa.RecordBatch.from_arrays(columns[: 7 if payloads else 6], names[: 7 if payloads else 6])

    names = ["record_id", "record_type", "target_uri", "refers_to", "payload_bytes", "payload_digest", "payload"]
    schema = "record_id string, record_type string, target_uri string, refers_to string, payload_bytes long, payload_digest string"
    return (spark.read.format("binaryFile").load(path).select("content")
            .mapInArrow(emit, schema + ", payload binary" * payloads))


def page_records(archived: DataFrame) -> DataFrame:
    """One row for each archived page: page_id, the size and digest of its full payload, record_type and refers_to.

    A revisit takes the size from the record that it refers to.
    """
    def page(column: str) -> Column:
        return F.substring(column, len(_PAGE) + 1, 20).cast("long")

    stored = (archived.where("record_type = 'response'").groupBy("payload_digest")
              .agg(F.first("payload_bytes").alias("full")))
    return archived.join(stored, "payload_digest", "left").select(
        page("record_id").alias("page_id"), F.coalesce("payload_bytes", "full").alias("payload_bytes"),
        "payload_digest", "record_type", page("refers_to").alias("refers_to"))
