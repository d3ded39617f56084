"""WARC archives: write captures as records, turn repeated payloads into revisits, read archives back.

Only the headers of records, with the digest of each payload, are grouped to find repeated payloads.
One record of each group keeps its payload as ``response``; the others become ``revisit`` records that
name it.  Every record is a gzip member of its own, as archive readers expect.  Spark's text writer puts
an empty gzip member between two records: readers skip it, and Spark can cut files there, so that no task
has to hold a whole archive.
"""

from __future__ import annotations

import datetime as dt
import gzip
import io
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voyagelens.runtime import fresh_path, stage

_EMPTY_MEMBER = gzip.compress(b"", mtime=0).decode("latin-1")
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_LENGTH = re.compile(rb"^X-Payload-Length: *(\d+)", re.I | re.M)
RECORDS = ("record_id string, uri string, record_type string, refers_to string, payload_digest string, "
           "payload_bytes long, http_head string, payload binary")


def payload_digest(payload: Column) -> Column:
    """SHA-1 of binary data in upper-case base32, as archives name it."""
    digest = F.sha1(payload)
    # 40 bits at a time are eight base32 digits
    parts = [F.lpad(F.conv(F.substring(digest, at, 10), 16, 32), 8, "0") for at in range(1, 41, 10)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def resolve_revisits(captures: DataFrame, key: str, least_bytes: int = 0) -> DataFrame:
    """Add ``record_type`` and ``original`` to captures with ``payload``, ``payload_digest`` and ``payload_bytes``.

    Of captures with equal payloads of at least ``least_bytes`` bytes, the one with the largest ``key`` is
    a ``response`` and the others are revisits, whose ``original`` is that key.  A capture that comes
    without payload, as an archive's revisit, refers to the response with its digest; if there is none,
    ``original`` is null.  Captures with a null key refer to others, but are responses among themselves;
    repeated rows with the largest key all stay responses.
    """
    own = F.when(F.col("payload").isNotNull(), F.col(key))
    # staged, so that the planner sees its true size and can split a frequent digest in the join below
    originals = stage(captures.where(F.col("payload_bytes") >= least_bytes).groupBy("payload_digest", "payload_bytes")
                      .agg(F.max(own).alias("original"), F.count(F.lit(1)).alias("captures"))
                      .where("captures > 1 and original is not null").drop("captures"), "archive-originals")
    revisit = F.col("payload").isNull() | (F.col("original").isNotNull() & ~F.col(key).eqNullSafe(F.col("original")))
    return (captures.join(originals, ["payload_digest", "payload_bytes"], "left")
            .withColumn("record_type", F.when(revisit, "revisit").otherwise("response"))
            .withColumn("original", F.when(revisit, F.col("original"))))


def _line(value: str) -> bytes:
    """A header value cannot hold line breaks."""
    return value.replace("\r", "%0D").replace("\n", "%0A").encode("utf-8", "surrogatepass")


def record_bytes(record: dict, date: str) -> bytes:
    """One WARC record; a revisit has the HTTP headers of its capture but no payload."""
    revisit, size = record["record_type"] == "revisit", int(record["payload_bytes"])
    head = record["http_head"]
    if head is None:
        head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {size}\r\n\r\n"
    block = head.encode() + (b"" if revisit else record["payload"])
    fields = [("WARC-Type", record["record_type"]), ("WARC-Record-ID", f"<{record['record_id']}>"),
              ("WARC-Target-URI", record["uri"]), ("WARC-Date", date),
              ("WARC-Payload-Digest", "sha1:" + record["payload_digest"]), ("X-Payload-Length", str(size)),
              ("WARC-Profile", _REVISIT if revisit else None),
              ("WARC-Refers-To", f"<{record['refers_to']}>" if revisit and record["refers_to"] else None),
              ("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    lines = [b"WARC/1.1", *[name.encode() + b": " + _line(value) for name, value in fields if value is not None]]
    return b"\r\n".join(lines) + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(records: DataFrame, folder: str) -> None:
    """Write records with the columns of ``RECORDS`` as gzipped WARC files, one file a task.

    ``http_head`` may be null; a plain one is written then.  A null ``uri`` leaves its field out.
    """
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first in range(0, len(batch), 200):
                rows = batch.iloc[first:first + 200].astype(object)
                rows = rows.where(rows.notna(), None).to_dict("records")
                yield pd.DataFrame({"member": [gzip.compress(record_bytes(r, date), 6, mtime=0) for r in rows]})

    names = [field.split()[0] for field in RECORDS.split(", ")]
    (records.select(*names).mapInPandas(packed, "member binary")
     .select(F.col("member").cast("string").alias("member"))
     .write.option("encoding", "ISO-8859-1").option("lineSep", _EMPTY_MEMBER).text(folder))


def read_records(data: bytes) -> Iterator[dict]:
    """The response, resource and revisit records in the bytes of an archive, gzipped or not."""
    file = gzip.GzipFile(fileobj=io.BytesIO(data)) if data[:2] == b"\x1f\x8b" else io.BytesIO(data)
    while line := file.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while line := file.readline().strip():
            name, _, value = line.partition(b":")
            fields[name.strip().lower()] = value.strip().decode("utf-8", "replace")
        block = file.read(int(fields.get(b"content-length", 0)))
        kind = fields.get(b"warc-type")
        if kind not in ("response", "resource", "revisit"):
            continue
        head, gap, payload = block.partition(b"\r\n\r\n") if kind != "resource" else (b"", b"", block)
        if kind == "revisit":
            payload = None
        size = fields.get(b"x-payload-length")
        yield {"record_id": fields.get(b"warc-record-id", "").strip("<>"), "uri": fields.get(b"warc-target-uri"),
               "record_type": kind, "refers_to": (fields.get(b"warc-refers-to") or "").strip("<>") or None,
               "payload_digest": (fields.get(b"warc-payload-digest") or "").rpartition(":")[2] or None,
               "payload_bytes": int(size) if size else None if payload is None else len(payload),
               "http_head": (head + gap).decode("utf-8", "replace") or None, "payload": payload}


def read_archives(spark: SparkSession, path: str, payloads: bool = True, own: bool = True) -> DataFrame:
    """The records of the archives below ``path``, with the columns of ``RECORDS``.

    ``payloads=False`` leaves the payloads null, for work on headers alone.  Archives from elsewhere need
    ``own=False``: each file is then read as a whole by one task.
    """
    if own:
        files = (spark.read.option("encoding", "ISO-8859-1").option("lineSep", _EMPTY_MEMBER).text(path)
                 .select(F.col("value").cast("binary").alias("data")))
    else:
        files = spark.read.format("binaryFile").load(path).select(F.col("content").alias("data"))

    def parsed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows: list[dict] = []
            size = 0
            for data in batch["data"]:
                for record in read_records(data):
                    size += len(record["payload"] or b"")
                    rows.append(record if payloads else record | {"payload": None})
                    if len(rows) == 1000 or size > 1 << 24:
                        yield pd.DataFrame(rows)
                        rows, size = [], 0
            if rows:
                yield pd.DataFrame(rows)

    return files.mapInPandas(parsed, RECORDS)


RECORD_URI = "urn:capture:"


def deduplicate_captures(captures: DataFrame, key: str, uri: str, payload: str, least_bytes: int = 0) -> str:
    """Write captures as archives in which each payload is held once; returns the new folder.

    Records are named by their ``key``; a null payload is an empty one.
    """
    data = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    described = captures.select(F.col(key).alias("key"), F.col(uri).alias("uri"), data.alias("payload"),
                                payload_digest(data).alias("payload_digest"), F.octet_length(data).cast("long").alias("payload_bytes"))

    def name(column: str) -> Column:
        return F.concat(F.lit(RECORD_URI), F.col(column).cast("string"))

    folder = fresh_path(captures.sparkSession, "archives")
    write_archives(resolve_revisits(described, "key", least_bytes).select(
        F.coalesce(name("key"), F.lit(RECORD_URI)).alias("record_id"), "uri", "record_type", name("original").alias("refers_to"),
        "payload_digest", "payload_bytes", F.lit(None).cast("string").alias("http_head"), "payload"), folder)
    return folder
