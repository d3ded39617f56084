"""WARC archives: round trips and revisits, on pages made up for the tests."""

import base64
import gzip
import hashlib

from pyspark.sql import functions as F

from voyagelens.llm import jobs, warc

PAGES = [(1, "http://a/", "same"), (2, "http://b/", "same"), (3, None, "same"), (4, "http://c/\r\nX: y", "WARC/1.1\r\n\r\nnot a record"),
         (5, "http://d/", None), (6, "http://e/", ""), (7, "http://f/", "ä漢🙂\n" * 5000), (None, "http://g/", "same"),
         (None, "http://h/", "alone"), (9, "http://i/", "twice"), (9, "http://i/", "twice")]


def digest(text):
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


def written(spark, folder, pages, least=0):
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{folder}/pages.parquet")
    return {(r["page_id"], r["payload_digest"]): r for r in jobs.archived_pages(spark, str(folder)).collect()}


def test_equal_payloads_are_stored_once(spark, tmp_path):
    found = written(spark, tmp_path, PAGES)
    assert len(found) == len(PAGES) - 1  # one row is repeated
    for page, _, html in PAGES:
        row = found[page, digest(html)]
        assert row["payload_bytes"] == len((html or "").encode())
        same = [p for p, _, h in PAGES if (h or "") == (html or "") and p is not None]
        last = max(same, default=None)
        want = ("response", None) if page == last or last is None else ("revisit", last)
        assert (row["record_type"], row["refers_to"]) == want


def test_no_pages(spark, tmp_path):
    assert written(spark, tmp_path, []) == {}


def test_archives_are_standard_gzip_members_and_split_anywhere(spark, tmp_path):
    pages = [(i, f"http://x/{i}", f"<p>{i}</p>" * (i % 50)) for i in range(400)]
    frame = spark.createDataFrame(pages, "id long, url string, html string").coalesce(1)
    folder = warc.deduplicate_captures(frame, "id", "url", "html", least_bytes=1)
    raw = b"".join(bytes(r["content"]) for r in spark.read.format("binaryFile").load(folder).collect())
    assert gzip.decompress(raw).count(b"WARC-Type: ") == len(pages)
    whole = warc.read_archives(spark, folder, own=False)
    assert {r["record_id"]: bytes(r["payload"]) for r in whole.collect()} == {f"urn:capture:{i}": h.encode() for i, _, h in pages}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        parts = warc.read_archives(spark, folder)
        assert parts.rdd.getNumPartitions() > 3
        assert sorted(parts.collect(), key=str) == sorted(whole.collect(), key=str)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_archived_revisits_find_their_original(spark):
    rows = [(1, b"x", "D1", 1), (2, None, "D1", 1), (3, None, "D2", 1), (4, b"y", "D3", 1)]
    frame = spark.createDataFrame(rows, "id long, payload binary, payload_digest string, payload_bytes long")
    found = {r["id"]: (r["record_type"], r["original"]) for r in warc.resolve_revisits(frame, "id").collect()}
    assert found == {1: ("response", None), 2: ("revisit", 1), 3: ("revisit", None), 4: ("response", None)}


def test_digest_is_base32(spark):
    texts = ["", "a", "漢字", *map(str, range(200))]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select("t", warc.payload_digest(F.col("t").cast("binary")).alias("d"))
    assert {r["t"]: r["d"] for r in found.collect()} == {t: digest(t) for t in texts}
