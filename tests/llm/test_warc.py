"""Pages survive the round trip through archives, chunk by chunk, and equal payloads are stored once."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from skyframe.llm import warc

# Made-up pages; one payload imitates the start of a record.
SAME = "<p>same</p>" * 200
PAGES = [(1, "http://a/x y\n", SAME), (2, None, SAME), (9, "http://b/é", SAME), (3, "u", None), (4, "u", ""), (5, "u", "short"), (6, "u", "short"),
         (7, "u", "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"), (8, "u", "Ü\x00\r\n" * 700_000), (10, "u", "é" * 500), (11, "u", "é" * 500), (None, "u", SAME)]


def test_round_trip(spark, scratch):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").withColumn("sha1", F.lit("x")).repartition(4)
    chunks = warc.read_archives(warc.write_archives(pages, scratch)).cache()
    stored: dict = {}
    for r in chunks.orderBy("page_id", "chunk").collect():
        assert len(r.data) <= warc.CHUNK_BYTES
        stored[r.page_id] = stored.get(r.page_id, b"") + bytes(r.data)
        assert (r.bytes_so_far, r.sha1_so_far) == (len(stored[r.page_id]), hashlib.sha1(stored[r.page_id]).hexdigest())
    rows = {r.page_id: r for r in warc.describe_records(chunks).collect()}
    refers = {1: 9, 2: 9, None: 9, 10: 11}
    assert len(rows) == len(PAGES)
    for page_id, _, html in PAGES:
        payload, r = (html or "").encode(), rows[page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", refers[page_id]) if page_id in refers else ("response", None))
        assert stored[page_id] == (b"" if page_id in refers else payload)


def test_empty_table(spark, scratch):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.describe_records(warc.read_archives(warc.write_archives(none, scratch))).count() == 0
