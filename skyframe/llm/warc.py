"""Web archives (WARC 1.1) written and read by all executors.

Payloads are compressed and written chunk by chunk, and archives are read as a
table of chunks: record id, chunk number, bytes, and size and SHA-1 of the
payload so far. No step but the input row itself holds a whole payload.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyframe.session import materialise, scratch_folder
from skyframe.sources.tables import read_table

CHUNK_BYTES = 1 << 20
# Shorter payloads are stored again rather than referred to.
MIN_REVISIT_BYTES = 1000
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
CHUNKS = "page_id long, record_id string, record_type string, refers_to_record string, chunk int, data binary, bytes_so_far long, sha1_so_far string, last boolean"


def record_id(page_id: int | None) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}')}>"


def find_revisits(pages: DataFrame) -> DataFrame:
    """Adds ``payload``, its SHA-1 and ``refers_to``: the largest page_id with an equal payload, if it is another page's."""
    payload = F.coalesce(F.encode("html", "UTF-8"), F.lit(b""))
    pages = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload")).withColumn("sha1", F.sha1("payload"))
    firsts = (
        pages.where(F.length("payload") >= MIN_REVISIT_BYTES).groupBy("sha1")
        .agg(F.max("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    )
    return pages.join(firsts, "sha1", "left").withColumn("refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))).drop("first")


def write_record(out: BinaryIO, page: dict, payload: memoryview, date: str) -> None:
    """Append one record as a gzip member of its own."""
    revisit = page["refers_to"] is not None
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "", safe="/:?#[]@!$&'()*+,;=%~"),
        "WARC-Payload-Digest": "sha1:" + b32encode(bytes.fromhex(page["sha1"])).decode(),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(HTTP_HEAD) + (0 if revisit else len(payload)),
    }
    if page["page_id"] is not None:
        fields["Page-ID"] = page["page_id"]
    if revisit:
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        fields["WARC-Refers-To"] = record_id(page["refers_to"])
    packer = zlib.compressobj(1, wbits=31)
    out.write(packer.compress("".join(["WARC/1.1\r\n", *(f"{k}: {v}\r\n" for k, v in fields.items()), "\r\n"]).encode() + HTTP_HEAD))
    for at in range(0, 0 if revisit else len(payload), CHUNK_BYTES):
        out.write(packer.compress(payload[at : at + CHUNK_BYTES]))
    out.write(packer.compress(b"\r\n\r\n") + packer.flush())


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages (page_id, url, html)`` as archives below ``folder``; returns their ``path`` and ``n_records``.

    ``folder`` must be one that all executors reach. Each attempt of a task
    writes a file of its own, and only finished ones are returned, so a lost
    executor leaves at most a file that nobody reads. Null html counts as empty.
    Of records with equal payloads of at least 1000 bytes, the one with the largest
    page_id is a response and the others revisit it.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        path, n = f"{root}/{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(path, compression=None) as out:
            for batch in batches:
                payloads = batch.column("payload")
                for i, page in enumerate(batch.drop_columns(["payload"]).to_pylist()):
                    write_record(out, page, memoryview(payloads[i].as_buffer()), date)
                n += batch.num_rows
        if n:
            yield pa.RecordBatch.from_pydict({"path": [path.removeprefix(root)], "n_records": [n]})

    written = find_revisits(pages).mapInArrow(write, "path string, n_records long")
    return materialise(written.select(F.concat(F.lit(folder), "path").alias("path"), "n_records"), "archives")


def read_record(stream: BinaryIO) -> Iterator[dict]:
    """Chunk rows of the next record, none at the end of the archive."""
    if not stream.readline():
        return
    fields = {}
    while (line := stream.readline().rstrip(b"\r\n")):
        name, _, value = line.decode().partition(": ")
        fields[name] = value
    left = int(fields["Content-Length"])
    while (line := stream.readline()).rstrip(b"\r\n"):  # the HTTP head
        left -= len(line)
    left -= len(line)
    page_id = int(fields["Page-ID"]) if "Page-ID" in fields else None
    record = {"page_id": page_id, "record_id": fields["WARC-Record-ID"], "record_type": fields["WARC-Type"], "refers_to_record": fields.get("WARC-Refers-To")}
    digest, done, chunk = hashlib.sha1(), 0, 0
    while chunk == 0 or left:
        data = stream.read(min(left, CHUNK_BYTES))
        if left and not data:
            raise EOFError(f"record {fields['WARC-Record-ID']} is cut short")
        digest.update(data)
        done, left = done + len(data), left - len(data)
        yield record | {"chunk": chunk, "data": data, "bytes_so_far": done, "sha1_so_far": digest.hexdigest(), "last": not left}
        chunk += 1
    stream.read(4)


def read_archives(archives: DataFrame) -> DataFrame:
    """The chunks of all records in the archives at ``path``, one archive per task at a time."""
    schema = pa.schema([
        ("page_id", pa.int64()), ("record_id", pa.string()), ("record_type", pa.string()), ("refers_to_record", pa.string()), ("chunk", pa.int32()),
        ("data", pa.binary()), ("bytes_so_far", pa.int64()), ("sha1_so_far", pa.string()), ("last", pa.bool_()),
    ])

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch.column("path").to_pylist()):
            store, name = fs.FileSystem.from_uri(path)
            with store.open_input_stream(name, compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                rows, size, more = [], 0, True
                while more:
                    more = False
                    for row in read_record(stream):
                        more, size = True, size + len(row["data"])
                        rows.append(row)
                        if size >= 4 * CHUNK_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    return archives.select("path").repartition(max(1, archives.count())).mapInArrow(read, CHUNKS)


def describe_records(chunks: DataFrame) -> DataFrame:
    """One row per record: size and SHA-1 of its payload, a revisit's being those of the response it refers to."""
    records = chunks.where("last").drop("data", "chunk", "last")
    responses = records.where("record_type = 'response'").groupBy("record_id").agg(
        F.max(F.struct(F.col("page_id").alias("refers_to"), F.col("bytes_so_far").alias("bytes"), F.col("sha1_so_far").alias("sha1"))).alias("full")
    )
    full = records.drop("record_id").join(responses, F.col("refers_to_record") == F.col("record_id"), "left")
    return full.select(
        "page_id", F.coalesce("full.bytes", "bytes_so_far").alias("payload_bytes"), F.coalesce("full.sha1", "sha1_so_far").alias("payload_digest"),
        "record_type", "full.refers_to",
    )


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Write all pages to archives, read them back and tell what each record holds."""
    archives = write_archives(read_table(spark, tables, "pages"), scratch_folder(spark, "warc"))
    return describe_records(read_archives(archives))
