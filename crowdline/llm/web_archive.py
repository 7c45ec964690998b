"""Web archives (WARC 1.1) written, indexed and read back in parallel.

Writing: each task writes its pages into archives of its own, one gzip member
per record, and returns an index row per record with the archive, offset,
length, URL and payload digest.  The index is a table that Spark commits, so it
names only archives of tasks that succeeded; what a lost task left behind is
never read.

Reading: the selected index rows are sorted by archive and offset, neighbours
are joined into byte ranges of up to ``RANGE_BYTES``, and each range is read with
one request.  The number of tasks follows the bytes to read.

Of pages with equal payloads of at least ``LEAST_PAYLOAD`` bytes, the one with
the smallest id is a response record; the others are revisit records that refer
to it and hold no payload.  Rows that repeat the smallest id and its payload are
all responses.  A null page counts as an empty payload, a null URL is left out,
and a null id is the largest.  An empty table gives no archive.
"""

from __future__ import annotations

import gzip
import hashlib
import math
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdline.llm.texts import ROWS_AT_ONCE, written
from crowdline.operators.joins import small_side
from crowdline.session import scratch_path
from crowdline.sources.tables import read_table

LEAST_PAYLOAD = 100
# So many repeated payloads are sent to every task: a digest and an id each.
REPEATED_PAYLOADS = 500_000
ARCHIVE_BYTES = 256 << 20
RANGE_BYTES = 4 << 20
RANGE_GAP = 64 << 10
TASK_BYTES = 8 << 20
GZIP_LEVEL = 1

INDEX = ("page_id long, url string, archive string, offset long, length long, "
         "payload_digest string, record_type string")
RECORDS = ("page_id long, url string, record_type string, refers_to long, "
           "payload_bytes long, payload_digest string, payload string")

PAGE_RECORDS_SQL = """
WITH p AS (
  SELECT page_id, octet_length(encode(coalesce(html, ''))) AS payload_bytes,
         sha256(coalesce(html, '')) AS payload_digest
  FROM pages),
f AS (SELECT *, min(page_id) OVER (PARTITION BY payload_digest) AS first FROM p)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN payload_bytes >= 100 AND page_id <> first THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN payload_bytes >= 100 AND page_id <> first THEN first END AS refers_to
FROM f
"""


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and inner path of a folder's address."""
    if path.startswith(("s3a://", "s3n://")):
        path = "s3" + path[3:]
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path[5:].lstrip("/")
    return fs.FileSystem.from_uri(path)


def find_revisits(pages: DataFrame) -> DataFrame:
    """Add ``payload_digest`` and ``refers_to``, the page whose equal payload is
    stored, to ``page_id``, ``url`` and ``html``."""
    payload = F.coalesce("html", F.lit(""))
    keyed = pages.select("page_id", "url", payload.alias("html"),
                         F.sha2(payload, 256).alias("payload_digest"))
    stored = (pages.filter(F.octet_length("html") >= LEAST_PAYLOAD)
              .select("page_id", F.sha2("html", 256).alias("payload_digest"))
              .groupBy("payload_digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
              .filter("n > 1").select("payload_digest", "first"))
    # Pages stay where they are unless very many payloads repeat.
    return (keyed.join(small_side(stored, REPEATED_PAYLOADS), "payload_digest", "left")
            .withColumn("refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")))
            .drop("first"))


def record_bytes(page_id: int | None, url: str | None, payload: bytes, digest: str,
                 refers_to: int | None) -> bytes:
    """One record: its headers, then the HTTP response, without its body in a
    revisit."""
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
            "WARC-Date: 1970-01-01T00:00:00Z",
            f"WARC-Payload-Digest: sha256:{digest}"]
    if url is not None:
        head.append("WARC-Target-URI: " + url.replace("%", "%25").replace("\r", "%0D").replace("\n", "%0A"))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """The fields of one record; the payload is null in a revisit."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    revisit = fields["WARC-Type"] == "revisit"
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    if not revisit and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")

    def number(name: str) -> int | None:
        text = fields.get(name, "").removeprefix("<urn:page:").removesuffix(">")
        return int(text) if text else None

    url = fields.get("WARC-Target-URI")
    return {"page_id": number("WARC-Record-ID"),
            "url": url and url.replace("%0A", "\n").replace("%0D", "\r").replace("%25", "%"),
            "record_type": fields["WARC-Type"], "refers_to": number("WARC-Refers-To"),
            "payload_bytes": int(http.rpartition(b"Content-Length: ")[2]),
            "payload_digest": digest, "payload": None if revisit else payload.decode()}


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record per page under ``folder`` and return the stored index."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, inner = open_store(folder)
        store.create_dir(inner, recursive=True)
        file, name, offset = None, "", 0
        names = [column.split()[0] for column in INDEX.split(", ")]
        try:
            for batch in batches:
                for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                    rows = []
                    for row in batch.slice(start, ROWS_AT_ONCE).to_pylist():
                        if file is None or offset >= ARCHIVE_BYTES:
                            if file is not None:
                                file.close()
                            name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                            file = store.open_output_stream(f"{inner}/{name}", compression=None)
                        data = gzip.compress(record_bytes(
                            row["page_id"], row["url"], row["html"].encode(), row["payload_digest"],
                            row["refers_to"]), GZIP_LEVEL, mtime=0)
                        file.write(data)
                        rows.append((row["page_id"], row["url"], name, offset, len(data),
                                     row["payload_digest"],
                                     "response" if row["refers_to"] is None else "revisit"))
                        offset += len(data)
                    yield pa.RecordBatch.from_pylist(
                        [dict(zip(names, row, strict=True)) for row in rows], schema=index_schema)
        finally:
            if file is not None:
                file.close()

    index_schema = pa.schema([
        ("page_id", pa.int64()), ("url", pa.string()), ("archive", pa.string()),
        ("offset", pa.int64()), ("length", pa.int64()), ("payload_digest", pa.string()),
        ("record_type", pa.string())])
    return written(find_revisits(pages).mapInArrow(write, INDEX), "archive-index")


def read_records(index: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """Read the records that the index rows name, in few large requests."""
    schema = pa.schema([
        ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
        ("refers_to", pa.int64()), ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()), ("payload", pa.string())])

    def fetch(store: fs.FileSystem, inner: str, run: list[tuple[str, int, int]]) -> list[dict]:
        first = run[0][1]
        with store.open_input_file(f"{inner}/{run[0][0]}") as file:
            data = file.read_at(run[-1][1] + run[-1][2] - first, first)
        records = [parse_record(zlib.decompress(data[offset - first:offset - first + length], 31))
                   for _, offset, length in run]
        return records if with_payload else [record | {"payload": None} for record in records]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, inner = open_store(folder)
        run: list[tuple[str, int, int]] = []
        for batch in batches:
            for place in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                archive, offset, length = place
                if run and (archive != run[-1][0] or offset - run[-1][1] - run[-1][2] > RANGE_GAP
                            or offset + length - run[0][1] > RANGE_BYTES):
                    yield pa.RecordBatch.from_pylist(fetch(store, inner, run), schema=schema)
                    run = []
                run.append(place)
        if run:
            yield pa.RecordBatch.from_pylist(fetch(store, inner, run), schema=schema)

    size = index.agg(F.sum("length")).first()[0] or 0
    places = (index.select("archive", "offset", "length")
              .repartitionByRange(math.ceil(size / TASK_BYTES) or 1, "archive", "offset").sortWithinPartitions("archive", "offset"))
    return places.mapInArrow(read, RECORDS)


def page_records(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page, then read all records back through the index."""
    folder = scratch_path(spark, "archives")
    index = write_archives(read_table(spark, root, "pages"), folder)
    return read_records(index, folder, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
