"""Conversion of legacy ARC archives to WARC, and a reader for the result.

An ARC record is a header line and as many bytes as that line declares. The first
record of a file names the version, which decides what the header lines hold. WARC
records need more: an identifier, made from the archive's name and the record's
offset, an ISO timestamp, a type, and SHA-1 digests of block and payload. Records
whose payload another one has too become revisits of it and lose their payload.

WARC files are written and read by Spark's own file sources, so they can be in any
store that Spark reaches, and a lost task leaves no half-written file.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Fields of a header line by version, as the format's specification lists them.
ARC_FIELDS = {
    "1": ["url", "ip", "date", "mime", "length"],
    "2": ["url", "ip", "date", "mime", "status", "checksum", "location", "offset", "filename", "length"],
}
BATCH_BYTES = 8 << 20
FILE_RECORDS = 20_000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD_SCHEMA = ("record_id string, url string, ip string, date string, http_header string, payload binary, "
                 "payload_bytes bigint, payload_digest string")
WARC_SCHEMA = ("record_id string, record_type string, url string, date string, refers_to_id string, http_header string, "
               "payload binary, payload_digest string")


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _batches(rows: Iterator[dict], schema: pa.Schema, size_of: str) -> Iterator[pa.RecordBatch]:
    """Rows in record batches of about BATCH_BYTES."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[size_of] or b"") + 500
        if size >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def parse_arc(archive: str, content: bytes) -> Iterator[dict]:
    """The records of an ARC file after the one that describes it.

    Spaces in a URL are tolerated: the other fields are counted from the line's
    end. A payload is what follows the HTTP header, or the whole record without one.
    """
    source = io.BytesIO(content)
    first = source.readline()
    if not first:
        return
    described = source.read(int(first.split()[-1]))
    fields = ARC_FIELDS[described.split(b" ", 1)[0].decode()]
    while line := source.readline():
        if line == b"\n":  # closes the record before
            continue
        offset = source.tell() - len(line)
        values = dict(zip(fields, line.decode("utf-8", "replace").rstrip("\n").rsplit(" ", len(fields) - 1)))
        block = source.read(int(values["length"]))
        head, end, payload = block.partition(b"\r\n\r\n") if block.startswith(b"HTTP/") else (b"", b"", block)
        yield {"record_id": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{archive}#{offset}')}>", "url": values["url"],
               "ip": values["ip"], "date": values["date"], "http_header": (head + end).decode("latin-1"),
               "payload": payload, "payload_bytes": len(payload), "payload_digest": sha1_base32(payload)}


def _to_arrow(schema: str) -> pa.Schema:
    kinds = {"string": pa.string(), "binary": pa.binary(), "bigint": pa.int64()}
    return pa.schema([(name, kinds[kind]) for name, kind in (f.split() for f in schema.split(","))])


def arc_records(archives: DataFrame) -> DataFrame:
    """One row per record of the ARC files ``archives`` (archive string, content binary).

    A null or empty file has none.
    """
    schema = _to_arrow(RECORD_SCHEMA)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = ((a.as_py(), c.as_py()) for b in batches for a, c in zip(b.column("archive"), b.column("content")))
        yield from _batches((r for a, c in files for r in parse_arc(a, c or b"")), schema, "payload")

    return archives.select("archive", "content").mapInArrow(run, RECORD_SCHEMA)


def format_warc(r: dict) -> bytes:
    """A WARC record without its last line feed."""
    d, http = r["date"], r["http_header"].encode("latin-1")
    revisit = r["refers_to_id"] is not None
    block = http if revisit else http + r["payload"]
    kind = "revisit" if revisit else "response" if http else "resource"
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: {r['record_id']}",
             f"WARC-Date: {d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z", f"WARC-Target-URI: {r['url']}",
             f"WARC-IP-Address: {r['ip']}", f"WARC-Payload-Digest: sha1:{r['payload_digest']}",
             f"WARC-Block-Digest: sha1:{sha1_base32(block)}"]
    if revisit:
        lines += [f"WARC-Refers-To: {r['refers_to_id']}", f"WARC-Profile: {REVISIT_PROFILE}"]
    lines += [f"Content-Type: {'application/http; msgtype=response' if http else 'application/octet-stream'}",
              f"Content-Length: {len(block)}"]
    return "\r\n".join([*lines, "", ""]).encode() + block + b"\r\n\r"


def write_warcs(records: DataFrame, prefer: Column, path: str, min_revisit_bytes: int = 0) -> None:
    """Write ``records`` (as from ``arc_records``) as gzipped WARC files below ``path``.

    Of records with equal payloads of at least ``min_revisit_bytes``, the one with
    the largest ``prefer`` keeps its payload and the others revisit it.
    """
    brief = records.withColumn("preferred", prefer).where(F.col("payload_bytes") >= min_revisit_bytes)
    brief = brief.select("record_id", "payload_digest", "preferred")
    whole = brief.groupBy("payload_digest").agg(
        F.max_by("record_id", F.struct("preferred", "record_id")).alias("refers_to_id"), F.count("*").alias("n")).where("n > 1")
    revisits = brief.join(whole, "payload_digest").where("record_id != refers_to_id").select("record_id", "refers_to_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ({"value": format_warc(r)} for b in batches for i in range(len(b)) for r in b.slice(i, 1).to_pylist())
        yield from _batches(rows, pa.schema([("value", pa.binary())]), "value")

    (records.join(revisits, "record_id", "left").mapInArrow(run, "value binary")
     .select(F.col("value").cast("string"))  # the same bytes: the text sink writes them as they are
     .write.option("lineSep", "\n").option("compression", "gzip").option("maxRecordsPerFile", FILE_RECORDS).text(path))


def parse_warc(content: bytes) -> Iterator[dict]:
    """The records of a gzipped WARC file, unpacked as they are read."""
    source = gzip.GzipFile(fileobj=io.BytesIO(content))
    while line := source.readline():
        if not line.startswith(b"WARC/"):
            continue  # the empty lines after a record
        header = {}
        while (line := source.readline().strip()):
            name, _, value = line.decode().partition(":")
            header[name.lower()] = value.strip()
        block = source.read(int(header["content-length"]))
        head, end, payload = block.partition(b"\r\n\r\n") if "http" in header["content-type"] else (b"", b"", block)
        yield {"record_id": header["warc-record-id"], "record_type": header["warc-type"], "url": header["warc-target-uri"],
               "date": header["warc-date"], "refers_to_id": header.get("warc-refers-to"),
               "http_header": (head + end).decode("latin-1"), "payload": None if header["warc-type"] == "revisit" else payload,
               "payload_digest": header["warc-payload-digest"].removeprefix("sha1:")}


def read_warcs(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the gzipped WARC files below ``path``; revisits have a null payload."""
    schema = _to_arrow(WARC_SCHEMA)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = (c.as_py() for b in batches for c in b.column("content"))
        yield from _batches((r for c in files for r in parse_warc(c)), schema, "payload")

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(run, WARC_SCHEMA)


def convert(archives: DataFrame, prefer: Column, path: str) -> DataFrame:
    """Convert ARC files (archive, content) to WARC files below ``path`` and read those back."""
    write_warcs(arc_records(archives), prefer, path)
    return read_warcs(archives.sparkSession, path)
