"""Legacy ARC web archives turned into WARC, and WARC archives read back.

An ARC file names the version of its record headers in its first record; each header gives
the record's length.  The converter reads records by those declared lengths and writes
equivalent WARC records, with identifiers, ISO dates, types and SHA-1 digests that ARC does not
have.  A long payload that occurs more than once is stored once; the other records revisit it.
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

from .storage import broadcast_if_small, durable

LEAST_REVISIT_BYTES = 1_000
BATCH_BYTES = 4_000_000
_FIELDS = {  # header fields by version of the URL record
    b"1": ("url", "ip", "date", "type", "length"),
    b"2": ("url", "ip", "date", "type", "status", "checksum", "location", "offset", "filename", "length"),
}
_ARC = ("record_id string, record_kind string, uri string, ip string, date string, content_type string, "
        "http_header binary, payload_digest string, payload binary")
_WARC = ("record_id string, record_type string, uri string, date string, payload_digest string, "
         "payload_bytes long, refers_to_uri string, payload binary")


def _opened(content: bytes) -> io.BufferedReader:
    raw = io.BytesIO(content)
    return gzip.GzipFile(fileobj=raw) if content[:2] == b"\x1f\x8b" else raw


def _http_parts(block: bytes) -> tuple[bytes, bytes]:
    """HTTP header with its blank line, and the payload after it."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    head, blank, payload = block.partition(b"\r\n\r\n")
    return (head + blank, payload) if blank else (b"", block)


def arc_records(content: bytes, name: str) -> Iterator[tuple]:
    """Records of one ARC file, plain or gzipped, by its version's header and declared lengths."""
    file, fields, number = _opened(content), _FIELDS[b"1"], 0
    while line := file.readline():
        if not line.strip():
            continue  # between records
        values = line.rstrip(b"\r\n").split(b" ")
        if line.startswith(b"filedesc://"):
            block = file.read(int(values[-1]))
            version = block[:1]
            if version not in _FIELDS:
                raise ValueError(f"{name}: ARC version {version!r} is not known")
            fields, kind, header, payload = _FIELDS[version], "warcinfo", b"", block
            values = values[:4]
        else:
            if len(values) != len(fields):
                raise ValueError(f"{name}: record {number} has {len(values)} header fields, not {len(fields)}")
            block = file.read(int(values[-1]))
            if len(block) != int(values[-1]):
                raise ValueError(f"{name}: record {number} ends early")
            header, payload = _http_parts(block)
            kind = "response" if header else "resource"
        row = dict(zip(fields, (v.decode("utf-8", "replace") for v in values)))
        day = row["date"].ljust(14, "0")
        date = f"{day[:4]}-{day[4:6]}-{day[6:8]}T{day[8:10]}:{day[10:12]}:{day[12:14]}Z"
        identifier = uuid.uuid5(uuid.NAMESPACE_URL, f"{name}#{number}")
        digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
        yield f"<urn:uuid:{identifier}>", kind, row["url"], row["ip"], date, row["type"], header, digest, payload
        number += 1


def warc_records(content: bytes, name: str) -> Iterator[tuple]:
    """Records of one WARC file, plain or gzipped, with payloads checked against their digests."""
    file = _opened(content)
    while line := file.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"{name}: a record begins with {line[:20]!r}")
        fields = {}
        while (line := file.readline()).strip():
            key, _, value = line.decode("utf-8").partition(":")
            fields[key.lower()] = value.strip()
        _, payload = _http_parts(file.read(int(fields["content-length"])))
        digest = fields.get("warc-payload-digest", "")
        digest = base64.b32decode(digest.removeprefix("sha1:")).hex() if digest else None
        size = int(fields.get("x-payload-length", len(payload)))
        if fields["warc-type"] != "revisit" and digest and hashlib.sha1(payload).hexdigest() != digest:
            raise ValueError(f"{name}: payload of {fields['warc-record-id']} does not match its digest")
        yield (fields["warc-record-id"], fields["warc-type"], fields.get("warc-target-uri"), fields["warc-date"],
               digest, size, fields.get("warc-refers-to-target-uri"), payload)


def _read(records, schema: str):
    """Rows of archive files, a few megabytes at a time."""
    names = [part.split()[0] for part in schema.split(", ")]
    types = {"string": pa.string(), "binary": pa.binary(), "long": pa.int64()}
    kinds = [types[part.split()[1]] for part in schema.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for batch in batches:
            for at in range(batch.num_rows):
                for row in records(batch.column("content")[at].as_py(), batch.column("path")[at].as_py()):
                    rows.append(row)
                    held += len(row[-1])
                    if held > BATCH_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                        rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
    return read


def _files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").load(path).select("path", "content")


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """Records of all ARC files in a folder; a file is read by one task."""
    return _files(spark, path).mapInArrow(_read(arc_records, _ARC), _ARC)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Records of all WARC files in a folder; a file is read by one task.

    A revisit has no payload of its own: ``payload_digest`` and ``payload_bytes`` tell of the full
    one, which the record of ``refers_to_uri`` holds.
    """
    return _files(spark, path).mapInArrow(_read(warc_records, _WARC), _WARC)


def _line(name: str, value: Column) -> Column:
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))


def convert_archives(spark: SparkSession, arc: str, warc: str, latest: Column | None = None,
                     file_records: int = 20_000) -> None:
    """Write the records of the ARC files in folder ``arc`` as gzipped WARC files to ``warc``.

    Of records with equal payloads of at least a thousand bytes, the one with the largest
    ``latest`` (an expression of ``uri`` and ``date``; by default these two, date first) becomes
    the response, and the others revisit it.  Record identifiers depend on file and place only,
    so a repeated conversion gives the same ones.
    """
    records = read_arc(spark, arc).withColumn(
        "is_long", (F.col("record_kind") == "response") & (F.length("payload") >= LEAST_REVISIT_BYTES))
    key = F.struct(F.struct("date", "uri") if latest is None else latest, "record_id", "uri", "date")
    first = (records.where("is_long").groupBy(F.col("payload_digest").alias("digest"))
             .agg(F.max(key).alias("first"), F.count("*").alias("times")).where("times > 1").drop("times"))
    records = records.join(broadcast_if_small(durable(first)), F.col("payload_digest") == F.col("digest"), "left")
    again = F.col("is_long") & F.coalesce(F.col("first.record_id") != F.col("record_id"), F.lit(False))
    block = F.when(again, F.col("http_header")).otherwise(F.concat("http_header", "payload"))
    is_http = F.length("http_header") > 0
    header = F.concat(
        F.lit("WARC/1.0\r\n"),
        _line("WARC-Type", F.when(again, "revisit").otherwise(F.col("record_kind"))),
        _line("WARC-Record-ID", F.col("record_id")), _line("WARC-Date", F.col("date")),
        _line("WARC-Target-URI", F.when(F.col("record_kind") != "warcinfo", F.col("uri"))),
        _line("WARC-IP-Address", F.when(F.col("record_kind") != "warcinfo", F.col("ip"))),
        _line("WARC-Payload-Digest", F.col("payload_digest")),
        _line("WARC-Profile", F.when(again, "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest")),
        _line("WARC-Refers-To", F.when(again, F.col("first.record_id"))),
        _line("WARC-Refers-To-Target-URI", F.when(again, F.col("first.uri"))),
        _line("WARC-Refers-To-Date", F.when(again, F.col("first.date"))),
        _line("X-Payload-Length", F.when(again, F.length("payload").cast("string"))),
        _line("Content-Type", F.when(is_http, "application/http; msgtype=response").otherwise(F.col("content_type"))),
        F.lit("Content-Length: "), F.length(block).cast("string"), F.lit("\r\n\r\n"))
    # The text writer ends each row with the two line breaks that end a WARC record.
    (records.select(F.concat(header.cast("binary"), block).cast("string").alias("record"))
     .write.option("lineSep", "\r\n\r\n").option("compression", "gzip")
     .option("maxRecordsPerFile", file_records).text(warc))
