"""Legacy ARC web archives converted to WARC, and WARC archives read back.

An ARC archive opens with a version block that names the fields of every
later header line; the last field is the length of the record that follows.
The converter reads records by those declared lengths and gives each the WARC
fields ARC lacks: an identifier, an ISO timestamp, a type and a payload digest.
Payloads that repeat an earlier capture become revisits of it.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD = "name string, offset long, target_uri string, ip string, date string, http binary, payload binary, payload_bytes long, payload_digest string"
READ = "record_id string, record_type string, target_uri string, date string, http string, payload_bytes long, payload_digest string, refers_to string"
RECORD_END = "\r\n\r\n"
#: Records in one WARC file at most. Files are read record by record, but each
#: is handed to its task whole, compressed as it is.
RECORDS_PER_FILE = 2_000


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """HTTP header lines and payload of an archived response.

    A block that does not begin with a status line is all payload.
    """
    if not block.startswith(b"HTTP/"):
        return b"", block
    end = re.search(rb"\r?\n\r?\n", block)
    return (block[: end.end()], block[end.end() :]) if end else (block, b"")


def arc_records(content: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Offset, header fields by lower-case name, and block of each record.

    The version block itself is not returned. A record whose declared length
    passes the end of the archive has what is left of it.
    """
    at, names = 0, None
    while at < len(content):
        if content[at : at + 1] in b"\r\n":
            at += 1
            continue
        end = content.find(b"\n", at)
        end = len(content) if end < 0 else end
        line = content[at:end].rstrip(b"\r").decode("utf-8", "replace")
        # From the right, as old crawlers left blanks in addresses.
        values = line.rsplit(" ", len(names) - 1 if names else 4)
        block = content[end + 1 : end + 1 + int(values[-1])]
        if names is None:
            names = [x.lower() for x in block.decode("utf-8", "replace").split("\n")[1].split()]
        else:
            yield at, dict(zip(names, values, strict=True)), block
        at = end + 1 + int(values[-1])


def read_arc(archives: DataFrame) -> DataFrame:
    """One row per record of ARC archives given as (``name``, ``content``).

    Archives that are null or empty have no records. Gzipped content is
    unpacked. Other columns are not read.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([
            ("name", pa.string()), ("offset", pa.int64()), ("target_uri", pa.string()), ("ip", pa.string()), ("date", pa.string()),
            ("http", pa.binary()), ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
        ])
        for batch in batches:
            for name, content in zip(batch["name"].to_pylist(), batch["content"], strict=True):
                content = content.as_py() or b""
                content = gzip.decompress(content) if content.startswith(b"\x1f\x8b") else content
                rows = []
                for offset, head, block in arc_records(content):
                    http, payload = split_http(block)
                    rows.append((name, offset, head["url"], head["ip-address"], head["archive-date"], http, payload, len(payload), hashlib.sha256(payload).hexdigest()))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)

    return archives.select("name", "content").mapInArrow(read, RECORD)


def with_revisits(records: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Adds ``record_id``, and ``refers_to`` where a payload repeats an earlier one.

    The first capture of a payload (by date, then place in its archive) stays
    a response. Payloads under ``min_bytes`` never become revisits.
    """
    record_id = F.sha2(F.concat_ws("\n", F.coalesce("name", F.lit("")), F.col("offset")), 256)
    records = records.withColumn("record_id", record_id)
    keys = records.where(F.col("payload_bytes") >= min_bytes).select("record_id", "payload_digest", F.struct("date", "name", "offset", "record_id", "target_uri").alias("capture"))
    # One small row per digest; only repeats go on, and meet their payload by
    # their own id, so that a payload with very many copies is spread evenly.
    first = keys.groupBy("payload_digest").agg(F.min("capture").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    repeats = keys.join(first, "payload_digest").where("first.record_id != record_id").select("record_id", F.col("first").alias("refers_to"))
    return records.join(repeats, "record_id", "left")


def _urn(c: Column) -> Column:
    """A stable identifier in the shape of a UUID from a hex digest."""
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(F.substring(c, 1, 32), "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5"), F.lit(">"))


def _iso(c: Column) -> Column:
    """``YYYYMMDDhhmmss`` (shorter ones end early) as an ISO timestamp; further digits are parts of a second."""
    digits = F.regexp_replace(c, r"\D", "")
    full = F.concat(digits, F.substring(F.lit("00000101000000"), F.length(digits) + 1, F.lit(14)))
    whole = F.regexp_replace(F.substring(full, 1, 14), r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)$", "$1-$2-$3T$4:$5:$6")
    return F.concat(whole, F.when(F.length(full) > 14, F.concat(F.lit("."), F.substring(full, 15, 9))).otherwise(F.lit("")), F.lit("Z"))


def write_warc(records: DataFrame, path: str) -> None:
    """Writes the records of ``with_revisits`` as gzipped WARC files under ``path``.

    A revisit keeps the HTTP header lines and leaves out the payload. Spark's
    text writer puts the bytes down as they are and ends each record with the
    two line breaks the format asks for.
    """
    again = F.col("refers_to").isNotNull()
    block = F.when(again, F.col("http")).otherwise(F.concat("http", "payload"))
    kind = F.when(F.length("http") > 0, F.lit("application/http; msgtype=response")).otherwise(F.lit("application/octet-stream"))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    head = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(again, F.lit("revisit")).otherwise(F.lit("response"))),
        line("WARC-Record-ID", _urn(F.col("record_id"))),
        line("WARC-Date", _iso(F.col("date"))),
        line("WARC-Target-URI", F.regexp_replace(F.coalesce("target_uri", F.lit("")), r"[\r\n]+", " ")),
        line("WARC-IP-Address", F.coalesce("ip", F.lit("0.0.0.0"))),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("payload_digest"))),
        F.when(again, F.concat(
            line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
            line("WARC-Refers-To", _urn(F.col("refers_to.record_id"))),
            line("WARC-Refers-To-Target-URI", F.regexp_replace(F.coalesce("refers_to.target_uri", F.lit("")), r"[\r\n]+", " ")),
            line("WARC-Refers-To-Date", _iso(F.col("refers_to.date"))),
            # The payload is not stored again, so its size is noted here.
            line("X-Payload-Length", F.col("payload_bytes").cast("string")),
        )).otherwise(F.lit("")),
        line("Content-Type", kind),
        line("Content-Length", F.length(block).cast("string")),
        F.lit("\r\n"),
    )
    whole = F.concat(head.cast("binary"), block).cast("string").alias("value")
    records.select(whole).write.option("lineSep", RECORD_END).option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def warc_records(archive: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields by lower-case name and block of each record, by declared length."""
    while line := archive.readline():
        if not line.startswith(b"WARC/1."):
            continue
        head = {}
        while field := archive.readline().strip():
            name, _, value = field.decode("utf-8", "replace").partition(":")
            head[name.strip().lower()] = value.strip()
        yield head, archive.read(int(head["content-length"]))


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the WARC files under ``path``.

    The size and digest of a response are taken from the payload read; a
    revisit has those its header gives for the payload it refers to.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["record_id", "record_type", "target_uri", "date", "http", "payload_bytes", "payload_digest", "refers_to"]
        schema = pa.schema([(n, pa.int64() if n == "payload_bytes" else pa.string()) for n in names])
        for batch in batches:
            for content in batch["content"]:
                rows = []
                for head, block in warc_records(io.BufferedReader(gzip.GzipFile(fileobj=pa.BufferReader(content.as_buffer())), 1 << 16)):
                    http, payload = split_http(block)
                    if head["warc-type"] == "revisit":
                        size, digest = int(head["x-payload-length"]), head["warc-payload-digest"].removeprefix("sha256:")
                    else:
                        size, digest = len(payload), hashlib.sha256(payload).hexdigest()
                    rows.append((head["warc-record-id"], head["warc-type"], head["warc-target-uri"], head["warc-date"], http.decode("utf-8", "replace"), size, digest, head.get("warc-refers-to")))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(read, READ)


def convert(spark: SparkSession, archives: DataFrame, path: str) -> DataFrame:
    """Converts ARC archives to WARC files under ``path`` and returns their records."""
    write_warc(with_revisits(read_arc(archives)), path)
    return read_warc(spark, path)
