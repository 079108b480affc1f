"""Converts ARC web archives, versions 1 and 2, to WARC files and reads these.

Archives come and go as rows with ``path`` and ``content``, which Spark's ``binaryFile`` source gives, so they can lie in
any store that Spark reads.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LEAST_SHARED = 1000  # shorter payloads are stored each time
FIELDS = {1: 5, 2: 10}  # of a record's header line, by version
REVISIT = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
ARC_ROWS = ("record_id string, url string, ip string, date string, mime string, http_head binary, payload binary, "
            "digest string, payload_bytes long")
WARC_ROWS = "record_id string, record_type string, refers_to string, url string, date string, digest string, payload_bytes long, http_head binary, payload binary"


def _unpacked(content: bytes) -> bytes:
    return gzip.decompress(content) if content[:2] == b"\x1f\x8b" else content


def _split_http(block: bytes) -> tuple[bytes, bytes]:
    """Response header with its empty line, and payload; other blocks are all payload."""
    end = block.find(b"\r\n\r\n") + 4
    return (block[:end], block[end:]) if block.startswith(b"HTTP/") and end > 3 else (b"", block)


def arc_records(path: str, content: bytes) -> Iterator[tuple]:
    """The documents of one archive. A record that the archive's end cuts off has what is there."""
    data, at, version = _unpacked(content), 0, 1
    while at < len(data):
        end = data.find(b"\n", at)
        line = data[at : end if end >= 0 else len(data)].decode("utf-8", "replace")
        if not line.strip():
            at += len(line.encode()) + 1 if end >= 0 else len(data)
            continue
        fields = line.rstrip("\r").rsplit(" ", (5 if line.startswith("filedesc:") else FIELDS[version]) - 1)
        if end < 0 or not fields[-1].isdigit():
            raise ValueError(f"{path}: no record header at byte {at}")
        block = data[end + 1 : end + 1 + int(fields[-1])]
        if line.startswith("filedesc:"):
            version = 2 if block.startswith(b"2") else 1
        else:
            head, payload = _split_http(block)
            name = uuid.uuid5(uuid.NAMESPACE_URL, f"{path}#{at}")
            yield (f"urn:uuid:{name}", *fields[:4], head, payload, hashlib.sha1(payload).hexdigest(), len(payload))
        at = end + 1 + int(fields[-1])


def warc_records(path: str, content: bytes) -> Iterator[tuple]:
    """The responses and revisits of one WARC file. A payload that differs from its digest raises a ValueError."""
    data, at = _unpacked(content), 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        head = dict(x.split(": ", 1) for x in data[at:end].decode().split("\r\n")[1:])
        start = end + 4
        http, payload = _split_http(data[start : start + int(head["Content-Length"])])
        digest = head["WARC-Payload-Digest"].removeprefix("sha1:")
        if head["WARC-Type"] == "response" and hashlib.sha1(payload).hexdigest() != digest:
            raise ValueError(f"{path}: damaged payload at byte {at}")
        yield (head["WARC-Record-ID"][1:-1], head["WARC-Type"], head.get("WARC-Refers-To", "")[1:-1] or None, head["WARC-Target-URI"],
               head["WARC-Date"], digest, int(head["X-Payload-Length"]), http, payload)
        at = start + int(head["Content-Length"]) + 4


def _rows_of(archives: DataFrame, parse, schema: str) -> DataFrame:
    names = [f.split()[0] for f in schema.split(", ")]
    kinds = {"string": pa.string(), "binary": pa.binary(), "long": pa.int64()}
    types = [kinds[f.split()[1]] for f in schema.split(", ")]

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), types)], names=names)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive in batches:
            for path, content in zip(archive.column("path").to_pylist(), archive.column("content").to_pylist()):
                rows, size = [], 0
                for row in parse(path or "", content or b""):
                    rows.append(row)
                    size += len(row[-1]) if isinstance(row[-1], bytes) else row[-1]
                    if size > 4_000_000:
                        yield batch(rows)
                        rows, size = [], 0
                if rows:
                    yield batch(rows)

    return archives.select("path", "content").mapInArrow(run, schema)


def read_arc(archives: DataFrame) -> DataFrame:
    """All documents of ARC archives. Empty and null contents hold none; a line that is no header raises an error."""
    return _rows_of(archives, arc_records, ARC_ROWS)


def write_warc(records: DataFrame, path: str, prefer: Column | None = None) -> None:
    """Writes records of ``read_arc`` as gzipped WARC files to the new folder ``path``.

    Of records with equal payloads of at least 1000 bytes, the one with the largest ``prefer`` (default: date; ties by
    record id) is stored as a response, and the others as revisits that refer to it. A null ``prefer`` is the smallest.
    """
    records = records.withColumn("_rank", F.struct((F.col("date") if prefer is None else prefer).alias("by"), "record_id"))
    same = records.where(F.col("payload_bytes") >= LEAST_SHARED).select("digest", "payload_bytes", "_rank")
    best = same.groupBy("digest", "payload_bytes").agg(F.max("_rank").alias("_best"), F.count("*").alias("_n")).where("_n > 1")
    rows = records.join(best.drop("_n"), ["digest", "payload_bytes"], "left")
    revisit = F.coalesce(F.col("_best.record_id") != F.col("record_id"), F.lit(False))
    stored = F.when(revisit, F.lit(b"")).otherwise(F.col("payload"))
    date = F.regexp_replace("date", r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d).*$", "$1-$2-$3T$4:$5:$6Z")
    head = F.concat_ws(
        "\r\n", F.lit("WARC/1.0"), F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.format_string("WARC-Record-ID: <%s>", "record_id"), F.concat(F.lit("WARC-Date: "), date),
        F.concat(F.lit("WARC-Target-URI: "), "url"), F.concat(F.lit("WARC-IP-Address: "), "ip"),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest"), F.format_string("X-Payload-Length: %d", "payload_bytes"),
        F.when(revisit, F.format_string("WARC-Refers-To: <%s>", "_best.record_id")), F.when(revisit, f"WARC-Profile: {REVISIT}"),
        F.concat(F.lit("Content-Type: "), F.when(F.octet_length("http_head") > 0, "application/http; msgtype=response").otherwise(F.col("mime"))),
        F.format_string("Content-Length: %d", F.octet_length("http_head") + F.octet_length(stored)), F.lit("\r\n"))
    # The text writer puts the bytes of a string out as they are; its line end is what ends a WARC record.
    whole = F.concat(head.cast("binary"), "http_head", stored).cast("string").alias("value")
    rows.select(whole).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """All records of the WARC files in a folder, with length and digest of the full payload also for revisits."""
    return _rows_of(spark.read.format("binaryFile").load(path), warc_records, WARC_ROWS)
