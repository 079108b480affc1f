"""Messages: publishing document lines as UTF-8 records and decoding a message stream.

A message source is a broker topic read from its earliest offset, a socket, or
a folder of message files; all three give rows with a binary ``value`` that
``decode_messages`` turns into text and an arrival timestamp.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import WHITESPACE_CLASS
from tessera.session import scratch_path
from tessera.sources.tables import read_table
from tessera.streaming.runner import run_append


def _strip(c):
    return F.regexp_replace(c, f"^[{WHITESPACE_CLASS}]+|[{WHITESPACE_CLASS}]+$", "")


def document_lines(docs: DataFrame) -> DataFrame:
    """Trimmed, non-blank lines of each text, numbered from 1 before blanks are dropped, as UTF-8 bytes."""
    lines = docs.select("doc_id", F.posexplode(F.split(F.coalesce("text", F.lit("")), "\n")).alias("i", "line"))
    line = _strip(F.regexp_replace("line", "\r$", ""))
    return (lines.select("doc_id", (F.col("i") + 1).cast("int").alias("line_no"), line.alias("line"))
            .where(F.col("line") != "")
            .select("doc_id", "line_no", F.encode("line", "UTF-8").alias("value")))


def publish_lines(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Append the document lines as message records to a file sink and return what was written."""
    out_dir = out_dir or scratch_path(spark, "published-lines")
    document_lines(read_table(spark, base, "documents")).write.mode("append").parquet(out_dir)
    return spark.read.parquet(out_dir)


def message_source(spark: SparkSession, kind: str, **options) -> DataFrame:
    """A streaming message source: ``kafka`` (earliest offsets), ``socket`` or ``files`` (a message folder)."""
    if kind == "kafka":
        return (spark.readStream.format("kafka").option("startingOffsets", "earliest")
                .options(**options).load())
    if kind == "socket":
        return spark.readStream.format("socket").options(**options).load().select(
            F.encode("value", "UTF-8").alias("value"), F.current_timestamp().alias("timestamp"))
    schema = options.pop("schema", "doc_id long, line_no int, value binary")
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", options.pop("max_files", 1))
            .parquet(options.pop("path")).withColumn("timestamp", F.current_timestamp()))


def decode_messages(messages: DataFrame) -> DataFrame:
    """Message bytes as UTF-8 text with the message's arrival timestamp."""
    return messages.select(F.col("value").cast("string").alias("text"), F.col("timestamp").alias("arrived"))


def message_stream_decode(spark: SparkSession, base: str, run_dir: str | None = None) -> DataFrame:
    """Publish document lines to a message folder, then read it as a stream from the start and decode it."""
    run_dir = run_dir or scratch_path(spark, "message-decode")
    publish_lines(spark, base, f"{run_dir}/messages")
    stream = message_source(spark, "files", path=f"{run_dir}/messages")
    return run_append(decode_messages(stream), f"{run_dir}/decoded")


PUBLISH_LINES_SQL = r"""
WITH d AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents),
l AS (SELECT doc_id, unnest(range(1, len(parts) + 1)) AS line_no, unnest(parts) AS line FROM d),
t AS (SELECT doc_id, line_no::INT AS line_no,
             regexp_replace(regexp_replace(line, '\r$', ''),
                            '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$',
                            '', 'g') AS line FROM l)
SELECT doc_id, line_no, encode(line) AS value FROM t WHERE line <> ''"""
