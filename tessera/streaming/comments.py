"""Comment stream jobs: ingestion, running and windowed counts, per-record features, author state.

The source is the comment table read as a file stream (new files in its
folder arrive as new micro-batches). Re-delivered copies are removed by a
stateful ``dropDuplicates`` on the comment id, whose state is partitioned by id
across the shuffle partitions. Event-time windows keep every row, however late its
file arrives; a deployment that knows its lateness can bound the state by it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import char_count, cleaned_once, space_tokens, whitespace_words
from tessera.session import scratch_path
from tessera.sources.tables import read_table_stream
from tessera.streaming.runner import run_append, run_per_batch, run_update

LOWER_AND_DIGITS = "abcdefghijklmnopqrstuvwxyz0123456789"
LETTERS_52 = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"


def comment_stream(spark: SparkSession, base: str) -> DataFrame:
    return read_table_stream(spark, base, "comments")


def unique_comments(stream: DataFrame) -> DataFrame:
    """Drop re-delivered copies: the first row seen per id passes, state keyed by id."""
    return stream.dropDuplicates(["id"])


def _event_time(stream: DataFrame, lateness: str | None = None) -> DataFrame:
    """Adds ``ts``. With ``lateness``, rows that come later than that are dropped and old windows leave the state."""
    timed = stream.where(F.col("timestamp").isNotNull()).withColumn("ts", F.timestamp_seconds("timestamp"))
    return timed.withWatermark("ts", lateness) if lateness else timed


def _run_dir(spark: SparkSession, run_dir: str | None, name: str) -> str:
    return run_dir or scratch_path(spark, name)


# --- ingestion --------------------------------------------------------------

def ingest_rows(stream: DataFrame, min_words: int = 10) -> DataFrame:
    """Cleaned comments with more than ``min_words`` words, one per id, with their metadata."""
    kept = (unique_comments(stream).where(F.col("tweet").isNotNull())
            .withColumn("text", cleaned_once("tweet")).where(F.size(space_tokens("text")) > min_words))
    return kept.select("id", "author", "text", "replies", "score", "submission_comment_count",
                       "submission_score", F.timestamp_seconds("timestamp").alias("ts"), "forum")


def comment_ingest(spark: SparkSession, base: str, run_dir: str | None = None) -> DataFrame:
    """Stream the comment folder, keep comments over ten words once per id, append them as JSON lines."""
    run_dir = _run_dir(spark, run_dir, "comment-ingest")
    return run_append(ingest_rows(comment_stream(spark, base)), run_dir, fmt="json")


def read_ingested(spark: SparkSession, folder: str, schema) -> DataFrame:
    """Ingested JSON lines as a stream; malformed records are skipped."""
    return spark.readStream.schema(schema).option("mode", "DROPMALFORMED").json(folder)


# --- word counts ------------------------------------------------------------

def _words(stream: DataFrame) -> DataFrame:
    return unique_comments(stream).select(F.explode(whitespace_words("tweet")).alias("word"))


def running_word_count(spark: SparkSession, base: str, run_dir: str | None = None) -> DataFrame:
    """Counts of every word since the stream started; state survives restarts through the checkpoint."""
    run_dir = _run_dir(spark, run_dir, "running-word-count")
    counts = _words(comment_stream(spark, base)).groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"))
    return run_update(counts, run_dir, ["word"])


def batch_word_count(spark: SparkSession, base: str, run_dir: str | None = None) -> DataFrame:
    """Word counts within each micro-batch, tagged with its batch id."""
    run_dir = _run_dir(spark, run_dir, "batch-word-count")

    def per_batch(batch: DataFrame) -> DataFrame:
        return batch.groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"))

    out = run_per_batch(_words(comment_stream(spark, base)), run_dir, per_batch)
    return out.select("batch_id", "word", "occurrences")


def exclude_and_count(spark: SparkSession, base: str, initials: str = "atw",
                      run_dir: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Running counts of words not starting with one of ``initials`` (case-insensitive), and the dropped total.

    One streaming aggregation keyed by (kept, word): dropped words share the key
    (false, NULL), so their running total is a single row beside the kept words.
    """
    run_dir = _run_dir(spark, run_dir, "exclude-and-count")
    w = _words(comment_stream(spark, base))
    dropped = F.lower(F.substring("word", 1, 1)).isin(*list(initials))
    keyed = w.select((~dropped).alias("kept"), F.when(~dropped, F.col("word")).alias("word"))
    counts = keyed.groupBy("kept", "word").agg(F.count(F.lit(1)).alias("occurrences"))
    final = run_update(counts, run_dir, ["kept", "word"])
    kept = final.where("kept").select("word", "occurrences")
    total = final.where(~F.col("kept")).select(F.col("occurrences").alias("dropped"))
    return kept, total


def stream_exclude_and_count(spark: SparkSession, base: str) -> DataFrame:
    return exclude_and_count(spark, base)[0]


# --- windows on event time ----------------------------------------------------

def sliding_word_lengths(spark: SparkSession, base: str, run_dir: str | None = None,
                         lateness: str | None = None) -> DataFrame:
    """Words per length in 5-second windows sliding every 2 seconds of comment time.

    The running total of words is written as a report.
    """
    run_dir = _run_dir(spark, run_dir, "sliding-word-lengths")
    words_since_start(spark, base, f"{run_dir}/total").write.mode("overwrite").parquet(f"{run_dir}/words")
    s = _event_time(unique_comments(comment_stream(spark, base)), lateness)
    words = s.select("ts", F.explode(whitespace_words("tweet")).alias("w"))
    counts = (words.groupBy(F.window("ts", "5 seconds", "2 seconds").alias("win"),
                            F.length("w").cast("int").alias("length"))
              .agg(F.count(F.lit(1)).alias("words")))
    flat = counts.select(F.col("win.start").alias("window_start"), F.col("win.end").alias("window_end"),
                         "length", "words")
    return run_update(flat, run_dir, ["window_start", "length"])


def words_since_start(spark: SparkSession, base: str, run_dir: str | None = None) -> DataFrame:
    """Running total of words since the stream started, each word counted once (not per window)."""
    run_dir = _run_dir(spark, run_dir, "words-since-start")
    s = unique_comments(comment_stream(spark, base)).where(F.col("timestamp").isNotNull())
    total = s.groupBy(F.lit(1).alias("k")).agg(F.sum(F.size(whitespace_words("tweet"))).alias("words"))
    return run_update(total, run_dir, ["k"]).select("words")


def sliding_character_counts(spark: SparkSession, base: str, run_dir: str | None = None,
                             lateness: str | None = None) -> DataFrame:
    """Comments and per-character counts of a-z and 0-9 in 10-second windows sliding every second."""
    run_dir = _run_dir(spark, run_dir, "sliding-character-counts")
    s = _event_time(unique_comments(comment_stream(spark, base)), lateness)
    # counted once for each comment, before it is put in ten windows
    s = s.select("ts", *[char_count("tweet", ch).alias(f"n_{ch}") for ch in LOWER_AND_DIGITS])
    aggs = [F.count(F.lit(1)).alias("lines")] + [F.sum(f"n_{ch}").alias(f"n_{ch}") for ch in LOWER_AND_DIGITS]
    counts = s.groupBy(F.window("ts", "10 seconds", "1 second").alias("win")).agg(*aggs)
    flat = counts.select(F.col("win.start").alias("window_start"), F.col("win.end").alias("window_end"), "lines",
                         *[F.coalesce(F.col(f"n_{ch}"), F.lit(0)).cast("long").alias(f"n_{ch}")
                           for ch in LOWER_AND_DIGITS])
    return run_update(flat, run_dir, ["window_start"])


def interval_report(spark: SparkSession, base: str, run_dir: str | None = None,
                    lateness: str | None = None) -> DataFrame:
    """Comments, words and characters per 20-second tumbling window of comment time."""
    run_dir = _run_dir(spark, run_dir, "interval-report")
    s = _event_time(unique_comments(comment_stream(spark, base)), lateness)
    counts = s.groupBy(F.window("ts", "20 seconds").alias("win")).agg(
        F.count(F.lit(1)).alias("comments"),
        F.sum(F.size(whitespace_words("tweet"))).cast("long").alias("words"),
        F.sum(F.coalesce(F.length("tweet"), F.lit(0))).cast("long").alias("chars"))
    flat = counts.select(F.col("win.start").alias("window_start"), F.col("win.end").alias("window_end"),
                         "comments", "words", "chars")
    return run_update(flat, run_dir, ["window_start"])


# --- per-record features and keyed state --------------------------------------

def line_features(spark: SparkSession, base: str, run_dir: str | None = None) -> DataFrame:
    """Per comment: words, characters and counts of each Latin letter (a-z then A-Z), appended per record."""
    run_dir = _run_dir(spark, run_dir, "line-features")
    s = unique_comments(comment_stream(spark, base)).where(F.col("tweet").isNotNull())
    letters = F.array(*[char_count("tweet", ch).cast("int") for ch in LETTERS_52])
    out = s.select("id", F.size(whitespace_words("tweet")).cast("int").alias("words"),
                   F.length("tweet").cast("int").alias("chars"), letters.alias("letters"))
    return run_append(out, run_dir)


def author_key_history(spark: SparkSession, base: str, run_dir: str | None = None) -> DataFrame:
    """Each author's ordered comment times.

    The stream appends one (author, id, ts) row per distinct comment to a
    durable table, which is the state kept across restarts; the ordered list
    per author is then built from that table.
    """
    run_dir = _run_dir(spark, run_dir, "author-key-history")
    s = (unique_comments(comment_stream(spark, base))
         .where(F.col("author").isNotNull() & F.col("timestamp").isNotNull())
         .select("author", "id", F.timestamp_seconds("timestamp").alias("ts")))
    log = run_append(s, run_dir)
    return log.groupBy("author").agg(F.count(F.lit(1)).alias("comments"),
                                     F.array_sort(F.collect_list("ts")).alias("seen"))
