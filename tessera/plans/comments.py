"""Forum comments as a batch: word and character statistics, activity, layout, anonymisation.

Re-delivered copies share an id and are kept once. Word-level jobs explode
tokens and count them with map-side partial aggregation, so very common words
and the one very active author are combined before any shuffle.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from tessera.functions.dates import utc_date_from_seconds, utc_hour_from_seconds
from tessera.functions.text import whitespace_words
from tessera.operators.aggregate import counts_with_zero, exact_quantiles
from tessera.operators.cleaning import one_per_key, perturb
from tessera.session import scratch_path, with_report
from tessera.sources.tables import read_table

# The 62 symbols counted by the character job: lower case, upper case, digits.
LATIN_AND_DIGITS = string.ascii_lowercase + string.ascii_uppercase + string.digits


def comments(spark: SparkSession, base: str) -> DataFrame:
    """One row per comment id."""
    return one_per_key(read_table(spark, base, "comments"), ["id"])


def _words(df: DataFrame) -> DataFrame:
    return df.select(F.explode(whitespace_words("tweet")).alias("word"))


def word_count(spark: SparkSession, base: str) -> DataFrame:
    return _words(comments(spark, base)).groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"))


def initial_letters(spark: SparkSession, base: str) -> DataFrame:
    first = F.substring("word", 1, 1)
    w = _words(comments(spark, base)).where(first.rlike(r"^\p{L}"))
    return w.groupBy(F.lower(first).alias("initial")).agg(F.count(F.lit(1)).alias("words"))


def word_lengths(spark: SparkSession, base: str) -> DataFrame:
    per = (_words(comments(spark, base)).groupBy(F.length("word").cast("int").alias("length"))
           .agg(F.count(F.lit(1)).alias("words")))
    mean = per.agg((F.sum(F.col("length") * F.col("words")) / F.sum("words")).alias("mean_length"))
    return per.crossJoin(F.broadcast(mean))


def character_counts(spark: SparkSession, base: str, symbols: str = LATIN_AND_DIGITS) -> DataFrame:
    """Occurrences of each ASCII symbol. Tasks count all bytes of a batch of texts at once and pass on one total for each symbol."""
    codes = np.frombuffer(symbols.encode("ascii"), np.uint8)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(256, np.int64)
        for batch in batches:
            texts = batch.column(0).fill_null("")
            ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
            if len(texts) and ends[-1] > ends[0]:
                total += np.bincount(np.frombuffer(texts.buffers()[2], np.uint8)[ends[0] : ends[-1]], minlength=256)
        yield pa.RecordBatch.from_arrays([pa.array(list(symbols)), pa.array(total[codes])], names=["symbol", "n"])

    found = comments(spark, base).select("tweet").mapInArrow(count, "symbol string, n long")
    return counts_with_zero(found.groupBy("symbol").agg(F.sum("n").alias("occurrences")), "symbol", list(symbols), "occurrences")


def author_activity(spark: SparkSession, base: str) -> DataFrame:
    per_author = (comments(spark, base).where(F.col("author").isNotNull())
                  .groupBy("author").agg(F.count(F.lit(1)).alias("n")))
    return per_author.groupBy(F.col("n").alias("comments_per_author")).agg(F.count(F.lit(1)).alias("authors"))


def hourly_volume(spark: SparkSession, base: str) -> DataFrame:
    """Comments per UTC hour and forum, every hour 0-23 for every forum, 0 when empty."""
    c = comments(spark, base)
    counts = (c.where(F.col("timestamp").isNotNull())
              .groupBy(utc_hour_from_seconds("timestamp").alias("hour"), "forum")
              .agg(F.count(F.lit(1)).alias("comments")))
    grid = (c.select("forum").distinct()
            .crossJoin(c.sparkSession.range(24).select(F.col("id").cast("int").alias("hour"))))
    return grid.join(counts, ["hour", "forum"], "left").select(
        "hour", "forum", F.coalesce("comments", F.lit(0)).cast("long").alias("comments"))


def forum_activity_summary(spark: SparkSession, base: str) -> DataFrame:
    # copies are dropped after the texts have been read, so that no text is shuffled
    rows = read_table(spark, base, "comments").select(
        "id", "forum", "author", "score", "submission_score", (F.size(whitespace_words("tweet")) > 10).alias("long"))
    c = one_per_key(rows, ["id"])
    stats = c.groupBy("forum").agg(
        F.count(F.lit(1)).alias("comments"),
        F.count_distinct("author").alias("authors"),
        F.avg(F.col("score").cast("double")).alias("mean_score"),
        F.count_if("long").alias("long_comments"))
    median = exact_quantiles(c, "submission_score", [0.5], "forum", ["median_submission_score"])
    return stats.join(median, "forum", "left").select(
        "forum", "comments", "authors", "mean_score", "median_submission_score", "long_comments")


def above_mean_flags(spark: SparkSession, base: str) -> DataFrame:
    """Flags for replies and score strictly above their column means, with the per-row count of flags.

    How many flags each column has is written as a report.
    """
    c = comments(spark, base)
    means = c.agg(F.avg("replies").alias("__mr"), F.avg("score").alias("__ms"))
    flagged = c.crossJoin(F.broadcast(means)).select(
        "id", (F.col("replies") > F.col("__mr")).alias("replies_above"),
        (F.col("score") > F.col("__ms")).alias("score_above"))
    flagged = flagged.withColumn("flags", (F.coalesce(F.col("replies_above").cast("int"), F.lit(0))
                                           + F.coalesce(F.col("score_above").cast("int"), F.lit(0))).cast("int"))
    return with_report(flagged, flag_totals, scratch_path(spark, "above-mean"))


def flag_totals(flags: DataFrame) -> DataFrame:
    """Number of true flags per column."""
    return flags.agg(F.count_if("replies_above").alias("replies_above"),
                     F.count_if("score_above").alias("score_above"))


def score_perturb(spark: SparkSession, base: str, pct: float = 0.10, seed: int = 7) -> DataFrame:
    c = comments(spark, base).select("id", "score", "submission_score")
    return perturb(c, ["score", "submission_score"], pct, seed, "id")


def score_quantiles_approx(spark: SparkSession, base: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles and 99th percentile per forum (Greenwald-Khanna sketch, merged map-side)."""
    q = F.percentile_approx("score", [0.25, 0.5, 0.75, 0.99], accuracy)
    agg = comments(spark, base).where(F.col("score").isNotNull()).groupBy("forum").agg(q.alias("q"))
    return agg.select("forum", *[F.col("q")[i].cast("int").alias(n) for i, n in
                                 enumerate(("p25", "p50", "p75", "p99"))])


def write_partitioned(df: DataFrame, out_dir: str) -> None:
    """Lay comments out by forum and UTC day, rows sorted by time within each file.

    A range repartition on (forum, day, timestamp, id) gives each task one
    contiguous slice, so a forum or day holding a large share of rows is split
    over several tasks and files instead of landing in one.
    """
    keyed = df.withColumn("day", utc_date_from_seconds("timestamp"))
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (keyed.repartitionByRange(parts, "forum", "day", "timestamp", "id")
     .sortWithinPartitions("forum", "day", "timestamp", "id")
     .write.mode("overwrite").partitionBy("forum", "day").parquet(out_dir))


def partitioned_roundtrip(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    c = comments(spark, base)
    out_dir = out_dir or scratch_path(spark, "comments-by-forum-day")
    write_partitioned(c, out_dir)
    schema = StructType(list(c.schema.fields) + [StructField("day", DateType())])
    return spark.read.schema(schema).parquet(out_dir).select(*[f.name for f in schema.fields])


# --- the same results in SQL, run by the tests in DuckDB -----------------------

_C = "WITH c AS (SELECT DISTINCT ON (id) * FROM comments) "
_WS = r"[^\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"
_W = _C + f", w AS (SELECT unnest(regexp_extract_all(tweet, '{_WS}')) AS word FROM c) "

COMMENT_WORD_COUNT_SQL = _W + "SELECT word, count(*) AS occurrences FROM w GROUP BY word"
COMMENT_WORD_LENGTHS_SQL = _W + """
, p AS (SELECT length(word)::INT AS length, count(*) AS words FROM w GROUP BY 1)
SELECT length, words, (SELECT sum(length * words) / sum(words) FROM p) AS mean_length FROM p"""
COMMENT_CHARACTER_COUNTS_SQL = _C + """
, s AS (SELECT unnest(string_split('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789', '')) AS symbol)
SELECT symbol, coalesce(sum(length(tweet) - length(replace(tweet, symbol, ''))), 0)::BIGINT AS occurrences
FROM s CROSS JOIN c GROUP BY symbol"""
COMMENT_AUTHOR_ACTIVITY_SQL = _C + """
, a AS (SELECT author, count(*) AS n FROM c WHERE author IS NOT NULL GROUP BY author)
SELECT n AS comments_per_author, count(*) AS authors FROM a GROUP BY n"""
COMMENT_HOURLY_VOLUME_SQL = _C + """
, k AS (SELECT CAST(floor(timestamp / 3600) % 24 AS INTEGER) AS hour, forum, count(*) AS comments
        FROM c WHERE timestamp IS NOT NULL GROUP BY ALL)
SELECT h.hour::INT AS hour, f.forum, coalesce(k.comments, 0)::BIGINT AS comments
FROM range(24) h(hour) CROSS JOIN (SELECT DISTINCT forum FROM c) f
LEFT JOIN k ON k.hour = h.hour AND k.forum = f.forum"""
FORUM_ACTIVITY_SUMMARY_SQL = _C + f"""
SELECT forum, count(*) AS comments, count(DISTINCT author) AS authors, avg(score) AS mean_score,
       median(submission_score::DOUBLE) AS median_submission_score,
       count_if(len(regexp_extract_all(tweet, '{_WS}')) > 10) AS long_comments
FROM c GROUP BY forum"""
COMMENT_ABOVE_MEAN_FLAGS_SQL = _C + """
, m AS (SELECT avg(replies) AS mr, avg(score) AS ms FROM c)
SELECT id, replies > mr AS replies_above, score > ms AS score_above,
       (coalesce((replies > mr)::INT, 0) + coalesce((score > ms)::INT, 0))::INT AS flags
FROM c CROSS JOIN m"""
COMMENTS_PARTITIONED_WRITE_SQL = _C + """
SELECT *, CAST(make_date(1970, 1, 1) + CAST(floor(timestamp / 86400) AS INTEGER) AS DATE) AS day FROM c"""
COMMENT_INITIAL_LETTERS_SQL = _W + r"""
SELECT lower(substr(word, 1, 1)) AS initial, count(*) AS words FROM w
WHERE regexp_matches(word, '^\p{L}') GROUP BY 1"""
