import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tessera.plans import comments as cm
from tessera.plans import tweets as tw
from tessera.sources.tables import read_table_stream
from tessera.streaming import comments as sc
from tessera.streaming import events as ev
from tessera.streaming import messages as msg
from tests.oracle import assert_same

_C = "WITH c AS (SELECT DISTINCT ON (id) * FROM comments) "
_WS = cm._WS

INTERVAL_SQL = _C + f"""
SELECT to_timestamp(floor(timestamp / 20) * 20)::TIMESTAMP AS window_start,
       to_timestamp(floor(timestamp / 20) * 20 + 20)::TIMESTAMP AS window_end,
       count(*) AS comments, sum(coalesce(len(regexp_extract_all(tweet, '{_WS}')), 0))::BIGINT AS words,
       sum(coalesce(length(tweet), 0))::BIGINT AS chars
FROM c WHERE timestamp IS NOT NULL GROUP BY 1, 2"""

SLIDING_LENGTHS_SQL = _C + f"""
, w AS (SELECT timestamp AS t, unnest(regexp_extract_all(tweet, '{_WS}')) AS word FROM c WHERE timestamp IS NOT NULL),
s AS (SELECT t, word, unnest(range(CAST(floor(t / 2) * 2 - 4 AS BIGINT), CAST(floor(t / 2) * 2 + 1 AS BIGINT), 2))
             AS ws FROM w)
SELECT to_timestamp(ws)::TIMESTAMP AS window_start, to_timestamp(ws + 5)::TIMESTAMP AS window_end,
       length(word)::INT AS length, count(*) AS words
FROM s WHERE t >= ws AND t < ws + 5 GROUP BY 1, 2, 3"""

LINE_FEATURES_SQL = _C + f"""
SELECT id, len(regexp_extract_all(tweet, '{_WS}'))::INT AS words, length(tweet)::INT AS chars,
       list_transform(string_split('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', ''),
                      lambda ch: (length(tweet) - length(replace(tweet, ch, '')))::INT) AS letters
FROM c WHERE tweet IS NOT NULL"""

AUTHOR_HISTORY_SQL = _C + """
SELECT author, count(*) AS comments, list(to_timestamp(timestamp)::TIMESTAMP ORDER BY timestamp) AS seen
FROM c WHERE author IS NOT NULL AND timestamp IS NOT NULL GROUP BY author"""

INGEST_SQL = _C + f"""
, k AS (SELECT *, {tw._CLEAN} AS text FROM c WHERE tweet IS NOT NULL)
SELECT id, author, text, replies, score, submission_comment_count, submission_score,
       to_timestamp(timestamp)::TIMESTAMP AS ts, forum
FROM k WHERE text <> '' AND len(string_split(text, ' ')) > 10"""


def test_running_word_count_equals_batch(spark, base):
    assert_same(sc.running_word_count(spark, base), cm.COMMENT_WORD_COUNT_SQL, base)


def test_interval_report(spark, base):
    assert_same(sc.interval_report(spark, base), INTERVAL_SQL, base)


def test_sliding_word_lengths(spark, base):
    assert_same(sc.sliding_word_lengths(spark, base), SLIDING_LENGTHS_SQL, base)


def test_line_features(spark, base):
    assert_same(sc.line_features(spark, base), LINE_FEATURES_SQL, base)


def test_author_history(spark, base):
    assert_same(sc.author_key_history(spark, base), AUTHOR_HISTORY_SQL, base)


def test_comment_ingest(spark, base):
    assert_same(sc.comment_ingest(spark, base), INGEST_SQL, base)


def test_events_enrich(spark, base):
    assert_same(ev.events_enrich_stream(spark, base), ev.EVENTS_ENRICH_STREAM_SQL, base)


def test_view_purchase_join(spark, base):
    assert_same(ev.events_view_purchase_join(spark, base), ev.EVENTS_VIEW_PURCHASE_JOIN_SQL, base)


def test_publish_lines(spark, base):
    assert_same(msg.publish_lines(spark, base), msg.PUBLISH_LINES_SQL, base)


def test_exclude_and_count_totals(spark, base):
    kept, dropped = sc.exclude_and_count(spark, base)
    all_words = {r["word"]: r["occurrences"] for r in cm.word_count(spark, base).collect()}
    want_kept = {w: n for w, n in all_words.items() if w[0].lower() not in "atw"}
    assert {r["word"]: r["occurrences"] for r in kept.collect()} == want_kept
    got_dropped = dropped.collect()
    assert (got_dropped[0]["dropped"] if got_dropped else 0) == sum(all_words.values()) - sum(want_kept.values())


@pytest.mark.parametrize("form", ["shuffled parts", "uri"])
def test_late_files_and_uris_lose_no_rows(spark, data_root, form):
    """Part files out of time order, and folders named by a URI, give the same windows as one file."""
    one = os.path.join(data_root, "sf0.001")
    folder = tempfile.mkdtemp(prefix="comments-parts-")
    table = pq.read_table(os.path.join(one, "comments.parquet")).sort_by([("timestamp", "descending")])
    os.makedirs(os.path.join(folder, "comments.parquet"))
    for i in range(4):
        size = table.num_rows // 4 + 1
        pq.write_table(table.slice(i * size, size), os.path.join(folder, "comments.parquet", f"part-{i}.parquet"))
    got = sc.interval_report(spark, f"file://{folder}" if form == "uri" else folder).agg(F.sum("comments")).first()[0]
    assert got == spark.read.parquet(f"{one}/comments.parquet").where("timestamp is not null").select("id").distinct().count()


def test_running_count_resumes_after_restart(spark, data_root, monkeypatch):
    """Stream two files, stop, add a third, restart from the checkpoint: equals the batch count."""
    src = pq.read_table(os.path.join(data_root, "sf0.001", "comments.parquet"))
    n = src.num_rows
    folder = tempfile.mkdtemp(prefix="comments-stream-")
    os.makedirs(os.path.join(folder, "comments.parquet"))
    for i, (lo, hi) in enumerate([(0, n // 3), (n // 3, 2 * n // 3)]):
        pq.write_table(src.slice(lo, hi - lo), os.path.join(folder, "comments.parquet", f"part-{i}.parquet"))
    run_dir = tempfile.mkdtemp(prefix="run-")
    sc.running_word_count(spark, folder, run_dir)
    pq.write_table(src.slice(2 * n // 3, n - 2 * n // 3), os.path.join(folder, "comments.parquet", "part-2.parquet"))
    resumed = sc.running_word_count(spark, folder, run_dir)
    assert_same(resumed, cm.COMMENT_WORD_COUNT_SQL, os.path.join(data_root, "sf0.001"))
    monkeypatch.setattr(sc, "comment_stream", lambda s, base: read_table_stream(s, base, "comments", max_bytes_per_trigger=1))
    batches = sc.batch_word_count(spark, folder, tempfile.mkdtemp(prefix="run-"))
    assert batches.select("batch_id").distinct().count() == 3


_LETTERS = "abcdefghijklmnopqrstuvwxyz0123456789"
SLIDING_CHARS_SQL = _C + """
, s AS (SELECT c.*, unnest(range(CAST(floor(timestamp) AS BIGINT) - 9, CAST(floor(timestamp) AS BIGINT) + 1)) AS ws
        FROM c WHERE timestamp IS NOT NULL)
SELECT to_timestamp(ws)::TIMESTAMP AS window_start, to_timestamp(ws + 10)::TIMESTAMP AS window_end,
       count(*) AS lines, """ + ", ".join(
    f"coalesce(sum(length(tweet) - length(replace(tweet, '{ch}', ''))), 0)::BIGINT AS n_{ch}" for ch in _LETTERS) + """
FROM s WHERE timestamp >= ws AND timestamp < ws + 10 GROUP BY 1, 2"""


def test_sliding_character_counts(spark, base):
    assert_same(sc.sliding_character_counts(spark, base), SLIDING_CHARS_SQL, base)


def test_messages_round_trip(spark, base):
    decoded = msg.message_stream_decode(spark, base)
    published = msg.publish_lines(spark, base)
    from pyspark.sql import functions as F
    want = sorted(r[0] for r in published.select(F.col("value").cast("string")).collect())
    got = sorted(r["text"] for r in decoded.collect())
    assert got == want
    assert decoded.where("arrived IS NULL").count() == 0


def test_a_timed_trigger_ends_and_resumes(spark, tmp_path):
    from tessera.streaming.runner import run_update

    def counts():
        lines = spark.readStream.schema("word string").parquet(f"{tmp_path}/in").groupBy("word").count()
        return dict(run_update(lines, f"{tmp_path}/run", ["word"], {"processingTime": "1 second"}).collect())

    spark.createDataFrame([("a",), ("b",), ("a",)], "word string").write.parquet(f"{tmp_path}/in")
    assert counts() == {"a": 2, "b": 1}
    assert counts() == {"a": 2, "b": 1}
    spark.createDataFrame([("a",)], "word string").write.mode("append").parquet(f"{tmp_path}/in")
    assert counts() == {"a": 3, "b": 1}


def test_ingested_comments_are_cleaned_once(spark):
    comments = spark.createDataFrame([("a", "x", "One two", 0, 0, 0, 0, 0.0, "f")],
                                     "id string, author string, tweet string, replies int, score int, submission_comment_count int, "
                                     "submission_score int, timestamp double, forum string")
    rows = sc.ingest_rows(comments, min_words=1)
    assert [r.text for r in rows.collect()] == ["one two"]
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("&amp;") == 1
