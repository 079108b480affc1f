"""Physical-plan checks: filters reach the scan, only needed columns are read, native jobs stay in the JVM."""

import pytest

from tessera.plans import athletes, chess, comments, hr, power, titles, tweets

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job,needle", [
    (hr.hired_in_year, "GreaterThanOrEqual(work_day,1990-01-01)"),
    (power.time_slice, "LessThanOrEqual(day,2012-04-30)"),
])
def test_filters_are_pushed_to_the_scan(spark, sf001, job, needle):
    assert needle in plan(job(spark, sf001))


def test_player_record_reads_only_needed_columns(spark, sf001):
    p = plan(chess.player_record(spark, sf001))
    assert "moves" not in p.split("ReadSchema:")[1].split("\n")[0]


@pytest.mark.parametrize("job", [chess.player_record, chess.opening_record, comments.word_count,
                                 comments.hourly_volume, athletes.medals_by_region, titles.genre_counts,
                                 tweets.tf_idf, tweets.word_odds_classify, power.weekly_totals])
def test_native_jobs_have_no_python_nodes(spark, sf001, job):
    p = plan(job(spark, sf001))
    assert not any(node in p for node in PYTHON_NODES)


def test_region_lookup_is_broadcast(spark, sf001):
    assert "BroadcastHashJoin" in plan(athletes.medals_by_region(spark, sf001))


def test_word_counts_combine_before_the_shuffle(spark, sf001):
    p = plan(comments.word_count(spark, sf001))
    assert p.count("HashAggregate") >= 2 and "partial_count" in p
