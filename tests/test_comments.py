import pytest

from tessera.plans import comments as cm
from tests.oracle import assert_same, duck

CASES = [
    (cm.word_count, cm.COMMENT_WORD_COUNT_SQL),
    (cm.initial_letters, cm.COMMENT_INITIAL_LETTERS_SQL),
    (cm.word_lengths, cm.COMMENT_WORD_LENGTHS_SQL),
    (cm.character_counts, cm.COMMENT_CHARACTER_COUNTS_SQL),
    (cm.author_activity, cm.COMMENT_AUTHOR_ACTIVITY_SQL),
    (cm.hourly_volume, cm.COMMENT_HOURLY_VOLUME_SQL),
    (cm.forum_activity_summary, cm.FORUM_ACTIVITY_SUMMARY_SQL),
    (cm.above_mean_flags, cm.COMMENT_ABOVE_MEAN_FLAGS_SQL),
    (cm.partitioned_roundtrip, cm.COMMENTS_PARTITIONED_WRITE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, base, job, sql):
    assert_same(job(spark, base), sql, base)


def test_perturb_bounds_and_determinism(spark, base):
    a = cm.score_perturb(spark, base).toPandas().set_index("id").sort_index()
    b = cm.score_perturb(spark, base).toPandas().set_index("id").sort_index()
    assert a.equals(b)
    raw = duck("SELECT DISTINCT ON (id) id, score, submission_score FROM comments", base).set_index("id").sort_index()
    for c in ("score", "submission_score"):
        new, old = a[c], raw[c]
        assert (new.isna() == old.isna()).all()
        ok = old.notna()
        assert ((new[ok] - old[ok]).abs() <= 0.10 * old[ok].abs() + 0.5).all()
        assert (new[ok & (old == 0)] == 0).all()


def test_approx_quantiles_within_rank_error(spark, base):
    got = cm.score_quantiles_approx(spark, base).toPandas().set_index("forum")
    raw = duck("SELECT DISTINCT ON (id) forum, score FROM comments WHERE score IS NOT NULL", base)
    for forum, grp in raw.groupby("forum"):
        vals = sorted(grp.score)
        n = len(vals)
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.99, "p99")):
            v = got.loc[forum, col]
            assert v in vals
            ranks = [i for i, x in enumerate(vals) if x == v]
            assert min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1
