import math

import pytest

from tessera.plans import athletes as ath
from tests.oracle import assert_same, duck

CASES = [
    (ath.dedupe_athletes, ath.ATHLETES_DEDUPE_SQL),
    (ath.medals_by_region, ath.MEDALS_BY_REGION_SQL),
    (ath.medals_per_athlete, ath.MEDALS_PER_ATHLETE_SQL),
    (ath.top_gold_nocs, ath.TOP_GOLD_NOCS_SQL),
    (ath.medals_by_sex_and_year, ath.MEDALS_BY_SEX_AND_YEAR_SQL),
    (ath.noc_code_reconciliation, ath.NOC_CODE_RECONCILIATION_SQL),
    (ath.age_box_stats, ath.ATHLETE_AGE_BOX_STATS_SQL),
    (ath.sport_season_crosstab, ath.SPORT_SEASON_CROSSTAB_SQL),
    (ath.first_games, ath.ATHLETE_FIRST_GAMES_SQL),
    (ath.body_correlation, ath.ATHLETE_BODY_CORRELATION_SQL),
    (ath.sport_medal_flow_edges, ath.SPORT_MEDAL_FLOW_EDGES_SQL),
    (ath.fill_missing, ath.ATHLETES_FILL_MISSING_SQL),
    (ath.missing_overlap, ath.ATHLETES_MISSING_OVERLAP_SQL),
    (ath.overview, ath.ATHLETES_OVERVIEW_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, base, job, sql):
    assert_same(job(spark, base), sql, base)


def test_chi_square_upper_tail_closed_forms():
    # two degrees of freedom: exp(-x/2); one: erfc(sqrt(x/2))
    for x in (0.1, 1.0, 3.5, 12.0, 40.0):
        assert math.isclose(ath.chi_square_upper_tail(x, 2), math.exp(-x / 2), rel_tol=1e-9)
        assert math.isclose(ath.chi_square_upper_tail(x, 1), math.erfc(math.sqrt(x / 2)), rel_tol=1e-7)


def test_chi_square_statistic(spark, base):
    row = ath.sex_medal_chi_square(spark, base).collect()[0]
    cells = duck("SELECT sex, medal, count(*) AS o FROM (SELECT DISTINCT * FROM athletes) "
                 "WHERE medal IS NOT NULL GROUP BY ALL", base)
    n = cells.o.sum()
    rt = cells.groupby("sex").o.sum()
    ct = cells.groupby("medal").o.sum()
    obs = {(r.sex, r.medal): r.o for r in cells.itertuples()}
    stat = sum((obs.get((s, m), 0) - rt[s] * ct[m] / n) ** 2 / (rt[s] * ct[m] / n) for s in rt.index for m in ct.index)
    assert math.isclose(row["statistic"], stat, rel_tol=1e-9)
    assert row["dof"] == (len(rt) - 1) * (len(ct) - 1)
    assert 0.0 <= row["p_value"] <= 1.0
