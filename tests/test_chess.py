import pytest

from tessera.plans import chess
from tests.oracle import assert_same, duck

CASES = [
    (chess.winner_counts, chess.WINNER_COUNTS_SQL),
    (chess.ending_counts, chess.ENDING_COUNTS_SQL),
    (chess.close_rating_winners, chess.CLOSE_RATING_WINNERS_SQL),
    (chess.opening_record, chess.OPENING_RECORD_SQL),
    (chess.player_record, chess.PLAYER_RECORD_SQL),
    (chess.distinct_players_openings, chess.DISTINCT_PLAYERS_OPENINGS_SQL),
    (chess.move_count_audit, chess.MOVE_COUNT_AUDIT_SQL),
    (chess.game_report, chess.GAME_REPORT_SQL),
    (chess.games_by_month, chess.GAMES_BY_MONTH_SQL),
    (chess.games_ingest, chess.GAMES_INGEST_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, base, job, sql):
    assert_same(job(spark, base), sql, base)


def test_player_count_approx_is_exact_for_small_months(spark, base):
    got = {r["month"]: r["players"] for r in chess.player_count_approx(spark, base).collect()}
    want = duck("""
        SELECT CAST(date_trunc('month', make_date(1970,1,1) + CAST(floor(created_at / 86400000) AS INTEGER)) AS DATE) AS month,
               count(DISTINCT p) AS players
        FROM (SELECT created_at, lower(trim(white_id)) AS p FROM games UNION ALL
              SELECT created_at, lower(trim(black_id)) FROM games)
        WHERE p <> '' GROUP BY 1""", base)
    want = {r.month.date() if hasattr(r.month, "date") else r.month: r.players for r in want.itertuples()}
    assert got == want


def test_sample_per_status_counts_and_determinism(spark, base):
    a = chess.sample_per_status(spark, base, n=5)
    b = chess.sample_per_status(spark, base, n=5)
    rows_a = sorted(map(tuple, a.collect()))
    assert rows_a == sorted(map(tuple, b.collect()))
    ids = [r[0] for r in rows_a]
    assert len(ids) == len(set(ids))
    per = duck("SELECT victory_status, least(count(DISTINCT game_id), 5) AS k FROM games GROUP BY 1", base)
    got = {}
    for r in rows_a:
        got[r[1]] = got.get(r[1], 0) + 1
    assert got == dict(zip(per.victory_status, per.k))
