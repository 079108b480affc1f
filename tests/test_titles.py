import pytest

from tessera.plans import titles as t
from tests.oracle import assert_same

CASES = [
    (t.titles_clean, t.TITLES_CLEAN_SQL),
    (t.null_profile_raw, t.TITLES_NULL_PROFILE_SQL),
    (t.type_counts, t.TITLES_TYPE_COUNTS_SQL),
    (t.distinct_ratings, t.TITLES_DISTINCT_RATINGS_SQL),
    (t.movies_per_year, t.TITLES_MOVIES_PER_YEAR_SQL),
    (t.long_running, t.TITLES_LONG_RUNNING_SQL),
    (t.longest_description, t.TITLES_LONGEST_DESCRIPTION_SQL),
    (t.largest_cast, t.TITLES_LARGEST_CAST_SQL),
    (t.top_pg13_country, t.TITLES_TOP_PG13_COUNTRY_SQL),
    (t.balanced_directors, t.TITLES_BALANCED_DIRECTORS_SQL),
    (t.genre_counts, t.TITLES_GENRE_COUNTS_SQL),
    (t.added_per_month, t.TITLES_ADDED_PER_MONTH_SQL),
    (t.search, t.TITLES_SEARCH_SQL),
    (t.csv_round_trip, t.TITLES_CSV_ROUND_TRIP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, base, job, sql):
    assert_same(job(spark, base), sql, base)


def test_clean_leaves_no_nulls_in_filled_columns(spark, base):
    stored, missing = t.clean_catalogue(spark, base)
    m = {r["column_name"]: r["missing"] for r in missing.collect()}
    assert all(m[c] == 0 for c in t.FILL_UNKNOWN)
