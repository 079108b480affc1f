import pytest

from tessera.plans import hr
from tests.oracle import assert_same

CASES = [
    (hr.employee_current, hr.HR_EMPLOYEE_CURRENT_SQL),
    (hr.top_current_salaries, hr.HR_TOP_CURRENT_SALARIES_SQL),
    (hr.hired_in_year, hr.HR_HIRED_IN_YEAR_SQL),
    (hr.average_salary, hr.HR_AVERAGE_SALARY_SQL),
    (hr.salary_by_gender, hr.HR_SALARY_BY_GENDER_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, base, job, sql):
    assert_same(job(spark, base), sql, base)


def test_upsert_replaces_and_inserts(spark):
    hist = spark.createDataFrame(
        [(1, "2000-01-01", 10, "9999-01-01"), (2, "2000-01-01", 20, "9999-01-01"), (2, "1999-01-01", 5, "2000-01-01")],
        "employee_id long, start_date string, salary int, end_date string")
    changes = spark.createDataFrame([(2, "2000-01-01", 99, "9999-01-01"), (3, "2001-01-01", 7, "9999-01-01")],
                                    "employee_id long, start_date string, salary int, end_date string")
    got = sorted(map(tuple, hr.upsert(hist, changes, ["employee_id", "start_date"]).collect()))
    assert got == [(1, "2000-01-01", 10, "9999-01-01"), (2, "1999-01-01", 5, "2000-01-01"),
                   (2, "2000-01-01", 99, "9999-01-01"), (3, "2001-01-01", 7, "9999-01-01")]
