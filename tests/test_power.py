import numpy as np
import pytest

from tessera.plans import power as pw
from tests.oracle import assert_same, duck

CASES = [
    (pw.weekly_totals, pw.POWER_WEEKLY_TOTALS_SQL),
    (pw.monthly_totals, pw.POWER_MONTHLY_TOTALS_SQL),
    (pw.weekday_profile, pw.POWER_WEEKDAY_PROFILE_SQL),
    (pw.time_slice, pw.POWER_TIME_SLICE_SQL),
    (pw.correlation, pw.POWER_CORRELATION_SQL),
    (pw.consumption_density, pw.POWER_CONSUMPTION_DENSITY_SQL),
    (pw.consumption_histogram, pw.POWER_CONSUMPTION_HISTOGRAM_SQL),
    (pw.loss_surface, pw.POWER_LOSS_SURFACE_SQL),
    (pw.linear_fit, pw.POWER_LINEAR_FIT_SQL),
    (pw.measures_long, pw.POWER_MEASURES_LONG_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001, digits=5)


def _xy(base, cols):
    d = duck(f"SELECT {', '.join(cols)} FROM power_daily WHERE " +
             " AND ".join(f"{c} IS NOT NULL" for c in cols), base)
    return d


def test_polynomial_fit_matches_lstsq(spark, sf001):
    d = _xy(sf001, ["consumption", "wind"])
    x, y = d.wind.to_numpy(), d.consumption.to_numpy()
    a = np.column_stack([np.ones_like(x), x, x * x])
    want = np.linalg.lstsq(a, y, rcond=None)[0]
    got = pw.polynomial_fit(spark, sf001).collect()[0]
    assert got["rows"] == len(x)
    np.testing.assert_allclose([got["b0"], got["b1"], got["b2"]], want, rtol=1e-6, atol=1e-9)


def test_ridge_fit_matches_closed_form(spark, sf001):
    d = _xy(sf001, ["consumption", "wind", "solar"])
    x = d[["wind", "solar"]].to_numpy()
    y = d.consumption.to_numpy()
    n = len(y)
    xc, yc = x - x.mean(0), y - y.mean()
    b = np.linalg.solve(xc.T @ xc / n + 1.0 * np.eye(2), xc.T @ yc / n)
    b0 = y.mean() - x.mean(0) @ b
    got = pw.ridge_fit(spark, sf001).collect()[0]
    np.testing.assert_allclose([got["b0"], got["b_wind"], got["b_solar"]], [b0, *b], rtol=1e-7)


def test_lasso_fit_satisfies_optimality(spark, sf001):
    d = _xy(sf001, ["consumption", "wind", "solar"])
    x = d[["wind", "solar"]].to_numpy()
    y = d.consumption.to_numpy()
    n = len(y)
    got = pw.lasso_fit(spark, sf001).collect()[0]
    b = np.array([got["b_wind"], got["b_solar"]])
    r = y - got["b0"] - x @ b
    assert abs(r.mean()) < 1e-6 * max(1.0, abs(y.mean()))
    grad = x.T @ r / n
    for j in range(2):
        if abs(b[j]) > 1e-9:
            assert abs(grad[j] - 10.0 * np.sign(b[j])) < 1e-5 * max(1.0, abs(grad[j]))
        else:
            assert abs(grad[j]) <= 10.0 + 1e-6
