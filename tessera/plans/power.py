"""Daily power data: calendar totals, profiles, distributions and regression fits.

The regression jobs reduce the table to a fixed-size vector of sums in one
distributed aggregate (the size depends on the number of features, never on
rows) and solve the small normal equations from that summary.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.dates import full_weekday_name, week_ending_sunday
from tessera.operators.aggregate import equal_width_histogram, gaussian_kde_on_grid, pearson_pairs
from tessera.operators.relational import wide_to_long
from tessera.sources.tables import read_table

MEASURES = ("consumption", "wind", "solar")


def power(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "power_daily")


def _period_totals(df: DataFrame, label, step: str, name: str) -> DataFrame:
    """Sums per area and calendar period, every period from an area's first to last, 0 when empty."""
    keyed = df.withColumn(name, label)
    sums = keyed.groupBy("area", name).agg(*[F.sum(m).alias(m) for m in MEASURES])
    span = keyed.groupBy("area").agg(F.min(name).alias("lo"), F.max(name).alias("hi"))
    periods = span.select("area", F.explode(F.sequence("lo", "hi", F.expr(f"interval {step}"))).alias(name))
    if step.endswith("month"):
        periods = periods.select("area", F.last_day(name).alias(name))
    return periods.join(sums, ["area", name], "left").select(
        "area", name, *[F.coalesce(F.col(m), F.lit(0.0)).alias(m) for m in MEASURES])


def weekly_totals(spark: SparkSession, base: str) -> DataFrame:
    return _period_totals(power(spark, base), week_ending_sunday("day"), "7 days", "week_end")


def monthly_totals(spark: SparkSession, base: str) -> DataFrame:
    p = power(spark, base)
    df = p.withColumn("__m", F.trunc("day", "month"))
    keyed = df.withColumn("month_end", F.last_day("day"))
    sums = keyed.groupBy("area", "month_end").agg(*[F.sum(m).alias(m) for m in MEASURES])
    span = df.groupBy("area").agg(F.min("__m").alias("lo"), F.max("__m").alias("hi"))
    months = span.select("area", F.explode(F.sequence("lo", "hi", F.expr("interval 1 month"))).alias("m")) \
        .select("area", F.last_day("m").alias("month_end"))
    return months.join(sums, ["area", "month_end"], "left").select(
        "area", "month_end", *[F.coalesce(F.col(m), F.lit(0.0)).alias(m) for m in MEASURES])


def weekday_profile(spark: SparkSession, base: str) -> DataFrame:
    return power(spark, base).groupBy(F.year("day").alias("year"), full_weekday_name("day").alias("weekday")).agg(
        F.count("consumption").alias("days"), F.avg("consumption").alias("mean_consumption"))


def time_slice(spark: SparkSession, base: str, start: str = "2012-02", end: str = "2012-04") -> DataFrame:
    """Rows from the first day of ``start`` to the last day of ``end`` (year-month strings), pushed to the scan."""
    lo = F.lit(f"{start}-01").cast("date")
    hi = F.last_day(F.lit(f"{end}-01").cast("date"))
    return power(spark, base).where((F.col("day") >= lo) & (F.col("day") <= hi))


def measures_long(spark: SparkSession, base: str) -> DataFrame:
    """One row for each measured value instead of one column for each measure."""
    measures = ["consumption", "wind", "solar", "wind_solar"]
    return wide_to_long(power(spark, base), ["area", "day"], measures, "measure")


def correlation(spark: SparkSession, base: str) -> DataFrame:
    return pearson_pairs(power(spark, base), list(MEASURES))


def consumption_density(spark: SparkSession, base: str, bandwidth: float = 100.0) -> DataFrame:
    grid = [float(g) for g in range(0, 6001, 100)]
    p = power(spark, base).withColumn("year", F.year("day"))
    return gaussian_kde_on_grid(p, "consumption", grid, bandwidth, "year").select(
        "year", "grid", "density")


def consumption_histogram(spark: SparkSession, base: str, bins: int = 20) -> DataFrame:
    return equal_width_histogram(power(spark, base), "consumption", bins, "area")


# --- least squares from moments -----------------------------------------------

def _complete(df: DataFrame, cols) -> DataFrame:
    cond = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df.where(cond)


def centred_moments(df: DataFrame, xs: list, y: str) -> dict:
    """n, means and the centred cross-product matrix of [xs..., y], from one aggregate.

    ``xs`` are Column expressions or names; covariances use Spark's stable
    online algorithm, so no raw high powers are summed.
    """
    cols = [F.col(x) if isinstance(x, str) else x for x in xs] + [F.col(y)]
    k = len(cols)
    exprs = [F.count(F.lit(1)).alias("n")] + [F.avg(c.cast("double")).alias(f"m{i}") for i, c in enumerate(cols)]
    for i in range(k):
        for j in range(i, k):
            exprs.append(F.covar_pop(cols[i].cast("double"), cols[j].cast("double")).alias(f"c{i}_{j}"))
    row = df.agg(*exprs).collect()[0]
    n = row["n"]
    cov = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            v = row[f"c{i}_{j}"]
            cov[i, j] = cov[j, i] = 0.0 if v is None else v
    means = np.array([0.0 if row[f"m{i}"] is None else row[f"m{i}"] for i in range(k)])
    return {"n": n, "means": means, "cov": cov}


def _fit(m: dict, penalty: np.ndarray | None = None):
    """Coefficients minimising (1/2n)|y - b0 - Xb|^2 + (1/2) b' P b, intercept free."""
    cov = m["cov"]
    sxx, sxy = cov[:-1, :-1], cov[:-1, -1]
    a = sxx + (penalty if penalty is not None else 0.0)
    b = np.linalg.lstsq(a, sxy, rcond=None)[0] if m["n"] else np.full(len(sxy), np.nan)
    b0 = m["means"][-1] - m["means"][:-1] @ b
    ss_tot = cov[-1, -1]
    ss_res = ss_tot - 2 * b @ sxy + b @ sxx @ b
    r2 = 1.0 - ss_res / ss_tot if ss_tot > 0 else None
    return float(b0), [float(v) for v in b], (None if r2 is None else float(r2))


def linear_fit(spark: SparkSession, base: str) -> DataFrame:
    d = _complete(power(spark, base), MEASURES)
    m = centred_moments(d, ["wind", "solar"], "consumption")
    b0, (bw, bs), r2 = _fit(m)
    return spark.createDataFrame([(m["n"], b0, bw, bs, r2)],
                                 "rows long, intercept double, b_wind double, b_solar double, r2 double")


def polynomial_fit(spark: SparkSession, base: str) -> DataFrame:
    d = _complete(power(spark, base), ["consumption", "wind"])
    # x and x^2 of a centred, scaled x keep the normal equations well conditioned
    scale = d.agg(F.avg("wind").alias("mu"), F.stddev_pop("wind").alias("sd")).collect()[0]
    mu, sd = (scale["mu"] or 0.0), (scale["sd"] or 1.0) or 1.0
    z = (F.col("wind") - mu) / sd
    m = centred_moments(d, [z, z * z], "consumption")
    c0, (c1, c2), r2 = _fit(m)
    # y = c0 + c1 z + c2 z^2 with z = (x - mu) / sd, expanded back to powers of x
    b2 = c2 / sd ** 2
    b1 = c1 / sd - 2 * c2 * mu / sd ** 2
    b0 = c0 - c1 * mu / sd + c2 * mu ** 2 / sd ** 2
    return spark.createDataFrame([(m["n"], b0, b1, b2, r2)],
                                 "rows long, b0 double, b1 double, b2 double, r2 double")


def ridge_fit(spark: SparkSession, base: str, lam: float = 1.0) -> DataFrame:
    d = _complete(power(spark, base), MEASURES)
    m = centred_moments(d, ["wind", "solar"], "consumption")
    b0, (bw, bs), _ = _fit(m, lam * np.eye(2))
    return spark.createDataFrame([(m["n"], b0, bw, bs)], "rows long, b0 double, b_wind double, b_solar double")


def lasso_coefficients(cov: np.ndarray, lam: float, tol: float = 1e-13, max_sweeps: int = 1_000_000) -> np.ndarray:
    """Coordinate descent for (1/2) b'Gb - c'b + lam |b|_1 on centred moments G, c."""
    g, c = cov[:-1, :-1], cov[:-1, -1]
    b = np.zeros(len(c))
    for _ in range(max_sweeps):
        change = 0.0
        for j in range(len(c)):
            if g[j, j] <= 0:
                continue
            rho = c[j] - g[j] @ b + g[j, j] * b[j]
            new = np.sign(rho) * max(abs(rho) - lam, 0.0) / g[j, j]
            change = max(change, abs(new - b[j]))
            b[j] = new
        if change <= tol * max(1.0, np.abs(b).max()):
            break
    return b


def lasso_fit(spark: SparkSession, base: str, lam: float = 10.0) -> DataFrame:
    d = _complete(power(spark, base), MEASURES)
    m = centred_moments(d, ["wind", "solar"], "consumption")
    b = lasso_coefficients(m["cov"], lam)
    b0 = m["means"][-1] - m["means"][:-1] @ b
    return spark.createDataFrame([(m["n"], float(b0), float(b[0]), float(b[1]))],
                                 "rows long, b0 double, b_wind double, b_solar double")


def loss_surface(spark: SparkSession, base: str) -> DataFrame:
    """Half mean squared error of y = a + b x over a fixed grid, from centred moments.

    loss(a, b) = (1/2)[var(y) - 2b cov(x, y) + b^2 var(x) + (mean_y - a - b mean_x)^2].
    """
    d = _complete(power(spark, base), ["consumption", "wind"])
    mom = d.agg(F.avg("wind").alias("mx"), F.avg("consumption").alias("my"), F.var_pop("wind").alias("vx"),
                F.var_pop("consumption").alias("vy"), F.covar_pop("wind", "consumption").alias("cxy"))
    grid = (spark.range(21).select((F.col("id") * 250.0).alias("intercept"))
            .crossJoin(spark.range(9).select((F.col("id") * 0.5 - 2.0).alias("slope"))))
    a, b = F.col("intercept"), F.col("slope")
    off = F.col("my") - a - b * F.col("mx")
    loss = 0.5 * (F.col("vy") - 2 * b * F.col("cxy") + b * b * F.col("vx") + off * off)
    return grid.crossJoin(F.broadcast(mom)).select("intercept", "slope", loss.alias("loss"))


# --- the same results in SQL, run by the tests in DuckDB -----------------------

POWER_WEEKLY_TOTALS_SQL = """
WITH k AS (SELECT *, CAST(day + ((7 - isodow(day)) % 7) * INTERVAL 1 DAY AS DATE) AS week_end FROM power_daily),
s AS (SELECT area, week_end, sum(consumption) AS consumption, sum(wind) AS wind, sum(solar) AS solar
      FROM k GROUP BY ALL),
w AS (SELECT area, CAST(unnest(generate_series(min(week_end), max(week_end), INTERVAL 7 DAY)) AS DATE) AS week_end
      FROM k GROUP BY area)
SELECT w.area, w.week_end, coalesce(consumption, 0.0) AS consumption, coalesce(wind, 0.0) AS wind,
       coalesce(solar, 0.0) AS solar
FROM w LEFT JOIN s USING (area, week_end)"""
POWER_MONTHLY_TOTALS_SQL = """
WITH s AS (SELECT area, last_day(day) AS month_end, sum(consumption) AS consumption, sum(wind) AS wind,
                  sum(solar) AS solar FROM power_daily GROUP BY ALL),
m AS (SELECT area, last_day(CAST(unnest(generate_series(date_trunc('month', min(day)), date_trunc('month', max(day)),
                                                        INTERVAL 1 MONTH)) AS DATE)) AS month_end
      FROM power_daily GROUP BY area)
SELECT m.area, m.month_end, coalesce(consumption, 0.0) AS consumption, coalesce(wind, 0.0) AS wind,
       coalesce(solar, 0.0) AS solar
FROM m LEFT JOIN s USING (area, month_end)"""
POWER_WEEKDAY_PROFILE_SQL = """
SELECT year(day)::INT AS year, dayname(day) AS weekday, count(consumption) AS days,
       avg(consumption) AS mean_consumption FROM power_daily GROUP BY ALL"""
POWER_TIME_SLICE_SQL = """
SELECT * FROM power_daily WHERE day BETWEEN DATE '2012-02-01' AND DATE '2012-04-30'"""
POWER_CORRELATION_SQL = """
WITH pairs AS (SELECT * FROM (VALUES ('consumption','consumption'),('consumption','wind'),('consumption','solar'),
      ('wind','consumption'),('wind','wind'),('wind','solar'),('solar','consumption'),('solar','wind'),
      ('solar','solar')) t(x, y)),
l AS (SELECT p.x, p.y,
        CASE p.x WHEN 'consumption' THEN consumption WHEN 'wind' THEN wind ELSE solar END AS xv,
        CASE p.y WHEN 'consumption' THEN consumption WHEN 'wind' THEN wind ELSE solar END AS yv
      FROM power_daily CROSS JOIN pairs p)
SELECT x, y, count(*) FILTER (WHERE xv IS NOT NULL AND yv IS NOT NULL) AS n,
       CASE WHEN count(*) FILTER (WHERE xv IS NOT NULL AND yv IS NOT NULL) >= 2
             AND var_pop(xv) FILTER (WHERE yv IS NOT NULL) > 0 AND var_pop(yv) FILTER (WHERE xv IS NOT NULL) > 0
            THEN CASE WHEN x = y THEN 1.0 ELSE corr(yv, xv) END END AS r
FROM l GROUP BY x, y"""
POWER_CONSUMPTION_DENSITY_SQL = """
WITH g AS (SELECT (i * 100)::DOUBLE AS grid FROM range(61) t(i)),
v AS (SELECT year(day)::INT AS year, consumption AS x FROM power_daily WHERE consumption IS NOT NULL)
SELECT year, grid, sum(exp(-0.5 * ((grid - x) / 100.0) ^ 2) / sqrt(2 * pi())) / (count(*) * 100.0) AS density
FROM v CROSS JOIN g GROUP BY year, grid"""
POWER_CONSUMPTION_HISTOGRAM_SQL = """
WITH v AS (SELECT area, consumption AS x FROM power_daily WHERE consumption IS NOT NULL),
r AS (SELECT area, min(x) AS lo, max(x) AS hi FROM v GROUP BY area),
b AS (SELECT v.area, CASE WHEN r.hi = r.lo THEN 1
                          ELSE least(CAST(floor((x - r.lo) / ((r.hi - r.lo) / 20)) AS INTEGER) + 1, 20) END AS bin
      FROM v JOIN r USING (area)),
c AS (SELECT area, bin, count(*) AS days FROM b GROUP BY ALL)
SELECT r.area, i::INT AS bin, r.lo + (i - 1) * (r.hi - r.lo) / 20 AS lo,
       CASE WHEN i = 20 THEN r.hi ELSE r.lo + i * (r.hi - r.lo) / 20 END AS hi,
       coalesce(c.days, 0)::BIGINT AS days
FROM r CROSS JOIN range(1, 21) t(i) LEFT JOIN c ON c.area = r.area AND c.bin = i"""
POWER_LOSS_SURFACE_SQL = """
WITH v AS (SELECT wind AS x, consumption AS y FROM power_daily WHERE wind IS NOT NULL AND consumption IS NOT NULL),
g AS (SELECT (a * 250)::DOUBLE AS intercept, (b * 0.5 - 2.0)::DOUBLE AS slope FROM range(21) t(a), range(9) u(b))
SELECT intercept, slope, sum((y - intercept - slope * x) ^ 2) / (2 * count(*)) AS loss
FROM g CROSS JOIN v GROUP BY intercept, slope"""
POWER_LINEAR_FIT_SQL = """
WITH v AS (SELECT wind AS a, solar AS b, consumption AS y FROM power_daily
           WHERE wind IS NOT NULL AND solar IS NOT NULL AND consumption IS NOT NULL),
m AS (SELECT count(*) AS n, avg(a) AS ma, avg(b) AS mb, avg(y) AS my, var_pop(a) AS saa, var_pop(b) AS sbb,
             covar_pop(a, b) AS sab, covar_pop(a, y) AS say, covar_pop(b, y) AS sby, var_pop(y) AS syy FROM v),
c AS (SELECT *, (sbb * say - sab * sby) / (saa * sbb - sab * sab) AS bw,
             (saa * sby - sab * say) / (saa * sbb - sab * sab) AS bs FROM m)
SELECT n AS rows, my - bw * ma - bs * mb AS intercept, bw AS b_wind, bs AS b_solar,
       1 - (syy - 2 * (bw * say + bs * sby) + bw * bw * saa + 2 * bw * bs * sab + bs * bs * sbb) / syy AS r2
FROM c"""
POWER_MEASURES_LONG_SQL = """
UNPIVOT (SELECT area, day, consumption, wind, solar, wind_solar FROM power_daily)
ON consumption, wind, solar, wind_solar INTO NAME measure VALUE value"""
