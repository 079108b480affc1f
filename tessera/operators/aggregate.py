"""Aggregations and statistics as single-pass DataFrame plans.

Every operator here keeps partial aggregation on the map side; none collects a
group's rows into one task or onto the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(by) -> list[str]:
    if by is None:
        return []
    return [by] if isinstance(by, str) else list(by)


def value_counts(df: DataFrame, cols, name: str = "count") -> DataFrame:
    """Frequency table over one or more columns (partial + final hash aggregate)."""
    return df.groupBy(*_cols(cols)).agg(F.count(F.lit(1)).alias(name))


def counts_with_zero(counts: DataFrame, key: str, required: Sequence, value: str) -> DataFrame:
    """Add a zero row for each ``required`` key value missing from a small count table."""
    spark = counts.sparkSession
    base = spark.createDataFrame([(v,) for v in required], f"{key} {counts.schema[key].dataType.simpleString()}")
    return (base.join(counts, key, "full")
            .select(key, F.coalesce(F.col(value), F.lit(0)).cast("long").alias(value)))


def ties_for_max(df: DataFrame, value: str) -> DataFrame:
    """All rows whose ``value`` equals the maximum of that column (ties kept).

    The maximum is a one-row aggregate, so the join back is a broadcast of one row.
    """
    top = df.agg(F.max(value).alias("__max"))
    return df.join(F.broadcast(top), F.col(value) == F.col("__max")).drop("__max")


def top_n(df: DataFrame, n: int, order: Sequence[Column], rank_name: str = "rank") -> DataFrame:
    """The first ``n`` rows by ``order`` with a 1-based rank.

    ``limit`` after ``orderBy`` plans as TakeOrderedAndProject: each task keeps
    its own top n and only those reach the final merge.
    """
    head = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return head.withColumn(rank_name, F.row_number().over(w).cast("int"))


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float], by=None,
                    names: Sequence[str] | None = None, buckets: int = 64) -> DataFrame:
    """Exact quantiles by linear interpolation between closest ranks, per group.

    For n sorted values x_0..x_{n-1}, quantile q is x_lo + (h - lo)(x_hi - x_lo)
    with h = (n - 1) q, lo = floor(h), hi = ceil(h); the median of an even count
    is therefore the mean of the middle pair.

    Plan: values are first counted per distinct value (a repeated hot value is one
    row), then cut into ``buckets`` ranges whose bounds come from an approximate
    percentile per group. Cumulative counts run per bucket, so no task sorts more
    than one bucket of distinct values, and no value list goes to the driver.
    """
    by = _cols(by)
    names = list(names or [f"q{int(round(p * 100))}" for p in probs])
    v = F.col(value)
    base = df.where(v.isNotNull()).select(*by, v.cast("double").alias("__v"))
    freq = base.groupBy(*by, "__v").agg(F.count(F.lit(1)).alias("__c"))
    inner = [i / buckets for i in range(1, buckets)]
    bounds = freq.groupBy(*by).agg(
        F.percentile_approx("__v", inner, 10_000).alias("__bounds"),
        F.sum("__c").alias("__n"),
    )
    keyed = freq.join(bounds, by, "inner") if by else freq.crossJoin(F.broadcast(bounds))
    keyed = keyed.withColumn(
        "__b", F.size(F.filter(F.col("__bounds"), lambda b: b < F.col("__v")))
    ).drop("__bounds")
    per_bucket = keyed.groupBy(*by, "__b").agg(F.sum("__c").alias("__bc"))
    wb = Window.partitionBy(*by).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.withColumn("__off", F.coalesce(F.sum("__bc").over(wb), F.lit(0)))
    keyed = keyed.join(per_bucket.drop("__bc"), by + ["__b"], "inner")
    wv = Window.partitionBy(*by, "__b").orderBy("__v").rowsBetween(Window.unboundedPreceding, 0)
    keyed = keyed.withColumn("__hi_rank", F.col("__off") + F.sum("__c").over(wv))
    keyed = keyed.withColumn("__lo_rank", F.col("__hi_rank") - F.col("__c"))
    # value at 0-based rank r is the row with __lo_rank <= r < __hi_rank
    picks = []
    conds = []
    for p, name in zip(probs, names):
        h = (F.col("__n") - 1) * F.lit(float(p))
        lo, hi = F.floor(h), F.ceil(h)
        in_lo = (F.col("__lo_rank") <= lo) & (lo < F.col("__hi_rank"))
        in_hi = (F.col("__lo_rank") <= hi) & (hi < F.col("__hi_rank"))
        conds.append(in_lo | in_hi)
        picks.append((name, h, lo, in_lo, in_hi))
    cand = keyed.where(F.greatest(*[c.cast("int") for c in conds]) == 1) if len(conds) > 1 else keyed.where(conds[0])
    aggs = []
    for name, h, lo, in_lo, in_hi in picks:
        x_lo = F.max(F.when(in_lo, F.col("__v")))
        x_hi = F.max(F.when(in_hi, F.col("__v")))
        frac = F.max(h - lo)
        aggs.append((x_lo + frac * (x_hi - x_lo)).alias(name))
    return cand.groupBy(*by).agg(*aggs)


def pearson_pairs(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """n and Pearson r for every ordered pair of ``cols``, each over rows where both are present.

    One aggregate computes all pairwise sums; r is NULL when n < 2 or a side has
    zero variance (no division error under ANSI mode).
    """
    aggs = []
    for i, x in enumerate(cols):
        for y in cols[i:]:
            both = F.col(x).isNotNull() & F.col(y).isNotNull()
            xv = F.when(both, F.col(x).cast("double"))
            yv = F.when(both, F.col(y).cast("double"))
            aggs += [
                F.count(xv).alias(f"n|{x}|{y}"),
                F.var_pop(xv).alias(f"vx|{x}|{y}"), F.var_pop(yv).alias(f"vy|{x}|{y}"),
                F.covar_pop(xv, yv).alias(f"cv|{x}|{y}"),
            ]
    sums = df.agg(*aggs)
    rows = []
    for i, x in enumerate(cols):
        for y in cols[i:]:
            n = F.col(f"`n|{x}|{y}`")
            vx, vy, cv = F.col(f"`vx|{x}|{y}`"), F.col(f"`vy|{x}|{y}`"), F.col(f"`cv|{x}|{y}`")
            r = F.when((n >= 2) & (vx > 0) & (vy > 0), cv / F.sqrt(vx * vy))
            if x == y:
                r = F.when((n >= 2) & (vx > 0), F.lit(1.0))
            r = F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0))
            rows.append(F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"), n.alias("n"), r.alias("r")))
            if x != y:
                rows.append(F.struct(F.lit(y).alias("x"), F.lit(x).alias("y"), n.alias("n"), r.alias("r")))
    return sums.select(F.explode(F.array(*rows)).alias("p")).select("p.*")


def box_stats(df: DataFrame, value: str, by) -> DataFrame:
    """Quartiles, IQR, 1.5 IQR fences, whiskers and outlier counts per group."""
    by = _cols(by)
    q = exact_quantiles(df, value, [0.25, 0.5, 0.75], by, ["q1", "median", "q3"])
    q = (q.withColumn("iqr", F.col("q3") - F.col("q1"))
         .withColumn("low_fence", F.col("q1") - 1.5 * F.col("iqr"))
         .withColumn("high_fence", F.col("q3") + 1.5 * F.col("iqr")))
    v = F.col(value).cast("double")
    joined = df.where(v.isNotNull()).select(*by, v.alias("__v")).join(q, by, "inner")
    inside = (F.col("__v") >= F.col("low_fence")) & (F.col("__v") <= F.col("high_fence"))
    return joined.groupBy(*by).agg(
        F.first("q1").alias("q1"), F.first("median").alias("median"), F.first("q3").alias("q3"),
        F.first("iqr").alias("iqr"), F.first("low_fence").alias("low_fence"),
        F.first("high_fence").alias("high_fence"),
        F.min(F.when(inside, F.col("__v"))).alias("low_whisker"),
        F.max(F.when(inside, F.col("__v"))).alias("high_whisker"),
        F.count_if(~inside).alias("outliers"),
    )


def equal_width_histogram(df: DataFrame, value: str, bins: int, by=None) -> DataFrame:
    """Equal-width bins over [min, max] per group; the maximum falls in the last bin.

    Returns every bin, empty ones with 0. When min equals max all values are in bin 1.
    """
    by = _cols(by)
    v = F.col(value).cast("double")
    data = df.where(v.isNotNull()).select(*by, v.alias("__v"))
    rng = data.groupBy(*by).agg(F.min("__v").alias("__lo"), F.max("__v").alias("__hi"))
    width = (F.col("__hi") - F.col("__lo")) / bins
    binned = data.join(rng, by, "inner") if by else data.crossJoin(F.broadcast(rng))
    idx = F.when(F.col("__hi") == F.col("__lo"), F.lit(1)).otherwise(
        F.least(F.floor((F.col("__v") - F.col("__lo")) / width).cast("int") + 1, F.lit(bins)))
    counted = binned.groupBy(*by, idx.alias("bin")).agg(F.count(F.lit(1)).alias("__n"))
    grid = rng.select(*by, "__lo", "__hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    out = grid.join(counted, by + ["bin"], "left")
    return out.select(
        *by, F.col("bin").cast("int").alias("bin"),
        (F.col("__lo") + (F.col("bin") - 1) * width).alias("lo"),
        F.when(F.col("bin") == bins, F.col("__hi")).otherwise(F.col("__lo") + F.col("bin") * width).alias("hi"),
        F.coalesce(F.col("__n"), F.lit(0)).cast("long").alias("days"),
    )


def gaussian_kde_on_grid(df: DataFrame, value: str, grid: Sequence[float], bandwidth: float,
                         by=None) -> DataFrame:
    """Gaussian kernel density at fixed grid points, per group.

    The grid is a fixed-size literal array (its size does not grow with data);
    each row contributes to every grid point inside one map-side aggregate.
    """
    by = _cols(by)
    v = F.col(value).cast("double")
    data = df.where(v.isNotNull()).select(*by, v.alias("__v"))
    norm = 1.0 / (bandwidth * (2 * 3.141592653589793) ** 0.5)
    sums = []
    for i, g in enumerate(grid):
        z = (F.lit(float(g)) - F.col("__v")) / bandwidth
        sums.append(F.sum(F.exp(-(z * z) / 2)).alias(f"__k{i}"))
    agg = data.groupBy(*by).agg(F.count(F.lit(1)).alias("__n"), *sums)
    points = F.array(*[F.struct(F.lit(float(g)).alias("grid"),
                                (F.col(f"__k{i}") * norm / F.col("__n")).alias("density"))
                       for i, g in enumerate(grid)])
    return agg.select(*by, F.explode(points).alias("__p")).select(*by, "__p.grid", "__p.density")
