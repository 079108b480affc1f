"""Deduplication, profiling, lenient casts and anonymisation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.hashing import uniform


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact repeated rows kept once (all columns compared, NULL equal to NULL)."""
    return df.distinct()


def one_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key, for tables where rows sharing a key are copies of each other."""
    return df.dropDuplicates(list(keys))


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row per key under an explicit order (there is no file order in Spark)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).where("__rn = 1").drop("__rn")


def null_profile(df: DataFrame, empty_as_missing: bool = False) -> DataFrame:
    """Type and missing count per column, with the row total, in one aggregate."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for f in df.schema.fields:
        miss = F.col(f.name).isNull()
        if empty_as_missing and f.dataType.simpleString() == "string":
            miss = miss | (F.col(f.name) == "")
        aggs.append(F.count_if(miss).alias(f"__m_{f.name}"))
    totals = df.agg(*aggs)
    rows = [F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString().lower()).alias("data_type"),
                     F.col(f"`__m_{f.name}`").alias("missing"), F.col("__rows").alias("rows"))
            for f in df.schema.fields]
    return totals.select(F.explode(F.array(*rows)).alias("p")).select("p.*")


def lenient_int(c) -> Column:
    """Text to whole number; text that is not an integer gives NULL (no ANSI error)."""
    c = F.col(c) if isinstance(c, str) else c
    return c.try_cast("int")


def lenient_double(c) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.try_cast("double")


def lenient_bool(c) -> Column:
    """'True'/'False' in any case, trimmed, to boolean; anything else NULL."""
    c = F.lower(F.trim(F.col(c) if isinstance(c, str) else c))
    return F.when(c == "true", F.lit(True)).when(c == "false", F.lit(False))


def perturb(df: DataFrame, cols: Sequence[str], pct: float, seed: int, key: str) -> DataFrame:
    """Multiply each non-NULL cell by its own factor in [1 - pct, 1 + pct], rounded half away from zero.

    The factor comes from a hash of (seed, key, column), so it is stable under
    re-execution and independent of partitioning.
    """
    out = df
    for c in cols:
        factor = 1 - pct + 2 * pct * uniform(seed, key, F.lit(c))
        out = out.withColumn(c, F.round(F.col(c) * factor, 0).cast(df.schema[c].dataType))
    return out


def permute_column(df: DataFrame, column: str, key: str, seed: int) -> DataFrame:
    """Move one column's values between rows by a seeded permutation.

    Rows are numbered twice: once by key order and once by a seeded hash order;
    the value at hash position i moves to the row at key position i. Positions
    come from ``global_positions`` (per-partition counts plus offsets), so no
    single task ranks the whole table.
    """
    from tessera.operators.positions import global_positions

    rest = df.drop(column)
    by_key = global_positions(rest.select(key), [F.col(key)], "__pos")
    by_hash = global_positions(df.select(column, key).withColumn("__h", uniform(seed, key)),
                               [F.col("__h"), F.col(key)], "__pos").select("__pos", column)
    moved = by_key.join(by_hash, "__pos").select(key, column)
    return rest.join(moved, key).select(*df.columns)


def missing_by_row(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """0/1 missing indicators per column and their count per row."""
    flags = [F.col(c).isNull().cast("int").alias(f"{c}_missing") for c in cols]
    out = df.select("*", *flags)
    return out.withColumn("missing", sum((F.col(f"{c}_missing") for c in cols), F.lit(0)))


def missing_overlap(df: DataFrame, a: str, b: str) -> DataFrame:
    na, nb = F.col(a).isNull(), F.col(b).isNull()
    return df.agg(F.count_if(na & nb).alias("both"), F.count_if(na | nb).alias("either"),
                  F.count_if(na & ~nb).alias("only_a"), F.count_if(nb & ~na).alias("only_b"))


def drop_missing_rows(df: DataFrame, subset: Sequence[str] | None = None, max_missing: int = 0) -> DataFrame:
    """Keep rows with at most ``max_missing`` NULLs among ``subset`` (default all columns)."""
    subset = list(subset or df.columns)
    return df.na.drop(thresh=len(subset) - max_missing, subset=subset)


def drop_missing_columns(df: DataFrame, how: str = "any") -> DataFrame:
    """Drop columns with any NULL (``any``) or with only NULLs (``all``), from one profile aggregate."""
    prof = {r["column_name"]: (r["missing"], r["rows"]) for r in null_profile(df).collect()}
    drop = [c for c, (m, n) in prof.items() if (m > 0 if how == "any" else m == n)]
    return df.drop(*drop)


def fill_constant(df: DataFrame, by_column: dict | None = None, by_type: dict | None = None) -> DataFrame:
    """Constant fills by column name, or by type ('string', 'number', 'boolean')."""
    out = df.fillna(by_column) if by_column else df
    for kind, value in (by_type or {}).items():
        if kind == "string":
            out = out.fillna(value, [f.name for f in out.schema.fields if f.dataType.simpleString() == "string"])
        elif kind == "number":
            out = out.fillna(value)
        elif kind == "boolean":
            out = out.fillna(value)
    return out


def fill_from(df: DataFrame, c: str, fallback: Column) -> DataFrame:
    return df.withColumn(c, F.coalesce(F.col(c), fallback))


def impute(df: DataFrame, cols: Sequence[str], strategy: str = "mean", fit_on: DataFrame | None = None) -> DataFrame:
    """Fill NULLs with the mean, exact median or mode (smallest value on ties) fitted on ``fit_on``."""
    src = fit_on if fit_on is not None else df
    if strategy == "mean":
        stats = src.agg(*[F.avg(c).alias(c) for c in cols])
    elif strategy == "median":
        stats = src.agg(*[F.median(c).alias(c) for c in cols])
    else:
        stats = src.agg(*[F.mode(c, True).alias(c) for c in cols])
    fills = stats.select(*[F.col(c).alias(f"__f_{c}") for c in cols])
    out = df.crossJoin(F.broadcast(fills))
    for c in cols:
        out = out.withColumn(c, F.coalesce(F.col(c), F.col(f"__f_{c}").cast(df.schema[c].dataType)))
    return out.drop(*[f"__f_{c}" for c in cols])


def field_count_audit(df: DataFrame, line: str = "value", sep: str = ",") -> DataFrame:
    """Number of lines and the greatest number of fields on a line (raw split, quotes not honoured)."""
    return df.agg(F.count(F.lit(1)).alias("lines"), F.max(F.size(F.split(F.col(line), sep, -1))).alias("max_fields"))


def consistency_audit(df: DataFrame, declared: Column, derived: Column) -> DataFrame:
    """Total, matching and mismatching rows of a declared value against one derived from the data."""
    ok = F.coalesce(declared == derived, F.lit(False))
    return df.agg(F.count(F.lit(1)).alias("total"), F.count_if(ok).alias("matching")).withColumn(
        "mismatching", F.col("total") - F.col("matching"))


def missing_overlaps(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """For each pair of columns, the rows that miss both, at least one and exactly one of them, from one pass."""
    pairs = list(combinations(cols, 2))
    totals = df.agg(*[total for i, (a, b) in enumerate(pairs) for total in (
        F.count_if(F.col(a).isNull() & F.col(b).isNull()).alias(f"both{i}"), F.count_if(F.col(a).isNull() | F.col(b).isNull()).alias(f"either{i}"))])
    rows = [F.struct(F.lit(a).alias("first_column"), F.lit(b).alias("second_column"), F.col(f"both{i}").alias("both"),
                     F.col(f"either{i}").alias("either"), (F.col(f"either{i}") - F.col(f"both{i}")).alias("exactly_one"))
            for i, (a, b) in enumerate(pairs)]
    return totals.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def fill_from_alike(df: DataFrame, cols: Sequence[str], levels: Mapping[str, Sequence[str]], own: Column, name: str = "level") -> DataFrame:
    """Fills rows with the mean of rows that are alike, at the first of several levels that has any.

    ``own`` says which rows have values of their own; only these serve to fill others. ``levels`` maps a level's name to the
    columns that rows must share (missing values match nothing). Column ``name`` tells the level, ``own`` or ``none``. Only
    the rows to fill are joined, and the means of all levels come from one pass.
    """
    kept = df.where(own).withColumn(name, F.lit("own"))
    rows = df.where(~F.coalesce(own, F.lit(False))).drop(*cols)
    keys = list(dict.fromkeys(c for shared in levels.values() for c in shared))
    sums = df.where(own).groupBy(*keys).agg(F.count("*").alias("__n"), *[F.sum(c).alias(f"__{c}") for c in cols])
    for level, shared in levels.items():
        totals = sums.groupBy(*shared).agg(F.sum("__n").alias("__n"), *[F.sum(f"__{c}").alias(f"__{c}") for c in cols])
        means = totals.na.drop(subset=list(shared)).select(*shared, F.struct(*[(F.col(f"__{c}") / F.col("__n")).alias(c) for c in cols]).alias(f"__{level}"))
        rows = rows.join(means, list(shared), "left")
    found = F.coalesce(*[F.col(f"__{level}") for level in levels])
    label = F.coalesce(*[F.when(F.col(f"__{level}").isNotNull(), level) for level in levels], F.lit("none"))
    rows = rows.withColumns({c: found[c] for c in cols} | {name: label}).drop(*[f"__{level}" for level in levels])
    return kept.unionByName(rows)
