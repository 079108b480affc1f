"""General relational operators: projections, filters, joins, groupings, orderings and set operations.

Each function takes column names as arguments and returns a DataFrame; none
knows about particular tables. Ranking and sampling per group use a salted
first pass, so one very large group is ranked in many tasks before a final,
bounded ranking.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.hashing import uniform
from tessera.operators.aggregate import exact_quantiles, ties_for_max
from tessera.operators.positions import global_positions

NUMERIC = {"tinyint", "smallint", "int", "bigint", "float", "double"}


def _list(x) -> list:
    if x is None:
        return []
    return [x] if isinstance(x, str) else list(x)


# --- projections and filters ---------------------------------------------------

def project(df: DataFrame, keep: Sequence[str] | None = None, drop: Sequence[str] | None = None,
            rename: Mapping[str, str] | None = None) -> DataFrame:
    out = df.select(*keep) if keep else df
    out = out.drop(*_list(drop)) if drop else out
    return out.withColumnsRenamed(dict(rename)) if rename else out


def select_by_type(df: DataFrame, include: Sequence[str] = ("number",), exclude: Sequence[str] = ()) -> DataFrame:
    """Columns whose type is in ``include`` and not in ``exclude`` ('number', 'string', 'boolean' or a type name)."""
    def kind(t: str) -> set:
        k = {t}
        if t in NUMERIC or t.startswith("decimal"):
            k.add("number")
        return k
    cols = [f.name for f in df.schema.fields
            if kind(f.dataType.simpleString()) & set(include) and not kind(f.dataType.simpleString()) & set(exclude)]
    return df.select(*cols)


def filter_text(df: DataFrame, c: str, pattern: str, mode: str = "contains", ignore_case: bool = False,
                negate: bool = False) -> DataFrame:
    """Keep rows whose text contains, matches (regex) or equals ``pattern``."""
    col = F.lower(F.col(c)) if ignore_case else F.col(c)
    pat = pattern.lower() if ignore_case else pattern
    cond = {"contains": col.contains(pat), "regex": col.rlike(pat), "exact": col == pat}[mode]
    cond = F.coalesce(cond, F.lit(False))
    return df.where(~cond if negate else cond)


def filter_close(df: DataFrame, a: str, b: str, tolerance: float) -> DataFrame:
    """Rows where |a - b| <= tolerance; values that do not parse as numbers are skipped."""
    x, y = F.col(a).cast("string").try_cast("double"), F.col(b).cast("string").try_cast("double")
    return df.where(x.isNotNull() & y.isNotNull() & (F.abs(x - y) <= tolerance))


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Lenient casts: bad input gives NULL; booleans to 0/1 when cast to a number; decimals via double."""
    out = []
    for f in df.schema.fields:
        t = types.get(f.name)
        c = F.col(f.name)
        if t is None:
            out.append(c)
        elif f.dataType.simpleString() == "boolean" and t in NUMERIC:
            out.append(c.cast("int").cast(t).alias(f.name))
        elif t in ("int", "bigint", "smallint", "tinyint"):
            out.append(c.cast("string").try_cast("double").try_cast(t).alias(f.name))
        else:
            out.append(c.cast("string").try_cast(t).alias(f.name) if f.dataType.simpleString() == "string"
                       else c.try_cast(t).alias(f.name))
    return df.select(*out)


def recode(df: DataFrame, cols: Sequence[str], mapping: Mapping, unmatched: str = "keep", default=None) -> DataFrame:
    """Map values through ``mapping``; unmatched values are kept, nulled or set to ``default``."""
    m = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    out = df
    for c in cols:
        hit = F.try_element_at(m, F.col(c))
        other = {"keep": F.col(c), "null": F.lit(None), "default": F.lit(default)}[unmatched]
        out = out.withColumn(c, F.when(F.col(c).isNotNull() & F.array_contains(F.map_keys(m), F.col(c)), hit)
                             .otherwise(other))
    return out


def sample_rows(df: DataFrame, n: int, key: str, by: Sequence[str] | None = None, seed: int = 42,
                salts: int = 64) -> DataFrame:
    """Exactly min(n, rows) rows, overall or per group, chosen by a seeded hash of ``key``."""
    by = _list(by)
    h = uniform(seed, key)
    salted = df.withColumn("__h", h).withColumn("__s", F.pmod(F.xxhash64(key), F.lit(salts)))
    w1 = Window.partitionBy(*by, "__s").orderBy("__h", key)
    pre = salted.withColumn("__r", F.row_number().over(w1)).where(F.col("__r") <= n)
    w2 = Window.partitionBy(*by).orderBy("__h", key) if by else Window.orderBy("__h", key)
    return pre.withColumn("__r", F.row_number().over(w2)).where(F.col("__r") <= n).drop("__h", "__s", "__r")


# --- joins -------------------------------------------------------------------------

def inner_join(a: DataFrame, b: DataFrame, on: Sequence[str], suffixes=("_x", "_y"), how: str = "inner") -> DataFrame:
    """Equi-join on ``on``; other columns present on both sides get the suffixes. Full joins merge the key."""
    on = _list(on)
    clash = (set(a.columns) & set(b.columns)) - set(on)
    left = a.select(*[F.col(c).alias(c + suffixes[0]) if c in clash else F.col(c) for c in a.columns])
    right = b.select(*[F.col(c).alias(c + suffixes[1]) if c in clash else F.col(c) for c in b.columns])
    return left.join(right, on, how)


def left_join(a: DataFrame, b: DataFrame, on: Sequence[str]) -> DataFrame:
    return inner_join(a, b, on, how="left")


def outer_join(a: DataFrame, b: DataFrame, on: Sequence[str], suffixes=("_x", "_y")) -> DataFrame:
    return inner_join(a, b, on, suffixes, how="full")


def semi_join(facts: DataFrame, dim: DataFrame, on: Sequence[str]) -> DataFrame:
    """Facts whose key appears in ``dim`` (no client-side key list)."""
    return facts.join(dim.select(*_list(on)), _list(on), "left_semi")


def anti_join(facts: DataFrame, dim: DataFrame, on: Sequence[str]) -> DataFrame:
    return facts.join(dim.select(*_list(on)), _list(on), "left_anti")


def align_by_position(a: DataFrame, b: DataFrame, order_a: Sequence[Column], order_b: Sequence[Column]) -> DataFrame:
    """Pair the i-th row of ``a`` with the i-th row of ``b`` in the given orders."""
    pa = global_positions(a, order_a, "__pos")
    pb = global_positions(b, order_b, "__pos")
    return pa.join(pb, "__pos").drop("__pos")


def join_aggregate(a: DataFrame, b: DataFrame, on: Sequence[str], by: Sequence[str], aggs: Sequence[Column]) -> DataFrame:
    return a.join(b, _list(on)).groupBy(*_list(by)).agg(*aggs)


def attach_child_counts(parent: DataFrame, child: DataFrame, key: str, side: str, values: Sequence) -> DataFrame:
    """One count column per ``side`` value of the children; NULL when a parent has none."""
    counts = child.groupBy(key).pivot(side, list(values)).count()
    return parent.join(counts, key, "left")


# --- groupings ---------------------------------------------------------------------

def count_rows(df: DataFrame, conditions: Mapping[str, Column] | None = None) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("rows"), *[F.count_if(c).alias(n) for n, c in (conditions or {}).items()])


def shares(df: DataFrame, c: str, within: Sequence[str] | None = None) -> DataFrame:
    """Counts per value and their share of all rows, or of each ``within`` group."""
    within = _list(within)
    counts = df.groupBy(*within, c).agg(F.count(F.lit(1)).alias("count"))
    total = F.sum("count").over(Window.partitionBy(*within)) if within else F.sum("count").over(Window.partitionBy())
    return counts.withColumn("share", F.col("count") / total)


def group_stats(df: DataFrame, cols: Sequence[str], by: Sequence[str] | None = None) -> DataFrame:
    aggs = []
    for c in cols:
        v = F.col(c).cast("double")
        aggs += [F.count(v).alias(f"{c}_count"), F.sum(v).alias(f"{c}_sum"), F.avg(v).alias(f"{c}_mean"),
                 F.min(v).alias(f"{c}_min"), F.max(v).alias(f"{c}_max"), F.var_samp(v).alias(f"{c}_var"),
                 F.stddev_samp(v).alias(f"{c}_std")]
    return df.groupBy(*_list(by)).agg(*aggs)


def modes(df: DataFrame, c: str) -> DataFrame:
    """All most frequent non-NULL values with their count."""
    counts = df.where(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("count"))
    return ties_for_max(counts, "count")


def cardinality(df: DataFrame, cols: Sequence[str], approximate: bool = False) -> DataFrame:
    f = (lambda c: F.approx_count_distinct(c)) if approximate else (lambda c: F.count_distinct(c))
    return df.agg(*[f(c).alias(c) for c in cols])


def distinct_across(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct trimmed, lower-cased non-empty values pooled from several columns."""
    pooled = df.select(F.explode(F.array(*[F.lower(F.trim(F.col(c))) for c in cols])).alias("v"))
    return pooled.where(F.col("v").isNotNull() & (F.col("v") != "")).agg(F.count_distinct("v").alias("distinct"))


def outcome_record(df: DataFrame, by: str, outcome: str, values: Sequence[str]) -> DataFrame:
    return df.groupBy(by).agg(*[F.count_if(F.col(outcome) == v).alias(str(v)) for v in values],
                              F.count(F.lit(1)).alias("total"))


def crosstab(df: DataFrame, row: str, column: str, values: Sequence) -> DataFrame:
    """Counts of (row, column) pairs as columns per given value, 0 for absent pairs."""
    return df.groupBy(row).agg(*[F.count_if(F.col(column) == v).alias(str(v)) for v in values])


def balanced_members(df: DataFrame, list_col: str, category: str, a: str, b: str, sep: str = ", ") -> DataFrame:
    members = df.where(F.col(list_col).isNotNull()).select(
        category, F.explode(F.array_distinct(F.transform(F.split(list_col, sep), lambda s: F.trim(s)))).alias("member"))
    per = members.groupBy("member").agg(F.count_if(F.col(category) == a).alias(a),
                                        F.count_if(F.col(category) == b).alias(b))
    return per.where(F.col(a) == F.col(b))


def wide_to_long(df: DataFrame, ids: Sequence[str], cols: Sequence[str], name: str = "period",
                 value: str = "value") -> DataFrame:
    """Period columns to (period, value) rows, dropping missing values."""
    return df.unpivot(list(ids), list(cols), name, value).where(F.col(value).isNotNull())


def describe(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    long = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v"))
                                         for c in cols])).alias("p")).select("p.*")
    stats = long.groupBy("column_name").agg(
        F.count("v").alias("count"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("stddev"),
        F.min("v").alias("min"), F.max("v").alias("max"))
    q = exact_quantiles(long, "v", [0.25, 0.5, 0.75], "column_name", ["p25", "p50", "p75"])
    return stats.join(q, "column_name", "left").select("column_name", "count", "mean", "stddev", "min", "p25", "p50",
                                                       "p75", "max")


def outlier_counts(df: DataFrame, cols: Sequence[str], rule: str = "iqr") -> DataFrame:
    """Values strictly outside the 1.5 IQR fences ('iqr') or outside 20-80% of the column maximum ('max')."""
    rows = []
    for c in cols:
        v = F.col(c).cast("double")
        if rule == "iqr":
            q = exact_quantiles(df, c, [0.25, 0.75], None, ["q1", "q3"])
            lo, hi = F.col("q1") - 1.5 * (F.col("q3") - F.col("q1")), F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))
        else:
            q = df.agg(F.max(v).alias("m"))
            lo, hi = 0.2 * F.col("m"), 0.8 * F.col("m")
        bounds = q.select(lo.alias("lo"), hi.alias("hi"))
        rows.append(df.select(v.alias("v")).crossJoin(F.broadcast(bounds)).agg(
            F.lit(c).alias("column_name"), F.count_if((F.col("v") < F.col("lo")) | (F.col("v") > F.col("hi")))
            .alias("outliers")))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def activity_distribution(df: DataFrame, entity: str) -> DataFrame:
    """How many entities have 1, 2, ... rows."""
    per = df.where(F.col(entity).isNotNull()).groupBy(entity).agg(F.count(F.lit(1)).alias("rows_per_entity"))
    return per.groupBy("rows_per_entity").agg(F.count(F.lit(1)).alias("entities"))


def rate_per_entity(df: DataFrame, by: str, event: str, entity: str) -> DataFrame:
    return df.groupBy(by).agg(F.count(event).alias("events"), F.count_distinct(entity).alias("entities")).withColumn(
        "rate", F.try_divide(F.col("events"), F.col("entities")))


def compare_cohorts(df: DataFrame, cohort: str, a: str, b: str, by: str) -> DataFrame:
    return df.groupBy(by).agg(F.count_if(F.col(cohort) == a).alias(a), F.count_if(F.col(cohort) == b).alias(b),
                              F.count(F.lit(1)).alias("total"))


def flow_edges(df: DataFrame, source: str, target: str) -> DataFrame:
    edges = (df.where(F.col(source).isNotNull() & F.col(target).isNotNull())
             .groupBy(F.col(source).alias("source"), F.col(target).alias("target"))
             .agg(F.count(F.lit(1)).alias("weight")))
    names = edges.select(F.col("source").alias("name")).union(edges.select("target")).distinct()
    nodes = names.withColumn("id", (F.dense_rank().over(Window.orderBy("name")) - 1).cast("int"))
    return (edges.join(nodes.toDF("source", "source_id"), "source").join(nodes.toDF("target", "target_id"), "target")
            .select("source", "target", "weight", "source_id", "target_id"))


# --- windows, orderings, sets ---------------------------------------------------------

def rows_at_extreme(df: DataFrame, c: str, how: str = "max") -> DataFrame:
    agg = F.max(c) if how == "max" else F.min(c)
    top = df.agg(agg.alias("__x"))
    return df.join(F.broadcast(top), F.col(c) == F.col("__x")).drop("__x")


def top_per_group(df: DataFrame, by: Sequence[str], order: Sequence[Column], n: int, salts: int = 64) -> DataFrame:
    """First n rows per group; a salted first pass keeps the final ranking bounded by n * salts rows per group."""
    by = _list(by)
    salted = df.withColumn("__s", F.pmod(F.xxhash64(*df.columns), F.lit(salts)))
    pre = salted.withColumn("__r", F.row_number().over(Window.partitionBy(*by, "__s").orderBy(*order))) \
        .where(F.col("__r") <= n)
    return (pre.withColumn("__r", F.row_number().over(Window.partitionBy(*by).orderBy(*order)))
            .where(F.col("__r") <= n).drop("__s", "__r"))


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    return global_positions(df, order, name)


def sort_rows(df: DataFrame, cols: Sequence[str], ascending: Sequence[bool] | None = None) -> DataFrame:
    ascending = ascending or [True] * len(cols)
    return df.orderBy(*[F.col(c).asc_nulls_last() if a else F.col(c).desc_nulls_last()
                        for c, a in zip(cols, ascending)])


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    return df.orderBy(*order).limit(k)


def page(df: DataFrame, order: Sequence[Column], offset: int, n: int) -> DataFrame:
    return df.orderBy(*order).offset(offset).limit(n)


def top_groups(df: DataFrame, by: Sequence[str], measure: Column, name: str = "measure") -> DataFrame:
    return ties_for_max(df.groupBy(*_list(by)).agg(measure.alias(name)), name)


def shuffle_rows(df: DataFrame, key: str, seed: int = 42) -> DataFrame:
    """Rows in a seeded random order, with their position in it."""
    return global_positions(df.withColumn("__h", uniform(seed, key)), [F.col("__h"), F.col(key)], "position") \
        .drop("__h")


def stack(frames: Sequence[DataFrame], label: str | None = None, names: Sequence[str] | None = None) -> DataFrame:
    out = None
    for i, f in enumerate(frames):
        g = f.withColumn(label, F.lit(names[i] if names else i)) if label else f
        out = g if out is None else out.unionByName(g, allowMissingColumns=True)
    return out


def distinct_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.select(*cols).distinct()


def compare_sets(a: DataFrame, b: DataFrame, op: str) -> DataFrame:
    return {"union": lambda: a.union(b).distinct(), "intersection": lambda: a.intersect(b),
            "difference": lambda: a.subtract(b)}[op]()


def set_membership(a: DataFrame, b: DataFrame, names: Sequence[str] = ("first", "second", "both"), name: str = "found_in") -> DataFrame:
    """Every distinct row of two tables, and whether only the first has it, only the second, or both.

    One aggregate gives what INTERSECT and two EXCEPTs would; rows with missing values are compared as those do.
    """
    rows = a.withColumn("__side", F.lit(0)).unionByName(b.withColumn("__side", F.lit(1)))
    low, high = F.min("__side"), F.max("__side")
    found = F.when(low < high, names[2]).when(low == 0, names[0]).otherwise(names[1])
    return rows.groupBy(*a.columns).agg(found.alias(name))
