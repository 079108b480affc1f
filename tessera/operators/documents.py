"""Nested documents, keyed changes, text-to-value parsing, calendars and coordinates.

Document-store edits are transformations that return a new table: a filter,
an array rewrite with ``transform``/``withField``, or an anti-join plus union.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.dates import full_weekday_name, week_ending_sunday


def _list(x) -> list:
    return [x] if isinstance(x, str) else list(x or [])


# --- nested documents -----------------------------------------------------------------

def nested_find(df: DataFrame, predicate: Column, paths: Mapping[str, str]) -> DataFrame:
    """Filter documents and project fields by dotted path (``address.street``)."""
    return df.where(F.coalesce(predicate, F.lit(False))).select(*[F.col(p).alias(n) for n, p in paths.items()])


def from_json_text(df: DataFrame, c: str, schema: str) -> DataFrame:
    """Parse a JSON text column into a struct column of the same name (bad text gives NULL)."""
    return df.withColumn(c, F.from_json(c, schema, {"mode": "PERMISSIVE"}))


def array_match(df: DataFrame, path: str, conditions: Sequence, same_element: bool = False) -> DataFrame:
    """Documents whose array meets every condition (functions of one element); by default each
    condition may be met by a different element, or all by one element with ``same_element``."""
    if same_element:
        hit = F.exists(path, lambda x: _all(c(x) for c in conditions))
    else:
        hit = _all(F.exists(path, c) for c in conditions)
    return df.where(F.coalesce(hit, F.lit(False)))


def _all(cols) -> Column:
    out = None
    for c in cols:
        out = c if out is None else out & c
    return out


def array_mean(path: str, field: str) -> Column:
    vals = F.filter(F.transform(path, lambda x: x[field]), lambda v: v.isNotNull())
    return F.try_divide(F.aggregate(vals, F.lit(0.0), lambda a, v: a + v), F.size(vals))


def top_by_array_mean(df: DataFrame, path: str, field: str, key: str, k: int) -> DataFrame:
    scored = df.withColumn("mean", array_mean(path, field)).where(F.col("mean").isNotNull())
    return scored.orderBy(F.col("mean").desc(), F.col(key)).limit(k)


def unwind_count(df: DataFrame, path: str, predicate, by: Sequence[str], at_least: int) -> DataFrame:
    """Unwind an array, keep matching elements, count per group and keep groups with enough."""
    un = df.select(*_list(by), F.explode(path).alias("e")).where(predicate(F.col("e")))
    return un.groupBy(*_list(by)).agg(F.count(F.lit(1)).alias("matches")).where(F.col("matches") >= at_least)


def update_where(df: DataFrame, predicate: Column, set_values: Mapping[str, Column] | None = None,
                 inc: Mapping[str, float] | None = None, first_by: Sequence[Column] | None = None) -> DataFrame:
    """Set or increment fields of matching rows, or only of the first match in ``first_by`` order."""
    hit = F.coalesce(predicate, F.lit(False))
    if first_by is not None:
        first = df.where(hit).orderBy(*first_by).limit(1).select(F.struct(*df.columns).alias("__k"))
        df = df.join(F.broadcast(first.withColumn("__hit", F.lit(True))),
                     F.struct(*df.columns).eqNullSafe(F.col("__k")), "left").drop("__k")
        hit = F.coalesce(F.col("__hit"), F.lit(False))
    out = df
    for c, v in (set_values or {}).items():
        out = out.withColumn(c, F.when(hit, v).otherwise(F.col(c)))
    for c, v in (inc or {}).items():
        out = out.withColumn(c, F.when(hit, F.col(c) + v).otherwise(F.col(c)))
    return out.drop("__hit") if "__hit" in out.columns else out


def update_elements(df: DataFrame, path: str, element_filter, field: str, value: Column) -> DataFrame:
    """Change one field of only the array elements matching ``element_filter``."""
    return df.withColumn(path, F.transform(path, lambda x: F.when(element_filter(x), x.withField(field, value))
                                           .otherwise(x)))


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Drop matching rows; rows where the predicate is NULL are kept."""
    return df.where(~F.coalesce(predicate, F.lit(False)))


def records_from_keys(df: DataFrame, key: str, value: str, pattern: str = r"^\{([^}]*)\}(.*)$") -> DataFrame:
    """Assemble '{tag}field' key/value pairs into one record per tag with a column per field."""
    parts = df.select(F.regexp_extract(key, pattern, 1).alias("tag"), F.regexp_extract(key, pattern, 2).alias("field"),
                      F.col(value).alias("value"))
    return parts.groupBy("tag").pivot("field").agg(F.first("value"))


# --- values from text -----------------------------------------------------------------

def number_from_text(c: str, pattern: str = r"[^0-9.\-]") -> Column:
    """Strip a prefix, suffix or unit, then cast to double (NULL when nothing numeric is left)."""
    return F.nullif(F.regexp_replace(F.col(c), pattern, ""), F.lit("")).try_cast("double")


def split_to_columns(df: DataFrame, c: str, sep: str, names: Sequence[str]) -> DataFrame:
    parts = F.split(F.col(c), sep)
    return df.select("*", *[F.get(parts, i).alias(n) for i, n in enumerate(names)])


def list_items(c: str, sep: str = ",") -> Column:
    return F.filter(F.transform(F.split(F.col(c), sep), lambda s: F.trim(s)), lambda s: s != "")


def parse_pixels(c: str) -> Column:
    """Space-separated numbers to an array of ints (bad tokens give NULL)."""
    return F.transform(F.split(F.trim(F.col(c)), " +"), lambda t: t.try_cast("int"))


def pixels_to_text(c: str) -> Column:
    return F.array_join(F.transform(F.col(c), lambda v: v.cast("string")), " ")


def matrix_multiply(a: DataFrame, b: DataFrame, transpose_a: bool = False) -> DataFrame:
    """Product of two (i, j, value) tables: join on the inner index, sum per output cell."""
    left = a.select(F.col("j").alias("i"), F.col("i").alias("k"), "value") if transpose_a else \
        a.select("i", F.col("j").alias("k"), "value")
    right = b.select(F.col("i").alias("k"), "j", F.col("value").alias("v2"))
    return left.join(right, "k").groupBy("i", "j").agg(F.sum(F.col("value") * F.col("v2")).alias("value"))


# --- dates, calendars, coordinates ------------------------------------------------------

def parse_datetime(c: str, formats: Sequence[str]) -> Column:
    """The first of several formats that reads the text; none gives NULL."""
    return F.coalesce(*[F.try_to_timestamp(F.trim(F.col(c)), F.lit(f)) for f in formats])


def from_epoch(c: str, unit: str = "s") -> Column:
    x = F.col(c)
    return {"s": F.timestamp_seconds(x), "ms": F.timestamp_micros(F.round(x * 1000).cast("long")),
            "us": F.timestamp_micros(x.cast("long"))}[unit]


def calendar_parts(df: DataFrame, ts: str) -> DataFrame:
    return df.select("*", F.year(ts).alias("year"), F.month(ts).alias("month"),
                     full_weekday_name(F.to_date(ts)).alias("weekday"))


def resample(df: DataFrame, ts: str, freq: str, cols: Sequence[str], by: Sequence[str] | None = None) -> DataFrame:
    """Sums per 'week' (ending Sunday) or 'month' (labelled by its last day), every period of each group, gaps 0."""
    by = _list(by)
    day = F.to_date(ts)
    label = week_ending_sunday(day) if freq == "week" else F.last_day(day)
    keyed = df.withColumn("period_end", label)
    sums = keyed.groupBy(*by, "period_end").agg(*[F.sum(c).alias(c) for c in cols])
    span = keyed.groupBy(*by).agg(F.min("period_end").alias("lo"), F.max("period_end").alias("hi"))
    if freq == "week":
        seq = F.sequence("lo", "hi", F.expr("interval 7 days"))
        grid = span.select(*by, F.explode(seq).alias("period_end"))
    else:
        seq = F.sequence(F.trunc("lo", "month"), F.trunc("hi", "month"), F.expr("interval 1 month"))
        grid = span.select(*by, F.explode(seq).alias("m")).select(*by, F.last_day("m").alias("period_end"))
    return grid.join(sums, by + ["period_end"], "left").fillna(0, list(cols))


def hourly_profile(df: DataFrame, ts: str, category: str, values: Sequence) -> DataFrame:
    """Counts per hour of day and class; a class absent in an hour counts 0."""
    h = F.hour(ts).alias("hour")
    return df.where(F.col(ts).isNotNull()).groupBy(h).agg(*[F.count_if(F.col(category) == v).alias(str(v))
                                                            for v in values])


def mercator(lon: str, lat: str, inverse: bool = False, a: float = 6378137.0, e: float = 0.0818191908426215):
    """Ellipsoidal Mercator x, y in metres from degrees (or back, by fixed-point iteration on latitude)."""
    import math
    if not inverse:
        phi = F.radians(lat)
        es = F.lit(e) * F.sin(phi)
        return (F.lit(a) * F.radians(lon),
                F.lit(a) * F.log(F.tan(F.lit(math.pi / 4) + phi / 2) * F.pow((1 - es) / (1 + es), e / 2)))
    x, y = F.col(lon), F.col(lat)
    t = F.exp(-y / a)
    phi = F.lit(math.pi / 2) - 2 * F.atan(t)
    for _ in range(8):
        es = F.lit(e) * F.sin(phi)
        phi = F.lit(math.pi / 2) - 2 * F.atan(t * F.pow((1 - es) / (1 + es), e / 2))
    return F.degrees(x / a), F.degrees(phi)


def polygon_centroids(vertices: DataFrame, pid: str, ring: str, position: str) -> DataFrame:
    """Area-weighted centroid per polygon from a (polygon, ring, position, x, y) vertex table (shoelace sums)."""
    w = Window.partitionBy(pid, ring).orderBy(position)
    first = Window.partitionBy(pid, ring).orderBy(position).rowsBetween(Window.unboundedPreceding,
                                                                        Window.unboundedFollowing)
    nx = F.coalesce(F.lead("x").over(w), F.first("x").over(first))
    ny = F.coalesce(F.lead("y").over(w), F.first("y").over(first))
    edges = vertices.select(pid, ring, "x", "y", nx.alias("nx"), ny.alias("ny"))
    cross = F.col("x") * F.col("ny") - F.col("nx") * F.col("y")
    s = edges.groupBy(pid).agg((F.sum(cross) / 2).alias("area"),
                               F.sum((F.col("x") + F.col("nx")) * cross).alias("cx"),
                               F.sum((F.col("y") + F.col("ny")) * cross).alias("cy"))
    return s.select(pid, "area", F.try_divide(F.col("cx"), 6 * F.col("area")).alias("x"),
                    F.try_divide(F.col("cy"), 6 * F.col("area")).alias("y"))


def geocode_join(df: DataFrame, place: str, gazetteer: DataFrame, name: str = "name") -> DataFrame:
    """Coordinates from a lookup table, matched on the trimmed, lower-cased place name."""
    g = gazetteer.withColumn("__k", F.lower(F.trim(F.col(name)))).drop(name)
    return df.withColumn("__k", F.lower(F.trim(F.col(place)))).join(g, "__k", "left").drop("__k")
