"""Athletes at the Games: medal tables, box plots, correlations and a flow graph.

Entries are first reduced to distinct rows. The region lookup is a fixed,
140-row table, so joining it is a broadcast of a bounded side.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tessera.operators.aggregate import box_stats, pearson_pairs, ties_for_max
from tessera.operators.cleaning import distinct_rows, impute, missing_by_row, missing_overlaps
from tessera.session import scratch_path
from tessera.sources.tables import read_table

MEDALS = ("Gold", "Silver", "Bronze")


def athletes(spark: SparkSession, base: str) -> DataFrame:
    """Athlete entries with exact repeated rows kept once."""
    return distinct_rows(read_table(spark, base, "athletes"))


def dedupe_athletes(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Write the distinct athlete entries and return the table as stored."""
    out_dir = out_dir or scratch_path(spark, "athletes-dedupe")
    athletes(spark, base).write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


def medals_by_region(spark: SparkSession, base: str) -> DataFrame:
    """Medal counts per region; codes without a region fall under region NULL."""
    regions = read_table(spark, base, "noc_regions").select("noc", "region")
    a = athletes(spark, base).join(regions, "noc", "left")
    m = F.col("medal")
    return a.groupBy("region").agg(
        F.count_if(m == "Gold").alias("gold"), F.count_if(m == "Silver").alias("silver"),
        F.count_if(m == "Bronze").alias("bronze"), F.count(m).alias("total"))


def medals_per_athlete(spark: SparkSession, base: str) -> DataFrame:
    return athletes(spark, base).groupBy("noc").agg(
        F.count_distinct("athlete_id").alias("athletes"), F.count("medal").alias("medals")
    ).withColumn("rate", F.col("medals") / F.col("athletes"))


def top_gold_nocs(spark: SparkSession, base: str) -> DataFrame:
    golds = (athletes(spark, base).where(F.col("medal") == "Gold")
             .groupBy("noc").agg(F.count(F.lit(1)).alias("golds")))
    return ties_for_max(golds, "golds")


def medals_by_sex_and_year(spark: SparkSession, base: str) -> DataFrame:
    return (athletes(spark, base).where(F.col("medal").isNotNull()).groupBy("year").agg(
        F.count_if(F.col("sex") == "M").alias("men"), F.count_if(F.col("sex") == "F").alias("women"),
        F.count(F.lit(1)).alias("total")))


def noc_code_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Codes used by athletes against codes in the region table, both sides kept."""
    used = read_table(spark, base, "athletes").groupBy("noc").agg(F.count(F.lit(1)).alias("entries"))
    regions = read_table(spark, base, "noc_regions").select("noc", "region", F.lit(True).alias("__in"))
    return used.join(regions, "noc", "full").select(
        "noc", F.coalesce("entries", F.lit(0)).cast("long").alias("entries"),
        F.coalesce("__in", F.lit(False)).alias("in_regions"), "region")


def age_box_stats(spark: SparkSession, base: str) -> DataFrame:
    a = athletes(spark, base).where(F.col("age").isNotNull())
    return box_stats(a, "age", "sport").select(
        "sport", "q1", "median", "q3", "iqr", "low_fence", "high_fence", "low_whisker", "high_whisker", "outliers")


def sport_season_crosstab(spark: SparkSession, base: str) -> DataFrame:
    return athletes(spark, base).groupBy("sport").agg(
        F.count_if(F.col("season") == "Summer").alias("summer"),
        F.count_if(F.col("season") == "Winter").alias("winter"))


def first_games(spark: SparkSession, base: str) -> DataFrame:
    """Each athlete's first Games (earliest year, Winter before Summer) and entries there.

    Two aggregations: entries per (athlete, year, season), then the minimum of a
    struct per athlete; no window over an athlete's rows.
    """
    season_rank = F.when(F.col("season") == "Winter", 0).when(F.col("season") == "Summer", 1).otherwise(2)
    per_games = athletes(spark, base).groupBy("athlete_id", "year", "season").agg(
        F.count(F.lit(1)).alias("entries"), F.min("name").alias("name"))
    first = per_games.groupBy("athlete_id").agg(F.min(F.struct(
        F.col("year"), season_rank.alias("rank"), F.col("season"), F.col("entries"), F.col("name"))).alias("f"))
    return first.select("athlete_id", F.col("f.name").alias("name"), F.col("f.year").alias("first_year"),
                        F.col("f.season").alias("first_season"), F.col("f.entries").alias("entries"))


def body_correlation(spark: SparkSession, base: str) -> DataFrame:
    return pearson_pairs(athletes(spark, base), ["age", "height", "weight"])


def chi_square_upper_tail(stat: float, dof: int) -> float | None:
    """P(X >= stat) for X chi-square with ``dof`` degrees of freedom (regularised upper gamma)."""
    if stat is None or dof is None or dof <= 0 or (isinstance(stat, float) and math.isnan(stat)):
        return None
    a, x = dof / 2.0, stat / 2.0
    if x <= 0:
        return 1.0
    gln = math.lgamma(a)
    if x < a + 1:
        term = total = 1.0 / a
        ap = a
        for _ in range(10_000):
            ap += 1
            term *= x / ap
            total += term
            if abs(term) < abs(total) * 1e-15:
                break
        return max(0.0, 1.0 - total * math.exp(-x + a * math.log(x) - gln))
    b = x + 1 - a
    c, d = 1e300, 1.0 / b
    h = d
    for i in range(1, 10_000):
        an = -i * (i - a)
        b += 2
        d = an * d + b
        d = 1e-300 if abs(d) < 1e-300 else d
        c = b + an / c
        c = 1e-300 if abs(c) < 1e-300 else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1) < 1e-15:
            break
    return math.exp(-x + a * math.log(x) - gln) * h


@F.pandas_udf(DoubleType())
def _chi2_sf(stat: pd.Series, dof: pd.Series) -> pd.Series:
    return pd.Series([chi_square_upper_tail(s, int(d)) if pd.notna(s) and pd.notna(d) else None
                      for s, d in zip(stat, dof)], dtype="float64")


def sex_medal_chi_square(spark: SparkSession, base: str) -> DataFrame:
    """Pearson chi-square test of independence of sex and medal colour among medal entries.

    The contingency table is aggregated in Spark (cells are bounded by the
    distinct sexes times medal colours); only the one-row result reaches Python.
    """
    cells = (athletes(spark, base).where(F.col("medal").isNotNull())
             .groupBy("sex", "medal").agg(F.count(F.lit(1)).cast("double").alias("o")))
    rows = cells.groupBy("sex").agg(F.sum("o").alias("rt"))
    cols = cells.groupBy("medal").agg(F.sum("o").alias("ct"))
    n = cells.agg(F.sum("o").alias("n"), F.count_distinct("sex").alias("r"), F.count_distinct("medal").alias("c"))
    grid = rows.crossJoin(cols).crossJoin(n).join(cells, ["sex", "medal"], "left")
    e = F.col("rt") * F.col("ct") / F.col("n")
    o = F.coalesce(F.col("o"), F.lit(0.0))
    stat = grid.groupBy().agg(
        F.sum((o - e) * (o - e) / e).alias("statistic"),
        ((F.first("r") - 1) * (F.first("c") - 1)).cast("int").alias("dof"))
    return stat.select("statistic", "dof", _chi2_sf("statistic", "dof").alias("p_value"))


def sport_medal_flow_edges(spark: SparkSession, base: str) -> DataFrame:
    """Sport -> medal edges weighted by entries, with a dense node number per name."""
    edges = (athletes(spark, base).where(F.col("medal").isNotNull())
             .groupBy(F.col("sport").alias("source"), F.col("medal").alias("target"))
             .agg(F.count(F.lit(1)).alias("weight")))
    names = edges.select(F.col("source").alias("name")).union(edges.select("target")).distinct()
    nodes = names.withColumn("id", (F.dense_rank().over(Window.orderBy("name")) - 1).cast("int"))
    return (edges.join(nodes.withColumnRenamed("name", "source").withColumnRenamed("id", "source_id"), "source")
            .join(nodes.withColumnRenamed("name", "target").withColumnRenamed("id", "target_id"), "target")
            .select("source", "target", "weight", "source_id", "target_id"))


def fill_missing(spark: SparkSession, base: str) -> DataFrame:
    """Entries with missing ages, heights and weights set to the column's mean, and how many were missing."""
    columns = ["age", "height", "weight"]
    rows = read_table(spark, base, "athletes").select("athlete_id", "games", "event", *columns)
    return impute(missing_by_row(rows, columns), columns).select(
        "athlete_id", "games", "event", *columns, F.col("missing").cast("int").alias("filled"))


def missing_overlap(spark: SparkSession, base: str) -> DataFrame:
    """Whether age, height and weight are missing in the same entries."""
    return missing_overlaps(read_table(spark, base, "athletes"), ["age", "height", "weight"])


def overview(spark: SparkSession, base: str) -> DataFrame:
    """One row of totals and record holders.

    Entries are added up for each athlete first, so only few kinds of values are left to tell apart.
    """
    rows = athletes(spark, base)
    each = rows.groupBy("athlete_id").agg(
        F.count("*").alias("n"), F.count("medal").alias("medals"), F.bool_or(F.col("sex") == "F").alias("f"), F.bool_or(F.col("sex") == "M").alias("m"))
    first = F.struct(-F.col("n"), "athlete_id")  # ties go to the smallest id
    people = each.agg(
        F.sum("n").alias("entries"), F.count("athlete_id").alias("athletes"), F.count_if(F.col("f")).alias("women"),
        F.count_if(F.col("m")).alias("men"), F.count_if(F.col("medals") > 0).alias("medallists"), F.min_by("athlete_id", first).alias("most_entries_id"),
        F.min_by("athlete_id", F.when(F.col("medals") > 0, F.struct(-F.col("medals"), "athlete_id"))).alias("most_medals_id"))
    kinds = rows.agg(
        F.count_distinct("noc").alias("nocs"), F.count_distinct("sport").alias("sports"), F.count_distinct("event").alias("events"),
        F.count_distinct("city").alias("cities"), F.min(F.struct("year", "city"))["city"].alias("first_city"))
    return people.crossJoin(kinds).select(
        F.coalesce("entries", F.lit(0)).alias("entries"), "nocs", "sports", "events", "cities", "athletes", "women", "men", "medallists",
        "first_city", "most_entries_id", "most_medals_id")


# --- the same results in SQL, run by the tests in DuckDB -----------------------

_A = "WITH a AS (SELECT DISTINCT * FROM athletes) "

ATHLETES_DEDUPE_SQL = "SELECT DISTINCT * FROM athletes"
MEDALS_BY_REGION_SQL = _A + """
SELECT r.region, count(*) FILTER (WHERE medal = 'Gold') AS gold,
       count(*) FILTER (WHERE medal = 'Silver') AS silver,
       count(*) FILTER (WHERE medal = 'Bronze') AS bronze, count(medal) AS total
FROM a LEFT JOIN noc_regions r USING (noc) GROUP BY r.region"""
MEDALS_PER_ATHLETE_SQL = _A + """
SELECT noc, count(DISTINCT athlete_id) AS athletes, count(medal) AS medals,
       count(medal) / count(DISTINCT athlete_id) AS rate FROM a GROUP BY noc"""
TOP_GOLD_NOCS_SQL = _A + """
, g AS (SELECT noc, count(*) AS golds FROM a WHERE medal = 'Gold' GROUP BY noc)
SELECT noc, golds FROM g WHERE golds = (SELECT max(golds) FROM g)"""
MEDALS_BY_SEX_AND_YEAR_SQL = _A + """
SELECT year, count_if(sex = 'M') AS men, count_if(sex = 'F') AS women, count(*) AS total
FROM a WHERE medal IS NOT NULL GROUP BY year"""
NOC_CODE_RECONCILIATION_SQL = """
WITH u AS (SELECT noc, count(*) AS entries FROM athletes GROUP BY noc)
SELECT coalesce(u.noc, r.noc) AS noc, coalesce(u.entries, 0)::BIGINT AS entries,
       r.noc IS NOT NULL AS in_regions, r.region
FROM u FULL JOIN noc_regions r ON u.noc = r.noc"""
ATHLETE_AGE_BOX_STATS_SQL = _A + """
, q AS (SELECT sport, quantile_cont(age, 0.25) AS q1, quantile_cont(age, 0.5) AS median,
               quantile_cont(age, 0.75) AS q3 FROM a WHERE age IS NOT NULL GROUP BY sport),
f AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence FROM q)
SELECT f.sport, q1, median, q3, iqr, low_fence, high_fence,
       min(age) FILTER (WHERE age BETWEEN low_fence AND high_fence) AS low_whisker,
       max(age) FILTER (WHERE age BETWEEN low_fence AND high_fence) AS high_whisker,
       count_if(age < low_fence OR age > high_fence) AS outliers
FROM f JOIN a ON a.sport = f.sport AND a.age IS NOT NULL
GROUP BY ALL"""
SPORT_SEASON_CROSSTAB_SQL = _A + """
SELECT sport, count_if(season = 'Summer') AS summer, count_if(season = 'Winter') AS winter FROM a GROUP BY sport"""
ATHLETE_FIRST_GAMES_SQL = _A + """
, p AS (SELECT athlete_id, year, season, count(*) AS entries, min(name) AS name FROM a GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY athlete_id ORDER BY year,
              CASE season WHEN 'Winter' THEN 0 WHEN 'Summer' THEN 1 ELSE 2 END, season) AS rn FROM p)
SELECT athlete_id, name, year AS first_year, season AS first_season, entries FROM r WHERE rn = 1"""
ATHLETE_BODY_CORRELATION_SQL = _A + """
, pairs AS (SELECT * FROM (VALUES ('age','age'),('age','height'),('age','weight'),('height','age'),
             ('height','height'),('height','weight'),('weight','age'),('weight','height'),('weight','weight')) t(x, y)),
l AS (SELECT p.x, p.y,
        CASE p.x WHEN 'age' THEN age WHEN 'height' THEN height ELSE weight END AS xv,
        CASE p.y WHEN 'age' THEN age WHEN 'height' THEN height ELSE weight END AS yv
      FROM a CROSS JOIN pairs p)
SELECT x, y, count(*) FILTER (WHERE xv IS NOT NULL AND yv IS NOT NULL) AS n,
       CASE WHEN count(*) FILTER (WHERE xv IS NOT NULL AND yv IS NOT NULL) >= 2
             AND var_pop(xv) FILTER (WHERE yv IS NOT NULL) > 0 AND var_pop(yv) FILTER (WHERE xv IS NOT NULL) > 0
            THEN CASE WHEN x = y THEN 1.0 ELSE corr(yv, xv) END END AS r
FROM l GROUP BY x, y"""
SPORT_MEDAL_FLOW_EDGES_SQL = _A + """
, e AS (SELECT sport AS source, medal AS target, count(*) AS weight FROM a WHERE medal IS NOT NULL GROUP BY ALL),
n AS (SELECT name, (dense_rank() OVER (ORDER BY name) - 1)::INT AS id
      FROM (SELECT source AS name FROM e UNION SELECT target FROM e))
SELECT source, target, weight, s.id AS source_id, t.id AS target_id
FROM e JOIN n s ON s.name = e.source JOIN n t ON t.name = e.target"""
ATHLETES_FILL_MISSING_SQL = """
SELECT athlete_id, games, event, coalesce(age, avg(age) OVER ()) AS age, coalesce(height, avg(height) OVER ()) AS height,
       coalesce(weight, avg(weight) OVER ()) AS weight, (age IS NULL)::INT + (height IS NULL)::INT + (weight IS NULL)::INT AS filled
FROM athletes"""
ATHLETES_MISSING_OVERLAP_SQL = " UNION ALL ".join(
    f"SELECT '{a}' AS first_column, '{b}' AS second_column, count(*) FILTER ({a} IS NULL AND {b} IS NULL) AS both, "
    f"count(*) FILTER ({a} IS NULL OR {b} IS NULL) AS either, count(*) FILTER (({a} IS NULL) <> ({b} IS NULL)) AS exactly_one FROM athletes"
    for a, b in (("age", "height"), ("age", "weight"), ("height", "weight")))
ATHLETES_OVERVIEW_SQL = """
WITH a AS (SELECT DISTINCT * FROM athletes), n AS (SELECT athlete_id, count(*) AS n, count(medal) AS medals FROM a GROUP BY 1)
SELECT count(*) AS entries, count(DISTINCT noc) AS nocs, count(DISTINCT sport) AS sports, count(DISTINCT event) AS events,
       count(DISTINCT city) AS cities, count(DISTINCT athlete_id) AS athletes, count(DISTINCT athlete_id) FILTER (sex = 'F') AS women,
       count(DISTINCT athlete_id) FILTER (sex = 'M') AS men, count(DISTINCT athlete_id) FILTER (medal IS NOT NULL) AS medallists,
       (SELECT city FROM a ORDER BY year, city LIMIT 1) AS first_city,
       (SELECT athlete_id FROM n ORDER BY n DESC, athlete_id LIMIT 1) AS most_entries_id,
       (SELECT athlete_id FROM n WHERE medals > 0 ORDER BY medals DESC, athlete_id LIMIT 1) AS most_medals_id
FROM a"""
