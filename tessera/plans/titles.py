"""Film and series catalogue: cleaning, profiling and counts over delimited lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.aggregate import ties_for_max
from tessera.operators.cleaning import null_profile
from tessera.session import scratch_path
from tessera.sources.files import read_delimited, write_delimited
from tessera.sources.tables import read_table

FILL_UNKNOWN = ("director", "cast", "country", "rating", "duration")
DATE_FORMAT = "MMMM d, yyyy"


def titles(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "titles")


def _digits_int(c):
    return F.when(F.col(c).rlike("^[0-9]+$"), F.col(c).try_cast("int"))


def added_date(df: DataFrame):
    """date_added trimmed and parsed as 'Month d, yyyy'; NULL falls back to 1 January of release_year."""
    text = F.coalesce(F.col("date_added"), F.concat(F.lit("January 1, "), F.col("release_year")))
    return F.try_to_date(F.trim(text), DATE_FORMAT)


def clean_titles(df: DataFrame) -> DataFrame:
    return df.select(
        F.regexp_replace("show_id", "^s", "").try_cast("bigint").alias("show_num"),
        "type", "title",
        *[F.coalesce(F.col(c), F.lit("unknown")).alias(c) for c in FILL_UNKNOWN[:3]],
        added_date(df).alias("date_added"),
        _digits_int("release_year").alias("release_year"),
        *[F.coalesce(F.col(c), F.lit("unknown")).alias(c) for c in FILL_UNKNOWN[3:]],
        "listed_in", "description",
    )


def clean_catalogue(spark: SparkSession, base: str, out_dir: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Write the cleaned catalogue; return it as stored, and its missing values per column, which are written too."""
    out_dir = out_dir or scratch_path(spark, "titles-clean")
    clean_titles(titles(spark, base)).write.mode("overwrite").parquet(out_dir)
    stored = spark.read.parquet(out_dir)
    null_profile(stored).write.mode("overwrite").parquet(f"{out_dir}-missing")
    return stored, spark.read.parquet(f"{out_dir}-missing")


def titles_clean(spark: SparkSession, base: str) -> DataFrame:
    return clean_catalogue(spark, base)[0]


def null_profile_raw(spark: SparkSession, base: str) -> DataFrame:
    return null_profile(titles(spark, base))


def type_counts(spark: SparkSession, base: str) -> DataFrame:
    return titles(spark, base).groupBy("type").agg(F.count(F.lit(1)).alias("titles"))


def distinct_ratings(spark: SparkSession, base: str) -> DataFrame:
    return titles(spark, base).agg(F.count_distinct("rating").alias("ratings"))


def movies_per_year(spark: SparkSession, base: str) -> DataFrame:
    t = titles(spark, base).where((F.col("type") == "Movie") & F.col("release_year").rlike("^[0-9]+$"))
    return t.groupBy(F.col("release_year").try_cast("int").alias("release_year")).agg(
        F.count(F.lit(1)).alias("films"))


def long_running(spark: SparkSession, base: str) -> DataFrame:
    d = F.col("duration")
    seasons = F.when(d.rlike("^[0-9]+ Seasons?$"), F.regexp_extract(d, "^([0-9]+)", 1).try_cast("int"))
    minutes = F.when(d.rlike("^[0-9]+ min$"), F.regexp_extract(d, "^([0-9]+)", 1).try_cast("int"))
    return titles(spark, base).agg(
        F.count_if((F.col("type") == "TV Show") & (seasons > 5)).alias("long_series"),
        F.count_if((F.col("type") == "Movie") & (minutes > 120)).alias("long_films"))


def longest_description(spark: SparkSession, base: str) -> DataFrame:
    films = (titles(spark, base).where((F.col("type") == "Movie") & F.col("description").isNotNull())
             .select("show_id", "title", F.length("description").cast("int").alias("length")))
    return ties_for_max(films, "length")


def largest_cast(spark: SparkSession, base: str) -> DataFrame:
    series = titles(spark, base).where(F.col("type") == "TV Show").select(
        "show_id", "title",
        F.when(F.col("cast").isNull(), 0).otherwise(F.size(F.split("cast", ", "))).cast("int").alias("cast_size"))
    return ties_for_max(series, "cast_size")


def top_pg13_country(spark: SparkSession, base: str) -> DataFrame:
    kept = titles(spark, base).where(
        (F.col("type") == "Movie") & (F.col("rating") == "PG-13") & F.col("country").isNotNull()
        & ~F.col("country").contains(","))
    return ties_for_max(kept.groupBy("country").agg(F.count(F.lit(1)).alias("films")), "films")


def balanced_directors(spark: SparkSession, base: str) -> DataFrame:
    names = F.array_distinct(F.transform(F.split("director", ", "), lambda s: F.trim(s)))
    credits = (titles(spark, base).where(F.col("director").isNotNull())
               .select("type", F.explode(names).alias("director")))
    per = credits.groupBy("director").agg(
        F.count_if(F.col("type") == "Movie").alias("films"),
        F.count_if(F.col("type") == "TV Show").alias("series"))
    return per.where(F.col("films") == F.col("series"))


def genre_counts(spark: SparkSession, base: str) -> DataFrame:
    genres = F.array_distinct(F.filter(F.transform(F.split("listed_in", ","), lambda s: F.trim(s)),
                                       lambda s: s != ""))
    return (titles(spark, base).select("type", F.explode(genres).alias("genre"))
            .groupBy("genre", "type").agg(F.count(F.lit(1)).alias("titles")))


def added_per_month(spark: SparkSession, base: str) -> DataFrame:
    """Titles added per month and type over the full month range, 0 for empty months."""
    t = titles(spark, base)
    dated = t.select("type", F.last_day(added_date(t)).alias("month_end")).where(F.col("month_end").isNotNull())
    counts = dated.groupBy("type", "month_end").agg(F.count(F.lit(1)).alias("added"))
    span = counts.agg(F.min("month_end").alias("lo"), F.max("month_end").alias("hi"))
    months = span.select(F.explode(F.sequence(F.trunc("lo", "month"), F.trunc("hi", "month"),
                                              F.expr("interval 1 month"))).alias("m")) \
        .select(F.last_day("m").alias("month_end"))
    grid = counts.select("type").distinct().crossJoin(months)
    return grid.join(counts, ["type", "month_end"], "left").select(
        "type", "month_end", F.coalesce("added", F.lit(0)).cast("long").alias("added"))


def search(spark: SparkSession, base: str, term: str = "art") -> DataFrame:
    """Titles that hold ``term`` in their title, director, cast or description, in any case, and where it was found."""
    fields = ("title", "director", "cast", "description")
    hit = {f"in_{c}": F.coalesce(F.lower(c).contains(term.lower()), F.lit(False)) for c in fields}
    found = titles(spark, base).select("show_id", "title", *[column.alias(name) for name, column in hit.items()])
    return found.where(" or ".join(hit))


def csv_round_trip(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Exports the catalogue as CSV files with a header line, and returns what reading them gives."""
    rows, out_dir = titles(spark, base), out_dir or scratch_path(spark, "titles-csv")
    write_delimited(rows, out_dir)
    return read_delimited(spark, out_dir, ", ".join(f"`{c}` string" for c in rows.columns), line_breaks=True)


# --- the same results in SQL, run by the tests in DuckDB -----------------------

_ADDED = ("try_strptime(trim(coalesce(date_added, 'January 1, ' || release_year)), '%B %-d, %Y')::DATE")

TITLES_CLEAN_SQL = f"""
SELECT CAST(regexp_replace(show_id, '^s', '') AS BIGINT) AS show_num, type, title,
       coalesce(director, 'unknown') AS director, coalesce("cast", 'unknown') AS "cast",
       coalesce(country, 'unknown') AS country, {_ADDED} AS date_added,
       CASE WHEN regexp_full_match(release_year, '[0-9]+') THEN TRY_CAST(release_year AS INTEGER) END
         AS release_year,
       coalesce(rating, 'unknown') AS rating, coalesce(duration, 'unknown') AS duration, listed_in, description
FROM titles"""
TITLES_NULL_PROFILE_SQL = """
SELECT column_name, 'string' AS data_type, missing, (SELECT count(*) FROM titles) AS rows
FROM (UNPIVOT (SELECT count(*) - count(show_id) AS show_id, count(*) - count(type) AS type,
                      count(*) - count(title) AS title, count(*) - count(director) AS director,
                      count(*) - count("cast") AS "cast", count(*) - count(country) AS country,
                      count(*) - count(date_added) AS date_added, count(*) - count(release_year) AS release_year,
                      count(*) - count(rating) AS rating, count(*) - count(duration) AS duration,
                      count(*) - count(listed_in) AS listed_in, count(*) - count(description) AS description
               FROM titles) ON COLUMNS(*) INTO NAME column_name VALUE missing)"""
TITLES_TYPE_COUNTS_SQL = "SELECT type, count(*) AS titles FROM titles GROUP BY type"
TITLES_DISTINCT_RATINGS_SQL = "SELECT count(DISTINCT rating) AS ratings FROM titles"
TITLES_MOVIES_PER_YEAR_SQL = """
SELECT CAST(release_year AS INTEGER) AS release_year, count(*) AS films FROM titles
WHERE type = 'Movie' AND regexp_full_match(release_year, '[0-9]+') GROUP BY 1"""
TITLES_LONG_RUNNING_SQL = """
SELECT count_if(type = 'TV Show' AND regexp_full_match(duration, '[0-9]+ Seasons?')
                AND CAST(regexp_extract(duration, '^([0-9]+)', 1) AS BIGINT) > 5) AS long_series,
       count_if(type = 'Movie' AND regexp_full_match(duration, '[0-9]+ min')
                AND CAST(regexp_extract(duration, '^([0-9]+)', 1) AS BIGINT) > 120) AS long_films
FROM titles"""
TITLES_LONGEST_DESCRIPTION_SQL = """
WITH f AS (SELECT show_id, title, length(description)::INT AS length FROM titles
           WHERE type = 'Movie' AND description IS NOT NULL)
SELECT * FROM f WHERE length = (SELECT max(length) FROM f)"""
TITLES_LARGEST_CAST_SQL = """
WITH s AS (SELECT show_id, title, CASE WHEN "cast" IS NULL THEN 0 ELSE len(string_split("cast", ', ')) END::INT
                  AS cast_size FROM titles WHERE type = 'TV Show')
SELECT * FROM s WHERE cast_size = (SELECT max(cast_size) FROM s)"""
TITLES_TOP_PG13_COUNTRY_SQL = """
WITH c AS (SELECT country, count(*) AS films FROM titles
           WHERE type = 'Movie' AND rating = 'PG-13' AND country IS NOT NULL AND NOT contains(country, ',')
           GROUP BY country)
SELECT * FROM c WHERE films = (SELECT max(films) FROM c)"""
TITLES_BALANCED_DIRECTORS_SQL = """
WITH c AS (SELECT DISTINCT show_id, type, trim(unnest(string_split(director, ', '))) AS director
           FROM titles WHERE director IS NOT NULL),
p AS (SELECT director, count_if(type = 'Movie') AS films, count_if(type = 'TV Show') AS series
      FROM c GROUP BY director)
SELECT * FROM p WHERE films = series"""
TITLES_GENRE_COUNTS_SQL = """
WITH g AS (SELECT DISTINCT show_id, type, trim(unnest(string_split(listed_in, ','))) AS genre FROM titles)
SELECT genre, type, count(*) AS titles FROM g WHERE genre <> '' GROUP BY genre, type"""
TITLES_ADDED_PER_MONTH_SQL = f"""
WITH d AS (SELECT type, last_day({_ADDED}) AS month_end FROM titles),
c AS (SELECT type, month_end, count(*) AS added FROM d WHERE month_end IS NOT NULL GROUP BY ALL),
m AS (SELECT last_day(CAST(unnest(generate_series(date_trunc('month', min(month_end)),
                                                  date_trunc('month', max(month_end)), INTERVAL 1 MONTH)) AS DATE))
             AS month_end FROM c),
t AS (SELECT DISTINCT type FROM c)
SELECT t.type, m.month_end, coalesce(c.added, 0)::BIGINT AS added
FROM t CROSS JOIN m LEFT JOIN c ON c.type = t.type AND c.month_end = m.month_end"""
TITLES_SEARCH_SQL = """
SELECT * FROM (SELECT show_id, title, coalesce(contains(lower(title), 'art'), false) AS in_title,
                      coalesce(contains(lower(director), 'art'), false) AS in_director,
                      coalesce(contains(lower("cast"), 'art'), false) AS in_cast,
                      coalesce(contains(lower(description), 'art'), false) AS in_description FROM titles)
WHERE in_title OR in_director OR in_cast OR in_description"""
TITLES_CSV_ROUND_TRIP_SQL = "SELECT * FROM titles"
