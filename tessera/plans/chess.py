"""Chess game exports: ingestion, outcome counts, player records and audits.

Game rows repeating a ``game_id`` are copies, so every job first keeps one row
per id. All counts are single hash aggregates with map-side combine; a player
who appears in a large share of games is pre-aggregated before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.dates import utc_date_from_millis
from tessera.functions.hashing import uniform
from tessera.functions.text import WORD_PATTERN
from tessera.operators.aggregate import counts_with_zero, exact_quantiles
from tessera.operators.cleaning import one_per_key
from tessera.session import scratch_path
from tessera.sources.tables import read_table

OUTCOMES = ("white", "black", "draw")
ENDINGS = ("mate", "resign", "outoftime", "draw")
SENTINEL_DURATIONS_MS = (0, 10_000_000)


def games(spark: SparkSession, base: str) -> DataFrame:
    """One row per game id."""
    return one_per_key(read_table(spark, base, "games"), ["game_id"])


def _norm(c: str):
    return F.lower(F.trim(F.col(c)))


def _epoch_ms_to_ts(c: str):
    return F.timestamp_micros(F.round(F.col(c) * 1000).cast("long"))


# --- ingestion -------------------------------------------------------------

def split_valid_games(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed, deduplicated valid games and the invalid rows with their raw values."""
    valid = (
        (F.length(F.trim(F.col("game_id"))) > 0)
        & (F.col("turns") >= 1)
        & _norm("victory_status").isin(*ENDINGS)
        & _norm("winner").isin(*OUTCOMES)
    )
    flagged = raw.withColumn("__ok", F.coalesce(valid, F.lit(False)))
    good = one_per_key(flagged.where("__ok"), ["game_id"]).select(
        "game_id",
        (_norm("rated") == "true").alias("rated"),
        _epoch_ms_to_ts("created_at").alias("created_at"),
        _epoch_ms_to_ts("last_move_at").alias("last_move_at"),
        F.col("turns").cast("int").alias("turns"),
        _norm("victory_status").alias("victory_status"),
        _norm("winner").alias("winner"),
        _norm("white_id").alias("white_id"),
        F.col("white_rating").cast("int").alias("white_rating"),
        _norm("black_id").alias("black_id"),
        F.col("black_rating").cast("int").alias("black_rating"),
        "moves", "opening_eco", "opening_name",
        F.col("opening_ply").cast("int").alias("opening_ply"),
    )
    bad = flagged.where(~F.col("__ok")).drop("__ok")
    return good, bad


def ingest_games(spark: SparkSession, base: str, out_dir: str) -> DataFrame:
    """Read game exports with their declared schema, validate, quarantine and write.

    Writes ``<out_dir>/games`` (typed) and ``<out_dir>/quarantine`` (raw rows)
    and returns the typed table as written.
    """
    schema = read_table(spark, base, "games").schema
    raw = spark.read.schema(schema).parquet(f"{base.rstrip('/')}/games.parquet")
    good, bad = split_valid_games(raw)
    good.write.mode("overwrite").parquet(f"{out_dir}/games")
    bad.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/games")


def games_ingest(spark: SparkSession, base: str) -> DataFrame:
    return ingest_games(spark, base, scratch_path(spark, "games-ingest"))


# --- counts ----------------------------------------------------------------

def winner_counts(spark: SparkSession, base: str) -> DataFrame:
    return games(spark, base).groupBy("winner").agg(F.count(F.lit(1)).alias("games"))


def ending_counts(spark: SparkSession, base: str) -> DataFrame:
    return games(spark, base).groupBy("victory_status").agg(F.count(F.lit(1)).alias("games"))


def close_rating_winners(spark: SparkSession, base: str, gap: int = 100) -> DataFrame:
    """Winner counts among games whose ratings differ by at most ``gap``; all three outcomes listed."""
    g = games(spark, base)
    kept = g.where(F.col("white_rating").isNotNull() & F.col("black_rating").isNotNull()
                   & (F.abs(F.col("white_rating") - F.col("black_rating")) <= gap))
    counts = kept.groupBy("winner").agg(F.count(F.lit(1)).alias("games"))
    return counts_with_zero(counts, "winner", OUTCOMES, "games")


def opening_record(spark: SparkSession, base: str) -> DataFrame:
    g = games(spark, base)
    w = F.col("winner")
    return g.groupBy("opening_name").agg(
        F.count_if(w == "white").alias("white_wins"),
        F.count_if(w == "black").alias("black_wins"),
        F.count_if(w == "draw").alias("draws"),
        F.count(F.lit(1)).alias("games"),
    )


def _players_long(g: DataFrame) -> DataFrame:
    """Each game as two appearances: (player, colour, opponent rating, winner)."""
    sides = F.array(
        F.struct(_norm("white_id").alias("player"), F.lit("white").alias("colour"),
                 F.col("black_rating").alias("opp_rating")),
        F.struct(_norm("black_id").alias("player"), F.lit("black").alias("colour"),
                 F.col("white_rating").alias("opp_rating")),
    )
    return (g.select("game_id", "winner", "created_at", F.explode(sides).alias("s"))
            .select("game_id", "winner", "created_at", "s.*")
            .where(F.col("player").isNotNull() & (F.col("player") != "")))


def player_record(spark: SparkSession, base: str) -> DataFrame:
    """Games, wins, losses, draws and mean opponent rating per player, both colours pooled."""
    a = _players_long(games(spark, base))
    other = F.when(F.col("colour") == "white", "black").otherwise("white")
    return a.groupBy("player").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(F.col("winner") == F.col("colour")).alias("wins"),
        F.count_if(F.col("winner") == other).alias("losses"),
        F.count_if(F.col("winner") == "draw").alias("draws"),
        F.avg(F.col("opp_rating").cast("double")).alias("avg_opponent_rating"),
    )


def distinct_players_openings(spark: SparkSession, base: str) -> DataFrame:
    raw = read_table(spark, base, "games")
    names = raw.select(F.explode(F.array(_norm("white_id"), _norm("black_id"))).alias("p"))
    players = names.where(F.col("p").isNotNull() & (F.col("p") != "")).agg(
        F.count_distinct("p").alias("players"))
    op = _norm("opening_name")
    openings = raw.where(op.isNotNull() & (op != "")).agg(F.count_distinct(op).alias("openings"))
    return players.crossJoin(openings)


def move_count_audit(spark: SparkSession, base: str) -> DataFrame:
    g = games(spark, base)
    listed = F.size(F.regexp_extract_all(F.col("moves"), F.lit(WORD_PATTERN), 0))
    match = F.coalesce(F.col("turns") == listed, F.lit(False))
    return g.agg(F.count(F.lit(1)).alias("total"), F.count_if(match).alias("matching")).select(
        "total", "matching", (F.col("total") - F.col("matching")).alias("mismatching"))


def game_report(spark: SparkSession, base: str) -> DataFrame:
    """Median duration (sentinels excluded), rated share, turn range and checks in mates."""
    g = games(spark, base)
    dur = F.col("last_move_at") - F.col("created_at")
    minutes = g.where(~dur.isin(*SENTINEL_DURATIONS_MS)).select((dur / 60000.0).alias("minutes"))
    median = exact_quantiles(minutes, "minutes", [0.5], None, ["median_minutes"])
    mate = _norm("victory_status") == "mate"
    checks = F.when(mate, F.length("moves") - F.length(F.replace(F.col("moves"), F.lit("+"), F.lit(""))))
    stats = g.agg(
        (100.0 * F.count_if(_norm("rated") == "true") / F.count(F.lit(1))).alias("rated_pct"),
        F.min("turns").cast("int").alias("min_turns"),
        F.max("turns").cast("int").alias("max_turns"),
        F.avg("turns").alias("avg_turns"),
        F.min(checks).cast("int").alias("min_checks"),
        F.max(checks).cast("int").alias("max_checks"),
        F.avg(checks).alias("avg_checks"),
    )
    median = median.unionByName(g.sparkSession.createDataFrame([], "median_minutes double")).agg(
        F.max("median_minutes").alias("median_minutes"))
    return median.crossJoin(stats)


def games_by_month(spark: SparkSession, base: str) -> DataFrame:
    """Games, rated games and mates per UTC month of creation, months without games as 0."""
    g = games(spark, base).where(F.col("created_at").isNotNull())
    g = g.withColumn("month_end", F.last_day(utc_date_from_millis("created_at")))
    counts = g.groupBy("month_end").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(_norm("rated") == "true").alias("rated_games"),
        F.count_if(F.col("victory_status") == "mate").alias("mates"),
    )
    span = counts.agg(F.min("month_end").alias("lo"), F.max("month_end").alias("hi"))
    months = span.select(F.explode(F.sequence(F.trunc("lo", "month"), F.trunc("hi", "month"),
                                              F.expr("interval 1 month"))).alias("m")) \
        .select(F.last_day("m").alias("month_end"))
    return months.join(counts, "month_end", "left").select(
        "month_end", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                       for c in ("games", "rated_games", "mates")])


def player_count_approx(spark: SparkSession, base: str, rsd: float = 0.01, exact_below: int = 1000) -> DataFrame:
    """Distinct players per UTC month by HyperLogLog++, exact for small months.

    Months whose estimate is below ``exact_below`` are recounted exactly; only
    their rows take part in that second, small distinct aggregate.
    """
    raw = read_table(spark, base, "games")
    month = F.trunc(utc_date_from_millis("created_at"), "month")
    pm = (raw.where(F.col("created_at").isNotNull())
          .select(month.alias("month"), F.explode(F.array(_norm("white_id"), _norm("black_id"))).alias("p"))
          .where(F.col("p").isNotNull() & (F.col("p") != "")))
    approx = pm.groupBy("month").agg(F.approx_count_distinct("p", rsd).alias("approx"))
    small = approx.where(F.col("approx") < exact_below).select("month")
    exact = pm.join(small, "month", "left_semi").groupBy("month").agg(F.count_distinct("p").alias("exact"))
    return approx.join(exact, "month", "left").select(
        "month", F.coalesce(F.col("exact"), F.col("approx")).cast("long").alias("players"))


def sample_per_status(spark: SparkSession, base: str, n: int = 50, seed: int = 42, salts: int = 64) -> DataFrame:
    """Exactly min(n, count) distinct games per ending, chosen by a seeded hash.

    A salted first pass keeps at most n rows per (status, salt), so the final
    per-status ranking sees at most n * salts rows even when one status holds
    most games.
    """
    g = games(spark, base).select("game_id", "victory_status", "winner", "turns", "white_id", "black_id")
    g = g.withColumn("__h", uniform(seed, "game_id"))
    g = g.withColumn("__salt", F.pmod(F.xxhash64("game_id"), F.lit(salts)))
    w1 = Window.partitionBy("victory_status", "__salt").orderBy("__h", "game_id")
    pre = g.withColumn("__r", F.row_number().over(w1)).where(F.col("__r") <= n)
    w2 = Window.partitionBy("victory_status").orderBy("__h", "game_id")
    return (pre.withColumn("__r", F.row_number().over(w2)).where(F.col("__r") <= n)
            .drop("__h", "__salt", "__r"))


# --- the same results in SQL, run by the tests in DuckDB -----------------------

_G = "WITH g AS (SELECT DISTINCT * FROM games) "

WINNER_COUNTS_SQL = _G + "SELECT winner, count(*) AS games FROM g GROUP BY winner"
ENDING_COUNTS_SQL = _G + "SELECT victory_status, count(*) AS games FROM g GROUP BY victory_status"
CLOSE_RATING_WINNERS_SQL = _G + """
, k AS (SELECT winner, count(*) AS games FROM g
        WHERE white_rating IS NOT NULL AND black_rating IS NOT NULL
          AND abs(white_rating - black_rating) <= 100 GROUP BY winner)
SELECT coalesce(b.winner, k.winner) AS winner, coalesce(k.games, 0)::BIGINT AS games
FROM (VALUES ('white'), ('black'), ('draw')) b(winner) FULL JOIN k ON b.winner = k.winner"""
OPENING_RECORD_SQL = _G + """
SELECT opening_name, count_if(winner = 'white') AS white_wins, count_if(winner = 'black') AS black_wins,
       count_if(winner = 'draw') AS draws, count(*) AS games FROM g GROUP BY opening_name"""
PLAYER_RECORD_SQL = _G + """
, a AS (
  SELECT lower(trim(white_id)) AS player, 'white' AS colour, black_rating AS opp, winner FROM g
  UNION ALL
  SELECT lower(trim(black_id)), 'black', white_rating, winner FROM g)
SELECT player, count(*) AS games, count_if(winner = colour) AS wins,
       count_if(winner = CASE WHEN colour = 'white' THEN 'black' ELSE 'white' END) AS losses,
       count_if(winner = 'draw') AS draws, avg(opp::DOUBLE) AS avg_opponent_rating
FROM a WHERE player IS NOT NULL AND player <> '' GROUP BY player"""
DISTINCT_PLAYERS_OPENINGS_SQL = """
SELECT (SELECT count(DISTINCT p) FROM (SELECT lower(trim(white_id)) AS p FROM games
                                       UNION ALL SELECT lower(trim(black_id)) FROM games) WHERE p <> '') AS players,
       (SELECT count(DISTINCT lower(trim(opening_name))) FROM games
         WHERE lower(trim(opening_name)) <> '') AS openings"""
MOVE_COUNT_AUDIT_SQL = _G + """
SELECT count(*) AS total,
       count_if(coalesce(turns = len(regexp_extract_all(moves, '[^\\t\\n\\x0B\\f\\r ]+')), false)) AS matching,
       count(*) - count_if(coalesce(turns = len(regexp_extract_all(moves, '[^\\t\\n\\x0B\\f\\r ]+')), false))
         AS mismatching
FROM g"""
GAME_REPORT_SQL = _G + """
SELECT (SELECT median((last_move_at - created_at) / 60000.0) FROM g
         WHERE (last_move_at - created_at) NOT IN (0, 10000000)) AS median_minutes,
       100.0 * count_if(lower(trim(rated)) = 'true') / count(*) AS rated_pct,
       min(turns)::INT AS min_turns, max(turns)::INT AS max_turns, avg(turns) AS avg_turns,
       min(CASE WHEN lower(trim(victory_status)) = 'mate'
                THEN length(moves) - length(replace(moves, '+', '')) END)::INT AS min_checks,
       max(CASE WHEN lower(trim(victory_status)) = 'mate'
                THEN length(moves) - length(replace(moves, '+', '')) END)::INT AS max_checks,
       avg(CASE WHEN lower(trim(victory_status)) = 'mate'
                THEN length(moves) - length(replace(moves, '+', '')) END) AS avg_checks
FROM g"""
GAMES_BY_MONTH_SQL = _G + """
, c AS (SELECT last_day(make_date(1970, 1, 1) + CAST(floor(created_at / 86400000) AS INTEGER)) AS month_end,
               count(*) AS games, count_if(lower(trim(rated)) = 'true') AS rated_games,
               count_if(victory_status = 'mate') AS mates
        FROM g WHERE created_at IS NOT NULL GROUP BY 1),
m AS (SELECT last_day(CAST(d AS DATE)) AS month_end
      FROM (SELECT unnest(generate_series(date_trunc('month', min(month_end)), date_trunc('month', max(month_end)),
                                          INTERVAL 1 MONTH)) AS d FROM c))
SELECT m.month_end, coalesce(games, 0)::BIGINT AS games, coalesce(rated_games, 0)::BIGINT AS rated_games,
       coalesce(mates, 0)::BIGINT AS mates
FROM m LEFT JOIN c USING (month_end)"""
GAMES_INGEST_SQL = """
SELECT DISTINCT game_id, lower(trim(rated)) = 'true' AS rated,
       make_timestamp(CAST(round(created_at * 1000) AS BIGINT)) AS created_at,
       make_timestamp(CAST(round(last_move_at * 1000) AS BIGINT)) AS last_move_at,
       turns, lower(trim(victory_status)) AS victory_status, lower(trim(winner)) AS winner,
       lower(trim(white_id)) AS white_id, white_rating, lower(trim(black_id)) AS black_id, black_rating,
       moves, opening_eco, opening_name, opening_ply
FROM games
WHERE length(trim(game_id)) > 0 AND turns >= 1
  AND lower(trim(victory_status)) IN ('mate', 'resign', 'outoftime', 'draw')
  AND lower(trim(winner)) IN ('white', 'black', 'draw')"""
