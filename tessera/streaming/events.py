"""Event streams: enrichment against a static table and a time-bounded stream-stream join."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import scratch_path
from tessera.sources.tables import read_table, read_table_stream
from tessera.streaming.runner import run_append


def enrich_with_customers(events: DataFrame, customers: DataFrame) -> DataFrame:
    """Stream-static inner join of events to customers on user_id = c_custkey.

    The customer side is not hinted: the planner broadcasts it only when its
    measured size is under the broadcast threshold and shuffles both sides otherwise.
    """
    cust = customers.select(F.col("c_custkey").alias("user_id"), "c_name", "c_mktsegment")
    return events.join(cust, "user_id").select("event_id", "ts", "user_id", "event_type", "c_name", "c_mktsegment")


def events_enrich_stream(spark: SparkSession, base: str, run_dir: str | None = None) -> DataFrame:
    run_dir = run_dir or scratch_path(spark, "events-enrich")
    stream = read_table_stream(spark, base, "events")
    return run_append(enrich_with_customers(stream, read_table(spark, base, "customer")), run_dir)


def views_then_purchases(views: DataFrame, purchases: DataFrame, within: str = "1 hour",
                         lateness: str | None = None) -> DataFrame:
    """Each view paired with the same user's purchases at or after it and at most ``within`` later.

    With ``lateness``, both sides carry a watermark, so the join state for a view is dropped once no purchase inside
    its interval can still arrive. Without it every pair is found, in whatever order files arrive.
    """
    def timed(side: DataFrame, column: str) -> DataFrame:
        return side.withWatermark(column, lateness) if lateness else side

    v = timed(views.select(F.col("event_id").alias("view_id"), F.col("user_id").alias("v_user"),
                     F.col("ts").cast("timestamp").alias("v_ts")), "v_ts")
    p = timed(purchases.select(F.col("event_id").alias("purchase_id"), F.col("user_id").alias("p_user"),
                         F.col("ts").cast("timestamp").alias("p_ts")), "p_ts")
    cond = ((F.col("v_user") == F.col("p_user")) & (F.col("p_ts") >= F.col("v_ts"))
            & (F.col("p_ts") <= F.col("v_ts") + F.expr(f"interval {within}")))
    return v.join(p, cond, "inner").select(
        "view_id", "purchase_id", F.col("v_user").alias("user_id"),
        (F.unix_micros("p_ts") - F.unix_micros("v_ts")).cast("double").alias("__us")
    ).select("view_id", "purchase_id", "user_id", (F.col("__us") / 1e6).alias("gap_seconds"))


def events_view_purchase_join(spark: SparkSession, base: str, run_dir: str | None = None) -> DataFrame:
    run_dir = run_dir or scratch_path(spark, "view-purchase-join")
    views = read_table_stream(spark, base, "events").where(F.col("event_type") == "view")
    purchases = read_table_stream(spark, base, "events").where(F.col("event_type") == "purchase")
    return run_append(views_then_purchases(views, purchases), run_dir)


EVENTS_ENRICH_STREAM_SQL = """
SELECT event_id, ts, user_id, event_type, c_name, c_mktsegment
FROM events JOIN customer ON c_custkey = user_id"""
EVENTS_VIEW_PURCHASE_JOIN_SQL = """
SELECT v.event_id AS view_id, p.event_id AS purchase_id, v.user_id,
       epoch_us(p.ts - v.ts) / 1e6 AS gap_seconds
FROM events v JOIN events p ON v.user_id = p.user_id AND p.ts >= v.ts AND p.ts <= v.ts + INTERVAL 1 HOUR
WHERE v.event_type = 'view' AND p.event_type = 'purchase'"""
