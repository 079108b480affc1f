"""Order and HR tables: customer recency-frequency-monetary figures and anonymised staff lists."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.cleaning import permute_column
from tessera.operators.relational import attach_child_counts, semi_join
from tessera.operators.vectors import lloyd, nearest_centres
from tessera.session import cut_lineage, scratch_path, with_report
from tessera.sources.tables import read_table


def customer_rfm(spark: SparkSession, base: str, as_of: str = "2001-08-02") -> DataFrame:
    """Purchases, total spend and days since the latest order per ordering customer."""
    return rfm(read_table(spark, base, "orders"), as_of)


def rfm(orders: DataFrame, as_of: str) -> DataFrame:
    return orders.groupBy("o_custkey").agg(
        F.count(F.lit(1)).alias("purchases"), F.sum("o_totalprice").alias("spend"),
        F.datediff(F.lit(as_of).cast("date"), F.max(F.to_date("o_orderdate"))).cast("int").alias("recency_days"))


def employee_name_permute(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    """Employees with family names moved between rows by a seeded permutation."""
    return permute_column(read_table(spark, base, "employees"), "family_name", "employee_id", seed)


def parts_ordered_by_nation(spark: SparkSession, base: str, nation: str = "NATION_7") -> DataFrame:
    """How often and in what quantities customers of one nation ordered each part.

    Keys of the nation's customers and orders filter the next larger table in turn.
    """
    home = read_table(spark, base, "nation").where(F.col("n_name") == nation).select(F.col("n_nationkey").alias("c_nationkey"))
    buyers = semi_join(read_table(spark, base, "customer"), home, ["c_nationkey"]).select(F.col("c_custkey").alias("o_custkey"))
    orders = semi_join(read_table(spark, base, "orders"), buyers, ["o_custkey"]).select(F.col("o_orderkey").alias("l_orderkey"))
    lines = read_table(spark, base, "lineitem").where("l_partkey is not null").select("l_orderkey", "l_partkey", "l_quantity")
    return semi_join(lines, orders, ["l_orderkey"]).groupBy("l_partkey").agg(
        F.count("*").alias("order_lines"), F.max("l_quantity").alias("max_quantity"), F.avg("l_quantity").alias("mean_quantity"))


def customer_event_counts(spark: SparkSession, base: str) -> DataFrame:
    """Each customer with the number of their events of each type; no event of a type gives no number."""
    names = {"click": "clicks", "error": "errors", "purchase": "purchases", "signup": "signups", "view": "views"}
    events = read_table(spark, base, "events").select(F.col("user_id").alias("c_custkey"), "event_type")
    customers = read_table(spark, base, "customer").select("c_custkey", "c_name")
    return attach_child_counts(customers, events, "c_custkey", "event_type", list(names)).withColumnsRenamed(names)


def customer_segments(spark: SparkSession, base: str, k: int = 3, as_of: str = "2001-08-02", tried: range = range(2, 7)) -> DataFrame:
    """Groups customers by how often, how much and how recently they bought.

    Numbers are standardised and clustered by k-means. Written as reports: each cluster's size and means, and the inertia
    for several numbers of clusters.
    """
    numbers = ["purchases", "spend", "recency_days"]
    orders = read_table(spark, base, "orders").where("o_custkey is not null and o_totalprice is not null and o_orderdate is not null")
    rows = cut_lineage(rfm(orders, as_of))
    about = rows.agg(*[f(c).alias(f"{name}_{c}") for c in numbers for name, f in (("mean", F.avg), ("dev", F.stddev_pop))]).first()
    scaled = [(F.col(c) - about[f"mean_{c}"]) / about[f"dev_{c}"] if about[f"dev_{c}"] else F.lit(0.0) for c in numbers]
    rows = rows.withColumn("point", F.array(*scaled))

    start = lambda count: np.array([r["point"] for r in rows.orderBy(F.xxhash64("o_custkey"), "o_custkey").limit(count).collect()]).reshape(-1, 3)
    fits = {count: lloyd(rows, "point", start(count), reseed=True)[0] for count in sorted({k, *tried})} if about["mean_spend"] is not None else {}
    centres = fits.get(k, np.zeros((1, 3)))
    names = read_table(spark, base, "customer").join(
        read_table(spark, base, "nation"), F.col("c_nationkey") == F.col("n_nationkey")).select(F.col("c_custkey").alias("o_custkey"), F.col("n_name").alias("origin"))
    found = rows.withColumn("near", nearest_centres("point", centres)).join(names, "o_custkey", "left").select(
        "o_custkey", "origin", *numbers, "near.cluster", "near.distance")

    folder = scratch_path(spark, "segments")
    inertia = [rows.select(F.lit(count).alias("k"), nearest_centres("point", c)["distance"].alias("d")).groupBy("k").agg(F.sum(F.col("d") ** 2).alias("inertia"))
               for count, c in fits.items()]
    if inertia:
        reduce(DataFrame.unionByName, inertia).write.parquet(f"{folder}/inertia")
    return with_report(found, lambda rows: rows.groupBy("cluster").agg(F.count("*").alias("customers"), *[F.avg(c).alias(c) for c in numbers]), folder)


CUSTOMER_RFM_SQL = """
SELECT o_custkey, count(*) AS purchases, sum(o_totalprice) AS spend,
       (DATE '2001-08-02' - max(o_orderdate)::DATE)::INT AS recency_days
FROM orders GROUP BY o_custkey"""
PARTS_ORDERED_BY_NATION_SQL = """
SELECT l_partkey, count(*) AS order_lines, max(l_quantity) AS max_quantity, avg(l_quantity) AS mean_quantity FROM lineitem
WHERE l_partkey IS NOT NULL AND l_orderkey IN (SELECT o_orderkey FROM orders WHERE o_custkey IN (
  SELECT c_custkey FROM customer WHERE c_nationkey IN (SELECT n_nationkey FROM nation WHERE n_name = 'NATION_7')))
GROUP BY l_partkey"""
CUSTOMER_EVENT_COUNTS_SQL = """
WITH e AS (SELECT user_id, event_type, count(*) AS n FROM events GROUP BY ALL)
SELECT c_custkey, c_name, max(n) FILTER (event_type = 'click') AS clicks, max(n) FILTER (event_type = 'error') AS errors,
       max(n) FILTER (event_type = 'purchase') AS purchases, max(n) FILTER (event_type = 'signup') AS signups,
       max(n) FILTER (event_type = 'view') AS views
FROM customer LEFT JOIN e ON c_custkey = user_id GROUP BY c_custkey, c_name"""
