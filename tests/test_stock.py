import random

from pyspark.sql import functions as F

from tessera.operators.stock import fulfil_orders


def by_hand(stock, orders):
    """Decides the orders one after another."""
    first = lambda v: (v is not None, v or 0)
    left, sold, counts, decided = {k: float(v or 0) for k, v in stock}, {k: 0.0 for k, _ in stock}, {k: [0, 0] for k, _ in stock}, []
    for item, day, number, wanted in sorted(orders, key=lambda o: (first(o[1]), first(o[2]), first(o[3]))):
        ok = item in left and wanted is not None and 0 <= wanted <= left[item]
        if ok:
            left[item] -= wanted
            sold[item] += wanted
        if item in left:
            counts[item][not ok] += 1
        decided.append((item, day, number, wanted, ok))
    return decided, {(k, sold[k], left[k], *counts[k]) for k in left}


def test_equals_deciding_one_by_one(spark):
    rng = random.Random(2)
    stock = [(i, rng.choice([0, 5, 40, 300, None])) for i in range(60)] + [(100, 2000), (101, 10**6)]
    orders = [(rng.randrange(70), rng.choice([None, *range(9)]), rng.randrange(4), rng.choice([0.0, 0.5, 1.0, 2.0, 7.0, 50.0, None])) for _ in range(4000)]
    orders += [(100, rng.randrange(99), rng.randrange(9), float(rng.randint(1, 50))) for _ in range(6000)]  # most orders are for one item
    orders += [(101, 1, 1, 3.0)] * 500 + [(100, 1, 1, 7.0)] * 50
    orders = [o for o in orders if o[3] is not None] + [(1, 1, 1, None), (None, 1, 1, 1.0), (1, 1, 1, -3.0)]
    decided, after = fulfil_orders(spark.createDataFrame(stock, "item int, stock int"),
                                   spark.createDataFrame(orders, "item int, day int, number int, wanted double").repartition(9),
                                   "item", ["day", "number", "wanted"], "wanted")
    rows, report = by_hand(stock, orders)
    order = lambda r: tuple((v is not None, v) for v in r)
    assert sorted((tuple(r) for r in decided.collect()), key=order) == sorted(rows, key=order)
    assert {tuple(r) for r in after.select("item", "sold", "left", "accepted", "refused").collect()} == report


def test_orders_that_cannot_be_met_are_dropped_before_the_shuffle(spark):
    stock = spark.createDataFrame([(1, 100)], "item int, stock int")
    orders = spark.range(100_000).select(F.lit(1).alias("item"), "id", (F.col("id") % 50 + 1).alias("wanted"))
    decided, after = fulfil_orders(stock, orders, "item", ["id"], "wanted")
    assert after.select("sold", "accepted", "refused").first() == (100.0, 18, 99_982)  # 1 to 13, then 1 to 3, then 1 and 2
    assert decided.where("accepted").agg(F.sum("wanted")).first()[0] == 100
    assert fulfil_orders(stock.limit(0), orders, "item", ["id"])[0].where("accepted").count() == 0
