"""Small made-up inputs for the general operators, checked against hand-computed answers."""

import math

import pytest
from pyspark.sql import functions as F

from tessera.operators.stock import fulfil_orders
from tessera.operators import documents as D
from tessera.operators import features as X
from tessera.operators import relational as R
from tessera.operators.aggregate import exact_quantiles


@pytest.fixture(scope="module")
def people(spark):
    rows = [(1, "ann", "A", 10.0, "x"), (2, "bob", "B", None, "y"), (3, "cy", "A", 30.0, None),
            (4, "dee", "B", 40.0, "x"), (5, "eve", "A", 10.0, "x"), (5, "eve", "A", 10.0, "x")]
    return spark.createDataFrame(rows, "id long, name string, grp string, v double, tag string")


def test_projection_filters_and_casts(spark, people):
    assert R.project(people, ["id", "name"], rename={"name": "who"}).columns == ["id", "who"]
    assert R.select_by_type(people, ["number"]).columns == ["id", "v"]
    assert R.filter_text(people, "name", "E", ignore_case=True).count() == 3
    assert R.filter_text(people, "name", "^[ab]", mode="regex", negate=True).count() == 4
    t = spark.createDataFrame([("1.0", "1.05"), ("x", "1"), ("3", "5")], "a string, b string")
    assert R.filter_close(t, "a", "b", 0.1).count() == 1
    c = R.cast_columns(spark.createDataFrame([("2.5", True), ("bad", False)], "a string, b boolean"),
                       {"a": "int", "b": "int"}).collect()
    assert [tuple(r) for r in c] == [(2, 1), (None, 0)]
    rec = R.recode(people, ["tag"], {"x": "ex"}, unmatched="null").select("tag").collect()
    assert sorted([r[0] for r in rec], key=str) == [None, None, "ex", "ex", "ex", "ex"]


def test_sampling_exact_counts(spark):
    df = spark.range(1000).select(F.col("id"), (F.col("id") % 3).alias("g"))
    s = R.sample_rows(df, 10, "id", by=["g"])
    assert sorted(r["count"] for r in s.groupBy("g").count().collect()) == [10, 10, 10]
    assert R.sample_rows(df, 10, "id").count() == 10


def test_joins(spark, people):
    other = spark.createDataFrame([(1, "n1"), (9, "n9")], "id long, name string")
    j = R.inner_join(people, other, ["id"])
    assert "name_x" in j.columns and "name_y" in j.columns and j.count() == 1
    assert R.outer_join(people, other, ["id"]).where("id = 9").count() == 1
    assert R.semi_join(people, other, ["id"]).count() == 1
    assert R.anti_join(people, other, ["id"]).count() == 5
    a = spark.createDataFrame([(3,), (1,), (2,)], "x long")
    b = spark.createDataFrame([("c",), ("a",), ("b",)], "y string")
    pairs = sorted(map(tuple, R.align_by_position(a, b, [F.col("x")], [F.col("y")]).collect()))
    assert pairs == [(1, "a"), (2, "b"), (3, "c")]
    kids = spark.createDataFrame([(1, "L"), (1, "R"), (1, "L")], "id long, side string")
    got = R.attach_child_counts(people.dropDuplicates(["id"]), kids, "id", "side", ["L", "R"])
    assert got.where("id = 1").select("L", "R").first() == (2, 1)
    assert got.where("id = 2").select("L").first()[0] is None


def test_groupings(spark, people):
    assert {r["grp"]: round(r["share"], 4) for r in R.shares(people, "grp").collect()} == {"A": 0.6667, "B": 0.3333}
    assert [r["v"] for r in R.modes(people, "v").collect()] == [10.0]
    assert R.cardinality(people, ["grp", "tag"]).first() == (2, 2)
    assert R.distinct_across(people, ["name", "tag"]).first()[0] == 7
    ct = {r["grp"]: (r["x"], r["y"]) for r in R.crosstab(people, "grp", "tag", ["x", "y"]).collect()}
    assert ct == {"A": (3, 0), "B": (1, 1)}
    w = spark.createDataFrame([(1, 5.0, None), (2, None, 3.0)], "id long, y2020 double, y2021 double")
    assert R.wide_to_long(w, ["id"], ["y2020", "y2021"]).count() == 2
    d = {r["column_name"]: r for r in R.describe(people, ["v"]).collect()}
    assert d["v"]["count"] == 5 and d["v"]["p50"] == 10.0
    dist = {r["rows_per_entity"]: r["entities"] for r in R.activity_distribution(people, "name").collect()}
    assert dist == {1: 4, 2: 1}
    edges = R.flow_edges(people, "grp", "tag").collect()
    assert sum(r["weight"] for r in edges) == 5
    o = R.outlier_counts(spark.createDataFrame([(float(x),) for x in [1, 2, 3, 4, 100]], "a double"), ["a"])
    assert o.first()["outliers"] == 1
    bal = R.balanced_members(spark.createDataFrame([("p, q", "M"), ("q", "S"), ("p", "S"), ("r", "M")],
                                                   "names string, kind string"), "names", "kind", "M", "S")
    assert sorted(r["member"] for r in bal.collect()) == ["p", "q"]


def test_orderings_and_sets(spark, people):
    assert sorted(r["id"] for r in R.rows_at_extreme(people, "v", "min").collect()) == [1, 5, 5]
    top = R.top_per_group(people.dropDuplicates(), ["grp"], [F.col("v").desc_nulls_last(), F.col("id")], 1)
    assert sorted((r["grp"], r["id"]) for r in top.collect()) == [("A", 3), ("B", 4)]
    pos = R.with_position(people, [F.col("id"), F.col("name")]).select("position").collect()
    assert sorted(r[0] for r in pos) == list(range(6))
    assert [r["id"] for r in R.page(people, [F.col("id")], 1, 2).collect()] == [2, 3]
    assert R.top_groups(people, ["grp"], F.count(F.lit(1)), "n").first()["grp"] == "A"
    sh = R.shuffle_rows(people.dropDuplicates(), "id").collect()
    assert sorted(r["position"] for r in sh) == list(range(5))
    a = spark.createDataFrame([("x",), ("y",)], "w string")
    b = spark.createDataFrame([("y",), ("z",)], "w string")
    assert R.compare_sets(a, b, "union").count() == 3
    assert R.compare_sets(a, b, "intersection").count() == 1
    assert R.compare_sets(a, b, "difference").first()[0] == "x"
    assert R.stack([a, b.withColumn("extra", F.lit(1))], "origin", ["a", "b"]).count() == 4


def test_documents(spark):
    # made-up inspection documents for the test
    docs = spark.createDataFrame(
        [(1, [(25, "A"), (5, "B")]), (2, [(15, "A")]), (3, [])],
        "id long, g array<struct<score:int,grade:string>>")
    assert D.array_match(docs, "g", [lambda x: x["score"] > 20, lambda x: x["score"] < 10]).count() == 1
    assert D.array_match(docs, "g", [lambda x: x["score"] > 20, lambda x: x["score"] < 10], True).count() == 0
    top = D.top_by_array_mean(docs, "g", "score", "id", 1).first()
    assert top["id"] == 1 and top["mean"] == 15.0
    assert D.unwind_count(docs, "g", lambda e: e["grade"] == "A", ["id"], 1).count() == 2
    upd = D.update_elements(docs, "g", lambda x: x["score"] < 10, "grade", F.lit("Z")).where("id = 1").first()
    assert [e["grade"] for e in upd["g"]] == ["A", "Z"]
    base = spark.createDataFrame([(1, 5), (2, 5), (3, 7)], "k long, n int")
    once = D.update_where(base, F.col("n") == 5, inc={"n": 1}, first_by=[F.col("k")])
    assert sorted(map(tuple, once.collect())) == [(1, 6), (2, 5), (3, 7)]
    assert D.delete_where(base, F.col("n") == 5).count() == 1
    kv = spark.createDataFrame([("{a}x", "1"), ("{a}y", "2"), ("{b}x", "3")], "key string, value string")
    rec = {r["tag"]: (r["x"], r["y"]) for r in D.records_from_keys(kv, "key", "value").collect()}
    assert rec == {"a": ("1", "2"), "b": ("3", None)}
    stock = spark.createDataFrame([("p", 2)], "item string, stock int")
    orders = spark.createDataFrame([(1, "p"), (2, "p"), (3, "p")], "oid long, item string")
    decided, left = fulfil_orders(stock, orders, "item", ["oid"])
    assert sorted(r["oid"] for r in decided.where("accepted").collect()) == [1, 2]
    assert left.first()["left"] == 0


def test_values_and_geometry(spark):
    t = spark.createDataFrame([("$1,200 USD", "a-b-c", "1 2  3", "2020-01-05")],
                              "p string, s string, px string, d string")
    r = t.select(D.number_from_text("p").alias("n"), D.parse_pixels("px").alias("px")).first()
    assert r["n"] == 1200.0 and list(r["px"]) == [1, 2, 3]
    assert D.split_to_columns(t, "s", "-", ["a", "b", "c"]).select("c").first()[0] == "c"
    ts = t.select(D.parse_datetime("d", ["dd/MM/yyyy", "yyyy-MM-dd"]).alias("ts"))
    parts = D.calendar_parts(ts, "ts").first()
    assert (parts["year"], parts["month"], parts["weekday"]) == (2020, 1, "Sunday")
    a = spark.createDataFrame([(0, 0, 1.0), (0, 1, 2.0), (1, 0, 3.0), (1, 1, 4.0)], "i int, j int, value double")
    prod = {(r["i"], r["j"]): r["value"] for r in D.matrix_multiply(a, a).collect()}
    assert prod == {(0, 0): 7.0, (0, 1): 10.0, (1, 0): 15.0, (1, 1): 22.0}
    sq = spark.createDataFrame([(1, 0, 0, 0.0, 0.0), (1, 0, 1, 2.0, 0.0), (1, 0, 2, 2.0, 2.0), (1, 0, 3, 0.0, 2.0)],
                               "pid int, ring int, pos int, x double, y double")
    c = D.polygon_centroids(sq, "pid", "ring", "pos").first()
    assert (c["area"], c["x"], c["y"]) == (4.0, 1.0, 1.0)
    pts = spark.createDataFrame([(12.5, 47.8)], "lon double, lat double")
    x, y = D.mercator("lon", "lat")
    fwd = pts.select(x.alias("x"), y.alias("y"))
    lon, lat = D.mercator("x", "y", inverse=True)
    back = fwd.select(lon.alias("lon"), lat.alias("lat")).first()
    assert abs(back["lon"] - 12.5) < 1e-9 and abs(back["lat"] - 47.8) < 1e-7
    ev = spark.createDataFrame([("2020-01-01 10:00:00", 1.0), ("2020-01-20 10:00:00", 2.0), ("2020-03-02 00:00:00", 4.0)],
                               "ts string, v double").withColumn("ts", F.to_timestamp("ts"))
    m = {str(r["period_end"]): r["v"] for r in D.resample(ev, "ts", "month", ["v"]).collect()}
    assert m == {"2020-01-31": 3.0, "2020-02-29": 0.0, "2020-03-31": 4.0}


def test_features_and_metrics(spark, people):
    z = X.standardize(people.dropDuplicates().where("v IS NOT NULL"), ["v"]).agg(F.avg("v"), F.stddev_samp("v"))
    m, s = z.first()
    assert abs(m) < 1e-12 and abs(s - 1) < 1e-12
    mm = X.rescale(people, ["v"]).agg(F.min("v"), F.max("v")).first()
    assert tuple(mm) == (0.0, 1.0)
    codes = {r["grp"]: r["grp_code"] for r in X.ordinal_encode(people, ["grp"]).collect()}
    assert codes == {"A": 0, "B": 1}
    oh = X.one_hot(people, "tag", ["x", "y"]).where("tag IS NULL").select("tag_x", "tag_y").first()
    assert tuple(oh) == (0, 0)
    pred = spark.createDataFrame([(1, 1), (1, 0), (0, 0), (0, 0)], "label int, prediction int")
    cm = {(r["actual"], r["predicted"]): r["rows"] for r in X.confusion_matrix(pred, [0, 1]).collect()}
    assert cm == {(0, 0): 2, (0, 1): 0, (1, 0): 1, (1, 1): 1}
    rep = {r["row"]: r for r in X.classification_report(pred, [0, 1]).collect()}
    assert rep["1"]["recall"] == 0.5 and rep["accuracy"]["precision"] == 0.75
    reg = X.regression_metrics(spark.createDataFrame([(1.0, 1.0), (2.0, 3.0)], "label double, prediction double"))
    assert reg.first()["mae"] == 0.5
    totals = X.job_metrics(people, {"rows": F.count(F.lit(1)), "vmax": F.max("v")}).first()
    assert totals.asDict() == {"rows": 6, "vmax": 40.0}
    looked = X.broadcast_lookup(people, "grp", spark.createDataFrame([("A", "alpha")], "code string, label string"),
                                "code")
    assert looked.where("label = 'alpha'").count() == 4
    mr = X.map_reduce(people, lambda b: b[["grp"]].assign(one=1), "grp string, one long", "grp",
                      F.sum("one").alias("n"))
    assert {r["grp"]: r["n"] for r in mr.collect()} == {"A": 4, "B": 2}


def test_exact_quantiles_with_heavy_value(spark):
    vals = [1.0] * 500 + [float(i) for i in range(2, 102)]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    got = exact_quantiles(df, "v", [0.25, 0.5, 0.9], None, ["a", "b", "c"]).first()
    s = sorted(vals)

    def q(p):
        h = (len(s) - 1) * p
        lo, hi = math.floor(h), math.ceil(h)
        return s[lo] + (h - lo) * (s[hi] - s[lo])
    assert (got["a"], got["b"], got["c"]) == (q(0.25), q(0.5), q(0.9))


def test_tokenize_chi_square_summary_roc(spark):
    t = spark.createDataFrame([("  Hi  there, you ",)], "t string")
    r = t.select(X.tokenize("t").alias("a"), X.tokenize("t", "space").alias("b"),
                 X.tokenize("t", "nonword").alias("c"), X.tokenize("t", "words2").alias("d")).first()
    assert list(r["a"]) == ["Hi", "there,", "you"] and "" in r["b"]
    assert list(r["c"]) == ["hi", "there", "you"] and list(r["d"]) == ["hi", "there", "you"]
    cat = spark.createDataFrame([("a", "x")] * 30 + [("b", "y")] * 30 + [("a", "y")] * 5, "f string, y string")
    chi = X.chi_square_test(cat, ["f"], "y").first()
    assert chi["dof"] == 1 and chi["p_value"] < 1e-6
    vs = X.vector_summary(spark.createDataFrame([([1.0, 2.0],), ([3.0, 6.0],)], "v array<double>"), "v").first()
    assert list(vs["mean"]) == [2.0, 4.0] and list(vs["max"]) == [3.0, 6.0]
    roc = X.roc_points(spark.createDataFrame([(1, 0.9), (0, 0.8), (1, 0.7), (0, 0.1)], "y int, s double"),
                       "y", "s").toPandas()
    assert abs(roc.auc.iloc[0] - 0.75) < 1e-12 and len(roc) == 5
    assert X.components_for_variance([5.0, 3.0, 2.0], 0.75) == 2
