"""Round trips of the file sources and the cleaning operators on small made-up tables."""

import io
import os
import tempfile
import zipfile

from pyspark.sql import functions as F

from tessera.operators import cleaning as C
from tessera.sources import files as S


def test_delimited_json_and_preamble_round_trips(spark, data_root):
    nation = spark.read.parquet(os.path.join(data_root, "sf0.001", "nation.parquet"))
    folder = tempfile.mkdtemp(prefix="io-")
    S.write_delimited(nation, f"{folder}/csv", sep="|")
    back = S.read_delimited(spark, f"{folder}/csv", "n_nationkey int, n_name string, n_regionkey int", sep="|")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, nation.collect()))
    S.write_json(nation, f"{folder}/json")
    assert S.read_json(spark, f"{folder}/json").count() == nation.count()
    # made-up preamble lines before the data
    with open(f"{folder}/pre.txt", "w") as fh:
        fh.write("report\ncreated today\n1,a\n2,b\n")
    pre = S.read_after_preamble(spark, f"{folder}/pre.txt", 2, "k int, v string")
    assert sorted(map(tuple, pre.collect())) == [(1, "a"), (2, "b")]
    S.write_key_values(nation, f"{folder}/kv", "n_nationkey", "n_name")
    assert S.read_lines(spark, f"{folder}/kv").count() == nation.count()


def test_zipped_members(spark):
    folder = tempfile.mkdtemp(prefix="zip-")
    for i in range(3):
        buf = io.BytesIO()
        with zipfile.ZipFile(buf, "w") as z:
            z.writestr(f"part{i}.csv", f"k,v\n{i},x{i}\n")
            z.writestr("readme.txt", "not data")
        with open(f"{folder}/a{i}.zip", "wb") as fh:
            fh.write(buf.getvalue())
    got = S.read_zipped(spark, folder, "*.csv", "k int, v string")
    assert sorted(map(tuple, got.collect())) == [(0, "x0"), (1, "x1"), (2, "x2")]


def test_random_table_is_stable(spark):
    a = S.random_table(spark, 100, 3, seed=5).collect()
    b = S.random_table(spark, 100, 3, seed=5).collect()
    assert a == b and all(0 <= r["c1"] < 1 for r in a)
    out = S.run_sql(spark, "SELECT count(*) AS n FROM t WHERE c0 < :x",
                    {"t": S.random_table(spark, 100, 1)}, {"x": 2.0})
    assert out.first()["n"] == 100


def test_cleaning_operators(spark):
    df = spark.createDataFrame([(1, None, "a"), (2, 5.0, None), (3, None, None), (4, 7.0, "b")],
                               "id long, x double, s string")
    assert C.missing_by_row(df, ["x", "s"]).where("missing = 2").count() == 1
    assert C.missing_overlap(df, "x", "s").first() == (1, 3, 1, 1)
    assert C.drop_missing_rows(df, ["x", "s"], max_missing=1).count() == 3
    assert C.drop_missing_columns(df).columns == ["id"]
    assert C.fill_constant(df, by_type={"string": "?"}).where("s = '?'").count() == 2
    mean = C.impute(df, ["x"], "mean").where("id = 1").first()["x"]
    assert mean == 6.0
    mode = C.impute(spark.createDataFrame([("b",), ("a",), ("a",), (None,)], "c string"), ["c"], "mode")
    assert mode.where("c = 'a'").count() == 3
    lines = spark.createDataFrame([("a,b,c",), ("a,b",)], "value string")
    assert C.field_count_audit(lines).first() == (2, 3)
    audit = C.consistency_audit(df, F.col("id"), F.lit(2)).first()
    assert (audit["total"], audit["matching"], audit["mismatching"]) == (4, 1, 3)


def test_delimited_text_keeps_every_value(spark):
    from tessera.session import scratch_path

    odd = ["", None, " ", " x ", "a,b", '"', '""', 'a "b" c', "\\", 'x\\', '\\"', "a\nb", "a\r\nb", "\n", "\r", "#x", "é\t", "NULL", "'", ",", '",\n"']
    rows = [(i, a, b) for i, (a, b) in enumerate((a, b) for a in odd for b in odd)]
    folder = scratch_path(spark, "csv")
    S.write_delimited(spark.createDataFrame(rows, "id int, a string, b string"), folder, rows_per_file=50)
    back = S.read_delimited(spark, folder, "id int, a string, b string", line_breaks=True)
    assert sorted(tuple(r) for r in back.collect()) == rows
