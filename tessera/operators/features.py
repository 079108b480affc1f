"""Feature preparation, evaluation and user-function hooks.

Fitted state (means, deviations, code tables, bounds) is a small aggregate that
is broadcast back; metrics are single aggregates; user functions run
Arrow-batched in tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def standardize(df: DataFrame, cols: Sequence[str], ddof: int = 1, fit_on: DataFrame | None = None) -> DataFrame:
    """Z-scores with means and deviations fitted on ``fit_on`` (default: ``df``); ddof 1 is the sample form."""
    src = fit_on if fit_on is not None else df
    std = F.stddev_samp if ddof == 1 else F.stddev_pop
    stats = src.agg(*[F.avg(c).alias(f"__m_{c}") for c in cols], *[std(c).alias(f"__s_{c}") for c in cols])
    out = df.crossJoin(F.broadcast(stats))
    for c in cols:
        out = out.withColumn(c, F.try_divide(F.col(c) - F.col(f"__m_{c}"), F.col(f"__s_{c}")))
    return out.drop(*[f"__m_{c}" for c in cols], *[f"__s_{c}" for c in cols])


def rescale(df: DataFrame, cols: Sequence[str], method: str = "minmax", fit_on: DataFrame | None = None) -> DataFrame:
    """Min-max to [0, 1] or division by the maximum absolute value, bounds fitted on ``fit_on``."""
    src = fit_on if fit_on is not None else df
    aggs = []
    for c in cols:
        aggs += [F.min(c).alias(f"__lo_{c}"), F.max(c).alias(f"__hi_{c}"), F.max(F.abs(c)).alias(f"__ab_{c}")]
    out = df.crossJoin(F.broadcast(src.agg(*aggs)))
    for c in cols:
        if method == "minmax":
            v = F.try_divide(F.col(c) - F.col(f"__lo_{c}"), F.col(f"__hi_{c}") - F.col(f"__lo_{c}"))
        else:
            v = F.try_divide(F.col(c), F.col(f"__ab_{c}"))
        out = out.withColumn(c, v)
    return out.drop(*[f"__{p}_{c}" for c in cols for p in ("lo", "hi", "ab")])


def ordinal_encode(df: DataFrame, cols: Sequence[str], order: str = "alphabetical",
                   fit_on: DataFrame | None = None) -> DataFrame:
    """Integer codes per column in alphabetical or frequency order; unseen or NULL values give NULL."""
    src = fit_on if fit_on is not None else df
    out = df
    for c in cols:
        counts = src.where(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("__n"))
        rank = F.col(c).asc() if order == "alphabetical" else F.col("__n").desc()
        codes = counts.select(c, (F.row_number().over(Window.orderBy(rank, F.col(c))) - 1).alias(f"{c}_code"))
        out = out.join(codes, c, "left")
    return out


def one_hot(df: DataFrame, c: str, values: Sequence, drop_last: bool = False) -> DataFrame:
    """0/1 indicator columns for the given values; unknown or missing values give all zeros."""
    keep = list(values)[:-1] if drop_last else list(values)
    return df.select("*", *[F.coalesce((F.col(c) == v).cast("int"), F.lit(0)).alias(f"{c}_{v}") for v in keep])


def polynomial_features(df: DataFrame, cols: Sequence[str], degree: int = 2) -> DataFrame:
    """All monomials of the columns up to ``degree`` (MLlib PolynomialExpansion) as a vector column."""
    from pyspark.ml.feature import PolynomialExpansion, VectorAssembler

    v = VectorAssembler(inputCols=list(cols), outputCol="__x", handleInvalid="keep").transform(df)
    return PolynomialExpansion(degree=degree, inputCol="__x", outputCol="poly").transform(v).drop("__x")


def filter_tokens(c: str, stop_words: Sequence[str] = (), min_length: int = 1) -> Column:
    """Tokens without stop words and shorter tokens; order and repeats kept."""
    stops = F.array(*[F.lit(w) for w in stop_words]) if stop_words else F.array().cast("array<string>")
    return F.filter(F.col(c), lambda t: (F.length(t) >= min_length) & ~F.array_contains(stops, t))


def bag_of_words(df: DataFrame, key: str, tokens: str) -> DataFrame:
    """Term counts per document as a long (key, term, count) table."""
    return df.select(key, F.explode(tokens).alias("term")).groupBy(key, "term").agg(F.count(F.lit(1)).alias("count"))


def text_lengths(df: DataFrame, cols: Sequence[str], more_than: int | None = None) -> DataFrame:
    out = df
    for c in cols:
        out = out.withColumn(f"{c}_chars", F.length(c)).withColumn(
            f"{c}_words", F.size(F.filter(F.split(F.trim(F.col(c)), r"\s+"), lambda t: t != "")))
    if more_than is not None and cols:
        out = out.where(F.col(f"{cols[0]}_words") > more_than)
    return out


# --- evaluation --------------------------------------------------------------------------

def regression_metrics(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    e = F.col(label) - F.col(prediction)
    return df.agg(F.avg(F.abs(e)).alias("mae"), F.avg(e * e).alias("mse"), F.sqrt(F.avg(e * e)).alias("rmse"),
                  (1 - F.try_divide(F.sum(e * e), F.var_pop(label) * F.count(F.lit(1)))).alias("r2"),
                  (1 - F.try_divide(F.var_pop(e), F.var_pop(label))).alias("explained_variance"))


def confusion_matrix(df: DataFrame, classes: Sequence, label: str = "label",
                     prediction: str = "prediction") -> DataFrame:
    """Count per (actual, predicted) pair over the given classes, zeros included."""
    spark = df.sparkSession
    grid = spark.createDataFrame([(a, p) for a in classes for p in classes], "actual int, predicted int")
    counts = df.groupBy(F.col(label).cast("int").alias("actual"), F.col(prediction).cast("int").alias("predicted")) \
        .agg(F.count(F.lit(1)).alias("rows"))
    return grid.join(counts, ["actual", "predicted"], "left").fillna(0, ["rows"])


def classification_report(df: DataFrame, classes: Sequence, label: str = "label",
                          prediction: str = "prediction") -> DataFrame:
    """Per class: precision, recall, specificity, F1, support; then macro, weighted and accuracy rows."""
    y, p = F.col(label), F.col(prediction)
    aggs = [F.count(F.lit(1)).alias("n"), F.count_if(y == p).alias("right")]
    for c in classes:
        aggs += [F.count_if((y == c) & (p == c)).alias(f"tp{c}"), F.count_if((y != c) & (p == c)).alias(f"fp{c}"),
                 F.count_if((y == c) & (p != c)).alias(f"fn{c}")]
    t = df.agg(*aggs)

    def z(num, den):
        return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))

    rows, per = [], []
    for c in classes:
        tp, fp, fn = F.col(f"tp{c}"), F.col(f"fp{c}"), F.col(f"fn{c}")
        tn = F.col("n") - tp - fp - fn
        prec, rec = z(tp, tp + fp), z(tp, tp + fn)
        vals = (prec, rec, z(tn, tn + fp), z(2 * prec * rec, prec + rec), tp + fn)
        per.append(vals)
        rows.append((str(c), vals))
    k = len(classes)
    macro = tuple(sum(v[i] for v in per) / k for i in range(4)) + (F.col("n"),)
    weighted = tuple(z(sum(v[i] * v[4] for v in per), F.col("n")) for i in range(4)) + (F.col("n"),)
    acc = z(F.col("right"), F.col("n"))
    rows += [("macro", macro), ("weighted", weighted), ("accuracy", (acc, acc, acc, acc, F.col("n")))]
    structs = [F.struct(F.lit(n).alias("row"), v[0].alias("precision"), v[1].alias("recall"),
                        v[2].alias("specificity"), v[3].alias("f1"), v[4].cast("long").alias("support"))
               for n, v in rows]
    return t.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def leaderboard(runs: DataFrame, by: str, score: str, fit_time: str, top: int = 5) -> tuple[DataFrame, DataFrame]:
    """Best runs by score, and mean, median, min and max of score and fit time per technique."""
    best = runs.orderBy(F.col(score).desc(), F.col(fit_time)).limit(top)
    per = runs.groupBy(by).agg(*[f(c).alias(f"{n}_{c}") for c in (score, fit_time)
                                 for n, f in (("mean", F.avg), ("median", F.median), ("min", F.min),
                                              ("max", F.max))])
    return best, per


# --- user functions --------------------------------------------------------------------------

def map_reduce(df: DataFrame, mapper: Callable, map_schema: str, key: str, reducer: Column | None = None) -> DataFrame:
    """A user flat-map over Arrow batches (pandas in, pandas out), then a keyed reduce with partial aggregation."""
    mapped = df.mapInPandas(lambda it: (mapper(b) for b in it), map_schema)
    return mapped.groupBy(key).agg(reducer if reducer is not None else F.count(F.lit(1)).alias("count"))


def apply_rows(df: DataFrame, fn: Callable, col: str, return_type: str, name: str) -> DataFrame:
    """A user function per value, vectorised over Arrow batches."""
    udf = F.pandas_udf(lambda s: s.map(fn), return_type)
    return df.withColumn(name, udf(F.col(col)))


def apply_groups(df: DataFrame, by: Sequence[str], fn: Callable, schema: str) -> DataFrame:
    """A user function per group (pandas in, pandas out); holds one group in memory at a time."""
    return df.groupBy(*by).applyInPandas(fn, schema)


def job_metrics(df: DataFrame, metrics: dict[str, Column]) -> DataFrame:
    """Side totals of a job (counters, sums, maxima) as one row, computed by one partial aggregate.

    A plain aggregate is used rather than ``DataFrame.observe``: in this Spark
    version an observed query can leave the session unable to serialise later
    MLlib closures.
    """
    return df.agg(*[c.alias(n) for n, c in metrics.items()])


def broadcast_lookup(df: DataFrame, c: str, table: DataFrame, key: str, max_rows: int = 1_000_000) -> DataFrame:
    """Left join to a lookup table, broadcast only when its row count is within ``max_rows``."""
    small = table.count() <= max_rows
    right = F.broadcast(table) if small else table
    return df.join(right, df[c] == table[key], "left")


def tokenize(c: str, mode: str = "whitespace") -> Column:
    """Tokens by white-space runs, single spaces (empty tokens kept), non-word splits, or words of 2+ characters."""
    col = F.col(c)
    if mode == "whitespace":
        return F.filter(F.split(F.trim(col), r"\s+"), lambda t: t != "")
    if mode == "space":
        return F.split(col, " ")
    if mode == "nonword":
        return F.filter(F.split(F.lower(col), r"\W+"), lambda t: t != "")
    return F.regexp_extract_all(F.lower(col), F.lit(r"[\p{L}\p{N}_]{2,}"), 0)


def chi_square_test(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Pearson independence test of each categorical feature against the label (MLlib ChiSquareTest)."""
    from pyspark.ml.feature import StringIndexer, VectorAssembler
    from pyspark.ml.stat import ChiSquareTest

    idx = StringIndexer(inputCols=list(features) + [label], outputCols=[f"__{c}" for c in features] + ["__y"],
                        handleInvalid="skip").fit(df).transform(df)
    vec = VectorAssembler(inputCols=[f"__{c}" for c in features], outputCol="__x").transform(idx)
    res = ChiSquareTest.test(vec, "__x", "__y", flatten=True)
    names = F.array(*[F.lit(c) for c in features])
    return res.select(F.element_at(names, F.col("featureIndex") + 1).alias("feature"),
                      F.col("statistic"), F.col("degreesOfFreedom").alias("dof"), F.col("pValue").alias("p_value"))


def vector_summary(df: DataFrame, c: str, metrics: Sequence[str] = ("mean", "variance", "min", "max", "count")):
    """Per-dimension statistics of an array or vector column in one MLlib Summarizer aggregate."""
    from pyspark.ml.functions import array_to_vector, vector_to_array
    from pyspark.ml.stat import Summarizer

    kind = df.schema[c].dataType.simpleString()
    v = array_to_vector(F.col(c).cast("array<double>")) if kind.startswith("array") else F.col(c)
    s = df.select(v.alias("__v")).select(Summarizer.metrics(*metrics).summary(F.col("__v")).alias("s"))
    return s.select(*[(vector_to_array(F.col(f"s.{m}")) if m not in ("count",) else F.col(f"s.{m}")).alias(m)
                      for m in metrics])


def roc_points(df: DataFrame, label: str, score: str) -> DataFrame:
    """ROC points per distinct score (descending) from (0, 0), with the trapezoid AUC on every row.

    Scores are counted per distinct value first; the running sums then run over
    the distinct scores only.
    """
    per = df.groupBy(score).agg(F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg"))
    tot = per.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    w = Window.orderBy(F.col(score).desc()).rowsBetween(Window.unboundedPreceding, 0)
    pts = per.crossJoin(F.broadcast(tot)).select(
        F.col(score).cast("double").alias("threshold"),
        F.try_divide(F.sum("neg").over(w).cast("double"), F.col("N")).alias("fpr"),
        F.try_divide(F.sum("pos").over(w).cast("double"), F.col("P")).alias("tpr"))
    allp = df.sparkSession.createDataFrame([(None, 0.0, 0.0)], "threshold double, fpr double, tpr double") \
        .unionByName(pts)
    order = Window.orderBy(F.col("threshold").desc_nulls_first())
    seg = allp.select("*", F.lag("fpr").over(order).alias("pf"), F.lag("tpr").over(order).alias("pt"))
    auc = seg.agg(F.sum((F.col("fpr") - F.col("pf")) * (F.col("tpr") + F.col("pt")) / 2).alias("auc"))
    return allp.crossJoin(F.broadcast(auc))


def rule_baseline(df: DataFrame, label: str, rule: Column) -> DataFrame:
    """Accuracy of a hand-written rule next to always predicting the majority label."""
    return df.agg(F.avg((rule == F.col(label)).cast("double")).alias("rule_accuracy"),
                  (F.greatest(*[F.count_if(F.col(label) == v) for v in (0, 1)]) / F.count(F.lit(1)))
                  .alias("majority_accuracy"))


def components_for_variance(eigenvalues, target: float) -> int:
    """Smallest number of principal components whose explained variance reaches ``target``."""
    import numpy as np

    share = np.cumsum(eigenvalues) / np.sum(eigenvalues)
    return int(np.searchsorted(share, target) + 1)
