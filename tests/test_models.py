"""MLlib model helpers on made-up tables with a known answer."""

import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators import models as M


@pytest.fixture(scope="module")
def linear(spark):
    # made-up data: y = 3 + 2 a - b plus small noise
    rng = np.random.default_rng(1)
    rows = [(float(a), float(b), float(3 + 2 * a - b + rng.normal(0, 0.01)))
            for a, b in rng.uniform(0, 10, size=(300, 2))]
    return M.assemble(spark.createDataFrame(rows, "a double, b double, label double"), ["a", "b"])


@pytest.fixture(scope="module")
def classes(spark):
    # made-up two-class data separated along the first feature
    rng = np.random.default_rng(2)
    rows = [(float(rng.normal(3 * y, 1)), float(rng.uniform(0, 1)), float(y)) for y in rng.integers(0, 2, 400)]
    return M.assemble(spark.createDataFrame(rows, "a double, b double, label double"), ["a", "b"])


def test_linear_penalties(linear):
    ols = M.fit_linear(linear)
    assert abs(ols.intercept - 3) < 0.05 and np.allclose(ols.coefficients.toArray(), [2, -1], atol=0.01)
    lasso = M.fit_linear(linear, alpha=100.0, penalty="l1")
    assert np.abs(lasso.coefficients.toArray()).sum() < np.abs(ols.coefficients.toArray()).sum()


@pytest.mark.parametrize("kind,params", [("logistic", {}), ("tree", {"maxDepth": 3}), ("forest", {"numTrees": 10}),
                                         ("boosted", {"maxIter": 5}), ("linear_svm", {}),
                                         ("naive_bayes", {"model_type": "gaussian"})])
def test_classifiers_learn(classes, kind, params):
    model = M.fit_classifier(classes, kind, **params)
    assert M.accuracy(model.transform(classes)) > 0.85


def test_score_saved_round_trip(classes):
    model = M.fit_classifier(classes, "logistic")
    loaded, scored = M.score_saved(model, classes, tempfile.mkdtemp(prefix="model-") + "/m")
    a = model.transform(classes).select(F.col("prediction").alias("p1"))
    assert [r[0] for r in a.collect()] == [r["prediction"] for r in scored.select("prediction").collect()]


def test_ridge_minimises_the_stated_objective(spark):
    # made-up data with a label far from unit scale
    rng = np.random.default_rng(3)
    x = rng.normal(0, 1, (400, 2))
    y = 500 * x[:, 0] - 200 * x[:, 1] + rng.normal(0, 5, 400)
    table = spark.createDataFrame([(*map(float, r), float(v)) for r, v in zip(x, y)], "a double, b double, label double")
    xc, yc = x - x.mean(0), y - y.mean()
    want = np.linalg.solve(xc.T @ xc / 400 + 0.9 * np.eye(2), xc.T @ yc / 400)
    got = M.fit_linear(M.assemble(table, ["a", "b"]), alpha=0.9, penalty="l2").coefficients.toArray()
    np.testing.assert_allclose(got, want, rtol=5e-3)
