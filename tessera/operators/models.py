"""Fitting and applying MLlib models on (label, features) DataFrames.

Training is distributed by MLlib; only model-sized state reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def assemble(df: DataFrame, cols: Sequence[str], out: str = "features") -> DataFrame:
    """Numeric columns into one vector column; rows with a missing value are kept with NaN."""
    from pyspark.ml.feature import VectorAssembler
    return VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid="keep").transform(df)


def fit_linear(df: DataFrame, features: str = "features", label: str = "label", alpha: float = 0.0,
               penalty: str = "none"):
    """Least squares, ridge (``l2``) or lasso (``l1``).

    Minimises half the mean squared error plus alpha times the coefficients' sum of absolute values (``l1``) or half
    their sum of squares (``l2``). Features are not standardised and the intercept is free.
    """
    from pyspark.ml.regression import LinearRegression
    enet = {"none": 0.0, "l2": 0.0, "l1": 1.0}[penalty]
    if penalty == "l2":  # MLlib divides the penalty by the label's deviation
        alpha *= df.agg(F.stddev_samp(label)).first()[0] or 1.0
    return LinearRegression(featuresCol=features, labelCol=label, regParam=alpha if penalty != "none" else 0.0,
                            elasticNetParam=enet, standardization=False, solver="auto").fit(df)


def fit_classifier(df: DataFrame, kind: str = "logistic", features: str = "features", label: str = "label",
                   **params):
    """A classifier by name: logistic, tree, forest, boosted, linear_svm, or naive_bayes with ``model_type``
    multinomial, bernoulli, complement or gaussian."""
    from pyspark.ml import classification as C
    makers = {
        "logistic": C.LogisticRegression, "tree": C.DecisionTreeClassifier, "forest": C.RandomForestClassifier,
        "boosted": C.GBTClassifier, "linear_svm": C.LinearSVC, "naive_bayes": C.NaiveBayes,
    }
    est = makers[kind](featuresCol=features, labelCol=label)
    if kind == "naive_bayes":
        est = est.setModelType(params.pop("model_type", "multinomial"))
    if params:
        est = est.setParams(**params)
    return est.fit(df)


def score_saved(model, df: DataFrame, path: str):
    """Save a fitted model or pipeline, load it back and score ``df`` with the loaded copy."""
    model.write().overwrite().save(path)
    loaded = type(model).load(path)
    return loaded, loaded.transform(df)


def accuracy(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> float:
    return scored.agg(F.avg((F.col(label) == F.col(prediction)).cast("double"))).collect()[0][0]
