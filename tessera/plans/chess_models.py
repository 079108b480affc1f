"""Predicting the winner of a chess game from what is known before the first move."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.hashing import uniform
from tessera.operators.cleaning import impute
from tessera.plans.chess import games
from tessera.plans.text_models import binary_report
from tessera.session import scratch_path, with_report
from tessera.sources.files import write_delimited

KNOWN = ["white_rating", "black_rating", "rated", "minutes", "seconds"]


def winner_model(spark: SparkSession, base: str, fraction: float = 0.25, seed: int = 42) -> DataFrame:
    """A classification tree on ratings and time control, judged on held-out games.

    Draws are left out, and missing values become the most frequent one of the training games. The held-out
    predictions are written as CSV, and their accuracy, F1 and area under ROC as a report.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import DecisionTreeClassifier
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    winner = F.lower(F.trim("winner"))
    clock = [F.regexp_extract("increment_code", r"^\s*(\d+)\s*\+\s*(\d+)\s*$", i).try_cast("double") for i in (1, 2)]
    rows = games(spark, base).where(winner.isin("white", "black")).select(
        "game_id", (winner == "white").cast("double").alias("label"), F.col("white_rating").cast("double").alias("white_rating"),
        F.col("black_rating").cast("double").alias("black_rating"), (F.lower(F.trim("rated")) == "true").cast("double").alias("rated"),
        clock[0].alias("minutes"), clock[1].alias("seconds"))
    train, test = (rows.where(part) for part in (uniform(seed, "game_id") >= fraction, uniform(seed, "game_id") < fraction))
    filled = [impute(part, KNOWN, "mode", train).withColumn("ahead", F.col("white_rating") - F.col("black_rating")) for part in (train, test)]
    tree = DecisionTreeClassifier(impurity="entropy", maxDepth=5, minInstancesPerNode=20, seed=seed)
    model = Pipeline(stages=[VectorAssembler(inputCols=[*KNOWN, "ahead"], outputCol="features", handleInvalid="keep"), tree]).fit(filled[0])
    chance = vector_to_array("probability")[1]
    scored = model.transform(filled[1]).select("game_id", F.col("label").cast("int").alias("label"), (chance > 0.5).cast("int").alias("prediction"),
                                               chance.alias("probability"))
    folder = scratch_path(spark, "chess-winners")
    stored = with_report(scored, binary_report, folder)
    write_delimited(stored, f"{folder}/csv")
    return stored
