import glob

from tessera.plans.chess_models import winner_model


def test_winners_are_told_better_than_by_chance(spark, data_root):
    rows = winner_model(spark, f"{data_root}/sf0.1").toPandas()
    assert len(rows) > 1000 and rows.game_id.is_unique and ((rows.probability > 0.5) == (rows.prediction == 1)).all()
    ranks = rows.probability.rank()
    won = rows.label == 1
    area = (ranks[won].mean() - (won.sum() + 1) / 2) / (~won).sum()
    assert area > 0.62 and (rows.label == rows.prediction).mean() > max(won.mean(), 1 - won.mean())


def test_reports_are_written(spark, sf001):
    before = set(glob.glob(f"{spark.conf.get('spark.checkpoint.dir')}/chess-winners-*"))
    winner_model(spark, sf001)
    folder = (set(glob.glob(f"{spark.conf.get('spark.checkpoint.dir')}/chess-winners-*")) - before).pop()
    report = spark.read.parquet(f"{folder}/report").first()
    assert 0 < report.auc < 1 and report.f1 is not None and glob.glob(f"{folder}/csv/*.csv")
