import os
import random

from tessera.llm.quality_classifier import document_quality, score, train


def test_learns_a_planted_rule_and_takes_odd_rows(spark):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(300)]
    rows = [(i, " ".join(rng.choices(words, k=60) if i % 2 else [w.upper() + "!!" for w in rng.choices(words, k=60)]), i % 2, "x")
            for i in range(600)]
    docs = spark.createDataFrame([*rows, (700, None, 1, "x"), (701, "", 0, "x"), (702, "w1", None, None)],
                                 "doc_id long, text string, label int, score string")
    weights = train(docs.where("doc_id < 400 or doc_id > 600"), "label")
    got = {r.doc_id: r for r in score(docs, weights).collect()}
    assert len(got) == 603 and got[700].score == got[701].score and 0 < got[700].score < 1
    assert sum((got[i].score >= 0.5) == (i % 2) for i in range(400, 600)) > 195
    none = train(docs.limit(0), "label")
    assert score(docs.limit(0), none).count() == 0 and {r.score for r in score(docs, none).collect()} == {0.5}


def test_held_out_documents_are_told_apart(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{base}/labels.parquet").collect()}
    rows = [r for r in document_quality(spark, base).collect() if r.held_out and labels.get(r.doc_id) is not None]
    assert sum(r.predicted == labels[r.doc_id] for r in rows) > 0.95 * len(rows) > 40
