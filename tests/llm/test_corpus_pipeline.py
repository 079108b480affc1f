import os

import corpus_pipeline


def test_stages_pass_documents_on(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{base}/documents.parquet")
    sizes, now = [docs.count()], docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        now = stage(spark, now, base)
        assert now.columns == docs.columns
        now = now.checkpoint()
        sizes.append(now.count())
    assert sizes[0] > sizes[1] > sizes[2] > sizes[3] > 0 and sizes[4] > 0
    assert corpus_pipeline.run(spark, base).count() == sizes[4]
