import math

import pytest

from tessera.plans import tweets as tw
from tests.oracle import assert_same, duck

CASES = [
    (tw.training_set, tw.TWEET_TRAINING_SET_SQL),
    (tw.rule_confusion, tw.TWEET_RULE_CONFUSION_SQL),
    (tw.rule_baseline, tw.TWEET_RULE_BASELINE_SQL),
    (tw.label_shares, tw.TWEET_LABEL_SHARES_SQL),
    (tw.document_frequency, tw.TWEET_DOCUMENT_FREQUENCY_SQL),
    (tw.tf_idf, tw.TWEET_TF_IDF_SQL),
    (tw.word_odds_classify, tw.TWEET_WORD_ODDS_CLASSIFY_SQL),
    (tw.corpus_profile, tw.TWEET_CORPUS_PROFILE_SQL),
    (tw.vocabulary_by_class, tw.TWEET_VOCABULARY_BY_CLASS_SQL),
    (tw.vector_export, tw.TWEET_VECTOR_EXPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, base, job, sql):
    assert_same(job(spark, base), sql, base)


def test_clean_post_examples(spark):
    from tessera.functions.text import clean_post
    # made-up posts for the test
    rows = [("RT @user1: Check http://x.co/abc &amp; #tag now!!",), ("café  ÉTÉ  RTs RT",), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "t string").select(clean_post("t")).collect()]
    assert got == ["check and now", "caf t rts", None]


def test_letters_only_folds_accents(spark):
    from tessera.functions.text import fold_accents_letters_only
    rows = [("Café, naïve 123 ÀB!",), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "t string").select(fold_accents_letters_only("t")).collect()]
    assert got == ["cafe naive ab", None]


def test_split_is_deterministic_and_close_to_weights(spark, sf001):
    a = tw.tweet_split(spark, sf001).toPandas().sort_values("row_id").reset_index(drop=True)
    b = tw.tweet_split(spark, sf001).toPandas().sort_values("row_id").reset_index(drop=True)
    assert a.equals(b)
    n = len(a)
    for part, w in tw.SPLIT_WEIGHTS:
        assert abs((a.part == part).mean() - w) <= 0.01 + 3 / math.sqrt(n)


def test_roc_auc_matches_pairwise_probability(spark, base):
    roc = tw.rule_roc(spark, base).toPandas()
    s = tw.rule_scores(tw.training_set(spark, base)).toPandas()
    pos, neg = s[s.label == 1].score.to_numpy(), s[s.label == 0].score.to_numpy()
    want = sum(((p > q) + 0.5 * (p == q)) for p in pos for q in neg) / (len(pos) * len(neg))
    assert math.isclose(roc.auc.iloc[0], want, rel_tol=1e-9)
    assert roc.threshold.isna().sum() == 1


def test_rule_report_accuracy_row(spark, base):
    rep = tw.rule_report(spark, base).toPandas().set_index("row")
    base_acc = tw.rule_baseline(spark, base).collect()[0]["rule_accuracy"]
    assert math.isclose(rep.loc["accuracy", "precision"], base_acc)
    assert rep.loc["0", "support"] + rep.loc["1", "support"] == rep.loc["macro", "support"]


def test_hashed_terms_count_every_token(spark, base):
    rows = tw.hashed_terms(spark, base, 1024).collect()
    assert all(abs(sum(r["features"].values) - r["terms"]) < 1e-9 for r in rows)
    assert all(r["features"].size == 1024 for r in rows)


def test_stem_tokens_keeps_order_and_repeats(spark):
    posts = spark.createDataFrame([(1, "running dogs running fast"), (2, "")], "row_id long, text string")
    stems = spark.createDataFrame([("running", "run"), ("dogs", "dog")], "word string, stem string")
    got = {r["row_id"]: r["stemmed"] for r in tw.stem_tokens(posts, stems).collect()}
    assert got == {1: "run dog run fast", 2: ""}


def test_exported_vectors_suit_the_libsvm_source(spark, base):
    from tessera.session import scratch_path
    from tessera.sources.files import read_libsvm

    folder = scratch_path(spark, "vectors")
    got = [(r.label, tuple(i - 1 for i in r.terms), tuple(r.counts)) for r in tw.vector_export(spark, base, folder).collect()]
    terms = spark.read.parquet(f"{folder}/terms").count()
    read = [(r.label, tuple(r.features.indices.tolist()), tuple(r.features.values)) for r in read_libsvm(spark, f"{folder}/vectors", terms).collect()]
    assert sorted(got) == sorted(read) and max(i for _, own, _ in got for i in own) == terms - 1
