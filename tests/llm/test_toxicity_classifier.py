import os
import random

import numpy as np

from tessera.llm.toxicity_classifier import COMMON_WORDS, Network, document_toxicity, encode, score, train


def test_learns_planted_words_and_takes_odd_rows(spark):
    rng = random.Random(1)
    words = [f"{a}{b}en" for a in "bcdfgkl" for b in "aeiou"]

    def made_up(i):  # every second text has a few made-up bad words in some place
        text = rng.choices(words, k=rng.randint(20, 300))
        for _ in range(len(text) // 20 * (i % 2)):
            text.insert(rng.randrange(len(text)), rng.choice(["Zorgle", "zorgling!", "vrex"]))
        return " ".join(text)

    rows = [(i, made_up(i), i % 2, "x") for i in range(800)]
    rows += [(900, None, 0, "x"), (901, "", 0, "x"), (902, "vrex", None, None), (903, "the " * 300_000, 0, "x"), (904, "x" * 500_000, 0, "x")]
    docs = spark.createDataFrame(rows + rows[:5], "doc_id long, text string, label int, score string")
    network = train(docs.where("doc_id < 600 or doc_id > 800"), "label")
    got = {r.doc_id: r.score for r in score(docs, network).collect()}
    assert len(got) == 805 and got[900] == got[901] and all(0 < s < 1 for s in got.values())
    assert sum((got[i] >= 0.5) == i % 2 for i in range(600, 800)) > 190
    untrained = train(docs.limit(0), "label")
    assert score(docs.limit(0), untrained).count() == 0 and max(r.score for r in score(docs, untrained).collect()) < 0.5


def test_scores_equal_a_plain_loop():
    network, rng = Network(), np.random.default_rng(4)
    network.words = rng.normal(0, 1, network.words.shape).astype("f4")
    texts = [encode(" ".join(f"w{i}" for i in rng.integers(0, 99, size)))[0] for size in (0, 1, 31, 32, 33, 64, 100)]
    for text, got in zip(texts, network.margins(texts)):
        words = [sum(network.words[int(w) >> 16 * i & 0xFFFF] for i in range(4)) for w in text]
        live, size = len(words), -(-(len(words) + 2) // 32) * 32
        words += [np.zeros(8)] * (size + 2 - live)
        best = []
        for begin in range(0, size, 32):
            answers = [np.concatenate([words[i] @ network.filters[0], words[i] @ network.filters[1] + words[i + 1] @ network.filters[2],
                                       sum(words[i + j] @ network.filters[3 + j] for j in range(3))]) * (i < live) for i in range(begin, begin + 32)]
            best.append(np.maximum(np.max(answers, 0), 0))
        assert np.isclose(got, np.concatenate([np.mean(best, 0), np.max(best, 0), [1]]) @ network.output, atol=1e-3)


def test_learning_follows_the_slope_of_the_loss():
    network, texts = Network(), [encode(t)[0] for t in ("a b c d", "e f", "g h i a " * 20)]
    labels, weights = np.array([1, 0, 1]), np.ones(3)

    def loss():
        return np.mean(np.logaddexp(0, np.where(labels == 1, -1, 1) * network.margins(texts)))

    before = loss()
    for _ in range(30):
        network.learn(texts, labels, weights, rate=0.02)
    assert loss() < before / 2


def test_language_is_told_from_common_words():
    assert [encode(w * 3)[1] for w in COMMON_WORDS.values()] == [1, 2, 3, 4] and encode("xyz")[1] == encode("")[1] == 0


def test_held_out_documents_are_told_apart(spark, data_root):
    base = os.path.join(data_root, "sf0.1")
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{base}/labels.parquet").collect()}
    rows = [r for r in document_toxicity(spark, base).collect() if r.held_out and labels.get(r.doc_id) is not None]
    toxic = [r.predicted for r in rows if labels[r.doc_id]]
    clean = [r.predicted for r in rows if not labels[r.doc_id]]
    assert len(toxic) > 50 and np.mean(toxic) > 0.85 and np.mean(clean) < 0.03
