import math
import os
import random
import re
from collections import Counter

import pytest

from tessera.llm import ranked_search
from tessera.llm.ranked_search import benchmark_neighbours, best_documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text):
    return re.findall(WORD, re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def by_hand(docs, items, k=20):
    """Scores every item against every document."""
    found = [(doc, Counter(words(text))) for doc, text in docs if words(text)]
    n_docs, n_words = len(found), sum(sum(c.values()) for _, c in found)
    held = Counter(t for _, c in found for t in c)
    out = set()
    for item, text in items:
        scores = []
        for doc, c in found:
            m = 75 + 25 * sum(c.values()) * n_docs // n_words
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                        for t in words(text))
            if score > 0:
                scores.append((-score, doc))
        out |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)}
    return out


def test_equals_scoring_every_pair(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    docs = [tuple(r) for r in spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text").collect()]
    items = [tuple(r) for r in spark.read.parquet(f"{base}/benchmark.parquet").select("item_id", "text").collect()]
    got = [tuple(r) for r in benchmark_neighbours(spark, base).collect()]
    assert len(got) == len(set(got)) and set(got) == by_hand(docs, items)


@pytest.mark.parametrize("block_bytes", [1_000_000, 300])
def test_odd_rows_ties_and_blocks(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(ranked_search, "BLOCK_BYTES", block_bytes)
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(60)] + ["Été", "`x`"]
    docs = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(1, 30)))) for i in range(400)]
    docs += [(i, "w1 W2, w3") for i in range(400, 500)] + [(500, None), (501, ""), (502, "w5 " * 200_000)]
    items = [(i, " ".join(rng.choices(vocabulary, k=8))) for i in range(40)] + [(90, "w1 w2"), (91, "unknown"), (92, "w3 " * 5000)]
    given = spark.createDataFrame([(*d, 1, "a") for d in docs] + [(None, "w1", 1, "a")], "doc_id long, text string, score int, rank string")
    asked = spark.createDataFrame(items + items[:3] + [(93, None), (94, ""), (None, "w1")], "item_id int, text string")
    got = best_documents(given.repartition(7), asked)
    assert got.columns == ["item_id", "rank", "doc_id", "score"] and dict(got.dtypes)["item_id"] == "int"
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == by_hand(docs, items)


def test_empty_tables_give_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = docs.withColumnRenamed("doc_id", "item_id")
    assert best_documents(docs.limit(0), items).count() == 0 and best_documents(docs, items.limit(0)).count() == 0
