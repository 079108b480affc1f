import hashlib
import os
import re

import numpy as np
import pytest

from tessera.llm import repeated_passages
from tessera.llm.repeated_passages import document_passages, remove_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(docs):
    words = [(key, WORD.findall(text or "")) for key, text in docs]
    first = {}
    for key, w in words:
        if key is not None:
            for i in range(len(w) - 12):
                phrase = tuple(w[i:i + 13])
                first[phrase] = min(first.get(phrase, key), key)
    for key, w in words:
        gone = {i + j for i in range(len(w) - 12) if key is not None and first[tuple(w[i:i + 13])] < key for j in range(13)}
        kept = " ".join(x for i, x in enumerate(w) if i not in gone)
        yield key, len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest()


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "odd"])
def test_documents_match_brute_force(spark, data_root, size, monkeypatch):
    monkeypatch.setattr(repeated_passages, "SHARD_BYTES", 300_000)
    monkeypatch.setattr(repeated_passages, "AUTOMATON_PHRASES", 5_000)
    base = os.path.join(data_root, size)
    docs = [tuple(r) for r in spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text").collect()]
    got = [tuple(r) for r in document_passages(spark, base).collect()]
    assert sorted(got) == sorted(brute_force(docs)) and any(r[2] for r in got)


def test_odd_rows(spark):
    passage = " ".join(f"p{i}" for i in range(20))
    rows = [(1, f"a {passage} b", "x"), (2, f"{passage}\n{passage} c", "x"), (2, f"{passage} d", "x"), (None, passage, "x"), (-5, None, "x"),
            (7, "", "x"), (8, "z " * 30_000, "x"), (9, "z " * 14, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words string")
    got = remove_repeated_passages(docs).collect()
    assert len(got) == 8
    kept = {(r.doc_id, r.n_words): r.kept_text for r in got}
    assert kept[2, 41] == "c" and kept[2, 21] == "d" and kept[None, 20] == passage and kept[9, 14] == "" and kept[-5, 0] == ""
    assert kept[8, 30_000] == ("z " * 30_000).strip()
    assert remove_repeated_passages(docs.limit(0)).count() == 0


def test_rows_without_a_key_are_spread_over_the_shards(spark):
    rows = spark.range(400).selectExpr("if(id < 200, null, id) AS key", "concat('text ', id) AS text")
    got = repeated_passages._with_shard(rows, np.array([250, 300, 350]), 4).where("key is null").groupBy("shard").count().collect()
    assert {r.shard for r in got} == {0, 1, 2, 3} and max(r["count"] for r in got) < 100
