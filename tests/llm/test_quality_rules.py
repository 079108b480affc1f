import collections
import os
import re

import pytest

from tessera.llm.quality_rules import document_rules, judge, shape_ratios

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def statistics(text):
    text = text or ""
    words = WORD.findall(text)
    runs = collections.Counter(zip(words, words[1:], words[2:]))
    covered = {k + j for k in range(len(words) - 2) if runs[tuple(words[k:k + 3])] > 1 for j in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered), failed)


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "odd"])
def test_statistics_and_verdicts(spark, data_root, size):
    base = os.path.join(data_root, size)
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{base}/documents.parquet").collect()}
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{base}/labels.parquet").collect()}
    got = document_rules(spark, base).collect()
    assert len(got) == len(texts)
    for r in got:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == statistics(texts[r.doc_id])
        if not r.base_failed and labels.get(r.doc_id) is not None:
            assert r.kept == (labels[r.doc_id] == 1)


def test_odd_rows(spark):
    long = "one two three four five six. " * 20_000
    rows = [(1, None, 1), (2, "", 1), (3, long, 1), (3, "a b a b a b a", 1), (None, " \n x\n x\n\n", 1)]  # n_words clashes
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words int")
    trusted = docs.select("doc_id")
    got = judge(docs, trusted).collect()
    assert {(r.n_words, r.n_repeat_words, r.n_dup_lines, r.kept) for r in got} == {
        (0, 0, 0, False), (120_000, 120_000, 0, False), (7, 7, 0, False), (2, 0, 1, False)}
    assert judge(docs.limit(0), trusted).count() == 0 and judge(docs, trusted.limit(0)).count() == 5


def test_every_trusted_document_counts(spark):
    docs = spark.range(25_000).selectExpr("id AS doc_id", "'Then, we went' AS text")
    assert set(shape_ratios(docs, docs.select("doc_id")).first().ratios) == {0.0}
