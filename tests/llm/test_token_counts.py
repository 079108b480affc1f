import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm.token_counts import PrefixCounter, longest_prefix, prefix_token_counts, tokens_in_prefix

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
# made-up texts with white space, contractions, special strings and unusual characters
PARTS = ["the", " cat", "'re", "'ll", "'s", "  ", "\n", " ", "\t\n", "don't", "é", "中文", "🙂", "12345", "!!", "\x1c", "　",
         "<|endoftext|>", "<|endo", "'", "\x85", "====", "Anblewh", "\r\n ", "\xa0x"]


def test_every_prefix_matches_the_encoder():
    tokenizer, counter = Tokenizer.from_file(FILE), PrefixCounter(FILE)
    rng = random.Random(5)
    for _ in range(400):
        text = "".join(rng.choices(PARTS, k=rng.randint(1, 12)))
        n, steps = counter.steps(text)
        counts = [sum(int.from_bytes(steps[j:j + 2], "little", signed=True) for j in range(0, 2 * i, 2))
                  for i in range(1, len(text) + 1)]
        expected = [len(tokenizer.encode(text[:i], add_special_tokens=False)) for i in range(1, len(text) + 1)]
        assert counts == expected, repr(text)
        assert n == expected[-1]


def test_long_words_and_budget_questions(spark):
    text = "ab" * 3000 + " end of it" + " " * 500
    rows = [(1, text, 7), (2, None, 7), (3, "", 7), (3, "a b", 7), (3, "a b", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")  # a clashing column gives way
    out = prefix_token_counts(docs, FILE, 100)
    got = {(r.doc_id, r.text): r for r in out.withColumns({
        "at": tokens_in_prefix(F.col("count_steps"), 1000), "fit": longest_prefix(F.col("count_steps"), 100)}).collect()}
    tokenizer = Tokenizer.from_file(FILE)
    long = got[1, text]
    assert long.n_tokens == len(tokenizer.encode(text)) and long.at == len(tokenizer.encode(text[:1000]))
    assert long.fit == long.budget_chars and len(tokenizer.encode(text[:long.fit])) <= 100
    assert len(tokenizer.encode(text[:long.fit + 1])) > 100
    assert got[2, None].n_tokens == got[2, None].n_bytes == 0 and got[3, "a b"].n_tokens == 2
    assert out.count() == 5
    assert prefix_token_counts(docs.limit(0), FILE, 100).count() == 0


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_documents_match_the_encoder(spark, data_root, size):
    from tessera.llm.token_counts import document_token_counts
    base = os.path.join(data_root, size)
    tokenizer = Tokenizer.from_file(FILE)
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text").collect()}
    for r in document_token_counts(spark, base).collect():
        assert r.n_tokens == len(tokenizer.encode(texts[r.doc_id], add_special_tokens=False))
        assert r.over_limit == (r.n_tokens > 1024)
