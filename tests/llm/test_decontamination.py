import hashlib
import os
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tessera.llm import decontamination
from tessera.llm.decontamination import contaminated_documents, find_passages
from tessera.llm.fm_index import FMIndex

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


@settings(max_examples=150, deadline=None)
@given(st.lists(st.integers(0, 4), min_size=1, max_size=120), st.integers(1, 4), st.integers(1, 5))
def test_index_finds_every_place(text, length, times):
    text = np.array(text * times)
    patterns = np.array([[(i * 7 + j * i) % 6 - 1 for j in range(length)] for i in range(40)])
    which, places = FMIndex(text).search(patterns)
    expected = {(p, i) for p, pattern in enumerate(patterns) for i in range(len(text) - length + 1)
                if (text[i:i + length] == pattern).all()}
    assert len(which) == len(expected) and set(zip(which.tolist(), places.tolist())) == expected


def brute_force(docs, items):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    words = lambda t: WORD.findall((t or "").translate(lower))
    windows = {}
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - 12) if w else 0):
            windows.setdefault(tuple(w[i:i + 13]), set()).add(str(item))
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for n in {len(x) for x in windows}:
            for i in range(len(w) - n + 1):
                if tuple(w[i:i + n]) in windows:
                    hit |= set(range(i, i + n))
                    found |= windows[tuple(w[i:i + n])]
        yield doc, len(w), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), \
            len(hit) > 0 and 20 * len(hit) >= len(w)


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "odd"])
def test_documents_match_brute_force(spark, data_root, size):
    base = os.path.join(data_root, size)
    read = lambda name, key: [tuple(r) for r in spark.read.parquet(f"{base}/{name}.parquet").select(key, "text").collect()]
    expected = set(brute_force(read("documents", "doc_id"), read("benchmark", "item_id")))
    got = [tuple(r) for r in contaminated_documents(spark, base).collect()]
    assert len(got) == len(expected) and set(got) == expected and any(r[-1] for r in got)


def test_odd_rows_and_benchmark_blocks(spark, monkeypatch):
    items = spark.createDataFrame([(1, "Tiny item"), (1, "Tiny item"), (2, None), (None, "no id"), (3, "..."), (10, "other tiny, ITEM")],
                                  "item_id long, text string")
    rows = [(1, "a tiny item! and another TINY-item", "x"), (1, "a tiny item! and another TINY-item", "x"), (2, None, None), (3, "", "y"), (None, "no id", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_hit string")
    first = sorted(map(str, find_passages(docs, items).collect()))
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 12)  # the same benchmark in several blocks
    assert sorted(map(str, find_passages(docs, items).collect())) == first
    got = find_passages(docs, items).where("doc_id = 1").first()
    assert (got.n_hit, got["items"], [tuple(s) for s in got.spans]) == (4, ["1"], [(1, 3), (5, 7)])
    assert find_passages(docs.limit(0), items).count() == 0
    assert {r.n_hit for r in find_passages(docs, items.limit(0)).collect()} == {0}
