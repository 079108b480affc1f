import collections
import itertools
import os
import random

import numpy as np

from tessera.llm import components as parts
from tessera.llm.components import connected_components, joining_links
from tessera.llm.near_duplicates import document_groups, keep_one_of_each_group, near_duplicate_groups


def components(links):
    root = {}
    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x
    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {x: find(x) for x in root}


def test_components_match_union_find(spark):
    rng = random.Random(4)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(190)] + [(1000 + i, 1001 + i) for i in range(40)] + [(5, 5)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {n: r for n, r in components(links).items() if n != r}


def test_finds_similar_documents_and_leaves_others(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    texts = {r.doc_id: (r.text or "").split() for r in spark.read.parquet(f"{base}/documents.parquet").collect()}
    sets = {i: {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} for i, w in texts.items()}
    having = collections.defaultdict(set)
    for i, s in sets.items():
        for x in s:
            having[x].add(i)
    pairs = {p for ids in having.values() for p in itertools.combinations(sorted(ids), 2)}
    alike = {(a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b]) for a, b in pairs}
    got = {r.doc_id: r.group_id for r in document_groups(spark, base).collect()}
    assert len(got) == len(texts)
    close = [p for p, s in alike.items() if s >= 0.82]
    assert len(close) > 50 and sum(got[a] == got[b] for a, b in close) >= 0.99 * len(close)
    truth = components([p for p, s in alike.items() if s >= 0.78])
    assert all(truth.get(i, i) == truth.get(g, g) for i, g in got.items())


def test_odd_rows_and_large_groups(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    template = rng.choices(words, k=300)
    rows = [(i, " ".join([*template[:i % 290], "new", *template[i % 290 + 1:]]), "x") for i in range(400)]
    rows += [(900, None, "x"), (901, "", "x"), (None, "lone text", "x"), (903, "a b", "x"), (903, "a b", "x"), (904, "a b c", "x"),
             (905, "long " * 50_000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, node string")
    assert {r.group for r in near_duplicate_groups(docs).collect()} == {0, 900, None, 903, 904, 905}
    kept = keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["0", "900", "903", "904", "905", "None"]
    assert keep_one_of_each_group(docs.limit(0)).count() == 0


def test_copies_that_only_resemble_their_original_are_one_group(spark):
    rng = random.Random(5)
    original = [f"w{rng.randrange(5000)}" for _ in range(304)]
    texts = [original]
    for i in range(300):
        copy = list(original)
        for place in range(rng.randrange(40), 304, 50):  # six or so words, too far apart to share a shingle
            copy[place] = f"new{i}"
        texts.append(copy)
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert {r.group for r in near_duplicate_groups(docs).collect()} == {0}


def test_chains_without_a_centre_are_joined_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(parts, "BLOCK_NODES", 20)
    rng = random.Random(6)
    start = [f"w{i}" for i in range(400)]
    rows = []
    for chain in range(3):
        text = [f"c{chain}"] * 5 + start
        order = rng.sample(range(5, 300), 60)
        for i, place in enumerate(order):
            text[place:place + 5] = [f"c{chain}n{i}x{k}" for k in range(5)]
            rows.append((chain * 100 + i, " ".join(text)))
    got = {r.first: r.group for r in near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    sets = {i: {tuple(w[k:k + 5]) for k in range(len(w) - 4)} for i, w in ((i, t.split()) for i, t in rows)}
    truth = components([(a, b) for a, b in itertools.combinations(sorted(sets), 2) if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])])
    assert got == {i: truth.get(i, i) for i in sets}


def test_joining_links_match_all_pairs():
    rng = np.random.default_rng(8)
    sets = [np.unique(np.where(rng.random(30) < 0.08, rng.integers(100, 999, 30), np.arange(30) + 30 * (i % 3))) for i in range(90)]
    alike = lambda i, j: len(np.intersect1d(sets[i], sets[j])) >= 0.8 * len(np.union1d(sets[i], sets[j]))
    links = joining_links(sets, np.arange(90) // 2, 0.8)
    given = [(i, i + 1) for i in range(0, 90, 2)]
    assert all(alike(i, j) for i, j in links)
    assert components(links + given) == components([p for p in itertools.combinations(range(90), 2) if alike(*p)] + given)
