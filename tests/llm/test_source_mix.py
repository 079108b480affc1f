import collections
import os
import re

import pytest

from tessera.llm import source_mix
from tessera.llm.source_mix import document_mix, mix_sources

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected_targets(sizes):
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weights = {s: i % 3 + 1 for i, s in enumerate(names)}
    targets, left, open_ = {}, sum(sizes.values()), set(names)
    while open_:
        part = left / sum(weights[s] for s in open_)
        over = {s for s in open_ if part * weights[s] >= 3 * sizes[s]}
        if not over:
            targets |= {s: part * weights[s] for s in open_}
            break
        targets |= {s: 3 * sizes[s] for s in over}
        left -= sum(3 * sizes[s] for s in over)
        open_ -= over
    return targets


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_sources_meet_their_targets(spark, data_root, size):
    base = os.path.join(data_root, size)
    docs = {r.doc_id: r for r in spark.read.parquet(f"{base}/documents.parquet").collect()}
    sizes = collections.Counter()
    for r in docs.values():
        sizes[r.source] += len(WORD.findall(r.text or ""))
    targets, taken = expected_targets(sizes), collections.Counter()
    got = document_mix(spark, base).collect()
    assert len(got) == len(docs)
    for r in got:
        source = docs[r.doc_id].source
        assert r.size == len(WORD.findall(docs[r.doc_id].text or "")) and 0 <= r.taken <= 3 * r.size
        assert r.source_size == sizes[source] and r.target == pytest.approx(targets[source])
        taken[source] += r.taken
    assert all(abs(taken[s] - targets[s]) <= 1 for s in sizes)
    assert sorted(map(str, got)) == sorted(map(str, document_mix(spark, base).collect()))


def test_schedule_keeps_weights_in_every_stretch(spark):
    rows = [(i, "w " * 500, "abc"[i % 3]) for i in range(1200)] + [(1, "w " * 500, "a"), (5000, None, None), (5000, None, None), (None, "", "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    pieces = [r for r in mix_sources(docs).collect() if r.position is not None]
    for low in range(0, 500, 100):
        part = collections.Counter()
        for r in pieces:
            if low <= r.position < low + 100:
                part[r.number] += r.words
        whole = sum(part.values())
        assert all(abs(part[n] / whole - n / 6) < 0.03 for n in (1, 2, 3))
    assert mix_sources(docs.limit(0)).count() == 0


def test_only_scheduled_blocks_are_taken(spark, monkeypatch):
    docs = spark.createDataFrame([(i, "w " * 700, "abc"[i % 3]) for i in range(300)], "doc_id long, text string, source string")
    whole = source_mix._slots
    pieces = mix_sources(docs).where("words > 0")
    assert pieces.where("position is null").count() == 0
    monkeypatch.setattr(source_mix, "_slots", lambda targets, count: whole(targets, count).where("turn % 2 = 0"))
    taken = mix_sources(docs).agg({"words": "sum"}).first()[0]
    assert 0.45 < taken / pieces.agg({"words": "sum"}).first()[0] < 0.55
