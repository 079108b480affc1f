import collections
import itertools
import os
import random

import pyarrow as pa

from tessera.llm.components import shared_entries
from tessera.llm.fuzzy_lines import BANDS, band_entries, fuzzy_line_groups, similar


def test_similar_lines_share_a_group(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))
    lines = {(r.doc_id, i): x for r in docs.collect() for i, x in enumerate((r.text or "").split("\n")) if x.strip(" \t\n\v\f\r")}
    sets = {x: {x[i:i + 5] for i in range(len(x) - 4)} for x in lines.values()}
    having = collections.defaultdict(set)
    for x, parts in sets.items():
        for p in sorted(parts)[::7]:
            having[p].add(x)
    pairs = {p for xs in having.values() if len(xs) < 60 for p in itertools.combinations(sorted(xs), 2)}
    alike = {(a, b) for a, b in pairs if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])}
    got = {(r.doc_id, r.line): r for r in fuzzy_line_groups(docs).collect()}
    assert got.keys() == lines.keys()
    group = {lines[k]: (r.group_key, r.group_line) for k, r in got.items()}
    assert all(group[x] == (got[k].group_key, got[k].group_line) for k, x in lines.items())
    assert sum(group[a] == group[b] for a, b in alike) >= 0.98 * len(alike)
    assert sum(r.kept for r in got.values()) == len(set(group.values()))


def test_odd_rows(spark):
    long = "some rather long line that is here to be found again with only a little change at its end"
    rows = [(1, f"{long}\n\n  \nab", 1), (2, f"{long}!\nab", 1), (3, None, 1), (4, "", 1), (5, "ac", 1), (5, "ac", 1), (None, "x " * 30_000, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, line int")
    got = {(r.doc_id, r.line): (r.group_key, r.group_line, r.kept) for r in fuzzy_line_groups(docs).collect()}
    assert got == {(1, 0): (1, 0, True), (1, 3): (1, 3, True), (2, 0): (1, 0, False), (2, 1): (1, 3, False), (5, 0): (5, 0, True),
                   (None, 0): (None, 0, True)}
    assert fuzzy_line_groups(docs.limit(0)).count() == 0


def test_short_lines_among_others_have_no_entries():
    entries = band_entries(pa.array(["a line of some length", "short", "", "another line of text", "abcdefgh"])).to_pylist()
    assert [e and len(e) for e in entries] == [BANDS, None, None, BANDS, BANDS]


def test_similarity_is_that_of_character_shingles():
    lines = ["abcdefghijklmnop", "äöü€𝄞 ßabcdefgh", "aaaaaaaaaaaaaaaa", "abc", "tiny line", "abcdefgh"]
    others = ["abcdefghijklmnoq", "äöü€𝄞 ßabcdefghi", "aaaaaaa", "abc", "other line", "abcdefghi"]
    shingles = lambda t: {t[i:i + 5] for i in range(len(t) - 4)}
    wanted = [len(shingles(a) & shingles(b)) >= 0.8 * len(shingles(a) | shingles(b)) for a, b in zip(lines, others)]
    assert similar(pa.array(lines), pa.array(others)).tolist() == wanted


def test_changed_copies_of_a_common_line_are_one_group(spark):
    common = "Subscribe to our weekly letter and never miss a story or an offer."
    copies = sorted({common[:i] + c + common[i + 1:] for i in range(len(common)) for c in "#%+=@"})
    docs = spark.createDataFrame([(0, common), *((i + 1, c) for i, c in enumerate(copies))], "doc_id long, text string")
    assert len(copies) > 300
    assert {r.group_key for r in fuzzy_line_groups(docs).collect()} == {0}


def test_similar_lines_of_every_length_share_a_band():
    rng = random.Random(9)
    share = lambda a, b: [bool(set(x) & set(y)) for x, y in zip(band_entries(pa.array(a)).to_pylist(), band_entries(pa.array(b)).to_pylist())]
    menu = ["Read more", "Contact us", "Sign up today", "Privacy policy", "-" * 40]
    assert all(share(menu, ['"Read more', "-Contact us", "sign up today", "privacy policy", "-" * 90]))
    for length in (10, 14, 20, 30, 40, 49, 50, 55, 63, 64, 65, 80, 120):
        lines = ["".join(rng.choices("abcdefghijklmnop ", k=length - 1)) + "x" for _ in range(400)]
        changed = ["#" * max(1, length // 12) + x for x in lines]
        assert all(similar(pa.array(lines), pa.array(changed))) and sum(share(lines, changed)) >= 0.98 * 400


def test_only_shared_entries_are_kept(spark):
    rows = [(1, 10), (1, 10), (2, 10), (1, 11), (3, 12), (3, 12), (4, 13), (5, 13), (6, 13)]
    got = shared_entries(spark.createDataFrame(rows, "node long, entry long")).collect()
    assert sorted(map(tuple, got)) == [(1, 10), (2, 10), (4, 13), (5, 13), (6, 13)]


def test_lines_that_begin_with_repeats_are_signed_by_all_their_shingles():
    varied = "".join(chr(97 + i * i % 23) + chr(97 + i // 20) for i in range(200))
    entries = band_entries(pa.array(["-" * 300, "-" * 300 + varied, varied])).to_pylist()
    assert [len(e) for e in entries] == [BANDS] * 3 and not set(entries[0]) & set(entries[1])
