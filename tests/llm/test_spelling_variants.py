import random
from collections import Counter

from tessera.llm.spelling_variants import near_words, spelling_forms, word_counts


def edits(word, letters):
    """All texts one edit away."""
    out = {word[:i] + word[i + 1 :] for i in range(len(word))}
    for c in letters:
        out |= {word[:i] + c + word[i + 1 :] for i in range(len(word))} | {word[:i] + c + word[i:] for i in range(len(word) + 1)}
    return out - {word}


def by_hand(counts):
    letters = {c for w in counts for c in w}
    near = {w: [v for v in edits(w, letters) if v in counts] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def test_forms_equal_trying_all_edits(spark):
    rng = random.Random(5)
    counts = {"".join(rng.choices("abé", k=rng.randint(4, 9))): rng.randint(1, 60) for _ in range(1500)}
    for size in (7, 8, 9, 15, 16, 17, 24, 25, 26, 70, 3000):  # around the ends of levels
        word = "".join(rng.choices("abcdefgh", k=size))
        counts |= {word: 90, "x" + word: 40, word + "x": 20, word[1:]: 45, word[: size // 2] + "x" + word[size // 2 + 1 :]: 9}
    counts |= {"a" * size: size * size for size in range(5, 40)} | {"\U0001F600bcde": 3, "bcde": 8}
    rows = spark.createDataFrame([(w, n, "x") for w, n in counts.items()] + [(None, 3, "x"), ("nulls", None, "x")], "word string, n long, root string")
    got = [tuple(r) for r in spelling_forms(rows.repartition(5)).collect()]
    assert len(got) == len(set(got)) and set(got) == by_hand(counts)


def test_words_are_counted_in_whole_texts(spark):
    texts = ["Café café CAFÉ naïve1naïve naïve", "x" * 100_000, "x" * 100_000 + " Ātable ātable table", None, "", "Straße_straße straße " * 2]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    expected = Counter({"naïve": 3, "table": 3, "straße": 6})
    assert dict(word_counts(docs).collect()) == expected
    assert dict(word_counts(docs, min_count=2).collect()) == expected | {"x" * 100_000: 2}


def test_accents_in_capitals_stay(spark):
    docs = spark.createDataFrame([("ÉCOLE école École",)] * 3, "text string")
    assert dict(word_counts(docs).collect()) == {"École": 6, "école": 3}


def test_empty_tables_give_no_rows(spark):
    empty = spark.createDataFrame([], "word string, n long, text string")
    assert spelling_forms(empty).count() == 0 and near_words(empty).count() == 0 and word_counts(empty).count() == 0
