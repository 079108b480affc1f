"""Spelling variants: words one edit apart, found by moving a frontier of states through a trie of all words.

The trie is a table of edges (node, label, child), where a node is the hash of a prefix. A state says which word is read, at
which node it stands and what is left of it. It makes its one edit first and then follows edges whose labels equal what
is left: eight letters at the first level and twice as many at each further one, so even very long words take few levels.
A state that comes to the end of a word has found a neighbour.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import few_rows, texts_of
from tessera.session import cut_lineage

STEP = 8
CACHED_WORDS = 150_000
# Latin-1 bytes: lower-cases A-Z, keeps À to ÿ, and turns all else into spaces.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 0xC0 else 32 for c in range(256))
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def letter_runs(text: str) -> list[bytes]:
    """The text's runs of letters from A to z and À to ÿ, in Latin-1, with A-Z in lower case."""
    return text.encode("latin-1", "replace").translate(_LETTERS).split()


def word_counts(docs: DataFrame, text: str = "text", min_letters: int = 5, min_count: int = 3) -> DataFrame:
    """Words (see ``letter_runs``) of at least ``min_letters`` that occur ``min_count`` times or more, as ``word`` and ``n``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def found() -> pa.RecordBatch:
            words = [w for w in counts if len(w) >= min_letters]
            return pa.RecordBatch.from_arrays([pa.array([w.decode("latin-1") for w in words], pa.string()),
                                               pa.array([counts[w] for w in words], pa.int64())], names=["word", "n"])

        for batch in few_rows(batches):
            for value in texts_of(batch, "text"):
                counts.update(letter_runs(value))
            if len(counts) > CACHED_WORDS:
                yield found()
                counts.clear()
        yield found()

    rows = docs.select(F.col(text).alias("text")).mapInArrow(run, "word string, n long")
    return rows.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


class Spelled:
    """Hashes of all prefixes and of any stretches of a batch of words, each of which ends with a mark."""

    def __init__(self, words: list[str]) -> None:
        letters = np.frombuffer("".join(f"{w}\0" for w in words).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        self.ends = np.cumsum([len(w) + 1 for w in words])
        self.sizes = np.diff(self.ends, prepend=0)
        self.word = np.repeat(np.arange(len(words)), self.sizes)
        self.place = np.arange(len(letters)) - np.repeat(self.ends - self.sizes, self.sizes)  # within its word
        self.letters = letters
        longest = int(self.sizes.max(initial=0)) + 1
        power, self.inverse = (np.cumprod(np.array([1] + [b] * longest, np.uint64)) for b in (_BASE, _INVERSE))
        mixed = (letters + np.uint64(1)) * np.uint64(0xBF58476D1CE4E5B9)
        self.sums = np.append(np.uint64(0), np.cumsum((mixed ^ mixed >> np.uint64(29)) * power[self.place]))

    def node(self, at: np.ndarray, word: np.ndarray) -> np.ndarray:
        """The trie node of the letters before ``at``."""
        return self.sums[at] - self.sums[(self.ends - self.sizes)[word]]

    def stretch(self, at: np.ndarray, until: np.ndarray) -> np.ndarray:
        """Hash of the letters from ``at``, wherever they stand."""
        return (self.sums[until] - self.sums[at]) * self.inverse[self.place[np.minimum(at, len(self.place) - 1)]]


def _key(node: np.ndarray, label: np.ndarray) -> np.ndarray:
    """One number for a node and the label of an edge that leaves it."""
    return ((node ^ node >> np.uint64(31)) * np.uint64(0x94D049BB133111EB) + label).view(np.int64)


def _trie_edges(words: DataFrame, begin: int, size: int, skips: bool) -> DataFrame:
    """Edges of ``size`` letters (fewer at a word's end) from each node at depth ``begin`` or more: ``key`` and ``child``.

    With ``skips`` there are also edges that pass over one letter first, which is in ``skipped``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Spelled(batch.column(0).to_pylist())
            rows = []
            for skip in (0, 1)[: 1 + skips]:
                at = np.flatnonzero((found.place >= begin) & (found.place + skip < found.sizes[found.word]))
                word = found.word[at]
                until = np.minimum(at + skip + size, found.ends[word])
                keys = _key(found.node(at, word), found.stretch(at + skip, until))
                rows.append(np.stack([keys, found.letters[at].astype(np.int64) if skip else np.full(len(at), -1),
                                      found.node(until, word).view(np.int64)]))
            rows = np.concatenate(rows, 1)
            rows = rows[:, np.lexsort(rows)]
            rows = rows[:, np.append(True, (rows[:, 1:] != rows[:, :-1]).any(0))[: rows.shape[1]]]  # many words share an edge
            yield pa.RecordBatch.from_arrays([pa.array(rows[0]), pa.array(rows[1], pa.int32()), pa.array(rows[2])],
                                             names=["key", "skipped", "child"])

    return words.select("word").mapInArrow(run, "key long, skipped int, child long").repartition("key").distinct()


def _edited(words: DataFrame, levels: int) -> DataFrame:
    """A state for each letter of each word, which is left out (or replaced, if an edge passes over another one).

    ``key`` is the first edge to follow, and ``labels`` are those of the further levels.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Spelled(batch.column(0).to_pylist())
            at = np.flatnonzero(found.place + 1 < found.sizes[found.word])
            word = found.word[at]
            end = found.ends[word]
            id_ = found.node(end, word).view(np.int64)
            begins = [np.minimum(at + 1 + STEP * (2**i - 1), end) for i in range(levels + 1)]
            more = np.stack([begins[i] < end for i in range(1, levels)] or [np.zeros(len(at), bool)], 1)
            labels = np.stack([found.stretch(begins[i], begins[i + 1]) for i in range(1, levels)] or [np.zeros(len(at), np.uint64)], 1)
            lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(more.sum(1))), pa.int32()), pa.array(labels[more].view(np.int64)))
            keys = _key(found.node(at, word), found.stretch(begins[0], begins[1]))
            yield pa.RecordBatch.from_arrays([pa.array(id_), pa.array(keys), pa.array(found.letters[at].astype(np.int32)), lists],
                                             names=["id", "key", "letter", "labels"])

    return words.select("word").mapInArrow(run, "id long, key long, letter int, labels array<long>")


def _next_keys(states: DataFrame) -> DataFrame:
    """States with the key of their next edge."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            keys = _key(*(b.column(i).to_numpy().view(np.uint64) for i in (1, 2)))
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(keys), b.column(3)], names=["id", "key", "labels"])

    rest = F.expr("slice(labels, 2, size(labels))")
    return states.select("id", "node", F.col("labels")[0], rest).mapInArrow(run, "id long, key long, labels array<long>")


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words (``word``, ``near``, in both orders) that differ by one inserted, deleted or replaced letter."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = Spelled(b.column(0).to_pylist())
            yield pa.RecordBatch.from_arrays([pa.array(found.node(found.ends, np.arange(len(found.ends))).view(np.int64)), b.column(0)],
                                             names=["id", "word"])

    longest = words.agg(F.max(F.length("word"))).first()[0] or 0
    levels = 1
    while STEP * (2**levels - 1) < longest + 1:
        levels += 1
    edges = _trie_edges(words, 0, STEP, skips=True)
    # of two words that replace a letter, one is enough
    states = _edited(words, levels).join(edges, "key").where("skipped < letter").select("id", F.col("child").alias("node"), "labels")
    pairs = None
    for level in range(1, levels + 1):
        states = cut_lineage(states)
        done = states.where("size(labels) = 0").select("id", F.col("node").alias("other"))
        pairs = done if pairs is None else pairs.union(done)
        if level < levels:
            edges = _trie_edges(words, STEP * (2**level - 1), STEP * 2**level, skips=False)
            states = _next_keys(states.where("size(labels) > 0")).join(edges, "key").select("id", F.col("child").alias("node"), "labels")
    names = words.select("word").mapInArrow(run, "id long, word string")
    both = pairs.distinct().join(names, "id").join(names.toDF("other", "near"), "other").select("word", "near")
    both = both.where("word != near and levenshtein(word, near, 1) = 1")  # hashes can agree by chance
    return both.select(F.explode(F.array(F.struct("word", "near"), F.struct(F.col("near").alias("word"), F.col("word").alias("near")))).alias("x")).select("x.*")


def spelling_forms(words: DataFrame, ratio: int = 2) -> DataFrame:
    """Groups words (``word``, ``n``) with the more frequent word that they are probably variants of.

    A word's ``form`` is its most frequent near word, if that occurs at least ``ratio`` times as often (of equally
    frequent ones the first in code-point order). ``root`` is where following forms ends; a word without a form is its own.
    ``n_near`` counts near words, and ``form_n`` is the form's frequency.

    Words must be distinct. Null words and counts are left out, further columns are ignored, and an empty table gives no rows.
    """
    words = cut_lineage(words.where("word is not null and n is not null").select("word", "n"))
    near = near_words(words).join(words.toDF("near", "near_n"), "near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    found = cut_lineage(words.join(best, "word", "left").withColumn("form_n", F.when(-F.col("best.less") >= ratio * F.col("n"), -F.col("best.less"))).select(
        "word", F.when(F.col("form_n").isNotNull(), F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n"))
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:  # each turn doubles how far a root is, and forms grow in frequency, so few turns are needed
        further = roots.toDF("root", "further")
        moved = cut_lineage(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")))
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            break
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
