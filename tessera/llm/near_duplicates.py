"""Near-duplicate documents by order MinHash.

A sketch takes, for each of its hash functions, the three smallest of a text's five-word shingles (each labelled with
its number among equal ones) and keeps them in text order, so texts agree on it only if they share shingles in the
same order. Texts that share a sketch entry are aligned with the smallest and the largest text number of that entry,
which joins most groups. Where that leaves an entry's texts in different groups, all of these are compared.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import BoundedCache, texts_of
from tessera.llm.components import candidate_pairs, joining_links, similar_components
from tessera.session import scratch_path
from tessera.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
FUNCTIONS = 16
TAKEN = 3
_WORDS = BoundedCache(lambda word: xxhash.xxh64_intdigest(word.encode()), 150_000)  # workers keep it for later jobs
_MULTIPLIERS = np.random.default_rng(11).integers(1, 2**63, FUNCTIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: str) -> np.ndarray:
    """Hashes of the text's runs of five words, or of all its words if it has fewer, made distinct by their count."""
    words = np.array([_WORDS[w] for w in text.split()], np.uint64)
    size = min(SHINGLE_WORDS, len(words))
    found = np.zeros(max(0, len(words) - size + 1) if size else 0, np.uint64)
    for i in range(size):
        found = found * _STEP + words[i : i + len(found)]
    found ^= found >> np.uint64(29)
    order = np.argsort(found, kind="stable")
    again = np.flatnonzero(found[order][1:] == found[order][:-1]) + 1
    if len(again):
        begin = np.arange(len(found))
        begin[again] = 0
        count = np.arange(len(found)) - np.maximum.accumulate(begin)
        found[order] += count.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    return found


def sketch(found: np.ndarray) -> np.ndarray:
    """One number for each hash function; none for a text without words."""
    if not len(found):
        return np.zeros(0, np.int64)
    entries, most = np.empty(FUNCTIONS, np.uint64), max(1, 1_000_000 // len(found))
    for i in range(0, FUNCTIONS, most):
        factors = _MULTIPLIERS[i : i + most, None]
        mixed = found * factors
        mixed = (mixed ^ mixed >> np.uint64(32)) * factors
        least = np.argpartition(mixed, min(TAKEN, len(found)) - 1, axis=1)[:, :TAKEN]
        least.sort(axis=1)
        own = np.zeros(len(factors), np.uint64)
        for column in found[least].T:
            own = (own ^ column) * _STEP + factors[:, 0]
        entries[i : i + most] = own
    return entries.view(np.int64)


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Shingles that an alignment of both texts shares, as a part of all their shingles.

    Labelled shingles are distinct, so the best alignment is the longest rising run of places in ``b``. Only a band
    around the diagonal can be part of an alignment that reaches the threshold.
    """
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    near = np.abs(i - j) <= (1 - SIMILARITY) / (1 + SIMILARITY) * (len(a) + len(b)) + 1
    places = j[near][np.argsort(i[near])]
    if (np.diff(places) < 0).any():
        ends: list[int] = []
        for place in places.tolist():
            at = bisect_left(ends, place)
            ends[at : at + 1] = [place]
        shared = len(ends)
    else:
        shared = len(places)
    return shared / max(1, len(a) + len(b) - shared)


def _link(texts: list[str], roots: np.ndarray) -> list[tuple[int, int]]:
    sets = [shingles(t) for t in texts]
    return joining_links(sets, roots, SIMILARITY, lambda i, j: similarity(sets[i], sets[j]) >= SIMILARITY)


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Groups of equal and similar texts, similar meaning that 0.8 of their five-word shingles are shared in order.

    Returns a row for each distinct text: ``node`` (its hash), ``first`` (its smallest key) and ``group`` (the smallest
    key in its group). Null and empty texts count as equal. Rows with a null key take part; a group that has no other
    key gets a null one. Repeated rows are copies. An empty table gives no rows.
    """
    folder = scratch_path(docs.sparkSession, "near-duplicates")
    read = docs.sparkSession.read.parquet
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text")).withColumn("node", F.xxhash64("text"))

    def sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries = [sketch(shingles(t)) for t in texts_of(batch, "text")]
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("node"), pa.array(entries, pa.list_(pa.int64()))],
                                             names=["key", "node", "entries"])

    kind = dict(docs.dtypes)[key]
    rows.select("key", "node", "text").mapInArrow(sketches, f"key {kind}, node long, entries array<long>").write.parquet(f"{folder}/sketches")
    found = read(f"{folder}/sketches")
    entries = found.select("node", F.explode("entries").alias("entry"))
    candidate_pairs(entries).write.parquet(f"{folder}/pairs")
    pairs = read(f"{folder}/pairs")

    # one copy of each text: joined by text and key, a text with many copies goes to many tasks
    firsts = found.groupBy("node").agg(F.min("key").alias("first"))
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(firsts, "node")
    one = (rows["node"] == wanted["node"]) & rows["key"].eqNullSafe(wanted["first"])
    rows.join(wanted, one, "left_semi").select("node", "text").dropDuplicates(["node"]).write.parquet(f"{folder}/texts")
    texts = read(f"{folder}/texts")

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = BoundedCache(shingles, 64, longest=10**9)  # a group's texts meet the same partner
        for batch in batches:
            alike = [similarity(shingles(a), known[b]) >= SIMILARITY for a, b in zip(texts_of(batch, "text_a"), texts_of(batch, "text_b"))]
            yield batch.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))

    roots = similar_components(entries, pairs, texts, confirm, _link)
    firsts = firsts.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    groups = firsts.groupBy("root").agg(F.min("first").alias("group"))
    return firsts.join(groups, "root").select("node", "first", "group")


def keep_one_of_each_group(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without near duplicates: of each group, one row with the smallest key stays."""
    groups = near_duplicate_groups(docs, key, text).where(F.col("first").eqNullSafe(F.col("group"))).select("node", "first")
    winners = groups.withColumnsRenamed({"node": "_node", "first": "_first"})
    rows = docs.withColumn("_node", F.xxhash64(F.coalesce(F.col(text), F.lit(""))))
    return rows.join(winners, "_node").where(F.col(key).eqNullSafe(F.col("_first"))).dropDuplicates(["_node"]).select(docs.columns)


def document_groups(spark: SparkSession, base: str) -> DataFrame:
    """Each document with the smallest id of its group of near duplicates."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    groups = near_duplicate_groups(docs).select("node", F.col("group").alias("group_id"))
    rows = docs.select("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("node"))
    return rows.join(groups, "node").select("doc_id", "group_id")
