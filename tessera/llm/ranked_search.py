"""Ranked lexical search: the best documents for each of many queries, found with a tree of queries and trees of documents.

Each node of a tree holds the largest value of every term below it. The product of two nodes bounds the score of every
query and document below them, so a pair that can't reach the weakest ranked score of its queries is dropped whole.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.common import texts_of
from tessera.llm.decontamination import words_of
from tessera.session import scratch_path
from tessera.sources.tables import read_table

BLOCK_BYTES = 1_000_000
FAN_OUT = 16
TREE_CELLS = 8_000_000
SEED_SHARE = 16
UNIT = 1_000_000  # no term's share of a score is larger, before its weight


def query_blocks(items: DataFrame, item: str, text: str) -> Iterator[dict[str, Counter]]:
    """Term counts of the queries, in blocks of about 1 MB of text, so that the driver and tasks hold one at a time."""
    rows = items.select(F.col(item).cast("string").alias("item"), F.col(text).alias("text")).where("item is not null and text is not null")
    size = rows.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    parts = size // BLOCK_BYTES + 1
    for i in range(parts):
        block: dict[str, Counter] = {}
        for name, value in rows.where(F.pmod(F.xxhash64("item"), F.lit(parts)) == i).distinct().orderBy("item", "text").collect():
            block.setdefault(name, Counter()).update(words_of(value))
        yield {name: terms for name, terms in block.items() if terms}


def term_vectors(docs: DataFrame, terms: dict[bytes, int], doc: str, text: str) -> DataFrame:
    """Each document's number of words ``n``, and its counts ``tf`` of the given ``terms``."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            sizes, found = [], []
            for value in texts_of(batch, "text"):
                words = words_of(value)
                sizes.append(len(words))
                found.append(np.unique(np.array([known[w] for w in words if w in known], np.int32), return_counts=True))
            ends = pa.array(np.cumsum([0, *(len(ids) for ids, _ in found)]), pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate([pair[i] for pair in found]), pa.int32())) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), *lists], names=["doc", "n", "terms", "tf"])

    rows = docs.select(F.col(doc).cast("long").alias("doc"), F.col(text).alias("text")).where("doc is not null")
    return rows.mapInArrow(run, "doc long, n long, terms array<int>, tf array<int>")


class QueryTree:
    """Queries as rows of term weights, with two levels of groups that hold the largest weight of each term."""

    def __init__(self, weights: list[dict[int, int]], terms: int) -> None:
        exact = max((sum(w.values()) for w in weights), default=0) * UNIT < 2**53
        self.kind, self.terms = np.float64 if exact else np.int64, terms
        # Queries with the same rare word are neighbours.
        order = sorted(range(len(weights)), key=lambda i: max((w, t) for t, w in weights[i].items()))
        self.leaves = [self._group(order[i : i + FAN_OUT], weights) for i in range(0, len(order), FAN_OUT)]
        self.tops = []
        for i in range(0, len(self.leaves), FAN_OUT):
            below = self.leaves[i : i + FAN_OUT]
            top = np.zeros(terms, self.kind)
            for _, columns, rows in below:
                top[columns] = np.maximum(top[columns], rows.max(0))
            columns = np.flatnonzero(top)
            self.tops.append((np.concatenate([members for members, _, _ in below]), columns, top[columns], below))

    def _group(self, members: list[int], weights: list[dict[int, int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        columns = np.unique([t for m in members for t in weights[m]])
        rows = np.zeros((len(members), len(columns)), self.kind)
        for row, m in zip(rows, members):
            row[np.searchsorted(columns, list(weights[m]))] = list(weights[m].values())
        return np.array(members), columns, rows


class Ranking:
    """The best ``k`` documents of each query so far, and the (score, document) that a new one has to beat."""

    def __init__(self, queries: int, k: int, floors: dict[int, tuple[int, int]]) -> None:
        self.k, self.best = k, [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in range(queries)]
        self.score, self.doc = np.ones(queries, np.int64), np.full(queries, np.iinfo(np.int64).max)
        for query, (score, doc) in floors.items():
            self.score[query], self.doc[query] = score, doc

    def add(self, query: int, scores: np.ndarray, docs: np.ndarray) -> None:
        """Takes what is no worse than the floor."""
        fit = (scores > self.score[query]) | ((scores == self.score[query]) & (docs <= self.doc[query]))
        if fit.any():
            scores, docs = (np.concatenate(pair) for pair in zip(self.best[query], (scores[fit], docs[fit])))
            order = np.lexsort((docs, -scores))[: self.k]
            self.best[query] = scores[order], docs[order]
            if len(order) == self.k:
                self.score[query], self.doc[query] = scores[order[-1]], docs[order[-1]]


def search(tree: QueryTree, ranking: Ranking, docs: np.ndarray, impacts: np.ndarray) -> None:
    """Ranks documents, given as rows of term impacts, by descending the tree of queries and one of the rows together."""
    starts = np.arange(0, len(docs), FAN_OUT)
    leaves = np.maximum.reduceat(impacts, starts)
    tops = np.maximum.reduceat(leaves, np.arange(0, len(leaves), FAN_OUT))
    for members, columns, top, groups in tree.tops:
        wide = np.flatnonzero(tops[:, columns] @ top >= ranking.score[members].min())
        near = np.flatnonzero(np.isin(np.arange(len(leaves)) // FAN_OUT, wide))
        for queries, columns, rows in groups:
            if not len(near):
                break
            close = near[leaves[np.ix_(near, columns)] @ rows.max(0) >= ranking.score[queries].min()]
            own = (starts[close][:, None] + np.arange(FAN_OUT)).ravel()
            own = own[own < len(docs)]
            if len(own):
                scores = (impacts[np.ix_(own, columns)] @ rows.T).astype(np.int64)
                for i in np.flatnonzero((scores >= ranking.score[queries]).any(0)):
                    ranking.add(queries[i], scores[:, i], docs[own])


def _best(vectors: DataFrame, weights: list[dict[int, int]], terms: int, n_docs: int, n_words: int, k: int,
          floors: dict[int, tuple[int, int]]) -> DataFrame:
    """The best documents of each query among those of each task, as rows (``query``, ``doc``, ``score``)."""
    shared = vectors.sparkSession.sparkContext.broadcast((weights, floors))
    rarity = np.zeros(terms, np.int64)
    for row in weights:
        for t, w in row.items():
            rarity[t] = max(rarity[t], w)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, floors = shared.value
        tree, ranking = QueryTree(weights, terms), Ranking(len(weights), k, floors)
        size = max(FAN_OUT, TREE_CELLS // terms)
        for batch in batches:
            docs, n = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            lists = [batch.column(i) for i in (2, 3)]
            counts = np.diff(lists[0].offsets.to_numpy())
            at, tf = (values.flatten().to_numpy().astype(np.int64) for values in lists)
            rows = np.repeat(np.arange(len(docs)), counts)
            impact = 1000 * UNIT * tf // (1000 * tf + 12 * (75 + 25 * n * n_docs // n_words)[rows])
            # Documents with the same rare word are neighbours too.
            rarest = np.zeros(len(docs), np.int64)
            np.maximum.at(rarest, rows, rarity[at] * terms + at)
            place = np.empty(len(docs), np.int64)
            place[np.argsort(rarest, kind="stable")] = np.arange(len(docs))
            docs = docs[np.argsort(place)]
            rows = place[rows]
            for begin in range(0, len(docs), size):
                own = (rows >= begin) & (rows < begin + size)
                impacts = np.zeros((min(size, len(docs) - begin), terms), tree.kind)
                impacts[rows[own] - begin, at[own]] = impact[own]
                search(tree, ranking, docs[begin : begin + size], impacts)
        found = [(np.full(len(docs), query), docs, scores) for query, (scores, docs) in enumerate(ranking.best) if len(docs)]
        if found:
            columns = [pa.array(np.concatenate(column), pa.int64()) for column in zip(*found)]
            yield pa.RecordBatch.from_arrays(columns, names=["query", "doc", "score"])

    return vectors.where("size(terms) > 0").mapInArrow(run, "query long, doc long, score long")


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def best_documents(docs: DataFrame, items: DataFrame, k: int = 20, doc: str = "doc_id", item: str = "item_id", text: str = "text") -> DataFrame:
    """Ranks documents for each item by a whole-number form of BM25: ``item_id``, ``rank``, ``doc_id`` and ``score``.

    Words are runs of letters and digits, with A-Z lower-cased. Documents are read once for each block of items (1 MB of
    text); their counts of the items' words are written under the checkpoint folder. A first search of every 16th
    document gives each item a score that its ranked documents must reach, so tasks return few others. Nothing is
    approximate: bounds only drop what can't be ranked.

    Ties are ranked by ascending document id. Null and empty texts have no words and don't count as documents. Documents
    without an id are left out, as are items without an id or words. Rows with the same document id are ranked one by one;
    rows with the same item id make one item, and equal ones count once. Other columns are ignored, and
    empty tables give no rows.
    """
    spark, result = docs.sparkSession, None
    for block in query_blocks(items, item, text):
        terms = {t: i for i, t in enumerate(dict.fromkeys(t for counts in block.values() for t in counts))}
        path = scratch_path(spark, "vectors") + "/rows"
        term_vectors(docs, terms, doc, text).write.parquet(path)
        vectors = spark.read.parquet(path)
        n_docs, n_words = vectors.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
        held = dict(vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect())  # at most the block's words
        weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held.get(i, 0) + 1))) for t, i in terms.items()}
        names, counts = list(block), list(block.values())
        weights = [{terms[t]: weight[t] * c for t, c in own.items()} for own in counts]
        about = (weights, max(1, len(terms)), n_docs, max(1, n_words), k)
        seeds = vectors.where(F.pmod(F.xxhash64("doc"), F.lit(SEED_SHARE)) == 0)
        seeds = seeds.repartition(vectors.rdd.getNumPartitions() // SEED_SHARE + 1)
        floors = {r.query: (r.score, r.doc) for r in _ranked(_best(seeds, *about, {}), k).where(F.col("rank") == k).collect()}
        found = _ranked(_best(vectors, *about, floors), k)
        ids = spark.createDataFrame(list(enumerate(names)), "query long, item string")
        found = found.join(F.broadcast(ids), "query").select(
            F.col("item").cast(items.schema[item].dataType).alias("item_id"), F.col("rank").cast("int").alias("rank"),
            F.col("doc").alias("doc_id"), "score")
        result = found if result is None else result.union(found)
    return result


def benchmark_neighbours(spark: SparkSession, base: str) -> DataFrame:
    """The 20 documents that share most with each benchmark item."""
    return best_documents(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
