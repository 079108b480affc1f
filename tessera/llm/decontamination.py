"""Benchmark decontamination: an FM-index for each shard of documents, searched for all benchmark passages."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.common import texts_of
from tessera.llm.fm_index import FMIndex
from tessera.sources.tables import read_table

WINDOW = 13
SHARD_WORDS = 1_000_000
BLOCK_BYTES = 16_000_000
SPAN_TYPE = pa.struct([("start", pa.int64()), ("end", pa.int64())])
# Lower-cases A-Z and turns each ASCII character that is no letter or digit into a space.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))


def words_of(text: str) -> list[bytes]:
    return text.encode().translate(_FOLD).split()


class Passages:
    """The distinct windows of a block of benchmark items, and which items have each."""

    def __init__(self, items: list[tuple[str, str]]) -> None:
        found: dict[tuple, set] = {}
        for item, text in items:
            words = words_of(text)
            for i in range(max(1, len(words) - WINDOW + 1) if words else 0):
                found.setdefault(tuple(words[i : i + WINDOW]), set()).add(item)
        self.ids = {w: i for i, w in enumerate(dict.fromkeys(w for window in found for w in window), 1)}
        self.by_length = []  # patterns of equal length, and their items
        for n in sorted({len(w) for w in found}):
            own = [w for w in found if len(w) == n]
            self.by_length.append((np.array([[self.ids[w] for w in window] for window in own]), [found[w] for w in own]))

    def find(self, docs: list[list[bytes]]) -> tuple[np.ndarray, dict[int, set]]:
        """Marks of the documents' words, laid end to end, that lie in an occurrence, and the items of each document."""
        ids, sizes = self.ids, [len(d) + 1 for d in docs]
        flat = np.zeros(sum(sizes), np.int64)  # a zero ends each document
        ends = np.cumsum(sizes)
        for words, size, end in zip(docs, sizes, ends):
            flat[end - size : end - 1] = [ids.get(w, 0) for w in words]
        # No passage has a word that isn't in the benchmark, so a run of such words is one symbol.
        kept = np.flatnonzero((flat > 0) | np.append(True, flat[:-1] > 0))
        edges, items = np.zeros(len(flat) + 1, np.int64), {}
        index = FMIndex(flat[kept])
        for patterns, owners in self.by_length:
            which, places = index.search(patterns)
            starts = kept[places]
            edges += np.bincount(starts, minlength=len(edges)) - np.bincount(starts + patterns.shape[1], minlength=len(edges))
            own = np.searchsorted(ends, starts, side="right")
            for doc, pattern in np.unique(np.stack([own, which], 1), axis=0):
                items.setdefault(int(doc), set()).update(owners[pattern])
        return np.cumsum(edges[:-1]) > 0, items


def benchmark_blocks(benchmark: DataFrame, item: str = "item_id", text: str = "text") -> list:
    """Broadcasts the benchmark in blocks of about 16 MB of text, so that tasks hold one bounded block at a time."""
    rows = benchmark.select(F.col(item).cast("string").alias("item"), F.col(text).alias("text")).where("item is not null and text is not null")
    size = rows.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    parts = size // BLOCK_BYTES + 1
    context = benchmark.sparkSession.sparkContext
    return [context.broadcast([tuple(r) for r in rows.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == i).collect()])
            for i in range(parts)]


def find_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Adds to each row the words that lie in benchmark passages.

    A passage is 13 consecutive words of an item, or all words of a shorter item. New columns: ``n_words``,
    ``n_hit``, ``items`` (ids of the items with a passage here, sorted as strings) and ``spans`` (merged ranges of
    hit words, ends excluded). Null and empty texts have no words. Items without an id or words are no benchmark
    text; repeated items count once. Columns named like a new one are replaced.
    """
    blocks = benchmark_blocks(benchmark)
    new = T._parse_datatype_string("n_words long, n_hit long, items array<string>, spans array<struct<start: long, end: long>>")
    old = [f for f in docs.schema.fields if (keep is None or f.name in keep) and f.name not in new.names]
    at, names = [docs.columns.index(f.name) for f in old], [f.name for f in old] + new.names

    def search(rows: pa.RecordBatch, found: list[list[bytes]], passages: list[Passages]) -> pa.RecordBatch:
        sizes = np.array([len(d) + 1 for d in found])
        marks, items = np.zeros(sizes.sum(), bool), {}
        for block in passages:
            more, owners = block.find(found)
            marks |= more
            for doc, ids in owners.items():
                items.setdefault(doc, set()).update(ids)
        ends = np.cumsum(sizes)
        hits, spans = np.add.reduceat(marks, ends - sizes, dtype=np.int64), [[] for _ in found]
        turns = np.flatnonzero(np.diff(marks, prepend=False, append=False)).reshape(-1, 2)
        for doc, (start, end) in zip(np.searchsorted(ends, turns[:, 0], side="right"), turns):
            first = ends[doc] - sizes[doc]
            spans[doc].append({"start": int(start - first), "end": int(end - first)})
        more = [pa.array(sizes - 1, pa.int64()), pa.array(hits, pa.int64()),
                pa.array([sorted(items.get(i, ())) for i in range(len(found))], pa.list_(pa.string())),
                pa.array(spans, pa.list_(SPAN_TYPE))]
        return pa.RecordBatch.from_arrays([rows.column(i) for i in at] + more, names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passages = [Passages(blocks[0].value)] if len(blocks) == 1 else None
        for batch in batches:
            found, begun, size = [], 0, 0
            for i, value in enumerate(texts_of(batch, text)):
                found.append(words_of(value))
                size += len(found[-1])
                if size >= SHARD_WORDS or i == batch.num_rows - 1:
                    yield search(batch.slice(begun, len(found)), found, passages or (Passages(b.value) for b in blocks))
                    found, begun, size = [], i + 1, 0

    return docs.mapInArrow(run, T.StructType(old + new.fields))


CONTAMINATED = "n_hit > 0 and 20 * n_hit >= n_words"


def contaminated_documents(spark: SparkSession, base: str) -> DataFrame:
    """For every document: how many words lie in benchmark passages, of which items, and whether it is contaminated."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    found = find_passages(docs, read_table(spark, base, "benchmark"), keep=["doc_id"])
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), F.expr(CONTAMINATED).alias("contaminated"))
