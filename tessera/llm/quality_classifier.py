"""A document quality classifier: logistic regression over hashed word n-grams, fitted with FTRL-proximal steps.

Besides the words themselves, n-grams of word shapes (letter case, marks, digits, length, and whether a word repeats
the one before) are hashed, so that what spoils a text counts also where its words were never seen.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import BoundedCache, add_columns, texts_of
from tessera.sources.tables import read_table

BITS = 18
TRAINING_DOCS = 10_000
_MIX = np.uint32(0x9E3779B1)


def _word(word: str) -> int:
    """Hashes of a word (low 32 bits) and of its shape."""
    shape = re.sub(r"\d+", "0", re.sub(r"[^\W\d_]+", lambda m: "A" if m[0].isupper() and len(m[0]) > 1 else "a", word))
    return zlib.crc32(word.encode()) | zlib.crc32(f"{shape[:8]} {min(len(word), 24) // 6}".encode()) << 32


_WORDS = BoundedCache(_word)


def ngrams(text: str) -> list[np.ndarray]:
    """Slots of the text's hashed n-grams: words, word pairs, shapes and shape pairs."""
    hashes = np.array([_WORDS[w] for w in text.split()], np.uint64)
    word, shape = hashes.astype(np.uint32), (hashes >> np.uint64(32)).astype(np.uint32)
    shape[1:] += (word[1:] == word[:-1]) * np.uint32(77)
    kinds = [word, word[1:] * _MIX + word[:-1], shape * np.uint32(3), shape[1:] * _MIX + shape[:-1] * np.uint32(5)]
    return [(k * _MIX) >> np.uint32(32 - BITS) for k in kinds]


def margin(weights: np.ndarray, slots: list[np.ndarray]) -> float:
    """Dot product of the weights and the text's features, which are the share of each n-gram among its kind."""
    return float(weights[0]) + sum(float(weights[s].mean()) for s in slots if len(s))


def _fit(texts: Iterator[tuple[str, int]], alpha: float, beta: float, l1: float, l2: float) -> np.ndarray:
    """Weights after one FTRL-proximal step for each text."""
    z, n = np.zeros(1 << BITS), np.zeros(1 << BITS)

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2))

    for text, label in texts:
        kinds = [np.unique(s, return_counts=True) for s in ngrams(text)]
        at = np.concatenate([[0], *(s for s, _ in kinds)]).astype(np.int64)
        x = np.concatenate([[1.0], *(count / max(1, count.sum()) for _, count in kinds)])
        w = weights(z[at], n[at])
        g = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - label) * x
        np.add.at(z, at, g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha * w)
        np.add.at(n, at, g * g)
    return weights(z, n)


def train(docs: DataFrame, label: str, text: str = "text", key: str = "doc_id", most: int = TRAINING_DOCS,
          alpha: float = 5.0, beta: float = 0.1, l1: float = 1e-5, l2: float = 1e-4) -> np.ndarray:
    """Fits the weights (2**18 numbers) on labelled documents in one task.

    At most about ``most`` documents are used, chosen by a hash of their key, so that the task stays bounded
    however many labels there are. Rows without a label are left out; a null text is an empty one. Without labelled
    rows all weights are zero, and every text scores one half.
    """
    rows = docs.where(F.col(label).isNotNull())
    share = min(1.0, most / max(1, rows.count()))
    chosen = rows.select(F.col(text).alias("text"), F.col(label).cast("int").alias("label"),
                         F.xxhash64(key, text).alias("order")).where(F.pmod("order", F.lit(10**9)) < int(share * 10**9))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = (pair for b in batches for pair in zip(texts_of(b, "text"), b.column("label").to_pylist()))
        weights = _fit(pairs, alpha, beta, l1, l2)
        yield pa.RecordBatch.from_arrays([pa.array([weights.astype("<f4").tobytes()], pa.binary())], names=["weights"])

    found = chosen.repartition(1).sortWithinPartitions("order", "label").select("text", "label").mapInArrow(fit, "weights binary")
    weights = found.first()
    return np.frombuffer(weights[0], "<f4") if weights else np.zeros(1 << BITS, "<f4")


def score(docs: DataFrame, weights: np.ndarray, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Adds ``score``, the likelihood of label 1, to each row. A null text scores as an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)  # 1 MB, whatever the corpus

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        sums = [margin(shared.value, ngrams(t)) for t in texts_of(batch, text)]
        return [pa.array(1 / (1 + np.exp(-np.clip(sums, -30, 30))), pa.float64())]

    return add_columns(docs, keep, "score double", compute)


def held_out(key: Column) -> Column:
    """Whether a row belongs to the fifth of all rows that labels are never learnt from."""
    return F.crc32(key.cast("string")) % 5 == 0


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Scores every document after learning from the labels of documents that aren't held out."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    labels = read_table(spark, base, "labels").where(~held_out(F.col("doc_id"))).select("doc_id", "quality")
    weights = train(docs.join(labels, "doc_id"), "quality")
    return score(docs, weights, keep=["doc_id"]).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
