"""Fuzzy line deduplication by MinHash.

Signatures of long lines come from longer shingles than the comparison, as unrelated lines share many short ones; short
lines have too few of those to lose any, so theirs come from the compared shingles. Lines that share a band are confirmed by the exact Jaccard similarity of their shingles of five characters. NumPy works on the characters of a whole Arrow batch at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.components import candidate_pairs, joining_links, shared_entries, similar_components
from tessera.session import scratch_path
from tessera.sources.tables import read_table

SHINGLE = 5
SIMILARITY = 0.8
SIGNED = 10  # characters in a shingle of a long line's signature
# Of two MinHash values each for long lines: 0.994 of pairs at the threshold share a band if their changes are apart. Of
# three for short ones: 0.999 do.
BANDS = 10
# Different shingles. Lines between these are signed both ways, so no similar pair has its lines signed differently.
LEAST_LONG, MOST_SHORT = 46, 60
HEAD = 128  # characters that are enough to tell most long lines from short ones
BATCH_LINES = 512  # their arrays fit in a processor's cache
_MULTIPLIERS = np.random.default_rng(7).integers(1, 2**63, 3 * BANDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHORT_MULTIPLIERS = (_MULTIPLIERS >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _lines(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Lines that have a character other than white space, with their hash as ``node``."""
    rows = docs.select(F.col(key).alias("key"), F.posexplode_outer(F.split(text, "\n")).alias("line", "content"))
    return rows.where(F.col("content").rlike(r"[^\x20\x09-\x0D]")).withColumn("node", F.xxhash64("content"))


def shingle_hashes(lines: pa.Array, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles of the lines in turn, and how many each line has."""
    texts = lines.to_pylist()
    sizes = np.array([len(t) for t in texts], np.int64)
    points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    found, width = points, 1
    for bit in f"{size:b}"[1:]:  # a polynomial in _STEP: two halves make a shingle of twice the width
        found, width = found[: max(0, len(found) - width)] * _STEP ** np.uint64(width) + found[width:], 2 * width
        if bit == "1":
            found, width = found[:-1] * _STEP + points[width:], width + 1
    found = (found ^ found >> np.uint64(32)) * _STEP
    found ^= found >> np.uint64(32)
    left = np.repeat(np.cumsum(sizes), sizes)[: len(found)] - np.arange(len(found))  # characters up to the line's end
    return found[left >= size], np.maximum(sizes - size + 1, 0)


def _different(found: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The lines' different shingles in ascending order: the line's number and 48 bits of the hash."""
    named = np.sort(np.repeat(np.arange(len(counts), dtype=np.uint64), counts) << np.uint64(48) | found >> np.uint64(16))
    return named[np.append(True, named[1:] != named[:-1])] if len(named) else named


def _count(named: np.ndarray, lines: int) -> np.ndarray:
    return np.bincount((named >> np.uint64(48)).astype(np.int64), minlength=lines)


def _bands(found: np.ndarray, counts: np.ndarray, values: int) -> np.ndarray:
    """A row of band numbers for each line, each made of so many MinHash values. All lines have shingles."""
    entries = np.zeros((len(counts), BANDS), np.uint64)
    if len(counts):
        begin, short = np.cumsum(counts) - counts, (found >> np.uint64(32)).astype(np.uint32)
        mixed, moved = np.empty_like(short), np.empty_like(short)
        for i, factor in enumerate(_SHORT_MULTIPLIERS[: values * BANDS]):
            np.multiply(short, factor, out=mixed)
            np.right_shift(mixed, np.uint32(15), out=moved)
            np.bitwise_xor(mixed, moved, out=mixed)
            np.multiply(mixed, factor, out=mixed)
            band = i // values
            entries[:, band] = entries[:, band] * _STEP ^ np.minimum.reduceat(mixed, begin)
        entries *= _MULTIPLIERS[:BANDS]
    return entries


def band_entries(lines: pa.Array) -> pa.Array:
    """Numbers for the bands of each line's signature; null for lines under eight characters."""
    heads = pc.utf8_slice_codeunits(lines, 0, HEAD)  # most long lines have enough different shingles there
    found, counts = shingle_hashes(heads)
    different = _count(_different(found, counts), len(lines))
    unsure = pc.and_(pa.array(different <= MOST_SHORT), pc.greater(pc.utf8_length(lines), HEAD))
    if pc.any(unsure).as_py():
        found, counts = shingle_hashes(pc.if_else(unsure, lines, heads))
        different = _count(_different(found, counts), len(lines))
    full = counts > 7 - SHINGLE + 1
    short, long = full & (different <= MOST_SHORT), full & (different >= LEAST_LONG)
    entries = np.concatenate([_bands(found[np.repeat(short, counts)], counts[short], 3),
                              _bands(*shingle_hashes(lines.filter(pa.array(long)), SIGNED), 2)])
    order = np.argsort(np.concatenate([np.flatnonzero(short), np.flatnonzero(long)]), kind="stable")
    offsets = np.append(0, np.cumsum((short.astype(np.int32) + long) * BANDS)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(entries[order].view(np.int64).reshape(-1)), mask=pa.array(~full))


def similar(a: pa.Array, b: pa.Array) -> np.ndarray:
    """Whether the sets of shingles of each two lines have the wanted Jaccard similarity."""
    sets = [_different(*shingle_hashes(lines)) for lines in (a, b)]
    shared = _count(np.intersect1d(*sets, assume_unique=True), len(a))
    return shared >= SIMILARITY * (_count(sets[0], len(a)) + _count(sets[1], len(a)) - shared)


def _link(texts: list[str], roots: np.ndarray) -> list[tuple[int, int]]:
    found, counts = shingle_hashes(pa.array(texts, pa.string()))
    return joining_links([np.unique(s) for s in np.split(found, np.cumsum(counts)[:-1])], roots, SIMILARITY)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for i in range(0, len(whole), BATCH_LINES):
            batch = whole.slice(i, BATCH_LINES)
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], band_entries(batch.column("content"))],
                                             names=["key", "line", "node", "entries"])


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for i in range(0, len(whole), BATCH_LINES):
            batch = whole.slice(i, BATCH_LINES)
            yield batch.select(["a", "b"]).filter(pa.array(similar(batch.column("text_a"), batch.column("text_b"))))


def fuzzy_line_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The groups of equal and similar lines; one line of each group is kept.

    Returns a row for each line with a visible character: the key, ``line`` (number in its text, from 0), ``group_key``
    and ``group_line`` (the group's first line by key and number, null keys first) and ``kept`` (whether it is that
    line). Lines that are linked through others are one group. Lines under eight characters are only equal or not.
    Null and empty texts have no lines. Repeated rows with one key share their lines' fate.
    """
    folder, read = scratch_path(docs.sparkSession, "lines"), docs.sparkSession.read.parquet
    lines = _lines(docs, key, text)
    kind = dict(lines.dtypes)["key"]
    signed = lines.select("key", "line", "node", "content").mapInArrow(_sign, f"key {kind}, line int, node long, entries array<long>")
    signed.write.parquet(f"{folder}/lines")
    found = read(f"{folder}/lines")
    shared_entries(found.select("node", F.explode("entries").alias("entry"))).write.parquet(f"{folder}/entries")
    entries = read(f"{folder}/entries")
    candidate_pairs(entries).write.parquet(f"{folder}/pairs")
    pairs = read(f"{folder}/pairs")

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    lines.select("node", "content").join(wanted, "node", "left_semi").withColumnRenamed("content", "text").dropDuplicates(["node"]).write.parquet(
        f"{folder}/contents")
    contents = read(f"{folder}/contents")  # texts are far smaller to shuffle than the hashes of their shingles
    roots = similar_components(entries, pairs, contents, _confirm, _link)

    firsts = found.groupBy("node").agg(F.min(F.struct("key", "line")).alias("first"))
    firsts = firsts.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    groups = firsts.join(firsts.groupBy("root").agg(F.min("first").alias("group")), "root").select("node", "group")
    kept = F.col("key").eqNullSafe(F.col("group.key")) & (F.col("line") == F.col("group.line"))
    return found.join(groups, "node").select(F.col("key").alias(key), "line", F.col("group.key").alias("group_key"),
                                             F.col("group.line").alias("group_line"), kept.alias("kept"))


def document_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every line of all documents with the group it belongs to."""
    return fuzzy_line_groups(read_table(spark, base, "documents"))
