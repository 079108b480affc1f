"""Token ids of a corpus in range-coded files, in ascending order of the documents' ids.

A folder holds Parquet rows of one segment each: its place (``part``, ``segment``), its documents (``keys``,
``lengths``) and their ids, coded by ``tessera.llm.id_coder`` in blocks that can be decoded and checked alone.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm.common import WHITE_SPACE, BoundedCache, texts_of
from tessera.llm.id_coder import decode_ids, encode_ids
from tessera.session import scratch_path
from tessera.sources.tables import read_table

SEGMENT_IDS = 4_000_000
SEGMENTS = "part int, segment int, keys array<long>, lengths array<long>, ids binary"
WORDS = re.compile(f"[^{WHITE_SPACE}]+").findall
SEPARATORS = "\x1c\x1d\x1e\x1f"  # str.split takes these for white space, the tokenizers do not
LATIN_LETTERS = "".join(c for c in map(chr, range(256)) if c.isalpha())
LATIN = re.compile(f"[{LATIN_LETTERS}]+").fullmatch
LATIN_THEN_MARK = re.compile(f"([{LATIN_LETTERS}]+)([,.;:!?#$%*].*)", re.DOTALL).fullmatch


def _words(text: str) -> list[str]:
    return WORDS(text) if any(c in text for c in SEPARATORS) else text.split()


@lru_cache(maxsize=2)
def _word_ids(tokenizer_file: str) -> BoundedCache:
    """The ids of each word as bytes. New words are common, so their usual forms skip the tokenizer's own splitting."""
    tokenizer = Tokenizer.from_file(tokenizer_file)
    merge, symbols = tokenizer.model.tokenize, {}
    for letter in LATIN_LETTERS:
        [(symbols[ord(letter)], _)] = tokenizer.pre_tokenizer.pre_tokenize_str(tokenizer.normalizer.normalize_str(letter))

    def encode(word: str) -> bytes:
        if LATIN(word):
            ids = [token.id for token in merge(word.translate(symbols))]
        elif parts := LATIN_THEN_MARK(word):
            return known[parts[1]] + known[parts[2]]
        else:
            ids = tokenizer.encode(word, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    known = BoundedCache(encode)
    return known


def write_token_ids(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, key: str = "doc_id",
                    text: str = "text") -> None:
    """Writes the ids of every whole text, each followed by ``end_id``, to a new folder ``path``.

    The tokenizer must drop white space, change letters one by one and split words only at other characters, as then
    a text's ids are those of its words in turn. Documents lie in
    ascending order of their key, with null keys first and repeated keys ordered by text. A null text is an empty
    one and has the end id only. An empty table gives a folder without rows.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, part, segment = _word_ids(tokenizer_file), TaskContext.get().partitionId(), 0
        end = np.array([end_id], "<u4").tobytes()
        keys, coded, size = [], [], 0

        def packed() -> pa.RecordBatch:
            lengths = [len(c) // 4 for c in coded]
            row = [[part], [segment], [keys], [lengths], [encode_ids(np.frombuffer(b"".join(coded), "<u4"))]]
            kinds = [pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(row, kinds)],
                                              names=["part", "segment", "keys", "lengths", "ids"])

        for batch in batches:
            for name, value in zip(batch.column(0).to_pylist(), texts_of(batch, "text")):
                keys.append(name)
                coded.append(b"".join([ids_of[w] for w in _words(value)]) + end)
                size += len(coded[-1]) // 4
                if size >= SEGMENT_IDS:
                    yield packed()
                    keys, coded, size, segment = [], [], 0, segment + 1
        if keys:
            yield packed()

    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    rows = rows.repartitionByRange("key").sortWithinPartitions("key", "text")
    rows.mapInArrow(encode, SEGMENTS).write.parquet(path)


def read_token_ids(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """The documents of a folder that ``write_token_ids`` wrote: key, ``start`` (ids of all documents before),
    ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers)."""
    segments = spark.read.schema(SEGMENTS).parquet(path)
    sizes = segments.select("part", "segment", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n).alias("size"))
    before = Window.orderBy("part", "segment").rowsBetween(Window.unboundedPreceding, -1)  # a row for each segment
    starts = sizes.select("part", "segment", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("first"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, keys, lengths, coded in zip(*(batch.column(c).to_pylist() for c in ("first", "keys", "lengths", "ids"))):
                ids = pa.py_buffer(decode_ids(coded).astype("<u4").tobytes())
                ends = np.cumsum(lengths)
                for i in range(0, len(keys), 10_000):
                    part = slice(i, i + 10_000)
                    edges = np.concatenate([ends[i : i + 1] - lengths[i], ends[part]]) * 4
                    data = ids.slice(edges[0], edges[-1] - edges[0])
                    offsets = pa.py_buffer((edges - edges[0]).astype("<i4"))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys[part], pa.int64()), pa.array(first + ends[part] - lengths[part], pa.int64()),
                         pa.array(lengths[part], pa.int64()),
                         pa.Array.from_buffers(pa.binary(), len(keys[part]), [None, offsets, data])],
                        names=[key, "start", "n_tokens", "ids"])

    return segments.join(starts, ["part", "segment"]).mapInArrow(
        decode, f"`{key}` long, start long, n_tokens long, ids binary")


def document_token_files(spark: SparkSession, base: str) -> DataFrame:
    """Writes all documents as token ids, ends each with id 2, and reads place, length and checksum back."""
    path = scratch_path(spark, "token-ids") + "/files"
    write_token_ids(read_table(spark, base, "documents"), path,
                    os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2)
    return read_token_ids(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
