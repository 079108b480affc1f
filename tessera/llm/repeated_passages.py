"""Removes passages of 13 or more words that an earlier document has already.

Documents are grouped into shards by ranges of their ids. A first pass hashes each shard's 13-word phrases and deals the
hashes out in blocks; where they meet, phrases that recur in a later shard are confirmed. Each shard then compiles the
phrases that recur in it into Aho-Corasick automata of bounded size, and streams all of its documents through them to
find every occurrence.
"""

from __future__ import annotations

from itertools import chain
from operator import itemgetter

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import BoundedCache
from tessera.sources.tables import read_table

PHRASE = 13
SHARD_BYTES = 6_000_000
AUTOMATON_PHRASES = 60_000
LETTER_BITS = 5
_WORDS = BoundedCache(xxhash.xxh64_intdigest)
_STEP = np.uint64(0x9E3779B97F4A7C15)


class _Shard:
    """A shard's documents as one row of words, with the hash and the document of each phrase."""

    def __init__(self, keys: pa.ChunkedArray, texts: pa.ChunkedArray) -> None:
        self.words = [(t or "").encode().split() for t in texts.to_pylist()]
        self.sizes = np.array([len(w) for w in self.words], np.int64)
        self.named = np.array(keys.is_valid())
        self.keys = np.array(keys.fill_null(0), np.int64)
        own = np.fromiter(map(_WORDS.__getitem__, chain.from_iterable(self.words)), np.uint64, self.sizes.sum())
        self.letters = (own >> np.uint64(64 - LETTER_BITS)).astype(np.uint8) + np.uint8(1)
        found = np.zeros(max(0, len(own) - PHRASE + 1), np.uint64)
        for i in range(PHRASE):
            found = found * _STEP + own[i : i + len(found)]
        self.doc = np.repeat(np.arange(len(self.words)), self.sizes)
        # a phrase lies within one document; documents without a key have none that count
        self.at = np.flatnonzero((self.doc[: len(found)] == self.doc[PHRASE - 1 :]) & self.named[self.doc[: len(found)]])
        self.hashes = found[self.at] ^ found[self.at] >> np.uint64(31)


def _deal(shard: int, table: pa.Table, parts: int) -> pa.Table:
    """The shard's distinct phrase hashes, dealt out over ``parts`` blocks."""
    hashes = np.sort(_Shard(table["key"], table["text"]).hashes)
    hashes = hashes[np.append(True, hashes[1:] != hashes[:-1])] if len(hashes) else hashes
    part = (hashes % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    blocks = np.split(hashes[order], np.cumsum(np.bincount(part, minlength=parts))[:-1])
    full = [i for i, b in enumerate(blocks) if len(b)]
    return pa.table({"part": pa.array(full, pa.int32()), "shard": pa.array([shard] * len(full), pa.int32()),
                     "hashes": pa.array([blocks[i].tobytes() for i in full], pa.binary())})


def _recurring(table: pa.Table) -> pa.Table:
    """For each shard of a block, the hashes that an earlier shard has too."""
    rows = sorted(zip(table["shard"].to_pylist(), table["hashes"].to_pylist()))
    hashes = np.frombuffer(b"".join(h for _, h in rows), np.uint64)
    shards = np.repeat([s for s, _ in rows], [len(h) // 8 for _, h in rows])
    order = np.argsort(hashes, kind="stable")  # equal hashes stay in order of their shards
    later = order[1:][hashes[order][1:] == hashes[order][:-1]]
    later = np.sort(later)
    names, begin = np.unique(shards[later], return_index=True)
    blocks = np.split(hashes[later], begin[1:]) if len(names) else []
    return pa.table({"shard": pa.array(names, pa.int32()), "hashes": pa.array([b.tobytes() for b in blocks], pa.binary())})


def _remove(docs: pa.Table, recurring: pa.Table) -> pa.Table:
    shard = _Shard(docs["key"], docs["text"])
    earlier = np.frombuffer(b"".join(recurring["hashes"].to_pylist()), np.uint64)
    key = shard.keys[shard.doc[shard.at]]
    order = np.argsort(shard.hashes)
    hashes, keys = shard.hashes[order], key[order]
    begin = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])) if len(hashes) else np.zeros(0, np.int64)
    first, last = (np.minimum.reduceat(keys, begin), np.maximum.reduceat(keys, begin)) if len(begin) else (keys, keys)
    before = np.isin(hashes[begin], earlier, assume_unique=True)
    wanted = before | (first < last)
    phrases, before, first = shard.at[order[begin[wanted]]], before[wanted], first[wanted]

    # An automaton's node searches its branches one by one, so words are spelt with few letters: one for each word, by
    # its hash. Where the letters of a phrase occur, the phrase's own hash tells whether it is one that recurs.
    flat = np.concatenate([shard.letters, np.zeros(PHRASE, np.uint8)])
    text, hash_at = flat.tobytes().decode("ascii"), np.zeros(len(flat), np.uint64)
    valid = np.zeros(len(flat), bool)
    hash_at[shard.at], valid[shard.at] = shard.hashes, True
    recurrent = hashes[begin[wanted]]  # ascending
    covered = np.zeros(len(flat) + 1, np.int64)
    for i in range(0, len(phrases), AUTOMATON_PHRASES):
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for start in phrases[i : i + AUTOMATON_PHRASES].tolist():
            automaton.add_word(text[start : start + PHRASE])
        automaton.make_automaton()
        starts = np.fromiter(map(itemgetter(0), automaton.iter(text)), np.int64) - PHRASE + 1
        starts = starts[valid[starts]]
        number = i + np.searchsorted(recurrent[i : i + AUTOMATON_PHRASES], hash_at[starts])
        number = np.minimum(number, len(recurrent) - 1)
        same = (recurrent[number] == hash_at[starts]) & (before[number] | (first[number] < shard.keys[shard.doc[starts]]))
        covered += np.bincount(starts[same], minlength=len(covered)) - np.bincount(starts[same] + PHRASE, minlength=len(covered))
    gone = np.cumsum(covered)[: len(shard.letters)] > 0
    removed = np.bincount(shard.doc[gone], minlength=len(shard.words))
    kept, ends = [], np.cumsum(shard.sizes)
    for words, n, end in zip(shard.words, removed, ends):
        stay = ~gone[end - len(words) : end] if n else None
        kept.append(b" ".join([words[i] for i in np.flatnonzero(stay)] if n else words).decode())
    return pa.table({"key": docs["key"], "n_words": shard.sizes, "n_removed": removed.astype(np.int64), "kept_text": pa.array(kept, pa.string())})


def _with_shard(rows: DataFrame, bounds: np.ndarray, parts: int) -> DataFrame:
    """Adds ``shard`` by ranges of keys. Rows with a null key are compared with no others, so they are spread by text."""
    @F.pandas_udf("int")
    def shard_of(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, keys.to_numpy(), side="right"))

    spread = F.pmod(F.xxhash64("text"), F.lit(parts)).cast("int")
    return rows.withColumn("shard", F.when(F.col("key").isNull(), spread).otherwise(shard_of(F.coalesce("key", F.lit(0).cast("long")))))


def remove_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document without the words of 13-word phrases that a document with a smaller key has too.

    Returns the key (a long), ``n_words``, ``n_removed`` and ``kept_text`` (kept words joined by single spaces). Phrases
    are judged on the given texts. Documents with equal keys don't count as earlier than each other, and those with a
    null key stay whole and cause no removal. Null and empty texts have no words. Other columns are left out.
    """
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    size = rows.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    parts = size // SHARD_BYTES + 1
    cuts = [i / parts for i in range(1, parts)]
    bounds = np.array(rows.agg(F.percentile_approx("key", cuts, max(10_000, 20 * parts))).first()[0] or [], np.int64) if cuts else np.zeros(0, np.int64)

    rows = _with_shard(rows, bounds, parts)

    def deal(group: tuple, table: pa.Table) -> pa.Table:
        return _deal(group[0].as_py(), table, parts)

    blocks = rows.groupBy("shard").applyInArrow(deal, "part int, shard int, hashes binary")
    recurring = blocks.groupBy("part").applyInArrow(_recurring, "shard int, hashes binary")
    kept = rows.groupBy("shard").cogroup(recurring.groupBy("shard")).applyInArrow(
        _remove, "key long, n_words long, n_removed long, kept_text string")
    return kept.withColumnRenamed("key", key)


def document_passages(spark: SparkSession, base: str) -> DataFrame:
    """Words removed from each document as repeated passages, and a checksum of what is kept."""
    kept = remove_repeated_passages(read_table(spark, base, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
