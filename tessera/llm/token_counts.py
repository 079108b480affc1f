"""Token counts of every prefix of a text, for a byte-level BPE vocabulary.

The last token of a prefix's encoding is the one vocabulary entry that ends the prefix and that the
encoder would leave beside the last token of what comes before it. So one pass from left to right gives the
exact count at each prefix, and questions about truncation or token budgets need no further encoding.
"""

from __future__ import annotations

import json
import os
import re
import struct
from functools import lru_cache
from itertools import accumulate
from operator import sub

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm.common import WHITE_SPACE, BoundedCache, add_columns, texts_of
from tessera.sources.tables import read_table

# A word with the white space before it, without marks after it: the encoder never joins characters across these pieces.
PIECES = re.compile(f"[{WHITE_SPACE}]*[^\\W\\d_]+(?=[,.;:!?{WHITE_SPACE}])|[{WHITE_SPACE}]*[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+").findall
LEADING_SPACE = re.compile(f"[{WHITE_SPACE}]*")
SPLIT_CONTRACTIONS = ("'re", "'ve", "'ll")


class PrefixCounter:
    """Counts tokens at every character prefix exactly as the tokenizer file's own encoder does."""

    def __init__(self, tokenizer_file: str) -> None:
        whole = Tokenizer.from_file(tokenizer_file)
        with open(tokenizer_file, encoding="utf-8") as f:
            self.special = [t["content"] for t in json.load(f)["added_tokens"]]
        self.split = whole.pre_tokenizer.pre_tokenize_str
        self.encode = Tokenizer(whole.model).encode  # byte symbols in, no splitting
        self.vocabulary = whole.get_vocab(with_added_tokens=False)
        self.longest = max(map(len, self.vocabulary))
        self.space = self.split(" ")[0][0]
        self.stays = BoundedCache(lambda pair: self.encode("".join(pair)).tokens == [t for t in pair if t])
        self.pieces = BoundedCache(self._piece)

    def _symbols(self, symbols: str) -> list[int]:
        """Token count at each prefix of one stretch that the encoder merges within."""
        vocabulary, stays, longest = self.vocabulary, self.stays, self.longest
        counts, last, begun = [0], [""], 0
        for end in range(1, len(symbols) + 1):
            # only one start fits; most often the last token goes on, or its last symbols become a new one
            for start in (begun, end - 1, end - 2 if end > 1 else 0, *range(end - longest if end > longest else 0, end)):
                token = symbols[start:end]
                if token in vocabulary and stays[last[start], token]:
                    counts.append(counts[start] + 1)
                    last.append(token)
                    begun = start
                    break
        return counts

    def _stretch(self, symbols: str, text: str) -> list[int]:
        counts = self._symbols(symbols)
        if len(symbols) == len(text):
            return counts[1:]
        return [counts[i] for i in accumulate(len(c.encode()) for c in text)]

    def _piece(self, piece: str) -> tuple[int, bytes]:
        """The token count of a piece and how the count changes with each of its characters."""
        counts: list[int] = []
        word = piece[piece[0] == " " :]
        plain = word.isascii() and word.isalpha()  # one stretch, in which letters stand for themselves
        for symbols, (start, end) in [(self.space * (len(word) < len(piece)) + word, (0, len(piece)))] if plain else self.split(piece):
            own = self._stretch(symbols, piece[start:end])
            if piece[start:end] in SPLIT_CONTRACTIONS:
                own[1] = 2  # without its last letter it is an apostrophe and a letter
            before = counts[-1] if counts else 0
            counts += [before + n for n in own]
        space = 0 if plain else LEADING_SPACE.match(piece).end()
        if space > 1:  # a prefix that ends in white space has it as one stretch
            counts[:space] = self._stretch(self.split(piece[:space])[0][0], piece[:space])
        return counts[-1], struct.pack(f"<{len(counts)}h", *map(sub, counts, [0, *counts]))

    def _plain(self, text: str) -> tuple[int, bytes]:
        found = [self.pieces[p] for p in PIECES(text)]
        return sum(n for n, _ in found), b"".join([steps for _, steps in found])

    def steps(self, text: str) -> tuple[int, bytes]:
        """The token count of ``text``, and the change of the count at each character (little-endian int16)."""
        if not any(s in text for s in self.special):
            return self._plain(text)
        total, parts = 0, []
        pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        rest = pattern.split(text)
        for plain, special in zip(rest[::2], [*rest[1::2], ""]):
            count, _ = self._plain(plain)
            if not special:
                total += count
                parts.append(self._plain(plain)[1])
                break
            # until its last character, a special string is ordinary text
            so_far, changes = self._plain(plain + special[:-1])
            parts += [changes, np.int16(count + 1 - so_far).astype("<i2").tobytes()]
            total += count + 1
        return total, b"".join(parts)


@lru_cache(maxsize=2)
def _counter(tokenizer_file: str) -> PrefixCounter:
    return PrefixCounter(tokenizer_file)


def prefix_token_counts(docs: DataFrame, tokenizer_file: str, budget: int, text: str = "text",
                        keep: list[str] | None = None) -> DataFrame:
    """Adds to each row the exact token counts of its text and of all prefixes.

    New columns: ``n_bytes`` (UTF-8), ``n_tokens``, ``budget_chars`` (characters of the longest prefix that has at
    most ``budget`` tokens) and ``count_steps`` (the change of the count at each character, for
    ``tokens_in_prefix`` and ``longest_prefix``). A null text counts as an empty one: no bytes, no tokens. Rows
    are independent, so repeated rows get equal results; columns with these names are replaced.
    """

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        counter, texts = _counter(tokenizer_file), texts_of(batch, text)
        found = [counter.steps(t) for t in texts]
        fits = [len(t) if n <= budget else _fitting(steps, budget) for t, (n, steps) in zip(texts, found)]
        return [pa.array([len(t.encode()) for t in texts], pa.int64()), pa.array([n for n, _ in found], pa.int64()),
                pa.array(fits, pa.int64()), pa.array([steps for _, steps in found], pa.binary())]

    return add_columns(docs, keep, "n_bytes long, n_tokens long, budget_chars long, count_steps binary", compute)


def _fitting(steps: bytes, budget: int) -> int:
    counts = np.cumsum(np.frombuffer(steps, "<i2"), dtype=np.int64)
    fits = np.flatnonzero(counts <= budget)
    return int(fits[-1]) + 1 if len(fits) else 0


def tokens_in_prefix(steps: Column, chars: int) -> Column:
    """Token count of the first ``chars`` characters, from ``count_steps``."""
    return F.pandas_udf(lambda s: s.map(lambda b: int(np.frombuffer(b, "<i2")[:chars].sum(dtype=np.int64))), "long")(steps)


def longest_prefix(steps: Column, budget: int) -> Column:
    """Characters of the longest prefix with at most ``budget`` tokens, from ``count_steps``."""

    def run(s: pd.Series) -> pd.Series:
        return s.map(lambda b: _fitting(b, budget))

    return F.pandas_udf(run, "long")(steps)


def document_token_counts(spark: SparkSession, base: str, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of each document, and whether it is over the token limit of a context window."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    counts = prefix_token_counts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), limit,
                                 keep=["doc_id"])
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"), "budget_chars")
