"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Unicode's White_Space characters, which the tokenizers' patterns call \s. Python's own \s adds \x1c-\x1f.
WHITE_SPACE = "".join(map(chr, [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
                                0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))


def add_columns(df: DataFrame, keep: Iterable[str] | None, fields: str,
                compute: Callable[[pa.RecordBatch], list[pa.Array]]) -> DataFrame:
    """``df``'s kept columns (default: all) followed by new ones that ``compute`` makes from each Arrow batch.

    A kept column that has the name of a new one gives way to it.
    """
    new = T._parse_datatype_string(fields)
    old = [f for f in df.schema.fields if (keep is None or f.name in set(keep)) and f.name not in new.names]
    at = [df.columns.index(f.name) for f in old]
    names = [f.name for f in old] + new.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(i) for i in at] + compute(batch), names=names)

    return df.mapInArrow(run, T.StructType(old + new.fields))


def texts_of(batch: pa.RecordBatch, column: str) -> list[str]:
    """The batch's texts, with nulls as empty texts."""
    return [text or "" for text in batch.column(column).to_pylist()]


def few_rows(batches: Iterable[pa.RecordBatch], most: int = 500) -> Iterator[pa.RecordBatch]:
    """The batches in slices of a few rows, so that a worker holds few texts as Python strings at a time."""
    for batch in batches:
        for begin in range(0, batch.num_rows, most):
            yield batch.slice(begin, most)


class BoundedCache(dict):
    """Computes a missing value with ``make(key)``. At ``limit`` entries the newer half goes: common keys come early.

    Keys of more than ``longest`` characters are not kept, so text without spaces takes no memory here.
    """

    def __init__(self, make: Callable, limit: int = 600_000, longest: int = 64) -> None:
        super().__init__()
        self.make, self.limit, self.longest = make, limit, longest

    def __missing__(self, key):
        value = self.make(key)
        if len(key) > self.longest:
            return value
        if len(self) >= self.limit:
            for old in list(self)[self.limit // 2 :]:
                del self[old]
        self[key] = value
        return value
