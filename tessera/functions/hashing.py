"""Deterministic pseudo-random numbers from a seed and a key, stable across engines and reruns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def uniform(seed: int, *keys) -> Column:
    """A number in [0, 1) fixed by ``seed`` and the key columns (md5 based).

    Unlike ``rand``, the value does not depend on partitioning or on task retries,
    so a recomputed partition after a lost executor draws the same numbers.
    """
    parts = [F.lit(str(seed))] + [F.coalesce(F.col(k).cast("string") if isinstance(k, str) else k.cast("string"),
                                             F.lit("\u0000")) for k in keys]
    digest = F.md5(F.concat_ws("\u0001", *parts))
    # first 13 hex digits = 52 bits, exact in a double
    return F.conv(F.substring(digest, 1, 13), 16, 10).cast("double") / float(1 << 52)
