"""Repeatable pseudo-random numbers derived from keys.

``rand(seed)`` depends on partitioning, so sampling and noise instead hash
``seed | purpose | key``: the first 13 hex digits of the MD5 give an integer
h below 2^52 and u = (h + 0.5) / 2^52 lies strictly inside (0, 1). The same
key always draws the same number, whatever the partitioning or row order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_52 = float(2 ** 52)


def key_hash(seed: int, purpose: str, *keys: str | Column) -> Column:
    """Integer in [0, 2^52) from the seed, a purpose tag and key columns."""
    parts = [F.lit(str(seed)), F.lit(purpose)] + [
        F.coalesce((F.col(k) if isinstance(k, str) else k).cast("string"), F.lit("\u0000"))
        for k in keys
    ]
    digest = F.md5(F.concat_ws("|", *parts))
    return F.conv(F.substring(digest, 1, 13), 16, 10).cast("bigint")


def key_uniform(seed: int, purpose: str, *keys: str | Column) -> Column:
    """Uniform number in (0, 1) repeatable for the same seed, purpose and keys."""
    return (key_hash(seed, purpose, *keys).cast("double") + 0.5) / F.lit(TWO_POW_52)


def fast_uniform(seed: int, purpose: str, *keys: str | Column) -> Column:
    """Uniform number in (0, 1) from a 64-bit xxHash of seed, purpose and keys.

    Cheaper than the MD5 draw for internal sampling that runs once per key and
    tree; it is equally repeatable but has no plain-SQL counterpart.
    """
    cols = [F.lit(int(seed)), F.lit(purpose)] + [F.col(k) if isinstance(k, str) else k for k in keys]
    h = F.pmod(F.xxhash64(*cols), F.lit(2 ** 52))
    return (h.cast("double") + 0.5) / F.lit(TWO_POW_52)
