"""Hashes of every stretch of a byte string, from one pass of running sums.

With an odd base B the hash of bytes i to j is the sum of ``(byte + 1) * B^k``
over the stretch, brought back to k = 0 by the inverse of B^i modulo 2^64. Equal
stretches have equal hashes wherever they stand.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

BASE = 0x9E3779B97F4A7C15
BLOCK_BYTES = 1_500_000

_powers = np.ones((2, 1), np.uint64)


def powers(n: int) -> np.ndarray:
    """Powers of the base and of its inverse, from 0 to at least ``n``."""
    global _powers
    while _powers.shape[1] <= n:
        have = _powers.shape[1]
        step = np.array([[pow(BASE, have, 2 ** 64)], [pow(BASE, -have, 2 ** 64)]], np.uint64)
        _powers = np.hstack([_powers, _powers * step])
    return _powers


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads differences over all bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def running_sums(data: np.ndarray) -> np.ndarray:
    """Sums that :func:`stretch_hashes` needs; one more than there are bytes."""
    terms = (data.astype(np.uint64) + np.uint64(1)) * powers(len(data))[0, :len(data)]
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])


def stretch_hashes(sums: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
    """Hash of each stretch from ``starts`` to ``ends``."""
    return mixed((sums[ends] - sums[starts]) * powers(len(sums))[1, :len(sums)][starts])


def blocks(texts: Sequence[bytes], most: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Index ranges of about ``most`` bytes, so that memory follows the longest text and not the batch."""
    start = total = 0
    for i, text in enumerate(texts):
        total += len(text)
        if total >= most:
            yield start, i + 1
            start, total = i + 1, 0
    if start < len(texts):
        yield start, len(texts)
