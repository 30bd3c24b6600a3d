"""Sets of word 5-gram hashes, worked out for many texts at a time in numpy.

Words are runs without ASCII white space, with A to Z lowered. A text of fewer
than five words has one shingle, its whole sequence; one without words has none.
"""

from __future__ import annotations

import numpy as np

from rebatescope.llm.rolling import blocks, mixed, running_sums, stretch_hashes

WORDS = 5
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[ord("A"):ord("Z") + 1] += 32
_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_NEXT_WORD = np.uint64(0xC2B2AE3D27D4EB4F)


def _joined(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of every ``n`` words in a row."""
    total = np.full(len(words) - n + 1, n, np.uint64)
    for i in range(n):
        total = total * _NEXT_WORD + words[i:len(words) - n + 1 + i]
    return mixed(total)


def _block_sets(texts: list[bytes]) -> list[np.ndarray]:
    data = _FOLD[np.frombuffer(b" ".join(texts) + b" ", np.uint8)]
    space = _SPACE[data]
    edges = np.flatnonzero(np.diff(space, prepend=True))
    starts, ends = edges[::2], edges[1::2]
    words = stretch_hashes(running_sums(data), starts, ends)
    bounds = np.searchsorted(starts, np.cumsum([0] + [len(t) + 1 for t in texts]))
    grams = _joined(words, WORDS) if len(words) >= WORDS else words[:0]
    sets = []
    for a, b in zip(bounds[:-1], bounds[1:]):
        if b - a >= WORDS:
            sets.append(np.unique(grams[a:b - WORDS + 1]))
        else:
            sets.append(_joined(words[a:b], b - a) if b > a else words[:0])
    return sets


def shingle_sets(texts: list[str | None]) -> list[np.ndarray]:
    """Sorted distinct shingle hashes (uint64) of each text; null counts as empty."""
    data = [(text or "").encode("utf-8", "surrogatepass") for text in texts]
    return [s for a, b in blocks(data) for s in _block_sets(data[a:b])]
