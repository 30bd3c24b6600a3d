"""Finds stretches of words that repeat with a period, and collapses each to its first period.

Scraped texts and faulty generators say the same thing over and over. A run is a
longest stretch in which words one period apart are equal. Every run consists of
repeats of a Lyndon word, one that sorts before all of its own endings, under one of two
orders of the words: the given one or its reverse. The first phase of Baier's
suffix sorter groups suffixes by the longest Lyndon word that they start with, so
running it under both orders names every possible repeated word. Two such words
side by side are extended both ways as far as the text agrees.

Only windows that can hold a run are searched: within a run of period q, all words
but the first q occurred at most q words earlier. Each window is grouped by itself.
A text is read whole, in one task; its time and memory grow in line with its length.

Defined results: a null text or one without words has no runs and collapses to an empty
text. Repeated rows are searched each. An empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebatescope.llm.bpe import _batches as slices_by_length

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
LEAST_LENGTH = 6
LEAST_REPEATS = 4
#: Passes that narrow the windows. More would only save time.
PASSES = 12


def lyndon_lengths(ranks: list[int]) -> list[int]:
    """Length of the longest Lyndon word that starts at each position; ``ranks`` are 0, 1, ... without holes.

    Groups of suffixes are taken from the highest down. Each member adds the group's word to that of the
    nearest earlier suffix in a lower group, which moves up into a new group right above its old one.
    """
    n, m = len(ranks), max(ranks) + 1
    members: list[list[int]] = [[] for _ in range(m)]
    for i, rank in enumerate(ranks):
        members[rank].append(i)
    group, size = list(ranks), [1] * m
    below, above = list(range(-1, m - 1)), list(range(1, m + 1))
    earlier = [-1] * n
    taken = bytearray(n)
    current = m - 1
    while current >= 0:
        raised: list[list[int]] = []
        last = -1
        for i in members[current]:
            if group[i] != current:
                continue
            j = i - 1
            while j >= 0 and taken[j]:
                j = earlier[j]
            earlier[i] = j
            taken[i] = 1
            if j >= 0:
                if j == last:
                    raised[-1][0] += 1
                else:
                    raised.append([1, j])
                    last = j
        if len(raised) > 1:
            raised.sort(key=lambda r: -r[0])
        made: dict[int, int] = {}
        times = 0
        for count, j in raised:
            if count != times:
                made, times = {}, count
            old = group[j]
            new = made.get(old)
            if new is None:
                new = made[old] = len(size)
                size.append(size[old] + count * size[current])
                members.append([])
                higher = above[old]
                below.append(old)
                above.append(higher)
                above[old] = new
                below[higher] = new
            members[new].append(j)
            group[j] = new
        current = below[current]
    return [size[g] for g in group]


def _agreement(words: np.ndarray, i: int, j: int) -> int:
    """How many words from ``i`` on equal those from ``j`` on, for i < j."""
    total, block = 0, 32
    while j + total < len(words):
        right = words[j + total:j + total + block]
        differs = words[i + total:i + total + len(right)] != right
        first = int(differs.argmax())
        if differs[first]:
            return total + first
        total += len(right)
        block *= 2
    return total


def _window_runs(words: np.ndarray, least_length: int, least_repeats: int) -> set[tuple[int, int, int]]:
    ranks = np.unique(words, return_inverse=True)[1]
    backwards, n, found = words[::-1], len(words), set()
    for order in (ranks, ranks.max() - ranks):
        sizes = np.array(lyndon_lengths(order.tolist()))
        starts = np.flatnonzero(sizes * least_repeats <= n)
        starts = starts[starts + sizes[starts] < n]
        # Three periods or more hold the same Lyndon word twice in a row.
        after = starts + sizes[starts]
        starts = starts[(sizes[after] == sizes[starts]) & (words[after] == words[starts])]
        ends: dict[int, int] = {}
        for i, period in zip(starts.tolist(), sizes[starts].tolist()):
            if i + period < ends.get(period, 0):
                continue
            right = _agreement(words, i, i + period)
            left = _agreement(backwards, n - i - period, n - i)
            length = left + period + right
            if length >= 2 * period:
                ends[period] = i + period + right
            if length >= max(least_length, least_repeats * period):
                found.add((i - left, length, period))
    return found


def _windows(words: np.ndarray, text: np.ndarray, starts: np.ndarray, least_repeats: int) -> list[tuple[int, int]]:
    """Stretches, apart from each other and within one text each, that hold every run of ``least_repeats`` periods."""
    order = np.lexsort((words, text))
    same = (words[order[1:]] == words[order[:-1]]) & (text[order[1:]] == text[order[:-1]])
    far = len(words) + 1
    distance = np.full(len(words), far)
    distance[order[1:][same]] = (order[1:] - order[:-1])[same]
    alive = distance < far
    for _ in range(PASSES):
        edges = np.flatnonzero(np.diff(np.r_[False, alive, False]))
        begin, end = edges[::2], edges[1::2]
        most = np.zeros(len(words), np.int64)
        most[alive] = np.repeat((end - begin) // (least_repeats - 1), end - begin)
        narrowed = alive & (distance <= most)
        if (narrowed == alive).all():
            break
        alive = narrowed
    edges = np.flatnonzero(np.diff(np.r_[False, alive, False]))
    out: list[tuple[int, int]] = []
    for begin, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
        first = int(starts[text[begin]])
        begin = max(first, begin - (end - begin) // (least_repeats - 1))
        while out and begin < out[-1][1] and out[-1][0] >= first:
            begin = min(begin, out.pop()[0])
        out.append((begin, end))
    return out


def find_runs(texts: list[list[str]], least_length: int = LEAST_LENGTH, least_repeats: int = LEAST_REPEATS) -> list[list[tuple[int, int, int]]]:
    """``(start, length, period)`` in words of every run of each text, by start and period.

    A run has at least ``least_length`` words and ``least_repeats`` (3 or more) periods.
    """
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    counts = np.array([len(t) for t in texts], np.int64)
    if not counts.sum():
        return found
    words = pd.factorize(np.array([w for t in texts for w in t], object))[0]
    text = np.repeat(np.arange(len(texts)), counts)
    starts = np.cumsum(counts) - counts
    for begin, end in _windows(words, text, starts, least_repeats):
        at = int(text[begin])
        offset = begin - int(starts[at])
        found[at] += [(start + offset, length, period) for start, length, period in _window_runs(words[begin:end], least_length, least_repeats)]
    return [sorted(runs, key=lambda r: (r[0], r[2])) for runs in found]


def collapse(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    """The words, joined by spaces, without those that a run repeats."""
    if not runs:
        return " ".join(words)
    keep = np.ones(len(words), bool)
    for start, length, period in runs:
        keep[start + period:start + length] = False
    return " ".join([words[i] for i in np.flatnonzero(keep).tolist()])


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_length: int = LEAST_LENGTH,
                  least_repeats: int = LEAST_REPEATS) -> DataFrame:
    """One row per document: id, ``runs`` (array of start, length and period in words) and the ``collapsed`` text."""

    def searched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].fillna("")
            for part in slices_by_length(texts):
                words = [WORDS.findall(text) for text in texts.iloc[part]]
                runs = find_runs(words, least_length, least_repeats)
                yield pd.DataFrame({"id": batch["id"].iloc[part], "runs": runs, "collapsed": list(map(collapse, words, runs))})

    rows = docs.selectExpr(f"cast(`{id_col}` as string) as id", f"`{text_col}` as text")
    kind = docs.schema[id_col].dataType.simpleString()
    run = "struct(r[0] as start, r[1] as length, r[2] as period)"
    return (rows.mapInPandas(searched, "id string, runs array<array<bigint>>, collapsed string")
                .selectExpr(f"cast(id as {kind}) as `{id_col}`", f"transform(runs, r -> {run}) as runs", "collapsed"))


def run_summary(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: the number of runs, the run with the most repeats, and digests of all runs and of the collapsed text.

    Of runs with equally many repeats the first counts, then the one with the smaller period.
    """
    more = "r.length * best.period > best.length * r.period"
    best = f"aggregate(runs, runs[0], (best, r) -> if({more}, r, best))"
    lines = "array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), '')"
    return (collapse_runs(docs, id_col, text_col)
            .withColumn("best", F.when(F.size("runs") > 0, F.expr(best.replace("runs[0]", "get(runs, 0)"))))
            .selectExpr(f"`{id_col}`", "cast(size(runs) as bigint) as n_runs", "best.start", "best.length", "best.period",
                        "1000 * best.length div best.period as exponent_milli", f"sha2({lines}, 256) as runs_sha256",
                        "sha2(collapsed, 256) as collapsed_sha256"))
