"""Piece encoding against its library, run search against trying every period, whitening against one matrix."""

from __future__ import annotations

import os
import random
from fractions import Fraction

import numpy as np
import pytest

from rebatescope.llm import periodic_runs, piece_bpe, whitening

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library():
    return pytest.importorskip("sentencepiece").SentencePieceProcessor(model_file=MODEL)


def test_pieces_equal_the_library(library):
    encoder, r = piece_bpe.PieceBpe(piece_bpe.read_vocabulary(MODEL)), random.Random(2)
    pieces = list(encoder.vocabulary.scores)
    texts = ["", " ", "  a  b ", "▁a", "\0a", "é é ﬁ ①\t\n x　y", "😀<0x0A></s>", "a" * 5000, "ab" * 3000, " " * 100 + "x"]
    texts += ["".join(r.choice("ab ") for _ in range(r.randint(0, 40))) for _ in range(2000)]
    texts += ["".join(r.choices(pieces, k=r.randint(1, 8))) for _ in range(3000)]
    texts += [r.choice(pieces) * r.randint(2, 30) for _ in range(2000)]
    for text in texts:
        ids = encoder.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text), text
        assert encoder.decode(ids) == library.decode(library.encode(text)), text


def test_full_caches_change_nothing(library, monkeypatch):
    monkeypatch.setattr(piece_bpe, "CACHED_PARTS", 3)
    monkeypatch.setattr(piece_bpe, "CACHED_PAIRS", 3)
    encoder = piece_bpe.PieceBpe(piece_bpe.read_vocabulary(MODEL))
    text = "the cat sat on the mat with the other cats " * 3
    assert np.frombuffer(encoder.encode(text), "<u4").tolist() == library.encode(text)


def test_piece_table(spark, library):
    rows = [(1, "one two", "a"), (1, "one two", "b"), (None, None, "c"), (2, "word " * 50_000, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, token_ids string")
    got = sorted(((r.doc_id, r.token_ids, r.decoded) for r in piece_bpe.tokenize(docs, MODEL).collect()), key=str)
    assert got == sorted(((i, library.encode(t or ""), t or "") for i, t, _ in rows), key=str)
    assert piece_bpe.tokenize(docs.limit(0), MODEL).count() == 0


def _all_runs(words: list, least_length: int, least_repeats: int) -> list[tuple[int, int, int]]:
    found, n = [], len(words)
    for q in range(1, n // least_repeats + 1):
        i = 0
        while i + q < n:
            start = i
            while i + q < n and words[i] == words[i + q]:
                i += 1
            length = i - start + q
            part = words[start:start + length]
            if length >= max(least_length, least_repeats * q) and not any(part[k:] == part[:-k] for k in range(1, q)):
                found.append((start, length, q))
            i += 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_lyndon_lengths():
    r = random.Random(4)
    for _ in range(3000):
        x = [r.randrange(r.randint(1, 4)) for _ in range(r.randint(1, 25))]
        x = [sorted(set(x)).index(v) for v in x]
        want = [next((j for j in range(i + 1, len(x)) if x[j:] < x[i:]), len(x)) - i for i in range(len(x))]
        assert periodic_runs.lyndon_lengths(x) == want


def test_runs_equal_trying_every_period():
    r = random.Random(6)
    for _ in range(1500):
        texts = [[w for _ in range(r.randint(0, 5))
                  for w in ([str(r.randrange(r.choice([2, 3, 30]))) for _ in range(r.randint(1, 7))] * r.randint(1, 7))]
                 for _ in range(r.randint(1, 4))]
        length, repeats = r.choice([2, 6]), r.choice([3, 4, 5])
        assert periodic_runs.find_runs(texts, length, repeats) == [_all_runs(t, length, repeats) for t in texts]


def test_run_table(spark):
    loop = "go home now " * 5
    rows = [(1, f"we {loop}and rest", "x"), (1, f"we {loop}and rest", "y"), (2, "a\x1cb c", None), (3, None, None), (4, " \t\n", None),
            (5, "la " * 100_000, None), (6, "a a a a a a b b b b b b", None), (None, "no runs here", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, runs string")
    got = [(r.doc_id, [tuple(run) for run in r.runs], r.collapsed) for r in periodic_runs.collapse_runs(docs).collect()]
    once = (1, [(1, 15, 3)], "we go home now and rest")
    want = [once, once, (2, [], "a\x1cb c"), (3, [], ""), (4, [], ""), (5, [(0, 100_000, 1)], "la"), (6, [(0, 6, 1), (6, 6, 1)], "a b"),
            (None, [], "no runs here")]
    assert sorted(got, key=str) == sorted(want, key=str)
    best = {r.doc_id: (r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in periodic_runs.run_summary(docs).collect()}
    assert best[6] == (2, 0, 6, 1, 6000) and best[1] == (1, 1, 15, 3, 5000) and best[3] == (0, None, None, None, None)
    assert periodic_runs.run_summary(docs.limit(0)).count() == 0


def _whitened(spark, rows, **options):
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, x string")
    return whitening.whiten(table, **options).toPandas()


@pytest.mark.parametrize("by_count", [False, True])
def test_whitening_equals_one_matrix(spark, by_count):
    rng = np.random.default_rng(8)
    plain = (rng.normal(size=(150, 5)) @ rng.normal(size=(5, 5))).astype(np.float32)
    vectors = np.vstack([plain, np.repeat(plain[:1], 80, axis=0), plain[5:9]])
    rows = [(i, [float(c) for c in v], "clash") for i, v in enumerate(vectors)]
    odd = [None, [], [float("nan")] * 5, [float("inf")] + [1.0] * 4, [None] + [1.0] * 4, [3.0, 4.0]]
    got = _whitened(spark, rows + [(1000 + i, v, None) for i, v in enumerate(odd)], components=3, by_count=by_count)
    assert sorted(got["vec_id"].unique()) == list(range(len(vectors))) and len(got) == 3 * len(vectors)

    x = np.floor(64 * vectors.astype(float)).astype(int) + 1_000_000
    fit = x if by_count else np.unique(x, axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    deviation = [sum((len(fit) * int(a) - int(s)) ** 2 for a, s in zip(v, fit.sum(axis=0))) for v in x]
    assert set(got["n"]) == {len(fit)} and got["identity_error"].max() < 1e-9
    for k in (1, 2, 3):
        part = got[got["component"] == k].sort_values("vec_id")
        want = (x - fit.mean(axis=0)) @ axes[:, -k] / np.sqrt(values[-k])
        assert np.allclose(np.abs(part["whitened"]), np.abs(want), atol=1e-8)
        assert np.allclose(part["explained"], float(Fraction(values[-k]) / Fraction(values.sum())))
        assert [int(d) for d in part["deviation"]] == deviation


def test_whitening_of_extremes(spark):
    same = _whitened(spark, [(i, [1.0, 2.0], None) for i in range(5)])
    assert same.empty and _whitened(spark, []).empty
    huge = _whitened(spark, [(1, [3e38, 0.0], None), (2, [-3e38, 1.0], None), (3, [0.0, 0.0], None)])
    assert sorted(huge["vec_id"].unique()) == [1, 2, 3] and huge["deviation"].notna().all()
