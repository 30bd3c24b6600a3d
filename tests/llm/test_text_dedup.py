"""Copies, near copies and repeated passages, against brute force over rows built here."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from rebatescope.llm import bloom, exact_dedup, ngram_join, passage_dedup

WORDS = "lorem ipsum dolor sit amet consetetur sadipscing elitr sed diam nonumy eirmod tempor invidunt ut labore".split()


def _texts() -> list[str | None]:
    """Invented prose: unrelated texts, copies, edited copies, a passage in many texts, and odd rows."""
    draw = random.Random(7)
    prose = lambda n: " ".join(draw.choice(WORDS) + str(draw.randrange(300)) for _ in range(n))
    base, passage = prose(120), prose(60)
    edited = []
    for _ in range(70):
        words = base.split()
        for at in draw.sample(range(len(words)), draw.randrange(4)):
            words[at] = "edited" + str(draw.randrange(10 ** 6))
        edited.append(" ".join(words))
    shared = [prose(draw.randrange(80)) + " " + passage + " " + prose(draw.randrange(80)) for _ in range(25)]
    return [*edited, *shared, *(prose(n) for n in range(12)), base, base.upper(), base + "é" * 300, "é" * 300, "one two", "One  TWO",
            None, None, "", " \n", " "]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3, text, "x", i, 1.5) for i, text in enumerate(_texts())]
    return spark.createDataFrame(rows, "doc_id bigint, text string, sha string, key int, row double").repartition(5).persist()


def _lowered(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_exact_copies(docs):
    groups: dict[str, list[int]] = {}
    for row in docs.collect():
        groups.setdefault(row.text or "", []).append(row.doc_id)
    got = {r.doc_id: r for r in exact_dedup.copy_groups(docs).collect()}
    for text, ids in groups.items():
        for i in ids:
            digest = hashlib.sha256(text.encode()).hexdigest()
            assert tuple(got[i]) == (i, max(ids), len(ids), i == max(ids), digest)
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(max(ids) for ids in groups.values())


def test_repeated_rows_leave_one(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, "b")], "doc_id bigint, text string")
    assert sorted(exact_dedup.drop_copies(docs).collect(), key=str) == [(1, "a"), (None, "b")]


def test_no_python_in_exact_dedup(docs):
    plan = exact_dedup.copy_groups(docs)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Pandas" not in plan


@pytest.mark.parametrize("long_list", [3, 50])
def test_similar_families(docs, monkeypatch, long_list):
    monkeypatch.setattr(ngram_join, "LONG_LIST", long_list)
    monkeypatch.setattr(ngram_join, "BLOCK", 20)
    sets = {}
    for row in docs.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", _lowered(row.text))
        sets[row.doc_id] = {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()
    family = {i: i for i in sets}
    for _ in sets:
        before = dict(family)
        for i, a in sets.items():
            for j, b in sets.items():
                if i < j and a and 100 * len(a & b) >= 80 * len(a | b):
                    family[i] = family[j] = min(family[i], family[j])
        if family == before:
            break
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_families(docs).collect()}
    assert got == {i: (len(s), family[i]) for i, s in sets.items()}


@pytest.mark.parametrize("split_from", [2, 20_000])
def test_repeated_passages(docs, monkeypatch, split_from):
    monkeypatch.setattr(passage_dedup, "SPLIT_FROM", split_from)
    texts = {r.doc_id: (r.text or "").encode() for r in docs.collect()}
    seen: dict[bytes, int] = {}
    for text in texts.values():
        for at in range(len(text) - 199):
            seen[text[at:at + 200]] = seen.get(text[at:at + 200], 0) + 1
    got = {r.doc_id: r for r in passage_dedup.remove_repeats(docs).collect()}
    assert got.keys() == texts.keys()
    for i, text in texts.items():
        gone = np.zeros(len(text), bool)
        for at in range(len(text) - 199):
            if seen[text[at:at + 200]] > 1:
                gone[at:at + 200] = True
        spans = int(np.sum(gone & ~np.r_[False, gone[:-1]][:len(gone)]))
        kept = bytes(b for b, g in zip(text, gone) if not g)
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans, bytes(got[i].kept)) == (len(text), gone.sum(), spans, kept)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    for job in (exact_dedup.copy_groups, exact_dedup.drop_copies, ngram_join.similar_families, ngram_join.keep_one_per_family,
                passage_dedup.remove_repeats):
        assert job(empty).count() == 0


def test_links_between_families_stay_few():
    rng = np.random.default_rng(7)
    base = np.arange(300, dtype=np.uint64)
    for size in (100, 200):
        sets = [np.sort(np.concatenate([rng.choice(base, 285, replace=False), rng.integers(10**6, 10**9, 10).astype(np.uint64)])) for _ in range(size)]
        sets += [s + np.uint64(10**12) for s in sets[:30]]
        ids = np.arange(len(sets))
        links = ngram_join.spanning_links(ids, ids, sets)
        assert len(links) == len(sets) - 2
        assert all(len(np.intersect1d(sets[a], sets[b])) >= 0.8 * len(np.union1d(sets[a], sets[b])) for a, b in links)
        assert not ngram_join.spanning_links(ids, ids % 1, sets)


def test_bloom_filter_misses_no_key_and_is_sent_out_once(spark):
    rows = spark.range(40_000).selectExpr("id", "xxhash64(id) as key")
    held, slots = rows.where("id < 4000"), bloom.slots_for(4000)
    probed = bloom.probe(rows, bloom.build(held, slots), slots)
    assert probed.where("id < 4000 and not maybe").count() == 0
    assert probed.where("id >= 4000 and maybe").count() < 0.04 * 36_000
    plan = probed._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join LeftOuter") == 1

    twice = held.unionAll(rows.where("id < 100"))
    repeated = bloom.probe(held, bloom.build(twice, slots, times=2), slots)
    assert repeated.where("id < 100 and not maybe").count() == 0
    assert repeated.where("id >= 100 and maybe").count() < 0.06 * 3900
