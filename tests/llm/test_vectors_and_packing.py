"""Near copies of vectors against all pairs; rules of packed sequences."""

from __future__ import annotations

import numpy as np
import pandas as pd

from rebatescope.llm import packing, vector_dedup
from rebatescope.llm.components import connected_components


def _vectors() -> list[tuple]:
    rng = np.random.default_rng(3)
    base = rng.normal(size=(60, 16))
    rows = [*base, *(base[0] + 0.05 * rng.normal(size=(40, 16))), *(base[:20] + 0.02 * rng.normal(size=(20, 16))), base[1] * 1e3, base[1]]
    rows = [(i, [float(x) for x in v], i % 2 if i < 60 else 0) for i, v in enumerate(rows)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, [1.0, 2.0]]
    return rows + [(1000 + i, v, 0) for i, v in enumerate(odd)] + [(2000, rows[0][1], None)]


def test_near_copies_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "CELL_ROWS", 12)
    monkeypatch.setattr(vector_dedup, "BLOCK", 15)
    rows = _vectors()
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")
    good = [(i, np.array(v) / np.linalg.norm(v), label) for i, v, label in rows[:-8]]
    links = {i: {j for j, w, other in good if j != i and other == label and v @ w >= 0.98} for i, v, label in good}
    component = {i: i for i, *_ in rows}
    for _ in good:
        for i, others in links.items():
            component[i] = min([component[i], *(component[j] for j in others)])
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vector_dedup.mark_near_copies(table).collect()}
    assert got == {i: (len(links.get(i, ())), component[i], component[i] == i) for i, *_ in rows}
    assert max(n for n, *_ in got.values()) > 15
    assert vector_dedup.mark_near_copies(table.limit(0)).count() == 0


def test_each_vector_is_stored_once_however_many_cells_it_visits(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "CELL_ROWS", 12)
    stored, store = {}, vector_dedup.store

    def counted(df, purpose):
        out = store(df, purpose)
        stored[purpose] = out.count()
        return out

    monkeypatch.setattr(vector_dedup, "store", counted)
    rng = np.random.default_rng(5)
    rows = [(i, [float(x) for x in rng.normal(size=16)], 0) for i in range(300)]
    vector_dedup.find_links(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int"))
    assert stored == {"vector_cells": 300}


def test_components_of_long_chains(spark):
    edges = [(i, i + 1) for i in range(200)] + [(i + 1, i) for i in range(300, 340)] + [(5, 5), (7, 6)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert got == {i: 0 for i in range(1, 201)} | {i: 300 for i in range(301, 341)}


def test_packing_rules(spark):
    rng = np.random.default_rng(1)
    rows = [(i, "word " * int(n), f"s{i % 7}" if i % 5 else None) for i, n in enumerate(rng.integers(0, 60, 400))]
    rows += [(1000, "long " * 333, "s1"), (1001, None, "s1"), (1002, "", None), (None, "a b", "s2")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    size, cluster = packing.word_count(docs.text), docs.doc_id % 50
    got = packing.pack(docs, size, docs.source, cluster, capacity=100, shard_rows=150).toPandas()
    want = pd.DataFrame([(i, len((t or "").split()), s) for i, t, s in rows], columns=["doc_id", "size", "source"])
    total = got.groupby("doc_id", dropna=False)["n_tokens"].sum().reset_index().merge(want, on="doc_id")
    assert len(total) == len(rows) and (total["n_tokens"] == total["size"]).all()
    placed = got.merge(want, on="doc_id").sort_values(["bin_id", "bin_offset", "n_tokens"])
    assert (placed["bin_offset"] == placed.groupby("bin_id")["n_tokens"].cumsum() - placed["n_tokens"]).all()
    assert placed.groupby("bin_id")["n_tokens"].sum().max() <= 100
    assert not placed[placed["source"].notna()].duplicated(["bin_id", "source"]).any()
    known = placed[placed["doc_id"].notna()].assign(cluster=lambda x: x["doc_id"] % 50)
    assert not known.duplicated(["bin_id", "cluster"]).any()
    assert packing.pack_documents(docs.limit(0)).count() == 0


def test_tightest_compatible_bin():
    bins = packing.Bins(10)
    assert bins.place(6, 1, 0) == (0, 0)
    assert bins.place(7, 1, 0) == (1, 0)
    assert bins.place(3, 1, 0) == (2, 0)  # both open bins hold the source
    assert bins.place(3, 2, 0) == (1, 7)  # the fullest bin with room
    assert bins.place(4, 0, 0) == (0, 6)
