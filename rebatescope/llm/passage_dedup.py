"""Removes long passages that occur more than once, from suffix order over candidate regions.

A passage counts as repeated if ``LENGTH`` bytes starting at a position also
start anywhere else in the corpus. Every such stretch is described by its
anchor, the 64 bytes in it with the smallest hash: equal stretches have equal
anchors. Neighbouring stretches with the same anchor make up a *piece*.

1. One pass cuts all texts into pieces; only hashes move.
2. Equal pieces are repeated as a whole. This settles the inside of every copy.
3. Pieces that share only the anchor lie at the edges of copies. One of each
   kind is collected by anchor, and each task puts all positions of its pieces
   in suffix order. A position's earlier and later matches are then the nearest
   positions before and after it in that order, and it repeats if one of them
   agrees on the full length.
4. Anchors with very many different pieces are split: their stretches are
   compared by the hash of the full length instead.

Texts move only if they have a repeated anchor, found by a Bloom filter.

Defined results: a null text counts as empty; texts shorter than ``LENGTH``
bytes keep everything. Texts are told apart by a 64-bit hash, so null and
repeated ids do no harm. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rebatescope.llm import bloom
from rebatescope.llm.rolling import blocks, running_sums, stretch_hashes
from rebatescope.sources.workspace import store

LENGTH = 200
ANCHOR = 64
#: Pieces per task that puts them in suffix order, and the number per anchor (some 5 MB of text) from which an anchor is split.
TASK_PIECES = 4000
SPLIT_FROM = 20_000

PIECES = "anchor bigint, piece bigint, doc bigint, start bigint, n int"


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` values in a row."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:len(values) - (width - span)], values[width - span:])


def cut_pieces(texts: list[bytes], docs: np.ndarray) -> pd.DataFrame:
    """The pieces of a block of texts, with the columns of PIECES."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(t) for t in texts])
    if len(data) < LENGTH:
        return pd.DataFrame({c: [] for c in ("anchor", "piece", "doc", "start", "n")}, dtype="int64")
    sums, total = running_sums(data), len(data)
    grams = stretch_hashes(sums, slice(0, total - ANCHOR + 1), slice(ANCHOR, total + 1))
    low = np.uint64((1 << total.bit_length()) - 1)
    chosen = _smallest(grams & ~low | np.arange(len(grams), dtype=np.uint64), LENGTH - ANCHOR + 1) & low
    first = np.cumsum(sizes) - sizes
    long = sizes >= LENGTH
    edges = np.zeros(total + 1, np.int8)
    edges[first[long]] += 1
    edges[(first + sizes - LENGTH + 1)[long]] -= 1
    inside = np.cumsum(edges[:len(chosen)]) > 0
    new = inside & np.r_[True, (chosen[1:] != chosen[:-1]) | ~inside[:-1]]
    starts, count = np.flatnonzero(new), np.cumsum(inside)
    n = np.diff(np.append(count[starts] - 1, count[-1]))
    owner = np.searchsorted(first, starts, side="right") - 1
    return pd.DataFrame({"anchor": grams[chosen[starts].astype(np.int64)].view(np.int64),
                         "piece": stretch_hashes(sums, starts, starts + n - 1 + LENGTH).view(np.int64),
                         "doc": docs[owner], "start": starts - first[owner], "n": n})


def _encoded(texts: pd.Series) -> list[bytes]:
    return [text.encode("utf-8", "surrogatepass") for text in texts]


def all_pieces(rows: DataFrame) -> DataFrame:
    """Pieces of every text; ``rows`` has ``doc`` and ``text``."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, docs = _encoded(batch["text"]), batch["doc"].to_numpy()
            for a, b in blocks(texts):
                yield cut_pieces(texts[a:b], docs[a:b])

    return rows.select("doc", "text").mapInPandas(cut, PIECES)


def suffix_matches(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Whether the LENGTH bytes from each position equal those from another of the positions.

    Ranks of 8-byte stretches are combined into ranks of longer ones until they cover LENGTH bytes. In suffix
    order, positions that agree so far stand together, by position: the nearest smaller one before and the nearest
    larger one after are each position's best earlier and later match.
    """
    ranks = np.zeros(len(data), np.uint64)
    padded = np.append(data, np.zeros(8, np.uint8)).astype(np.uint64)
    for i in range(8):
        ranks = ranks << np.uint64(8) | padded[i:i + len(data)]
    ranks, span = np.unique(ranks, return_inverse=True)[1].astype(np.int64), 8
    while span < LENGTH:
        # As many ranks as fit into 63 bits are joined at once; the last one may overlap its neighbour.
        bits = int(ranks.max() + 1).bit_length()
        joined = ranks
        for part in range(1, 63 // bits):
            step = min(part * span, LENGTH - span)
            joined = joined << bits | np.append(ranks[step:] + 1, np.zeros(step, np.int64))
        ranks, span = np.unique(joined, return_inverse=True)[1].astype(np.int64), min(span * (63 // bits), LENGTH)
    ranks = ranks[positions]
    order = np.lexsort((positions, ranks))
    same = ranks[order][1:] == ranks[order][:-1]
    matched = np.empty(len(positions), bool)
    matched[order] = np.r_[False, same] | np.r_[same, False]
    return matched


def _runs(docs: np.ndarray, starts: np.ndarray) -> pd.DataFrame:
    """``doc, start, n`` of the runs of consecutive positions."""
    new = np.flatnonzero(np.r_[True, (np.diff(starts) != 1) | (docs[1:] != docs[:-1])][:len(starts)])
    return pd.DataFrame({"doc": docs[new], "start": starts[new], "n": np.diff(np.append(new, len(starts)))})


def _ordered(pieces: pd.DataFrame) -> pd.DataFrame:
    """Repeated positions of the pieces of one task."""
    pieces = pieces.drop_duplicates(["doc", "start"])
    data = np.frombuffer(b"".join(pieces["bytes"]), np.uint8)
    n = pieces["n"].to_numpy()
    first = np.cumsum(n + LENGTH - 1) - (n + LENGTH - 1)
    within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    matched = suffix_matches(data, np.repeat(first, n) + within)
    return _runs(np.repeat(pieces["doc"].to_numpy(), n)[matched], (np.repeat(pieces["start"].to_numpy(), n) + within)[matched])


def _with_texts(rows: DataFrame, found: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` joined to what was ``found`` for their ``doc``, and the rows that certainly have nothing."""
    docs = found.select("doc", F.xxhash64("doc").alias("key"))
    slots = bloom.slots_for(docs.count())
    rows = bloom.probe(rows.withColumn("key", F.xxhash64("doc")), bloom.build(docs, slots), slots).drop("key")
    return rows.where("maybe").drop("maybe").join(found, "doc", "left"), rows.where("not maybe").drop("maybe")


def _edge_repeats(rows: DataFrame, edges: DataFrame) -> DataFrame:
    """``doc, start, n`` of repeated positions in pieces that share only their anchor with others."""
    crowd = edges.groupBy("anchor").agg(F.count(F.lit(1)).alias("pieces"))
    edges = edges.join(crowd, "anchor").withColumn("crowded", F.col("pieces") >= SPLIT_FROM)
    tasks = max(1, -(-edges.count() // TASK_PIECES))
    wanted = store(edges.groupBy("doc").agg(F.collect_list(F.struct("anchor", "start", "n", "crowded")).alias("pieces")), "edge_pieces")
    texts, _ = _with_texts(rows.select("doc", "text"), wanted)

    def copied(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(p["anchor"], doc, p["start"], p["n"], p["crowded"], text[p["start"]:p["start"] + p["n"] + LENGTH - 1])
                    for text, doc, pieces in zip(_encoded(batch["text"]), batch["doc"], batch["pieces"]) for p in pieces]
            yield pd.DataFrame(rows, columns=["anchor", "doc", "start", "n", "crowded", "bytes"])

    schema = "anchor bigint, doc bigint, start bigint, n int, crowded boolean, bytes binary"
    pieces = store(texts.where("pieces is not null").mapInPandas(copied, schema), "edge_texts")
    calm = (pieces.where("not crowded").withColumn("task", F.pmod(F.xxhash64("anchor"), F.lit(tasks)))
                  .groupBy("task").applyInPandas(_ordered, "doc bigint, start bigint, n int"))

    single = (pieces.where("crowded").select("doc", "start", "bytes", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("at"))
                    .select("doc", (F.col("start") + F.col("at")).alias("start"),
                            F.unhex(F.md5(F.substring("bytes", F.col("at") + 1, F.lit(LENGTH)))).alias("digest")).distinct())
    repeated = single.groupBy("digest").agg(F.count(F.lit(1)).alias("times")).where("times > 1")
    return calm.unionAll(single.join(repeated, "digest").select("doc", "start", F.lit(1).alias("n")))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``n_bytes, n_removed, n_spans`` and ``kept``, the bytes that remain."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.xxhash64(text).alias("doc"))
    pieces = store(all_pieces(rows), "text_pieces")
    anchors = (pieces.groupBy("anchor").agg(F.count(F.lit(1)).alias("times"), F.min("piece").alias("low"), F.max("piece").alias("high"))
                     .where("times > 1").selectExpr("anchor", "low != high as differ"))
    shared = store(pieces.join(anchors, "anchor"), "shared_pieces")
    kinds = store(shared.groupBy("anchor", "piece", "differ").agg(F.count(F.lit(1)).alias("times"), F.min(F.struct("doc", "start", "n")).alias("one")),
                  "piece_kinds")
    whole = shared.join(kinds.where("times > 1").select("anchor", "piece"), ["anchor", "piece"]).select("doc", "start", "n")
    edges = _edge_repeats(rows, kinds.where("differ").select("anchor", "one.*"))
    repeats = store(whole.unionAll(edges).groupBy("doc").agg(F.collect_set(F.struct("start", "n")).alias("spans")), "repeats")
    touched, untouched = _with_texts(rows, repeats)

    def removed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for text, spans in zip(_encoded(batch["text"]), batch["spans"]):
                depth = np.zeros(len(text) + 1, np.int64)
                for span in spans if spans is not None else ():
                    depth[span["start"]] += 1
                    depth[span["start"] + span["n"] + LENGTH - 1] -= 1
                gone = np.cumsum(depth[:-1]) > 0
                kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
                out.append((len(text), int(gone.sum()), int(np.sum(gone & ~np.r_[False, gone[:-1]][:len(gone)])), kept))
            yield pd.DataFrame(out, columns=["n_bytes", "n_removed", "n_spans", "kept"]).assign(id=batch["id"].to_numpy())

    kind = docs.schema[id_col].dataType.simpleString()
    schema = "id string, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"
    cut = touched.select(F.col("id").cast("string").alias("id"), "text", "spans").mapInPandas(removed, schema)
    same = untouched.selectExpr("cast(id as string) as id", "cast(octet_length(text) as bigint) as n_bytes",
                                "0L as n_removed", "0L as n_spans", "cast(text as binary) as kept")
    return cut.unionAll(same).selectExpr(f"cast(id as {kind}) as `{id_col}`", "n_bytes", "n_removed", "n_spans", "kept")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the passages that occur more than once."""
    found = remove_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
