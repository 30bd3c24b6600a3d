"""Grouped prefix join: documents whose sets of word 5-grams have a Jaccard similarity of 0.8 or more.

Two sets that similar share one of their first ``n - ceil(0.8 n) + 1`` shingles
under any common order. The order puts frequent shingles last, so that passages
which many documents share rarely lead to candidates.

Documents with identical prefix, size and set form one group, joined through its
smallest id. Groups that share a prefix shingle are candidates:

* in short lists every pair is one;
* in long lists, which large families of near copies make, each group is first
  compared with the list's first group only. What that leaves in separate
  families is compared block by block. A block returns the few links that join
  its families, never all of its pairs.

Candidates must pass a size filter and a bitmap filter, both exact upper bounds,
and are then verified on the full sets. Every member of a group gets the group's
family. No link is lost, yet a family never expands into all of its pairs.

Defined results: a null text counts as empty and links with nothing. A null id
has no component. Rows that repeat an id are one node with the links of all of
them. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rebatescope.llm import bloom
from rebatescope.llm.batches import keep_small
from rebatescope.llm.components import connected_components
from rebatescope.llm.shingles import shingle_sets
from rebatescope.sources.workspace import store

PERCENT = 80
#: At most this many frequent shingles go to every task.
MOST_FREQUENT = 2 ** 19
FREQUENT_FROM = 10
COUNTED_TOGETHER = 2_000_000
LONG_LIST = 50
SKETCH_BITS = 2048
#: Each side of a block holds about this many groups, or shingles if that makes fewer groups.
BLOCK = 1000
BLOCK_SHINGLES = 1_000_000


def frequent_shingles(docs: DataFrame) -> np.ndarray:
    """The most frequent shingles of the corpus, sorted; only the join's speed depends on them."""
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0

        def repeated() -> pd.DataFrame:
            values, counts = np.unique(np.concatenate(held), return_counts=True)
            return pd.DataFrame({"shingle": values[counts > 1].view(np.int64), "n": counts[counts > 1]})

        for batch in batches:
            for shingles in shingle_sets(batch["text"].tolist()):
                held.append(shingles)
                size += len(shingles)
                if size >= COUNTED_TOGETHER:
                    yield repeated()
                    held, size = [], 0
        if held:
            yield repeated()

    counts = docs.select("text").mapInPandas(counted, "shingle bigint, n bigint").groupBy("shingle").agg(F.sum("n").alias("n"))
    top = counts.where(F.col("n") >= FREQUENT_FROM).orderBy(F.desc("n"), "shingle").limit(MOST_FREQUENT)
    return np.sort(top.select("shingle").toArrow()["shingle"].to_numpy().view(np.uint64))


def prefix(shingles: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """The set's first shingles in the common order: by hash, frequent ones last."""
    if len(frequent):
        common = frequent[np.minimum(np.searchsorted(frequent, shingles), len(frequent) - 1)] == shingles
        shingles = np.concatenate([shingles[~common], shingles[common]])
    return shingles[:len(shingles) - (PERCENT * len(shingles) + 99) // 100 + 1]


def sketch(shingles: np.ndarray) -> bytes:
    """Parity of the set's hashes in each of SKETCH_BITS places: where two sketches differ, the sets do."""
    parity = np.bincount((shingles % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(parity.astype(np.uint8)).tobytes()


def prepared(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id, size, digest, prefix, sketch`` of each document."""
    rows = docs.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"))
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_shingles(rows))

    def described(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = shingle_sets(batch["text"].tolist())
            yield pd.DataFrame({
                "id": batch["id"], "size": [len(s) for s in sets], "digest": [int(s.sum(dtype=np.uint64).view(np.int64)) for s in sets],
                "prefix": [prefix(s, frequent.value).view(np.int64) if len(s) else np.empty(0, np.int64) for s in sets],
                "sketch": [sketch(s) for s in sets]})

    kind = docs.schema[id_col].dataType.simpleString()
    schema = "id string, size int, digest bigint, prefix array<bigint>, sketch binary"
    return store(rows.mapInPandas(described, schema).withColumn("id", F.col("id").cast(kind)), "shingle_prefixes")


def _fits(a: str, b: str) -> str:
    return f"100 * least({a}, {b}) >= {PERCENT} * greatest({a}, {b})"


def _may_link(a: np.ndarray, b: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """False where the sketches differ in more places than sets this similar, with ``sizes`` shingles together, can."""
    return (100 + PERCENT) * np.bitwise_count(a ^ b).sum(axis=-1, dtype=np.int64) <= (100 - PERCENT) * sizes


def _sketches(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.uint64).reshape(len(column), -1)


def _sketched(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """The pairs ``a, b`` that pass the bitmap filter."""
    def tested(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                passed = _may_link(_sketches(batch["sketch_a"]), _sketches(batch["sketch_b"]), batch["sizes"].to_numpy())
                yield batch.loc[passed, ["a", "b"]]

    side = {x: groups.select(F.col("id").alias(x), F.col("size").alias(f"size_{x}"), F.col("sketch").alias(f"sketch_{x}")) for x in "ab"}
    rows = pairs.join(side["a"], "a").join(side["b"], "b").withColumn("sizes", F.expr("size_a + size_b"))
    return rows.select("a", "b", "sizes", "sketch_a", "sketch_b").mapInPandas(tested, pairs.schema)


def _full_sets(ids: DataFrame, docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id, shingles`` of the documents named in ``ids``; hardly any other text is cut into shingles again."""
    ids = ids.distinct().withColumn("key", F.xxhash64("id"))
    slots = bloom.slots_for(ids.count())
    texts = bloom.probe(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(id_col).alias("key")),
                        bloom.build(ids, slots), slots).where("maybe and id is not null").select("id", "text")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "shingles": [s.tobytes() for s in shingle_sets(batch["text"].tolist())]})

    return texts.mapInPandas(cut, texts.select("id").schema.add("shingles", "binary"))


def verified(pairs: DataFrame, docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The pairs ``a, b`` whose full sets are similar enough."""
    pairs = store(pairs, "candidate_pairs")
    sets = _full_sets(pairs.select(F.explode(F.array("a", "b")).alias("id")), docs, id_col, text_col)

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keep = []
            for x, y in zip(batch["x"], batch["y"]):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= PERCENT * (len(x) + len(y) - both))
            yield batch.loc[np.array(keep, bool), ["a", "b"]]

    rows = (pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("x")), "a")
                 .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("y")), "b"))
    return store(rows.select("a", "b", "x", "y").mapInPandas(compared, pairs.schema), "similar_pairs")


def _bordering(lists: DataFrame, groups: DataFrame, families: DataFrame) -> DataFrame:
    """``token, i, j, id, family``: groups that pass both filters with one of another family, by the block where they meet."""
    rows = (lists.join(families.withColumnRenamed("node", "id"), "id", "left")
                 .withColumn("family", F.coalesce("component", "id")).drop("component"))
    parts = F.greatest(F.ceil(F.count(F.lit(1)) / BLOCK), F.ceil(F.sum("size") / BLOCK_SHINGLES)).cast("int")
    mixed = (rows.groupBy("token").agg(parts.alias("parts"), F.min("family").alias("low"), F.max("family").alias("high"))
                 .where("low != high").select("token", "parts"))
    held = rows.groupBy("id").agg(F.collect_list("token").alias("tokens"))
    rows = (rows.join(mixed, "token").join(groups.select("id", "sketch"), "id").join(held, "id")
                .withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")))
    # Each block meets itself and every later one; a row carries its side of the meeting.
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    rows = rows.selectExpr("token", "least(part, other) as i", "greatest(part, other) as j", "part", "id", "size", "family", "sketch", "tokens")

    def met(block: pd.DataFrame) -> pd.DataFrame:
        token, i, j = block[["token", "i", "j"]].iloc[0]
        left, right = block[block["part"] == i], block[block["part"] == j]
        ids, bits, size, family = right["id"].to_numpy(), _sketches(right["sketch"]), right["size"].to_numpy(), right["family"].to_numpy()
        tokens, found = [frozenset(t) for t in right["tokens"]], set()
        for doc, n, own, s, held in zip(left["id"], left["size"], left["family"], _sketches(left["sketch"]), left["tokens"]):
            fit = (family != own) & (100 * np.minimum(size, n) >= PERCENT * np.maximum(size, n))
            fit = np.flatnonzero(fit & (ids > doc) if i == j else fit)
            fit = fit[_may_link(bits[fit], s, size[fit] + n)]
            # Two groups that share several lists meet in the first of them only.
            held = frozenset(held)
            near = [ids[k] for k in fit if min(held & tokens[k]) == token]
            if near:
                found.update([doc, *near])
        return block[block["id"].isin(found)].drop_duplicates("id")[["token", "i", "j", "id", "family"]]

    schema = rows.select("token", "i", "j", "id", "family").schema
    return rows.groupBy("token", "i", "j").applyInPandas(met, schema)


def spanning_links(ids: np.ndarray, families: np.ndarray, sets: list[np.ndarray]) -> list[tuple]:
    """Links between similar sets of different families, only as many as it takes to join what links join."""
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    family = np.unique(families, return_inverse=True)[1]
    mine, found = np.zeros(codes.max() + 1, bool), []
    for x, size in enumerate(sizes):
        others = (family != family[x]) & (100 * np.minimum(sizes, size) >= PERCENT * np.maximum(sizes, size))
        if not others.any():
            continue
        own = codes[starts[x]:starts[x] + size]
        mine[own] = True
        both = np.add.reduceat(mine[codes], starts, dtype=np.int64)
        mine[own] = False
        linked = np.flatnonzero(others & (100 * both >= PERCENT * (sizes + size - both)))
        joined, first = np.unique(family[linked], return_index=True)
        found += [(ids[x], ids[y]) for y in linked[first]]
        family[np.isin(family, joined)] = family[x]
    return found


def _between_families(lists: DataFrame, groups: DataFrame, families: DataFrame, docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Links ``a, b`` that join families which long lists have left apart."""
    near = store(_bordering(lists, groups, families), "family_borders")
    sets = _full_sets(near.select("id"), docs, id_col, text_col)

    def joined(block: pd.DataFrame) -> pd.DataFrame:
        shingles = [np.frombuffer(s, np.uint64) for s in block["shingles"]]
        return pd.DataFrame(spanning_links(block["id"].to_numpy(), block["family"].to_numpy(), shingles), columns=["a", "b"])

    links = near.join(sets, "id").groupBy("token", "i", "j")
    kind = near.schema["id"].dataType.simpleString()
    return store(links.applyInPandas(joined, f"a {kind}, b {kind}"), "family_links")


def similar_families(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``n_shingles, component_id``, the smallest id reachable by links."""
    keep_small(docs.sparkSession)
    described = prepared(docs, id_col, text_col)
    identity = ["size", "digest", "head"]
    members = described.withColumn("head", F.xxhash64("prefix"))
    filled = members.where("size > 0 and id is not null")
    groups = store(filled.groupBy(*identity).agg(F.min(F.struct("id", "prefix", "sketch")).alias("first"))
                         .select(*identity, "first.*"), "shingle_groups")
    tokens = groups.select("id", "size", F.explode("prefix").alias("token"))
    heads = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("id", "size")).alias("head")).where("n > 1")
    lists = store(tokens.join(heads, "token"), "prefix_lists")

    short, long = lists.where(F.col("n") <= LONG_LIST).select("token", "id", "size"), lists.where(F.col("n") > LONG_LIST)
    pairs = (short.withColumnsRenamed({"id": "a", "size": "size_a"}).join(short.withColumnsRenamed({"id": "b", "size": "size_b"}), "token")
                  .where(f"a < b and {_fits('size_a', 'size_b')}").select("a", "b"))
    starts = long.where(f"head.id != id and {_fits('size', 'head.size')}").selectExpr("head.id as a", "id as b")
    first = verified(_sketched(pairs.unionAll(starts).distinct(), groups), docs, id_col, text_col)
    families = store(connected_components(first), "families")
    rest = _between_families(long.select("token", "id", "size"), groups, families, docs, id_col, text_col)
    families = connected_components(first.unionAll(rest))

    named = groups.select(*identity, "id").join(families.withColumnRenamed("node", "id"), "id", "left")
    named = named.select(*identity, F.coalesce("component", "id").alias("component_id"))
    found = members.join(named, identity, "left")
    return found.select(F.col("id").alias(id_col), F.col("size").cast("bigint").alias("n_shingles"),
                        F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"))


def keep_one_per_family(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without near copies, all columns unchanged; of each family the smallest id stays."""
    found = similar_families(docs, id_col, text_col)
    dropped = store(found.where(F.col(id_col) != F.col("component_id")).select(F.col(id_col).alias("id")), "near_copies")
    return bloom.without(docs, id_col, dropped)


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Families of documents that are near copies of each other."""
    return similar_families(spark.read.parquet(f"{tables_dir}/documents.parquet"))
