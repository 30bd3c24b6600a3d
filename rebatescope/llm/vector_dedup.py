"""Near-duplicate vectors by spherical k-means cells and blocked cosine products.

Centres are fitted on a bounded sample. Every vector lives in the cell of its
nearest centre and also visits each later cell whose border it is close enough to
for a partner beyond it: if x and y differ by at most d, and y lives in cell c, then
x lies at most d beyond the plane between c and x's own cell. Thus any two
partners meet in the later one of their home cells, and no link is missed.

Only vectors of one label are compared, so there are as many cells as the largest
label needs; with more, each vector would visit many cells that hold few others.
Within a cell and label, blocks of residents are multiplied with blocks of all
its vectors, so that large cells spread over many tasks. Each product keeps the
number of links per vector and ties every vector of a connected part to one of
them, never all pairs.

Defined results: vectors that are null, zero, or have null or non-finite parts
link with nothing, nor do those with a null label or of different lengths. Rows
with repeated ids count as separate vectors of one id; their counts add up. An
empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from rebatescope.llm.components import connected_components
from rebatescope.sources.workspace import store

LEAST_COSINE = 0.98
SAMPLE = 20_000
#: Vectors of the largest label per cell.
CELL_ROWS = 4000
MOST_CELLS = 1024
BLOCK = 4000
#: Vectors handled at once within a task; bounds the memory of products.
PIECE = 500
ROUNDS = 8
#: Room for rounding in the border test; it only adds visitors.
SLACK = 1e-6


def fit_centres(vectors: np.ndarray, cells: int, seed: int = 0) -> np.ndarray:
    """Unit centres of spherical k-means over unit vectors."""
    rng = np.random.default_rng(seed)
    centres = vectors[rng.choice(len(vectors), min(cells, len(vectors)), replace=False)]
    for _ in range(ROUNDS):
        nearest = np.argmax(vectors @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, vectors)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 1e-12, sums / np.maximum(length, 1e-12), centres)
    return centres


def visits(vectors: np.ndarray, centres: np.ndarray, distance: float) -> tuple[np.ndarray, list[np.ndarray]]:
    """Each vector's own cell, and the cells from there on that may hold a vector within ``distance``."""
    products = vectors @ centres.T
    home = np.argmax(products, axis=1)
    gaps = np.sqrt(np.maximum(2 - 2 * centres @ centres.T, 0))
    own = products[np.arange(len(vectors)), home]
    near = own[:, None] - products <= distance * gaps[home] + SLACK
    near &= np.arange(len(centres)) >= home[:, None]
    return home, [np.flatnonzero(row) for row in near]


def unit_rows(vectors: pd.Series) -> np.ndarray:
    matrix = np.vstack([np.asarray(v, np.float64) for v in vectors])
    # Scaling by the largest part first keeps the squares of huge and tiny vectors finite.
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _links(left: pd.DataFrame, right: pd.DataFrame, least: float) -> pd.DataFrame:
    """Links between the residents ``left`` and ``right``, counted per vector, and ties that connect what the links connect.

    Residents meet each other in both roles and count as ``left`` only; visitors are in ``right`` alone and count there.
    """
    vectors, facing = unit_rows(left["vector"]), unit_rows(right["vector"]).T
    hit = np.concatenate([vectors[i:i + PIECE] @ facing >= least for i in range(0, len(vectors), PIECE)])
    ids, others = left["id"].to_numpy(), right["id"].to_numpy()
    hit &= left["row"].to_numpy()[:, None] != right["row"].to_numpy()
    counts, met = hit.sum(axis=1), hit.sum(axis=0)
    rows, cols = np.flatnonzero(counts), np.flatnonzero(met)
    met = np.where(right["home"].to_numpy(bool), 0, met)[cols]
    hit = hit[np.ix_(rows, cols)]
    # The smallest column label spreads along the links until every connected part agrees on one.
    none = np.int32(len(cols))
    part, before = np.arange(none, dtype=np.int32), None
    while len(cols) and not np.array_equal(part, before):
        before = part
        own = np.where(hit, part, none).min(axis=1)
        part = np.where(hit, own[:, None], none).min(axis=0)
    if not len(cols):
        return pd.DataFrame({"id": [], "other": [], "n_links": []}, dtype="int64")
    heads = others[cols]
    return pd.concat([pd.DataFrame({"id": ids[rows], "other": heads[own], "n_links": counts[rows]}),
                      pd.DataFrame({"id": heads, "other": heads[part], "n_links": met})])


def find_links(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
               least: float = LEAST_COSINE) -> DataFrame:
    """``id, other, n_links``: link counts per vector, summed over rows, and links that span each group."""
    good = (f"`{id_col}` is not null and `{label_col}` is not null and size(`{vector_col}`) > 0 "
            f"and forall(`{vector_col}`, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) "
            f"and exists(`{vector_col}`, x -> x != 0)")
    rows = vectors.where(good).selectExpr(f"`{id_col}` as id", f"cast(`{label_col}` as string) as label", f"`{vector_col}` as vector")
    labels = rows.groupBy(F.size("vector").alias("width"), "label").count()
    sizes = labels.groupBy("width").agg(F.sum("count").alias("rows"), F.max("count").alias("largest")).collect()
    found = vectors.sparkSession.createDataFrame([], "id bigint, other bigint, n_links bigint")
    for width, count, largest in sorted(sizes):
        found = found.unionAll(_links_of_width(rows.where(F.size("vector") == width), count, largest, least))
    return found


def _links_of_width(rows: DataFrame, count: int, largest: int, least: float) -> DataFrame:
    sample = rows.where(F.pmod(F.xxhash64("id"), F.lit(count)) < 2 * SAMPLE).select("vector").limit(SAMPLE).toPandas()
    cells = int(min(MOST_CELLS, max(1, largest // CELL_ROWS)))
    centres = fit_centres(unit_rows(sample["vector"]), cells) if len(sample) else np.zeros((1, 1))
    distance = float(np.sqrt(2 - 2 * least))

    def assigned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), PIECE):
                piece = batch.iloc[start:start + PIECE]
                own, cells = visits(unit_rows(piece["vector"]), centres, distance)
                yield piece.assign(own=own, cells=cells)

    schema = rows.select("*").schema.add("own", "integer").add("cells", ArrayType(IntegerType()))
    placed = store(rows.mapInPandas(assigned, schema), "vector_cells")
    # The same vector row has the same number in every cell, so that it never links with itself.
    placed = placed.withColumn("row", F.xxhash64("id", "vector"))
    home = F.col("cell") == F.col("own")
    sizes = (placed.select("label", "own", F.explode("cells").alias("cell")).groupBy("label", "cell")
                   .agg(F.count_if(home).alias("residents"), F.count(F.lit(1)).alias("all")).where("residents > 0 and all > 1")
                   .select("label", "cell", F.ceil(F.col("residents") / BLOCK).cast("int").alias("rows"),
                           F.ceil(F.col("all") / BLOCK).cast("int").alias("columns")))
    dealt = placed.select("*", F.explode("cells").alias("cell")).withColumn("home", home).join(sizes, ["label", "cell"])
    keys = ["label", "cell", "i", "j"]
    values = ["id", "row", "vector", "home"]

    def part(of: str) -> Column:
        return F.pmod("row", F.col(of)).cast("int")

    def every(of: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(of) - 1))

    left = dealt.where("home").select("label", "cell", part("rows").alias("i"), every("columns").alias("j"), *values, F.lit(True).alias("resident"))
    right = dealt.select("label", "cell", every("rows").alias("i"), part("columns").alias("j"), *values, F.lit(False).alias("resident"))
    blocks = left.unionAll(right)

    def multiplied(block: pd.DataFrame) -> pd.DataFrame:
        resident = block["resident"].to_numpy(bool)
        if resident.all() or not resident.any():
            return pd.DataFrame({"id": [], "other": [], "n_links": []}, dtype="int64")
        return _links(block[resident], block[~resident], least)

    return blocks.groupBy(keys).applyInPandas(multiplied, "id bigint, other bigint, n_links bigint")


def mark_near_copies(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                     least: float = LEAST_COSINE) -> DataFrame:
    """One row per vector: id, ``n_links, component_id, kept``; one vector of each group is kept, that with the smallest id."""
    links = store(find_links(vectors, id_col, vector_col, label_col, least), "vector_links")
    counts = links.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    groups = connected_components(links.selectExpr("id as a", "other as b"))
    ids = vectors.select(F.col(id_col).alias("id"))
    component = F.coalesce("component", "id")
    return (ids.join(counts, "id", "left").join(groups.withColumnRenamed("node", "id"), "id", "left")
               .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
                       component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept")))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of nearly equal embeddings, and the one of each that stays."""
    return mark_near_copies(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
