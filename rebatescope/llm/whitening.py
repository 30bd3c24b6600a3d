"""Whitens embeddings: uncorrelated components of equal spread, for search and clustering.

Vectors are read on a grid of whole numbers (64 steps a unit), so that equal
ones can be grouped and sums stay exact. Each distinct grid vector is stored
once with its number of copies. The covariance is a matrix product of centred
vectors, summed over tasks; a vector weighs one, or its number of copies with
``by_count``. Its leading eigenvectors give the components. Every distinct vector
is whitened once and joined back to its rows. Vectors held by over a thousandth
of the rows, of which there are at most a thousand, are broadcast for that join.
No other vector can fill a task of the shuffle.

The driver holds a width x width matrix, whatever the number of rows.

Defined results: vectors that are null or empty, or have null or non-finite parts
are left out. Vectors of another width are whitened among themselves. Parts beyond
``LARGEST`` steps count as that. Directions without spread have no component, so a
single vector, or copies of one, give no rows. Repeated ids are separate rows. An
empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rebatescope.sources.workspace import store

STEPS = 64
SHIFT = 1_000_000
LARGEST = 2**40
COMPONENTS = 16
#: A direction whose share of the spread is lower is rounding.
LEAST_SHARE = 1e-12
HOT_SHARE = 1000
_COLUMNS = "component int, n bigint, deviation decimal(38,0), whitened double, explained double, identity_error double"


def grid_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``id, x``: the whole-number form of every vector that has only finite parts."""
    good = f"size(`{vector_col}`) > 0 and forall(`{vector_col}`, c -> c is not null and not isnan(c) and abs(c) < double('infinity'))"
    step = f"floor(greatest(least({STEPS} * cast(c as double), double({LARGEST})), double(-{LARGEST})))"
    return vectors.where(good).selectExpr(f"`{id_col}` as id", f"transform(`{vector_col}`, c -> cast({step} as bigint) + {SHIFT}) as x")


def _scatter(groups: DataFrame, prepared: Callable[[pd.DataFrame], np.ndarray], width: int) -> np.ndarray:
    """Sum over ``groups`` of weight * v v', where ``prepared`` gives the vectors v of a batch."""

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width, width))
        for batch in batches:
            if len(batch):
                v = prepared(batch)
                total += (v * batch["weight"].to_numpy(np.float64)[:, None]).T @ v
        yield pd.DataFrame({"line": np.arange(width), "parts": list(total)})

    def summed(lines: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"line": lines["line"].iloc[:1], "parts": [np.sum(np.vstack(lines["parts"]), axis=0)]})

    schema = "line int, parts array<double>"
    lines = groups.mapInPandas(partial, schema).groupBy("line").applyInPandas(summed, schema).toPandas()
    return np.vstack(lines.sort_values("line")["parts"]) if len(lines) else np.zeros((width, width))


def _sums(groups: DataFrame) -> list[int]:
    """Exact weighted sum of every dimension."""

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                x, weight = np.vstack(batch["x"]), batch["weight"].to_numpy()
                # Weights can be large; Python's integers have no upper end.
                totals = x.sum(axis=0) if (weight == 1).all() else (x.astype(object) * weight[:, None]).sum(axis=0)
                yield pd.DataFrame({"dimension": np.arange(x.shape[1]), "total": [str(t) for t in totals]})

    total = F.sum(F.col("total").cast("decimal(38,0)")).alias("total")
    rows = groups.mapInPandas(partial, "dimension int, total string").groupBy("dimension").agg(total).collect()
    return [int(r["total"]) for r in sorted(rows)]


def _deviations(x: np.ndarray, n: int, sums: list[int]) -> list[str]:
    """Exact sum over dimensions of (n * x - S) squared."""
    if n * (int(np.abs(x).max()) + LARGEST) < 2**62:
        off = n * x - np.array(sums, np.int64)
        if x.shape[1] * int(np.abs(off).max()) ** 2 < 2**62:
            return [str(t) for t in (off * off).sum(axis=1)]
    off = n * x.astype(object) - np.array(sums, object)
    return [str(t) for t in (off * off).sum(axis=1)]


def _whiten_width(rows: DataFrame, width: int, components: int, by_count: bool) -> DataFrame:
    groups = rows.groupBy("x").agg(F.count(F.lit(1)).alias("copies"))
    groups = store(groups.withColumn("weight", F.col("copies") if by_count else F.lit(1).cast("bigint")), "distinct_vectors")
    n, n_rows = groups.agg(F.sum("weight"), F.sum("copies")).first()
    sums = _sums(groups)
    mean = np.array([s / n for s in sums])
    covariance = _scatter(groups, lambda batch: np.vstack(batch["x"]) - mean, width) / n
    values, vectors = np.linalg.eigh(covariance)
    trace = float(np.trace(covariance))
    keep = [i for i in np.argsort(-values, kind="stable")[:components] if values[i] > LEAST_SHARE * trace]
    # Either sign is an eigenvector; the largest part is made positive so that runs agree.
    axes = vectors[:, keep] * np.sign(vectors[np.abs(vectors[:, keep]).argmax(axis=0), keep])
    axes = axes / np.sqrt(values[keep])

    def whitened(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                x = np.vstack(batch["x"])
                yield batch.assign(deviation=_deviations(x, n, sums), whitened=list((x - mean) @ axes))

    schema = "x array<bigint>, copies bigint, weight bigint, deviation string, whitened array<double>"
    done = store(groups.mapInPandas(whitened, schema), "whitened_vectors")
    # A last column of ones adds the sums, which centre the product.
    ones = lambda batch: np.column_stack([np.vstack(batch["whitened"]), np.ones(len(batch))])
    product = _scatter(done, ones, len(keep) + 1) / n
    spread = product[:-1, :-1] - np.outer(product[-1, :-1], product[-1, :-1])
    error = float(np.abs(spread - np.eye(len(keep))).max(initial=0.0))

    hot = F.col("copies") * HOT_SHARE > n_rows
    few = F.broadcast(done.where(hot).drop("copies", "weight"))
    back = (rows.join(few, "x").unionByName(
        rows.join(few.select("x"), "x", "left_anti").join(done.where(~hot).drop("copies", "weight"), "x")))
    shares = F.array(*[F.lit(float(values[i] / trace)) for i in keep]).cast("array<double>")
    return (back.select("id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
                .select("id", (F.col("at") + 1).alias("component"), F.lit(n).cast("bigint").alias("n"),
                        F.col("deviation").try_cast("decimal(38,0)").alias("deviation"), "whitened",
                        F.get(shares, F.col("at")).alias("explained"), F.lit(error).alias("identity_error")))


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = COMPONENTS,
           by_count: bool = False) -> DataFrame:
    """One row per vector and component: ``component`` from 1 by falling spread, and the vector's ``whitened`` value in it.

    ``n`` is the weight of the fitted vectors and ``explained`` the component's share of their spread. ``deviation`` is
    the exact squared distance from their mean, times n squared. ``identity_error`` tells how far the whitened values'
    covariance is from the identity.
    """
    rows = grid_vectors(vectors, id_col, vector_col)
    widths = [r["width"] for r in rows.select(F.size("x").alias("width")).distinct().collect()]
    kind = vectors.schema[id_col].dataType.simpleString()
    empty = vectors.sparkSession.createDataFrame([], f"id {kind}, {_COLUMNS}")
    parts = [_whiten_width(rows.where(F.size("x") == width), width, components, by_count) for width in sorted(widths)]
    return reduce(DataFrame.unionByName, parts, empty).withColumnRenamed("id", id_col)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sixteen leading whitened components of every embedding; ``deviation`` is null where it exceeds a long."""
    whitened = whiten(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    return whitened.withColumn("deviation", F.col("deviation").try_cast("bigint"))
