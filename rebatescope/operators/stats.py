"""Exact group statistics that stay distributed.

Spark's exact ``percentile`` aggregate buffers every value of a group in one
task, which fails when one group holds a large share of the rows. Here
quantiles are found by rank instead: equal values are counted, the counts are
range-partitioned by (group, value), and running sums turn them into ranks
within the group. No task ever holds more than one range partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rebatescope.sources.workspace import stage


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def value_ranks(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """One row per key group and distinct value: ``_from`` (rows with smaller values), ``_count`` and the group's ``_n``.

    Rows with a null value are dropped. Equal values are counted before they
    are shuffled, so a value that most rows share is one row from then on.
    """
    counted = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_count"))
    # range bounds come from a sample; storing the partition ids once keeps every later
    # step (running sums, per-partition counts) on the same assignment
    parts = stage(counted.repartitionByRange(_partitions(df), *[F.col(k) for k in keys], F.col(value))
                  .withColumn("_pid", F.spark_partition_id()), "ranks")
    before = Window.partitionBy("_pid", *keys).orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("_local", F.coalesce(F.sum("_count").over(before), F.lit(0)))
    # one row per (partition, group): at most partitions x groups rows
    by_group = Window.partitionBy(*keys).orderBy("_pid")
    offsets = parts.groupBy("_pid", *keys).agg(F.sum("_count").alias("_c")).select(
        "_pid", *keys,
        F.coalesce(F.sum("_c").over(by_group.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"),
        F.sum("_c").over(Window.partitionBy(*keys)).alias("_n"))
    return (parts.join(offsets, ["_pid", *keys])
            .withColumn("_from", F.col("_off") + F.col("_local"))
            .drop("_pid", "_local", "_off"))


def group_quantiles(df: DataFrame, keys: list[str], value: str, probs: dict[str, float]) -> DataFrame:
    """Exact quantiles by linear interpolation (position p·(n−1)) per key group.

    Returns one row per group with non-null values: the keys, ``n`` and one
    column per entry of ``probs`` (name -> probability).
    """
    # one struct key, so that null key values form their own group in every join
    ranks = value_ranks(df.select(F.struct(*keys).alias("_g"), value), ["_g"], value)

    def at(position: Column) -> Column:
        return F.max(F.when((F.col("_from") <= position) & (position < F.col("_from") + F.col("_count")), F.col(value)))

    picked = []
    for i, p in enumerate(probs.values()):
        position = F.lit(p) * (F.col("_n") - 1)
        picked += [at(F.floor(position)).alias(f"_lo{i}"), at(F.ceil(position)).alias(f"_hi{i}"),
                   F.max(position - F.floor(position)).alias(f"_w{i}")]
    rows = ranks.groupBy("_g").agg(F.max("_n").alias("n"), *picked)
    return rows.select("_g.*", "n", *[(F.col(f"_lo{i}") + (F.col(f"_hi{i}") - F.col(f"_lo{i}")) * F.col(f"_w{i}")).alias(name)
                                      for i, name in enumerate(probs)])


def median_abs_deviation(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Per group: ``median`` and ``mad`` (median of |value − median|), both interpolated."""
    g = F.struct(*keys).alias("_g")
    med = group_quantiles(df, keys, value, {"median": 0.5}).select(F.struct(*keys).alias("_g"), "median")
    dev = (df.where(F.col(value).isNotNull()).select(g, value).join(med, "_g")
           .select("_g", "median", F.abs(F.col(value) - F.col("median")).alias("_absdev")))
    mad = group_quantiles(dev.select("_g", "_absdev"), ["_g"], "_absdev", {"mad": 0.5})
    return med.join(mad.select("_g", "mad"), "_g").select("_g.*", "median", "mad")


def running_totals(df: DataFrame, order: list, sums: list[str]) -> DataFrame:
    """Global 1-based ``_rank`` by ``order`` and inclusive running sums ``_cum_<col>``.

    The rows are range-partitioned by the ordering; each partition computes
    local running sums, and per-partition totals (one row per partition) give
    the offsets. No task holds more than one range partition.
    """
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    parts = stage(df.repartitionByRange(_partitions(df), *order_cols).withColumn("_pid", F.spark_partition_id()),
                  "ranks")
    local = Window.partitionBy("_pid").orderBy(*order_cols)
    running = Window.partitionBy("_pid").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0)
    parts = parts.withColumn("_lrank", F.row_number().over(local))
    for s in sums:
        parts = parts.withColumn(f"_lcum_{s}", F.sum(s).over(running))
    totals = parts.groupBy("_pid").agg(F.count(F.lit(1)).alias("_pc"), *[F.sum(s).alias(f"_pt_{s}") for s in sums])
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    # one row per partition: the unpartitioned window is bounded by the partition count
    offs = totals.select("_pid", F.coalesce(F.sum("_pc").over(before), F.lit(0)).alias("_off"),
                         *[F.coalesce(F.sum(f"_pt_{s}").over(before), F.lit(0)).alias(f"_off_{s}") for s in sums])
    out = parts.join(F.broadcast(offs), "_pid").withColumn("_rank", F.col("_off") + F.col("_lrank"))
    for s in sums:
        out = out.withColumn(f"_cum_{s}", F.col(f"_off_{s}") + F.col(f"_lcum_{s}"))
    return out.drop("_pid", "_lrank", "_off", *[f"_lcum_{s}" for s in sums], *[f"_off_{s}" for s in sums])


def top_n_per_group(df: DataFrame, keys: list[str], order: list, n: int, salts: int = 32) -> DataFrame:
    """The first ``n`` rows per key group by ``order``, with ``rank`` 1..n.

    Hot groups are split first: each row goes to one of ``salts`` sub-groups
    by hash, the first n are kept per sub-group, and only those (at most
    n × salts per group) are ranked per group. No task sorts a whole hot group.
    """
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*df.columns), F.lit(salts)))
    w1 = Window.partitionBy(*keys, "_salt").orderBy(*order_cols)
    pre = salted.withColumn("_r1", F.row_number().over(w1)).where(F.col("_r1") <= n).drop("_r1", "_salt")
    w2 = Window.partitionBy(*keys).orderBy(*order_cols)
    return pre.withColumn("rank", F.row_number().over(w2).cast("int")).where(F.col("rank") <= n)
