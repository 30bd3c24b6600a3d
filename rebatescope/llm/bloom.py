"""Bloom filters as small DataFrames, built and probed with built-in functions only.

A filter is a table of 64-bit words, ``(word, bits)``. Each key sets or tests
two of ``slots`` positions, both in the same word, so that a single broadcast
and look-up answer for a key. Its size depends on ``slots`` alone, never on the
data, so the table may be broadcast; a filter that is too small for its keys
only lets more rows through.

Rows are probed in packed form: one struct column ``row`` holds all of the
caller's columns and ``key`` the 64-bit key, so no input column name can clash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS_PER_KEY = 16
MIN_SLOTS = 2 ** 16
MAX_SLOTS = 2 ** 28


def slots_for(keys: int, most: int = MAX_SLOTS) -> int:
    """Filter size for a number of keys: a power of two, at most ``most`` (4 million words by default)."""
    slots = MIN_SLOTS
    while slots < min(SLOTS_PER_KEY * keys, most):
        slots *= 2
    return slots


def _word(key: Column, slots: int) -> Column:
    return F.pmod(key, F.lit(slots // 64))


def _places(key: Column) -> tuple[Column, Column]:
    """Two different places from 0 to 63."""
    mixed = F.xxhash64(key, F.lit(1))
    first, step = F.pmod(mixed, F.lit(64)), F.pmod(F.shiftright(mixed, 6), F.lit(63))
    return first.cast("int"), ((first + step + 1) % 64).cast("int")


def build(keys: DataFrame, slots: int, times: int = 1) -> DataFrame:
    """Filter over the column ``key`` of ``keys``; with ``times=2``, over what may occur at least twice."""
    key = F.col("key")
    hits = keys.select(_word(key, slots).alias("word"), F.explode(F.array(*_places(key))).alias("place"))
    if times > 1:
        hits = hits.groupBy("word", "place").count().where(F.col("count") >= times)
    return hits.groupBy("word").agg(F.expr("bit_or(shiftleft(1L, place))").alias("bits"))


def probe(rows: DataFrame, words: DataFrame, slots: int) -> DataFrame:
    """``rows`` with a boolean ``maybe``: false only where ``key`` is certainly not in the filter."""
    key = F.col("key")
    side = F.broadcast(words.select(F.col("word").alias("_word"), F.col("bits").alias("_bits")))
    hit = [F.call_function("shiftright", F.col("_bits"), place).bitwiseAND(F.lit(1)) for place in _places(key)]
    rows = rows.join(side, _word(key, slots) == F.col("_word"), "left")
    return rows.withColumn("maybe", F.coalesce(hit[0].bitwiseAND(hit[1]) == 1, F.lit(False))).drop("_word", "_bits")


def without(table: DataFrame, id_col: str, ids: DataFrame) -> DataFrame:
    """The rows of ``table`` whose id is not in the column ``id`` of ``ids``; only rows that may match are shuffled."""
    key = F.xxhash64("id").alias("key")
    slots = slots_for(ids.count())
    rows = table.select(F.struct("*").alias("row"), F.col(id_col).alias("id"))
    rows = probe(rows.select("*", key), build(ids.select(key), slots), slots)
    checked = rows.where("maybe").join(ids.select("id"), "id", "left_anti")
    return rows.where(~F.col("maybe")).select("row").unionByName(checked.select("row")).select("row.*")
