"""Best-fit packing of documents into fixed-size training sequences, with conflicts.

Two documents conflict if they share a source or a duplicate cluster; they never
share a bin. Documents longer than a bin are cut into full pieces and a rest.
Pieces are placed from the largest to the smallest, each into the fullest bin
that has room and no conflict: open bins are ordered by residual room and carry
bitmaps of their sources and clusters, and the search goes on to the next larger
residual until a compatible bin is found. Without one, a new bin opens.

The corpus is dealt by a hash of the id into shards of about ``shard_rows``
documents which pack on their own, so no group, source or cluster meets in one
task. Only ids, sizes and hashes are shuffled, never texts.

Defined results: every document gets at least one row; a null or empty text has
one piece of size 0. A null source or cluster conflicts with nothing. Rows with
repeated ids are packed as separate documents. An empty table gives an empty result.
"""

from __future__ import annotations

from collections import defaultdict

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CAPACITY = 2048
SHARD_ROWS = 4096

#: Ids, sources and clusters travel as strings, which pandas keeps exact beside nulls.
SCHEMA = "id string, piece int, start bigint, n_tokens int, bin_id bigint, bin_offset int"


def word_count(text: Column) -> Column:
    """Number of white-space separated words; 0 for null or blank text."""
    trimmed = F.regexp_replace(F.coalesce(text, F.lit("")), r"^\s+|\s+$", "")
    return F.when(trimmed == "", 0).otherwise(F.size(F.split(trimmed, r"\s+")))


def _bits(values: pd.Series) -> list[int]:
    """A bit for every value that occurs more than once; 0 for nulls and single values, which cannot conflict."""
    repeated = values[values.duplicated(keep=False) & values.notna()]
    index = {value: 1 << i for i, value in enumerate(repeated.unique())}
    return [index.get(value, 0) for value in values]


class Bins:
    """Open bins by residual room; bins with equal room and sources form one group."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.count = 0
        self.rooms = 0  # bit r is set if some bin has residual r
        self.groups: list[dict[int, list[tuple[int, int]]]] = [defaultdict(list) for _ in range(capacity + 1)]

    def _take(self, size: int, source: int, cluster: int) -> tuple[int, int, int, int] | None:
        rooms = self.rooms >> size << size
        while rooms:
            room = (rooms & -rooms).bit_length() - 1
            groups = self.groups[room]
            for sources, bins in groups.items():
                if sources & source:
                    continue
                for i in range(len(bins) - 1, -1, -1):
                    if not bins[i][1] & cluster:
                        number, clusters = bins.pop(i)
                        if not bins:
                            del groups[sources]
                        if not groups:
                            self.rooms ^= 1 << room
                        return room, number, sources, clusters
            rooms &= rooms - 1
        return None

    def place(self, size: int, source: int, cluster: int) -> tuple[int, int]:
        """Number of the tightest compatible bin and the offset of the piece in it."""
        found = self._take(size, source, cluster)
        if found is None:
            found = self.capacity, self.count, 0, 0
            self.count += 1
        room, number, sources, clusters = found
        left = room - size
        self.groups[left][sources | source].append((number, clusters | cluster))
        self.rooms |= 1 << left
        return number, self.capacity - room


def pack_shard(rows: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """Packs one shard with columns ``shard, id, size, source, cluster``."""
    # Rows arrive in any order; sorted, equal pieces are placed alike in every run.
    rows = rows.sort_values(["id", "size", "source", "cluster"])
    sources, clusters = _bits(rows["source"]), _bits(rows["cluster"])
    pieces = []
    for i, (doc, size) in enumerate(zip(rows["id"], rows["size"])):
        for piece, start in enumerate(range(0, max(size, 1), capacity)):
            pieces.append((min(capacity, size - start), i, doc, piece, start))
    pieces.sort(key=lambda p: (-p[0], p[1], p[3]))
    bins, first_bin, out = Bins(capacity), int(rows["shard"].iloc[0]) << 32, []
    for size, i, doc, piece, start in pieces:
        number, offset = bins.place(size, sources[i], clusters[i])
        out.append((doc, piece, start, size, first_bin + number, offset))
    return pd.DataFrame(out, columns=["id", "piece", "start", "n_tokens", "bin_id", "bin_offset"])


def pack(docs: DataFrame, size: Column, source: Column, cluster: Column, id_col: str = "doc_id",
         capacity: int = CAPACITY, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """One row per piece: id, ``piece, start, n_tokens, bin_id, bin_offset``.

    ``size`` is a document's length in tokens; ``start`` the piece's first token in it.
    """
    shards = max(1, -(-docs.count() // shard_rows))
    rows = docs.select(F.col(id_col).cast("string").alias("id"), size.cast("bigint").alias("size"),
                       source.cast("string").alias("source"), cluster.cast("string").alias("cluster"))
    rows = rows.withColumn("shard", F.pmod(F.xxhash64("id", "size", "cluster"), F.lit(shards)))

    def packed(rows: pd.DataFrame) -> pd.DataFrame:
        return pack_shard(rows, capacity)

    placed = rows.groupBy("shard").applyInPandas(packed, SCHEMA)
    return placed.select(F.col("id").cast(docs.schema[id_col].dataType).alias(id_col), *placed.columns[1:])


def pack_documents(docs: DataFrame) -> DataFrame:
    """Packs documents by word count; texts that differ only in case and white space form a duplicate cluster."""
    plain = F.lower(F.regexp_replace(F.coalesce("text", F.lit("")), r"\s+", " "))
    cluster = F.when(F.length(F.trim(plain)) > 0, F.xxhash64(plain))
    return pack(docs, word_count(F.col("text")), F.col("source"), cluster)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in the training sequences."""
    return pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
