"""Labelled documents for training, without shuffling the texts that have no label.

A third of the documents, by a checksum of the id, is held out: models never see
their labels, so that accuracy can be measured on them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rebatescope.llm import bloom


def held_out(doc_id: str | Column) -> Column:
    """Whether a document's label is kept back for measuring accuracy."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(column.cast("string")) % 3 == 1, F.lit(False))


def training_texts(docs: DataFrame, labels: DataFrame, label: str, most: int | None = None,
                   most_each: int | None = None) -> DataFrame:
    """``doc_id, text, label, weight`` of the labelled documents outside the held-out third.

    ``most`` bounds the number of labels used, taking those with the smallest
    hashes of their ids; ``most_each`` bounds those of label 1 and the others
    apart, so that a rare label is never missed. ``weight`` is the number of
    labels of its kind that each one then stands for, otherwise 1. A Bloom filter of the labelled ids goes to the scan of
    the documents, so only their texts move.
    """
    wanted = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out("doc_id"))
    wanted = wanted.select("doc_id", F.col(label).alias("label"), F.xxhash64("doc_id").alias("key"))
    if most is not None:
        wanted = wanted.orderBy("key").limit(most)
    wanted = wanted.withColumn("weight", F.lit(1.0))
    if most_each is not None:
        kinds = [wanted.where("label = 1"), wanted.where("label != 1")]
        one, other = (kind.orderBy("key").limit(most_each).withColumn("weight", F.lit(max(1.0, kind.count() / most_each)))
                      for kind in kinds)
        wanted = one.unionByName(other)
    slots = bloom.slots_for(wanted.count())
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.xxhash64("doc_id").alias("key"))
    found = bloom.probe(rows, bloom.build(wanted, slots), slots).where("maybe").select("doc_id", "text")
    return found.join(wanted.select("doc_id", "label", "weight").hint("shuffle_hash"), "doc_id")


def with_training_labels(docs: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    """``text, label`` of every document; the label is null for the held-out third and where there is none.

    Only the texts of labelled documents are shuffled.
    """
    wanted = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out("doc_id"))
    wanted = wanted.select("doc_id", F.col(label).alias("label"), F.xxhash64("doc_id").alias("key"))
    slots = bloom.slots_for(wanted.count())
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.xxhash64("doc_id").alias("key"))
    rows = bloom.probe(rows, bloom.build(wanted, slots), slots)
    found = rows.where("maybe").join(wanted.select("doc_id", "label").hint("shuffle_hash"), "doc_id", "left").select("text", "label")
    return found.unionByName(rows.where("not maybe").select("text", F.lit(None).cast(found.schema["label"].dataType).alias("label")))
