"""Document quality by Bradley-Terry pairwise ranking.

A labelled good document is preferred to a labelled bad one. The ranking score
is linear in a few features of the text; its weights minimise the logistic loss
on the feature differences of such pairs. The share of bad labels then fixes the
quantile of the score at which documents start to count as good, which is where
the returned score passes 0.5. Weights come from a bounded number of labels;
every document is scored in one pass without a shuffle.

Defined results: a null text counts as empty and gets a score like any other.
If all labels agree, or there are none, every score is 0.5. An empty table
gives an empty result.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rebatescope.llm.labelled import held_out, training_texts

MOST_LABELS = 20_000
PAIRS = 40_000
STEPS, RATE, SHRINKAGE = 400, 1.0, 1e-3

OTHER, LOWER, UPPER, SPACE, DIGIT = range(5)
FEATURES = ["log_words", "letters", "capitals", "symbols", "digits", "distinct_words", "word_length", "short_words", "distinct_lines"]


@cache
def _kinds() -> np.ndarray:
    """Kind of every code point: lower or caseless letter, capital, white space, digit or other."""
    def kind(c: str) -> int:
        if c.isspace():
            return SPACE
        category = unicodedata.category(c)
        return UPPER if category in ("Lu", "Lt") else LOWER if category[0] == "L" else DIGIT if category == "Nd" else OTHER

    return np.fromiter((kind(chr(i)) for i in range(sys.maxunicode + 1)), np.uint8, sys.maxunicode + 1)


def text_features(text: str) -> list[float]:
    """The figures named in FEATURES, all but the first as shares or in tens of characters."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    n = np.bincount(_kinds()[codes], minlength=5)
    words, lines = text.split(), [line for line in text.split("\n") if line]
    count, letters, length = max(len(words), 1), n[LOWER] + n[UPPER], max(len(text), 1)
    return [np.log1p(count), letters / length, n[UPPER] / max(letters, 1), n[OTHER] / length, n[DIGIT] / length,
            len(set(words)) / count, (len(text) - n[SPACE]) / count / 10, sum(len(w) <= 3 for w in words) / count,
            len(set(lines)) / max(len(lines), 1)]


def quantile(values: np.ndarray, weight: np.ndarray, share: float) -> float:
    """The value below which ``share`` of the weight lies, between neighbours in proportion."""
    order = np.argsort(values)
    before = np.cumsum(weight[order]) - weight[order]
    return float(np.interp(share, before / max(before[-1], 1e-12), values[order]))


def fit(rows: np.ndarray, good: np.ndarray, weight: np.ndarray, seed: int = 0) -> tuple[np.ndarray, float]:
    """Weights of the ranking score and the offset that makes it 0 at the dividing quantile."""
    if good.all() or not good.any():
        return np.zeros(rows.shape[1]), 0.0
    mean, spread = rows.mean(0), rows.std(0) + 1e-9
    scaled, rng = (rows - mean) / spread, np.random.default_rng(seed)
    pairs = scaled[rng.choice(np.flatnonzero(good), PAIRS)] - scaled[rng.choice(np.flatnonzero(~good), PAIRS)]
    weights = np.zeros(rows.shape[1])
    for _ in range(STEPS):
        wrong = 1 / (1 + np.exp(np.clip(pairs @ weights, -500, 500)))
        weights += RATE * (pairs.T @ wrong / PAIRS - SHRINKAGE * weights)
    weights /= spread
    return weights, -quantile(rows @ weights, weight, weight[~good].sum() / weight.sum())


def featured(docs: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of ``docs`` with the features of ``text``."""
    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [text_features(text or "") for text in batch["text"]]
            yield pd.DataFrame(rows, columns=FEATURES, index=batch.index).assign(**{c: batch[c] for c in columns})

    schema = docs.select(*columns).schema
    for name in FEATURES:
        schema = schema.add(name, "double")
    return docs.select("text", *columns).mapInPandas(measured, schema)


def rank_quality(docs: DataFrame, labels: DataFrame, most_labels: int = MOST_LABELS) -> DataFrame:
    """One row per document: ``doc_id, held_out, score, predicted``."""
    sample = featured(training_texts(docs, labels, "quality", most_each=most_labels // 2), "label", "weight").toPandas()
    weights, offset = fit(sample[FEATURES].to_numpy(float), sample["label"].to_numpy() == 1, sample["weight"].to_numpy())
    # As a string the id survives pandas exactly, nulls included.
    rows = featured(docs.select("text", F.col("doc_id").cast("string").alias("doc_id")), "doc_id")
    raw = sum((F.col(name) * float(w) for name, w in zip(FEATURES, weights)), F.lit(offset))
    score = 1 / (1 + F.exp(-raw))
    return rows.select(F.col("doc_id").cast(docs.schema["doc_id"].dataType).alias("doc_id"), held_out("doc_id").alias("held_out"),
                       score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labelled ones."""
    return rank_quality(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/labels.parquet"))
