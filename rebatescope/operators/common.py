"""Small relational building blocks shared across the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_force(start: str | Column, end: str | Column, on: str | Column) -> Column:
    """Validity test for an effective-dated record: start <= date <= end.

    A null end is open; a null start is never in force.
    """
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    d = F.col(on) if isinstance(on, str) else on
    return s.isNotNull() & (s <= d) & (e.isNull() | (d <= e))


def keep_first(df: DataFrame, keys: list[str], order: list[Column | str], name: str = "_kept") -> DataFrame:
    """One row per key: the row that is smallest by ``order``.

    Runs as a hash aggregate (``min_by`` over a struct), so it combines
    map-side and never holds a whole group in one task.
    """
    payload = [c for c in df.columns if c not in keys]
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    ordering = F.struct(*order_cols) if len(order_cols) > 1 else order_cols[0]
    return (df.groupBy(*keys)
              .agg(F.min_by(F.struct(*payload), ordering).alias(name))
              .select(*keys, f"{name}.*"))


def keep_last(df: DataFrame, keys: list[str], order: list[Column | str], name: str = "_kept") -> DataFrame:
    """One row per key: the row that is largest by ``order``."""
    payload = [c for c in df.columns if c not in keys]
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    ordering = F.struct(*order_cols) if len(order_cols) > 1 else order_cols[0]
    return (df.groupBy(*keys)
              .agg(F.max_by(F.struct(*payload), ordering).alias(name))
              .select(*keys, f"{name}.*"))
