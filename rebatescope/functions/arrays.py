"""Statistics over short array columns (a series' own history)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_median(arr: Column) -> Column:
    """Median of the non-null elements by linear interpolation; null for an empty array."""
    s = F.array_sort(F.filter(arr, lambda x: x.isNotNull()))
    n = F.size(s)
    mid_lo = F.element_at(s, F.floor((n + 1) / 2).cast("int"))
    mid_hi = F.element_at(s, F.floor(n / 2).cast("int") + 1)
    return F.when(n > 0, (mid_lo + mid_hi) / 2.0)


def array_mad(arr: Column) -> Column:
    """Median absolute deviation from the median of the non-null elements."""
    m = array_median(arr)
    return array_median(F.transform(F.filter(arr, lambda x: x.isNotNull()), lambda x: F.abs(x - m)))


def array_count(arr: Column) -> Column:
    return F.size(F.filter(arr, lambda x: x.isNotNull()))
