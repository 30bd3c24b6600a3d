"""Rounding of money and units, half up, into decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def cents(col: str | Column) -> Column:
    """Dollars rounded half up to cents as DECIMAL(18,2)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c.cast("double"), 2).cast("decimal(18,2)")


def units4(col: str | Column) -> Column:
    """Units rounded half up to 4 places as DECIMAL(18,4)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c.cast("double"), 4).cast("decimal(18,4)")


def safe_div(num: Column, den: Column) -> Column:
    """num / den, null when the divisor is zero or null (never raises under ANSI)."""
    return F.try_divide(num.cast("double"), F.nullif(den.cast("double"), F.lit(0.0)))


def exact_product(*factors: Column, scale: int = 5) -> Column:
    """Product of doubles in exact decimal arithmetic (each factor taken to ``scale`` places).

    The widths are chosen so that up to three factors multiply without any
    intermediate rounding, so half-cent cases round the same way everywhere.
    """
    out = None
    for f in factors:
        d = f.cast(f"decimal({11 + scale},{scale})")
        out = d if out is None else out * d
    return out
