"""Normalisation of identifiers as the domain tables carry them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An NDC stored exactly as 11 ASCII digits.
NDC11_REGEX = r"\A[0-9]{11}\z"


def client_key(col: str | Column = "group_id") -> Column:
    """Claim ``group_id`` as the ``client_id`` used everywhere else: trimmed, upper-cased."""
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.trim(c))


def channel_key(col: str | Column = "channel") -> Column:
    """Dispensing channel trimmed and lower-cased."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.trim(c))


def brand_key(col: str | Column = "brand_family") -> Column:
    """Brand compared trimmed and case-insensitively."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.trim(c))


def is_ndc11(col: str | Column = "ndc11") -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.rlike(NDC11_REGEX), F.lit(False))
