"""Calendar-quarter labels (``YYYY-Qn``) and their arithmetic as Spark columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex: \A and \z anchor the whole string ($ would accept a trailing newline).
QUARTER_REGEX = r"\A[0-9]{4}-Q[1-4]\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def quarter_of(date_col: str | Column) -> Column:
    """``YYYY-Qn`` label of a date."""
    d = _col(date_col)
    return F.concat(F.year(d).cast("string"), F.lit("-Q"), F.quarter(d).cast("string"))


def is_quarter_label(label: str | Column) -> Column:
    """True when the text is a well-formed ``YYYY-Qn`` label (n in 1..4)."""
    return F.coalesce(_col(label).rlike(QUARTER_REGEX), F.lit(False))


def quarter_year(label: str | Column) -> Column:
    q = _col(label)
    return F.when(is_quarter_label(q), F.substring(q, 1, 4).cast("int"))


def quarter_number(label: str | Column) -> Column:
    q = _col(label)
    return F.when(is_quarter_label(q), F.substring(q, 7, 1).cast("int"))


def quarter_index(label: str | Column) -> Column:
    """Consecutive integer per quarter (year*4 + n - 1); null for malformed labels."""
    return quarter_year(label) * 4 + quarter_number(label) - 1


def quarter_start(label: str | Column) -> Column:
    """First day of the quarter; null for malformed labels."""
    return F.make_date(quarter_year(label), (quarter_number(label) - 1) * 3 + 1, F.lit(1))


def quarter_end(label: str | Column) -> Column:
    """Last day of the quarter; null for malformed labels."""
    return F.last_day(F.make_date(quarter_year(label), quarter_number(label) * 3, F.lit(1)))


def with_quarter(df, date_col: str, prefix: str = "quarter"):
    """Adds the quarter label, index, first and last day for a date column."""
    label = quarter_of(date_col)
    return df.withColumns({
        prefix: label,
        f"{prefix}_index": F.year(date_col) * 4 + F.quarter(date_col) - 1,
        f"{prefix}_start": F.trunc(date_col, "quarter"),
        f"{prefix}_end": F.last_day(F.add_months(F.trunc(date_col, "quarter"), 2)),
    })
