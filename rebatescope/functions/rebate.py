"""Rebate formulas by contract basis."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four contract bases.
PER_30_DAY_SCRIPT = "PER_30_DAY_SCRIPT"
PERCENT_GROSS_COST = "PERCENT_GROSS_COST"
PER_UNIT = "PER_UNIT"
PMPM_GUARANTEE = "PMPM_GUARANTEE"
BASES = [PER_30_DAY_SCRIPT, PERCENT_GROSS_COST, PER_UNIT, PMPM_GUARANTEE]


def _c(x: str | Column) -> Column:
    return F.col(x) if isinstance(x, str) else x


def claim_rebate(basis, rate, days_supply, gross, quantity) -> Column:
    """Rebate a single claim earns: per 30-day script, share of gross or per unit.

    Null for a guarantee contract, another basis or no contract.
    """
    b, r = _c(basis), _c(rate)
    return (F.when(b == PER_30_DAY_SCRIPT, r * _c(days_supply) / 30.0)
             .when(b == PERCENT_GROSS_COST, r * _c(gross))
             .when(b == PER_UNIT, r * _c(quantity)))


def invoice_rebate(basis, rate, guarantee, days_supply, gross, units) -> Column:
    """Expected rebate of an invoice line from its summed utilization, never negative.

    A guarantee contract bills a twelfth of the guarantee; no contract, an
    unknown basis or a null guarantee gives 0.
    """
    b, r = _c(basis), _c(rate)
    raw = (F.when(b == PER_30_DAY_SCRIPT, r * _c(days_supply) / 30.0)
            .when(b == PERCENT_GROSS_COST, r * _c(gross))
            .when(b == PER_UNIT, r * _c(units))
            .when(b == PMPM_GUARANTEE, _c(guarantee) / 12.0))
    return F.greatest(F.lit(0.0), F.coalesce(raw, F.lit(0.0)))
