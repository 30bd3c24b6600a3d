"""The four invoice-line leakage rules and the report of the largest losses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebatescope.functions.money import cents
from rebatescope.operators.reference import known_ndcs

# Rule names in the order they are preferred when one label per line is needed.
RULE_ORDER = ["MISSING_REBATE", "UNMAPPED_NDC", "REBATE_YIELD_COLLAPSE", "DISPUTE_SPIKE"]


def with_mapped_flag(invoices: DataFrame, drugs: DataFrame, name: str = "ndc_known") -> DataFrame:
    """Adds a boolean telling whether the line's NDC (as stored) is in the drug master."""
    known = known_ndcs(drugs).withColumn(name, F.lit(True))
    return (invoices.join(known, "ndc11", "left")
            .withColumn(name, F.coalesce(F.col(name), F.lit(False))))


def _rule_tests():
    e, a, d = F.col("expected_rebate"), F.col("actual_rebate"), F.col("disputed_rebate")
    realization = F.try_divide(a, e)
    known = F.col("ndc_known")
    return [
        ("MISSING_REBATE", (a == 0) & known, e),
        ("UNMAPPED_NDC", ~known, e),
        ("REBATE_YIELD_COLLAPSE", (realization < 0.5) & (a > 0) & (e > 10), e - a),
        ("DISPUTE_SPIKE", d > 0, d),
    ]


def leakage_rule_hits(invoices: DataFrame, drugs: DataFrame) -> DataFrame:
    """One row per invoice line and leakage rule it hits, with the rule's impact.

    Lines with expected rebate above 0 only. A null amount satisfies no rule
    that reads it. All four rules are evaluated in one pass: an array of
    optional hits per line, compacted and exploded.
    """
    lines = with_mapped_flag(invoices.where(F.col("expected_rebate") > 0), drugs)
    hits = F.array_compact(F.array(*[
        F.when(F.coalesce(test, F.lit(False)),
               F.struct(F.lit(name).alias("anomaly_type"), impact.alias("impact")))
        for name, test, impact in _rule_tests()
    ]))
    return (lines.select("*", F.inline(hits))
            .drop("ndc_known"))


def first_rule_type() -> F.Column:
    """The first leakage rule a line hits, in ``RULE_ORDER``, or null.

    Reads the amount columns and a boolean ``ndc_known`` column.
    """
    return F.coalesce(*[F.when(F.coalesce(test, F.lit(False)), F.lit(name)) for name, test, _ in _rule_tests()])


def top_leakage_lines(invoices: DataFrame, drugs: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` rule hits with the largest impact, ties by invoice id then rule name."""
    hits = leakage_rule_hits(invoices, drugs).withColumn("impact", cents("impact"))
    return (hits.orderBy(F.col("impact").desc(), "invoice_id", "anomaly_type")
            .limit(k)
            .select("invoice_id", "invoice_quarter", "manufacturer", "ndc11", "client_id",
                    "channel", "anomaly_type", "impact"))
