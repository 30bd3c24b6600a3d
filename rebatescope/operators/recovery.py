"""What reviewed cases brought in: by leakage pattern, net of cost, and in the leadership summary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rebatescope.functions.money import cents, safe_div
from rebatescope.functions.quarters import is_quarter_label, quarter_end
from rebatescope.operators.leakage import leakage_rule_hits
from rebatescope.operators.reports import current_outcomes, line_gap

CASE = ["ndc11", "client_id", "invoice_quarter"]


def _total(value: F.Column) -> F.Column:
    return F.coalesce(F.sum(value.cast("double")), F.lit(0.0))


def recovery_net_value(outcomes: DataFrame, invoices: DataFrame, review_cost: float = 100.0, dispute_cost: float = 2000.0,
                       implementation_cost: float = 0.0) -> DataFrame:
    """Recovered dollars net of review and dispute cost, in total and by manufacturer, client and quarter.

    A case without invoice lines belongs to the manufacturer ``UNKNOWN``. The
    implementation cost is taken off the total only.
    """
    reviews = outcomes.groupBy(*CASE).agg(F.count(F.lit(1)).alias("reviews"))
    makers = invoices.groupBy(*CASE).agg(F.min("manufacturer").alias("manufacturer"))
    cases = current_outcomes(outcomes).join(reviews, CASE).join(makers, CASE, "left")
    members = F.array(*[F.struct(F.lit(name).alias("dimension"), member.alias("member")) for name, member in [
        ("total", F.lit("ALL")), ("manufacturer", F.coalesce("manufacturer", F.lit("UNKNOWN"))),
        ("client", F.col("client_id")), ("quarter", F.col("invoice_quarter"))]])
    sums = cases.select("*", F.inline(members)).groupBy("dimension", "member").agg(
        F.count(F.lit(1)).alias("cases"), F.sum("reviews").alias("reviews"), F.count("dispute_status").alias("disputes"),
        _total(F.col("recovered_amount")).alias("recovered"),
        (_total(F.when(F.col("decision") == "INVALID", F.col("reviews"))) * review_cost).alias("wasted_review_cost"))
    once = F.when(F.col("dimension") == "total", implementation_cost).otherwise(0.0)
    return sums.withColumn("net_value", F.col("recovered") - review_cost * F.col("reviews") - dispute_cost * F.col("disputes") - once)


def recovery_by_pattern(outcomes: DataFrame, invoices: DataFrame, drugs: DataFrame, leads: DataFrame) -> DataFrame:
    """Validated and recovered dollars by the leakage pattern that raised the case.

    ``leads`` are detector hits (pattern, ndc11, client_id, quarter,
    estimated_gap); one without a client covers every client. They compete with
    the leakage rules hit by the case's invoice lines: the largest gap names
    the pattern, and a case without any lead counts under ``NONE``.
    """
    renamed = F.when(F.col("anomaly_type") == "REBATE_YIELD_COLLAPSE", "YIELD_COLLAPSE").otherwise(F.col("anomaly_type"))
    hits = leakage_rule_hits(invoices, drugs).select(*CASE, renamed.alias("pattern"), cents("impact").alias("gap"))
    found = leads.select("ndc11", "client_id", F.col("quarter").alias("invoice_quarter"), "pattern", cents("estimated_gap").alias("gap"))
    # The smallest struct is the best lead: known gaps first, larger ones before smaller, then by name.
    order = F.struct(F.col("gap").isNull().alias("unknown"), F.negative("gap").alias("below"), "pattern")
    best = hits.unionByName(found).groupBy(*CASE).agg(F.min(order).alias("lead"))
    everyone = best.where("client_id is null").select("ndc11", "invoice_quarter", F.col("lead").alias("shared"))
    named = (current_outcomes(outcomes).join(best, CASE, "left").join(everyone, ["ndc11", "invoice_quarter"], "left")
             .withColumn("pattern", F.coalesce(F.least("lead", "shared")["pattern"], F.lit("NONE"))))
    valid = F.col("decision") == "VALID"
    sums = named.groupBy("pattern").agg(
        F.count(F.lit(1)).alias("cases"), F.count_if(valid).alias("valid_cases"),
        _total(F.when(valid, F.col("disputed_amount"))).alias("validated"), _total(F.col("recovered_amount")).alias("recovered"))
    overall = F.sum("recovered").over(Window.partitionBy())  # one row per pattern
    return sums.withColumns({"recovery_rate": safe_div(F.col("recovered"), F.col("validated")),
                             "share": safe_div(F.col("recovered"), overall)})


def executive_summary(outcomes: DataFrame, invoices: DataFrame, drugs: DataFrame, leads: DataFrame,
                      as_of: str = "2026-06-30") -> DataFrame:
    """Leadership figures: estimated, validated, recovered and pending dollars, leakage by cause and pattern, and its age.

    Headline and ageing rows are always there, with zeros where nothing counts.
    """
    def figures(rows: DataFrame, section: str, items: dict[str, tuple[F.Column, str]]) -> DataFrame:
        """One row per item: how many rows meet its condition, and their dollars."""
        parts = [F.struct(F.lit(section).alias("section"), F.lit(name).alias("item"), F.count_if(test).alias("cases"),
                          _total(F.when(test, F.col(dollars))).alias("dollars")) for name, (test, dollars) in items.items()]
        return rows.agg(F.array(*parts).alias("rows")).select(F.inline("rows"))

    def grouped(rows: DataFrame, section: str, item: str, dollars: str) -> DataFrame:
        return rows.groupBy(F.col(item).alias("item")).agg(F.count(F.lit(1)).alias("cases"), _total(F.col(dollars)).alias("dollars")).select(
            F.lit(section).alias("section"), "item", "cases", "dollars")

    leaking = invoices.where(is_quarter_label("invoice_quarter")).withColumn("leakage", line_gap()).where("leakage > 0")
    old = F.add_months(quarter_end("invoice_quarter"), 6) < F.lit(as_of).cast("date")
    parts = [
        figures(leaking, "headline", {"estimated": (F.lit(True), "leakage")}),
        figures(current_outcomes(outcomes), "headline", {
            "validated": (F.col("decision") == "VALID", "disputed_amount"),
            "recovered": (F.col("recovered_amount") > 0, "recovered_amount"),
            "pending": (F.col("dispute_status") == "PENDING", "disputed_amount")}),
        grouped(leakage_rule_hits(invoices, drugs).withColumn("impact", cents("impact")), "cause", "anomaly_type", "impact"),
        grouped(leads, "pattern", "pattern", "estimated_gap"),
        figures(leaking, "ageing", {"over_6_months": (old, "leakage"), "within_6_months": (~old, "leakage")}),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
