"""Leakage and recovery reports for finance and audit leads."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rebatescope.functions.money import cents, safe_div
from rebatescope.functions.quarters import is_quarter_label, quarter_end, quarter_index, quarter_start
from rebatescope.operators.common import keep_last
from rebatescope.operators.reference import drug_profile
from rebatescope.operators.stats import running_totals


def line_gap() -> F.Column:
    return F.col("expected_rebate") - F.coalesce(F.col("actual_rebate"), F.lit(0.0))


def audit_window_risk(invoices: DataFrame, as_of: str = "2026-06-30", window_years: int = 2) -> DataFrame:
    """Unrecovered dollars by time left before the audit window closes."""
    lines = invoices.where(is_quarter_label("invoice_quarter")).withColumn("gap", line_gap()).where(F.col("gap") > 0)
    deadline = F.add_months(quarter_end("invoice_quarter"), 12 * window_years)
    days = F.datediff(deadline, F.lit(as_of).cast("date"))
    bucket = (F.when(days < 0, "expired").when(days < 30, "under_1_month").when(days < 90, "1_to_3_months")
               .when(days < 180, "3_to_6_months").otherwise("over_6_months"))
    return (lines.groupBy(bucket.alias("bucket"))
            .agg(F.count(F.lit(1)).alias("lines"), cents(F.sum("gap")).alias("dollars"))
            .withColumn("urgent", F.col("bucket") == "under_1_month"))


def leakage_summary(invoices: DataFrame, top: int = 10) -> DataFrame:
    """Leakage by quarter with year-to-date totals, and the top manufacturers, clients and NDCs."""
    lines = (invoices.where(is_quarter_label("invoice_quarter"))
             .withColumn("leak", F.greatest(line_gap(), F.lit(0.0))))
    per_q = lines.groupBy(F.col("invoice_quarter").alias("member")).agg(F.sum("leak").alias("_l"))
    ytd = F.sum("_l").over(Window.partitionBy(F.substring("member", 1, 4)).orderBy("member")
                           .rowsBetween(Window.unboundedPreceding, 0))
    quarters = per_q.select(F.lit("quarter").alias("dimension"), "member", F.lit(None).cast("int").alias("rank"),
                            cents("_l").alias("leakage"), cents(ytd).alias("ytd"))
    parts = [quarters]
    for dim, col in (("manufacturer", "manufacturer"), ("client", "client_id"), ("ndc", "ndc11")):
        per = lines.groupBy(F.col(col).alias("member")).agg(F.sum("leak").alias("_l"))
        best = per.orderBy(F.col("_l").desc(), F.col("member").asc_nulls_last()).limit(top)
        w = Window.orderBy(F.col("_l").desc(), F.col("member").asc_nulls_last())  # at most `top` rows
        parts.append(best.select(F.lit(dim).alias("dimension"), "member", F.row_number().over(w).alias("rank"),
                                 cents("_l").alias("leakage"), F.lit(None).cast("decimal(18,2)").alias("ytd")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def time_split(invoices: DataFrame, validate_from: str = "2025-01-01", test_from: str = "2025-07-01") -> DataFrame:
    """train / validate / test by half-open ranges of the quarter's first day."""
    d = quarter_start("invoice_quarter")
    split = (F.when(d < F.lit(validate_from).cast("date"), "train")
              .when(d < F.lit(test_from).cast("date"), "validate").otherwise("test"))
    return invoices.where(is_quarter_label("invoice_quarter")).select("invoice_id", split.alias("split"))


def training_rows(invoices: DataFrame, drugs: DataFrame, start: str = "2023-Q1", end: str = "2024-Q4",
                  skip_quarters: tuple[str, ...] = (), min_claims: int = 10, min_age_months: int = 6) -> DataFrame:
    """Normal history for training: in the window, outside bad quarters, enough claims, mature products."""
    q = quarter_index("invoice_quarter")
    lines = invoices.where(is_quarter_label("invoice_quarter") & (q >= quarter_index(F.lit(start)))
                           & (q <= quarter_index(F.lit(end))) & (F.col("utilization_count") >= min_claims))
    if skip_quarters:
        lines = lines.where(~F.col("invoice_quarter").isin(*skip_quarters))
    launch = drug_profile(drugs).select("ndc11", "first_launch")
    return (lines.join(launch, "ndc11")
            .where(F.col("first_launch") <= F.add_months(quarter_start("invoice_quarter"), -min_age_months))
            .select("invoice_id", "invoice_quarter"))


# Default analyst rules: (name, condition over invoice line columns, severity, recovery likelihood).
DEFAULT_RULES = [
    ("missing_rebate", "expected_rebate > 1000 AND actual_rebate = 0", "high", 0.9),
    ("low_realization", "actual_rebate / expected_rebate < 0.80 AND expected_rebate > 5000", "medium", 0.7),
]


@contextmanager
def _lenient_arithmetic(spark: SparkSession):
    """Analyses expressions with non-failing arithmetic (division by zero gives null)."""
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        yield
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old)


def config_rules(invoices: DataFrame, rules=DEFAULT_RULES) -> DataFrame:
    """One row per invoice line and configured rule it hits.

    Conditions are SQL expressions, parsed and evaluated by Spark, never run as
    code; a condition that is null or cannot be evaluated for a row is no hit.
    """
    spark = invoices.sparkSession
    with _lenient_arithmetic(spark):
        hits = F.array_compact(F.array(*[
            F.when(F.coalesce(F.expr(cond).cast("boolean"), F.lit(False)),
                   F.struct(F.lit(name).alias("rule"), F.lit(sev).alias("severity"),
                            F.lit(float(p)).alias("recovery_likelihood")))
            for name, cond, sev, p in rules]))
        out = invoices.select("invoice_id", F.inline(hits))
    return out


def current_outcomes(outcomes: DataFrame) -> DataFrame:
    """Per case (ndc11, client_id, invoice_quarter): its latest outcome row and its first timestamp."""
    key = ["ndc11", "client_id", "invoice_quarter"]
    cur = keep_last(outcomes, key, ["ts", "outcome_id"])
    first = outcomes.groupBy(*key).agg(F.min("ts").alias("first_ts"))
    return cur.join(first, key)


def recovery_metrics(outcomes: DataFrame, invoices: DataFrame) -> DataFrame:
    """Dollars identified, validated and recovered, with recovery, win and timing rates."""
    key = ["ndc11", "client_id", "invoice_quarter"]
    cases = current_outcomes(outcomes)
    gaps = invoices.groupBy(*key).agg(F.sum(line_gap()).alias("_gap"))
    j = cases.join(gaps, key, "left")
    secs = F.unix_timestamp(F.col("ts").cast("timestamp")) - F.unix_timestamp(F.col("first_ts").cast("timestamp"))
    won = F.col("dispute_status") == "WON"
    a = j.agg(F.count(F.lit(1)).alias("cases"), F.count_if(F.col("decision") == "VALID").alias("valid_cases"),
              F.coalesce(F.sum(F.coalesce("_gap", F.lit(0.0))), F.lit(0.0)).alias("identified"),
              F.coalesce(F.sum(F.when(F.col("decision") == "VALID", F.col("disputed_amount"))), F.lit(0.0)).alias("validated"),
              F.coalesce(F.sum("recovered_amount"), F.lit(0.0)).alias("recovered"),
              F.count_if(won).alias("_won"), F.count_if(F.col("dispute_status") == "LOST").alias("_lost"),
              F.avg(F.when(won, secs / 86400.0)).alias("mean_days_to_recovery"))
    return a.select(F.col("cases").cast("bigint"), F.col("valid_cases").cast("bigint"), "identified", "validated",
                    "recovered", safe_div(F.col("recovered"), F.col("validated")).alias("recovery_rate"),
                    safe_div(F.col("_won"), F.col("_won") + F.col("_lost")).alias("win_rate"), "mean_days_to_recovery")


def top_volume_pairs(invoices: DataFrame, fraction: float = 0.2, at_least: int = 1) -> DataFrame:
    """The top ``fraction`` of (NDC, client) pairs by positive expected rebate (at least ``at_least``).

    The cut is a share of all pairs, so the ranking is global; it is computed
    with range partitions and running offsets rather than one ordered task.
    """
    pairs = (invoices.where(F.col("expected_rebate") > 0).groupBy("ndc11", "client_id")
             .agg(F.sum("expected_rebate").alias("total_expected")))
    n = pairs.agg(F.count(F.lit(1)).alias("_n"))
    ranked = running_totals(pairs, [F.col("total_expected").desc(), F.col("ndc11"), F.col("client_id")], [])
    keep = F.greatest(F.lit(at_least), F.floor(F.lit(fraction) * F.col("_n")))
    return (ranked.crossJoin(F.broadcast(n)).where(F.col("_rank") <= keep)
            .select(F.col("_rank").cast("bigint").alias("rank"), "ndc11", "client_id", "total_expected"))
