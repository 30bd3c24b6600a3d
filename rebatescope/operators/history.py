"""History of published audit queues and of reviewed cases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rebatescope.functions.money import safe_div

CASE = ["ndc11", "client_id", "invoice_quarter"]


def audit_queue_history(queues: DataFrame) -> DataFrame:
    """Lines added, kept or dropped by each published queue, against the same team's run before it.

    Runs follow each other by publishing time, then run id. Every queue row
    counts once for its own run and once for the next, so that a single
    grouping brings both ranks together.
    """
    rows = queues.groupBy("team_id", "run_id", "invoice_id").agg(F.min("rank").alias("rank"), F.min("published_ts").alias("published_ts"))
    in_time = Window.partitionBy("team_id").orderBy("published_ts", "run_id")
    runs = (rows.groupBy("team_id", "run_id").agg(F.min("published_ts").alias("published_ts"))
                .withColumns({"previous_run_id": F.lag("run_id").over(in_time), "next_run_id": F.lead("run_id").over(in_time)}))
    none = F.lit(None).cast("int")
    seen = F.array(F.struct(F.col("run_id").alias("run"), F.col("rank").alias("rank_here"), none.alias("rank_before")),
                   F.struct(F.col("next_run_id").alias("run"), none.alias("rank_here"), F.col("rank").alias("rank_before")))
    lines = (rows.join(runs.select("team_id", "run_id", "next_run_id"), ["team_id", "run_id"])
                 .select("team_id", "invoice_id", F.inline(seen)).where("run is not null")
                 .groupBy("team_id", F.col("run").alias("run_id"), "invoice_id")
                 .agg(F.max("rank_here").alias("rank"), F.max("rank_before").alias("previous_rank")))
    change = F.when(F.col("rank").isNull(), "DROPPED").when(F.col("previous_rank").isNull(), "ADDED").otherwise("KEPT")
    return lines.join(runs, ["team_id", "run_id"]).select(
        "team_id", "run_id", "published_ts", "previous_run_id", "invoice_id", change.alias("change"), "rank", "previous_rank")


def case_audit_trail(outcomes: DataFrame, invoices: DataFrame, payments: DataFrame, queues: DataFrame) -> DataFrame:
    """Everything that happened to each reviewed case, numbered in order: queued, reviewed, paid, dropped."""
    lines = invoices.join(outcomes.select(*CASE).distinct(), CASE, "left_semi").select(*CASE, "invoice_id")
    no_amount, no_decision = F.lit(None).cast("double").alias("amount"), F.lit(None).cast("string").alias("decision")
    queued = audit_queue_history(queues).where("change != 'KEPT'").join(lines, "invoice_id").select(
        *CASE, F.col("published_ts").alias("event_ts"), F.when(F.col("change") == "ADDED", "QUEUED").otherwise("DROPPED").alias("event"),
        "invoice_id", F.col("run_id").alias("ref_id"), no_decision, no_amount)
    reviewed = outcomes.select(*CASE, F.col("ts").alias("event_ts"), F.lit("REVIEWED").alias("event"), F.lit(None).cast("bigint").alias("invoice_id"),
                               F.col("outcome_id").alias("ref_id"), "decision", F.col("recovered_amount").alias("amount"))
    paid = payments.dropDuplicates(["payment_id"]).join(lines, "invoice_id").select(
        *CASE, F.col("payment_date").cast("timestamp_ntz").alias("event_ts"), F.lit("PAID").alias("event"), "invoice_id",
        F.col("payment_id").alias("ref_id"), no_decision, F.col("paid_amount").alias("amount"))
    seq = F.row_number().over(Window.partitionBy(*CASE).orderBy("event_ts", "event", "ref_id", "invoice_id"))
    return queued.unionByName(reviewed).unionByName(paid).select(
        *CASE, seq.alias("seq"), "event_ts", "event", "invoice_id", "ref_id", "decision", "amount")


def _entries(queues: DataFrame, invoices: DataFrame) -> DataFrame:
    """Per case: when it was first queued, at which rank, and the rebate gap of its lines in that run."""
    run = ["team_id", "run_id"]
    rows = queues.groupBy(*run, "invoice_id").agg(F.min("rank").alias("rank"), F.max("rebate_gap").alias("gap"))
    times = queues.groupBy(*run).agg(F.min("published_ts").alias("entry_ts"))
    cases = rows.join(invoices.select("invoice_id", *CASE).distinct(), "invoice_id").groupBy(*run, *CASE).agg(
        F.min("rank").alias("rank"), F.sum("gap").alias("gap"))
    first = F.min_by(F.struct("entry_ts", "rank", "gap"), F.struct("entry_ts", *run))
    return cases.join(times, run).groupBy(*CASE).agg(first.alias("entry")).select(*CASE, "entry.*")


def monthly_program_monitor(queues: DataFrame, invoices: DataFrame, outcomes: DataFrame, leading: int = 100,
                            least_precision: float = 0.5) -> DataFrame:
    """What became of the cases that each month's queues raised: reviewed, confirmed, recovered, and how fast.

    A case counts once, in the month of the run that first listed one of its lines; its result is the latest
    review since then. ``reassess`` marks a month whose ``leading`` cases were confirmed less often than
    ``least_precision``, as were those of the month before.
    """
    entries = _entries(queues, invoices)
    since = entries.select(*CASE, "entry_ts").join(outcomes, CASE).where("ts >= entry_ts")
    results = since.groupBy(*CASE).agg(F.max_by(F.struct("decision", "recovered_amount", "ts"), F.struct("ts", "outcome_id")).alias("result"))
    cases = entries.join(results, CASE, "left").withColumn("month", F.date_format("entry_ts", "yyyy-MM"))
    top, decision, recovered = F.col("rank") <= leading, F.col("result.decision"), F.col("result.recovered_amount")
    precision = safe_div(F.count_if(top & (decision == "VALID")), F.count_if(top & decision.isin("VALID", "INVALID")))
    days = F.datediff(F.col("result.ts").cast("date"), F.col("entry_ts").cast("date"))
    figures = cases.groupBy("month").agg(
        F.count(F.lit(1)).alias("cases"), F.count("result").alias("reviewed"), F.sum("gap").alias("identified"),
        F.sum(recovered).alias("recovered"), precision.alias("precision_at_100"), F.median(F.when(recovered > 0, days)).alias("median_days"))
    runs = queues.groupBy("team_id", "run_id").agg(F.min("published_ts").alias("ts"))
    months = runs.select(F.date_format("ts", "yyyy-MM").alias("month")).distinct().join(figures, "month", "left")
    months = months.na.fill(0, ["cases", "reviewed", "identified", "recovered"])
    low = F.col("precision_at_100") < least_precision
    before = months.where(low).select(F.date_format(F.add_months(F.to_date("month", "yyyy-MM"), 1), "yyyy-MM").alias("month"), F.lit(True).alias("_low_before"))
    reassess = F.coalesce(low & F.col("_low_before"), F.lit(False))
    return months.join(before, "month", "left").withColumn("reassess", reassess).drop("_low_before")
