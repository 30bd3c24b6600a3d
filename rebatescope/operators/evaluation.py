"""Judging a ranking of invoice lines against labelled defects, and analyst outcomes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rebatescope.functions.money import cents, safe_div
from rebatescope.functions.quarters import is_quarter_label
from rebatescope.operators.labels import with_label_hits
from rebatescope.operators.stats import running_totals


def default_gap(df: DataFrame) -> Column:
    return F.col("expected_rebate") - F.coalesce(F.col("actual_rebate"), F.lit(0.0))


def scored_lines(invoices: DataFrame, labels: DataFrame, score: Column | None = None) -> DataFrame:
    """Lines with expected > 0 and a well-formed quarter, their ``score`` (default: the gap), hits and impact."""
    lines = invoices.where((F.col("expected_rebate") > 0) & is_quarter_label("invoice_quarter"))
    lines = lines.withColumn("score", default_gap(lines) if score is None else score)
    return with_label_hits(lines, labels)


def _top(scored: DataFrame, k: int) -> DataFrame:
    top = scored.orderBy(F.col("score").desc_nulls_last(), "invoice_id").limit(k)
    w = Window.orderBy(F.col("score").desc_nulls_last(), "invoice_id")  # at most k rows
    return top.withColumn("_rank", F.row_number().over(w))


def _totals(scored: DataFrame) -> DataFrame:
    return scored.agg(F.count(F.lit(1)).alias("_n"), F.count_if("is_hit").alias("_hits"),
                      F.sum("label_impact").alias("_impact"))


def _at_k(scored: DataFrame, ks: list[int], aggs: list[Column]) -> DataFrame:
    spark = scored.sparkSession
    kdf = spark.createDataFrame([(int(k),) for k in ks], "k int")
    top = _top(scored, max(ks))
    j = kdf.join(top, top._rank <= kdf.k, "left")  # at most len(ks) x max(ks) rows
    per_k = j.groupBy("k").agg(*aggs)
    return per_k.crossJoin(F.broadcast(_totals(scored)))


def precision_recall_at_k(scored: DataFrame, ks=(10, 25, 50, 100, 200)) -> DataFrame:
    """hits in the first k; precision = hits / min(k, rows); recall = hits / all hits (0 without hits)."""
    r = _at_k(scored, list(ks), [F.count_if(F.col("is_hit")).alias("hits")])
    return r.select("k", F.col("hits").cast("bigint").alias("hits"),
                    safe_div(F.col("hits"), F.least(F.col("k").cast("bigint"), F.col("_n"))).alias("precision"),
                    F.coalesce(safe_div(F.col("hits"), F.col("_hits")), F.lit(0.0)).alias("recall"))


def dollars_at_k(scored: DataFrame, ks=(10, 25, 50, 100, 200)) -> DataFrame:
    """Labelled dollars captured in the first k rows and their share of all labelled dollars."""
    r = _at_k(scored, list(ks), [F.sum(F.coalesce(F.col("label_impact"), F.lit(0.0))).alias("captured")])
    return r.select("k", cents(F.coalesce(F.col("captured"), F.lit(0.0))).alias("captured"),
                    F.coalesce(safe_div(F.col("captured"), F.col("_impact")), F.lit(0.0)).alias("share"))


def detection_summary(scored: DataFrame, ks=(10, 25, 50, 100)) -> DataFrame:
    """Detected, false positives (k − detected), missed, precision over k, recall."""
    r = _at_k(scored, list(ks), [F.count_if(F.col("is_hit")).alias("detected")])
    return r.select("k", F.col("detected").cast("bigint").alias("detected"),
                    (F.col("k") - F.col("detected")).cast("bigint").alias("false_positives"),
                    (F.col("_hits") - F.col("detected")).cast("bigint").alias("missed"),
                    (F.col("detected") / F.col("k")).alias("precision"),
                    F.coalesce(safe_div(F.col("detected"), F.col("_hits")), F.lit(0.0)).alias("recall"))


def detection_by_type(scored: DataFrame, labels: DataFrame, k: int = 50) -> DataFrame:
    """Hit lines and labelled impact by anomaly type among the first k rows."""
    top = _top(scored, k).where("is_hit")
    lab = labels.where(F.col("ndc11") != "").select(
        F.col("ndc11").alias("_n"), F.col("client_id").alias("_c"), F.col("quarter").alias("_q"),
        F.lower(F.trim(F.coalesce(F.col("channel"), F.lit("")))).alias("_ch"), "anomaly_type", "estimated_impact")
    cond = ((top.ndc11 == lab._n) & (top.client_id == lab._c) & (top.invoice_quarter == lab._q)
            & ((lab._ch == "") | (lab._ch == F.lower(F.trim(top.channel)))))
    return (top.join(lab, cond).groupBy("anomaly_type")
            .agg(F.count_distinct("invoice_id").alias("hits"), F.sum("estimated_impact").alias("impact")))


def ranking_curves(scored: DataFrame) -> DataFrame:
    """Average precision, ROC and PR areas (ties handled), top-decile lift and dollars."""
    rows = scored.withColumns({"_hit": F.col("is_hit").cast("long"), "_neg": (~F.col("is_hit")).cast("long"),
                               "_imp": F.coalesce(F.col("label_impact"), F.lit(0.0))})
    totals = rows.agg(F.count(F.lit(1)).alias("n"), F.sum("_hit").alias("P"))
    ranked = running_totals(rows, [F.col("score").desc_nulls_last(), F.col("invoice_id")], ["_hit"])
    ap = ranked.where("is_hit").agg(F.avg(F.col("_cum__hit") / F.col("_rank")).alias("average_precision"))
    # per distinct score, descending: counts and cumulative counts
    by_score = rows.groupBy("score").agg(F.sum("_hit").alias("tp"), F.sum("_neg").alias("fp"))
    cum = running_totals(by_score, [F.col("score").desc_nulls_last()], ["tp", "fp"])
    cum = cum.crossJoin(F.broadcast(totals))
    tp_c, fp_c = F.col("_cum_tp"), F.col("_cum_fp")
    prev_tp, prev_fp = tp_c - F.col("tp"), fp_c - F.col("fp")
    prec = tp_c / (tp_c + fp_c)
    prev_prec = F.when(prev_tp + prev_fp == 0, F.lit(1.0)).otherwise(prev_tp / (prev_tp + prev_fp))
    recall_step = safe_div(F.col("tp"), F.col("P"))
    pr = cum.agg(F.sum(recall_step * (prec + prev_prec) / 2.0).alias("pr_auc"))
    # ROC: a hit outscores a non-hit; equal scores count one half
    neg_total = F.col("n") - F.col("P")
    neg_below = neg_total - fp_c
    roc = cum.agg(F.sum(F.col("tp") * (neg_below + 0.5 * F.col("fp"))).alias("_u"), F.first("n").alias("n"),
                  F.first("P").alias("P"))
    roc = roc.select(F.when((F.col("P") > 0) & (F.col("P") < F.col("n")),
                            F.col("_u") / (F.col("P") * (F.col("n") - F.col("P")))).alias("roc_auc"))
    decile = ranked.crossJoin(F.broadcast(totals)).where(F.col("_rank") <= F.ceil(F.col("n") / 10.0)).agg(
        F.count(F.lit(1)).alias("_dn"), F.sum("_hit").alias("_dh"), F.sum("_imp").alias("decile_dollars"))
    out = totals.crossJoin(ap).crossJoin(roc).crossJoin(pr).crossJoin(decile)
    lift = safe_div(safe_div(F.col("_dh"), F.col("_dn")), safe_div(F.col("P"), F.col("n")))
    return out.select(F.when(F.col("P") > 0, F.col("average_precision")).alias("average_precision"), "roc_auc",
                      F.when(F.col("P") > 0, F.col("pr_auc")).alias("pr_auc"), lift.alias("lift_top_decile"),
                      F.coalesce(F.col("decile_dollars"), F.lit(0.0)).alias("decile_dollars"))
