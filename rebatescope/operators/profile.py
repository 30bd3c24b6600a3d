"""Profiling reports over the domain tables: mixes, distributions, totals and coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rebatescope.functions.keys import channel_key, client_key
from rebatescope.functions.money import cents, safe_div
from rebatescope.functions.quarters import is_quarter_label
from rebatescope.operators.claims import first_arrival
from rebatescope.operators.common import keep_last
from rebatescope.operators.reference import latest_drugs
from rebatescope.operators.stats import group_quantiles


def category_mix(columns: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Count and percentage of rows per stored value, for each ``source -> (table, column)``.

    Every row counts; null is its own value. The per-table total is a one-row
    aggregate attached by a broadcast cross join.
    """
    parts = []
    for source, (df, column) in columns.items():
        counts = df.groupBy(F.col(column).cast("string").alias("value")).agg(F.count(F.lit(1)).alias("n"))
        total = df.agg(F.count(F.lit(1)).alias("_total"))
        parts.append(counts.crossJoin(F.broadcast(total))
                     .select(F.lit(source).alias("source"), "value", "n",
                             F.round(F.lit(100.0) * F.col("n") / F.col("_total"), 1).alias("pct")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def group_stats(df: DataFrame, by: str, value: str) -> DataFrame:
    """n, mean, quartiles (interpolated), median and max of ``value`` per ``by`` group."""
    basic = df.groupBy(by).agg(F.count(F.lit(1)).alias("n"), F.avg(value).alias("mean"), F.max(value).alias("max"))
    qs = group_quantiles(df, [by], value, {"q1": 0.25, "median": 0.5, "q3": 0.75})
    return (basic.join(qs.drop("n"), basic[by].eqNullSafe(qs[by]), "left")
            .select(basic[by], "n", "mean", "q1", "median", "q3", "max"))


def claim_group_stats(claims: DataFrame) -> DataFrame:
    """Gross drug cost statistics by channel (trimmed, lower-cased), one row per claim."""
    c = first_arrival(claims).select(channel_key("channel").alias("channel"), "gross_drug_cost")
    return group_stats(c, "channel", "gross_drug_cost")


def monthly_claim_volume(claims: DataFrame) -> DataFrame:
    """Claims per fill month ``YYYY-MM``."""
    return (first_arrival(claims)
            .groupBy(F.date_format("fill_date", "yyyy-MM").alias("month"))
            .agg(F.count(F.lit(1)).alias("claims")))


def realization_histogram(invoices: DataFrame, bins: int = 50, top: float = 1.1) -> DataFrame:
    """Histogram of actual/expected clipped to [0, top] in equal bins; top falls in the last bin."""
    r = (invoices.where((F.col("expected_rebate") > 0) & F.col("actual_rebate").isNotNull())
         .select(F.least(F.greatest(F.try_divide(F.col("actual_rebate"), F.col("expected_rebate")), F.lit(0.0)), F.lit(top)).alias("r")))
    b = F.least(F.floor(F.col("r") * bins / top).cast("int"), F.lit(bins - 1))
    counts = r.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("lines"))
    spark = invoices.sparkSession
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (grid.join(F.broadcast(counts), "bin", "left")
            .select("bin", (F.col("bin") * top / bins).alias("lower"), ((F.col("bin") + 1) * top / bins).alias("upper"),
                    F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines")))


def dispute_totals(invoices: DataFrame, drugs: DataFrame) -> DataFrame:
    """Disputed dollars and lines by manufacturer, brand (latest drug version) and quarter."""
    brands = latest_drugs(drugs).select("ndc11", "brand_family")
    return (invoices.where(F.col("disputed_rebate") > 0).join(brands, "ndc11", "left")
            .groupBy("manufacturer", "brand_family", F.col("invoice_quarter").alias("quarter"))
            .agg(cents(F.sum("disputed_rebate")).alias("disputed"), F.count(F.lit(1)).alias("lines")))


def label_summary(labels: DataFrame) -> DataFrame:
    """Count, impact and recoverable count per anomaly type, plus an ``ALL`` row."""
    agg = labels.rollup("anomaly_type").agg(
        F.count(F.lit(1)).alias("labels"), cents(F.sum("estimated_impact")).alias("impact"),
        F.count_if(F.col("recoverable")).alias("recoverable_labels"), F.grouping("anomaly_type").alias("_all"))
    return agg.select(F.when(F.col("_all") == 1, F.lit("ALL")).otherwise(F.col("anomaly_type")).alias("anomaly_type"),
                      "labels", "impact", "recoverable_labels")


def formulary_coverage(claims: DataFrame, formulary: DataFrame) -> DataFrame:
    """Share of claimed (client, NDC) pairs on the formulary, with preferred and PA shares."""
    pairs = (claims.where(F.col("ndc11").isNotNull())
             .select(client_key("group_id").alias("client_id"), "ndc11").distinct())
    current = keep_last(formulary.select("client_id", "ndc11", "effective_date_start", "tier",
                                         "preferred_flag", "pa_required"),
                        ["client_id", "ndc11"], ["effective_date_start", F.negative(F.col("tier"))])
    j = pairs.join(current.withColumn("_on", F.lit(True)), ["client_id", "ndc11"], "left")
    covered = F.coalesce(F.col("_on"), F.lit(False))
    return j.agg(
        F.count(F.lit(1)).alias("claimed_pairs"),
        F.count_if(covered).alias("covered_pairs"),
        safe_div(F.count_if(covered), F.count(F.lit(1))).alias("coverage"),
        safe_div(F.count_if(covered & F.col("preferred_flag")), F.count_if(covered)).alias("preferred_share"),
        safe_div(F.count_if(covered & F.col("pa_required")), F.count_if(covered)).alias("pa_share"))


def top_products(invoices: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` (NDC, manufacturer) pairs with the most expected rebate."""
    per = invoices.groupBy("ndc11", "manufacturer").agg(cents(F.sum("expected_rebate")).alias("expected"))
    top = per.orderBy(F.col("expected").desc_nulls_last(), "ndc11", "manufacturer").limit(k)
    w = Window.orderBy(F.col("expected").desc_nulls_last(), "ndc11", "manufacturer")
    # the window runs over at most k rows
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "ndc11", "manufacturer",
                      F.concat_ws(" / ", "ndc11", "manufacturer").alias("label"), "expected")


def steepest_drops(invoices: DataFrame, k: int = 8) -> DataFrame:
    """The ``k`` lines whose realization fell most from the previous line of the same NDC and client."""
    lines = invoices.where(F.col("expected_rebate") > 0).withColumn(
        "realization", F.coalesce(F.col("actual_rebate"), F.lit(0.0)) / (F.col("expected_rebate") + F.lit(1e-9)))
    w = Window.partitionBy("ndc11", "client_id").orderBy("invoice_quarter", F.col("channel").asc_nulls_first(), "invoice_id")
    ch = lines.withColumn("change", F.col("realization") - F.lag("realization").over(w))
    return (ch.where(F.col("change").isNotNull())
            .orderBy("change", "invoice_id").limit(k)
            .select("invoice_id", "ndc11", "client_id", "invoice_quarter", "realization", "change"))


def table_profile(t) -> DataFrame:
    """Row counts, distinct keys, amount ranges, rebate totals and the overall gap, as (table, metric, value)."""
    def metrics(name: str, df: DataFrame, exprs: dict) -> DataFrame:
        row = df.agg(*[e.cast("double").alias(m) for m, e in exprs.items()])
        return row.select(F.lit(name).alias("table_name"),
                          F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value"))
                                             for m in exprs])))
    one = F.count(F.lit(1))
    claims = metrics("rx_claims", t.rx_claims, {
        "rows": one, "distinct_claim_id": F.count_distinct("claim_id"),
        "min_plan_paid": F.min("plan_paid"), "max_plan_paid": F.max("plan_paid"),
        "min_fill_date_year": F.year(F.min("fill_date")), "max_fill_date_year": F.year(F.max("fill_date"))})
    drugs = metrics("drugs", t.drugs, {"rows": one, "distinct_ndc11": F.count_distinct("ndc11")})
    form = metrics("formulary", t.formulary, {
        "rows": one, "distinct_pairs": F.count_distinct(F.struct("client_id", "ndc11"))})
    con = metrics("rebate_contracts", t.rebate_contracts, {
        "rows": one, "distinct_keys": F.count_distinct(F.struct("manufacturer", "brand_family", "client_id"))})
    inv = metrics("rebate_invoices", t.rebate_invoices, {
        "rows": one, "expected_total": F.sum("expected_rebate"), "actual_total": F.sum("actual_rebate"),
        "paid_total": F.sum("paid_rebate"),
        "gap_total": F.sum("expected_rebate") - F.sum("actual_rebate")})
    return claims.unionByName(drugs).unionByName(form).unionByName(con).unionByName(inv)


def runout_status(invoices: DataFrame, as_of: str = "2026-03-31", months: int = 6) -> DataFrame:
    """Marks each invoice quarter final once ``months`` have passed since its end, else runout."""
    from rebatescope.functions.quarters import quarter_end
    q = invoices.select(F.col("invoice_quarter").alias("quarter")).distinct().where(is_quarter_label("quarter"))
    end = quarter_end("quarter")
    return (q.withColumn("quarter_end", end)
            .withColumn("final_from", F.add_months("quarter_end", months))
            .withColumn("status", F.when(F.col("final_from") <= F.lit(as_of).cast("date"), "FINAL").otherwise("RUNOUT")))


def histogram(df: DataFrame, value: str, bins: int, low: float, high: float, by: str | None = None) -> DataFrame:
    """Equal-width histogram of ``value`` over [low, high], values clipped into range, the top edge
    folded into the last bin; one row per (group,) bin including empty bins. Nulls are left out."""
    spark = df.sparkSession
    width = (high - low) / bins
    v = F.least(F.greatest(F.col(value).cast("double"), F.lit(low)), F.lit(high))
    b = F.least(F.floor((v - low) / width).cast("int"), F.lit(bins - 1))
    keys = [by] if by else []
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    if by:
        grid = df.select(by).distinct().select(by, F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
        j = grid.join(counts, [by, "bin"], "left")
    else:
        j = grid.join(F.broadcast(counts), "bin", "left")
    return j.select(*keys, "bin", (F.lit(low) + F.col("bin") * width).alias("lower"),
                    (F.lit(low) + (F.col("bin") + 1) * width).alias("upper"),
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("lines"))
