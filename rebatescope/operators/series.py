"""Per-series statistics on product-client rebate series and peer comparisons.

A series is the quarterly history of one (ndc11, client_id) pair. Series are
short (one row per quarter), so windows partitioned by the pair stay small no
matter how large the tables grow; peer groups, which can be large, are
aggregated with group-bys and joined back instead of windowed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rebatescope.functions.arrays import array_count, array_mad, array_median
from rebatescope.functions.money import cents, safe_div
from rebatescope.functions.quarters import is_quarter_label, quarter_index, quarter_number
from rebatescope.operators.reference import latest_drugs
from rebatescope.operators.stats import group_quantiles, median_abs_deviation

PAIR = ["ndc11", "client_id"]


def series_rows(invoices: DataFrame) -> DataFrame:
    """Invoice lines summed per (ndc11, client_id, quarter) with realization as ``value``.

    Only well-formed ``YYYY-Qn`` quarters. ``actual`` counts nulls as 0;
    ``value`` = actual / expected, null when expected is 0.
    """
    lines = invoices.where(is_quarter_label("invoice_quarter"))
    s = lines.groupBy("ndc11", "client_id", F.col("invoice_quarter").alias("quarter")).agg(
        F.sum("expected_rebate").alias("expected"),
        F.sum(F.coalesce(F.col("actual_rebate"), F.lit(0.0))).alias("actual"))
    return s.withColumns({"value": safe_div(F.col("actual"), F.col("expected")),
                          "qidx": quarter_index("quarter")})


def _ordered(frame=None):
    w = Window.partitionBy(*PAIR).orderBy("qidx")
    return w if frame is None else w.rowsBetween(*frame)


def trailing_median_change(invoices: DataFrame, n: int = 4, min_rows: int = 2) -> DataFrame:
    """Each quarter's realization against the median of the ``n`` rows before it."""
    s = series_rows(invoices)
    hist = F.collect_list("value").over(_ordered((-n, -1)))
    s = s.withColumn("_h", hist)
    med = F.when(array_count(F.col("_h")) >= min_rows, array_median(F.col("_h")))
    return (s.withColumn("trailing_median", med)
            .select(*PAIR, "quarter", "value", "trailing_median", (F.col("value") - F.col("trailing_median")).alias("diff")))


def _calendar_lag(col: str, k: int) -> F.Column:
    """Value of the same series exactly ``k`` calendar quarters earlier (negative k: later)."""
    w = Window.partitionBy(*PAIR).orderBy("qidx").rangeBetween(-k, -k)
    return F.first(col).over(w)


def period_change(invoices: DataFrame, threshold: float = -0.5) -> DataFrame:
    """Quarter-over-quarter and year-over-year change of paid rebate, with drop flags."""
    s = series_rows(invoices).withColumn("value", F.col("actual"))
    s = s.withColumns({"_pq": _calendar_lag("value", 1), "_py": _calendar_lag("value", 4)})
    qoq = safe_div(F.col("value") - F.col("_pq"), F.col("_pq"))
    yoy = safe_div(F.col("value") - F.col("_py"), F.col("_py"))
    return (s.withColumns({"qoq": qoq, "yoy": yoy})
            .select(*PAIR, "quarter", "value", "qoq", "yoy",
                    F.coalesce(F.col("qoq") < threshold, F.lit(False)).alias("qoq_drop"),
                    F.coalesce(F.col("yoy") < threshold, F.lit(False)).alias("yoy_drop")))


def rolling_zscore(invoices: DataFrame, n: int = 4) -> DataFrame:
    """z of each quarter's realization against the series' own previous ``n`` rows."""
    s = series_rows(invoices)
    w = _ordered((-n, -1))
    s = s.withColumns({"_m": F.avg("value").over(w), "_sd": F.stddev_samp("value").over(w),
                       "_c": F.count("value").over(w)})
    z = F.when((F.col("_c") >= 2) & (F.col("_sd") != 0), (F.col("value") - F.col("_m")) / F.col("_sd"))
    return s.select(*PAIR, "quarter", "value", z.alias("z"))


def seasonal_residuals(invoices: DataFrame, limit: float = 3.0) -> DataFrame:
    """Additive decomposition of every series: centred trend, quarter-of-year effect, residual."""
    s = series_rows(invoices).withColumn("value", F.col("actual"))
    lags = [_calendar_lag("value", k) for k in (2, 1, 0, -1, -2)]
    weights = [1, 2, 2, 2, 1]
    trend = sum(F.lit(w) * l for w, l in zip(weights, lags)) / 8.0
    s = s.withColumn("trend", trend).withColumn("_qoy", quarter_number("quarter"))
    s = s.withColumn("_detr", F.col("value") - F.col("trend"))
    seas = s.groupBy(*PAIR, "_qoy").agg(F.avg("_detr").alias("_sm"))
    centred = seas.withColumn("seasonal", F.col("_sm") - F.avg("_sm").over(Window.partitionBy(*PAIR)))
    s = s.join(centred.select(*PAIR, "_qoy", "seasonal"), [*PAIR, "_qoy"], "left")
    s = s.withColumn("residual", F.col("value") - F.col("trend") - F.col("seasonal"))
    sd = F.stddev_samp("residual").over(Window.partitionBy(*PAIR))
    cnt = F.count("residual").over(Window.partitionBy(*PAIR))
    flag = F.when(cnt >= 2, F.coalesce(F.abs(F.col("residual")) > F.lit(limit) * sd, F.lit(False))).otherwise(False)
    return s.select(*PAIR, "quarter", "value", "trend", "seasonal", "residual", flag.alias("flag"))


def control_chart_alarms(invoices: DataFrame, lam: float = 0.2, ewma_limit: float = 0.15,
                         k: float = 0.05, h: float = 0.3, baseline: int = 4) -> DataFrame:
    """EWMA and lower CUSUM charts over each realization series; baseline = mean of the first values."""
    s = series_rows(invoices).where(F.col("value").isNotNull())
    w = _ordered()
    s = s.withColumns({"_i": F.row_number().over(w), "_n": F.count(F.lit(1)).over(Window.partitionBy(*PAIR))})
    s = s.where(F.col("_n") >= baseline)
    mu = F.avg(F.when(F.col("_i") <= baseline, F.col("value"))).over(Window.partitionBy(*PAIR))
    s = s.withColumns({"_mu": mu, "_hist": F.collect_list("value").over(_ordered((Window.unboundedPreceding, 0)))})
    ewma = F.aggregate("_hist", F.col("_mu"), lambda acc, x: F.lit(lam) * x + F.lit(1 - lam) * acc)
    cusum = F.aggregate("_hist", F.lit(0.0), lambda acc, x: F.greatest(F.lit(0.0), acc + (F.col("_mu") - x) - F.lit(k)))
    s = s.withColumns({"ewma": ewma, "cusum": cusum})
    return s.select(*PAIR, "quarter", "value", "ewma", "cusum",
                    (F.col("ewma") < F.col("_mu") - F.lit(ewma_limit)).alias("ewma_alarm"),
                    (F.col("cusum") > F.lit(h)).alias("cusum_alarm"))


def change_points(invoices: DataFrame, min_segment: int = 2) -> DataFrame:
    """The best single split of each realization series (least total squared deviation)."""
    s = series_rows(invoices).where(F.col("value").isNotNull())
    w = _ordered((Window.unboundedPreceding, 0))
    whole = Window.partitionBy(*PAIR)
    s = s.withColumns({"_k": F.row_number().over(_ordered()), "_S": F.sum("value").over(w),
                       "_Q": F.sum(F.col("value") * F.col("value")).over(w),
                       "_n": F.count(F.lit(1)).over(whole), "_Sn": F.sum("value").over(whole),
                       "_Qn": F.sum(F.col("value") * F.col("value")).over(whole),
                       "_next_q": F.lead("quarter").over(_ordered())})
    s = s.where((F.col("_n") >= 4) & (F.col("_k") >= min_segment) & (F.col("_n") - F.col("_k") >= min_segment))
    k, n = F.col("_k"), F.col("_n")
    sse = (F.col("_Q") - F.col("_S") * F.col("_S") / k) + \
          ((F.col("_Qn") - F.col("_Q")) - (F.col("_Sn") - F.col("_S")) * (F.col("_Sn") - F.col("_S")) / (n - k))
    cand = s.withColumn("_sse", sse).select(
        *PAIR, "_sse", "_k", F.struct(F.col("_next_q").alias("change_quarter"), (F.col("_S") / k).alias("mean_before"),
                                      ((F.col("_Sn") - F.col("_S")) / (n - k)).alias("mean_after"),
                                      n.cast("int").alias("points")).alias("_c"))
    best = cand.groupBy(*PAIR).agg(F.min_by("_c", F.struct(F.round("_sse", 9), "_k")).alias("b"))
    return best.select(*PAIR, "b.change_quarter", "b.mean_before", "b.mean_after",
                       (F.col("b.mean_after") - F.col("b.mean_before")).alias("shift"), "b.points")


def _peer_rows(invoices: DataFrame, drugs: DataFrame) -> DataFrame:
    d = latest_drugs(drugs).select("ndc11", "brand_family", "gpi_class")
    return series_rows(invoices).where(F.col("value").isNotNull()).join(d, "ndc11")


def peer_zscore(invoices: DataFrame, drugs: DataFrame, limit: float = 3.0) -> DataFrame:
    """z of each realization within its (brand, quarter) peer group, sample deviation."""
    s = _peer_rows(invoices, drugs).withColumn("_g", F.struct("brand_family", "quarter"))
    g = s.groupBy("_g").agg(F.avg("value").alias("_m"), F.stddev_samp("value").alias("_sd"),
                            F.count(F.lit(1)).alias("_c"))
    j = s.join(g, "_g")
    z = F.when((F.col("_c") >= 2) & (F.col("_sd") != 0), (F.col("value") - F.col("_m")) / F.col("_sd"))
    return j.select(*PAIR, "quarter", "brand_family", "value", z.alias("z"),
                    F.coalesce(F.abs(z) > limit, F.lit(False)).alias("flag"))


def robust_zscore(invoices: DataFrame, drugs: DataFrame, limit: float = -3.0) -> DataFrame:
    """Median/MAD z of each realization within its (brand, quarter) peer group."""
    s = _peer_rows(invoices, drugs).withColumn("_g", F.struct("brand_family", "quarter"))
    m = median_abs_deviation(s, ["_g"], "value")
    j = s.join(m, "_g")
    z = F.when(F.col("mad") != 0, F.lit(0.6745) * (F.col("value") - F.col("median")) / F.col("mad"))
    return j.select(*PAIR, "quarter", "brand_family", "value", "median", "mad", z.alias("z"),
                    F.coalesce(z < limit, F.lit(False)).alias("flag"))


def peer_benchmark(invoices: DataFrame, drugs: DataFrame) -> DataFrame:
    """Realization against the (class, quarter) peers' median and 5th percentile."""
    s = _peer_rows(invoices, drugs).withColumn("_g", F.struct("gpi_class", "quarter"))
    q = group_quantiles(s, ["_g"], "value", {"peer_median": 0.5, "peer_p05": 0.05})
    j = s.join(q.drop("n"), "_g")
    return j.select(*PAIR, "quarter", "gpi_class", "value", "peer_median", "peer_p05",
                    safe_div(F.col("value"), F.col("peer_median")).alias("ratio"),
                    (F.col("value") < F.col("peer_p05")).alias("below_p05"))


def fence_outliers(invoices: DataFrame, by: list[str] | None = None, z_limit: float = 3.0,
                   pct: float = 0.01) -> DataFrame:
    """Realization outliers by z-score, by 1.5·IQR fences and by the extreme ``pct`` tails."""
    by = by or []
    lines = (invoices.where((F.col("expected_rebate") > 0) & F.col("actual_rebate").isNotNull())
             .withColumn("value", F.try_divide(F.col("actual_rebate"), F.col("expected_rebate")))
             .withColumn("_all", F.lit(1)))
    keys = by or ["_all"]
    mom = lines.groupBy(*keys).agg(F.avg("value").alias("_m"), F.stddev_samp("value").alias("_sd"))
    q = group_quantiles(lines, keys, "value", {"_q1": 0.25, "_q3": 0.75, "_lo": pct, "_hi": 1 - pct}).drop("n")
    if not by:  # one row each
        mom, q = F.broadcast(mom), F.broadcast(q)
    j = lines.join(mom, keys).join(q, keys)
    iqr = F.col("_q3") - F.col("_q1")
    z_flag = F.coalesce((F.col("_sd") != 0) & (F.abs(F.col("value") - F.col("_m")) / F.col("_sd") > z_limit), F.lit(False))
    iqr_flag = (F.col("value") < F.col("_q1") - 1.5 * iqr) | (F.col("value") > F.col("_q3") + 1.5 * iqr)
    pct_flag = (F.col("value") < F.col("_lo")) | (F.col("value") > F.col("_hi"))
    return j.select("invoice_id", "value", z_flag.alias("z_flag"), iqr_flag.alias("iqr_flag"), pct_flag.alias("pct_flag"))


def dispute_spike_pattern(invoices: DataFrame, mads: float = 4.0, min_history: int = 4) -> DataFrame:
    """Quarters whose dispute rate jumps far above the same product's own earlier quarters."""
    lines = invoices.where(is_quarter_label("invoice_quarter"))
    s = lines.groupBy("manufacturer", "ndc11", F.col("invoice_quarter").alias("quarter")).agg(
        F.sum("expected_rebate").alias("expected"), F.sum("disputed_rebate").alias("disputed"))
    s = s.withColumns({"rate": safe_div(F.col("disputed"), F.col("expected")), "qidx": quarter_index("quarter")})
    w = Window.partitionBy("manufacturer", "ndc11").orderBy("qidx").rowsBetween(Window.unboundedPreceding, -1)
    s = s.withColumn("_h", F.collect_list("rate").over(w))
    s = s.withColumns({"_med": array_median(F.col("_h")), "_mad": array_mad(F.col("_h")), "_c": array_count(F.col("_h"))})
    spike = (F.col("_c") >= min_history) & (F.col("rate") > 0) & (
        ((F.col("_mad") > 0) & ((F.col("rate") - F.col("_med")) / F.col("_mad") > mads))
        | ((F.col("_mad") == 0) & (F.col("rate") > F.col("_med"))))
    return (s.where(F.coalesce(spike, F.lit(False)))
            .select(F.lit("DISPUTE_SPIKE").alias("pattern"), "manufacturer", "ndc11",
                    F.lit(None).cast("string").alias("client_id"), "quarter", "rate",
                    cents(F.col("disputed") - F.col("_med") * F.col("expected")).alias("estimated_gap")))
