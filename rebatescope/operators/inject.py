"""Planting labelled rebate defects in a team's own invoice tables, to back-test detectors.

Every injector takes the invoice, label and contract tables and returns the
three changed tables plus the rows it planted. Targets are chosen by a
repeatable draw: keys are ordered by a hash of (seed, purpose, key) and the
first ``count`` are taken, so the choice does not depend on partitioning or
row order. With no candidates nothing changes and no labels are added.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rebatescope.functions.hashing import key_hash
from rebatescope.functions.quarters import is_quarter_label, quarter_index
from rebatescope.operators.reference import latest_drugs
from rebatescope.operators.stats import group_quantiles

LABEL_COLUMNS = ["entity_type", "ndc11", "client_id", "quarter", "manufacturer", "brand_family", "channel",
                 "anomaly_type", "recoverable", "estimated_impact", "root_cause"]
LABEL_KEYS = ["entity_type", "ndc11", "client_id", "quarter", "manufacturer", "brand_family", "channel", "root_cause"]
AMOUNTS = ["invoiced_utilization", "expected_rebate", "actual_rebate", "disputed_rebate", "paid_rebate"]


@dataclass
class Planted:
    """Result of one injection: the three tables after it and the rows it planted."""
    invoices: DataFrame
    labels: DataFrame
    contracts: DataFrame
    planted: DataFrame


def append_labels(labels: DataFrame, new: DataFrame) -> DataFrame:
    """Union by name onto the 11-column label table; absent keys become empty strings."""
    cols = {c: F.col(c) if c in new.columns else F.lit(None) for c in LABEL_COLUMNS}
    shaped = new.select(*[cols[c].cast(labels.schema[c].dataType if c in labels.columns else "string").alias(c)
                          for c in LABEL_COLUMNS])
    out = labels.select(*LABEL_COLUMNS).unionByName(shaped)
    return out.fillna("", subset=LABEL_KEYS)


def draw(df: DataFrame, keys: list[str], count: int, seed: int, purpose: str) -> DataFrame:
    """Exactly min(count, distinct keys) keys, by repeatable hash order; adds their draw order ``_i``."""
    if count < 1:
        raise ValueError("count must be at least 1")
    distinct = df.select(*keys).distinct().withColumn("_h", key_hash(seed, purpose, *keys))
    chosen = distinct.orderBy("_h", *keys).limit(count)
    return chosen.withColumn("_i", F.row_number().over(Window.orderBy("_h", *keys)) - 1).drop("_h")


def _as_double(invoices: DataFrame) -> DataFrame:
    return invoices.withColumns({c: F.col(c).cast("double") for c in AMOUNTS if c in invoices.columns})


def _mark(invoices: DataFrame, chosen: DataFrame, keys: list[str]) -> DataFrame:
    """Adds ``_hit`` to invoice lines whose keys are in the (small) chosen set."""
    c = chosen.select(*keys).withColumn("_hit", F.lit(True))
    return (invoices.join(F.broadcast(c), keys, "left")
            .withColumn("_hit", F.coalesce(F.col("_hit"), F.lit(False))))


def inject_missing_rebate(invoices, labels, contracts, drugs=None, count: int = 5, seed: int = 42) -> Planted:
    """Zeroes actual, disputed and paid on sampled (ndc11, client_id, quarter) keys with expected > 0."""
    inv = _as_double(invoices)
    key = ["ndc11", "client_id", "invoice_quarter"]
    sums = inv.groupBy(*key).agg(F.sum("expected_rebate").alias("_e"),
                                 F.min_by("manufacturer", "invoice_id").alias("_m"))
    chosen = draw(sums.where(F.col("_e") > 0), key, count, seed, "missing_rebate").join(sums, key)
    chosen = chosen.checkpoint()
    marked = _mark(inv, chosen, key)
    zero = {c: F.when(F.col("_hit"), F.lit(0.0)).otherwise(F.col(c)) for c in ["actual_rebate", "disputed_rebate", "paid_rebate"]}
    new_inv = marked.withColumns(zero).drop("_hit")
    brands = (latest_drugs(drugs).select("ndc11", "brand_family") if drugs is not None
              else chosen.select("ndc11").withColumn("brand_family", F.lit(None).cast("string")))
    new = chosen.join(brands, "ndc11", "left").select(
        "ndc11", "client_id", F.col("invoice_quarter").alias("quarter"), F.lit("ndc_group_quarter").alias("entity_type"),
        F.lit("MISSING_REBATE").alias("anomaly_type"), F.lit(True).alias("recoverable"),
        F.col("_e").alias("estimated_impact"), F.col("_m").alias("manufacturer"),
        F.coalesce("brand_family", F.lit("")).alias("brand_family"), F.lit("").alias("channel"),
        F.lit("Manufacturer did not pay the rebate owed for this product, client and quarter").alias("root_cause"))
    return Planted(new_inv, append_labels(labels, new), contracts, new)


def inject_unmapped_ndc(invoices, labels, contracts, drugs, count: int = 3, seed: int = 42) -> Planted:
    """Adds one line with a new, unmapped NDC to sampled (manufacturer, brand, client) groups."""
    inv = _as_double(invoices)
    brands = latest_drugs(drugs).select("ndc11", "brand_family")
    lines = inv.join(brands, "ndc11")
    key = ["manufacturer", "brand_family", "client_id"]
    chosen = draw(lines, key, count, seed, "unmapped_ndc").withColumn("_g", F.struct(*key)).checkpoint()
    # joined on one struct, so that groups without a brand match themselves
    g = lines.withColumn("_g", F.struct(*key)).join(F.broadcast(chosen.select("_g")), "_g")
    med = group_quantiles(g.where(F.col("expected_rebate") > 0), ["_g"], "expected_rebate", {"_med": 0.5}).drop("n")
    first_q = g.groupBy("_g").agg(F.min_by("invoice_quarter", F.struct(
        F.coalesce(quarter_index("invoice_quarter"), F.lit(1 << 30)), "invoice_quarter")).alias("invoice_quarter"))
    top = inv.agg(F.max(F.when(F.col("ndc11").rlike(r"\A[0-9]+\z"), F.col("ndc11").cast("decimal(20,0)"))).alias("_m"),
                  F.max("invoice_id").alias("_max_id"))
    base = F.greatest(F.coalesce(F.col("_m"), F.lit(10000000000).cast("decimal(20,0)")) + 601,
                      F.lit(10000000900).cast("decimal(20,0)"))
    new = (chosen.join(first_q, "_g").join(med, "_g", "left").crossJoin(F.broadcast(top))
           .select(*key, F.lpad((base + F.col("_i")).cast("string"), 11, "0").alias("ndc11"), "invoice_quarter",
                   F.lit(1.0).alias("invoiced_utilization"), F.col("_med").alias("expected_rebate"),
                   F.lit(0.0).alias("actual_rebate"), F.col("_med").alias("estimated_impact"),
                   (F.coalesce(F.col("_max_id"), F.lit(0)) + 1 + F.col("_i")).alias("invoice_id")))
    new = new.checkpoint()
    add = new.select("invoice_id", "invoice_quarter", "manufacturer", "ndc11", "client_id",
                     F.lit(None).cast("string").alias("channel"), "invoiced_utilization",
                     F.lit(1).cast("bigint").alias("utilization_count"), F.lit(0.0).alias("gross_cost"),
                     "expected_rebate", "actual_rebate", F.lit(0.0).alias("disputed_rebate"),
                     F.lit(0.0).alias("paid_rebate"))
    new_inv = inv.unionByName(add, allowMissingColumns=True)
    lab = new.select("ndc11", "client_id", F.col("invoice_quarter").alias("quarter"), "manufacturer", "brand_family",
                     F.lit("ndc_group_quarter").alias("entity_type"), F.lit("UNMAPPED_NDC").alias("anomaly_type"),
                     F.lit(True).alias("recoverable"), "estimated_impact",
                     F.lit("Product code billed but missing from the drug master").alias("root_cause"))
    planted = new.select(*key, "ndc11", "invoice_quarter", "invoiced_utilization", "expected_rebate", "actual_rebate",
                         "estimated_impact")
    return Planted(new_inv, append_labels(labels, lab), contracts, planted)


def inject_yield_collapse(invoices, labels, contracts, pool: DataFrame, quarter: str = "2024-Q3",
                          reduction_factor: float = 0.7, count: int = 3, seed: int = 42) -> Planted:
    """In ``quarter``, sets actual = expected × (1 − factor) and paid = disputed = 0 on sampled pool pairs."""
    inv = _as_double(invoices)
    pair = ["ndc11", "client_id"]
    chosen = draw(pool, pair, count, seed, "yield_collapse").checkpoint()
    marked = _mark(inv, chosen, pair).withColumn("_hit", F.col("_hit") & (F.col("invoice_quarter") == quarter))
    hit_lines = marked.where("_hit").groupBy(*pair).agg(F.sum("expected_rebate").alias("_e"))
    new_inv = marked.withColumns({
        "actual_rebate": F.when(F.col("_hit"), F.col("expected_rebate") * (1 - reduction_factor)).otherwise(F.col("actual_rebate")),
        "paid_rebate": F.when(F.col("_hit"), F.lit(0.0)).otherwise(F.col("paid_rebate")),
        "disputed_rebate": F.when(F.col("_hit"), F.lit(0.0)).otherwise(F.col("disputed_rebate"))}).drop("_hit")
    new = hit_lines.select(*pair, F.lit(quarter).alias("quarter"), F.lit("ndc_group_quarter").alias("entity_type"),
                           F.lit("REBATE_YIELD_COLLAPSE").alias("anomaly_type"), F.lit(True).alias("recoverable"),
                           (F.col("_e") * reduction_factor).alias("estimated_impact"),
                           F.lit("Rebate yield collapsed against the contract rate").alias("root_cause"))
    new = new.checkpoint()
    return Planted(new_inv, append_labels(labels, new), contracts, new.drop("root_cause"))


def inject_channel_omission(invoices, labels, contracts, shares: DataFrame | None = None, count: int = 4,
                            seed: int = 42, default_share: float = 0.20) -> Planted:
    """Splits sampled lines into a fully paid retail part and an unpaid specialty part.

    ``shares`` holds channel_share rows (ndc11, client_id, quarter, channel, share);
    without them, or without a specialty row, the specialty share is ``default_share``.
    """
    inv = _as_double(invoices).withColumn("channel", F.coalesce(F.col("channel"), F.lit("all")))
    chosen = draw(inv.where(F.col("expected_rebate") > 0), ["invoice_id"], count, seed, "channel_omission").checkpoint()
    lines = inv.join(F.broadcast(chosen), "invoice_id")
    if shares is not None:
        spec = shares.where(F.col("channel") == "specialty").select(
            "ndc11", "client_id", F.col("quarter").alias("invoice_quarter"), F.col("share").alias("_s"))
        lines = lines.join(spec, ["ndc11", "client_id", "invoice_quarter"], "left")
    else:
        lines = lines.withColumn("_s", F.lit(None).cast("double"))
    lines = lines.withColumn("_s", F.coalesce(F.col("_s"), F.lit(default_share)))
    top = inv.agg(F.max("invoice_id").alias("_max_id"))
    retail = lines.withColumns({"channel": F.lit("retail"),
                                "invoiced_utilization": F.col("invoiced_utilization") * (1 - F.col("_s")),
                                "expected_rebate": F.col("expected_rebate") * (1 - F.col("_s")),
                                "actual_rebate": F.col("actual_rebate") * (1 - F.col("_s"))}).withColumns(
        {"paid_rebate": F.col("actual_rebate"), "disputed_rebate": F.lit(0.0), "_source": F.col("invoice_id")})
    special = lines.crossJoin(F.broadcast(top)).withColumns({
        "channel": F.lit("specialty"), "invoiced_utilization": F.col("invoiced_utilization") * F.col("_s"),
        "expected_rebate": F.col("expected_rebate") * F.col("_s"), "actual_rebate": F.lit(0.0),
        "paid_rebate": F.lit(0.0), "disputed_rebate": F.lit(0.0), "_source": F.col("invoice_id"),
        "invoice_id": F.col("_max_id") + 1 + F.col("_i")}).drop("_max_id")
    split = retail.unionByName(special).drop("_s", "_i").checkpoint()
    new_inv = inv.join(chosen.select("invoice_id"), "invoice_id", "left_anti").unionByName(split.drop("_source"))
    lab = split.where(F.col("channel") == "specialty").select(
        "ndc11", "client_id", F.col("invoice_quarter").alias("quarter"), "manufacturer", "channel",
        F.lit("ndc_channel_quarter").alias("entity_type"), F.lit("SPECIALTY_CHANNEL_OMISSION").alias("anomaly_type"),
        F.lit(True).alias("recoverable"), F.col("expected_rebate").alias("estimated_impact"),
        F.lit("Specialty-channel utilization was left unpaid").alias("root_cause"))
    planted = split.select(F.col("_source").alias("invoice_id"), "channel", "invoiced_utilization", "expected_rebate",
                           "actual_rebate", "paid_rebate", "disputed_rebate")
    return Planted(new_inv, append_labels(labels, lab), contracts, planted)


def inject_unit_error(invoices, labels, contracts, drugs, unit_divisor: float = 10.0, count: int = 2,
                      seed: int = 42) -> Planted:
    """Divides utilization, expected and actual of sampled specialty lines (all lines if too few)."""
    inv = _as_double(invoices)
    spec = latest_drugs(drugs).where(F.col("specialty_flag")).select("ndc11")
    cands = inv.where(F.col("expected_rebate") > 0).join(spec, "ndc11", "left_semi")
    if cands.limit(count).count() < count:  # at most `count` rows reach the driver
        cands = inv.where(F.col("expected_rebate") > 0)
    chosen = draw(cands, ["invoice_id"], count, seed, "unit_error").checkpoint()
    marked = _mark(inv, chosen, ["invoice_id"])
    d = float(unit_divisor)
    changed = marked.withColumns({
        "_old_e": F.col("expected_rebate"),
        "invoiced_utilization": F.when(F.col("_hit"), F.col("invoiced_utilization") / d).otherwise(F.col("invoiced_utilization")),
        "expected_rebate": F.when(F.col("_hit"), F.col("expected_rebate") / d).otherwise(F.col("expected_rebate")),
        "actual_rebate": F.when(F.col("_hit"), F.col("actual_rebate") / d).otherwise(F.col("actual_rebate"))}).withColumn(
        "paid_rebate", F.when(F.col("_hit"), F.col("actual_rebate")).otherwise(F.col("paid_rebate")))
    hits = changed.where("_hit").withColumn("estimated_impact", F.col("_old_e") - F.col("expected_rebate")).checkpoint()
    new_inv = changed.drop("_hit", "_old_e")
    lab = hits.select("ndc11", "client_id", F.col("invoice_quarter").alias("quarter"), "manufacturer",
                      F.coalesce(F.col("channel"), F.lit("")).alias("channel"),
                      F.lit("ndc_group_quarter").alias("entity_type"), F.lit("UNIT_CONVERSION_ERROR").alias("anomaly_type"),
                      F.lit(True).alias("recoverable"), "estimated_impact",
                      F.lit("Units billed in the wrong unit of measure").alias("root_cause"))
    planted = hits.select("invoice_id", "invoiced_utilization", "expected_rebate", "actual_rebate", "paid_rebate",
                          "disputed_rebate", "estimated_impact")
    return Planted(new_inv, append_labels(labels, lab), contracts, planted)


def inject_dispute_spike(invoices, labels, contracts, drugs, dispute_fraction: float = 0.5, count: int = 3,
                         seed: int = 42) -> Planted:
    """Disputes a share of actual on every line of sampled (manufacturer, brand, quarter) groups."""
    inv = _as_double(invoices)
    brands = latest_drugs(drugs).select("ndc11", "brand_family")
    lines = inv.join(brands, "ndc11", "left").withColumn("_g", F.struct("manufacturer", "brand_family", "invoice_quarter"))
    groups = lines.where(F.col("actual_rebate") > 0).select("manufacturer", "brand_family", "invoice_quarter")
    chosen = (draw(groups, ["manufacturer", "brand_family", "invoice_quarter"], count, seed, "dispute_spike")
              .select(F.struct("manufacturer", "brand_family", "invoice_quarter").alias("_g"), "_i").checkpoint())
    marked = _mark(lines, chosen, ["_g"]).withColumn("_hit", F.col("_hit") & F.col("actual_rebate").isNotNull())
    f = float(dispute_fraction)
    new_lines = marked.withColumns({
        "disputed_rebate": F.when(F.col("_hit"), F.col("actual_rebate") * f).otherwise(F.col("disputed_rebate")),
        "paid_rebate": F.when(F.col("_hit"), F.col("actual_rebate") * (1 - f)).otherwise(F.col("paid_rebate"))})
    lab = (new_lines.where("_hit").groupBy("_g").agg(F.sum(F.col("actual_rebate") * f).alias("estimated_impact"))
           .select("_g.manufacturer", "_g.brand_family", F.col("_g.invoice_quarter").alias("quarter"),
                   F.lit("DISPUTE_SPIKE").alias("anomaly_type"), "estimated_impact")).checkpoint()
    labs = lab.select("*", F.lit("manufacturer_brand_quarter").alias("entity_type"), F.lit(True).alias("recoverable"),
                      F.lit("Manufacturer disputed an unusual share of the rebate").alias("root_cause"))
    new_inv = new_lines.drop("_hit", "_g", "brand_family")
    return Planted(new_inv, append_labels(labels, labs), contracts, lab)


def inject_missing_true_up(invoices, labels, contracts, year: int = 2024, count: int = 2, seed: int = 42) -> Planted:
    """Flags sampled guarantee contracts as missing their true-up for ``year``; invoices are unchanged."""
    cands = contracts.where((F.col("rebate_basis") == "PMPM_GUARANTEE") & (F.col("minimum_guarantee") > 0))
    chosen = draw(cands, ["contract_id"], count, seed, "missing_true_up").checkpoint()
    flagged = (contracts.join(F.broadcast(chosen.select("contract_id", F.lit(True).alias("missing_guarantee_true_up"))),
                              "contract_id", "left")
               .withColumn("missing_guarantee_true_up", F.coalesce("missing_guarantee_true_up", F.lit(False))))
    ch = contracts.join(F.broadcast(chosen.select("contract_id")), "contract_id")
    lines = invoices.where(is_quarter_label("invoice_quarter") & F.col("invoice_quarter").startswith(str(year)))
    a = lines.groupBy("manufacturer", "client_id").agg(F.sum(F.coalesce(F.col("actual_rebate").cast("double"), F.lit(0.0))).alias("_a"))
    j = ch.join(a, ["manufacturer", "client_id"], "left").withColumn("_a", F.coalesce("_a", F.lit(0.0)))
    annual = F.col("minimum_guarantee") * 12.0
    impact = F.when(annual - F.col("_a") > 0, annual - F.col("_a")).otherwise(0.3 * annual)
    new = j.select("contract_id", "manufacturer", "brand_family", "client_id", F.lit(f"{year}-Q4").alias("quarter"),
                   F.lit("").alias("ndc11"), F.lit("contract").alias("entity_type"),
                   F.lit("GUARANTEE_TRUE_UP_MISSING").alias("anomaly_type"), impact.alias("estimated_impact")).checkpoint()
    lab = new.select("*", F.lit(True).alias("recoverable"),
                     F.lit("Guarantee true-up not paid for the contract year").alias("root_cause"))
    return Planted(invoices, append_labels(labels, lab), flagged, new)
