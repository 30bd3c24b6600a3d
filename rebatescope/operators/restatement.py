"""What billed quarters were worth when they were billed, and what they are worth now.

Claims keep changing after a quarter's invoice cutoff: late ones arrive, others are
reversed or adjusted. Both views net the same claims, once with only those
paid by the cutoff.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebatescope.functions.keys import client_key
from rebatescope.functions.quarters import is_quarter_label, quarter_of
from rebatescope.operators.claims import claim_roots, first_arrival
from rebatescope.operators.pricing import price_claim_values
from rebatescope.sources.workspace import store

#: The view in which every claim counts, beside the views named after quarters.
NOW = "now"


def quarter_cutoffs(invoices: DataFrame) -> DataFrame:
    """``quarter, cutoff``: the earliest cutoff date of each quarter's invoice lines."""
    return (invoices.where(is_quarter_label("invoice_quarter"))
                    .groupBy(F.col("invoice_quarter").alias("quarter")).agg(F.min("cutoff_date").alias("cutoff")))


def _parents(claims: DataFrame, scope: list[str]) -> DataFrame:
    """``claim_id, parent`` for claims that replace another one present in their scope."""
    present = claims.select(*scope, F.col("claim_id").alias("parent"))
    replacing = claims.where(F.col("claim_status").isin("reversed", "adjusted") & (F.col("original_claim_id") != F.col("claim_id")))
    return replacing.withColumn("parent", F.col("original_claim_id")).join(present, [*scope, "parent"]).select(*scope, "claim_id", "parent")


def _families(claims: DataFrame) -> DataFrame:
    """``claim_id, family`` of the claims that replace others or are replaced."""
    roots = store(claim_roots(_parents(claims, [])), "claim_families")
    return roots.select("claim_id", F.col("root").alias("family")).union(roots.select("root", "root")).distinct()


def _netted_views(linked: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """The deciding versions of linked claims as of every cutoff that can matter to them, and now.

    A family can only matter to the quarters in which its claims were filled. Each view is a copy of the family
    without the claims that were paid later; the copies are netted together, under ids that carry their view.
    """
    views = (linked.select("family", "quarter").distinct().join(cutoffs, "quarter").select("family", F.col("quarter").alias("view"), "cutoff")
             .unionByName(linked.select("family", F.lit(NOW).alias("view"), F.lit(None).cast("date").alias("cutoff")).distinct()))
    seen = linked.join(views, "family").where(F.col("cutoff").isNull() | (F.col("paid_date") <= F.col("cutoff")))
    seen = store(seen.drop("cutoff"), "claim_views")
    tagged = _parents(seen, ["view"]).select(F.concat_ws("|", "view", "claim_id").alias("claim_id"), F.concat_ws("|", "view", "parent").alias("parent"))
    key = F.concat_ws("|", "view", "claim_id")
    rooted = seen.withColumn("_key", key).join(claim_roots(tagged).withColumnRenamed("claim_id", "_key"), "_key", "left")
    latest = F.max_by(F.struct(*linked.columns), F.struct("paid_date", "arrival_ts", "claim_id")).alias("v")
    return rooted.groupBy("view", F.coalesce("root", "_key").alias("root")).agg(latest).select("view", "v.*")


def restate_quarters(claims: DataFrame, drugs: DataFrame, contracts: DataFrame, invoices: DataFrame) -> DataFrame:
    """Claims, units and rebate per product, client and billed quarter: at the invoice cutoff and now.

    Claims are netted as in ``net_claims``; at a cutoff, later paid ones count as absent. Most claims neither
    replace another nor are replaced: they need no netting, only their paid date. ``restated`` tells
    that the two sides rest on different claims.
    """
    cutoffs = F.broadcast(quarter_cutoffs(invoices))  # one row per quarter
    c = first_arrival(claims).select("claim_id", "original_claim_id", "claim_status", "ndc11", client_key("group_id").alias("client_id"), "fill_date",
                                     "paid_date", "arrival_ts", "days_supply", "quantity", "gross_drug_cost", quarter_of("fill_date").alias("quarter"))
    c = store(c, "first_arrivals")
    families = store(_families(c), "claim_families")
    single = (c.join(families, "claim_id", "left_anti").join(cutoffs, "quarter")
               .withColumns({"at_cutoff": F.col("paid_date") <= F.col("cutoff"), "now": F.lit(True)}).drop("cutoff"))
    views = _netted_views(c.join(families, "claim_id"), cutoffs).drop("family")
    sides = views.where((F.col("view") == NOW) | (F.col("view") == F.col("quarter"))).join(cutoffs.select("quarter"), "quarter")
    linked = sides.groupBy(*c.columns).agg(F.max(F.col("view") != NOW).alias("at_cutoff"), F.max(F.col("view") == NOW).alias("now"))
    kept = single.unionByName(linked).where(F.col("claim_status").isin("paid", "adjusted") & F.col("ndc11").isNotNull())
    priced = price_claim_values(kept, drugs, contracts)

    def side(flag: str, value: str) -> F.Column:
        return F.sum(F.when(F.col(flag), F.col(value)).otherwise(0))
    rebate = priced.withColumn("expected_rebate", F.coalesce("expected_rebate", F.lit(0).cast("decimal(18,2)")))
    money = "decimal(18,2)"
    out = rebate.groupBy("ndc11", "client_id", "quarter").agg(
        F.count_if("at_cutoff").alias("claims_at_cutoff"), F.count_if("now").alias("claims_now"),
        side("at_cutoff", "quantity").cast("double").alias("units_at_cutoff"), side("now", "quantity").cast("double").alias("units_now"),
        side("at_cutoff", "expected_rebate").cast(money).alias("rebate_at_cutoff"), side("now", "expected_rebate").cast(money).alias("rebate_now"),
        F.max(F.col("at_cutoff") != F.col("now")).alias("restated"))
    return out.select("ndc11", "client_id", "quarter", "claims_at_cutoff", "claims_now", "units_at_cutoff", "units_now", "rebate_at_cutoff", "rebate_now",
                      (F.col("rebate_now") - F.col("rebate_at_cutoff")).cast(money).alias("adjustment"), "restated")
