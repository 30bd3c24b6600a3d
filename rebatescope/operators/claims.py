"""Claim-feed operators: de-duplication, keys, netting and channel mix."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rebatescope.functions.keys import channel_key, client_key
from rebatescope.functions.quarters import quarter_of
from rebatescope.sources.workspace import stage


def first_arrival(claims: DataFrame) -> DataFrame:
    """One row per ``claim_id``: the row that arrived first.

    Rows equal in claim_id and arrival time are copies, so ties are harmless.
    Written as ``row_number() = 1`` so Spark limits each claim's rows before
    the shuffle (window group limit) and sorts the feed only once.
    """
    w = Window.partitionBy("claim_id").orderBy("arrival_ts")
    return claims.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def with_claim_keys(claims: DataFrame) -> DataFrame:
    """Adds ``client_id`` (group id trimmed, upper-cased) and the fill ``quarter``."""
    return claims.withColumns({"client_id": client_key("group_id"),
                               "quarter": quarter_of("fill_date")})


def with_original(rows: DataFrame, claims: DataFrame, name: str) -> DataFrame:
    """Adds the id of each row's original claim as ``name``, or null if it names none or one that is not in ``claims``.

    Most claims have no original. They are dealt out by their own id, as rows without a key would all meet in one task.
    """
    ids = claims.select(F.col("claim_id").alias(name)).distinct()
    original = F.col("original_claim_id")
    return rows.join(ids, (F.coalesce(original, "claim_id") == F.col(name)) & original.isNotNull(), "left")


def channel_share(claims: DataFrame) -> DataFrame:
    """Each channel's share of claimed quantity within (ndc11, client_id, quarter)."""
    c = (with_claim_keys(first_arrival(claims))
         .filter(F.col("ndc11").isNotNull() & F.col("channel").isNotNull())
         .withColumn("channel", channel_key("channel")))
    per = c.groupBy("ndc11", "client_id", "quarter", "channel").agg(F.sum("quantity").alias("quantity"))
    w = Window.partitionBy("ndc11", "client_id", "quarter")
    total = F.sum("quantity").over(w)
    return per.withColumn("share", F.try_divide(F.col("quantity"), F.nullif(total, F.lit(0.0))))


def claim_roots(links: DataFrame) -> DataFrame:
    """``claim_id, root`` for claims that replace another: the claim at the end of their chain of ``parent`` links.

    Every round doubles the length of the paths followed, so a chain of n
    links takes log2(n) rounds over the linked claims only. Claims that
    replace each other in a loop, and those that lead there, belong to the
    loop's smallest claim id.
    """
    paths = stage(links.select("claim_id", F.col("parent").alias("at"), F.col("parent").alias("least")))
    links_left, length = paths.count(), 1
    while True:
        ahead = paths.select(F.col("claim_id").alias("at"), F.col("at").alias("next"), F.col("least").alias("next_least"))
        step = paths.join(ahead, "at", "left")
        if length > links_left or step.where(F.col("next").isNotNull()).limit(1).count() == 0:
            # whoever can still walk on is in a loop, and has passed all of it
            return step.select("claim_id", F.coalesce("next_least", "at").alias("root"))
        paths = stage(step.select("claim_id", F.coalesce("next", "at").alias("at"), F.least("least", "next_least").alias("least")))
        length *= 2


def net_claims(claims: DataFrame) -> DataFrame:
    """Nets reversals and adjustments so each original claim appears once, in its latest state.

    A reversed or adjusted row belongs to the claim its ``original_claim_id``
    names, followed to the root through chains; a null or unknown original
    makes the row its own root; a loop belongs to its smallest claim id. The root's latest version (paid date, then
    arrival, then claim id) decides: reversed or pending drops the root,
    paid or adjusted keeps it with that version's values.
    """
    c = first_arrival(claims)
    # parent: the original claim when it names a claim present in the feed
    edges = (with_original(c.select("claim_id", "original_claim_id", "claim_status"), claims, "_id")
              .select("claim_id",
                      F.when(F.col("claim_status").isin("reversed", "adjusted") & F.col("_id").isNotNull()
                             & (F.col("original_claim_id") != F.col("claim_id")),
                             F.col("original_claim_id")).alias("parent")))
    roots = edges.join(claim_roots(edges.where(F.col("parent").isNotNull())), "claim_id", "left").select(
        "claim_id", F.coalesce("root", "claim_id").alias("root"))
    rooted = c.join(roots, "claim_id")
    latest = (rooted.groupBy("root")
              .agg(F.count(F.lit(1)).cast("int").alias("versions"),
                   F.max_by(F.struct("claim_id", "fill_date", "ndc11", "group_id", "days_supply", "quantity",
                                     "plan_paid", "gross_drug_cost", "claim_status"),
                            F.struct("paid_date", "arrival_ts", "claim_id")).alias("v")))
    return (latest.filter(F.col("v.claim_status").isin("paid", "adjusted"))
            .select(F.col("root").alias("claim_id"), F.col("v.claim_id").alias("version_claim_id"),
                    "versions", "v.fill_date", "v.ndc11", "v.group_id", "v.days_supply", "v.quantity",
                    "v.plan_paid", "v.gross_drug_cost", "v.claim_status"))
