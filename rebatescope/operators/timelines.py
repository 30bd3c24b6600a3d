"""Dated records as timelines: which one of them counts on which day.

Drug versions, formulary rows, contracts and enrolments overlap, nest and leave gaps.
A timeline cuts the days at every start and end and names one winning record for
each stretch in between. The stretches of a key never overlap, so a claim
meets at most one of them and needs no sorting out afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rebatescope.functions.keys import brand_key
from rebatescope.operators.common import in_force
from rebatescope.sources.workspace import store

CONTRACT_TERMS = ["contract_id", "contract_seq", "rebate_basis", "rebate_rate", "minimum_guarantee", "channel_exclusions",
                  "lob_exclusions", "requires_preferred", "nonpreferred_rate", "effective_date_start", "effective_date_end"]


def timeline(records: DataFrame, keys: list[str], order: list[str | Column], payload: list[str],
             start: str = "effective_date_start", end: str = "effective_date_end", every: bool = False) -> DataFrame:
    """``keys, valid_from, valid_to, record, matches``: stretches of days with the same records in force.

    ``record`` holds the payload of the record that is smallest by ``order`` and ``matches`` counts the
    different ones. Both dates are included and a null ``valid_to`` is open. A record without a start,
    or that ends before it starts, is never in force. With ``every``, ``record`` is the list of all records
    in force instead; use it for keys that have few.
    """
    order = [F.col(o) if isinstance(o, str) else o for o in order]
    spans = (records.where(F.col(start).isNotNull() & (F.col(end).isNull() | (F.col(end) >= F.col(start))))
                    .select(*keys, F.col(start).alias("_start"), F.col(end).alias("_end"), F.struct(*order).alias("_order"),
                            F.struct(*payload).alias("record")).distinct())
    days = spans.select(*keys, F.explode(F.array("_start", F.date_add("_end", 1))).alias("valid_from")).where("valid_from is not null").distinct()
    following = F.lead("valid_from").over(Window.partitionBy(*keys).orderBy("valid_from"))
    stretches = days.withColumn("valid_to", F.date_sub(following, 1))
    # Stored, a timeline has a known size, by which Spark decides whether to broadcast it.
    found = (stretches.join(spans, keys).where(in_force("_start", "_end", "valid_from"))
                      .groupBy(*keys, "valid_from", "valid_to")
                     .agg((F.collect_set("record") if every else F.min_by("record", "_order")).alias("record"), F.count(F.lit(1)).cast("int").alias("matches")))
    return store(found, "timeline")


def _latest_first(column: str) -> Column:
    return F.negative(F.unix_date(column))


def _is_timeline(records: DataFrame) -> bool:
    """Whether the records are a timeline already, built once for several uses."""
    return {"valid_from", "valid_to", "record", "matches"} <= set(records.columns)


def drug_timeline(drugs: DataFrame) -> DataFrame:
    """Per product code: the drug version that counts, the one that started last. A finished timeline is returned as it is."""
    if _is_timeline(drugs):
        return drugs
    payload = [c for c in drugs.columns if c != "ndc11"]
    return timeline(drugs, ["ndc11"], [_latest_first("effective_date_start")], payload)


def formulary_timeline(formulary: DataFrame) -> DataFrame:
    """Per client and product code: the formulary row that started last, and of these the lowest tier.

    A finished timeline is returned as it is.
    """
    if _is_timeline(formulary):
        return formulary
    return timeline(formulary, ["client_id", "ndc11"], [_latest_first("effective_date_start"), "tier"],
                    ["tier", "preferred_flag", "effective_date_start", "effective_date_end"])


def agreement_timeline(contracts: DataFrame) -> DataFrame:
    """Per brand (as ``brand``: trimmed, lower-cased) and client: the contract with the lowest sequence, then id.

    A finished timeline is returned as it is.
    """
    if _is_timeline(contracts):
        return contracts
    return timeline(contracts.withColumn("brand", brand_key("brand_family")), ["brand", "client_id"], ["contract_seq", "contract_id"],
                    CONTRACT_TERMS)


def attach(rows: DataFrame, stretches: DataFrame, keys: dict[str, str | Column], on: str, record: str, matches: str | None = None,
           how: str = "left") -> DataFrame:
    """Adds the record in force on the day ``on`` as struct ``record``; ``keys`` maps the timeline's keys to those of the rows."""
    side = stretches.select(*[F.col(k).alias(f"_{record}_{k}") for k in keys], F.col("valid_from").alias("_from"), F.col("valid_to").alias("_to"),
                            F.col("record").alias(record), F.col("matches").alias(matches or "_matches"))
    same = in_force("_from", "_to", on)
    for k, own in keys.items():
        same &= F.col(f"_{record}_{k}") == (F.col(own) if isinstance(own, str) else own)
    extra = [f"_{record}_{k}" for k in keys] + ["_from", "_to"] + ([] if matches else ["_matches"])
    return rows.join(side, same, how).drop(*extra)


def contract_history(contracts: DataFrame) -> DataFrame:
    """One dated history per brand and client: which contract applies when, with the gaps and rate changes between.

    Neighbouring stretches with the same contract are one row. ``overlapped`` tells that another agreement was
    in force on some of its days, ``gap_days`` how many days before it had none, and ``rate_change`` the relative
    change from the row before, if the basis is the same.
    """
    group = ["brand_family", "client_id"]
    own = Window.partitionBy(*group).orderBy("valid_from")
    s = agreement_timeline(contracts).select(F.col("brand").alias("brand_family"), "client_id", "valid_from", "valid_to", "record.*", "matches")
    goes_on = (F.lag("contract_id").over(own) == F.col("contract_id")) & (F.lag("valid_to").over(own) == F.date_sub("valid_from", 1))
    s = s.withColumn("_new", F.when(goes_on, 0).otherwise(1)).withColumn("_part", F.sum("_new").over(own))
    s = s.groupBy(*group, "_part").agg(
        F.min("valid_from").alias("valid_from"), F.max_by("valid_to", "valid_from").alias("valid_to"), F.first("contract_id").alias("contract_id"),
        F.first("rebate_basis").alias("rebate_basis"), F.first("rebate_rate").alias("rebate_rate"), F.max(F.col("matches") > 1).alias("overlapped"))
    before = F.lag("rebate_rate").over(own)
    change = F.when(F.lag("rebate_basis").over(own) == F.col("rebate_basis"), F.try_divide("rebate_rate", before) - 1)
    return s.select(*group, "valid_from", "valid_to", "contract_id", "rebate_basis", "rebate_rate", "overlapped",
                    (F.datediff("valid_from", F.lag("valid_to").over(own)) - 1).alias("gap_days"), change.alias("rate_change"))
