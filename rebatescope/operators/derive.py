"""Table-driven test data: grow the volumes of real tables into claim-level load-test data,
and derive drug, formulary and contract tables with the project's distributions.

All draws are key hashes (see ``functions.hashing``), so the same seed gives
the same rows whatever the partitioning. Large expansions are chunked so that
no single input row explodes into millions of rows inside one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rebatescope.functions.hashing import key_uniform
from rebatescope.functions.keys import client_key, is_ndc11
from rebatescope.operators.claims import first_arrival
from rebatescope.operators.reference import latest_drugs
from rebatescope.operators.stats import running_totals

CHUNK = 10_000


def _pick(u: Column, choices: list[tuple[object, float]]) -> Column:
    """Categorical draw from a uniform ``u`` with (value, probability) choices."""
    expr, acc = None, 0.0
    for value, p in choices[:-1]:
        acc += p
        expr = F.when(u < acc, F.lit(value)) if expr is None else expr.when(u < acc, F.lit(value))
    return expr.otherwise(F.lit(choices[-1][0]))


def _padded(number: Column, width: int) -> Column:
    """The number with leading zeros up to ``width``; longer numbers stay whole."""
    text = number.cast("string")
    return F.when(F.length(text) < width, F.lpad(text, width, "0")).otherwise(text)


def _gamma2(u1: Column, u2: Column, theta: Column | float) -> Column:
    """Gamma(2, θ) as −θ·ln(u₁u₂)."""
    t = theta if isinstance(theta, Column) else F.lit(float(theta))
    return -t * F.log(u1 * u2)


# Days-supply mix per channel over (30, 60, 84, 90) days.
DAYS_SUPPLY = {"retail": [0.65, 0.05, 0.10, 0.20], "mail": [0.20, 0.05, 0.20, 0.55], "specialty": [0.75, 0.10, 0.05, 0.10]}
PLAN_PAID_SCALE = {"retail": 25.0, "mail": 60.0, "specialty": 800.0}


def claim_volumes_by_ndc(claims: DataFrame) -> DataFrame:
    """Claim count per valid 11-digit NDC (one row per claim id)."""
    return first_arrival(claims).where(is_ndc11("ndc11")).groupBy("ndc11").agg(F.count(F.lit(1)).alias("claim_count"))


def expand_claims(volumes: DataFrame, seed: int = 42, start: str = "2024-01-01", days: int = 731,
                  expensive_share: float = 0.15) -> DataFrame:
    """Exactly ``claim_count`` claims per NDC with the project's channel, supply, quantity, cost and status mix."""
    ranked = running_totals(volumes, ["ndc11"], ["claim_count"])
    n_ndc = volumes.agg(F.count(F.lit(1)).alias("_nn"))
    v = ranked.crossJoin(F.broadcast(n_ndc)).select(
        "ndc11", "claim_count", (F.col("_cum_claim_count") - F.col("claim_count")).alias("_off"),
        ((F.col("_rank") - 1) < F.lit(expensive_share) * F.col("_nn")).alias("_expensive"))
    chunks = v.select("*", F.explode(F.sequence(F.lit(0), F.floor((F.col("claim_count") - 1) / CHUNK).cast("int"))).alias("_chunk"))
    chunks = chunks.repartition(int(volumes.sparkSession.conf.get("spark.sql.shuffle.partitions")), "ndc11", "_chunk")
    lo = F.col("_chunk") * CHUNK
    hi = F.least(F.col("claim_count"), lo + CHUNK) - 1
    rows = chunks.select("ndc11", "_off", "_expensive", F.explode(F.sequence(lo, hi)).alias("_j"))
    rows = rows.withColumn("claim_id", F.concat(F.lit("C"), _padded(F.col("_off") + F.col("_j") + 1, 9)))

    def u(tag: str) -> Column:
        return key_uniform(seed, tag, "claim_id")
    channel = _pick(u("channel"), [("retail", 0.70), ("mail", 0.20), ("specialty", 0.10)])
    rows = rows.withColumn("channel", channel)
    supply = F.lit(None).cast("int")
    for ch, probs in DAYS_SUPPLY.items():
        supply = F.when(F.col("channel") == ch, _pick(u("days"), list(zip([30, 60, 84, 90], probs)))).otherwise(supply)
    theta = F.lit(PLAN_PAID_SCALE["retail"])
    for ch, th in PLAN_PAID_SCALE.items():
        theta = F.when(F.col("channel") == ch, F.lit(th)).otherwise(theta)
    theta = theta * F.when(F.col("_expensive"), F.lit(8.0)).otherwise(F.lit(1.0))
    plan = F.round(_gamma2(u("paid1"), u("paid2"), theta), 2)
    rows = rows.withColumns({
        "member_id": F.concat(F.lit("M"), F.lpad(F.floor(u("member") * 100000).cast("string"), 7, "0")),
        "group_id": F.concat(F.lit("G"), F.lpad(F.floor(u("group") * 50).cast("string"), 3, "0")),
        "fill_date": F.date_add(F.lit(start).cast("date"), F.floor(u("fill") * days).cast("int")),
        "days_supply": supply.cast("int"),
        "quantity": F.round(F.greatest(F.lit(1.0), _gamma2(u("qty1"), u("qty2"), 15.0)), 4),
        "plan_paid": plan,
        "claim_status": _pick(u("status"), [("paid", 0.92), ("reversed", 0.02), ("adjusted", 0.03), ("pending", 0.03)]),
    })
    rows = rows.withColumn("gross_drug_cost", F.round(F.col("plan_paid") * (1 + 0.5 * u("gross")), 2))
    return rows.select("claim_id", "member_id", "group_id", "ndc11", "fill_date", "days_supply", "quantity", "channel",
                       "plan_paid", "gross_drug_cost", "claim_status")


# Twenty therapeutic classes (8-digit codes with leading zeros); the first four are injectable.
CLASS_CODES = [f"{(i + 1) * 4:02d}{(i * 37) % 100:02d}0000" for i in range(20)]
INJECTABLE = set(CLASS_CODES[:4])
# Twenty manufacturer names built from a rule.
MANUFACTURERS = [f"{a} {b}" for a, b in zip(
    ["Alder", "Birch", "Cedar", "Dogwood", "Elm", "Fir", "Ginkgo", "Hazel", "Ironwood", "Juniper",
     "Kapok", "Linden", "Maple", "Nutmeg", "Oak", "Pine", "Quince", "Rowan", "Spruce", "Tamarind"],
    ["Pharma", "Labs", "Biologics", "Health", "Therapeutics"] * 4)]


def derive_drugs(claims: DataFrame, seed: int = 42) -> DataFrame:
    """A drug master for the claimed valid NDCs: five consecutive NDCs per brand, attributes drawn."""
    ndcs = claims.where(is_ndc11("ndc11")).select("ndc11").distinct()
    r = running_totals(ndcs, ["ndc11"], []).withColumn("_r", F.col("_rank") - 1)
    brand_no = F.floor(F.col("_r") / 5).cast("bigint")

    def u(tag: str, *keys) -> Column:
        return key_uniform(seed, tag, *(keys or ("ndc11",)))
    cls = F.element_at(F.array(*[F.lit(c) for c in CLASS_CODES]), (F.floor(u("class") * 20) + 1).cast("int"))
    manu = F.element_at(F.array(*[F.lit(m) for m in MANUFACTURERS]), (F.floor(u("manufacturer") * 20) + 1).cast("int"))
    inj = cls.isin(*INJECTABLE)
    d = r.select("ndc11", brand_no.alias("_b"), cls.alias("gpi_class"), manu.alias("manufacturer"))
    inj = F.col("gpi_class").isin(*INJECTABLE)
    start = F.date_add(F.lit("2023-01-01").cast("date"), F.floor(u("start") * 900).cast("int"))
    return d.select(
        "ndc11", F.concat(F.lit("Brand"), _padded(F.col("_b"), 5)).alias("brand_family"),
        "manufacturer", "gpi_class", (inj | (u("specialty") < 0.15)).alias("specialty_flag"),
        F.when(inj, _pick(u("package"), [(1.0, 1 / 3), (10.0, 1 / 3), (100.0, 1 / 3)]))
         .otherwise(_pick(u("package"), [(30.0, 1 / 3), (60.0, 1 / 3), (90.0, 1 / 3)])).alias("package_size"),
        start.alias("effective_date_start"),
        F.least(F.date_add(start, 1 + F.floor(u("end") * 500).cast("int")), F.lit("2026-12-31").cast("date")).alias("effective_date_end"),
        F.date_add(F.lit("2020-01-01").cast("date"), F.floor(u("launch") * 1461).cast("int")).alias("launch_date"))


def derive_formulary(claims: DataFrame, drugs: DataFrame, seed: int = 42, coverage: float = 0.7) -> DataFrame:
    """Exactly ⌊coverage·n⌋ of the claimed (client, NDC) pairs with tiers and restriction flags."""
    pairs = (claims.where(is_ndc11("ndc11")).select(client_key("group_id").alias("client_id"), "ndc11").distinct()
             .withColumn("_h", key_uniform(seed, "formulary_pick", "client_id", "ndc11")))
    n = pairs.agg(F.count(F.lit(1)).alias("_n"))
    ranked = running_totals(pairs, ["_h", "client_id", "ndc11"], []).crossJoin(F.broadcast(n))
    kept = ranked.where(F.col("_rank") <= F.floor(F.lit(coverage) * F.col("_n")))
    brands = latest_drugs(drugs).select("ndc11", "brand_family")
    kept = kept.join(brands, "ndc11", "left")

    def u(tag: str) -> Column:
        return key_uniform(seed, tag, "client_id", "ndc11")
    tier = _pick(u("tier"), [(1, 0.10), (2, 0.20), (3, 0.35), (4, 0.20), (5, 0.10), (6, 0.05)])
    kept = kept.withColumn("tier", tier.cast("int"))
    p = F.when(F.col("tier") <= 2, 0.10).when(F.col("tier") == 3, 0.15).otherwise(0.25)
    return kept.select("client_id", "ndc11", F.coalesce("brand_family", F.lit("Unknown")).alias("brand_family"), "tier",
                       (F.col("tier") <= 2).alias("preferred_flag"), (u("pa") < p).alias("pa_required"),
                       (u("st") < p).alias("st_required"), (u("ql") < p).alias("ql_required"),
                       F.lit("2024-01-01").cast("date").alias("effective_date_start"),
                       F.lit("2025-12-31").cast("date").alias("effective_date_end"))


BASIS_MIX = [("PER_30_DAY_SCRIPT", 0.40), ("PERCENT_GROSS_COST", 0.30), ("PER_UNIT", 0.20), ("PMPM_GUARANTEE", 0.10)]
LOBS = ["Medicaid", "Medicare", "Commercial", "Exchange"]
CHANNELS = ["retail", "mail", "specialty"]


def derive_contracts(drugs: DataFrame, claims: DataFrame, seed: int = 42) -> DataFrame:
    """One to three agreements per (manufacturer, brand), each covering 10–30 distinct clients.

    Clients are numbered once; an agreement takes a block of consecutive client
    numbers from a random start (modulo the client count), which keeps every
    agreement's clients distinct without pairing agreements with all clients.
    """
    clients = claims.select(client_key("group_id").alias("client_id")).where(F.col("client_id").isNotNull()).distinct()
    cl = running_totals(clients, ["client_id"], []).select("client_id", (F.col("_rank") - 1).alias("_ci"))
    n_cl = clients.agg(F.count(F.lit(1)).alias("_nc"))
    brands = drugs.select("manufacturer", "brand_family").where(F.col("brand_family").isNotNull()).distinct()
    b = brands.withColumn("_na", (F.floor(key_uniform(seed, "agreements", "manufacturer", "brand_family") * 3) + 1).cast("int"))
    ag = b.select("manufacturer", "brand_family", F.explode(F.sequence(F.lit(1), F.col("_na"))).alias("_a"))

    def u(tag: str) -> Column:
        return key_uniform(seed, tag, "manufacturer", "brand_family", "_a")
    ag = ag.crossJoin(F.broadcast(n_cl)).withColumns({
        "_m": F.least(F.col("_nc"), (F.floor(u("clients") * 21) + 10).cast("int")),
        "_start": F.floor(u("client_start") * F.col("_nc")).cast("bigint"),
        "rebate_basis": _pick(u("basis"), BASIS_MIX)})
    rate = (F.when(F.col("rebate_basis") == "PER_30_DAY_SCRIPT", 0.5 + 4.5 * u("rate"))
             .when(F.col("rebate_basis") == "PERCENT_GROSS_COST", 0.05 + 0.15 * u("rate"))
             .when(F.col("rebate_basis") == "PER_UNIT", 0.10 + 0.90 * u("rate")).otherwise(0.0))
    ag = ag.withColumns({
        "rebate_rate": F.round(rate, 6),
        "minimum_guarantee": F.when(F.col("rebate_basis") == "PMPM_GUARANTEE", F.round(10000 + 90000 * u("guarantee"), 2)),
        "channel_exclusions": F.when(u("chan_ex") < 0.30, F.array(F.element_at(
            F.array(*[F.lit(c) for c in CHANNELS]), (F.floor(u("chan_pick") * 3) + 1).cast("int")))).otherwise(
            F.array().cast("array<string>")),
        "lob_exclusions": F.when(u("lob_ex") < 0.25, F.array(F.element_at(
            F.array(*[F.lit(c) for c in LOBS]), (F.floor(u("lob_pick") * 4) + 1).cast("int")))).otherwise(
            F.array().cast("array<string>"))})
    rows = ag.select("*", F.explode(F.sequence(F.lit(0), F.col("_m") - 1)).alias("_j"))
    rows = rows.withColumn("_ci", F.pmod(F.col("_start") + F.col("_j"), F.col("_nc")))
    rows = rows.join(cl, "_ci")
    seq = F.row_number().over(Window.partitionBy("manufacturer", "brand_family", "client_id").orderBy("_a"))
    rows = rows.withColumn("contract_seq", seq.cast("int"))
    ids = running_totals(rows, ["manufacturer", "brand_family", "_a", "client_id"], [])
    return ids.select(F.col("_rank").cast("bigint").alias("contract_id"), "contract_seq", "manufacturer", "brand_family",
                      "client_id", F.lit("2024-01-01").cast("date").alias("effective_date_start"),
                      F.lit("2025-12-31").cast("date").alias("effective_date_end"), "rebate_basis", "rebate_rate",
                      "minimum_guarantee", "channel_exclusions", "lob_exclusions")
