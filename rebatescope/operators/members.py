"""Member-level operators: eligibility months, per-member-month metrics and member tokens."""

from __future__ import annotations

import hashlib
import hmac

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebatescope.functions.keys import client_key
from rebatescope.functions.money import safe_div
from rebatescope.functions.quarters import quarter_of
from rebatescope.operators.claims import first_arrival


def member_months(enrollment: DataFrame, first_month: str = "2023-01-01", last_month: str = "2025-12-01") -> DataFrame:
    """Distinct (member, client, month) covered by any valid eligibility span, within the month range.

    Spans ending before they start are ignored; an open end runs to the range end;
    overlapping and repeated spans count once.
    """
    lo, hi = F.lit(first_month).cast("date"), F.lit(last_month).cast("date")
    spans = enrollment.where(F.col("start_date").isNotNull()
                             & (F.col("end_date").isNull() | (F.col("end_date") >= F.col("start_date"))))
    start = F.greatest(F.trunc("start_date", "month"), lo)
    end = F.least(F.trunc(F.coalesce(F.col("end_date"), hi), "month"), hi)
    months = F.when(start <= end, F.sequence(start, end, F.expr("INTERVAL 1 MONTH"))).otherwise(F.array())
    return spans.select("member_id", "client_id", F.explode(months).alias("month")).distinct()


def pmpm_metrics(enrollment: DataFrame, claims: DataFrame, invoices: DataFrame) -> DataFrame:
    """Member months, rebate and net drug cost per member month, by client and quarter."""
    mm = member_months(enrollment).groupBy("client_id", quarter_of("month").alias("quarter")).agg(
        F.count(F.lit(1)).alias("member_months"))
    reb = invoices.groupBy("client_id", F.col("invoice_quarter").alias("quarter")).agg(
        F.sum(F.coalesce(F.col("actual_rebate"), F.lit(0.0))).alias("rebate"))
    paid = (first_arrival(claims).where(F.col("claim_status") == "paid")
            .groupBy(client_key("group_id").alias("client_id"), quarter_of("fill_date").alias("quarter"))
            .agg(F.sum("plan_paid").alias("plan_paid")))
    j = (mm.where(F.col("member_months") > 0).join(reb, ["client_id", "quarter"], "left")
         .join(paid, ["client_id", "quarter"], "left")
         .withColumns({"rebate": F.coalesce("rebate", F.lit(0.0)), "plan_paid": F.coalesce("plan_paid", F.lit(0.0))}))
    net = F.col("plan_paid") - F.col("rebate")
    return j.select("client_id", "quarter", F.col("member_months").cast("bigint"), "rebate", "plan_paid",
                    net.alias("net_cost"), safe_div(F.col("rebate"), F.col("member_months")).alias("rebate_pmpm"),
                    safe_div(net, F.col("member_months")).alias("net_cost_pmpm"))


def reference_token(secret: str, member_id: str) -> str:
    """The token of one member id: its HMAC-SHA256 under the secret, as 64 hex characters."""
    return hmac.new(secret.encode("utf-8"), member_id.encode("utf-8"), hashlib.sha256).hexdigest()


def _padded_keys(secret: str) -> tuple[bytes, bytes]:
    """The two 64-byte keys that HMAC derives from a secret."""
    key = secret.encode("utf-8")
    key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    return bytes(b ^ 0x36 for b in key), bytes(b ^ 0x5C for b in key)


def tokenize_members(claims: DataFrame, secret: str) -> tuple[DataFrame, DataFrame]:
    """(tokenized claims, lookup): member ids replaced by keyed tokens, and the lookup to map back.

    Tokens are :func:`reference_token`, worked out with built-in functions. The keys are the data of a one-row
    table, so that neither query plans nor event logs show them.
    """
    keys = F.broadcast(claims.sparkSession.createDataFrame([_padded_keys(secret)], "_inner binary, _outer binary"))
    inner = F.unhex(F.sha2(F.concat("_inner", F.encode("member_id", "utf-8")), 256))
    token = F.sha2(F.concat("_outer", inner), 256)
    lookup = (claims.select("member_id").where(F.col("member_id").isNotNull()).distinct().crossJoin(keys)
              .select("member_id", token.alias("member_token")))
    cols = [token.alias("member_token") if c == "member_id" else F.col(c) for c in claims.columns]
    return claims.crossJoin(keys).select(*cols), lookup
