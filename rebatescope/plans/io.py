"""Input and output jobs: domain-table writes, extracts, member tokens and unit conversion."""

from __future__ import annotations

import secrets
import warnings

from pyspark.sql import DataFrame, SparkSession

from rebatescope.operators import medical, members
from rebatescope.sources.domain import write_domain_tables as write_tables
from rebatescope.sources.feeds import export_extract
from rebatescope.sources.tables import Tables
from rebatescope.sources.workspace import run_dir

SECRET_CONF = "spark.rebatescope.token_secret"


def token_secret(spark: SparkSession, secret: str | None = None) -> str:
    """The secret behind member tokens: the argument, else the session setting ``spark.rebatescope.token_secret``.

    When neither is given a random secret is drawn once, with a warning, and kept in that setting, so every
    call in the session agrees. Keep the secret with the lookup's access controls.
    """
    key = secret or spark.conf.get(SECRET_CONF, None)
    if not key:
        warnings.warn(f"{SECRET_CONF} is not set: these tokens cannot be reproduced in another session", stacklevel=3)
        key = secrets.token_hex(32)
        spark.conf.set(SECRET_CONF, key)
    return key


def write_domain_tables(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the domain tables as partitioned Parquet and returns the manifest."""
    t = Tables(spark, tables_dir)
    names = ["rx_claims", "drugs", "formulary", "rebate_contracts", "rebate_invoices", "anomaly_labels"]
    return write_tables(spark, {n: getattr(t, n) for n in names}, out_dir or run_dir(spark, "domain_tables"))


def export_contract_extract(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the contract table as a CSV extract with a header and returns it read back as text."""
    path = out_dir or run_dir(spark, "contract_extract")
    return export_extract(Tables(spark, tables_dir).rebate_contracts, path)


def tokenize_members(spark: SparkSession, tables_dir: str, secret: str | None = None,
                     out_dir: str | None = None) -> DataFrame:
    """Member tokens: writes tokenized claims and the lookup to separate folders; returns the lookup."""
    claims, lookup = members.tokenize_members(Tables(spark, tables_dir).rx_claims, token_secret(spark, secret))
    out = out_dir or run_dir(spark, "member_tokens")
    claims.write.mode("overwrite").parquet(f"{out}/claims")
    lookup.write.mode("overwrite").parquet(f"{out}/lookup")
    return spark.read.parquet(f"{out}/lookup")


def pmpm_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Member months and rebate and net cost per member month by client and quarter."""
    t = Tables(spark, tables_dir)
    return members.pmpm_metrics(t.enrollment, t.rx_claims, t.rebate_invoices)


def convert_medical_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Procedure-code units on medical claims converted to NDC units."""
    t = Tables(spark, tables_dir)
    return medical.convert_medical_units(t.medical_claims, t.hcpcs_crosswalk)
