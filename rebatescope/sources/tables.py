"""Declared schemas of the domain tables and a reader that never infers types.

Money is DOUBLE in dollars as delivered; rounding to cents happens in the jobs.
Timestamps carry no zone (``TIMESTAMP_NTZ``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (ArrayType, BooleanType, DateType, DoubleType, IntegerType,
                               LongType, StringType, StructField, StructType,
                               TimestampNTZType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


S, D, DBL, I, L, B = StringType(), DateType(), DoubleType(), IntegerType(), LongType(), BooleanType()
TS = TimestampNTZType()

SCHEMAS: dict[str, StructType] = {
    "rx_claims": _schema(
        ("claim_id", S), ("original_claim_id", S), ("member_id", S), ("group_id", S),
        ("ndc11", S), ("fill_date", D), ("paid_date", D), ("arrival_ts", TS),
        ("days_supply", I), ("quantity", DBL), ("channel", S), ("line_of_business", S),
        ("secondary_payer", S), ("exclusion_reason", S), ("plan_paid", DBL),
        ("gross_drug_cost", DBL), ("claim_status", S)),
    "drugs": _schema(
        ("ndc11", S), ("brand_family", S), ("manufacturer", S), ("gpi_class", S),
        ("specialty_flag", B), ("package_size", DBL), ("effective_date_start", D),
        ("effective_date_end", D), ("launch_date", D)),
    "wac_prices": _schema(("ndc11", S), ("price_effective_date", D), ("wac_unit_price", DBL)),
    "hcpcs_crosswalk": _schema(
        ("hcpcs", S), ("ndc11", S), ("ndc_units_per_unit", DBL),
        ("effective_date_start", D), ("effective_date_end", D)),
    "enrollment": _schema(
        ("member_id", S), ("client_id", S), ("line_of_business", S), ("start_date", D),
        ("end_date", D)),
    "formulary": _schema(
        ("client_id", S), ("ndc11", S), ("brand_family", S), ("tier", I),
        ("preferred_flag", B), ("pa_required", B), ("st_required", B), ("ql_required", B),
        ("effective_date_start", D), ("effective_date_end", D)),
    "rebate_contracts": _schema(
        ("contract_id", L), ("contract_seq", I), ("manufacturer", S), ("brand_family", S),
        ("client_id", S), ("effective_date_start", D), ("effective_date_end", D),
        ("rebate_basis", S), ("rebate_rate", DBL), ("minimum_guarantee", DBL),
        ("channel_exclusions", ArrayType(S)), ("lob_exclusions", ArrayType(S)),
        ("requires_preferred", B), ("nonpreferred_rate", DBL)),
    "rebate_invoices": _schema(
        ("invoice_id", L), ("invoice_quarter", S), ("manufacturer", S), ("ndc11", S),
        ("client_id", S), ("channel", S), ("invoiced_utilization", DBL),
        ("utilization_count", L), ("gross_cost", DBL), ("expected_rebate", DBL),
        ("actual_rebate", DBL), ("disputed_rebate", DBL), ("paid_rebate", DBL),
        ("cutoff_date", D)),
    "rebate_payments": _schema(
        ("payment_id", L), ("invoice_id", L), ("contract_id", L), ("payment_date", D),
        ("paid_amount", DBL), ("writeoff_amount", DBL), ("true_up_amount", DBL)),
    "case_outcomes": _schema(
        ("outcome_id", L), ("ndc11", S), ("client_id", S), ("invoice_quarter", S),
        ("analyst_id", S), ("decision", S), ("disputed_amount", DBL),
        ("recovered_amount", DBL), ("dispute_status", S), ("ts", TS)),
    "anomaly_labels": _schema(
        ("entity_type", S), ("ndc11", S), ("client_id", S), ("quarter", S),
        ("manufacturer", S), ("brand_family", S), ("channel", S), ("anomaly_type", S),
        ("recoverable", B), ("estimated_impact", DBL), ("root_cause", S)),
    "medical_claims": _schema(
        ("med_claim_id", S), ("member_id", S), ("client_id", S), ("service_date", D),
        ("hcpcs", S), ("ndc11", S), ("units_billed", DBL), ("billed_amount", DBL),
        ("plan_paid", DBL)),
    "published_queues": _schema(
        ("run_id", L), ("team_id", S), ("published_ts", TS), ("rank", I), ("invoice_id", L),
        ("rebate_gap", DBL), ("priority_score", DBL)),
}

TABLE_NAMES = tuple(SCHEMAS)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Reads ``<tables_dir>/<name>.parquet`` (a file or a partitioned folder) under its declared schema.

    Partition columns a writer added (such as a fill quarter) are dropped, so
    every reader sees exactly the declared columns.
    """
    schema = SCHEMAS[name]
    df = spark.read.schema(schema).parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
    return df.select(*schema.fieldNames())


class Tables:
    """Lazy accessor for the domain tables of one folder: ``Tables(spark, d).rx_claims``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.tables_dir, name)
        return self._cache[name]
