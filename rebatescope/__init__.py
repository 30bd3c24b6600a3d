"""Rebate leakage analytics on Spark.

Finds pharmacy rebates a health plan was owed but not paid: prices claims
against contract terms, reconciles them with invoices and payments, checks
data quality, flags losses with rules, statistics and an isolation forest,
ranks an explained audit queue, and plants labelled defects so detectors can
be back-tested on a team's own tables.

Every job is a DataFrame transformation; ``rebatescope.plans`` holds one
entry point per job taking ``(spark, tables_dir)``.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
