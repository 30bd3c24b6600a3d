"""Writing the domain tables as partitioned Parquet with a manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rebatescope.functions.quarters import quarter_of

# How each table is laid out on disk: (partition column expression name, sort columns).
LAYOUT = {
    "rx_claims": ("fill_quarter", ["fill_date"]),
    "rebate_invoices": ("invoice_quarter", ["invoice_quarter", "manufacturer", "ndc11", "client_id"]),
}


def write_domain_tables(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Overwrites one folder per table and returns (table_name, row_count, labelled_impact).

    Claims are partitioned by fill quarter and invoices by invoice quarter,
    range-partitioned on the sort order so a large quarter spreads over several
    files; the other tables are written as they are. Counts and the labelled
    impact are read back from the written files (row counts come from Parquet
    footers), so the manifest describes what is on disk.
    """
    parts = []
    for name, df in tables.items():
        part, sort = LAYOUT.get(name, (None, None))
        out = df.withColumn("fill_quarter", quarter_of("fill_date")) if name == "rx_claims" else df
        if part:
            n = int(spark.conf.get("spark.sql.shuffle.partitions"))
            out = out.repartitionByRange(n, part, *sort).sortWithinPartitions(part, *sort)
        writer = out.write.mode("overwrite")
        if part:
            writer = writer.partitionBy(part)
        # named like the input tables, so the folder reads back as a table set
        path = f"{out_dir.rstrip('/')}/{name}.parquet"
        writer.parquet(path)
        back = spark.read.parquet(path)
        impact = F.sum("estimated_impact").cast("double") if name == "anomaly_labels" else F.lit(None).cast("double")
        parts.append(back.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"),
                              impact.alias("labelled_impact")))
    manifest = parts[0]
    for p in parts[1:]:
        manifest = manifest.unionByName(p)
    return manifest
