"""Delimited feeds and extracts: typed loading with quarantine, and analyst-friendly CSV output."""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DateType, DoubleType, StringType, StructField, StructType

from rebatescope.sources.tables import SCHEMAS
from rebatescope.sources.workspace import stage

CORRUPT = "_corrupt_record"


#: Stands for a quoted empty text while a feed is read, as the reader takes empty fields for null.
_EMPTY = "\ue000empty\ue000"


def load_feed(spark: SparkSession, path: str | list[str], schema: StructType, sep: str = "|", required: tuple[str, ...] = (),
              table: str | None = None, line_breaks: bool = False) -> tuple[DataFrame, DataFrame]:
    """Reads a delimited feed with a header under a declared schema, never inferring types.

    Returns (rows, quarantine). A line is kept when every field parses and the
    ``required`` fields are non-empty; other lines go to the quarantine with
    their raw text. With ``table`` the typed rows are also stored as a table.

    ``line_breaks`` is for feeds that quote values with line breaks inside and tell a quoted empty text from a null.
    Each of their files is read by one task, so large feeds should arrive in several files.
    """
    with_corrupt = StructType(schema.fields + [StructField(CORRUPT, StringType(), True)])
    reader = (spark.read.schema(with_corrupt).option("header", True).option("sep", sep).option("mode", "PERMISSIVE")
              .option("columnNameOfCorruptRecord", CORRUPT).option("dateFormat", "yyyy-MM-dd")
              .option("nullValue", "").option("enforceSchema", False).option("ignoreLeadingWhiteSpace", False)
              .option("ignoreTrailingWhiteSpace", False))
    if line_breaks:
        reader = (reader.option("multiLine", True).option("lineSep", "\n").option("escape", '"').option("emptyValue", _EMPTY)
                  .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS"))
    raw = reader.csv(path)
    if line_breaks:
        raw = raw.withColumns({f.name: F.when(F.col(f.name) == _EMPTY, "").otherwise(F.col(f.name))
                               for f in schema.fields if isinstance(f.dataType, StringType)})
    raw = stage(raw, "feed_lines")  # the corrupt-record column may only be queried on materialised rows
    bad_required = F.lit(False)
    for r in required:
        bad_required = bad_required | F.col(r).isNull()
    bad = F.col(CORRUPT).isNotNull() | bad_required
    rows = raw.where(~bad).drop(CORRUPT)
    quarantine = raw.where(bad).select(F.coalesce(F.col(CORRUPT), F.concat_ws(sep, *[F.col(f.name).cast("string")
                                                                                     for f in schema.fields])).alias("raw_line"))
    if table:
        rows.write.mode("overwrite").saveAsTable(table)
        rows = spark.table(table)
    return rows, quarantine


class ReferenceFeed(NamedTuple):
    """A delivered feed: where it lies, the table it fills, and the column that its report adds up."""

    path: str | list[str]
    table: str
    amount: str


def load_reference_feeds(spark: SparkSession, feeds: dict[str, ReferenceFeed], out_dir: str) -> DataFrame:
    """Stores each feed as a typed table, without repeated rows, under ``out_dir``; bad lines go to its quarantine.

    Returns one row per feed: lines read, quarantined and repeated, rows stored, their null fields and their total amount.
    """
    reports = []
    for name, feed in feeds.items():
        rows, quarantine = load_feed(spark, feed.path, SCHEMAS[feed.table], line_breaks=True)
        quarantine.write.parquet(f"{out_dir}/quarantine/{name}")
        rows.distinct().write.parquet(f"{out_dir}/{feed.table}.parquet")
        stored = spark.read.schema(SCHEMAS[feed.table]).parquet(f"{out_dir}/{feed.table}.parquet")
        nulls = sum(F.col(c).isNull().cast("int") for c in stored.columns)
        reports.append(stored.agg(F.count(F.lit(1)).alias("rows_stored"), F.coalesce(F.sum(nulls), F.lit(0)).cast("bigint").alias("null_fields"),
                                  F.coalesce(F.sum(feed.amount), F.lit(0)).cast("double").alias("amount"))
                       .withColumns({"feed": F.lit(name), "kept": F.lit(rows.count()), "quarantined": F.lit(quarantine.count()).cast("bigint")}))
    return reduce(DataFrame.unionByName, reports).select(
        "feed", (F.col("kept") + F.col("quarantined")).cast("bigint").alias("lines_read"), "quarantined",
        (F.col("kept") - F.col("rows_stored")).cast("bigint").alias("repeated"), "rows_stored", "null_fields", "amount")


def load_drug_feed(spark: SparkSession, path: str | list[str], table: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Loads a pipe-delimited drug-master feed; NDC and class codes stay text so leading zeros survive."""
    return load_feed(spark, path, SCHEMAS["drugs"], sep="|", required=("ndc11",), table=table)


def plain_text(col: str, dtype) -> F.Column:
    """Extract text of a column: lists joined by '|', dates YYYY-MM-DD, numbers without exponent."""
    c = F.col(col)
    if isinstance(dtype, ArrayType):
        return F.array_join(c, "|")
    if isinstance(dtype, DateType):
        return F.date_format(c, "yyyy-MM-dd")
    if isinstance(dtype, DoubleType):
        s = c.cast("decimal(38,12)").cast("string")
        return F.when(F.instr(s, ".") > 0, F.regexp_replace(F.regexp_replace(s, "0+$", ""), r"\.$", "")).otherwise(s)
    if isinstance(dtype, BooleanType):
        return F.when(c, "true").when(~c, "false")
    return c.cast("string")


def export_extract(df: DataFrame, path: str, sep: str = ",") -> DataFrame:
    """Writes ``df`` as a delimited extract with a header and returns it read back as text."""
    text = df.select(*[plain_text(f.name, f.dataType).alias(f.name) for f in df.schema.fields])
    (text.write.mode("overwrite").option("header", True).option("sep", sep).option("nullValue", "")
         .option("emptyValue", "").option("quoteAll", False).option("ignoreLeadingWhiteSpace", False)
         .option("ignoreTrailingWhiteSpace", False).csv(path))
    schema = StructType([StructField(f.name, StringType(), True) for f in df.schema.fields])
    return (df.sparkSession.read.schema(schema).option("header", True).option("sep", sep)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("multiLine", True).csv(path))
