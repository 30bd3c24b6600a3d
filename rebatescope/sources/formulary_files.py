"""Full formulary files, delivered one after the other, merged into one dated history.

Each file lists every client and product pair that is on the formulary on its day, without dates.
Merging it closes the history of pairs that changed or are gone and opens that of changed and new
ones. Every merge adds a folder ``merge=<day>/<run id>`` with the rows it closed and all rows that are open
after it, so the next merge reads only the latest open rows, and nothing is ever rewritten. A merge
counts once its ``_SUCCESS`` file is there; one that broke off is simply repeated.
"""

from __future__ import annotations

import re
import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PAIR = ["client_id", "ndc11"]
TERMS = ["tier", "preferred_flag", "pa_required", "st_required", "ql_required"]
ROWS = ("client_id string, ndc11 string, valid_from date, valid_to date, tier int, preferred_flag boolean, pa_required boolean, "
        "st_required boolean, ql_required boolean, change string")


def merged_files(spark: SparkSession, history: str) -> dict[date, str]:
    """Day and folder of every finished merge, in order."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{history}/merge=*/*/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern) or []
    folders = sorted(status.getPath().getParent().toString() for status in found)
    return {date.fromisoformat(re.search(r"merge=([0-9-]+)/", folder)[1]): folder for folder in folders}


def merge_formulary_file(history: str, file: DataFrame, day: date) -> None:
    """Merges the file of ``day``, which lists each pair once; a file merged before changes nothing.

    Files must come in date order. Terms are compared as delivered, nulls included.
    """
    spark = file.sparkSession
    merged = merged_files(spark, history)
    if day in merged:
        return
    if merged and day < max(merged):
        raise ValueError(f"the formulary file of {day} is older than the last one merged, {max(merged)}")
    rows = spark.read.schema(ROWS + ", open boolean").parquet(merged[max(merged)]).where("open") if merged else spark.createDataFrame([], ROWS)
    before = rows.select(*PAIR, F.struct("valid_from", "valid_to", *TERMS, "change").alias("old"))
    now = file.select(*PAIR, F.struct(*TERMS).alias("new"))
    both = before.join(now, PAIR, "full_outer")
    old, new = F.col("old"), F.col("new")
    same = old.isNotNull() & new.isNotNull()
    for term in TERMS:
        same &= old[term].eqNullSafe(new[term])
    change = F.when(old.isNull(), "ADDED").otherwise("CHANGED")
    closed = F.when(old.isNotNull(), old.withField("valid_to", F.date_sub(F.lit(day), 1)).withField("open", F.lit(False)))
    opened = F.when(new.isNotNull(), F.struct(F.lit(day).alias("valid_from"), F.lit(None).cast("date").alias("valid_to"),
                                              *[new[term].alias(term) for term in TERMS], change.alias("change"), F.lit(True).alias("open")))
    after = F.when(same, F.array(old.withField("open", F.lit(True)))).otherwise(F.array_compact(F.array(closed, opened)))
    both.select(*PAIR, F.inline(after)).write.parquet(f"{history}/merge={day}/{uuid.uuid4().hex}")


def _merges(spark: SparkSession, history: str) -> DataFrame:
    """All rows of all merges, with the day of the merge."""
    return spark.read.schema(ROWS + ", open boolean, merge date").option("basePath", history).option("recursiveFileLookup", False).parquet(
        *merged_files(spark, history).values())


def formulary_history(spark: SparkSession, history: str) -> DataFrame:
    """The dated history: one row per pair and stretch of days with unchanged terms."""
    last = F.lit(max(merged_files(spark, history)))
    return _merges(spark, history).where(~F.col("open") | (F.col("merge") == last)).drop("open", "merge")


def merge_report(spark: SparkSession, history: str) -> DataFrame:
    """Pairs added, changed and dropped by each file."""
    new = F.col("open") & (F.col("valid_from") == F.col("merge"))
    counts = _merges(spark, history).groupBy(F.col("merge").alias("file_date")).agg(
        F.count_if(F.col("open")).alias("pairs"), F.count_if(new & (F.col("change") == "ADDED")).alias("added"),
        F.count_if(new & (F.col("change") == "CHANGED")).alias("changed"), F.count_if(~F.col("open")).alias("closed"))
    return counts.select("file_date", "pairs", "added", "changed", (F.col("closed") - F.col("changed")).alias("dropped"))
