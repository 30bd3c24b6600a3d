"""Appending arriving claim files to history and keeping quarterly utilization current.

A claim may be sent again a year later, corrected and with another fill date, and
must still count once. So the stream itself remembers every claim id: a running
aggregation keeps each claim's earliest row, in a state store on disk (RocksDB)
that is split by a hash of the id. A micro-batch looks up its own ids there and
never reads the history. Claims that it sees for the first time are appended,
under the batch's number, so a batch that is replayed after a failure overwrites
what it wrote before. The checkpoint holds the state; it and the history
belong together.

Lateness never drops a row: late claims simply update their own (possibly closed)
fill quarter, and only the quarters that new claims touch are recomputed and overwritten.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rebatescope.functions.keys import client_key
from rebatescope.functions.quarters import quarter_of
from rebatescope.sources.tables import SCHEMAS
from rebatescope.sources.workspace import run_dir

CLAIM_SCHEMA = SCHEMAS["rx_claims"]


STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # A micro-batch saves the ids that it changed. Without this it saves files of all ids again, however few claims it brings.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # The number of ids is not needed, and keeping it costs one more look-up per claim.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
PARTITIONS = "spark.sql.shuffle.partitions"
#: Parts of the remembered ids per core. Each is a store that every micro-batch opens and saves, however few claims it brings.
STATE_PARTS = 3


def claim_stream(spark: SparkSession, source_dir: str, max_files_per_batch: int | None = None) -> DataFrame:
    """Arriving claim files read as a stream under the declared schema."""
    reader = spark.readStream.schema(CLAIM_SCHEMA)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(source_dir)


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Applies ``settings`` to the session for a while, then restores what was set before."""
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def each_new_batch(arriving: DataFrame, checkpoint_dir: str, handle: Callable[[DataFrame, int], None], read_once: bool = False) -> None:
    """Runs ``handle(new claims, batch number)`` for all files that have arrived, then returns.

    New claims are those whose id no earlier batch has held, each with its earliest row. The time stamp of a
    batch is the same for all its rows, also when it is replayed, so an id is new if its first batch is its last.

    The new claims are stored first, so that ``handle`` can read them several times without looking up their ids again.
    With ``read_once`` it gets them straight from the look-up.
    """
    spark = arriving.sparkSession
    seen = (arriving.withColumn("_batch", F.current_timestamp()).groupBy("claim_id")
            .agg(F.min_by(F.struct(*CLAIM_SCHEMA.fieldNames()), "arrival_ts").alias("claim"),
                 F.min("_batch").alias("first"), F.max("_batch").alias("last")))

    def batch(rows: DataFrame, number: int) -> None:
        new = rows.where("first = last").select("claim.*").withColumn("fill_quarter", quarter_of("fill_date"))
        if read_once:
            # a stream's own session doesn't fit the number of tasks to the data unless told to
            with configured(rows.sparkSession, {"spark.sql.adaptive.enabled": "true"}):
                handle(new, number)
            return
        path = run_dir(spark, "new_claims")
        new.write.parquet(path)
        handle(spark.read.schema(new.schema).parquet(path), number)

    parts = min(int(spark.conf.get(PARTITIONS)), STATE_PARTS * spark.sparkContext.defaultParallelism)
    with configured(spark, STATE_STORE | {PARTITIONS: str(parts)}):
        query = (seen.writeStream.outputMode("update").foreachBatch(batch).option("checkpointLocation", checkpoint_dir)
                     .trigger(availableNow=True).start())
    query.awaitTermination()


def append_claims(new: DataFrame, number: int, history_dir: str) -> None:
    """Adds a batch's new claims to the history; a replay overwrites what the batch wrote before."""
    (new.withColumn("batch", F.lit(number)).hint("rebalance", F.col("fill_quarter")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("fill_quarter", "batch").parquet(history_dir))


def touched_history(new: DataFrame, history_dir: str) -> DataFrame:
    """All claims of the fill quarters that have new claims; the files of other quarters are not read."""
    touched = [r.fill_quarter for r in new.select("fill_quarter").distinct().collect()]  # one label per quarter
    return new.sparkSession.read.parquet(history_dir).where(F.col("fill_quarter").isin(touched)).drop("fill_quarter", "batch")


def ingest_claims(spark: SparkSession, source_dir: str, history_dir: str, checkpoint_dir: str,
                  max_files_per_batch: int | None = None) -> DataFrame:
    """Appends newly arrived claim files to the history once each; returns the history."""
    each_new_batch(claim_stream(spark, source_dir, max_files_per_batch), checkpoint_dir,
                   lambda new, number: append_claims(new, number, history_dir), read_once=True)
    return spark.read.schema(CLAIM_SCHEMA).parquet(history_dir).select(*CLAIM_SCHEMA.fieldNames())


def utilization(history: DataFrame) -> DataFrame:
    """Quarterly utilization per (ndc11, client_id, quarter) from deduplicated claim history."""
    return (history.where(F.col("ndc11").isNotNull())
            .groupBy("ndc11", client_key("group_id").alias("client_id"), quarter_of("fill_date").alias("quarter"))
            .agg(F.count(F.lit(1)).alias("claims"), F.sum("quantity").alias("quantity"),
                 F.sum("days_supply").cast("bigint").alias("days_supply"), F.sum("gross_drug_cost").alias("gross"),
                 F.max("arrival_ts").alias("last_arrival")))


def stream_utilization(spark: SparkSession, source_dir: str, history_dir: str, util_dir: str, checkpoint_dir: str,
                       max_files_per_batch: int | None = None) -> DataFrame:
    """Keeps quarterly utilization current as claim files arrive; returns the utilization table."""
    def batch(new: DataFrame, number: int) -> None:
        append_claims(new, number, history_dir)
        (utilization(touched_history(new, history_dir)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("quarter").parquet(util_dir))

    each_new_batch(claim_stream(spark, source_dir, max_files_per_batch), checkpoint_dir, batch)
    out = spark.read.parquet(util_dir)
    return out.select("ndc11", "client_id", "quarter", "claims", "quantity", "days_supply", "gross", "last_arrival")
