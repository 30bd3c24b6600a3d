"""Shared folder for outputs and lineage cuts.

Jobs that write tables, checkpoints or extracts put them under the folder the
cluster names in ``spark.checkpoint.dir``. Where that setting is unset in a local session, a
folder under the SQL warehouse is taken and registered as the RDD checkpoint
folder, so that ``DataFrame.checkpoint()`` works everywhere. On a cluster the
setting is required: a folder on one machine's disk would be lost with it.
Each run writes into its own new sub-folder, so runs never overwrite each
other.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

_FALLBACK_CONF = "spark.sql.warehouse.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared work folder, set up once per session when unset."""
    conf = spark.sparkContext.getConf()
    base = spark.conf.get("spark.checkpoint.dir", None) or conf.get("spark.checkpoint.dir", None)
    if not base:
        if spark.sparkContext.master.split("[")[0] != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        warehouse = spark.conf.get(_FALLBACK_CONF)
        base = warehouse.rstrip("/") + "/_rebatescope_work"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base.rstrip("/") + "/rdd_checkpoints")
    return base.rstrip("/")


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A new folder for one run of a job: ``<shared>/<purpose>/<run id>``."""
    return f"{shared_dir(spark)}/{purpose}/{uuid.uuid4().hex}"


def stage(df: DataFrame, purpose: str = "stage") -> DataFrame:
    """Materialises ``df`` in the checkpoint folder and returns it with its lineage cut.

    An eager checkpoint writes the partitions in one job, so the plan runs
    once; later steps and retries after a lost executor read the stored
    files instead of recomputing the plan. ``purpose`` names the step for readers.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def store(df: DataFrame, purpose: str) -> DataFrame:
    """Writes ``df`` as Parquet into a new folder of the shared one and reads it back.

    Cuts the lineage as :func:`stage` does, with compressed columns: the better
    choice for large intermediates.
    """
    spark = df.sparkSession
    path = run_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in whatever file system ``path`` names."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)
