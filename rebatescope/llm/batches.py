"""Size of the batches in which Spark hands texts to Python."""

from __future__ import annotations

from pyspark.sql import SparkSession

ROWS = 500
_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def keep_small(spark: SparkSession) -> None:
    """Lets the session's Arrow batches hold at most ROWS rows; a smaller setting stays.

    Spark's default of 10,000 rows suits numbers. As many texts or shingle sets take
    over 100 MB, once in the executor's JVM and again in the Python worker, for each
    running task. The setting must hold while a query runs, so it is left in place.
    """
    if not 0 < int(spark.conf.get(_SETTING)) <= ROWS:
        spark.conf.set(_SETTING, ROWS)
