"""Size estimates and thresholds that operators use to decide whether to split their work."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quejario.storage.scratch import stage

ROWS_PER_TASK_SETTING = "spark.quejario.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 250_000


def rows_per_task(spark: SparkSession) -> int:
    """Return the row count above which a single key is split across several tasks."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))


def is_small(rows: DataFrame) -> bool:
    """Return whether Spark's size estimate, based on file sizes, is within the broadcast threshold.

    This does not trigger a job. A DataFrame of unknown size is treated as large.
    """
    estimated_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    broadcast_threshold = rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    return int(str(estimated_bytes)) <= broadcast_threshold


def stage_if_large(rows: DataFrame, label: str) -> DataFrame:
    """Stage `rows` for cheap reuse, unless the DataFrame is small enough to recompute."""
    return rows if is_small(rows) else stage(rows, label)
