"""Shared source, checkpointing and restart logic for streaming jobs.

None of the jobs uses a watermark. Changes arrive weeks late and can be redelivered at any time,
so a watermark would drop or duplicate them. State is instead kept indefinitely, on disk in RocksDB.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quejario.functions.dates import ISO_FORMAT
from quejario.operators.date_layouts import AUTO_DETECT
from quejario.session import settings
from quejario.storage import files
from quejario.storage.scratch import scratch_scope

# Defaults, applied only where the session has no value set.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_stream(
    spark: SparkSession, path: str, schema: str, batch_bytes: int = 64 * 2**30
) -> DataFrame:
    """Stream Parquet data from `path`, which may be a directory or a single file.

    Micro-batches are capped at `batch_bytes` to limit reprocessing after a failure.
    """
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
    if files.is_file(spark, path):
        # The file source only accepts directories and globs, so use a glob matching just this file.
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


class StreamingJob(ABC):
    """Base class for resumable streaming jobs that store their tables and checkpoint under `root`.

    After a failure, Spark replays the last micro-batch with the same batch ID. `write_batch` must
    therefore be idempotent: read only the output of earlier batches, and overwrite its own.
    """

    output_mode = "append"

    def __init__(
        self, spark: SparkSession, root: str, date_format: str = ISO_FORMAT
    ) -> None:
        if date_format == AUTO_DETECT:
            raise ValueError(
                "a stream needs its date format named; its batches could disagree"
            )
        self.spark = spark
        self.root = root
        self.date_format = date_format

    @abstractmethod
    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, including any stateful operators."""

    @abstractmethod
    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Update the job's tables with one micro-batch of the prepared stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current snapshot of the job's main table."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger `interval` (e.g. "1 minute"), or else `availableNow`."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.root}/_checkpoint")
            .foreachBatch(self._run_batch)
            .trigger(**trigger)
        )
        missing_conf = {
            key: value
            for key, value in _STATE_STORE_CONF.items()
            if self.spark.conf.get(key, None) is None
        }
        with settings(self.spark, missing_conf):
            return writer.start()

    def catch_up(self, stream: DataFrame) -> Self:
        """Process all available data, then stop."""
        self.start(stream).awaitTermination()
        return self

    def register(self, name: str) -> None:
        """Register the main table's snapshot as a temp view. Its files are only a changelog."""
        self.result().createOrReplaceTempView(name)

    def _run_batch(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.write_batch(batch, batch_id)
