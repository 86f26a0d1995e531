"""Parquet tables written in numbered batches, for jobs that may retry their last step.

Each batch has its own folder. Rewriting a batch overwrites that folder, so retries are idempotent
and a step's cost depends only on the data it changes. A batch becomes visible once its write is
committed. A job that passes its current batch ID resolves paths without a directory listing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quejario.operators.grouping import last_per_group
from quejario.operators.joins import null_safe_join
from quejario.storage import files

_BATCH = "batch"

# Tombstone column: a row with this set to true deletes its key from a keyed table.
WITHDRAWN = "withdrawn"


class BatchTable:
    """A table to which batches are appended."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write one batch and return a DataFrame backed by the written files."""
        folder = self._folder(batch_id)
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.parquet(folder, "overwrite")
        return self.spark.read.schema(df.schema).parquet(folder)

    def batch_ids(self) -> list[int]:
        """List committed batch IDs. Writes are sequential, so only the latest can be incomplete."""
        folders = [
            name
            for name in files.entries(self.spark, self.path)
            if name.startswith(_BATCH)
        ]
        ids = sorted(int(name.removeprefix(f"{_BATCH}=")) for name in folders)
        while ids and not files.exists(self.spark, f"{self._folder(ids[-1])}/_SUCCESS"):
            ids.pop()
        return ids

    def next_id(self) -> int:
        return max(self.batch_ids(), default=-1) + 1

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return self._read(self.batch_ids())

    def read_last(self, before: int | None = None) -> DataFrame:
        """Read the latest batch, for tables where each batch is a full snapshot."""
        return self._read(self.batch_ids()[-1:] if before is None else [before - 1])

    def _read(self, batch_ids: Sequence[int]) -> DataFrame:
        if not batch_ids:
            raise FileNotFoundError(f"no batch has been written to {self.path}")
        return self.spark.read.parquet(*map(self._folder, batch_ids))

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/{_BATCH}={batch_id}"


class CompactedTable:
    """A batch table that uses tiered compaction to keep its folder count small.

    Batch IDs must be consecutive from 0. When a tier reaches `fan_in` folders, they are merged into
    one folder in the next tier, so a row is rewritten once per tier regardless of the table's age.
    Each tier reuses its folders in rotation, so superseded folders do not accumulate but are
    retained long enough for in-flight readers.
    """

    fan_in = 16

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write one batch and return a DataFrame backed by the written files."""
        batch_df = df.withColumn(_BATCH, F.lit(batch_id).cast("long"))
        batch_df.write.parquet(self._folder(0, batch_id), "overwrite")
        reader = self.spark.read.schema(batch_df.schema)
        tier, count = 0, batch_id + 1
        while count % self.fan_in == 0:
            input_folders = [
                self._folder(tier, index) for index in range(count - self.fan_in, count)
            ]
            tier, count = tier + 1, count // self.fan_in
            merged_df = self._merge(reader.parquet(*input_folders))
            merged_df.write.parquet(self._folder(tier, count - 1), "overwrite")
        # Alternate between two commit markers so that one stays intact if the job fails mid-write.
        files.write_text_file(
            self.spark, f"{self.path}/_batches-{batch_id % 2}", str(batch_id + 1)
        )
        return reader.parquet(self._folder(0, batch_id)).drop(_BATCH)

    def next_id(self) -> int:
        markers = (
            files.read_text_file(self.spark, f"{self.path}/_batches-{slot}")
            for slot in (0, 1)
        )
        return max(int(marker or 0) for marker in markers)

    def exists(self) -> bool:
        return self.next_id() > 0

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to the in-progress batch `before`."""
        return self.spark.read.parquet(*self.folders(before)).drop(_BATCH)

    def folders(self, before: int | None = None) -> list[str]:
        """List the table's active folders: those in each tier that are not yet compacted."""
        count = self.next_id() if before is None else before
        if not count:
            raise FileNotFoundError(f"no batch has been written to {self.path}")
        folders, tier = [], 0
        while count:
            unmerged_indices = range(count - count % self.fan_in, count)
            folders += [self._folder(tier, index) for index in unmerged_indices]
            tier, count = tier + 1, count // self.fan_in
        return folders

    def _folder(self, tier: int, index: int) -> str:
        return f"{self.path}/tier{tier}-{index % (2 * self.fan_in)}"

    def _merge(self, df: DataFrame) -> DataFrame:
        return df


class KeyedTable(CompactedTable):
    """A table with one row per key. Batches are upserts: reads return the latest row per key."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]) -> None:
        super().__init__(spark, path)
        self.keys = keys

    def read(
        self, before: int | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Read the current table, or its state prior to batch `before`.

        If `only` is given, filter to its keys before deduplicating.
        """
        folders = self.folders(before)
        df = self.spark.read.parquet(*folders)
        if only is not None:
            requested_keys = only.select(*self.keys).distinct()
            df = null_safe_join(df, requested_keys, self.keys, "left_semi")
        if len(folders) > 1:
            df = self._merge(df)
        if WITHDRAWN in df.columns:
            df = df.where(~F.col(WITHDRAWN).eqNullSafe(True))
        return df.drop(_BATCH, WITHDRAWN)

    def _merge(self, df: DataFrame) -> DataFrame:
        return last_per_group(df, self.keys, [_BATCH]).select(*df.columns)
