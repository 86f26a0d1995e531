"""Parquet sinks that report write metrics."""

from __future__ import annotations

import json
import secrets
from collections.abc import Iterable
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quejario.errors import IncompleteLoadError
from quejario.functions.numbers import to_megabytes
from quejario.session import run_concurrently, settings
from quejario.storage import files

# Spark's partition folder name for null values.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_SWAP_ROWS_DIR = "_swap/rows"
_SWAP_RETAINED_DIR = "_swap/kept"
_SWAP_MANIFEST = "_swap/pending.json"
_SWAP_CLEARED_MARKER = "_swap/cleared"

# Retained rows are compacted with a shuffle once a partition exceeds this many files.
MAX_FILES_PER_PARTITION = 8

# Retained rows are already grouped by partition, so tasks can write them without sorting.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "16"}


@dataclass(frozen=True)
class WrittenTable:
    """The result of a write: the table read back from storage and the number of rows written."""

    rows: DataFrame
    row_count: int


@dataclass(frozen=True)
class _PartitionSwap:
    """Manifest of a pending partition swap whose rows have already been staged."""

    schema: str
    column: str
    emptied: list[str]
    kept_id: str | None = None


def write_table(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> WrittenTable:
    """Overwrite the table at `path` with `rows`, counting them during the write."""
    files.require_safe_overwrite(rows.sparkSession, path)
    observation = Observation()
    writer = rows.observe(observation, F.count("*").alias("rows")).write
    writer.option("partitionOverwriteMode", "static").parquet(
        path, "overwrite", partition_by
    )
    row_count = observation.get["rows"]
    if partition_by and not row_count:
        # Readers need at least one file to infer the schema.
        _write_empty(
            rows.drop(partition_by), f"{path}/{partition_by}={_NULL_PARTITION}"
        )
    return WrittenTable(
        rows.sparkSession.read.schema(rows.schema).parquet(path), row_count
    )


def append_rows(rows: DataFrame, path: str) -> int:
    """Append `rows` to the table at `path` and return the number of rows written."""
    observation = Observation()
    writer = rows.observe(observation, F.count("*").alias("rows")).write
    # With the default attempt id, the commit would also publish files left by a killed append.
    writer.option("mapreduce.job.application.attempt.id", 1 + secrets.randbelow(2**30))
    writer.parquet(path, "append")
    return observation.get["rows"]


def replace_partitions(
    rows: DataFrame,
    path: str,
    column: str,
    values: Iterable[object],
    retained_rows: DataFrame | None = None,
) -> int:
    """Overwrite the partitions in `values` with `rows` and `retained_rows`; return the row count.

    Listed partitions that receive no rows are emptied; unlisted ones keep their files. `rows` may
    be derived from the table itself. Spark's overwrite is not atomic (it deletes the old folder,
    then renames the new one), so the rows are staged first. Call `finish_swap` before deriving
    them, to recover from a crash in an earlier run.

    Use `retained_rows` for the bulk of rows that stay in the partition they were read from. They
    are written only once, and their files are moved into place after the old ones are deleted.
    """
    spark = rows.sparkSession
    observation = Observation()
    require_no_pending_swap(spark, path)
    partition_value = F.coalesce(F.col(column).cast("string"), F.lit(_NULL_PARTITION))
    clustered_rows = rows.hint("rebalance", column).sortWithinPartitions(column)
    observed_rows = clustered_rows.observe(
        observation, F.collect_set(partition_value).alias("filled")
    )
    target_partitions = {
        _NULL_PARTITION if value is None else str(value) for value in values
    }
    replaced_partitions = target_partitions & {
        name.removeprefix(f"{column}=") for name in files.entries(spark, path)
    }

    def stage_rows(staging_dir: str) -> int:
        if staging_dir == _SWAP_ROWS_DIR:
            return write_table(observed_rows, f"{path}/{_SWAP_ROWS_DIR}").row_count
        return (
            0
            if retained_rows is None
            else _stage_retained_rows(retained_rows, path, column, replaced_partitions)
        )

    row_counts = run_concurrently(
        spark, stage_rows, [_SWAP_ROWS_DIR, _SWAP_RETAINED_DIR]
    )
    emptied_partitions = sorted(replaced_partitions - set(observation.get["filled"]))
    retained_id = secrets.token_hex() if row_counts[_SWAP_RETAINED_DIR] else None
    swap = _PartitionSwap(rows.schema.toDDL(), column, emptied_partitions, retained_id)
    files.write_text_file(spark, f"{path}/{_SWAP_MANIFEST}", json.dumps(asdict(swap)))
    finish_swap(spark, path)
    return sum(row_counts.values())


def finish_swap(spark: SparkSession, path: str) -> None:
    """Complete the table's pending partition swap, if any."""
    if swap := _read_pending_swap(spark, path):
        rows = spark.read.schema(swap.schema).parquet(f"{path}/{_SWAP_ROWS_DIR}")
        # Skip the overwrite if retained files may already be in place, as it would delete them.
        if (
            not swap.kept_id
            or files.read_text_file(spark, f"{path}/{_SWAP_CLEARED_MARKER}")
            != swap.kept_id
        ):
            writer = rows.write.option("partitionOverwriteMode", "dynamic")
            writer.parquet(path, "overwrite", swap.column)
            for partition in swap.emptied:
                _write_empty(
                    rows.drop(swap.column), f"{path}/{swap.column}={partition}"
                )
            if swap.kept_id:
                files.write_text_file(
                    spark, f"{path}/{_SWAP_CLEARED_MARKER}", swap.kept_id
                )
        if swap.kept_id:
            _move_retained_files(spark, path)
        files.write_text_file(spark, f"{path}/{_SWAP_MANIFEST}", "")
        _write_empty(rows, f"{path}/{_SWAP_ROWS_DIR}")


def require_no_pending_swap(spark: SparkSession, path: str) -> None:
    if _read_pending_swap(spark, path):
        raise IncompleteLoadError(
            f"a job stopped while it replaced parts of {path}; run it again"
        )


def _read_pending_swap(spark: SparkSession, path: str) -> _PartitionSwap | None:
    try:
        return _PartitionSwap(
            **json.loads(files.read_text_file(spark, f"{path}/{_SWAP_MANIFEST}") or "")
        )
    except json.JSONDecodeError:
        # The manifest is missing or empty, or was truncated before the table was modified.
        return None


def _stage_retained_rows(
    retained_rows: DataFrame, path: str, column: str, partitions: Iterable[str]
) -> int:
    spark = retained_rows.sparkSession
    file_counts = (
        len(_list_data_files(spark, f"{path}/{column}={partition}"))
        for partition in partitions
    )
    if any(count > MAX_FILES_PER_PARTITION for count in file_counts):
        return write_table(
            retained_rows.hint("rebalance", column),
            f"{path}/{_SWAP_RETAINED_DIR}",
            column,
        ).row_count
    with settings(spark, _CONCURRENT_WRITERS_CONF):
        return write_table(
            retained_rows, f"{path}/{_SWAP_RETAINED_DIR}", column
        ).row_count


def _move_retained_files(spark: SparkSession, path: str) -> None:
    for partition in files.list_subfolders(spark, f"{path}/{_SWAP_RETAINED_DIR}"):
        folder = f"{path}/{_SWAP_RETAINED_DIR}/{partition}"
        for name in _list_data_files(spark, folder):
            files.move(spark, f"{folder}/{name}", f"{path}/{partition}/{name}")


def _list_data_files(spark: SparkSession, folder: str) -> list[str]:
    return [name for name in files.entries(spark, folder) if name.startswith("part-")]


def _write_empty(template_df: DataFrame, folder: str) -> None:
    empty_df = template_df.sparkSession.range(0).select(
        [
            F.lit(None).cast(field.dataType).alias(field.name)
            for field in template_df.schema
        ]
    )
    empty_df.write.parquet(folder, "overwrite")


def stored_size(spark: SparkSession, path: str) -> DataFrame:
    """Return one row with the total `size_bytes` and `size_mb` of the data files under `path`."""
    file_listing = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    total = file_listing.agg(F.coalesce(F.sum("length"), F.lit(0)).alias("size_bytes"))
    return total.withColumn("size_mb", to_megabytes(F.col("size_bytes")))
