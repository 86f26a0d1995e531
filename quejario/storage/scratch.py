"""Scratch tables in the cluster's shared checkpoint folder.

Jobs materialize intermediate results here to reuse them or to truncate their lineage. Unlike a
cached result, a scratch table survives executor loss and gives Spark an accurate size for choosing
a join strategy. Only the uniquely named folders that this module creates are ever deleted.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from quejario.session import settings
from quejario.storage import files

# A step's shuffle files are no longer needed once its result is materialized.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder, defaulting to a temp folder in local mode."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if context.master != "local" and not context.master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _local_temp_folder()


def create_application_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder that is deleted when the application exits."""
    uri = _create_folder(spark, get_shared_folder(spark), label)
    file_system, path = files.get_filesystem_and_path(spark, uri)
    file_system.deleteOnExit(path)
    return uri


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder that is deleted on scope exit, or on application exit if unscoped."""
    scope = _scope_folder.get()
    return (
        _create_folder(spark, scope, label)
        if scope
        else create_application_folder(spark, label)
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete everything staged inside the `with` block when the block exits."""
    uri = _create_folder(spark, get_shared_folder(spark), "scope")
    token = _scope_folder.set(uri)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        file_system, path = files.get_filesystem_and_path(spark, uri)
        file_system.delete(path, True)


def stage(
    df: DataFrame,
    label: str,
    spark: SparkSession | None = None,
    compression: str | None = None,
) -> DataFrame:
    """Materialize `df` as a scratch table and return that table.

    Pass `spark` to move a micro-batch out of its streaming session, where adaptive query execution
    is disabled. `compression` overrides the session's Parquet codec.
    """
    spark = spark or df.sparkSession
    folder = create_scratch_folder(spark, label)
    df.write.mode("append").parquet(folder, compression=compression)
    return spark.read.schema(df.schema).parquet(folder)


def stage_steps(
    spark: SparkSession, label: str, run_steps: Callable[[], DataFrame]
) -> DataFrame:
    """Stage the result of a multi-step job and delete its intermediate tables and shuffle files."""
    folder = create_scratch_folder(spark, label)
    with scratch_scope(spark), settings(spark, _SHUFFLE_CLEANUP_CONF):
        df = run_steps()
        df.write.mode("append").parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


@cache
def _local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="quejario-")


def _create_folder(spark: SparkSession, parent: str, label: str) -> str:
    uri = f"{parent}/quejario-{label}-{uuid.uuid4().hex}"
    file_system, path = files.get_filesystem_and_path(spark, uri)
    file_system.mkdirs(path)
    return uri
