"""Helpers for running this package's NumPy and Arrow code inside Spark tasks."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quejario.llm.arrays import run_bounds
from quejario.storage import files
from quejario.storage.scratch import create_application_folder

Batches = Iterator[pa.RecordBatch]

_BATCH_BYTES = 8 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_PACKAGE_DIR = Path(__file__).parents[1]
_shipped_app_ids: set[str] = set()


def sanitize_text(column: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def make_arrow_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap a function over Arrow arrays as a Spark UDF."""
    _prepare_session(spark)

    def apply(*columns: pa.Array) -> pa.Array:
        return func(*columns)

    # Mark as nondeterministic, or the optimiser inlines the UDF into filters and runs it twice.
    return F.arrow_udf(apply, return_type).asNondeterministic()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Stream the Arrow batches of each partition through `func`."""
    _prepare_session(df.sparkSession)

    def apply(batches: Batches) -> Batches:
        yield from func(batches)
        # The worker is reused, and NumPy cannot use freed pages retained by Arrow's memory pool.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(apply, schema)


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch, np.ndarray], Batches],
    schema: str,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Call `func` on batches of complete groups, passing the row offsets of the group boundaries.

    Unlike `applyInArrow`, this processes thousands of small groups in one call. `key` must be a
    non-null integer column, and the caller must ensure that group sizes are bounded.
    """

    def apply(batches: Batches) -> Batches:
        for batch in _rebatch_by_group(batches, key):
            yield from func(batch, run_bounds(batch[key].to_numpy()))

    return map_batches(
        df.repartition(key).sortWithinPartitions(key, *order_by), apply, schema
    )


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop URI to a PyArrow filesystem and path for use in a task."""
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + path.lstrip("/")
    return fs.FileSystem.from_uri(f"s3:{path}" if scheme == "s3a" else uri)


def _rebatch_by_group(batches: Batches, key: str) -> Batches:
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (buffered and buffered[0][key][0].as_py() != keys[0]):
            yield pa.concat_batches([*buffered, batch[:last_group_start]])
            buffered = []
        buffered.append(batch[last_group_start:])
    if buffered:
        yield pa.concat_batches(buffered)


def _prepare_session(spark: SparkSession) -> None:
    """Ship the package and default to small Arrow batches, since they use off-heap memory."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Make the package importable on the executors, once per application."""
    sc = spark.sparkContext
    if sc.applicationId in _shipped_app_ids:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                source.relative_to(_PACKAGE_DIR.parent).as_posix(), source.read_bytes()
            )
    uri = f"{create_application_folder(spark, 'code')}/{_PACKAGE_DIR.name}-tasks.zip"
    files.write_bytes(spark, uri, buffer.getvalue())
    sc.addPyFile(uri)
    _shipped_app_ids.add(sc.applicationId)
