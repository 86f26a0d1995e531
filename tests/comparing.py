"""Helpers for comparing Spark results with DuckDB results and plain Python values."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from quejario import duckdb_sql


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with a view for each table in `data_dir`."""
    conn = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_glob = f"{path}/*.parquet" if path.is_dir() else str(path)
        conn.read_parquet(file_glob).create_view(path.stem)
    return conn


def to_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    if isinstance(table, DataFrame):
        table = table.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(
    actual: DataFrame | list[tuple], expected: DataFrame | list[tuple]
) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual_rows, expected_rows = (
        sorted(rows if isinstance(rows, list) else to_tuples(rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the result of running `sql` in DuckDB."""
    with connect(data_dir) as conn:
        expected = conn.sql(sql).to_arrow_table()
    actual_table = actual.toArrow()
    assert actual_table.column_names == expected.column_names
    assert actual_table.schema.types == expected.schema.types
    assert_same_rows(to_tuples(actual_table), to_tuples(expected))


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    """Run `sql` in DuckDB and return its rows. It may reference the library's own statements."""
    with connect(data_dir) as conn:
        return to_tuples(conn.sql(duckdb_sql.expand_statement(sql)).to_arrow_table())


def get_file_mtimes(root: Path | str) -> dict[Path, int]:
    """Return the mtime of each file under `root`, for asserting that none was modified."""
    mtimes = {
        path: path.stat().st_mtime_ns
        for path in Path(root).rglob("*")
        if path.is_file()
    }
    assert mtimes, f"{root} holds no file"
    return mtimes


@contextmanager
def measured_work(spark: SparkSession) -> Iterator[Counter]:
    """Yield the block's `rows_read`, `rows_shuffled` and `rows_written`, populated on exit."""
    jvm_context = spark.sparkContext._jsc.sc()
    metrics = Counter()

    def count_finished_jobs() -> int:
        jvm_context.listenerBus().waitUntilEmpty()
        return jvm_context.dagScheduler().numTotalJobs()

    first_job_id = count_finished_jobs()
    yield metrics
    tracker = spark.sparkContext.statusTracker()
    job_ids = range(first_job_id, count_finished_jobs())
    stage_ids = {
        stage_id
        for job in map(tracker.getJobInfo, job_ids)
        for stage_id in job.stageIds
    }
    # In a long session, Spark evicts skipped stages first, however recent. They processed no rows.
    evicted_ids = {
        stage_id for stage_id in stage_ids if tracker.getStageInfo(stage_id) is None
    }
    num_skipped = sum(
        jvm_context.statusStore().job(job_id).numSkippedStages() for job_id in job_ids
    )
    assert len(evicted_ids) <= num_skipped, "Spark no longer knows a stage that ran"
    for stage_id in stage_ids - evicted_ids:
        stage = jvm_context.statusStore().lastStageAttempt(stage_id)
        metrics.update(
            rows_read=stage.inputRecords(), rows_shuffled=stage.shuffleWriteRecords()
        )
        metrics.update(rows_written=stage.outputRecords())


def _sort_key(row: tuple) -> tuple[str, list[float]]:
    exact_values = [None if isinstance(value, float) else value for value in row]
    return repr(exact_values), [value for value in row if isinstance(value, float)]


def _values_match(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b
