"""Test that multi-batch streams match single-pass results across a restart and a failure."""

from __future__ import annotations

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from quejario import duckdb_sql, model
from quejario.operators.changes import deduplicate_updates
from quejario.registry import QUERIES
from quejario.session import settings
from quejario.sources.batch_tables import CompactedTable
from quejario.sources.tables import read_star
from quejario.streaming.ingest import CleanAppendJob, CsvIngestJob, StarLoadJob
from quejario.streaming.job import read_stream
from quejario.streaming.live_tables import (
    CurrentCasesJob,
    DailyActivityJob,
    OverdueCasesJob,
    TopUnresolvedJob,
)
from tests import plain_csv
from tests.builders import make_change
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    measured_work,
    fetch_sql_rows,
    to_tuples,
)


@pytest.fixture(autouse=True)
def few_partitions_and_frequent_merges(spark, monkeypatch):
    monkeypatch.setattr(CompactedTable, "fan_in", 2)
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def write_input_batch(input_dir: Path, batch: pa.Table) -> None:
    input_dir.mkdir(exist_ok=True)
    pq.write_table(batch, input_dir / f"{len(list(input_dir.iterdir()))}.parquet")


def run_with_restarts(
    spark, base_dir: Path, table: pa.Table, job_factory, schema=model.FEED_SCHEMA
):
    """Stream a table in four batches, restarting after the first and after a pre-commit failure in the second."""
    batch_size = len(table) // 4 + 1
    first_chunk, *remaining_chunks = (
        table.slice(offset, batch_size) for offset in range(0, len(table), batch_size)
    )

    def read_input_stream():
        return read_stream(spark, str(base_dir / "inbox"), schema, batch_bytes=1)

    write_input_batch(base_dir / "inbox", first_chunk)
    job_factory(spark, str(base_dir / "out")).catch_up(read_input_stream())
    for chunk in remaining_chunks:
        write_input_batch(base_dir / "inbox", chunk)

    failing_job = job_factory(spark, str(base_dir / "out"))
    original_write_batch = failing_job.write_batch

    def write_then_fail(batch_df, batch_id):
        original_write_batch(batch_df, batch_id)
        raise OSError("lost before the commit")

    failing_job.write_batch = write_then_fail
    with pytest.raises(StreamingQueryException, match="lost before the commit"):
        failing_job.catch_up(read_input_stream())
    return job_factory(spark, str(base_dir / "out")).catch_up(read_input_stream())


@pytest.fixture
def awkward_feed(awkward_dir) -> pa.Table:
    return pq.read_table(f"{awkward_dir}/quejas_feed.parquet")


def test_each_change_is_appended_or_quarantined_exactly_once(
    spark, tmp_path, awkward_dir, awkward_feed
):
    job = run_with_restarts(spark, tmp_path, awkward_feed, CleanAppendJob)
    assert_matches_sql(
        job.result(), duckdb_sql.load_statement("stream_clean_append"), awkward_dir
    )
    assert_same_rows(
        job.quarantine.read().select("update_id", "reasons"),
        fetch_sql_rows(
            "SELECT update_id, reasons FROM quarantine_bad_records", awkward_dir
        ),
    )


def test_repeated_updates_are_deduplicated_before_shuffle(
    spark, tmp_path, awkward_feed
):
    skewed_feed = awkward_feed.take([0] * 5000 + [1, 2])
    write_input_batch(tmp_path / "inbox", skewed_feed)
    updates_df = deduplicate_updates(
        read_stream(spark, str(tmp_path / "inbox"), model.FEED_SCHEMA)
    )
    writer = updates_df.writeStream.option("checkpointLocation", f"{tmp_path}/progress")
    with measured_work(spark) as metrics:
        writer.trigger(availableNow=True).start(f"{tmp_path}/out").awaitTermination()
    distinct_ids = set(to_tuples(skewed_feed.select(["update_id"])))
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out").select("update_id"), list(distinct_ids)
    )
    assert metrics["rows_shuffled"] == len(distinct_ids)


def test_each_file_is_landed_and_loaded_exactly_once(spark, tmp_path, awkward_dir):
    deliveries = pq.read_table(f"{awkward_dir}/csv_files.parquet")
    with_duplicates = pa.concat_tables(
        [deliveries.slice(0, 2), deliveries, deliveries.slice(0, 5)]
    )
    job = run_with_restarts(
        spark, tmp_path, with_duplicates, CsvIngestJob, model.DELIVERY_SCHEMA
    )
    parsed_files = {
        file_id: plain_csv.parse_file(content)
        for file_id, _, content in to_tuples(deliveries)
    }
    assert_same_rows(
        job.result().drop("rows_dropped"),
        [
            (file_id, file.load_verdict, len(file.clean))
            for file_id, file in parsed_files.items()
        ],
    )
    assert_same_rows(
        job.clean.read().select("file_id", *model.COLUMNS),
        [
            (file_id, *row.values())
            for file_id, file in parsed_files.items()
            for row in file.clean
        ],
    )
    expected_landed_count = sum(
        len(file.records) for file in parsed_files.values() if file.verdict == "landed"
    )
    assert job.landing.read().count() == expected_landed_count


def assert_changes_applied(result_df, data_dir: str) -> None:
    columns = ["update_id", *model.COLUMNS]
    expected = fetch_sql_rows(
        f"SELECT {', '.join(columns)} FROM feed_changes", data_dir
    )
    assert_same_rows(result_df.select(*columns), expected)


def test_streamed_facts_joined_to_dimensions_match_source_changes(spark, sample_dir):
    assert_changes_applied(QUERIES["stream_star_load"](spark, sample_dir), sample_dir)


def test_new_dimension_members_get_unique_stable_surrogate_keys(
    spark, tmp_path, awkward_dir, awkward_feed
):
    star = read_star(spark, awkward_dir)
    job = run_with_restarts(
        spark, tmp_path, awkward_feed, lambda *args: StarLoadJob(*args, star)
    )
    assert_changes_applied(job.result(), awkward_dir)

    for dimension, max_id in star.highest_ids(model.DIMENSIONS).items():
        existing_rows = set(to_tuples(star.members(dimension)))
        final_rows = to_tuples(job.dimensions[dimension.name].read())
        new_rows = [row for row in final_rows if row not in existing_rows]
        assert len(final_rows) == len(existing_rows) + len(new_rows)
        assert sorted(row[0] for row in new_rows) == list(
            range(max_id + 1, max_id + len(new_rows) + 1)
        )
        assert len(
            {row[1:] for row in new_rows} - {row[1:] for row in existing_rows}
        ) == len(new_rows)


def test_alert_fires_without_case_update_and_is_retracted_by_late_closure(
    spark, tmp_path
):
    def ingest_and_get_alerts(*changes: dict) -> list[tuple]:
        write_input_batch(tmp_path / "inbox", pa.Table.from_pylist(list(changes)))
        stream_df = read_stream(spark, str(tmp_path / "inbox"), model.FEED_SCHEMA)
        job = OverdueCasesJob(spark, str(tmp_path / "out")).catch_up(stream_df)
        return to_tuples(job.result().select("case_no", "due_at"))

    change_at_deadline = make_change(2, "other", "2023-01-31", "En Proceso")
    assert (
        ingest_and_get_alerts(
            make_change(1, "A", "2023-01-01", "Recibida"), change_at_deadline
        )
        == []
    )
    change_after_deadline = make_change(3, "other", "2023-01-31 00:00:01", "En Proceso")
    assert ingest_and_get_alerts(change_after_deadline) == [
        ("A", datetime(2023, 1, 31))
    ]
    assert ingest_and_get_alerts(make_change(4, "A", "2023-01-31", "Desistida")) == []
    assert ingest_and_get_alerts(make_change(5, "A", "2022-12-01", "Recibida")) == [
        ("A", datetime(2022, 12, 31))
    ]


def test_retractions_are_written_only_for_stored_alerts(spark, tmp_path, awkward_dir):
    stream_df = read_stream(
        spark, f"{awkward_dir}/quejas_feed.parquet", model.FEED_SCHEMA
    )
    job = OverdueCasesJob(spark, str(tmp_path)).catch_up(stream_df)
    job.register("alerts")
    assert (
        spark.read.parquet(*job.alerts.folders()).count()
        == spark.table("alerts").count()
    )


@pytest.mark.parametrize("job", [CurrentCasesJob, TopUnresolvedJob, OverdueCasesJob])
def test_rows_read_per_batch_stay_constant_as_history_grows(
    spark, tmp_path, monkeypatch, job
):
    monkeypatch.setattr(CompactedTable, "fan_in", 16)
    rows_read = []
    for batch_index in range(6):
        event_time = str(datetime(2023, 1, 1) + batch_index * timedelta(days=40))
        statuses = enumerate(["Recibida", "No Conciliada"] * 50, 100 * batch_index)
        changes = [
            make_change(update_id, str(update_id), event_time, status)
            for update_id, status in statuses
        ]
        write_input_batch(tmp_path / "inbox", pa.Table.from_pylist(changes))
        stream_df = read_stream(spark, str(tmp_path / "inbox"), model.FEED_SCHEMA)
        with measured_work(spark) as metrics:
            job(spark, str(tmp_path / "out")).catch_up(stream_df)
        rows_read.append(metrics["rows_read"])
    assert len(set(rows_read[1:])) == 1


def test_stream_parses_dates_with_configured_format(spark, tmp_path):
    changes = [make_change(1, "A", "2023-01-01", "Recibida", fecha_ingreso="2/3/2021")]
    write_input_batch(tmp_path / "inbox", pa.Table.from_pylist(changes))
    stream_df = read_stream(spark, str(tmp_path / "inbox"), model.FEED_SCHEMA)
    job = CurrentCasesJob(spark, str(tmp_path / "out"), "d/M/yyyy").catch_up(stream_df)
    assert job.result().first().fecha_ingreso == datetime(2021, 3, 2)
