from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import ParseException

from quejario import model
from quejario.plans.load import load
from quejario.registry import QUERIES
from quejario.session import run_concurrently
from quejario.sources import catalog
from quejario.sources.batch_tables import BatchTable, KeyedTable
from quejario.sources.warehouse import Warehouse
from quejario.storage import files
from quejario.storage.parquet import append_rows
from quejario.storage.scratch import (
    create_scratch_folder,
    scratch_scope,
    get_shared_folder,
    stage,
)
from tests.builders import extract, make_df
from tests.comparing import assert_same_rows, fetch_sql_rows, to_tuples


def make_mock_session(master: str, checkpoint_dir: str | None) -> SimpleNamespace:
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_shared_folder_uses_configured_checkpoint_dir():
    assert (
        get_shared_folder(make_mock_session("yarn", "hdfs:///shared/"))
        == "hdfs:///shared"
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_mock_session("yarn", None))


def test_scratch_scope_cleans_up_only_its_own_folders(spark):
    out_of_scope_df = stage(spark.range(3), "outside")
    with scratch_scope(spark):
        folders = run_concurrently(
            spark, lambda label: create_scratch_folder(spark, label), ["a", "b"]
        )
        assert all(files.exists(spark, folder) for folder in folders.values())
    assert not any(files.exists(spark, folder) for folder in folders.values())
    assert out_of_scope_df.count() == 3


def test_append_ignores_uncommitted_output_from_killed_job(spark, tmp_path):
    orphaned_task_dir = (
        tmp_path / "_temporary" / "0" / "task_202301010000_0001_m_000000"
    )
    spark.range(3).write.parquet(str(orphaned_task_dir))
    assert append_rows(spark.range(3), str(tmp_path)) == 3
    assert spark.read.parquet(str(tmp_path)).count() == 3


def test_batch_table_is_idempotent_and_ignores_uncommitted_batches(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path))
    for batch_id in (9, 10, 10):
        table.write(spark.range(batch_id, batch_id + 1), batch_id)
    for uncommitted_dir in ("batch=11", "batch=12"):
        (tmp_path / uncommitted_dir).mkdir()
    assert (table.batch_ids(), table.next_id()) == ([9, 10], 11)
    assert_same_rows(table.read(), [(9,), (10,)])
    assert_same_rows(table.read_last(before=10), [(9,)])


def test_keyed_table_reads_are_consistent_across_compactions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    expected = {}
    table.fan_in = 2
    batches = [
        [("a", 1, False), (None, 1, False)],
        [("a", None, False), ("b", 2, False)],
        [(None, 3, True)],
        [("b", 4, True), ("c", 4, True)],
        [(None, 5, False)],
    ]
    for batch_id, rows in enumerate(batches):
        previous_snapshot = list(expected.items())
        for key, value, is_deleted in rows:
            expected[key] = value
            if is_deleted:
                del expected[key]
        table.write(
            make_df(spark, "key string, value int, withdrawn boolean", rows), batch_id
        )
        assert_same_rows(table.read(), list(expected.items()))
        if batch_id:
            assert_same_rows(table.read(before=batch_id), previous_snapshot)
    assert [Path(folder).name for folder in table.folders()] == ["tier0-0", "tier2-0"]


def test_external_tables_reflect_reloaded_data(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "a folder"))
    for dates in (
        ["2020-01-01", "2021-01-01"],
        [],
        ["undated"],
        ["2022-01-01", "undated"],
    ):
        load(extract(spark, *[{"fecha_ingreso": date} for date in dates]), warehouse)
        table_names = catalog.register_tables(spark, warehouse.root, "complaints")
        assert table_names == sorted(model.STAR_SCHEMAS)
        facts_df = spark.newSession().table("complaints.fact_quejas")
        assert facts_df.dtypes[-1] == ("case_bucket", "int")
        years_df = facts_df.selectExpr("year(fecha_ingreso)")
        assert_same_rows(
            years_df, [(int(date[:4]) if "-" in date else None,) for date in dates]
        )


def test_register_tables_does_not_replace_managed_table(spark, tmp_path):
    spark.sql("CREATE DATABASE managed")
    spark.range(2).write.saveAsTable("managed.numbers")
    spark.range(5).write.parquet(str(tmp_path / "numbers"))
    with pytest.raises(ValueError, match="external"):
        catalog.register_tables(spark, str(tmp_path), "managed")
    assert spark.table("managed.numbers").count() == 2


def test_run_query_binds_parameters_and_reads_any_table_folder(spark, tmp_path):
    spark.range(5).write.parquet(str(tmp_path / "my-numbers"))
    catalog.register_tables(spark, str(tmp_path))
    sql = "-- a comment\nSELECT count(*) FROM `my-numbers` WHERE id >= :low;"
    assert to_tuples(catalog.run_query(spark, sql, low=3)) == [(2,)]


@pytest.mark.parametrize(
    "text",
    [
        "INSERT OVERWRITE numbers SELECT 1",
        "WITH one AS (SELECT 1) INSERT INTO numbers SELECT * FROM one",
        "FROM range(1) INSERT INTO numbers SELECT id",
        "DROP VIEW numbers",
    ],
)
def test_run_query_rejects_dml_and_ddl(spark, tmp_path, text):
    spark.range(5).write.parquet(str(tmp_path / "numbers"))
    catalog.register_tables(spark, str(tmp_path))
    with pytest.raises(ParseException):
        catalog.run_query(spark, text)
    assert spark.table("numbers").count() == 5


def test_registered_tables_report_column_metadata_and_null_counts(spark, awkward_dir):
    expected = []
    for table, schema in model.STAR_SCHEMAS.items():
        count_sql = f"SELECT count(*), count(COLUMNS(*)) FROM wh_{table}"
        ((row_count, *non_null_counts),) = fetch_sql_rows(count_sql, awkward_dir)
        for ordinal, (column, count) in enumerate(
            zip(schema.split(", "), non_null_counts), 1
        ):
            name, data_type = column.split()
            expected.append(
                (table, name, ordinal, data_type, row_count, row_count - count)
            )
    assert_same_rows(QUERIES["catalog_register_tables"](spark, awkward_dir), expected)
