"""Test incremental runs, idempotency and crash recovery for merges, summaries and backfills."""

from __future__ import annotations

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from quejario import model
from quejario.errors import InvalidYearError, InvalidExtractError, IncompleteLoadError
from quejario.operators import joins
from quejario.operators.star import StarSchema
from quejario.plans import backfill, merge
from quejario.plans.load import load
from quejario.plans.quarantine import quarantine_feed
from quejario.plans.status_summary import StatusSummary
from quejario.plans.versions import VersionedStar
from quejario.sources.batch_tables import KeyedTable
from quejario.sources.tables import read_feed, read_star
from quejario.sources.warehouse import Warehouse
from quejario.storage import files, parquet
from quejario.suppliers.identity import consolidate_suppliers
from tests.builders import make_change, dying_in_a_swap, extract, feed
from tests.comparing import (
    assert_same_rows,
    get_file_mtimes,
    measured_work,
    fetch_sql_rows,
)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    target = Warehouse(spark, str(tmp_path))
    filings = [
        ("A", "2020-01-01"),
        (" A ", "2021-01-01"),
        ("B", "2021-05-05"),
        ("C", "2019-01-01"),
    ]
    load(
        extract(
            spark, *[{"expediente": c, "fecha_ingreso": day} for c, day in filings]
        ),
        target,
    )
    return target


def get_merge_result(warehouse: Warehouse):
    return merge.read_facts_with_changes(warehouse).select(
        "expediente", "estado_procesal", "action"
    )


def get_bucket_path(warehouse: Warehouse, case: str) -> Path:
    bucket = (
        warehouse.read(model.FACT)
        .where(F.col("expediente") == case)
        .first()
        .case_bucket
    )
    return Path(warehouse.path(model.FACT), f"case_bucket={bucket}")


def test_merge_rewrites_only_affected_buckets_and_is_idempotent(spark, warehouse):
    changes_df = feed(
        spark,
        make_change(1, "A", "2023-01-02", "Conciliada", razon_social="Nueva"),
        make_change(2, "D", "2023-01-02", "Recibida", fecha_ingreso="sin fecha"),
    )
    unaffected_bucket = get_bucket_path(warehouse, "B")
    mtimes_before_merge = get_file_mtimes(unaffected_bucket)
    merge.merge_changes(changes_df, warehouse)
    assert get_file_mtimes(unaffected_bucket) == mtimes_before_merge
    unchanged = [("B", "No Conciliada", "kept"), ("C", "No Conciliada", "kept")]
    assert_same_rows(
        get_merge_result(warehouse),
        [("A", "Conciliada", "updated"), ("D", "Recibida", "inserted"), *unchanged],
    )
    expected_suppliers = [(1, "Alfa SA", "Alfa"), (2, "Nueva", "Alfa")]
    assert_same_rows(warehouse.read("dim_proveedor"), expected_suppliers)

    mtimes_before_rerun = get_file_mtimes(warehouse.root)
    merge.merge_changes(changes_df, warehouse)
    assert get_file_mtimes(warehouse.root) == mtimes_before_rerun


def test_late_arriving_change_does_not_overwrite_newer_merged_change(spark, warehouse):
    first_batch = [
        make_change(1, "A", "2023-02-01", "Conciliada"),
        make_change(2, "B", "2023-02-01", "En Proceso"),
    ]
    second_batch = [
        make_change(3, "A", "2023-01-01", "Recibida"),
        make_change(4, "B", "2023-02-01", "Desistida"),
    ]
    merge.merge_changes(feed(spark, *first_batch), warehouse)
    merge.merge_changes(feed(spark, *second_batch), warehouse)
    mtimes_before_rerun = get_file_mtimes(warehouse.root)
    merge.merge_changes(feed(spark, *first_batch), warehouse)
    assert get_file_mtimes(warehouse.root) == mtimes_before_rerun
    expected = [("A", "Conciliada"), ("B", "Desistida"), ("C", "No Conciliada")]
    assert_same_rows(get_merge_result(warehouse).drop("action"), expected)

    load(extract(spark, {"expediente": "A"}), warehouse)
    assert_same_rows(get_merge_result(warehouse), [("A", "No Conciliada", "kept")])


def test_merge_recovers_from_failure_before_log_write(spark, warehouse, monkeypatch):
    changes_df = feed(
        spark, make_change(1, "A", "2023-01-02", "Conciliada", giro="Nuevo")
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(KeyedTable, "write", lambda *_: 1 / 0)
        merge.merge_changes(changes_df, warehouse)
    merge.merge_changes(changes_df, warehouse)
    assert_same_rows(
        get_merge_result(warehouse).where("action <> 'kept'"),
        [("A", "Conciliada", "updated")],
    )
    assert warehouse.read(model.FACT).count() == 3
    assert warehouse.read("dim_categoria").count() == 2


def test_merge_recovers_from_failed_partition_swap_without_data_loss(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    cases = [str(i) for i in range(200)]
    load(extract(spark, *[{"expediente": case} for case in cases]), warehouse)
    changes_df = feed(spark, make_change(1, "0", "2023-01-02", "Conciliada"))
    with dying_in_a_swap(losing=get_bucket_path(warehouse, "0")):
        merge.merge_changes(changes_df, warehouse)
    assert warehouse.read(model.FACT).count() < 199
    with pytest.raises(IncompleteLoadError):
        warehouse.star()

    merge.merge_changes(changes_df, warehouse)
    unchanged = [(case, "No Conciliada", "kept") for case in cases[1:]]
    assert_same_rows(
        get_merge_result(warehouse), [("0", "Conciliada", "updated"), *unchanged]
    )


def make_warehouse_with_cases(spark, root: Path, count: int) -> Warehouse:
    warehouse = Warehouse(spark, str(root))
    load(extract(spark, *[{"expediente": str(i)} for i in range(count)]), warehouse)
    return warehouse


def make_resolution_feed(spark, cases: range):
    return feed(
        spark,
        *[make_change(case, str(case), "2023-01-02", "Conciliada") for case in cases],
    )


def assert_first_cases_resolved(
    warehouse: Warehouse, resolved_count: int, total_count: int
) -> None:
    updated = [(str(case), "Conciliada", "updated") for case in range(resolved_count)]
    unchanged = [
        (str(case), "No Conciliada", "kept")
        for case in range(resolved_count, total_count)
    ]
    assert_same_rows(get_merge_result(warehouse), updated + unchanged)


def test_merge_writes_unchanged_facts_once_without_shuffling_them(
    spark, tmp_path, any_scale
):
    warehouse = make_warehouse_with_cases(spark, tmp_path, 5000)
    with measured_work(spark) as metrics:
        merge.merge_changes(make_resolution_feed(spark, range(50)), warehouse)
        assert_first_cases_resolved(warehouse, 50, 5000)
    assert metrics["rows_shuffled"] < 2000
    assert metrics["rows_written"] < 6000


def test_merge_preserves_unchanged_facts_on_hash_collision(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "BITMAP_WORDS", 1)
    warehouse = make_warehouse_with_cases(spark, tmp_path, 200)
    merge.merge_changes(make_resolution_feed(spark, range(50)), warehouse)
    assert_first_cases_resolved(warehouse, 50, 200)


def test_merge_recovers_from_failed_move_without_loss_or_duplicates(
    spark, tmp_path, monkeypatch
):
    warehouse = make_warehouse_with_cases(spark, tmp_path, 200)
    original_move = files.move

    def move_then_fail(*args) -> None:
        original_move(*args)
        raise OSError("died among the moves")

    for _ in range(2):
        with monkeypatch.context() as patch, pytest.raises(
            OSError, match="died among the moves"
        ):
            patch.setattr(files, "move", move_then_fail)
            merge.merge_changes(make_resolution_feed(spark, range(50)), warehouse)
        with pytest.raises(IncompleteLoadError):
            warehouse.star()
    merge.merge_changes(make_resolution_feed(spark, range(50)), warehouse)
    assert_first_cases_resolved(warehouse, 50, 200)


def test_bucket_file_count_stays_bounded_across_merges(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(parquet, "MAX_FILES_PER_PARTITION", 2)
    warehouse = make_warehouse_with_cases(spark, tmp_path, 200)
    bucket_rows = warehouse.read(model.FACT).where("case_bucket = 0").take(4)
    for case in (int(row.expediente) for row in bucket_rows):
        merge.merge_changes(
            make_resolution_feed(spark, range(case, case + 1)), warehouse
        )
        assert len(list(get_bucket_path(warehouse, str(case)).glob("part-*"))) <= 3
    assert_same_rows(
        get_merge_result(warehouse).groupBy("action").count(),
        [("updated", 4), ("kept", 196)],
    )


def test_merge_quarantine_and_backfill_support_day_first_dates(spark, warehouse):
    changes_df = feed(
        spark, make_change(1, "A", "2023-01-02", "Conciliada", fecha_ingreso="2/3/2021")
    )
    merge.merge_changes(changes_df, warehouse, "d/M/yyyy")
    merged_df = warehouse.star().facts.where("expediente = 'A'")
    clean_df = quarantine_feed(
        changes_df, warehouse.path("_sorted"), "d/M/yyyy"
    ).clean.rows
    assert (
        merged_df.first().fecha_ingreso
        == clean_df.first().fecha_ingreso
        == datetime(2021, 3, 2)
    )

    path = warehouse.path("months")
    march = date(2021, 3, 1)
    backfill.write_monthly_partitions(changes_df.union(changes_df), path, "auto")
    with pytest.raises(InvalidExtractError, match="yyyy-M-d"):
        backfill.backfill_months(changes_df, path, march, march)
    backfill.backfill_months(changes_df, path, march, march, "d/M/yyyy")
    assert_same_rows(backfill.get_monthly_totals(spark, path), [(march, 1, 1, 0)])


def test_versioned_star_supports_point_in_time_queries(spark, tmp_path):
    def make_snapshot(**giros: str | None):
        return extract(
            spark, *[{"expediente": case, "giro": giro} for case, giro in giros.items()]
        )

    star = VersionedStar(spark, str(tmp_path))
    snapshots = [
        make_snapshot(A="x", B=None, C="x"),
        make_snapshot(B=" ", A="x"),
        make_snapshot(C="x", A="x", B=" "),
    ]
    assert [star.load(df) for df in snapshots] == [1, 2, 3]
    assert_same_rows(
        star.versions().select(
            "case_no", "from_load", "to_load", "ended_by", "categoria_id"
        ),
        [
            ("A", 1, None, None, 1),
            ("B", 1, 2, "changed", 2),
            ("B", 2, None, None, 3),
            ("C", 1, 2, "removed", 1),
            ("C", 3, None, None, 1),
        ],
    )
    assert_same_rows(
        star.as_of(1)["case_no", "categoria_id"], [("A", 1), ("B", 2), ("C", 1)]
    )
    assert_same_rows(star.as_of(2)["case_no", "categoria_id"], [("A", 1), ("B", 3)])

    mtimes_before_rerun = get_file_mtimes(tmp_path)
    assert star.load(snapshots[-1]) == 3
    with pytest.raises(InvalidYearError):
        star.load(extract(spark, {"giro": "new", "anio_creacion": "x"}))
    assert get_file_mtimes(tmp_path) == mtimes_before_rerun


def test_new_dimension_members_are_inserted_once_above_max_used_id(spark, warehouse):
    path = warehouse.path(model.SUPPLIER.name)
    for names in ([None, "Alfa SA", ""], ["", "Otra", None], ["Otra"]):
        changes = [
            make_change(update_id, "A", "2023-01-01", "Recibida")
            | {"razon_social": name}
            for update_id, name in enumerate(names)
        ]
        merge.add_members(feed(spark, *changes), path, model.SUPPLIER, highest_taken=40)
    members_df = warehouse.read(model.SUPPLIER.name).drop("nombre_comercial")
    assert_same_rows(members_df, [(1, "Alfa SA"), (41, None), (42, ""), (43, "Otra")])


def test_incremental_summary_with_overlapping_batches_matches_full_recompute(
    spark, awkward_dir, tmp_path, monkeypatch
):
    summary = StatusSummary(spark, str(tmp_path), read_star(spark, awkward_dir))
    changes_df = read_feed(spark, awkward_dir)
    batch_id = F.col("update_id") % 3
    summary.apply(changes_df.where(batch_id == 0))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(summary.versions, "write", lambda *_: 1 / 0)
        summary.apply(changes_df)
    summary.apply(changes_df.where(batch_id <= 1))
    summary.apply(changes_df.where(batch_id >= 1))

    recompute_sql = (
        "SELECT giro, estado_procesal, count_after FROM refresh_status_summary"
    )
    assert_same_rows(
        summary.read()
        .where("count_after <> 0")
        .select("giro", "estado_procesal", "count_after"),
        fetch_sql_rows(f"{recompute_sql} WHERE count_after <> 0", awkward_dir),
    )
    mtimes_before_rerun = get_file_mtimes(tmp_path)
    summary.apply(changes_df)
    assert get_file_mtimes(tmp_path) == mtimes_before_rerun


def test_backfill_overwrites_or_clears_only_partitions_in_range(spark, tmp_path):
    def make_extract(*filing_dates: str):
        return extract(spark, *[{"fecha_ingreso": day} for day in filing_dates])

    path = str(tmp_path)
    backfill.write_monthly_partitions(
        make_extract("2024-11-30", "2024-12-01", "2025-01-31", "undated"), path
    )
    november_mtimes = get_file_mtimes(tmp_path / "month_start=2024-11-01")
    backfill_df = make_extract(
        "2024-11-01", "2025-01-01", "2025-01-02", "2025-02-28", "2025-03-01", "undated"
    )
    for _ in range(2):
        assert (
            backfill.backfill_months(
                backfill_df, path, date(2024, 12, 1), date(2025, 2, 1)
            )
            == 3
        )
        assert_same_rows(
            backfill.get_monthly_totals(spark, path).select("month_start", "row_count"),
            [
                (date(2024, 11, 1), 1),
                (date(2025, 1, 1), 2),
                (date(2025, 2, 1), 1),
                (None, 1),
            ],
        )
    assert get_file_mtimes(tmp_path / "month_start=2024-11-01") == november_mtimes


def test_quarantine_routes_each_update_to_exactly_one_output(
    spark, awkward_dir, tmp_path
):
    changes_df = read_feed(spark, awkward_dir)
    outputs = quarantine_feed(changes_df, str(tmp_path))
    output_ids_df = outputs.clean.rows.select("update_id").union(
        outputs.quarantine.rows.select("update_id")
    )
    assert_same_rows(output_ids_df, changes_df.select("update_id").distinct())
    assert (
        outputs.clean.row_count + outputs.quarantine.row_count == output_ids_df.count()
    )


def test_supplier_consolidation_is_idempotent(spark, awkward_dir, tmp_path):
    first_run = consolidate_suppliers(read_star(spark, awkward_dir), f"{tmp_path}/once")
    tables = {model.FACT: first_run.facts, model.SUPPLIER.name: first_run.survivors}
    second_run = consolidate_suppliers(StarSchema(tables.get), f"{tmp_path}/twice")
    assert first_run.survivors.count() < first_run.id_map.count()
    assert_same_rows(second_run.survivors, first_run.survivors)
    assert second_run.facts.where("proveedor_id <> old_proveedor_id").isEmpty()
