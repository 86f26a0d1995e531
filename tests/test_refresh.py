"""Test the full refresh and its stages on synthetic files small enough to verify by hand."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from quejario import model
from quejario.errors import (
    InvalidYearError,
    InvalidExtractError,
    MissingColumnsError,
    IncompleteLoadError,
)
from quejario.operators.cleaning import clean_rows
from quejario.plans.extract import extract_deliveries, extract_file
from quejario.plans.load import load, publish_star
from quejario.plans.refresh import (
    CLEAN_DIR,
    LANDED_FILE_DIR,
    REJECTED_FILES_DIR,
    RefreshPipeline,
)
from quejario.plans.transform import transform
from quejario.quality.audits import expected_row_counts, reconcile
from quejario.reports.business import TOP_UNRESOLVED_SQL, top_values
from quejario.sources.catalog import register_tables
from quejario.sources.csv_records import read_delivery_records
from quejario.sources.warehouse import Warehouse
from quejario.storage.parquet import write_table
from tests.builders import DEFAULT_RECORD, dying_in_a_swap, extract, make_df
from tests.comparing import assert_same_rows, get_file_mtimes, measured_work, to_tuples

HEADER = ",".join(model.COLUMNS) + "\n"
RECORD = ",".join(DEFAULT_RECORD.values()) + "\n"
SAMPLE_CSV = HEADER + (
    "1,,2022-01-03,2022,No Conciliada,Omega SA,Omega,Viajes,Turismo,Sur,Yucatán,Demora\n"
    '2,E-2,2022-01-04,2022.0,No Conciliada,"Zeta, SA",Zeta,'
    "Tienda,Comercio,Centro,Jalisco,Garantía\n"
    "3,E-3,2022-01-05,2022, No Conciliada ,Alfa SA,N/A,Energía,Servicios,Norte,Sonora,Cobro\n"
    "4, E-4 ,2022-02-30,,No Conciliada, Alfa SA ,,Energía ,Industria,Norte,Sonora,\n"
    "5,E-5,,2022,Conciliada,Beta SA,Beta,Taller,Autos,Sur,Oaxaca,Demora\n"
    "6,E-6,2022-03-01,2022,NULL,Beta SA,Beta,Taller,Autos,Sur,Oaxaca,Demora\n"
    "7,E-7,2022-03-02,2022,  ,ALFA SA, ,Energía,Servicios,Norte,Sonora,Cobro\n"
    '8,E-8,2022-03-03,2022,No Conciliada,"Casa ""Sol""",Sol,,,,,\n'
    '9,E-2,2022-03-04,2022,no conciliada,"Zeta, SA",Zeta,Tienda,Comercio,Centro,Jalisco,Garantía\n'
)
EXPECTED_STAR_TABLES = {
    "fact_quejas": [
        (2, "E-2", datetime(2022, 1, 4), 2022, "No Conciliada", 1, 1, 1, 1),
        (3, "E-3", datetime(2022, 1, 5), 2022, "No Conciliada", 2, 2, 2, 2),
        (4, " E-4 ", None, None, "No Conciliada", 2, 2, 3, 3),
        (7, "E-7", datetime(2022, 3, 2), 2022, "", 3, 2, 2, 2),
        (8, "E-8", datetime(2022, 3, 3), 2022, "No Conciliada", 4, 3, 4, 3),
        (9, "E-2", datetime(2022, 3, 4), 2022, "no conciliada", 1, 1, 1, 1),
    ],
    "dim_proveedor": [
        (1, "Zeta, SA", "Zeta"),
        (2, "Alfa SA", None),
        (3, "ALFA SA", ""),
        (4, 'Casa "Sol"', "Sol"),
    ],
    "dim_ubicacion": [
        (1, "Jalisco", "Centro"),
        (2, "Sonora", "Norte"),
        (3, None, None),
    ],
    "dim_categoria": [
        (1, "Tienda", "Comercio"),
        (2, "Energía", "Servicios"),
        (3, "Energía", "Industria"),
        (4, None, None),
    ],
    "dim_motivo": [(1, "Garantía"), (2, "Cobro"), (3, None)],
}


def write_source_file(directory: Path, content: str) -> str:
    (directory / "source.csv").write_bytes(content.encode())
    return str(directory / "source.csv")


def make_deliveries_df(spark, contents: dict[int, str | None]):
    rows = [(file_id, "lote.csv", content) for file_id, content in contents.items()]
    return make_df(spark, model.DELIVERY_SCHEMA, rows)


def test_refresh_builds_expected_star_schema_and_is_idempotent(spark, tmp_path):
    source = write_source_file(tmp_path, SAMPLE_CSV)
    root = f"{tmp_path}/out"
    for _ in range(2):
        run = RefreshPipeline(spark, root).from_file(source)
        assert (
            run.clean.rows_before,
            run.clean.rows_dropped,
            run.clean.rows_after,
        ) == (9, 3, 6)
        assert run.clean.unparsed_dates == 1
        assert run.row_counts == {
            name: len(rows) for name, rows in EXPECTED_STAR_TABLES.items()
        }
        for name, rows in EXPECTED_STAR_TABLES.items():
            assert_same_rows(spark.table(name), rows)

    expected_ranking = [("Energía", 2), ("Tienda", 1), (None, 1)]
    assert to_tuples(spark.sql(TOP_UNRESOLVED_SQL)) == expected_ranking
    assert to_tuples(top_values(run.warehouse.star())) == expected_ranking
    raw_rows = spark.read.parquet(f"{root}/{LANDED_FILE_DIR}").orderBy("pos").collect()
    assert len(raw_rows) == 9
    assert (raw_rows[2].estado_procesal, raw_rows[2].nombre_comercial) == (
        " No Conciliada ",
        "N/A",
    )


@pytest.mark.parametrize(
    ("content", "error", "message"),
    [
        ("\n \n", InvalidExtractError, "empty"),
        (HEADER + RECORD.replace("\n", ",\n"), InvalidExtractError, "malformed"),
        (HEADER + RECORD + '2,"E-2\n' + RECORD, InvalidExtractError, "malformed"),
        (HEADER.replace("giro,sector", "GIRO"), MissingColumnsError, "giro, sector"),
    ],
)
def test_invalid_file_aborts_refresh_without_writing_output(
    spark, tmp_path, content, error, message
):
    with pytest.raises(error, match=message):
        RefreshPipeline(spark, f"{tmp_path}/out").from_file(
            write_source_file(tmp_path, content)
        )
    assert not (tmp_path / "out").exists()


def test_extract_file_writes_only_one_scratch_copy(spark, tmp_path):
    source = write_source_file(tmp_path, HEADER + RECORD * 1000)
    with measured_work(spark) as metrics:
        assert extract_file(spark, source, f"{tmp_path}/out").row_count == 1000
    assert metrics["rows_written"] < 2010


def test_extract_file_rejects_non_utf8_encoding(spark, tmp_path):
    (tmp_path / "latin.csv").write_bytes(SAMPLE_CSV.encode("latin-1"))
    with pytest.raises(InvalidExtractError, match="malformed"):
        extract_file(spark, f"{tmp_path}/latin.csv", f"{tmp_path}/out")


def test_refresh_supports_source_and_output_on_non_default_filesystem(spark, tmp_path):
    write_source_file(tmp_path, SAMPLE_CSV)
    mount_key = "fs.viewfs.mounttable.lake.link./data"
    spark.sparkContext._jsc.hadoopConfiguration().set(mount_key, tmp_path.as_uri())
    for _ in range(2):
        RefreshPipeline(spark, "viewfs://lake/data/out").from_file(
            "viewfs://lake/data/source.csv"
        )
    assert_same_rows(spark.table(model.FACT), EXPECTED_STAR_TABLES[model.FACT])


def test_extract_file_rejects_output_path_overlapping_source(spark, tmp_path):
    source = write_source_file(tmp_path, SAMPLE_CSV)
    with pytest.raises(ValueError, match="overlaps"):
        extract_file(spark, source, str(tmp_path))
    assert Path(source).exists()


def test_extra_columns_are_kept_in_clean_table_but_not_star_schema(spark, tmp_path):
    content = (
        f"a.b,GIRO,pos,,{HEADER.strip()},giro\n x ,y,N/A,z,{RECORD.strip()},second\n"
    )
    run = RefreshPipeline(spark, f"{tmp_path}/out").from_file(
        write_source_file(tmp_path, content)
    )
    row = run.clean.rows.first().asDict()
    extras = {name: row[name] for name in row if name not in ("pos", *model.COLUMNS)}
    assert extras == {"a.b": " x ", "GIRO_2": "y", "pos_3": None, "_4": "z"}
    assert row["giro"] == "Tienda"
    assert spark.table(model.FACT).columns == list(model.FACT_COLUMNS)


def test_header_only_file_creates_empty_tables_with_expected_schemas(spark, tmp_path):
    RefreshPipeline(spark, f"{tmp_path}/out").from_file(
        write_source_file(tmp_path, HEADER)
    )
    for name, schema in model.STAR_SCHEMAS.items():
        table_df = spark.table(name)
        assert ", ".join(map(" ".join, table_df.dtypes)) == schema
        assert table_df.isEmpty()


def test_invalid_year_or_missing_column_fails_and_preserves_existing_output(
    spark, tmp_path
):
    dropped_row = {"anio_creacion": "2022.5", "expediente": "N/A"}
    run = RefreshPipeline(spark, str(tmp_path)).from_extract(
        extract(spark, {}, dropped_row)
    )
    mtimes_before = get_file_mtimes(tmp_path)
    invalid_df = extract(spark, {}, {"anio_creacion": "2022.5"})
    with pytest.raises(InvalidYearError, match="2022.5"):
        transform(invalid_df, f"{tmp_path}/{CLEAN_DIR}")
    with pytest.raises(InvalidYearError):
        load(invalid_df, run.warehouse)
    with pytest.raises(MissingColumnsError, match="giro"):
        load(extract(spark, {}).withColumnRenamed("giro", "GIRO"), run.warehouse)
    assert get_file_mtimes(tmp_path) == mtimes_before


class SimulatedFailure(Exception):
    pass


def fail_after_table(table_name: str):
    def on_progress(name: str, row_count: int) -> None:
        if name == table_name:
            raise SimulatedFailure

    return on_progress


def test_interrupted_load_blocks_reads_and_resumes_after_completed_tables(
    spark, tmp_path
):
    root = str(tmp_path)
    next_df = extract(spark, {"razon_social": "B"}, {"razon_social": "C"})
    warehouse = (
        RefreshPipeline(spark, root).from_extract(extract(spark, {}, {}, {})).warehouse
    )
    with pytest.raises(SimulatedFailure):
        RefreshPipeline(
            spark, root, progress=fail_after_table("dim_proveedor")
        ).from_extract(next_df)
    with pytest.raises(IncompleteLoadError):
        register_tables(spark, warehouse.root)
    with pytest.raises(IncompleteLoadError):
        warehouse.star()

    mtimes_before = get_file_mtimes(warehouse.path("dim_proveedor"))
    star = RefreshPipeline(spark, root).from_extract(next_df).warehouse.star()
    assert get_file_mtimes(warehouse.path("dim_proveedor")) == mtimes_before
    suppliers_df = star.describe(star.facts).select("proveedor_id", "razon_social")
    assert_same_rows(suppliers_df, [(1, "B"), (2, "C")])


def test_interrupted_load_restarts_when_extract_changes(spark, tmp_path):
    root = str(tmp_path)
    b = {"razon_social": "B"}
    c = {"razon_social": "C"}
    with pytest.raises(SimulatedFailure):
        RefreshPipeline(
            spark, root, progress=fail_after_table("dim_motivo")
        ).from_extract(extract(spark, b, c))
    RefreshPipeline(spark, root).from_extract(extract(spark, c, b))
    assert_same_rows(spark.table("dim_proveedor"), [(1, "C", "Alfa"), (2, "B", "Alfa")])


def test_truncated_load_manifest_is_treated_as_incomplete(spark, tmp_path):
    (tmp_path / "_load.json").write_text('{"load_id": "')
    with pytest.raises(IncompleteLoadError):
        Warehouse(spark, str(tmp_path)).star()


def test_denormalized_star_schema_matches_clean_table(spark, awkward_dir, tmp_path):
    raw_df = spark.read.parquet(f"{awkward_dir}/quejas_raw.parquet").repartition(5)
    run = RefreshPipeline(spark, str(tmp_path)).from_extract(raw_df)
    star = run.warehouse.star()
    assert_same_rows(
        star.describe(star.facts).select(*model.COLUMNS),
        run.clean.rows.select(*model.COLUMNS),
    )
    arrow_table = pq.read_table(tmp_path / CLEAN_DIR)
    assert str(arrow_table.schema.field("fecha_ingreso").type) == "timestamp[us]"


def test_reingesting_file_replaces_only_its_own_records(spark, tmp_path):
    def make_csv(case_id: str, num_records: int) -> str:
        return HEADER + RECORD.replace("E-1", case_id) * num_records

    first_batch = {file_id: make_csv("old", 2) for file_id in (1, 2, 3, 5000, 9000)}
    extract_deliveries(
        make_deliveries_df(spark, first_batch | {4: "a,b\n1,2"}), str(tmp_path)
    )
    unaffected_partition_mtimes = get_file_mtimes(tmp_path / "shelves" / "shelf=4")
    second_batch = {1: make_csv("new", 1), 2: None, 9000: HEADER}
    landing = extract_deliveries(make_deliveries_df(spark, second_batch), str(tmp_path))

    counts_df = landing.records.groupBy("file_id", "expediente").count()
    assert_same_rows(
        counts_df, [(1, "new", 1), (2, "old", 2), (3, "old", 2), (5000, "old", 2)]
    )
    assert (
        get_file_mtimes(tmp_path / "shelves" / "shelf=4") == unaffected_partition_mtimes
    )

    with dying_in_a_swap(losing=tmp_path / "shelves" / "shelf=0"):
        extract_deliveries(
            make_deliveries_df(spark, {3: make_csv("new", 1)}), str(tmp_path)
        )
    landing = extract_deliveries(make_deliveries_df(spark, second_batch), str(tmp_path))
    counts_df = landing.records.groupBy("file_id", "expediente").count()
    assert_same_rows(
        counts_df, [(1, "new", 1), (2, "old", 2), (3, "new", 1), (5000, "old", 2)]
    )


def test_invalid_files_are_reported_without_blocking_valid_files(spark, tmp_path):
    contents = {
        1: HEADER + RECORD.replace("Alfa SA", "Lost") + RECORD.replace(",2022,", ",x,"),
        2: "giro\nTienda\n",
        3: None,
        4: "canal," + HEADER + "web," + RECORD,
    }
    run = RefreshPipeline(spark, str(tmp_path)).from_files(
        read_delivery_records(make_deliveries_df(spark, contents))
    )
    rejected_df = spark.read.parquet(f"{tmp_path}/{REJECTED_FILES_DIR}").select(
        "file_id", "verdict"
    )
    assert_same_rows(
        rejected_df, [(1, "bad_year"), (2, "missing_columns"), (3, "absent")]
    )
    assert_same_rows(spark.table("dim_proveedor"), [(1, "Alfa SA", "Alfa")])
    assert run.clean.rows.first().extra_columns == {"canal": "web"}


def test_auto_date_format_infers_most_common_format(spark, tmp_path):
    dates = [
        "2022-01-04",
        "2022-03-13T00:30:00",
        "2022-3-14 10:00:00",
        "sin fecha",
        "sin fecha",
    ]
    raw_df = extract(spark, *[{"fecha_ingreso": date} for date in dates])
    clean_df = transform(raw_df, str(tmp_path), date_format="auto").rows
    assert_same_rows(
        clean_df.select("pos", "fecha_ingreso").dropna(),
        [(2, datetime(2022, 3, 13, 0, 30)), (3, datetime(2022, 3, 14, 10))],
    )


def test_reconcile_detects_missing_duplicated_and_changed_rows(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    swapped_row = {"giro": None, "sector": "x"}
    load(extract(spark, {}, {}, {}, swapped_row), warehouse)
    expected_df = extract(
        spark, {}, {"giro": "x", "sector": None}, {"fecha_ingreso": "sin fecha"}
    )
    report_df = reconcile(clean_rows(expected_df), warehouse.star())
    assert_same_rows(report_df, [(2022, 2, 4, 1, 3), (None, 1, 0, 1, 0)])


@pytest.mark.parametrize("target", ["", "notes.txt"])
def test_transform_does_not_overwrite_non_table_paths(spark, tmp_path, target):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        transform(extract(spark, {}), str(tmp_path / target))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


@pytest.mark.parametrize("foreign", ["a.txt", "notes.txt", "part-500.csv", "z"])
def test_write_table_detects_unrelated_file_among_many_part_files(
    spark, tmp_path, foreign
):
    for name in [*(f"part-{index}.parquet" for index in range(1000)), foreign]:
        (tmp_path / name).touch()
    with pytest.raises(FileExistsError):
        write_table(spark.range(1), str(tmp_path))
    assert len(list(tmp_path.iterdir())) == 1001


def test_all_dimensions_are_built_in_one_scan_of_extract(spark, tmp_path):
    extract(spark, *[{}] * 1000).write.parquet(f"{tmp_path}/raw")
    raw_df = spark.read.parquet(f"{tmp_path}/raw")
    with measured_work(spark) as audit_metrics:
        expected_row_counts(clean_rows(raw_df)).collect()
    with measured_work(spark) as publish_metrics:
        publish_star(clean_rows(raw_df), Warehouse(spark, f"{tmp_path}/star"))
    assert audit_metrics["rows_read"] == 1000
    assert 2000 <= publish_metrics["rows_read"] < 2100
