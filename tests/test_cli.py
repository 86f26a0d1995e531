from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from quejario.cli import main
from quejario.session import settings
from tests.builders import make_change, feed
from tests.comparing import assert_same_rows
from tests.test_refresh import SAMPLE_CSV, EXPECTED_STAR_TABLES


@pytest.fixture
def run(spark, tmp_path):
    """Yield a CLI runner that replaces @ in the command with the test's temporary directory."""
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "quejas.csv").write_bytes(SAMPLE_CSV.encode())
    with settings(spark, {"spark.sql.session.timeZone": "UTC"}):
        yield lambda command, *args: main(
            [*command.replace("@", str(tmp_path)).split(), *args]
        )


def test_pipeline_stages_run_individually(spark, run, tmp_path, capsys):
    assert run("extract --source @/in/quejas.csv --landing @/raw") == 0
    assert run("preview --extract @/raw") == 0
    assert "fecha_ingreso: timestamp_ntz" in capsys.readouterr().out
    assert run("check --extract @/raw --first 2022-01-01 --last 2022-12-31") == 1
    assert run("transform --extract @/raw --clean @/clean") == 0
    assert run("publish --clean @/clean --warehouse @/a") == 0
    assert run("load --extract @/raw --warehouse @/b") == 0
    for name in "ab":
        facts_df = spark.read.parquet(f"{tmp_path}/{name}/fact_quejas").drop(
            "case_bucket"
        )
        assert_same_rows(facts_df, EXPECTED_STAR_TABLES["fact_quejas"])

    assert run("store-by-month --extract @/raw --clean @/months") == 0
    march_args = "--first 2022-03-01 --last 2022-03-31"
    assert run(f"backfill --extract @/raw --clean @/months {march_args}") == 0
    assert spark.read.parquet(f"{tmp_path}/months").count() == 6


def test_downstream_commands_run_on_refreshed_warehouse(spark, run, tmp_path, capsys):
    assert run("refresh-files --source @/in --root @/out") == 0
    assert "Energía" in capsys.readouterr().out
    feed(spark, make_change(1, "E-3", "2023-01-01", "En Proceso")).write.parquet(
        f"{tmp_path}/feed"
    )
    assert (
        run("summarise --feed @/feed --warehouse @/out/warehouse --root @/summary") == 0
    )
    assert (
        run(
            "stream star-load --inbox @/feed --root @/stream --warehouse @/out/warehouse"
        )
        == 0
    )
    assert run("merge --feed @/feed --warehouse @/out/warehouse") == 0
    assert run("export --warehouse @/out/warehouse --output @/flat") == 0
    assert run("consolidate --warehouse @/out/warehouse --root @/consolidated") == 0
    assert (
        run(
            "train-risk --warehouse @/out/warehouse --before 2023-01-01 --model @/model"
        )
        == 0
    )
    assert (
        run("score-risk --warehouse @/out/warehouse --model @/model --output @/risks")
        == 0
    )
    assert pq.read_table(tmp_path / "risks")["expediente"].to_pylist() == ["E-3"]

    assert (
        run("query top_unresolved_giros --tables @/out/warehouse --output @/top") == 0
    )
    assert pq.read_table(tmp_path / "top")["total_quejas"].to_pylist() == [1, 1, 1]
    assert (
        run(
            "sql --warehouse @/out/warehouse", "SELECT max(expediente) FROM fact_quejas"
        )
        == 0
    )
    assert "E-8" in capsys.readouterr().out


def test_extract_files_reads_from_directory_or_table(run, awkward_dir, capsys):
    assert run("extract-files --source @/in --landing @/a") == 0
    assert "landed" in capsys.readouterr().out
    table_path = f"{awkward_dir}/csv_files.parquet"
    assert run(f"extract-files --source {table_path} --as-table --landing @/b") == 0
    assert "malformed" in capsys.readouterr().out


def test_missing_source_returns_exit_code_one(run, caplog):
    assert run("refresh --source @/absent.csv --root @/out") == 1
    assert "no source file" in caplog.text
