"""Test queries on small inputs against hand-computed results, covering ties, gaps, nulls and empty strings."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quejario import model
from quejario.model import RECEIVED, RESOLVED, UNRESOLVED
from quejario.registry import QUERIES
from tests.builders import EXTRACT_SCHEMA, DEFAULT_RECORD, make_change
from tests.comparing import assert_same_rows, measured_work, to_tuples

SCHEMAS = {f"wh_{name}": schema for name, schema in model.STAR_SCHEMAS.items()} | {
    "quejas_raw": f"{EXTRACT_SCHEMA}, notas string",
    "quejas_next": EXTRACT_SCHEMA,
    "quejas_feed": model.FEED_SCHEMA,
    "csv_files": model.DELIVERY_SCHEMA,
}

# ID 9 is absent from every dimension, so tests use it as an orphan foreign key.
DIMENSIONS = {
    "wh_dim_proveedor": [(1, "Alfa SA", "Alfa"), (2, None, "")],
    "wh_dim_ubicacion": [
        (1, "Jalisco", "Centro"),
        (2, "Sonora", "Centro"),
        (3, "", ""),
    ],
    "wh_dim_categoria": [(1, "Tienda", "Comercio"), (2, "Luz", "")],
    "wh_dim_motivo": [(1, "cobro"), (2, "Demora"), (3, "")],
}


@pytest.fixture
def run(spark, tmp_path) -> Callable[..., DataFrame]:
    def run_query(query_name: str, **tables: list) -> DataFrame:
        for table_name, rows in (DIMENSIONS | tables).items():
            schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
            row_dicts = [
                row if isinstance(row, dict) else dict(zip(schema.names, row))
                for row in rows
            ]
            pq.write_table(
                pa.Table.from_pylist(row_dicts, schema),
                tmp_path / f"{table_name}.parquet",
            )
        return QUERIES[query_name](spark, str(tmp_path))

    return run_query


def fact(day: str | None, status: str = UNRESOLVED, **ids: int) -> dict:
    filed_at = day and datetime.fromisoformat(day)
    base_row = {"expediente": "E", "fecha_ingreso": filed_at, "estado_procesal": status}
    return base_row | dict.fromkeys(model.DIMENSION_IDS, 1) | ids


def records(*overrides: dict) -> list[dict]:
    return [
        {"pos": pos} | DEFAULT_RECORD | fields
        for pos, fields in enumerate(overrides, 1)
    ]


def test_monthly_trend_treats_missing_months_as_zero(run):
    days = ["2020-01-31", "2020-01-01", "2020-11-30", "2021-01-01", None]
    facts = [
        *map(fact, days),
        *(fact("2020-01-01", categoria_id=category_id) for category_id in (2, 9)),
    ]
    assert_same_rows(
        run("monthly_trend_by_sector", wh_fact_quejas=facts),
        [
            ("Comercio", date(2020, 1, 1), 2, 0, 0, None, 2 / 3, 2),
            ("Comercio", date(2020, 11, 1), 1, 0, 0, None, 1 / 3, 3),
            ("Comercio", date(2021, 1, 1), 1, 0, 2, -0.5, 2 / 3, 1),
            ("", date(2020, 1, 1), 1, 0, 0, None, 1 / 3, 1),
            (None, date(2020, 1, 1), 1, 0, 0, None, 1 / 3, 1),
        ],
    )


def test_cube_distinguishes_null_values_from_subtotals(run):
    facts = [
        fact("2020-01-01"),
        fact(None, RESOLVED, ubicacion_id=9),
        fact(None, proveedor_id=9),
    ]
    assert_same_rows(
        run("complaint_cube", wh_fact_quejas=facts).where("level IN (3, 6, 7)"),
        [
            (3, "Jalisco", None, None, 2, 2, 2),
            (3, None, None, None, 1, 0, 1),
            (6, None, None, 2020, 1, 1, 1),
            (6, None, None, None, 2, 1, 2),
            (7, None, None, None, 3, 2, 2),
        ],
    )


def test_office_outcomes_are_adjusted_for_business_mix(run):
    facts = [fact(None), fact(None, ubicacion_id=2), fact(None, RECEIVED)]
    facts += [fact(None, RESOLVED, ubicacion_id=3)] * 2 + [
        fact(None, "CONCILIADA", ubicacion_id=9)
    ]
    assert_same_rows(
        run("office_outcomes", wh_fact_quejas=facts),
        [
            ("Centro", 1, 0, 2, 0, 1.0, 2.0),
            ("", 0, 2, 0, 0, 1.0, 0.0),
            (None, 0, 0, 0, 1, 0.0, None),
        ],
    )


def test_supplier_track_record_counts_only_prior_days(run):
    facts = [fact("2021-01-01"), fact("2021-01-01 09:00", RESOLVED), fact(None)]
    facts += [fact("2021-04-01"), fact("2021-04-02")]
    result_df = run("supplier_track_record", wh_fact_quejas=facts)
    expected = [
        (0, 0, 0, None),
        (0, 0, 0, None),
        (None,) * 4,
        (2, 1, 2, 90),
        (3, 2, 1, 1),
    ]
    assert_same_rows(result_df[result_df.columns[4:]], expected)


def test_supplier_scorecard_ignores_blanks_and_breaks_ties_by_code_point(run):
    facts = [fact("2021-05-01"), fact("2020-01-02", RESOLVED, motivo_id=2)]
    facts += [fact(None, RECEIVED, motivo_id=3, ubicacion_id=3)] * 2 + [
        fact(None, proveedor_id=9)
    ]
    assert_same_rows(
        run("supplier_scorecard", wh_fact_quejas=facts),
        [
            (
                1,
                "Alfa SA",
                "Alfa",
                4,
                1,
                1,
                0.5,
                1,
                "Demora",
                date(2020, 1, 2),
                date(2021, 5, 1),
            ),
            (2, None, "", 0, 0, 0, None, 0, None, None, None),
        ],
    )


def test_unresolved_streak_spans_year_boundary_and_ends_at_gap(run):
    days = [
        "2020-11-30",
        "2020-12-01",
        "2020-12-01",
        "2021-01-31",
        "2021-03-01",
        "2021-04-01",
    ]
    facts = [*map(fact, days), fact(None), fact("2021-02-01", RESOLVED)]
    result_df = run("unresolved_streaks", wh_fact_quejas=facts)
    assert_same_rows(result_df, [(1, date(2020, 11, 1), date(2021, 1, 1), 3, 4)])


def test_backlog_forward_fills_end_of_day_case_state(run):
    changes = [
        make_change(1, "A", "2022-12-01", RECEIVED),
        make_change(3, " A", "2023-04-29 23:59:59", RESOLVED, area_responsable=None),
        make_change(2, "A", "2023-04-29 23:59:59", UNRESOLVED),
        make_change(4, "B", "2023-04-30", RESOLVED, area_responsable=" "),
        make_change(5, "C", "2023-05-01", RECEIVED),
    ]
    result_df = run("daily_status_backlog", quejas_feed=changes)
    assert result_df.count() == 121
    assert_same_rows(
        result_df.where("day >= '2023-04-28'"),
        [
            (date(2023, 4, 28), "Centro", RECEIVED, 1),
            (date(2023, 4, 29), None, RESOLVED, 1),
            (date(2023, 4, 30), None, RESOLVED, 1),
            (date(2023, 4, 30), "", RESOLVED, 1),
        ],
    )


def test_resolution_time_uses_first_decision_and_interpolates_percentiles(run):
    changes = [
        make_change(1, "A", "2022-01-04 23:00", RESOLVED),
        make_change(2, "A", "2022-06-01", UNRESOLVED),
        make_change(3, "B", "2022-01-14", UNRESOLVED),
        make_change(4, "before filing", "2022-01-03", RESOLVED),
        make_change(5, "undated", "2022-02-01", RESOLVED, fecha_ingreso="?"),
    ]
    result_df = run("resolution_time_by_giro", quejas_feed=changes * 2)
    assert_same_rows(result_df, [("Tienda", 2, 5.0, 5.0, 9.0)])


def test_dedupe_cases_counts_versions_by_content_and_shuffles_full_rows_once(
    run, capsys
):
    raw_rows = records(
        {"giro": None, "sector": "x"},
        {"giro": "N/A", "sector": " x", "_id": "7"},
        {"giro": "x", "sector": None},
        {"giro": " ", "sector": "x", "expediente": "E-1 "},
        {"expediente": "e-1"},
    )
    result_df = run("dedupe_cases", quejas_raw=raw_rows)
    result_df.explain()
    assert capsys.readouterr().out.count("partial_max_by") == 1
    expected = [("E-1", 4, "", 4, 3), ("e-1", 5, "Tienda", 1, 1)]
    assert_same_rows(
        result_df["case_no", "pos", "giro", "records", "versions"], expected
    )


def test_quality_checks_use_single_scan_and_skip_inapplicable_rows(spark, run):
    raw_rows = records(
        {
            "_id": "1",
            "expediente": "A",
            "fecha_ingreso": "1999-12-31",
            "anio_creacion": "1999",
        },
        {
            "_id": "1.0",
            "expediente": " A",
            "fecha_ingreso": "2025-12-31",
            "anio_creacion": "2024",
        },
        {"_id": "2", "expediente": "a", "fecha_ingreso": "soon", "razon_social": " "},
        {
            "_id": "x",
            "expediente": "A ",
            "fecha_ingreso": "2000-1-1",
            "anio_creacion": None,
        },
    )
    result_df = run("data_quality_checks", quejas_raw=raw_rows)
    with measured_work(spark) as metrics:
        check_results = to_tuples(result_df)
    assert metrics["rows_read"] == len(raw_rows)
    assert sorted(check_results) == [
        ("case_unique", 4, 3, False),
        ("date_in_range", 3, 1, False),
        ("date_parsed", 4, 1, False),
        ("id_present", 4, 1, False),
        ("id_unique", 3, 2, False),
        ("status_known", 4, 0, True),
        ("supplier_named", 4, 1, False),
        ("year_matches_date", 2, 1, False),
    ]


def test_snapshot_diff_compares_latest_cleaned_row_per_case(run):
    old_snapshot = records(
        {"giro": "x"}, {}, {"expediente": "B", "sector": None}, {"expediente": "C"}
    )
    new_snapshot = records(
        {"expediente": "D"},
        {"expediente": " E-1", "anio_creacion": "2022.0", "_id": "5"},
        {"expediente": "B", "sector": " ", "estado_procesal": RESOLVED},
    )
    assert_same_rows(
        run("extract_snapshot_diff", quejas_raw=old_snapshot, quejas_next=new_snapshot),
        [
            ("B", "changed", "estado_procesal,sector", UNRESOLVED, RESOLVED),
            ("C", "removed", None, UNRESOLVED, None),
            ("D", "added", None, None, UNRESOLVED),
        ],
    )


def test_column_profile_excludes_null_tokens_from_value_stats(run):
    raw_rows = records(
        *[{"giro": giro} for giro in ["NA", " 7.0", "2024-2-29", "é", "é", "z", "z"]]
    )
    assert_same_rows(
        run("column_profile", quejas_raw=raw_rows).where(
            "column_name IN ('giro', 'notas')"
        ),
        [
            ("giro", 1, 4, 1, 1, 1, 1, 9, "z", 2),
            ("notas", 7, 0, 0, 0, 0, None, None, None, 0),
        ],
    )


def test_resent_files_are_detected_by_content_regardless_of_name(run):
    files = [
        (4, "b", "é"),
        (2, "a", "é"),
        (3, "a", "É"),
        (5, "c", None),
        (6, "c", None),
    ]
    assert_same_rows(run("resent_files", csv_files=files), [(4, "b", 2, 2, 2)])


def test_most_frequent_sector_excludes_nulls_and_blanks(run):
    raw_rows = records(
        *[{"sector": sector} for sector in ["a", "B", None, None, " "]], {"giro": None}
    )
    assert_same_rows(
        run("misfiled_sectors", quejas_raw=raw_rows),
        [
            ("Tienda", "a", "B", 1, 0.2),
            ("Tienda", None, "B", 2, 0.4),
            ("Tienda", "", "B", 1, 0.2),
        ],
    )
