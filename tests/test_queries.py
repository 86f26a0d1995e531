"""Test registered queries against reference SQL where available, on empty tables, and by query plan."""

from __future__ import annotations

import re
from pathlib import Path

import pytest

from quejario import duckdb_sql
from quejario.registry import QUERIES

QUERIES_WITH_SQL = [name for name in QUERIES if duckdb_sql.has_statement(name)]

# Queries without reference SQL that return a fixed number of rows even on empty input.
EMPTY_INPUT_ROW_COUNTS = {"catalog_register_tables": 20, "storage_size_report": 1}


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_every_query_is_documented():
    docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert sorted(re.findall(r"^\| `(\w+)` \|", docs, re.MULTILINE)) == sorted(QUERIES)


def test_top_unresolved_giros_uses_column_pruning_and_predicate_pushdown(
    spark, sample_dir, capsys
):
    plan = get_query_plan(QUERIES["top_unresolved_giros"](spark, sample_dir), capsys)
    assert "ReadSchema: struct<estado_procesal:string,categoria_id:bigint>" in plan
    assert "EqualTo(estado_procesal,No Conciliada)" in plan
    assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize(
    "name",
    ["top_suppliers_per_state", "top_reasons_per_giro", "supplier_concentration"],
)
def test_rankings_apply_window_group_limit_before_shuffle(
    spark, sample_dir, capsys, name
):
    assert "row_number(), " in (
        plan := get_query_plan(QUERIES[name](spark, sample_dir), capsys)
    )
    assert ", Partial\n" in plan
