"""Test report edge cases on datasets small enough to verify by hand."""

from __future__ import annotations

from datetime import datetime, timedelta

from quejario import model
from quejario.cases import history, timing
from quejario.operators.star import StarSchema
from quejario.reports import places
from quejario.suppliers import activity
from tests.builders import make_change, feed, make_df
from tests.comparing import assert_same_rows

AS_OF_DATE = datetime(2022, 12, 31)


def facts(spark, *rows: dict):
    defaults = {
        "expediente": "E",
        "fecha_ingreso": AS_OF_DATE,
        "estado_procesal": model.UNRESOLVED,
    }
    dimension_ids = dict.fromkeys(model.DIMENSION_IDS, 1)
    return make_df(
        spark, model.FACT_SCHEMA, [defaults | dimension_ids | row for row in rows]
    )


def make_complaint(days_ago: int, supplier: int = 1) -> dict:
    return {
        "fecha_ingreso": AS_OF_DATE - timedelta(days=days_ago),
        "proveedor_id": supplier,
    }


def test_age_band_boundaries_are_inclusive(spark):
    rows = [make_complaint(age) for age in (-1, 0, 30, 31, 90, 91, 365, 366)] + [
        {"fecha_ingreso": None}
    ]
    tables = {
        model.FACT: facts(
            spark, *[row | {"estado_procesal": model.RECEIVED} for row in rows]
        ),
        model.LOCATION.name: make_df(spark, model.LOCATION.schema, []),
    }
    bands_df = places.aging_by_office(StarSchema(tables.get), AS_OF_DATE.date()).select(
        "band", "complaints", "oldest_days"
    )
    bounded_bands = [("0-30", 2, 30), ("31-90", 2, 90), ("91-365", 2, 365)]
    assert_same_rows(
        bands_df,
        [("future", 1, -1), *bounded_bands, ("366+", 1, 366), ("undated", 1, None)],
    )


def test_spike_must_exceed_four_times_trailing_28_day_mean(spark):
    prior_rows = (
        [make_complaint(28, 1)] * 35
        + [make_complaint(28, 2)] * 34
        + [make_complaint(29, 3)] * 35
    )
    current_rows = [make_complaint(0, supplier) for supplier in (1, 2, 3)] * 5 + [
        make_complaint(0, 4)
    ] * 4
    spikes_df = (
        activity.detect_spikes(facts(spark, *prior_rows, *current_rows))
        .where("complaints <= 5")
        .drop("day")
    )
    assert_same_rows(spikes_df, [(2, 5, 34, 5 * 28 / 34), (3, 5, 0, None)])


def test_pareto_tier_ends_when_preceding_cumulative_share_reaches_threshold(spark):
    counts = {9: 80, 8: 15, 2: 2, 1: 2, 3: 1}
    rows = [
        make_complaint(0, supplier)
        for supplier, count in counts.items()
        for _ in range(count)
    ]
    tiers_df = activity.pareto_analysis(facts(spark, *rows)).select(
        "place", "proveedor_id", "tier"
    )
    assert_same_rows(
        tiers_df, [(1, 9, "A"), (2, 8, "B"), (3, 1, "C"), (4, 2, "C"), (5, 3, "C")]
    )


def test_reverted_status_starts_new_version_even_at_same_timestamp(spark):
    statuses = ["Recibida", "Recibida", "Conciliada", "Recibida", "Recibida"]
    dates = ["2023-01-01", "2023-01-02", "2023-01-03", "2023-01-03", "2023-01-09"]
    changes = [
        make_change(change_id, "A", *event)
        for change_id, event in enumerate(zip(dates, statuses))
    ]
    history_df = history.build_status_history(
        feed(spark, *reversed(changes), changes[2])
    )
    jan_1 = datetime(2023, 1, 1)
    jan_3 = datetime(2023, 1, 3)
    assert_same_rows(
        history_df.select("version", "valid_from", "valid_to", "changes"),
        [(1, jan_1, jan_3, 2), (2, jan_3, jan_3, 1), (3, jan_3, None, 2)],
    )


def test_survival_curve_right_censors_open_cases(spark):
    changes_df = feed(
        spark,
        make_change(1, "quick", "2023-01-01", "Recibida"),
        make_change(2, "quick", "2023-01-03", "Conciliada"),
        make_change(3, "slow", "2023-01-01", "Recibida"),
        make_change(4, "slow", "2023-01-11", "Desistida"),
        make_change(5, "old", "2023-01-01", "Recibida"),
        make_change(6, "young", "2023-01-06", "Recibida"),
    )
    curve_df = timing.compute_survival_curves(changes_df).drop("area_responsable")
    assert_same_rows(curve_df, [(2, 4, 1, 0.75), (5, 3, 0, 0.75), (10, 2, 1, 0.375)])
