"""Test the models for holdout accuracy and against exact reference solutions."""

from __future__ import annotations

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from quejario import model
from quejario.learning import forecast, giro_rules, risk, segments, topics
from quejario.learning.adjusted_rates import fit_adjusted_rates
from quejario.operators.star import StarSchema
from quejario.registry import QUERIES
from quejario.sources.tables import read_star
from quejario.suppliers.peers import find_nearest_peers
from tests.builders import make_df
from tests.comparing import assert_same_rows, fetch_sql_rows, to_tuples

SPLIT_DATE = date(2022, 1, 1)
UNRESOLVED_FILTER = "estado_procesal = 'No Conciliada'"
DECIDED_FILTER = "estado_procesal IN ('Conciliada', 'No Conciliada')"


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    if request.param == "awkward_dir":
        request.getfixturevalue("large_scale")
    return request.getfixturevalue(request.param)


def with_facts(star: StarSchema, facts_df) -> StarSchema:
    return StarSchema(lambda name: facts_df if name == model.FACT else star.table(name))


def test_risk_model_beats_baseline_on_holdout(spark, sample_dir):
    scored = to_tuples(QUERIES["unresolved_risk_model"](spark, sample_dir))
    label_sql = f"{UNRESOLVED_FILTER} FROM wh_fact_quejas WHERE {DECIDED_FILTER} AND fecha_ingreso"
    holdout = fetch_sql_rows(
        f"SELECT _id, expediente, proveedor_id, {label_sql} >= '{SPLIT_DATE}'",
        sample_dir,
    )
    assert_same_rows([row[:4] for row in scored], holdout)

    base_rate = np.mean(
        fetch_sql_rows(f"SELECT {label_sql} < '{SPLIT_DATE}'", sample_dir)
    )
    outcome, probability = np.array([row[3:] for row in scored]).T
    assert np.mean((outcome - probability) ** 2) < 0.92 * np.mean(
        (outcome - base_rate) ** 2
    )


def test_risk_model_does_not_leak_holdout_labels(spark, awkward_dir, tmp_path):
    star = read_star(spark, awkward_dir)
    is_holdout = F.expr(f"fecha_ingreso >= '{SPLIT_DATE}' AND {DECIDED_FILTER}")
    status = F.when(is_holdout, model.RESOLVED).otherwise(F.col("estado_procesal"))
    relabelled_star = with_facts(star, star.facts.withColumn("estado_procesal", status))
    scored_df, errors = risk.backtest(star, SPLIT_DATE, f"{tmp_path}/a")
    rescored_df, _ = risk.backtest(relabelled_star, SPLIT_DATE, f"{tmp_path}/b")
    probabilities = [
        sorted(to_tuples(df.select("probability"))) for df in (scored_df, rescored_df)
    ]
    assert (
        np.allclose(*probabilities, atol=1e-6)
        and 0 < np.min(probabilities)
        and np.max(probabilities) < 1
    )
    assert errors.model == pytest.approx(
        np.mean([(y - p) ** 2 for *_, y, p in to_tuples(scored_df)])
    )


def test_risk_defaults_to_one_half_without_training_data(spark, awkward_dir, tmp_path):
    scored_df, _ = risk.backtest(
        read_star(spark, awkward_dir), date(1800, 1, 1), f"{tmp_path}/model"
    )
    assert to_tuples(scored_df.select("probability").distinct()) == [(0.5,)]


def test_holdout_giros_are_predicted_from_training_suppliers(
    spark, data_dir, sample_dir
):
    suppliers = fetch_sql_rows(
        f"""
        SELECT proveedor_id, first(giro ORDER BY n DESC, giro), min(first_filed) < '{SPLIT_DATE}'
        FROM (SELECT proveedor_id, giro, count(*) AS n, min(fecha_ingreso) AS first_filed
              FROM described_facts WHERE giro <> '' AND fecha_ingreso IS NOT NULL GROUP BY ALL)
        JOIN wh_dim_proveedor USING (proveedor_id) GROUP BY 1
        """,
        data_dir,
    )
    result = to_tuples(QUERIES["giro_from_supplier_name"](spark, data_dir))
    assert_same_rows(
        [row[:2] for row in result], [row[:2] for row in suppliers if not row[2]]
    )
    assert {row[2] for row in result} <= {
        giro for _, giro, is_train in suppliers if is_train
    }
    if data_dir == sample_dir:
        assert np.mean([actual == predicted for _, actual, predicted in result]) > 0.6


def test_giro_rules_use_most_reliable_token_and_fall_back_to_majority_class(spark):
    schema = f"{model.SUPPLIER.schema}, actual_giro string"
    train_rows = [(n, f"Taller {n} SA", None, "Autos") for n in range(3)]
    train_rows += [(n, f"Grupo {n} SA", "Farmacia", "Salud") for n in range(3, 7)]
    test_rows = [
        (1, "TALLÉR Nuevo, S.A.", None, None),
        (2, None, None, None),
        (3, "Otro", "", None),
    ]
    rules_df = giro_rules.learn_rules(make_df(spark, schema, train_rows))
    predicted_df = giro_rules.apply_rules(make_df(spark, schema, test_rows), rules_df)
    assert_same_rows(predicted_df, [(1, "Autos"), (2, "Salud"), (3, "Salud")])
    untrained_df = giro_rules.apply_rules(
        make_df(spark, schema, test_rows), rules_df.limit(0)
    )
    assert_same_rows(untrained_df, [(1, None), (2, None), (3, None)])


def test_forecast_covers_every_month_and_beats_seasonal_naive_baseline(spark, data_dir):
    sql = """SELECT sector, filing_year, month(fecha_ingreso), count(*)
             FROM described_facts GROUP BY ALL"""
    counts = {row[:3]: row[3] for row in fetch_sql_rows(sql, data_dir)}
    expected = [
        (
            sector,
            date(2022, month, 1),
            *[counts.get((sector, y, month), 0) for y in (2022, 2021)],
        )
        for sector in {
            sector for sector, year, _ in counts if year in range(2018, 2022)
        }
        for month in range(1, 13)
    ]
    result = to_tuples(QUERIES["monthly_volume_forecast"](spark, data_dir))
    assert_same_rows([row[:4] for row in result], expected)
    actual, prior_year, predicted = np.array([row[2:] for row in result]).T
    assert predicted.min() >= 0
    assert np.abs(actual - predicted).sum() < 0.9 * np.abs(actual - prior_year).sum()


@pytest.mark.parametrize("years", [(2018,), (2021,), (2018, 2019, 2020, 2021)])
def test_forecast_is_finite_and_does_not_leak_future_data(spark, awkward_dir, years):
    star = read_star(spark, awkward_dir)

    def predict(*input_years):
        facts_df = star.facts.where(F.year("fecha_ingreso").isin(*input_years))
        return to_tuples(
            forecast.forecast_year(with_facts(star, facts_df), 2018, 2022).drop(
                "actual"
            )
        )

    assert_same_rows(predictions := predict(*years), predict(*years, 2022, 2023))
    assert predictions and all(0 <= row[-1] < 100 for row in predictions)


def assert_ridge_solution(actual: list[tuple], rows: list[tuple]) -> None:
    supplier, location, outcome = np.array(rows, dtype=float).T
    ids = np.unique(supplier)
    design = (
        np.hstack([supplier[:, None] == ids, location[:, None] == np.unique(location)])
        * 1.0
    )
    gram = design.T @ design + 10 * np.eye(design.shape[1])
    effects = np.linalg.solve(gram, design.T @ (outcome - outcome.mean()))
    expected = [
        (
            id_,
            np.sum(supplier == id_),
            outcome[supplier == id_].mean(),
            outcome.mean() + effect,
        )
        for id_, effect in zip(ids, effects)
    ]
    np.testing.assert_allclose(sorted(actual), expected, rtol=0, atol=1e-5)


def test_adjusted_rates_match_closed_form_solution(spark, data_dir):
    sql = "SELECT proveedor_id, ubicacion_id, estado_procesal = 'No Conciliada' FROM wh_fact_quejas"
    result = to_tuples(QUERIES["adjusted_supplier_rates"](spark, data_dir))
    assert_ridge_solution(
        result, fetch_sql_rows(f"{sql} WHERE {DECIDED_FILTER}", data_dir)
    )


def test_adjusted_rates_converge_when_suppliers_and_locations_are_confounded(spark):
    rng = np.random.default_rng(6)
    rows = [
        (n, n + (i == 0), bool(rng.random() < n / 6))
        for n in range(6)
        for i in range(2000)
    ]
    statuses = [
        (s, location, model.UNRESOLVED if y else model.RESOLVED)
        for s, location, y in rows
    ]
    schema = "proveedor_id bigint, ubicacion_id bigint, estado_procesal string"
    assert_ridge_solution(
        to_tuples(fit_adjusted_rates(make_df(spark, schema, statuses))), rows
    )


def build_reason_count_matrix(data_dir: str) -> tuple[list[int], np.ndarray]:
    sql = """SELECT proveedor_id, motivo_id FROM wh_fact_quejas
             QUALIFY count(*) OVER (PARTITION BY proveedor_id) >= 20"""
    (ids, row_idx), (reasons, col_idx) = (
        np.unique(column, return_inverse=True)
        for column in np.array(fetch_sql_rows(sql, data_dir)).T
    )
    counts = np.zeros((len(ids), len(reasons)))
    np.add.at(counts, (row_idx, col_idx), 1)
    return ids.tolist(), counts


def test_segments_are_compact_and_centroid_distances_are_exact(spark, data_dir):
    ids, counts = build_reason_count_matrix(data_dir)
    result = sorted(to_tuples(QUERIES["supplier_segments"](spark, data_dir)))
    assert [row[:2] for row in result] == list(zip(ids, counts.sum(axis=1)))

    labels = np.array([row[2] for row in result])
    profiles = counts / counts.sum(axis=1, keepdims=True)
    assert set(labels) == set(range(1, 9))
    centroids = np.array(
        [profiles[labels == label].mean(axis=0) for label in range(1, 9)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(ids)), labels - 1]
    np.testing.assert_allclose(
        [row[3] for row in result], assigned_distances, atol=1e-7
    )
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-12) >= 0.97
    assert np.sum(assigned_distances**2) <= 0.8 * np.sum(
        (profiles - profiles.mean(axis=0)) ** 2
    )


@pytest.mark.parametrize("projected_axes", [1, 100])
def test_few_distinct_profiles_yield_one_segment_each(
    spark, monkeypatch, projected_axes
):
    monkeypatch.setattr(segments, "_PROJECTED_AXES", projected_axes)
    reasons = {
        1: [7] * 20,
        2: [7] * 45,
        3: [8, 8, 9] * 7,
        4: [8, 8, 9] * 21,
        5: [9] * 20,
        6: [5],
    }
    rows = [
        (supplier, reason)
        for supplier, reason_ids in reasons.items()
        for reason in reason_ids
    ]
    facts_df = make_df(spark, "proveedor_id bigint, motivo_id bigint", rows)
    result = sorted(to_tuples(segments.segment_suppliers(facts_df)))
    a, same_as_a, b, same_as_b, c = (row[2] for row in result)
    assert (a, b) == (same_as_a, same_as_b) and {a, b, c} == {1, 2, 3}
    assert all(row[3] < 1e-7 for row in result)


def test_single_profile_yields_one_segment(spark):
    facts_df = make_df(
        spark, "proveedor_id bigint, motivo_id bigint", [(1, 1), (1, 2)] * 10
    )
    assert_same_rows(segments.segment_suppliers(facts_df), [(1, 20, 1, 0.0)])


def make_grouped_supplier_facts(spark, num_groups: int):
    """Build facts for 24 suppliers, each with 2,048 exclusive reasons (twice) and 4,000 group reasons (once)."""
    supplier = F.col("id") % 24
    offset = F.floor(F.col("id") / 24)
    exclusive = -1 - 2048 * supplier - offset % 2048
    shared = 10_000 * (supplier % num_groups) + offset
    reason = F.when(offset < 4096, exclusive).otherwise(shared)
    return spark.range(24 * 8096).select(
        supplier.alias("proveedor_id"), reason.alias("motivo_id")
    )


def test_segments_use_low_weight_features_of_high_dimensional_profiles(spark):
    segments_df = segments.segment_suppliers(make_grouped_supplier_facts(spark, 8))
    assert (
        segments_df.selectExpr("proveedor_id % 8", "segment").distinct().count() <= 10
    )


def test_peers_use_low_weight_features_of_high_dimensional_profiles(spark):
    result = to_tuples(find_nearest_peers(make_grouped_supplier_facts(spark, 4)))
    assert len(result) == 120
    for supplier, _, peer, similarity in result:
        assert supplier % 4 == peer % 4 and similarity == pytest.approx(
            4000 / (4 * 2048 + 4000)
        )


def test_peers_are_nearest_by_exact_cosine_similarity(spark, data_dir):
    ids, counts = build_reason_count_matrix(data_dir)
    unit_vectors = counts / np.linalg.norm(counts, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T - 2 * np.eye(len(ids))
    result = sorted(to_tuples(QUERIES["similar_suppliers"](spark, data_dir)))
    assert [row[:2] for row in result] == [
        (supplier, rank) for supplier in ids for rank in range(1, 6)
    ]
    for supplier, rank, peer, similarity in result:
        row = cosines[ids.index(supplier)]
        assert similarity == pytest.approx(row[ids.index(peer)]) == np.sort(row)[-rank]


def test_variants_and_free_text_map_to_canonical_topic(spark):
    # Synthetic complaint reasons, some deliberately misspelt.
    long_text = "Llamé tres veces y nadie contestó. " * 300
    topic_variants = {
        "Cobro indebido": [
            "COBRO INDEBIDO.",
            "Cobro indebido en caja",
            "Cobro indebdio",
        ],
        "Garantía rechazada": [
            "garantia rechasada",
            long_text + "Al final, garantía rechazada.",
        ],
        topics.OTHER: [None, "", "en", long_text],
    }
    expected = {
        variant: topic
        for topic, variants in topic_variants.items()
        for variant in variants
    }
    rows = [*expected, *["Cobro indebido"] * 900, *["Garantía rechazada"] * 500]
    grouped_df = topics.group_reasons(
        make_df(spark, "motivo_reclamacion string", [(r,) for r in rows])
    )
    result = dict(to_tuples(grouped_df.select("motivo_reclamacion", "topic")))
    assert result == expected | {
        topic: topic for topic in topic_variants if topic != topics.OTHER
    }


def test_phrase_shared_by_unique_reasons_becomes_topic(spark):
    unique_reasons = [
        f"Folio{n}: el paquete extraviado del pedido{n}" for n in range(600)
    ]
    rows = [(reason,) for reason in [*unique_reasons, *["Cobro indebido"] * 900]]
    grouped_df = topics.group_reasons(make_df(spark, "motivo_reclamacion string", rows))
    topic_counts_df = grouped_df.groupBy("topic").sum("complaints")
    assert_same_rows(
        topic_counts_df, [("Cobro indebido", 900), ("Paquete extraviado", 600)]
    )
