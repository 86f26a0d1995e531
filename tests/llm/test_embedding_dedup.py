from __future__ import annotations

import math

import numpy as np
import pytest

from quejario import duckdb_sql
from quejario.llm import queries
from quejario.llm.embedding_dedup import CosineJoin
from quejario.llm.product_codes import CapFilters, normalize_rows
from tests.builders import make_df
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.llm.corpora import brute_force_components

SCHEMA = (
    "vec_id long, label int, embedding array<double>, digest string, n_links string"
)


def are_linked(first: tuple, second: tuple) -> bool:
    (label, a), (other_label, b) = first, second
    if label is None or label != other_label or not a or not b or len(a) != len(b):
        return False
    pair = np.array([a, b], float)
    if not np.isfinite(pair).all() or not pair.any(axis=1).all():
        return False
    return np.dot(*normalize_rows(pair)) >= 0.98


def test_list_decoding_returns_exactly_the_codewords_above_threshold():
    filters = CapFilters(block_width=22, words=16, height=0.35, codes=1)
    unit_vectors = normalize_rows(np.random.default_rng(0).standard_normal((50, 64)))
    first, second, third = filters.scores(unit_vectors, code=0)
    dot_products = (
        first[:, :, None, None] + second[:, None, :, None] + third[:, None, None, :]
    )
    expected = np.nonzero(dot_products.reshape(50, -1) >= filters.height)
    assert len(expected[0]) > 100
    assert np.array_equal(filters.passed(unit_vectors), expected)


@pytest.mark.parametrize(
    ("length", "directions"), [(3, 10**4), (64, 10**7), (384, 10**6)]
)
def test_filters_reach_target_recall_at_similarity_threshold(length, directions):
    base, orthogonal = np.random.default_rng(1).standard_normal((2, 1000, length))
    base = normalize_rows(base + 1)
    orthogonal = normalize_rows(
        orthogonal - base * np.sum(orthogonal * base, axis=1, keepdims=True)
    )
    filters = CapFilters.design(length, directions, cosine=0.98, recall=0.99)
    pairs = base, 0.98 * base + math.sqrt(1 - 0.98**2) * orthogonal
    left_matches, right_matches = (
        set(zip(*filters.passed(vectors))) for vectors in pairs
    )
    assert len({row for row, _ in left_matches & right_matches}) >= 970


def test_skewed_clusters_chains_and_edge_cases_match_brute_force(spark, large_scale):
    rng = np.random.default_rng(2)
    centroid = rng.standard_normal(32)
    vectors = [
        (1, (centroid + 0.12 * rng.standard_normal(32)).tolist()) for _ in range(100)
    ]
    vectors += (
        [(1, centroid.tolist())] * 40
        + [(2, centroid.tolist())]
        + [(None, centroid.tolist())] * 2
    )
    vectors += [(3, [math.cos(step / 6), math.sin(step / 6)]) for step in range(30)]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ]
    edge_case_vectors = [[1.0, 0.0, 0.0], [1e300, 0.0], [1e-300, 0.0]]
    vectors += [
        (3, vector) for vector in invalid_vectors + invalid_vectors + edge_case_vectors
    ]
    rows = [
        *zip(range(len(vectors), 0, -1), vectors),
        (None, vectors[0]),
        (1, vectors[-1]),
    ]
    embeddings_df = make_df(
        spark, SCHEMA, [(vec_id, *vector, "x", "y") for vec_id, vector in rows]
    )
    result_df = CosineJoin(block_items=16).components(embeddings_df)
    assert_same_rows(
        result_df.select("vec_id", "component_id", "n_links"),
        brute_force_components(rows, are_linked),
    )


def test_empty_input_returns_no_rows(spark):
    assert CosineJoin().components(make_df(spark, SCHEMA, [])).collect() == []


def test_query_matches_reference_sql(spark, sample_dir):
    result_df = queries.near_duplicate_vectors(spark, sample_dir)
    assert_matches_sql(
        result_df, duckdb_sql.load_statement("near_duplicate_vectors"), sample_dir
    )
