from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
import pytest

from quejario import duckdb_sql
from quejario.llm import queries
from quejario.llm.chosen_path import ChosenPaths
from quejario.llm.jaccard_join import JaccardJoin
from quejario.llm.shingles import ShingleSets
from quejario.storage.scratch import stage
from tests.comparing import assert_matches_sql, assert_same_rows, measured_work
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    mutate_text,
    brute_force_components,
    generate_text,
    words,
)


@cache
def shingles(text: str | None) -> frozenset:
    tokens = (text or "").lower().split()
    return frozenset(
        tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))
    )


def jaccard(left: str | None, right: str | None) -> float:
    intersection_size = len(shingles(left) & shingles(right))
    return intersection_size / (
        len(shingles(left)) + len(shingles(right)) - intersection_size
    )


def make_edge_case_rows() -> list[tuple]:
    text = generate_text(80, "odd")
    long_text = generate_text(60_000, "long")
    boundary_words = words(9, "edge")
    return [
        (900, None),
        (901, ""),
        (902, " \n"),
        (903, "Two words"),
        (904, "two\tWORDS "),
        (905, "two words more"),
        (None, text),
        (906, text),
        (906, text),
        (906, generate_text(80, "same id")),
        (None, generate_text(80, "no id")),
        (907, long_text),
        (908, mutate_text(long_text, 100, 0)),
        (909, " ".join(boundary_words)),
        (910, " ".join(boundary_words[:8])),
        (911, " ".join(boundary_words[:7])),
    ]


def test_similarities_are_exact_and_minhash_approximates_them():
    base_text = generate_text(200, 0)
    texts = [
        mutate_text(base_text, n_edits, n_edits) for n_edits in range(0, 40, 4)
    ] + ["", "a b", "a a a a a a a"]
    shingle_sets = ShingleSets(pa.array(texts), 5)
    all_rows = slice(0, len(texts))
    expected = np.array([[jaccard(a, b) for b in texts] for a in texts])
    assert np.array_equal(shingle_sets.similarities(all_rows, all_rows), expected)
    assert np.array_equal(
        shingle_sets.similarities(slice(2, 5), slice(5, 9)), expected[2:5, 5:9]
    )
    signatures = shingle_sets.tokens(4096)
    assert (
        np.abs((signatures[:, None] == signatures).mean(axis=2) - expected).max() < 0.03
    )


def test_recall_decreases_with_depth_and_increases_with_repetitions():
    recall_after = ChosenPaths().recall_after
    assert recall_after([1]) == pytest.approx(0.84, abs=0.005)
    assert recall_after([9] * 5) < recall_after([3] * 5) < recall_after([3] * 9)


def test_skewed_clusters_chains_and_edge_cases_match_brute_force(spark, large_scale):
    base_text = generate_text(150, "base")
    template = generate_text(30, "template")
    chain_words = words(400, "chain")
    texts = [mutate_text(base_text, seed % 4, seed) for seed in range(120)]
    texts += [
        f"{template} {mutate_text(generate_text(50, seed // 2), seed % 2, seed)}"
        for seed in range(160)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)]
    rows = [*zip(range(len(texts), 0, -1), texts), *make_edge_case_rows()]
    join = JaccardJoin(search=ChosenPaths(small_bucket=16), block_items=16)
    expected = brute_force_components(rows, lambda a, b: jaccard(a, b) >= 0.8)
    assert (909, 909, 1) in expected and (911, 911, 0) in expected
    assert_same_rows(
        join.classes(make_documents_df(spark, rows)).drop("kept"), expected
    )


def test_deduplicate_keeps_one_row_per_cluster_with_all_columns(spark):
    deduplicated_df = JaccardJoin().deduplicate(
        make_documents_df(spark, make_edge_case_rows())
    )
    expected_ids = [900, 903, 905, 906, 906, None, 907, 909, 911]
    assert_same_rows(
        deduplicated_df.drop("text"),
        [(doc_id, *CONFLICTING_COLUMNS) for doc_id in expected_ids],
    )


def test_deduplicate_selects_rows_without_shuffling_text(spark):
    rows = [(doc_id, generate_text(40, doc_id // 2)) for doc_id in range(6)]
    staged_df = stage(make_documents_df(spark, rows), "documents")
    deduplicated_df = JaccardJoin().deduplicate(staged_df).select("doc_id", "text")
    with measured_work(spark) as metrics:
        assert_same_rows(deduplicated_df, rows[::2])
    assert metrics["rows_shuffled"] == 0


def test_empty_input_returns_no_rows(spark):
    assert JaccardJoin().classes(make_documents_df(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, sample_dir):
    result_df = queries.near_duplicate_texts(spark, sample_dir)
    assert_matches_sql(
        result_df, duckdb_sql.load_statement("near_duplicate_texts"), sample_dir
    )
