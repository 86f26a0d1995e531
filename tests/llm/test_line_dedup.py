from __future__ import annotations

import math
import random
from collections import defaultdict

import numpy as np
import pytest

from quejario import duckdb_sql
from quejario.llm import queries
from quejario.llm.line_dedup import MAX_IN_MEMORY_BYTES, drop_repeated_lines
from quejario.llm.line_index import build_line_index
from quejario.llm.perfect_hash import PerfectHash
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.llm.corpora import make_documents_df, generate_text

DUPLICATE_LINE = "A line of twenty-odd characters"
RESULT_COLUMNS = ["doc_id", "text", "n_lines", "n_dropped"]


@pytest.fixture(params=["in place", "by shard"])
def resident_bytes(request) -> int:
    if request.param == "in place":
        return MAX_IN_MEMORY_BYTES
    request.getfixturevalue("large_scale")
    return 0


def brute_force_line_dedup(rows: list[tuple]) -> list[tuple]:
    def normalize_line(line: str) -> str:
        return line.encode().strip().lower().decode()

    ranked_docs = [
        (-math.inf if doc_id is None else doc_id, text or "") for doc_id, text in rows
    ]
    ranks_by_line = defaultdict(list)
    for rank, text in ranked_docs:
        for line_key in set(map(normalize_line, text.split("\n"))):
            ranks_by_line[line_key].append(rank)
    max_rank_by_line = {
        k: max(ranks)
        for k, ranks in ranks_by_line.items()
        if len(k) >= 20 and len(ranks) >= 3
    }
    results = []
    for (doc_id, _), (rank, text) in zip(rows, ranked_docs):
        lines = text.split("\n")
        retained_lines = [
            line
            for line in lines
            if max_rank_by_line.get(normalize_line(line), rank) == rank
        ]
        results.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return results


@pytest.mark.parametrize("count", [0, 1, 63, 50_000])
def test_perfect_hash_is_minimal_and_compact(count):
    rng = np.random.default_rng(count)
    hashes = rng.integers(-(2**63), 2**63, count)
    hashes[: count // 50] = 7
    fingerprints = np.arange(count, dtype=np.int32) - 9
    perfect_hash = PerfectHash.build(hashes, fingerprints)
    assert sorted(perfect_hash.slots(hashes, fingerprints)) == list(range(count))
    assert 8 * perfect_hash.words.nbytes <= 3.5 * count + 256


def test_drops_repeated_lines_in_known_examples(spark):
    short_line = "é" * 19
    accented_line = "É" + "x" * 19
    rows = [
        (
            1,
            f"{DUPLICATE_LINE}\nown\n\t{DUPLICATE_LINE.upper()}\r\n{short_line}\n{accented_line}",
        ),
        (2, f"{DUPLICATE_LINE}\n{short_line}\n{accented_line}\n"),
        (
            3,
            f" {DUPLICATE_LINE}\n{DUPLICATE_LINE}\n{short_line}\n{accented_line.lower()}",
        ),
        (0, f"\u00a0{DUPLICATE_LINE}"),
        (-1, DUPLICATE_LINE),
    ]
    expected = [
        (1, f"own\n{short_line}\n{accented_line}", 5, 2),
        (2, f"{short_line}\n{accented_line}\n", 4, 1),
        (*rows[2], 4, 0),
        (*rows[3], 1, 0),
        (-1, "", 1, 1),
    ]
    assert_same_rows(
        drop_repeated_lines(make_documents_df(spark, rows)).select(RESULT_COLUMNS),
        expected,
    )


def test_edge_cases_and_hot_key_match_brute_force(spark, resident_bytes):
    rng = random.Random(0)
    line_pool = [generate_text(5, seed) for seed in range(700)] + ["", " "]
    rows = [
        (doc_id, "\n".join([DUPLICATE_LINE, *rng.choices(line_pool, k=5)]))
        for doc_id in range(300)
    ]
    rows += [
        (None, DUPLICATE_LINE),
        (None, None),
        (400, None),
        (401, ""),
        (5, DUPLICATE_LINE),
        rows[299],
        rows[7],
    ]
    rows += [(None, "only documents without an id")] * 3 + [
        (-9, f"{DUPLICATE_LINE}\nx\n" * 50_000)
    ]
    docs_df = make_documents_df(spark, rows)
    index = build_line_index(docs_df, lines_per_shard=100)
    result_df = drop_repeated_lines(
        docs_df, index=index, max_resident_bytes=resident_bytes
    )
    assert index.n_shards > 3
    assert_same_rows(
        result_df.select(*RESULT_COLUMNS, "others", "holder"),
        [(*row, "others", "holder") for row in brute_force_line_dedup(rows)],
    )


def test_index_is_reusable_with_other_documents_and_thresholds(spark):
    index = build_line_index(
        make_documents_df(
            spark, [(1, DUPLICATE_LINE), (2, DUPLICATE_LINE), (3, generate_text(9, 0))]
        )
    )
    unindexed_text = "\n".join(generate_text(9, seed) for seed in range(1, 500))
    new_docs_df = spark.createDataFrame(
        [(9, f"{unindexed_text}\n{DUPLICATE_LINE}")], "doc_id int, text string"
    )
    assert_same_rows(
        drop_repeated_lines(new_docs_df, 2, index), [(9, unindexed_text, 500, 1)]
    )


def test_empty_input_returns_no_rows(spark, resident_bytes):
    empty_df = make_documents_df(spark, [])
    assert (
        drop_repeated_lines(empty_df, max_resident_bytes=resident_bytes - 1).collect()
        == []
    )


def test_query_matches_reference_sql(spark, sample_dir):
    result_df = queries.deduplicated_lines(spark, sample_dir)
    assert_matches_sql(
        result_df, duckdb_sql.load_statement("deduplicated_lines"), sample_dir
    )
