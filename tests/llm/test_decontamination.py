"""Tests for benchmark decontamination. All benchmark questions are synthetic."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from quejario.llm import queries
from quejario.llm.decontamination import Decontaminator
from quejario.llm.templates import explode_template_windows
from tests.builders import make_df
from tests.comparing import assert_same_rows, to_tuples
from tests.llm.corpora import CONFLICTING_COLUMNS, make_documents_df, generate_text

QUESTION_TEMPLATE = "{} walks {} {} to the market, and then {} carries the basket {} {} further before {} takes it."
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Tom", "3", "miles", "Tom", "1", "mile", "Ann"
)
SHORT_QUESTION = "What is seven times eight?"
NUMERIC_TEXT = " ".join(map(str, range(20)))
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (1, ORIGINAL_QUESTION),
    (2, SHORT_QUESTION),
    (3, NUMERIC_TEXT),
    (4, None),
    (5, "?"),
]
BENCHMARK_ITEMS += [(None, generate_text(40, 0))]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return make_df(spark, "item_id long, text string", items)


def wrap_in_filler_text(passage: str) -> str:
    return f"{generate_text(30, 'before')} {passage}\n{generate_text(30, 'after')}"


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_detects_copies_and_consistent_variants_but_not_near_misses(
    spark, broadcast_bytes
):
    passage = generate_text(40, 0).split()
    texts = {
        "verbatim": wrap_in_filler_text(ORIGINAL_QUESTION),
        "lower case": wrap_in_filler_text(
            ORIGINAL_QUESTION.lower().replace(",", " ;\n")
        ),
        "upper case": ORIGINAL_QUESTION.upper(),
        "variant": wrap_in_filler_text(
            QUESTION_TEMPLATE.format("Zoë", "2.5", "km", "Zoë", "four", "km", "Raúl")
        ),
        "long part": wrap_in_filler_text(" ".join(passage[5:18])),
        "edited": " ".join([*passage[:10], "one", "insertion", *passage[10:20]]),
        "short item": "What is 6 times 9?",
        "same numbers": wrap_in_filler_text(NUMERIC_TEXT),
        "split name": QUESTION_TEMPLATE.format(
            "Zoë", "2", "km", "Eve", "4", "km", "Raúl"
        ),
        "merged names": QUESTION_TEMPLATE.format(
            "Zoë", "2", "km", "Zoë", "4", "km", "Zoë"
        ),
        "mixed units": QUESTION_TEMPLATE.format(
            "Zoë", "2", "km", "Zoë", "4", "hours", "Raúl"
        ),
        "wrong types": QUESTION_TEMPLATE.format(
            "7", "Zoë", "km", "7", "Eve", "km", "8"
        ),
        "short part": wrap_in_filler_text(" ".join(passage[5:17])),
        "other numbers": " ".join(map(str, range(50, 90))),
    }
    case_names = list(texts)
    docs_df = make_documents_df(spark, list(enumerate(texts.values())))
    leaks_df = Decontaminator(
        benchmark(spark), max_broadcast_bytes=broadcast_bytes
    ).leaks(docs_df)
    assert_same_rows(
        [
            (case_names[doc_id], *rest)
            for doc_id, *rest in to_tuples(leaks_df.drop("item_tokens"))
        ],
        [
            ("verbatim", 1, 20, False),
            ("lower case", 1, 20, False),
            ("upper case", 1, 20, False),
            ("variant", 1, 20, True),
            ("long part", None, 13, False),
            ("edited", None, 20, False),
            ("short item", 2, 5, True),
            ("same numbers", 3, 20, False),
        ],
    )


def test_edge_case_rows_are_dropped_by_text_and_flagged_by_id(spark):
    clean_rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        (4, "1,2" * 50_000),
    ]
    contaminated_rows = [
        (None, ORIGINAL_QUESTION),
        (3, ORIGINAL_QUESTION),
        (5, f"{generate_text(50_000, 1)} {ORIGINAL_QUESTION * 50}"),
    ]
    docs_df = make_documents_df(spark, clean_rows + contaminated_rows)
    decontaminator = Decontaminator(benchmark(spark))
    assert_same_rows(
        decontaminator.drop_contaminated(docs_df),
        [(*row, *CONFLICTING_COLUMNS) for row in clean_rows],
    )
    expected_flags = [
        (doc_id, doc_id in (None, 3, 5)) for doc_id, _ in clean_rows + contaminated_rows
    ]
    assert_same_rows(
        decontaminator.flag(docs_df).select("doc_id", "contaminated"), expected_flags
    )


def test_empty_inputs_report_no_contamination(spark):
    assert (
        Decontaminator(benchmark(spark)).flag(make_documents_df(spark, [])).collect()
        == []
    )
    flags_df = Decontaminator(benchmark(spark, [])).flag(
        make_documents_df(spark, [(1, ORIGINAL_QUESTION)])
    )
    assert to_tuples(flags_df) == [(1, False, 0, None, 0, False)]


def test_tokenization_runs_once_in_jvm_without_shuffle(spark, sample_dir, capsys):
    explode_template_windows(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), 8
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("regexp_extract_all") == 1
    assert not any(operator in plan for operator in ("Python", "Arrow", "Exchange"))


def test_query_flags_documents_containing_benchmark_items(
    spark, sample_dir, sample_texts
):
    items = pq.read_table(f"{sample_dir}/benchmark.parquet")["text"].to_pylist()
    ngrams = {
        tuple(tokens[i : i + 13])
        for tokens in map(str.split, items)
        for i in range(len(tokens) - 12)
    }
    expected = [
        (
            doc_id,
            any(
                tuple(doc_tokens[i : i + 13]) in ngrams for i in range(len(doc_tokens))
            ),
        )
        for doc_id, doc_tokens in zip(
            sample_texts, map(str.split, sample_texts.values())
        )
    ]
    assert sum(is_contaminated for _, is_contaminated in expected) > 5
    flags_df = queries.benchmark_leaks(spark, sample_dir)
    assert_same_rows(flags_df.select("doc_id", "contaminated"), expected)
