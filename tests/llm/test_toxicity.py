from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from quejario.llm import pu_learning, queries
from quejario.llm.stages import read_table
from quejario.llm.terms import count_terms
from quejario.llm.toxicity import ToxicityLearner
from tests.builders import make_df
from tests.comparing import assert_same_rows, to_tuples
from tests.llm.corpora import CONFLICTING_COLUMNS, make_documents_df, generate_text

# Synthetic placeholders for toxic language.
INSULTS = ["grumbly", "grumbler", "grumbling", "snarfoid", "snarfish"]


def generate_synthetic_text(doc_id: int) -> str:
    insults = random.Random(doc_id).choices(INSULTS, k=2) if doc_id % 5 == 0 else []
    return " ".join([generate_text(20, doc_id), *insults, generate_text(3, doc_id % 7)])


def ids(spark, doc_ids):
    return make_df(spark, "doc_id long", [(doc_id,) for doc_id in doc_ids])


def test_counts_words_and_prefixes_ignoring_case_and_punctuation():
    term_counts = count_terms(pa.array(["Ábcde,ábcd! x", "", "x X"]))
    actual = zip(
        term_counts.rows,
        term_counts.terms.take(term_counts.columns).to_pylist(),
        term_counts.counts,
    )
    expected_first_doc = {
        (0, "ábcde", 1),
        (0, "ábcd", 1),
        (0, "ábcd*", 2),
        (0, "ábcde*", 1),
        (0, "x", 1),
    }
    assert set(actual) == expected_first_doc | {(2, "x", 2)}


def test_pu_risk_corrects_for_unlabeled_positives_and_is_non_negative():
    empty = np.zeros(0, int)
    margins = np.array([50.0, -50.0])
    examples = pu_learning.Examples(
        empty, empty, empty, np.array([5, 0]), np.array([20, 80])
    )
    risks = [
        pu_learning.non_negative_risk(margins, examples, prior)[0]
        for prior in (0.05, 0.2, 0.5)
    ]
    assert risks == pytest.approx([0.15, 0, 0])


def test_model_generalizes_from_few_positives_and_scores_edge_cases(spark):
    edge_case_rows = [
        (None, "no id"),
        (2000, None),
        (2001, ""),
        (1, generate_synthetic_text(1)),
    ]
    docs_df = make_documents_df(
        spark,
        [(doc_id, generate_synthetic_text(doc_id)) for doc_id in range(1000)]
        + edge_case_rows,
    )
    positive_ids_df = ids(spark, [*range(0, 300, 5), 0, None, 77_777])
    learner = ToxicityLearner(max_examples=40, docs_per_classifier=400)
    model = learner.fit(docs_df, positive_ids_df, prior=0.2)

    long_toxic_text = f"{generate_text(50_000, 0)} GRUMBLED, snarfoid!"
    held_out_rows = [
        (doc_id, generate_synthetic_text(doc_id)) for doc_id in range(1000, 1200)
    ]
    scored_df = model.score(
        make_documents_df(
            spark, [*held_out_rows, *edge_case_rows, (5, long_toxic_text)]
        )
    )
    expected_toxic_ids = [(doc_id,) for doc_id in [*range(1000, 1200, 5), 5]]
    assert_same_rows(
        scored_df.where("predicted = 1").select("doc_id"), expected_toxic_ids
    )
    assert scored_df.where("score BETWEEN 0 AND 1").count() == 205
    assert_same_rows(
        model.drop_toxic(
            make_documents_df(spark, [*edge_case_rows, (5, long_toxic_text)])
        ),
        [(*row, *CONFLICTING_COLUMNS) for row in edge_case_rows],
    )


@pytest.mark.parametrize(
    ("rows", "confirmed"), [([], [1]), ([(1, "a")], []), ([(1, None)], [1])]
)
def test_predicts_non_toxic_without_usable_training_data(spark, rows, confirmed):
    docs_df = make_documents_df(spark, rows)
    model = ToxicityLearner().fit(docs_df, ids(spark, confirmed), prior=0.5)
    assert to_tuples(model.score(docs_df).select("score", "predicted")) == [
        (0.0, 0)
    ] * len(rows)


def test_query_achieves_high_f1_on_held_out_labels(spark, sample_dir):
    data_dir = sample_dir.replace("sf0.01", "sf0.1")
    scored_df = queries.toxicity_scores(spark, data_dir).where("held_out")
    labeled_df = scored_df.join(read_table(spark, data_dir, "labels"), "doc_id")
    toxic, predicted = np.array(to_tuples(labeled_df.select("toxic", "predicted"))).T
    assert 2 * (toxic & predicted).sum() / (toxic.sum() + predicted.sum()) > 0.9
