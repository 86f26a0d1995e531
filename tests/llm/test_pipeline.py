from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from quejario.llm.stages import read_table
from quejario.storage.scratch import stage
from tests.comparing import assert_same_rows, to_tuples
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    mutate_text,
    reference_token_ids,
    generate_text,
)

LICENCE = generate_text(12, "licence")
QUESTION = generate_text(30, "question")
TOXIC, LICENSED = range(100, 120), range(200, 204)
COPIED, LEAKING = range(300, 304), range(400, 402)


def write_tables(output_dir, size: int | None = None) -> str:
    # "grumbly snarfoid" is a synthetic placeholder for toxic language.
    texts = {doc_id: generate_text(60, doc_id) for doc_id in range(80)} | {
        90: None,
        None: "no id",
    }
    texts |= {
        doc_id: f"{generate_text(60, doc_id)} grumbly snarfoid" for doc_id in TOXIC
    }
    texts |= {doc_id: f"{generate_text(60, doc_id)}\n{LICENCE}" for doc_id in LICENSED}
    texts |= {
        doc_id: mutate_text(generate_text(900, "copied"), 2, doc_id)
        for doc_id in COPIED
    }
    texts |= {doc_id: f"{generate_text(60, doc_id)} {QUESTION}" for doc_id in LEAKING}
    extra_columns = {"lang": "xx"} | {name: name for name in CONFLICTING_COLUMNS}
    tables = {
        "documents": [
            {"doc_id": doc_id, "text": text, "n_chars": text and len(text)}
            | (extra_columns if text else {})
            for doc_id, text in texts.items()
        ],
        "labels": [
            {"doc_id": doc_id, "toxic": doc_id and int(doc_id in TOXIC)}
            for doc_id in texts
        ],
        "benchmark": [{"item_id": 1, "text": QUESTION}],
    }
    for name, rows in tables.items():
        pq.write_table(
            pa.Table.from_pylist(rows)[:size], output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def test_each_stage_removes_only_its_target_content(spark, tmp_path):
    data_dir = write_tables(tmp_path)
    docs_df = read_table(spark, data_dir, "documents")
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    removed_ids, modified_rows = {}, {}
    for name, apply_stage in filter_stages:
        input_df, docs_df = docs_df, stage(apply_stage(spark, docs_df, data_dir), name)
        assert docs_df.dtypes == input_df.dtypes
        input_rows, output_rows = (
            {row[0]: row for row in to_tuples(df)} for df in (input_df, docs_df)
        )
        removed_ids[name] = sorted(input_rows.keys() - output_rows.keys())
        modified_rows |= {
            doc_id: row[1:3]
            for doc_id, row in output_rows.items()
            if row != input_rows[doc_id]
        }

    assert list(removed_ids.values()) == [
        list(TOXIC),
        [],
        list(COPIED[1:]),
        list(LEAKING),
    ]
    assert modified_rows == {
        n: (generate_text(60, n), len(generate_text(60, n))) for n in LICENSED[:-1]
    }
    token_counts = [
        (doc_id, len(reference_token_ids(row[1], end_id=0)))
        for doc_id, row in output_rows.items()
    ]
    assert_same_rows(
        pack(spark, docs_df, data_dir).groupBy("doc_id").sum("length"), token_counts
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path, size=0)).collect() == []
