from __future__ import annotations

import math
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quejario.llm import queries, tokens
from quejario.llm.arrays import iter_slices
from quejario.llm.elias_fano import EliasFano
from quejario.llm.token_files import TokenShard, read_token_files, write_token_files
from quejario.llm.tokens import Encoder, Tokenizer
from tests.comparing import assert_same_rows
from tests.llm import corpora

EDGE_CASE_FRAGMENTS = [
    *" \n\t\u00a0\u3000\x85aéíя×7.,—'",
    "  ",
    "\n\n",
    "'s",
    "the",
    "<|endoftext|>",
]
EDGE_CASE_TEXTS = st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=40).map(
    "".join
)


def reference_tokenized_corpus(rows, end_id: int) -> list[tuple]:
    ids = [corpora.reference_token_ids(text, end_id) for _, text in rows]
    return list(
        zip([doc_id for doc_id, _ in rows], accumulate(map(len, ids), initial=0), ids)
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_reference_tokenizer(monkeypatch, name):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 50)
    encoder = Encoder(
        Path(corpora.get_tokenizer_path(name)).read_text(encoding="utf-8")
    )

    @settings(deadline=None, database=None, max_examples=400)
    @given(st.lists(EDGE_CASE_TEXTS | st.text(), min_size=1))
    def assert_matches_reference(texts):
        ids, offsets = encoder.encode(pa.array(["sliced off", *texts])[1:])
        expected = corpora.plain_tokenizer(name).encode_batch(
            texts, add_special_tokens=False
        )
        assert [ids[span].tolist() for span in iter_slices(offsets)] == [
            encoding.ids for encoding in expected
        ]

    assert_matches_reference()


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 50)), st.integers(1, 200))
def test_elias_fano_supports_random_access_after_round_trip(base_values, repeats):
    values = sorted(base_values * repeats)
    deserialized = EliasFano.from_bytes(
        EliasFano.encode(np.array(values, np.uint64)).to_bytes()
    )
    assert deserialized.get(np.arange(len(values))[::-1]).tolist() == values[::-1]
    with pytest.raises(IndexError):
        deserialized.get([len(values)])


def test_elias_fano_size_is_near_optimal():
    offsets = np.cumsum(np.random.default_rng(0).integers(1, 2700, 100_000))
    bits_per_value = 8 * len(EliasFano.encode(offsets).to_bytes()) / len(offsets)
    assert bits_per_value < math.log2(offsets[-1] / len(offsets)) + 2.3


@pytest.mark.parametrize("end_id", [2, 70_000])
def test_edge_case_rows_round_trip_in_order_across_shards(spark, tmp_path, end_id):
    rows = [(None, "no id"), (-(2**63), None), (-1, ""), (0, "twice"), (0, "twice")]
    rows += [
        (3 * doc_id, corpora.generate_text(doc_id % 9, doc_id))
        for doc_id in range(1, 400)
    ]
    rows += [(2**63 - 1, corpora.generate_text(30_000, "long"))]
    docs_df = corpora.make_documents_df(spark, rows)
    output_dir = str(tmp_path / "año 1")
    write_token_files(docs_df, output_dir, Tokenizer(spark), end_id, shard_tokens=1000)
    first_shard, *other_shards = sorted(Path(output_dir).glob("*.tokens"))
    assert len(other_shards) > 2

    # A failed task attempt may leave an orphan file that is not listed in the manifest.
    (Path(output_dir) / "0000000-00000-failed.tokens").write_bytes(
        first_shard.read_bytes()[:-1]
    )
    expected = [
        (*metadata, corpora.token_ids_to_bytes(ids))
        for *metadata, ids in reference_tokenized_corpus(rows, end_id)
    ]
    assert_same_rows(read_token_files(spark, output_dir), expected)

    assert TokenShard(pa.memory_map(str(first_shard)))[
        3
    ].tolist() == corpora.reference_token_ids("twice", end_id)
    for corrupt_bytes in (
        first_shard.read_bytes()[:-1],
        first_shard.read_bytes()[1:],
        b"",
    ):
        with pytest.raises(ValueError):
            TokenShard(pa.BufferReader(corrupt_bytes))
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, output_dir, Tokenizer(spark), end_id)


def test_empty_input_writes_empty_corpus(spark, tmp_path):
    write_token_files(
        corpora.make_documents_df(spark, []), str(tmp_path), Tokenizer(spark), end_id=2
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_query_round_trips_all_sample_documents(spark, sample_dir, sample_texts):
    corpus = reference_tokenized_corpus(sorted(sample_texts.items()), end_id=2)
    expected = [
        (*metadata, len(ids), corpora.checksum(ids)) for *metadata, ids in corpus
    ]
    assert_same_rows(queries.token_file_offsets(spark, sample_dir), expected)
