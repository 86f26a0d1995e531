from __future__ import annotations

import bisect
import random
from collections import defaultdict

import pytest
from pyspark.errors import PySparkException

from quejario.llm import queries
from quejario.llm.best_fit import pack
from quejario.llm.packing import pack_sequences
from quejario.llm.tokens import Tokenizer
from tests.builders import make_df
from tests.comparing import assert_same_rows, to_tuples
from tests.llm.corpora import (
    token_ids_to_bytes,
    checksum,
    make_documents_df,
    reference_token_ids,
    generate_text,
)


def sequential_best_fit(lengths: list[int], capacity: int) -> int:
    free_space: list[int] = []
    for length in sorted(lengths, reverse=True):
        index = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def count_gapless_sequences(packed_df, capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        to_tuples(packed_df["sequence_id", "offset", "length"])
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert all(size <= capacity for size in sequence_lengths.values())
    return len(sequence_lengths)


def reference_chunks(rows, capacity: int) -> list[tuple]:
    chunks = []
    for doc_id, text in rows:
        ids = reference_token_ids(text, end_id=0)
        for chunk_index, stop in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(stop - capacity, 0)
            chunks.append((doc_id, chunk_index, start, stop - start, ids[start:stop]))
    return chunks


def pack_lengths(spark, lengths: list, capacity: int):
    rows = [(length, "kept", "replaced") for length in lengths]
    return pack(
        make_df(spark, "length int, size string, offset string", rows), capacity
    )


def test_assigns_each_chunk_to_best_fitting_sequence(spark):
    packed_df = pack_lengths(spark, [51, 60, 70, 80, 30, 29, 20], capacity=100)
    sequences = defaultdict(list)
    for sequence_id, length in to_tuples(
        packed_df.orderBy("offset").select("sequence_id", "length")
    ):
        sequences[sequence_id].append(length)
    assert sorted(sequences.values()) == [[51], [60, 29], [70, 30], [80, 20]]


@pytest.mark.parametrize(
    "lengths",
    [
        [],
        [1] * 3000 + [256] * 5 + [128] * 7,
        [
            min(int(random.Random(seed).lognormvariate(4, 1)) + 1, 256)
            for seed in range(3000)
        ],
    ],
    ids=["none", "ties", "skewed"],
)
def test_packing_is_gapless_and_within_tolerance_of_sequential_best_fit(spark, lengths):
    packed_df = pack_lengths(spark, lengths, capacity=256)
    assert_same_rows(
        packed_df.select("length", "size"), [(length, "kept") for length in lengths]
    )
    assert count_gapless_sequences(packed_df, 256) <= 1.005 * sequential_best_fit(
        lengths, 256
    )


def test_rejects_chunk_exceeding_capacity(spark):
    with pytest.raises(PySparkException, match="between 1 and 10"):
        pack_lengths(spark, [11], capacity=10)


def test_packing_preserves_all_token_ids_for_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        (4, generate_text(900, 0)),
    ]
    rows += [(5, " a" * 31), (6, " a" * 32), (7, " a" * 63)]
    sequences_df = pack_sequences(
        make_documents_df(spark, rows), Tokenizer(spark), end_id=0, capacity=32
    )
    actual = [
        (
            *chunk[1:],
            bytes(sequence.ids[4 * chunk.offset : 4 * (chunk.offset + chunk.length)]),
        )
        for sequence in sequences_df.collect()
        for chunk in sequence.pieces
    ]
    assert_same_rows(
        actual,
        [
            (*metadata, token_ids_to_bytes(ids))
            for *metadata, ids in reference_chunks(rows, 32)
        ],
    )


def test_query_packs_every_sample_chunk(spark, sample_dir, sample_texts):
    packed_df = queries.packed_pieces(spark, sample_dir)
    chunks = reference_chunks(sample_texts.items(), 2048)
    assert packed_df.schema.simpleString() == (
        "struct<doc_id:bigint,piece:int,start:bigint,length:bigint,ids_crc32:bigint,"
        "sequence_id:bigint,offset:bigint>"
    )
    expected = [(*metadata, checksum(ids)) for *metadata, ids in chunks]
    assert_same_rows(packed_df.drop("sequence_id", "offset"), expected)
    assert (
        count_gapless_sequences(packed_df, 2048)
        <= 1.01 * sum(chunk[3] for chunk in chunks) / 2048
    )
