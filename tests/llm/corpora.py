"""Small synthetic corpora for tests, mostly generated from random words."""

from __future__ import annotations

import os
import random
import zlib
from collections.abc import Callable, Sequence
from functools import cache
from itertools import combinations

import numpy as np
import tokenizers
from pyspark.sql import DataFrame, SparkSession

from tests.builders import make_df

# Extra columns whose names collide with those the operators use internally.
CONFLICTING_COLUMNS = (
    "others row result holder version digest key hash score n_lines n_dropped size kind position"
).split()


def words(count: int, seed: object) -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices("bcdfghjklpqvwxzé", k=rng.randint(3, 7)))
        for _ in range(count)
    ]


def generate_text(count: int, seed: object) -> str:
    return " ".join(words(count, seed))


def mutate_text(text: str, n_edits: int, seed: object) -> str:
    mutated_words = text.split()
    rng = random.Random(str(seed))
    for word in words(n_edits, ("edit", seed)):
        mutated_words[rng.randrange(len(mutated_words))] = word
    return " ".join(mutated_words)


def make_documents_df(
    spark: SparkSession, rows: Sequence[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a three-partition (doc_id, text) DataFrame plus CONFLICTING_COLUMNS, each set to its name."""
    schema = "doc_id long, text string, " + ", ".join(
        f"`{name}` string" for name in CONFLICTING_COLUMNS
    )
    return make_df(
        spark, schema, [(*row, *CONFLICTING_COLUMNS) for row in rows]
    ).repartition(3)


def brute_force_components(
    rows: Sequence[tuple], are_linked: Callable[..., bool]
) -> list[tuple]:
    """Find connected components by comparing all pairs of (id, content) rows.

    Return (id, minimum id in the component, number of links) for each row.
    """
    components = [{i} for i in range(len(rows))]
    degrees = [0] * len(rows)
    for a, b in combinations(range(len(rows)), 2):
        if are_linked(rows[a][1], rows[b][1]):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            if components[a] is not components[b]:
                for i in (merged := components[a] | components[b]):
                    components[i] = merged
    member_ids = [
        [rows[i][0] for i in component if rows[i][0] is not None]
        for component in components
    ]
    return [
        (row[0], min(ids, default=None), degree)
        for row, ids, degree in zip(rows, member_ids, degrees)
    ]


def get_tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def plain_tokenizer(name: str = "byte_bpe_50k.json") -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_file(get_tokenizer_path(name))


def reference_token_ids(text: str | None, end_id: int) -> list[int]:
    return [*plain_tokenizer().encode(text or "", add_special_tokens=False).ids, end_id]


def token_ids_to_bytes(token_ids: Sequence[int]) -> bytes:
    return np.array(token_ids, "<u4").tobytes()


def checksum(token_ids: Sequence[int]) -> int:
    return zlib.crc32(token_ids_to_bytes(token_ids))
