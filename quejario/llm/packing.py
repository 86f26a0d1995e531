"""Pack documents into training sequences, splitting only those longer than a full sequence."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quejario.llm import arrays
from quejario.llm.best_fit import pack
from quejario.llm.tasks import Batches, map_batches, sanitize_text
from quejario.llm.tokens import Tokenizer
from quejario.storage.scratch import stage

SEQUENCE_TOKENS = 2048


def split_documents(
    docs: DataFrame, tokenizer: Tokenizer, end_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize and split `docs` (doc_id, text) into (doc_id, piece, start, length, ids).

    Every document ends with `end_id`, which is the only token of a null or empty text. Documents
    longer than `capacity` are split into pieces, all full except possibly the first. `ids` are
    little-endian 32-bit integers. Every row counts as a document, including duplicate rows and
    those with a null doc_id. Other columns are not read. Empty input produces empty output.
    """

    def split(batches: Batches) -> Batches:
        for batch, token_ids, bounds in tokenizer.encode(batches, end_id):
            piece_bounds = arrays.sizes_to_bounds(-(-np.diff(bounds) // capacity))
            row_indices = arrays.row_numbers(piece_bounds)
            remaining_pieces = (
                piece_bounds[row_indices + 1] - 1 - np.arange(len(row_indices))
            )
            split_offsets = np.append(
                0, bounds[row_indices + 1] - capacity * remaining_pieces
            )
            pieces = {
                "doc_id": batch["doc_id"].take(row_indices),
                "piece": (
                    np.arange(len(row_indices)) - piece_bounds[row_indices]
                ).astype(np.int32),
                "start": split_offsets[:-1] - bounds[row_indices],
                "length": np.diff(split_offsets),
                "ids": arrays.binary_rows(token_ids, split_offsets),
            }
            yield pa.record_batch(pieces)

    texts = docs.select(
        F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
    return map_batches(
        texts, split, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_sequences(
    docs: DataFrame, tokenizer: Tokenizer, end_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Return one row per packed sequence: sequence_id, its token `ids` and their source `pieces`.

    Bin packing uses only the lengths. Token ids are staged in a scratch table, and those of pieces
    that fill a whole sequence are never shuffled. See `split_documents` for edge cases.
    """
    split_docs = split_documents(docs, tokenizer, end_id, capacity)
    pieces = stage(
        split_docs.withColumn("number", F.monotonically_increasing_id()), "pieces"
    )
    span = F.struct("offset", "doc_id", "piece", "start", "length")

    full = pieces.where(F.col("length") == capacity).withColumn(
        "offset", F.lit(0).cast("long")
    )
    standalone = full.select(
        (-1 - F.col("number")).alias("sequence_id"),
        "ids",
        F.array(span).alias("pieces"),
    )
    partial = pieces.where(F.col("length") < capacity)
    assignments = pack(partial.select("number", "length"), capacity).drop("length")
    sorted_parts = F.sort_array(
        F.collect_list(F.struct(span.alias("span"), "ids"))
    ).alias("parts")
    packed = (
        partial.join(assignments, "number").groupBy("sequence_id").agg(sorted_parts)
    )
    token_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return standalone.union(packed.select("sequence_id", token_ids, "parts.span"))
