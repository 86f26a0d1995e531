"""Binary token files for training: concatenated token ids with Elias-Fano document boundaries.

A corpus is a folder of shard files in doc_id order, plus a Parquet `manifest` that lists them. Each
shard has the following little-endian layout:

1. token ids, as 16-bit integers if the vocabulary fits, otherwise as 32-bit integers;
2. document offsets into that array, from 0 to its length, as an Elias-Fano sequence;
3. doc_ids relative to the first doc_id, as another Elias-Fano sequence;
4. a trailer with the sizes of the three sections.

Each task attempt writes uniquely named files, and the manifest only lists files from attempts that
Spark commits. A lost executor or a duplicate attempt can therefore only leave orphan files.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quejario.llm import arrays
from quejario.llm.elias_fano import EliasFano
from quejario.llm.tasks import Batches, map_batches, resolve_filesystem, sanitize_text
from quejario.llm.tokens import Tokenizer
from quejario.operators.ordering import OrderedGroups
from quejario.storage import files
from quejario.storage.scratch import scratch_scope, stage

SHARD_TOKENS = 1 << 28
SHARD_DOCS = 1 << 20

_MAGIC = b"QJTOKEN1"
_TRAILER = struct.Struct("<QQQQQq8s")
_TOKENS_PER_BATCH = 1 << 21

_Chunk = tuple[pa.RecordBatch, np.ndarray, np.ndarray]


class _Trailer(NamedTuple):
    id_width: int
    n_tokens: int
    boundary_bytes: int
    doc_id_bytes: int
    null_doc_ids: int
    first_doc_id: int
    magic: bytes = _MAGIC


class TokenShard:
    """Random-access reader for the documents in an open shard file, indexed from 0."""

    def __init__(self, file: pa.NativeFile) -> None:
        data_end = file.size() - _TRAILER.size
        if data_end < 0 or not (
            trailer := file.read_at(_TRAILER.size, data_end)
        ).endswith(_MAGIC):
            raise ValueError("this is no token shard, or it is cut off")
        self._file = file
        self._trailer = _Trailer(*_TRAILER.unpack(trailer))
        width, n_tokens, boundary_bytes, doc_id_bytes, *_ = self._trailer
        if width * n_tokens + boundary_bytes + doc_id_bytes != data_end:
            raise ValueError("the token shard is not as long as its trailer says")
        index = file.read_at(boundary_bytes + doc_id_bytes, width * n_tokens)
        self.boundaries = EliasFano.from_bytes(index[:boundary_bytes])
        self._doc_ids = EliasFano.from_bytes(index[boundary_bytes:])

    def __len__(self) -> int:
        return self.boundaries.count - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.ids(*self.boundaries.get([index, index + 1]).tolist())

    def ids(self, start: int, stop: int) -> np.ndarray:
        width = self._trailer.id_width
        content = self._file.read_at(width * (stop - start), width * start)
        return np.frombuffer(content, f"<u{width}")

    def doc_ids(self, indices: np.ndarray) -> pa.Array:
        positions = indices - self._trailer.null_doc_ids
        deltas = np.zeros(len(indices), np.uint64)
        deltas[positions >= 0] = self._doc_ids.get(positions[positions >= 0])
        return pa.array(
            deltas.view(np.int64) + self._trailer.first_doc_id, mask=positions < 0
        )


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer: Tokenizer,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Tokenize `docs` (doc_id, text) into a new corpus, appending `end_id` to each document.

    A shard is closed once it reaches `shard_tokens` tokens; documents are never truncated or split
    across shards. Null or empty text is encoded as just `end_id`. Rows are sorted by doc_id, nulls
    first, with ties broken by text hash. Duplicate rows are kept and other columns are ignored.
    Empty input produces a corpus with no shards. Raises FileExistsError if `folder` already
    contains a manifest.
    """
    spark = docs.sparkSession
    folder = files.qualify_uri(spark, folder)
    if files.exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} holds a corpus already")

    def write_partition(batches: Batches) -> Batches:
        partition_id = TaskContext.get().partitionId()
        chunks = tokenizer.encode(batches, end_id)
        for shard_index, first_chunk in enumerate(chunks):
            id_width = 2 if max(tokenizer.highest_id, end_id) < 2**16 else 4
            filename = f"{partition_id:07d}-{shard_index:05d}-{uuid.uuid4().hex}.tokens"
            filesystem, path = resolve_filesystem(folder)
            filesystem.create_dir(path)
            with filesystem.open_output_stream(f"{path}/{filename}") as file:
                counts = _write_shard(
                    file, chain([first_chunk], chunks), id_width, shard_tokens
                )
            yield pa.RecordBatch.from_pylist([{"file": filename} | counts])

    sort_keys = ["doc_id", F.xxhash64("text")]
    df = docs.select(F.col("doc_id").cast("long"), sanitize_text("text").alias("text"))
    sorted_df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    shard_stats = map_batches(
        sorted_df, write_partition, "file string, n_docs long, n_tokens long"
    )
    with scratch_scope(spark):
        shards = stage(shard_stats, "shards")
        totals = (
            OrderedGroups.of(shards, ["file"])
            .scan(totals={"start": F.col("n_tokens")})
            .rows
        )
        manifest = totals.withColumn("start", F.col("start") - F.col("n_tokens"))
        manifest.write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: doc_id, global token offset `start`, and 32-bit token `ids`."""
    folder = files.qualify_uri(spark, folder)

    def read_partition(batches: Batches) -> Batches:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            filesystem, path = resolve_filesystem(f"{folder}/{entry['file']}")
            with filesystem.open_input_file(path) as file:
                yield from _read_shard(TokenShard(file), entry["start"])

    manifest = spark.read.schema("file string, start long").parquet(
        f"{folder}/manifest"
    )
    repartitioned = manifest.repartition(max(1, manifest.count()))
    return map_batches(
        repartitioned, read_partition, "doc_id long, start long, ids binary"
    )


def _write_shard(
    file: pa.NativeFile, chunks: Iterator[_Chunk], id_width: int, shard_tokens: int
) -> dict[str, int]:
    """Write chunks until the shard is full, leaving the remaining chunks in the iterator."""
    doc_id_arrays = []
    doc_lengths = []
    n_docs = 0
    n_tokens = 0
    for batch, ids, bounds in chunks:
        file.write(ids.astype(f"<u{id_width}"))
        # Copy the doc_ids, because a slice would keep the entire batch's text in memory.
        doc_id_arrays.append(pa.concat_arrays([batch["doc_id"]]))
        doc_lengths.append(np.diff(bounds))
        n_docs = n_docs + len(batch)
        n_tokens = n_tokens + len(ids)
        if n_tokens >= shard_tokens or n_docs >= SHARD_DOCS:
            break
    non_null_doc_ids = pa.concat_arrays(doc_id_arrays).drop_null().to_numpy()
    first_doc_id = int(non_null_doc_ids[0]) if len(non_null_doc_ids) else 0
    boundaries = EliasFano.encode(
        arrays.sizes_to_bounds(np.concatenate(doc_lengths))
    ).to_bytes()
    doc_ids = EliasFano.encode(
        (non_null_doc_ids - first_doc_id).view(np.uint64)
    ).to_bytes()
    n_nulls = n_docs - len(non_null_doc_ids)
    trailer = _Trailer(
        id_width, n_tokens, len(boundaries), len(doc_ids), n_nulls, first_doc_id
    )
    file.write(boundaries + doc_ids + _TRAILER.pack(*trailer))
    return {"n_docs": n_docs, "n_tokens": n_tokens}


def _read_shard(shard: TokenShard, shard_start: int) -> Batches:
    boundaries = shard.boundaries.get(np.arange(len(shard) + 1)).astype(np.int64)
    for span in arrays.iter_slices(
        arrays.run_bounds(boundaries[:-1] // _TOKENS_PER_BATCH)
    ):
        bounds = boundaries[span.start : span.stop + 1]
        ids = shard.ids(int(bounds[0]), int(bounds[-1])).astype("<u4")
        columns = {
            "doc_id": shard.doc_ids(np.arange(span.start, span.stop)),
            "start": shard_start + bounds[:-1],
            "ids": arrays.binary_rows(ids, bounds - bounds[0]),
        }
        yield pa.record_batch(columns)
