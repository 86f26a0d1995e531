"""A compact index of each line's document frequency.

The distinct lines of a corpus are hash-partitioned into shards. Within a shard, a minimal perfect
hash maps each line to a slot in the fingerprint and count arrays, for 5.4 bytes per line in total.
Only repeated lines also store the id of the document that retains them.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quejario.llm.arrays import row_numbers, iter_slices, text_chunks
from quejario.llm.perfect_hash import PerfectHash
from quejario.llm.tasks import Batches, map_batches, map_groups, sanitize_text
from quejario.storage import files
from quejario.storage.parquet import write_table
from quejario.storage.scratch import create_scratch_folder, scratch_scope

MIN_KEY_CHARS = 20
LINES_PER_SHARD = 1 << 18
MAX_COUNT = 255

_SHARD_SCHEMA = (
    "shard long, probes long, n_bytes long, level_bounds binary, words binary, "
    "fingerprints binary, counts binary, keepers binary"
)


class Lines(NamedTuple):
    """Texts split into lines, with the flat position, row index and hashes of each keyed line."""

    lists: pa.ListArray
    places: np.ndarray
    rows: np.ndarray
    hashes: np.ndarray
    fingerprints: np.ndarray


class Shard:
    """An index shard deserialised for lookups."""

    def __init__(self, record: dict[str, Any]) -> None:
        self._slots = PerfectHash(
            np.frombuffer(record["words"], "<u8"),
            np.frombuffer(record["level_bounds"], "<i8"),
        ).slots
        self._fingerprints = np.frombuffer(record["fingerprints"], "<i4")
        self._counts = np.frombuffer(record["counts"], np.uint8)
        self._keepers = np.frombuffer(record["keepers"], "<i8")
        self._repeated = np.flatnonzero(self._counts > 1)

    def is_surplus(
        self,
        hashes: np.ndarray,
        fingerprints: np.ndarray,
        doc_ids: np.ndarray,
        min_docs: int,
    ) -> np.ndarray:
        """Flag lines found in at least `min_docs` documents and retained by a different one."""
        slots = self._slots(hashes, fingerprints)
        drop_mask = (slots >= 0) & (self._fingerprints[slots] == fingerprints)
        drop_mask &= self._counts[slots] >= min_docs
        canonical_ids = self._keepers[np.searchsorted(self._repeated, slots[drop_mask])]
        drop_mask[drop_mask] = canonical_ids != doc_ids[drop_mask]
        return drop_mask


@dataclass(frozen=True)
class LineIndex:
    """A Parquet table in `folder` with a row per shard. A line's shard is its hash mod n_shards."""

    folder: str
    shards: DataFrame
    n_shards: int
    n_bytes: int
    min_chars: int


def build_line_index(
    docs: DataFrame,
    min_chars: int = MIN_KEY_CHARS,
    lines_per_shard: int = LINES_PER_SHARD,
) -> LineIndex:
    """Index every line key of at least `min_chars` code points in `docs` (doc_id, text).

    Keys are identified by a 96-bit hash. Every row counts as a document, including duplicate rows.
    """
    spark = docs.sparkSession
    folder = files.qualify_uri(spark, create_scratch_folder(spark, "line-index"))
    keys = explode_line_keys(
        docs.select(line_owner_id(), sanitize_text("text").alias("text")), min_chars
    )
    doc_counts = keys.groupBy("hash", "fingerprint").agg(
        F.count("*").alias("docs"), F.max("holder").alias("keeper")
    )
    with scratch_scope(spark):
        distinct_keys = write_table(doc_counts, create_scratch_folder(spark, "lines"))
        n_shards = distinct_keys.row_count // lines_per_shard + 1
        sharded = distinct_keys.rows.withColumn(
            "shard", F.pmod("hash", F.lit(n_shards))
        )
        shards = write_table(
            map_groups(sharded, "shard", _build_shards, _SHARD_SCHEMA), folder
        ).rows
    n_bytes = shards.agg(F.sum("n_bytes")).first()[0] or 0
    return LineIndex(folder, shards, n_shards, n_bytes, min_chars)


def line_owner_id() -> Column:
    """Return doc_id as the `holder` column, replacing null with the minimum long value."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("holder")


def split_lines(texts: pa.StringArray, min_chars: int) -> Lines:
    line_lists = pc.split_pattern(texts, "\n")
    keys = pc.ascii_lower(pc.ascii_trim_whitespace(line_lists.flatten()))
    positions = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_chars)
    key_bytes = keys.take(positions).cast(pa.binary()).to_numpy(zero_copy_only=False)
    digests = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, key_bytes)), "<i8")
    row_indices = row_numbers(line_lists.offsets.to_numpy())[positions]
    return Lines(
        line_lists, positions, row_indices, digests[::2], digests[1::2].astype(np.int32)
    )


def explode_line_keys(docs: DataFrame, min_chars: int) -> DataFrame:
    """Explode `text` into one row per distinct line key, with its `hash` and `fingerprint`."""

    def explode(batches: Batches) -> Batches:
        for batch in batches:
            for chunk in text_chunks(batch["text"]):
                lines = split_lines(batch["text"][chunk], min_chars)
                keys = {
                    "row": lines.rows,
                    "hash": lines.hashes,
                    "fingerprint": lines.fingerprints,
                }
                distinct = (
                    pa.table(keys).group_by(list(keys), use_threads=False).aggregate([])
                )
                exploded = (
                    batch[chunk].drop_columns("text").take(distinct["row"].to_numpy())
                )
                for name in ("hash", "fingerprint"):
                    exploded = exploded.append_column(
                        name, distinct[name].combine_chunks()
                    )
                yield exploded

    passthrough_ddl = docs.drop("text").schema.toDDL()
    return map_batches(docs, explode, f"{passthrough_ddl}, hash long, fingerprint int")


def _build_shards(lines: pa.RecordBatch, bounds: np.ndarray) -> Batches:
    for span in iter_slices(bounds):
        hashes, fingerprints, doc_counts, canonical_ids = (
            lines[name][span].to_numpy()
            for name in ("hash", "fingerprint", "docs", "keeper")
        )
        perfect_hash = PerfectHash.build(hashes, fingerprints)
        slot_order = np.argsort(perfect_hash.slots(hashes, fingerprints))
        arrays = {
            "level_bounds": perfect_hash.level_bounds.astype("<i8"),
            "words": perfect_hash.words,
            "fingerprints": fingerprints[slot_order].astype("<i4"),
            "counts": np.minimum(doc_counts[slot_order], MAX_COUNT).astype(np.uint8),
            "keepers": canonical_ids[slot_order][doc_counts[slot_order] > 1].astype(
                "<i8"
            ),
        }
        metadata = {
            "shard": lines["shard"][span.start].as_py(),
            "probes": int(doc_counts.sum()),
            "n_bytes": sum(array.nbytes for array in arrays.values()),
        }
        buffers = {name: array.tobytes() for name, array in arrays.items()}
        yield pa.RecordBatch.from_pylist([metadata | buffers])
