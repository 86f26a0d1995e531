"""Remove boilerplate lines shared by many documents, such as licences, menus and signatures.

Lines are looked up by hash in a `LineIndex`; line text is never used as a shuffle or join key.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quejario.llm import line_index
from quejario.llm.arrays import sizes_to_bounds, run_bounds, iter_slices, text_chunks
from quejario.llm.line_index import LineIndex, Lines, Shard
from quejario.llm.tasks import (
    Batches,
    make_arrow_udf,
    map_groups,
    resolve_filesystem,
    sanitize_text,
)
from quejario.operators.joins import skew_aware_join
from quejario.operators.sizing import rows_per_task

MIN_DOCS = 3
MAX_IN_MEMORY_BYTES = 128 << 20

_RESULT_TYPE = "text string, n_lines long, n_dropped long"


def drop_repeated_lines(
    docs: DataFrame,
    min_docs: int = MIN_DOCS,
    index: LineIndex | None = None,
    max_resident_bytes: int = MAX_IN_MEMORY_BYTES,
) -> DataFrame:
    """Remove repeated lines from `docs` (doc_id, text, ...) and add `n_lines` and `n_dropped`.

    Texts are split on line feeds. A line's key is the line with ASCII whitespace trimmed and A-Z
    lowercased. Lines whose indexed key occurs in at least `min_docs` documents are removed, except
    from the largest doc_id containing that key. By default, the index is built from `docs`.

    If the index is at most `max_resident_bytes`, every task loads it from the shared folder and no
    text is shuffled. Otherwise, probes are shuffled to the index shards. The result is the same.

    Every row is returned and counts as a document, including duplicate rows. A null text is one
    empty line. A null doc_id sorts first, and all rows tied for the largest doc_id keep the line.
    Other columns pass through unless their names collide with a result column. Empty input
    produces empty output.
    """
    if not 2 <= min_docs <= line_index.MAX_COUNT:
        raise ValueError(f"min_docs must lie between 2 and {line_index.MAX_COUNT}")
    index = index or line_index.build_line_index(docs)
    input_docs = docs.drop("n_lines", "n_dropped")
    rows = input_docs.select(
        F.struct("*").dropFields("text").alias("others"),
        line_index.line_owner_id(),
        sanitize_text("text").alias("text"),
    )
    probe = _probe_map_side if index.n_bytes <= max_resident_bytes else _probe_by_shard
    columns = [
        (F.col("result") if name == "text" else F.col("others"))[name].alias(name)
        for name in input_docs.columns
    ]
    return probe(rows, index, min_docs).select(
        *columns, "result.n_lines", "result.n_dropped"
    )


def _probe_map_side(rows: DataFrame, index: LineIndex, min_docs: int) -> DataFrame:
    folder = index.folder
    n_shards = index.n_shards
    min_chars = index.min_chars

    def deduplicate_lines(texts: pa.Array, doc_ids: pa.Array) -> pa.Array:
        def is_duplicate(lines: Lines, chunk: slice) -> np.ndarray:
            drop_mask = np.zeros(len(lines.hashes), bool)
            line_doc_ids = doc_ids[chunk].to_numpy()[lines.rows]
            shard_ids = lines.hashes % n_shards
            order = np.argsort(shard_ids)
            for indices in (
                order[span] for span in iter_slices(run_bounds(shard_ids[order]))
            ):
                if shard := _load_shards(folder).get(shard_ids[indices[0]]):
                    keys = lines.hashes[indices], lines.fingerprints[indices]
                    drop_mask[indices] = shard.is_surplus(
                        *keys, line_doc_ids[indices], min_docs
                    )
            return drop_mask

        return _remove_lines(texts, min_chars, is_duplicate)

    dedup_udf = make_arrow_udf(rows.sparkSession, deduplicate_lines, _RESULT_TYPE)
    return rows.withColumn("result", dedup_udf("text", "holder"))


@lru_cache(maxsize=1)
def _load_shards(folder: str) -> dict[int, Shard]:
    filesystem, path = resolve_filesystem(folder)
    return {
        record["shard"]: Shard(record)
        for fragment in pq.ParquetDataset(path, filesystem=filesystem).fragments
        for record in fragment.to_table(use_threads=False).to_pylist()
    }


def _probe_by_shard(rows: DataFrame, index: LineIndex, min_docs: int) -> DataFrame:
    min_chars = index.min_chars

    def deduplicate_lines(texts: pa.Array, duplicate_hashes: pa.Array) -> pa.Array:
        def is_duplicate(lines: Lines, chunk: slice) -> np.ndarray:
            hashes_by_row = [
                set(hashes or ()) for hashes in duplicate_hashes[chunk].to_pylist()
            ]
            keys = zip(lines.rows.tolist(), lines.hashes.tolist())
            return np.array(
                [line_hash in hashes_by_row[row] for row, line_hash in keys], bool
            )

        return _remove_lines(texts, min_chars, is_duplicate)

    # Hash the text to distinguish rows with the same id.
    rows = rows.withColumn("version", F.xxhash64("text"))
    probes = line_index.explode_line_keys(
        rows.select("holder", "version", "text"), min_chars
    )
    duplicates_by_doc = (
        _find_duplicate_probes(probes, index, min_docs)
        .groupBy("holder", "version")
        .agg(F.collect_set("hash").alias("surplus"))
    )
    dedup_udf = make_arrow_udf(rows.sparkSession, deduplicate_lines, _RESULT_TYPE)
    joined = rows.join(duplicates_by_doc, ["holder", "version"], "left")
    return joined.withColumn("result", dedup_udf("text", "surplus"))


def _find_duplicate_probes(
    probes: DataFrame, index: LineIndex, min_docs: int
) -> DataFrame:
    """Return the probes of lines to drop. Shards with hot keys are replicated to reduce skew."""
    probes_per_replica = 4 * rows_per_task(probes.sparkSession)
    shards = index.shards.withColumn(
        "copies", F.ceil(F.col("probes") / probes_per_replica)
    )
    replicas = shards.select(
        "shard",
        F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy"),
        F.struct("*").alias("arrays"),
    )
    sharded = probes.withColumn("shard", F.pmod("hash", F.lit(index.n_shards)))
    salted = skew_aware_join(
        sharded, shards.select("shard", "copies"), ["shard"], "inner"
    ).withColumn(
        "copy",
        F.pmod(F.xxhash64("holder", "version", F.spark_partition_id()), "copies"),
    )
    combined = salted.unionByName(replicas, allowMissingColumns=True).withColumn(
        "place", F.col("copy") * index.n_shards + F.col("shard")
    )

    def probe(batch: pa.RecordBatch, bounds: np.ndarray) -> Batches:
        for span in iter_slices(bounds):
            shard, shard_probes = (
                Shard(batch["arrays"][span.start].as_py()),
                batch[span][1:],
            )
            columns = (
                shard_probes[name].to_numpy()
                for name in ("hash", "fingerprint", "holder")
            )
            drop_mask = shard.is_surplus(*columns, min_docs)
            yield shard_probes.select(["holder", "version", "hash"]).filter(drop_mask)

    # A shard's row has a null hash, so it sorts before its probes.
    schema = "holder long, version long, hash long"
    return map_groups(
        combined.drop("shard", "copy", "copies"), "place", probe, schema, ["hash"]
    )


def _remove_lines(
    texts: pa.Array, min_chars: int, is_duplicate: Callable[[Lines, slice], np.ndarray]
) -> pa.StructArray:
    results = []
    for chunk in text_chunks(texts):
        lines = line_index.split_lines(texts[chunk], min_chars)
        offsets = lines.lists.offsets.to_numpy().astype(np.int64)
        keep_mask = np.ones(offsets[-1], bool)
        keep_mask[lines.places[is_duplicate(lines, chunk)]] = False
        new_offsets = sizes_to_bounds(keep_mask)[offsets]
        filtered = pa.ListArray.from_arrays(
            new_offsets, lines.lists.flatten().filter(keep_mask)
        )
        columns = [
            pc.binary_join(filtered, "\n"),
            np.diff(offsets),
            np.diff(offsets - new_offsets),
        ]
        results.append(
            pa.StructArray.from_arrays(columns, ["text", "n_lines", "n_dropped"])
        )
    return pa.concat_arrays(results)
