"""Find near-duplicate embeddings by joining on spherical cap filters and verifying candidates."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quejario.llm import arrays, linking
from quejario.llm.product_codes import CapFilters, normalize_rows
from quejario.llm.tasks import Batches, map_batches
from quejario.operators.joins import skew_aware_join
from quejario.storage.scratch import stage, stage_steps

# Code directions scale with the vector count so unrelated vectors rarely collide at any table size.
_DIRECTIONS_PER_VECTOR = 64


@dataclass(frozen=True)
class CosineJoin:
    """Links vectors (vec_id, embedding, label) with the same label and cosine >= `threshold`.

    Cosine similarity is computed exactly, in double precision, so there are no false positives. A
    pair at the threshold is found with probability `recall`; recall is higher for closer pairs.
    """

    threshold: float = 0.98
    recall: float = 0.9999
    block_items: int = linking.BLOCK_ITEMS

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.recall < 1):
            raise ValueError("threshold and recall must lie between 0 and 1")

    def components(self, vectors: DataFrame) -> DataFrame:
        """Return one row per vector: vec_id, n_links, component_id and kept.

        `n_links` is the number of other vectors linked directly. `component_id` is the smallest
        vec_id in the connected component, and `kept` is true for that vector.

        A vector has no links if its label is null, or if it is null, empty, all zeros or contains a
        null or non-finite value. Vectors of different dimensions never link. Duplicate rows link to
        each other. A null vec_id sorts last. Other columns are ignored, and empty input produces
        empty output.
        """
        hashed = _add_digest(vectors)
        valid = hashed.where(F.col("digest").isNotNull())
        items = stage_steps(
            vectors.sparkSession, "vector-classes", lambda: self._link(valid)
        )
        component_id = F.coalesce("class_id", "id")
        return skew_aware_join(hashed.select("id", "digest"), items, ["digest"]).select(
            F.col("id").alias("vec_id"),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            component_id.alias("component_id"),
            F.col("id").eqNullSafe(component_id).alias("kept"),
        )

    def _link(self, df: DataFrame) -> DataFrame:
        items = linking.deduplicate_items(
            df.withColumn("n_bytes", 8 * F.size("content.vector"))
        )
        n_directions = _DIRECTIONS_PER_VECTOR * items.count()

        def assign_filters(batches: Batches) -> Batches:
            for batch in batches:
                for indexes, unit_vectors in _group_by_dimension(
                    batch["content"].field("vector")
                ):
                    dimension = unit_vectors.shape[1]
                    caps = CapFilters.design(
                        dimension, n_directions, self.threshold, self.recall
                    )
                    matched_rows, filter_ids = caps.passed(unit_vectors)
                    matches = batch.select(["node", "n_bytes"]).take(
                        indexes[matched_rows]
                    )
                    spaces = batch["content"].field("space").take(indexes[matched_rows])
                    yield matches.append_column("space", spaces).append_column(
                        "filter", filter_ids
                    )

        schema = "node long, n_bytes int, space long, filter long"
        assigned = map_batches(
            items.select("node", "n_bytes", "content"), assign_filters, schema
        )
        buckets = assigned.select(
            F.xxhash64("space", "filter").alias("group"), "node", "n_bytes"
        )
        groups = stage(buckets, "filters")
        contents = items.select(F.col("first_id").alias("id"), "digest", "content")
        return linking.link_items(
            items, groups, contents, self._comparer, self.block_items
        )

    def _comparer(self, contents: pa.Array) -> Callable[[slice, slice], np.ndarray]:
        spaces = contents.field("space").to_numpy()
        vectors = contents.field("vector")
        values = vectors.values.to_numpy()
        offsets = vectors.offsets.to_numpy()
        lengths = np.diff(offsets)

        def get_unit_vectors(span: slice, width: int) -> np.ndarray:
            matrix = np.zeros((span.stop - span.start, width))
            mask = np.arange(width) < lengths[span, None]
            matrix[mask] = values[offsets[span.start] : offsets[span.stop]]
            return normalize_rows(matrix)

        def are_linked(left: slice, right: slice) -> np.ndarray:
            width = lengths[left.start : right.stop].max()
            similarities = (
                get_unit_vectors(left, width) @ get_unit_vectors(right, width).T
            )
            return (similarities >= self.threshold) & (
                spaces[left, None] == spaces[right]
            )

        return are_linked


def _add_digest(vectors: DataFrame) -> DataFrame:
    """Return (id, digest, content), with a null digest for vectors that cannot be linked."""
    vector, label = F.col("embedding"), F.col("label")
    is_finite = F.forall(
        vector, lambda value: value.isNotNull() & (F.abs(value) < float("inf"))
    )
    is_valid = (
        label.isNotNull() & is_finite & F.exists(vector, lambda value: value != 0)
    )
    hashes = [F.xxhash64(F.lit(seed), label, vector).cast("string") for seed in (1, 2)]
    space_key = F.xxhash64(label, F.size(vector))
    return vectors.select(
        F.col("vec_id").cast("long").alias("id"),
        F.when(is_valid, F.unhex(F.md5(F.concat_ws(" ", *hashes)))).alias("digest"),
        F.struct(space_key.alias("space"), vector.alias("vector")).alias("content"),
    )


def _group_by_dimension(
    vectors: pa.ListArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (row indexes, matrix of unit vectors) for each distinct vector dimension."""
    lengths = vectors.value_lengths().to_numpy()
    order = np.argsort(lengths, kind="stable")
    for span in arrays.iter_slices(arrays.run_bounds(lengths[order])):
        values = vectors.take(order[span]).flatten().to_numpy().astype(np.float64)
        yield order[span], normalize_rows(values.reshape(span.stop - span.start, -1))
