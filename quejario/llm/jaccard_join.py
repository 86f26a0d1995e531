"""Near-duplicate text detection using a self-join on the Jaccard similarity of word shingles.

Chosen Path search generates candidates, which are verified against their full shingle sets. No
match falls below the threshold, and each true match is found with at least the search's recall.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quejario.llm import chosen_path, linking
from quejario.llm.arrays import text_chunks
from quejario.llm.chosen_path import ChosenPaths
from quejario.llm.shingles import ShingleSets
from quejario.llm.tasks import make_arrow_udf, sanitize_text
from quejario.operators.joins import skew_aware_join, null_safe_join
from quejario.storage.scratch import stage, stage_steps


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents (doc_id, text) with similar sets of `shingle_words`-word shingles.

    Words are split on whitespace and compared case-insensitively. A text shorter than one shingle
    only matches texts with the same words; null, empty and blank texts are duplicates of each
    other. Every row counts as a document, including duplicate rows. Other columns are not read.
    Empty input produces empty output.
    """

    shingle_words: int = 5
    search: ChosenPaths = ChosenPaths()
    block_items: int = linking.BLOCK_ITEMS

    def classes(self, docs: DataFrame) -> DataFrame:
        """Cluster near-duplicates and return (doc_id, class_id, n_links, kept) per document.

        `n_links` counts the other directly linked documents, including exact duplicates.
        `class_id` is the smallest doc_id in the connected component, and that document is marked
        `kept`. A null doc_id sorts last, so `class_id` is null only if the cluster has no other id.
        """

        def assign_classes() -> DataFrame:
            doc_digests, text_classes = self._link(docs)
            is_kept = F.col("id").eqNullSafe(F.col("class_id")).alias("kept")
            linked = skew_aware_join(doc_digests, text_classes, ["digest"])
            return linked.select(
                F.col("id").alias("doc_id"), "class_id", "n_links", is_kept
            )

        return stage_steps(docs.sparkSession, "text-classes", assign_classes)

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep exactly one row per cluster, the one with the smallest doc_id, with all columns."""

        def find_canonical_keys() -> DataFrame:
            doc_digests, text_classes = self._link(docs)
            canonical = text_classes.where(
                F.col("first_id").eqNullSafe(F.col("class_id"))
            )
            canonical = canonical.select("digest", F.col("first_id").alias("id"))
            duplicates = (
                doc_digests.groupBy(*canonical.columns)
                .count()
                .where(F.col("count") > 1)
            )
            return null_safe_join(
                canonical, duplicates, canonical.columns, "left"
            ).select(
                "digest",
                F.xxhash64("id").alias("id_hash"),
                F.isnotnull("count").alias("repeated"),
            )

        canonical_keys = stage_steps(
            docs.sparkSession, "survivors", find_canonical_keys
        )
        keyed_docs = docs.select(
            F.struct("*").alias("row"),
            _digest().alias("digest"),
            F.xxhash64(F.col("doc_id").cast("long")).alias("id_hash"),
        )
        join_keys = ["digest", "id_hash"]
        deduplicated = keyed_docs.join(canonical_keys, join_keys, "left_semi")
        # dropDuplicates sorts full texts, so only run it if retained rows share both id and text.
        if not canonical_keys.where("repeated").isEmpty():
            deduplicated = deduplicated.dropDuplicates(join_keys)
        return deduplicated.select("row.*")

    def _link(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return (id, digest) per row and the cluster per distinct text. Scans the texts twice."""
        rows = docs.select(
            F.col("doc_id").cast("long").alias("id"),
            _digest().alias("digest"),
            sanitize_text("text").alias("content"),
        )
        sketch_udf = make_arrow_udf(
            docs.sparkSession, self._sketch, chosen_path.SKETCH_TYPE
        )
        sketch_columns = {
            "n_bytes": F.octet_length("content"),
            "forms": sketch_udf("content"),
        }
        sketches = rows.withColumns(sketch_columns).select(
            "id", "digest", "n_bytes", "forms.*"
        )
        sketches = stage(sketches, "sketches")
        items = linking.deduplicate_items(sketches)
        groups = self.search.candidate_groups(items)
        text_classes = linking.link_items(
            items, groups, rows, self._comparer, self.block_items
        )
        return sketches.select("id", "digest"), text_classes

    def _sketch(self, texts: pa.Array) -> pa.Array:
        signatures = [
            ShingleSets(texts[chunk], self.shingle_words).tokens(chosen_path.NUM_TOKENS)
            for chunk in text_chunks(texts)
        ]
        return chosen_path.build_sketches(np.concatenate(signatures))

    def _comparer(self, texts: pa.Array) -> Callable[[slice, slice], np.ndarray]:
        shingle_sets = ShingleSets(texts, self.shingle_words)
        return (
            lambda left, right: shingle_sets.similarities(left, right)
            >= self.search.threshold
        )


def _digest() -> Column:
    return F.unhex(F.md5(F.coalesce(F.col("text").cast("string"), F.lit(""))))
