"""Detect benchmark contamination in a corpus, even when numbers, names or units were substituted.

Documents and benchmark items are converted to template windows and joined on the window hash.
Matches with the same offset form an alignment. An alignment is accepted if its slot bindings are
consistent, meaning the item's names and units map one-to-one to their replacements. Only built-in
functions are used, so no text leaves the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quejario.llm.templates import NAME, UNIT, explode_template_windows
from quejario.operators.joins import skew_aware_join, null_safe_join
from quejario.storage.scratch import stage, stage_steps

# The version is a hash of the text, which distinguishes rows with the same id.
_DOCUMENT_KEYS = ["doc_id", "version"]
_ITEM_KEYS = ["item_id", "item_version", "item_tokens"]


@dataclass(frozen=True)
class Decontaminator:
    """Matches documents (doc_id, text) against `benchmark` (item_id, text).

    A document leaks an item if matching windows of `window` tokens cover at least `min_tokens` of
    the item, or the whole item if it is shorter. Matching ignores punctuation, whitespace and
    conversion to all upper or lower case. An item shorter than a window only matches an entire
    document. Null texts and texts without tokens never match. Null ids are treated as regular ids,
    and duplicate rows do not affect detection. Other columns are ignored. If the benchmark is
    empty, no document is contaminated.

    Benchmark windows are broadcast if they fit in `max_broadcast_bytes`, so only the matches are
    shuffled. Otherwise, the windows on both sides of the join are shuffled.
    """

    benchmark: DataFrame
    window: int = 8
    min_tokens: int = 13
    max_broadcast_bytes: int = 128 << 20

    def leaks(self, docs: DataFrame) -> DataFrame:
        """Return one row per leak: doc_id, item_id, item_tokens, matched_tokens, reparameterised."""
        columns = [
            "doc_id",
            "item_id",
            "item_tokens",
            "matched_tokens",
            "reparameterised",
        ]
        return self._leaks(docs).select(*columns)

    def flag(self, docs: DataFrame) -> DataFrame:
        """Return one row per document: doc_id, contaminated, n_items and its longest leak.

        Rows with the same doc_id get the same result.
        """
        leak = F.struct("matched_tokens", "item_id", "reparameterised")
        summary = (
            self.leaks(docs)
            .groupBy("doc_id")
            .agg(F.count("*").alias("n_items"), F.max(leak).alias("longest"))
        )
        return null_safe_join(
            docs.select("doc_id"), summary, ["doc_id"], "left"
        ).select(
            "doc_id",
            F.col("n_items").isNotNull().alias("contaminated"),
            F.coalesce("n_items", F.lit(0)).alias("n_items"),
            "longest.item_id",
            F.coalesce("longest.matched_tokens", F.lit(0)).alias("matched_tokens"),
            F.coalesce("longest.reparameterised", F.lit(False)).alias(
                "reparameterised"
            ),
        )

    def drop_contaminated(self, docs: DataFrame) -> DataFrame:
        """Drop rows whose own text leaks a benchmark item, preserving all columns."""
        contaminated_keys = self._leaks(docs).select(
            F.xxhash64(*_DOCUMENT_KEYS).alias("key")
        )
        join_key = F.xxhash64("doc_id", F.xxhash64(_text()))
        keyed_docs = docs.select(F.struct("*").alias("row"), join_key.alias("key"))
        return keyed_docs.join(contaminated_keys, "key", "left_anti").select("row.*")

    def _leaks(self, docs: DataFrame) -> DataFrame:
        def find_leaks() -> DataFrame:
            matched_positions = _consistent_positions(self._matching_windows(docs))
            verbatim_position = F.when(F.col("is_verbatim"), F.col("position"))
            counts = matched_positions.groupBy(*_DOCUMENT_KEYS, *_ITEM_KEYS).agg(
                F.size(F.collect_set("position")).alias("matched_tokens"),
                F.size(F.collect_set(verbatim_position)).alias("same"),
            )
            is_leak = F.col("matched_tokens") >= F.least(
                "item_tokens", F.lit(self.min_tokens)
            )
            is_modified = F.col("same") < F.col("matched_tokens")
            return (
                counts.where(is_leak)
                .withColumn("reparameterised", is_modified)
                .drop("same")
            )

        return stage_steps(docs.sparkSession, "leaks", find_leaks)

    def _matching_windows(self, docs: DataFrame) -> DataFrame:
        texts = docs.select(
            "doc_id", F.xxhash64(_text()).alias("version"), _text().alias("text")
        )
        doc_windows = explode_template_windows(texts, self.window).select(
            *_DOCUMENT_KEYS,
            "key",
            F.col("position").alias("found_at"),
            F.col("values").alias("found"),
        )
        item_windows = self._item_windows()
        window_bytes = (
            96 + 24 * self.window + F.octet_length(F.array_join("values", ""))
        )
        if (
            item_windows.agg(F.sum(window_bytes)).first()[0] or 0
        ) <= self.max_broadcast_bytes:
            return doc_windows.join(F.broadcast(item_windows), "key")
        return skew_aware_join(doc_windows, item_windows, ["key"], "inner")

    def _item_windows(self) -> DataFrame:
        """Build item windows as written and in lowercase (no name slots) for case-folded copies."""
        case_variants = self.benchmark.select(
            "item_id",
            F.xxhash64(_text()).alias("item_version"),
            F.explode(F.array(_text(), F.lower(_text()))).alias("text"),
        )
        windows = explode_template_windows(case_variants, self.window).distinct()
        return stage(
            windows.withColumnRenamed("n_tokens", "item_tokens"), "item-windows"
        )


def _text() -> Column:
    return F.col("text").cast("string")


def _consistent_positions(matches: DataFrame) -> DataFrame:
    """Return each alignment's item positions, or only the verbatim ones if bindings conflict."""

    def build_binding(token: Column, index: Column) -> Column:
        def get_slot_value(column: str) -> Column:
            value = F.get(column, index)
            return (
                F.when(token == UNIT, F.rtrim(value, F.lit("s")))
                .otherwise(value)
                .alias(column)
            )

        return F.when(
            token.isin(NAME, UNIT),
            F.struct(get_slot_value("values"), get_slot_value("found")),
        )

    def collect_union(array_col: Column) -> Column:
        return F.array_distinct(F.flatten(F.collect_set(array_col)))

    # The collected arrays are bounded because an alignment has no more windows than its item.
    span = F.sequence("position", F.col("position") + F.size("values") - 1)
    offset = (F.col("found_at") - F.col("position")).alias("shift")
    alignments = matches.groupBy(*_DOCUMENT_KEYS, *_ITEM_KEYS, offset).agg(
        collect_union(span).alias("covered"),
        collect_union(F.when(F.col("values") == F.col("found"), span)).alias(
            "verbatim"
        ),
        collect_union(F.array_compact(F.transform("template", build_binding))).alias(
            "bindings"
        ),
    )
    distinct_counts = [
        F.size(F.array_distinct(f"bindings.{side}")) for side in ("values", "found")
    ]
    is_consistent = F.least(*distinct_counts) == F.size("bindings")
    valid_positions = F.when(is_consistent, F.col("covered")).otherwise(
        F.col("verbatim")
    )
    return alignments.withColumn("position", F.explode(valid_positions)).withColumn(
        "is_verbatim", F.array_contains("verbatim", F.col("position"))
    )
