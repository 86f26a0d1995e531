"""Complaint counts by line of business and status, updated incrementally from the change feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quejario.functions.complaints import case_no
from quejario.operators.changes import (
    CHANGE_ORDER,
    clean_feed,
    get_latest_changes,
    filter_newer_changes,
)
from quejario.operators.grouping import sum_or_zero
from quejario.operators.joins import skew_aware_join
from quejario.operators.star import StarSchema
from quejario.sources.batch_tables import BatchTable, KeyedTable
from quejario.storage.scratch import scratch_scope, stage

GROUP = ("giro", "estado_procesal")


class StatusSummary:
    """A materialized summary of one `star` load. Apply changes here before merging into `star`.

    A state table tracks the group each changed case is currently counted in. This lets a later
    change retract exactly what an earlier one added, and makes replaying a change idempotent.
    A batch takes effect when its counts are committed, which happens last.
    """

    def __init__(self, spark: SparkSession, path: str, star: StarSchema) -> None:
        self.spark = spark
        self.star = star
        self.versions = BatchTable(spark, f"{path}/counts")
        self.counted = KeyedTable(spark, f"{path}/counted_cases", ["case_no"])

    def read(self) -> DataFrame:
        """Return the latest batch's before and after counts, with `removed` and `added` deltas."""
        return self.versions.read_last()

    def apply(self, feed: DataFrame) -> None:
        """Initialize the counts from the fact table if needed, then apply any new changes."""
        if not self.versions.batch_ids():
            self._write(
                0, self.star.tally(self.star.facts, GROUP, count_before=F.count("*"))
            )
        batch_id = self.versions.next_id()
        latest_df = get_latest_changes(
            clean_feed(feed).select("case_no", *CHANGE_ORDER, *GROUP)
        )
        state_df = (
            self.counted.read(before=batch_id - 1)
            if batch_id > 1
            else latest_df.limit(0)
        )

        with scratch_scope(self.spark):
            new_changes = stage(
                filter_newer_changes(latest_df, state_df), "fresh-changes"
            )
            if new_changes.isEmpty():
                return
            has_state = F.col("applied").isNotNull()
            untracked_cases = new_changes.where(~has_state).select("case_no")
            facts = self.star.facts.withColumn("case_no", case_no())
            replaced_facts = skew_aware_join(
                facts, untracked_cases, ["case_no"], "left_semi"
            )
            self.counted.write(new_changes.drop("applied"), batch_id - 1)
            self._write(
                batch_id,
                self.read().select(*GROUP, F.col("count_after").alias("count_before")),
                self.star.tally(replaced_facts, GROUP, removed=F.count("*")),
                new_changes.where(has_state)
                .select("applied.*")
                .select(*GROUP, _unit_count("removed")),
                new_changes.select(*GROUP, _unit_count("added")),
            )

    def _write(
        self, batch_id: int, previous_counts: DataFrame, *deltas: DataFrame
    ) -> None:
        combined_df = previous_counts.withColumns(
            {"removed": F.lit(0), "added": F.lit(0)}
        )
        for delta in deltas:
            combined_df = combined_df.unionByName(delta, allowMissingColumns=True)
        counts = combined_df.groupBy(*GROUP).agg(
            *[
                sum_or_zero(name).alias(name)
                for name in ("count_before", "removed", "added")
            ]
        )
        count_after = F.col("count_before") - F.col("removed") + F.col("added")
        self.versions.write(counts.withColumn("count_after", count_after), batch_id)


def _unit_count(name: str) -> Column:
    return F.lit(1).alias(name)
