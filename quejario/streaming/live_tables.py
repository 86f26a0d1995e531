"""Streaming jobs that incrementally maintain tables from an out-of-order change feed."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quejario import model
from quejario.cases.timing import flag_milestones
from quejario.functions.complaints import is_unresolved
from quejario.functions.dates import ISO_FORMAT
from quejario.operators.changes import CHANGE_ORDER, clean_feed, deduplicate_updates
from quejario.operators.grouping import last_per_group
from quejario.reports.business import rank_top_k
from quejario.sources.batch_tables import WITHDRAWN, BatchTable, KeyedTable
from quejario.storage import files
from quejario.storage.scratch import stage
from quejario.streaming import case_state
from quejario.streaming.job import StreamingJob


class CurrentCasesJob(StreamingJob):
    """Upserts each case's latest record. A late, older change can only lower `first_changed_at`."""

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, root: str, date_format: str = ISO_FORMAT
    ) -> None:
        super().__init__(spark, root, date_format)
        self.cases = KeyedTable(spark, f"{root}/cases", ["case_no"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        changes = clean_feed(stream, self.date_format).drop("received_at")
        cases = last_per_group(
            changes, ["case_no"], CHANGE_ORDER, first_changed_at=F.min("changed_at")
        )
        return cases.select(
            "case_no", "update_id", "changed_at", "first_changed_at", *model.COLUMNS
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.cases.write(batch, batch_id)

    def result(self) -> DataFrame:
        return self.cases.read()


class TopUnresolvedJob(StreamingJob):
    """Publishes the top `k` lines of business by number of currently unresolved cases.

    Counts are updated incrementally: a changed case retracts its previous contribution and adds its
    new one. Contributions live in the state store, so a batch reads only the previous counts.
    """

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, root: str, k: int = 10, date_format: str = ISO_FORMAT
    ) -> None:
        super().__init__(spark, root, date_format)
        self.k = k
        self.counts = BatchTable(spark, f"{root}/counts")
        self.rankings = BatchTable(spark, f"{root}/ranking")

    def prepare(self, stream: DataFrame) -> DataFrame:
        num_shards = case_state.shard_count(self.spark, self.root)
        return case_state.track_unresolved_deltas(clean_feed(stream), num_shards)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        deltas = batch.withColumnRenamed("move", "total_quejas")
        if batch_id:
            deltas = deltas.union(self.counts.read_last(before=batch_id))
        totals = deltas.groupBy("giro").agg(F.sum("total_quejas").alias("total_quejas"))
        counts = self.counts.write(totals.where(F.col("total_quejas") > 0), batch_id)
        self.rankings.write(rank_top_k(counts, "giro", self.k), batch_id)

    def result(self) -> DataFrame:
        return rank_top_k(self.rankings.read_last(), "giro", self.k)


class DailyActivityJob(StreamingJob):
    """Counts changes by event date and state, with late arrivals counted separately."""

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        on_time_within: timedelta = timedelta(hours=72),
        date_format: str = ISO_FORMAT,
    ) -> None:
        super().__init__(spark, root, date_format)
        self.on_time_within = on_time_within
        self.counts = KeyedTable(spark, f"{root}/counts", ["day", "estado"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        changes = clean_feed(stream).select(
            "update_id",
            F.col("changed_at").cast("date").alias("day"),
            "estado",
            (F.col("received_at") - F.col("changed_at") > self.on_time_within).alias(
                "is_late"
            ),
            is_unresolved().alias("is_unresolved"),
        )
        is_late = F.col("is_late")
        return (
            deduplicate_updates(changes)
            .groupBy("day", "estado")
            .agg(
                F.count_if(~is_late).alias("on_time"),
                F.count_if(is_late).alias("late"),
                F.count_if(~is_late & F.col("is_unresolved")).alias("unresolved"),
            )
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.counts.write(batch, batch_id)

    def result(self) -> DataFrame:
        return self.counts.read()


class OverdueCasesJob(StreamingJob):
    """Maintains an alert for each received case that was not closed within the `allowed` time.

    The event-time clock is the maximum `changed_at` across the feed. Each batch evaluates the cases
    it opens or closes, whose earlier changes are in the state store. Pending deadlines are
    partitioned by due date, and each batch reads only the partitions the clock has just reached, so
    cases with no new changes also trigger alerts.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        allowed: timedelta = timedelta(days=30),
        date_format: str = ISO_FORMAT,
    ) -> None:
        super().__init__(spark, root, date_format)
        self.allowed = allowed
        self.deadlines = f"{root}/deadlines"
        self.clock = BatchTable(spark, f"{root}/clock")
        self.alerts = KeyedTable(spark, f"{root}/alerts", ["case_no"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        num_shards = case_state.shard_count(self.spark, self.root)
        return case_state.track_span_changes(
            flag_milestones(clean_feed(stream)), num_shards
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        spans = stage(batch, "spans", self.spark)
        previous_time, current_time = self._advance_clock(spans, batch_id)
        due_at = F.col("opened_at") + self.allowed
        closed_at = F.col("closed_at")
        is_open_at_deadline = due_at.isNotNull() & (
            closed_at.isNull() | (closed_at > due_at)
        )
        candidates = spans.where(is_open_at_deadline).select(
            "case_no", "opened_at", due_at.alias("due_at"), closed_at, WITHDRAWN
        )
        # Route retractions by the previous clock value so they reach the table holding the span.
        is_overdue = F.col("due_at") < F.when(
            F.col(WITHDRAWN), _timestamp_literal(previous_time)
        ).otherwise(_timestamp_literal(current_time))
        self._file_deadlines(candidates.where(~is_overdue), batch_id)
        alerts = candidates.where(is_overdue)
        if batch_id and (
            partition_paths := self._deadline_folders(previous_time, current_time)
        ):
            is_newly_due = (F.col("due_at") >= _timestamp_literal(previous_time)) & (
                F.col("due_at") < _timestamp_literal(current_time)
            )
            due_spans = self.spark.read.parquet(*partition_paths).where(is_newly_due)
            newly_overdue = _get_latest_spans(due_spans, "batch").where(
                ~F.col(WITHDRAWN)
            )
            alerts = alerts.unionByName(newly_overdue.drop("batch"))
        self.alerts.write(_get_latest_spans(alerts), batch_id)

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _advance_clock(
        self, spans: DataFrame, batch_id: int
    ) -> tuple[datetime, datetime]:
        """Save the event-time clock and return its values before and after this batch."""
        event_times = spans.select("changed_at")
        previous_time = None
        if batch_id:
            previous_clock = self.clock.read_last(before=batch_id)
            event_times = event_times.union(previous_clock)
            previous_time = previous_clock.first().now
        current_time = (
            self.clock.write(
                event_times.agg(F.max("changed_at").alias("now")), batch_id
            )
            .first()
            .now
        )
        return previous_time or datetime.min, current_time or datetime.min

    def _file_deadlines(self, pending: DataFrame, batch_id: int) -> None:
        """Append pending deadlines. Duplicates from a replay don't change any case's latest row."""
        due_day = F.col("due_at").cast("date")
        deadlines = pending.withColumns(
            {"batch": F.lit(batch_id).cast("long"), "due_day": due_day}
        )
        deadlines.hint("rebalance", "due_day").write.parquet(
            self.deadlines, "append", "due_day"
        )

    def _deadline_folders(self, start: datetime, end: datetime) -> list[str]:
        first, last = (f"due_day={time.date()}" for time in (start, end))
        partitions = files.entries(self.spark, self.deadlines)
        return [
            f"{self.deadlines}/{name}" for name in partitions if first <= name <= last
        ]


def _timestamp_literal(value: datetime) -> Column:
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def _get_latest_spans(spans: DataFrame, *order_by: str) -> DataFrame:
    """Return the latest row per case. On ties, a replacement span outranks the retracted one."""
    flagged = spans.withColumn("stands", ~F.col(WITHDRAWN))
    return last_per_group(flagged, ["case_no"], [*order_by, "stands"]).drop("stands")
