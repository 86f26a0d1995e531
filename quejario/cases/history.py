"""Rebuild case status history, which full reloads do not preserve, from the change feed."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quejario.functions.dates import seconds_between
from quejario.operators.changes import CHANGE_ORDER, clean_feed, get_distinct_changes
from quejario.operators.grouping import last_per_group
from quejario.operators.ordering import OrderedGroups


def build_status_history(feed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per run of a case's consecutive same-status changes.

    A run is valid from its first change until the start of the next run, whose status is
    `next_status`. `version` numbers the runs within each case.
    """
    changes = get_distinct_changes(feed).select(
        "case_no", *CHANGE_ORDER, "estado_procesal"
    )
    status = F.col("estado_procesal")
    position = F.col("place")
    next_boundary = F.col("after")
    is_run_start = ~status.eqNullSafe(F.col("earlier_status"))
    # Keep each case's last change along with the run starts, to mark the end of its final run.
    boundaries = (
        OrderedGroups.of(changes, CHANGE_ORDER, within=["case_no"])
        .scan(
            totals={"place": F.lit(1)},
            previous={"earlier_status": status},
            following={"later_update": F.col("update_id")},
        )
        .where(is_run_start | F.col("later_update").isNull())
        .scan(
            totals={"version": is_run_start.cast("int")},
            following={"after": F.struct(position, "changed_at", status)},
        )
    )
    next_run = F.when(next_boundary["estado_procesal"] != status, next_boundary)
    end_position = F.coalesce(next_run["place"] - 1, next_boundary["place"], position)
    return boundaries.rows.where(is_run_start).select(
        "case_no",
        F.col("version").cast("int"),
        status,
        F.col("changed_at").alias("valid_from"),
        next_run["changed_at"].alias("valid_to"),
        next_run.isNull().alias("is_current"),
        (end_position - position + 1).alias("changes"),
        next_run["estado_procesal"].alias("next_status"),
    )


def summarize_transitions(feed: DataFrame) -> DataFrame:
    """Compute each status transition's frequency and the mean hours spent in the prior status."""
    duration_seconds = seconds_between(F.col("valid_from"), F.col("valid_to")).cast(
        "double"
    )
    from_status_window = Window.partitionBy("from_status")
    return (
        build_status_history(feed)
        .where(~F.col("is_current"))
        .withColumnsRenamed(
            {"estado_procesal": "from_status", "next_status": "to_status"}
        )
        .groupBy("from_status", "to_status")
        .agg(
            F.count("*").alias("transitions"),
            F.count_distinct("case_no").alias("cases"),
            (F.avg(duration_seconds) / 3600).alias("mean_hours"),
        )
        .withColumn(
            "share",
            F.col("transitions") / F.sum("transitions").over(from_status_window),
        )
        .select(
            "from_status", "to_status", "transitions", "cases", "share", "mean_hours"
        )
    )


def compute_daily_backlog(
    feed: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count end-of-day `cases` per office and status for each day in a date range.

    To avoid cross joining cases with dates, each case contributes +1 on entering a group and -1 on
    leaving it, and only the running totals are expanded to daily rows. Both windows have at most
    one row per day in each partition.
    """
    group_cols = ["area_responsable", "estado_procesal"]
    day = F.col("day")
    changes = clean_feed(feed).select(
        "case_no",
        F.greatest(F.col("changed_at").cast("date"), F.lit(start_date)).alias("day"),
        *CHANGE_ORDER,
        *group_cols,
    )
    daily_latest = last_per_group(
        changes.where(day <= end_date), ["case_no", "day"], CHANGE_ORDER
    )
    case_window = Window.partitionBy("case_no").orderBy(day)
    intervals = daily_latest.withColumn("left_on", F.lead(day).over(case_window))
    entry_delta = F.struct(day, F.lit(1).alias("move"))
    exit_delta = F.struct(F.col("left_on").alias("day"), F.lit(-1).alias("move"))
    deltas = intervals.select(
        *group_cols, F.inline(F.array(entry_delta, exit_delta))
    ).where(day.isNotNull())

    group_window = Window.partitionBy(*group_cols).orderBy(day)
    running_totals = (
        deltas.groupBy(*group_cols, day)
        .agg(F.sum("move").alias("move"))
        .withColumns(
            {
                "cases": F.sum("move").over(group_window),
                "until": F.coalesce(
                    F.date_sub(F.lead(day).over(group_window), 1), F.lit(end_date)
                ),
            }
        )
    )
    return running_totals.where(F.col("cases") > 0).select(
        F.explode(F.sequence(day, "until")).alias("day"), *group_cols, "cases"
    )
