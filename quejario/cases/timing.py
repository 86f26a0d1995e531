"""Case timing metrics: time to decision, time to close and change feed latency."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quejario import model
from quejario.functions.complaints import filing_day, has_status, is_decided
from quejario.functions.dates import seconds_between
from quejario.operators.changes import CHANGE_ORDER, clean_feed, get_distinct_changes
from quejario.operators.joins import skew_aware_join
from quejario.operators.sizing import stage_if_large


def summarize_days_to_decision(feed: DataFrame) -> DataFrame:
    """Compute the mean, exact median and exact p90 of days to first decision per giro.

    Cases with no filing date, or decided before it, are excluded. Percentiles are computed from
    counts per duration, so memory use depends only on the number of distinct durations.
    """
    days = F.datediff(F.col("changed_at").cast("date"), filing_day()).alias("days")
    first_decision = F.min_by(F.struct("giro", days), F.struct(*CHANGE_ORDER))
    duration_counts = (
        clean_feed(feed)
        .where(is_decided())
        .groupBy("case_no")
        .agg(first_decision.alias("decision"))
        .select("decision.*")
        .where(F.col("days") >= 0)
        .groupBy("giro", "days")
        .count()
    )
    case_count = F.col("count")
    return duration_counts.groupBy("giro").agg(
        F.sum(case_count).alias("cases"),
        (F.sum(case_count * F.col("days")) / F.sum(case_count)).alias("mean_days"),
        F.percentile("days", 0.5, case_count).alias("median_days"),
        F.percentile("days", 0.9, case_count).alias("p90_days"),
    )


def flag_milestones(changes: DataFrame) -> DataFrame:
    """Add `opens` and `closes` flags marking the cleaned changes that open or close a case."""
    return changes.withColumns(
        {
            "opens": has_status(model.RECEIVED),
            "closes": has_status(*model.CLOSED_STATUSES),
        }
    )


def get_open_intervals(milestones: DataFrame, *extra_cols: str) -> DataFrame:
    """Find each received case's first opening and its first closing at or after that time, if any.

    Returns `case_no`, `opened_at`, the `extra_cols` of the opening change, and `closed_at`.
    """
    changed_at = F.col("changed_at")
    first_opening = F.min(F.struct(changed_at.alias("opened_at"), *extra_cols)).alias(
        "opening"
    )
    openings_by_case = milestones.where("opens").groupBy("case_no")
    opened_cases = openings_by_case.agg(first_opening).select("case_no", "opening.*")
    is_valid_close = F.col("closes") & (changed_at >= F.col("opened_at"))
    return (
        skew_aware_join(
            milestones.select("case_no", changed_at, "closes"),
            opened_cases,
            ["case_no"],
            "inner",
        )
        .groupBy(*opened_cases.columns)
        .agg(F.min(F.when(is_valid_close, changed_at)).alias("closed_at"))
    )


def compute_survival_curves(feed: DataFrame) -> DataFrame:
    """Estimate each office's share of received cases `still_open` by age in whole `days`.

    A mean over closed cases is biased in favor of slow offices, whose slowest cases are still open.
    This Kaplan-Meier estimate treats them as right-censored: `at_risk` until the end of the feed.
    """
    office_col = "area_responsable"
    changes = flag_milestones(clean_feed(feed))
    milestones = stage_if_large(
        changes.select("case_no", *CHANGE_ORDER, office_col, "opens", "closes"),
        "milestones",
    )
    observation_end = F.coalesce(
        "closed_at", milestones.agg(F.max("changed_at")).scalar()
    )
    days = F.floor(seconds_between(F.col("opened_at"), observation_end) / 86_400).cast(
        "int"
    )
    exit_counts = (
        get_open_intervals(milestones, "update_id", office_col)
        .withColumn("days", days)
        .groupBy(office_col, "days")
        .agg(F.count("*").alias("leaving"), F.count("closed_at").alias("closed"))
    )
    office_window = Window.partitionBy(office_col)
    conditional_survival = 1 - F.col("closed") / F.col("at_risk")
    return (
        exit_counts.withColumn(
            "at_risk", F.sum("leaving").over(office_window.orderBy(F.desc("days")))
        )
        .withColumn(
            "still_open",
            F.product(conditional_survival).over(office_window.orderBy("days")),
        )
        .select(office_col, "days", "at_risk", "closed", "still_open")
    )


def summarize_arrival_delays(feed: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Compute approximate quantiles and the maximum of arrival delay in seconds, per state."""
    delay = seconds_between(F.col("changed_at"), F.col("received_at")).cast("double")
    quantiles = F.percentile_approx(delay, [0.5, 0.95, 0.99], int(1 / rank_error))
    return (
        get_distinct_changes(feed)
        .groupBy("estado")
        .agg(
            F.count("*").alias("changes"),
            quantiles[0].alias("p50"),
            quantiles[1].alias("p95"),
            quantiles[2].alias("p99"),
            F.max(delay).alias("max_delay"),
        )
    )
