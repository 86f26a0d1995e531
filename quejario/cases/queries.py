"""Case history and timing queries over the change feed in a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quejario.cases import history, timing
from quejario.sources.tables import read_feed
from quejario.storage.parquet import write_table
from quejario.storage.scratch import create_scratch_folder


def case_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the history table, with one validity interval per case and status run."""
    status_history = history.build_status_history(read_feed(spark, data_dir)).drop(
        "next_status"
    )
    return write_table(
        status_history, create_scratch_folder(spark, "status-history")
    ).rows


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency and mean duration of each status transition."""
    return history.summarize_transitions(read_feed(spark, data_dir))


def daily_status_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily case counts per office and status from January through April 2023."""
    return history.compute_daily_backlog(
        read_feed(spark, data_dir), date(2023, 1, 1), date(2023, 4, 30)
    )


def resolution_time_by_giro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the days from filing to first decision per giro (line of business)."""
    return timing.summarize_days_to_decision(read_feed(spark, data_dir))


def office_survival_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each office's share of cases still open by age, accounting for right-censoring."""
    return timing.compute_survival_curves(read_feed(spark, data_dir))


def approx_feed_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate arrival delay quantiles per state, to decide how long reports wait for late data."""
    return timing.summarize_arrival_delays(read_feed(spark, data_dir))
