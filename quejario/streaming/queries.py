"""Queries that run each streaming job over all available input in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quejario import model
from quejario.sources.tables import DELIVERIES, FEED, read_star, table_path
from quejario.storage.scratch import create_scratch_folder
from quejario.streaming.ingest import CleanAppendJob, CsvIngestJob, StarLoadJob
from quejario.streaming.job import read_stream
from quejario.streaming.live_tables import (
    CurrentCasesJob,
    DailyActivityJob,
    OverdueCasesJob,
    TopUnresolvedJob,
)


def stream_csv_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, land and clean CSV files as they arrive, and return the ingestion log."""
    deliveries = read_stream(
        spark, table_path(data_dir, DELIVERIES), model.DELIVERY_SCHEMA
    )
    return (
        CsvIngestJob(spark, create_scratch_folder(spark, "csv-arrivals"))
        .catch_up(deliveries)
        .result()
    )


def stream_clean_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each change in the feed to the clean table exactly once, and return the table."""
    job = CleanAppendJob(spark, create_scratch_folder(spark, "clean-append"))
    return job.catch_up(_read_feed_stream(spark, data_dir)).result()


def stream_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed into the star schema and return its facts joined to the updated dimensions."""
    job = StarLoadJob(
        spark, create_scratch_folder(spark, "star-load"), read_star(spark, data_dir)
    )
    return job.catch_up(_read_feed_stream(spark, data_dir)).result()


def stream_current_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each case from the out-of-order change feed."""
    job = CurrentCasesJob(spark, create_scratch_folder(spark, "current-cases"))
    return job.catch_up(_read_feed_stream(spark, data_dir)).result()


def stream_top_unresolved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten lines of business by number of currently unresolved cases."""
    job = TopUnresolvedJob(spark, create_scratch_folder(spark, "top-unresolved"))
    return job.catch_up(_read_feed_stream(spark, data_dir)).result()


def stream_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count changes by event date and state, with late arrivals counted separately."""
    job = DailyActivityJob(spark, create_scratch_folder(spark, "daily-activity"))
    return job.catch_up(_read_feed_stream(spark, data_dir)).result()


def stream_overdue_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for received cases that were not closed within 30 days."""
    job = OverdueCasesJob(spark, create_scratch_folder(spark, "overdue-cases"))
    return job.catch_up(_read_feed_stream(spark, data_dir)).result()


def _read_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_stream(spark, table_path(data_dir, FEED), model.FEED_SCHEMA)
