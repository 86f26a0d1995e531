"""Clean deliveries with no declared date format by detecting the format of each file."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quejario import model
from quejario.functions.dates import NO_LAYOUT, parse_date_any_layout
from quejario.operators import csv_files
from quejario.operators.cleaning import clean_rows, keep_usable
from quejario.operators.grouping import sum_or_zero
from quejario.operators.joins import skew_aware_join
from quejario.storage.parquet import WrittenTable, write_table
from quejario.storage.scratch import scratch_scope, stage

log = logging.getLogger(__name__)


def load_with_detected_dates(records: DataFrame, clean_dir: str) -> WrittenTable:
    """Write the cleaned rows of all valid files, with `file_id`, `record_no` and `layout`.

    A file's `layout` is the most common format among the valid dates of its complete records, with
    ties broken by first occurrence. Dates in any other format are set to null, and their rows are
    kept. A file that fails validation is rejected entirely, without affecting other files.
    """
    with scratch_scope(records.sparkSession):
        parsed = stage(csv_files.parse_records(records), "csv-records")
        ledger = stage(
            csv_files.reject_bad_year_files(csv_files.build_file_ledger(parsed)),
            "ledger",
        )
        accepted = csv_files.map_fields_by_name(
            csv_files.filter_accepted_files(parsed, ledger)
        )
        with_dates = stage(
            _with_parsed_dates(accepted.drop("extra_columns")), "read-dates"
        )

        layout = F.coalesce("layout", F.lit(NO_LAYOUT))
        filed_at = F.when(F.col("reading.layout") == layout, F.col("reading.time"))
        cleaned = (
            skew_aware_join(
                clean_rows(with_dates),
                _detect_file_date_formats(keep_usable(with_dates)),
                ["file_id"],
            )
            .withColumn("fecha_ingreso", filed_at)
            .select("file_id", "record_no", layout.alias("layout"), *model.COLUMNS)
        )
        written = write_table(cleaned, clean_dir)
        rows_in = ledger.agg(
            sum_or_zero("rows_read", csv_files.has_verdict(csv_files.LANDED))
        ).first()[0]
    rows_out = written.row_count
    log.info(
        "%s: %d rows before, %d dropped, %d after",
        clean_dir,
        rows_in,
        rows_in - rows_out,
        rows_out,
    )
    return written


def _with_parsed_dates(records: DataFrame) -> DataFrame:
    """Add a `reading` struct with each filing date's detected format and parsed timestamp."""
    raw_date = F.col("fecha_ingreso")
    parsed_date = F.col("reading")
    iso_timestamp = F.when(
        parsed_date["layout"] == "iso_time", raw_date.try_cast("timestamp_ntz")
    )
    timestamp = F.coalesce(iso_timestamp, parsed_date["day"].cast("timestamp_ntz"))
    with_dates = records.withColumn("reading", parse_date_any_layout(raw_date))
    return with_dates.withColumn(
        "reading", parsed_date.withField("time", timestamp).dropFields("day")
    )


def _detect_file_date_formats(complete_records: DataFrame) -> DataFrame:
    return (
        complete_records.where(F.col("reading.layout") != NO_LAYOUT)
        .groupBy("file_id", "reading.layout")
        .agg(F.struct(-F.count("*"), F.min("record_no")).alias("rank"))
        .groupBy("file_id")
        .agg(F.min_by("layout", "rank").alias("layout"))
    )
