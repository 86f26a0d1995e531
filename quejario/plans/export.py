"""Export complaints as denormalised tables and measure the storage savings over CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quejario import model
from quejario.functions.complaints import filing_year
from quejario.functions.numbers import to_megabytes
from quejario.operators import csv_files
from quejario.operators.cleaning import clean_rows
from quejario.operators.grouping import sum_or_zero
from quejario.operators.star import StarSchema
from quejario.storage.parquet import WrittenTable, stored_size, write_table
from quejario.storage.scratch import stage


def export_flat(star: StarSchema, path: str) -> WrittenTable:
    """Denormalise the star schema to one row per fact, and write it partitioned by filing year."""
    flat = star.describe(star.facts).select(
        *model.COLUMNS, filing_year().alias("filing_year")
    )
    return write_table(flat.hint("rebalance", "filing_year"), path, "filing_year")


def measure_storage(records: DataFrame, path: str) -> DataFrame:
    """Write the cleaned rows of the valid CSV files to `path`; return a one-row size comparison."""
    records = stage(csv_files.parse_records(records), "csv-records")
    ledger = stage(
        csv_files.reject_bad_year_files(csv_files.build_file_ledger(records)), "ledger"
    )
    accepted = csv_files.map_fields_by_name(
        csv_files.filter_accepted_files(records, ledger)
    )
    written = write_table(
        clean_rows(stage(accepted.select(*model.COLUMNS), "records")), path
    )
    parquet_stats = stored_size(records.sparkSession, path).first()

    csv_bytes = sum_or_zero("size_bytes")
    parquet_bytes = F.lit(parquet_stats.size_bytes).cast("long")
    return ledger.where(csv_files.has_verdict(csv_files.LANDED)).agg(
        F.count("*").alias("files"),
        F.lit(written.rows.count()).cast("long").alias("rows_written"),
        csv_bytes.alias("csv_bytes"),
        to_megabytes(csv_bytes).alias("csv_mb"),
        parquet_bytes.alias("parquet_bytes"),
        to_megabytes(parquet_bytes).alias("parquet_mb"),
        F.try_divide(csv_bytes, parquet_bytes).alias("reduction"),
    )
