"""Entry points that run the batch jobs against the tables in a data directory.

Each job writes to its own scratch directory and returns the output read back from it. To persist
the output, call the underlying job or its CLI command with an output path.
"""

from __future__ import annotations

from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quejario import model
from quejario.operators import csv_files
from quejario.operators.changes import clean_feed
from quejario.operators.cleaning import recognise_nulls
from quejario.operators.dimensions import build_dimension
from quejario.operators.star import StarSchema
from quejario.plans import backfill, export, merge
from quejario.plans.detected_dates import load_with_detected_dates
from quejario.plans.extract import extract_deliveries
from quejario.plans.load import load
from quejario.plans.quarantine import quarantine_feed
from quejario.plans.refresh import RefreshPipeline
from quejario.plans.status_summary import StatusSummary
from quejario.plans.transform import transform
from quejario.plans.versions import VersionedStar
from quejario.quality.audits import control_totals, reconcile
from quejario.session import run_concurrently
from quejario.sources import catalog
from quejario.sources.csv_records import read_delivery_records
from quejario.sources.tables import (
    NEXT_EXTRACT,
    read_clean,
    read_deliveries,
    read_extract,
    read_feed,
    read_star,
)
from quejario.sources.warehouse import Warehouse
from quejario.storage.parquet import write_table
from quejario.storage.scratch import create_scratch_folder, stage


class _FailureInjector(Exception):
    """Raised to simulate a mid-load failure in the restart scenario."""


def extract_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the delivered CSV files, land the valid ones and return each file's verdict."""
    landing = extract_deliveries(
        read_deliveries(spark, data_dir), create_scratch_folder(spark, "landing")
    )
    return landing.ledger.drop("header", "complete_rows", "bad_years")


def read_csv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the accepted CSV files, mapping fields by header name and null tokens to nulls."""
    records = stage(
        csv_files.parse_records(_read_delivery_records(spark, data_dir)), "csv-records"
    )
    accepted_df = csv_files.filter_accepted_files(
        records, csv_files.build_file_ledger(records)
    )
    return recognise_nulls(
        csv_files.map_fields_by_name(accepted_df).drop("extra_columns")
    )


def transform_clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the extract, then write and return the clean table."""
    return transform(
        read_extract(spark, data_dir), create_scratch_folder(spark, "clean")
    ).rows


def build_dim_proveedor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the supplier dimension, with surrogate keys in first-seen order."""
    return build_dimension(read_clean(spark, data_dir), model.SUPPLIER)


def build_dim_ubicacion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the location (state, office) dimension, with surrogate keys in first-seen order."""
    return build_dimension(read_clean(spark, data_dir), model.LOCATION)


def build_dim_categoria(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the business category dimension, with surrogate keys in first-seen order."""
    return build_dimension(read_clean(spark, data_dir), model.CATEGORY)


def build_dim_motivo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the complaint reason dimension, with surrogate keys in first-seen order."""
    return build_dimension(read_clean(spark, data_dir), model.REASON)


def load_star_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the extract into a star schema and return the fact table."""
    warehouse = _new_warehouse(spark)
    load(read_extract(spark, data_dir), warehouse)
    return warehouse.star().facts


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the extract into a star schema and reconcile it with the clean rows by filing year."""
    warehouse = _new_warehouse(spark)
    load(read_extract(spark, data_dir), warehouse)
    return reconcile(read_clean(spark, data_dir), warehouse.star())


def refresh_from_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all valid delivered files as a single extract and return the fact table."""
    pipeline = RefreshPipeline(spark, create_scratch_folder(spark, "refresh"))
    return (
        pipeline.from_files(_read_delivery_records(spark, data_dir))
        .warehouse.star()
        .facts
    )


def daily_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh from each extract in turn and return denormalized rows from the registered tables."""
    pipeline = RefreshPipeline(spark, create_scratch_folder(spark, "refresh"))
    pipeline.from_extract(read_extract(spark, data_dir))
    pipeline.from_extract(read_extract(spark, data_dir, NEXT_EXTRACT))
    registered_star = StarSchema(spark.table)
    return registered_star.describe(registered_star.facts)


def refresh_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a reload failing between table writes, rerun it and return the control totals."""

    def fail_before_fact_write(table: str, row_count: int) -> None:
        if table == model.DIMENSIONS[-1].name:
            raise _FailureInjector

    root = create_scratch_folder(spark, "refresh")
    next_extract = read_extract(spark, data_dir, NEXT_EXTRACT)
    RefreshPipeline(spark, root).from_extract(read_extract(spark, data_dir))
    with suppress(_FailureInjector):
        RefreshPipeline(spark, root, progress=fail_before_fact_write).from_extract(
            next_extract
        )
    return control_totals(
        RefreshPipeline(spark, root).from_extract(next_extract).warehouse.star()
    )


def catalog_register_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write, discover and register the star schema tables; return their columns and counts."""
    star = read_star(spark, data_dir)
    root = create_scratch_folder(spark, "catalog")
    run_concurrently(
        spark,
        lambda name: write_table(star.table(name), f"{root}/{name}"),
        model.STAR_SCHEMAS,
    )
    return catalog.describe_tables(spark, catalog.register_tables(spark, root))


def storage_size_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the storage size of the delivered CSV files and the resulting clean table."""
    return export.measure_storage(
        _read_delivery_records(spark, data_dir), create_scratch_folder(spark, "clean")
    )


def star_flat_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the star schema as a denormalized table partitioned by filing year."""
    return export.export_flat(
        read_star(spark, data_dir), create_scratch_folder(spark, "export")
    ).rows


def quarantine_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the feed into clean and quarantined records; return the latter with reject reasons."""
    outputs = quarantine_feed(
        read_feed(spark, data_dir), create_scratch_folder(spark, "quarantine")
    )
    return outputs.quarantine.rows


def upsert_dim_proveedor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a copy of the supplier dimension with the feed's new members inserted and flagged."""
    star = read_star(spark, data_dir)
    path = create_scratch_folder(spark, model.SUPPLIER.name)
    write_table(star.members(model.SUPPLIER), path)
    max_id = star.highest_ids([model.SUPPLIER])[model.SUPPLIER]
    merge.add_members(
        clean_feed(read_feed(spark, data_dir)), path, model.SUPPLIER, max_id
    )
    members = spark.read.schema(model.SUPPLIER.schema).parquet(path)
    return members.withColumn("is_new", F.col(model.SUPPLIER.id) > max_id)


def merge_fact_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into a copy of the star schema; return each fact with its merge action."""
    warehouse = _new_warehouse(spark)
    warehouse.copy_from(read_star(spark, data_dir))
    merge.merge_changes(read_feed(spark, data_dir), warehouse)
    return merge.read_facts_with_changes(warehouse).select(
        *model.FACT_COLUMNS, "action"
    )


def merge_in_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed in four runs by arrival month; return each fact with its run number."""
    cutoff_dates = [date(2023, month, 1) for month in (2, 3, 4)]
    run_no = 1 + sum(
        (F.col("received_at").cast("date") >= day).cast("int") for day in cutoff_dates
    )
    warehouse = _new_warehouse(spark)
    warehouse.copy_from(read_star(spark, data_dir))
    for run in range(1, len(cutoff_dates) + 2):
        merge.merge_changes(read_feed(spark, data_dir).where(run_no == run), warehouse)
    merged_df = merge.read_facts_with_changes(warehouse)
    return merged_df.select(*model.FACT_COLUMNS, "update_id", run_no.alias("run_no"))


def versioned_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both extracts into a versioned star schema and return the full case history."""
    star = VersionedStar(spark, create_scratch_folder(spark, "versions"))
    star.load(read_extract(spark, data_dir))
    star.load(read_extract(spark, data_dir, NEXT_EXTRACT))
    return star.versions()


def load_detected_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each valid delivered file using its detected date format; return the clean table."""
    return load_with_detected_dates(
        _read_delivery_records(spark, data_dir), create_scratch_folder(spark, "clean")
    ).rows


def refresh_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize complaint counts by line of business and status, then apply the change feed."""
    summary = StatusSummary(
        spark, create_scratch_folder(spark, "summary"), read_star(spark, data_dir)
    )
    summary.apply(read_feed(spark, data_dir))
    return summary.read()


def backfill_filing_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the extract by month; backfill July 2025 to January 2026 from the next extract."""
    path = create_scratch_folder(spark, "by-month")
    next_extract = read_extract(spark, data_dir, NEXT_EXTRACT)
    backfill.write_monthly_partitions(read_extract(spark, data_dir), path)
    backfill.backfill_months(next_extract, path, date(2025, 7, 1), date(2026, 1, 1))
    return backfill.get_monthly_totals(spark, path)


def _read_delivery_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_delivery_records(read_deliveries(spark, data_dir))


def _new_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, f"{create_scratch_folder(spark, 'load')}/warehouse")
