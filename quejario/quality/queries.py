"""Entry points that run audits, profiling and repairs against the tables in a data directory."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quejario import model
from quejario.operators.date_layouts import count_date_formats
from quejario.operators.sampling import stratified_sample
from quejario.quality import audits, comparisons, profiles, repairs, rules
from quejario.sources.csv_records import read_delivery_records
from quejario.sources.tables import (
    EXTRACT,
    NEXT_EXTRACT,
    read_clean,
    read_deliveries,
    read_extract,
    read_star,
)

log = logging.getLogger(__name__)


def preview_first_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five clean rows, and log the first raw records and the clean schema."""
    preview = profiles.preview(read_extract(spark, data_dir))
    log.info("%s", preview.describe())
    return preview.clean


def null_token_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null tokens per column, including whitespace-padded ones that cleaning misses."""
    return profiles.count_null_tokens(read_extract(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column's nulls, distinct values, padding, lengths, likely type and mode."""
    return profiles.profile_columns(read_extract(spark, data_dir))


def filing_date_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the extract's filing dates by format, to help choose a date format before loading."""
    return count_date_formats(read_extract(spark, data_dir))


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate file deliveries, whose complaints would be loaded twice."""
    return profiles.find_duplicate_deliveries(read_deliveries(spark, data_dir))


def csv_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct headers of the delivered files, with their missing and extra columns."""
    return profiles.profile_headers(
        read_delivery_records(read_deliveries(spark, data_dir))
    )


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaning audit counts for both extracts."""
    old_counts, new_counts = (
        audits.cleaning_counts(read_extract(spark, data_dir, name), name)
        for name in (EXTRACT, NEXT_EXTRACT)
    )
    return old_counts.union(new_counts)


def warehouse_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expected row counts of the five star schema tables for the extract."""
    return audits.expected_row_counts(read_clean(spark, data_dir))


def warehouse_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphaned foreign keys and unreferenced members, which an interrupted load can leave."""
    return audits.check_referential_integrity(read_star(spark, data_dir))


def data_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate eight data quality rules against the cleaned extract."""
    suite = rules.build_complaint_suite(
        first_day=date(2000, 1, 1), last_day=date(2025, 12, 31)
    )
    return rules.evaluate_rules(read_clean(spark, data_dir), suite)


def stratified_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 1% sample for manual review, stratified by state and status."""
    strata = ["estado", "estado_procesal"]
    complaints = read_clean(spark, data_dir).select("pos", "expediente", *strata)
    return stratified_sample(complaints, strata, key="pos", one_in=100)


def extract_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cases added, removed or changed in the next extract."""
    return comparisons.find_changed_cases(*_read_both_extracts(spark, data_dir))


def extract_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each text column's distribution drift between consecutive extracts."""
    return comparisons.measure_distribution_drift(*_read_both_extracts(spark, data_dir))


def supplier_id_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each supplier's id before and after a reload from the next extract."""
    return comparisons.build_id_crosswalk(
        *_read_both_extracts(spark, data_dir), model.SUPPLIER
    )


def dedupe_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate complaints, keeping the last record and flagging conflicting duplicates."""
    return repairs.deduplicate_cases(read_clean(spark, data_dir))


def recover_filing_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover filing dates that cleaning fails to parse because they use a different format."""
    return repairs.recover_dates(read_extract(spark, data_dir))


def canonical_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map casing, accent and punctuation variants to their most frequent spelling."""
    return repairs.build_spelling_map(read_clean(spark, data_dir))


def fill_missing_giro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing lines of business from other complaints against the same supplier."""
    return repairs.infer_giros(read_clean(spark, data_dir))


def misfiled_sectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines of business classified outside their usual sector, distorting sector totals."""
    return repairs.find_inconsistent_sectors(read_clean(spark, data_dir))


def _read_both_extracts(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_clean(spark, data_dir, EXTRACT), read_clean(
        spark, data_dir, NEXT_EXTRACT
    )
