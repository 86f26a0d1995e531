"""The extract stage: validate the source files and land a raw copy of those that pass."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quejario.errors import InvalidExtractError
from quejario.operators import csv_files
from quejario.operators.cleaning import require_columns
from quejario.operators.joins import skew_aware_join
from quejario.sources.csv_records import (
    read_delivery_records,
    read_csv_headers_and_data,
)
from quejario.storage import files
from quejario.storage.parquet import (
    WrittenTable,
    finish_swap,
    replace_partitions,
    write_table,
)
from quejario.storage.scratch import scratch_scope, stage

log = logging.getLogger(__name__)

# Deliveries are partitioned by file id range, so re-ingesting a file rewrites only one partition
# and millions of small deliveries do not create millions of directories.
FILES_PER_PARTITION = 1024
NUM_LANDING_PARTITIONS = 4096


@dataclass(frozen=True)
class LandingResult:
    """The status of each file in a run, and all records in the landing zone after that run."""

    ledger: DataFrame
    records: DataFrame


def extract_file(spark: SparkSession, source: str, landing_dir: str) -> WrittenTable:
    """Land one CSV file of any size, with `pos` and a string column for each header field.

    Nothing is written if the file is missing, empty or malformed, or lacks required columns.
    """
    files.require_disjoint_paths(spark, source, landing_dir)
    with scratch_scope(spark):
        headers, data = read_csv_headers_and_data(spark, source)
        file_info, *extra_files = csv_files.parse_records(headers).take(2)
        if extra_files:
            raise InvalidExtractError(
                f"{source} names several files, where one is expected"
            )
        log.info("source %s: %.2f MB", source, file_info.size_bytes / 1e6)
        if file_info.header is None:
            raise InvalidExtractError(f"{source} is {csv_files.EMPTY}")

        if file_info.unreadable or csv_files.count_malformed(
            data, len(file_info.header)
        ):
            raise InvalidExtractError(f"{source} is {csv_files.MALFORMED}")
        records = csv_files.map_all_header_fields(
            csv_files.parse_records(data), file_info.header
        )
        landed = write_table(require_columns(records), landing_dir)
    log.info("landed %d records in %s", landed.row_count, landing_dir)
    return landed


def extract_files(records: DataFrame, landing_dir: str) -> LandingResult:
    """Validate each file independently, and overwrite the landing zone with the accepted ones.

    `ledger/` holds the status of every file, and `records/` holds the landed records.
    """
    with scratch_scope(records.sparkSession):
        ledger, accepted = _validate_files(records, landing_dir)
        return LandingResult(
            ledger, write_table(accepted, f"{landing_dir}/records").rows
        )


def extract_deliveries(deliveries: DataFrame, landing_dir: str) -> LandingResult:
    """Validate each file independently, and upsert the accepted ones into a persistent landing zone.

    `ledger/` holds the status of every file in this run. In `shelves/`, an accepted file replaces
    any existing records with the same `file_id`; records of all other files are preserved.
    """
    spark = deliveries.sparkSession
    path = f"{landing_dir}/shelves"
    finish_swap(spark, path)
    with scratch_scope(spark):
        ledger, accepted = _validate_files(
            read_delivery_records(deliveries), landing_dir
        )
        landed_ids = ledger.where(csv_files.has_verdict(csv_files.LANDED)).select(
            "file_id"
        )
        affected_partitions = landed_ids.agg(
            F.collect_set(_landing_partition())
        ).first()[0]
        records = accepted.withColumn("shelf", _landing_partition())
        reader = spark.read.schema(records.schema)
        if files.exists(spark, path):
            existing = reader.parquet(path).where(
                F.col("shelf").isin(affected_partitions)
            )
            records = records.unionByName(
                skew_aware_join(existing, landed_ids, ["file_id"], "left_anti")
            )
        replace_partitions(records, path, "shelf", affected_partitions)
    return LandingResult(ledger, reader.parquet(path).drop("shelf"))


def _validate_files(
    records: DataFrame, landing_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Write the ledger; return it and the records of the accepted files."""
    records = stage(csv_files.parse_records(records), "csv-records")
    ledger = write_table(csv_files.build_file_ledger(records), f"{landing_dir}/ledger")
    log.info("checked %d files; see %s/ledger", ledger.row_count, landing_dir)
    return ledger.rows, csv_files.map_fields_by_name(
        csv_files.filter_accepted_files(records, ledger.rows)
    )


def _landing_partition() -> Column:
    return F.pmod(
        F.floor(F.col("file_id") / FILES_PER_PARTITION), NUM_LANDING_PARTITIONS
    ).cast("int")
