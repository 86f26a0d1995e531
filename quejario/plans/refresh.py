"""Daily full refresh: extract, transform, load and register, overwriting the previous run.

Each stage reads the previous stage's output, and any stage failure aborts the run. Under the
output root, `raw/` is the landing zone, `processed/` holds the clean table and `warehouse/` holds
the star schema.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from quejario.functions.dates import ISO_FORMAT
from quejario.operators import csv_files
from quejario.plans.extract import extract_file, extract_files
from quejario.plans.load import ProgressCallback, log_progress, publish_star
from quejario.plans.transform import CleanTable, transform
from quejario.sources.catalog import register_tables
from quejario.sources.warehouse import Warehouse
from quejario.storage.parquet import write_table
from quejario.storage.scratch import scratch_scope

LANDED_FILE_DIR = "raw/quejas"
LANDED_FILES_DIR = "raw/files"
REJECTED_FILES_DIR = "raw/refused_files"
CLEAN_DIR = "processed/quejas_clean"
WAREHOUSE_DIR = "warehouse"


@dataclass(frozen=True)
class RefreshResult:
    """The output tables and row counts of a refresh."""

    clean: CleanTable
    warehouse: Warehouse
    row_counts: dict[str, int]


@dataclass(frozen=True)
class RefreshPipeline:
    """A full refresh into `root` from a CSV file, multiple CSV files or an extract DataFrame.

    The output tables are registered as session views, and also in `database` if one is given.
    """

    spark: SparkSession
    root: str
    date_format: str = ISO_FORMAT
    database: str | None = None
    progress: ProgressCallback = log_progress

    def from_file(self, source: str) -> RefreshResult:
        """Load a single CSV file. Any validation error fails the run."""
        landed = extract_file(self.spark, source, f"{self.root}/{LANDED_FILE_DIR}")
        return self.from_extract(landed.rows)

    def from_files(self, records: DataFrame) -> RefreshResult:
        """Load records from multiple CSV files as a single extract, ordered by file id.

        An invalid file is rejected in full and recorded with the reason; the others still load.
        """
        landing = extract_files(records, f"{self.root}/{LANDED_FILES_DIR}")
        ledger = csv_files.reject_bad_year_files(landing.ledger)
        rejected_files = ledger.where(~csv_files.has_verdict(csv_files.LANDED))
        write_table(
            rejected_files.select("file_id", "file_name", "verdict", "missing_columns"),
            f"{self.root}/{REJECTED_FILES_DIR}",
        )
        with scratch_scope(self.spark):
            return self.from_extract(
                csv_files.assign_global_positions(landing.records, ledger)
            )

    def from_extract(self, extract: DataFrame) -> RefreshResult:
        """Load a DataFrame of raw records whose `pos` column holds the source file order."""
        clean_table = transform(extract, f"{self.root}/{CLEAN_DIR}", self.date_format)
        warehouse = Warehouse(self.spark, f"{self.root}/{WAREHOUSE_DIR}")
        row_counts = publish_star(
            clean_table.rows, warehouse, clean_table.checksum, self.progress
        )
        register_tables(self.spark, warehouse.root, self.database)
        return RefreshResult(clean_table, warehouse, row_counts)
