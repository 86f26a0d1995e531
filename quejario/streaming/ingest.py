"""Streaming jobs that ingest each incoming file or change exactly once."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quejario import model
from quejario.functions.dates import ISO_FORMAT
from quejario.model import Dimension
from quejario.operators import csv_files
from quejario.operators.changes import deduplicate_updates
from quejario.operators.cleaning import clean_rows, get_rejected_records
from quejario.operators.dimensions import match_members, resolve_ids
from quejario.operators.joins import skew_aware_join, null_safe_join
from quejario.operators.star import StarSchema
from quejario.session import run_concurrently
from quejario.sources.batch_tables import BatchTable, CompactedTable
from quejario.sources.csv_records import read_delivery_records
from quejario.storage import files
from quejario.storage.scratch import stage
from quejario.streaming.job import StreamingJob


class CsvIngestJob(StreamingJob):
    """Validates, lands and cleans each incoming CSV file, and records the outcome in a ledger.

    Files are deduplicated by file_id alone, so whole files are never shuffled.
    """

    def __init__(
        self, spark: SparkSession, root: str, date_format: str = ISO_FORMAT
    ) -> None:
        super().__init__(spark, root, date_format)
        self.landing = BatchTable(spark, f"{root}/landing")
        self.clean = BatchTable(spark, f"{root}/clean")
        self.ledger = BatchTable(spark, f"{root}/ledger")
        self.seen = CompactedTable(spark, f"{root}/seen")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        records = self._new_records(batch, batch_id)
        ledger = stage(csv_files.build_file_ledger(records), "ledger")
        accepted_rows = csv_files.map_fields_by_name(
            csv_files.filter_accepted_files(records, ledger)
        )
        landed_rows = self.landing.write(accepted_rows, batch_id)

        ledger = csv_files.reject_bad_year_files(ledger)
        rows_to_load = csv_files.filter_accepted_files(landed_rows, ledger)
        self.clean.write(clean_rows(rows_to_load, self.date_format), batch_id)

        is_loaded = csv_files.has_verdict(csv_files.LANDED)
        incomplete_count = F.col("rows_read") - F.col("complete_rows")
        ledger_entries = ledger.select(
            "file_id",
            "verdict",
            F.when(is_loaded, F.col("complete_rows")).otherwise(0).alias("rows_loaded"),
            F.when(is_loaded, incomplete_count).otherwise(0).alias("rows_dropped"),
        )
        self.ledger.write(ledger_entries, batch_id)

    def result(self) -> DataFrame:
        return self.ledger.read()

    def _new_records(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Return parsed records from the first delivery of each file not seen in earlier batches."""
        deliveries = batch.withColumn("delivery", F.monotonically_increasing_id())
        parsed_records = csv_files.parse_records(
            read_delivery_records(deliveries, "delivery")
        )
        records = stage(parsed_records, "csv-records", self.spark)
        headers = records.where(F.col("record_no") == 0)
        first_deliveries = headers.groupBy("file_id").agg(
            F.min("delivery").alias("delivery")
        )
        if batch_id:
            # Ids increase with delivery order, so Parquet statistics let Spark skip older batches.
            file_id = F.col("file_id")
            min_file_id = headers.agg(F.min("file_id")).first()[0]
            seen_files = self.seen.read(before=batch_id).where(
                (file_id >= min_file_id) | file_id.isNull()
            )
            first_deliveries = null_safe_join(
                first_deliveries, seen_files, ["file_id"], "left_anti"
            )
        new_deliveries = self.seen.write(first_deliveries, batch_id).select("delivery")
        return skew_aware_join(records, new_deliveries, ["delivery"], "left_semi").drop(
            "delivery"
        )


class CleanAppendJob(StreamingJob):
    """Appends each change to the clean table, or quarantines it with its rejection reasons."""

    def __init__(
        self, spark: SparkSession, root: str, date_format: str = ISO_FORMAT
    ) -> None:
        super().__init__(spark, root, date_format)
        self.clean = BatchTable(spark, f"{root}/clean")
        self.quarantine = BatchTable(spark, f"{root}/quarantine")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return deduplicate_updates(stream)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        updates = stage(batch, "updates", self.spark)
        self.clean.write(clean_rows(updates, self.date_format), batch_id)
        self.quarantine.write(get_rejected_records(updates), batch_id)

    def result(self) -> DataFrame:
        return self.clean.read()


class StarLoadJob(StreamingJob):
    """Appends each change to the fact table, inserting new dimension members as they appear.

    The dimensions are seeded from the `published` star schema, and surrogate keys never change. The
    seed data is batch 0 of each dimension, so dimension batch ids are one ahead of the stream's.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        published: StarSchema,
        date_format: str = ISO_FORMAT,
    ) -> None:
        super().__init__(spark, root, date_format)
        self.facts = BatchTable(spark, f"{root}/{model.FACT}")
        self.dimensions = {
            dim.name: CompactedTable(spark, f"{root}/{dim.name}")
            for dim in model.DIMENSIONS
        }
        self.published = published
        self.taken_ids: dict[str, int] = {}

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        self.taken_ids = self._copy_dimensions_once(self.published)
        return super().start(stream, trigger_interval)

    def prepare(self, stream: DataFrame) -> DataFrame:
        changes = clean_rows(stream, self.date_format)
        return deduplicate_updates(changes.select("update_id", *model.COLUMNS))

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        changes = stage(batch, "changes", self.spark)
        members = run_concurrently(
            self.spark,
            lambda dim: self._extend(dim, changes, batch_id + 1),
            model.DIMENSIONS,
        )
        facts = resolve_ids(changes, members).select("update_id", *model.FACT_COLUMNS)
        self.facts.write(facts, batch_id)

    def result(self) -> DataFrame:
        return StarSchema(lambda name: self.dimensions[name].read()).describe(
            self.facts.read()
        )

    def _extend(
        self, dimension: Dimension, changes: DataFrame, batch_id: int
    ) -> DataFrame:
        """Insert the batch's new dimension members and return all of its members with their ids."""
        table = self.dimensions[dimension.name]
        max_published_id = self.taken_ids[dimension.id]
        matched = match_members(
            changes,
            table.read(before=batch_id),
            dimension,
            "update_id",
            max_published_id,
        )
        members = stage(matched, "members")
        table.write(members.where("is_new").drop("is_new"), batch_id)
        return members.drop("is_new")

    def _copy_dimensions_once(self, published: StarSchema) -> dict[str, int]:
        """Seed the dimensions on first run and return the maximum published ids recorded then."""

        def copy_dimension(dimension: Dimension) -> None:
            self.dimensions[dimension.name].write(
                published.members(dimension), batch_id=0
            )

        max_ids_path = f"{self.root}/_taken_ids.json"
        max_ids_json = files.read_text_file(self.spark, max_ids_path)
        if not max_ids_json:
            run_concurrently(self.spark, copy_dimension, model.DIMENSIONS)
            max_ids = published.highest_ids(model.DIMENSIONS)
            max_ids_json = json.dumps(
                {dimension.id: max_id for dimension, max_id in max_ids.items()}
            )
            files.write_text_file(self.spark, max_ids_path, max_ids_json)
        return json.loads(max_ids_json)
