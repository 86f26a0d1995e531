"""Warehouse storage: one Parquet folder per table, plus a load status file."""

from __future__ import annotations

import json
import uuid
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quejario import model
from quejario.errors import IncompleteLoadError
from quejario.functions.complaints import case_no
from quejario.operators.sizing import rows_per_task
from quejario.operators.star import StarSchema
from quejario.session import run_concurrently
from quejario.storage import files
from quejario.storage.parquet import require_no_pending_swap, write_table

# The fact table is hash-partitioned by case number. Each load picks enough buckets to keep them
# small, so a merge reads and rewrites a bounded amount of data for each changed case.
FACT_PARTITION = "case_bucket"
MIN_BUCKETS = 16
MAX_BUCKETS = 2**16
_TASKS_PER_BUCKET = 4

_LOAD_STATUS_FILE = "_load.json"
_BUCKET_COUNT_FILE = "_case_buckets"


@dataclass
class LoadStatus:
    """Progress of a load. Detects partial loads, as the five tables are not replaced atomically."""

    load_id: str
    checksum: str | None
    row_counts: dict[str, int] = field(default_factory=dict)

    @classmethod
    def begin(cls, checksum: str | None = None) -> LoadStatus:
        return cls(uuid.uuid4().hex, checksum)

    @property
    def finished(self) -> bool:
        return set(self.row_counts) == set(model.STAR_SCHEMAS)


class Warehouse:
    """The five star schema tables under `root`. Concurrent writer jobs are not supported."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def read(self, name: str) -> DataFrame:
        schema = model.STAR_SCHEMAS[name]
        if name == model.FACT:
            schema += f", {FACT_PARTITION} int"
        return self.spark.read.schema(schema).parquet(self.path(name))

    def write_dimension(self, name: str, members: DataFrame) -> int:
        """Overwrite a dimension table and return its row count."""
        return write_table(members, self.path(name)).row_count

    def write_facts(self, facts: DataFrame, expected_rows: int) -> int:
        """Overwrite the fact table and return its row count."""
        num_buckets = expected_rows // (_TASKS_PER_BUCKET * rows_per_task(self.spark))
        num_buckets = min(max(num_buckets, MIN_BUCKETS), MAX_BUCKETS)
        files.write_text_file(
            self.spark, self.path(_BUCKET_COUNT_FILE), str(num_buckets)
        )
        bucketed_facts = facts.select("*", self.case_bucket()).hint(
            "rebalance", FACT_PARTITION
        )
        return write_table(
            bucketed_facts, self.path(model.FACT), FACT_PARTITION
        ).row_count

    def case_bucket(self) -> Column:
        """Return the fact table's partition column: the hash bucket of the case number."""
        num_buckets = int(
            files.read_text_file(self.spark, self.path(_BUCKET_COUNT_FILE))
        )
        return (
            F.pmod(F.xxhash64(case_no()), num_buckets).cast("int").alias(FACT_PARTITION)
        )

    def star(self) -> StarSchema:
        """Return the tables as a star schema, raising if the last load is incomplete."""
        self.require_finished()
        return StarSchema(self.read)

    def copy_from(self, star: StarSchema) -> None:
        """Copy an externally published star schema into the warehouse, preserving its ids."""

        def copy_table(name: str) -> int:
            if name == model.FACT:
                return self.write_facts(star.facts, star.facts.count())
            return self.write_dimension(name, star.table(name))

        status = LoadStatus.begin()
        self.save_note(status)
        status.row_counts = run_concurrently(self.spark, copy_table, model.STAR_SCHEMAS)
        self.save_note(status)

    def note(self) -> LoadStatus | None:
        """Return the status of the last load, or None if another tool published the tables."""
        text = files.read_text_file(self.spark, self.path(_LOAD_STATUS_FILE))
        if text is None:
            return None
        try:
            return LoadStatus(**json.loads(text))
        except json.JSONDecodeError:
            # The load was interrupted while writing the status file.
            return LoadStatus.begin()

    def save_note(self, status: LoadStatus) -> None:
        files.write_text_file(
            self.spark, self.path(_LOAD_STATUS_FILE), json.dumps(asdict(status))
        )

    def require_finished(self) -> None:
        status = self.note()
        if status and not status.finished:
            raise IncompleteLoadError(
                f"the last load of {self.root} did not finish; run it again"
            )
        require_no_pending_swap(self.spark, self.path(model.FACT))
