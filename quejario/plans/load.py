"""The load stage: build the star schema from cleaned rows and publish its five tables."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from quejario import model
from quejario.errors import MissingColumnsError
from quejario.functions.dates import ISO_FORMAT
from quejario.model import Dimension
from quejario.operators.cleaning import clean_rows
from quejario.operators.dimensions import (
    get_all_members,
    assign_surrogate_keys,
    resolve_ids,
)
from quejario.operators.grouping import sum_or_zero
from quejario.plans.transform import validate_extract
from quejario.session import run_concurrently
from quejario.sources.warehouse import LoadStatus, Warehouse
from quejario.storage.scratch import scratch_scope, stage

log = logging.getLogger(__name__)

# Called with a table's name and row count once it is published. If it raises, the load stops.
ProgressCallback = Callable[[str, int], None]


def log_progress(table: str, row_count: int) -> None:
    log.info("published %s: %d rows", table, row_count)


def load(
    extract: DataFrame, warehouse: Warehouse, date_format: str = ISO_FORMAT
) -> dict[str, int]:
    """Validate, clean and publish a raw extract without writing an intermediate cleaned table."""
    validate_extract(extract)
    return publish_star(clean_rows(extract, date_format), warehouse)


def publish_star(
    cleaned: DataFrame,
    warehouse: Warehouse,
    checksum: str | None = None,
    on_progress: ProgressCallback = log_progress,
) -> dict[str, int]:
    """Overwrite the warehouse with a star schema built from `cleaned`; return row counts by table.

    Dimensions are written first, and the fact table's foreign keys are resolved against them. Ids
    depend only on the rows and their `pos`, so rerunning an interrupted load repairs it. If the
    input's `checksum` is given and matches, the rerun skips dimensions that were already published.
    """
    if "pos" not in cleaned.columns:
        raise MissingColumnsError(["pos"])
    status = warehouse.note()
    if not (
        checksum and status and status.checksum == checksum and not status.finished
    ):
        status = LoadStatus.begin(checksum)
        warehouse.save_note(status)

    def write_dimension(dimension: Dimension) -> int:
        dimension_rows = first_occurrences.where(F.col("table_name") == dimension.name)
        return warehouse.write_dimension(
            dimension.name, assign_surrogate_keys(dimension_rows, dimension)
        )

    def record_progress(table: str, row_count: int) -> None:
        status.row_counts[table] = row_count
        warehouse.save_note(status)
        on_progress(table, row_count)

    with scratch_scope(warehouse.spark):
        first_occurrences, row_count = _stage_first_occurrences(cleaned)
        pending = [dim for dim in model.DIMENSIONS if dim.name not in status.row_counts]
        for dimension, count in run_concurrently(
            warehouse.spark, write_dimension, pending
        ).items():
            record_progress(dimension.name, count)
        members = {
            dimension: warehouse.read(dimension.name) for dimension in model.DIMENSIONS
        }
        facts = resolve_ids(cleaned, members).select(*model.FACT_COLUMNS)
        record_progress(model.FACT, warehouse.write_facts(facts, row_count))
    return status.row_counts


def _stage_first_occurrences(cleaned: DataFrame) -> tuple[DataFrame, int]:
    """Stage the first occurrence of every dimension member and count the input rows, in one scan."""
    observation = Observation()
    members = get_all_members(
        cleaned, F.min("pos").alias("first_seen"), F.count("*").alias("rows")
    )
    first_occurrences = stage(
        members.observe(observation, sum_or_zero("rows").alias("rows")), "sightings"
    )
    return first_occurrences, observation.get["rows"] // len(model.DIMENSIONS)
