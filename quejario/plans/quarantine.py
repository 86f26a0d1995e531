"""Quarantine invalid records with their rejection reasons, instead of failing the load."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from quejario import model
from quejario.functions.dates import ISO_FORMAT
from quejario.operators.changes import deduplicate_updates
from quejario.operators.cleaning import clean_rows, get_rejected_records
from quejario.session import run_concurrently
from quejario.storage.parquet import WrittenTable, write_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class QuarantineResult:
    """The clean and quarantine tables. Every update is in exactly one of them."""

    clean: WrittenTable
    quarantine: WrittenTable


def quarantine_feed(
    feed: DataFrame, root: str, date_format: str = ISO_FORMAT
) -> QuarantineResult:
    """Deduplicate updates; write cleaned rows to `root/clean` and raw rejects to `root/quarantine`."""
    outputs = {
        "clean": clean_rows(feed, date_format),
        "quarantine": get_rejected_records(feed).select(
            "update_id", "reasons", *model.COLUMNS
        ),
    }
    written = run_concurrently(
        feed.sparkSession,
        lambda name: write_table(deduplicate_updates(outputs[name]), f"{root}/{name}"),
        outputs,
    )
    result = QuarantineResult(**written)
    log.info(
        "%d clean rows, %d in quarantine",
        result.clean.row_count,
        result.quarantine.row_count,
    )
    return result
