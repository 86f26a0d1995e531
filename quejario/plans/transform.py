"""The transform stage: clean an extract and write it to the clean table."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from quejario import model
from quejario.errors import InvalidYearError
from quejario.functions.complaints import has_invalid_year, is_complete
from quejario.functions.dates import ISO_FORMAT
from quejario.functions.numbers import row_hash
from quejario.operators.cleaning import clean_rows, require_columns
from quejario.storage.parquet import stored_size, write_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CleanTable:
    """The clean table read back from storage, with metrics from the run that wrote it."""

    rows: DataFrame
    rows_before: int
    rows_after: int
    unparsed_dates: int
    size_mb: float
    checksum: str

    @property
    def rows_dropped(self) -> int:
        return self.rows_before - self.rows_after


def validate_extract(extract: DataFrame) -> int:
    """Return the record count; raise on missing columns or an invalid year in a complete record.

    This reads four columns and writes nothing, so a rejected extract leaves existing output intact.
    """
    is_fatal = is_complete() & has_invalid_year()
    record_count, invalid_year_count, example_year = (
        require_columns(extract)
        .select(F.when(is_fatal, F.col("anio_creacion")).alias("bad_year"))
        .agg(F.count("*"), F.count("bad_year"), F.min("bad_year"))
        .first()
    )
    if invalid_year_count:
        raise InvalidYearError(invalid_year_count, example_year)
    return record_count


def transform(
    extract: DataFrame, clean_dir: str, date_format: str = ISO_FORMAT
) -> CleanTable:
    """Validate and clean `extract`, then overwrite the table at `clean_dir`."""
    rows_before = validate_extract(extract)
    clean_df = clean_rows(extract, date_format)
    metrics = Observation()
    written = write_table(
        clean_df.observe(
            metrics,
            F.count_if(F.col("fecha_ingreso").isNull()).alias("unparsed_dates"),
            _checksum(
                [name for name in clean_df.columns if name in ("pos", *model.COLUMNS)]
            ),
        ),
        clean_dir,
    )
    size_mb = stored_size(extract.sparkSession, clean_dir).first().size_mb
    table = CleanTable(
        written.rows, rows_before, written.row_count, size_mb=size_mb, **metrics.get
    )
    log.info(
        "clean table %s: %d rows before, %d dropped, %d after (%d without a date), %.2f MB",
        clean_dir,
        table.rows_before,
        table.rows_dropped,
        table.rows_after,
        table.unparsed_dates,
        table.size_mb,
    )
    return table


def _checksum(columns: list[str]) -> Column:
    """Return an aggregate expression for an order-independent checksum of the rows."""
    return F.concat_ws(":", F.count("*"), F.bit_xor(row_hash(columns))).alias(
        "checksum"
    )
