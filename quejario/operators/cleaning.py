"""Clean raw string records into typed, trimmed rows without shuffling them.

Step order matters. Incomplete records are dropped before parsing or trimming, so an unparseable
date is kept as null and a whitespace-only status is kept as ''. Null tokens are matched before
trimming, so ' NA ' becomes the string 'NA'. Duplicates are not removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quejario import model
from quejario.errors import MissingColumnsError
from quejario.functions.complaints import has_invalid_year, is_complete
from quejario.functions.dates import ISO_FORMAT, parse_filing_time
from quejario.functions.numbers import parse_integer
from quejario.functions.text import is_missing, null_if_token, strip
from quejario.operators.date_layouts import resolve_date_format


def require_columns(records: DataFrame) -> DataFrame:
    """Return `records`, or raise if any of the twelve required columns (exact name) is missing."""
    missing = set(model.COLUMNS).difference(records.columns)
    if missing:
        raise MissingColumnsError(missing)
    return records


def recognise_nulls(records: DataFrame) -> DataFrame:
    """Replace null tokens with null in every string column, including extra columns."""
    string_columns = [
        name for name, data_type in records.dtypes if data_type == "string"
    ]
    return records.withColumns({name: null_if_token(name) for name in string_columns})


def keep_usable(records: DataFrame) -> DataFrame:
    """Drop records that are incomplete or have an invalid year."""
    return records.where(is_complete() & ~has_invalid_year())


def cast_types(records: DataFrame, date_format: str = ISO_FORMAT) -> DataFrame:
    """Cast the row id, filing date and year; unparseable values become null."""
    return records.withColumns(
        {
            "_id": parse_integer("_id"),
            "fecha_ingreso": parse_filing_time(F.col("fecha_ingreso"), date_format),
            "anio_creacion": parse_integer("anio_creacion"),
        }
    )


def strip_text(records: DataFrame) -> DataFrame:
    """Trim the status and attribute columns. The case number and extra columns are not trimmed."""
    return records.withColumns({name: strip(name) for name in model.TEXT_COLUMNS})


def clean_rows(records: DataFrame, date_format: str = ISO_FORMAT) -> DataFrame:
    """Return the valid records, cleaned. Extra columns pass through with null tokens set to null.

    If `date_format` is "auto", the date column is scanned first to detect its most common format.
    """
    return (
        require_columns(records)
        .transform(keep_usable)
        .transform(recognise_nulls)
        .transform(cast_types, resolve_date_format(records, date_format))
        .transform(strip_text)
    )


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return the records that `clean_rows` drops, unchanged, with all their rejection `reasons`."""
    return records.withColumn("reasons", _rejection_reasons()).where(
        F.col("reasons") != ""
    )


def _rejection_reasons() -> Column:
    missing_reasons = [
        F.when(is_missing(name), f"no_{name}") for name in model.MANDATORY_COLUMNS
    ]
    return F.concat_ws(",", *missing_reasons, F.when(has_invalid_year(), "bad_year"))
