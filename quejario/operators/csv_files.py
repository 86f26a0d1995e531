"""Validate CSV files and map their fields to columns using each file's own header.

`parse_records` splits the records from `quejario.sources.csv_records` into fields once. Most other
functions take its output, which callers should stage if they use more than one of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quejario import model
from quejario.functions import csv
from quejario.functions.complaints import has_invalid_year, is_complete
from quejario.functions.numbers import to_megabytes
from quejario.operators.joins import skew_aware_join
from quejario.operators.ordering import OrderedGroups
from quejario.storage.scratch import stage

ABSENT = "absent"
EMPTY = "empty"
MALFORMED = "malformed"
MISSING_COLUMNS = "missing_columns"
LANDED = "landed"
BAD_YEAR = "bad_year"


def parse_records(records: DataFrame) -> DataFrame:
    """Replace each record's raw text with its unquoted `fields` and an `unreadable` flag."""
    columns = {
        "fields": csv.split_values(F.col("text")),
        "unreadable": _is_unreadable(),
    }
    return records.withColumns(columns).drop("text", "unclosed")


def is_malformed(header_size: Column | int) -> Column:
    return F.col("unreadable") | (F.array_size("fields") > header_size)


def count_malformed(records: DataFrame, header_size: int) -> int:
    """Count malformed records from their raw text, before parsing."""
    return records.where(
        _is_unreadable() | csv.has_more_fields(F.col("text"), header_size)
    ).count()


def _is_unreadable() -> Column:
    return F.col("unclosed") | ~F.is_valid_utf8("text")


def build_file_ledger(records: DataFrame) -> DataFrame:
    """Return one row per file with its validation status (`verdict`), size, header and row counts.

    The first matching status applies: absent; empty; malformed (an unclosed quote, a record with
    more fields than the header, or invalid UTF-8); missing_columns; landed.
    """
    header = F.col("header")
    fields = F.col("fields")
    is_data = F.col("record_no") > 0
    columns = [*model.MANDATORY_COLUMNS, "anio_creacion"]
    file_stats = (
        records.withColumns(
            {name: csv.get_field_by_name(name, header, fields) for name in columns}
        )
        .withColumn("complete", is_data & is_complete())
        .groupBy("file_id", "file_name", "size_bytes", "header")
        .agg(
            F.bool_or(is_malformed(F.array_size(header))).alias("broken"),
            F.count_if(is_data).alias("records"),
            F.count_if("complete").alias("complete_rows"),
            F.count_if(F.col("complete") & has_invalid_year()).alias("bad_years"),
        )
    )
    verdict = (
        F.when(F.col("size_bytes").isNull(), ABSENT)
        .when(header.isNull(), EMPTY)
        .when(F.col("broken"), MALFORMED)
        .when(missing_column_names(header) != "", MISSING_COLUMNS)
        .otherwise(LANDED)
    )
    return file_stats.withColumn("verdict", verdict).select(
        "file_id",
        "file_name",
        "verdict",
        F.when(has_verdict(MISSING_COLUMNS), missing_column_names(header)).alias(
            "missing_columns"
        ),
        F.when(has_verdict(MISSING_COLUMNS, LANDED), F.col("records")).alias(
            "rows_read"
        ),
        "size_bytes",
        to_megabytes(F.col("size_bytes")).alias("size_mb"),
        "header",
        "complete_rows",
        "bad_years",
    )


def has_verdict(*verdicts: str) -> Column:
    return F.col("verdict").isin(*verdicts)


def missing_column_names(header: Column) -> Column:
    """Return the required columns missing from `header` as a sorted, comma-separated string."""
    return F.array_join(F.array_except(F.lit(sorted(model.COLUMNS)), header), ",")


def reject_bad_year_files(ledger: DataFrame) -> DataFrame:
    """Mark landed files as bad_year if they would fail cleaning because of an invalid year."""
    would_fail = has_verdict(LANDED) & (F.col("bad_years") > 0)
    return ledger.withColumn(
        "verdict", F.when(would_fail, BAD_YEAR).otherwise(F.col("verdict"))
    )


def filter_accepted_files(df: DataFrame, ledger: DataFrame) -> DataFrame:
    """Drop rows from rejected files. Uses an anti join because rejected files are the minority."""
    rejected_files = stage(
        ledger.where(~has_verdict(LANDED)).select("file_id"), "refused-files"
    )
    return skew_aware_join(df, rejected_files, ["file_id"], "left_anti")


def map_fields_by_name(records: DataFrame) -> DataFrame:
    """Map data records to `file_id`, `record_no`, the twelve columns and an `extra_columns` map.

    Values are unquoted but otherwise unchanged.
    """
    header, fields = F.col("header"), F.col("fields")
    extra_names = F.array_except(header, F.lit(list(model.COLUMNS)))
    extra_values = F.transform(
        extra_names, lambda name: csv.get_field_by_name(name, header, fields)
    )
    has_extras = F.array_size(header) > len(model.COLUMNS)
    return records.where(F.col("record_no") > 0).select(
        "file_id",
        "record_no",
        *[
            csv.get_field_by_name(name, header, fields).alias(name)
            for name in model.COLUMNS
        ],
        F.when(has_extras, F.map_from_arrays(extra_names, extra_values)).alias(
            "extra_columns"
        ),
    )


def map_all_header_fields(records: DataFrame, header: Sequence[str]) -> DataFrame:
    """Map a single file's data records to `pos` and one column per distinct header name.

    Parquet readers are case-insensitive, so an extra column whose name is empty or collides with
    another (ignoring case) is suffixed with its position in the header.
    """
    used_names = {"", "pos", *model.COLUMNS}
    columns = []
    for name in dict.fromkeys(header):
        index = header.index(name)
        if name not in model.COLUMNS:
            while name.lower() in used_names:
                name = f"{name}_{index + 1}"
            used_names.add(name.lower())
        columns.append(F.get("fields", index).alias(name))
    return records.select(F.col("record_no").alias("pos"), *columns)


def assign_global_positions(records: DataFrame, ledger: DataFrame) -> DataFrame:
    """Combine the accepted files' records into one extract, with `pos` consecutive across files."""
    accepted = ledger.where(has_verdict(LANDED)).select("file_id", "rows_read")
    ends = (
        OrderedGroups.of(accepted, ["file_id"])
        .scan(totals={"end": F.col("rows_read")})
        .rows
    )
    offsets = ends.select("file_id", (F.col("end") - F.col("rows_read")).alias("start"))
    joined = skew_aware_join(
        records, stage(offsets, "file-starts"), ["file_id"], "inner"
    )
    return joined.select(
        (F.col("start") + F.col("record_no")).alias("pos"), *records.columns
    )
