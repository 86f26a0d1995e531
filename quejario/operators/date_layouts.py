"""Detect the format of an extract's filing dates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quejario.functions.dates import (
    DATE_LAYOUTS,
    ISO_FORMAT,
    NO_LAYOUT,
    parse_date_any_layout,
)
from quejario.functions.text import is_missing

# Pass as the date format to infer it from the extract.
AUTO_DETECT = "auto"


def count_date_formats(extract: DataFrame) -> DataFrame:
    """Return the record count and date range for each date format.

    Values are matched untrimmed, as in cleaning. Each distinct value is parsed only once.
    """
    raw_date = F.col("fecha_ingreso")
    return (
        extract.where(~is_missing("fecha_ingreso"))
        .groupBy(raw_date)
        .count()
        .withColumn("reading", parse_date_any_layout(raw_date))
        .groupBy("reading.layout")
        .agg(
            F.sum("count").alias("records"),
            F.min("reading.day").alias("first_day"),
            F.max("reading.day").alias("last_day"),
        )
    )


def resolve_date_format(extract: DataFrame, date_format: str) -> str:
    """Return `date_format`, or for AUTO_DETECT the most common format (robust to outlier rows)."""
    if date_format != AUTO_DETECT:
        return date_format
    format_counts = count_date_formats(extract).where(F.col("layout") != NO_LAYOUT)
    most_common = format_counts.orderBy(F.desc("records"), "layout").first()
    return DATE_LAYOUTS[most_common.layout].date_format if most_common else ISO_FORMAT
