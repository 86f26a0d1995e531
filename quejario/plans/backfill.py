"""Write and backfill a cleaned table partitioned by filing month."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quejario import model
from quejario.errors import InvalidExtractError
from quejario.functions.complaints import case_no, is_unresolved
from quejario.functions.dates import ISO_FORMAT, month_start
from quejario.operators.cleaning import clean_rows
from quejario.storage.parquet import finish_swap, replace_partitions, write_table

MONTH = "month_start"


def write_monthly_partitions(
    extract: DataFrame, path: str, date_format: str = ISO_FORMAT
) -> int:
    """Write the cleaned rows with one partition per filing month, and one for null dates."""
    cleaned = _clean_with_month(extract, date_format).hint("rebalance", MONTH)
    return write_table(cleaned, path, MONTH).row_count


def backfill_months(
    extract: DataFrame, path: str, start: date, end: date, date_format: str = ISO_FORMAT
) -> int:
    """Overwrite the monthly partitions from `start` through `end` with cleaned rows of `extract`.

    Months in the range with no rows in the extract are emptied. Other partitions are unchanged.
    Raises InvalidExtractError if there are rows but no date parses, implying a wrong `date_format`.
    """
    month_indices = range(start.year * 12 + start.month - 1, end.year * 12 + end.month)
    if not month_indices:
        raise ValueError(f"the range from {start} to {end} holds no month")
    months = [
        date(index // 12, index % 12 + 1, 1).isoformat() for index in month_indices
    ]
    cleaned = _clean_with_month(extract, date_format)
    if cleaned.dropna(subset=MONTH).isEmpty() and not cleaned.isEmpty():
        raise InvalidExtractError(
            f"no filing date of the extract is written as {date_format}"
        )
    finish_swap(extract.sparkSession, path)
    in_range = cleaned.where(F.col(MONTH).between(months[0], months[-1]))
    return replace_partitions(in_range, path, MONTH, months)


def get_monthly_totals(spark: SparkSession, path: str) -> DataFrame:
    """Count the rows, distinct cases and unresolved rows in each monthly partition."""
    df = spark.read.parquet(path)
    return df.groupBy(F.col(MONTH).cast("date").alias(MONTH)).agg(
        F.count("*").alias("row_count"),
        F.count_distinct(case_no()).alias("cases"),
        F.count_if(is_unresolved()).alias("unresolved"),
    )


def _clean_with_month(extract: DataFrame, date_format: str) -> DataFrame:
    month = month_start(F.col("fecha_ingreso"))
    return clean_rows(extract, date_format).select(*model.COLUMNS, month.alias(MONTH))
