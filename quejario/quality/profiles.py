"""Data profiling for deliveries: row previews, column statistics, null tokens and CSV headers."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quejario import model
from quejario.functions.dates import ISO_FORMAT, parse_iso_date
from quejario.functions.numbers import is_integer
from quejario.functions.text import is_null_token, strip
from quejario.operators import csv_files
from quejario.operators.cleaning import clean_rows, recognise_nulls
from quejario.operators.grouping import weighted_mode, sum_or_zero, value_counts
from quejario.operators.joins import skew_aware_join
from quejario.operators.sizing import stage_if_large


@dataclass(frozen=True)
class Preview:
    """The first rows of an extract, before and after cleaning."""

    raw: DataFrame
    clean: DataFrame

    def describe(self) -> str:
        """Format the raw records and the clean schema for log or terminal output."""
        record_lines = [f"  {row.asDict()}" for row in self.raw.collect()]
        type_lines = [f"  {name}: {data_type}" for name, data_type in self.clean.dtypes]
        return "\n".join(
            ["first raw records:", *record_lines, "clean column types:", *type_lines]
        )


def preview(
    extract: DataFrame, num_rows: int = 5, date_format: str = ISO_FORMAT
) -> Preview:
    """Return the first `num_rows` rows in file order, before and after cleaning."""
    clean_df = clean_rows(extract, date_format).select("pos", *model.COLUMNS)
    return Preview(
        _get_first_rows(extract, num_rows), _get_first_rows(clean_df, num_rows)
    )


def _get_first_rows(df: DataFrame, num_rows: int) -> DataFrame:
    """Return the first rows by `pos`, computing the cutoff first to limit reads of wide columns."""
    max_pos = df.select("pos").orderBy("pos").limit(num_rows).agg(F.max("pos"))
    return df.where(F.col("pos") <= max_pos.scalar()).orderBy("pos").limit(num_rows)


def count_null_tokens(extract: DataFrame) -> DataFrame:
    """Count exact and whitespace-padded occurrences of each null token per column."""
    fields = extract.unpivot([], list(model.COLUMNS), "column_name", "field")
    tokens = fields.withColumn("token", strip("field")).where(is_null_token("token"))
    is_exact = F.col("field") == F.col("token")
    return tokens.groupBy("column_name", "token").agg(
        F.count_if(is_exact).alias("exact_count"),
        F.count_if(~is_exact).alias("padded_count"),
    )


def profile_columns(extract: DataFrame) -> DataFrame:
    """Compute exact string column statistics in one scan, evaluating each distinct value once."""
    string_columns = [
        name for name, data_type in extract.dtypes if data_type == "string"
    ]
    value = F.col("value")
    return (
        value_counts(recognise_nulls(extract), string_columns)
        .groupBy("column_name")
        .agg(
            sum_or_zero("row_count", value.isNull()).alias("null_count"),
            F.count(value).alias("distinct_count"),
            sum_or_zero("row_count", strip("value") != value).alias("padded_count"),
            sum_or_zero("row_count", is_integer("value")).alias("whole_count"),
            sum_or_zero("row_count", parse_iso_date(value).isNotNull()).alias(
                "date_count"
            ),
            F.min(F.length(value)).alias("min_length"),
            F.max(F.length(value)).alias("max_length"),
            weighted_mode("value", "row_count").alias("top_value"),
            F.max(F.when(value.isNull(), 0).otherwise(F.col("row_count"))).alias(
                "top_count"
            ),
        )
    )


def profile_headers(records: DataFrame) -> DataFrame:
    """Return the distinct headers of readable CSV files, with their missing and extra columns."""
    header = F.col("header")
    extra_columns = F.array_sort(F.array_except(header, F.lit(list(model.COLUMNS))))
    return (
        csv_files.build_file_ledger(csv_files.parse_records(records))
        .where(csv_files.has_verdict(csv_files.LANDED, csv_files.MISSING_COLUMNS))
        .groupBy(header)
        .agg(
            F.min("file_id").alias("first_file_id"),
            F.max("file_id").alias("last_file_id"),
            F.count("*").alias("files"),
            F.sum("rows_read").alias("records"),
        )
        .select(
            "first_file_id",
            "last_file_id",
            F.array_join(header, ",").alias("header"),
            "files",
            "records",
            csv_files.missing_column_names(header).alias("missing_columns"),
            F.array_join(extra_columns, ",").alias("extra_columns"),
        )
    )


def find_duplicate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return files with the same content as an earlier file, identified by `first_file_id`."""
    digests = deliveries.where(F.col("content").isNotNull()).select(
        "file_id",
        "file_name",
        F.octet_length("content").cast("long").alias("size_bytes"),
        F.sha2("content", 256).alias("digest"),
    )
    digests = stage_if_large(digests, "digests")
    digest_stats = digests.groupBy("digest").agg(
        F.min("file_id").alias("first_file_id"), F.count("*").alias("times_sent")
    )
    duplicates = skew_aware_join(
        digests, digest_stats.where(F.col("times_sent") > 1), ["digest"], "inner"
    )
    return duplicates.where(F.col("file_id") != F.col("first_file_id")).drop("digest")
