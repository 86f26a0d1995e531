"""Row count, reconciliation and integrity audits for loading an extract into the star schema."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quejario import model
from quejario.functions.complaints import filing_year, has_invalid_year, is_complete
from quejario.functions.dates import parse_iso_date
from quejario.functions.numbers import row_hash
from quejario.functions.text import is_missing, strip
from quejario.model import Dimension
from quejario.operators.dimensions import get_all_members
from quejario.operators.grouping import sum_or_zero
from quejario.operators.star import StarSchema


def cleaning_counts(extract: DataFrame, source: str) -> DataFrame:
    """Return one row of counts: records read, dropped and kept, drop reasons and invalid values."""
    is_kept = F.col("kept")
    return extract.withColumn("kept", is_complete()).agg(
        F.lit(source).alias("source"),
        F.count("*").alias("rows_read"),
        F.count_if(~is_kept).alias("rows_dropped"),
        F.count_if(is_kept).alias("rows_kept"),
        *[
            F.count_if(is_missing(name)).alias(f"no_{name}")
            for name in model.MANDATORY_COLUMNS
        ],
        F.count_if(is_kept & parse_iso_date(F.col("fecha_ingreso")).isNull()).alias(
            "unparsed_dates"
        ),
        F.count_if(is_kept & has_invalid_year()).alias("bad_years"),
        F.count_if(is_kept & (strip("estado_procesal") == "")).alias("blank_statuses"),
    )


def expected_row_counts(clean_df: DataFrame) -> DataFrame:
    """Compute the expected row counts of the five star schema tables without building them."""
    table_name = F.col("table_name")
    # Every row has exactly one supplier, so the per-supplier counts sum to the fact row count.
    counts = get_all_members(clean_df, F.count("*").alias("rows")).agg(
        sum_or_zero("rows", where=table_name == model.SUPPLIER.name).alias(model.FACT),
        *[
            F.count_if(table_name == dim.name).alias(dim.name)
            for dim in model.DIMENSIONS
        ],
    )
    return counts.unpivot([], counts.columns, "table_name", "row_count")


def reconcile(clean_df: DataFrame, star: StarSchema) -> DataFrame:
    """Count `lost` and `extra` rows in the denormalized `star` versus `clean_df`, by filing year.

    Both are 0 after a correct load. Rows are compared by hash to avoid shuffling full rows.
    """

    def hash_rows(df: DataFrame, side: str) -> DataFrame:
        return df.select(
            filing_year().alias("filing_year"),
            row_hash(model.COLUMNS).alias("row"),
            F.lit(True).alias(side),
        )

    count_diff = F.col("in_star") - F.col("in_clean")
    return (
        hash_rows(clean_df, "in_clean")
        .unionByName(
            hash_rows(star.describe(star.facts), "in_star"), allowMissingColumns=True
        )
        .groupBy("filing_year", "row")
        .agg(F.count("in_clean").alias("in_clean"), F.count("in_star").alias("in_star"))
        .groupBy("filing_year")
        .agg(
            sum_or_zero("in_clean").alias("clean_rows"),
            sum_or_zero("in_star").alias("fact_rows"),
            sum_or_zero(-count_diff, count_diff < 0).alias("lost"),
            sum_or_zero(count_diff, count_diff > 0).alias("extra"),
        )
    )


def check_referential_integrity(star: StarSchema) -> DataFrame:
    """Count orphaned fact rows and unreferenced members for each dimension."""
    is_member = F.col("is_member").isNotNull()
    is_orphan = F.col("is_member").isNull()
    reports = [
        _id_usage(star, dimension).agg(
            F.lit(dimension.name).alias("dimension"),
            F.count_if(is_member).alias("members"),
            F.count_if(F.col("facts").isNull()).alias("unused_members"),
            sum_or_zero("facts", is_member).alias("matched_rows"),
            sum_or_zero("facts", is_orphan).alias("orphan_rows"),
            F.count_if(is_orphan).alias("orphan_ids"),
        )
        for dimension in model.DIMENSIONS
    ]
    return reduce(DataFrame.union, reports)


def control_totals(star: StarSchema) -> DataFrame:
    """Return per-table control totals for comparing loads: row count, matched facts and id sum."""
    reports = [
        _id_usage(star, dimension).agg(
            F.lit(dimension.name).alias("table_name"),
            F.count("is_member").alias("row_count"),
            sum_or_zero("facts", F.col("is_member")).alias("matched_facts"),
            # Return null instead of raising if the sum overflows a bigint.
            sum_or_zero(F.col(dimension.id).cast("decimal(19,0)") * F.col("facts"))
            .try_cast("long")
            .alias("id_sum"),
        )
        for dimension in model.DIMENSIONS
    ]
    fact_totals = star.facts.agg(
        F.lit(model.FACT).alias("table_name"), F.count("*").alias("row_count")
    )
    return fact_totals.unionByName(
        reduce(DataFrame.union, reports), allowMissingColumns=True
    )


def _id_usage(star: StarSchema, dimension: Dimension) -> DataFrame:
    """Return each id in the dimension or fact table with its `facts` count and `is_member` flag."""
    fact_counts = star.facts.groupBy(dimension.id).agg(F.count("*").alias("facts"))
    members = star.members(dimension).select(
        dimension.id, F.lit(True).alias("is_member")
    )
    return fact_counts.join(members, dimension.id, "full")
