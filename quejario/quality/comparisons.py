"""Comparisons between consecutive full extracts. Both inputs must already be cleaned."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quejario import model
from quejario.functions.complaints import case_no
from quejario.model import Dimension
from quejario.operators.dimensions import build_dimension
from quejario.operators.grouping import last_per_group, sum_or_zero, value_counts
from quejario.operators.joins import null_safe_join


def find_changed_cases(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return added, removed and changed cases, comparing the last row per case in each extract."""

    def get_latest_cases(clean_df: DataFrame, side: str) -> DataFrame:
        content = F.struct(*model.CONTENT_COLUMNS).alias(side)
        rows = clean_df.select(case_no().alias("case_no"), "pos", content)
        return last_per_group(rows, ["case_no"], ["pos"]).drop("pos")

    before, after = F.col("before"), F.col("after")
    change = (
        F.when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .otherwise("changed")
    )
    changed_columns = [
        F.when(~before[name].eqNullSafe(after[name]), name)
        for name in sorted(model.CONTENT_COLUMNS)
    ]
    return (
        get_latest_cases(old_df, "before")
        .join(get_latest_cases(new_df, "after"), "case_no", "full")
        .where(~before.eqNullSafe(after))
        .select(
            "case_no",
            change.alias("change"),
            F.when(change == "changed", F.concat_ws(",", *changed_columns)).alias(
                "changed_columns"
            ),
            before["estado_procesal"].alias("old_status"),
            after["estado_procesal"].alias("new_status"),
        )
    )


def build_id_crosswalk(
    old_df: DataFrame, new_df: DataFrame, dimension: Dimension
) -> DataFrame:
    """Map each member's old id to its new id, since a full load reassigns surrogate keys."""
    old_ids = build_dimension(old_df, dimension).withColumnRenamed(
        dimension.id, "old_id"
    )
    new_ids = build_dimension(new_df, dimension).withColumnRenamed(
        dimension.id, "new_id"
    )
    change_type = (
        F.when(F.col("new_id").isNull(), "gone")
        .when(F.col("old_id").isNull(), "new")
        .when(F.col("old_id") == F.col("new_id"), "same")
        .otherwise("renumbered")
    )
    joined_df = null_safe_join(old_ids, new_ids, dimension.attributes, "full")
    return joined_df.select(
        *dimension.attributes, "old_id", "new_id", change_type.alias("fate")
    )


def measure_distribution_drift(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return added and removed value counts and the total variation `distance` per text column."""
    old_counts = value_counts(old_df, model.TEXT_COLUMNS).withColumnRenamed(
        "row_count", "old"
    )
    new_counts = value_counts(new_df, model.TEXT_COLUMNS).withColumnRenamed(
        "row_count", "new"
    )
    counts = (
        old_counts.unionByName(new_counts, allowMissingColumns=True)
        .groupBy("column_name", "value")
        .agg(sum_or_zero("old").alias("old"), sum_or_zero("new").alias("new"))
    )
    column_totals = counts.groupBy("column_name").agg(
        F.sum("old").alias("old_rows"), F.sum("new").alias("new_rows")
    )
    freq_diff = F.abs(F.try_divide("old", "old_rows") - F.try_divide("new", "new_rows"))
    in_old = F.col("old") > 0
    in_new = F.col("new") > 0
    return (
        counts.join(F.broadcast(column_totals), "column_name")
        .groupBy("column_name")
        .agg(
            F.count_if(in_old).alias("old_values"),
            F.count_if(in_new).alias("new_values"),
            F.count_if(in_new & ~in_old).alias("appeared"),
            F.count_if(in_old & ~in_new).alias("vanished"),
            F.when(F.sum(freq_diff) > 2, 1.0)
            .otherwise(F.sum(freq_diff) / 2)
            .alias("distance"),
        )
    )
