"""Per-group selection and aggregation, reduced map-side to avoid materialising whole groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quejario.functions.text import quote_identifier


def last_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return each group's entire last row, including nulls, plus any additional `aggregates`."""
    value_columns = [name for name in df.columns if name not in keys]
    last_row = F.max_by(F.struct(*value_columns), F.struct(*order_by))
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    aggregated = df.groupBy(*keys).agg(last_row.alias("_last"), *agg_exprs)
    return aggregated.select(*keys, "_last.*", *aggregates)


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_column: str = "place",
) -> DataFrame:
    """Return the top `k` rows per group, with their row number in `rank_column`.

    Spark applies the limit in every task before the shuffle, so even very large groups are cheap.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).where(F.col(rank_column) <= k)


def weighted_mode(value: str, weight: str) -> Column:
    """Aggregate to the non-null `value` with the highest `weight`; ties go to the lowest value."""
    sort_key = F.when(F.col(value).isNotNull(), F.struct(-F.col(weight), F.col(value)))
    return F.min_by(value, sort_key)


def sum_or_zero(value: Column | str, where: Column | None = None) -> Column:
    """Sum `value` over the rows matching `where`, returning 0 if there are none."""
    value = F.col(value) if isinstance(value, str) else value
    return F.coalesce(F.sum(value if where is None else F.when(where, value)), F.lit(0))


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the values of several columns in one scan, as (column_name, value, row_count).

    Every column gets a row for null, even with a count of 0, so all columns appear in the output.
    """
    values = df.unpivot(
        [], [quote_identifier(name) for name in columns], "column_name", "value"
    )
    one_row = df.sparkSession.range(1, numPartitions=1)
    null_rows = one_row.select(F.explode(F.lit(list(columns))).alias("column_name"))
    return (
        values.withColumn("occurs", F.lit(True))
        .unionByName(null_rows, allowMissingColumns=True)
        .groupBy("column_name", "value")
        .agg(F.count("occurs").alias("row_count"))
    )
