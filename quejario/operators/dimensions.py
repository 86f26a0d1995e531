"""Build and extend dimension tables, and replace attributes with surrogate keys.

Members are matched by exact, null-safe equality, and null differs from ''. Even an all-null
combination is a member, so every row gets a key and the fact table has the same row count as the
cleaned table.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quejario import model
from quejario.model import Dimension
from quejario.operators.joins import skew_aware_join, null_safe_join
from quejario.operators.ordering import OrderedGroups, number_rows
from quejario.operators.sizing import is_small, stage_if_large


def build_dimension(
    df: DataFrame, dimension: Dimension, order_by: str = "pos"
) -> DataFrame:
    """Return the distinct members in `df`, numbered 1..N in order of first occurrence."""
    return assign_surrogate_keys(
        _get_first_occurrences(df, dimension, order_by), dimension
    )


def assign_surrogate_keys(
    first_occurrences: DataFrame, dimension: Dimension
) -> DataFrame:
    """Assign surrogate keys 1..N to distinct members, ordered by `first_seen`."""
    members = first_occurrences.select(*dimension.attributes, "first_seen")
    return number_rows(members, ["first_seen"], dimension.id).select(*dimension.columns)


def get_all_members(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the distinct members of all four dimensions in one scan, tagged with `table_name`."""
    table_name = F.coalesce(
        *[
            F.when(F.grouping(dim.attributes[0]) == 0, dim.name)
            for dim in model.DIMENSIONS
        ]
    )
    grouping_sets = [list(dim.attributes) for dim in model.DIMENSIONS]
    grouped = df.groupingSets(grouping_sets, *model.ATTRIBUTES)
    return grouped.agg(table_name.alias("table_name"), *aggregates)


def match_members(
    df: DataFrame,
    existing: DataFrame,
    dimension: Dimension,
    order_by: str,
    max_used_id: int,
) -> DataFrame:
    """Return the distinct members in `df` with their surrogate keys and an `is_new` flag.

    A member in `existing` keeps its key, or its lowest key if duplicated. New members are numbered
    by first occurrence, above `max_used_id` and all existing keys. A batch references few members
    of a large dimension, so the dimension is filtered with a semi join before aggregating.
    """
    incoming = stage_if_large(
        _get_first_occurrences(df, dimension, order_by), "sightings"
    )
    matched = null_safe_join(existing, incoming, dimension.attributes, "left_semi")
    members = (
        incoming.unionByName(matched, allowMissingColumns=True)
        .groupBy(*dimension.attributes)
        .agg(
            F.min(dimension.id).alias("stored_id"),
            F.min("first_seen").alias("first_seen"),
        )
        .withColumn("is_new", F.isnull("stored_id"))
    )
    numbered = OrderedGroups.of(members, ["first_seen"]).scan(
        totals={"new_so_far": F.col("is_new").cast("int")}
    )
    max_id = F.greatest(existing.agg(F.max(dimension.id)).scalar(), F.lit(max_used_id))
    member_id = F.coalesce("stored_id", max_id + F.col("new_so_far"))
    return numbered.rows.select(
        member_id.alias(dimension.id), *dimension.attributes, "is_new"
    )


def resolve_ids(df: DataFrame, members: Mapping[Dimension, DataFrame]) -> DataFrame:
    """Replace each dimension's attributes with its surrogate key. Members must be unique.

    Small dimensions are joined first: they need no shuffle, and their string columns are dropped
    before a large dimension triggers one.
    """
    resolved = df
    for dimension in sorted(
        members, key=lambda dimension: not is_small(members[dimension])
    ):
        resolved = skew_aware_join(
            resolved, members[dimension], dimension.attributes, keys_from=df
        )
        resolved = resolved.drop(*dimension.attributes)
    return resolved


def _get_first_occurrences(
    df: DataFrame, dimension: Dimension, order_by: str
) -> DataFrame:
    return df.groupBy(*dimension.attributes).agg(F.min(order_by).alias("first_seen"))
