"""Entity resolution for the supplier dimension."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quejario import model
from quejario.functions.text import normalize_text
from quejario.operators.components import connected_components
from quejario.operators.edit_distance import find_near_pairs
from quejario.operators.grouping import sum_or_zero
from quejario.operators.joins import skew_aware_join
from quejario.operators.sizing import stage_if_large
from quejario.operators.star import StarSchema
from quejario.storage.parquet import write_table
from quejario.storage.scratch import stage

NAME_COLUMNS = model.SUPPLIER.attributes


@dataclass(frozen=True)
class ConsolidationResult:
    """The output tables of a supplier consolidation, read back from storage."""

    survivors: DataFrame
    id_map: DataFrame
    facts: DataFrame


def consolidate_suppliers(star: StarSchema, root: str) -> ConsolidationResult:
    """Deduplicate suppliers on their normalized legal and trade names, keeping the lowest ID.

    Writes the surviving members, the old-to-surviving ID map and the remapped fact table under
    `root`, which must not be where `star` is stored. Orphaned foreign keys are left unchanged.
    """
    members = star.members(model.SUPPLIER)
    normalized = _normalise_names(members).withColumnRenamed(
        "proveedor_id", "old_proveedor_id"
    )
    canonical_ids = normalized.groupBy(*NAME_COLUMNS).agg(
        F.min("old_proveedor_id").alias("proveedor_id")
    )
    id_pairs = skew_aware_join(normalized, canonical_ids, NAME_COLUMNS).drop(
        *NAME_COLUMNS
    )
    id_map = write_table(id_pairs, f"{root}/proveedor_id_map").rows

    surviving_ids = id_map.where(F.col("old_proveedor_id") == F.col("proveedor_id"))
    survivors = members.join(surviving_ids, "proveedor_id", "left_semi")
    facts = star.facts.withColumnRenamed("proveedor_id", "old_proveedor_id")
    remapped_facts = (
        skew_aware_join(facts, id_map, ["old_proveedor_id"])
        .withColumn("proveedor_id", F.coalesce("proveedor_id", "old_proveedor_id"))
        .select(*model.FACT_COLUMNS, "old_proveedor_id")
    )
    return ConsolidationResult(
        write_table(survivors, f"{root}/{model.SUPPLIER.name}").rows,
        id_map,
        write_table(remapped_facts, f"{root}/{model.FACT}").rows,
    )


def resolve_business_entities(star: StarSchema) -> DataFrame:
    """Group suppliers that are transitively connected by shared legal or trade names.

    To avoid generating all pairs that share a name, each name is represented by its lowest supplier
    ID. Each supplier adds one edge between the representatives of its legal and trade names.
    """
    normalized = _normalise_names(star.members(model.SUPPLIER))
    edges = normalized
    for name_col, endpoint_col in zip(NAME_COLUMNS, "ab"):
        by_name = normalized.where(F.col(name_col).isNotNull()).groupBy(name_col)
        representatives = by_name.agg(F.min("proveedor_id").alias(endpoint_col))
        edges = skew_aware_join(
            edges, representatives, [name_col], keys_from=normalized
        )
        edges = edges.withColumn(endpoint_col, F.coalesce(endpoint_col, "proveedor_id"))
    edges = stage(edges.drop(*NAME_COLUMNS), "name-links")

    components = connected_components(edges).withColumnRenamed("node", "a")
    complaint_counts = star.facts.groupBy("proveedor_id").count()
    members = stage(
        skew_aware_join(edges, components, ["a"])
        .select("proveedor_id", F.coalesce("component", "a").alias("component"))
        .join(complaint_counts, "proveedor_id", "left"),
        "business-members",
    )
    groups = members.groupBy("component").agg(
        F.min("proveedor_id").alias("group_id"),
        F.count("*").alias("group_size"),
        sum_or_zero("count").alias("group_complaints"),
    )
    return skew_aware_join(members.drop("count"), groups, ["component"]).drop(
        "component"
    )


def find_likely_typos(
    members: DataFrame, max_distance: int = 2, min_length: int = 10
) -> DataFrame:
    """Find all pairs of normalized legal names within `max_distance` edits, with their lowest IDs.

    Names shorter than `min_length` are excluded: at that length, two edits mean a different name.
    """
    names = (
        members.groupBy(normalize_text("razon_social").alias("name"))
        .agg(F.min("proveedor_id").alias("id"))
        .where(F.length("name") >= min_length)
    )
    return find_near_pairs(names, max_distance)


def _normalise_names(members: DataFrame) -> DataFrame:
    normalized = members.withColumns(
        {name: normalize_text(name) for name in NAME_COLUMNS}
    )
    return stage_if_large(normalized, "folded-names")
