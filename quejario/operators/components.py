"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quejario.operators.joins import skew_aware_join
from quejario.storage.parquet import WrittenTable, write_table
from quejario.storage.scratch import create_scratch_folder, stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for the nodes of the undirected edges (a, b), ignoring self-loops.

    Each iteration maps every node to the lowest-hash node among itself and its neighbours. This
    removes a constant fraction of the nodes regardless of topology, so even a chain converges in a
    logarithmic number of iterations, each on a smaller graph. Each component is labelled with an
    arbitrary one of its nodes.
    """
    remaining = _stage_edges(edges)
    mappings = []
    while remaining.row_count or not mappings:
        mapping = stage(
            _select_representatives(remaining.rows, seed=len(mappings)), "leaders"
        )
        mappings.append(mapping)
        relabelled = _relabel_nodes(remaining.rows, "a", mapping)
        remaining = _stage_edges(
            _relabel_nodes(relabelled, "b", mapping, keys_from=remaining.rows)
        )

    labels = mappings.pop()
    for mapping in reversed(mappings):
        labels = _relabel_nodes(mapping, "component", labels)
    return labels


def _stage_edges(edges: DataFrame) -> WrittenTable:
    endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    canonical_edges = (
        edges.where(F.col("a") != F.col("b")).select(*endpoints).distinct()
    )
    return write_table(
        canonical_edges, create_scratch_folder(edges.sparkSession, "edges")
    )


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    def ranked(node: str) -> Column:
        return F.struct(
            F.xxhash64(node, F.lit(seed)).alias("rank"), F.col(node).alias("node")
        )

    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.least(ranked("a"), ranked("b")).alias("offer"),
    )
    return candidates.groupBy("node").agg(
        F.min_by("offer.node", "offer.rank").alias("component")
    )


def _relabel_nodes(
    df: DataFrame, column: str, labels: DataFrame, keys_from: DataFrame | None = None
) -> DataFrame:
    """Replace each node in `column` with its label, leaving unlabelled nodes unchanged."""
    label_lookup = labels.select(
        F.col("node").alias(column), F.col("component").alias("_label")
    )
    labelled = skew_aware_join(df, label_lookup, [column], keys_from=keys_from)
    return labelled.withColumn(column, F.coalesce("_label", column)).drop("_label")
