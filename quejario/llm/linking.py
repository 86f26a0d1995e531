"""Compute exact link counts and clusters from candidate groups without materialising pairs.

A similarity search generates overlapping groups of candidates. Each item is assigned to one block,
along with most of its candidates, and two blocks that co-occur in a group form a tile. Each
candidate pair therefore belongs to exactly one tile, where it is compared exactly and counted
once. A tile returns only each item's link count and a spanning forest.

Block size is bounded, so a very large group of near-duplicates is spread over many tasks. Exact
duplicates are collapsed into one item up front.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quejario.llm.arrays import lowest_reachable, iter_slices
from quejario.llm.tasks import Batches, map_groups
from quejario.operators.components import connected_components
from quejario.operators.joins import skew_aware_join
from quejario.storage.scratch import stage

BLOCK_ITEMS = 512
BLOCK_BYTES = 4 << 20

# Takes item contents and returns a function that computes the boolean match matrix of two slices.
Comparer = Callable[[pa.Array], Callable[[slice, slice], np.ndarray]]


def deduplicate_items(rows: DataFrame) -> DataFrame:
    """Deduplicate `rows` (id, digest, n_bytes, ...) by `digest` and stage the resulting items.

    Each item has a `node` id, the smallest row id (`first_id`), the row count (`copies`) and the
    remaining input columns.
    """
    first_values = [
        F.first(name).alias(name) for name in rows.drop("id", "digest").columns
    ]
    items = rows.groupBy("digest").agg(
        F.min("id").alias("first_id"), F.count("*").alias("copies"), *first_values
    )
    return stage(items.withColumn("node", F.monotonically_increasing_id()), "items")


def link_items(
    items: DataFrame,
    groups: DataFrame,
    rows: DataFrame,
    comparer: Comparer,
    block_items: int = BLOCK_ITEMS,
) -> DataFrame:
    """Return (digest, first_id, class_id, n_links) for every item.

    `groups` (group, node, n_bytes) lists the candidates, and `rows` (id, digest, content) has their
    contents. `n_links` counts the rows linked to one row of the item, including its exact
    duplicates. `class_id` is the smallest id in the item's connected component.
    """
    assignments = stage(_assign_tiles(groups, block_items), "visits")
    nodes = items.join(assignments.where(F.col("side") == 0), "node", "left_semi")
    nodes = stage(nodes.select("node", "digest", "first_id", "copies"), "visitors")
    tiles = (
        assignments.join(nodes, "node")
        .join(_fetch_contents(nodes, rows), "digest")
        .drop("digest")
    )

    def compare(batch: pa.RecordBatch, bounds: np.ndarray) -> Batches:
        yield _compare_tiles(batch, bounds, comparer)

    schema = "node long, first_id long, root long, links long"
    tile_links = stage(
        map_groups(tiles, "tile", compare, schema, ["side", "node"]), "links"
    )
    return items.join(_merge_components(tile_links), "node", "left").select(
        "digest",
        "first_id",
        F.coalesce("class_id", "first_id").alias("class_id"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
    )


def _assign_tiles(groups: DataFrame, block_items: int) -> DataFrame:
    """Return (node, tile, side) covering all candidate pairs. Side 0 marks a block's self-join."""
    weight = F.greatest(F.col("n_bytes") / BLOCK_BYTES, F.lit(1 / block_items))
    group_sizes = groups.groupBy("group").agg(
        F.count("*").alias("members"),
        F.min("node").alias("anchor"),
        F.pow(F.lit(2), F.ceil(F.log2(F.ceil(F.sum(weight)))))
        .cast("long")
        .alias("parts"),
    )
    group_sizes = stage(group_sizes.where(F.col("members") > 1), "group-sizes")

    # Block each item by its largest group, so that overlapping groups share the same blocks.
    largest_group = F.max(F.struct("members", "anchor", "parts")).over(
        Window.partitionBy("node")
    )
    bucket = F.pmod(F.xxhash64("node"), "home.parts")
    # Large groups overlap almost entirely, so route their members by block and ignore the group.
    routing_key = F.xxhash64(
        "block", F.when(F.col("members") <= block_items // 4, F.col("group"))
    )
    members = (
        skew_aware_join(groups, group_sizes, ["group"], "inner")
        .withColumn("home", largest_group)
        .withColumn("block", F.xxhash64("home.anchor", "home.parts", bucket))
        .select("group", "node", "block", routing_key.alias("party"))
    )
    members = stage(members, "members")
    sources = members.drop("node").distinct()
    targets = sources.select("group", F.col("block").alias("other"))
    routes = stage(
        sources.join(targets, "group").select("party", "other").distinct(), "routes"
    )

    block = F.col("block")
    other_block = F.col("other")
    tile = F.xxhash64(F.least(block, other_block), F.greatest(block, other_block))
    side = F.when(block < other_block, -1).when(block > other_block, 1).otherwise(0)
    assignments = members.drop("group").distinct().join(routes, "party")
    return assignments.select("node", tile.alias("tile"), side.alias("side")).distinct()


def _fetch_contents(items: DataFrame, rows: DataFrame) -> DataFrame:
    """Fetch each item's content from its `first_id` row, so duplicates do not create a hot key."""

    def row_key(id_column: str) -> Column:
        return F.xxhash64(id_column, "digest")

    lookup_keys = items.select(row_key("first_id").alias("wanted"))
    first_rows = rows.join(lookup_keys, row_key("id") == F.col("wanted"), "left_semi")
    return first_rows.select("digest", "content").dropDuplicates(["digest"])


def _compare_tiles(
    batch: pa.RecordBatch, bounds: np.ndarray, comparer: Comparer
) -> pa.RecordBatch:
    are_linked = comparer(batch["content"])
    sides = batch["side"].to_numpy()
    row_counts = batch["copies"].to_numpy()
    link_counts = np.zeros(len(batch), np.int64)
    roots = np.arange(len(batch))
    for tile in iter_slices(bounds):
        size = tile.stop - tile.start
        if size == 1:
            continue
        left = right = tile
        if sides[tile.start]:
            right_start = tile.start + int(np.searchsorted(sides[tile], 0))
            left = slice(tile.start, right_start)
            right = slice(right_start, tile.stop)
        adjacency = are_linked(left, right)
        if left == right:
            adjacency = np.triu(adjacency, 1)
        if adjacency.any():
            link_counts[left] += adjacency @ row_counts[right]
            link_counts[right] += row_counts[left] @ adjacency
            src, dst = np.nonzero(adjacency)
            dst = dst + right.start - tile.start
            roots[tile] = tile.start + lowest_reachable(size, src, dst)
    columns = {
        "node": batch["node"],
        "first_id": batch["first_id"],
        "root": batch["node"].take(roots),
        "links": link_counts,
    }
    return pa.record_batch(columns).filter(link_counts > 0)


def _merge_components(tile_links: DataFrame) -> DataFrame:
    """Merge per-tile spanning forests into (node, class_id, links), iterating only on the roots."""
    node_window = Window.partitionBy("node")
    nodes = tile_links.select(
        "node",
        "first_id",
        F.col("root").alias("tile_root"),
        F.min("root").over(node_window).alias("root"),
        F.sum("links").over(node_window).alias("links"),
        F.row_number().over(node_window.orderBy("root")).alias("turn"),
    )
    nodes = stage(nodes, "linked")
    root_edges = nodes.select(F.col("root").alias("a"), F.col("tile_root").alias("b"))
    components = stage(
        connected_components(root_edges).withColumnRenamed("node", "root"), "roots"
    )
    labelled = skew_aware_join(
        nodes.where(F.col("turn") == 1), components, ["root"]
    ).select(
        "node", "first_id", "links", F.coalesce("component", "root").alias("component")
    )
    labelled = stage(labelled, "components")
    class_ids = labelled.groupBy("component").agg(F.min("first_id").alias("class_id"))
    classes = skew_aware_join(labelled, stage(class_ids, "class-ids"), ["component"])
    return classes.select("node", "class_id", "links")
