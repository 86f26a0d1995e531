"""Exact edit-distance self-join that uses blocking to avoid comparing all pairs.

If a string is split into k + 1 segments, k edits leave at least one intact (Li, Deng, Wang and
Feng, 2011). Each string is therefore indexed as an *anchor* in one block per segment, and probes
the blocks of its own substrings for anchors of equal or slightly shorter length.

Names share long substrings, such as a legal suffix, which would make some blocks quadratic. To
avoid this, segment boundaries are placed where the strings differ, and blocks that are still
oversized are split again on what remains after removing the shared segment. No pair is missed, and
each entry is compared with few anchors unless those anchors all match each other.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quejario.operators.grouping import top_per_group
from quejario.operators.joins import skew_aware_join
from quejario.storage.parquet import write_table
from quejario.storage.scratch import create_scratch_folder, stage

_SAMPLE_SIZE = 32


def find_near_pairs(
    names: DataFrame, max_distance: int, max_anchors: int = 256
) -> DataFrame:
    """Find all pairs within `max_distance` edits among (name, id) rows with distinct names.

    Returns (name_a, name_b, distance, id_a, id_b), with name_a < name_b. A block is split while it
    has more than `max_anchors` anchors; this affects performance only, never the result.
    """
    # `surplus` is the string's length minus the length of the anchors this entry probes for.
    entries = (
        names.withColumns(
            {"rest": F.col("name"), "parities": _letter_parity_mask("name")}
        )
        .withColumn("surplus", F.explode(F.sequence(F.lit(0), F.lit(max_distance))))
        .withColumn("block", F.length("name") - F.col("surplus"))
        .withColumn("is_anchor", F.col("surplus") == 0)
    )

    pair_dfs = []
    while True:
        entries = stage(entries, "name-blocks")
        anchors = entries.where("is_anchor")
        oversized = write_table(
            _find_oversized_blocks(anchors, max_distance, max_anchors),
            create_scratch_folder(names.sparkSession, "crowded-blocks"),
        )
        small_block_anchors = skew_aware_join(
            anchors, oversized.rows, ["block"], "left_anti"
        )
        pair_dfs.append(_compare_candidates(entries, small_block_anchors, max_distance))
        if not oversized.row_count:
            return reduce(DataFrame.union, pair_dfs).distinct()
        entries = _split(
            skew_aware_join(entries, oversized.rows, ["block"], "inner"), max_distance
        )


def _letter_parity_mask(column: str) -> Column:
    """Build a bitmask with one bit per character (mod 64), set if it occurs an odd number of times.

    One edit flips at most two bits, which prunes most pairs before their distance is computed.
    """
    return F.aggregate(
        F.split(column, ""),
        F.lit(0).cast("long"),
        lambda acc, char: acc.bitwiseXOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), F.ascii(char) % 64)
        ),
    )


def _find_oversized_blocks(anchors: DataFrame, k: int, max_anchors: int) -> DataFrame:
    """Return the blocks that exceed `max_anchors`, each with the `bounds` of its k + 1 segments.

    Any bounds would be correct. These give each segment an equal share of the character entropy
    estimated from a sample of the anchors, so all segments are about equally selective.
    """
    splittable = anchors.where(F.length("rest") > k).select("block", "rest")
    samples = (
        top_per_group(splittable, ["block"], [F.xxhash64("rest")], max_anchors + 1)
        .groupBy("block")
        .agg(
            F.collect_list("rest").alias("sample"),
            F.min(F.length("rest")).alias("length"),
        )
        .where(F.array_size("sample") > max_anchors)
        .withColumn("sample", F.slice("sample", 1, _SAMPLE_SIZE))
    )

    def repeat_by_entropy(position: Column) -> Column:
        chars = F.transform(
            "sample", lambda rest: F.substr(rest, position + 1, F.lit(1))
        )
        return F.array_repeat(
            position, F.log2(F.array_size(F.array_distinct(chars))).cast("int")
        )

    length = F.col("length")
    positions = F.col("places")
    bounds = [F.lit(0)]
    for segment in range(1, k + 1):
        quantile = F.get(
            positions, (F.array_size(positions) * segment / (k + 1)).cast("int")
        )
        bounds.append(
            F.least(F.greatest(quantile, bounds[-1] + 1), length - (k + 1 - segment))
        )
    weighted_positions = F.flatten(
        F.transform(F.sequence(F.lit(0), length - 1), repeat_by_entropy)
    )
    return samples.withColumn("places", weighted_positions).select(
        "block", F.array(*bounds, length).alias("bounds")
    )


def _split(entries: DataFrame, k: int) -> DataFrame:
    """Explode each entry into one sub-block per segment and offset at which it could be intact.

    At least one intact segment has no more edits on either side than there are segments on that
    side, which bounds how far it can have shifted.
    """
    rest, length_diff, segment, shift = map(
        F.col, ("rest", "surplus", "segment", "shift")
    )
    start = F.get("bounds", segment) + shift
    width = F.get("bounds", segment + 1) - F.get("bounds", segment)
    shifts = F.sequence(
        F.greatest(-segment, length_diff - (k - segment)),
        F.least(segment, length_diff + (k - segment)),
    )
    return (
        entries.withColumn("segment", F.explode(F.sequence(F.lit(0), F.lit(k))))
        .withColumn("shift", F.explode(shifts))
        .select(
            "name",
            "id",
            "parities",
            F.concat(F.left(rest, start), F.substr(rest, start + width + 1)).alias(
                "rest"
            ),
            F.xxhash64("block", segment, F.substr(rest, start + 1, width)).alias(
                "block"
            ),
            length_diff,
            (F.col("is_anchor") & (shift == 0)).alias("is_anchor"),
        )
    )


def _compare_candidates(entries: DataFrame, anchors: DataFrame, k: int) -> DataFrame:
    entry = F.struct("name", "id", "parities")
    anchor = F.col("anchor")
    pairs = skew_aware_join(
        entries, anchors.select("block", entry.alias("anchor")), ["block"], "inner"
    )
    # Equal-length strings match in both directions, so only one needs to be compared.
    should_compare = (F.col("surplus") > 0) | (F.col("name") < anchor["name"])
    passes_parity = (
        F.bit_count(F.col("parities").bitwiseXOR(anchor["parities"])) <= 2 * k
    )
    distance = F.when(
        passes_parity & should_compare, F.levenshtein("name", anchor["name"], k)
    )
    lower = F.least(entry, anchor)
    higher = F.greatest(entry, anchor)
    return pairs.select(
        lower["name"].alias("name_a"),
        higher["name"].alias("name_b"),
        distance.alias("distance"),
        lower["id"].alias("id_a"),
        higher["id"].alias("id_b"),
    ).where(F.col("distance") > 0)
