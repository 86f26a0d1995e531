"""Bulk-synchronous best-fit bin packing.

Each superstep sorts pending pieces and gaps (the free space in open sequences) together by
descending size. Each piece is matched to the nearest preceding free gap, which is the smallest that
fits. When pieces compete for a gap, the first by rank gets it and the next uses the next free gap.
This is equivalent to bracket matching and needs no sequential pass: a piece and its gap are
adjacent at the same nesting depth, and depth is a prefix sum. The gaps are then updated, and
unplaced pieces are retried in the next superstep.

A gap offers one slot for each multiple of the largest pending piece that fits in it, so even large
numbers of small pieces need only a few supersteps.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quejario.operators.sizing import rows_per_task
from quejario.storage.parquet import write_table
from quejario.storage.scratch import create_scratch_folder, stage, stage_steps

# Gaps sort before pieces of the same size to allow exact fits.
_GAP, _WAITING, _PLACED = 0, 1, 2

# Each sort range is one stripe of a size and kind. Stripes salt common sizes to avoid hot keys.
_RANGE_KEYS = ["size", "kind", "stripe"]
_MIN_STRIPES = 8
_MAX_RANGES = 1 << 20


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Pack rows contiguously into sequences by best fit, adding `sequence_id` and `offset`.

    Every row is placed, including duplicates. Other columns are preserved and shuffled in every
    superstep, so keep them narrow. A `length` outside 1..capacity fails the job.
    """
    pieces = pieces.drop("sequence_id", "offset")
    return stage_steps(
        pieces.sparkSession, "packed", lambda: _run_supersteps(pieces, capacity)
    )


def _run_supersteps(pieces: DataFrame, capacity: int) -> DataFrame:
    spark = pieces.sparkSession
    initial = write_table(
        _initial_state(pieces, capacity), create_scratch_folder(spark, "superstep")
    )
    num_stripes = min(
        initial.row_count // rows_per_task(spark), _MAX_RANGES // (2 * capacity)
    )
    num_stripes = max(num_stripes, _MIN_STRIPES)
    states, next_id = [initial.rows], 0
    while True:
        active = _assign_stripes(
            states[-1].where(F.col("kind") != _PLACED), num_stripes
        )
        ranges = active.groupBy(*_RANGE_KEYS).count().toArrow().to_pandas()
        pending_sizes = ranges["size"][ranges["kind"] == _WAITING]
        if pending_sizes.empty:
            break
        new_ids = range(next_id, next_id + _min_additional_sequences(ranges, capacity))
        next_id = new_ids.stop
        new_gaps = spark.range(new_ids.start, new_ids.stop).select(
            F.col("id").alias("number"),
            F.lit(capacity).alias("size"),
            F.lit(_GAP).alias("kind"),
            (2 * F.col("id") + 1).alias("sequence_id"),
        )
        min_size = int(pending_sizes.min())
        max_size = int(pending_sizes.max())
        events = active.where(F.col("size") >= min_size).unionByName(
            _assign_stripes(new_gaps, num_stripes), True
        )
        ranges = pd.concat(
            [
                ranges[ranges["size"] >= min_size],
                _build_gap_ranges(new_ids, capacity, num_stripes),
            ]
        )
        depths = spark.createDataFrame(_starting_depths(ranges, max_size))
        states.append(
            stage(
                _fill_gaps(_match_pieces_to_gaps(events, depths, max_size), capacity),
                "superstep",
            )
        )
    placed = reduce(DataFrame.unionByName, states).where(F.col("kind") == _PLACED)
    return placed.select("piece.*", "sequence_id", "offset")


def _initial_state(pieces: DataFrame, capacity: int) -> DataFrame:
    """Open a sequence per piece over half the capacity, as no two fit together; queue the rest."""
    length_error = F.raise_error(
        f"every piece must have a length between 1 and {capacity}"
    )
    size = F.when(F.col("length").between(1, capacity), F.col("length")).otherwise(
        length_error
    )
    numbered = pieces.select(
        F.struct("*").alias("piece"),
        F.monotonically_increasing_id().alias("number"),
        size.cast("int").alias("size"),
    )
    opens_sequence = 2 * F.col("size") > capacity
    is_gap = F.col("kind") == _GAP
    kinds = F.when(opens_sequence, F.lit([_PLACED, _GAP])).otherwise(F.lit([_WAITING]))
    return numbered.withColumn("kind", F.explode(kinds)).select(
        F.when(~is_gap, F.col("piece")).alias("piece"),
        "number",
        F.when(is_gap, capacity - F.col("size")).otherwise(F.col("size")).alias("size"),
        "kind",
        F.when(opens_sequence, 2 * F.col("number")).alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"),
    )


def _assign_stripes(state: DataFrame, num_stripes: int) -> DataFrame:
    return state.withColumn("stripe", F.col("number") % num_stripes)


def _min_additional_sequences(ranges: pd.DataFrame, capacity: int) -> int:
    """Return a lower bound on new sequences, from the piece volume that open gaps cannot hold."""
    volume = ranges["size"] * ranges["count"] * np.where(ranges["kind"] == _GAP, -1, 1)
    excess = volume.groupby(ranges["size"]).sum()[::-1].cumsum().max()
    return max(0, -(-int(excess) // capacity))


def _build_gap_ranges(new_ids: range, capacity: int, num_stripes: int) -> pd.DataFrame:
    stripe = np.arange(num_stripes)
    counts = (new_ids.stop - 1 - stripe) // num_stripes - (
        new_ids.start - 1 - stripe
    ) // num_stripes
    return pd.DataFrame(
        {"size": capacity, "kind": _GAP, "stripe": stripe, "count": counts}
    )


def _starting_depths(ranges: pd.DataFrame, max_size: int) -> pa.Table:
    """Compute each range's starting depth: preceding gap slots minus preceding pieces."""
    ranges = ranges.sort_values(
        _RANGE_KEYS, ascending=[False, True, True], ignore_index=True
    )
    slots = np.maximum(ranges["size"] // max_size, 1)
    delta = ranges["count"] * np.where(ranges["kind"] == _GAP, slots, -1)
    return pa.Table.from_pandas(
        ranges[_RANGE_KEYS].assign(depth=delta.cumsum() - delta)
    )


def _match_pieces_to_gaps(
    events: DataFrame, depths: DataFrame, max_size: int
) -> DataFrame:
    """Assign each matched piece the `sequence_id` of its gap."""
    is_gap = F.col("kind") == _GAP
    slots = F.greatest(F.floor(F.col("size") / max_size), F.lit(1))
    rank = F.row_number().over(Window.partitionBy(*_RANGE_KEYS).orderBy("number"))
    slot_rank = (F.col("rank") - 1) * slots + F.col("place")
    with_depth = (
        events.withColumn("rank", rank)
        .join(F.broadcast(depths), _RANGE_KEYS)
        .withColumn("place", F.explode(F.sequence(F.lit(1), slots)))
        .withColumn(
            "depth", F.col("depth") + F.when(is_gap, slot_rank).otherwise(1 - slot_rank)
        )
    )
    # Each depth occurs at most twice per size, which bounds the window partition size.
    depth_window = Window.partitionBy("depth").orderBy(F.desc("size"), "kind")
    sequence_id = F.coalesce("sequence_id", F.lag("sequence_id").over(depth_window))
    return with_depth.withColumn("sequence_id", sequence_id).where(F.col("place") == 1)


def _fill_gaps(events: DataFrame, capacity: int) -> DataFrame:
    is_gap = F.col("kind") == _GAP
    is_pending = F.col("sequence_id").isNull()
    sequence_window = Window.partitionBy("sequence_id", "unplaced").orderBy(
        "kind", "number"
    )

    def remaining_capacity(frame_end: int) -> Column:
        delta = F.when(is_gap, F.col("size")).otherwise(-F.col("size"))
        return F.sum(delta).over(
            sequence_window.rowsBetween(Window.unboundedPreceding, frame_end)
        )

    size = F.when(is_gap, remaining_capacity(Window.unboundedFollowing)).otherwise(
        F.col("size")
    )
    return events.withColumn("unplaced", F.when(is_pending, F.col("number"))).select(
        "piece",
        "number",
        size.cast("int").alias("size"),
        F.when(is_gap | is_pending, F.col("kind")).otherwise(_PLACED).alias("kind"),
        "sequence_id",
        (capacity - remaining_capacity(-1)).alias("offset"),
    )
