"""Sketch-based estimates that use one scan, fixed memory per task, and no shuffle of input rows.

Sketches are merged in two stages, first within buckets of input partitions (the `lane` column), so
that no single task has to merge a sketch from every input split.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quejario.functions.complaints import case_no, filing_year
from quejario.functions.text import has_text
from quejario.operators.star import StarSchema

SKETCH_PARTITIONS = 256

# 2**13 retained hashes give a standard error of 1.1% in at most 64 kB.
_LOG_SKETCH_SIZE = 13

_ROLLUP_LEVELS = {
    "state_year": ["estado", "filing_year"],
    "state": ["estado"],
    "all": [],
}


def build_distinct_sketches(star: StarSchema) -> DataFrame:
    """Build `suppliers` and `cases` sketches and exact `complaints` counts by state and filing year.

    A theta sketch retains the smallest hashes, so duplicates and row order do not affect it.
    """
    facts = star.describe(star.facts, ["estado"]).withColumn(
        "filing_year", filing_year()
    )
    grouped = facts.withColumn("lane", _sketch_partition()).groupBy(
        "estado", "filing_year", "lane"
    )
    partial_sketches = grouped.agg(
        F.count("*").alias("complaints"),
        F.theta_sketch_agg("proveedor_id", _LOG_SKETCH_SIZE).alias("suppliers"),
        # Hash first, because the sketch ignores empty strings.
        F.theta_sketch_agg(F.xxhash64(case_no()), _LOG_SKETCH_SIZE).alias("cases"),
    )
    return _merge_sketches(partial_sketches, ["estado", "filing_year"])


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct suppliers and cases from sketches by state and year, state, and overall."""
    rollups = [
        _merge_sketches(sketches.withColumn("level", F.lit(level)), ["level", *keys])
        for level, keys in _ROLLUP_LEVELS.items()
    ]
    combined = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), rollups)
    return combined.withColumns(
        {name: F.theta_sketch_estimate(name) for name in ("suppliers", "cases")}
    )


def _merge_sketches(sketches: DataFrame, keys: list[str]) -> DataFrame:
    return sketches.groupBy(*keys).agg(
        F.sum("complaints").alias("complaints"),
        F.theta_union_agg("suppliers", _LOG_SKETCH_SIZE).alias("suppliers"),
        F.theta_union_agg("cases", _LOG_SKETCH_SIZE).alias("cases"),
    )


def find_heavy_hitters(
    df: DataFrame, column: str, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find values that account for at least `min_share` of the rows with a non-blank `column`.

    Values below `min_share - tolerance` are never reported. The error in `estimate` is at most
    `tolerance / 2` of `total_rows`, since a frequent-items sketch with m counters has an error
    bound of 3.5 / m.
    """
    num_counters = F.lit(math.ceil(3.5 / (tolerance / 2)))
    threshold = min_share - tolerance / 2
    max_items = F.lit(math.ceil(1 / (min_share - tolerance)))
    partial_sketches = (
        df.where(has_text(column))
        .select(column, _sketch_partition().alias("lane"))
        .groupBy("lane")
        .agg(
            F.call_function(
                "approx_top_k_accumulate", F.col(column), num_counters
            ).alias("sketch"),
            F.count("*").alias("rows"),
        )
    )
    # Group by a constant so that empty input yields no rows; combining zero sketches would fail.
    merged_sketch = partial_sketches.groupBy(F.lit("all")).agg(
        F.call_function("approx_top_k_combine", F.col("sketch"), num_counters).alias(
            "sketch"
        ),
        F.sum("rows").alias("total_rows"),
    )
    top_items = F.call_function("approx_top_k_estimate", F.col("sketch"), max_items)
    return merged_sketch.select(
        F.inline(top_items).alias(column, "estimate"), "total_rows"
    ).where(F.col("estimate") >= threshold * F.col("total_rows"))


def _sketch_partition() -> Column:
    return F.spark_partition_id() % SKETCH_PARTITIONS
