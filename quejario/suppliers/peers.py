"""Supplier similarity based on the distribution of complaint reasons."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quejario.operators.joins import skew_aware_join
from quejario.operators.neighbours import nearest_neighbours
from quejario.operators.sizing import stage_if_large
from quejario.storage.scratch import stage

# Below this sample size, a supplier's reason distribution is mostly noise.
MIN_COMPLAINTS = 20


def build_reason_distributions(
    facts: DataFrame, min_complaints: int = MIN_COMPLAINTS
) -> DataFrame:
    """Stage total `complaints` and `share` per `motivo_id` for suppliers reaching `min_complaints`."""
    counts = stage_if_large(
        facts.groupBy("proveedor_id", "motivo_id").count(), "reason-counts"
    )
    eligible_suppliers = (
        counts.groupBy("proveedor_id")
        .agg(F.sum("count").alias("complaints"))
        .where(F.col("complaints") >= min_complaints)
    )
    shares = skew_aware_join(
        counts, eligible_suppliers, ["proveedor_id"], "inner"
    ).withColumn("share", F.col("count") / F.col("complaints"))
    return stage(shares.drop("count"), "reason-mixes")


def find_nearest_peers(
    facts: DataFrame, k: int = 5, min_complaints: int = MIN_COMPLAINTS
) -> DataFrame:
    """Find each eligible supplier's `k` approximate nearest neighbours, with exact cosine scores."""
    features = build_reason_distributions(facts, min_complaints).withColumnsRenamed(
        {"proveedor_id": "id", "motivo_id": "feature", "share": "weight"}
    )
    return nearest_neighbours(features, k).withColumnRenamed("id", "proveedor_id")
