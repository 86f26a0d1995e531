"""Segment suppliers by their distribution of complaint reasons, using k-means.

Reasons include free text, so a centroid may be too large for a single machine. MLlib is therefore
only used for initialization, on a random projection of the full distributions. Exact iterations
then store the centroids in a table and run until nearly every supplier is assigned to the nearest.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quejario.operators.grouping import sum_or_zero
from quejario.operators.joins import skew_aware_join
from quejario.storage.scratch import stage
from quejario.suppliers.peers import MIN_COMPLAINTS, build_reason_distributions

CONVERGENCE_THRESHOLD = 0.98

# Projecting to this many dimensions distorts squared distances by about 1%.
_PROJECTED_AXES = 2**14
_ROUNDING_DIGITS = 12


def segment_suppliers(
    facts: DataFrame,
    num_segments: int = 8,
    min_complaints: int = MIN_COMPLAINTS,
    seed: int = 0,
) -> DataFrame:
    """Return `complaints`, `segment` and centroid `distance` for suppliers with enough complaints.

    Segments are numbered from 1 and never empty. There are fewer than `num_segments` only if there
    are too few distinct distributions. The fraction of suppliers assigned to their nearest centroid
    is at least `CONVERGENCE_THRESHOLD`.
    """
    distributions = build_reason_distributions(facts, min_complaints)
    assignments = _initialize_segments(distributions, num_segments, seed)
    while True:
        is_splittable = F.min("mix") != F.max("mix")
        segment_stats = (
            assignments.groupBy("segment").agg(F.count("*"), is_splittable).collect()
        )
        sizes = {segment: size for segment, size, _ in segment_stats}
        splittable_segments = [
            segment for segment, _, can_split in segment_stats if can_split
        ]
        distances = stage(
            _add_centroid_distances(assignments, distributions, sizes or {0: 1}),
            "segments",
        )
        if len(segment_stats) < num_segments and splittable_segments:
            # Reseed an empty segment with the distribution farthest from its centroid.
            candidates = distances.where(F.col("segment").isin(splittable_segments))
            outlier = candidates.agg(F.max_by("mix", "distance")).first()[0]
            new_segment = F.when(F.col("mix") == outlier, max(sizes) + 1).otherwise(
                F.col("segment")
            )
        elif distances.where("nearest = segment").count() < CONVERGENCE_THRESHOLD * sum(
            sizes.values()
        ):
            new_segment = F.col("nearest")
        else:
            break
        assignments = distances.select(
            "proveedor_id", "mix", new_segment.alias("segment")
        )

    segment_id = F.array_position(
        F.lit(sorted(sizes)).cast("array<int>"), F.col("segment")
    ).cast("int")
    return distances.select(
        "proveedor_id", "complaints", segment_id.alias("segment"), "distance"
    )


def _initialize_segments(
    distributions: DataFrame, num_segments: int, seed: int
) -> DataFrame:
    """Return each supplier's initial `segment` and a hash of its reason distribution (`mix`)."""
    reason_hash = F.xxhash64("motivo_id", F.lit(seed))
    entries = F.sort_array(F.collect_list(F.struct("axis", "share")))
    projected = (
        distributions.groupBy(
            "proveedor_id", F.pmod(reason_hash, _PROJECTED_AXES).alias("axis")
        )
        .agg(
            F.round(
                F.sum(F.signum(reason_hash) * F.col("share")), _ROUNDING_DIGITS
            ).alias("share"),
            F.bit_xor(F.xxhash64("motivo_id", "share")).alias("mix"),
        )
        .groupBy("proveedor_id")
        .agg(
            F.bit_xor("mix").alias("mix"),
            F.xxhash64(entries).alias("point"),
            _sparse_vector(entries).alias("features"),
        )
    )
    suppliers = stage(projected, "mix-vectors")
    points = [
        point
        for (point,) in suppliers.select("point").distinct().take(num_segments + 1)
    ]
    if len(points) > num_segments > 1:
        k_means = KMeans(
            k=num_segments, seed=seed, maxIter=50, tol=1e-4, predictionCol="segment"
        )
        clustered = k_means.fit(suppliers).transform(suppliers)
    else:
        seed_points = F.lit(sorted(points)[: num_segments - 1]).cast("array<bigint>")
        clustered = suppliers.withColumn(
            "segment", F.array_position(seed_points, F.col("point"))
        )
    return stage(
        clustered.select("proveedor_id", "mix", F.col("segment").cast("int")),
        "segments",
    )


def _sparse_vector(entries: Column) -> Column:
    """Build a sparse vector via JSON, since Spark has no SQL function to construct one."""
    vector = F.struct(
        F.lit(0).alias("type"),
        F.lit(_PROJECTED_AXES).alias("size"),
        entries["axis"].alias("indices"),
        entries["share"].alias("values"),
    )
    vector_json = F.to_json(F.struct(vector.alias("vector")))
    return F.from_json(vector_json, StructType().add("vector", VectorUDT()))["vector"]


def _add_centroid_distances(
    assignments: DataFrame, distributions: DataFrame, sizes: dict[int, int]
) -> DataFrame:
    """Add each supplier's Euclidean `distance` to its centroid, and its `nearest` segment."""
    share, segment = F.col("share"), F.col("segment")
    shares = skew_aware_join(distributions, assignments, ["proveedor_id"])
    means = [
        sum_or_zero(share, where=segment == segment_id) / size
        for segment_id, size in sizes.items()
    ]
    centroids = stage(
        shares.groupBy("motivo_id").agg(F.array(*means).alias("centres")), "centres"
    )
    centroid_cols = [F.col("centres")[i] for i in range(len(sizes))]
    sq_norms = centroids.agg(
        *[sum_or_zero(mean * mean) for mean in centroid_cols]
    ).first()

    # Given the centroid's squared norm, only the supplier's own reasons need to be summed.
    sq_distances = [
        F.sum(share * (share - 2 * mean)) + sq_norm
        for mean, sq_norm in zip(centroid_cols, sq_norms)
    ]
    distances = (
        skew_aware_join(shares, centroids, ["motivo_id"], keys_from=distributions)
        .groupBy(*assignments.columns, "complaints")
        .agg(
            F.map_from_arrays(F.lit(list(sizes)), F.array(*sq_distances)).alias(
                "squares"
            )
        )
    )
    sort_keys = [
        F.struct(
            F.round(F.col("squares")[segment_id], _ROUNDING_DIGITS).alias("square"),
            (segment != segment_id).alias("is_move"),
            F.lit(segment_id).alias("segment"),
        )
        for segment_id in sizes
    ]
    distance = F.sqrt(F.greatest(F.element_at("squares", segment), F.lit(0.0)))
    nearest = F.array_min(F.array(*sort_keys))["segment"]
    return distances.withColumns({"distance": distance, "nearest": nearest}).drop(
        "squares"
    )
