"""Approximate k-NN search by cosine similarity over sparse, non-negative vectors.

Each pass sorts the vectors by their top features, using freshly jittered weights, splits the sorted
vectors into equal-sized blocks and searches each block with one matrix product over the full
vectors. The cost of a pass is linear, and duplicate vectors cannot skew the block sizes. Passes
repeat until the target recall is reached on a random sample, whose exact neighbours are computed
by a full scan.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quejario.operators.grouping import top_per_group, sum_or_zero
from quejario.operators.joins import skew_aware_join
from quejario.operators.ordering import OrderedGroups
from quejario.storage.scratch import stage

RECALL_SAMPLE_SIZE = 512
BLOCK_ENTRIES = 1 << 21

_SORT_FEATURES = 12
_PAIRS_SCHEMA = "id bigint, peer_id bigint, similarity double"


def nearest_neighbours(
    entries: DataFrame,
    k: int,
    target_recall: float = 0.96,
    tolerance: float = 0.01,
    block_size: int = 1024,
    max_stalled_passes: int = 16,
) -> DataFrame:
    """Return each vector's `k` nearest neighbours as (id, place, peer_id, similarity).

    `entries` has one row of (id, feature, weight) per non-zero weight, and is read several times.
    Recall is the fraction of returned neighbours whose similarity is at least that of the exact
    k-th neighbour minus `tolerance`. The search stops once sampled recall reaches `target_recall`,
    and raises RuntimeError after `max_stalled_passes` consecutive passes without improvement.
    """
    # A vector's share of a block grows with its entry count, capped so blocks hold over k vectors.
    block_share = F.greatest(F.size("feature") / BLOCK_ENTRIES, F.lit(1 / block_size))
    block_share = F.least(block_share, F.lit(1 / (2 * k + 4)))
    vectors = stage(
        _build_unit_vectors(entries).withColumn("room", block_share), "vectors"
    )
    num_vectors, total_share = vectors.agg(F.count("*"), sum_or_zero("room")).first()
    num_blocks = math.ceil(total_share)
    matcher = _make_knn_matcher(k)

    def run_pass(seed: int) -> DataFrame:
        keyed = vectors.withColumns(
            {
                "heaviest": _top_feature_hashes(seed),
                "shuffled": F.xxhash64("id", F.lit(seed)),
            }
        )
        blocked = _assign_blocks(
            keyed, ["heaviest", "shuffled", "id"], total_share / max(num_blocks, 1)
        )
        grouped = blocked.select("block", *vectors.columns).groupBy("block")
        return grouped.applyInArrow(lambda block: matcher(block, block), _PAIRS_SCHEMA)

    pairs = _top_k_neighbours(run_pass(0), k)
    if num_blocks > 1:
        thresholds = _sample_recall_thresholds(vectors, num_vectors, k, matcher)
        recalls = [0.0]
        while recalls[-1] < target_recall:
            if (
                len(recalls) > max_stalled_passes
                and recalls[-1] <= recalls[-1 - max_stalled_passes]
            ):
                raise RuntimeError(
                    f"recall stalls at {recalls[-1]:.3f}; raise block_size"
                )
            pairs = stage(
                _top_k_neighbours(pairs.drop("place").union(run_pass(len(recalls))), k),
                "neighbours",
            )
            is_hit = F.col("similarity") >= F.col("bar") - tolerance
            recalls.append(
                pairs.join(thresholds, "id")
                .agg(F.avg(is_hit.cast("double")))
                .first()[0]
            )
    similarity = F.least("similarity", F.lit(1.0)).alias("similarity")
    return pairs.select("id", "place", "peer_id", similarity)


def _build_unit_vectors(entries: DataFrame) -> DataFrame:
    """Return one row per vector, L2-normalised.

    Features unique to one vector affect no dot product, so they only contribute to the norm.
    """
    feature_counts = entries.groupBy("feature").agg(F.count("*").alias("holders"))
    weight = F.col("weight").cast("double")
    shared_entry = F.when(
        F.col("holders") > 1, F.struct("feature", weight.alias("weight"))
    )
    vectors = (
        skew_aware_join(entries, feature_counts, ["feature"])
        .groupBy("id")
        .agg(
            F.collect_list(shared_entry).alias("entries"),
            F.sqrt(F.sum(weight * weight)).alias("norm"),
        )
    )
    unit_weights = F.transform("entries.weight", lambda x: x / F.col("norm"))
    return vectors.select("id", "entries.feature", unit_weights.alias("weight"))


def _assign_blocks(
    vectors: DataFrame, order_by: list[str], block_room: float
) -> DataFrame:
    cumulative = (
        OrderedGroups.of(vectors, order_by).scan(totals={"filled": F.col("room")}).rows
    )
    return cumulative.withColumn(
        "block", F.floor((F.col("filled") - F.col("room") / 2) / block_room)
    )


def _top_feature_hashes(seed: int) -> Column:
    """Return hashes of the highest-weighted features, after jittering weights by a factor of 1-2."""

    def jitter_weight(feature: Column, weight: Column) -> Column:
        feature_hash = F.xxhash64(feature, F.lit(seed))
        return F.struct(
            -weight * (1 + F.pmod(feature_hash, 1024) / 1024),
            feature_hash.alias("code"),
        )

    ranked = F.sort_array(F.zip_with("feature", "weight", jitter_weight))
    return F.slice(ranked["code"], 1, _SORT_FEATURES)


def _make_knn_matcher(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Return a function that finds each query's `k` nearest candidates.

    It is a closure so that it is pickled by value and executors do not need this package installed.
    """
    chunk_size = 2048

    def to_coo(vectors):
        features = vectors["feature"].combine_chunks()
        weights = vectors["weight"].combine_chunks()
        row_idx = np.repeat(np.arange(len(vectors)), features.value_lengths())
        return row_idx, features.flatten().to_numpy(), weights.flatten().to_numpy()

    def to_dense(entries, num_rows, features):
        row_idx, feature, weight = entries
        mask = np.isin(feature, features)
        matrix = np.zeros((num_rows, len(features)))
        matrix[row_idx[mask], np.searchsorted(features, feature[mask])] = weight[mask]
        return matrix

    def find_nearest(queries, candidates):
        ids = queries["id"].to_numpy()
        peer_ids = candidates["id"].to_numpy()
        left, right = to_coo(queries), to_coo(candidates)
        shared_features = np.intersect1d(left[1], right[1])
        cosines = np.where(ids[:, None] == peer_ids, -np.inf, 0.0)
        for start in range(0, len(shared_features), chunk_size):
            features = shared_features[start : start + chunk_size]
            cosines += (
                to_dense(left, len(ids), features)
                @ to_dense(right, len(peer_ids), features).T
            )
        effective_k = min(k, len(peer_ids))
        col_idx = np.argpartition(-cosines, effective_k - 1, axis=1)[
            :, :effective_k
        ].ravel()
        row_idx = np.repeat(np.arange(len(ids)), effective_k)
        pairs = {
            "id": ids[row_idx],
            "peer_id": peer_ids[col_idx],
            "similarity": cosines[row_idx, col_idx],
        }
        return pa.table(pairs).filter(pairs["id"] != pairs["peer_id"])

    return find_nearest


def _top_k_neighbours(pairs: DataFrame, k: int) -> DataFrame:
    deduplicated = pairs.repartition("id").dropDuplicates(["id", "peer_id"])
    return top_per_group(deduplicated, ["id"], [F.desc("similarity"), "peer_id"], k)


def _sample_recall_thresholds(
    vectors: DataFrame, num_vectors: int, k: int, matcher: Callable
) -> DataFrame:
    """Return the exact k-th neighbour similarity (`bar`) of about RECALL_SAMPLE_SIZE random vectors.

    The sample is sent to the executors one block at a time to limit the payload for long vectors.
    """
    sample = vectors.sample(min(1.0, RECALL_SAMPLE_SIZE / num_vectors), seed=0)
    blocked_sample = stage(_assign_blocks(sample, ["id"], block_room=1.0), "panel")

    def compute_thresholds(block_id: int) -> DataFrame:
        queries = blocked_sample.where(F.col("block") == block_id).toArrow()

        def match_batches(batches):
            for batch in batches:
                yield from matcher(queries, pa.table(batch)).to_batches()

        top_k = top_per_group(
            vectors.mapInArrow(match_batches, _PAIRS_SCHEMA),
            ["id"],
            [F.desc("similarity")],
            k,
        )
        return stage(top_k.groupBy("id").agg(F.min("similarity").alias("bar")), "bars")

    return reduce(
        DataFrame.union,
        map(compute_thresholds, blocked_sample.agg(F.collect_set("block")).first()[0]),
    )
