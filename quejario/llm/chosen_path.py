"""Candidate generation for the chosen-path similarity join (Christiani, Pagh and Sivertsen, 2018).

Each run starts with all sets in one bucket. A bucket samples 1/threshold token positions on average
and partitions its members by the token at each one, so a pair at the threshold shares one path in
expectation. Recursion stops at small buckets, where sketches are compared pairwise, and at dense
buckets, where splitting would only duplicate the bucket. Runs are added until recall at the
threshold reaches the target, estimated conservatively from each run's maximum depth.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from quejario.llm import arrays
from quejario.llm.tasks import Batches, map_groups
from quejario.operators.joins import skew_aware_join
from quejario.storage.scratch import stage

NUM_TOKENS = 128
SKETCH_TYPE = "roots binary, sketch binary, bits long"

# The first split partitions the whole corpus, so it uses 4-byte tokens. Later splits use 1 byte.
_ROOT_TOKENS = 32
_SPLITS_PER_STEP = 2
_EXPECTED_DEPTH = 5
_DENSE_SHARE_OF_THRESHOLD = 0.6
_SKETCH_FALSE_NEGATIVE_SHARE = 1e-3


def build_sketches(tokens: np.ndarray) -> pa.StructArray:
    """Compress each row of `NUM_TOKENS` tokens into the `roots`, `sketch` and `bits` fields."""
    row_bounds = np.arange(len(tokens) + 1)
    roots = (tokens[:, :_ROOT_TOKENS] >> 32).astype("<u4")
    sketch = tokens.astype(np.uint8)
    columns = [
        arrays.binary_rows(roots.ravel(), row_bounds * _ROOT_TOKENS),
        arrays.binary_rows(sketch.ravel(), row_bounds * NUM_TOKENS),
        np.packbits(sketch[:, -64:] & 1, axis=1).view("<i8").ravel(),
    ]
    return pa.StructArray.from_arrays(columns, ["roots", "sketch", "bits"])


@dataclass(frozen=True)
class ChosenPaths:
    """Candidate search for pairs with a Jaccard similarity of at least `threshold`."""

    threshold: float = 0.8
    recall: float = 0.999
    small_bucket: int = 512

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("threshold must lie in (0, 1] and recall in (0, 1)")

    def candidate_groups(self, items: DataFrame) -> DataFrame:
        """Stage (group, node, n_bytes) for `items` (node, n_bytes, roots, sketch, bits)."""
        depths: list[int] = []
        levels: list[DataFrame] = []
        while extra_runs := self._runs_wanted(depths):
            runs = range(len(depths), len(depths) + extra_runs)
            depths += [1] * extra_runs
            for level, unfinished_runs in self._descend(items, runs):
                levels.append(level)
                for run in unfinished_runs:
                    depths[run] += _SPLITS_PER_STEP
        members = reduce(DataFrame.unionByName, levels)
        small = members.where(F.col("kind") == "small").select(
            "path", "node", "n_bytes", "sketch"
        )
        dense = members.where(F.col("kind") == "dense").select(
            "path", "node", "n_bytes"
        )
        matches = map_groups(
            small, "path", self._brute_force, "group long, node long, n_bytes int"
        )
        return stage(matches.union(dense).distinct(), "candidates")

    def recall_after(self, depths: Sequence[int]) -> float:
        """Return the probability that runs of these depths find a pair exactly at the threshold."""
        match_rate = np.arange(NUM_TOKENS + 1) / NUM_TOKENS
        min_branches, extra_branch_prob = divmod(1 / self.threshold, 1)
        miss_prob = np.ones(NUM_TOKENS + 1)
        for depth in depths:
            survival_prob = np.ones(NUM_TOKENS + 1)
            for _ in range(depth):
                branch_prob = match_rate * survival_prob
                survival_prob = 1 - (1 - branch_prob) ** min_branches * (
                    1 - extra_branch_prob * branch_prob
                )
            miss_prob *= 1 - survival_prob
        return float(
            (self._agreement_odds() * (1 - miss_prob))[self._least_agreement() :].sum()
        )

    def _runs_wanted(self, depths: list[int]) -> int:
        extra_runs = 0
        while (
            self.recall_after(depths + [max([_EXPECTED_DEPTH, *depths])] * extra_runs)
            < self.recall
        ):
            extra_runs += 1
        return extra_runs

    def _agreement_odds(self) -> np.ndarray:
        """Return the binomial PMF of the number of matching tokens for a pair at the threshold."""
        p = self.threshold
        pmf = [
            math.comb(NUM_TOKENS, k) * p**k * (1 - p) ** (NUM_TOKENS - k)
            for k in range(NUM_TOKENS + 1)
        ]
        return np.array(pmf)

    def _least_agreement(self) -> int:
        max_false_negative_rate = (1 - self.recall) * _SKETCH_FALSE_NEGATIVE_SHARE
        return int(
            np.searchsorted(np.cumsum(self._agreement_odds()), max_false_negative_rate)
        )

    def _descend(
        self, items: DataFrame, runs: range
    ) -> Iterator[tuple[DataFrame, list[int]]]:
        """Yield each level's members, tagged with their bucket `kind`, and the unfinished runs."""
        members = self._shared_roots(items, runs)
        while True:
            observation = Observation()
            is_large = F.col("kind") == "large"
            buckets = self._judge_buckets(members).observe(
                observation, F.collect_set(F.when(is_large, F.col("run"))).alias("runs")
            )
            buckets = stage(buckets.drop("run"), "buckets")
            level = skew_aware_join(members, buckets, ["path"]).fillna(
                {"kind": "small"}
            )
            yield level, observation.get["runs"]
            if not observation.get["runs"]:
                return
            members = level.where(is_large).drop("kind")
            for _ in range(_SPLITS_PER_STEP):
                members = self._split(members)
            members = stage(members, "paths")

    def _shared_roots(self, items: DataFrame, runs: range) -> DataFrame:
        """Run the first split, dropping singletons (most sets) before joining in the sketches."""
        roots = []
        for run in runs:
            for position in range(
                int(run / self.threshold), int((run + 1) / self.threshold)
            ):
                token = F.substring("roots", 4 * (position % _ROOT_TOKENS) + 1, 4)
                path = F.xxhash64(F.lit(position), token)
                roots.append(F.struct(F.lit(run).alias("run"), path.alias("path")))
        paths = items.select("node", F.inline(F.array(*roots)))
        shared_paths = (
            paths.groupBy("path").count().where(F.col("count") > 1).select("path")
        )
        members = skew_aware_join(
            paths, stage(shared_paths, "shared-paths"), ["path"], "left_semi"
        )
        sketches = items.select("node", "n_bytes", "sketch", "bits")
        return stage(members.join(sketches, "node"), "paths")

    def _split(self, members: DataFrame) -> DataFrame:
        def hash_path(modulus: int, *seed_cols: str) -> Column:
            return F.pmod(F.xxhash64("path", *seed_cols), F.lit(modulus)).cast("int")

        num_branches = F.floor(1 / self.threshold + hash_path(1024) / 1024)
        token = F.substring("sketch", hash_path(NUM_TOKENS, "branch") + 1, F.lit(1))
        branched = members.withColumn(
            "branch", F.explode(F.sequence(F.lit(1), num_branches))
        )
        return branched.withColumn("path", F.xxhash64("path", "branch", token)).drop(
            "branch"
        )

    def _judge_buckets(self, members: DataFrame) -> DataFrame:
        """Classify the few buckets that exceed `small_bucket` as either dense or large.

        A sketch bit matches between two sets with probability (1 + similarity) / 2, so the mean
        similarity can be estimated from per-bit means without generating any pairs.
        """
        bit_terms = [
            f"pow(2 * sum(getbit(bits, {bit})) / count(*) - 1, 2)" for bit in range(64)
        ]
        similarity = F.expr(" + ".join(bit_terms)) / 64
        is_dense = similarity >= _DENSE_SHARE_OF_THRESHOLD * self.threshold
        kind = F.when(is_dense, "dense").otherwise("large")
        buckets = members.groupBy("path").agg(
            F.count("*").alias("size"), F.min("run").alias("run"), kind.alias("kind")
        )
        return buckets.where(F.col("size") > self.small_bucket).drop("size")

    def _brute_force(self, members: pa.RecordBatch, bounds: np.ndarray) -> Batches:
        """Compare sketches pairwise in each bucket and group matches into connected components."""
        sketch_bytes = b"".join(members["sketch"].to_numpy(zero_copy_only=False))
        sketches = np.frombuffer(sketch_bytes, np.uint8).reshape(-1, NUM_TOKENS)
        bucket_ends = bounds[1:][arrays.row_numbers(bounds)]
        rows = np.arange(len(members))
        labels = np.arange(len(members))
        min_matches = self._least_agreement()
        for offset in range(1, np.diff(bounds).max()):
            rows = rows[rows + offset < bucket_ends[rows]]
            unmerged = rows[labels[rows] != labels[rows + offset]]
            token_matches = (sketches[unmerged] == sketches[unmerged + offset]).view(
                np.uint64
            )
            similar = unmerged[
                np.bitwise_count(token_matches).sum(axis=1) >= min_matches
            ]
            merged = arrays.lowest_reachable(
                len(labels), labels[similar], labels[similar + offset]
            )
            labels = merged[labels]

        # Derive group IDs from their members so groups found by multiple runs can be deduplicated.
        nodes = members["node"].to_numpy()
        group_ids = np.zeros(len(members), np.uint64)
        np.add.at(
            group_ids, labels, arrays.splitmix64(nodes.astype(np.uint64) + np.uint64(1))
        )
        groups = {"group": group_ids.view(np.int64)[labels], "node": nodes}
        candidates = pa.record_batch(groups | {"n_bytes": members["n_bytes"]})
        yield candidates.filter(np.bincount(labels)[labels] > 1)
