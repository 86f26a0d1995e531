from __future__ import annotations

import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from quejario.operators.components import connected_components
from quejario.operators.edit_distance import find_near_pairs
from quejario.operators.joins import skew_aware_join
from quejario.operators.neighbours import nearest_neighbours
from quejario.operators.ordering import OrderedGroups, number_rows
from quejario.operators.sampling import stratified_sample
from quejario.session import settings
from tests.builders import make_df
from tests.comparing import assert_same_rows, to_tuples


def largest_task_share(df) -> float:
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        sizes = Counter(
            partition for (partition,) in to_tuples(df.select(F.spark_partition_id()))
        )
    return max(sizes.values()) / sum(sizes.values())


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_skew_aware_join_is_null_safe_and_preserves_duplicates(spark, any_scale, how):
    keys = (
        [("hot", None)] * 200
        + [(None, None)] * 90
        + [("lost", "x")] * 90
        + [("", None)]
    )
    lookup = {("hot", None): 1, (None, "hot"): 2, (None, None): 3, ("", None): 4}
    joined_df = skew_aware_join(
        make_df(spark, "a string, b string", keys),
        make_df(
            spark,
            "a string, b string, id int",
            [(*key, id_) for key, id_ in lookup.items()],
        ),
        ["a", "b"],
        how,
    )
    expected = {
        "left": [(*key, lookup.get(key)) for key in keys],
        "inner": [(*key, lookup[key]) for key in keys if key in lookup],
        "left_semi": [key for key in keys if key in lookup],
        "left_anti": [key for key in keys if key not in lookup],
    }
    assert_same_rows(joined_df, expected[how])


def test_skew_aware_join_spreads_identical_hot_key_rows_across_partitions(
    spark, large_scale
):
    skewed_df = spark.range(4000, numPartitions=32).select(
        (F.col("id") < 0).cast("int").alias("key")
    )
    lookup_df = spark.range(5).select(
        F.col("id").alias("key"), F.lit("x").alias("value")
    )
    joined_df = skew_aware_join(skewed_df, lookup_df, ["key"], "inner")
    assert joined_df.count() == 4000
    assert largest_task_share(joined_df) < 0.4


def test_salted_join_and_row_numbers_are_stable_after_shuffle_output_loss(
    spark, large_scale
):
    df = spark.range(3000, numPartitions=9).withColumn(
        "key", F.least("id", F.lit(2000))
    )
    joined_df = skew_aware_join(
        number_rows(df, ["id"], "n"), spark.range(2001).toDF("key"), ["key"], "inner"
    )
    expected = [(min(row_id, 2000), row_id, row_id + 1) for row_id in range(3000)]
    reused_plan_df = joined_df.select("key", "id", "n")
    assert sorted(reused_plan_df.collect()) == expected
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert sorted(reused_plan_df.collect()) == expected


def test_row_numbers_are_consecutive_for_unevenly_distributed_keys(spark, any_scale):
    keys = [*range(300), *(2**power for power in range(9, 63)), -(2**63)]
    numbered_df = number_rows(
        make_df(spark, "key bigint", [(key,) for key in keys]), ["key"], "n", 10
    )
    assert_same_rows(numbered_df, [(key, n) for n, key in enumerate(sorted(keys), 11)])


def test_scan_computes_running_totals_lag_and_lead_across_range_boundaries(
    spark, any_scale
):
    rng = random.Random(2)
    keys = [
        rng.choice(["hot", "hot", None, f"k{rng.randrange(40)}"]) for _ in range(600)
    ]
    rows = [(key, t, t % 7) for t, key in enumerate(keys)]
    scanned = OrderedGroups.of(
        make_df(spark, "key string, t int, v int", rows), ["t"], ["key"]
    ).scan(
        totals={"sum": F.col("v")},
        previous={"lag": F.col("t")},
        following={"lead": F.col("t")},
    )
    expected = []
    for key in {row[0] for row in rows}:
        group_rows = [row for row in rows if row[0] == key]
        times = [None, *(t for _, t, _ in group_rows), None]
        sums = itertools.accumulate(v for _, _, v in group_rows)
        expected += [
            (*row, *window_values)
            for row, *window_values in zip(group_rows, sums, times, times[2:])
        ]
    assert_same_rows(scanned.rows, expected)


def test_row_numbering_is_distributed_across_partitions(spark, large_scale):
    numbered_df = number_rows(spark.range(4000), ["id"], "n").where(
        F.col("n") == F.col("id") + 1
    )
    assert numbered_df.count() == 4000
    assert largest_task_share(numbered_df) < 0.3


def test_connected_components_of_chain_star_and_ring_graphs(spark):
    nodes = random.Random(3).sample(range(10**6), 700)
    chain = nodes[:500]
    star = nodes[500:650]
    ring = nodes[650:]
    edges = [
        *itertools.pairwise(chain),
        *[(star[0], leaf) for leaf in star] * 2,
        *itertools.pairwise([*ring, ring[0]]),
    ]
    components = defaultdict(list)
    for node, component in to_tuples(
        connected_components(make_df(spark, "a bigint, b bigint", edges))
    ):
        components[component].append(node)
    assert sorted(map(sorted, components.values())) == sorted(
        map(sorted, (chain, star, ring))
    )


def edit_distance(a: str, b: str) -> int:
    prev_row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
        prev_row = row
    return prev_row[-1]


@pytest.mark.parametrize(("max_distance", "block_anchors"), [(2, 2), (2, 64), (1, 3)])
def test_near_pairs_match_brute_force_regardless_of_block_splits(
    spark, max_distance, block_anchors
):
    rng = random.Random(4)
    names = {"A", "AB", "BAC", "GRUPO ABAB SA DE CV", "AAAAAAAAAAAA"}
    while len(names) < 250:
        name = rng.choice(sorted(names))
        pos = rng.randrange(len(name) + 1)
        names.add(
            name[:pos]
            + rng.choice(["", "A", "B", " "])
            + name[pos + rng.randrange(2) :]
        )
    rows = list(enumerate(sorted(names)))
    expected = [
        (a, b, distance, id_a, id_b)
        for (id_a, a), (id_b, b) in itertools.combinations(rows, 2)
        if (distance := edit_distance(a, b)) <= max_distance
    ]
    pairs_df = find_near_pairs(
        make_df(spark, "id bigint, name string", rows), max_distance, block_anchors
    )
    assert_same_rows(pairs_df, expected)


def test_stratified_sample_has_exact_sizes_and_ignores_input_order(spark, any_scale):
    sizes = {"big": 5001, "even": 200, "one": 1, "": 99, None: 101}
    rows = list(
        enumerate(stratum for stratum, size in sizes.items() for _ in range(size))
    )
    sample, reversed_input_sample = (
        to_tuples(
            stratified_sample(
                make_df(spark, "key bigint, s string", data), ["s"], "key", 100
            )
        )
        for data in (rows, rows[::-1])
    )
    assert_same_rows(sample, reversed_input_sample)
    assert len(set(sample)) == len(sample) and {row[:2] for row in sample} <= set(rows)
    assert Counter(row[1] for row in sample) == {
        s: math.ceil(n / 100) for s, n in sizes.items()
    }
    assert all(stratum_rows == sizes[s] for _, s, stratum_rows, _ in sample)
    assert sum(weight for *_, weight in sample) == pytest.approx(len(rows))


def test_stratified_sample_is_uniform_within_strata(spark):
    df = spark.range(200_000).withColumn("s", F.col("id") % 2)
    decile_counts = Counter(
        key // 20_000 for key, *_ in to_tuples(stratified_sample(df, ["s"], "id", 100))
    )
    assert len(decile_counts) == 10 and all(
        150 < count < 250 for count in decile_counts.values()
    )


def test_nearest_neighbours_have_high_recall_across_many_blocks(spark, large_scale):
    rng = np.random.default_rng(5)
    counts = rng.multinomial(
        25, rng.dirichlet([0.15] * 30, 12)[rng.integers(12, size=600)]
    )
    counts[:200] = counts[0]
    entries = [(int(i), int(j), float(counts[i, j])) for i, j in zip(*counts.nonzero())]
    features_df = make_df(spark, "id bigint, feature bigint, weight double", entries)
    result = to_tuples(nearest_neighbours(features_df, k=5, block_size=50))

    unit_vectors = counts / np.linalg.norm(counts, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T - 2 * np.eye(600)
    kth_cosine = np.sort(cosines)[:, -5]
    assert sorted(row[:2] for row in result) == list(
        itertools.product(range(600), range(1, 6))
    )
    assert len({(id_, peer) for id_, _, peer, _ in result}) == len(result)
    assert all(
        abs(cosine - cosines[id_, peer]) < 1e-9 for id_, _, peer, cosine in result
    )
    assert (
        np.mean([cosine >= kth_cosine[id_] - 0.01 for id_, _, _, cosine in result])
        >= 0.93
    )


def test_fewer_than_k_vectors_returns_all_neighbours_including_orthogonal(spark):
    entries = [(1, 10, 3.0), (1, 11, 4.0), (2, 10, 1.0), (3, 12, 1.0)]
    result_df = nearest_neighbours(
        make_df(spark, "id bigint, feature bigint, weight double", entries), 5
    )
    expected = [(1, 1, 2, 0.6), (1, 2, 3, 0.0), (2, 1, 1, 0.6), (2, 2, 3, 0.0)]
    assert_same_rows(result_df, [*expected, (3, 1, 1, 0.0), (3, 2, 2, 0.0)])
