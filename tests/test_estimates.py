"""Compare sketch- and sample-based estimates with exact results."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quejario import model
from quejario.operators.star import StarSchema
from quejario.registry import QUERIES
from quejario.reports import estimates
from quejario.sources.tables import read_star
from tests.comparing import assert_same_rows, fetch_sql_rows, to_tuples


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_distinct_estimates_are_within_tolerance_at_every_rollup_level(spark, data_dir):
    expected = fetch_sql_rows(
        """
        SELECT ['state_year', 'state', '', 'all'][grouping(estado, filing_year) + 1],
               estado, filing_year,
               count(*), count(DISTINCT proveedor_id), count(DISTINCT stripped(expediente))
        FROM described_facts GROUP BY ROLLUP (estado, filing_year)
        """,
        data_dir,
    )
    actual = to_tuples(QUERIES["approx_distinct_suppliers"](spark, data_dir))
    assert_same_rows([row[:4] for row in actual], [row[:4] for row in expected])
    exact_counts = {row[:3]: row[4:] for row in expected}
    assert all(
        row[4:] == pytest.approx(exact_counts[row[:3]], rel=0.05) for row in actual
    )


def test_saturated_sketches_ignore_duplicates_and_row_order(spark, awkward_dir):
    base_star = read_star(spark, awkward_dir)
    facts_df = base_star.facts.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.lit(300)))
    )
    facts_df = facts_df.withColumn(
        "expediente", F.concat("expediente", F.lit("/"), "copy")
    )

    def estimate_counts(df):
        star = StarSchema(
            lambda name: df if name == model.FACT else base_star.table(name)
        )
        return estimates.estimate_distinct_counts(
            estimates.build_distinct_sketches(star)
        ).drop("complaints")

    baseline = to_tuples(estimate_counts(facts_df))
    assert_same_rows(
        estimate_counts(facts_df.union(facts_df.sample(0.5, seed=1)).repartition(7)),
        baseline,
    )
    exact_count = facts_df.select(F.trim("expediente")).distinct().count()
    assert exact_count > 50_000 and max(row[-1] for row in baseline) == pytest.approx(
        exact_count, rel=0.04
    )


def assert_valid_heavy_hitters(actual: list[tuple], counts: dict[str, int]) -> None:
    row_count = sum(counts.values())
    assert {name for name in counts if counts[name] >= 0.005 * row_count} <= {
        row[0] for row in actual
    }
    for name, estimate, total_rows in actual:
        assert total_rows == row_count and counts[name] >= 0.004 * row_count
        assert abs(estimate - counts[name]) <= 0.001 * row_count


def test_finds_heavy_hitters_when_long_tail_exceeds_sketch_capacity(spark):
    id_col = F.col("id")
    name_col = (
        F.when(id_col % 200 == 0, "just heavy")
        .when(id_col % 251 == 1, "just light")
        .when(id_col % 3 == 0, "hot")
        .otherwise(id_col.cast("string"))
    )
    df = spark.range(400_000, numPartitions=5).select(name_col.alias("name"))
    actual = to_tuples(estimates.find_heavy_hitters(df, "name"))
    assert {row[0] for row in actual} == {"hot", "just heavy"}
    assert_valid_heavy_hitters(actual, Counter(name for (name,) in to_tuples(df)))


def test_delay_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    delay_expr = "(epoch_us(received_at) - epoch_us(changed_at)) / 1e6"
    delays_by_state = dict(
        fetch_sql_rows(
            f"SELECT estado, list({delay_expr}) FROM feed_changes GROUP BY 1", data_dir
        )
    )
    actual = to_tuples(QUERIES["approx_feed_delay_quantiles"](spark, data_dir))
    assert len(actual) == len(delays_by_state)
    for state, count, *quantiles, max_delay in actual:
        delays = sorted(delays_by_state[state])
        assert (count, max_delay) == (len(delays), delays[-1])
        tolerance = 0.005 * count + 1
        for q, value in zip((0.5, 0.95, 0.99), quantiles):
            min_rank = bisect_left(delays, value) + 1
            max_rank = bisect_right(delays, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= q * count <= max_rank + tolerance
            )
