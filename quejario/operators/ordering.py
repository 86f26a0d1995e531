"""Running totals, row numbers and lag/lead over groups that are too large for one task.

A plain window sends each partition to a single task, or the whole table if it is unpartitioned.
Here the sorted rows are split into ranges of about equal size. Each range runs its own window, and
a summary of at most two rows per range carries totals and lag/lead values across range boundaries.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quejario.operators.joins import null_safe_join
from quejario.operators.sizing import is_small, rows_per_task
from quejario.storage.scratch import stage

SEARCH_DEPTH = 14
MAX_BOUNDARIES = 2**SEARCH_DEPTH - 1
SAMPLES_PER_BOUNDARY = 16

# Helper columns: a row's range index, and whether its group continues in another range.
_RANGE = "_range"
_BOUNDARY = "_cut"


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by the `within` columns and sorted by the unique key `order_by`."""

    ranged: DataFrame
    order_by: tuple[str, ...]
    within: tuple[str, ...]
    has_cuts: bool

    @classmethod
    def of(
        cls, df: DataFrame, order_by: Sequence[str], within: Sequence[str] = ()
    ) -> OrderedGroups:
        """Split `df` into sorted ranges, choosing the number of ranges from its row count."""
        sort_key = F.struct(*within, *order_by)
        boundaries = F.array().cast(f"array<{df.select(sort_key).dtypes[0][1]}>")
        num_boundaries = 0
        if not is_small(df):
            df = stage(df, "sequences")
            row_count = df.count()
            num_boundaries = min(
                row_count // rows_per_task(df.sparkSession), MAX_BOUNDARIES
            )
            if num_boundaries:
                boundaries = _sample_boundaries(df, sort_key, num_boundaries, row_count)

        def is_in_same_group(boundary: Column) -> Column:
            key_matches = [boundary[name].eqNullSafe(F.col(name)) for name in within]
            return reduce(operator.and_, key_matches, boundary.isNotNull())

        lower = F.get(boundaries, F.col(_RANGE) - 1)
        upper = F.get(boundaries, F.col(_RANGE))
        ranged = df.withColumn(
            _RANGE, _search_boundaries(sort_key, boundaries, num_boundaries)
        ).withColumn(_BOUNDARY, is_in_same_group(lower) | is_in_same_group(upper))
        return cls(ranged, tuple(order_by), tuple(within), has_cuts=num_boundaries > 0)

    @property
    def rows(self) -> DataFrame:
        return self.ranged.drop(_RANGE, _BOUNDARY)

    def where(self, condition: Column) -> OrderedGroups:
        """Filter the rows. Scanning the result again needs no additional shuffle."""
        return replace(self, ranged=self.ranged.where(condition))

    def scan(
        self,
        totals: Mapping[str, Column] | None = None,
        previous: Mapping[str, Column] | None = None,
        following: Mapping[str, Column] | None = None,
    ) -> OrderedGroups:
        """Add running total (`totals`), lag (`previous`) and lead (`following`) columns.

        Totals include the current row. Inputs must never be null; wrap nullable ones in a struct.
        """
        totals, previous, following = totals or {}, previous or {}, following or {}
        range_window = Window.partitionBy(*self.within, _BOUNDARY, _RANGE).orderBy(
            *self.order_by
        )
        running_window = range_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        scanned = self.ranged.withColumns(
            {name: F.sum(value).over(running_window) for name, value in totals.items()}
            | {
                name: F.lag(value).over(range_window)
                for name, value in previous.items()
            }
            | {
                name: F.lead(value).over(range_window)
                for name, value in following.items()
            }
        )
        if self.has_cuts:
            carries = F.broadcast(self._carries(totals, previous, following))
            carry = F.col("_carry")
            scanned = (
                null_safe_join(scanned, carries, [*self.within, _RANGE], "left")
                .withColumns(
                    {
                        name: F.col(name) + F.coalesce(carry[name], F.lit(0))
                        for name in totals
                    }
                    | {
                        name: F.coalesce(name, carry[name])
                        for name in [*previous, *following]
                    }
                )
                .drop("_carry")
            )
        return replace(self, ranged=scanned)

    def _carries(
        self,
        totals: Mapping[str, Column],
        previous: Mapping[str, Column],
        following: Mapping[str, Column],
    ) -> DataFrame:
        """Return carry-over values for groups that span ranges: at most 2 * MAX_BOUNDARIES rows."""
        sort_key = F.struct(*self.order_by)
        range_summaries = (
            self.ranged.where(_BOUNDARY)
            .groupBy(*self.within, _BOUNDARY, _RANGE)
            .agg(
                *[F.sum(value).alias(name) for name, value in totals.items()],
                *[
                    F.max_by(value, sort_key).alias(name)
                    for name, value in previous.items()
                ],
                *[
                    F.min_by(value, sort_key).alias(name)
                    for name, value in following.items()
                ],
            )
        )
        group_window = Window.partitionBy(*self.within, _BOUNDARY).orderBy(_RANGE)
        preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
        carry = F.struct(
            *[F.sum(name).over(preceding_window).alias(name) for name in totals],
            *[F.lag(name).over(group_window).alias(name) for name in previous],
            *[F.lead(name).over(group_window).alias(name) for name in following],
        )
        return range_summaries.select(*self.within, _RANGE, carry.alias("_carry"))


def number_rows(
    df: DataFrame, order_by: Sequence[str], output_col: str, offset: int = 0
) -> DataFrame:
    """Add consecutive bigint row numbers from `offset + 1`, ordered by the unique key `order_by`."""
    numbered = OrderedGroups.of(df, order_by).scan(totals={output_col: F.lit(1)}).rows
    return numbered.withColumn(output_col, F.col(output_col) + offset)


def _sample_boundaries(
    df: DataFrame, sort_key: Column, num_boundaries: int, row_count: int
) -> Column:
    """Return a constant, sorted array of up to `num_boundaries` roughly evenly spaced keys."""
    fraction = min(1.0, (num_boundaries + 1) * SAMPLES_PER_BOUNDARY / row_count)
    stride = max(1, int(fraction * row_count) // (num_boundaries + 1))
    sampled_keys = F.sort_array(F.collect_list(sort_key))
    spaced_keys = F.filter(sampled_keys, lambda _, index: (index + 1) % stride == 0)
    boundaries = df.sample(fraction, seed=0).agg(
        F.slice(spaced_keys, 1, num_boundaries).alias("cuts")
    )
    # One JSON literal is far cheaper to put into a plan than thousands of struct literals.
    json_options = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
    boundaries_json = boundaries.select(F.to_json("cuts", json_options)).first()[0]
    return F.sort_array(
        F.from_json(
            F.lit(boundaries_json), boundaries.schema["cuts"].dataType, json_options
        )
    )


def _search_boundaries(
    sort_key: Column, boundaries: Column, max_boundaries: int
) -> Column:
    """Count the `boundaries` less than or equal to `sort_key`, using binary search."""
    steps = [2**power for power in reversed(range(max(max_boundaries.bit_length(), 1)))]
    return F.aggregate(
        F.lit(steps),
        F.lit(0),
        lambda acc, step: F.when(
            F.get(boundaries, acc + step - 1) <= sort_key, acc + step
        ).otherwise(acc),
    )
