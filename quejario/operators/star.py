"""Star schema queries that join facts to their dimension attributes."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quejario import model
from quejario.model import Dimension
from quejario.operators.joins import skew_aware_join
from quejario.operators.sizing import is_small, stage_if_large


class StarSchema:
    """A fact table and its four dimensions, each loaded by name on demand.

    Facts with no matching dimension row are kept, with null attributes.
    """

    def __init__(self, table: Callable[[str], DataFrame]) -> None:
        self.table = table

    @property
    def facts(self) -> DataFrame:
        return self.table(model.FACT).select(*model.FACT_COLUMNS)

    def members(self, dimension: Dimension) -> DataFrame:
        return self.table(dimension.name)

    def describe(
        self, facts: DataFrame, attributes: Sequence[str] = model.ATTRIBUTES
    ) -> DataFrame:
        """Join the given dimension `attributes` onto `facts`.

        Large dimensions are joined first, so that rows are shuffled while they are still narrow.
        """
        lookups = self._parts(attributes)
        enriched = facts
        for join_key in sorted(lookups, key=lambda id_col: is_small(lookups[id_col])):
            enriched = skew_aware_join(
                enriched, lookups[join_key], [join_key], keys_from=facts
            )
        return enriched.select(*facts.columns, *attributes)

    def tally(
        self, facts: DataFrame, group_by: Sequence[str], /, **counts: Column
    ) -> DataFrame:
        """Compute additive `counts` of `facts`, grouped by fact columns and dimension attributes.

        Facts are pre-aggregated by foreign key, so only partial counts are joined to the dimensions.
        """
        lookups = self._parts(group_by)
        attributes = [name for name in group_by if name in model.ATTRIBUTES]
        fact_columns = [
            name for name in group_by if name not in attributes and name not in lookups
        ]
        partial_counts = facts.groupBy(*fact_columns, *lookups).agg(
            *[count.alias(name) for name, count in counts.items()]
        )
        if not all(map(is_small, lookups.values())):
            partial_counts = stage_if_large(partial_counts, "counts-by-id")
        enriched = self.describe(partial_counts, attributes)
        return enriched.groupBy(*group_by).agg(
            *[F.sum(name).alias(name) for name in counts]
        )

    def highest_ids(self, dimensions: Sequence[Dimension]) -> dict[Dimension, int]:
        """Return the maximum surrogate key in use for each dimension, or 0 if there is none.

        Facts are included so that an orphaned foreign key is never assigned to a new member.
        """
        tables = [self.facts, *[self.members(dimension) for dimension in dimensions]]
        ids = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)
        max_ids = ids.agg(*[F.max(dimension.id) for dimension in dimensions]).first()
        return {dimension: value or 0 for dimension, value in zip(dimensions, max_ids)}

    def _parts(self, columns: Iterable[str]) -> dict[str, DataFrame]:
        """Select the id and requested attributes of each dimension that has any of `columns`."""
        lookups = {}
        for dimension in model.DIMENSIONS:
            attributes = [name for name in dimension.attributes if name in columns]
            if attributes:
                lookups[dimension.id] = self.members(dimension).select(
                    dimension.id, *attributes
                )
        return lookups
