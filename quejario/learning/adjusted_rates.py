"""Supplier unresolved rates, adjusted for location and shrunk toward the mean for small samples.

The model is outcome = mean + supplier effect + location effect, fitted by ridge regression. Given
the location effects, the supplier effects have a closed form. Eliminating them leaves a linear
system in the location effects alone, which is solved by preconditioned conjugate gradients. Every
vector is a DataFrame, so neither set of effects has to fit on one machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from quejario.functions.complaints import is_decided, is_unresolved
from quejario.operators.grouping import sum_or_zero
from quejario.operators.joins import skew_aware_join
from quejario.operators.sizing import is_small
from quejario.storage.scratch import stage

MAX_ITERATIONS = 1000


def fit_adjusted_rates(
    facts: DataFrame, penalty: float = 10.0, tolerance: float = 1e-5
) -> DataFrame:
    """Fit the model and return each supplier's `decided` count, `raw_rate` and `adjusted_rate`.

    The adjusted rate is the mean plus the supplier's effect, within `tolerance` of the exact fit.
    """
    cells, mean = _aggregate_cells(facts, penalty)
    with _cache_by_supplier(cells) as cached_cells:
        location_effects = _solve_location_effects(
            cached_cells, mean, penalty, tolerance
        )
    decided = F.sum("decided")
    unresolved = F.sum("unresolved")
    residual = unresolved - F.sum(F.col("decided") * (mean + F.col("effect")))
    return (
        skew_aware_join(cells, location_effects, ["ubicacion_id"])
        .groupBy("proveedor_id")
        .agg(
            decided.alias("decided"),
            (unresolved / decided).alias("raw_rate"),
            (mean + residual / (decided + penalty)).alias("adjusted_rate"),
        )
    )


def _aggregate_cells(facts: DataFrame, penalty: float) -> tuple[DataFrame, float]:
    """Return the sufficient statistics (counts per supplier and location) and the mean outcome."""
    observation = Observation()
    cells = (
        facts.where(is_decided())
        .groupBy("proveedor_id", "ubicacion_id")
        .agg(
            F.count("*").alias("decided"),
            F.count_if(is_unresolved()).alias("unresolved"),
        )
        .withColumn(
            "leverage",
            F.col("decided") / (_sum_over_supplier(F.col("decided")) + penalty),
        )
        .observe(
            observation,
            F.try_divide(F.sum("unresolved"), F.sum("decided")).alias("mean"),
        )
    )
    return stage(cells, "rate-cells"), observation.get["mean"] or 0.0


@contextmanager
def _cache_by_supplier(cells: DataFrame) -> Iterator[DataFrame]:
    """Cache large inputs partitioned and sorted by supplier, to avoid a shuffle per iteration."""
    if not is_small(cells):
        cells = (
            cells.repartition("proveedor_id")
            .sortWithinPartitions("proveedor_id")
            .persist()
        )
    try:
        yield cells
    finally:
        cells.unpersist()


def _sum_over_supplier(value: Column) -> Column:
    """Sum `value` over a per-supplier window, which has at most one row per location."""
    return F.sum(value).over(Window.partitionBy("proveedor_id"))


def _remove_supplier_effect(value: Column) -> Column:
    """Return the residual of a cell's `value` after partialling out the supplier effect."""
    return value - F.col("leverage") * _sum_over_supplier(value)


def _solve_location_effects(
    cells: DataFrame, mean: float, penalty: float, tolerance: float
) -> DataFrame:
    """Solve for (ubicacion_id, effect), observing dot products during each iteration's one write."""
    decided = F.col("decided")
    diagonal = F.col("diagonal")
    effect, residual, direction, matvec = map(
        F.col, ("effect", "residual", "direction", "image")
    )
    state = (
        cells.withColumn(
            "residual", _remove_supplier_effect(F.col("unresolved") - mean * decided)
        )
        .groupBy("ubicacion_id")
        .agg(
            F.sum(residual).alias("residual"),
            (F.sum(decided * (1 - F.col("leverage"))) + penalty).alias("diagonal"),
        )
    )
    state = stage(state, "location-effects").withColumns(
        {"effect": F.lit(0.0), "direction": residual / diagonal}
    )
    products = {
        "curvature": direction * matvec,
        "residual": residual * residual / diagonal,
        "mixed": residual * matvec / diagonal,
        "image": matvec * matvec / diagonal,
        "error": F.pow(residual / penalty, 2),
    }

    for _ in range(MAX_ITERATIONS):
        unpenalized_matvec = (
            skew_aware_join(
                cells, state.select("ubicacion_id", direction), ["ubicacion_id"]
            )
            .withColumn("pull", _remove_supplier_effect(decided * direction))
            .groupBy("ubicacion_id")
            .agg(F.sum("pull").alias("pull"))
        )
        observation = Observation()
        state = stage(
            unpenalized_matvec.join(state, "ubicacion_id")
            .withColumn("image", F.col("pull") + penalty * direction)
            .drop("pull")
            .observe(
                observation,
                *[sum_or_zero(value).alias(name) for name, value in products.items()],
            ),
            "location-effects",
        )
        dot_products = observation.get
        # No eigenvalue of the system is below the penalty, so this bounds every effect's error.
        if dot_products["error"] <= tolerance**2:
            return state.select("ubicacion_id", effect)
        alpha = dot_products["residual"] / dot_products["curvature"]
        beta = (
            1
            + (alpha**2 * dot_products["image"] - 2 * alpha * dot_products["mixed"])
            / dot_products["residual"]
        )
        state = state.withColumns(
            {
                "effect": effect + alpha * direction,
                "residual": residual - alpha * matvec,
            }
        ).withColumn("direction", residual / diagonal + beta * direction)
    raise RuntimeError(
        f"the location effects did not settle within {MAX_ITERATIONS} steps"
    )
