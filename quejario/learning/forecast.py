"""Forecast one year of monthly complaints per sector as level x growth x seasonality.

A few years of data give noisy per-sector estimates of seasonality and growth. Both are therefore
shrunk towards the pooled estimates for all sectors, with stronger shrinkage for smaller sectors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quejario.functions.complaints import filing_year
from quejario.operators.grouping import sum_or_zero
from quejario.operators.star import StarSchema

# Prior strength: the complaint count at which sector and pooled estimates have equal weight.
SEASON_PRIOR = 3000
GROWTH_PRIOR = 3000

# Weight of each year relative to the following year when estimating the level.
YEARLY_DECAY = 0.6


def forecast_year(star: StarSchema, first_year: int, year: int) -> DataFrame:
    """Return the monthly `forecast` for `year`, with the `actual` and `year_ago` counts.

    Trains on the full years from `first_year` through `year - 1`; later facts never affect the
    forecast. Returns twelve rows for every sector with a fact in the training period.
    """
    lags = range(1, year - first_year + 1)
    if not lags:
        raise ValueError(
            f"there is no year from {first_year} to learn from before {year}"
        )
    sector_window = Window.partitionBy("sector")

    def sum_lagged_counts(selected_lags: range, decay: float = 1) -> Column:
        return sum(
            (F.col(f"back_{lag}") * decay**lag for lag in selected_lags), F.lit(0)
        )

    sector_months = (
        _lagged_monthly_counts(star, year, lags)
        .withColumn("in_month", sum_lagged_counts(lags))
        .withColumns(
            {
                "in_sector": F.sum("in_month").over(sector_window),
                "later": F.sum(sum_lagged_counts(lags[:-1])).over(sector_window),
                "earlier": F.sum(sum_lagged_counts(lags[1:])).over(sector_window),
                "recent": F.sum(sum_lagged_counts(lags, YEARLY_DECAY)).over(
                    sector_window
                ),
            }
        )
        .where(F.col("in_sector") > 0)
    )
    pooled_estimates = sector_months.groupBy("month").agg(
        (F.sum("in_month") / F.sum("in_sector")).alias("common_season"),
        F.coalesce(F.try_divide(F.sum("later"), F.sum("earlier")), F.lit(1)).alias(
            "common_growth"
        ),
    )

    seasonality = _smoothed_ratio(
        "in_month", "in_sector", "common_season", SEASON_PRIOR
    )
    growth = _smoothed_ratio("later", "earlier", "common_growth", GROWTH_PRIOR)
    # Assuming constant growth, `recent` equals the forecast year's total times this factor.
    discount = sum(
        F.pow(F.try_divide(F.lit(YEARLY_DECAY), growth), lag) for lag in lags
    )
    return sector_months.join(F.broadcast(pooled_estimates), "month").select(
        "sector",
        F.make_date(F.lit(year), "month", F.lit(1)).alias("month_start"),
        F.col("back_0").alias("actual"),
        F.col("back_1").alias("year_ago"),
        F.coalesce(F.col("recent") / discount * seasonality, F.lit(0.0)).alias(
            "forecast"
        ),
    )


def _lagged_monthly_counts(star: StarSchema, year: int, lags: range) -> DataFrame:
    """Return twelve rows per sector; `back_<n>` is the month's count n years before `year`."""
    facts = star.facts.withColumns(
        {"age": year - filing_year(), "month": F.month("fecha_ingreso")}
    )
    counts = star.tally(
        facts.where(F.col("age").between(0, lags[-1])),
        ["sector", "age", "month"],
        n=F.count("*"),
    )
    month_spine = counts.select(
        "sector", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month")
    )
    return (
        counts.unionByName(month_spine, allowMissingColumns=True)
        .groupBy("sector", "month")
        .agg(
            *[
                sum_or_zero("n", F.col("age") == lag).alias(f"back_{lag}")
                for lag in (0, *lags)
            ]
        )
    )


def _smoothed_ratio(
    numerator: str, denominator: str, prior_mean: str, prior_weight: int
) -> Column:
    return (F.col(numerator) + prior_weight * F.col(prior_mean)) / (
        F.col(denominator) + prior_weight
    )
