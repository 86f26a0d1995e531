"""Reports by state (estado) and handling office. Null and '' each form their own group."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quejario.functions.complaints import (
    filing_day,
    filing_year,
    is_decided,
    is_open,
    is_resolved,
    is_unresolved,
)
from quejario.functions.text import has_text
from quejario.operators.grouping import top_per_group, sum_or_zero
from quejario.operators.joins import null_safe_join
from quejario.operators.star import StarSchema


def dashboard_cube(star: StarSchema) -> DataFrame:
    """Build a cube of totals over state, sector and filing year.

    `level` is the grouping ID (4, 2 and 1 for the respective rolled-up columns), which distinguishes
    subtotals from actual nulls. Facts are pre-aggregated by supplier before the 8x row expansion.
    """
    cube_cols = ["estado", "sector", "filing_year"]
    supplier_counts = star.tally(
        star.facts.withColumn("filing_year", filing_year()),
        [*cube_cols, "proveedor_id"],
        complaints=F.count("*"),
        unresolved=F.count_if(is_unresolved()),
    )
    cube = supplier_counts.cube(*cube_cols).agg(
        F.grouping_id().cast("int").alias("level"),
        F.sum("complaints").alias("complaints"),
        F.sum("unresolved").alias("unresolved"),
        F.count_distinct("proveedor_id").alias("suppliers"),
    )
    return cube.select("level", *cube_cols, "complaints", "unresolved", "suppliers")


def outcomes_by_office(star: StarSchema) -> DataFrame:
    """Count each office's outcomes and compute the `expected` unresolved count for its giro mix.

    A `ratio` above 1 means the office leaves more complaints unresolved than the overall per-giro
    rates predict.
    """
    outcome_aggs = {
        "still_open": F.count_if(is_open()),
        "resolved": F.count_if(is_resolved()),
        "unresolved": F.count_if(is_unresolved()),
        "other": F.count("*") - F.count_if(is_open() | is_decided()),
    }
    giro_window = Window.partitionBy("giro")
    decided = F.col("resolved") + F.col("unresolved")
    giro_rate = F.try_divide(
        F.sum("unresolved").over(giro_window), F.sum(decided).over(giro_window)
    )
    return (
        star.tally(star.facts, ["area_responsable", "giro"], **outcome_aggs)
        .withColumn("expected", decided * giro_rate)
        .groupBy("area_responsable")
        .agg(*[sum_or_zero(name).alias(name) for name in [*outcome_aggs, "expected"]])
        .withColumn("ratio", F.try_divide("unresolved", "expected"))
    )


def aging_by_office(star: StarSchema, as_of: date) -> DataFrame:
    """Count each office's open complaints by age `band`, in days from filing to `as_of`."""
    age = F.col("age")
    age_band = (
        F.when(age.isNull(), "undated")
        .when(age < 0, "future")
        .when(age <= 30, "0-30")
        .when(age <= 90, "31-90")
        .when(age <= 365, "91-365")
        .otherwise("366+")
    )
    open_df = star.facts.where(is_open()).withColumn(
        "age", F.datediff(F.lit(as_of), filing_day())
    )
    office_window = Window.partitionBy("area_responsable")
    return (
        star.tally(open_df, ["area_responsable", "age"], complaints=F.count("*"))
        .groupBy("area_responsable", age_band.alias("band"))
        .agg(F.sum("complaints").alias("complaints"), F.max(age).alias("oldest_days"))
        .withColumn(
            "share", F.col("complaints") / F.sum("complaints").over(office_window)
        )
    )


def top_companies(star: StarSchema, k: int = 5) -> DataFrame:
    """Return each state's top `k` legal names by unresolved complaints, with their `share`."""
    counts = star.tally(
        star.facts.where(is_unresolved()),
        ["estado", "razon_social"],
        unresolved=F.count("*"),
    ).where(has_text("razon_social"))
    state_totals = counts.groupBy("estado").agg(F.sum("unresolved").alias("of_state"))
    top_df = top_per_group(
        counts, ["estado"], [F.desc("unresolved"), "razon_social"], k
    )
    return null_safe_join(top_df, state_totals, ["estado"], "inner").select(
        "estado",
        "place",
        "razon_social",
        "unresolved",
        (F.col("unresolved") / F.col("of_state")).alias("share"),
    )
