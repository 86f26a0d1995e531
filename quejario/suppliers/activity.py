"""Per-supplier complaint metrics over time.

The data is skewed: one supplier can account for a third of all facts. Facts are therefore
pre-aggregated before any window function runs, leaving at most one row per supplier and day or month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quejario import model
from quejario.functions.complaints import filing_day, is_resolved, is_unresolved
from quejario.functions.dates import month_number, month_start
from quejario.functions.text import has_text
from quejario.operators.grouping import weighted_mode
from quejario.operators.joins import skew_aware_join
from quejario.operators.ordering import OrderedGroups
from quejario.operators.star import StarSchema


def build_scorecards(star: StarSchema) -> DataFrame:
    """Summarize each supplier's complaints, outcomes, state count, top reason and filing range."""

    def count_by(attribute: str) -> DataFrame:
        counts = star.tally(star.facts, ["proveedor_id", attribute], facts=F.count("*"))
        return counts.where(has_text(attribute))

    outcomes = star.facts.groupBy("proveedor_id").agg(
        F.count("*").alias("complaints"),
        F.count_if(is_resolved()).alias("resolved"),
        F.count_if(is_unresolved()).alias("unresolved"),
        F.min(filing_day()).alias("first_filed"),
        F.max(filing_day()).alias("last_filed"),
    )
    state_counts = (
        count_by("estado").groupBy("proveedor_id").agg(F.count("*").alias("states"))
    )
    top_reasons = (
        count_by("motivo_reclamacion")
        .groupBy("proveedor_id")
        .agg(weighted_mode("motivo_reclamacion", "facts").alias("top_reason"))
    )
    decided_count = F.col("resolved") + F.col("unresolved")
    return (
        star.members(model.SUPPLIER)
        .join(outcomes, "proveedor_id", "left")
        .join(state_counts, "proveedor_id", "left")
        .join(top_reasons, "proveedor_id", "left")
        .fillna(0, ["complaints", "resolved", "unresolved", "states"])
        .select(
            *model.SUPPLIER.columns,
            "complaints",
            "resolved",
            "unresolved",
            F.try_divide("resolved", decided_count).alias("resolved_rate"),
            "states",
            "top_reason",
            "first_filed",
            "last_filed",
        )
    )


def pareto_analysis(facts: DataFrame) -> DataFrame:
    """Rank suppliers by descending complaint count, with their cumulative share of all facts.

    Tier A covers the first 80% of the facts, tier B the next 15% and tier C the rest.
    """
    counts = facts.groupBy("proveedor_id").agg(F.count("*").alias("complaints"))
    ranked = OrderedGroups.of(
        counts.withColumn("falling", -F.col("complaints")), ["falling", "proveedor_id"]
    ).scan(totals={"place": F.lit(1), "cumulative": F.col("complaints")})
    total = F.col("overall")
    prior_sum = F.col("cumulative") - F.col("complaints")
    tier = (
        F.when(100 * prior_sum < 80 * total, "A")
        .when(100 * prior_sum < 95 * total, "B")
        .otherwise("C")
    )
    return ranked.rows.withColumn("overall", facts.agg(F.count("*")).scalar()).select(
        "proveedor_id",
        "complaints",
        "place",
        "cumulative",
        (F.col("cumulative") / total).alias("cumulative_share"),
        tier.alias("tier"),
    )


def detect_spikes(
    facts: DataFrame, min_complaints: int = 5, factor: int = 4
) -> DataFrame:
    """Find supplier-days reaching `min_complaints` and over `factor` times the prior 28-day mean."""
    complaints = F.col("complaints")
    trailing_total = F.col("previous_28")
    return (
        _daily_counts(facts)
        .select(
            "proveedor_id",
            "day",
            complaints,
            _trailing_sum("complaints", 28).alias("previous_28"),
        )
        .where(
            (complaints >= min_complaints) & (28 * complaints > factor * trailing_total)
        )
        .withColumn("ratio", F.try_divide(28 * complaints, trailing_total))
    )


def find_unresolved_streaks(facts: DataFrame, min_months: int = 3) -> DataFrame:
    """Find each supplier's runs of at least `min_months` consecutive months with unresolved cases."""
    filed_at = F.col("fecha_ingreso")
    monthly_counts = (
        facts.where(is_unresolved() & filed_at.isNotNull())
        .groupBy("proveedor_id", month_start(filed_at).alias("month"))
        .count()
    )
    # Gaps and islands: month number minus row number is constant within a streak.
    row_num = F.row_number().over(Window.partitionBy("proveedor_id").orderBy("month"))
    return (
        monthly_counts.withColumn("run", month_number(F.col("month")) - row_num)
        .groupBy("proveedor_id", "run")
        .agg(
            F.min("month").alias("first_month"),
            F.max("month").alias("last_month"),
            F.count("*").cast("int").alias("months"),
            F.sum("count").alias("unresolved"),
        )
        .where(F.col("months") >= min_months)
        .drop("run")
    )


def with_supplier_history(facts: DataFrame) -> DataFrame:
    """Join each fact to its supplier's history as of the previous day. Undated facts get nulls."""
    previous_filing_day = F.lag("day").over(_supplier_day_window())
    history = _daily_counts(facts).select(
        "proveedor_id",
        "day",
        _trailing_sum("complaints").alias("earlier_total"),
        _trailing_sum("unresolved").alias("earlier_unresolved"),
        _trailing_sum("complaints", 90).alias("earlier_90d"),
        F.datediff("day", previous_filing_day).alias("days_since_last"),
    )
    filings = facts.select(
        "_id", "expediente", "fecha_ingreso", "proveedor_id", filing_day().alias("day")
    )
    return skew_aware_join(filings, history, ["proveedor_id", "day"]).drop("day")


def _daily_counts(facts: DataFrame) -> DataFrame:
    return (
        facts.where(F.col("fecha_ingreso").isNotNull())
        .groupBy("proveedor_id", filing_day().alias("day"))
        .agg(
            F.count("*").alias("complaints"),
            F.count_if(is_unresolved()).alias("unresolved"),
        )
        .withColumn("day_number", F.unix_date("day"))
    )


def _supplier_day_window() -> WindowSpec:
    return Window.partitionBy("proveedor_id").orderBy("day_number")


def _trailing_sum(count_col: str, days: int | None = None) -> Column:
    """Sum `count_col` per supplier over the prior `days` (default all), excluding the current day."""
    window = _supplier_day_window().rangeBetween(
        -days if days else Window.unboundedPreceding, -1
    )
    return F.coalesce(F.sum(count_col).over(window), F.lit(0))
