"""Reports by line of business (giro) and sector. Null and '' each form their own group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quejario import model
from quejario.functions.complaints import (
    filing_year,
    has_status,
    is_decided,
    is_unresolved,
)
from quejario.functions.dates import month_number, month_start
from quejario.functions.numbers import wilson_lower_bound
from quejario.functions.text import has_text
from quejario.operators.grouping import top_per_group
from quejario.operators.joins import null_safe_join
from quejario.operators.star import StarSchema
from quejario.storage.scratch import stage

# The warehouse's main report, as a SQL query on the registered tables.
TOP_UNRESOLVED_SQL = """
WITH per_category AS (
    SELECT categoria_id, count(*) AS unresolved
    FROM fact_quejas
    WHERE estado_procesal = 'No Conciliada'
    GROUP BY categoria_id
)
SELECT giro, sum(unresolved) AS total_quejas
FROM per_category JOIN dim_categoria USING (categoria_id)
GROUP BY giro
ORDER BY total_quejas DESC, giro NULLS LAST
LIMIT 10
"""


def top_values(
    star: StarSchema,
    attribute: str = "giro",
    status: str = model.UNRESOLVED,
    k: int = 10,
) -> DataFrame:
    """Return the top `k` values of `attribute` by number of facts with the given status.

    Facts with no matching dimension row are excluded, as in the inner join of `TOP_UNRESOLVED_SQL`.
    """
    dimension = model.get_dimension(attribute)
    member_counts = star.facts.where(has_status(status)).groupBy(dimension.id).count()
    joined_df = member_counts.join(star.members(dimension), dimension.id)
    totals = joined_df.groupBy(attribute).agg(F.sum("count").alias("total_quejas"))
    return rank_top_k(totals, attribute, k)


def rank_top_k(totals: DataFrame, attribute: str, k: int) -> DataFrame:
    """Return the top `k` rows by `total_quejas`; ties sort by `attribute` ascending, nulls last."""
    return totals.orderBy(F.desc("total_quejas"), F.asc_nulls_last(attribute)).limit(k)


def unresolved_rates(star: StarSchema) -> DataFrame:
    """Compute the unresolved rate among decided complaints for each giro.

    Rank by `rate_low`, the Wilson lower bound: unlike the raw rate, small samples do not inflate it.
    """
    counts = star.tally(
        star.facts,
        ["giro"],
        complaints=F.count("*"),
        decided=F.count_if(is_decided()),
        unresolved=F.count_if(is_unresolved()),
    )
    return counts.withColumns(
        {
            "rate": F.try_divide("unresolved", "decided"),
            "rate_low": wilson_lower_bound(F.col("unresolved"), F.col("decided")),
        }
    )


def monthly_counts(star: StarSchema) -> DataFrame:
    """Count `complaints` per `sector` and `month_start`, excluding those with no filing date."""
    filing_date = F.col("fecha_ingreso")
    dated_df = star.facts.where(filing_date.isNotNull()).withColumn(
        "month_start", month_start(filing_date)
    )
    return star.tally(dated_df, ["sector", "month_start"], complaints=F.count("*"))


def monthly_trend(star: StarSchema) -> DataFrame:
    """Compare each sector's monthly complaint counts with prior periods.

    Window frames range over calendar months, so missing months count as 0.
    """
    month_window = Window.partitionBy("sector").orderBy(
        month_number(F.col("month_start"))
    )
    ytd_window = Window.partitionBy("sector", F.year("month_start")).orderBy(
        "month_start"
    )

    def sum_over_months(start: int, end: int) -> Column:
        return F.coalesce(
            F.sum("complaints").over(month_window.rangeBetween(start, end)), F.lit(0)
        )

    year_ago = sum_over_months(-12, -12)
    return monthly_counts(star).withColumns(
        {
            "previous_month": sum_over_months(-1, -1),
            "year_ago": year_ago,
            "yoy_growth": F.try_divide(F.col("complaints") - year_ago, year_ago),
            "moving_avg": sum_over_months(-2, 0) / 3,
            "year_to_date": F.sum("complaints").over(ytd_window),
        }
    )


def top_reasons(star: StarSchema, k: int = 3) -> DataFrame:
    """Return the `k` most frequent complaint reasons for each giro.

    A `lift` above 1 means the reason is overrepresented in that giro.
    """
    reason_col = "motivo_reclamacion"
    counts = star.tally(star.facts, ["giro", reason_col], complaints=F.count("*"))
    pair_counts = stage(counts.where(has_text(reason_col)), "giro-reasons")
    giro_totals = pair_counts.groupBy("giro").agg(F.sum("complaints").alias("of_giro"))
    reason_totals = pair_counts.groupBy(reason_col).agg(
        F.sum("complaints").alias("of_reason")
    )
    grand_total = pair_counts.agg(F.sum("complaints")).scalar()

    top_df = top_per_group(pair_counts, ["giro"], [F.desc("complaints"), reason_col], k)
    share = F.col("complaints") / F.col("of_giro")
    return null_safe_join(
        top_df.join(reason_totals, reason_col), giro_totals, ["giro"], "inner"
    ).select(
        "giro",
        "place",
        reason_col,
        "complaints",
        share.alias("share"),
        (share / (F.col("of_reason") / grand_total)).alias("lift"),
    )


def concentration(star: StarSchema) -> DataFrame:
    """Measure how concentrated complaints are among suppliers, per giro and filing year.

    `hhi` is the Herfindahl-Hirschman index: the sum of the suppliers' squared shares.
    """
    group_keys = ["giro", "filing_year"]
    facts = star.facts.withColumn("filing_year", filing_year())
    supplier_counts = star.tally(
        facts, [*group_keys, "proveedor_id"], drawn=F.count("*")
    )
    totals = supplier_counts.groupBy(*group_keys).agg(
        F.sum("drawn").alias("complaints"),
        F.count("*").alias("suppliers"),
        (F.sum(F.pow("drawn", 2)) / F.pow(F.sum("drawn"), 2)).alias("hhi"),
    )
    top_suppliers = top_per_group(supplier_counts, group_keys, [F.desc("drawn")], 4)
    top4_totals = top_suppliers.groupBy(*group_keys).agg(F.sum("drawn").alias("top4"))
    return (
        null_safe_join(totals, top4_totals, group_keys, "inner")
        .withColumn("top4_share", F.col("top4") / F.col("complaints"))
        .drop("top4")
    )
