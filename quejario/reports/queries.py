"""Entry points that run the reports on the tables in a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quejario.reports import business, estimates, places
from quejario.sources.catalog import register_star, run_query
from quejario.sources.tables import read_clean, read_star
from quejario.storage.parquet import write_table
from quejario.storage.scratch import create_scratch_folder

# An ad hoc query over all five tables: outcomes and distinct counts by state and sector.
STATE_SECTOR_OUTCOMES_SQL = """
WITH counted AS (
    SELECT proveedor_id, ubicacion_id, categoria_id, motivo_id,
           count(*) AS complaints, count_if(estado_procesal = 'No Conciliada') AS unresolved
    FROM fact_quejas
    GROUP BY ALL
)
SELECT estado, sector,
       sum(complaints) AS complaints,
       sum(unresolved) AS unresolved,
       count(DISTINCT razon_social) AS companies,
       count(DISTINCT motivo_reclamacion) AS reasons
FROM counted
LEFT JOIN dim_proveedor USING (proveedor_id)
LEFT JOIN dim_ubicacion USING (ubicacion_id)
LEFT JOIN dim_categoria USING (categoria_id)
LEFT JOIN dim_motivo USING (motivo_id)
GROUP BY estado, sector
"""


def top_unresolved_giros(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten lines of business with the most unresolved complaints."""
    return business.top_values(read_star(spark, data_dir))


def adhoc_warehouse_sql(
    spark: SparkSession, data_dir: str, text: str = STATE_SECTOR_OUTCOMES_SQL
) -> DataFrame:
    """Run an ad hoc SQL query against the five warehouse tables."""
    register_star(read_star(spark, data_dir))
    return run_query(spark, text)


def unresolved_rate_by_giro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each giro's unresolved rate among decided complaints, with its Wilson lower bound."""
    return business.unresolved_rates(read_star(spark, data_dir))


def monthly_trend_by_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly complaints per sector, with YoY growth, a moving average and a YTD total."""
    return business.monthly_trend(read_star(spark, data_dir))


def top_reasons_per_giro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most frequent complaint reasons per line of business, with their lift."""
    return business.top_reasons(read_star(spark, data_dir))


def supplier_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated complaints are among suppliers, per line of business and year."""
    return business.concentration(read_star(spark, data_dir))


def complaint_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dashboard totals for every combination of state, sector and filing year."""
    return places.dashboard_cube(read_star(spark, data_dir))


def office_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each office's outcomes with the unresolved count expected for its giro mix."""
    return places.outcomes_by_office(read_star(spark, data_dir))


def open_case_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each office's open complaints by age band as of the end of 2022."""
    return places.aging_by_office(read_star(spark, data_dir), as_of=date(2022, 12, 31))


def top_suppliers_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five companies with the most unresolved complaints in each state."""
    return places.top_companies(read_star(spark, data_dir))


def approx_distinct_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct suppliers and cases per state and year, with state and overall rollups."""
    sketches = estimates.build_distinct_sketches(read_star(spark, data_dir))
    sketch_table = write_table(
        sketches, create_scratch_folder(spark, "distinct-summaries")
    )
    return estimates.estimate_distinct_counts(sketch_table.rows)


def approx_heavy_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find companies that account for at least 0.5% of an extract, with estimated counts."""
    return estimates.find_heavy_hitters(read_clean(spark, data_dir), "razon_social")
