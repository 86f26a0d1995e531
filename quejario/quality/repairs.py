"""Data repairs beyond basic cleaning. Each returns proposed changes without modifying a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quejario import model
from quejario.functions.complaints import case_no
from quejario.functions.dates import parse_date_any_layout, parse_iso_date
from quejario.functions.text import normalize_text, has_text, strip
from quejario.operators.cleaning import keep_usable
from quejario.operators.grouping import weighted_mode, last_per_group, value_counts
from quejario.operators.joins import skew_aware_join
from quejario.operators.sizing import stage_if_large


def deduplicate_cases(clean_df: DataFrame) -> DataFrame:
    """Return the last row per case, with counts of its `records` and distinct `versions`."""
    keyed_df = clean_df.select(case_no().alias("case_no"), "pos", *model.COLUMNS)
    latest_df = last_per_group(keyed_df, ["case_no"], ["pos"], records=F.count("*"))
    # Compare versions by content hash so that full rows are shuffled only once.
    content = F.to_json(
        F.array(*[F.col(name).cast("string") for name in model.CONTENT_COLUMNS])
    )
    row_hash = F.unhex(F.sha2(content, 256))
    version_counts = keyed_df.groupBy("case_no").agg(
        F.count_distinct(row_hash).alias("versions")
    )
    return latest_df.join(version_counts, "case_no")


def recover_dates(raw_df: DataFrame) -> DataFrame:
    """Return the detected format and recovered date for rows whose date cleaning cannot parse."""
    raw_date = F.col("fecha_ingreso")
    return (
        keep_usable(raw_df.where(parse_iso_date(raw_date).isNull()))
        .select(
            "pos", raw_date.alias("raw_text"), strip("fecha_ingreso").alias("stripped")
        )
        .withColumn("reading", parse_date_any_layout(F.col("stripped")))
        .select(
            "pos", "raw_text", "reading.layout", F.col("reading.day").alias("recovered")
        )
    )


def build_spelling_map(clean_df: DataFrame) -> DataFrame:
    """Map each text column's spellings to the most frequent one with the same normalized form."""
    group_keys = ["column_name", "folded"]
    counts = value_counts(clean_df, model.TEXT_COLUMNS).withColumnRenamed(
        "value", "spelling"
    )
    spellings = stage_if_large(
        counts.withColumn("folded", normalize_text("spelling")), "spellings"
    )
    groups = spellings.groupBy(*group_keys).agg(
        weighted_mode("spelling", "row_count").alias("canonical"),
        F.count("folded").alias("variants"),
    )
    # A filter on `folded` would be pushed down and normalize every row, not just distinct values.
    mapped = skew_aware_join(
        spellings, groups.where(F.col("variants") > 0), group_keys, "inner"
    )
    return mapped.select(
        "column_name", "spelling", "canonical", "row_count", "variants"
    )


def infer_giros(clean_df: DataFrame) -> DataFrame:
    """Impute each missing line of business (giro) with the supplier's most frequent one.

    `donors` counts the supplier's rows that have a giro; `support` counts those that match the
    imputed value.
    """
    has_giro = has_text("giro")
    supplier_modes = (
        clean_df.groupBy("razon_social", "giro")
        .count()
        .where(has_giro & has_text("razon_social"))
        .groupBy("razon_social")
        .agg(
            weighted_mode("giro", "count").alias("filled_giro"),
            F.max("count").alias("support"),
            F.sum("count").alias("donors"),
        )
    )
    missing_df = clean_df.where(~has_giro).select("pos", "razon_social")
    return skew_aware_join(missing_df, supplier_modes, ["razon_social"]).fillna(
        {"support": 0, "donors": 0}
    )


def find_inconsistent_sectors(clean_df: DataFrame) -> DataFrame:
    """Find sectors, including missing ones, that differ from their giro's most frequent sector.

    `share` is the fraction of the giro's rows in that sector. The lower it is, the more likely
    the sector is a data entry error.
    """
    pair_counts = clean_df.where(has_text("giro")).groupBy("giro", "sector").count()
    giro_stats = (
        pair_counts.withColumn("named", F.nullif("sector", F.lit("")))
        .groupBy("giro")
        .agg(
            weighted_mode("named", "count").alias("usual_sector"),
            F.sum("count").alias("of_giro"),
        )
    )
    usual_sector = F.col("usual_sector")
    return (
        skew_aware_join(pair_counts, giro_stats, ["giro"])
        .where(usual_sector.isNotNull() & ~usual_sector.eqNullSafe(F.col("sector")))
        .select(
            "giro",
            "sector",
            usual_sector,
            F.col("count").alias("row_count"),
            (F.col("count") / F.col("of_giro")).alias("share"),
        )
    )
