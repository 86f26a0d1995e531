"""Stratified sampling with exact sample sizes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quejario.operators.joins import skew_aware_join
from quejario.operators.sizing import stage_if_large

_BAND_BITS = 16


def stratified_sample(
    df: DataFrame, strata: Sequence[str], key: str, one_in: int, seed: int = 0
) -> DataFrame:
    """Sample ceil(n / one_in) of each stratum's n rows, adding `stratum_rows` and `weight`.

    The rows with the lowest hashes of their unique `key` are selected, so the sample does not
    depend on partitioning or row order. No stratum is fully sorted: row counts per hash band
    identify the bands that contribute to the sample, and only these are ranked, each separately.
    """
    # Hashes beyond twice the sampling rate share a band; only small strata ever sample from it.
    overflow_band = 2 * 2**_BAND_BITS // one_in
    key_hash = F.shiftrightunsigned(F.xxhash64(key, F.lit(seed)), 1)
    hashed = df.withColumn("_ticket", key_hash).withColumn(
        "_band", F.least(F.shiftright("_ticket", 63 - _BAND_BITS), F.lit(overflow_band))
    )

    stratum_window = Window.partitionBy(*strata)
    bands = (
        hashed.groupBy(*strata, "_band")
        .agg(F.count("*").alias("_rows"))
        .select(
            *strata,
            "_band",
            F.sum("_rows").over(stratum_window).alias("stratum_rows"),
            (
                F.sum("_rows").over(stratum_window.orderBy("_band")) - F.col("_rows")
            ).alias("_ahead"),
        )
        .withColumn("_drawn", F.ceil(F.col("stratum_rows") / one_in))
        .where(F.col("_ahead") < F.col("_drawn"))
    )

    band_window = Window.partitionBy(*strata, "_band").orderBy("_ticket", key)
    return (
        skew_aware_join(
            hashed, stage_if_large(bands, "bands"), [*strata, "_band"], "inner"
        )
        .withColumn("_place", F.col("_ahead") + F.row_number().over(band_window))
        .where(F.col("_place") <= F.col("_drawn"))
        .withColumn("weight", F.col("stratum_rows") / F.col("_drawn"))
        .select(*df.columns, "stratum_rows", "weight")
    )
