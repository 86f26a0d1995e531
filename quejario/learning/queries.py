"""Queries that train models on the tables in a data directory, with 2022 as the holdout period."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quejario.learning import (
    adjusted_rates,
    forecast,
    giro_rules,
    risk,
    segments,
    topics,
)
from quejario.sources.tables import read_clean, read_star
from quejario.storage.scratch import create_scratch_folder

log = logging.getLogger(__name__)

HOLDOUT_START_DATE = date(2022, 1, 1)


def unresolved_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each decided holdout complaint's probability of ending unresolved and its outcome."""
    model_dir = f"{create_scratch_folder(spark, 'risk')}/model"
    scored, metrics = risk.backtest(
        read_star(spark, data_dir), HOLDOUT_START_DATE, model_dir
    )
    log.info(
        "mean squared error %s, against the baseline's %s",
        metrics.model,
        metrics.baseline,
    )
    return scored


def giro_from_supplier_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each holdout supplier's actual line of business and the one predicted by name."""
    predictions, accuracy = giro_rules.backtest(
        read_star(spark, data_dir), HOLDOUT_START_DATE
    )
    log.info("accuracy on the newer suppliers: %s", accuracy)
    return predictions


def monthly_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast monthly complaints per sector from the previous four years, alongside actuals."""
    star = read_star(spark, data_dir)
    return forecast.forecast_year(star, first_year=2018, year=HOLDOUT_START_DATE.year)


def adjusted_supplier_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each supplier's unresolved rate, adjusted for where its cases were handled."""
    return adjusted_rates.fit_adjusted_rates(read_star(spark, data_dir).facts)


def supplier_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster suppliers with enough complaints into eight segments by complaint reason."""
    return segments.segment_suppliers(read_star(spark, data_dir).facts)


def reason_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each distinct complaint reason, including free text, to one of a few topics."""
    return topics.group_reasons(read_clean(spark, data_dir))
