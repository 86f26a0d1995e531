"""Supplier queries over the star schema in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quejario import model
from quejario.sources.tables import read_star
from quejario.storage.scratch import create_scratch_folder
from quejario.suppliers import activity, identity, peers


def supplier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each supplier's complaints, outcomes, state count, top reason and filing range."""
    return activity.build_scorecards(read_star(spark, data_dir))


def supplier_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank suppliers by complaint count, with their cumulative share and Pareto tier."""
    return activity.pareto_analysis(read_star(spark, data_dir).facts)


def supplier_complaint_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a supplier's complaint count far exceeded its trailing 28-day mean."""
    return activity.detect_spikes(read_star(spark, data_dir).facts)


def unresolved_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find suppliers with unresolved complaints in three or more consecutive months."""
    return activity.find_unresolved_streaks(read_star(spark, data_dir).facts)


def supplier_track_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each complaint with its supplier's prior complaint history."""
    return activity.with_supplier_history(read_star(spark, data_dir).facts)


def consolidate_supplier_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate suppliers on their normalized names and return the remapped fact table."""
    root = create_scratch_folder(spark, "consolidated")
    return identity.consolidate_suppliers(read_star(spark, data_dir), root).facts


def supplier_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group suppliers into business entities by shared names, with each group's complaint count."""
    return identity.resolve_business_entities(read_star(spark, data_dir))


def supplier_name_near_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of legal names that are likely typos of each other."""
    return identity.find_likely_typos(
        read_star(spark, data_dir).members(model.SUPPLIER)
    )


def similar_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest peers by complaint reason for each supplier with enough complaints."""
    return peers.find_nearest_peers(read_star(spark, data_dir).facts)
