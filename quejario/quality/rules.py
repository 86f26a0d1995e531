"""Data quality rules for validating a cleaned extract before it is published."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quejario import model
from quejario.functions.complaints import case_no, filing_day, filing_year, has_status
from quejario.functions.text import has_text
from quejario.operators.grouping import sum_or_zero


@dataclass(frozen=True)
class RuleSuite:
    """Named validation rules. A rule skips rows where its condition or key is null."""

    conditions: Mapping[str, Column]
    unique_keys: Mapping[str, Column]


def build_complaint_suite(first_day: date, last_day: date) -> RuleSuite:
    """Build the rules for cleaned complaints filed from `first_day` to `last_day`, inclusive."""
    return RuleSuite(
        conditions={
            "id_present": F.col("_id").isNotNull(),
            "date_parsed": F.col("fecha_ingreso").isNotNull(),
            "supplier_named": has_text("razon_social"),
            "status_known": has_status(*model.KNOWN_STATUSES),
            "date_in_range": filing_day().between(first_day, last_day),
            "year_matches_date": F.col("anio_creacion") == filing_year(),
        },
        unique_keys={"case_unique": case_no(), "id_unique": F.col("_id")},
    )


def evaluate_rules(df: DataFrame, suite: RuleSuite) -> DataFrame:
    """Return one row per rule with `checked` and `failed` row counts and a `passed` flag.

    All rules share one scan, using grouping sets to count rows by each key and by the condition
    results. Every row with a duplicate key fails, including the first occurrence.
    """
    key_cols = {rule: f"key_{index}" for index, rule in enumerate(suite.unique_keys)}
    condition_cols = {
        rule: f"holds_{index}" for index, rule in enumerate(suite.conditions)
    }
    rule_values = df.select(
        *[suite.unique_keys[rule].alias(name) for rule, name in key_cols.items()],
        *[suite.conditions[rule].alias(name) for rule, name in condition_cols.items()],
    )
    # A rule's column is null in the other grouping sets, so the rule skips those groups.
    grouping_sets = [[name] for name in key_cols.values()] + [
        list(condition_cols.values())
    ]
    counts = rule_values.groupingSets(grouping_sets, *rule_values.columns).agg(
        F.count("*").alias("rows")
    )
    outcomes = [
        _rule_result(rule, name, F.col("rows") > 1) for rule, name in key_cols.items()
    ]
    outcomes += [
        _rule_result(rule, name, ~F.col(name)) for rule, name in condition_cols.items()
    ]
    results = counts.agg(F.array(*outcomes).alias("outcomes")).select(
        F.inline("outcomes")
    )
    return results.withColumn("passed", F.col("failed") == 0)


def _rule_result(rule: str, column: str, is_violation: Column) -> Column:
    is_applicable = F.col(column).isNotNull()
    return F.struct(
        F.lit(rule).alias("rule"),
        sum_or_zero("rows", is_applicable).alias("checked"),
        sum_or_zero("rows", is_applicable & is_violation).alias("failed"),
    )
