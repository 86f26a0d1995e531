"""Predict a supplier's giro (line of business) by name, using a decision list (Yarowsky, 1994).

Each word in the training data yields a rule that predicts its most frequent giro, and each supplier
is classified by its most reliable matching rule. The model is a table, so it has no size limit and
is easy to inspect.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quejario import model
from quejario.functions.complaints import filing_day
from quejario.functions.text import normalize_text, has_text
from quejario.operators.grouping import weighted_mode
from quejario.operators.joins import skew_aware_join
from quejario.operators.star import StarSchema
from quejario.storage.scratch import stage

# Token added to every supplier, so those with no known words fall back to the most frequent giro.
_WILDCARD = "*"


def learn_rules(suppliers: DataFrame, smoothing: float = 1.0) -> DataFrame:
    """Learn (word, giro, reliability) rules from supplier names labelled with `actual_giro`.

    `smoothing` is a pseudocount of counterexamples that penalizes words seen only once.
    """
    grouped = suppliers.select(_words().alias("word"), "actual_giro").groupBy(
        "word", "actual_giro"
    )
    return (
        grouped.count()
        .groupBy("word")
        .agg(
            weighted_mode("actual_giro", "count").alias("giro"),
            (F.max("count") / (F.sum("count") + smoothing)).alias("reliability"),
        )
    )


def apply_rules(suppliers: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the `predicted_giro` for each `proveedor_id`, using only its two name columns."""
    words = suppliers.select("proveedor_id", _words().alias("word"))
    matches = skew_aware_join(words, rules, ["word"]).groupBy("proveedor_id")
    return matches.agg(weighted_mode("giro", "reliability").alias("predicted_giro"))


def backtest(star: StarSchema, split_date: date) -> tuple[DataFrame, float | None]:
    """Train on suppliers seen before `split_date`; return predictions and accuracy for the rest."""
    suppliers = stage(_labelled_suppliers(star, split_date), "labelled-suppliers")
    holdout = suppliers.where(~F.col("seen_before"))
    predictions = apply_rules(holdout, learn_rules(suppliers.where("seen_before")))
    results = stage(
        holdout.select("proveedor_id", "actual_giro").join(predictions, "proveedor_id"),
        "predictions",
    )
    is_correct = F.col("actual_giro").eqNullSafe(F.col("predicted_giro"))
    return results, results.agg(F.avg(is_correct.cast("double"))).first()[0]


def _labelled_suppliers(star: StarSchema, split_date: date) -> DataFrame:
    """Return suppliers that have dated facts with a giro, labelled with the most frequent one."""
    counts = star.tally(
        star.facts.where(filing_day().isNotNull()),
        ["proveedor_id", "giro"],
        facts=F.count("*"),
        early=F.count_if(filing_day() < split_date),
    )
    labels = (
        counts.where(has_text("giro"))
        .groupBy("proveedor_id")
        .agg(
            weighted_mode("giro", "facts").alias("actual_giro"),
            (F.sum("early") > 0).alias("seen_before"),
        )
    )
    return star.members(model.SUPPLIER).join(labels, "proveedor_id")


def _words() -> Column:
    names = [normalize_text(name) for name in model.SUPPLIER.attributes]
    return F.explode(
        F.array_distinct(F.split(F.concat_ws(" ", F.lit(_WILDCARD), *names), " "))
    )
