"""Logistic regression for the probability that a newly filed complaint ends unresolved."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quejario import model
from quejario.functions.complaints import filing_day, is_decided, is_unresolved
from quejario.functions.text import normalize_text
from quejario.operators.star import StarSchema
from quejario.storage.scratch import scratch_scope, stage

FEATURES = (
    "razon_social",
    "giro",
    "sector",
    "area_responsable",
    "estado",
    "motivo_reclamacion",
)


@dataclass(frozen=True)
class BacktestMetrics:
    """Mean squared errors of the model and a constant baseline (the training unresolved rate)."""

    model: float | None
    baseline: float | None


def train(
    star: StarSchema,
    cutoff: date,
    model_dir: str,
    l2_penalty: float = 5.0,
    num_features: int = 2**16,
) -> None:
    """Train on decided facts filed before `cutoff` and save the model to a new directory.

    Feature hashing keeps the model size fixed and allows scoring unseen dimension members.
    `l2_penalty` acts as a fixed prior, so its influence decreases as the training set grows.
    """
    facts = star.facts.where(is_decided() & (filing_day() < cutoff))
    spark = facts.sparkSession
    history = _normalize_attributes(star).describe(facts, FEATURES)
    outcomes = history.groupBy(
        *FEATURES, is_unresolved().cast("double").alias("label")
    ).count()
    # Add one example per class with null features, so the model predicts 0.5 with no history.
    prior = spark.range(2, numPartitions=1).toDF("label").withColumn("count", F.lit(1))
    hasher = FeatureHasher(
        inputCols=FEATURES, outputCol="features", numFeatures=num_features
    )
    with scratch_scope(spark):
        examples = stage(
            outcomes.unionByName(prior, allowMissingColumns=True), "examples"
        )
        lr_model = LogisticRegression(
            weightCol="count",
            regParam=l2_penalty / examples.agg(F.sum("count")).first()[0],
            standardization=False,
            probabilityCol="chances",
            tol=1e-4,
        ).fit(hasher.transform(examples))
    PipelineModel([hasher, lr_model]).save(model_dir)


def score(star: StarSchema, facts: DataFrame, model_dir: str) -> DataFrame:
    """Add the `probability` of ending unresolved to `facts`. Status is not used as a feature."""
    scored = PipelineModel.load(model_dir).transform(
        _normalize_attributes(star).describe(facts, FEATURES)
    )
    return scored.select(
        *facts.columns, vector_to_array("chances")[1].alias("probability")
    )


def backtest(
    star: StarSchema, split_date: date, model_dir: str
) -> tuple[DataFrame, BacktestMetrics]:
    """Train on decided facts filed before `split_date`; evaluate on those filed on or after it."""
    train(star, split_date, model_dir)
    decided = star.facts.where(is_decided()).withColumn("unresolved", is_unresolved())
    label = F.col("unresolved").cast("double")
    base_rate = decided.where(filing_day() < split_date).agg(
        F.coalesce(F.avg(label), F.lit(0.5))
    )
    holdout = score(star, decided.where(filing_day() >= split_date), model_dir)
    scored = stage(
        holdout.select(
            "_id", "expediente", "proveedor_id", "unresolved", "probability"
        ),
        "scores",
    )
    metrics = scored.withColumn("share", base_rate.scalar()).agg(
        *[
            F.avg(F.pow(label - F.col(prediction), 2))
            for prediction in ("probability", "share")
        ]
    )
    return scored, BacktestMetrics(*metrics.first())


def _normalize_attributes(star: StarSchema) -> StarSchema:
    """Normalize the star schema's attributes so spelling variants map to the same feature."""

    def load_normalized_table(name: str) -> DataFrame:
        df = star.table(name)
        return df.withColumns(
            {
                column: normalize_text(column)
                for column in df.columns
                if column in model.ATTRIBUTES
            }
        )

    return StarSchema(load_normalized_table)
