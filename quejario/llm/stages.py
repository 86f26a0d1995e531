"""Pipeline stages that transform raw documents into packed training sequences.

Each stage takes (spark, docs, data_dir), where `docs` has at least doc_id and text. All but the
last preserve the column names, order and types of `docs`. For the handling of nulls, duplicate rows
and empty tables, see the documentation of each stage's underlying operator.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quejario.llm import best_fit, packing
from quejario.llm.decontamination import Decontaminator
from quejario.llm.jaccard_join import JaccardJoin
from quejario.llm.line_dedup import drop_repeated_lines
from quejario.llm.tokens import Tokenizer
from quejario.llm.toxicity import ToxicityLearner, ToxicityModel
from quejario.sources.tables import table_path

FOLDS = 5
PACKING_END_ID = 0


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def is_held_out() -> Column:
    """Return a predicate for the 20% holdout set, whose labels are reserved for evaluation."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS
    return fold.eqNullSafe(0)


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train on `documents` with the positives in `labels`. Other labels only inform the prior."""
    labels = read_table(spark, data_dir, "labels").where(~is_held_out())
    is_toxic = F.col("toxic") == 1
    prior = labels.agg(F.avg(is_toxic.cast("int"))).first()[0] or 0.0
    docs = read_table(spark, data_dir, "documents")
    return ToxicityLearner().fit(docs, labels.where(is_toxic), prior)


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove documents that the model classifies as toxic."""
    return train_toxicity_model(spark, data_dir).drop_toxic(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove lines duplicated across documents. No rows are dropped, and null text stays null.

    If an `n_chars` column exists, it is recomputed for rows whose text changed.
    """
    other_cols = F.struct("*").dropFields("text").alias("others")
    df = docs.select(
        "doc_id", "text", other_cols, F.col("text").isNotNull().alias("has_text")
    )
    n_chars = F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(
        F.col("others.n_chars")
    )
    updates = {"text": F.when(F.col("has_text"), F.col("text")), "n_chars": n_chars}
    columns = [
        updates.get(field.name, F.col("others")[field.name])
        .cast(field.dataType)
        .alias(field.name)
        for field in docs.schema
    ]
    return drop_repeated_lines(df).select(*columns)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep one document from each cluster of exact and near duplicates."""
    return JaccardJoin().deduplicate(docs)


def remove_contaminated(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove documents contaminated with an item from the `benchmark` table."""
    return Decontaminator(read_table(spark, data_dir, "benchmark")).drop_contaminated(
        docs
    )


def pack_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack documents into sequences. Return one row per piece, with a checksum of its token ids."""
    pieces = packing.split_documents(docs, Tokenizer(spark), PACKING_END_ID)
    checksummed = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return best_fit.pack(checksummed, packing.SEQUENCE_TOKENS)
