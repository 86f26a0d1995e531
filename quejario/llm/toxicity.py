"""Toxicity classification with positive-unlabelled (PU) learning, which needs no negative labels.

Terms from the positive examples are counted across the corpus, and those that are far more frequent
in the positives are selected as features. The corpus is then hash-partitioned into shards. Each
shard trains a PU classifier on its own documents plus all positives, and the weights are averaged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quejario.llm import arrays, pu_learning
from quejario.llm.tasks import (
    Batches,
    make_arrow_udf,
    map_batches,
    map_groups,
    sanitize_text,
)
from quejario.llm.terms import count_terms
from quejario.storage.parquet import WrittenTable, write_table
from quejario.storage.scratch import create_scratch_folder, scratch_scope, stage

THRESHOLD = 0.5

_MIN_EXAMPLES_PER_TERM = 2
_MAX_COUNT = 3
_MAX_PRIOR = 0.99


@dataclass(frozen=True)
class ToxicityModel:
    """Linear classifier with per-term weights. `bias` is the margin when no term matches."""

    weights: dict[str, float]
    bias: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `docs` with a toxicity `score` from 0 to 1 and a `predicted` label.

        The score is computed from the full `text` only. Null or empty text gets the lowest possible
        score. All rows are preserved, and existing `score` and `predicted` columns are overwritten.
        """
        scored = docs.withColumn("score", self._score(docs.sparkSession))
        return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))

    def drop_toxic(self, docs: DataFrame) -> DataFrame:
        """Drop rows that are predicted toxic, preserving all columns."""
        return docs.where(self._score(docs.sparkSession) < THRESHOLD)

    def _score(self, spark: SparkSession) -> Column:
        terms = pa.array(list(self.weights), pa.string())
        weights = np.array(list(self.weights.values()))
        bias = self.bias

        def score(texts: pa.Array) -> pa.Array:
            margins = np.full(len(texts), bias)
            for chunk in arrays.text_chunks(texts):
                matrix = count_terms(texts[chunk], terms)
                contributions = weights[matrix.columns] * _log_scale_counts(
                    matrix.counts
                )
                np.add.at(margins, chunk.start + matrix.rows, contributions)
            return pa.array(pu_learning.sigmoid(margins))

        return make_arrow_udf(spark, score, "double")(sanitize_text("text"))


@dataclass(frozen=True)
class ToxicityLearner:
    """Trains a model on up to `max_examples` positives, using the whole corpus as unlabelled data.

    Positives are sampled by doc_id hash. Their `max_candidates` most frequent terms are counted
    across the corpus, and the `max_terms` most discriminative of these are used as features.
    """

    max_examples: int = 20_000
    max_candidates: int = 1 << 18
    max_terms: int = 4096
    docs_per_classifier: int = 100_000

    def fit(
        self, docs: DataFrame, positive_ids: DataFrame, prior: float
    ) -> ToxicityModel:
        """Fit a model on `docs` (doc_id, text), where `prior` is the fraction of toxic documents.

        `positive_ids` contains the doc_id of known toxic documents; null, duplicate and unknown ids
        are ignored. Null text is treated as empty, and duplicate rows in `docs` are counted
        separately. If there is no training signal, the model classifies no document as toxic.
        """
        if not 0 <= prior <= 1:
            raise ValueError("the prior is a share, from 0 to 1")
        prior = min(prior, _MAX_PRIOR)
        texts = docs.select("doc_id", sanitize_text("text").alias("text"))
        with scratch_scope(docs.sparkSession):
            examples = self._examples(texts, positive_ids)
            if examples.row_count and prior:
                n_docs = docs.count()
                terms = self._telling_terms(texts, n_docs, examples, prior)
                if len(terms):
                    return self._train(texts, n_docs, examples, terms, prior)
        return ToxicityModel({}, -math.inf)

    def _examples(self, texts: DataFrame, positive_ids: DataFrame) -> WrittenTable:
        matched = texts.select("doc_id").join(
            positive_ids.select("doc_id"), "doc_id", "left_semi"
        )
        sample = matched.orderBy(F.xxhash64("doc_id")).limit(self.max_examples)
        examples = texts.join(
            F.broadcast(sample), "doc_id", "left_semi"
        ).dropDuplicates(["doc_id"])
        return write_table(
            examples, create_scratch_folder(texts.sparkSession, "examples")
        )

    def _telling_terms(
        self, texts: DataFrame, n_docs: int, examples: WrittenTable, prior: float
    ) -> pa.StringArray:
        """Select terms overrepresented in toxic documents, using a conservative estimate."""
        candidates = (
            _document_frequencies(examples.rows)
            .where(F.col("docs") >= _MIN_EXAMPLES_PER_TERM)
            .orderBy(F.desc("docs"), "term")
            .limit(self.max_candidates)
            .withColumnRenamed("docs", "examples")
        )
        candidates = stage(candidates, "candidate-terms")
        counts = candidates.join(
            _document_frequencies(texts, _collect_terms(candidates)), "term"
        )
        rate_in_positives = (
            F.col("examples") - F.sqrt("examples")
        ) / examples.row_count
        gain = rate_in_positives * prior * n_docs - F.col("docs") * math.sqrt(prior)
        top_terms = (
            counts.where(gain > 0).orderBy(gain.desc(), "term").limit(self.max_terms)
        )
        return _collect_terms(top_terms)

    def _train(
        self,
        texts: DataFrame,
        n_docs: int,
        examples: WrittenTable,
        terms: pa.StringArray,
        prior: float,
    ) -> ToxicityModel:
        n_shards = math.ceil(n_docs / self.docs_per_classifier)
        penalty = 0.02 * prior / math.sqrt(examples.row_count)

        def train(batch: pa.RecordBatch, bounds: np.ndarray) -> Batches:
            for shard in (
                _as_examples(batch[span]) for span in arrays.iter_slices(bounds)
            ):
                if shard.unlabelled.any():
                    weights = pu_learning.fit(shard, len(terms), prior, penalty)
                    yield pa.record_batch(
                        {"term": np.arange(len(weights)), "weight": weights}
                    )

        shard_id = F.pmod(F.xxhash64("doc_id"), F.lit(n_shards))
        all_shards = F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1)))
        unlabelled = _extract_features(texts, terms).select(
            shard_id.alias("shard"), "features", F.lit(False).alias("confirmed")
        )
        positives = _extract_features(examples.rows, terms).select(
            all_shards, "features", F.lit(True)
        )
        train_df = (
            unlabelled.union(positives)
            .groupBy("shard", "features")
            .agg(
                F.count_if("confirmed").alias("positives"),
                F.count_if(~F.col("confirmed")).alias("unlabelled"),
            )
        )
        weights_df = map_groups(
            train_df, "shard", train, "term long, weight double", ["features"]
        )
        means = dict(weights_df.groupBy("term").avg("weight").collect())
        weights = {
            term: means[i] for i, term in enumerate(terms.to_pylist()) if means[i]
        }
        return ToxicityModel(weights, bias=means[len(terms)])


def _log_scale_counts(counts: np.ndarray) -> np.ndarray:
    return np.log2(1 + np.minimum(counts, _MAX_COUNT))


def _collect_terms(bounded_df: DataFrame) -> pa.StringArray:
    return bounded_df.select("term").toArrow()["term"].combine_chunks()


def _document_frequencies(
    texts: DataFrame, terms: pa.StringArray | None = None
) -> DataFrame:
    """Return document frequencies as (term, docs) for `terms`, or for all terms if None.

    When `terms` is given, counts are pre-aggregated within each task.
    """
    terms_bc = (
        None if terms is None else texts.sparkSession.sparkContext.broadcast(terms)
    )

    def count_chunks(batches: Batches) -> Iterator[tuple[pa.StringArray, np.ndarray]]:
        for batch in batches:
            for chunk in arrays.text_chunks(batch["text"]):
                matrix = count_terms(batch["text"][chunk], terms_bc and terms_bc.value)
                yield matrix.terms, np.bincount(
                    matrix.columns, minlength=len(matrix.terms)
                )

    def count_partition(batches: Batches) -> Batches:
        counts = count_chunks(batches)
        if terms_bc:
            zeros = np.zeros(len(terms_bc.value), np.int64)
            counts = [
                (terms_bc.value, sum((doc_freqs for _, doc_freqs in counts), zeros))
            ]
        for vocabulary, doc_freqs in counts:
            yield pa.record_batch({"term": vocabulary, "docs": doc_freqs}).filter(
                doc_freqs > 0
            )

    partial_counts = map_batches(
        texts.select("text"), count_partition, "term string, docs long"
    )
    return partial_counts.groupBy("term").agg(F.sum("docs").alias("docs"))


def _extract_features(texts: DataFrame, terms: pa.StringArray) -> DataFrame:
    """Return (doc_id, features), where features are packed (term index, capped count) pairs."""

    def featurize(batches: Batches) -> Batches:
        for batch in batches:
            for chunk in arrays.text_chunks(batch["text"]):
                matrix = count_terms(batch["text"][chunk], terms)
                pairs = np.column_stack(
                    [matrix.columns, np.minimum(matrix.counts, _MAX_COUNT)]
                )
                bounds = np.searchsorted(
                    matrix.rows, np.arange(chunk.stop - chunk.start + 1)
                )
                features = arrays.binary_rows(pairs.astype("<i4").ravel(), 2 * bounds)
                yield batch[chunk].drop_columns("text").append_column(
                    "features", features
                )

    return map_batches(
        texts, featurize, f"{texts.drop('text').schema.toDDL()}, features binary"
    )


def _as_examples(batch: pa.RecordBatch) -> pu_learning.Examples:
    features = batch["features"].to_pylist()
    pairs = np.frombuffer(b"".join(features), "<i4").reshape(-1, 2).astype(np.int64)
    return pu_learning.Examples(
        rows=np.repeat(np.arange(len(features)), [len(row) // 8 for row in features]),
        columns=pairs[:, 0].copy(),
        values=_log_scale_counts(pairs[:, 1]),
        positives=batch["positives"].to_numpy(),
        unlabelled=batch["unlabelled"].to_numpy(),
    )
