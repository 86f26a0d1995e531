"""Group complaint reasons into topics.

Most reasons are variants of a few standard phrases: qualified, misspelt or embedded in free text.
Topics are selected greedily: the most frequent phrase among complaints not yet covered seeds the
next topic. Counting phrases finds a topic even if no two reasons are identical. Each reason is then
assigned to the topic it overlaps most. Overlap uses character 4-grams of the full normalized text,
so a typo only affects a few n-grams rather than a whole word.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quejario.functions.text import normalize_text
from quejario.operators.grouping import sum_or_zero
from quejario.storage.scratch import stage

REASON = "motivo_reclamacion"
OTHER = "(other)"

MIN_OVERLAP = 0.5
_NGRAM_SIZE = 4

# Lower bound on a text's n-gram count, so a single short word cannot fully match a topic.
_MIN_NGRAMS = 6

# A phrase is two long words with up to two short words between them. Fall back to single words.
_PHRASE_PATTERN = r"(?= (\w{4,}+(?: \w{1,3}){0,2} \w{4,}+) )"
_SINGLE_WORD_PATTERN = r" (\w{7,}+)(?= )"

# A reason above this share of a phrase's complaints is its canonical form and labels the topic.
_COMMON_PHRASE_SHARE = 0.1


@dataclass(frozen=True)
class Topic:
    label: str
    grams: frozenset[str]

    @classmethod
    def of(cls, label: str, text: str) -> Topic:
        return cls(
            label,
            frozenset(
                text[i : i + _NGRAM_SIZE] for i in range(len(text) - _NGRAM_SIZE + 1)
            ),
        )


def group_reasons(
    clean_df: DataFrame, max_topics: int = 20, min_share: float = 0.002
) -> DataFrame:
    """Return the `topic_id`, `topic`, `overlap` and `complaints` count for each distinct reason.

    A phrase must occur in at least `min_share` of complaints to seed a topic. Topics are numbered
    from 1; unmatched reasons, including null and '', are assigned to topic 0.
    """
    counts = clean_df.groupBy(REASON).agg(F.count("*").alias("complaints"))
    padded = F.concat(F.lit(" "), normalize_text(REASON), F.lit(" "))
    reasons = stage(counts.withColumn("text", padded), "wordings")

    topics = _find_topics(reasons, max_topics, min_share)
    unmatched = _topic_match_struct(F.lit(0.0), 0, Topic(OTHER, frozenset()))
    matches = [
        _topic_match_struct(_overlap_coefficient(topic), topic_id, topic)
        for topic_id, topic in enumerate(topics, 1)
    ]
    best = F.col("best")
    return (
        reasons.withColumn("best", F.array_max(F.array(unmatched, *matches)))
        .withColumn(
            "best", F.when(best["overlap"] >= MIN_OVERLAP, best).otherwise(unmatched)
        )
        .select(REASON, "best.topic_id", "best.topic", "best.overlap", "complaints")
    )


def _find_topics(reasons: DataFrame, max_topics: int, min_share: float) -> list[Topic]:
    min_support = min_share * reasons.agg(sum_or_zero("complaints")).first()[0]
    word_pairs, single_words = (
        F.regexp_extract_all("text", F.lit(pattern))
        for pattern in (_PHRASE_PATTERN, _SINGLE_WORD_PATTERN)
    )
    phrases = F.array_distinct(
        F.when(F.size(word_pairs) > 0, word_pairs).otherwise(single_words)
    )
    uncovered = reasons.withColumn("phrases", phrases)
    topics: list[Topic] = []
    while len(topics) < max_topics:
        uncovered = stage(uncovered, "uncovered-wordings")
        occurrences = uncovered.select(
            F.explode("phrases").alias("phrase"), "complaints"
        )
        phrase_counts = occurrences.groupBy("phrase").agg(
            F.sum("complaints").alias("uses")
        )
        best = phrase_counts.orderBy(F.desc("uses"), "phrase").first()
        if best is None or best.uses < min_support:
            break
        has_phrase = F.array_contains("phrases", best.phrase)
        is_canonical = has_phrase & (
            F.col("complaints") > max(1, _COMMON_PHRASE_SHARE * best.uses)
        )
        canonical = (
            uncovered.where(is_canonical).orderBy(F.desc("complaints"), REASON).first()
        )
        if canonical:
            topics.append(Topic.of(canonical[REASON], canonical.text))
        else:
            topics.append(Topic.of(best.phrase.capitalize(), f" {best.phrase} "))
        uncovered = uncovered.where(_overlap_coefficient(topics[-1]) < MIN_OVERLAP)
    return topics


def _overlap_coefficient(topic: Topic) -> Column:
    """Divide the number of n-grams shared by a reason and the topic by the smaller n-gram count."""
    text = F.col("text")
    topic_ngrams = F.split(F.lit(",".join(sorted(topic.grams))), ",")
    shared_count = F.array_size(
        F.filter(topic_ngrams, lambda ngram: text.contains(ngram))
    )
    text_ngram_count = F.greatest(F.length(text) - _NGRAM_SIZE + 1, F.lit(_MIN_NGRAMS))
    return shared_count / F.least(text_ngram_count, F.lit(len(topic.grams)))


def _topic_match_struct(overlap: Column, topic_id: int, topic: Topic) -> Column:
    """Build a struct that sorts by overlap, with ties going to the longer, more specific topic."""
    return F.struct(
        overlap.alias("overlap"),
        F.lit(len(topic.grams)).alias("length"),
        F.lit(topic_id).alias("topic_id"),
        F.lit(topic.label).alias("topic"),
    )
