"""Null-safe and skew-aware joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quejario.operators.sizing import is_small, rows_per_task
from quejario.storage.scratch import stage

# Any key beyond this limit has at most 0.001% of the rows and is left to adaptive query execution.
MAX_HOT_KEYS = 100_000
SAMPLED_ROWS_PER_TASK = 100

# Maximum key bitmap size in 64-bit words. The false positive rate is 1.5% per million keys.
BITMAP_WORDS = 2**20


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join on same-named columns using null-safe equality, keeping one copy of each join key."""
    aliases = {key: f"_right_{key}" for key in on}
    condition = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    joined = left.join(right.withColumnsRenamed(aliases), condition, how)
    if how == "full":
        joined = joined.withColumns(
            {key: F.coalesce(key, alias) for key, alias in aliases.items()}
        )
    return joined.drop(*aliases.values())


def skew_aware_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join `rows`, whose join keys may be heavily skewed, to a `table` with few rows per key.

    Spark broadcasts a small table. Otherwise both sides are shuffled: each hot key is salted across
    as many tasks as it needs, and its `table` rows are replicated for every salt.

    `how` is "left", "inner", "left_semi" or "left_anti". `keys_from` is a cheaper source of the
    same keys to sample, such as the scan at the start of a chain of lookups.
    """
    if is_small(table) or is_small(rows):
        return null_safe_join(rows, table, on, how)

    hot_keys = F.broadcast(_find_hot_keys(rows if keys_from is None else keys_from, on))
    # Cast first: equal values only hash the same if they have the same type.
    key_hash = F.xxhash64(
        *[F.col(key).try_cast(rows.schema[key].dataType) for key in on]
    )
    is_hot_key = key_hash == F.col("_hot_key")
    num_salts = F.coalesce("_salts", F.lit(1))
    # Salting by input partition spreads even identical rows, and needs no random numbers.
    salted = rows.join(hot_keys, is_hot_key, "left").withColumn(
        "_salt", F.spark_partition_id() % num_salts
    )
    replicated = table.join(hot_keys, is_hot_key, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return null_safe_join(
        salted.drop(*hot_keys.columns),
        replicated.drop(*hot_keys.columns),
        [*on, "_salt"],
        how,
    ).drop("_salt")


def split_by_key_membership(
    rows: DataFrame, table: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into those whose `key` may be in `table` and those whose key definitely is not.

    The split does not shuffle `rows`, so joining the first part shuffles little more than the
    matching rows. The table's keys are hashed into a bitmap (a single-hash Bloom filter) whose size
    is bounded regardless of the number of keys.
    """
    key_hash = F.xxhash64(F.col(key).try_cast(rows.schema[key].dataType))
    word = F.pmod(F.shiftright(key_hash, 6), BITMAP_WORDS)
    mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(key_hash, 64).cast("int")
    )
    bitmap = table.groupBy(word.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    joined = rows.join(
        F.broadcast(stage(bitmap, "key-bitmap")), word == F.col("_word"), "left"
    )
    may_match = F.coalesce("_bits", F.lit(0)).bitwiseAND(mask) != 0
    return tuple(
        joined.where(cond).drop(*bitmap.columns) for cond in (may_match, ~may_match)
    )


def _find_hot_keys(rows: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the hash and salt count of each key with too many rows for a single task.

    The result is staged so that both sides of the join see the same sample.
    """
    task_rows = rows_per_task(rows.sparkSession)
    fraction = min(1.0, SAMPLED_ROWS_PER_TASK / task_rows)
    hot_keys = (
        rows.select(*on)
        .sample(fraction, seed=0)
        .groupBy(F.xxhash64(*on).alias("_hot_key"))
        .agg(F.ceil(F.count("*") / fraction / task_rows).cast("int").alias("_salts"))
        .where(F.col("_salts") > 1)
        .orderBy(F.desc("_salts"))
        .limit(MAX_HOT_KEYS)
    )
    return stage(hot_keys, "hot-keys")
