"""Change feed operators. Each event is a full case record and may be out of order or duplicated."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quejario.functions.complaints import case_no
from quejario.functions.dates import ISO_FORMAT
from quejario.operators.cleaning import clean_rows
from quejario.operators.grouping import top_per_group

# Event-time order of a case's changes, independent of arrival order.
CHANGE_ORDER = ("changed_at", "update_id")


def clean_feed(feed: DataFrame, date_format: str = ISO_FORMAT) -> DataFrame:
    """Clean the feed and add `case_no`. Use where duplicates do not affect the result."""
    return clean_rows(feed, date_format).withColumn("case_no", case_no())


def deduplicate_updates(feed: DataFrame) -> DataFrame:
    """Deduplicate the feed by `update_id`.

    When streaming, Spark shuffles every duplicate to the task that holds the update's state, with
    no partial aggregation. Each Arrow batch is therefore deduplicated first, so a producer that
    keeps resending one update cannot overload that task. Only the ids are passed to Python; the
    records stay in the JVM.
    """

    def is_first_in_batch(update_ids: pa.Array) -> pa.Array:
        _, first_indices = np.unique(update_ids, return_index=True)
        return pa.array(np.bincount(first_indices, minlength=len(update_ids)) > 0)

    if not feed.isStreaming:
        # A window passes whole rows through, whereas `dropDuplicates` aggregates each column.
        return top_per_group(feed, ["update_id"], ["update_id"], 1, "_place").drop(
            "_place"
        )
    is_first_udf = F.arrow_udf(is_first_in_batch, "boolean").asNondeterministic()
    return feed.where(is_first_udf("update_id")).dropDuplicates(["update_id"])


def get_distinct_changes(feed: DataFrame, date_format: str = ISO_FORMAT) -> DataFrame:
    """Return one cleaned row per update, with its `case_no`."""
    return deduplicate_updates(clean_feed(feed, date_format))


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each case."""
    # Sorting by a hash first avoids most string comparisons.
    hashed = changes.withColumn("_hash", F.xxhash64("case_no"))
    newest_first = [F.desc(name) for name in CHANGE_ORDER]
    latest = top_per_group(hashed, ["_hash", "case_no"], newest_first, 1, "_place")
    return latest.select("case_no", *changes.drop("case_no").columns)


def filter_newer_changes(latest: DataFrame, applied: DataFrame) -> DataFrame:
    """Keep the rows of `latest` that are newer than their case's `applied` change, or have none.

    Both inputs must have one row per case. The applied row is attached as the struct `applied`.
    """
    state = applied.select(
        "case_no", F.struct(*applied.drop("case_no").columns).alias("applied")
    )
    applied_order = F.struct(*[f"applied.{name}" for name in CHANGE_ORDER])
    is_newer = F.col("applied").isNull() | (F.struct(*CHANGE_ORDER) > applied_order)
    return latest.join(state, "case_no", "left").where(is_newer)
