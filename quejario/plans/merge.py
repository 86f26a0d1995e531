"""Incrementally merge the change feed into a published warehouse.

Dimensions are append-only, and new members are written before any fact references them. Only the
fact buckets containing changed cases are read and rewritten. The change log is written last, so
the merge is idempotent: a rerun completes an interrupted merge, and is a no-op after a finished one.
"""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from quejario import model
from quejario.functions.complaints import case_no
from quejario.functions.dates import ISO_FORMAT
from quejario.model import Dimension
from quejario.operators.changes import (
    CHANGE_ORDER,
    get_distinct_changes,
    get_latest_changes,
    filter_newer_changes,
)
from quejario.operators.dimensions import match_members, resolve_ids
from quejario.operators.joins import skew_aware_join, split_by_key_membership
from quejario.operators.sizing import stage_if_large
from quejario.session import run_concurrently
from quejario.sources.batch_tables import KeyedTable
from quejario.sources.warehouse import FACT_PARTITION, Warehouse
from quejario.storage.parquet import append_rows, finish_swap, replace_partitions
from quejario.storage.scratch import scratch_scope, stage

log = logging.getLogger(__name__)

_CHANGE_LOG_COLUMNS = ("case_no", *CHANGE_ORDER, "received_at")


def add_members(
    changes: DataFrame,
    path: str,
    dimension: Dimension,
    highest_taken: int,
    order_by: str = "update_id",
) -> DataFrame:
    """Append the new members in `changes` to the dimension at `path`, in order of arrival.

    Existing ids are preserved. Returns all members referenced by the changes, with their ids.
    """
    existing = changes.sparkSession.read.schema(dimension.schema).parquet(path)
    observation = Observation()
    matched = match_members(changes, existing, dimension, order_by, highest_taken)
    members = stage(
        matched.observe(observation, F.count_if("is_new").alias("new")), "members"
    )
    if observation.get["new"]:
        new_members = members.where("is_new").drop("is_new")
        log.info("%s: added %d members", dimension.name, append_rows(new_members, path))
    return members.drop("is_new")


def merge_changes(
    feed: DataFrame, warehouse: Warehouse, date_format: str = ISO_FORMAT
) -> None:
    """Upsert the latest change for each case, leaving exactly one fact row per changed case.

    Changes older than the one already applied to their case are ignored.
    """
    applied = get_change_log(warehouse)
    finish_swap(warehouse.spark, warehouse.path(model.FACT))
    max_ids = warehouse.star().highest_ids(model.DIMENSIONS)
    with scratch_scope(warehouse.spark):
        changes = stage(get_distinct_changes(feed, date_format), "changes")
        jobs = {"latest": partial(_get_latest_unapplied, changes, applied)} | {
            dim: partial(
                add_members, changes, warehouse.path(dim.name), dim, max_ids[dim]
            )
            for dim in model.DIMENSIONS
        }
        members = run_concurrently(
            warehouse.spark, lambda job_key: jobs[job_key](), jobs
        )
        latest_changes = members.pop("latest")
        new_facts = resolve_ids(latest_changes, members).select(
            *_CHANGE_LOG_COLUMNS, *model.FACT_COLUMNS, warehouse.case_bucket()
        )
        _upsert_cases(new_facts, warehouse, applied)


def get_change_log(warehouse: Warehouse) -> KeyedTable:
    """Return the log of each case's last merged change and its `action`. A full load resets it."""
    status = warehouse.note()
    if status is None:
        raise FileNotFoundError(f"no load has been published in {warehouse.root}")
    return KeyedTable(
        warehouse.spark, warehouse.path(f"_merges/{status.load_id}"), ["case_no"]
    )


def read_facts_with_changes(warehouse: Warehouse) -> DataFrame:
    """Read the full fact table, with `action` marking each row as inserted, updated or kept.

    Merged rows also have the `update_id` and `received_at` of the change that produced them.
    """
    facts = warehouse.star().facts
    applied = get_change_log(warehouse)
    column_types = {
        "action": "string",
        "update_id": "bigint",
        "received_at": "timestamp_ntz",
    }
    if applied.exists():
        changes = stage_if_large(
            applied.read().select("case_no", *column_types), "applied-changes"
        )
        candidates, unmatched = split_by_key_membership(
            facts.withColumn("case_no", case_no()), changes, "case_no"
        )
        annotated = skew_aware_join(candidates, changes, ["case_no"])
        annotated = annotated.unionByName(unmatched, allowMissingColumns=True)
    else:
        annotated = facts.withColumns(
            {name: F.lit(None).cast(dtype) for name, dtype in column_types.items()}
        )
    return annotated.drop("case_no").fillna({"action": "kept"})


def _get_latest_unapplied(changes: DataFrame, applied: KeyedTable) -> DataFrame:
    latest_changes = get_latest_changes(changes)
    if applied.exists():
        latest_changes = filter_newer_changes(
            latest_changes, applied.read(only=changes)
        ).drop("applied")
    return stage_if_large(latest_changes, "latest-changes")


def _upsert_cases(
    new_facts: DataFrame, warehouse: Warehouse, applied: KeyedTable
) -> None:
    """Rewrite the buckets containing changed cases, then log each case as inserted or updated."""
    observation = Observation()
    affected_buckets = F.collect_set(FACT_PARTITION).alias("buckets")
    new_facts = stage(new_facts.observe(observation, affected_buckets), "new-facts")
    if not (buckets := observation.get["buckets"]):
        return

    case_keys = new_facts.select("case_no")
    existing = warehouse.read(model.FACT).where(F.col(FACT_PARTITION).isin(buckets))
    candidates, unmatched = split_by_key_membership(
        existing.withColumn("case_no", case_no()), case_keys, "case_no"
    )
    candidates = stage(candidates, "candidate-facts")
    unchanged = skew_aware_join(candidates, case_keys, ["case_no"], "left_anti")
    merged = unchanged.union(new_facts.select(candidates.columns)).drop("case_no")
    path = warehouse.path(model.FACT)
    row_count = replace_partitions(
        merged, path, FACT_PARTITION, buckets, unmatched.drop("case_no")
    )
    log.info("%s: rewrote %d rows in %d buckets", model.FACT, row_count, len(buckets))

    updated = (
        candidates.select("case_no").distinct().withColumn("action", F.lit("updated"))
    )
    actions = new_facts.select(*_CHANGE_LOG_COLUMNS).join(updated, "case_no", "left")
    applied.write(actions.fillna({"action": "inserted"}), applied.next_id())
