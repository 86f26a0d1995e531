"""Stateful operators that turn case changes into retractions of old values and new values.

Spark's streaming aggregations emit only the new value, and looking up the old one in a table gets
more expensive with every batch, so it is read from the state store instead. The UDFs are closures
so that they are serialized by value and executors do not need this package installed.

Passing one state to Python and back takes about a millisecond, hundreds of times the cost of
processing a case. Cases are therefore hash-partitioned into shards, with one state per shard.
"""

from __future__ import annotations

from collections import Counter

import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from quejario.functions.complaints import is_unresolved
from quejario.functions.dates import seconds_between
from quejario.sources.batch_tables import WITHDRAWN
from quejario.storage import files

SHARDS_SETTING = "spark.quejario.stateShards"
DEFAULT_SHARDS = 2**14

_NO_TIMESTAMP = 2**63 - 1


def shard_count(spark: SparkSession, root: str) -> int:
    """Return the shard count of the stream at `root`, pinned on first run to avoid losing state."""
    metadata_path = f"{root}/_state_shards"
    if stored_count := files.read_text_file(spark, metadata_path):
        return int(stored_count)
    num_shards = int(spark.conf.get(SHARDS_SETTING, str(DEFAULT_SHARDS)))
    if num_shards < 1:
        raise ValueError(f"{SHARDS_SETTING} must be at least 1")
    files.write_text_file(spark, metadata_path, str(num_shards))
    return num_shards


def track_unresolved_deltas(
    changes: DataFrame, num_shards: int = DEFAULT_SHARDS
) -> DataFrame:
    """Emit (giro, move) rows, where `move` is a shard's net change in unresolved cases."""
    state_schema = (
        "case_no array<string>, time array<long>, update_id array<long>, "
        "giro array<string>, counts array<boolean>"
    )
    input_cols = ["case_no", "time", "update_id", "giro", "counts"]

    def deduplicate_batches(batches):
        for batch in batches:
            yield batch.sort_values(["time", "update_id"]).drop_duplicates(
                "case_no", keep="last"
            )

    def update_state(_, batches, state):
        cases = {row[0]: row for row in zip(*state.get)} if state.exists else {}
        deltas = Counter()
        for batch in batches:
            for new_row in zip(*(batch[name].tolist() for name in input_cols)):
                old_row = cases.get(new_row[0])
                if old_row is None or new_row[1:3] > old_row[1:3]:
                    cases[new_row[0]] = new_row
                    for row, delta in ((old_row, -1), (new_row, 1)):
                        if row and row[4]:
                            deltas[row[3]] += delta
        state.update(tuple(map(list, zip(*cases.values()))))
        if nonzero_deltas := [(giro, delta) for giro, delta in deltas.items() if delta]:
            yield pd.DataFrame(nonzero_deltas, columns=["giro", "move"])

    unresolved_giro = F.when(is_unresolved(), F.col("giro")).alias("giro")
    unresolved_flag = is_unresolved().alias("counts")
    events = changes.select(
        "case_no", _changed_at_micros(), "update_id", unresolved_giro, unresolved_flag
    )
    # Deduplicate before the shuffle so that a hot key cannot overload the task holding its state.
    return _group_by_shard(
        events.mapInPandas(deduplicate_batches, events.schema), num_shards
    ).applyInPandasWithState(
        update_state, "giro string, move long", state_schema, "update", "NoTimeout"
    )


def track_span_changes(
    milestones: DataFrame, num_shards: int = DEFAULT_SHARDS
) -> DataFrame:
    """Emit changes to each case's span, from its first opening to the first closing at or after it.

    Returns `case_no`, `opened_at` and `closed_at` for the new span, and retracts the old span.
    Every case in a batch emits its shard's latest `changed_at`, with a null span if unchanged.
    Closings before the opening stay in state, because a late-arriving opening can make them valid.
    """
    input_cols = ["case_no", "time", "opens", "closes"]
    output_cols = ["case_no", "time", "opened", "closed", WITHDRAWN]
    no_span = (_NO_TIMESTAMP, _NO_TIMESTAMP)

    def drop_redundant_events(batches):
        for batch in batches:
            batch = batch.sort_values("time")
            openings = batch[batch["opens"]].drop_duplicates("case_no")
            closings = batch[batch["closes"]].drop_duplicates()
            opened_at = openings.set_index("case_no")["time"]
            opened_at = opened_at.reindex(closings["case_no"], fill_value=_NO_TIMESTAMP)
            follows_opening = closings["time"] >= opened_at.array
            first_closings = closings[follows_opening].drop_duplicates("case_no")
            yield pd.concat(
                [openings, closings[~follows_opening], first_closings, batch[-1:]]
            )

    def resolve_span(opened_at, closed_at, early_closings):
        closed_at = min(
            [closed_at, *(time for time in early_closings if time >= opened_at)]
        )
        return (
            opened_at,
            closed_at,
            list({time for time in early_closings if time < opened_at}),
        )

    def update_state(_, batches, state):
        cases = {row[0]: row[1:] for row in zip(*state.get)} if state.exists else {}
        old_spans, latest_time = {}, -_NO_TIMESTAMP
        for batch in batches:
            for case_no, time, opens, closes in zip(
                *(batch[name].tolist() for name in input_cols)
            ):
                opened_at, closed_at, early_closings = cases.get(case_no) or (
                    _NO_TIMESTAMP,
                    _NO_TIMESTAMP,
                    [],
                )
                old_spans.setdefault(case_no, (opened_at, closed_at))
                if opens:
                    opened_at = min(opened_at, time)
                elif closes and time >= opened_at:
                    closed_at = min(closed_at, time)
                elif closes:
                    early_closings.append(time)
                cases[case_no], latest_time = (
                    opened_at,
                    closed_at,
                    early_closings,
                ), max(latest_time, time)

        spans = []
        for case_no, old_span in old_spans.items():
            cases[case_no] = resolve_span(*cases[case_no])
            new_span = cases[case_no][:2]
            spans.append(
                (
                    case_no,
                    latest_time,
                    *(no_span if new_span == old_span else new_span),
                    False,
                )
            )
            if old_span not in (new_span, no_span):
                spans.append((case_no, latest_time, *old_span, True))
        state.update((list(cases), *map(list, zip(*cases.values()))))
        yield pd.DataFrame(spans, columns=output_cols)

    events = milestones.select("case_no", _changed_at_micros(), "opens", "closes")
    spans = _group_by_shard(
        events.mapInPandas(drop_redundant_events, events.schema), num_shards
    ).applyInPandasWithState(
        update_state,
        f"case_no string, time long, opened long, closed long, {WITHDRAWN} boolean",
        "case_no array<string>, opened array<long>, closed array<long>, early array<array<long>>",
        "update",
        "NoTimeout",
    )
    timestamp_aliases = {
        "time": "changed_at",
        "opened": "opened_at",
        "closed": "closed_at",
    }
    timestamp_cols = [
        _micros_to_timestamp(micros_col).alias(name)
        for micros_col, name in timestamp_aliases.items()
    ]
    return spans.select("case_no", *timestamp_cols, WITHDRAWN)


def _group_by_shard(df: DataFrame, num_shards: int) -> GroupedData:
    return df.withColumn("shard", F.pmod(F.xxhash64("case_no"), num_shards)).groupBy(
        "shard"
    )


def _epoch() -> Column:
    return F.lit("1970-01-01").cast("timestamp_ntz")


def _changed_at_micros() -> Column:
    """Convert `changed_at` to epoch microseconds, since pandas timestamps have a limited range."""
    return (
        (seconds_between(_epoch(), F.col("changed_at")) * 1_000_000)
        .cast("long")
        .alias("time")
    )


def _micros_to_timestamp(micros_col: str) -> Column:
    micros = F.nullif(micros_col, F.lit(_NO_TIMESTAMP))
    return _epoch() + F.make_dt_interval(secs=micros.cast("decimal(18,0)") / 1_000_000)
