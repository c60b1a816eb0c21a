"""Validate id changes against key constraints and resolve the outcome of each changed row.

A change is accepted if its old id exists at that time and its new id does not. This depends on
earlier changes in the same connected component of ids. Small components are processed
chronologically in a single task. Large ones are resolved with joins and windows over slices of
their events, so no task receives all of them, even if they all reference the same id.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain, groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.operators.graph import resolve_chains
from tallyhouse.sources.scratch import materialize, materialize_with_metrics

# Tie-break order for events with the same timestamp: batch loads, removals, then id changes.
SENT, REMOVED, CHANGED = range(3)

# Maximum number of events per component, or per id, that a single task must process together.
EVENTS_TOGETHER = 1 << 15

_OUTCOME_SCHEMA = "number long, refusal string, final_id string, removal long"
_OUTCOME_BATCH_SIZE = 10_000


def resolve_key_changes(events: DataFrame) -> DataFrame:
    """Return each change's ``number`` with its ``refusal``, or its row's ``final_id`` or ``removal``.

    ``events`` must have the columns ``id``, ``component``, ``time``, ``kind``, ``number`` and
    ``new_id`` (set only for id changes).
    """
    events = materialize(events)
    large_components, metrics = materialize_with_metrics(
        events.groupBy("component").count().where(F.col("count") > EVENTS_TOGETHER)
    )
    if not metrics["row_count"]:
        return _resolve_sequentially(events)
    small_component_events, large_component_events = (
        events.join(F.broadcast(large_components), "component", how)
        for how in ("left_anti", "left_semi")
    )
    return _resolve_sequentially(small_component_events).unionByName(
        _resolve_distributed(large_component_events), allowMissingColumns=True
    )


def _resolve_sequentially(events: DataFrame) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(_OUTCOME_SCHEMA))

    def resolve_component(component_events: Iterable[dict]) -> Iterator[dict]:
        changes_by_id: dict[str, list[int]] = {}
        for event in component_events:
            current_id, new_id, number = event["id"], event["new_id"], event["number"]
            if event["kind"] == SENT:
                changes_by_id.setdefault(current_id, [])
            elif event["kind"] == REMOVED:
                yield from (
                    {"number": n, "removal": number}
                    for n in changes_by_id.pop(current_id, [])
                )
            elif current_id not in changes_by_id:
                yield {"number": number, "refusal": "unknown_id"}
            elif new_id in changes_by_id:
                yield {"number": number, "refusal": "new_id_taken"}
            else:
                changes_by_id[new_id] = changes_by_id.pop(current_id)
                changes_by_id[new_id].append(number)
        for final_id, change_numbers in changes_by_id.items():
            yield from ({"number": n, "final_id": final_id} for n in change_numbers)

    def resolve_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        groups = groupby(rows, key=lambda event: event["component"])
        outcomes = chain.from_iterable(resolve_component(group) for _, group in groups)
        while chunk := list(islice(outcomes, _OUTCOME_BATCH_SIZE)):
            yield pa.RecordBatch.from_pylist(chunk, schema)

    return (
        events.repartition("component")
        .sortWithinPartitions("component", "time", "kind", "number")
        .mapInArrow(resolve_partition, _OUTCOME_SCHEMA)
    )


def _resolve_distributed(events: DataFrame) -> DataFrame:
    sorted_events = events.orderBy("time", "kind", "number", "id").drop(
        "component", "time"
    )
    events = materialize(
        sorted_events.withColumn("position", F.monotonically_increasing_id())
    )
    changes = _with_id_existence_flags(events).withColumn(
        "refusal",
        F.when(~F.col("has_old"), "unknown_id").when(F.col("has_new"), "new_id_taken"),
    )
    accepted_changes = changes.where("refusal IS NULL").select(*events.columns)
    rejected_changes = changes.where("refusal IS NOT NULL").select("number", "refusal")
    outcomes = _ends(accepted_changes, events.where(f"kind = {REMOVED}"))
    return rejected_changes.unionByName(outcomes, allowMissingColumns=True)


def _with_id_existence_flags(events: DataFrame) -> DataFrame:
    """Return the changes with ``has_old`` and ``has_new``: whether each id existed just before.

    Accepted or not, after a change the new id exists if the old one did, and the old id is unused
    if the new one was. One iteration therefore resolves all requests for an id, given the state of
    the other ids they reference. All changes are initially assumed to be accepted. Each iteration
    corrects at least the earliest wrong flags, so one with no corrections means convergence.
    A chain of dependent corrections takes one iteration per link.
    """
    known_states = events.where(f"kind <> {CHANGED}").selectExpr(
        "id", "position", f"kind = {SENT} AS value", "CAST(NULL AS BOOLEAN) AS is_old"
    )
    changes = events.where(f"kind = {CHANGED}").selectExpr(
        "*", "true has_old", "false has_new"
    )
    while True:
        old_id_states = changes.selectExpr(
            "id", "position", "if(has_new OR id = new_id, NULL, false)", "true"
        )
        new_id_states = changes.selectExpr(
            "new_id", "position", "if(has_old AND id <> new_id, true, NULL)", "false"
        )
        existence_flags = (
            _with_previous_value(known_states.union(old_id_states).union(new_id_states))
            .where("is_old IS NOT NULL")
            .groupBy("position")
            .agg(
                F.expr("any(is_old AND previous IS TRUE) AS old_found"),
                F.expr("any(NOT is_old AND previous IS TRUE) AS new_found"),
            )
        )
        changes, metrics = materialize_with_metrics(
            changes.join(existence_flags, "position").selectExpr(
                *events.columns,
                "old_found AS has_old",
                "new_found AS has_new",
                "has_old <> old_found OR has_new <> new_found AS corrected",
            ),
            F.expr("count_if(corrected) AS corrected"),
        )
        if not metrics["corrected"]:
            return changes


def _ends(accepted_changes: DataFrame, removals: DataFrame) -> DataFrame:
    """Follow each changed row through its later edits and return the outcome of the last one."""
    edits = accepted_changes.union(removals)
    outgoing_edits = edits.selectExpr(
        "id", "-position AS position", "position AS value"
    )
    edges = (
        _with_previous_value(
            outgoing_edits.union(
                accepted_changes.selectExpr("new_id", "-position", "NULL")
            )
        )
        .where("value IS NULL AND previous IS NOT NULL")
        .selectExpr("-position AS source", "previous AS target")
    )
    last_edits = materialize(
        accepted_changes.selectExpr("number", "position AS source")
        .join(resolve_chains(edges), "source", "left")
        .selectExpr("number", "coalesce(target, source) AS position")
    )
    outcomes = edits.selectExpr(
        "position",
        "new_id AS final_id",
        f"if(kind = {REMOVED}, number, NULL) AS removal",
    )
    return last_edits.join(outcomes, "position").drop("position")


def _with_previous_value(df: DataFrame) -> DataFrame:
    """Add ``previous``, the last non-null ``value`` for the same id at an earlier ``position``."""

    def previous_non_null(order_col: str, *partition_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(order_col)
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return F.last("value", ignorenulls=True).over(preceding_window)

    df = df.withColumn("slice", F.expr(f"position DIV {EVENTS_TOGETHER}"))
    carryover_df = (
        df.groupBy("id", "slice")
        .agg(F.expr("max_by(value, if(value IS NULL, NULL, position)) AS value"))
        .select("id", "slice", previous_non_null("slice", "id").alias("carried"))
    )
    previous_value = F.coalesce(previous_non_null("position", "id", "slice"), "carried")
    return df.join(carryover_df, ["id", "slice"]).withColumn("previous", previous_value)
