"""Resolve the outcome of each ingested row after all deletes and id changes are applied.

Each id's timeline is split into intervals at its edits. Each interval is traced through the id
changes to its outcome (the ``fate`` struct): either its ``final_id`` or the ``removal`` request
that deletes it. Rows with the same outcome are versions of the same stored row. An interval that
ends because another row takes over the id contained no row, so both fields are null.
"""

from __future__ import annotations

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.edits.rulings import CHANGED, REMOVED, SENT, resolve_key_changes
from tallyhouse.operators.graph import connected_components
from tallyhouse.operators.skew import HotKeys
from tallyhouse.sources.scratch import materialize

ENTITIES = ("customer", "order")

_EVENT_COLUMNS = ("id", "time", "kind", "number", "new_id")


class EditRequests:
    """Removal and id change requests made on or before the ``as_of`` date."""

    def __init__(self, removals: DataFrame, key_changes: DataFrame, as_of: date):
        requests = (
            removals.selectExpr(
                "entity", "entity_id", "requested_at", f"{REMOVED}", "request_id"
            )
            .withColumn("new_id", F.lit(None))
            .union(
                key_changes.select(
                    "entity",
                    "old_id",
                    "changed_at",
                    F.lit(CHANGED),
                    "change_id",
                    "new_id",
                )
            )
            .toDF("entity", *_EVENT_COLUMNS)
            .where(F.col("time").cast("date") <= as_of)
        )
        is_complete = F.col("entity").isin(*ENTITIES) & F.expr(
            f"id IS NOT NULL AND (kind = {REMOVED} OR new_id IS NOT NULL)"
        )
        self.complete = requests.where(is_complete)
        self.incomplete = requests.where(~is_complete)

    @cached_property
    def linked_ids(self) -> DataFrame:
        """The connected ``component`` of each ``entity`` and ``id`` in the id change graph."""
        edges = self.complete.where(f"kind = {CHANGED}").selectExpr(
            "struct(entity, id) AS a", "struct(entity, new_id AS id) AS b"
        )
        components = connected_components(edges).selectExpr(
            "node.*", "component.id AS component"
        )
        return materialize(components)


class EditOutcomes:
    """Edit outcomes for one entity's rows, computed only for ids referenced by an edit.

    ``ingested_df`` contains the rows loaded from batches.
    """

    def __init__(self, entity: str, ingested_df: DataFrame, requests: EditRequests):
        self._key = f"{entity}_id"
        self._fate = f"{entity}_fate"
        self._sent = ingested_df
        entity_filter = F.col("entity") == entity
        self._asked = requests.complete.where(entity_filter)
        load_events = ingested_df.selectExpr(
            self._key, "CAST(batch_date AS TIMESTAMP_NTZ)", f"{SENT}", "0L", "NULL"
        )
        events = self._asked.select(*_EVENT_COLUMNS).union(load_events)
        change_outcomes = materialize(
            resolve_key_changes(
                events.join(requests.linked_ids.where(entity_filter), "id")
            )
        )
        self._changes = self._asked.where(f"kind = {CHANGED}").join(
            change_outcomes, "number"
        )
        self._ends = materialize(self._first_edit_of_each_day())

    def of(self, df: DataFrame) -> DataFrame:
        """Add ``<entity>_fate``, the outcome of the row that held ``<entity>_id`` at batch time.

        Ids must be unique within each batch.
        """
        references = df.selectExpr(f"{self._key} AS id", "batch_date", "NULL", "false")
        timeline = self._ends.union(references.join(self._ends, "id", "left_semi"))
        # An id has at most one reference and one edit per day, which bounds each window partition.
        latest_first_window = Window.partitionBy("id").orderBy(
            F.desc("day"), F.desc("is_edit")
        )
        outcomes = (
            timeline.withColumn(
                "fate", F.last("fate", ignorenulls=True).over(latest_first_window)
            )
            .where("NOT is_edit AND fate IS NOT NULL")
            .selectExpr(f"id AS {self._key}", "day AS batch_date", "fate")
        )
        default_outcome = (
            f"struct({self._key} AS final_id, CAST(NULL AS BIGINT) AS removal)"
        )
        return df.join(
            materialize(outcomes), [self._key, "batch_date"], "left"
        ).selectExpr(*df.columns, f"coalesce(fate, {default_outcome}) AS {self._fate}")

    def of_children(
        self, child_df: DataFrame, hot_keys: HotKeys, child_key: tuple[str, ...]
    ) -> DataFrame:
        """Add the parent's outcome and a ``has_parent`` flag to each child row.

        ``has_parent`` is true if the parent existed at batch time or the foreign key is null.
        Each distinct reference is resolved once, then joined to the children in one salted join.
        """
        references = materialize(child_df.select(self._key, "batch_date").distinct())
        parent_df = self.of(references).join(self._stored, self._fate, "left")
        has_parent = F.expr(f"{self._key} IS NULL OR (stored_on <= batch_date) IS TRUE")
        joined_df = hot_keys.join(
            child_df, parent_df, "left", child_key, also_on=["batch_date"]
        )
        return joined_df.withColumn("has_parent", has_parent).drop("stored_on")

    def refusals(self) -> DataFrame:
        """Return the requests that had no effect, with the rejection reason in ``refusal``."""
        applied_removals = self._stored.selectExpr(
            f"{self._fate}.removal AS number"
        ).dropna()
        unmatched_removals = self._asked.where(f"kind = {REMOVED}").join(
            applied_removals, "number", "left_anti"
        )
        return unmatched_removals.withColumn(
            "refusal", F.lit("unknown_id")
        ).unionByName(
            self._changes.where("refusal IS NOT NULL").drop("final_id", "removal")
        )

    @cached_property
    def _stored(self) -> DataFrame:
        """The earliest batch date on which a row was stored, for each outcome."""
        outcomes = self.of(self._sent.select(self._key, "batch_date"))
        return materialize(
            outcomes.groupBy(self._fate).agg(F.min("batch_date").alias("stored_on"))
        )

    def _first_edit_of_each_day(self) -> DataFrame:
        sort_key = "struct(time, kind, number)"
        accepted_changes = self._changes.where("refusal IS NULL")
        removals = self._asked.where(f"kind = {REMOVED}")
        return (
            accepted_changes.selectExpr(
                "id", f"{sort_key} AS moment", "final_id", "removal"
            )
            .union(accepted_changes.selectExpr("new_id", sort_key, "NULL", "NULL"))
            .union(removals.selectExpr("id", sort_key, "NULL", "number"))
            .groupBy("id", F.expr("CAST(moment.time AS DATE) AS day"))
            .agg(F.expr("min_by(struct(final_id, removal), moment) AS fate"))
            .withColumn("is_edit", F.lit(True))
        )
