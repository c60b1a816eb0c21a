"""Delete and rekey parent rows, propagating the changes to child rows.

Both tables are fully rewritten so that no old ids remain in their current data.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tallyhouse.operators.referential import ForeignKeyReference, validate_key_changes
from tallyhouse.operators.skew import HotKeys
from tallyhouse.schemas import DIM_CUSTOMER, FACT_ORDER, FACT_ORDER_ITEM, TableSpec
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import materialize
from tallyhouse.warehouse.catalog import Warehouse


@dataclass(frozen=True)
class Relation:
    """A foreign key. ``entity`` identifies the parent in removal requests and key changes."""

    entity: str
    parent: TableSpec
    child: TableSpec
    column: str
    delete_cascades: bool

    def delete(self, warehouse: Warehouse, requests: DataFrame, run: str) -> None:
        """Delete the requested parents that exist, applying CASCADE or SET NULL to child rows."""
        parent_ref, child_ref = self._stored(warehouse, run)
        keys_to_delete = (
            self._addressed(requests)
            .selectExpr(f"entity_id AS {self.column}")
            .distinct()
            .intersect(warehouse[self.parent].keys(before=run))
        )
        on_delete = (
            child_ref.without if self.delete_cascades else child_ref.detached_from
        )
        self._rewrite(
            warehouse,
            parent_ref.without(keys_to_delete),
            on_delete(keys_to_delete),
            run,
        )

    def rekey(self, warehouse: Warehouse, changes: DataFrame, run: str) -> DataFrame:
        """Apply all parent id changes at once to both tables. Report and return rejected ones."""
        parent_ref, child_ref = self._stored(warehouse, run)
        validated_changes = materialize(
            validate_key_changes(
                self._addressed(changes), warehouse[self.parent].keys(before=run)
            )
        )
        accepted_changes = validated_changes.where("refusal IS NULL")
        self._rewrite(
            warehouse,
            parent_ref.rekeyed(accepted_changes),
            child_ref.rekeyed(accepted_changes),
            run,
        )
        rejections_spec = TableSpec(
            f"refused_{self.entity}_id_changes",
            dict.fromkeys(validated_changes.columns, StringType()),
        )
        return warehouse.report(
            rejections_spec, validated_changes.where("refusal IS NOT NULL")
        )

    def _addressed(self, edits: DataFrame) -> DataFrame:
        return edits.where(F.col("entity") == self.entity)

    def _stored(
        self, warehouse: Warehouse, run: str
    ) -> tuple[ForeignKeyReference, ForeignKeyReference]:
        parent = warehouse[self.parent]
        child = warehouse[self.child]
        hot_keys = child.hot_keys(self.column, before=run)
        return (
            ForeignKeyReference(
                parent.read(before=run), parent.key, HotKeys(self.column)
            ),
            ForeignKeyReference(child.read(before=run), child.key, hot_keys),
        )

    def _rewrite(
        self, warehouse: Warehouse, parent_df: DataFrame, child_df: DataFrame, run: str
    ) -> None:
        staged_writes = run_concurrently(
            warehouse.spark,
            partial(warehouse[self.child].draft().write, child_df),
            partial(warehouse[self.parent].draft().write, parent_df),
        )
        for staged_write in staged_writes:
            staged_write.publish(snapshot=True, run=run)


CUSTOMER_ORDERS = Relation(
    "customer", DIM_CUSTOMER, FACT_ORDER, "customer_id", delete_cascades=False
)
ORDER_ITEMS = Relation(
    "order", FACT_ORDER, FACT_ORDER_ITEM, "order_id", delete_cascades=True
)
