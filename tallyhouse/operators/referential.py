"""Referential actions on child tables: set null, cascade delete and cascade update."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.skew import HotKeys


@dataclass(frozen=True)
class ForeignKeyReference:
    """Child table rows with foreign key ``hot.column`` and primary key ``key``."""

    rows: DataFrame
    key: tuple[str, ...]
    hot: HotKeys

    def without(self, deleted_ids: DataFrame) -> DataFrame:
        """Drop rows that reference a deleted id (ON DELETE CASCADE)."""
        return self._join(deleted_ids.select(self.hot.column), "left_anti")

    def detached_from(self, deleted_ids: DataFrame) -> DataFrame:
        """Set foreign keys that reference a deleted id to null (ON DELETE SET NULL)."""
        fk_col = self.hot.column
        deletion_flags = (
            deleted_ids.select(fk_col).distinct().withColumn("_gone", F.lit(True))
        )
        return self._join(deletion_flags, "left", f"if(_gone, NULL, {fk_col})")

    def rekeyed(self, key_changes: DataFrame) -> DataFrame:
        """Replace each ``old_id`` foreign key with its single ``new_id`` (ON UPDATE CASCADE)."""
        fk_col = self.hot.column
        id_mapping = key_changes.selectExpr(f"old_id AS {fk_col}", "new_id AS _new_id")
        return self._join(id_mapping, "left", f"coalesce(_new_id, {fk_col})")

    def _join(
        self, parent_df: DataFrame, how: str, new_fk_expr: str | None = None
    ) -> DataFrame:
        joined_df = self.hot.join(self.rows, parent_df, how, spread_by=self.key)
        if new_fk_expr:
            joined_df = joined_df.withColumn(self.hot.column, F.expr(new_fk_expr))
        return joined_df.select(*self.rows.columns)


def validate_key_changes(key_changes: DataFrame, existing_ids: DataFrame) -> DataFrame:
    """Return each distinct ``old_id``/``new_id`` pair with its rejection reason in ``refusal``.

    ``refusal`` is null for valid pairs: the old id exists, the new id does not, and no other pair
    claims either. All valid pairs can be applied at once without violating the primary key.
    ``existing_ids`` must have exactly one column.
    """
    pairs = key_changes.select("old_id", "new_id").dropna().distinct()
    existing_df = existing_ids.toDF("id").selectExpr(
        "id", "CAST(NULL AS STRING) AS other"
    )

    def find_id_errors(id_col: str, other_col: str, existence_check: str) -> DataFrame:
        error_expr = (
            f"CASE {existence_check} WHEN pairs > 1 THEN '{id_col}_contested' END"
        )
        return (
            pairs.select(id_col, other_col)
            .union(existing_df)
            .groupBy(id_col)
            .agg(
                F.expr(f"count({other_col}) AS pairs"),
                F.expr(f"bool_or({other_col} IS NULL) AS stored"),
            )
            .where("pairs > 0")
            .selectExpr(id_col, f"{error_expr} AS {id_col}_fault")
            .where(f"{id_col}_fault IS NOT NULL")
        )

    old_id_errors = find_id_errors(
        "old_id", "new_id", "WHEN NOT stored THEN 'old_id_unknown'"
    )
    new_id_errors = find_id_errors(
        "new_id", "old_id", "WHEN stored THEN 'new_id_taken'"
    )
    checked_pairs = HotKeys.find(key_changes, "old_id").join(
        pairs, old_id_errors, "left", ["new_id"]
    )
    checked_pairs = HotKeys.find(key_changes, "new_id").join(
        checked_pairs, new_id_errors, "left", ["old_id"]
    )
    return checked_pairs.selectExpr(
        "old_id", "new_id", "coalesce(old_id_fault, new_id_fault) AS refusal"
    )
