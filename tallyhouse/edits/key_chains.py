"""Resolve chains of id changes so that old ids can be remapped in one step."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.graph import resolve_chains


def resolve_final_ids(key_changes: DataFrame) -> DataFrame:
    """Map each changed id to its final id, following only the latest change per id.

    Chains that start in or lead into a cycle are ``cyclic``, with null ``final_id`` and ``hops``.
    """
    edges = (
        key_changes.where("old_id <> new_id")
        .groupBy("entity", "old_id")
        .agg(F.expr("max_by(new_id, struct(changed_at, change_id)) AS new_id"))
        .selectExpr(
            "struct(entity, old_id AS id) AS source",
            "struct(entity, new_id AS id) AS target",
        )
    )
    return resolve_chains(edges).selectExpr(
        "source.entity",
        "source.id AS old_id",
        "target.id AS final_id",
        "CAST(hops AS INT) AS hops",
        "target IS NULL AS cyclic",
    )
