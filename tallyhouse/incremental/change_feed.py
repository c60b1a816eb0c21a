"""The order change feed: the inserted and updated records in each export."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType

from tallyhouse.schemas import ORDERS, TableSpec

ORDER_CHANGES = TableSpec(
    "order_changes",
    {
        **ORDERS.batch_columns,
        "change": StringType(),
        "previous_batch": DateType(),
        "changed_columns": StringType(),
    },
    key=("order_id", "batch_date"),
    partition_by=("batch_date",),
)


def detect_changes(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return each key's first row and any row that differs from its previous version.

    Comparisons are null-safe. Adds ``change``, ``previous_batch`` and ``changed_columns``. A key
    has at most one row per batch, which bounds the window partition size.
    """
    value_cols = [name for name in df.columns if name not in (*key, "batch_date")]
    window = Window.partitionBy(*key).orderBy("batch_date")
    diff_sql = ", ".join(
        f"if({name} <=> previous.{name}, NULL, '{name}')" for name in value_cols
    )
    return (
        df.withColumn(
            "previous", F.lag(F.struct("batch_date", *value_cols)).over(window)
        )
        .selectExpr(
            *df.columns,
            "if(previous IS NULL, 'insert', 'update') AS change",
            "previous.batch_date AS previous_batch",
            f"if(previous IS NULL, NULL, concat_ws(',', {diff_sql})) AS changed_columns",
        )
        .where("changed_columns IS DISTINCT FROM ''")
    )
