"""Ranks and running totals over groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tallyhouse.session import create_small_dataframe
from tallyhouse.sources.scratch import materialize


def with_preceding_aggregates(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column | str],
    sums: Mapping[str, Column],
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running sums and maxima within each group, excluding the current row.

    With no preceding rows, a sum is 0 and a maximum is null; summing 1 gives a zero-based rank.
    ``order_by`` must have no ties within a group.

    A plain window would sort a whole group in one task. Instead, this range-partitions the rows
    evenly, runs the window within each partition, and applies offsets from earlier partitions.
    """
    agg_exprs = {name: F.sum(value) for name, value in sums.items()}
    agg_exprs |= {name: F.max(value) for name, value in (maxima or {}).items()}

    # Range boundaries are sampled, so materialize the partition assignment before using it twice.
    repartitioned_df = df.repartitionByRange(*partition_by, *order_by)
    ranged_df = materialize(
        repartitioned_df.withColumn("_range", F.spark_partition_id())
    )

    # Only a range's last group can continue in the next, so collect and broadcast one row per range.
    last_groups = (
        ranged_df.groupBy("_range", *partition_by)
        .agg(*(agg_expr.alias(name) for name, agg_expr in agg_exprs.items()))
        .groupBy("_range")
        .agg(F.max(F.struct(*partition_by, *agg_exprs)).alias("last"))
        .select("_range", "last.*")
    )
    last_group_rows = sorted(last_groups.collect(), key=lambda row: row["_range"])
    offsets = create_small_dataframe(
        df.sparkSession,
        _compute_range_offsets(last_group_rows, partition_by, sums),
        last_groups.schema,
    )

    join_key = F.struct("_range", *partition_by)
    preceding_window = Window.partitionBy("_range", *partition_by).orderBy(*order_by)
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)

    def build_running_aggregate(name: str) -> Column:
        local_agg = agg_exprs[name].over(preceding_window)
        offset = F.col("_carry")[name]
        if name in sums:
            return F.coalesce(local_agg, F.lit(0)) + F.coalesce(offset, F.lit(0))
        return F.greatest(local_agg, offset)

    offsets = offsets.select(
        join_key.alias("_piece"), F.struct(*agg_exprs).alias("_carry")
    )
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        ranged_df.repartitionById(num_partitions, "_range")
        .join(F.broadcast(offsets), join_key == F.col("_piece"), "left")
        .select(
            *df.columns,
            *(build_running_aggregate(name).alias(name) for name in agg_exprs),
        )
    )


def _compute_range_offsets(
    last_group_rows: Sequence[Row], group_cols: Sequence[str], sum_cols: Collection[str]
) -> Iterator[tuple]:
    """Yield each range's offset: the previous range's last group and its cumulative aggregates."""
    prev_offset: dict = {}
    for row, next_row in pairwise(last_group_rows):
        offset = row.asDict() | {"_range": next_row["_range"]}
        if prev_offset and all(
            prev_offset[name] == offset[name] for name in group_cols
        ):
            for name in offset.keys() - {"_range", *group_cols}:
                non_null_values = [
                    value
                    for value in (prev_offset[name], offset[name])
                    if value is not None
                ]
                offset[name] = (
                    (sum if name in sum_cols else max)(non_null_values)
                    if non_null_values
                    else None
                )
        yield tuple(offset.values())
        prev_offset = offset
