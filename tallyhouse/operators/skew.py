"""Salted many-to-one joins for skewed join keys.

Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle
and no downstream operator reuses its partitioning. That does not hold when the join is adjacent to
an aggregation on the join key, which is the usual case here.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

HOT_KEY_SETTING = "spark.tallyhouse.hotKeyRows"
HOT_KEY_ROWS = 100_000
TASK_ROWS_SETTING = "spark.tallyhouse.taskRows"
TASK_ROWS = 500_000

_SAMPLED_ROWS_PER_HOT_KEY = 50
_MAX_HOT_KEYS = 1000
# Salted keys are hash-partitioned, so each task needs several salts to balance the load.
_SALTS_PER_TASK = 8


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """Return a task count high enough to use every core and bound the rows per task."""
    rows_per_task = int(spark.conf.get(TASK_ROWS_SETTING, str(TASK_ROWS)))
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(row_count / rows_per_task)
    )


@dataclass(frozen=True)
class HotKeys:
    """Join key values too frequent for one task. ``lanes`` maps each to its number of salts.

    Salting only controls how rows are distributed across tasks. It never affects results.
    """

    column: str
    lanes: Mapping[object, int] = field(default_factory=dict)

    @classmethod
    def find(cls, df: DataFrame, column: str, row_count: int | None = None) -> HotKeys:
        """Detect hot keys by sampling a column, unless ``row_count`` is too low for any to exist.

        ``df`` can be any cheap DataFrame with the same hot keys, such as the source of the rows to
        be joined. Any key outside the top 1,000 accounts for less than 0.1% of the rows.
        """
        conf = df.sparkSession.conf
        min_rows = int(conf.get(HOT_KEY_SETTING, str(HOT_KEY_ROWS)))
        if row_count is not None and row_count < min_rows:
            return cls(column)
        num_partitions = int(conf.get("spark.sql.shuffle.partitions"))
        min_samples = min(min_rows, _SAMPLED_ROWS_PER_HOT_KEY)
        sample_counts = (
            df.select(column)
            .sample(min_samples / min_rows, seed=0)
            .groupBy(column)
            .count()
        )
        top_keys = (
            sample_counts.where(f"count >= {min_samples}")
            .orderBy(F.desc("count"))
            .take(_MAX_HOT_KEYS)
        )
        return cls(
            column,
            {
                value: _SALTS_PER_TASK * min(n // min_samples, num_partitions)
                for value, n in top_keys
            },
        )

    def join(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        how: str,
        spread_by: Sequence[str],
        also_on: Sequence[str] = (),
        tasks: int | None = None,
    ) -> DataFrame:
        """Join on ``column``, salting hot keys to distribute their rows across tasks.

        ``lookup_df`` should have few rows per key, as they are replicated for each salt. The salt
        is hashed from the ``spread_by`` columns, which should distinguish rows with the same key.
        ``how`` must be an inner join or any left join.

        Spark sizes join tasks by input bytes. If the output is much larger than the input, use
        ``tasks`` to set the minimum number of tasks.
        """

        def repartition_and_join(
            left: DataFrame, right: DataFrame, join_keys: list[str]
        ) -> DataFrame:
            return (left.repartition(tasks, *join_keys) if tasks else left).join(
                right, join_keys, how
            )

        join_keys = [self.column, *also_on]
        if not self.lanes:
            return repartition_and_join(df, lookup_df, join_keys)
        salt_count = self._lanes_of_row()
        return repartition_and_join(
            df.withColumn(
                "_lane", F.pmod(F.xxhash64(*spread_by), salt_count).cast("int")
            ),
            lookup_df.withColumn(
                "_lane", F.explode(F.sequence(F.lit(0), salt_count - 1))
            ),
            [*join_keys, "_lane"],
        ).drop("_lane")

    def _lanes_of_row(self) -> Column:
        key = F.col(self.column)
        non_null_hot_keys = {
            value: n for value, n in self.lanes.items() if value is not None
        }
        salt_count = F.when(key.isNull(), self.lanes.get(None, 1))
        if non_null_hot_keys:
            salt_count_map = F.map_from_arrays(
                F.lit(list(non_null_hot_keys)), F.lit(list(non_null_hot_keys.values()))
            )
            salt_count = salt_count.when(
                key.isin(*non_null_hot_keys), salt_count_map[key]
            )
        return salt_count.otherwise(1)
