"""Read and write bucketed Parquet directories, so joins on the bucket key avoid a shuffle.

Spark only supports bucketing through a catalog. Only the directory needs to persist here, so it
is registered as an external table just long enough to plan the query.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.sources.folders import Folder

BUCKET_BYTES_SETTING = "spark.tallyhouse.bucketBytes"
BUCKET_BYTES = 128 * 2**20


def estimate_bucket_count(rows: DataFrame) -> int:
    """Estimate the bucket count from source file sizes, capped at the shuffle partition count."""
    conf = rows.sparkSession.conf
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    total_bytes = sum(
        int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size())
    )
    num_buckets = math.ceil(
        total_bytes / int(conf.get(BUCKET_BYTES_SETTING, str(BUCKET_BYTES)))
    )
    return max(1, min(num_buckets, int(conf.get("spark.sql.shuffle.partitions"))))


def write_bucketed(
    rows: DataFrame,
    path: str,
    key: Sequence[str],
    buckets: int,
    *measures: Column,
    unwritten: Sequence[str] = (),
) -> dict:
    """Like ``write_with_metrics``, but write one sorted file per bucket to an empty directory."""
    spark = rows.sparkSession
    observation = Observation()
    repartitioned = rows.repartition(buckets, *key)
    observed = repartitioned.observe(
        observation, F.expr("count(1) AS row_count"), *measures
    )
    with _temporary_table(spark) as table_name:
        writer = observed.drop(*unwritten).write.bucketBy(buckets, *key).sortBy(*key)
        writer.saveAsTable(
            table_name, format="parquet", path=Folder(spark, path).full_uri
        )
    return observation.get


def read_bucketed(
    spark: SparkSession, path: str, schema: StructType, key: Sequence[str], buckets: int
) -> DataFrame:
    key_cols = ", ".join(f"`{name}`" for name in key)
    with _temporary_table(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet CLUSTERED BY ({key_cols})"
            f" SORTED BY ({key_cols}) INTO {buckets} BUCKETS LOCATION :folder",
            {"folder": Folder(spark, path).full_uri},
        )
        return spark.table(table_name)


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit. External tables keep their files."""
    table_name = f"tallyhouse_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
