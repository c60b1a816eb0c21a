"""Scratch storage for intermediate tables in the cluster's shared checkpoint directory."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyhouse.errors import WarehouseError
from tallyhouse.sources.folders import TemporaryFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_SCOPE: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a temporary folder accessible to all executors and return its URI."""
    base_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        if not is_local_mode(spark):
            raise WarehouseError(
                f"set {SHARED_FOLDER_SETTING} to a folder that executors share"
            )
        base_dir = tempfile.gettempdir()
    folder = TemporaryFolder(spark, base_dir, f"tallyhouse-{purpose}")
    if (scope := _SCOPE.get()) is not None:
        scope.append(folder)
    return folder.uri


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders created in the block. Required for long-running jobs."""
    created_folders: list[TemporaryFolder] = []
    token = _SCOPE.set(created_folders)
    try:
        yield
    finally:
        _SCOPE.reset(token)
        for folder in created_folders:
            folder.remove()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where tasks run as threads in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def write_with_metrics(
    rows: DataFrame,
    path: str,
    *measures: Column,
    partition_by: Sequence[str] = (),
    unwritten: Sequence[str] = (),
) -> dict:
    """Append rows as Parquet and return ``row_count`` and ``measures``, observed during the write.

    Columns in ``unwritten`` are available to the metrics but dropped from the output.
    """
    observation = Observation()
    observed_df = rows.observe(observation, F.expr("count(1) AS row_count"), *measures)
    writer = observed_df.drop(*unwritten).write
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
    writer.mode("append").partitionBy(*partition_by).parquet(path)
    return observation.get


def materialize_with_metrics(
    rows: DataFrame, *measures: Column
) -> tuple[DataFrame, dict]:
    """Like ``materialize``, but also return ``row_count`` and the given aggregates."""
    spark = rows.sparkSession
    path = create_scratch_folder(spark, "rows")
    metrics = write_with_metrics(rows, path, *measures)
    return spark.read.schema(rows.schema).parquet(path), metrics


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once by writing it to shared scratch storage and reading it back.

    This truncates the lineage, survives executor loss, allows column pruning on each read and
    gives the optimizer accurate size statistics.
    """
    return materialize_with_metrics(rows)[0]
