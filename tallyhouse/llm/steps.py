"""Building blocks for operators that take several passes over the corpus."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.documents import DOCUMENT_KEY
from tallyhouse.operators.sieve import SIEVE_WORDS, split_by_bloom_filter
from tallyhouse.operators.skew import HotKeys
from tallyhouse.sources.scratch import (
    materialize,
    materialize_with_metrics,
    create_scratch_folder,
    scratch_scope,
    write_with_metrics,
)

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def run_and_materialize(
    step: Callable[..., DataFrame], df: DataFrame, *args
) -> DataFrame:
    """Materialize ``step(df, *args)`` in the shared scratch folder and clean up intermediate data.

    The step's intermediate tables are deleted, and Spark drops each pass's shuffle files when the
    pass ends. Peak disk usage is therefore that of the largest pass, not the sum of all passes.
    """
    spark = df.sparkSession
    path = create_scratch_folder(spark, "rows")
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        with scratch_scope():
            result = step(df, *args)
            write_with_metrics(result, path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_setting)
    return spark.read.schema(result.schema).parquet(path)


def split_affected_rows(
    df: DataFrame, findings: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split keyed rows into those that may match the materialized ``findings`` and the rest.

    The unaffected rows can then skip the shuffle. If the findings would saturate the Bloom filter,
    all rows are treated as affected.
    """
    if findings.count() > 64 * SIEVE_WORDS:
        return df, df.where(F.lit(False))
    return split_by_bloom_filter(df, findings, "place")


def join_findings(df: DataFrame, findings: DataFrame) -> DataFrame:
    """Left join on ``DOCUMENT_KEY``, shuffling only the documents that may have findings."""
    affected, unaffected = split_affected_rows(df, findings)
    return affected.join(findings, list(DOCUMENT_KEY), "left").unionByName(
        unaffected, allowMissingColumns=True
    )


def find_later_occurrences(df: DataFrame, key: str, *order_by: str) -> DataFrame:
    """Return the rows that follow the first row with the same ``key``, ordered by ``order_by``.

    Each gets an ``earliest`` struct holding the ordering columns of its key's first row, so a key
    that occurs n times yields n - 1 rows rather than all pairs. First rows are found by
    aggregation. Hot keys use a salted join, and because both sides are materialized, AQE can
    split any remaining skewed partitions.
    """
    df, metrics = materialize_with_metrics(df)
    earliest = materialize(
        df.groupBy(key)
        .agg(
            F.min(F.struct(*order_by)).alias("earliest"),
            F.count("*").alias("occurrences"),
        )
        .where("occurrences > 1")
        .drop("occurrences")
    )
    hot_keys = HotKeys.find(df, key, metrics["row_count"])
    return hot_keys.join(df, earliest, "inner", order_by).where(
        F.struct(*order_by) > F.col("earliest")
    )
