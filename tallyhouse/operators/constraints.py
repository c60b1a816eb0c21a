"""Checks for primary and foreign key constraints, which Parquet does not enforce."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.errors import PrimaryKeyError


def find_primary_key_violations(
    df: DataFrame, key_cols: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Return keys that are duplicated or contain nulls, with ``record_count`` and ``agg_exprs``."""
    has_null_key = " OR ".join(f"{name} IS NULL" for name in key_cols)
    key_counts = df.groupBy(*key_cols).agg(
        F.expr("count(1) AS record_count"), *agg_exprs
    )
    return key_counts.where(f"record_count > 1 OR {has_null_key}")


def require_primary_key(df: DataFrame, key_cols: Sequence[str], target: str) -> None:
    """Raise ``PrimaryKeyError`` with an example if any key is duplicated or contains a null."""
    violation = (
        find_primary_key_violations(df, key_cols)
        .select(*key_cols)
        .orderBy(*key_cols)
        .first()
    )
    if violation is not None:
        raise PrimaryKeyError(f"{target}: repeated or null key {violation.asDict()}")


def get_first_batch_dates(df: DataFrame, key_col: str) -> DataFrame:
    """Return the earliest batch date for each key as ``first_batch``."""
    return df.groupBy(key_col).agg(F.min("batch_date").alias("first_batch"))


def find_missing_parents(
    child_df: DataFrame, parent_df: DataFrame, key_col: str
) -> DataFrame:
    """Find foreign keys whose parent had not arrived as of the child's batch.

    Returns one row per ``batch_date`` and key, with ``child_rows`` and the parent's
    ``first_batch``, which is null if the parent never arrives. Null foreign keys are allowed.
    Child rows are aggregated before the join, so a heavily referenced parent causes no skew.
    """
    reference_counts = (
        child_df.where(f"{key_col} IS NOT NULL")
        .groupBy("batch_date", key_col)
        .agg(F.expr("count(1) AS child_rows"))
    )
    return reference_counts.join(
        get_first_batch_dates(parent_df, key_col), key_col, "left"
    ).where("first_batch IS NULL OR first_batch > batch_date")
