"""Raw record audits that report every error, unlike a load, which fails on the first.

Each audit takes one feed's raw records: non-null string columns plus ``batch_date``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.constraints import find_primary_key_violations
from tallyhouse.schemas import Feed


def find_field_errors(raw: DataFrame, feed: Feed) -> DataFrame:
    """Return each distinct invalid value per column and batch, with its error reason and count."""
    error_exprs = {
        f"_{name}": field_type.fault(name) for name, field_type in feed.forms.items()
    }
    stack_args = ", ".join(f"'{name}', {name}, _{name}" for name in feed.forms)
    return (
        raw.withColumns(error_exprs)
        .selectExpr(
            "batch_date",
            f"stack({len(error_exprs)}, {stack_args}) AS (column_name, raw_value, reason)",
        )
        .where("reason IS NOT NULL")
        .groupBy("batch_date", "column_name", "raw_value", "reason")
        .agg(F.expr("count(1) AS record_count"))
    )


def find_key_violations(raw: DataFrame, feed: Feed) -> DataFrame:
    """Find keys that are duplicated within a file (by parsed value) or have an invalid item number.

    ``distinct_records`` is 1 when the records are exact duplicates.
    """
    id_field, *number_fields = feed.key
    number_cols: list[Column] = [feed.forms[name].value(name) for name in number_fields]
    keyed = raw.withColumns(
        {
            "key_id": F.col(id_field),
            "item_number": number_cols[0] if number_cols else F.lit(0),
        }
    )
    violations = find_primary_key_violations(
        keyed,
        ["batch_date", "key_id", "item_number"],
        F.count_distinct(*feed.forms).alias("distinct_records"),
    )
    return (
        violations
        if number_cols
        else violations.withColumn("item_number", F.lit(None).cast("int"))
    )


def profile_columns(raw: DataFrame, feed: Feed) -> DataFrame:
    """Compute empty counts, distinct counts and length ranges for each column of each file."""
    return (
        raw.unpivot("batch_date", list(feed.forms), "column_name", "text")
        .groupBy("batch_date", "column_name", "text")
        .agg(F.expr("count(1) AS records"))
        .withColumn("size", F.expr("nullif(length(text), 0)"))
        .groupBy("batch_date", "column_name")
        .agg(
            F.expr("sum(records) AS record_count"),
            F.expr("sum(if(text = '', records, 0)) AS empty_count"),
            F.expr("sum(if(text = 'NULL', records, 0)) AS null_word_count"),
            F.expr("count(size) AS distinct_values"),
            F.expr("min(size) AS min_length"),
            F.expr("max(size) AS max_length"),
        )
    )
