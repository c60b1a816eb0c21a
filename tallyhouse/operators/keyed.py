"""Operators on tables with a primary key."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructField, StructType

from tallyhouse.errors import MissingColumnsError


def get_latest_records(
    df: DataFrame, key_cols: Sequence[str], by: str = "batch_date"
) -> DataFrame:
    """Return the latest record for each key according to ``by``, which must not be null.

    With one row per key and batch, the number of batches bounds each window and there is nothing
    to combine map-side. Using ``lead`` sorts once, whereas filtering on ``row_number`` would sort
    twice. Deduplicate first if the input may contain many duplicates.
    """
    successor = F.lead(by).over(Window.partitionBy(*key_cols).orderBy(by))
    return (
        df.withColumn("_successor", successor)
        .where("_successor IS NULL")
        .drop("_successor")
    )


def align_to_schema(df: DataFrame, schema: StructType, target: str) -> DataFrame:
    """Align columns to a schema by name: drop extras, reorder, cast, and replace NaN with null.

    Raises an error listing every missing column, whereas ``DataFrame.to`` would fill in nulls.
    """
    source_types = dict(df.dtypes)
    missing_cols = [name for name in schema.names if name not in source_types]
    if missing_cols:
        raise MissingColumnsError(target, missing_cols)

    def nan_to_null(name: str) -> str:
        return (
            f"nanvl(`{name}`, NULL)"
            if source_types[name] in ("float", "double")
            else f"`{name}`"
        )

    return df.selectExpr(
        *(
            f"CAST({nan_to_null(f.name)} AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in schema
        )
    )


def align_and_flag_overflow(
    df: DataFrame, schema: StructType, target: str, max_lengths: Mapping[str, int]
) -> DataFrame:
    """Apply ``align_to_schema`` and add ``_over_limit``: the first overflowing column, or null.

    An overflowing decimal becomes null and is flagged, whereas a plain cast would fail the job or
    hide the overflow.
    """
    source_types = {field.name: field.dataType for field in df.schema}
    decimal_casts = {
        field.name: f"try_cast(`{field.name}` AS {field.dataType.simpleString()})"
        for field in schema
        if isinstance(field.dataType, DecimalType)
        and source_types.get(field.name, field.dataType) != field.dataType
    }
    overflow_checks = {
        name: f"length(`{name}`) > {limit}" for name, limit in max_lengths.items()
    }
    overflow_checks |= {
        name: f"`{name}` IS NOT NULL AND {cast} IS NULL"
        for name, cast in decimal_casts.items()
    }
    flag_exprs = [
        f"if({check}, '{name}', NULL)" for name, check in overflow_checks.items()
    ]
    wide_fields = [
        StructField(f.name, source_types[f.name]) if f.name in decimal_casts else f
        for f in schema
    ]
    return align_to_schema(df, StructType(wide_fields), target).selectExpr(
        *(
            f"{decimal_casts.get(name, f'`{name}`')} AS `{name}`"
            for name in schema.names
        ),
        f"coalesce({', '.join([*flag_exprs, 'string(NULL)'])}) AS _over_limit",
    )


def upsert_rows(
    existing_df: DataFrame,
    incoming_df: DataFrame,
    key_cols: Sequence[str],
    keys_to_replace: DataFrame | None = None,
) -> DataFrame:
    """Return all incoming rows plus the existing rows whose key is not among them.

    If ``incoming_df`` has been filtered, pass its original keys as ``keys_to_replace``.
    """
    keys = (incoming_df if keys_to_replace is None else keys_to_replace).select(
        *key_cols
    )
    return incoming_df.unionByName(
        existing_df.join(keys, list(key_cols), "left_anti")
    ).select(*existing_df.columns)


def find_changed_rows(
    incoming_df: DataFrame, existing_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return new or modified incoming rows, with ``change`` set to ``insert`` or ``update``."""
    row_struct = F.struct(*existing_df.columns)
    return (
        incoming_df.join(
            existing_df.select(*key_cols, row_struct.alias("_stored")),
            list(key_cols),
            "left",
        )
        .where(~row_struct.eqNullSafe(F.col("_stored")))
        .selectExpr(
            *incoming_df.columns, "if(_stored IS NULL, 'insert', 'update') AS change"
        )
    )


def drop_stale_rows(
    incoming_df: DataFrame,
    existing_df: DataFrame,
    key_cols: Sequence[str],
    by: str = "batch_date",
) -> DataFrame:
    """Drop incoming rows superseded by an existing row with the same key and a greater ``by``."""
    left = incoming_df.alias("offered")
    right = existing_df.alias("held")
    stale_conditions = [
        *(f"offered.{name} = held.{name}" for name in key_cols),
        f"offered.{by} < held.{by}",
    ]
    return left.join(right, F.expr(" AND ".join(stale_conditions)), "left_anti")


def find_new_rows(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the distinct incoming rows not in ``existing_df``, using null-safe equality.

    Unlike ``subtract``, this deduplicates before the shuffle, however many duplicates there are.
    """
    return (
        incoming_df.selectExpr("*", "false AS _stored")
        .unionByName(existing_df.selectExpr("*", "true AS _stored"))
        .groupBy(*incoming_df.columns)
        .agg(F.expr("bool_or(_stored) AS _stored"))
        .where("NOT _stored")
        .drop("_stored")
    )
