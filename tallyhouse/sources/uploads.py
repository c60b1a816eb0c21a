"""Parsing of manually uploaded CSV files, stored as text with one file per row.

Spark's CSV reader applies one header to all files. Here each file is parsed with its own header.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from tallyhouse.functions.csv_text import (
    parse_csv_fields,
    split_csv_records,
    first_csv_record,
)
from tallyhouse.schemas import TableSpec

REJECTED_UPLOADS = TableSpec(
    "refused_uploads",
    {"file_id": LongType(), "missing_columns": StringType()},
    key=("file_id",),
)


def find_rejected_files(files: DataFrame, required_columns: Sequence[str]) -> DataFrame:
    """Return the files whose header lacks required columns, listed in ``missing_columns``."""
    return (
        _with_header(files)
        .select(
            "file_id",
            F.array_join(_missing_columns_expr(required_columns), ",").alias(
                "missing_columns"
            ),
        )
        .where("missing_columns <> ''")
    )


def parse_records_by_header(
    files: DataFrame, required_columns: Sequence[str]
) -> DataFrame:
    """Parse the required columns from each record, skipping files whose header lacks any of them.

    For duplicate header names the last is used. Short records are padded with empty strings.
    """
    reverse_positions = [
        F.array_position(F.reverse("header"), name) for name in required_columns
    ]
    positions = F.array(
        *((F.size("header") - pos).cast("int") for pos in reverse_positions)
    )
    valid_files = (
        _with_header(files)
        .where(F.size(_missing_columns_expr(required_columns)) == 0)
        .withColumn("positions", positions)
    )
    return _explode_records(valid_files, "positions").select(
        "file_id",
        *(
            F.coalesce(F.get("fields", F.col("positions")[index]), F.lit("")).alias(
                name
            )
            for index, name in enumerate(required_columns)
        ),
    )


def audit_headers(files: DataFrame, required_columns: Sequence[str]) -> DataFrame:
    """Report each file's header mismatches and count records with too few or too many fields."""
    files_with_header = _with_header(files)
    record_counts = (
        _explode_records(
            files_with_header.withColumn("width", F.size("header")), "width"
        )
        .groupBy("file_id")
        .agg(
            F.expr("count(1) AS record_count"),
            F.expr("count_if(size(fields) < width) AS short_records"),
            F.expr("count_if(size(fields) > width) AS long_records"),
        )
    )
    extra_columns = F.filter("header", lambda name: ~name.isin(*required_columns))
    header_checks = files_with_header.select(
        "file_id",
        F.array_join(_missing_columns_expr(required_columns), ",").alias(
            "missing_columns"
        ),
        F.array_join(extra_columns, ",").alias("extra_columns"),
        (F.col("header") == F.lit(list(required_columns))).alias("standard_header"),
    )
    return header_checks.join(record_counts, "file_id", "left").fillna(0)


def _with_header(files: DataFrame) -> DataFrame:
    # Use explode so the header line is computed once, not again in every pushed-down filter.
    line = F.col("line")
    return files.withColumn(
        "line", F.explode(F.array(first_csv_record("content")))
    ).withColumn(
        "header", F.when(line != "", parse_csv_fields(line)).otherwise(F.array())
    )


def _missing_columns_expr(required_columns: Sequence[str]) -> Column:
    return F.array_except(F.lit(list(required_columns)), "header")


def _explode_records(files: DataFrame, passthrough_column: str) -> DataFrame:
    """Return one row per data record, rebalanced across partitions as a file may be very large."""
    records = files.select(
        "file_id", passthrough_column, F.posexplode(split_csv_records("content"))
    )
    rebalanced_df = records.where("pos > 0").drop("pos").hint("rebalance")
    return rebalanced_df.select(
        "file_id", passthrough_column, parse_csv_fields(F.col("col")).alias("fields")
    )
