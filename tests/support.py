"""Helpers shared by the tests."""

from __future__ import annotations

import csv
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date
from decimal import Decimal
from itertools import count
from pathlib import Path
from textwrap import dedent

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType

from tallyhouse.plans.batches import Batches
from tallyhouse.schemas import build_schema
from tallyhouse.session import create_small_dataframe
from tallyhouse.sources.archive import ARCHIVE_TABLES
from tallyhouse.sources.tables import Version, WriteListener

# Force small inputs through the large-data code paths: salted joins, shuffles, ranges and buckets.
SIMULATED_SCALE_SETTINGS = {
    "spark.tallyhouse.hotKeyRows": "3",
    "spark.tallyhouse.bucketBytes": "1000",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
}

_DUCKDB_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "timestamp_ntz": "TIMESTAMP",
    "array<string>": "VARCHAR[]",
}


def create_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[tuple]
) -> DataFrame:
    return create_small_dataframe(spark, rows, StructType.fromDDL(schema))


def write_archive(directory: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write rows to a Parquet export archive. Omitted tables are written empty."""
    directory.mkdir(parents=True, exist_ok=True)
    for name, columns in ARCHIVE_TABLES.items():
        records = [dict(zip(columns, row, strict=True)) for row in tables.get(name, ())]
        table = pa.Table.from_pylist(records, to_arrow_schema(build_schema(columns)))
        pq.write_table(table, directory / f"{name}.parquet")
    return str(directory)


def connect_duckdb(archive: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with the archive's tables registered as views."""
    connection = duckdb.connect()
    for path in Path(archive).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection


def sort_rows(rows) -> list[tuple]:
    """Return rows as tuples sorted by their non-float values, so rounding cannot reorder them."""
    return sorted(
        map(tuple, rows), key=lambda row: [repr(v) for v in row if type(v) is not float]
    )


def rows_of(df: DataFrame) -> list[tuple]:
    return sort_rows(df.collect())


def assert_matches_sql(df: DataFrame, sql: str, archive: str) -> None:
    """Assert that the DataFrame's columns, types and rows match the query result in DuckDB."""
    result = connect_duckdb(archive).execute(sql)
    expected_columns = [(name, str(dtype)) for name, dtype, *_ in result.description]
    assert [
        (c, _DUCKDB_TYPES.get(t, t.upper())) for c, t in df.dtypes
    ] == expected_columns
    actual = rows_of(df)
    expected = sort_rows(result.fetchall())
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_same, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def _same(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9)
    return got == wanted


def parse_csv_rows(text: str, columns: Mapping[str, DataType]) -> list[tuple]:
    """Parse headerless CSV into sorted, typed rows, treating empty fields as null."""
    parsers = {
        "string": str,
        "integer": int,
        "date": date.fromisoformat,
        "decimal": Decimal,
    }
    casts = [parsers[data_type.typeName()] for data_type in columns.values()]
    records = csv.reader(dedent(text).strip().splitlines())
    return sort_rows(
        [cast(v) if v else None for cast, v in zip(casts, r)] for r in records
    )


def iter_batches(batches: Batches) -> Iterator[tuple[date, Batches]]:
    """Yield (batch date, batch) pairs, oldest first."""
    tables = (batches.customers, batches.orders, batches.items)
    dates = {
        row[0] for df in tables for row in df.select("batch_date").distinct().collect()
    }
    for batch_date in sorted(dates):
        yield batch_date, batches.where(F.col("batch_date") == batch_date)


class Stopped(Exception):
    """Raised to simulate a job crash."""


def crash_after_write(table_name: str, nth: int = 1) -> WriteListener:
    """Return a listener that crashes the job right after its n-th write to the given table."""
    write_counter = count(1)

    def listener(table: str, version: Version) -> None:
        if table == table_name and next(write_counter) == nth:
            raise Stopped(table)

    return listener


@contextmanager
def override_spark_conf(
    spark: SparkSession, values: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override the session config, restoring the original values on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
