"""JDBC access to SQL tables with primary keys.

Spark's JDBC writer cannot upsert, and each task commits independently. Executors therefore load a
staging table, which is applied to the target in a single database transaction. Readers never see
a partial load, and task retries cannot duplicate rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, TimestampNTZType

from tallyhouse.errors import WarehouseError
from tallyhouse.operators.constraints import require_primary_key
from tallyhouse.operators.keyed import align_to_schema
from tallyhouse.schemas import TableSpec
from tallyhouse.sources.dialects import LENGTH_OF, Dialect, dialect_of
from tallyhouse.sources.scratch import materialize_with_metrics, is_local_mode

URL_SETTING = "spark.tallyhouse.jdbc.url"
CONNECTIONS_SETTING = "spark.tallyhouse.jdbc.connections"
DEFAULT_CONNECTIONS = 4

_STAGING_ATTEMPTS = 3
_DERBY_DATABASE_DROPPED = "08006"


@dataclass(frozen=True)
class Database:
    """A database that the driver and executors access through a JDBC URL."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)

    @property
    def connections(self) -> int:
        """The maximum number of concurrent JDBC connections that Spark opens."""
        return int(self.spark.conf.get(CONNECTIONS_SETTING, str(DEFAULT_CONNECTIONS)))

    @property
    def dialect(self) -> Dialect:
        return dialect_of(self.url)

    def create_if_absent(self, spec: TableSpec) -> None:
        if not self._exists(spec.name):
            self.execute(self.dialect.create_table(spec))

    def describe(self, table: str) -> TableSpec:
        """Return a table's ordered columns and primary key from the database metadata."""
        schema = (
            self._reader().option("dbtable", self.dialect.quote(table)).load().schema
        )
        with self._connection() as connection:
            result_set = connection.getMetaData().getPrimaryKeys(None, None, table)
            key_columns = {}
            while result_set.next():
                key_columns[result_set.getInt("KEY_SEQ")] = result_set.getString(
                    "COLUMN_NAME"
                )
        columns = {column.name: column.dataType for column in schema}
        return TableSpec(
            table, columns, tuple(key_columns[seq] for seq in sorted(key_columns))
        )

    def read(self, table: str, split_by: str) -> DataFrame:
        """Read a table in parallel, range-partitioned on a numeric or date column."""
        spec = self.describe(table)
        quote = self.dialect.quote
        bounds = f"SELECT MIN({quote(split_by)}) AS lo, MAX({quote(split_by)}) AS hi"
        low, high = (
            self._reader()
            .option("query", f"{bounds} FROM {quote(table)}")
            .load()
            .first()
        )
        reader = self._reader().option(
            "dbtable", f"({self.dialect.select(spec)}) AS stored_rows"
        )
        if low is not None:
            reader = reader.options(
                partitionColumn=split_by,
                lowerBound=str(low),
                upperBound=str(high),
                numPartitions=self.connections,
            )
        length_columns = _build_length_columns(spec, of=spec.columns)
        return align_to_schema(reader.load(), spec.schema, table).drop(*length_columns)

    def refresh(self, table: str, df: DataFrame) -> int:
        """Replace all rows of a table, keeping its definition. Returns the rows written count."""
        spec = self.describe(table)
        with self._staged(spec, df) as (staging_table, row_count):
            self.execute(
                self.dialect.empty(spec), self.dialect.insert(spec, staging_table)
            )
        return row_count

    def upsert(self, table: str, df: DataFrame) -> int:
        """Upsert by primary key, fully replacing matched rows. Returns the rows written count."""
        spec = self.describe(table)
        if not spec.key:
            raise WarehouseError(f"{table} has no primary key to upsert by")
        with self._staged(spec, df) as (staging_table, row_count):
            self.execute(self.dialect.upsert(spec, staging_table))
        return row_count

    def execute(self, *statements: str) -> None:
        """Execute statements in a single transaction."""
        with self._connection() as connection:
            for statement in statements:
                connection.createStatement().execute(statement)
            connection.commit()

    @contextmanager
    def _staged(self, spec: TableSpec, df: DataFrame) -> Iterator[tuple[str, int]]:
        df = df.withColumns(_build_length_columns(spec, of=df.columns))
        byte_lengths = [
            F.octet_length(name) for name in _columns_of_type(spec, StringType())
        ]
        is_too_long = (
            F.array_max(F.array(F.lit(0), *byte_lengths)) > self.dialect.max_text_bytes
        )
        df, metrics = materialize_with_metrics(
            align_to_schema(df, spec.schema, spec.name),
            F.count_if(is_too_long).alias("too_long"),
        )
        if metrics["too_long"]:
            raise WarehouseError(
                f"{spec.name}: {metrics['too_long']} row(s) with too long a text"
            )
        if spec.key:
            require_primary_key(df, spec.key, spec.name)
        staging_table = f"staging_{uuid.uuid4().hex}"
        try:
            self._load_staging(spec, staging_table, df, metrics["row_count"])
            yield staging_table, metrics["row_count"]
        finally:
            if self._exists(staging_table):
                self.execute(f"DROP TABLE {self.dialect.quote(staging_table)}")

    def _load_staging(
        self, spec: TableSpec, staging_table: str, df: DataFrame, expected_count: int
    ) -> None:
        """Load the staging table, retrying on a row count mismatch.

        Spark reruns a task that is lost just after committing, which can duplicate rows.
        """
        quoted_table = self.dialect.quote(staging_table)
        # Write timestamps as strings, because JDBC would shift them by the JVM's time zone.
        timestamp_columns = _columns_of_type(spec, TimestampNTZType())
        writer = (
            df.withColumns(
                {column: F.col(column).cast("string") for column in timestamp_columns}
            )
            .write.format("jdbc")
            .options(
                url=self.url,
                dbtable=quoted_table,
                numPartitions=self.connections,
                batchsize=10_000,
            )
            .options(**self.dialect.staging_options(spec), **self.properties)
        )
        count_reader = self._reader().option(
            "query", f"SELECT COUNT(*) AS staged FROM {quoted_table}"
        )
        for _ in range(_STAGING_ATTEMPTS):
            writer.mode("overwrite").save()
            if count_reader.load().first()[0] == expected_count:
                return
        raise WarehouseError(
            f"{spec.name}: could not stage exactly {expected_count} rows"
        )

    def _reader(self):
        reader = self.spark.read.format("jdbc").options(url=self.url, **self.properties)
        return reader.options(preferTimestampNTZ=True, fetchsize=10_000)

    def _exists(self, table: str) -> bool:
        with self._connection() as connection:
            metadata = connection.getMetaData()
            return metadata.getTables(connection.getCatalog(), None, table, None).next()

    @contextmanager
    def _connection(self):
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        connection.setAutoCommit(False)
        try:
            yield connection
        finally:
            if not connection.isClosed():
                connection.rollback()
                connection.close()


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Database]:
    """Yield a new in-memory Derby database for local mode, dropped on exit. No port is opened."""
    if not is_local_mode(spark):
        raise WarehouseError(
            "executors cannot see an embedded database; give a JDBC URL"
        )
    java = spark._jvm.java
    if java.lang.System.getProperty("derby.stream.error.file") is None:
        null_stream_method = "java.io.OutputStream.nullOutputStream"
        java.lang.System.setProperty("derby.stream.error.method", null_stream_method)
    url = f"jdbc:derby:memory:tallyhouse_{uuid.uuid4().hex}"
    java.sql.DriverManager.getConnection(f"{url};create=true").close()
    try:
        yield Database(spark, url)
    finally:
        try:
            java.sql.DriverManager.getConnection(f"{url};drop=true")
        except Py4JJavaError as error:
            # Derby reports a successful drop as an exception.
            if error.java_exception.getSQLState() != _DERBY_DATABASE_DROPPED:
                raise


def _build_length_columns(spec: TableSpec, of: Iterable[str]) -> dict[str, Column]:
    """Build length expressions for the columns in ``of`` that have a length column in the table."""
    return {
        LENGTH_OF + name: F.length(name)
        for name in of
        if LENGTH_OF + name in spec.columns
    }


def _columns_of_type(spec: TableSpec, data_type: DataType) -> list[str]:
    return [
        name for name, column_type in spec.columns.items() if column_type == data_type
    ]
