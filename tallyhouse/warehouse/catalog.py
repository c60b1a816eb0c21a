"""Catalog of the tables stored in a warehouse folder."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.errors import WarehouseError
from tallyhouse.schemas import WAREHOUSE_TABLES, TableSpec
from tallyhouse.sources.folders import Folder
from tallyhouse.sources.scratch import create_scratch_folder
from tallyhouse.sources.tables import Table, WriteListener

log = logging.getLogger(__name__)

_MAX_LOGGED_EXAMPLES = 10


class Warehouse:
    """A table catalog. ``warehouse[spec]`` returns the named table, creating it if absent.

    ``on_write`` is called with the table's name and the new version after every write.
    """

    def __init__(
        self, spark: SparkSession, uri: str, on_write: WriteListener | None = None
    ):
        self.spark = spark
        self.on_write = on_write
        self.uri = uri.rstrip("/")
        self._tables: dict[str, Table] = {}

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse that lasts until the application ends."""
        return cls(spark, create_scratch_folder(spark, "warehouse"))

    @classmethod
    def existing(cls, spark: SparkSession, uri: str) -> Warehouse:
        """Open an existing warehouse. Raise if it has no tables, to catch a mistyped URI."""
        warehouse = cls(spark, uri)
        if not warehouse.stored_tables():
            raise WarehouseError(f"there is no warehouse at {uri}")
        return warehouse

    def __getitem__(self, spec: TableSpec) -> Table:
        if spec.name not in self._tables:
            uri = f"{self.uri}/{spec.name}"
            self._tables[spec.name] = Table.create_if_absent(
                self.spark, uri, spec, self.on_write
            )
        return self._tables[spec.name]

    def create_tables(self) -> list[Table]:
        """Create the seven staging and warehouse tables if they do not exist."""
        return [self[spec] for spec in WAREHOUSE_TABLES]

    def stored_tables(self) -> list[Table]:
        """List all tables in the warehouse folder, including those created by other jobs."""
        folder = Folder(self.spark, self.uri)
        for name in folder.names():
            if name not in self._tables and Table.exists(self.spark, folder.path(name)):
                self._tables[name] = Table(self.spark, folder.path(name), self.on_write)
        return list(self._tables.values())

    def register_views(self) -> None:
        """Register each table's current state as a temporary view of the same name."""
        for table in self.stored_tables():
            table.read().createOrReplaceTempView(table.name)

    def report(self, spec: TableSpec, findings: DataFrame) -> DataFrame:
        """Overwrite a table with the findings, log a sample as a warning, and return its rows."""
        table = self[spec]
        if row_count := table.replace(findings):
            examples = [tuple(row) for row in table.read().take(_MAX_LOGGED_EXAMPLES)]
            log.warning(
                "%d finding(s) in %s, such as %s", row_count, table.folder.uri, examples
            )
        return table.read()

    def compact(self, keep: str | None = None) -> None:
        """Compact the tables that have accumulated too many deltas; see ``Table.compact``."""
        for table in self.stored_tables():
            table.compact(keep)
