"""Versioned tables stored as append-only Parquet folders.

Overwriting a Parquet folder is not atomic, and it destroys the data if the job also reads that
folder. Each write therefore goes to a new version folder, committed by writing a marker file::

    fact_order/_table.json                    schema and primary key
    fact_order/_version=1/_published.json     a full snapshot
    fact_order/_version=2/_published.json     a delta: the rows of the next upsert
    fact_order/_version=3/                    an unpublished draft, ignored by readers

Upserts are merge-on-read: each writes only its own rows, and readers take the latest row per key.
Published folders are never modified or deleted. A table supports one writer at a time.

Large snapshots are bucketed by primary key, so reading the table shuffles only the deltas.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Iterator, Mapping
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.errors import LimitError, WarehouseError
from tallyhouse.operators.constraints import require_primary_key
from tallyhouse.operators.keyed import (
    align_to_schema,
    align_and_flag_overflow,
    get_latest_records,
    upsert_rows,
)
from tallyhouse.operators.sieve import bloom_filter_rows
from tallyhouse.operators.skew import HotKeys
from tallyhouse.schemas import TableSpec
from tallyhouse.sources.buckets import (
    estimate_bucket_count,
    read_bucketed,
    write_bucketed,
)
from tallyhouse.sources.folders import Folder
from tallyhouse.sources.scratch import write_with_metrics

log = logging.getLogger(__name__)

MAX_UPSERTS_PER_SNAPSHOT = 12

_DEFINITION_FILE = "_table.json"
_PUBLISH_MARKER_FILE = "_published.json"
_VERSION_COLUMN = "_version"
_COMPACTED_UPSERTS = "folded upserts"


@dataclass(frozen=True)
class Version:
    """Metadata for a published write. ``run`` is the optional ID of the run that produced it."""

    number: int
    snapshot: bool
    row_count: int
    run: str | None
    buckets: int = 1


WriteListener = Callable[[str, Version], None]


class Table:
    """A versioned table whose schema and key are loaded from storage, not passed by the caller.

    A job that writes several tables can fail between writes. To be idempotent, it passes its
    ``run`` ID to every write and reads with ``before=run``, which excludes that run's own writes.
    """

    def __init__(
        self, spark: SparkSession, uri: str, on_write: WriteListener | None = None
    ):
        self.spark = spark
        self.on_write = on_write
        self.folder = Folder(spark, uri)
        if not self.folder.exists(_DEFINITION_FILE):
            raise WarehouseError(f"there is no table at {uri}")
        definition = json.loads(self.folder.read_text(_DEFINITION_FILE))
        self.name: str = definition["name"]
        self.schema = StructType.fromJson(definition["schema"])
        self.key: tuple[str, ...] = tuple(definition["key"])
        self.partition_by: tuple[str, ...] = tuple(definition["partition_by"])
        self.max_lengths: dict[str, int] = definition.get("max_lengths", {})
        self._published: dict[int, Version] = {}

    @staticmethod
    def exists(spark: SparkSession, uri: str) -> bool:
        return Folder(spark, uri).exists(_DEFINITION_FILE)

    @classmethod
    def create_if_absent(
        cls,
        spark: SparkSession,
        uri: str,
        spec: TableSpec,
        on_write: WriteListener | None = None,
    ) -> Table:
        """Open the table, creating an empty one if needed. An existing table is not altered."""
        folder = Folder(spark, uri)
        if not folder.exists(_DEFINITION_FILE):
            definition = {
                "name": spec.name,
                "schema": spec.schema.jsonValue(),
                "key": spec.key,
                "partition_by": spec.partition_by,
                "max_lengths": spec.max_lengths,
            }
            folder.write_text(_DEFINITION_FILE, json.dumps(definition))
        return cls(spark, uri, on_write)

    @property
    def columns(self) -> list[str]:
        return self.schema.names

    def read(self, before: str | None = None) -> DataFrame:
        """Return the rows as of this call; later writes do not affect the returned DataFrame."""
        return self._current(before, keep=lambda rows: rows)

    def read_matching(
        self, wanted: DataFrame, column: str, before: str | None = None
    ) -> DataFrame:
        """Return the rows whose ``column`` value appears in ``wanted``.

        The semi join is applied at the scan, so a small batch does not shuffle a large table.
        """
        join_keys = wanted.select(column).distinct()
        hot_keys = (
            HotKeys(column) if self.key == (column,) else self.hot_keys(column, before)
        )
        salt_columns = self.key or self.columns

        def filter_matching(rows: DataFrame) -> DataFrame:
            return hot_keys.join(
                _prefilter_rows(rows, wanted, column),
                join_keys,
                "left_semi",
                salt_columns,
            )

        return self._current(before, filter_matching)

    def keys(
        self, before: str | None = None, wanted: DataFrame | None = None
    ) -> DataFrame:
        """Return the stored keys, possibly with duplicates.

        For a large table, ``wanted`` is applied as a Bloom filter, which allows false positives.
        """
        keys = self.written_rows(before).select(*self.key)
        return keys if wanted is None else _prefilter_rows(keys, wanted, self.key[0])

    def written_rows(self, before: str | None = None) -> DataFrame:
        """Scan the live versions without merging. Unlike ``read``, may return superseded rows."""
        return self._scan(*self._live(before)).drop(_VERSION_COLUMN)

    def hot_keys(self, column: str, before: str | None = None) -> HotKeys:
        """Find the values of ``column`` that are too frequent for an unsalted join."""
        row_count = sum(version.row_count for version in self._since_snapshot(before))
        return HotKeys.find(self.written_rows(before), column, row_count)

    def is_empty(self, before: str | None = None) -> bool:
        return not self._live(before)

    def has_every_key_written(self) -> bool:
        """Return whether the table has only had inserts and updates, never a full overwrite."""
        versions = self._since_snapshot(None)
        return not any(
            version.snapshot and version.run != _COMPACTED_UPSERTS
            for version in versions
        )

    def count(self) -> int:
        """Return the row count, using version metadata instead of a scan where possible."""
        counts = [
            version.row_count
            for version in self._since_snapshot(None)
            if version.row_count
        ]
        return self.read().count() if self.key and len(counts) > 1 else sum(counts)

    def replace(self, rows: DataFrame, run: str | None = None) -> int:
        """Overwrite the table, even if ``rows`` is empty, and return the number of rows written."""
        return self.draft(bucketed=True).write(rows).publish(snapshot=True, run=run)

    def upsert(
        self, rows: DataFrame, run: str | None = None, check_key: bool = True
    ) -> int:
        """Insert or fully replace rows by primary key, and return the number of rows written.

        A missing column, key violation or exceeded limit fails the write and leaves the table
        unchanged. Disable ``check_key`` for rows that are unique by construction.
        """
        if check_key:
            if rows.isEmpty():
                return 0
            require_primary_key(
                align_to_schema(rows, self.schema, self.name), self.key, self.name
            )
        return self.draft().write(rows).publish(snapshot=False, run=run)

    def append(self, rows: DataFrame, run: str | None = None) -> int:
        """Append rows to a table with no primary key. A retried run replaces its earlier append."""
        return self.draft().write(rows).publish(snapshot=False, run=run)

    def draft(self, bucketed: bool | None = None) -> Draft:
        """Reserve the next version so it can be written and validated before it is published.

        Set ``bucketed`` when upserts will follow; it only takes effect for large writes. It
        defaults to true if the table is empty.
        """
        number = max(self._numbers(), default=0) + 1
        self.folder.make(_version_folder_name(number))
        return Draft(self, number, self.is_empty() if bucketed is None else bucketed)

    def write_drafts(
        self, rows: DataFrame, split_column: str, drafts: Mapping[object, Draft]
    ) -> DataFrame:
        """Write one draft per value of ``split_column`` in a single job, and read the rows back.

        Rows must already conform to the table's schema and limits; the table ignores extra
        columns. The caller must validate them and set ``row_count`` in each draft's ``measures``.
        """
        version_numbers = [draft.number for draft in drafts.values()]
        version_by_value = F.map_from_arrays(
            F.lit(list(drafts)), F.lit(version_numbers)
        )
        versioned_df = rows.withColumn(
            _VERSION_COLUMN, version_by_value[F.col(split_column)]
        )
        write_with_metrics(
            versioned_df,
            self.folder.uri,
            partition_by=[_VERSION_COLUMN, *self.partition_by],
        )
        reader = self.spark.read.schema(versioned_df.schema).option(
            "basePath", self.folder.uri
        )
        return reader.parquet(
            *(self.folder.path(_version_folder_name(n)) for n in version_numbers)
        ).drop(_VERSION_COLUMN)

    def compact(self, keep: str | None = None) -> None:
        """Compact deltas into a snapshot once there are too many.

        Skipped if the in-progress run ``keep`` has already written to the table.
        """
        deltas = self._live(None)[1:]
        if len(deltas) > MAX_UPSERTS_PER_SNAPSHOT and deltas == self._live(keep)[1:]:
            self._fold()

    def snapshot_folder(self) -> str:
        """Return the URI of a Parquet folder of exactly the current rows, compacting if needed."""
        if len(self._since_snapshot(None)) != 1:
            self._fold()
        return (
            f"{self.folder.full_uri}/{_version_folder_name(self.last_version().number)}"
        )

    def last_version(self) -> Version | None:
        return next(self._newest_first(), None)

    def obsolete_folders(self) -> list[str]:
        """List the folders of superseded versions and of drafts older than the latest version.

        Readers may still be using them, so expiring them is left to a retention policy.
        """
        latest = self.last_version()
        active_numbers = {version.number for version in self._since_snapshot(None)}
        return [
            self.folder.path(_version_folder_name(number))
            for number in sorted(self._numbers())
            if latest and number < latest.number and number not in active_numbers
        ]

    def _fold(self) -> None:
        self.replace(
            self.read(), _COMPACTED_UPSERTS if self.has_every_key_written() else None
        )

    def _current(
        self, before: str | None, keep: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        versions = self._live(before)
        if len(versions) < 2 or not self.key:
            return keep(self._scan(*versions)).select(*self.columns)
        base_df = self._scan(versions[0])
        delta_df = self._scan(*versions[1:])
        latest_df = (
            get_latest_records(delta_df, self.key, by=_VERSION_COLUMN)
            if len(versions) > 2
            else delta_df
        )
        return upsert_rows(keep(base_df), keep(latest_df), self.key, delta_df).select(
            *self.columns
        )

    def _numbers(self) -> list[int]:
        name_parts = (name.partition("=") for name in self.folder.names())
        return [
            int(number) for prefix, _, number in name_parts if prefix == _VERSION_COLUMN
        ]

    def _newest_first(self) -> Iterator[Version]:
        for number in sorted(self._numbers(), reverse=True):
            marker = f"{_version_folder_name(number)}/{_PUBLISH_MARKER_FILE}"
            if number not in self._published and self.folder.exists(marker):
                self._published[number] = Version(
                    **json.loads(self.folder.read_text(marker))
                )
            if number in self._published:
                yield self._published[number]

    def _since_snapshot(self, before: str | None) -> list[Version]:
        """Return the versions that make up the table, oldest first."""
        versions: list[Version] = []
        excluded_run = before
        for version in self._newest_first():
            if excluded_run and version.run == excluded_run:
                continue
            versions.insert(0, version)
            if version.snapshot:
                break
            excluded_run = None if self.key else version.run
        return versions

    def _live(self, before: str | None) -> list[int]:
        return [
            version.number
            for version in self._since_snapshot(before)
            if version.row_count
        ]

    def _scan(self, *version_numbers: int) -> DataFrame:
        schema = StructType(list(self.schema)).add(_VERSION_COLUMN, "integer")
        if not version_numbers:
            null_exprs = [
                f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`"
                for f in schema
            ]
            return self.spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")
        paths = [
            self.folder.path(_version_folder_name(number)) for number in version_numbers
        ]
        first_version = self._published.get(version_numbers[0])
        if len(version_numbers) == 1 and first_version and first_version.buckets > 1:
            rows = read_bucketed(
                self.spark, paths[0], self.schema, self.key, first_version.buckets
            )
            return rows.withColumn(_VERSION_COLUMN, F.lit(first_version.number))
        reader = self.spark.read.schema(schema).option("basePath", self.folder.uri)
        return reader.parquet(*paths).select(*schema.names)


class Draft:
    """A staged table version that is not visible to readers until it is published."""

    def __init__(self, table: Table, number: int, bucketed: bool):
        self.table = table
        self.number = number
        self.bucketed = bucketed and bool(table.key) and not table.partition_by
        self.buckets = 1
        self.measures: dict = {}

    @property
    def row_count(self) -> int:
        return self.measures["row_count"]

    def write(self, rows: DataFrame, *metrics: Column) -> Draft:
        """Write rows aligned to the table schema, enforcing limits and collecting ``metrics``."""
        table = self.table
        path = self.table.folder.path(_version_folder_name(self.number))
        aligned_df = align_and_flag_overflow(
            rows, table.schema, table.name, table.max_lengths
        )
        self.buckets = estimate_bucket_count(aligned_df) if self.bucketed else 1
        if self.buckets > 1:
            write = partial(write_bucketed, aligned_df, path, table.key, self.buckets)
        else:
            write = partial(
                write_with_metrics, aligned_df, path, partition_by=table.partition_by
            )
        overflow_metric = F.expr("sort_array(collect_set(_over_limit)) AS _over_limit")
        self.measures = dict(
            write(*metrics, overflow_metric, unwritten=["_over_limit"])
        )
        if overflow_columns := self.measures.pop("_over_limit"):
            raise LimitError(
                f"{table.name}: a value is over the limit of {', '.join(overflow_columns)}"
            )
        return self

    def read(self) -> DataFrame:
        return self.table._scan(self.number).drop(_VERSION_COLUMN)

    def publish(self, snapshot: bool, run: str | None = None) -> int:
        """Commit the draft as a full snapshot or a delta. An empty delta is a no-op."""
        table = self.table
        latest = self.table.last_version()
        if latest and latest.number >= self.number:
            raise WarehouseError(
                f"{table.name} was written to after this draft was begun"
            )
        log.info("%s: %d rows written", table.name, self.row_count)
        if snapshot or self.row_count:
            version = Version(self.number, snapshot, self.row_count, run, self.buckets)
            marker = f"{_version_folder_name(self.number)}/{_PUBLISH_MARKER_FILE}"
            table.folder.write_text(marker, json.dumps(asdict(version)))
            if table.on_write:
                table.on_write(table.name, version)
        return self.row_count


def _prefilter_rows(rows: DataFrame, wanted: DataFrame, column: str) -> DataFrame:
    """Prefilter with a Bloom filter of ``wanted``, unless the input is too small to benefit."""
    return (
        bloom_filter_rows(rows, wanted, column)
        if estimate_bucket_count(rows) > 1
        else rows
    )


def _version_folder_name(number: int) -> str:
    return f"{_VERSION_COLUMN}={number}"
