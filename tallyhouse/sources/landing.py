"""The landing area: one folder per batch date, each containing the three CSV exports.

An export is either a UTF-8 file with a header or a folder of part files with identical headers::

    <landing>/2024-06-01/customers_data.csv
    <landing>/2024-06-01/orders_data.csv/part-00000.csv
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.errors import WarehouseError
from tallyhouse.schemas import FEEDS, Feed
from tallyhouse.session import run_concurrently
from tallyhouse.sources.csv_files import read_csv, read_exports
from tallyhouse.sources.folders import Folder
from tallyhouse.sources.scratch import create_scratch_folder

REQUIRED_FILES = tuple(feed.file_name for feed in FEEDS)

# RFC 4180: a quote is escaped by doubling it, and whitespace is part of the field.
CSV_FORMAT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# By default, a file stream ignores files more than a week older than the newest file.
ALL_FILES_OPTIONS = {"maxFileAge": "36500d"}

RECORDS_PER_PART = 200_000

_BATCH_FOLDER_PATTERN = r"\d{4}-\d\d-\d\d"
_FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


class Exports(NamedTuple):
    """Raw string records with their ``batch_date``, and the read error for each rejected batch."""

    records: DataFrame
    refusals: dict[date, WarehouseError]


class LandingArea:
    """Reads batches from a landing area."""

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        self.folder = Folder(spark, uri)

    @classmethod
    def temporary(cls, spark: SparkSession) -> LandingArea:
        """Create an empty landing area that is deleted on application exit."""
        return cls(spark, create_scratch_folder(spark, "landing"))

    def batch_dates(self) -> list[date]:
        """Return the dates of all batch folders, oldest first."""
        if not self.folder.exists():
            raise WarehouseError(f"there is no landing area at {self.folder.uri}")
        names = self.folder.names()
        return [
            date.fromisoformat(n)
            for n in names
            if re.fullmatch(_BATCH_FOLDER_PATTERN, n)
        ]

    def missing_files(self, batch_date: date) -> list[str]:
        """Return the required files missing from a batch. Checks existence only, by exact name."""
        existing_files = self.folder.names(batch_date.isoformat())
        return [name for name in REQUIRED_FILES if name not in existing_files]

    def read(self, batch_date: date, feed: Feed) -> DataFrame:
        """Read an export as string columns, resolved by header name. See ``read_csv``."""
        name = f"{batch_date}/{feed.file_name}"
        return read_csv(self.spark, [self.folder.path(name)], list(feed.forms), name)

    def read_all(self, batch_dates: Sequence[date], feed: Feed) -> Exports:
        """Read a feed's exports for multiple batches at once."""
        paths = {
            day: [self.folder.path(f"{day}/{feed.file_name}")] for day in batch_dates
        }
        return _read_batches(self.spark, paths, feed)

    def watch(self, feed: Feed, **options: str) -> DataFrame:
        """Stream the ``path`` and ``batch_date`` of a feed's files as they arrive.

        The files are not opened here, so that ``read_landed`` can split them across tasks.
        """
        reader = self.spark.readStream.format("binaryFile").schema(_FILE_LISTING_SCHEMA)
        path_glob = self.folder.path(f"????-??-??/{feed.file_name}")
        batch_folder = F.regexp_extract("path", rf".*/({_BATCH_FOLDER_PATTERN})/", 1)
        files_df = reader.options(**ALL_FILES_OPTIONS, **options).load(path_glob)
        return files_df.select("path", batch_folder.cast("date").alias("batch_date"))

    def restore(
        self,
        records_by_file: Mapping[str, DataFrame],
        manifest: Iterable[tuple[date, str | None]],
    ) -> None:
        """Write archived records back as CSV exports so they can be reprocessed.

        ``records_by_file`` maps a required file name to its string columns and ``batch_date``.
        ``manifest`` lists the batch date and name of each original file. A listed file with no
        records is written header-only, and an entry with no name only creates the batch folder.
        """
        folder = self.folder
        staging_dir = f"_restoring-{uuid.uuid4().hex}"

        def write_parts(file_name: str) -> None:
            writer = records_by_file[file_name].write.partitionBy("batch_date")
            writer.options(**CSV_FORMAT, maxRecordsPerFile=RECORDS_PER_PART)
            writer.csv(folder.path(f"{staging_dir}/{file_name}"))

        run_concurrently(
            self.spark, *(partial(write_parts, name) for name in records_by_file)
        )
        for batch_date, file_name in manifest:
            folder.make(batch_date.isoformat())
            if file_name not in records_by_file:
                continue
            partition_dir = f"{staging_dir}/{file_name}/batch_date={batch_date}"
            if folder.exists(partition_dir):
                folder.move(partition_dir, f"{batch_date}/{file_name}")
            else:
                header = records_by_file[file_name].drop("batch_date").columns
                folder.write_text(f"{batch_date}/{file_name}", ",".join(header) + "\n")

    def restore_feed(self, feed: Feed, records_df: DataFrame) -> None:
        """Restore a feed's export for each batch that has records."""
        manifest = (
            records_df.select("batch_date", F.lit(feed.file_name)).distinct().collect()
        )
        self.restore({feed.file_name: records_df}, manifest)


def read_landed(files_df: DataFrame, feed: Feed) -> DataFrame:
    """Read the files in one ``LandingArea.watch`` micro-batch, adding ``batch_date``."""
    paths = dict(files_df.groupBy("batch_date").agg(F.collect_list("path")).collect())
    records_df, errors = _read_batches(files_df.sparkSession, paths, feed)
    if errors:
        raise errors[min(errors)]
    return records_df


def _read_batches(
    spark: SparkSession, paths: Mapping[date, list[str]], feed: Feed
) -> Exports:
    batch_dates = sorted(paths)
    paths_by_label = {f"{day}/{feed.file_name}": paths[day] for day in batch_dates}
    records_df, errors = read_exports(spark, paths_by_label, list(feed.forms))
    batch_date = F.get(F.lit(batch_dates).cast("array<date>"), "_export").alias(
        "batch_date"
    )
    return Exports(
        records_df.select(*feed.forms, batch_date),
        {batch_dates[index]: error for index, error in errors.items()},
    )


def check_required_files(listing_df: DataFrame) -> DataFrame:
    """Report, per batch, whether each required file is present and whether the batch is complete.

    ``listing_df`` has ``batch_date``, ``file_name`` and ``arrived_at``, as in a storage inventory.
    """
    arrivals = [
        F.struct(
            F.lit(name).alias("file_name"),
            F.max(F.when(F.col("file_name") == name, F.col("arrived_at"))).alias(
                "arrived_at"
            ),
        )
        for name in REQUIRED_FILES
    ]
    return (
        listing_df.groupBy("batch_date")
        .agg(F.array(*arrivals).alias("files"))
        .selectExpr(
            "batch_date",
            "inline(files)",
            "forall(files, file -> file.arrived_at IS NOT NULL) AS batch_ready",
        )
        .selectExpr(
            "batch_date",
            "file_name",
            "arrived_at IS NOT NULL AS present",
            "arrived_at",
            "batch_ready",
        )
    )
