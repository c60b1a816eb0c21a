"""A ``foreachBatch`` runner for streaming jobs that update warehouse tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property, partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.schemas import Feed, build_schema
from tallyhouse.sources.folders import Folder
from tallyhouse.sources.landing import ALL_FILES_OPTIONS
from tallyhouse.sources.scratch import materialize, scratch_scope
from tallyhouse.warehouse.catalog import Warehouse


@dataclass(frozen=True)
class MicroBatch:
    """The rows of one micro-batch. Its ``run`` ID stays the same if replayed after a restart."""

    rows: DataFrame
    run: str

    def stored(self) -> MicroBatch:
        """Materialize the rows as Parquet, as Spark otherwise rereads the whole source per use."""
        return MicroBatch(materialize(self.rows), self.run)

    def of(self, feed: Feed) -> DataFrame:
        """Return the typed rows of one inbox feed."""
        return self.rows.where(F.col("feed") == feed.name).select(*feed.batch_columns)

    def latest_of(self, feed: Feed) -> DataFrame:
        """Deduplicate a feed by key, keeping the row with the latest batch date."""
        latest_row = F.max_by(F.struct(*feed.batch_columns), "batch_date").alias("row")
        return self.of(feed).groupBy(*feed.key).agg(latest_row).select("row.*")

    @property
    def same_batches(self) -> Column:
        """A predicate that prunes a scan to this micro-batch's batch dates."""
        return F.col("batch_date").isin(self._batch_dates)

    @property
    def same_or_later_batches(self) -> Column:
        return F.col("batch_date") >= min(self._batch_dates, default=date.max)

    @cached_property
    def _batch_dates(self) -> list[date]:
        return [
            row.batch_date
            for row in self.rows.select("batch_date").distinct().collect()
        ]


StreamJob = Callable[[Warehouse, MicroBatch], None]


class Inbox:
    """A folder with a subfolder per feed, where typed batches arrive as Parquet files."""

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        self.folder = Folder(spark, uri)

    def deliver(self, feed: Feed, df: DataFrame) -> None:
        df.write.mode("append").parquet(self.folder.path(feed.name))

    def watch(self, feeds: Sequence[Feed], **options: str) -> DataFrame:
        """Union the feeds into one stream, so that the tables they update have a single writer.

        ``options``, such as ``maxBytesPerTrigger``, are passed to the file source.
        """

        def read_feed_stream(feed: Feed) -> DataFrame:
            self.folder.make(feed.name)
            reader = self.spark.readStream.schema(build_schema(feed.batch_columns))
            df = reader.options(**ALL_FILES_OPTIONS, **options).parquet(
                self.folder.path(feed.name)
            )
            return df.withColumn("feed", F.lit(feed.name))

        union = partial(DataFrame.unionByName, allowMissingColumns=True)
        return reduce(union, map(read_feed_stream, feeds))


def start_stream(
    source: DataFrame,
    job: StreamJob,
    warehouse: Warehouse,
    checkpoint_uri: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that runs ``job`` on each micro-batch, resuming from any checkpoint.

    With a ``trigger_interval``, such as ``"5 minutes"``, it polls for new files at that interval.
    Otherwise it processes all available data and stops.
    """
    spark = warehouse.spark

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        run_id = f"{query_id}/{batch_id}"
        warehouse.compact(keep=run_id)
        with scratch_scope():
            job(warehouse, MicroBatch(batch_df, run_id))

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = source.writeStream.foreachBatch(process_batch).trigger(**trigger)
    return writer.option("checkpointLocation", checkpoint_uri).start()
