"""Strict end-to-end load of landed CSV exports, through staging into the validated mart."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tallyhouse.errors import LimitError
from tallyhouse.plans.batches import Batches
from tallyhouse.schemas import FEEDS, FINAL_ORDERS, ITEMS
from tallyhouse.session import run_concurrently
from tallyhouse.sources.landing import LandingArea
from tallyhouse.sources.scratch import scratch_scope
from tallyhouse.warehouse.batch_load import BatchLoad, refresh_mart
from tallyhouse.warehouse.catalog import Warehouse
from tallyhouse.warehouse.load_log import (
    BAD_INPUT,
    LOADED,
    QUALITY_FAILED,
    UNKNOWN_CUSTOMER,
    BatchOutcome,
    select_batches_to_load,
    record_outcomes,
)
from tallyhouse.warehouse.publishing import Target
from tallyhouse.warehouse.staging import ValidatedFile, validate_files


class LandingLoader:
    """Loads landed batches, oldest first. A failed batch does not block later ones.

    Every step is idempotent and a batch is logged only once it has finished, so an interrupted
    load can safely be rerun.

    With ``gated``, a mart that fails its quality checks is not published and readers still see the
    last valid version; fact table writes are not rolled back. Each published mart is also written
    to ``target``, if given.
    """

    def __init__(
        self,
        landing: LandingArea,
        warehouse: Warehouse,
        gated: bool = False,
        target: Target | None = None,
    ):
        self.landing = landing
        self.warehouse = warehouse
        self.gated = gated
        self.target = target

    def run(self, batch_dates: Sequence[date] | None = None) -> list[BatchOutcome]:
        """Load the given batches, defaulting to all pending batches."""
        self.warehouse.create_tables()
        batch_dates = select_batches_to_load(self.landing, self.warehouse, batch_dates)
        missing_by_date = {day: self.landing.missing_files(day) for day in batch_dates}
        complete_dates = [
            day for day, missing_files in missing_by_date.items() if not missing_files
        ]
        validated = validate_files(self.landing, self.warehouse, complete_dates, FEEDS)

        outcomes = []
        for day, missing_files in missing_by_date.items():
            if missing_files:
                outcome = BatchOutcome.skipped(day, missing_files)
            else:
                with scratch_scope():
                    outcome = self._load(
                        day, [file for file in validated if file.batch_date == day]
                    )
            outcomes.append(
                outcome._replace(mart_rows=self.warehouse[FINAL_ORDERS].count())
            )
            record_outcomes(self.warehouse, outcomes[-1:])
            self.warehouse.compact()
        return outcomes

    def _load(self, batch_date: date, files: Sequence[ValidatedFile]) -> BatchOutcome:
        warehouse = self.warehouse
        spark = self.warehouse.spark
        errors = [file.refusal for file in files if not file.stage()]
        if errors:
            return BatchOutcome(batch_date, BAD_INPUT, "; ".join(errors))

        batch = Batches(
            lambda feed: warehouse[feed.staging]
            .read()
            .withColumn("batch_date", F.lit(batch_date)),
            item_count=warehouse[ITEMS.staging].count(),
        )
        load = BatchLoad(warehouse, batch, batch_date.isoformat(), single_batch=True)
        try:
            customer_count, order_count = load.load_customers_and_orders()
        except LimitError as error:
            return BatchOutcome(batch_date, BAD_INPUT, str(error))
        if load.refused_batches:
            cause = f"{load.refused_batches[batch_date]} order(s) of customers that are not stored"
            return BatchOutcome(batch_date, UNKNOWN_CUSTOMER, cause, customer_count)

        item_counts, report = run_concurrently(
            spark,
            load.load_items,
            lambda: refresh_mart(warehouse, load.run, self.gated, self.target),
        )
        status = QUALITY_FAILED if report.first_failure else LOADED
        return BatchOutcome(
            batch_date,
            status,
            report.first_failure,
            customer_count,
            order_count,
            *item_counts,
        )


def load_landing_area(
    spark: SparkSession,
    landing_uri: str,
    warehouse_uri: str,
    gated: bool = False,
    target: Target | None = None,
) -> list[BatchOutcome]:
    """Load all pending batches from a landing area into a warehouse, both given as URIs."""
    landing = LandingArea(spark, landing_uri)
    warehouse = Warehouse(spark, warehouse_uri)
    return LandingLoader(landing, warehouse, gated, target).run()
