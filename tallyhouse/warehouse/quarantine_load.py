"""Permissive end-to-end load: quarantine invalid records with a reason and load the rest."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.errors import LimitError
from tallyhouse.plans.batches import Batches
from tallyhouse.plans.current import with_sentinel_batch_date
from tallyhouse.schemas import (
    CUSTOMERS,
    DIM_CUSTOMER,
    FEEDS,
    FINAL_ORDERS,
    ITEMS,
    ORDERS,
    Feed,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources.landing import LandingArea
from tallyhouse.sources.scratch import materialize, scratch_scope
from tallyhouse.warehouse.batch_load import BatchLoad, refresh_mart
from tallyhouse.warehouse.catalog import Warehouse
from tallyhouse.warehouse.load_log import (
    BAD_INPUT,
    LOADED,
    QUALITY_FAILED,
    BatchOutcome,
    select_batches_to_load,
    record_outcomes,
)
from tallyhouse.warehouse.publishing import Target
from tallyhouse.warehouse.screening import (
    QUARANTINE,
    ValidationResult,
    to_quarantine_rows,
    validate_customer_references,
    validate_records,
    validate_totals,
)

log = logging.getLogger(__name__)

RawRecords = Mapping[Feed, DataFrame]


class QuarantineLoader:
    """Loads landed batches, excluding only those with a missing or unreadable file or column.

    Since no record can fail a batch, the whole backlog is validated and loaded in one pass. The
    mart is refreshed, checked and counted once, and a failed quality check is logged against the
    latest batch. An interrupted load can safely be rerun.
    """

    def __init__(
        self,
        landing: LandingArea,
        warehouse: Warehouse,
        gated: bool = False,
        target: Target | None = None,
    ):
        self.spark = warehouse.spark
        self.landing = landing
        self.warehouse = warehouse
        self.gated = gated
        self.target = target

    def run(self, batch_dates: Sequence[date] | None = None) -> list[BatchOutcome]:
        """Load the given batches, defaulting to all pending batches."""
        self.warehouse.create_tables()
        batch_dates = select_batches_to_load(self.landing, self.warehouse, batch_dates)
        missing_by_date = {day: self.landing.missing_files(day) for day in batch_dates}
        complete_dates = [day for day, files in missing_by_date.items() if not files]
        records, read_errors = self._open(complete_dates)
        outcomes = [
            BatchOutcome.skipped(day, files)
            for day, files in missing_by_date.items()
            if files
        ]
        outcomes += [
            BatchOutcome(day, BAD_INPUT, cause) for day, cause in read_errors.items()
        ]
        if backlog := [day for day in complete_dates if day not in read_errors]:
            with scratch_scope():
                outcomes += self._load(backlog, records)

        mart_rows = self.warehouse[FINAL_ORDERS].count()
        outcomes = sorted(outcome._replace(mart_rows=mart_rows) for outcome in outcomes)
        record_outcomes(self.warehouse, outcomes)
        self.warehouse.compact()
        return outcomes

    def _open(self, batch_dates: Sequence[date]) -> tuple[RawRecords, dict[date, str]]:
        """Return the raw records of readable batches and the first error of each unreadable one."""
        read_tasks = (
            partial(self.landing.read_all, batch_dates, feed) for feed in FEEDS
        )
        exports = run_concurrently(self.spark, *read_tasks)
        errors = {
            day: str(error)
            for export in exports[::-1]
            for day, error in export.refusals.items()
        }
        is_readable = ~F.col("batch_date").isin(list(errors))
        return {
            feed: export.records.where(is_readable)
            for feed, export in zip(FEEDS, exports)
        }, errors

    def _load(self, backlog: list[date], records: RawRecords) -> list[BatchOutcome]:
        # Base the run ID on the first batch so it is stable on restart, even if more have landed.
        run_id = f"from {min(backlog)}"
        latest_date = max(backlog)
        validated = self._screen(records, run_id)
        try:
            load = self._load_customers_and_orders(validated, run_id)
        except LimitError:
            # Overflow is rare, so totals are validated only after a table write rejects them.
            validated[ORDERS] = validate_totals(
                validated[ORDERS], validated[ITEMS].kept
            )
            load = self._load_customers_and_orders(validated, run_id)

        batches = load.batches
        orphans, *_ = run_concurrently(
            self.spark,
            partial(self._quarantine, validated, load, backlog),
            *(partial(self._stage, feed, batches, latest_date) for feed in FEEDS),
        )
        tables_to_count = {feed.name: batches.rows_of(feed) for feed in FEEDS} | {
            "orphans": orphans
        }
        report, row_counts, _ = run_concurrently(
            self.spark,
            partial(
                refresh_mart,
                self.warehouse,
                latest_date.isoformat(),
                self.gated,
                self.target,
            ),
            partial(_count_rows_per_batch, tables_to_count),
            load.load_items,
        )
        log.info("mart checks, violations by rule: %s", report.violations)

        def build_outcome(batch_date: date) -> BatchOutcome:
            failure = report.first_failure if batch_date == latest_date else None
            return BatchOutcome(
                batch_date,
                QUALITY_FAILED if failure else LOADED,
                cause=failure,
                customers_written=row_counts[batch_date, CUSTOMERS.name],
                orders_written=row_counts[batch_date, ORDERS.name],
                items_written=row_counts[batch_date, ITEMS.name]
                - row_counts[batch_date, "orphans"],
                orphan_items=row_counts[batch_date, "orphans"],
            )

        return [build_outcome(day) for day in backlog]

    def _screen(self, records: RawRecords, run_id: str) -> dict[Feed, ValidationResult]:
        validation_tasks = (
            partial(validate_records, records[feed], feed) for feed in FEEDS
        )
        validated = dict(zip(FEEDS, run_concurrently(self.spark, *validation_tasks)))
        known_customers = with_sentinel_batch_date(
            self.warehouse[DIM_CUSTOMER].keys(before=run_id)
        ).union(validated[CUSTOMERS].kept.select("customer_id", "batch_date"))
        return validated | {
            ORDERS: validate_customer_references(validated[ORDERS], known_customers)
        }

    def _load_customers_and_orders(
        self, validated: Mapping[Feed, ValidationResult], run_id: str
    ) -> BatchLoad:
        batches = Batches.of(*(validated[feed].kept for feed in FEEDS))
        load = BatchLoad(self.warehouse, batches, run_id, check_customers=False)
        load.load_customers_and_orders()
        return load

    def _stage(self, feed: Feed, batches: Batches, batch_date: date) -> None:
        batch_df = batches.rows_of(feed).where(F.col("batch_date") == batch_date)
        self.warehouse[feed.staging].replace(batch_df, batch_date.isoformat())

    def _quarantine(
        self,
        validated: Mapping[Feed, ValidationResult],
        load: BatchLoad,
        batch_dates: list[date],
    ) -> DataFrame:
        """Overwrite the quarantine rows for these batches and return the orphan items."""
        orphans = materialize(load.placed_items().where("is_orphan"))
        rejected_dfs = [result.set_aside for result in validated.values()]
        rejected_dfs.append(to_quarantine_rows(orphans, ITEMS, "unknown_order"))
        table = self.warehouse[QUARANTINE]
        quarantine_df = reduce(DataFrame.union, rejected_dfs)
        in_current_load = F.col("batch_date").isin(batch_dates)
        if table.read().where(in_current_load).isEmpty():
            table.append(quarantine_df)
        else:
            table.replace(table.read().where(~in_current_load).union(quarantine_df))
        return orphans


def _count_rows_per_batch(tables: Mapping[str, DataFrame]) -> Counter[tuple[date, str]]:
    tagged_dfs = (
        df.select("batch_date", F.lit(name).alias("name"))
        for name, df in tables.items()
    )
    counts = (
        reduce(DataFrame.union, tagged_dfs)
        .groupBy("batch_date", "name")
        .count()
        .collect()
    )
    return Counter({(day, name): count for day, name, count in counts})
