"""The load log records each batch's outcome and serves as the checkpoint for restarted loads."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql.types import DateType, LongType, StringType

from tallyhouse.errors import WarehouseError
from tallyhouse.schemas import TableSpec
from tallyhouse.session import create_small_dataframe
from tallyhouse.sources.landing import LandingArea
from tallyhouse.warehouse.catalog import Warehouse

log = logging.getLogger(__name__)

SKIPPED = "skipped"
BAD_INPUT = "bad_input"
UNKNOWN_CUSTOMER = "unknown_customer"
QUALITY_FAILED = "quality_failed"
LOADED = "loaded"

LOAD_LOG = TableSpec(
    "load_log",
    {
        "batch_date": DateType(),
        "outcome": StringType(),
        "cause": StringType(),
        "customers_written": LongType(),
        "orders_written": LongType(),
        "items_written": LongType(),
        "orphan_items": LongType(),
        "mart_rows": LongType(),
    },
    key=("batch_date",),
)


class BatchOutcome(NamedTuple):
    """One row of the load log. Counts are 0 for steps that did not run."""

    batch_date: date
    outcome: str
    cause: str | None = None
    customers_written: int = 0
    orders_written: int = 0
    items_written: int = 0
    orphan_items: int = 0
    mart_rows: int = 0

    @classmethod
    def skipped(cls, batch_date: date, missing_files: Sequence[str]) -> BatchOutcome:
        return cls(batch_date, SKIPPED, f"missing {', '.join(missing_files)}")

    @property
    def failed(self) -> bool:
        return self.outcome not in (LOADED, SKIPPED)

    @property
    def wrote_rows(self) -> bool:
        return self.outcome not in (SKIPPED, BAD_INPUT)


def record_outcomes(warehouse: Warehouse, outcomes: Sequence[BatchOutcome]) -> None:
    """Log the outcomes and upsert them into the load log, marking their batches as finished."""
    for entry in outcomes:
        level = logging.INFO if entry.outcome == LOADED else logging.WARNING
        log.log(
            level,
            "batch %s: %s (%s)",
            entry.batch_date,
            entry.outcome,
            entry.cause or "ok",
        )
    if outcomes:
        outcomes_df = create_small_dataframe(warehouse.spark, outcomes, LOAD_LOG.schema)
        warehouse[LOAD_LOG].upsert(outcomes_df, check_key=False)


def select_batches_to_load(
    landing: LandingArea, warehouse: Warehouse, requested_dates: Sequence[date] | None
) -> list[date]:
    """Return the requested batch dates, or else those after the last finished batch, oldest first.

    A skipped batch is retried, since its missing file may have arrived. A batch cannot be loaded
    once a later one has written rows, because it would overwrite them.
    """
    table = warehouse[LOAD_LOG]
    entries = (
        []
        if table.is_empty()
        else [BatchOutcome(*r) for r in table.written_rows().collect()]
    )
    if requested_dates is None:
        watermark = max(
            (e.batch_date for e in entries if e.outcome != SKIPPED), default=date.min
        )
        return [day for day in landing.batch_dates() if day > watermark]
    latest_written_date = max(
        (e.batch_date for e in entries if e.wrote_rows), default=date.min
    )
    if min(requested_dates, default=latest_written_date) < latest_written_date:
        raise WarehouseError(
            f"batch {min(requested_dates)} would overwrite rows of batch {latest_written_date}; send the records that"
            " still apply in a new batch, or load the landing area into a new warehouse"
        )
    return sorted(set(requested_dates))
