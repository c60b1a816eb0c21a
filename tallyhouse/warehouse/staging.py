"""All-or-nothing staging: a file either overwrites its staging table or is rejected entirely."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tallyhouse.plans.records import record_errors_expr, cast_raw_fields
from tallyhouse.schemas import Feed
from tallyhouse.session import run_concurrently
from tallyhouse.sources.landing import LandingArea
from tallyhouse.sources.tables import Draft, Table
from tallyhouse.warehouse.catalog import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ValidatedFile:
    """A file loaded into a staging table draft. ``refusal`` is the rejection reason, if any."""

    batch_date: date
    feed: Feed
    draft: Draft
    refusal: str | None

    def stage(self) -> bool:
        """Overwrite the staging table unless this file was rejected. Return True if staged."""
        if self.refusal:
            log.warning("refused %s", self.refusal)
            return False
        self.draft.publish(snapshot=True, run=self.batch_date.isoformat())
        return True


def validate_files(
    landing: LandingArea,
    warehouse: Warehouse,
    batch_dates: Sequence[date],
    feeds: Sequence[Feed],
) -> list[ValidatedFile]:
    """Cast and validate files without modifying any table, and return them in staging order.

    Each feed needs one write and one validation pass, however many batches are pending. Formats
    and lengths are checked during casting, so validation reads only those results and the keys.
    """
    if not batch_dates:
        return []
    tasks = [
        partial(_validate_feed, landing, warehouse[f.staging], batch_dates, f)
        for f in feeds
    ]
    files_by_feed = run_concurrently(warehouse.spark, *tasks)
    return [file for batch in zip(*files_by_feed, strict=True) for file in batch]


def _validate_feed(
    landing: LandingArea, staging: Table, batch_dates: Sequence[date], feed: Feed
) -> list[ValidatedFile]:
    drafts = {day: staging.draft(bucketed=False) for day in batch_dates}
    raw_df, read_errors = landing.read_all(batch_dates, feed)
    typed_df = raw_df.select(
        *cast_raw_fields(feed), "batch_date", record_errors_expr(feed).alias("faults")
    )
    summaries = _summarise_batch_errors(
        staging.write_drafts(typed_df, "batch_date", drafts), feed.key
    ).collect()

    row_counts = {summary.batch_date: summary.records for summary in summaries}
    for day, draft in drafts.items():
        draft.measures["row_count"] = row_counts.get(day, 0)
    rejection_reasons = {
        summary.batch_date: _get_rejection_reason(summary, feed)
        for summary in summaries
    }
    rejection_reasons |= {day: str(error) for day, error in read_errors.items()}
    return [
        ValidatedFile(day, feed, draft, rejection_reasons.get(day))
        for day, draft in drafts.items()
    ]


def _summarise_batch_errors(
    typed_df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return total and malformed record counts per batch, with a sample error and duplicate key."""
    return (
        typed_df.groupBy("batch_date", *key_columns)
        .agg(
            F.expr("count(1) AS records"),
            F.expr("count_if(faults <> '') AS ill_formed"),
            F.expr("max(faults) AS faults"),
        )
        .groupBy("batch_date")
        .agg(
            F.expr(
                f"min(struct({', '.join(key_columns)})) FILTER (WHERE records > 1) AS repeated"
            ),
            F.expr("sum(records) AS records"),
            F.expr("sum(ill_formed) AS ill_formed"),
            F.expr("max(faults) AS faults"),
        )
    )


def _get_rejection_reason(summary: Row, feed: Feed) -> str | None:
    """Return why the file is rejected, or None. Null keys are already counted as malformed."""
    file_path = f"{summary.batch_date}/{feed.file_name}"
    if summary.ill_formed:
        return f"{file_path}: {summary.ill_formed} ill-formed record(s), such as {summary.faults}"
    return (
        f"{file_path}: repeated key {summary.repeated.asDict()}"
        if summary.repeated
        else None
    )
