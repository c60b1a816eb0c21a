"""Strict and lenient parsing of raw text fields into typed records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import PRICE, coalesce_zero
from tallyhouse.schemas import ITEMS, Feed


def cast_raw_fields(feed: Feed) -> list[Column]:
    """Cast raw fields to their declared types. Malformed numbers and timestamps become null."""
    return [
        field_format.value(name).alias(name)
        for name, field_format in feed.forms.items()
    ]


def record_errors_expr(feed: Feed) -> Column:
    """What is wrong with a raw record, such as ``price: malformed``; empty text if nothing is."""
    error_exprs = (
        F.concat(F.lit(f"{name}: "), field_format.fault(name))
        for name, field_format in feed.forms.items()
    )
    return F.concat_ws(", ", *error_exprs)


def parse_items_leniently(raw_items: DataFrame) -> DataFrame:
    """Parse raw items without rejecting any rows.

    Invalid prices default to 0 and are flagged; other invalid values become null.
    """
    return raw_items.select("batch_date", *cast_raw_fields(ITEMS)).select(
        "batch_date",
        "order_id",
        "order_item_id",
        "shipping_limit_date",
        F.col("shipping_limit_date").cast("date").alias("shipping_limit_day"),
        coalesce_zero("price", PRICE).alias("price"),
        F.col("price").isNull().alias("price_defaulted"),
        "freight_value",
    )
