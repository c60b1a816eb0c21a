"""Typed batches of the shop's source exports."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.skew import HotKeys
from tallyhouse.schemas import CUSTOMERS, FEEDS, ITEMS, ORDERS, Feed


class Batches:
    """Customers, orders and items from any number of batches, identified by ``batch_date``.

    Keys are unique within a batch but may reappear in later batches, with or without changes.
    """

    def __init__(
        self, load_feed: Callable[[Feed], DataFrame], item_count: int | None = None
    ):
        """Load feeds lazily with ``load_feed``. Passing ``item_count`` may avoid a scan."""
        self.rows_of = load_feed
        self.item_count = item_count

    @classmethod
    def of(cls, customers: DataFrame, orders: DataFrame, items: DataFrame) -> Batches:
        return cls({CUSTOMERS: customers, ORDERS: orders, ITEMS: items}.get)

    @cached_property
    def customers(self) -> DataFrame:
        return self.rows_of(CUSTOMERS)

    @cached_property
    def orders(self) -> DataFrame:
        return self.rows_of(ORDERS)

    @cached_property
    def items(self) -> DataFrame:
        return self.rows_of(ITEMS)

    def where(self, condition: Column) -> Batches:
        return Batches(lambda feed: self.rows_of(feed).where(condition))

    def through(self, end_date: date) -> Batches:
        """Return the batches dated on or before ``end_date``."""
        return self.where(F.col("batch_date") <= end_date)

    def split_newest(self, feeds: Sequence[Feed] = FEEDS) -> tuple[Batches, Batches]:
        """Split into earlier batches and the latest batch, as determined by the given feeds."""
        is_latest = is_latest_batch(*map(self.rows_of, feeds))
        return self.where(~is_latest), self.where(is_latest)

    @cached_property
    def hot_customers(self) -> HotKeys:
        """Customers with too many orders for one task, such as resellers."""
        return HotKeys.find(self.orders, "customer_id")

    @cached_property
    def hot_orders(self) -> HotKeys:
        """Orders with too many items for one task."""
        return HotKeys.find(self.items, "order_id", self.item_count)


def get_latest_batch_date(*dfs: DataFrame) -> date | None:
    """Return the latest ``batch_date`` across the DataFrames, or None if they are all empty."""
    batch_dates = reduce(DataFrame.union, (df.select("batch_date") for df in dfs))
    return batch_dates.agg(F.max("batch_date")).collect()[0][0]


def is_latest_batch(*dfs: DataFrame) -> Column:
    """Return a predicate that selects the latest batch and can be pushed down to the scan."""
    return F.col("batch_date") >= (get_latest_batch_date(*dfs) or date.max)
