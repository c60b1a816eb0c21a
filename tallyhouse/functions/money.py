"""Monetary types and helpers. Amounts are decimals, so sums do not depend on partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

PRICE = DecimalType(10, 2)
TOTAL = DecimalType(12, 2)
GRAND_TOTAL = DecimalType(18, 2)


def coalesce_zero(measure: Column | str, data_type: DataType | str) -> Column:
    """Cast a measure to ``data_type``, replacing nulls (e.g. from an outer join) with 0."""
    return F.coalesce(measure, F.lit(0)).cast(data_type)


def sum_or_zero(amount: Column | str, data_type: DataType = GRAND_TOTAL) -> Column:
    """Sum an amount, returning 0 for empty or all-null input."""
    return coalesce_zero(F.sum(amount), data_type)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide without rounding, returning null when the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
