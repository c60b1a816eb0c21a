"""Exceptions raised when data violates a warehouse constraint."""

from __future__ import annotations

from collections.abc import Sequence


class WarehouseError(Exception):
    """Base class for all errors explicitly raised by this library."""


class MissingColumnsError(WarehouseError):
    """A DataFrame or file is missing columns required by its target."""

    def __init__(self, target: str, columns: Sequence[str]):
        super().__init__(f"{target}: missing columns {', '.join(columns)}")
        self.columns = list(columns)


class UnreadableFileError(WarehouseError):
    """A file cannot be parsed reliably because of its encoding, quoting or header."""


class LimitError(WarehouseError):
    """A string or numeric value exceeds the target table's length or range limit."""


class PrimaryKeyError(WarehouseError):
    """A primary key is duplicated or contains a null."""


class QualityGateError(WarehouseError):
    """The mart violates a data quality rule."""

    def __init__(self, rule: str, violations: int):
        super().__init__(f"quality rule {rule} failed with {violations} violation(s)")
        self.rule = rule
        self.violations = violations
