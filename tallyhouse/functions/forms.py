"""Field formats for validating export columns and parsing them into typed values.

Each format provides two expressions over a string column: ``value`` never raises and is null for
malformed input, and ``fault`` is the validation error code, or null if valid. Strict loads fail
on an error, while lenient loads just use the value. Neither depends on ANSI mode or a time zone.
The input must not be null: fields missing from a short record are read as empty strings.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegerType, StringType, TimestampNTZType

from tallyhouse.functions.money import PRICE


@dataclass(frozen=True)
class TextFormat:
    """Free text of at most ``max_length`` code points. It is never trimmed and may be empty."""

    max_length: int
    data_type: DataType = StringType()

    def value(self, column: str) -> Column:
        return F.expr(column)

    def fault(self, column: str) -> Column:
        return F.expr(
            f"CASE WHEN length({column}) > {self.max_length} THEN 'too_long' END"
        )


@dataclass(frozen=True)
class ParsedFormat:
    """Text that must fully match ``pattern`` and parse successfully with ``conversion``.

    Spark's casts alone are too permissive: they accept ``2018`` as a timestamp, for example.
    """

    data_type: DataType
    pattern: str
    conversion: str
    unconvertible: str
    null_words: tuple[str, ...] = ()

    def value(self, column: str) -> Column:
        return F.expr(self._value(column))

    def fault(self, column: str) -> Column:
        valid_conditions = [f"{self._value(column)} IS NOT NULL"]
        valid_conditions += [
            f"{column} = '{null_marker}'" for null_marker in self.null_words
        ]
        return F.expr(f"""CASE WHEN {" OR ".join(valid_conditions)} THEN NULL
                     WHEN {column} = '' THEN 'missing'
                     WHEN {self._matches(column)} THEN '{self.unconvertible}'
                     ELSE 'malformed' END""")

    def _matches(self, column: str) -> str:
        return rf"regexp_like({column}, r'\A{self.pattern}\z')"

    def _value(self, column: str) -> str:
        return f"CASE WHEN {self._matches(column)} THEN {self.conversion.format(text=column)} END"


FieldFormat = TextFormat | ParsedFormat

INTEGER = ParsedFormat(
    IntegerType(),
    pattern=r" *[+-]?\d+ *",
    conversion="try_cast({text} AS INT)",
    unconvertible="out_of_range",
)

ZIP = replace(INTEGER, null_words=("", "NULL"))

# The double cast only filters out extreme exponents, where a decimal cast is wrong or very slow.
# The value itself is rounded from the exact digits, with ties rounded away from zero.
MONEY = ParsedFormat(
    PRICE,
    pattern=r" *[+-]?(?:\d++\.?\d*|\.\d+)(?:[eE][+-]?\d+)? *",
    conversion="""CASE WHEN abs(try_cast({text} AS DOUBLE)) < 1e-3 THEN 0.00
                       WHEN abs(try_cast({text} AS DOUBLE)) < 1e9
                       THEN try_cast({text} AS DECIMAL(10, 2)) END""",
    unconvertible="out_of_range",
)

TIME = ParsedFormat(
    TimestampNTZType(),
    pattern=r"[1-9]\d{3}-\d\d-\d\d(?:[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)?",
    conversion="try_cast({text} AS TIMESTAMP_NTZ)",
    unconvertible="malformed",
)

OPTIONAL_TIME = replace(TIME, null_words=("",))
