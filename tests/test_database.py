"""Round-trip tests against a SQL database embedded in the test JVM."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.readwriter import DataFrameWriter

from tallyhouse.errors import MissingColumnsError, PrimaryKeyError, WarehouseError
from tallyhouse.schemas import TableSpec
from tallyhouse.sources.database import embedded_database
from tests.support import create_dataframe, sort_rows, rows_of

SCHEMA = "id string, note string, amount decimal(10,2), seen timestamp_ntz, day date"
ROWS = [
    ("a", None, Decimal("-0.01"), datetime(2024, 3, 10, 2, 30), date(2024, 3, 10)),
    (
        "a ",
        "",
        Decimal("99999999.99"),
        datetime(2024, 11, 3, 1, 30, 0, 1),
        date(2024, 11, 3),
    ),
    ("A", " 🏠'\" ", None, datetime(9999, 12, 31, 23, 59, 59, 999_999), None),
    ("", "x" * 5000, Decimal(0), datetime(1000, 1, 1), date(1000, 1, 1)),
]


@pytest.fixture
def rows(spark):
    return lambda *values: create_dataframe(spark, SCHEMA, values)


@pytest.fixture
def spec(rows) -> TableSpec:
    return TableSpec(
        "things", {column.name: column.dataType for column in rows().schema}, ("id",)
    )


@pytest.fixture
def database(spark, spec, rows):
    with embedded_database(spark) as db:
        db.create_if_absent(spec)
        db.refresh("things", rows(*ROWS))
        yield db


def stored(database) -> list[tuple]:
    return rows_of(database.read("things", split_by="day"))


def test_values_round_trip_through_refresh_and_repeated_upserts(database, spec, rows):
    database.create_if_absent(spec)
    assert stored(database) == sort_rows(ROWS)
    batch = [("a", "new", None, None, None), ("a  ", *ROWS[0][1:])]
    for _ in range(2):
        assert (
            database.upsert("things", rows(*batch).selectExpr("1 AS extra", "*")) == 2
        )
        assert stored(database) == sort_rows(batch + ROWS[1:])
    assert database.refresh("things", rows()) == 0
    assert stored(database) == []


def test_rejected_or_failed_write_leaves_table_unchanged(database, rows):
    with pytest.raises(MissingColumnsError, match="note"):
        database.upsert("things", rows(*ROWS).drop("note"))
    with pytest.raises(PrimaryKeyError):
        database.refresh("things", rows(ROWS[0], ROWS[0]))
    with pytest.raises(WarehouseError, match="too long"):
        database.upsert("things", rows(("b", "x" * 40_000, None, None, None)))
    database.execute('ALTER TABLE "things" ADD CHECK ("amount" <> 7)')
    with pytest.raises(Py4JJavaError, match="check constraint"):
        database.refresh("things", rows(("b", None, Decimal(7), None, None)))
    assert stored(database) == sort_rows(ROWS)


def test_repeated_task_commits_do_not_duplicate_rows(database, rows, monkeypatch):
    original_save = DataFrameWriter.save

    def duplicate_first_save(writer):
        monkeypatch.undo()
        original_save(writer)
        original_save(writer.mode("append"))

    monkeypatch.setattr(DataFrameWriter, "save", duplicate_first_save)
    database.refresh("things", rows(*ROWS[:2]))
    assert stored(database) == sort_rows(ROWS[:2])
