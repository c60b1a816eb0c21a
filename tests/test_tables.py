"""Test table storage and scratch folders."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallyhouse.errors import (
    LimitError,
    MissingColumnsError,
    PrimaryKeyError,
    WarehouseError,
)
from tallyhouse.operators.sieve import bloom_filter_rows
from tallyhouse.schemas import WAREHOUSE_TABLES, TableSpec
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import (
    SHARED_FOLDER_SETTING,
    materialize,
    create_scratch_folder,
    scratch_scope,
)
from tallyhouse.sources.tables import MAX_UPSERTS_PER_SNAPSHOT, Table
from tallyhouse.warehouse.catalog import Warehouse
from tests.support import create_dataframe, rows_of

SCHEMA = "id string, line int, weight double"


@pytest.fixture
def rows(spark):
    return lambda *values: create_dataframe(spark, SCHEMA, values)


@pytest.fixture
def spec(rows) -> TableSpec:
    return TableSpec(
        "parcels", {f.name: f.dataType for f in rows().schema}, ("id", "line")
    )


@pytest.fixture
def table(warehouse, spec, rows) -> Table:
    warehouse[spec].upsert(rows(("a", 1, 1.0), ("a", 2, 2.0)))
    return warehouse[spec]


def test_upsert_inserts_updates_and_preserves_unmatched_rows(table, rows):
    before = table.read()
    assert table.upsert(rows(("a", 2, None), ("A", 1, 3.0))) == 2
    assert rows_of(table.read()) == [("A", 1, 3.0), ("a", 1, 1.0), ("a", 2, None)]
    assert table.count() == 3
    assert rows_of(before) == [("a", 1, 1.0), ("a", 2, 2.0)]


def test_upsert_conforms_rows_to_table_schema_and_converts_nan_to_null(spark, table):
    source_schema = "weight float, extra string, line long, id string"
    table.upsert(create_dataframe(spark, source_schema, [(float("nan"), "x", 1, "a")]))
    assert table.read().dtypes == [
        ("id", "string"),
        ("line", "int"),
        ("weight", "double"),
    ]
    assert rows_of(table.read()) == [("a", 1, None), ("a", 2, 2.0)]


def test_empty_and_rejected_upserts_do_not_commit(table, rows):
    version = table.last_version()
    assert table.upsert(rows()) == 0
    with pytest.raises(MissingColumnsError, match="line, weight"):
        table.upsert(rows(("b", 1, 1.0)).select("id"))
    with pytest.raises(PrimaryKeyError):
        table.upsert(rows(("b", 1, 1.0), ("b", 1, 1.0)))
    with pytest.raises(PrimaryKeyError):
        table.upsert(rows(("b", None, 1.0)))
    assert table.last_version() == version
    assert rows_of(table.read()) == [("a", 1, 1.0), ("a", 2, 2.0)]


def test_replace_with_empty_dataframe_truncates_table(table, rows):
    assert table.replace(rows()) == 0
    assert table.is_empty() and rows_of(table.read()) == []


def test_creating_existing_table_preserves_definition_and_rows(
    spark, warehouse, spec, table
):
    id_only_spec = TableSpec(spec.name, {"id": spec.columns["id"]}, ("id",))
    reopened = Warehouse(spark, warehouse.uri)[id_only_spec]
    assert (reopened.columns, reopened.key, reopened.count()) == (
        ["id", "line", "weight"],
        spec.key,
        2,
    )


def test_opening_missing_table_raises(spark, tmp_path):
    with pytest.raises(WarehouseError, match="no table"):
        Table(spark, str(tmp_path))


def test_time_travel_read_returns_state_before_run(table, rows):
    for _ in range(2):
        table.upsert(rows(("a", 1, 9.0)), run="second")
        assert rows_of(table.read(before="second")) == [("a", 1, 1.0), ("a", 2, 2.0)]


def test_read_matching_filters_on_current_values(table, rows):
    table.upsert(rows(("a", 1, 7.0), ("b", 1, 1.0), ("c", 1, 1.0)))
    table.upsert(rows(("c", 1, 7.0)))
    lookup = rows(("x", 0, 1.0), ("y", 0, 1.0), ("z", 0, 2.0))
    assert rows_of(table.read_matching(lookup, "weight")) == [
        ("a", 2, 2.0),
        ("b", 1, 1.0),
    ]


def test_append_is_idempotent_per_run(warehouse, spec, rows):
    events = warehouse[TableSpec("events", spec.columns)]
    for run_id in ("first", "second", "second", "third"):
        events.append(rows((run_id, 1, 1.0)), run_id)
    assert [row[0] for row in rows_of(events.read())] == ["first", "second", "third"]


def test_compaction_preserves_rows_and_skips_active_run(
    warehouse, table, rows, monkeypatch
):
    monkeypatch.setattr("tallyhouse.sources.tables.MAX_UPSERTS_PER_SNAPSHOT", 2)
    reopened = Warehouse(warehouse.spark, warehouse.uri)
    for weight in (3.0, 4.0, 5.0):
        table.upsert(rows(("a", 2, weight)), run=str(weight))
    reopened.compact(keep="5.0")
    assert table.obsolete_folders() == []
    reopened.compact()
    assert len(table.obsolete_folders()) == 4
    assert rows_of(table.written_rows()) == [("a", 1, 1.0), ("a", 2, 5.0)]


def test_compaction_limits_folders_scanned_for_append_only_table(warehouse, spec, rows):
    events = warehouse[TableSpec("events", spec.columns)]
    for run_number in range(50):
        warehouse.compact(keep=str(run_number))
        events.append(rows(("a", run_number, 1.0)), str(run_number))
    assert sorted(row.line for row in events.read().collect()) == list(range(50))
    folders = {Path(file).parent for file in events.read().inputFiles()}
    assert len(folders) <= MAX_UPSERTS_PER_SNAPSHOT + 2


@pytest.mark.parametrize("limited", WAREHOUSE_TABLES[3:], ids=lambda spec: spec.name)
def test_writes_enforce_max_column_lengths(spark, warehouse, limited):
    values = dict.fromkeys(limited.columns) | {
        c: "🏠" * n for c, n in limited.max_lengths.items()
    }
    valid_df = spark.range(1).withColumns(
        {name: F.lit(value) for name, value in values.items()}
    )
    assert warehouse[limited].replace(valid_df) == 1
    table = Warehouse(spark, warehouse.uri)[limited]
    version = warehouse[limited].last_version()
    for column in limited.max_lengths:
        with pytest.raises(LimitError, match=f"{limited.name}: .* of {column}$"):
            table.upsert(
                valid_df.withColumn(column, F.lit(values[column] + " ")),
                check_key=False,
            )
    assert table.last_version() == version


def count_shuffled_rows(df) -> int:
    """Execute the query and return the total number of shuffle records written."""
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan().executedPlan()]
    total = 0
    while stack:
        node = stack.pop()
        if node.nodeName() == "Exchange":
            total += node.metrics().apply("shuffleRecordsWritten").value()
        children = node.children()
        stack += [children.apply(i) for i in range(children.size())]
        stack += [node.plan()] if node.nodeName().endswith("QueryStage") else []
    return total


def test_reads_and_lookups_avoid_shuffling_large_table(
    spark, at_scale, warehouse, spec, rows
):
    large_df = spark.range(5000).selectExpr(
        "string(id) AS id", "1 AS line", "id / 2 AS weight"
    )
    by_id_spec = TableSpec("by_id", spec.columns, ("id",))
    warehouse[by_id_spec].upsert(large_df)
    warehouse[by_id_spec].upsert(rows(("7", 2, 9.0), ("new", 2, 9.0)))

    table = Warehouse(spark, warehouse.uri)[by_id_spec]
    lookup = rows(("7", 0, 9.0), ("8", 0, 3.5))
    assert table.read().count() == 5001
    assert rows_of(table.read_matching(lookup, "id")) == [("7", 2, 9.0), ("8", 1, 4.0)]
    assert [row[0] for row in rows_of(table.read_matching(lookup, "weight"))] == [
        "18",
        "7",
        "new",
    ]
    for result in (
        table.read(),
        *(table.read_matching(lookup, c) for c in ("id", "weight")),
    ):
        assert 0 < count_shuffled_rows(result) < 50
    assert not [
        table for table in spark.catalog.listTables() if "tallyhouse" in table.name
    ]


def test_undersized_bloom_filter_has_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr("tallyhouse.operators.sieve.SIEVE_WORDS", 4)
    candidate_ids = {
        row.id
        for row in bloom_filter_rows(
            spark.range(1000), spark.range(0, 1000, 10), "id"
        ).collect()
    }
    assert set(range(0, 1000, 10)) < candidate_ids and len(candidate_ids) < 600


def test_publishing_draft_after_concurrent_write_raises(table, rows):
    draft = table.draft().write(rows(("b", 1, 1.0)))
    table.upsert(rows(("c", 1, 1.0)))
    with pytest.raises(WarehouseError, match="after this draft"):
        draft.publish(snapshot=False)


def test_scratch_scope_removes_only_its_own_folders(spark, rows):
    unscoped_df = materialize(rows(("a", 1, 1.0)))
    with scratch_scope():
        [scoped_folder] = run_concurrently(
            spark, lambda: create_scratch_folder(spark, "test")
        )
        assert Path(scoped_folder.removeprefix("file:")).is_dir()
    assert not Path(scoped_folder.removeprefix("file:")).exists()
    assert rows_of(unscoped_df) == [("a", 1, 1.0)]


def test_shared_scratch_folder_is_used_when_set_and_required_on_cluster(
    spark, tmp_path, monkeypatch
):
    conf = {SHARED_FOLDER_SETTING: str(tmp_path)}
    monkeypatch.setattr(spark.conf, "get", conf.get)
    assert Path(create_scratch_folder(spark, "test")).parent == tmp_path

    conf.clear()
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(WarehouseError, match=SHARED_FOLDER_SETTING):
        create_scratch_folder(spark, "test")
