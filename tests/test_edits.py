"""Test that edits keep all tables consistent and that replay matches applying events in order."""

import random
from collections import defaultdict
from datetime import date, datetime, time, timedelta

import pytest
from tallyhouse.edits.queries import warehouse_replay_with_edits
from tallyhouse.edits.replay import ORPHAN_ROWS, REJECTED_EDITS, replay
from tallyhouse.schemas import DIM_CUSTOMER, FACT_ORDER, FACT_ORDER_ITEM, FINAL_ORDERS
from tallyhouse.sources.archive import read_batches, read_table
from tests.awkward import (
    BATCH_DATES,
    CUSTOMER_IDS,
    ORDER_IDS,
    generate_edge_case_tables,
)
from tests.support import connect_duckdb, sort_rows, rows_of, write_archive


class InMemoryWarehouse:
    """Dictionary-backed reference model of the warehouse that applies events sequentially."""

    def __init__(self, archive: str, as_of: date):
        self.customers = {}
        self.orders = {}
        self.items = defaultdict(dict)
        self.refused, self.left_out = [], []
        handlers = {
            "customer_batches": self.send_customer,
            "order_batches": self.send_order,
            "order_item_batches": self.send_item,
            "removal_requests": self.remove,
            "key_changes": self.change,
        }
        events = []
        for priority, (table, handler) in enumerate(handlers.items()):
            for *fields, event_time in (
                connect_duckdb(archive).execute(f"FROM {table}").fetchall()
            ):
                if table.endswith("_batches"):
                    event_time = datetime.combine(event_time, time.min)
                events.append(((event_time, priority, fields[0]), handler, fields))
        for (event_time, *_), handler, fields in sorted(
            events, key=lambda event: event[0]
        ):
            if event_time.date() <= as_of:
                handler(*fields)

    def send_customer(self, customer_id, customer_unique_id, zip_code, city, state):
        self.customers[customer_id] = (customer_unique_id, city, state)

    def send_order(self, order_id, customer_id, status, *timestamps):
        if customer_id is None or customer_id in self.customers:
            self.orders[order_id] = (customer_id, status)
        else:
            self.left_out.append((order_id, None))

    def send_item(
        self, order_id, item_id, product_id, seller_id, shipping_limit, price, freight
    ):
        if order_id in self.orders:
            self.items[order_id][item_id] = (product_id, seller_id, price or 0)
        else:
            self.left_out.append((order_id, item_id))

    def stored(self, entity):
        return {"customer": self.customers, "order": self.orders}.get(entity, {})

    def remove(self, request_id, entity, old_id):
        if old_id not in self.stored(entity):
            self.refused.append(("removal", request_id))
        self.move(entity, old_id, None)

    def change(self, request_id, entity, old_id, new_id):
        if (
            old_id in self.stored(entity)
            and new_id is not None
            and new_id not in self.stored(entity)
        ):
            self.move(entity, old_id, new_id)
        else:
            self.refused.append(("change", request_id))

    def move(self, entity, old_id, new_id):
        if entity == "customer" and old_id in self.customers:
            self.customers[new_id] = self.customers.pop(old_id)
            for order_id, (customer_id, status) in self.orders.items():
                self.orders[order_id] = (
                    new_id if customer_id == old_id else customer_id,
                    status,
                )
        if entity == "order" and old_id in self.orders:
            self.orders[new_id], self.items[new_id] = self.orders.pop(
                old_id
            ), self.items.pop(old_id, {})
        for table in (self.customers, self.orders, self.items):
            table.pop(None, None)


@pytest.fixture
def tangled_archive(tmp_path) -> str:
    """Build an edge-case archive whose IDs are repeatedly swapped, reused and reverted."""
    tables = generate_edge_case_tables(seed=1)
    rng = random.Random(0)
    for request_id in range(100, 500):
        entity, ids = rng.choice(
            [("customer", CUSTOMER_IDS), ("order", ORDER_IDS[:20])]
        )
        event_time = datetime.combine(rng.choice(BATCH_DATES), time.min) + timedelta(
            rng.random()
        )
        id_pair = rng.sample([*ids, "stranger", "never", "n1", "n2"], 2)
        tables["key_changes"].append((request_id, entity, *id_pair, event_time))
    return write_archive(tmp_path / "tangled", tables)


@pytest.mark.parametrize(
    "which, as_of",
    [
        ("tangled_archive", date.max),
        ("awkward_archive", date(2024, 8, 1)),
        ("medium_archive", date.max),
    ],
)
def test_replay_matches_sequential_reference_model(
    spark, warehouse, request, which, as_of
):
    archive = request.getfixturevalue(which)
    edits = (
        read_table(spark, archive, name) for name in ("removal_requests", "key_changes")
    )
    replay(warehouse, read_batches(spark, archive), *edits, as_of)

    expected = InMemoryWarehouse(archive, as_of)
    customers = [row[:4] for row in rows_of(warehouse[DIM_CUSTOMER].read())]
    assert customers == sort_rows(
        (key, *row) for key, row in expected.customers.items()
    )
    for spec in (FACT_ORDER, FINAL_ORDERS):
        orders = rows_of(
            warehouse[spec].read().select("order_id", "customer_id", "order_status")
        )
        assert orders == sort_rows((key, *row) for key, row in expected.orders.items())
    assert rows_of(warehouse[FACT_ORDER_ITEM].read()) == sort_rows(
        (order_id, item_id, *row)
        for order_id, items in expected.items.items()
        for item_id, row in items.items()
    )
    rejected_df, orphans_df = (
        warehouse[spec].read() for spec in (REJECTED_EDITS, ORPHAN_ROWS)
    )
    assert rows_of(rejected_df.select("edit", "number")) == sort_rows(expected.refused)
    assert rows_of(orphans_df.select("order_id", "order_item_id")) == sort_rows(
        expected.left_out
    )


def test_key_change_is_reversible_and_rejected_change_reserves_no_id(
    spark, warehouse, tmp_path
):
    batch_date = date(2024, 1, 1)
    key_changes = ["A B", "B A", "ghost N", "C N", "A N"]
    tables = {
        "customer_batches": [
            (key, f"person {key}", 1, "", "", batch_date) for key in "AC"
        ],
        "key_changes": [
            (request_id, "customer", *ids.split(), datetime(2024, 1, 2, request_id))
            for request_id, ids in enumerate(key_changes)
        ],
    }
    archive = write_archive(tmp_path / "archive", tables)
    edits = (
        read_table(spark, archive, name) for name in ("removal_requests", "key_changes")
    )
    replay(warehouse, read_batches(spark, archive), *edits)
    customers = [row[:2] for row in rows_of(warehouse[DIM_CUSTOMER].read())]
    assert customers == [("A", "person A"), ("N", "person C")]
    rejected_df = warehouse[REJECTED_EDITS].read().select("number", "refusal")
    assert rows_of(rejected_df) == [(2, "unknown_id"), (4, "new_id_taken")]


def test_replay_of_empty_archive_returns_empty_mart(spark, empty_archive):
    assert rows_of(warehouse_replay_with_edits(spark, empty_archive)) == []
