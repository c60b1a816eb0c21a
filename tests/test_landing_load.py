"""End-to-end tests of the CSV load. All customers, orders and data errors are synthetic."""

import random
from collections import Counter
from datetime import date
from decimal import Decimal
from textwrap import dedent

import pytest
from pyspark.sql import functions as F

from tallyhouse.cli import main
from tallyhouse.errors import WarehouseError
from tallyhouse.schemas import (
    CUSTOMERS,
    DIM_CUSTOMER,
    FACT_ORDER,
    FACT_ORDER_ITEM,
    FINAL_ORDERS,
    ITEMS,
    ORDERS,
    build_schema,
)
from tallyhouse.session import create_small_dataframe
from tallyhouse.sources.landing import LandingArea
from tallyhouse.warehouse.catalog import Warehouse
from tallyhouse.warehouse.landing_load import LandingLoader, load_landing_area
from tallyhouse.warehouse.load_log import BatchOutcome
from tallyhouse.warehouse.quarantine_load import QuarantineLoader
from tallyhouse.warehouse.screening import QUARANTINE
from tallyhouse.warehouse.staging import validate_files
from tests.support import (
    Stopped,
    rows_of,
    override_spark_conf,
    crash_after_write,
    parse_csv_rows,
)

MARCH = date(2024, 3, 31)
APRIL = date(2024, 4, 30)
CUSTOMER_FILE, ORDER_FILE, ITEM_FILE = (
    feed.file_name for feed in (CUSTOMERS, ORDERS, ITEMS)
)


def export(feed, records: str = "") -> str:
    return ",".join(feed.forms) + "\n" + dedent(records).lstrip()


FIRST_BATCH = {
    CUSTOMER_FILE: export(
        CUSTOMERS,
        """
        c1,u1,01037,são paulo,SP
        c2,u1,NULL,"rio, centro",RJ
        c3,u3,,recife,PE
        """,
    ),
    ORDER_FILE: export(
        ORDERS,
        """
        o1,c1,delivered,2024-01-05 23:59:59,2024-01-06,2024-01-07,2024-01-10 14:00:00,2024-01-15
        o2,c1,canceled,2024-02-29 00:00:00,,,,
        o3,c2,created,2024-03-01 12:00:00
        """,
    ),
    ITEM_FILE: export(
        ITEMS,
        """
        o1,1,p1,s1,2024-01-08 00:00:00,10.10,5.00
        o1,3,p2,s2,2024-01-08 00:00:00,20.20,5.00
        o2,1,p1,s1,2024-03-03 00:00:00,7.00,1.00
        o9,1,p3,s1,2024-03-03 00:00:00,99.00,1.00
        """,
    ),
}

# c1 changes address; o1 is resent without its delivery date and one of its items;
# o2 gets a late-arriving item; o4's customer is not in this batch.
SECOND_BATCH = {
    CUSTOMER_FILE: export(CUSTOMERS, "c1,u1,13010,campinas,SP\n"),
    ORDER_FILE: export(
        ORDERS,
        """
        o1,c1,shipped,2024-01-05 23:59:59,,,,
        o4,c2,created,2024-04-01 10:00:00,,,,
        """,
    ),
    ITEM_FILE: export(
        ITEMS,
        """
        o1,1,p1,s1,2024-01-08 00:00:00,11.00,5.00
        o2,2,p2,s2,2024-03-03 00:00:00,3.00,1.00
        o4,1,p3,s1,2024-04-04 00:00:00,50.00,2.00
        """,
    ),
}

EXPECTED_MART_AFTER_FIRST_BATCH = """
o1,2024-01-05,delivered,2,30.30,30.30,2024-01-10,c1,u1,são paulo,SP,2024-01-05,2024-02-29,2,37.30
o2,2024-02-29,canceled,1,7.00,7.00,,c1,u1,são paulo,SP,2024-01-05,2024-02-29,2,37.30
o3,2024-03-01,created,0,0.00,0.00,,c2,u1,"rio, centro",RJ,2024-03-01,2024-03-01,1,0.00
"""

EXPECTED_TABLES_AFTER_SECOND_BATCH = [
    (
        DIM_CUSTOMER,
        """
        c1,u1,campinas,SP,2024-01-05,2024-01-05,1,11.00
        c2,u1,"rio, centro",RJ,2024-03-01,2024-03-01,1,0.00
        c3,u3,recife,PE,,,0,0.00
        """,
    ),
    (
        FACT_ORDER,
        """
        o1,c1,2024-01-05,shipped,1,11.00,11.00,
        o2,c1,2024-02-29,canceled,1,7.00,7.00,
        o3,c2,2024-03-01,created,0,0.00,0.00,
        o4,c2,2024-04-01,created,1,50.00,50.00,
        """,
    ),
    (
        FACT_ORDER_ITEM,
        """
        o1,1,p1,s1,11.00
        o1,3,p2,s2,20.20
        o2,1,p1,s1,7.00
        o2,2,p2,s2,3.00
        o4,1,p3,s1,50.00
        """,
    ),
    (
        FINAL_ORDERS,
        """
        o1,2024-01-05,shipped,1,11.00,11.00,,c1,u1,campinas,SP,2024-01-05,2024-01-05,1,11.00
        o2,2024-02-29,canceled,1,7.00,7.00,,c1,u1,campinas,SP,2024-01-05,2024-01-05,1,11.00
        o3,2024-03-01,created,0,0.00,0.00,,c2,u1,"rio, centro",RJ,2024-03-01,2024-03-01,1,0.00
        o4,2024-04-01,created,1,50.00,50.00,,c2,u1,"rio, centro",RJ,2024-03-01,2024-03-01,1,0.00
        """,
    ),
]


@pytest.fixture
def landing(spark, tmp_path) -> LandingArea:
    return LandingArea(spark, (tmp_path / "landing").as_uri())


@pytest.fixture
def land(tmp_path):
    def write_batch(batch_date: date, files: dict[str, str]) -> None:
        for name, text in files.items():
            path = tmp_path / "landing" / batch_date.isoformat() / name
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_bytes(text.encode(errors="surrogateescape"))

    return write_batch


def edit_first_batch(file_name: str, old: str, new: str) -> dict[str, str]:
    assert old in FIRST_BATCH[file_name]
    return {**FIRST_BATCH, file_name: FIRST_BATCH[file_name].replace(old, new, 1)}


def assert_both_batches_loaded(warehouse: Warehouse) -> None:
    for spec, expected in EXPECTED_TABLES_AFTER_SECOND_BATCH:
        assert rows_of(warehouse[spec].read()) == parse_csv_rows(expected, spec.columns)


def test_loads_new_batches_incrementally(spark, land, landing, warehouse):
    land(MARCH, FIRST_BATCH)
    outcomes = load_landing_area(spark, landing.folder.uri, warehouse.uri)
    assert outcomes == [BatchOutcome(MARCH, "loaded", None, 3, 3, 3, 1, 3)]
    mart = rows_of(warehouse[FINAL_ORDERS].read())
    assert mart == parse_csv_rows(EXPECTED_MART_AFTER_FIRST_BATCH, FINAL_ORDERS.columns)
    assert [row[2] for row in rows_of(warehouse[CUSTOMERS.staging].read())] == [
        1037,
        None,
        None,
    ]

    land(APRIL, SECOND_BATCH)
    outcomes = load_landing_area(spark, landing.folder.uri, warehouse.uri)
    assert outcomes == [BatchOutcome(APRIL, "loaded", None, 1, 2, 3, 0, 4)]
    assert_both_batches_loaded(warehouse)
    assert warehouse[ORDERS.staging].count() == 2
    assert load_landing_area(spark, landing.folder.uri, warehouse.uri) == []


def test_restart_recovers_from_crash_after_any_write(spark, land, landing, warehouse):
    land(MARCH, FIRST_BATCH)
    LandingLoader(landing, warehouse).run()
    land(APRIL, SECOND_BATCH)
    for spec in (ORDERS.staging, DIM_CUSTOMER, FACT_ORDER, FACT_ORDER_ITEM):
        with pytest.raises(Stopped):
            LandingLoader(
                landing, Warehouse(spark, warehouse.uri, crash_after_write(spec.name))
            ).run()
        assert warehouse[FINAL_ORDERS].read().count() in (3, 4)

    restarted_loader = LandingLoader(landing, Warehouse(spark, warehouse.uri))
    assert [outcome.batch_date for outcome in restarted_loader.run()] == [APRIL]
    assert_both_batches_loaded(warehouse)
    restarted_loader.run([APRIL])
    assert_both_batches_loaded(warehouse)


@pytest.mark.parametrize(
    "feed, old, new, cause",
    [
        (ITEMS, "price", "cost", "missing columns price"),
        (ITEMS, "price", "price5", "missing columns price"),
        (
            CUSTOMERS,
            "são",
            "s\udce3o",
            "line 2 of customers_data.csv is not valid UTF-8",
        ),
        (CUSTOMERS, "recife", '"recife', "ends inside a quoted field"),
        (CUSTOMERS, "01037", "abc", "customer_zip_code_prefix: malformed"),
        (CUSTOMERS, "NULL", "null", "customer_zip_code_prefix: malformed"),
        (CUSTOMERS, "PE", "PERNAMBUCO!", "customer_state: too_long"),
        (ITEMS, "7.00", "", "price: missing"),
        (ITEMS, "7.00", "100000000", "price: out_of_range"),
        (ITEMS, "o1,3", "o1,1.0", "order_item_id: malformed"),
        (ITEMS, "o1,3", "o1,01", "repeated"),
        (ORDERS, "2024-02-29 00:00:00", "", "order_purchase_timestamp: missing"),
        (ORDERS, "2024-01-06", "NULL", "order_approved_at: malformed"),
    ],
)
def test_invalid_file_fails_batch_with_cause(
    land, landing, warehouse, feed, old, new, cause
):
    land(MARCH, edit_first_batch(feed.file_name, old, new))
    [outcome] = LandingLoader(landing, warehouse).run()
    assert outcome.outcome == "bad_input"
    assert feed.file_name in outcome.cause and cause in outcome.cause
    assert warehouse[feed.staging].is_empty() and warehouse[DIM_CUSTOMER].is_empty()


@pytest.mark.parametrize(
    "files, expected",
    [
        (edit_first_batch(ORDER_FILE, "o3,c2", "o3,C2"), ("unknown_customer", 3, 0, 0)),
        (
            {**FIRST_BATCH, CUSTOMER_FILE: export(CUSTOMERS)},
            ("unknown_customer", 0, 0, 0),
        ),
        ({**FIRST_BATCH, ORDER_FILE: export(ORDERS)}, ("quality_failed", 3, 0, 4)),
        ({**FIRST_BATCH, ITEM_FILE: export(ITEMS)}, ("loaded", 3, 3, 0)),
        ({**FIRST_BATCH, ITEM_FILE: ""}, ("loaded", 3, 3, 0)),
        (edit_first_batch(ITEM_FILE, "7.00", "-7.00"), ("quality_failed", 3, 3, 1)),
        (edit_first_batch(ITEM_FILE, "10.10", "-10.10"), ("loaded", 3, 3, 1)),
    ],
)
def test_well_formed_batch_outcomes(land, landing, warehouse, files, expected):
    land(MARCH, files)
    [result] = LandingLoader(landing, warehouse).run()
    assert (
        result.outcome,
        result.customers_written,
        result.mart_rows,
        result.orphan_items,
    ) == expected


def test_incomplete_batch_is_skipped_until_missing_file_arrives(
    land, landing, warehouse
):
    land(MARCH, {name: FIRST_BATCH[name] for name in (CUSTOMER_FILE, ORDER_FILE)})
    loader = LandingLoader(landing, warehouse)
    assert loader.run() == [BatchOutcome(MARCH, "skipped", f"missing {ITEM_FILE}")]
    assert all(table.is_empty() for table in warehouse.create_tables())
    land(MARCH, FIRST_BATCH)
    assert [outcome.outcome for outcome in loader.run()] == ["loaded"]


def test_quality_gate_blocks_mart_until_invalid_order_is_corrected(
    land, landing, warehouse
):
    land(MARCH, edit_first_batch(ITEM_FILE, "20.20", "-20.20"))
    loader = LandingLoader(landing, warehouse, gated=True)
    assert loader.run()[0].cause == "negative_order_revenue"
    assert warehouse[FINAL_ORDERS].is_empty() and warehouse[FACT_ORDER].count() == 3
    land(APRIL, SECOND_BATCH)
    assert loader.run()[0].outcome == "loaded"
    spec, expected = EXPECTED_TABLES_AFTER_SECOND_BATCH[-1]
    assert rows_of(warehouse[spec].read()) == parse_csv_rows(expected, spec.columns)


def test_invalid_records_are_quarantined_with_reason(spark, land, landing, warehouse):
    extra_records = {
        CUSTOMER_FILE: "c1,u1,1037,são paulo,SP\nc4,u4,1,a,SP\nc4,u4,1,b,SP\n",
        ORDER_FILE: "o5,c4,created,2024-03-01\n",
        ITEM_FILE: "o2,2,p1,s1,2024-03-03,free,1\n",
    }
    land(
        MARCH, {name: text + extra_records[name] for name, text in FIRST_BATCH.items()}
    )
    crashing_warehouse = Warehouse(
        spark, warehouse.uri, crash_after_write(FACT_ORDER.name)
    )
    with pytest.raises(Stopped):
        QuarantineLoader(landing, crashing_warehouse).run()

    land(APRIL, SECOND_BATCH)
    outcomes = QuarantineLoader(landing, warehouse).run()
    assert [outcome[1:7] for outcome in outcomes] == [
        ("loaded", None, 3, 3, 3, 1),
        ("loaded", None, 1, 2, 3, 0),
    ]
    assert_both_batches_loaded(warehouse)
    quarantine_df = warehouse[QUARANTINE].read()
    raw_value_expr = (
        "coalesce(raw_fields.price, raw_fields.customer_city, raw_fields.order_id)"
    )
    assert rows_of(
        quarantine_df.selectExpr("batch_date", "reason", "faults", raw_value_expr)
    ) == [
        (MARCH, "conflicting_key", "", "a"),
        (MARCH, "conflicting_key", "", "b"),
        (MARCH, "ill_formed", "price: malformed", "free"),
        (MARCH, "unknown_customer", "", "o5"),
        (MARCH, "unknown_order", "", "99.00"),
    ]
    assert QuarantineLoader(landing, warehouse).run() == []


def make_max_price_items(order_id: str, count: int) -> str:
    return "".join(
        f"{order_id},{n},p1,s1,2024-03-03,99999999.99,0\n"
        for n in range(10, 10 + count)
    )


def test_total_overflow_fails_only_its_batch(land, landing, warehouse):
    land(
        MARCH,
        {
            **FIRST_BATCH,
            ITEM_FILE: FIRST_BATCH[ITEM_FILE] + make_max_price_items("o1", 101),
        },
    )
    land(APRIL, FIRST_BATCH)
    failed, loaded = LandingLoader(landing, warehouse).run()
    assert (failed.outcome, failed.customers_written, loaded.outcome) == (
        "bad_input",
        0,
        "loaded",
    )
    assert "dim_customer" in failed.cause and "total_revenue" in failed.cause


def test_total_overflow_is_quarantined_and_rerun_preserves_other_batches(
    land, landing, warehouse
):
    overflow_items = (
        make_max_price_items("o1", 60)
        + make_max_price_items("o2", 60)
        + make_max_price_items("o3", 101)
    )
    land(MARCH, {**FIRST_BATCH, ITEM_FILE: export(ITEMS, overflow_items)})
    land(APRIL, SECOND_BATCH)
    loader = QuarantineLoader(landing, warehouse)
    for batch_dates in (None, [APRIL]):
        assert {outcome.outcome for outcome in loader.run(batch_dates)} == {"loaded"}
        assert rows_of(
            warehouse[QUARANTINE].read().groupBy("batch_date", "reason").count()
        ) == [
            (MARCH, "total_out_of_range", 3),
            (MARCH, "unknown_order", 221),
            (APRIL, "unknown_order", 1),
        ]


@pytest.mark.parametrize("name", [CUSTOMER_FILE, f"{CUSTOMER_FILE}/part.csv"])
def test_columns_are_mapped_by_header_name(land, landing, name):
    text = (
        "\ufeffcustomer_state,customer_city,a.b,customer_city,customer_zip_code_prefix,"
        'customer_unique_id,customer_id\r\nSP,old,x," a ""b"" \\",7,,c1,surplus\r\n\r\nRJ\r\n'
    )
    land(MARCH, {name: text})
    df = landing.read(MARCH, CUSTOMERS)
    assert rows_of(df) == [("", "", "", "", "RJ"), ("c1", "", "7", ' a "b" \\', "SP")]


def test_arbitrary_text_round_trips_through_landing_area(spark, landing):
    rng, characters = random.Random(0), '"",,\r\n\\ \t#\0\ufeffa🏠'
    records = [
        tuple(
            "".join(rng.choices(characters, k=rng.randint(0, 4)))
            for _ in CUSTOMERS.forms
        )
        for _ in range(5000)
    ]
    raw_df = create_small_dataframe(spark, records, build_schema(CUSTOMERS.raw_columns))
    landing.restore_feed(CUSTOMERS, raw_df.withColumn("batch_date", F.lit(MARCH)))
    assert Counter(rows_of(landing.read(MARCH, CUSTOMERS))) == Counter(records)


@pytest.mark.parametrize(
    "other_header", ["state,customer_city", "city,customer_state,note"]
)
def test_rejects_part_files_with_mismatched_headers(
    land, landing, warehouse, other_header
):
    files = dict(FIRST_BATCH)
    other_part = export(CUSTOMERS, "c4,u4,1,a,SP\n").replace(
        "city,customer_state", other_header
    )
    files[f"{CUSTOMER_FILE}/1.csv"] = files.pop(CUSTOMER_FILE)
    land(MARCH, {**files, f"{CUSTOMER_FILE}/2.csv": other_part})
    [outcome] = LandingLoader(landing, warehouse).run()
    assert outcome.outcome == "bad_input" and "share one header" in outcome.cause


def test_staging_exports_of_mixed_sizes_and_layouts_preserves_all_records(
    spark, land, landing, warehouse
):
    may, june = date(2024, 5, 31), date(2024, 6, 30)
    cities = {f"c{n}": "two\nlines" if n % 40 == 0 else "recife" for n in range(400)}
    quoted = {"two\nlines": '"two\nlines"', "recife": "recife"}
    multiline_rows = "".join(
        f"{key},u,1,{quoted[city]},PE\n" for key, city in cities.items()
    )
    plain_rows = "".join(f"c{n},u,1,PE,natal\n" for n in range(1500))
    reordered_csv = export(CUSTOMERS, plain_rows).replace(
        "city,customer_state", "state,customer_city"
    )
    land(MARCH, {CUSTOMER_FILE: export(CUSTOMERS, multiline_rows)})
    land(APRIL, {CUSTOMER_FILE: reordered_csv})
    land(may, {CUSTOMER_FILE: "customer_id\nc1\n"})
    land(june, {CUSTOMER_FILE: export(CUSTOMERS)})

    with override_spark_conf(spark, {"spark.sql.files.openCostInBytes": "100"}):
        files = validate_files(
            landing, warehouse, [MARCH, APRIL, may, june], [CUSTOMERS]
        )
    staging = warehouse[CUSTOMERS.staging]
    staged = {
        file.batch_date: rows_of(staging.read().select("customer_id", "customer_city"))
        for file in files
        if file.stage()
    }
    assert {day: len(rows) for day, rows in staged.items()} == {
        MARCH: 400,
        APRIL: 1500,
        june: 0,
    }
    assert dict(staged[MARCH]) == cities and {city for _, city in staged[APRIL]} == {
        "natal"
    }


def test_missing_landing_area_raises_error(landing, warehouse):
    with pytest.raises(WarehouseError, match="no landing area"):
        LandingLoader(landing, warehouse).run()


def test_cli_load_check_and_sql_commands(
    spark, land, landing, warehouse, tmp_path, capsys
):
    land(MARCH, edit_first_batch(ITEM_FILE, "7.00", "-7.00"))
    warehouse_args = ["--warehouse", warehouse.uri]
    assert main(["check", *warehouse_args]) == 1
    assert "no warehouse" in capsys.readouterr().err
    assert main(["load", "--landing", landing.folder.uri, *warehouse_args]) == 1
    assert main(["check", *warehouse_args]) == 1
    assert "negative_order_revenue" in capsys.readouterr().err

    output_path = str(tmp_path / "total")
    query = "SELECT sum(order_revenue) AS total FROM final_orders"
    assert main(["sql", query, *warehouse_args, "--output", output_path]) == 0
    assert rows_of(spark.read.parquet(output_path)) == [(Decimal("23.30"),)]
