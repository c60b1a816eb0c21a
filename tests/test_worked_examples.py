"""Test reports and audits on a small synthetic dataset against hand-calculated results.

In the February batch, o3's item arrives before its order. In the March batch, c1's address changes,
o1 is resent as delivered with only one item, o2 has a late-arriving item, o4 references an unknown
customer, and an orphan item references o9, an order that never arrives.
"""

import csv
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from decimal import Decimal

import pytest

from tallyhouse.jobs import discover_all_jobs
from tallyhouse.sources.archive import ARCHIVE_TABLES
from tests.support import sort_rows, rows_of, write_archive

INPUT_TABLES = {
    "customer_batches": """
        c1, u1, 1, São Paulo, SP, 02-01
        c2, u1, 1, sao paulo, SP, 02-01
        c3, u3, 1, São Paulo, SP, 02-01
        c1, u3, 2, Rio,       RJ, 03-01""",
    "order_batches": """
        o1, c1, shipped,   01-30 10:00, 01-30 12:00, 01-31 12:00,            , 02-02, 02-01
        o2, c2, delivered, 01-31 08:00, 01-31 07:00,            ,            ,      , 02-01
        o1, c1, delivered, 01-30 10:00, 01-30 12:00, 01-31 12:00, 02-03 12:00, 02-02, 03-01
        o3, c2, created,   02-02 09:00,            ,            ,            ,      , 03-01
        o4, c9, created,   02-02 10:00,            ,            ,            ,      , 03-01""",
    "order_item_batches": """
        o1, 1, p1, s1, 01-31,  10, 1, 02-01
        o1, 2, p2, s1,      ,  20, 1, 02-01
        o2, 1, p1, s2,      ,   5, 2, 02-01
        o3, 1, p2, s2,      ,   7, 0, 02-01
        o1, 1, p1, s1, 01-31,  12, 1, 03-01
        o2, 2, p2, s2,      ,   3,  , 03-01
        o3, 1, p2, s2,      ,   8, 0, 03-01
        o9, 1, p3, s1,      , 100, 0, 03-01""",
    "raw_order_items": """
        o1,  1, p1,   s1, 2024-01-31,          1.005, NaN, 02-01
        o1, 01, p1,   s1, 2024-02-30,          1e8,   NaN, 02-01
        O1,  x, NULL,   , 2024-01-31T10:00:00, -2,    0,   02-01""",
    "landing_files": """
        a, 02-01, orders_data.csv,    02-01 06:00
        b, 02-01, Customers_data.csv, 02-01 07:00""",
}

EXPECTED = {
    "daily_revenue": """
        01-30, 1, 1, 12, 1, 12
        01-31, 1, 1,  5, 1,  5
        02-02, 2, 1,  8, 2,  4""",
    "rolling_revenue": """
        01-30, 12, 12, 12, 12, 1
        01-31,  5, 17, 17, 17, 2
        02-01,  0, 17, 17, 17, 2
        02-02,  8, 25, 25, 25, 3""",
    "revenue_by_region": """
        city,  RJ, Rio,       1, 1, 12
        city,  SP, sao paulo, 2, 1, 13
        city,    ,          , 1, 1,  0
        state, RJ,          , 1, 1, 12
        state, SP,          , 2, 1, 13
        state,   ,          , 1, 1,  0
        total,   ,          , 4, 3, 25""",
    "revenue_by_state_at_order": """
        SP, 3, 25, 1, 12
          , 1,  0, 0,  0""",
    "monthly_customer_activity": """
        01-01, 2, 2, 0, 0, 0
        02-01, 2, 1, 1, 0, 1""",
    "cohort_retention": """
        01-01, 0, 2, 2, 1,   17
        01-01, 1, 2, 1, 0.5,  8
        02-01, 0, 1, 1, 1,    0""",
    "customer_rfm_scores": """
        c1, 31, 1, 12, 1, 1, 2
        c2, 28, 2, 13, 2, 4, 4
        c9, 28, 1,  0, 2, 1, 1""",
    "person_lifetime_value": """
        u1, 1, 2, 13, 01-31, 02-02
        u3, 2, 1, 12, 01-30, 01-30""",
    "customer_order_sequence": """
        o1, c1, 1,  , 12, 12
        o2, c2, 1,  ,  5,  5
        o3, c2, 2, 2,  8, 13
        o4, c9, 1,  ,  0,  0""",
    "order_fulfilment_funnel": """
        01-01, 2, 2, 1, 1, 2, 24, 72
        02-01, 2, 0, 0, 0,  ,   ,""",
    "delivery_performance": "RJ, 01-01, 1, 4, 4, 1, 1",
    "order_status_snapshots": """
        02-01, shipped,   1, 30, 0
        02-01, delivered, 1,  5, 0
        03-01, delivered, 2, 17, 1
        03-01, created,   2,  8, 0""",
    "seller_scorecard": """
        s1, 2, 1, 2, 1, 32, 2, 1, 1
        s2, 3, 2, 2, 1, 16, 2, 0,""",
    "top_products_by_month": """
        01-01, 1, p2, 2, 23, 0.575,
        01-01, 2, p1, 2, 17, 0.425,
        02-01, 1, p2, 1,  8, 1,     1""",
    "product_abc_classes": """
        p2, 31, 1, 0.6458333, A
        p1, 17, 2, 1,         A""",
    "products_bought_together": "p1, p2, 2, 2, 3, 1, 1",
    "foreign_key_violations": """
        order_customer, 03-01, c9, 1,
        item_order,     02-01, o3, 1, 03-01
        item_order,     03-01, o9, 1,""",
    "order_consistency_checks": """
        o2, approval_before_purchase, 02-01
        o2, delivered_without_date,   02-01""",
    "reconcile_order_totals": """
        o1, 1, 12, 2, 32, 20, 0, 1
        o2, 1,  5, 2,  8,  3, 1, 0""",
    "reconcile_customer_metrics": "c2, 02-01, 1, 5, 2, 13, true",
    "batch_control_totals": """
        02-01, 4, 3, 0, 1,  42, 35, 0,   7, 35
        03-01, 4, 2, 1, 1, 123, 20, 3, 100, 12""",
    "city_name_cleanup": """
        Rio,       Rio,       1, 1
        São Paulo, São Paulo, 1, 2
        sao paulo, São Paulo, 1, 2""",
    "customer_identity_groups": """
        c1, c1, 3
        c2, c1, 3
        c3, c1, 3""",
    "landing_file_check": """
        02-01, customers_data.csv,   false,            , false
        02-01, orders_data.csv,      true,  02-01 06:00, false
        02-01, order_items_data.csv, false,            , false""",
    "ill_formed_fields": """
        raw_order_items, 02-01, order_item_id,       x,          malformed,    1
        raw_order_items, 02-01, shipping_limit_date, 2024-02-30, malformed,    1
        raw_order_items, 02-01, price,               1e8,        out_of_range, 1
        raw_order_items, 02-01, freight_value,       NaN,        malformed,    2""",
    "primary_key_violations": """
        raw_order_items, 02-01, o1, 1, 2, 2
        raw_order_items, 02-01, O1,  , 1, 1""",
    "raw_column_profile": """
        raw_order_items, 02-01, order_id,            3, 0, 0, 2,  2,  2
        raw_order_items, 02-01, order_item_id,       3, 0, 0, 3,  1,  2
        raw_order_items, 02-01, product_id,          3, 0, 1, 2,  2,  4
        raw_order_items, 02-01, seller_id,           3, 1, 0, 1,  2,  2
        raw_order_items, 02-01, shipping_limit_date, 3, 0, 0, 3, 10, 19
        raw_order_items, 02-01, price,               3, 0, 0, 3,  2,  5
        raw_order_items, 02-01, freight_value,       3, 0, 0, 2,  1,  3""",
    "lenient_order_items": """
        02-01, o1, 1, 01-31,       01-31, 1.01, false,
        02-01, o1, 1,            ,      , 0,    true,
        02-01, O1,  , 01-31 10:00, 01-31, -2,   false, 0""",
    "case_colliding_keys": """
        order, o1, o1, 2
        order, O1, o1, 1""",
}

PARSERS = {
    "string": str,
    "integer": int,
    "long": int,
    "double": float,
    "boolean": lambda text: text == "true",
    "decimal": lambda text: Decimal(text).quantize(Decimal("0.01")),
    "date": lambda text: date.fromisoformat(f"2024-{text}"),
    "timestamp_ntz": lambda text: datetime.fromisoformat(f"2024-{text}"),
}


def parse_rows(text: str, data_types) -> list[tuple]:
    """Parse CSV text into sorted, typed rows. Empty fields become null and all dates are in 2024."""
    parsers = [PARSERS[data_type.typeName()] for data_type in data_types]
    records = csv.reader(text.strip().splitlines(), skipinitialspace=True)
    return sort_rows(
        [parse(v) if v else None for parse, v in zip(parsers, r, strict=True)]
        for r in records
    )


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    tables = {
        name: parse_rows(text, ARCHIVE_TABLES[name].values())
        for name, text in INPUT_TABLES.items()
    }
    archive = write_archive(tmp_path_factory.mktemp("shop"), tables)
    jobs = discover_all_jobs()

    def run_job(name: str):
        result = jobs[name](spark, archive)
        return rows_of(result), [field.dataType for field in result.schema]

    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(run_job, name) for name in EXPECTED}


@pytest.mark.parametrize("job", EXPECTED)
def test_job_output_matches_expected(results, job):
    rows, data_types = results[job].result()
    for row, expected in zip(rows, parse_rows(EXPECTED[job], data_types), strict=True):
        assert row == tuple(
            pytest.approx(v) if type(v) is float else v for v in expected
        )
