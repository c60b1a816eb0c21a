"""A small synthetic archive of edge-case rows for the tests.

IDs are drawn from small pools so that keys collide often. They include empty strings and values
that differ only in case or a trailing space. Timestamps include an hour skipped by daylight saving.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tallyhouse.sources.landing import REQUIRED_FILES

BATCH_DATES = [date(2024, month, 1) for month in (3, 4, 5, 7, 8, 10, 11, 12)]

CUSTOMER_IDS = [
    "",
    "c1",
    "C1",
    "c1 ",
    "ç2",
    "🏠",
    "NULL",
    "o1",
    *(f"c{n}" for n in range(3, 12)),
]
ORDER_IDS = [
    "",
    "o1",
    "O1",
    "o1 ",
    "o,2",
    'o"3',
    "ﬁ",
    "𝒐",
    *(f"o{n}" for n in range(4, 45)),
]
PRODUCT_IDS = [None, "", "p1", "P1", "p2", "p3", "p4", "p5", "￠", "𝒑"]
PERSON_IDS = [None, "", "c1", *(f"u{n}" for n in range(40))]
CITIES = [
    None,
    "",
    "  ",
    "São Paulo",
    "São Paulo",
    " SAO PAULO ",
    'a,"b"\r\nc\\',
    "🏠" * 255,
]
STATES = [None, "", "SP", "sp", "SP ", "RJ"]
STATUSES = [None, "", "delivered", " Delivered ", "shipped", "canceled"]
PRICES = [
    None,
    *map(Decimal, ("0.00", "-30.00", "0.01", "10.10", "10.10", "25.50", "9999999.99")),
]
PURCHASE_STARTS = [
    datetime(2023, 12, 31, 23, 30),
    datetime(2024, 2, 29),
    datetime(2024, 3, 10, 1, 30),
    datetime(2024, 4, 1, 12, 0, 0, 250_001),
    datetime(2024, 7, 15, 9),
    datetime(2024, 10, 5, 9),
    datetime(2024, 11, 3, 0, 30),
]

MALFORMED_VALUES = {
    "integer": ["", " ", "1.0", "2147483648", "١", "1\n", "1_0"],
    "money": ["", "NaN", "inf", "12,50", "99999999.995", "1e8", "1d", ".", "1e"],
    "time": [
        "",
        "NULL",
        "2018",
        "2023-02-29",
        "2024-01-01 24:00:00",
        "0999-12-31",
        " 2024-01-01",
    ],
}


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    return {
        **_generate_typed_batches(rng),
        **_generate_change_requests(rng),
        **_generate_landed_batches(rng),
    }


def _generate_typed_batches(rng: random.Random) -> dict[str, list[tuple]]:
    customers = []
    orders = []
    items = []
    known_customer_ids = set()
    customer_attrs, order_attrs = {}, {}

    def jitter_timestamp(start: datetime | None) -> datetime | None:
        if start is None or rng.random() < 0.2:
            return None
        return start + timedelta(hours=rng.choice([-30, 0, 1, 1, 26, 100, 300]))

    for day in BATCH_DATES:
        for customer_id in rng.sample(CUSTOMER_IDS, 7):
            if customer_id not in customer_attrs or rng.random() < 0.5:
                zip_code = rng.choice([None, 1, 1])
                location = rng.choice(CITIES), rng.choice(STATES)
                customer_attrs[customer_id] = (
                    rng.choice(PERSON_IDS),
                    zip_code,
                    *location,
                )
            customers.append((customer_id, *customer_attrs[customer_id], day))
            known_customer_ids.add(customer_id)
        buyer_ids = [None, *sorted(known_customer_ids), *[min(known_customer_ids)] * 4]
        if rng.random() < 0.3:
            buyer_ids += ["stranger", *CUSTOMER_IDS]
        order_ids = rng.sample(ORDER_IDS, 14)
        for order_id in order_ids:
            if order_id not in order_attrs or rng.random() < 0.7:
                offset = timedelta(seconds=rng.choice([0, 1800, 1801, 3600, 5400]))
                base_time = rng.choice(PURCHASE_STARTS) + offset
                approved_at = jitter_timestamp(base_time)
                timestamps = (
                    approved_at,
                    jitter_timestamp(approved_at),
                    jitter_timestamp(base_time),
                    jitter_timestamp(base_time),
                )
                purchased_at = None if rng.random() < 0.1 else base_time
                order_attrs[order_id] = (
                    rng.choice(buyer_ids),
                    rng.choice(STATUSES),
                    purchased_at,
                    *timestamps,
                )
            orders.append((order_id, *order_attrs[order_id], day))
        for order_id in sorted({*order_ids[:11], *rng.sample(ORDER_IDS, 5), "never"}):
            for item_number in rng.sample(range(-1, 6), rng.randint(1, 4)):
                product_seller_ids = rng.choice(PRODUCT_IDS), rng.choice(
                    [None, "", "s1", "s1", "S1"]
                )
                shipping_limit = jitter_timestamp(rng.choice(PURCHASE_STARTS))
                amounts = rng.choice(PRICES), rng.choice(PRICES)
                items.append(
                    (
                        order_id,
                        item_number,
                        *product_seller_ids,
                        shipping_limit,
                        *amounts,
                        day,
                    )
                )
    return {
        "customer_batches": customers,
        "order_batches": orders,
        "order_item_batches": items,
    }


def _generate_change_requests(rng: random.Random) -> dict[str, list[tuple]]:
    new_ids = [f"n{n}" for n in range(30)]
    id_pools = {"customer": CUSTOMER_IDS, "order": ORDER_IDS, "Order": ORDER_IDS}

    def generate_timestamp() -> datetime:
        start = datetime.combine(rng.choice(BATCH_DATES), datetime.min.time())
        return start + timedelta(seconds=rng.choice([-1, 0, 0, 1, 900_000]))

    removals, key_changes = [], []
    for request_id in range(24):
        entity = rng.choice(list(id_pools))
        target_id = rng.choice([None, "stranger", *id_pools[entity], *new_ids[:10]])
        removals.append((request_id, entity, target_id, generate_timestamp()))
    for request_id in range(70):
        entity = rng.choice(["customer", "order", *id_pools])
        old_id = rng.choice([None, *id_pools[entity], *new_ids])
        new_id = rng.choice([None, old_id, *id_pools[entity][:4], *new_ids])
        key_changes.append((request_id, entity, old_id, new_id, generate_timestamp()))
    key_changes.append((70, *key_changes[0][1:]))
    return {"removal_requests": removals, "key_changes": key_changes}


def _generate_landed_batches(rng: random.Random) -> dict[str, list[tuple]]:
    """Generate eight raw batches: two valid ones and one for each type of data quality defect."""
    defects = [
        "missing",
        "ill_formed",
        "repeats",
        "stranger",
        "no_items",
        "negative",
        None,
    ]
    rng.shuffle(defects)
    files = []
    customers = []
    orders = []
    items = []
    known_customer_ids = set()
    timestamps = [
        "2024-03-10 02:30:00",
        "2024-11-03T01:30:00",
        "1000-01-01",
        "9999-12-31 23:59:59",
    ]
    amounts = [
        "1.005",
        " 7 ",
        "+.5",
        "2.",
        "1.25e2",
        "0.004",
        "00012.10",
        "99999999.994",
    ]

    def maybe_nullify_empty(text: str) -> str | None:
        return rng.choice([None, ""]) if text == "" else text

    for day, defect in zip(BATCH_DATES, [None, *defects], strict=True):
        file_names = [*REQUIRED_FILES, "notes.txt"]
        if defect == "missing":
            file_names[1] = file_names[1].upper()
        files += [
            (f"landing/{day}/{name}", day, name, datetime(2024, 3, 10, 2))
            for name in file_names
        ]

        customer_ids = rng.sample(CUSTOMER_IDS, 8)
        for customer_id in customer_ids:
            zip_code = rng.choice([None, "", "NULL", "01037", " +7 ", "-2147483648"])
            location = rng.choice(CITIES), rng.choice(STATES)
            customers.append(
                (
                    maybe_nullify_empty(customer_id),
                    rng.choice(PERSON_IDS),
                    zip_code,
                    *location,
                    day,
                )
            )
        if defect not in ("missing", "ill_formed", "repeats"):
            known_customer_ids.update(customer_ids)

        order_ids = rng.sample(ORDER_IDS, 12)
        for order_id in order_ids:
            buyer_id = maybe_nullify_empty(
                rng.choice(sorted({*known_customer_ids, *customer_ids}))
            )
            optional_timestamps = (
                rng.choice([None, "", *timestamps]) for _ in range(4)
            )
            status = rng.choice(STATUSES)
            purchased_at = rng.choice(timestamps)
            orders.append(
                (
                    maybe_nullify_empty(order_id),
                    buyer_id,
                    status,
                    purchased_at,
                    *optional_timestamps,
                    day,
                )
            )
        orders_with_items = (
            [] if defect == "no_items" else {*order_ids[:9], *rng.sample(ORDER_IDS, 5)}
        )
        for order_id in sorted(orders_with_items):
            for item_number in rng.sample(
                ["1", "02", " 3", "+4", "-1"], rng.randint(1, 3)
            ):
                values = (
                    rng.choice(timestamps),
                    rng.choice(amounts),
                    rng.choice(amounts),
                )
                items.append(
                    (
                        maybe_nullify_empty(order_id),
                        item_number,
                        rng.choice(PRODUCT_IDS),
                        "s1",
                        *values,
                        day,
                    )
                )

        if defect == "stranger":
            orders.append(
                ("x", "stranger", "created", timestamps[0], "", "", "", "", day)
            )
        if defect == "negative":
            items.append(
                (
                    order_ids[-1],
                    "9",
                    "p1",
                    "s1",
                    timestamps[0],
                    "-99999999.99",
                    "0",
                    day,
                )
            )
        if defect == "repeats":
            customers += [customers[-1], (*customers[-2][:3], "elsewhere", "XX", day)]
            orders += [orders[-1], (*orders[-2][:2], "other", *orders[-2][3:])]
            items += [
                (order_ids[0], n, "p1", "s1", timestamps[0], "5", "0", day)
                for n in ("7", "07")
            ]
            items += [
                (order_ids[0], "8", "p1", "s1", timestamps[0], p, "0", day)
                for p in ("5", "5", "6")
            ]
        if defect == "ill_formed":
            customers += [
                ("c" * 51, "", "", "", "", day),
                ("z", "", "null", "", "X" * 11, day),
            ]
            for n, text in enumerate(MALFORMED_VALUES["time"]):
                orders.append(
                    (
                        order_ids[n],
                        customer_ids[0],
                        "created",
                        text,
                        "",
                        "",
                        text,
                        "",
                        day,
                    )
                )
            for text in MALFORMED_VALUES["integer"]:
                items.append(
                    (order_ids[0], text, "p1", "s1", timestamps[0], "1", "1", day)
                )
            for n, text in enumerate(MALFORMED_VALUES["money"]):
                items.append(
                    (
                        order_ids[1],
                        str(20 + n),
                        "p1",
                        "s1",
                        timestamps[0],
                        text,
                        text,
                        day,
                    )
                )

    customers.append(("unlisted", "", "", "", "", date(2025, 6, 1)))
    files.append(
        ("landing/2025-07-01/notes.txt", date(2025, 7, 1), "notes.txt", datetime.max)
    )
    return {
        "landing_files": files,
        "raw_customers": customers,
        "raw_orders": orders,
        "raw_order_items": items,
    }
