"""Test CSV upload parsing against Python's csv module. The files with ragged rows are synthetic."""

import csv
import io
import random
from datetime import datetime

import pytest

from tallyhouse.quality.queries import csv_header_audit, read_csv_by_header
from tallyhouse.schemas import CUSTOMERS
from tallyhouse.sources.archive import read_table
from tallyhouse.sources.uploads import parse_records_by_header, find_rejected_files
from tests.support import (
    connect_duckdb,
    create_dataframe,
    sort_rows,
    rows_of,
    write_archive,
)

COLUMN_NAMES = list(CUSTOMERS.forms)


def generate_random_csv(rng: random.Random) -> str:
    header = rng.sample(COLUMN_NAMES, rng.choice([4, 5, 5, 5]))
    extra_columns = ["", "note", "Customer_ID", " customer_city", *COLUMN_NAMES]
    header += rng.choices(extra_columns, k=rng.randint(0, 2))
    values = [
        "",
        " ",
        "NULL",
        "a,b",
        '"',
        '""',
        "x\ny",
        "x\r\n\r\ny",
        "\\",
        "🏠",
        "\ufeff",
        "\t",
    ]
    buffer = io.StringIO()
    line_ending = rng.choice(["\n", "\r\n"])
    writer = csv.writer(
        buffer, lineterminator=line_ending, quoting=rng.choice([0, csv.QUOTE_ALL])
    )
    writer.writerows(
        [[]] * rng.randint(0, 1) + [rng.choice([header, header, COLUMN_NAMES])]
    )
    writer.writerows(
        rng.choices(values, k=rng.randint(0, 8)) for _ in range(rng.randint(0, 6))
    )
    return rng.choice(["", "\ufeff"]) + buffer.getvalue().removesuffix(
        rng.choice(["", line_ending])
    )


@pytest.fixture(scope="module", params=["made up", "sample"])
def archive(request, tmp_path_factory, medium_archive) -> str:
    if request.param == "sample":
        return medium_archive
    rng = random.Random(0)
    header = ",".join(COLUMN_NAMES)
    contents = [
        "",
        "\ufeff",
        "\n\r\n",
        header,
        f'{header}\n5" disk,"{"a" * 99_000}"\n""',
    ]
    contents += [
        f'{header}\n"' + 'a""' * 30_000 + '"',
        *(generate_random_csv(rng) for _ in range(200)),
    ]
    files = [
        (file_id, datetime(2024, 1, 1), text) for file_id, text in enumerate(contents)
    ]
    return write_archive(
        tmp_path_factory.mktemp("uploads"), {"customer_csv_files": files}
    )


def parse_archived_files(archive: str):
    files = (
        connect_duckdb(archive)
        .execute("SELECT file_id, content FROM customer_csv_files")
        .fetchall()
    )
    for file_id, content in files:
        lines = io.StringIO(content.removeprefix("\ufeff"), newline="")
        header, *records = [record for record in csv.reader(lines) if record] or [[]]
        yield file_id, header, records


def test_fields_are_mapped_to_columns_by_per_file_header(spark, archive):
    expected = [
        (
            file_id,
            *map(dict(zip(header, record + [""] * len(header))).get, COLUMN_NAMES),
        )
        for file_id, header, records in parse_archived_files(archive)
        if set(COLUMN_NAMES) <= set(header)
        for record in records
    ]
    assert rows_of(read_csv_by_header(spark, archive)) == sort_rows(expected)


def test_header_audit_covers_all_files_and_missing_columns_cause_rejection(
    spark, archive
):
    expected = sort_rows(
        (
            file_id,
            ",".join(name for name in COLUMN_NAMES if name not in header),
            ",".join(name for name in header if name not in COLUMN_NAMES),
            header == COLUMN_NAMES,
            len(records),
            sum(len(record) < len(header) for record in records),
            sum(len(record) > len(header) for record in records),
        )
        for file_id, header, records in parse_archived_files(archive)
    )
    assert rows_of(csv_header_audit(spark, archive)) == expected
    rejected = find_rejected_files(
        read_table(spark, archive, "customer_csv_files"), COLUMN_NAMES
    )
    assert rows_of(rejected) == [row[:2] for row in expected if row[1]]


def test_bare_carriage_return_is_not_a_line_terminator(spark):
    files = create_dataframe(
        spark, "file_id long, content string", [(1, "a,b\r\nx\ry,z\r\r\n")]
    )
    assert rows_of(parse_records_by_header(files, ["b", "a"])) == [(1, "z\r", "x\ry")]
