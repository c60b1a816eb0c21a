"""Test that CSV reads match Python's csv module at any split size. All data is synthetic."""

import csv
import io
from random import Random

import pytest
from pyspark.errors import PySparkException

from tallyhouse.errors import UnreadableFileError
from tallyhouse.quality.encoding import check_encoding
from tallyhouse.sources.csv_files import read_csv
from tests.support import create_dataframe, sort_rows, rows_of, override_spark_conf

COLUMN_NAMES = ["one", "two", "three"]
HEADER = ",".join(COLUMN_NAMES)


def noise(seed: int) -> str:
    """Generate text with stray and doubled quotes and mixed newlines. The last quote is closed."""
    tokens = [
        '"',
        '"',
        ",",
        ",",
        "\n",
        "\n",
        "\r\n",
        "\r",
        "a",
        "b",
        " ",
        "\\",
        "é",
        "\u2028",
        "\0",
    ]
    return "".join(Random(seed).choices(tokens, k=3000)) + 'x"'


CSV_SAMPLES = {
    "crlf header": f"{HEADER}\r\nc1,x,SP\nc2,y,RJ\nc3,z,PE\n",
    "crlf record": f'\ufeff\n\r\n{HEADER}\nc1,"x, ""y""",SP\r\n \n""\nc2',
    "quoted crlf": f'{HEADER}\r\nc1,"a\r\nb",SP\r\n',
    "header again": f"{HEADER}\nc1\n{HEADER}\n",
    "only returns": f'{HEADER}\rc1,"a\rb"\r\rc2\r',
    "field across splits": f'{HEADER}\nc0\nc1,"' + "long\n" * 200 + '",SP\nc2,"\n"\n',
    **{f"noise {seed}": f"{HEADER}\n{noise(seed)}" for seed in range(2)},
}


def parse_with_python_csv(text: str) -> list[tuple]:
    records = csv.DictReader(
        io.StringIO(text.lstrip("\ufeff\r\n"), newline=""), restval=""
    )
    return [tuple(record[name] for name in COLUMN_NAMES) for record in records]


@pytest.mark.parametrize("case", CSV_SAMPLES)
def test_whole_and_split_reads_match_python_csv(spark, tmp_path, case):
    text = CSV_SAMPLES[case]
    for name in ("first.csv", "2nd é #%41.csv"):
        (tmp_path / name).write_bytes(text.encode())
    file_df = read_csv(spark, [str(tmp_path / "first.csv")], COLUMN_NAMES, "file")
    assert rows_of(file_df) == sort_rows(parse_with_python_csv(text))
    with override_spark_conf(
        spark, {"spark.sql.files.maxPartitionBytes": str(len(text) // 8 + 3)}
    ):
        parts_df = read_csv(spark, [str(tmp_path)], COLUMN_NAMES, "parts")
        assert rows_of(parts_df) == sort_rows(parse_with_python_csv(text) * 2)


def test_multiline_csv_is_split_across_partitions(spark, at_scale, tmp_path):
    (tmp_path / "file.csv").write_text(f"{HEADER}\n" + 'c,"x\ny",SP\n' * 900)
    with override_spark_conf(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        df = read_csv(spark, [str(tmp_path)], COLUMN_NAMES, "file")
        counts_df = (
            df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
        )
        partition_sizes = [count for _, count in counts_df.collect()]
    assert sum(partition_sizes) == 900 and max(partition_sizes) < 450


def test_read_fails_if_splits_change_between_scans(spark, tmp_path):
    (tmp_path / "file.csv").write_text(f"{HEADER}\n" + 'c,"x\ny",SP\n' * 90)
    df = read_csv(spark, [str(tmp_path)], COLUMN_NAMES, "file")
    with override_spark_conf(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        with pytest.raises(PySparkException, match="changed while they were read"):
            df.collect()


def test_error_reports_first_invalid_utf8_line(spark, tmp_path):
    (tmp_path / "file.csv").write_bytes(
        f"{HEADER}\n".encode() + b"c\n" * 200 + b"s\xe3o\n" * 99
    )
    with override_spark_conf(spark, {"spark.sql.files.maxPartitionBytes": "150"}):
        with pytest.raises(UnreadableFileError, match="line 202 of file.csv"):
            read_csv(spark, [str(tmp_path)], COLUMN_NAMES, "export")


def test_encoding_check_matches_python_decoder(spark):
    rng = Random(0)
    chunks = [char.encode() for char in "a\n\r\ufeff\ufffdé€🏠\U0010ffff"] * 6
    chunks += [
        b"\x80",
        b"\xc0\x80",
        b"\xe0\x9f\xbf",
        b"\xed\xa0\x80",
        b"\xf4\x90\x80\x80",
        b"\xe2",
    ]
    contents = [b"".join(rng.choices(chunks, k=rng.randrange(12))) for _ in range(300)]
    contents.append("é\n".encode() * 200_000 + b"\xc3")

    def get_expected(content: bytes) -> tuple:
        try:
            return True, None, None, len(content.decode())
        except UnicodeDecodeError as error:
            return False, error.start, 1 + content[: error.start].count(b"\n"), None

    df = check_encoding(
        create_dataframe(spark, "file_id int, content binary", enumerate(contents))
    )
    assert rows_of(df) == sort_rows(
        (n, len(c), *get_expected(c)) for n, c in enumerate(contents)
    )
