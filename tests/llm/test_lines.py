"""Tests for line-level deduplication against a brute-force reference."""

from random import Random

import pytest

from tallyhouse.llm.lines import remove_repeated_lines
from tallyhouse.llm.queries import line_dedup
from tests.llm.corpora import (
    documents,
    preserves_colliding_columns,
    get_physical_plan,
    find_repeated_positions,
    with_colliding_columns,
)
from tests.support import sort_rows, rows_of


def brute_force_expected_rows(texts: list[str], min_lines: int) -> list[tuple]:
    lines_by_doc = [text.split("\n") for text in texts]
    nonblank_lines = [
        [line.strip() for line in lines if line.strip()] for lines in lines_by_doc
    ]
    expected = []
    for lines, starts in zip(
        lines_by_doc, find_repeated_positions(nonblank_lines, min_lines)
    ):
        line_numbers = [number for number, line in enumerate(lines) if line.strip()]
        removed_positions = {
            n
            for s in starts
            for n in range(line_numbers[s], line_numbers[s + min_lines - 1] + 1)
        }
        deduped_text = "\n".join(
            line for number, line in enumerate(lines) if number not in removed_positions
        )
        expected.append((len(expected), deduped_text, len(removed_positions)))
    return sort_rows(expected)


@pytest.mark.parametrize("min_lines", [1, 2, 4])
def test_line_dedup_matches_brute_force(spark, at_scale, min_lines):
    rng = Random(min_lines)
    lines = [
        "",
        " ",
        "menu",
        " menu\r",
        *"ab" * 20,
        *map(str, range(60 // min_lines**2)),
    ]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(14))) for _ in range(120)]
    deduped_df = remove_repeated_lines(documents(spark, enumerate(texts)), min_lines)
    actual = rows_of(deduped_df.select("doc_id", "text", "removed_lines"))
    assert actual == brute_force_expected_rows(texts, min_lines)


def test_job_removes_single_duplicate_lines(spark, tmp_path):
    texts = ["a\nmenu\nb", "c\nmenu\nd", "alone", "alone", "e\n\nf\n\ne", "a\nmenu\ng"]
    documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert rows_of(line_dedup(spark, str(tmp_path))) == [
        (0, "a\nmenu\nb", 0),
        (1, "c\nd", 1),
        (2, "alone", 0),
        (3, "", 1),
        (4, "e\n\nf\n", 1),
        (5, "g", 2),
    ]


def test_line_dedup_handles_edge_cases(spark):
    long_text = "\n".join(map(str, range(40_000)))
    rows = [
        (None, "a\nb\nlast"),
        (1, "a\nb"),
        (1, "a\nb"),
        (2, None),
        (3, ""),
        (4, "x\na\n\nb\n"),
        (4, "a\nother"),
        (5, f"{long_text}\n{long_text}"),
    ]
    deduped_df = remove_repeated_lines(
        with_colliding_columns(documents(spark, rows), "removed_lines")
    )
    actual = deduped_df.collect()
    assert sort_rows(
        (row.doc_id, row.text, row.removed_lines) for row in actual
    ) == sort_rows(
        [
            (None, "last", 2),
            (1, "a\nb", 0),
            (1, "a\nb", 0),
            (2, None, 0),
            (3, "", 0),
            (4, "x\n", 3),
            (4, "a\nother", 0),
            (5, long_text, 40_000),
        ]
    )
    assert preserves_colliding_columns(actual)
    assert "Python" not in get_physical_plan(deduped_df)


def test_empty_table(spark):
    assert remove_repeated_lines(documents(spark, [])).collect() == []
