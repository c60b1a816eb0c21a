"""Tests for passage-level deduplication against a brute-force reference."""

from random import Random

import pytest

from tallyhouse.llm.passages import remove_repeated_passages
from tallyhouse.llm.suffixes import Minimisers
from tests.llm.corpora import (
    documents,
    preserves_colliding_columns,
    generate_text,
    find_repeated_positions,
    with_colliding_columns,
)
from tests.support import sort_rows, override_spark_conf


@pytest.mark.parametrize(("min_words", "block"), [(10, 7), (12, 10_000)])
def test_passage_dedup_matches_brute_force_across_batch_sizes(
    spark, at_scale, min_words, block
):
    rng = Random(min_words)
    words_by_doc = [rng.choices("ab", k=rng.randrange(45)) for _ in range(60)]
    words_by_doc += [
        f"{n} same words in many of the texts but for their ends".split()
        for n in range(30)
    ]
    with override_spark_conf(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(block)}
    ):
        df = documents(spark, enumerate(map(" ".join, words_by_doc)))
        actual = sorted(remove_repeated_passages(df, min_words).collect())
    for row, words, starts in zip(
        actual,
        words_by_doc,
        find_repeated_positions(words_by_doc, min_words),
        strict=True,
    ):
        removed_positions = {
            start + offset for start in starts for offset in range(min_words)
        }
        assert row.text.split() == [
            word for n, word in enumerate(words) if n not in removed_positions
        ]
        assert row.removed_words == len(removed_positions)


def test_passage_dedup_handles_edge_cases(spark):
    rng = Random(1)
    passage = generate_text(rng, 50)
    long_text = generate_text(rng, 100_000)
    truncated = passage.rpartition(" ")[0]
    reflowed = passage.replace(" ", "\n\t")
    rows = [
        (None, passage),
        (1, passage),
        (1, passage),
        (2, None),
        (3, ""),
        (4, f"é😀 {reflowed} fin"),
        (4, truncated),
        (5, f"{long_text} {long_text}"),
    ]
    df = with_colliding_columns(documents(spark, rows), "removed_words")
    actual = remove_repeated_passages(df).collect()
    assert sort_rows(
        (r.doc_id, r.text, [*map(tuple, r.removed_spans)]) for r in actual
    ) == sort_rows(
        [
            (None, "", [(0, len(passage))]),
            (1, passage, []),
            (1, passage, []),
            (2, None, []),
            (3, "", []),
            (4, "é😀  fin", [(3, 3 + len(reflowed))]),
            (4, truncated, []),
            (5, f"{long_text} ", [(len(long_text) + 1, 2 * len(long_text) + 1)]),
        ]
    )
    assert preserves_colliding_columns(actual)


def test_suffix_array_is_sparse():
    positions, _ = Minimisers.for_passages(50).heads(
        generate_text(Random(2), 16_000).encode()
    )
    assert 900 < len(positions) < 1100


def test_empty_table(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
