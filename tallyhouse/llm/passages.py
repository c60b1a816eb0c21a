"""Passage-level deduplication across a corpus, using a sparse suffix array.

1. Keep only the suffixes at minimiser positions, about one per 16 words: see ``suffixes``.
2. Sort them by head (prefix hash) and drop those that match no neighbour. This removes most.
3. Attach the surrounding words to the remaining suffixes and sort them in full. Compare neighbours
   and extend their matches left and right to find every passage that occurred earlier.
4. Remove those passages. Texts without a match are filtered out before any shuffle.

Both sorts use range partitioning, so a passage shared by a third of the documents is spread over a
proportional number of tasks, and each task processes one bounded batch of the array at a time.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import run_start_mask
from tallyhouse.llm.documents import (
    DOCUMENT_KEY,
    WORD_PATTERN,
    with_document_key,
    map_rows,
    encode_utf8,
    deduplicate_documents,
)
from tallyhouse.llm.steps import (
    split_affected_rows,
    find_later_occurrences,
    run_and_materialize,
    join_findings,
)
from tallyhouse.llm.suffixes import Minimisers
from tallyhouse.sources.scratch import materialize

_SPANS_TYPE = "array<struct<begin: int, end: int>>"


def remove_repeated_passages(documents: DataFrame, min_words: int = 50) -> DataFrame:
    """Remove every passage of at least ``min_words`` words that also begins earlier in the corpus.

    Earlier means in a document with a smaller id, or at a lower offset in the same document. Words
    are split on ASCII whitespace and compared by hash, without normalisation.

    Returns every row with the deduplicated ``text``, the ``removed_words`` count and the
    ``removed_spans``, as zero-based code point offsets into the original text. These overwrite
    columns of the same names; other columns are preserved. Null and empty texts are unchanged.
    Duplicate rows count as one document, and rows with a null id are ordered last.
    """
    if min_words < 1:
        raise ValueError("a passage has at least one word")
    minimisers = Minimisers.for_passages(min_words)
    rows = with_document_key(documents)
    texts = rows.select(*DOCUMENT_KEY, encode_utf8("row.text").alias("text"))
    spans = run_and_materialize(_find_duplicate_spans, texts, minimisers)

    affected_text = F.when(F.col("spans").isNotNull(), encode_utf8("row.text"))
    removal_result = map_rows(
        _remove_spans,
        f"struct<text: string, words: int, spans: {_SPANS_TYPE}>",
        affected_text,
        "spans",
    )
    return (
        join_findings(rows, spans)
        .select("row", removal_result.alias("cut"))
        .select(
            F.col("row")
            .withField("text", F.coalesce("cut.text", "row.text"))
            .withField("removed_words", F.col("cut.words"))
            .withField("removed_spans", F.col("cut.spans"))
            .alias("row")
        )
        .select("row.*")
    )


def _find_duplicate_spans(texts: DataFrame, minimisers: Minimisers) -> DataFrame:
    """Return each document's ``spans`` of words that occurred earlier. Spans may overlap."""
    candidate_positions = run_and_materialize(
        _find_candidate_positions, texts, minimisers
    )
    suffixes_type = (
        "array<struct<position: int, head: long, before: binary, after: binary>>"
    )
    candidate_texts, _ = split_affected_rows(texts, candidate_positions)
    suffixes = deduplicate_documents(
        candidate_texts.join(candidate_positions, list(DOCUMENT_KEY))
    ).select(
        *DOCUMENT_KEY,
        F.inline(map_rows(minimisers.suffixes, suffixes_type, "text", "positions")),
    )

    def compare_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (spans for batch in batches for spans in minimisers.compare(batch))

    candidate_spans = materialize(
        _sort_globally(suffixes, "head", "after", "before").mapInArrow(
            compare_suffixes,
            "place long, digest long, begin long, end long, passage long",
        )
    )
    within_batch_spans = candidate_spans.where("passage IS NULL")
    cross_batch_spans = find_later_occurrences(
        candidate_spans.where("passage IS NOT NULL"), "passage", *DOCUMENT_KEY, "begin"
    )
    return (
        within_batch_spans.unionByName(cross_batch_spans.drop("earliest"))
        .groupBy(*DOCUMENT_KEY)
        .agg(F.collect_set(F.array("begin", "end")).alias("spans"))
    )


def _find_candidate_positions(texts: DataFrame, minimisers: Minimisers) -> DataFrame:
    """Return each document's minimiser ``positions`` whose head may match another suffix's."""
    selected = map_rows(
        minimisers.heads, "struct<position: array<int>, head: array<long>>", "text"
    )
    heads = texts.select(*DOCUMENT_KEY, selected.alias("selected")).select(
        *DOCUMENT_KEY, F.inline(F.arrays_zip("selected.position", "selected.head"))
    )

    def drop_unique_heads(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            head_changes = run_start_mask(batch["head"].to_numpy())[1:]
            # Always keep the first and last suffix, as they may match one in an adjacent batch.
            yield batch.filter(
                ~(np.append(False, head_changes) & np.append(head_changes, False))
            )

    return (
        _sort_globally(heads, "head")
        .mapInArrow(
            drop_unique_heads, "place long, digest long, position int, head long"
        )
        .groupBy(*DOCUMENT_KEY)
        .agg(F.collect_set("position").alias("positions"))
    )


def _sort_globally(suffixes: DataFrame, *columns: str) -> DataFrame:
    """Sort across partitions, materializing first as range sampling reads the input again."""
    sort_columns = [*columns, *DOCUMENT_KEY, "position"]
    return (
        materialize(suffixes)
        .repartitionByRange(*sort_columns)
        .sortWithinPartitions(*sort_columns)
    )


def _remove_spans(
    raw: bytes | None, spans: list[list[int]] | None
) -> tuple[str | None, int, list]:
    if raw is None:
        return None, 0, []
    text = raw.decode(errors="replace")
    words = list(re.finditer(WORD_PATTERN, text))
    is_removed = np.zeros(len(words) + 1, bool)
    for begin, end in spans:
        is_removed[begin:end] = True
    merged_spans = np.flatnonzero(np.diff(is_removed, prepend=False)).reshape(-1, 2)
    char_spans = [
        (words[begin].start(), words[end - 1].end()) for begin, end in merged_spans
    ]
    bounds = [0, *(offset for span in char_spans for offset in span), len(text)]
    remaining_text = "".join(
        text[begin:end] for begin, end in zip(bounds[::2], bounds[1::2], strict=True)
    )
    return remaining_text, int(is_removed.sum()), char_spans
