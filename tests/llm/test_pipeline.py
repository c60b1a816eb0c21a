"""Per-stage and end-to-end tests for the corpus pipeline."""

from random import Random

import pytest

import corpus_pipeline
from tallyhouse.sources.scratch import materialize
from tests.llm.corpora import (
    documents,
    preserves_colliding_columns,
    generate_text,
    with_colliding_columns,
)
from tests.support import create_dataframe, rows_of


@pytest.fixture
def write_corpus(spark, tmp_path):
    def write(texts: list[tuple], labels: list[tuple]) -> str:
        sources = ("a", "b", None)
        rows = [
            (*row, None, sources[n % 3], len(row[1] or ""))
            for n, row in enumerate(texts)
        ]
        docs_df = documents(spark, rows, "lang string, source string, n_chars long")
        docs_df = with_colliding_columns(
            docs_df, "removed_lines", "shard", "coded", "token_ids"
        )
        docs_df.write.parquet(str(tmp_path / "documents.parquet"))
        labels_df = create_dataframe(spark, "doc_id long, quality int", labels)
        labels_df.write.parquet(str(tmp_path / "labels.parquet"))
        return str(tmp_path)

    return write


def test_each_stage_transforms_previous_stage_output(spark, write_corpus):
    rng = Random(0)
    clean = {
        n: f"{generate_text(rng, 40)}\n{generate_text(rng, 40)}" for n in range(30)
    }
    junk = {n: generate_text(rng, 80).replace(" ", "### ") for n in range(30, 45)}
    partial_duplicate = f"{generate_text(rng, 50)}\n{clean[2]}"
    duplicates = {50: clean[0], 51: clean[1].replace("\n", " "), 52: partial_duplicate}
    edge_cases = [(3, clean[3]), (None, generate_text(rng, 50)), (60, None), (61, "")]
    labels = [*((n, int(n in clean)) for n in range(42)), (60, 1), (61, 1)]
    corpus_path = write_corpus(
        [*(clean | junk | duplicates).items(), *edge_cases], labels
    )

    docs_df = spark.read.parquet(f"{corpus_path}/documents.parquet")
    stage_outputs = []
    input_dtypes = docs_df.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, corpus_path))
        stage_outputs.append(docs_df.collect())
    accepted_ids, line_deduped_ids, unique_ids, mixed_ids, encoded_ids = (
        [row.doc_id for row in rows] for rows in stage_outputs
    )

    assert set(accepted_ids) == {*clean, *duplicates, None, 60, 61}
    assert set(accepted_ids) - set(line_deduped_ids) == {50}
    (trimmed_row,) = (row for row in stage_outputs[1] if row.doc_id == 52)
    assert trimmed_row.text == duplicates[52].partition("\n")[
        0
    ] and trimmed_row.n_chars == len(trimmed_row.text)
    assert len(unique_ids) == 33 and set(unique_ids) > {*clean, 52, None}
    assert (
        len(set(mixed_ids)) < len(mixed_ids)
        and set(mixed_ids) < set(unique_ids)
        and preserves_colliding_columns(stage_outputs[3])
    )
    assert encoded_ids == mixed_ids and all(
        row.decodes_to_text and row.n_tokens for row in stage_outputs[4]
    )


def test_removes_duplicate_lines_and_drops_emptied_documents(spark):
    texts = ["a\nmenu\nb", "c\nmenu\nd", "alone", "alone"]
    docs_df = documents(
        spark, [(n, text, len(text)) for n, text in enumerate(texts)], "n_chars long"
    )
    deduped_df = corpus_pipeline.deduplicate_lines(spark, docs_df, "").select(
        "doc_id", "text", "n_chars"
    )
    assert rows_of(deduped_df) == [
        (0, "a\nmenu\nb", 8),
        (1, "c\nd", 3),
        (2, "alone", 5),
    ]


def test_empty_corpus(spark, write_corpus):
    assert corpus_pipeline.run(spark, write_corpus([], [])).collect() == []
