"""Tests for the quality classifier and language identifier on held-out and edge-case rows."""

from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.byte_network import FILTER_WIDTH, ByteNetwork, split_into_chunks
from tallyhouse.llm.corpus import read_table
from tallyhouse.llm.language import LanguageIdentifier
from tallyhouse.llm.quality import QualityClassifier
from tallyhouse.llm.queries import document_languages, quality_scores
from tests.llm.corpora import documents, preserves_colliding_columns, generate_text
from tests.support import create_dataframe

LABELS_SCHEMA = "doc_id long, quality int"


def held_out_accuracy(predictions_df, labels_df, match_expr: str) -> float:
    held_out_df = predictions_df.where("held_out").join(labels_df, "doc_id")
    return held_out_df.agg(F.avg(F.expr(match_expr).cast("int"))).first()[0]


def test_quality_classifier_held_out_accuracy(spark, medium_archive):
    scores_df = quality_scores(spark, medium_archive)
    labels_df = read_table(spark, medium_archive, "labels")
    assert held_out_accuracy(scores_df, labels_df, "predicted = quality") >= 0.97


@pytest.mark.parametrize("length", [0, 3, 131, 132, 254, 255, 1000])
def test_chunks_cover_every_filter_window(length):
    text = Random(0).randbytes(length)
    chunks = [
        bytes(chunk[chunk < 256].astype(np.uint8)) for chunk in split_into_chunks(text)
    ]
    windows = (text[start : start + FILTER_WIDTH] for start in range(length + 1))
    assert all(any(window in chunk for chunk in chunks) for window in windows)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    shapes = [layer.shape for layer in ByteNetwork.untrained(rng)]
    network = ByteNetwork(*(rng.normal(0, 0.2, shape) for shape in shapes))
    texts = [rng.bytes(254) for _ in range(4)]
    labels = np.array([0, 1, 1, 0])
    gradient = network.gradient(
        np.stack([split_into_chunks(text) for text in texts]), labels
    )

    def compute_loss(model: ByteNetwork) -> float:
        return -np.log(np.abs(1 - labels - model.probabilities(texts))).mean()

    for name, layer in network._asdict().items():
        step = rng.normal(0, 1e-7, layer.shape)
        loss_delta = compute_loss(
            network._replace(**{name: layer + step})
        ) - compute_loss(network)
        assert loss_delta == pytest.approx(
            (getattr(gradient, name) * step).sum(), rel=1e-3
        )


def test_quality_classifier_handles_edge_cases(spark):
    rng = Random(0)
    texts = [
        generate_text(rng, 60).replace(" ", "$$$ " if n % 2 == 0 else " ")
        for n in range(40)
    ]
    text_with_junk_suffix = generate_text(rng, 2000) + texts[0] * 2000
    rows = [*enumerate(texts), (1, texts[1]), (None, texts[3]), (40, None), (41, "")]
    rows.append((42, text_with_junk_suffix))
    labels = [
        *((n, n % 2) for n in range(41)),
        (1, 1),
        (2, 1),
        (None, 0),
        (42, None),
        (99, 1),
    ]
    df = documents(spark, rows)
    classifier = QualityClassifier.fit(
        df, create_dataframe(spark, LABELS_SCHEMA, labels), steps=60
    )

    scores = dict(df.select("doc_id", classifier.score("text")).collect())
    assert 0 <= scores[40] == scores[41] <= 1 and scores[None] == scores[3]
    accepted_rows = classifier.accepted(df).where("text <> ''").collect()
    assert sorted(row.doc_id or 0 for row in accepted_rows) == [0, 1, *range(1, 40, 2)]
    assert preserves_colliding_columns(accepted_rows)


def test_quality_classifier_handles_empty_training_set(spark):
    classifier = QualityClassifier.fit(
        documents(spark, []), create_dataframe(spark, LABELS_SCHEMA, [])
    )
    assert (
        documents(spark, [(1, "a")]).select(classifier.score("text")).first()[0] == 0.5
    )


def test_language_identifier_held_out_accuracy(spark, medium_archive):
    predictions_df = document_languages(spark, medium_archive)
    labels_df = read_table(spark, medium_archive, "documents")
    assert (
        held_out_accuracy(
            predictions_df, labels_df, "lang_pred = lang AND NOT rejected"
        )
        >= 0.98
    )


def test_language_identifier_handles_edge_cases_and_multiple_scripts(spark):
    rng = Random(0)
    syllable_sets = [
        ("ba ko ri tum", "x"),
        ("ба ко ри тум", "x"),
        ("whe sly ng ff", "y"),
        ("qz", None),
    ]
    rows = [
        (None, generate_text(rng, 50, syllables), lang)
        for syllables, lang in syllable_sets * 30
    ]
    rows += [
        rows[0],
        (1, None, "x"),
        (2, "123", "digits"),
        *[(3, "ωμέγα", "z")] * 50_000,
    ]
    identifier = LanguageIdentifier.fit(documents(spark, rows, "lang string"))
    assert (
        set(identifier.languages) == {"x", "y", "z"}
        and identifier.languages.count("x") > 1
    )

    mixed_language_text = f"{generate_text(rng, 3, 'ba ko')} {generate_text(rng, 100_000, syllable_sets[2][0])}"
    texts = [
        generate_text(rng, 80, syllables).upper() for syllables, _ in syllable_sets
    ]
    df = documents(spark, enumerate([*texts, mixed_language_text, None, "", "1!"]))
    predictions = [row[0] for row in df.select(identifier.identify("text")).collect()]
    assert [row.language for row in predictions] == [
        "x",
        "x",
        "y",
        "und",
        "y",
        "und",
        "und",
        "und",
    ]
    assert predictions[3].rejected and predictions[3].nearest in "xyz"
    assert set(predictions[5:]) == {("und", "und", 0.0, True)}


def test_language_identifier_handles_empty_training_set(spark):
    identifier = LanguageIdentifier.fit(documents(spark, [], "lang string"))
    prediction = (
        documents(spark, [(1, "a")]).select(identifier.identify("text")).first()[0]
    )
    assert prediction == ("und", "und", 0.0, True)
