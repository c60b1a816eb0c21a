"""Nearest-centroid language identification with several centroids per language.

Each text is represented as a unit TF-IDF vector of its hashed character n-grams. The vectors are
clustered per language, since a language spans several kinds of text, and a text is assigned the
language of the centroid with the highest cosine similarity. To detect unknown languages, a text is
rejected if it is further from that centroid than the language's training texts are.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import normalize_rows
from tallyhouse.llm.documents import map_slices, encode_utf8

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3
FEATURE_BITS = 15
FEATURES = 1 << FEATURE_BITS
# With the default of four centroids per language, this caps the model size at 134 MB.
MAX_LANGUAGES = 256

_SPACE = ord(" ")
_HASH_FACTOR = np.uint32(0x9E3779B1)
_KMEANS_ITERATIONS = 10


@dataclass(frozen=True)
class LanguageIdentifier:
    """A nearest-centroid language classifier.

    ``centroids`` has one column per centroid, aligned with ``languages`` and ``radii``.
    """

    idf: np.ndarray
    centroids: np.ndarray
    languages: tuple[str, ...]
    radii: tuple[float, ...]

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        label: str = "lang",
        *,
        centroids_per_language: int = 4,
        sample_per_language: int = 1000,
        coverage: float = 0.99,
        margin: float = 0.25,
    ) -> LanguageIdentifier:
        """Fit the model on labelled rows whose text contains at least one letter.

        Document frequencies are computed over all such rows. Centroids are fitted on at most
        ``sample_per_language`` distinct full texts per language, sampled by hash. A language's
        radius is the ``coverage`` quantile of the sample's cosine distances, increased by the
        fraction ``margin`` of the remaining distance to 1.
        """
        labelled_df = documents.select(
            F.col(label).cast("string").alias("language"),
            encode_utf8("text").alias("text"),
        ).where(F.col("language").isNotNull())
        sample_df = _sample_ngram_counts(labelled_df, sample_per_language)
        idf = _inverse_document_frequencies(labelled_df)

        def fit_centroids(samples: pa.Table) -> pa.Table:
            centroids, distances = _fit_spherical_kmeans(
                samples, idf, centroids_per_language
            )
            base_radius = float(np.quantile(distances, coverage))
            return pa.table(
                {
                    "language": samples["language"][: len(centroids)],
                    "centroid": [centroid.tobytes() for centroid in centroids],
                    "radius": [base_radius + margin * (1 - base_radius)]
                    * len(centroids),
                }
            )

        schema = "language string, centroid binary, radius double"
        centroid_rows = sorted(
            sample_df.groupBy("language").applyInArrow(fit_centroids, schema).collect()
        )
        centroids = np.frombuffer(
            b"".join(row.centroid for row in centroid_rows), np.float32
        )
        return cls(
            idf,
            np.ascontiguousarray(centroids.reshape(-1, FEATURES).T),
            tuple(row.language for row in centroid_rows),
            tuple(row.radius for row in centroid_rows),
        )

    def identify(self, text: Column | str) -> Column:
        """Return a struct with the predicted language of the full text, without a shuffle.

        ``nearest`` is the language of the nearest centroid, with ties broken by name, and
        ``similarity`` is the cosine similarity to it. ``language`` equals ``nearest``, or ``und``
        if the text is ``rejected``. If the text is null or has no letters, or the model is empty,
        the text is rejected with similarity 0 and both language fields are ``und``.
        """

        def create_classifier():
            counter = _NgramCounter()
            return lambda texts: [self._nearest(*counter.count(text)) for text in texts]

        fields = (
            "language: string, nearest: string, similarity: double, rejected: boolean"
        )
        return map_slices(create_classifier, f"struct<{fields}>", encode_utf8(text))

    def _nearest(
        self, features: np.ndarray, counts: np.ndarray
    ) -> tuple[str, str, float, bool]:
        if not len(features) or not self.languages:
            return UNDETERMINED, UNDETERMINED, 0.0, True
        similarities = _tfidf_weights(features, counts, self.idf) @ self.centroids.take(
            features, axis=0
        )
        best_index = similarities.argmax()
        nearest = self.languages[best_index]
        similarity = min(float(similarities[best_index]), 1.0)
        rejected = 1 - similarity > self.radii[best_index]
        return UNDETERMINED if rejected else nearest, nearest, similarity, rejected


class _NgramCounter:
    """Counts lowercased character n-grams, collapsing each run of non-letters to one space."""

    def __init__(self):
        self._folded = np.zeros(sys.maxunicode + 1, np.uint32)
        self._is_letter = np.zeros(sys.maxunicode + 1, bool)

    def count(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return feature indices and their counts. Both are empty if the text has no letters."""
        code_points = np.frombuffer(
            f" {text.decode(errors='replace')} ".encode("utf-32-le"), "<u4"
        )
        normalized = self._fold(code_points)
        if not self._is_letter.take(code_points).any():
            return np.empty(0, np.int64), np.empty(0, np.int64)
        keep_mask = normalized != _SPACE
        keep_mask[1:] |= keep_mask[:-1].copy()
        keep_mask[0] = True
        normalized = normalized[keep_mask]
        ngram_hashes = [normalized * _HASH_FACTOR]
        for length in range(1, MAX_NGRAM_LENGTH):
            prefixes = ngram_hashes[-1][:-1]
            ngram_hashes.append(
                ((prefixes ^ (prefixes >> 15)) + normalized[length:]) * _HASH_FACTOR
            )
        feature_indices = np.concatenate(ngram_hashes) >> (32 - FEATURE_BITS)
        features, counts = np.unique(feature_indices, return_counts=True)
        return features.astype(np.int64), counts

    def _fold(self, code_points: np.ndarray) -> np.ndarray:
        normalized = self._folded.take(code_points)
        if normalized.all():
            return normalized
        for code_point in np.unique(code_points[normalized == 0]):
            category = unicodedata.category(chr(code_point))[0]
            self._is_letter[code_point] = category == "L"
            # Keep combining marks as part of the word, since many scripts use them for vowels.
            self._folded[code_point] = (
                ord(chr(code_point).lower()[0]) if category in "LM" else _SPACE
            )
        return self._folded.take(code_points)


def _tfidf_weights(
    features: np.ndarray, counts: np.ndarray, idf: np.ndarray
) -> np.ndarray:
    weights = (1 + np.log(counts, dtype=np.float32)) * idf.take(features)
    return weights / np.sqrt(weights @ weights)


def _inverse_document_frequencies(labelled_df: DataFrame) -> np.ndarray:
    """Compute the smoothed IDF of each feature.

    Each task emits its partial counts once, with the document count at the last index.
    """

    def count_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counter = _NgramCounter()
        totals = np.zeros(FEATURES + 1, np.int64)
        for batch in batches:
            for text in batch["text"]:
                features, _ = counter.count(text.as_py())
                totals[features] += 1
                totals[-1] += len(features) > 0
        seen_features = np.flatnonzero(totals)
        yield pa.record_batch(
            {"feature": seen_features, "texts": totals[seen_features]}
        )

    partial_counts_df = labelled_df.select("text").mapInArrow(
        count_frequencies, "feature long, texts long"
    )
    frequencies = np.zeros(FEATURES + 1)
    for feature, document_count in (
        partial_counts_df.groupBy("feature").sum("texts").collect()
    ):
        frequencies[feature] = document_count
    return (1 + np.log((1 + frequencies[-1]) / (1 + frequencies[:-1]))).astype(
        np.float32
    )


def _sample_ngram_counts(labelled_df: DataFrame, sample_size: int) -> DataFrame:
    """Count n-grams for up to ``sample_size`` texts per language, sampling before the shuffle."""
    distinct_count = F.approx_count_distinct("text")
    totals = labelled_df.groupBy("language").agg(distinct_count).take(MAX_LANGUAGES + 1)
    if len(totals) > MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
    sample_fraction = F.map_from_arrays(
        F.lit([language for language, _ in totals]).cast("array<string>"),
        F.lit([1.5 * sample_size / count for _, count in totals]).cast("array<double>"),
    )[F.col("language")]

    def create_featurizer():
        counter = _NgramCounter()
        return lambda texts: [counter.count(text) for text in texts]

    ngram_counts = map_slices(
        create_featurizer, "struct<features: array<long>, counts: array<long>>", "text"
    )
    return (
        labelled_df.withColumn("lot", F.xxhash64("text") / 2.0**64 + 0.5)
        .where(F.col("lot") <= sample_fraction)
        .distinct()
        .select("language", "lot", F.inline(F.array(ngram_counts)))
        .where("size(features) > 0")
        .withColumn(
            "number", F.row_number().over(Window.partitionBy("language").orderBy("lot"))
        )
        .where(F.col("number") <= sample_size)
    )


def _fit_spherical_kmeans(
    samples: pa.Table, idf: np.ndarray, cluster_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return spherical k-means centroids and each sample's cosine distance to the nearest one."""
    samples = samples.sort_by("number")
    features = [row.values.to_numpy() for row in samples["features"]]
    active_features = np.unique(np.concatenate(features))
    vectors = np.zeros((len(samples), len(active_features)), np.float32)
    for vector, indices, counts in zip(
        vectors, features, samples["counts"], strict=True
    ):
        vector[np.searchsorted(active_features, indices)] = _tfidf_weights(
            indices, counts.values.to_numpy(), idf
        )

    compact_centroids = vectors[:cluster_count]
    for _ in range(_KMEANS_ITERATIONS):
        assignments = (vectors @ compact_centroids.T).argmax(axis=1)
        membership = np.unique(assignments)[:, None] == assignments
        compact_centroids = normalize_rows(membership.astype(np.float32) @ vectors)
    centroids = np.zeros((len(compact_centroids), FEATURES), np.float32)
    centroids[:, active_features] = compact_centroids
    return centroids, 1 - (vectors @ compact_centroids.T).max(axis=1)
