"""Byte-level text quality classifier: see ``byte_network``."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.byte_network import (
    CHUNK_BYTES,
    ByteNetwork,
    split_into_chunks,
    train,
)
from tallyhouse.llm.documents import map_rows, map_slices, encode_utf8

ACCEPTANCE_THRESHOLD = 0.5


@dataclass(frozen=True)
class QualityClassifier:
    """Scores text quality without a shuffle. The model weights take about 100 kB."""

    network: ByteNetwork

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        label: str = "quality",
        *,
        sample_documents: int = 4000,
        sample_chunks: int = 12,
        steps: int = 600,
        seed: int = 0,
    ) -> QualityClassifier:
        """Train on the documents labelled 0 or 1 in ``labels``, joined on ``doc_id``.

        Uses at most ``sample_documents`` documents, sampled by hash, and at most
        ``sample_chunks`` evenly spaced chunks from each: 12 MB by default.

        Null ids, null or non-binary labels, and ids with conflicting labels are ignored. Duplicate
        rows count once. With no training examples, every text scores 0.5.
        """

        def sample_by_hash(df: DataFrame) -> DataFrame:
            sort_key = F.xxhash64("doc_id", F.lit(seed))
            return df.orderBy(sort_key, *df.columns).limit(sample_documents)

        def select_chunks(text: bytes) -> bytes:
            chunks = split_into_chunks(text)
            positions = np.linspace(0, len(chunks) - 1, min(len(chunks), sample_chunks))
            return chunks[positions.round().astype(int)].tobytes()

        valid_labels = (
            labels.select("doc_id", F.col(label).cast("double").alias("label"))
            .where("label IN (0, 1)")
            .groupBy("doc_id")
            .agg(F.avg("label").alias("label"))
            .where("label IN (0, 1)")
            .join(documents.select("doc_id"), "doc_id", "left_semi")
        )
        examples = sample_by_hash(
            documents.select("doc_id", "text")
            .join(F.broadcast(sample_by_hash(valid_labels)), "doc_id")
            .select(
                "doc_id",
                "label",
                map_rows(select_chunks, "binary", encode_utf8("text")).alias("chunks"),
            )
            .distinct()
        ).collect()
        texts = [
            np.frombuffer(row.chunks, np.uint16).reshape(-1, CHUNK_BYTES)
            for row in examples
        ]
        return cls(train(texts, np.array([row.label for row in examples]), steps, seed))

    def score(self, text: Column | str) -> Column:
        """Return the probability of label 1, using the full text. Null is scored as empty text."""
        return map_slices(
            lambda: self.network.probabilities, "double", encode_utf8(text)
        )

    def accepted(
        self, documents: DataFrame, threshold: float = ACCEPTANCE_THRESHOLD
    ) -> DataFrame:
        """Return the rows that score at least ``threshold``, unchanged and including duplicates."""
        return documents.where(self.score("text") >= threshold)
