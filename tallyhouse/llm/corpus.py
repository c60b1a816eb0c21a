"""Corpus readers. A corpus directory has Parquet ``documents``, ``labels`` and ``embeddings``."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.bpe import ByteBpe

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
# Weights are assigned cyclically to the sources, sorted by name.
SOURCE_WEIGHTS = (1, 2, 3)


def read_table(spark: SparkSession, corpus: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{corpus}/{name}.parquet")


def held_out() -> Column:
    """Flag the third of documents held out from training. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def read_training_labels(spark: SparkSession, corpus: str) -> DataFrame:
    return read_table(spark, corpus, "labels").where(~held_out())


def load_multilingual_tokenizer(directory: str | None = None) -> ByteBpe:
    """Load the corpus tokenizer from ``directory``, defaulting to ``$TOKENIZER_DIR``."""
    return ByteBpe.from_rank_file(
        Path(directory or os.environ["TOKENIZER_DIR"], MULTILINGUAL_RANKS)
    )
