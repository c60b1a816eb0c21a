"""Pipeline that turns a raw corpus into shuffled, tokenized training documents.

Each stage takes the Spark session, the previous stage's output and the corpus directory.
Every stage except the last preserves the columns of the ``documents`` table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import (
    SOURCE_WEIGHTS,
    load_multilingual_tokenizer,
    read_table,
    read_training_labels,
)
from tallyhouse.llm.documents import unique_column_name, encode_utf8
from tallyhouse.llm.lines import remove_repeated_lines
from tallyhouse.llm.mixing import plan_mix, assign_cyclic_weights
from tallyhouse.llm.quality import QualityClassifier
from tallyhouse.llm.simhash import drop_near_duplicates
from tallyhouse.llm.steps import run_and_materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the classifier. Keep all if there are no training labels."""
    return QualityClassifier.fit(docs, read_training_labels(spark, sf_dir)).accepted(
        docs
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first occurrence of each line and drop documents that become blank as a result.

    ``n_chars`` is recomputed for modified documents. Texts that were already null or empty are kept.
    """
    removed_count_col = unique_column_name(docs, "removed_lines")
    is_unchanged = F.col(removed_count_col) == 0
    deduped_df = remove_repeated_lines(
        docs, min_lines=1, count_column=removed_count_col
    )
    if "n_chars" in docs.columns:
        n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
        deduped_df = deduped_df.withColumn("n_chars", n_chars)
    return deduped_df.where(is_unchanged | F.col("text").rlike(r"\S")).drop(
        removed_count_col
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each SimHash cluster. Null and empty texts form a single cluster."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents to match the source weights, then shuffle them.

    A document appears once per time it is sampled. Documents with no words are never sampled.
    """
    shard_col = unique_column_name(docs, "shard")
    return (
        plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
        .shuffled(shard_col)
        .drop(shard_col)
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids and whether they decode to its text. Null text has no tokens."""
    round_trip = load_multilingual_tokenizer().round_trip("text").alias("coded")
    return docs.select("doc_id", "lang", "source", "text", round_trip).select(
        "doc_id",
        "lang",
        "source",
        "coded.token_ids",
        F.size("coded.token_ids").cast("long").alias("n_tokens"),
        (F.col("coded.decoded") == encode_utf8("text")).alias("decodes_to_text"),
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing each as Parquet in the shared directory."""
    return run_and_materialize(
        _apply_stages, read_table(spark, sf_dir, "documents"), STAGES, sf_dir
    )


def _apply_stages(
    docs: DataFrame, stages: Sequence[tuple[str, Callable]], sf_dir: str
) -> DataFrame:
    """Apply stages recursively, so each intermediate table is deleted once the next is written."""
    *upstream_stages, (_, last_stage) = stages
    input_df = (
        run_and_materialize(_apply_stages, docs, upstream_stages, sf_dir)
        if upstream_stages
        else docs
    )
    return last_stage(docs.sparkSession, input_df, sf_dir)
