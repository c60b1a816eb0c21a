"""Jobs that each apply one operator to a full corpus table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.bpe import PACKED_ID
from tallyhouse.llm.corpus import (
    SOURCE_WEIGHTS,
    held_out,
    load_multilingual_tokenizer,
    read_table,
    read_training_labels,
)
from tallyhouse.llm.language import LanguageIdentifier
from tallyhouse.llm.lines import remove_repeated_lines
from tallyhouse.llm.mixing import plan_mix, assign_cyclic_weights
from tallyhouse.llm.neighbours import NeighbourIndex
from tallyhouse.llm.passages import remove_repeated_passages
from tallyhouse.llm.pii import replace_personal_data
from tallyhouse.llm.quality import ACCEPTANCE_THRESHOLD, QualityClassifier
from tallyhouse.llm.simhash import find_near_duplicate_groups
from tallyhouse.llm.top_k import quantize, top_k_inner_products

NUM_NEIGHBOURS = 5
QUERY_ID_STRIDE = 50
TARGET_RECALL = 0.98
SURROGATE_KEY_SETTING = "spark.tallyhouse.pii.secret"

log = logging.getLogger(__name__)


def quality_scores(spark: SparkSession, corpus: str) -> DataFrame:
    """Predict each document's probability of being high quality, fitting on the training labels."""
    documents = read_table(spark, corpus, "documents")
    classifier = QualityClassifier.fit(documents, read_training_labels(spark, corpus))
    return documents.select(
        "doc_id", held_out().alias("held_out"), classifier.score("text").alias("score")
    ).withColumn("predicted", (F.col("score") >= ACCEPTANCE_THRESHOLD).cast("int"))


def document_languages(spark: SparkSession, corpus: str) -> DataFrame:
    """Predict each document's language by nearest centroid, fitting on the training split.

    The score is the cosine similarity to that centroid, or 0 if the text is rejected as too far.
    """
    documents = read_table(spark, corpus, "documents")
    identifier = LanguageIdentifier.fit(documents.where(~held_out()))
    return documents.select(
        "doc_id", identifier.identify("text").alias("found")
    ).select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("found.nearest").alias("lang_pred"),
        F.expr("if(found.rejected, 0D, found.similarity) AS score"),
        "found.rejected",
    )


def token_digests(
    spark: SparkSession, corpus: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    tokenized = load_multilingual_tokenizer(tokenizer_dir).round_trip(
        "text", packed=True
    )
    return (
        read_table(spark, corpus, "documents")
        .select("doc_id", tokenized.alias("coded"))
        .select(
            "doc_id",
            F.expr(f"length(coded.token_ids) DIV {PACKED_ID.itemsize} AS n_tokens"),
            F.sha2("coded.token_ids", 256).alias("ids_sha256"),
            F.sha2("coded.decoded", 256).alias("decoded_sha256"),
        )
    )


def source_mix(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's word usage and shard assignments in a weighted mix of the sources."""
    documents = read_table(spark, corpus, "documents")
    return plan_mix(
        documents, assign_cyclic_weights(documents, SOURCE_WEIGHTS), trim=True
    ).usage()


def simhash_groups(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, corpus, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def line_dedup(spark: SparkSession, corpus: str) -> DataFrame:
    """Remove lines that occurred earlier in the corpus, and count the removals per document."""
    documents = read_table(spark, corpus, "documents").select("doc_id", "text")
    return remove_repeated_lines(documents, min_lines=1)


def passage_dedup(spark: SparkSession, corpus: str) -> DataFrame:
    """Remove passages of 50 or more words that occurred earlier in the corpus."""
    return remove_repeated_passages(
        read_table(spark, corpus, "documents").select("doc_id", "text")
    )


def pii_surrogates(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's text with PII replaced by surrogates, along with their offsets."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, "")
    if not key:
        log.warning(
            "%s is not set, so anyone can test guesses of originals",
            SURROGATE_KEY_SETTING,
        )
    documents = read_table(spark, corpus, "documents").select("doc_id", "text")
    pseudonymised = replace_personal_data(documents, key.encode())
    return pseudonymised.select(
        "doc_id", "text", F.size("entities").alias("n_entities"), "entities"
    )


def approximate_neighbours(spark: SparkSession, corpus: str) -> DataFrame:
    """Find five approximate nearest neighbours by cosine for every fiftieth id, using LSH."""
    embeddings = read_table(spark, corpus, "embeddings")
    index = NeighbourIndex.build(embeddings)
    probes = index.probes_for(TARGET_RECALL, NUM_NEIGHBOURS)
    return index.search(_select_query_vectors(embeddings), NUM_NEIGHBOURS, probes)


def exact_top_scores(spark: SparkSession, corpus: str) -> DataFrame:
    """Return the five highest inner products of quantised vectors for every fiftieth id."""
    embeddings = read_table(spark, corpus, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding").alias("embedding"))
    return top_k_inner_products(_select_query_vectors(vectors), vectors, NUM_NEIGHBOURS)


def _select_query_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.where(F.col("vec_id") % QUERY_ID_STRIDE == 0)
