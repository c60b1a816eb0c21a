"""Near-duplicate document detection using SimHash over word shingles (Charikar, 2002)."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.documents import (
    DOCUMENT_KEY,
    with_document_key,
    map_rows,
    encode_utf8,
    deduplicate_documents,
)
from tallyhouse.llm.forests import find_connected_components
from tallyhouse.llm.steps import (
    split_affected_rows,
    find_later_occurrences,
    run_and_materialize,
)
from tallyhouse.llm.vantage import find_pairs_within_distance
from tallyhouse.operators.skew import HotKeys
from tallyhouse.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

_SHINGLE_BATCH_SIZE = 1 << 15


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return a text's fingerprint as a long: the bits set in over half its XXH64 shingle hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with too few words
    is treated as one shingle. Null texts and texts without words have the fingerprint 0.
    """

    def compute_fingerprint(text: bytes) -> int:
        words = text.lower().split()
        shifted = (
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
        shingles = map(b" ".join, zip(*shifted, strict=False))
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
        )
        bit_counts = np.zeros(64, np.int64)
        for begin in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
            bits = np.unpackbits(
                hashes[begin : begin + _SHINGLE_BATCH_SIZE].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()

    return map_rows(compute_fingerprint, "long", encode_utf8(text))


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``.

    Documents are linked if their fingerprints are within Hamming distance ``max_distance``. Each
    connected component is identified by its smallest document id, which is null only if none of
    its documents has an id. Duplicate input rows are preserved.
    """
    fingerprints, duplicates = _fingerprint_and_find_duplicates(
        documents, shingle_words, max_distance
    )
    return fingerprints.join(duplicates, list(DOCUMENT_KEY), "left").select(
        "doc_id", "fingerprint", F.coalesce("leader_id", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, with all its columns.

    See ``find_near_duplicate_groups`` for how groups are formed.
    """
    fingerprints, duplicates = _fingerprint_and_find_duplicates(
        documents, shingle_words, max_distance
    )
    repeated_keys = fingerprints.groupBy(*DOCUMENT_KEY).count().where("count > 1")
    affected_keys = materialize(
        duplicates.select(*DOCUMENT_KEY).union(repeated_keys.select(*DOCUMENT_KEY))
    )
    affected, unaffected = split_affected_rows(
        with_document_key(documents), affected_keys
    )
    canonical_rows = deduplicate_documents(
        affected.join(duplicates, list(DOCUMENT_KEY), "left_anti")
    )
    return canonical_rows.union(unaffected).select("row.*")


def _fingerprint_and_find_duplicates(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return every row's fingerprint, and the documents that are not first in their group."""
    fingerprint = simhash("row.text", shingle_words).alias("fingerprint")
    fingerprints = materialize(
        with_document_key(documents).select(*DOCUMENT_KEY, "row.doc_id", fingerprint)
    )
    return fingerprints, run_and_materialize(
        _find_duplicates, fingerprints, max_distance
    )


def _find_duplicates(marked: DataFrame, max_distance: int) -> DataFrame:
    # Graph nodes are distinct fingerprints, so any number of copies collapses into one node.
    edges = find_pairs_within_distance(marked, max_distance, spanning=True)
    components = find_connected_components(edges).toDF("fingerprint", "component")
    document_components = (
        HotKeys.find(marked, "fingerprint")
        .join(marked, components, "left", DOCUMENT_KEY)
        .select(
            *DOCUMENT_KEY,
            "doc_id",
            F.coalesce("component", "fingerprint").alias("component"),
        )
    )
    return (
        find_later_occurrences(
            document_components, "component", *DOCUMENT_KEY, "doc_id"
        )
        .select(*DOCUMENT_KEY, F.col("earliest.doc_id").alias("leader_id"))
        .distinct()
    )
