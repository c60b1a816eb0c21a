"""Pseudonymisation of personal data (PII) with surrogates that are consistent across a corpus.

The first pass finds the distinct entities and generates a keyed surrogate for each, retrying when
a candidate collides with a value in the corpus or with another entity's surrogate. The second pass
rewrites the texts. It recomputes first-attempt surrogates from the key, so only the few entities
that needed a retry are joined to their documents, and other texts are not shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.documents import (
    DOCUMENT_KEY,
    with_document_key,
    map_rows,
    map_slices,
    encode_utf8,
)
from tallyhouse.llm.entities import GIVEN_NAMES, EntityDetector, Mention
from tallyhouse.llm.steps import run_and_materialize, join_findings
from tallyhouse.llm.surrogates import Surrogates, match_mention_format
from tallyhouse.sources.scratch import materialize, materialize_with_metrics

MAX_ATTEMPTS = 100

_ENTITIES_TYPE = "array<struct<kind: string, value: string>>"
_REWRITE_RESULT_TYPE = (
    "struct<text: string, entities: array<struct<kind: string, begin: int, end: int>>>"
)


def replace_personal_data(
    documents: DataFrame, key: bytes, given_names: Sequence[Sequence[str]] = GIVEN_NAMES
) -> DataFrame:
    """Replace names, email and IP addresses, secrets, phone and card numbers, IBANs and SSNs.

    Each entity maps to one unique surrogate across the corpus, formatted to match each mention.
    Formats, scripts and checksum validity are preserved. A given name maps to another in its
    ``given_names`` group, which preserves gender; no other surrogate occurs as an original value.
    Anyone with ``key`` can test guesses of the original values, so keep it secret.

    Returns every row with the new ``text`` and its ``entities``: their kinds and zero-based code
    point offsets in the new text. Any existing ``entities`` column is overwritten; other columns
    are preserved. Null and empty texts are unchanged. Duplicate rows and rows with null ids are
    processed like any others.
    """
    detector = EntityDetector(given_names)
    surrogates = Surrogates(key, given_names)
    rows = with_document_key(documents)

    def rewrite_texts(texts: list[bytes], retries: list[list | None]) -> list[tuple]:
        return list(
            map(
                partial(_replace_mentions, surrogates),
                texts,
                detector.scan(texts),
                retries,
            )
        )

    document_retries = run_and_materialize(
        _retries_by_document, rows, detector, surrogates
    )
    rewritten = map_slices(
        lambda: rewrite_texts, _REWRITE_RESULT_TYPE, encode_utf8("row.text"), "retries"
    )
    return (
        join_findings(rows, document_retries)
        .select("row", rewritten.alias("new"))
        .select(
            F.col("row")
            .withField("text", F.coalesce("new.text", "row.text"))
            .withField("entities", F.col("new.entities"))
            .alias("row")
        )
        .select("row.*")
    )


def _retries_by_document(
    rows: DataFrame, detector: EntityDetector, surrogates: Surrogates
) -> DataFrame:
    """Return each document's entities that needed a retry, with the attempt that succeeded."""

    def extract_entities(texts: list[bytes]) -> list[list[tuple[str, str]]]:
        return [
            list({(m.kind, m.value) for m in text_mentions})
            for text_mentions in detector.scan(texts)
        ]

    entities = map_slices(
        lambda: extract_entities, _ENTITIES_TYPE, encode_utf8("row.text")
    )
    mentions = materialize(
        rows.select(*DOCUMENT_KEY, F.inline_outer(entities)).where(
            F.col("kind") != "given_name"
        )
    )
    attempts = _resolve_surrogate_collisions(
        mentions.select("kind", "value").distinct(), surrogates
    )
    # Materialize both sides so that AQE can split partitions skewed by a frequent entity.
    return (
        mentions.join(materialize(attempts.where("attempt > 0")), ["kind", "value"])
        .groupBy(*DOCUMENT_KEY)
        .agg(F.collect_set(F.struct("kind", "value", "attempt")).alias("retries"))
    )


def _resolve_surrogate_collisions(
    entities: DataFrame, surrogates: Surrogates
) -> DataFrame:
    """Return each entity's first ``attempt`` that yields an unused surrogate.

    When several entities generate the same candidate, it is assigned to the smallest value.
    """
    reserved = entities.toDF("kind", "surrogate")
    resolved_dfs = []
    for attempt in range(MAX_ATTEMPTS):
        candidate = map_rows(
            partial(surrogates.propose, attempt=attempt), "string", "kind", "value"
        )
        candidates = materialize(
            entities.select("kind", "value", candidate.alias("surrogate"))
        )
        assignments = (
            candidates.groupBy("kind", "surrogate")
            .agg(F.min("value").alias("winner"))
            .join(reserved, ["kind", "surrogate"], "left_anti")
        )
        outcomes, metrics = materialize_with_metrics(
            candidates.join(assignments, ["kind", "surrogate"], "left").selectExpr(
                "kind", "value", "surrogate", "value <=> winner AS won"
            ),
            F.expr("count_if(NOT won) AS refused"),
        )
        resolved_dfs.append(
            outcomes.where("won").select(
                "kind", "value", F.lit(attempt).alias("attempt")
            )
        )
        if not metrics["refused"]:
            return reduce(DataFrame.union, resolved_dfs)
        reserved = reserved.union(outcomes.where("won").select("kind", "surrogate"))
        entities = outcomes.where("NOT won")
    raise ValueError(
        "the corpus uses so many values of one kind that no surrogates are left"
    )


def _replace_mentions(
    surrogates: Surrogates,
    raw: bytes,
    mentions: list[Mention],
    retries: list[dict] | None,
) -> tuple[str | None, list[tuple]]:
    if not mentions:
        return None, []
    attempts = {
        (retry["kind"], retry["value"]): retry["attempt"] for retry in retries or ()
    }
    text = raw.decode(errors="replace")
    parts = []
    entity_spans = []
    cursor = 0
    shift = 0
    for begin, end, kind, value in mentions:
        surrogate = surrogates.propose(kind, value, attempts.get((kind, value), 0))
        replacement = match_mention_format(kind, surrogate, text[begin:end])
        parts += text[cursor:begin], replacement
        entity_spans.append((kind, begin + shift, begin + shift + len(replacement)))
        cursor = end
        shift = shift + len(replacement) - (end - begin)
    return "".join([*parts, text[cursor:]]), entity_spans
