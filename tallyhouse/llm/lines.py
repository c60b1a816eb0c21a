"""Deduplication of runs of lines by winnowing, using only built-in Spark functions.

Each window of ``min_lines`` lines selects its minimum line hash as a fingerprint. The choice
depends only on the window, so two identical runs are guaranteed to select the same line (Schleimer,
Wilkerson and Aiken, 2003). Each selected position is joined to the first occurrence of its
fingerprint, and the match is extended in both directions over the neighbouring line hashes. Windows
that differ from the first occurrence are then matched against each other in a second pass.

Only hashes are shuffled to find the runs. Affected texts are shuffled once, to join to their runs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.documents import DOCUMENT_KEY, with_document_key
from tallyhouse.llm.steps import (
    find_later_occurrences,
    run_and_materialize,
    join_findings,
)
from tallyhouse.sources.scratch import materialize

_WHITESPACE = " \t\v\f\r"


def remove_repeated_lines(
    documents: DataFrame, min_lines: int = 2, count_column: str = "removed_lines"
) -> DataFrame:
    """Remove every run of at least ``min_lines`` lines that also starts earlier in the corpus.

    Occurrences are ordered by document id, then by position in the document. Lines are split on LF,
    trimmed and compared by 64-bit hash. Blank lines do not count towards a run and are removed only
    if they fall inside a removed run. With ``min_lines=1``, every duplicate line is removed.

    Returns every row with the deduplicated ``text`` and the number of removed lines in
    ``count_column``, which overwrites any column of that name. Other columns, and null or empty
    texts, are unchanged. Duplicate rows count as one document, and null ids sort last.
    """
    if min_lines < 1:
        raise ValueError("a run has at least one line")
    keyed_df = with_document_key(documents)
    runs_df = run_and_materialize(_find_duplicate_runs, keyed_df, min_lines)
    deduplicated = F.when(
        F.col("runs").isNotNull(), _remove_runs(F.col("row.text"), F.col("runs"))
    )
    return (
        join_findings(keyed_df, runs_df)
        .select("row", deduplicated.alias("cut"))
        .select(
            F.col("row")
            .withField("text", F.coalesce("cut.text", "row.text"))
            .withField(count_column, F.coalesce("cut.removed_lines", F.lit(0)))
            .alias("row")
        )
        .select("row.*")
    )


def _find_duplicate_runs(rows: DataFrame, min_lines: int) -> DataFrame:
    """Return the duplicate ``runs`` to remove from each document.

    Runs may overlap. Their ``first`` and ``last`` indices count non-blank lines only.
    """
    context_size = min_lines - 1
    line_index = F.col("line")
    position_key = (*DOCUMENT_KEY, "line")
    matches_df = materialize(
        find_later_occurrences(
            _winnow(rows, min_lines), "fingerprint", *position_key, "above", "below"
        )
        .withColumn("up", _common_prefix_length("above", "earliest.above"))
        .withColumn("down", _common_prefix_length("below", "earliest.below"))
        .drop("earliest")
    )
    extended_df = matches_df.where(F.col("up") + F.col("down") >= context_size)

    # Windows not covered by the match, identified by how many lines above the position they start.
    unmatched_offsets = F.filter(
        F.sequence(context_size - F.size("below"), F.size("above")),
        lambda offset: (offset > F.col("up")) | (context_size - offset > F.col("down")),
    )
    window_hash = F.xxhash64(
        "fingerprint",
        "up",
        F.slice("above", 1, F.col("up")),
        F.slice("below", 1, F.col("down")),
    )
    windows_df = (
        matches_df.withColumn("up", F.explode(unmatched_offsets))
        .withColumn("down", context_size - F.col("up"))
        .select(*position_key, "up", "down", window_hash.alias("window"))
    )
    rematched_df = find_later_occurrences(windows_df, "window", *position_key)

    run = F.struct(
        (line_index - F.col("up")).alias("first"),
        (line_index + F.col("down")).alias("last"),
    )
    return (
        extended_df.select(*DOCUMENT_KEY, run.alias("run"))
        .union(rematched_df.select(*DOCUMENT_KEY, run))
        .groupBy(*DOCUMENT_KEY)
        .agg(F.collect_set("run").alias("runs"))
    )


def _winnow(rows: DataFrame, min_lines: int) -> DataFrame:
    """Select fingerprint lines, with the hashes ``above`` and ``below`` each, nearest first."""
    hashes = F.col("hashes")
    line_index = F.col("line")
    context_size = min_lines - 1

    def find_leftmost_min(start: Column) -> Column:
        window = F.slice(hashes, start + 1, min_lines)
        return start + F.array_position(window, F.array_min(window)).cast("int") - 1

    non_blank_lines = F.array_remove(
        F.transform(F.split("row.text", "\n"), _trim_line), ""
    )
    window_starts = F.when(
        F.size(hashes) > context_size, F.sequence(F.lit(0), F.size(hashes) - min_lines)
    )
    context_start = F.greatest(line_index - context_size, F.lit(0))
    return (
        rows.select(
            *DOCUMENT_KEY,
            F.transform(non_blank_lines, lambda text: F.xxhash64(text)).alias("hashes"),
        )
        .withColumn(
            "line",
            F.explode(F.array_distinct(F.transform(window_starts, find_leftmost_min))),
        )
        .select(
            *DOCUMENT_KEY,
            line_index,
            hashes[line_index].alias("fingerprint"),
            F.reverse(
                F.slice(hashes, context_start + 1, line_index - context_start)
            ).alias("above"),
            F.slice(hashes, line_index + 2, context_size).alias("below"),
        )
    )


def _common_prefix_length(left_column: str, right_column: str) -> Column:
    """Return the length of the common prefix of two array columns."""
    is_equal = F.zip_with(left_column, right_column, lambda a, b: a.eqNullSafe(b))
    return F.array_position(F.array_append(is_equal, False), False).cast("int") - 1


def _remove_runs(text: Column, runs: Column) -> Column:
    """Remove the runs and return a struct of the remaining ``text`` and ``removed_lines`` count."""

    def remove_lines(lines: Column) -> Column:
        indices = F.sequence(F.lit(0), F.size(lines) - 1)
        removed_ranges = _evaluate_once(
            F.filter(indices, lambda i: _trim_line(lines[i]) != ""),
            lambda non_blank_indices: F.transform(
                runs,
                lambda run: F.sequence(
                    non_blank_indices[run["first"]], non_blank_indices[run["last"]]
                ),
            ),
        )
        return _evaluate_once(
            F.array_except(indices, F.flatten(removed_ranges)),
            lambda retained_indices: F.struct(
                F.array_join(
                    F.transform(retained_indices, lambda i: lines[i]), "\n"
                ).alias("text"),
                (F.size(lines) - F.size(retained_indices)).alias("removed_lines"),
            ),
        )

    return _evaluate_once(F.split(text, "\n"), remove_lines)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if a lambda reads it for each line."""
    return F.transform(F.array(value), func)[0]


def _trim_line(line: Column) -> Column:
    return F.btrim(line, F.lit(_WHITESPACE))
