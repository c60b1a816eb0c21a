"""Small DataFrames and helpers for testing the corpus operators."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_dataframe

# Column names that the operators also use internally.
COLLIDING_COLUMNS = (
    "place digest row copy runs spans cut new retries size words epoch trimmed fingerprint"
    " leader_id label chunks score language lot block bin prefix"
).split()


def with_colliding_columns(rows: DataFrame, *extra_columns: str) -> DataFrame:
    return rows.withColumns(
        {name: F.lit("mine") for name in (*COLLIDING_COLUMNS, *extra_columns)}
    )


def preserves_colliding_columns(rows: Sequence) -> bool:
    return all(row[name] == "mine" for row in rows for name in COLLIDING_COLUMNS)


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Create a DataFrame with doc_id, text, any extra columns and the colliding columns."""
    schema = f"doc_id long, text string, {extra_schema}".rstrip(", ")
    return with_colliding_columns(create_dataframe(spark, schema, rows))


def vectors(
    spark: SparkSession, rows: Iterable[tuple], element_type: str = "double"
) -> DataFrame:
    df = create_dataframe(spark, f"vec_id long, embedding array<{element_type}>", rows)
    return with_colliding_columns(df, "shard", "buckets", "query_id")


def generate_text(
    rng: Random, num_words: int, syllables: str = "ba ko ri tum el na so pi"
) -> str:
    """Generate random words from syllables, with an occasional full stop."""
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 5)))
        + rng.choice([""] * 9 + ["."])
        for _ in range(num_words)
    )


def find_repeated_positions(
    sequences: Sequence[Sequence], window_size: int
) -> list[set[int]]:
    """Return the start offsets of previously seen windows in each sequence, by brute force."""
    seen, positions = set(), []
    for sequence in sequences:
        positions.append(set())
        for start in range(len(sequence) - window_size + 1):
            window = tuple(sequence[start : start + window_size])
            if window in seen:
                positions[-1].add(start)
            seen.add(window)
    return positions


def get_physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()
