"""Shared helpers for the text operators: document keys and Arrow UDF wrappers.

A documents table has an integer ``doc_id`` and a ``text`` column, plus any other columns.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Composite key that identifies and orders documents. See ``with_document_key``.
DOCUMENT_KEY = ("place", "digest")
NULL_ID_SENTINEL = 2**63 - 1

_SLICE_LENGTH = 1 << 20


def with_document_key(documents: DataFrame, *extra_hash_columns: str) -> DataFrame:
    """Add ``DOCUMENT_KEY`` and nest the input columns in a ``row`` struct to avoid name collisions.

    ``place`` is the id, with nulls sorted last, and ``digest`` is a hash of the text and
    ``extra_hash_columns``. Duplicate rows therefore share a key, while different texts get
    different keys even if their ids are equal or null.
    """
    return documents.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID_SENTINEL)).alias(
            "place"
        ),
        F.xxhash64("text", *extra_hash_columns).alias("digest"),
        F.struct("*").alias("row"),
    )


def deduplicate_documents(keyed_df: DataFrame) -> DataFrame:
    """Keep one row per document key. Spark drops duplicates within each task before the shuffle."""
    row_number = F.row_number().over(
        Window.partitionBy(*DOCUMENT_KEY).orderBy(*DOCUMENT_KEY)
    )
    return keyed_df.withColumn("copy", row_number).where("copy = 1").drop("copy")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with an existing column."""
    while name in map(str.lower, df.columns):
        name += "_"
    return name


def encode_utf8(text: Column | str) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(text, F.lit("")).cast("binary")


def map_slices(
    mapper_factory: Callable[[], Callable[..., Sequence]],
    result_type: str,
    *columns: Column | str,
) -> Column:
    """Compute a column with an Arrow UDF, slicing each batch to bound worker memory.

    ``mapper_factory`` is called once per task. It returns a function that takes one list of values
    per column and returns one result per row. Slices are sized by the value lengths in the first
    column, which must contain texts or lists.
    """
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    @F.arrow_udf(spark_type)
    def map_slices_udf(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        mapper = mapper_factory()
        for batch in batches:
            arrays = batch if isinstance(batch, tuple) else (batch,)
            for start, end in _slice_bounds(arrays[0]):
                values = (array[start:end].to_pylist() for array in arrays)
                yield pa.array(mapper(*values), arrow_type)

    return map_slices_udf(*columns)


def map_rows(func: Callable, result_type: str, *columns: Column | str) -> Column:
    """Apply ``func`` to each row's values, such as a full text, using ``map_slices``."""
    return map_slices(
        lambda: lambda *values: list(map(func, *values)), result_type, *columns
    )


def _slice_bounds(values: pa.Array) -> Iterator[tuple[int, int]]:
    """Return bounds for slices of about a million bytes or list items, never splitting a value."""
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    slice_ids = np.cumsum(length_func(values).fill_null(0).to_numpy()) // _SLICE_LENGTH
    return pairwise(
        [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(values)]
    )
