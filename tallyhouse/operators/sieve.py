"""Bloom filtering of a large table at scan time, before it is shuffled to join a smaller one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum Bloom filter size in 64-bit words, regardless of the number of keys.
SIEVE_WORDS = 2**21


def bloom_filter_rows(df: DataFrame, keys_df: DataFrame, key_col: str) -> DataFrame:
    """Return all rows whose key appears in ``keys_df``, plus a few false positives."""
    return split_by_bloom_filter(df, keys_df, key_col)[0]


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key_col: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose key may be in ``keys_df`` and those whose key definitely is not.

    Each key sets one of 134 million bits in a broadcast bitmap. A million keys give a false
    positive rate under 1%; far more keys only make the filter less selective.
    """
    hash_expr = f"xxhash64(CAST(`{key_col}` AS {dict(df.dtypes)[key_col]}))"
    word_index = f"pmod(shiftright({hash_expr}, 6), {SIEVE_WORDS})"
    bit_mask = f"shiftleft(1L, int({hash_expr} & 63))"
    bloom_filter = keys_df.groupBy(F.expr(f"{word_index} AS _word")).agg(
        F.expr(f"bit_or({bit_mask}) AS _bits")
    )
    is_bit_set = F.expr(f"{word_index} = _word AND _bits & {bit_mask} <> 0")
    return tuple(
        df.join(F.broadcast(bloom_filter), is_bit_set, how) for how in ("semi", "anti")
    )
