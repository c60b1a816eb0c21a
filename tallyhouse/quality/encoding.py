"""Validate files as UTF-8 and locate the first invalid byte sequence."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Valid UTF-8 byte sequences, excluding overlong encodings, surrogates and values above U+10FFFF.
_UTF8_SEQUENCES = (
    r"[\x00-\x7F]++",
    r"[\xC2-\xDF][\x80-\xBF]",
    r"\xE0[\xA0-\xBF][\x80-\xBF]",
    r"[\xE1-\xEC\xEE\xEF][\x80-\xBF]{2}",
    r"\xED[\x80-\x9F][\x80-\xBF]",
    r"\xF0[\x90-\xBF][\x80-\xBF]{2}",
    r"[\xF1-\xF3][\x80-\xBF]{3}",
    r"\xF4[\x80-\x8F][\x80-\xBF]{2}",
)
_VALID_UTF8_PREFIX_PATTERN = rf"\A(?:{'|'.join(_UTF8_SEQUENCES)})*+"


def check_encoding(files: DataFrame) -> DataFrame:
    """Validate the ``content`` column from Spark's ``binaryFile`` source as UTF-8, then drop it.

    Valid files are marked ``accepted`` and get a ``char_count``. Invalid files get ``bad_offset``,
    the byte length of the longest valid prefix, and ``bad_line``, the line where that prefix ends.
    """
    latin1_text = F.decode("content", "ISO-8859-1")
    valid_prefix = F.when(
        ~F.col("accepted"), F.regexp_extract(latin1_text, _VALID_UTF8_PREFIX_PATTERN, 0)
    )
    return (
        files.withColumn("accepted", F.is_valid_utf8(F.col("content").cast("string")))
        .withColumn("beginning", valid_prefix)
        .selectExpr(
            *(f"`{name}`" for name in files.columns if name != "content"),
            "bigint(length(content)) AS byte_count",
            "accepted",
            "bigint(length(beginning)) AS bad_offset",
            r"1L + length(beginning) - length(replace(beginning, '\n')) AS bad_line",
            "bigint(if(accepted, length(string(content)), NULL)) AS char_count",
        )
    )
