"""Text normalization for matching different spellings of the same value."""

from __future__ import annotations

import string

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

_COMBINING_MARKS = "[\u0300-\u036f]"


def ascii_lower(text: Column | str) -> Column:
    """Lowercase the ASCII letters A to Z, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def normalize_place_name(name: Column | str) -> Column:
    """Trim surrounding spaces, strip accents and lowercase a place name.

    Spark has no Unicode decomposition, so that one step runs in a pandas UDF. Apply
    this to distinct names rather than to every row.
    """

    @F.pandas_udf("string")
    def decompose(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFD")

    return F.lower(F.regexp_replace(decompose(F.trim(name)), _COMBINING_MARKS, ""))
