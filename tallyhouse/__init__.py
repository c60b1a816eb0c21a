"""Tallyhouse: a retail warehouse on Spark, from raw CSV exports to a validated order mart."""

__version__ = "0.1.0"
