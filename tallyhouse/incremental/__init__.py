"""Incremental jobs that apply new batches to stored tables, writing only the changes.

Jobs that write to a warehouse accept any number of batches newer than those already processed,
and are idempotent for a given ``run`` name.
"""
