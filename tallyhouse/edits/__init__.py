"""Deletes and id changes applied outside the batch load, preserving key integrity."""
