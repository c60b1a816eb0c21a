"""Warehouse loads for the staging, dimension, fact and mart tables."""
