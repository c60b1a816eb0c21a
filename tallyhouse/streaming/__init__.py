"""Streaming jobs that keep warehouse tables up to date as exports arrive.

Exports can arrive months late and none may be dropped, so no watermark could safely evict state
from a state store. The jobs keep their state in tables instead, so each micro-batch can use
ordinary batch joins that support pruning, spilling and skew handling.
"""
