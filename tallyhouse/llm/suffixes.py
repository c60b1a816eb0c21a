"""Minimiser-based suffix sampling and duplicate passage detection in sorted suffix batches.

A *passage* is any ``min_words`` consecutive words, and the *head* at a position is a hash of the
first few words from there. A passage's minimiser is its position with the smallest head. That
depends only on the passage, so all occurrences select the same word and their suffixes sort
together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from tallyhouse.llm.arrays import run_start_mask
from tallyhouse.llm.documents import DOCUMENT_KEY

_CONTEXT_WORD_DTYPE = np.dtype("<u4")
_PASSAGE_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class Minimisers:
    """Selects and compares suffixes at minimiser positions.

    A passage consists of a head plus ``reach`` context words, which may lie on either side of it.
    """

    head_weights: np.ndarray
    context_weights: np.ndarray

    @classmethod
    def for_passages(cls, min_words: int) -> Minimisers:
        # Longer heads match by chance less often; shorter ones keep fewer suffixes.
        head_words = max(1, 2 * min_words // 5)
        weights = (
            np.random.default_rng(0).integers(
                2**64, size=2 * min_words, dtype=np.uint64
            )
            | 1
        )
        context_weights = weights[2 * head_words :].reshape(2, min_words - head_words)
        return cls(weights[:head_words], context_weights)

    @property
    def reach(self) -> int:
        return self.context_weights.shape[1]

    @property
    def min_words(self) -> int:
        return len(self.head_weights) + self.reach

    def heads(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the text's minimiser positions, as word offsets, and their heads."""
        heads, selected = self._select(_hash_words(text))
        positions = selected[run_start_mask(selected)]
        return positions.astype(np.int32), heads[positions]

    def suffixes(
        self, text: bytes, positions: list[int]
    ) -> list[tuple[int, int, bytes, bytes]]:
        """Return each position with its head and the word hashes before and after, nearest first.

        The context extends only as far as the passages that selected the position.
        """
        word_hashes = _hash_words(text)
        heads, selected = self._select(word_hashes)
        context = word_hashes.astype(_CONTEXT_WORD_DTYPE)
        starts = np.searchsorted(selected, positions, "left")
        ends = np.searchsorted(selected, positions, "right") - 1 + self.min_words
        return [
            (
                position,
                heads[position],
                context[start:position][::-1].tobytes(),
                context[position + len(self.head_weights) : end].tobytes(),
            )
            for position, start, end in zip(positions, starts, ends, strict=True)
        ]

    def compare(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield duplicate and candidate word spans (``begin``, ``end``) for a suffix array batch.

        Spans with a null ``passage`` are confirmed duplicates. The first and last head may continue
        in other batches, so the first local occurrence of each of their passages is emitted with a
        ``passage`` hash for comparison across batches.
        """
        is_boundary = pc.is_in(batch["head"], batch["head"].take([0, len(batch) - 1]))
        sort_keys = [(name, "ascending") for name in (*DOCUMENT_KEY, "position")]
        batch = batch.append_column("at_edge", is_boundary).sort_by(sort_keys)
        heads = batch["head"].to_numpy()
        positions = batch["position"].to_numpy()
        before, has_before = self._context(batch["before"])
        after, has_after = self._context(batch["after"])

        # Column j represents the passage with j words before the head and the rest after it.
        is_valid = has_before & has_after[:, ::-1]
        passage_ids = (
            _extend_matches(heads, before) * len(batch)
            + _extend_matches(heads, after)[:, ::-1]
        )
        is_duplicate = is_valid.copy()
        for words_before in range(self.reach + 1):
            rows = np.flatnonzero(is_valid[:, words_before])
            _, earliest = np.unique(passage_ids[rows, words_before], return_index=True)
            is_duplicate[rows[earliest], words_before] = False

        def build_spans(
            rows: np.ndarray,
            max_before: np.ndarray,
            min_before: np.ndarray,
            hashes: pa.Array,
        ):
            begin = positions[rows] - max_before
            end = positions[rows] - min_before + self.min_words
            keys = batch.select(list(DOCUMENT_KEY)).take(rows).columns
            return pa.record_batch(
                [*keys, begin, end, hashes], [*DOCUMENT_KEY, "begin", "end", "passage"]
            )

        rows = np.flatnonzero(is_duplicate.any(axis=1))
        max_before = self.reach - is_duplicate[rows, ::-1].argmax(axis=1)
        yield build_spans(
            rows,
            max_before,
            is_duplicate[rows].argmax(axis=1),
            pa.nulls(len(rows), pa.int64()),
        )

        boundary_rows = np.flatnonzero(batch["at_edge"].to_numpy(zero_copy_only=False))
        left_hashes, right_hashes = (
            np.pad(
                (context[boundary_rows] * weights).cumsum(axis=1), ((0, 0), (1, 0))
            ).view(np.int64)
            for context, weights in zip(
                (before, after), self.context_weights, strict=True
            )
        )
        hashes = heads[boundary_rows, None] + left_hashes + right_hashes[:, ::-1]
        rows, words_before = np.nonzero((is_valid & ~is_duplicate)[boundary_rows])
        yield build_spans(
            boundary_rows[rows],
            words_before,
            words_before,
            pa.array(hashes[rows, words_before]),
        )

    def _select(self, word_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the head at each position and the minimiser position of each passage."""
        if len(word_hashes) < self.min_words:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        heads = np.correlate(word_hashes, self.head_weights).view(np.int64)
        windows = sliding_window_view(heads, self.reach + 1)
        batch_starts = range(0, len(windows), _PASSAGE_BATCH_SIZE)
        offsets = [
            windows[begin : begin + _PASSAGE_BATCH_SIZE].argmin(axis=1)
            for begin in batch_starts
        ]
        return heads, np.concatenate(offsets) + np.arange(len(windows))

    def _context(self, packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Unpack word hashes into a zero-padded matrix and a length mask.

        Column j of the mask is true for rows with at least j words.
        """
        lengths = pc.binary_length(packed).to_numpy() // _CONTEXT_WORD_DTYPE.itemsize
        length_mask = np.arange(self.reach + 1) <= lengths[:, None]
        word_hashes = np.zeros((len(packed), self.reach), _CONTEXT_WORD_DTYPE)
        word_hashes[length_mask[:, 1:]] = np.frombuffer(
            b"".join(packed.to_pylist()), _CONTEXT_WORD_DTYPE
        )
        return word_hashes, length_mask


def _extend_matches(heads: np.ndarray, context: np.ndarray) -> np.ndarray:
    """Extend matches in one direction and return a matrix of group ids.

    Rows with the same id in column j share their head and j context words. Sorting by head and
    context makes those suffixes adjacent, so the common prefix lengths of neighbours suffice.
    """
    order = np.lexsort([*context.T[::-1], heads])
    sorted_suffixes = np.column_stack([heads, context])[order]
    prefix_differs = np.logical_or.accumulate(
        sorted_suffixes[1:] != sorted_suffixes[:-1], axis=1
    )
    group_ids = np.zeros(sorted_suffixes.shape, np.int64)
    group_ids[order[1:]] = prefix_differs.cumsum(axis=0)
    return group_ids


def _hash_words(text: bytes) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, text.split()), np.uint64)
