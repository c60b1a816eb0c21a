"""Cross-polytope LSH for unit vectors (Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, 2015).

Three rounds of random sign flips and a fast Hadamard transform approximate a random
rotation. The hash is the signed axis nearest to the rotated vector. A table's bucket is a pair
of such hashes. For multi-probe lookups, the buckets next most likely to hold a neighbour are those
whose two axes have the largest projections.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tallyhouse.llm.arrays import concat_ranges

_ROUNDS = 3
# Lower dimensions yield too few distinct pseudo-random rotations.
_MIN_DIMENSION = 16
_COMPONENTS_PER_BATCH = 1 << 17


@dataclass(frozen=True)
class CrossPolytopeHash:
    """LSH with two rotations per table. ``signs`` has axes (round, component, table, rotation)."""

    signs: np.ndarray

    @classmethod
    def draw(cls, dimension: int, tables: int, seed: int) -> CrossPolytopeHash:
        padded_dim = max(_MIN_DIMENSION, 1 << (dimension - 1).bit_length())
        signs = np.random.default_rng(seed).choice(
            [-1, 1], (_ROUNDS, padded_dim, tables, 2)
        )
        return cls((signs / np.sqrt(padded_dim)).astype(np.float32))

    @property
    def dimension(self) -> int:
        return self.signs.shape[1]

    @property
    def tables(self) -> int:
        return self.signs.shape[2]

    @property
    def buckets_per_table(self) -> int:
        return (2 * self.dimension) ** 2

    def projections(self, vectors: np.ndarray) -> np.ndarray:
        """Project unit vectors, returning an array indexed by (vector, table, rotation, signed axis)."""
        rotated = vectors.T[: self.dimension, :, None, None].astype(np.float32)
        for signs in self.signs:
            rotated = hadamard_transform(rotated * signs[:, None])
        return np.moveaxis(np.concatenate([rotated, -rotated]), 0, -1)

    def in_parts(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Split vectors into batches whose projections fit in the CPU cache."""
        batch_size = max(1, _COMPONENTS_PER_BATCH // self.signs[0].size)
        return np.split(vectors, range(batch_size, len(vectors), batch_size))

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return each unit vector's bucket in each hash table."""
        axes = np.concatenate(
            [self.projections(batch).argmax(-1) for batch in self.in_parts(vectors)]
        )
        return self._bucket(axes[..., 0], axes[..., 1])

    def probes(self, projections: np.ndarray, count: int) -> np.ndarray:
        """Return up to ``count`` top-scoring buckets per table for one query vector."""
        count = min(count, self.buckets_per_table)
        axes = np.argsort(-projections)
        scores = np.take_along_axis(projections, axes, axis=-1)
        # Prune candidates: the pair of the ith and jth best axes is dominated by i * j - 1 others.
        pair_counts = np.minimum(
            count // np.arange(1, axes.shape[-1] + 1), axes.shape[-1]
        )
        first = np.repeat(np.arange(len(pair_counts)), pair_counts)
        second = concat_ranges(0, pair_counts)
        top_k = np.argpartition(-scores[:, 0, first] - scores[:, 1, second], count - 1)[
            :, :count
        ]
        return self._bucket(
            np.take_along_axis(axes[:, 0], first[top_k], axis=1),
            np.take_along_axis(axes[:, 1], second[top_k], axis=1),
        )

    def probes_needed(self, projections: np.ndarray, target_buckets: np.ndarray) -> int:
        """Return the number of probes per table a query needs to hit one of the target buckets."""
        tables = np.arange(self.tables)
        first, second = np.divmod(target_buckets, 2 * self.dimension)
        scores = projections[tables, 0, first] + projections[tables, 1, second]
        lower_score_counts = (
            np.searchsorted(np.sort(second_proj), threshold - first_proj - 1e-6).sum()
            for (first_proj, second_proj), threshold in zip(
                projections, scores, strict=True
            )
        )
        return self.buckets_per_table - int(max(lower_score_counts))

    def _bucket(self, first_axis: np.ndarray, second_axis: np.ndarray) -> np.ndarray:
        return first_axis * 2 * self.dimension + second_axis


def hadamard_transform(values: np.ndarray) -> np.ndarray:
    """Apply the unscaled Walsh-Hadamard transform on axis 0, whose size must be a power of two."""
    result = np.array(values, order="C")
    for level in range(len(values).bit_length() - 1):
        halves = result.reshape(1 << level, 2, -1)
        difference = halves[:, 0] - halves[:, 1]
        halves[:, 0] += halves[:, 1]
        halves[:, 1] = difference
    return result
