"""Multiprobe cross-polytope locality-sensitive hashing (LSH), based on Andoni et al. (NeurIPS 2015)."""

from dataclasses import dataclass

import numpy as np

_ROTATION_ROUNDS = 3
_MAX_SCORES_PER_BATCH = 2**22


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each column. The column length must be a power of two."""
    size, stride = len(columns), 1
    while stride < size:
        upper, lower = columns.reshape(size // (2 * stride), 2, -1).transpose(1, 0, 2)
        columns = np.stack([upper + lower, upper - lower], axis=1).reshape(size, -1)
        stride = 2 * stride
    return columns / size**0.5


@dataclass(frozen=True)
class CrossPolytopes:
    """LSH tables that bucket a vector by its nearest signed axis under each of several pseudo-random rotations.

    Each rotation is three rounds of random sign flips (``signs``) followed by a Hadamard transform. ``axes`` holds
    the number of axes used by each rotation in a table. The last may use fewer to match the bucket count.
    """

    signs: np.ndarray
    axes: tuple[int, ...]

    @classmethod
    def of(
        cls, dimensions: int, tables: int, buckets: int, seed: int
    ) -> "CrossPolytopes":
        """Create hash tables that each have at least ``buckets`` buckets and at least one full cross-polytope."""
        padded_dim = 1 << (dimensions - 1).bit_length()
        full_polytopes, remaining_bits = divmod(
            max((buckets - 1).bit_length(), padded_dim.bit_length()),
            padded_dim.bit_length(),
        )
        axes = (padded_dim,) * full_polytopes + (
            (1 << remaining_bits - 1,) if remaining_bits else ()
        )
        shape = (tables, len(axes), _ROTATION_ROUNDS, padded_dim, 1)
        return cls(
            np.random.default_rng(seed).choice(np.array([-1, 1], np.float32), shape),
            axes,
        )

    @property
    def tables(self) -> int:
        return len(self.signs)

    @property
    def buckets(self) -> int:
        """The number of buckets in each table."""
        return int(np.prod([2 * axes for axes in self.axes]))

    def nearest_buckets(self, vectors: np.ndarray, probes: int = 1) -> np.ndarray:
        """Return each non-zero vector's ``probes`` nearest buckets per table. Bucket ids are unique across tables."""
        batch_size = max(_MAX_SCORES_PER_BATCH // (probes * 2 * self.axes[0]), 1)
        batches = [
            self._directions(vectors[start : start + batch_size])
            for start in range(0, len(vectors), batch_size)
        ]
        return np.block(
            [
                [self._probe(batch, table, probes) for table in range(self.tables)]
                for batch in batches
            ]
        )

    def _directions(self, vectors: np.ndarray) -> np.ndarray:
        """Normalize the vectors to unit length and return them as zero-padded columns."""
        scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        columns = np.zeros((self.axes[0], len(vectors)), np.float32)
        columns[: vectors.shape[1]] = scaled.T / np.linalg.norm(scaled, axis=1)
        return columns

    def _probe(self, unit_vectors: np.ndarray, table: int, probes: int) -> np.ndarray:
        """Return each vector's top buckets in one table, scored by its summed projection onto their signed axes."""
        num_vectors = unit_vectors.shape[1]
        buckets = np.full((num_vectors, 1), table)
        scores = np.zeros((num_vectors, 1), np.float32)
        for rotation_signs, axes in zip(self.signs[table], self.axes):
            rotated = unit_vectors
            for signs in rotation_signs:
                rotated = hadamard_transform(rotated * signs)
            projections = np.concatenate([rotated[:axes], -rotated[:axes]]).T
            scores = (scores[:, :, None] + projections[:, None, :]).reshape(
                num_vectors, -1
            )
            k = min(probes, scores.shape[1])
            top_k = (
                np.argpartition(scores, -k)[:, -k:]
                if k > 1
                else scores.argmax(axis=1)[:, None]
            )
            buckets = np.take_along_axis(buckets, top_k // (2 * axes), axis=1) * (
                2 * axes
            ) + top_k % (2 * axes)
            scores = np.take_along_axis(scores, top_k, axis=1)
        return buckets
