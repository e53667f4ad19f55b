"""Multiprobe cross-polytope locality-sensitive hashing (LSH; Andoni et al. 2015).

Each hash function rotates a unit vector and returns the nearest signed axis. Three rounds of random sign flips and a
fast Hadamard transform approximate a random rotation. Each table concatenates a few such hashes into a bucket ID.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log

import numpy as np

_ROTATION_PASSES = 3


@dataclass(frozen=True)
class CrossPolytopeTables:
    """LSH tables with ``hashes`` hash functions each, for vectors zero-padded to ``width``, a power of two."""

    width: int
    hashes: int
    tables: int
    seed: int = 0

    @classmethod
    def sized_for(
        cls, num_vectors: int, dimension: int, num_tables: int, seed: int = 0
    ) -> CrossPolytopeTables:
        """Create tables with roughly one bucket per vector."""
        width = 1 << (max(2, dimension) - 1).bit_length()
        return cls(
            width, max(1, round(log(max(1, num_vectors), 2 * width))), num_tables, seed
        )

    def buckets(self, vectors: np.ndarray, table_idx: int) -> np.ndarray:
        """Return the bucket ID for each row of ``vectors``."""
        buckets = np.zeros(len(vectors), np.int64)
        for hash_idx in range(self.hashes):
            buckets = buckets * 2 * self.width + self._nearness(
                vectors, table_idx, hash_idx
            ).argmax(axis=1)
        return buckets

    def probes(
        self, vectors: np.ndarray, table_idx: int, num_probes: int
    ) -> np.ndarray:
        """Return each vector's top ``num_probes`` buckets by total axis similarity, starting with its own bucket."""
        buckets = np.zeros((len(vectors), 1), np.int64)
        scores = np.zeros((len(vectors), 1), np.float32)
        for hash_idx in range(self.hashes):
            similarities = self._nearness(vectors, table_idx, hash_idx)
            axes = np.argsort(-similarities, axis=1, kind="stable")
            # Prune candidates: both lists are sorted, so at least i * j - 1 pairs outrank pair (i, j), counting from 1.
            min_ranks = np.outer(
                np.arange(1, buckets.shape[1] + 1), np.arange(1, axes.shape[1] + 1)
            )
            prefix_idx, axis_idx = np.nonzero(min_ranks <= num_probes)
            scores = (
                scores[:, prefix_idx]
                + np.take_along_axis(similarities, axes, 1)[:, axis_idx]
            )
            top_idx = np.argsort(-scores, axis=1, kind="stable")[:, :num_probes]
            buckets = np.take_along_axis(
                buckets[:, prefix_idx] * 2 * self.width + axes[:, axis_idx], top_idx, 1
            )
            scores = np.take_along_axis(scores, top_idx, 1)
        return buckets

    def probes_to_find(
        self, queries: np.ndarray, neighbours: np.ndarray, recall: float
    ) -> int:
        """Return the minimum probes per table to reach ``recall``, where ``queries[i]`` should find ``neighbours[i]``."""
        num_probes = 8
        while len(queries):
            min_probes = np.full(len(queries), num_probes + 1)
            for table_idx in range(self.tables):
                hits = (
                    self.probes(queries, table_idx, num_probes)
                    == self.buckets(neighbours, table_idx)[:, None]
                )
                min_probes = np.minimum(
                    min_probes,
                    np.where(hits.any(axis=1), hits.argmax(axis=1) + 1, min_probes),
                )
            if (
                required_probes := int(np.quantile(min_probes, recall, method="higher"))
            ) <= num_probes:
                return required_probes
            num_probes *= 4
        return 1

    def rotate(self, vectors: np.ndarray, table_idx: int, hash_idx: int) -> np.ndarray:
        signs = np.random.default_rng([self.seed, table_idx, hash_idx]).choice(
            [-1, 1], (_ROTATION_PASSES, self.width, 1)
        )
        columns = np.ascontiguousarray(vectors.T, np.float32)
        for scaled_signs in (signs / np.sqrt(self.width)).astype(np.float32):
            columns = _hadamard_transform(columns * scaled_signs)
        return columns.T

    def _nearness(
        self, vectors: np.ndarray, table_idx: int, hash_idx: int
    ) -> np.ndarray:
        """Return the cosine similarity between each rotated vector and each signed axis."""
        rotated = self.rotate(vectors, table_idx, hash_idx)
        return np.hstack([rotated, -rotated])


def _hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the unnormalized Walsh-Hadamard transform to each column in place, using log2(width) butterfly stages."""
    width, stride = len(columns), 1
    while stride < width:
        pairs = columns.reshape(width // (2 * stride), 2, stride * columns.shape[1])
        pairs[:, 0], pairs[:, 1] = pairs[:, 0] + pairs[:, 1], pairs[:, 0] - pairs[:, 1]
        stride *= 2
    return columns
