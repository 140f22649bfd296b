"""Cross-polytope LSH for angular distance (Andoni, Indyk, Laarhoven, Razenshteyn, Schmidt, 2015)."""

from typing import NamedTuple

import numpy as np

# Maximum axes used per rotation, so each rotation splits a bucket into at most 128.
MAX_AXES = 64

_ROTATION_ROUNDS = 3
_VECTORS_PER_BATCH = 64


class Neighbourhood(NamedTuple):
    """A query vector and its ground-truth nearest neighbours, one per matrix row."""

    vector: np.ndarray
    neighbours: np.ndarray


class CrossPolytopeHash:
    """LSH ``tables`` that bucket a vector by its nearest signed axis under each of ``rotations``.

    A rotation is three rounds of random sign flips and a fast Hadamard transform. Bucket IDs are
    unique across tables and depend only on a vector's direction.
    """

    def __init__(self, dimension: int, tables: int, seed: int = 0, rotations: int = 2):
        padded_dim = 1 << (dimension - 1).bit_length()
        shape = (_ROTATION_ROUNDS, padded_dim, tables, rotations, 1)
        self._signs = np.random.default_rng(seed).choice(np.float32([-1, 1]), shape)
        self._dimension, self._seed = dimension, seed
        self._vertices = 2 * min(padded_dim, MAX_AXES)
        self.tables, self.rotations = tables, rotations
        self.table_size = self._vertices**rotations
        self.bucket_count = tables * self.table_size

    def finer(self) -> "CrossPolytopeHash":
        """Return a hash with the same number of tables and one more rotation."""
        return CrossPolytopeHash(
            self._dimension, self.tables, self._seed, self.rotations + 1
        )

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket ID in every table for each row of ``vectors``."""
        batch_starts = range(0, len(vectors), _VECTORS_PER_BATCH)
        nearest_vertices = np.concatenate(
            [
                self._closeness(vectors[i : i + _VECTORS_PER_BATCH]).argmax(axis=0)
                for i in batch_starts
            ],
            axis=-1,
        )
        bucket_ids = np.arange(self.tables)[:, None]
        for rotation in range(self.rotations):
            bucket_ids = bucket_ids * self._vertices + nearest_vertices[:, rotation]
        return bucket_ids.T

    def probes(self, vector: np.ndarray, num_probes: int) -> np.ndarray:
        """Return the ``num_probes`` closest buckets, best first, plus any tied with the last.

        Uses beam search, scoring each bucket prefix by its best completion. Pruning to the top
        ``num_probes`` after each rotation is therefore exact, and the cost does not grow with the
        number of buckets.
        """
        similarities = self._closeness(vector[None])[..., 0].T
        max_similarities = similarities.max(axis=2, keepdims=True)
        table_ids = bucket_ids = np.arange(self.tables)
        scores = max_similarities.sum(axis=0).ravel()
        for penalties in max_similarities - similarities:
            candidate_scores = (scores[:, None] - penalties[table_ids]).ravel()
            cutoff = max(len(candidate_scores) - num_probes, 0)
            top_indices = np.flatnonzero(
                candidate_scores >= np.partition(candidate_scores, cutoff)[cutoff]
            )
            parents, vertices = np.divmod(top_indices, self._vertices)
            bucket_ids = bucket_ids[parents] * self._vertices + vertices
            table_ids = table_ids[parents]
            scores = candidate_scores[top_indices]
        return bucket_ids[np.argsort(-scores)]

    def probes_needed(
        self, ground_truth: list[Neighbourhood], recall: float, max_probes: int
    ) -> int | None:
        """Return the minimum probe count that reaches ``recall``, or None if over ``max_probes``."""
        probe_counts = []
        for vector, neighbours in ground_truth:
            probes = self.probes(vector, max_probes)
            for bucket_ids in self.buckets(neighbours):
                probe_counts.append(
                    np.flatnonzero(np.isin(probes, bucket_ids)).min(initial=max_probes)
                    + 1
                )
        required_probes = int(np.quantile(probe_counts or [1], recall, method="higher"))
        return required_probes if required_probes <= max_probes else None

    def _closeness(self, vectors: np.ndarray) -> np.ndarray:
        """Return dot products with the signed axes, indexed by (axis, table, rotation, vector)."""
        scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        unit_vectors = scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
        rotated = np.zeros((self._signs.shape[1], 1, 1, len(unit_vectors)), np.float32)
        rotated[: unit_vectors.shape[1], 0, 0] = unit_vectors.T
        for signs in self._signs:
            rotated = hadamard_transform(rotated * signs)
        projections = rotated[: self._vertices // 2]
        return np.concatenate([projections, -projections])


def hadamard_transform(values: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform along axis 0 (power-of-two length only)."""
    length, stride = len(values), 1
    result = np.ascontiguousarray(values * length**-0.5)
    while stride < length:
        halves = result.reshape(length // (2 * stride), 2, -1)
        difference = halves[:, 0] - halves[:, 1]
        halves[:, 0] += halves[:, 1]
        halves[:, 1] = difference
        stride *= 2
    return result
