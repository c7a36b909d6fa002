"""A pivot-permutation index for cosine similarity search.

Each vector is represented by its nearest pivots, in order, and is added to the inverted list of each. Vectors that
share enough pivots are candidates. See Tellez, Chavez and Navarro, "Succinct Nearest Neighbor Search" (2013).

Pivots are drawn from a bounded sample of the data, so the lists stay balanced even when all vectors share a common
direction. A minimum distance between pivots stops a dense cluster of duplicates from dominating them. If the sample
yields too few pivots, random unit vectors fill the gap. The sample is also used to tune how many nearest pivots are
needed to find pairs exactly at the similarity threshold.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import lru_cache

import numpy as np

WHOLE_LIST = -1

_SCORE_BATCH_SIZE = 1 << 21
_THINNING_BATCH_SIZE = 256
_PROBE_COUNT = 1000


@dataclass(frozen=True)
class PivotIndex:
    """Pivot index parameters.

    Attributes:
        nearest: Number of nearest pivots per vector. Tuning may increase it to reach ``recall``.
        min_shared: Minimum number of pivots that two vectors must share to be compared.
        block_size: Longer lists are partitioned by a second pivot or split into blocks of about this size, whichever
            is cheaper. Does not affect results.
        crowd_size: Longer lists are searched for a clique, whose edges are then found without retrieval.
        recall: Target recall for pairs exactly at the similarity threshold.
        most_nearest: Upper bound on ``nearest`` during tuning.
        sample_rows: Maximum number of vectors to fit the index on, and therefore the maximum number of pivots.
        sample_values: Maximum total number of vector components in the sample, and likewise in the pivots.
        seed: Random seed for sampling and for the random unit vectors.
    """

    nearest: int = 12
    min_shared: int = 2
    block_size: int = 1024
    crowd_size: int = 1024
    recall: float = 0.97
    most_nearest: int = 48
    sample_rows: int = 1 << 15
    sample_values: int = 1 << 23
    seed: int = 0

    def pivot_count(self, num_vectors: int) -> int:
        """Return the pivot count that balances the cost of indexing against the cost of comparisons within lists."""
        return max(256, self.nearest * math.isqrt(num_vectors))

    def sample_size(self, pivot_count: int, length: int) -> int:
        """Return the bounded sample size for vectors of dimension ``length``, covering pivots, spares and probes."""
        return self._bounded(2 * pivot_count + _PROBE_COUNT, length)

    def choose_pivots(
        self, sample: np.ndarray, pivot_count: int, min_cosine: float
    ) -> np.ndarray:
        """Greedily select pivots from a sample of unit vectors, padding with random unit vectors if needed.

        Selected vectors are further apart than duplicates, with an extra margin if the sample's spread allows it.
        """
        dim = sample.shape[1]
        median_cosine = np.median((sample * np.roll(sample, 1, axis=0)).sum(axis=1))
        max_pivot_cosine = max(min_cosine**2, min(min_cosine, (1 + median_cosine) / 2))
        count = self._bounded(pivot_count, dim)
        pivots = np.empty((0, dim), np.float32)
        for start in range(0, len(sample), _THINNING_BATCH_SIZE):
            if len(pivots) < count:
                batch = sample[start : start + _THINNING_BATCH_SIZE].astype(np.float32)
                batch = batch[(batch @ pivots.T < max_pivot_cosine).all(axis=1)]
                is_redundant = np.tril(batch @ batch.T >= max_pivot_cosine, -1).any(
                    axis=1
                )
                pivots = np.concatenate([pivots, batch[~is_redundant]])[:count]
        return np.concatenate(
            [pivots, _random_unit_vectors(dim, count - len(pivots), self.seed)]
        )

    def tuned(
        self, sample: np.ndarray, pivots: np.ndarray, min_cosine: float
    ) -> tuple["PivotIndex", float]:
        """Return a copy of the index with ``nearest`` tuned to the target ``recall``, and the measured recall.

        Recall is measured by pairing each of the sample's last vectors with a synthetic neighbour at exactly
        ``min_cosine``, rotated in a direction in which the sample varies.
        """
        probes = sample[-_PROBE_COUNT:]
        widest_index = replace(self, nearest=max(self.nearest, self.most_nearest))
        neighbours = _rotate_to_cosine(
            probes, sample, min_cosine, np.random.default_rng(self.seed)
        )
        probe_pivots, neighbour_pivots = (
            widest_index.permutations(vectors, len(pivots), pivots)
            for vectors in (probes, neighbours)
        )
        matches = probe_pivots[:, :, None] == neighbour_pivots[:, None, :]
        for nearest in range(self.nearest, widest_index.nearest + 1):
            measured_recall = float(
                np.mean(
                    matches[:, :nearest, :nearest].sum(axis=(1, 2)) >= self.min_shared
                )
            )
            if measured_recall >= self.recall:
                break
        return replace(self, nearest=nearest), measured_recall

    def permutations(
        self,
        vectors: Sequence[np.ndarray],
        pivot_count: int,
        fitted_pivots: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return the ids of each vector's nearest pivots, nearest first.

        Vectors whose dimension does not match ``fitted_pivots`` use random unit vectors as pivots instead.
        """
        dims = np.array([len(vector) for vector in vectors])
        result = np.empty((len(vectors), self.nearest), np.int32)
        for dim in np.unique(dims).tolist():
            is_fitted = fitted_pivots is not None and fitted_pivots.shape[1] == dim
            pivots = (
                fitted_pivots
                if is_fitted
                else _random_unit_vectors(
                    dim, self._bounded(pivot_count, dim), self.seed
                )
            )
            (indices,) = (dims == dim).nonzero()
            batch_size = max(1, _SCORE_BATCH_SIZE // len(pivots))
            for rows in np.split(indices, range(batch_size, len(indices), batch_size)):
                distances = (
                    -normalize_vectors([vectors[row] for row in rows]).astype(
                        np.float32
                    )
                    @ pivots.T
                )
                closest = np.argpartition(distances, self.nearest - 1, axis=1)[
                    :, : self.nearest
                ]
                order = np.take_along_axis(distances, closest, axis=1).argsort(axis=1)
                result[rows] = np.take_along_axis(closest, order, axis=1)
        return result

    def candidates(
        self, pivot: int, second_pivot: int, queries: np.ndarray, members: np.ndarray
    ) -> np.ndarray:
        """Return a query-by-member mask of the candidate pairs to emit from one pivot's inverted list.

        ``queries`` and ``members`` are permutations from that list. A pair occurs in the list of every shared pivot,
        but is emitted only for the one with the lowest id. If that list is partitioned, the pair is emitted only where
        ``second_pivot`` is its second-lowest shared pivot. For an unpartitioned list, pass ``WHOLE_LIST``.
        """
        pivots, pivot_indices = np.unique(
            np.concatenate([queries, members]), return_inverse=True
        )
        membership = np.zeros((len(pivots), len(members)), bool)
        membership[pivot_indices[len(queries) :], np.arange(len(members))[:, None]] = (
            True
        )
        is_shared = membership[pivot_indices[: len(queries)]]
        is_lower_pivot = (queries < max(pivot, second_pivot)) & (queries != pivot)
        has_min_shared = is_shared.sum(axis=1, dtype=np.int16) >= self.min_shared
        return has_min_shared & ~(is_shared & is_lower_pivot[:, :, None]).any(axis=1)

    def _bounded(self, num_vectors: int, length: int) -> int:
        return max(
            self.nearest,
            self.most_nearest,
            min(num_vectors, self.sample_rows, self.sample_values // length),
        )


def normalize_vectors(vectors: Sequence[np.ndarray]) -> np.ndarray:
    """L2-normalize non-zero vectors in double precision, rescaling first to avoid overflow and underflow."""
    matrix = np.array(vectors, float)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _rotate_to_cosine(
    probes: np.ndarray, sample: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    starts, ends = sample[rng.integers(len(sample), size=(2, len(probes)))]
    # The noise only matters when start and end are the same vector, where it avoids a zero direction.
    directions = ends - starts + 1e-6 * rng.standard_normal(probes.shape)
    orthogonal = normalize_vectors(
        directions - probes * (directions * probes).sum(axis=1, keepdims=True)
    )
    return cosine * probes + math.sqrt(max(0, 1 - cosine**2)) * orthogonal


@lru_cache(maxsize=1)
def _random_unit_vectors(length: int, count: int, seed: int) -> np.ndarray:
    directions = np.random.default_rng([seed, length]).standard_normal(
        (count, length), np.float32
    )
    return directions / np.linalg.norm(directions, axis=1, keepdims=True)
