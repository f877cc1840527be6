"""Cross-polytope LSH: hash a vector to the nearest signed axis after a pseudo-random rotation."""

import numpy as np

_ROTATION_ROUNDS = 3
_MAX_COSTS_PER_CHUNK = 1 << 21


class CrossPolytopeLSH:
    """A set of `tables` independent hash functions, each mapping to 2 ** `bits` buckets.

    A bucket key has at least the bits of one full polytope. Longer keys concatenate additional
    polytopes, the last of which uses only as many axes as the remaining bits require.
    """

    def __init__(self, dimension: int, tables: int, bits: int, seed: int):
        polytope_bits = (dimension - 1).bit_length() + 1
        self.dimension = dimension
        self.tables = tables
        self.bits = max(bits, polytope_bits)
        self._axes = [
            1 << min(polytope_bits, remaining) - 1
            for remaining in range(self.bits, 0, -polytope_bits)
        ]
        shape = tables, len(self._axes), _ROTATION_ROUNDS, self._axes[0], 1
        self._signs = np.random.default_rng(seed).choice(np.float32([-1, 1]), shape)

    def probe(
        self, unit_vectors: np.ndarray, table_idx: int, num_probes: int
    ) -> np.ndarray:
        """Return each vector's own bucket, followed by those most likely to contain its neighbours.

        Returns `num_probes` buckets per vector, or all buckets if there are fewer. Bucket IDs are
        unique across tables.
        """
        chunk_size = max(1, _MAX_COSTS_PER_CHUNK // (num_probes * 2 * self._axes[0]))
        chunks = (
            unit_vectors[start : start + chunk_size]
            for start in range(0, len(unit_vectors), chunk_size)
        )
        return np.vstack(
            [self._probe(chunk, table_idx, num_probes) for chunk in chunks]
        )

    def _probe(
        self, unit_vectors: np.ndarray, table_idx: int, num_probes: int
    ) -> np.ndarray:
        buckets = np.full((len(unit_vectors), 1), table_idx)
        costs = np.zeros((len(unit_vectors), 1), np.float32)
        for num_axes, signs in zip(self._axes, self._signs[table_idx]):
            rotated = _rotate(unit_vectors, signs)[:, :num_axes]
            similarities = np.hstack([rotated, -rotated])
            vertices, gaps = _smallest_k(
                similarities.max(axis=1, keepdims=True) - similarities, num_probes
            )
            candidate_buckets = (
                buckets[:, :, None] * 2 * num_axes + vertices[:, None, :]
            ).reshape(len(unit_vectors), -1)
            candidate_costs = (costs[:, :, None] + gaps[:, None, :] ** 2).reshape(
                len(unit_vectors), -1
            )
            best_idx, costs = _smallest_k(candidate_costs, num_probes)
            buckets = np.take_along_axis(candidate_buckets, best_idx, axis=1)
        return buckets


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Return the orthonormal Walsh-Hadamard transform of each column (length must be a power of two)."""
    length, num_columns = columns.shape
    transformed = np.ascontiguousarray(columns * length**-0.5)
    stride = 1
    while stride < length:
        upper, lower = transformed.reshape(-1, 2, stride * num_columns).swapaxes(0, 1)
        upper[:], lower[:] = upper + lower, upper - lower
        stride *= 2
    return transformed


def _rotate(unit_vectors: np.ndarray, signs: np.ndarray) -> np.ndarray:
    columns = np.zeros((signs.shape[1], len(unit_vectors)), np.float32)
    columns[: unit_vectors.shape[1]] = unit_vectors.T
    for sign_flips in signs:
        columns = hadamard_transform(columns * sign_flips)
    return columns.T


def _smallest_k(values: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and values of the `k` smallest entries in each row, in ascending order."""
    if k == 1:
        indices = values.argmin(axis=1, keepdims=True)
    else:
        indices = np.argsort(values, axis=1, kind="stable")[:, :k]
    return indices, np.take_along_axis(values, indices, axis=1)
