"""Multiprobe cross-polytope LSH (Andoni et al., "Practical and Optimal LSH for Angular Distance", 2015).

Each hash function randomly rotates a vector and returns the nearest signed axis. Several hashes are
combined into each table's bucket key. A vector also probes the keys obtained by replacing one of its
axes with a close runner-up.
"""

import math
from dataclasses import dataclass

import numpy as np

from bestiary.llm.arrays import mix64
from bestiary.llm.vectors import normalise_rows

_ROUNDS = 3
_MIN_WIDTH = 32
_VALUES_PER_CHUNK = 64 * 1024
_TRIAL_PAIRS = 2000

# Keep buckets sparse: a vector probes up to about a hundred, and every false positive has to be shuffled.
_BUCKETS_PER_VECTOR = 256


@dataclass(frozen=True)
class CrossPolytope:
    """LSH hasher with random ``signs`` indexed by (table, hash, round, axis) and ``n_probes`` probes per table."""

    signs: np.ndarray
    n_probes: int

    @classmethod
    def design(
        cls,
        dimension: int,
        n_vectors: int,
        threshold: float,
        miss_rate: float,
        n_probes: int,
        seed: int,
    ) -> "CrossPolytope":
        """Choose enough hashes to make false positives rare and enough tables to meet ``miss_rate``.

        The per-table collision probability at the similarity threshold is estimated from random pairs.
        It is independent of the data, since every vector is randomly rotated.
        """
        rng = np.random.default_rng(seed)
        padded_dim = max(1 << (dimension - 1).bit_length(), _MIN_WIDTH)
        n_hashes = math.ceil(
            math.log(_BUCKETS_PER_VECTOR * max(n_vectors, 1), 2 * padded_dim)
        )

        def build_hasher(n_tables: int) -> "CrossPolytope":
            return cls(
                rng.choice(
                    np.float32([-1, 1]), (n_tables, n_hashes, _ROUNDS, padded_dim)
                ),
                n_probes,
            )

        samples, orthogonal = (
            normalise_rows(rng.standard_normal((_TRIAL_PAIRS, padded_dim)))
            for _ in range(2)
        )
        orthogonal = normalise_rows(
            orthogonal - samples * (orthogonal * samples).sum(axis=1, keepdims=True)
        )
        neighbours = threshold * samples + math.sqrt(1 - threshold**2) * orthogonal
        trial_hasher = build_hasher(1)
        a = trial_hasher.buckets(samples)[:, 0]
        b = trial_hasher.buckets(neighbours)[:, 0]
        n_missed = np.count_nonzero(
            ~(probes_contain_bucket(a, b[:, 0]) | probes_contain_bucket(b, a[:, 0]))
        )
        return build_hasher(
            math.ceil(math.log(miss_rate, (n_missed + 1) / (_TRIAL_PAIRS + 2)))
        )

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return bucket keys indexed by (vector, table, probe). Probe 0 is the vector's primary bucket."""
        n_tables, _, _, padded_dim = self.signs.shape
        keys = np.empty((len(vectors), n_tables, self.n_probes), np.uint64)
        chunk_size = max(_VALUES_PER_CHUNK // padded_dim, 1)
        for start in range(0, len(vectors), chunk_size):
            chunk = normalise_rows(vectors[start : start + chunk_size])
            columns = np.zeros((padded_dim, len(chunk)), np.float32)
            columns[: chunk.shape[1]] = chunk.T
            for table_index in range(n_tables):
                keys[start : start + chunk_size, table_index] = self._probe(
                    table_index, columns
                )
        return keys.view(np.int64)

    def _probe(self, table_index: int, columns: np.ndarray) -> np.ndarray:
        """Compute one table's probe keys. A key sums one term per hash, so each extra probe replaces only one term."""
        primary_keys = np.zeros(columns.shape[1], np.uint64)
        key_deltas = []
        gaps = []
        for hash_index, signs in enumerate(self.signs[table_index]):
            vertices, magnitudes = _nearest_vertices(
                rotate(columns, signs).T.copy(), self.n_probes
            )
            terms = mix64(vertices + np.uint64(table_index << 40 | hash_index << 32))
            primary_keys += terms[:, 0]
            key_deltas.append(terms[:, 1:] - terms[:, :1])
            gaps.append(magnitudes[:, :1] - magnitudes[:, 1:])
        closest = np.argsort(np.hstack(gaps), axis=1, kind="stable")[
            :, : self.n_probes - 1
        ]
        return np.column_stack(
            [
                primary_keys,
                primary_keys[:, None]
                + np.take_along_axis(np.hstack(key_deltas), closest, axis=1),
            ]
        )


def probes_contain_bucket(probes: np.ndarray, buckets: np.ndarray) -> np.ndarray:
    """Check whether each row of ``probes`` contains the corresponding bucket."""
    return (probes == buckets[:, None]).any(axis=1)


def rotate(columns: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Flip signs and apply the fast Hadamard transform, once for each row of signs."""
    padded_dim = len(columns)
    for flips in signs:
        columns = columns * (flips[:, None] / np.float32(math.sqrt(padded_dim)))
        for level in range(padded_dim.bit_length() - 1):
            upper, lower = columns.reshape(1 << level, 2, -1).swapaxes(0, 1)
            difference = upper - lower
            upper += lower
            lower[...] = difference
    return columns


def _nearest_vertices(rotated: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's ``k`` nearest signed axes and its magnitudes along them, nearest first."""
    rows = np.arange(len(rotated))
    magnitudes = np.abs(rotated)
    vertices = np.empty((len(rows), k), np.uint64)
    top_magnitudes = np.empty((len(rows), k))
    for rank in range(k):
        axes = magnitudes.argmax(axis=1)
        vertices[:, rank], top_magnitudes[:, rank] = (
            2 * axes + (rotated[rows, axes] < 0),
            magnitudes[rows, axes],
        )
        magnitudes[rows, axes] = -1
    return vertices, top_magnitudes
