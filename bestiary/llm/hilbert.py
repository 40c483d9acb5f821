"""Randomly projected and shifted Hilbert curves for locality-preserving ordering of vectors."""

from dataclasses import dataclass

import numpy as np

_KEY_BITS = 63


@dataclass(frozen=True)
class Curve:
    """A Hilbert curve over vectors that are projected onto a few axes and scaled into a shifted hypercube."""

    axes: np.ndarray
    centre: np.ndarray
    spread: np.ndarray
    shift: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_axes: int, rng: np.random.Generator) -> "Curve":
        """Fit the axes from random linear combinations of the centred sample, favouring high-variance directions."""
        directions = (sample - sample.mean(axis=0)).T @ rng.standard_normal(
            (len(sample), min(n_axes, sample.shape[1]))
        )
        axes = np.linalg.qr(directions)[0]
        projected = sample @ axes
        std = projected.std(axis=0)
        return cls(
            axes,
            projected.mean(axis=0),
            np.where(std > 1e-9, std, 1),
            rng.random(len(std)),
        )

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's Hilbert index on this curve."""
        bits = min(_KEY_BITS // len(self.shift), 31)
        scaled = (1 + np.tanh((vectors @ self.axes - self.centre) / self.spread)) / 2
        return hilbert_keys(
            ((scaled + self.shift) * 2 ** (bits - 1)).astype(np.int64), bits
        )


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of ``bits``-bit coordinates (Skilling, "Programming the Hilbert curve", 2004)."""
    axes = points.T.copy()
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = (axis >> level & 1).astype(bool)
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axis ^= swap_mask
            axes[0] ^= np.where(is_bit_set, low_mask, swap_mask)

    gray = np.zeros(len(points), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            gray = gray << 1 | axis >> level & 1
    for step in (1, 2, 4, 8, 16, 32):
        gray ^= gray >> step
    return gray
