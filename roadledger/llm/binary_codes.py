"""Binary quantization of unit vectors for unbiased inner product estimation (Gao and Long, "RaBitQ", 2024).

A vector's code is its sign bits after a random rotation. The correction factor is the inner product of the
vector with the unit vector that the code represents. Dividing by it makes the estimate unbiased, with a known
error bound. The other vector in a pair is represented by a sketch, scalar-quantized to four bits per
dimension with stochastic rounding so that it is also unbiased.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from typing import NamedTuple

import numpy as np

MIN_CODE_BITS = 256

_MIDDLE_LEVEL = 7.5


class EncodedVectors(NamedTuple):
    """Storage and shuffle format for vectors: packed code, correction factor, sketch and quantization step."""

    code: np.ndarray
    factor: np.ndarray
    sketch: np.ndarray
    step: np.ndarray

    def take(self, indices: np.ndarray) -> EncodedVectors:
        """Return the vectors at the given indices."""
        return EncodedVectors(*(field[indices] for field in self))


class Quantizer:
    """Quantizes vectors of a fixed dimension using a seeded random rotation and dither."""

    def __init__(self, dimension: int, seed: int) -> None:
        self.n_bits = max(64 * math.ceil(dimension / 64), MIN_CODE_BITS)
        rng = np.random.default_rng(seed)
        basis, upper_triangular = np.linalg.qr(
            rng.standard_normal((self.n_bits, dimension))
        )
        self._rotation = (basis * np.sign(np.diag(upper_triangular))).astype(np.float32)
        self._dither = rng.random(dimension)

    def encode(self, unit_vectors: np.ndarray) -> EncodedVectors:
        """Quantize unit vectors into binary codes and four-bit sketches."""
        rotated = unit_vectors.astype(np.float32) @ self._rotation.T
        factors = np.abs(rotated).sum(axis=1) / math.sqrt(self.n_bits)
        steps = np.abs(unit_vectors).max(axis=1) / _MIDDLE_LEVEL
        levels = np.clip(
            unit_vectors / steps[:, None] + _MIDDLE_LEVEL + self._dither, 0, 15
        ).astype(np.uint8)
        levels = np.pad(levels, ((0, 0), (0, levels.shape[1] % 2)))
        sketches = levels[:, ::2] << 4 | levels[:, 1::2]
        return EncodedVectors(
            np.packbits(rotated > 0, axis=1),
            factors,
            sketches,
            steps.astype(np.float32),
        )

    def from_codes(self, encoded: EncodedVectors) -> np.ndarray:
        """Decode binary codes into vectors whose inner products estimate those of the originals."""
        signs = np.unpackbits(encoded.code, axis=1).astype(np.float32) * 2 - 1
        return (
            signs @ self._rotation / (encoded.factor[:, None] * math.sqrt(self.n_bits))
        )

    def from_sketches(self, encoded: EncodedVectors) -> np.ndarray:
        """Dequantize sketches into approximations of the original vectors."""
        levels = np.stack([encoded.sketch >> 4, encoded.sketch & 15], axis=2).reshape(
            len(encoded.step), -1
        )
        return (
            levels[:, : len(self._dither)] - np.float32(_MIDDLE_LEVEL)
        ) * encoded.step[:, None]

    def error_bounds(
        self, factors: np.ndarray, steps: np.ndarray, cosine: float, deviations: float
    ) -> np.ndarray:
        """Bound how much a code and a sketch can underestimate a true similarity of at least ``cosine``.

        The bound is exceeded with probability below exp(-deviations ** 2 / 2).
        """
        code_variance = (
            np.maximum(1 - factors**2, 0) * (1 - cosine**2) / (self.n_bits - 1)
        )
        return deviations * np.sqrt(code_variance + steps**2 / 4) / factors


def sample_bit_positions(
    n_bits: int, key_bits: int, table_index: int, seed: int
) -> np.ndarray:
    """Sample the bit positions that form a code's bucket key in one LSH table."""
    return np.random.default_rng([seed, table_index + 1]).integers(
        n_bits, size=key_bits
    )


def required_table_count(key_bits: int, cosine: float, miss_rate: float) -> int:
    """Return the number of LSH tables needed to miss a pair at this cosine with probability at most ``miss_rate``.

    Each bit of the pair's codes differs with probability angle / pi (Charikar, 2002).
    """
    flip_prob = math.acos(cosine) / math.pi
    n = MIN_CODE_BITS
    hamming_pmf = np.array(
        [
            math.comb(n, k) * flip_prob**k * (1 - flip_prob) ** (n - k)
            for k in range(n + 1)
        ]
    )
    table_miss_probs = 1 - (1 - np.arange(n + 1) / n) ** key_bits
    return bisect_left(
        range(1 << 31),
        True,
        key=lambda n_tables: hamming_pmf @ table_miss_probs**n_tables <= miss_rate,
    )
