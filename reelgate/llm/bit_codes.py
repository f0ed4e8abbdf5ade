"""Binary quantisation of randomly rotated vectors, with error bounds (RaBitQ, after Gao and Long, 2024).

Each vector is centred and rotated, and only the sign bits are stored. The signs and a scale factor give an
unbiased estimate of its inner product with any query, and a second scalar bounds that estimate's deviation.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_QUERY_BATCH_SIZE = 128
# Allowance for floating-point error, relative to the query and vector norms.
_TOLERANCE = 1e-5


class BinaryCodes(NamedTuple):
    """One row per vector: its bit-packed ``signs``, their ``scale``, and the ``deviation`` for a unit-norm query."""

    signs: np.ndarray
    scale: np.ndarray
    deviation: np.ndarray


@dataclass(frozen=True)
class Quantiser:
    """A RaBitQ quantiser. ``rotation`` has shape (dimensions, bits) and orthonormal rows."""

    centre: np.ndarray
    rotation: np.ndarray

    @classmethod
    def around(cls, centre: np.ndarray, bits: int, seed: int) -> "Quantiser":
        """Build a quantiser with at least one bit per dimension. Extra bits act as zero padding and tighten bounds."""
        bits = -(-max(bits, len(centre)) // 8) * 8
        basis, _ = np.linalg.qr(
            np.random.default_rng(seed).standard_normal((bits, len(centre)))
        )
        return cls(centre, basis.T)

    def encode(self, vectors: np.ndarray) -> BinaryCodes:
        bits = self.rotation.shape[1]
        unit_vectors, norms = _normalise(vectors - self.centre)
        rotated = unit_vectors @ self.rotation
        cosine = np.where(norms > 0, np.abs(rotated).sum(axis=1) / np.sqrt(bits), 1)
        deviation = norms * np.sqrt(np.maximum(1 / cosine**2 - 1, 0) / (bits - 1))
        return BinaryCodes(
            np.packbits(rotated > 0, axis=1),
            norms / (cosine * np.sqrt(bits)),
            deviation,
        )

    def estimates(
        self, codes: BinaryCodes, queries: np.ndarray, confidence: float
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """For each query, yield its estimated inner products with all encoded vectors and their error bounds."""
        signs = np.unpackbits(codes.signs, axis=1).astype(np.float32).T * 2 - 1
        rounding_error = _TOLERANCE * (
            codes.scale * np.sqrt(len(signs)) + np.linalg.norm(self.centre)
        )
        margin = confidence * codes.deviation + rounding_error
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch = queries[start : start + _QUERY_BATCH_SIZE]
            unit_vectors, norms = _normalise(batch)
            sign_products = (unit_vectors @ self.rotation).astype(np.float32) @ signs
            for row, norm, centre_product in zip(
                sign_products, norms, batch @ self.centre
            ):
                yield row * codes.scale * norm + centre_product, margin * norm


def _normalise(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    norms = np.linalg.norm(vectors, axis=1)
    return vectors / np.where(norms > 0, norms, 1)[:, None], norms
