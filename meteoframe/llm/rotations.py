"""Pseudo-random rotations of vectors by sign flips and fast Hadamard transforms."""

from __future__ import annotations

import numpy as np

#: Vectors are padded with zeros to a power of two of at least this many dimensions.
MIN_DIMENSIONS = 64
FLIPS = 3


def rotated(vectors: np.ndarray, seed: int) -> np.ndarray:
    """The rows of ``vectors``, padded and rotated; lengths and inner products stay as they are.

    Three rounds of random signs and a Hadamard transform act like a random rotation, in n log n steps.
    """
    rows, given = vectors.shape
    size = max(MIN_DIMENSIONS, 1 << (given - 1).bit_length())
    signs = np.random.default_rng([seed, size]).integers(0, 2, (FLIPS, size)) * 2.0 - 1
    turned = np.zeros((rows, size))
    turned[:, :given] = vectors
    for flip in signs:
        turned *= flip
        half = 1
        while half < size:
            pairs = turned.reshape(rows, -1, 2, half)
            turned = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(rows, size)
            half *= 2
        turned /= np.sqrt(size)
    return turned
