"""Hashed byte n-gram features and linear support vector machine (SVM) training."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

_HASH_BITS = 14
DIMENSIONS = 1 << _HASH_BITS

# Masks for a window's first one to four bytes, and an odd multiplier to hash them into buckets.
_NGRAM_MASKS = np.array([[0xFF], [0xFFFF], [0xFFFFFF], [0xFFFFFFFF]], np.uint32)
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_WINDOW_BATCH_SIZE = 1 << 16
# Map ASCII digits and punctuation to spaces, since they carry little language signal.
_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)

_MAX_EPOCHS = 30
_TOLERANCE = 0.1


class Features(NamedTuple):
    """A sparse feature vector that is either L2-normalised or empty."""

    slots: np.ndarray
    values: np.ndarray

    def pack(self) -> bytes:
        """Serialise the vector using four bytes per entry."""
        return self.slots.astype("<u2").tobytes() + self.values.astype("<f2").tobytes()

    @classmethod
    def unpack(cls, packed: bytes) -> "Features":
        """Deserialise a vector produced by `pack`."""
        indices, values = np.frombuffer(packed, "<u2").reshape(2, -1)
        return cls(indices.astype(np.intp), values.view("<f2").astype(np.float32))


def extract_ngram_features(text: str) -> Features:
    """Return the square roots of the relative n-gram frequencies in the full lowercased text."""
    words = text.lower().encode().translate(_LETTERS_ONLY).split()
    padded_text = b" %s   " % b" ".join(words)
    windows = np.ndarray(len(padded_text) - 3, "<u4", padded_text, strides=(1,))
    counts = np.zeros(DIMENSIONS, np.intp)
    for start in range(0, len(windows), _WINDOW_BATCH_SIZE):
        batch = windows[start : start + _WINDOW_BATCH_SIZE].copy()
        buckets = (batch & _NGRAM_MASKS) * _HASH_MULTIPLIER >> (32 - _HASH_BITS)
        counts += np.bincount(buckets.ravel(), minlength=DIMENSIONS)
    indices = np.flatnonzero(counts > 0)
    nonzero_counts = counts[indices].astype(np.float32)
    return Features(indices, np.sqrt(nonzero_counts / max(nonzero_counts.sum(), 1)))


def train_svm(
    examples: Sequence[Features], labels: np.ndarray, cost: float = 1.0
) -> np.ndarray:
    """Train a linear SVM with hinge loss on labels of 1 and -1, and return its weights.

    Uses dual coordinate descent (Hsieh et al., 2008) with balanced class weights. There is no bias
    term, so out-of-distribution texts fall near the decision boundary.
    """
    n_positive = np.count_nonzero(labels > 0)
    class_counts = np.where(labels > 0, n_positive, len(labels) - n_positive)
    upper_bounds = (cost * len(labels) / (2 * class_counts)).tolist()
    signs = labels.tolist()
    weights = np.zeros(DIMENSIONS, np.float32)
    duals = [0.0] * len(labels)
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_delta = 0.0
        for i in rng.permutation(len(labels)).tolist():
            indices, values = examples[i]
            neg_gradient = 1 - signs[i] * float(weights[indices] @ values)
            delta = min(max(duals[i] + neg_gradient, 0.0), upper_bounds[i]) - duals[i]
            if delta:
                duals[i] += delta
                weights[indices] += delta * signs[i] * values
                max_delta = max(max_delta, abs(delta))
        if max_delta < _TOLERANCE:
            break
    return weights
