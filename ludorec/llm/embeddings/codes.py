"""4-bit scalar quantization of unit vectors, for pruning candidate pairs without false negatives.

A code's first byte is an upper bound on the distance between the vector and its quantized form. By
the triangle inequality, the distance between two vectors is at least the distance between their
quantized forms minus both error bounds.
"""

import numpy as np

from ludorec.llm.embeddings.multi_index import l2_normalize

# Components are quantized to signed integers of at most this magnitude.
MAX_QUANTIZATION_LEVEL = 7
ERROR_STEP = 1 / 128


def encode(unit_vectors: np.ndarray) -> np.ndarray:
    """Encode each unit vector as a row of bytes: its error bound, then two components per byte."""
    padded = np.pad(unit_vectors, ((0, 0), (0, unit_vectors.shape[1] % 2)))
    levels = np.rint(
        MAX_QUANTIZATION_LEVEL * padded / np.abs(padded).max(axis=1, keepdims=True)
    )
    errors = np.linalg.norm(l2_normalize(levels) - padded, axis=1) // ERROR_STEP + 1
    nibbles = (levels + MAX_QUANTIZATION_LEVEL).astype(np.uint8)
    return np.column_stack(
        [errors.astype(np.uint8), nibbles[:, ::2] << 4 | nibbles[:, 1::2]]
    )


def may_reach_threshold(
    left: np.ndarray, right: np.ndarray, threshold: float
) -> np.ndarray:
    """Return a mask of the code pairs whose exact cosine similarity could reach the threshold."""
    max_distance = (
        np.sqrt(2 - 2 * threshold) + ERROR_STEP * left[:, :1] + ERROR_STEP * right[:, 0]
    )
    return (
        _decode_vectors(left) @ _decode_vectors(right).T
        >= 1 - np.square(max_distance) / 2
    )


def _decode_vectors(codes: np.ndarray) -> np.ndarray:
    """Dequantize codes. Even-indexed components come first, which preserves cosine similarity."""
    nibbles = np.hstack([codes[:, 1:] >> 4, codes[:, 1:] & 15])
    return l2_normalize(nibbles.astype(float) - MAX_QUANTIZATION_LEVEL)
