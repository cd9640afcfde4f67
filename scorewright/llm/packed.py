"""Arrays on their way between tasks, as small as a quick compression makes them."""

from __future__ import annotations

import pickle

import numpy as np
import zstandard


def packed(*values, level: int = 1) -> bytes:
    return zstandard.ZstdCompressor(level=level).compress(pickle.dumps(values, protocol=5))


def unpacked(blob: bytes) -> tuple:
    return pickle.loads(zstandard.ZstdDecompressor().decompress(blob))


def byte_columns(numbers: np.ndarray) -> np.ndarray:
    """The first bytes of all numbers, then the second ones, and so on: high bytes hardly differ."""
    return numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.copy()


def from_byte_columns(columns: np.ndarray, kind: type) -> np.ndarray:
    return columns.T.copy().view(kind).ravel()
