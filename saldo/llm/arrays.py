"""Vectorized NumPy helpers shared by several operators."""

from __future__ import annotations

import numpy as np


def mixed(values: np.ndarray) -> np.ndarray:
    """Hash unsigned values with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def expand_ranges(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand inclusive ``[first, last]`` ranges into flat arrays of row indices and values."""
    counts = np.maximum(last - first + 1, 0)
    row_idx = np.repeat(np.arange(len(counts)), counts)
    return (
        row_idx,
        first[row_idx]
        + np.arange(len(row_idx))
        - (np.cumsum(counts) - counts)[row_idx],
    )
