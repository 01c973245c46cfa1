"""Rolling sums and squared deviations for long windows, computed by merging sub-window aggregates.

Spark re-aggregates a sliding frame for every row, so its cost grows with the window size. Here a week is merged from
seven days, four weeks from four single weeks, and so on, so any window needs only a few terms. Deviations are merged
around the combined mean (Chan, Golub and LeVeque, 1979), which is numerically stable for large, low-variance values.

The same arithmetic runs on Spark columns and NumPy arrays. Training features and features recomputed during a recursive
forecast are therefore bit-identical, which is required for tree splits to treat them consistently.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column

_BLOCK_SIZE = 7


class Moments(NamedTuple):
    """A window's count, sum and sum of squared deviations from the mean."""

    size: int
    total: Column | np.ndarray
    squares: Column | np.ndarray | float = 0.0


def split_window(size: int) -> list[tuple[int, int]]:
    """Split a window into (offset, size) sub-windows, most recent first."""
    block_size = 1
    while size >= 2 * _BLOCK_SIZE * block_size:
        block_size *= _BLOCK_SIZE
    remainder = size % block_size
    blocks = [(offset, block_size) for offset in range(remainder, size, block_size)]
    return [(0, remainder), *blocks] if remainder else blocks


def merge_moments(parts: Sequence[Moments]) -> Moments:
    """Merge the moments of adjacent windows."""
    size = sum(part.size for part in parts)
    total = reduce(add, (part.total for part in parts))
    squared_deviations = [part.squares for part in parts if part.size > 1]
    for part in parts:
        scaled_delta = part.total * (size / part.size) - total
        squared_deviations.append(scaled_delta * scaled_delta * (part.size / size**2))
    return Moments(size, total, reduce(add, squared_deviations))
