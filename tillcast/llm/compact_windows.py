"""Compact windows (Peng, Wang and Deng, 2023): a compressed representation of the min-hashes of a text's passages.

In the Cartesian tree of a text's token hashes, the root is the smallest hash and its children are the trees of the
subarrays to its left and right. Every passage that lies within a node's span and includes the node has that token as
its min-hash, so one entry represents them all. Spans shorter than a passage are pruned, leaving about ``2 / length``
entries per token.
"""

from collections.abc import Sequence
from typing import NamedTuple, Self

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillcast.llm.arrays import is_run_start, owners, concat_ranges
from tillcast.llm.words import mix64

# Multiplying positions by this odd number is an invertible permutation, which keeps the tree shallow when tokens tie.
_PERMUTATION_MULTIPLIER = np.uint32(0x9E3779B1)
_INVERSE_MULTIPLIER = np.uint32(pow(int(_PERMUTATION_MULTIPLIER), -1, 2**32))


class Passages(NamedTuple):
    """Parallel arrays of each passage's text index, start offset in the flattened token array, and hash."""

    text: np.ndarray
    start: np.ndarray
    fingerprint: np.ndarray


class Windows(NamedTuple):
    """Parallel arrays of windows. All passages starting from ``first`` to ``last`` have ``token`` as their min-hash.

    ``signature`` identifies the combination of token and hash function.
    """

    signature: np.ndarray
    token: np.ndarray
    first: np.ndarray
    last: np.ndarray

    @classmethod
    def joined(cls, parts: Sequence[Self]) -> Self:
        """Concatenate multiple sets of windows."""
        return cls(*map(np.concatenate, zip(*parts, strict=True)))

    def where(self, mask: np.ndarray) -> Self:
        """Return the windows selected by ``mask``."""
        return self._make(values[mask] for values in self)

    def reduced(self, ufunc: np.ufunc, values_by_start: np.ndarray) -> np.ndarray:
        """Reduce the values over each window's range of start positions with ``ufunc``."""
        return ufunc.reduceat(values_by_start, _interleave(self.first, self.last + 1))[
            ::2
        ]

    def centres(self, tokens: np.ndarray, length: int) -> np.ndarray:
        """Return the position of the first occurrence of the min-hash token in each window."""
        if not len(self.first):
            return self.first
        return self.first + (
            sliding_window_view(tokens, length)[self.first] == self.token[:, None]
        ).argmax(axis=1)


def build_compact_windows(
    tokens: np.ndarray, offsets: np.ndarray, length: int, hashes: int
) -> Windows:
    """Build the windows for all passages of ``length`` tokens in each text, ordered by hash function, then position."""
    tie_breakers = np.arange(len(tokens) + 1, dtype=np.uint32) * _PERMUTATION_MULTIPLIER
    padded_tokens = np.append(tokens, np.uint64(0))
    windows = []
    for multiplier in mix64(np.arange(1, hashes + 1, dtype=np.uint64)) | np.uint64(1):
        keys = (padded_tokens * multiplier) & np.uint64(
            0xFFFFFFFF00000000
        ) | tie_breakers
        left, centre, right = _build_cartesian_tree(keys, offsets, length)
        first = np.maximum(left, centre - length + 1)
        last = np.minimum(centre, right - length)
        # Merge adjacent windows with the same token, which occur in repetitive text.
        is_start = is_run_start(tokens[centre]) | (first != np.roll(last, 1) + 1)
        token = tokens[centre[is_start]]
        windows.append(
            Windows(
                mix64(token + multiplier),
                token,
                first[is_start],
                last[np.roll(is_start, -1)],
            )
        )
    return Windows.joined(windows)


def fingerprint_passages(
    tokens: np.ndarray, offsets: np.ndarray, length: int
) -> Passages:
    """Fingerprint all passages of ``length`` tokens per text. Equal fingerprints mean the same tokens, in any order."""
    counts = np.maximum(np.diff(offsets) - length + 1, 0)
    starts = concat_ranges(offsets[:-1], counts)
    prefix_sums = np.cumsum(np.append(np.uint64(0), tokens))
    return Passages(
        owners(offsets)[starts],
        starts,
        mix64(prefix_sums[starts + length] - prefix_sums[starts]),
    )


def _build_cartesian_tree(
    keys: np.ndarray, offsets: np.ndarray, length: int
) -> np.ndarray:
    """Build the tree level by level and return the start, root and end of each subtree of at least ``length`` keys."""
    left = offsets[:-1]
    right = offsets[1:]
    nodes = [np.empty((3, 0), np.int64)]
    while (has_min_length := right - left >= length).any():
        left = left[has_min_length]
        right = right[has_min_length]
        min_keys = np.minimum.reduceat(keys, _interleave(left, right))[::2]
        centre = (min_keys.astype(np.uint32) * _INVERSE_MULTIPLIER).astype(np.int64)
        nodes.append(np.stack([left, centre, right]))
        left = _interleave(left, centre + 1)
        right = _interleave(centre, right)
    tree = np.hstack(nodes)
    return tree[:, np.argsort(tree[1])]


def _interleave(even: np.ndarray, odd: np.ndarray) -> np.ndarray:
    return np.column_stack([even, odd]).ravel()
