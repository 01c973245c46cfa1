"""NumPy helpers for ragged arrays: the many short lists of an Arrow batch, stored as flat values plus offsets."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa


def counts_to_offsets(counts: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), dtype=bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. On hashes this is several times faster than ``np.unique``."""
    sorted_values = np.sort(values)
    return sorted_values[is_run_start(sorted_values)]


def find_sorted_indices(sorted_values: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in an ascending array, or -1 if it is not found."""
    if not len(sorted_values):
        return np.full(len(values), -1)
    indices = np.minimum(np.searchsorted(sorted_values, values), len(sorted_values) - 1)
    return np.where(sorted_values[indices] == values, indices, -1)


def find_true_runs(mask: np.ndarray) -> np.ndarray:
    """Return one (start, exclusive end) row for each run of true values."""
    return np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2)


def chunk_by_size(
    sizes: Sequence[int] | np.ndarray, target_size: int
) -> Iterator[slice]:
    """Split items into consecutive slices, each exceeding ``target_size`` by at most the size of its last item."""
    starts = np.flatnonzero(
        is_run_start(counts_to_offsets(sizes)[:-1] // target_size)
    ).tolist() or [0]
    return map(slice, starts, [*starts[1:], len(sizes)])


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def from_list_array(
    list_array: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of an Arrow list array. Null lists are treated as empty."""
    if isinstance(list_array, pa.ChunkedArray):
        list_array = list_array.combine_chunks()
    return list_array.flatten().to_numpy(), counts_to_offsets(
        list_array.value_lengths().fill_null(0).to_numpy()
    )
