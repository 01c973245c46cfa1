"""Blocks of binned training rows, and distributed histogram aggregation over them."""

import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maps node id to (feature, last bin that goes left). The root is node 1, and the children of n are 2n and 2n + 1.
Splits = Mapping[int, tuple[int, int]]
# A sparse histogram: (source partition id, bitmask of non-zero cells, non-zero cell values).
_PartialHistogram = tuple[int, np.ndarray, np.ndarray]

_ROWS_PER_BLOCK = 60_000
_MOST_COLLECTED_PARTITIONS = 128
_SCREEN, _CHECK, _SQUARES = range(3)


class Block(NamedTuple):
    """A block of rows with ``width`` features: immutable training data (bytes or a file path) and running scores."""

    fixed: bytes | Path
    width: int
    bin_type: np.dtype
    scores: np.ndarray

    def columns(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the labels, the bin indices by feature and row, and a sampling mask with one bit per tree and row."""
        data = np.frombuffer(
            (
                np.memmap(self.fixed, mode="r")
                if isinstance(self.fixed, Path)
                else self.fixed
            ),
            np.uint8,
        )
        num_rows = len(self.scores)
        bins_offset = self.scores.nbytes
        labels, bins, sample_mask = np.split(
            data,
            [bins_offset, bins_offset + num_rows * self.width * self.bin_type.itemsize],
        )
        return (
            labels.view(np.float64),
            bins.view(self.bin_type).reshape(-1, num_rows),
            sample_mask.reshape(-1, num_rows),
        )


def build_binned_blocks(
    examples_df: DataFrame, thresholds: Sequence[np.ndarray], folder: Path | None
) -> RDD:
    """Bin rows of ``values``, ``sampled`` and ``label`` into blocks keyed by source partition, preserving row order.

    Spark copies a cached block into Python on every pass, which takes longer than aggregating it. Given a ``folder``
    that all tasks can access, blocks hold only the scores, and the rest is memory-mapped from files in that folder.
    Rows with a non-finite feature get a NaN label.
    """
    num_features = len(thresholds)
    bin_type = np.min_scalar_type(max(map(len, thresholds)))

    def bin_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        values = batch["values"].flatten().to_numpy().reshape(-1, num_features)
        bins = np.array(
            [
                edges.searchsorted(column)
                for edges, column in zip(thresholds, values.T, strict=True)
            ],
            bin_type,
        )
        sample_mask = (
            batch["sampled"]
            .flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(len(batch), -1)
        )
        labels = np.where(
            np.isfinite(values).all(axis=1), batch["label"].to_numpy(), np.nan
        )
        return labels, bins, np.packbits(sample_mask, axis=1, bitorder="little").T

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for origin, partition_batches in groupby(
            filter(len, batches), lambda batch: batch["origin"][0].as_py()
        ):
            for block_batches in _rebatch_into_blocks(
                map(bin_batch, partition_batches)
            ):
                arrays = [
                    np.concatenate(chunks, axis=-1)
                    for chunks in zip(*block_batches, strict=True)
                ]
                payload = b"".join(array.tobytes() for array in arrays)
                yield pa.RecordBatch.from_pydict(
                    {"origin": [origin], "rows": [len(arrays[0])], "fixed": [payload]}
                )

    def unpack_block(packed: tuple[int, int, bytes]) -> tuple[int, Block]:
        origin, num_rows, payload = packed
        if folder:
            # Use a unique name so a retried task cannot overwrite a file that another task is reading.
            path = folder / uuid.uuid4().hex
            path.write_bytes(payload)
            payload = path
        return origin, Block(payload, num_features, bin_type, np.zeros(num_rows))

    tagged_df = examples_df.withColumn("origin", F.spark_partition_id())
    return tagged_df.mapInArrow(
        pack_blocks, "origin long, rows long, fixed binary"
    ).rdd.map(unpack_block)


def after_tree(splits: Splits, leaves: Mapping[int, float], block: Block) -> Block:
    """Add a tree's leaf values to the scores of all rows, sampled or not."""
    (_, bins, _), depth = block.columns(), _level(max(leaves))
    leaf_values = np.zeros(2 << depth)
    node_ids = np.ones(len(block.scores), np.min_scalar_type((2 << depth) - 1))
    for leaf, value in leaves.items():
        leaf_values[leaf << (depth - _level(leaf))] = value
    return block._replace(
        scores=block.scores
        + leaf_values.take(_route_rows(node_ids, bins, splits, range(depth)))
    )


def add_up(
    blocks: RDD,
    origins: int,
    shape: tuple[int, int],
    tree: int,
    splits: Splits,
    checked: Mapping[int, Sequence[int]],
    screened: Sequence[int],
) -> tuple[dict[int, np.ndarray], dict[int, np.ndarray], float]:
    """Aggregate the targets of a tree's sampled rows by feature and bin, in one Spark job.

    Returns screening histograms for the ``screened`` nodes over all features, exact histograms for the ``checked``
    nodes over the listed features, and, if the root is screened, the sum of all squared targets. The checked nodes
    share one level, and the screened nodes a deeper one. Cells are complex so that one addition updates two sums: the
    real part is the target sum, and the imaginary part is the row count (screening) or sum of squares (exact). Exact
    histograms are summed in order of row, then of the ``origins`` partitions, so rounding is identical on any cluster.
    """
    partials_rdd = blocks.mapPartitions(
        partial(_compute_partial_histograms, shape, tree, splits, checked, screened)
    )
    if origins > _MOST_COLLECTED_PARTITIONS:
        merged = (
            partials_rdd.groupByKey(len(checked) + len(screened))
            .mapValues(_merge_histograms)
            .collectAsMap()
        )
    else:
        partials_by_key = defaultdict(list)
        for key, histogram in partials_rdd.collect():
            partials_by_key[key].append(histogram)
        merged = {
            key: _merge_histograms(partials)
            for key, partials in partials_by_key.items()
        }
    screening_histograms = {
        node: merged[_SCREEN, node][:, : shape[1]] for node in screened
    }
    exact_histograms = {node: merged[_CHECK, node][:, : shape[1]] for node in checked}
    return screening_histograms, exact_histograms, merged[_SQUARES, 1][0, 0].real


def _compute_partial_histograms(
    shape: tuple[int, int],
    tree: int,
    splits: Splits,
    checked: Mapping[int, Sequence[int]],
    screened: Sequence[int],
    blocks: Iterable[tuple[int, Block]],
) -> Iterator[tuple[tuple[int, int], _PartialHistogram]]:
    (num_features, num_bins), checked_level = shape, _level(max(checked, default=1))
    screening_histograms, sum_squares, origin = (
        np.zeros((num_features, len(screened), num_bins), complex),
        np.zeros((1, 1)),
        0,
    )
    for origin, partition_blocks in groupby(blocks, itemgetter(0)):
        exact_histograms = {
            node: np.zeros((len(features), num_bins), complex)
            for node, features in checked.items()
        }
        for _, block in partition_blocks:
            labels, bins, sample_mask = block.columns()
            # The first tree fits the labels; later trees fit the negative gradient of the squared error.
            targets = 2 * (labels - block.scores) if tree else labels
            # Sampled rows start at the root (node 1); unsampled rows stay at node 0.
            node_ids = ((sample_mask[tree // 8] & (1 << tree % 8)) > 0).astype(
                np.min_scalar_type(max([*checked, *screened]))
            )
            node_ids = _route_rows(node_ids, bins, splits, range(checked_level))
            if checked:
                _accumulate_exact_histograms(
                    exact_histograms, checked, node_ids, bins, targets
                )
            if 1 in screened:
                sum_squares += np.square(targets).sum()
                _accumulate_root_histogram(
                    screening_histograms[:, 0], node_ids, bins, targets
                )
            elif screened:
                node_ids = _route_rows(
                    node_ids, bins, splits, range(checked_level, _level(screened[0]))
                )
                _accumulate_screening_histograms(
                    screening_histograms, screened, node_ids, bins, targets
                )
        yield from (
            ((_CHECK, node), _to_sparse_histogram(origin, cells))
            for node, cells in exact_histograms.items()
        )
    yield from (
        ((_SCREEN, node), _to_sparse_histogram(origin, screening_histograms[:, index]))
        for index, node in enumerate(screened)
    )
    yield (_SQUARES, 1), _to_sparse_histogram(origin, sum_squares)


def _accumulate_exact_histograms(
    histograms: Mapping[int, np.ndarray],
    checked: Mapping[int, Sequence[int]],
    node_ids: np.ndarray,
    bins: np.ndarray,
    targets: np.ndarray,
) -> None:
    """Update the ``checked`` nodes' histograms. One stable sort groups rows by node while preserving row order."""
    order = node_ids.argsort(kind="stable")
    nodes = np.array(list(checked), node_ids.dtype)
    starts, ends = (
        node_ids.searchsorted(nodes, side, order).tolist() for side in ("left", "right")
    )
    sorted_targets = targets.take(order)
    row_stats = _pack_complex(sorted_targets, sorted_targets * sorted_targets)
    for (node, features), node_slice in zip(
        checked.items(), map(slice, starts, ends), strict=True
    ):
        if node_slice.start < node_slice.stop:
            for cells, feature in zip(histograms[node], features, strict=True):
                np.add.at(
                    cells, bins[feature].take(order[node_slice]), row_stats[node_slice]
                )


def _accumulate_root_histogram(
    histogram: np.ndarray, node_ids: np.ndarray, bins: np.ndarray, targets: np.ndarray
) -> None:
    """Update the root histogram. Adding zeros for unsampled rows is cheaper than filtering them out."""
    row_stats = _pack_complex(targets * node_ids, node_ids)
    for cells, feature_bins in zip(histogram, bins, strict=True):
        np.add.at(cells, feature_bins, row_stats)


def _accumulate_screening_histograms(
    histograms: np.ndarray,
    screened: Sequence[int],
    node_ids: np.ndarray,
    bins: np.ndarray,
    targets: np.ndarray,
) -> None:
    node_offsets = np.full(2 << _level(screened[0]), -1)
    node_offsets[list(screened)] = np.arange(len(screened)) * histograms.shape[2]
    row_indices = np.flatnonzero((node_offsets >= 0).take(node_ids))
    offsets = node_offsets.take(node_ids.take(row_indices))
    row_stats = _pack_complex(targets.take(row_indices), 1.0)
    for cells, feature_bins in zip(
        histograms.reshape(len(bins), -1), bins, strict=True
    ):
        np.add.at(cells, offsets + feature_bins.take(row_indices), row_stats)


def _pack_complex(real: np.ndarray, imaginary: np.ndarray | float) -> np.ndarray:
    packed = np.empty(len(real), complex)
    packed.real, packed.imag = real, imaginary
    return packed


def _to_sparse_histogram(origin: int, cells: np.ndarray) -> _PartialHistogram:
    """Encode a histogram without its empty cells to reduce data transfer. Deeper nodes have sparser histograms."""
    is_nonzero = cells != 0
    return origin, np.packbits(is_nonzero, axis=1), cells[is_nonzero]


def _merge_histograms(parts: Iterable[_PartialHistogram]) -> np.ndarray:
    """Sum partial histograms in partition order. Each feature's bins are padded to a multiple of eight."""
    _, bitmasks, nonzero_cells = zip(*sorted(parts, key=itemgetter(0)), strict=True)
    total = np.zeros(8 * bitmasks[0].size, complex)
    for bitmask, cells in zip(bitmasks, nonzero_cells, strict=True):
        np.add.at(total, np.flatnonzero(np.unpackbits(bitmask).view(bool)), cells)
    return total.reshape(len(bitmasks[0]), -1)


def _level(node: int) -> int:
    return node.bit_length() - 1


def _route_rows(
    node_ids: np.ndarray, bins: np.ndarray, splits: Splits, levels: range
) -> np.ndarray:
    """Route rows from their current ``node_ids`` down through ``levels``. Rows at a node with no split go left."""
    for level in levels:
        goes_right = np.zeros(len(node_ids), bool)
        for node, (feature, last_bin) in splits.items():
            if node >> level == 1:
                goes_right |= (node_ids == node) & (bins[feature] > last_bin)
        node_ids = node_ids + node_ids + goes_right.view(np.uint8)
    return node_ids


def _rebatch_into_blocks(
    batches: Iterable[tuple[np.ndarray, ...]],
) -> Iterator[list[tuple[np.ndarray, ...]]]:
    pending, num_rows = [], 0
    for batch in batches:
        pending.append(batch)
        num_rows += len(batch[0])
        if num_rows >= _ROWS_PER_BLOCK:
            yield pending
            pending, num_rows = [], 0
    if pending:
        yield pending
