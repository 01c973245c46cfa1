"""Train the same trees as ``GBTRegressor`` on large tables, using histogram subtraction to reduce per-row work.

MLlib aggregates every feature of every sampled row at every level. Here only the smaller child of a split is aggregated
over all features, and its sibling's histogram is derived by subtraction from the parent's. Derived histograms round
differently, so they are used only for screening: the few features close to a node's best gain are re-aggregated over
all its rows, and those exact sums determine the split. This verification shares the next level's pass. It is needed
because tied splits are common in small nodes, rounding breaks the ties, and every later tree depends on the result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import partial
from itertools import islice
from typing import TYPE_CHECKING

import numpy as np
import pandas as pd
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

from tillcast.errors import InputError
from tillcast.models.binned_blocks import add_up, after_tree, build_binned_blocks
from tillcast.models.tree_samples import column_samples, row_samples, split_thresholds
from tillcast.models.trees import MAX_NODES, NODE_COLUMNS
from tillcast.runtime import checkpoint, mounted_scratch

if TYPE_CHECKING:
    from tillcast.models.boosting import BoostingSettings

_PARTITIONS_PER_TASK = 32
# Recomputing a lost block replays every tree's update since the last checkpoint.
_TREES_PER_CHECKPOINT = 25
# Gains within this tolerance, relative to the sum of squared targets, may differ only by rounding error.
_SCREEN_MARGIN = 1e-9
_MAX_PREFETCHED_NODES = 255


@dataclass(frozen=True)
class _Tree:
    """A tree's splits, their gains (reduction in squared error), and each node's count, sum and sum of squares."""

    splits: dict[int, tuple[int, int]] = field(default_factory=dict)
    gains: dict[int, float] = field(default_factory=dict)
    sums: dict[int, np.ndarray] = field(default_factory=dict)


def fit_by_histograms(
    rows: DataFrame, count: int, features: Sequence[str], settings: BoostingSettings
) -> pd.DataFrame:
    """Fit trees on ``count`` rows of ``values`` and ``label`` as currently partitioned, and return the node table."""
    spark = rows.sparkSession
    train_df = checkpoint(rows.select("values", "label"))
    thresholds = split_thresholds(
        train_df, count, len(features), settings.bins, settings.seed
    )
    num_partitions = train_df.rdd.getNumPartitions()
    num_cores = spark.sparkContext.defaultParallelism
    num_tasks = num_cores * math.ceil(
        num_partitions / (num_cores * _PARTITIONS_PER_TASK)
    )
    sampled_df = train_df.withColumn(
        "sampled", row_samples(settings.trees, settings.row_share, settings.seed)
    )
    with mounted_scratch(spark) as scratch_dir, ThreadPoolExecutor(
        max_workers=1
    ) as pool:
        blocks = build_binned_blocks(sampled_df, thresholds, scratch_dir).coalesce(
            num_tasks
        )
        seeds = range(settings.seed, settings.seed + settings.trees)
        samplers = (
            column_samples(spark, len(features), settings.column_share, seed)
            for seed in seeds
        )
        columns_by_tree = (
            _prefetch_column_samples(pool, sampler, settings.depth)
            for sampler in samplers
        )
        nodes = _boost(
            blocks, num_partitions, columns_by_tree, features, thresholds, settings
        )
    return pd.DataFrame(nodes, columns=[*NODE_COLUMNS, "gain"]).astype(
        {"node_depth": np.int32}
    )


def _boost(
    blocks: RDD,
    num_partitions: int,
    columns_by_tree: Iterator[Iterator[list[int]]],
    features: Sequence[str],
    thresholds: Sequence[np.ndarray],
    settings: BoostingSettings,
) -> list[tuple]:
    """Fit trees sequentially, each on the residuals of the previous trees, and return the node table rows."""
    num_splits = np.array(
        [len(feature_thresholds) for feature_thresholds in thresholds]
    )
    shape = len(num_splits), max(2, 1 + num_splits.max())
    cached_rdds = [blocks.persist(StorageLevel.MEMORY_AND_DISK)]
    nodes = []
    try:
        if (
            cached_rdds[-1]
            .values()
            .filter(lambda block: not np.isfinite(block.columns()[0]).all())
            .count()
        ):
            raise InputError(
                "The training rows hold a target or feature that is NaN or infinite."
            )
        for tree_id, columns in enumerate(columns_by_tree):
            tree = _grow_tree(
                partial(add_up, cached_rdds[-1], num_partitions, shape, tree_id),
                columns,
                num_splits,
                settings.depth,
            )
            if tree_id:
                cached_rdds.pop(0).unpersist()
            weight = settings.learning_rate if tree_id else 1.0
            leaves = {
                node: _mean(*stats[:2]) * weight
                for node, stats in tree.sums.items()
                if node not in tree.splits
            }
            nodes += _node_rows(tree_id, tree, leaves, features, thresholds)
            cached_rdds.append(
                cached_rdds[-1].mapValues(partial(after_tree, tree.splits, leaves))
            )
            cached_rdds[-1].persist(StorageLevel.MEMORY_AND_DISK)
            if (tree_id + 1) % _TREES_PER_CHECKPOINT == 0:
                cached_rdds[-1].checkpoint()
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()
    return nodes


def _prefetch_column_samples(
    pool: ThreadPoolExecutor, samples: Iterator[list[int]], depth: int
) -> Iterator[list[int]]:
    """Prefetch a tree's column samples in the background during its first pass, so tasks do not wait for them."""
    future = pool.submit(
        list, islice(samples, min(2**depth - 1, _MAX_PREFETCHED_NODES))
    )

    def iter_samples() -> Iterator[list[int]]:
        yield from future.result()
        yield from samples

    return iter_samples()


def _grow_tree(
    aggregate: Callable[..., tuple],
    columns: Iterator[list[int]],
    num_splits: np.ndarray,
    depth: int,
) -> _Tree:
    """Grow one tree. Each pass verifies one level and screens the next, assuming the tentative best splits hold."""
    tree, (histograms, _, sum_squares) = _Tree(), aggregate({}, {}, [1])
    for level in range(1, depth + 1):
        candidates = {}
        tentative_splits = {}
        smaller_child = {}
        for node, hist in histograms.items():
            subset = next(columns)
            subset = [feature for feature in subset if num_splits[feature]] or subset
            candidates[node], tentative_splits[node], side = _select_split_candidates(
                hist, subset, _SCREEN_MARGIN * sum_squares, node == 1
            )
            if level < depth:
                smaller_child[node] = 2 * node + side
        smaller_hists, exact_hists, _ = aggregate(
            tree.splits | tentative_splits, candidates, list(smaller_child.values())
        )
        children, child_hists = [], {}
        for node, cells in exact_hists.items():
            _apply_best_split(
                tree,
                node,
                candidates[node],
                np.array(
                    [histograms[node][candidates[node]].imag, cells.real, cells.imag]
                ),
            )
            if node in tree.splits and level < depth:
                children += [
                    child
                    for child in (2 * node, 2 * node + 1)
                    if not _is_pure(tree.sums[child])
                ]
                child_hists |= _derive_child_histograms(
                    node,
                    tree.splits[node],
                    histograms[node],
                    smaller_hists[smaller_child[node]],
                )
        if missing_children := [
            child for child in children if child not in child_hists
        ]:
            child_hists |= aggregate(tree.splits, {}, missing_children)[0]
        # Nodes consume column samples in reverse creation order.
        histograms = {child: child_hists[child] for child in reversed(children)}
        if not histograms:
            break
    _merge_equal_leaves(tree)
    return tree


def _select_split_candidates(
    histogram: np.ndarray, feature_subset: list[int], tolerance: float, is_root: bool
) -> tuple[list[int], tuple[int, int], int]:
    """Return a node's candidate features, its tentative best split, and that split's smaller side (0 left, 1 right)."""
    cumulative = histogram[feature_subset].cumsum(axis=1)
    left = cumulative[:, :-1]
    right = cumulative[:, -1:] - cumulative[:, :-1]
    mean_diff = _mean(left.imag, left.real) - _mean(right.imag, right.real)
    gains = (
        mean_diff * mean_diff * left.imag * right.imag / max(cumulative[0, -1].imag, 1)
    )
    feature_idx, split_bin = best = divmod(int(gains.argmax()), gains.shape[1])
    is_excluded = gains.max(axis=1) < gains[best] - tolerance
    # Always keep the root's first feature, because the root's statistics are computed from it.
    is_excluded[0] &= not is_root
    candidates = [
        feature
        for feature, excluded in zip(feature_subset, is_excluded, strict=True)
        if not excluded
    ]
    return (
        candidates,
        (feature_subset[feature_idx], split_bin),
        int(right[best].imag < left[best].imag),
    )


def _apply_best_split(
    tree: _Tree, node: int, features: list[int], cells: np.ndarray
) -> None:
    """Apply the split with the largest positive variance reduction, if any. Ties go to the first split."""
    cumulative = cells.cumsum(axis=2)
    left = cumulative[:, :, :-1]
    right = cumulative[:, :, -1:] - cumulative[:, :, :-1]
    stats = tree.sums.setdefault(node, left[:, 0, 0] + right[:, 0, 0])
    gains = (
        _variance(stats)
        - _mean(stats[0], left[0]) * _variance(left)
        - _mean(stats[0], right[0]) * _variance(right)
    )
    gains[(left[0] == 0) | (right[0] == 0)] = 0
    feature_idx, split_bin = best = divmod(int(gains.argmax()), gains.shape[1])
    if gains[best] > 0:
        tree.splits[node], tree.gains[node] = (features[feature_idx], split_bin), gains[
            best
        ] * stats[0]
        tree.sums.update(
            {
                2 * node: left[:, feature_idx, split_bin],
                2 * node + 1: right[:, feature_idx, split_bin],
            }
        )


def _derive_child_histograms(
    node: int, split: tuple[int, int], parent_hist: np.ndarray, child_hist: np.ndarray
) -> dict[int, np.ndarray]:
    """Return both child histograms using subtraction, or ``{}`` unless ``child_hist`` is exactly one side of the split."""
    (feature, split_bin), sibling_hist = split, parent_hist - child_hist
    for left, right in ((child_hist, sibling_hist), (sibling_hist, child_hist)):
        if (
            not left[feature, split_bin + 1 :].imag.any()
            and not right[feature, : split_bin + 1].imag.any()
        ):
            return {2 * node: left, 2 * node + 1: right}
    return {}


def _merge_equal_leaves(tree: _Tree) -> None:
    """Prune splits whose leaves predict the same value, since their gain is only rounding error."""
    for node in sorted(tree.splits, reverse=True):
        left, right = children = 2 * node, 2 * node + 1
        if tree.splits.keys().isdisjoint(children) and _mean(
            *tree.sums[left][:2]
        ) == _mean(*tree.sums[right][:2]):
            tree.sums[node] = tree.sums.pop(left)
            del tree.splits[node], tree.gains[node], tree.sums[right]


def _mean(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    return total / np.maximum(count, 1)


def _variance(stats: np.ndarray) -> np.ndarray:
    count, total, sum_squares = stats
    return _mean(count, sum_squares - _mean(count, total * total))


def _is_pure(stats: np.ndarray) -> bool:
    return abs(_variance(stats)) < np.finfo(float).eps


def _node_rows(
    tree_id: int,
    tree: _Tree,
    leaves: dict[int, float],
    features: Sequence[str],
    thresholds: Sequence[np.ndarray],
) -> Iterator[tuple]:
    """Yield a tree's node table rows with depth-first IDs. Values equal to a threshold go left; nulls count as 0."""
    node_ids = {
        node: tree_id * MAX_NODES + idx
        for idx, node in enumerate(sorted(tree.sums, key=bin))
    }
    for node, node_id in node_ids.items():
        row_prefix = node_id, tree_id, node.bit_length() - 1
        if node in leaves:
            yield *row_prefix, True, "", 0.0, node_id, node_id, False, leaves[node], 0.0
        else:
            (feature, split_bin), child_ids = tree.splits[node], (
                node_ids[2 * node],
                node_ids[2 * node + 1],
            )
            threshold = np.nextafter(thresholds[feature][split_bin], np.inf)
            yield *row_prefix, False, features[
                feature
            ], threshold, *child_ids, threshold > 0, 0.0, tree.gains[node]
