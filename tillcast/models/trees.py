"""Read, write and score node tables, the storage and interchange format for tree models.

Traversal starts at each tree's root (``node_depth`` 0) and moves to ``left_id`` if the row's ``feature`` is strictly
below ``threshold``, otherwise to ``right_id``. Nulls go left if ``missing_left`` is set. A row's score is the sum of
``leaf_value`` over the leaves it reaches.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import SparkSession

from tillcast.errors import InputError, MissingInputError
from tillcast.models.scoring import Features, Scorer
from tillcast.sources.tables import read_table, get_table_path

NODES = "tree_nodes"
NODE_COLUMNS = (
    "node_id",
    "tree_id",
    "node_depth",
    "is_leaf",
    "feature",
    "threshold",
    "left_id",
    "right_id",
    "missing_left",
    "leaf_value",
)

# Every task holds the full model in memory, at 40 bytes per node.
MAX_NODES = 2_000_000

# Traversals (rows x trees) per vectorized chunk, sized to roughly fit a CPU core's cache.
_TRAVERSALS_PER_CHUNK = 32_768


def read_nodes(spark: SparkSession, folder: str) -> pd.DataFrame:
    """Read the node table from ``folder``, raising an error if it is empty or too large to send to every task."""
    nodes = (
        read_table(spark, folder, NODES, NODE_COLUMNS)
        .limit(MAX_NODES + 1)
        .toArrow()
        .to_pandas()
    )
    if nodes.empty:
        raise MissingInputError(f"The model in {folder} has no trees.")
    if len(nodes) > MAX_NODES:
        raise InputError(f"The model in {folder} has over {MAX_NODES} nodes.")
    return nodes


def write_nodes(spark: SparkSession, nodes: pd.DataFrame, folder: str) -> None:
    """Write the node table to ``folder`` as Parquet."""
    nodes_df = spark.createDataFrame(pa.Table.from_pandas(nodes, preserve_index=False))
    nodes_df.coalesce(1).write.parquet(get_table_path(folder, NODES))


def get_split_features(nodes: pd.DataFrame) -> list[str]:
    """Return the sorted, distinct features that the trees split on."""
    return sorted(set(nodes.feature[~nodes.is_leaf]))


def build_tree_scorer(nodes: pd.DataFrame) -> Scorer:
    """Build a vectorized scorer that traverses all trees for all rows in a batch, one level at a time.

    Null handling is branch-free: the feature matrix is duplicated, with nulls set to -inf in one copy and +inf in the
    other, and each node reads the copy that matches its default direction. Leaves point to themselves.
    """
    nodes = nodes.sort_values("node_id")
    inputs = get_split_features(nodes)
    node_ids = pd.Index(nodes.node_id)
    roots = np.flatnonzero(nodes.node_depth == 0)
    children = np.column_stack(
        [node_ids.get_indexer(nodes.left_id), node_ids.get_indexer(nodes.right_id)]
    ).ravel()
    col_offsets = pd.Index(inputs).get_indexer(nodes.feature).clip(0) + np.where(
        nodes.missing_left, 0, len(inputs)
    )
    thresholds = nodes.threshold.to_numpy()
    leaf_values = nodes.leaf_value.to_numpy()
    max_depth = int(nodes.node_depth.max())

    def traverse_trees(matrix: np.ndarray) -> np.ndarray:
        row_offsets = np.arange(len(matrix))[:, None] * matrix.shape[1]
        current_nodes = roots
        for _ in range(max_depth):
            goes_right = matrix.take(
                row_offsets + col_offsets.take(current_nodes)
            ) >= thresholds.take(current_nodes)
            current_nodes = children.take(2 * current_nodes + goes_right)
        return leaf_values.take(current_nodes).sum(axis=1)

    def predict(features: Features) -> np.ndarray:
        if not inputs:
            return leaf_values.sum()
        values = np.column_stack([features[name] for name in inputs])
        matrix = np.hstack(
            [
                np.where(np.isnan(values), fill_value, values)
                for fill_value in (-np.inf, np.inf)
            ]
        )
        chunks = np.array_split(
            matrix, 1 + len(matrix) * len(roots) // _TRAVERSALS_PER_CHUNK
        )
        return np.concatenate([traverse_trees(chunk) for chunk in chunks])

    return Scorer(inputs, predict)
