"""Train gradient-boosted regression trees with MLlib, or with an equivalent histogram-based trainer on large tables."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.columns import PERIOD_KEY, QUANTITY, named
from tillcast.errors import InputError, MissingInputError, require_count
from tillcast.models.histogram_trees import fit_by_histograms
from tillcast.models.trees import MAX_NODES, NODE_COLUMNS
from tillcast.runtime import checkpoint, new_folder

# Node fields in MLlib's saved model format, in schema order.
_MLLIB_NODE_FIELDS = (
    "id",
    "value",
    "impurity",
    "statistics",
    "row_count",
    "gain",
    "left",
    "right",
    "split",
)

# Below this row count, the overhead of starting a Python task per tree level outweighs the cheaper passes.
FEWEST_ROWS_FOR_HISTOGRAMS = 1_000_000
# All histograms for a level are held in memory, at 16 bytes per cell. MLlib splits larger levels into multiple passes.
_MAX_HISTOGRAM_CELLS = 2**21


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for gradient boosting with squared-error loss.

    MLlib samples rows by partition and position, so reproducibility depends on partitioning as well as the seed. Rows
    are hash-partitioned into ``base_partitions`` partitions plus one per ``rows_per_partition`` rows, on any cluster.
    """

    trees: int = 100
    depth: int = 6
    learning_rate: float = 0.1
    row_share: float = 0.8
    column_share: float = 0.8
    bins: int = 256
    seed: int = 42
    base_partitions: int = 4
    rows_per_partition: int = 500_000

    def __post_init__(self) -> None:
        require_count(self.trees, "number of trees")
        require_count(self.depth, "tree depth")
        require_count(self.base_partitions, "number of partitions")
        require_count(self.rows_per_partition, "number of rows per partition")
        require_count(self.bins, "number of bins", minimum=2)
        if not all(
            0 < rate <= 1
            for rate in (self.learning_rate, self.row_share, self.column_share)
        ):
            raise InputError(
                "The learning rate and the shares of rows and columns must be above 0 and at most 1."
            )
        if self.trees * 2 ** (self.depth + 1) > MAX_NODES:
            raise InputError(
                f"{self.trees} trees of depth {self.depth} could exceed {MAX_NODES} nodes."
            )


def fit_trees(
    rows: DataFrame,
    features: Sequence[str],
    settings: BoostingSettings,
    target: str = QUANTITY,
    keys: Sequence[str] = PERIOD_KEY,
) -> pd.DataFrame:
    """Fit trees on numeric or boolean features, and return their node table with each split's gain.

    Rows with a missing target are dropped. ``keys`` identify a row and determine its partition and sort order.
    """
    labelled_df = rows.withColumn("_label", named(target).cast("double")).dropna(
        subset="_label"
    )
    num_rows = labelled_df.count()
    if num_rows == 0:
        raise MissingInputError("There are no training rows.")
    feature_values = F.array(
        [F.coalesce(named(name).cast("double"), F.lit(0.0)) for name in features]
    )
    examples_df = labelled_df.select(
        *keys, feature_values.alias("values"), F.col("_label").alias("label")
    )
    num_partitions = settings.base_partitions + num_rows // settings.rows_per_partition
    partitioned_df = examples_df.repartition(
        num_partitions, *keys
    ).sortWithinPartitions(*keys)
    num_cells = 2 ** (settings.depth - 1) * len(features) * settings.bins
    if num_rows >= FEWEST_ROWS_FOR_HISTOGRAMS and num_cells <= _MAX_HISTOGRAM_CELLS:
        return fit_by_histograms(partitioned_df, num_rows, features, settings)
    estimator = GBTRegressor(
        maxIter=settings.trees,
        maxDepth=settings.depth,
        stepSize=settings.learning_rate,
        subsamplingRate=settings.row_share,
        featureSubsetStrategy=str(float(settings.column_share)),
        maxBins=settings.bins,
        seed=settings.seed,
    )
    model = estimator.fit(
        checkpoint(
            partitioned_df.select(array_to_vector("values").alias("features"), "label")
        )
    )
    return to_node_table(rows.sparkSession, model, features)


def to_node_table(
    spark: SparkSession, model: GBTRegressionModel, features: Sequence[str]
) -> pd.DataFrame:
    """Convert an MLlib model to a node table via its saved format, the only way PySpark exposes tree nodes."""
    model_dir = new_folder(spark)
    model.save(model_dir)
    saved_df = (
        spark.read.parquet(f"{model_dir}/data")
        .select("treeID", "nodeData.*")
        .toDF("treeID", *_MLLIB_NODE_FIELDS)
    )
    is_leaf = F.col("left") < 0

    def to_global_id(local_id_col: str) -> Column:
        return F.col("treeID").cast("long") * MAX_NODES + F.when(
            is_leaf, F.col("id")
        ).otherwise(F.col(local_id_col))

    def default_if_leaf(value: Column, default: object) -> Column:
        return F.when(is_leaf, default).otherwise(value)

    tree_weight = F.lit(model.treeWeights)[F.col("treeID")]
    nodes_df = saved_df.select(
        to_global_id("id").alias("node_id"),
        F.col("treeID").cast("long").alias("tree_id"),
        is_leaf.alias("is_leaf"),
        default_if_leaf(F.lit(list(features))[F.col("split.featureIndex")], "").alias(
            "feature"
        ),
        default_if_leaf(F.col("split.leftCategoriesOrThreshold")[0], 0.0).alias(
            "threshold"
        ),
        to_global_id("left").alias("left_id"),
        to_global_id("right").alias("right_id"),
        F.when(is_leaf, F.col("value") * tree_weight)
        .otherwise(0.0)
        .alias("leaf_value"),
        default_if_leaf(F.col("gain") * F.col("statistics")[0], 0.0).alias("gain"),
    )
    nodes = nodes_df.toArrow().to_pandas().sort_values("node_id", ignore_index=True)
    # MLlib routes values <= threshold to the left, and nulls were imputed as 0 for training.
    nodes["threshold"] = np.where(
        nodes.is_leaf, 0.0, np.nextafter(nodes.threshold, np.inf)
    )
    nodes["missing_left"] = nodes.threshold > 0
    nodes["node_depth"] = _compute_node_depths(nodes)
    return nodes[[*NODE_COLUMNS, "gain"]]


def _compute_node_depths(nodes: pd.DataFrame) -> np.ndarray:
    """Compute the depth of each node. Relies on MLlib numbering parents before their children."""
    depth_by_node = dict.fromkeys(nodes.node_id, 0)
    for split in nodes[~nodes.is_leaf].itertuples():
        depth_by_node[split.left_id] = depth_by_node[split.right_id] = (
            depth_by_node[split.node_id] + 1
        )
    return np.fromiter(depth_by_node.values(), dtype=np.int32)
