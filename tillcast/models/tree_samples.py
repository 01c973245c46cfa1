"""Seeded sampling of split thresholds, rows and columns for boosted trees.

Sampling matches ``GBTRegressor``, so a given seed produces the same model with either implementation.
"""

import math
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_MIN_SAMPLED_ROWS = 10_000


def row_samples(num_trees: int, fraction: float, seed: int) -> Column:
    """Flag whether the row is in each tree's subsample. The result depends on the row's partition and position."""
    return F.array(
        [F.rand(seed + tree_id + 1) < fraction for tree_id in range(num_trees)]
    )


def column_samples(
    spark: SparkSession, num_features: int, fraction: float, seed: int
) -> Iterator[list[int]]:
    """Yield a reservoir sample of candidate feature indices for each successive node of a tree."""
    sample_size = math.ceil(fraction * num_features)
    seed_rng = spark._jvm.java.util.Random(seed)
    rng_class = spark._jvm.org.apache.spark.util.random.XORShiftRandom
    while True:
        reservoir = list(range(sample_size))
        next_double = rng_class(seed_rng.nextLong()).nextDouble
        for feature in range(sample_size, num_features):
            if (slot := int(next_double() * (feature + 1))) < sample_size:
                reservoir[slot] = feature
        yield reservoir


def split_thresholds(
    df: DataFrame, num_rows: int, num_features: int, max_bins: int, seed: int
) -> list[np.ndarray]:
    """Compute each feature's candidate split thresholds from a sample of about ``max_bins`` squared rows."""
    spark = df.sparkSession
    values_df = df.select("values")
    fraction = min(1.0, max(max_bins**2, _MIN_SAMPLED_ROWS) / num_rows)
    if fraction < 1:
        # Sample the JVM RDD, because DataFrame.sample selects different rows for the same seed.
        sample_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(
            seed
        ).nextInt()
        sampled_rdd = values_df._jdf.rdd().sample(False, fraction, sample_seed)
        values_df = DataFrame(
            spark._jsparkSession.createDataFrame(sampled_rdd, values_df._jdf.schema()),
            spark,
        )
    sample = (
        values_df.toArrow()["values"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, num_features)
    )
    return [
        _equal_frequency_thresholds(
            values, fraction * num_rows, min(max_bins, num_rows)
        )
        for values in sample.T
    ]


def _equal_frequency_thresholds(
    sample: np.ndarray, expected_size: float, max_bins: int
) -> np.ndarray:
    """Return midpoints that split a sample, zero-padded to ``expected_size``, into roughly equal-frequency bins."""
    values, counts = np.unique(sample[sample != 0], return_counts=True)
    zero_count = expected_size - counts.sum()
    if zero_count > 100 * np.finfo(float).eps * counts.sum():
        zero_idx = values.searchsorted(0.0)
        values = np.insert(values, zero_idx, 0.0)
        counts = np.insert(counts.astype(float), zero_idx, zero_count)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(midpoints) < max_bins:
        return midpoints
    stride = expected_size / max_bins
    cumulative_counts = counts.cumsum().tolist()
    target_count, split_indices = stride, []
    for idx in range(len(midpoints)):
        if abs(cumulative_counts[idx] - target_count) < abs(
            cumulative_counts[idx + 1] - target_count
        ):
            split_indices.append(idx)
            target_count += stride
    return midpoints[split_indices]
