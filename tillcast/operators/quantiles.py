"""Compute exact quantiles for multiple columns without sorting.

Spark's ``percentile`` collects every distinct value of a column in a single task. Instead, each pass here builds a
bounded-size histogram and keeps only the bins that contain a target rank. Later passes subdivide those bins until each
holds one distinct value. This typically takes two or three scans, and only the histograms are shuffled.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.columns import named
from tillcast.errors import InputError
from tillcast.runtime import create_local_dataframe

BINS_PER_DOUBLING = 32
BINS_PER_REFINEMENT = 2048

# Every finite, nonzero double is fewer than this many bins away from 1.
_MAX_BIN_INDEX = 1100 * BINS_PER_DOUBLING
# Offset each column's bin indexes to avoid hash collisions between columns with similar values.
_COLUMN_STRIDE = 2003


@dataclass(frozen=True)
class _Bin:
    """A histogram bin of one column: ``rows`` values from ``low`` to ``high``, preceded by ``before`` smaller ones."""

    column: int
    low: float
    high: float
    before: int
    rows: int


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, list[float]]:
    """Return linearly interpolated quantiles of each column's non-null values, omitting columns that have none.

    The DataFrame is scanned several times, so it should be materialized or checkpointed first.
    """
    if not columns:
        return {}
    positions: dict[int, list[float]] = {}
    rank_bins: dict[tuple[int, int], _Bin] = {}
    for column, histogram in _coarse_histograms(df, columns).groupby("column"):
        positions[column] = [
            p * (int(histogram["rows"].sum()) - 1) for p in probabilities
        ]
        for rank in {
            round_fn(position)
            for position in positions[column]
            for round_fn in (math.floor, math.ceil)
        }:
            rank_bins[column, rank] = _find_bin_for_rank(
                rank, column, histogram, before=0
            )

    while pending := list(
        {rank_bin for rank_bin in rank_bins.values() if rank_bin.low < rank_bin.high}
    ):
        refined = {
            pending[parent]: bins
            for parent, bins in _refine_histograms(df, columns, pending).groupby(
                "parent"
            )
        }
        if any(
            parent not in refined or refined[parent]["rows"].sum() != parent.rows
            for parent in pending
        ):
            raise InputError(
                "The values changed between two scans. Store or checkpoint the rows first."
            )
        for (column, rank), rank_bin in rank_bins.items():
            if rank_bin in refined:
                rank_bins[column, rank] = _find_bin_for_rank(
                    rank, column, refined[rank_bin], rank_bin.before
                )

    def interpolate(column: int, position: float) -> float:
        lower, upper = (
            rank_bins[column, round_fn(position)].low
            for round_fn in (math.floor, math.ceil)
        )
        return lower if lower == upper else lower + (upper - lower) * (position % 1)

    return {
        columns[column]: [interpolate(column, pos) for pos in targets]
        for column, targets in positions.items()
    }


def unpivot_numeric_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot to rows of ``column`` (an index into ``columns``) and ``value``, dropping nulls."""
    value_array = F.array([named(name) for name in columns]).cast("array<double>")
    return df.select(F.posexplode(value_array).alias("column", "value")).dropna(
        subset="value"
    )


def _histograms(values: DataFrame, *bin_keys: Column | str) -> pd.DataFrame:
    bin_aggs = (
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.count("*").alias("rows"),
    )
    return (
        values.groupBy(*bin_keys)
        .agg(*bin_aggs)
        .toArrow()
        .to_pandas()
        .sort_values("low")
    )


def _coarse_histograms(df: DataFrame, columns: Sequence[str]) -> pd.DataFrame:
    """Build the initial log-scale histogram of each column.

    Logarithmic bins need no prior knowledge of the value range, and the exponent range of a double bounds their count.
    """
    magnitude = F.least(
        F.ln(F.abs("value")) * (BINS_PER_DOUBLING / math.log(2)), F.lit(_MAX_BIN_INDEX)
    )
    # Spark groups fastest on non-null integer keys. Zero and the infinities each get their own bin.
    bin_index = F.floor(F.signum("value") * (magnitude + _MAX_BIN_INDEX))
    return _histograms(
        unpivot_numeric_columns(df, columns),
        "column",
        bin_index + F.col("column") * _COLUMN_STRIDE,
    )


def _refine_histograms(
    df: DataFrame, columns: Sequence[str], parents: Sequence[_Bin]
) -> pd.DataFrame:
    """Split each parent bin into equal-width bins, or into one bin per distinct value if it has few rows.

    Columns whose quantiles are already resolved are not scanned.
    """
    pending_cols = sorted({parent.column for parent in parents})
    ranges_df = create_local_dataframe(
        df.sparkSession,
        [
            (i, pending_cols.index(parent.column), parent.low, parent.high, parent.rows)
            for i, parent in enumerate(parents)
        ],
        "parent int, column int, start double, stop double, size long",
    )
    value = F.col("value")
    start = F.col("start")
    stop = F.col("stop")
    values_df = unpivot_numeric_columns(
        df, [columns[column] for column in pending_cols]
    )
    in_range_df = values_df.join(F.broadcast(ranges_df), "column").where(
        value.between(start, stop)
    )
    bin_index = F.rint((value - start) / (stop - start) * BINS_PER_REFINEMENT)
    return _histograms(
        in_range_df,
        "parent",
        F.when(F.col("size") <= BINS_PER_REFINEMENT, value).otherwise(bin_index),
    )


def _find_bin_for_rank(
    rank: int, column: int, histogram: pd.DataFrame, before: int
) -> _Bin:
    counts = histogram["rows"].to_numpy()
    cumulative_counts = before + counts.cumsum()
    bin_index = int(cumulative_counts.searchsorted(rank, side="right"))
    low = float(histogram["low"].iloc[bin_index])
    high = float(histogram["high"].iloc[bin_index])
    return _Bin(
        column,
        low,
        high,
        int(cumulative_counts[bin_index] - counts[bin_index]),
        int(counts[bin_index]),
    )
