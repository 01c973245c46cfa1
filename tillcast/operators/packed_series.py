"""Gap-filled daily sales features, computed from one array of quantities per series.

Window functions sort, buffer and copy every gap-filled row several times. Here only observed days go through a
window. They are then packed into one row per series, so lags become array lookups and gap filling, feature
computation and the subsequent roll-up run in a single whole-stage codegen loop. The arithmetic matches
``add_sales_features``, and the results are bitwise identical.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.columns import DAY, DAYS_SINCE_LAST_SALE, QUANTITY, SERIES_KEY, named
from tillcast.functions.dates import period_start
from tillcast.functions.moments import Moments, merge_moments, split_window
from tillcast.operators.daily import series_window
from tillcast.operators.features import (
    IS_PROMO,
    PROMO_QUANTILE,
    PROMO_THRESHOLD,
    daily_statistics,
)
from tillcast.settings import HistorySpec, PeriodGrid

ATTRIBUTES = "_attributes"

# The JVM does not JIT-compile methods over 8,000 bytes. These estimate the bytecode each term adds to the loop.
_MAX_CODEGEN_BYTES = 6500
_BYTES_PER_READ = 80
_BYTES_PER_SUMMAND = 15
_BYTES_PER_SQUARE = 55
_BYTES_PER_METRIC = {"sum": 0, "mean": 100, "std": 300}
# Fields the loop needs in addition to the lags, for array indexes and block moments.
_WORKING_FIELDS = 24


def fits_one_loop(daily_df: DataFrame, spec: HistorySpec) -> bool:
    """Return whether the features fit in a single whole-stage codegen loop.

    If they do not, Spark may copy a series' array for every daily row.
    """
    num_reads = len(_lag_offsets(spec))
    conf = daily_df.sparkSession.conf
    num_summands = sum(
        len(split_window(size)) for windows in _merge_steps(spec) for _, size in windows
    )
    code_bytes = (
        num_reads * _BYTES_PER_READ
        + num_summands
        * (_BYTES_PER_SUMMAND + _BYTES_PER_SQUARE * ("std" in spec.metrics))
        + len(spec.windows) * sum(_BYTES_PER_METRIC[metric] for metric in spec.metrics)
    )
    return (
        code_bytes <= _MAX_CODEGEN_BYTES
        and len(daily_df.columns) + num_reads + _WORKING_FIELDS
        <= int(conf.get("spark.sql.codegen.maxFields"))
        and not any("<" in dtype for _, dtype in daily_df.dtypes)
        and conf.get("spark.sql.codegen.wholeStage") == "true"
    )


def packed_sales_features(
    daily_df: DataFrame, attributes: Sequence[str], spec: HistorySpec, grid: PeriodGrid
) -> DataFrame:
    """Fill date gaps and add the sales features and each period's latest ``ATTRIBUTES``.

    The input must be aggregated by day, with its attributes already filled.
    """
    day_index = F.col("_at")

    def lag_quantity(lag: int) -> Column:
        # Quantities are never null; coalesce marks them non-nullable so codegen skips the null check on every term.
        return F.coalesce(
            F.col("_quantities")[day_index + (spec.depth - lag)], F.lit(0.0)
        )

    segments_df = _pack(daily_df, attributes, spec.depth, grid).select(
        "*", F.inline("_stretches")
    )
    df = segments_df.withColumn("_at", F.explode(F.sequence("_from", "_to"))).select(
        *SERIES_KEY,
        F.date_add("_first_day", day_index).alias(DAY),
        lag_quantity(0).alias(QUANTITY),
        ATTRIBUTES,
        F.col("_idle")[day_index].alias(DAYS_SINCE_LAST_SALE),
        (lag_quantity(0) > F.col(PROMO_THRESHOLD)).cast("int").alias(IS_PROMO),
        (day_index + 1).alias("_day_no"),
        *[lag_quantity(lag).alias(f"lag_{lag}") for lag in _lag_offsets(spec)],
    )
    for windows in _merge_steps(spec):
        df = df.withColumns(
            {
                name: expr
                for window in windows
                for name, expr in _merged(*window).items()
            }
        )
    rolling = {size: daily_statistics(_moments(0, size)) for size in spec.windows}
    features = {
        f"rolling_{metric}_{size}": rolling[size][metric]
        for size in rolling
        for metric in spec.metrics
    }
    return df.withColumns(features).select(
        *SERIES_KEY,
        DAY,
        QUANTITY,
        ATTRIBUTES,
        DAYS_SINCE_LAST_SALE,
        IS_PROMO,
        *spec.columns,
    )


def _pack(
    daily_df: DataFrame, attributes: Sequence[str], padding: int, grid: PeriodGrid
) -> DataFrame:
    """Aggregate each series into a single row of arrays.

    The arrays hold daily quantities, days since the last sale, and segments of whole periods that share attributes.
    """
    cumulative_window = series_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    day = F.col(DAY)
    next_day = F.col("_next_day")
    quantity = F.coalesce(QUANTITY, F.lit(0.0))
    windowed_df = daily_df.withColumns(
        {
            "_next_day": F.lead(day).over(series_window()),
            "_first_day": F.min(day).over(cumulative_window),
            "_last_sale": F.max(F.when(quantity > 0, day)).over(cumulative_window),
        }
    )
    gap = F.coalesce(F.datediff(next_day, day) - 1, F.lit(0))
    recency = F.datediff(day, F.coalesce("_last_sale", F.date_sub("_first_day", 1)))
    zero_filled = F.concat(F.array(quantity), F.array_repeat(F.lit(0.0), gap)).alias(
        "quantities"
    )
    runs = F.sort_array(
        F.collect_list(
            F.struct(day, zero_filled, F.sequence(recency, recency + gap).alias("idle"))
        )
    )
    # A period takes its attributes from its last observed day; they are forward-filled into following empty periods.
    start = F.datediff(F.greatest(period_start(day, grid), "_first_day"), "_first_day")
    end = F.datediff(
        F.coalesce(F.date_sub(period_start(next_day, grid), 1), day), "_first_day"
    )
    attrs = F.struct([named(name) for name in attributes]).alias(ATTRIBUTES)
    quantities = F.flatten(runs["quantities"])
    return windowed_df.groupBy(*reversed(SERIES_KEY)).agg(
        F.min(day).alias("_first_day"),
        F.concat(F.array_repeat(F.lit(0.0), padding), quantities).alias("_quantities"),
        F.flatten(runs["idle"]).alias("_idle"),
        _quantile(quantities, PROMO_QUANTILE).alias(PROMO_THRESHOLD),
        F.collect_list(
            F.when(
                start <= end, F.struct(start.alias("_from"), end.alias("_to"), attrs)
            )
        ).alias("_stretches"),
    )


def _quantile(values: Column, probability: float) -> Column:
    """Compute a quantile of an array, using the same interpolation as ``percentile``."""
    position = (F.size(values) - 1) * probability
    lower_rank = F.floor(position)
    upper_rank = F.ceil(position)
    lower, upper = (F.sort_array(values)[rank] for rank in (lower_rank, upper_rank))
    return F.when(lower == upper, lower).otherwise(
        (upper_rank - position) * lower + (position - lower_rank) * upper
    )


def _lag_offsets(spec: HistorySpec) -> list[int]:
    return sorted({*spec.lags, *range(1, max(spec.windows, default=0) + 1)})


def _merge_steps(spec: HistorySpec) -> list[list[tuple[int, int]]]:
    """Return the (offset, size) pairs for the two merge steps: days into blocks, then blocks into windows."""
    window_parts = [
        [part for part in split_window(size) if part[1] > 1] or [(0, size)]
        for size in spec.windows
    ]
    blocks = {part for parts in window_parts for part in parts}
    return [sorted(blocks), sorted({(0, size) for size in spec.windows} - blocks)]


def _moments(offset: int, size: int) -> Moments:
    """Return the moment columns for the ``size``-day window ending ``offset + 1`` days before the current row."""
    return Moments(
        size, F.col(f"_total_{offset}_{size}"), F.col(f"_squares_{offset}_{size}")
    )


def _merged(offset: int, size: int) -> dict[str, Column]:
    parts = [
        (
            _moments(offset + lag, part_size)
            if part_size > 1
            else Moments(1, F.col(f"lag_{offset + lag + 1}"))
        )
        for lag, part_size in split_window(size)
    ]
    moments = merge_moments(parts)
    return {
        f"_total_{offset}_{size}": moments.total,
        f"_squares_{offset}_{size}": moments.squares,
    }
