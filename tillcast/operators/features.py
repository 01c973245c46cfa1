"""Per-series sales history features: lags, rolling statistics, days since the last sale and the promotion flag."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillcast.columns import (
    DAY,
    DAYS_SINCE_LAST_SALE,
    QUANTITY,
    SERIES_KEY,
    START,
    named,
    get_columns_except,
)
from tillcast.functions.moments import Moments, merge_moments, split_window
from tillcast.operators.daily import series_window, repartition_by_series, densify
from tillcast.settings import HistorySpec

LOOKBACK_DAYS = "deciding_days"
IS_PROMO = "is_promo"
PROMO_THRESHOLD = "q3"
PROMO_QUANTILE = 0.75


def add_daily_history(
    panel: DataFrame, spec: HistorySpec, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Add lag and rolling features to a dense daily panel, excluding the current day to avoid leakage.

    Rolling windows use the previous day's quantity, which is 0 on a series' first day and counts as an observation.
    Windows are truncated at the start of a series, and ``std`` is the sample standard deviation.
    """
    window_spec = series_window(keys)
    numbered_df = panel.withColumn("_day_no", F.row_number().over(window_spec))
    return _add_history(numbered_df, spec, window_spec, daily_statistics).drop(
        "_day_no"
    )


def daily_statistics(window: Moments) -> dict[str, Column]:
    """Compute rolling metrics from a zero-padded window, counting at most ``_day_no`` values as observations."""
    count = F.least("_day_no", F.lit(window.size))
    padding_correction = window.total * window.total * (1 / count - 1 / window.size)
    variance = F.greatest(window.squares - padding_correction, F.lit(0.0)) / F.greatest(
        count - 1, F.lit(1)
    )
    return {"mean": window.total / count, "sum": window.total, "std": F.sqrt(variance)}


def add_period_history(
    periods: DataFrame, spec: HistorySpec = HistorySpec()
) -> DataFrame:
    """Add lag and rolling features from prior period totals, matching those used in recursive forecasting.

    Missing periods are skipped, short histories are zero-padded and ``std`` is the population standard deviation.
    """

    def compute_statistics(window: Moments) -> dict[str, Column]:
        return {
            "mean": window.total / window.size,
            "sum": window.total,
            "std": F.sqrt(window.squares / window.size),
        }

    totals = periods.withColumn(QUANTITY, F.col(QUANTITY).cast("double"))
    return _add_history(
        totals, spec, series_window(SERIES_KEY, START), compute_statistics
    )


def add_days_since_last_sale(
    panel: DataFrame, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Add the days since the last positive daily total. Before a series' first sale, days are counted from 1."""
    window_spec = series_window(keys)
    running_window = window_spec.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    last_sale = F.max(F.when(F.col(QUANTITY) > 0, F.col(DAY))).over(running_window)
    return panel.withColumn(
        DAYS_SINCE_LAST_SALE,
        F.coalesce(F.datediff(DAY, last_sale), F.row_number().over(window_spec)),
    )


def add_promo_flag(panel: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Add each series' exact upper quartile as ``q3``, and ``is_promo`` for the days strictly above it."""
    full_window = series_window(keys).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    with_threshold = panel.withColumn(
        PROMO_THRESHOLD, F.percentile(QUANTITY, PROMO_QUANTILE).over(full_window)
    )
    return with_threshold.withColumn(
        IS_PROMO, (F.col(QUANTITY) > F.col(PROMO_THRESHOLD)).cast("int")
    )


def add_sales_features(
    panel: DataFrame, spec: HistorySpec, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Add all daily sales features. They share a single partitioning and sort."""
    flagged_df = add_promo_flag(add_days_since_last_sale(panel, keys), keys)
    return add_daily_history(flagged_df.drop(PROMO_THRESHOLD), spec, keys)


def last_day_features(daily_df: DataFrame, spec: HistorySpec) -> DataFrame:
    """Compute history features and days since the last sale for each series' last day, from daily aggregates.

    These depend on a bounded set of days, listed in ``deciding_days``: the first day, the last day with a sale and the
    lookback window. Only that window is densified. The preceding row's date is clamped to just before the window,
    where it marks the series as already started without contributing its quantity to any feature.
    """
    full_window = series_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    day, first_day, last_day, last_sale = map(
        F.col, (DAY, "_first_day", "_last_day", "_last_sale")
    )
    with_bounds = repartition_by_series(
        daily_df.select(*SERIES_KEY, DAY, QUANTITY)
    ).withColumns(
        {
            "_first_day": F.min(day).over(full_window),
            "_last_day": F.max(day).over(full_window),
            "_last_sale": F.max(F.when(F.col(QUANTITY) > 0, day)).over(full_window),
        }
    )
    lookback_cutoff = F.date_sub(last_day, spec.depth + 1)
    pruned_df = with_bounds.where(
        (day > lookback_cutoff) | (day == first_day) | (day == last_sale)
    ).withColumns(
        {
            "_is_needed": F.coalesce(F.lead(day).over(series_window()), day)
            > lookback_cutoff,
            LOOKBACK_DAYS: F.when(
                day == last_day,
                F.collect_list(F.struct(DAY, QUANTITY)).over(full_window),
            ),
            DAYS_SINCE_LAST_SALE: F.datediff(
                last_day, F.coalesce(last_sale, F.date_sub(first_day, 1))
            ),
            DAY: F.greatest(day, lookback_cutoff),
        }
    )
    features_df = add_daily_history(densify(pruned_df.where("_is_needed")), spec)
    return features_df.where(day == last_day).select(
        *SERIES_KEY, DAY, QUANTITY, *spec.columns, DAYS_SINCE_LAST_SALE, LOOKBACK_DAYS
    )


def _add_history(
    df: DataFrame,
    spec: HistorySpec,
    window_spec: WindowSpec,
    statistics_fn: Callable[[Moments], dict[str, Column]],
) -> DataFrame:
    """Add lag features, and rolling features from ``statistics_fn`` over zero-padded windows of prior quantities."""
    passthrough_columns = [named(name) for name in get_columns_except(df, spec.columns)]
    df = df.withColumns(
        {f"lag_{lag}": F.lag(QUANTITY, lag, 0.0).over(window_spec) for lag in spec.lags}
    )
    df = _add_moments(df, set(spec.windows), window_spec)
    rolling_stats = {
        size: statistics_fn(Moments(size, *map(F.col, _moment_columns(size))))
        for size in spec.windows
    }
    features = {
        f"rolling_{metric}_{size}": rolling_stats[size][metric]
        for size in rolling_stats
        for metric in spec.metrics
    }
    return df.withColumns(features).select(*passthrough_columns, *spec.columns)


def _add_moments(df: DataFrame, sizes: set[int], window_spec: WindowSpec) -> DataFrame:
    """Add moment columns for each window size. Each pass builds the windows whose subwindows are already computed."""
    pending: dict[int, list[tuple[int, int]]] = {}
    while sizes:
        pending |= {size: split_window(size) for size in sorted(sizes)}
        sizes = {
            sub_size for size in sizes for _, sub_size in pending[size] if sub_size > 1
        }
    while pending:
        ready = [
            size
            for size, subwindows in pending.items()
            if all(
                sub_size == 1 or sub_size not in pending for _, sub_size in subwindows
            )
        ]
        df = _merge_windows(
            df, {size: pending.pop(size) for size in ready}, window_spec
        )
    return df


def _merge_windows(
    df: DataFrame,
    subwindows_by_size: dict[int, list[tuple[int, int]]],
    window_spec: WindowSpec,
) -> DataFrame:
    lag_columns: dict[str, Column] = {}

    def register_lag_column(name: str, offset: int) -> Column:
        lag_columns[f"_{offset}_back_{name}"] = (
            F.lag(name, offset, 0.0).over(window_spec) if offset else F.col(name)
        )
        return F.col(f"_{offset}_back_{name}")

    def build_subwindow_moments(offset: int, size: int) -> Moments:
        if size == 1:
            return Moments(1, register_lag_column(QUANTITY, offset + 1))
        return Moments(
            size, *[register_lag_column(name, offset) for name in _moment_columns(size)]
        )

    merged_columns: dict[str, Column] = {}
    for size, subwindows in subwindows_by_size.items():
        moments = merge_moments(
            [build_subwindow_moments(*subwindow) for subwindow in subwindows]
        )
        merged_columns.update(
            zip(_moment_columns(size), (moments.total, moments.squares), strict=True)
        )
    return df.withColumns(lag_columns).withColumns(merged_columns)


def _moment_columns(size: int) -> tuple[str, str]:
    return f"_total_{size}", f"_squares_{size}"
