"""Jobs on the daily panel: one row per store, item and day.

Only lines with a store, an item and a valid date are used. Each series spans its own first to last date.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.columns import DAY, QUANTITY, SERIES_KEY
from tillcast.functions.dates import calendar_parts
from tillcast.operators import daily, features
from tillcast.operators.cleaning import drop_columns, filter_valid_lines
from tillcast.operators.holidays import HolidayDays, prepare_calendar
from tillcast.operators.period_table import DailySales
from tillcast.settings import LAGS, METRICS, WINDOWS, HistorySpec
from tillcast.sources.tables import read_holidays, read_lines


def collapse_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum quantity by series and day, keeping each attribute's first non-null raw value in file order."""
    return daily.aggregate_daily(_read_valid_lines(spark, data_dir))


def series_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' date range and the number of missing days that gap filling will add."""
    return daily.spans(_read_valid_lines(spark, data_dir))


def densify_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill date gaps in each series. A missing day means no sales, so it gets quantity 0 and the ``is_filled`` flag."""
    lines = _read_valid_lines(spark, data_dir).select(*SERIES_KEY, DAY, QUANTITY)
    return daily.densify(daily.repartition_by_series(daily.aggregate_daily(lines)))


def normalize_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dense daily panel, forward-filling and then back-filling raw attributes within each series."""
    return daily.build_daily_panel(
        daily.aggregate_daily(_read_valid_lines(spark, data_dir))
    )


def lag_features(
    spark: SparkSession, data_dir: str, *, lags: Sequence[int] = LAGS
) -> DataFrame:
    """Add a lagged quantity column for each lag in days, defaulting to 0 before the series starts."""
    return features.add_daily_history(
        _quantities(spark, data_dir), HistorySpec(lags, windows=())
    )


def rolling_features(
    spark: SparkSession,
    data_dir: str,
    *,
    windows: Sequence[int] = WINDOWS,
    metrics: Sequence[str] = METRICS,
) -> DataFrame:
    """Compute the rolling mean, sum and standard deviation over preceding days, excluding the current day."""
    return features.add_daily_history(
        _quantities(spark, data_dir), HistorySpec((), windows, metrics)
    ).drop(QUANTITY)


def days_since_last_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days since each series last had positive net sales. Returns do not reset the count."""
    return features.add_days_since_last_sale(_quantities(spark, data_dir))


def promo_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag likely promotions: days with sales above the series' 75th percentile, which includes zero-sales days."""
    return features.add_promo_flag(_quantities(spark, data_dir))


def holiday_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the holiday calendar for the years the sales cover, with names normalized across years."""
    return prepare_calendar(
        read_holidays(spark, data_dir),
        daily.get_date_range(_read_valid_lines(spark, data_dir)),
    )


def holiday_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag holidays in the panel, and add the days until the next holiday and since the previous one."""
    holidays = HolidayDays.of(holiday_calendar(spark, data_dir))
    return holidays.add_to_days(
        daily.build_date_spine(_read_valid_lines(spark, data_dir))
    )


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add month, ISO week, year and the payday window (the 25th to the 1st) to the panel."""
    return daily.build_date_spine(_read_valid_lines(spark, data_dir)).withColumns(
        calendar_parts(F.col(DAY))
    )


def daily_feature_panel(
    spark: SparkSession,
    data_dir: str,
    *,
    lags: Sequence[int] = LAGS,
    windows: Sequence[int] = WINDOWS,
    metrics: Sequence[str] = METRICS,
) -> DataFrame:
    """Build the panel with cleaned, filled attributes and all generated features, for day-level models."""
    history = HistorySpec(lags, windows, metrics)
    return DailySales.from_lines(
        read_lines(spark, data_dir), read_holidays(spark, data_dir)
    ).daily_features(history)


def _read_valid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_lines(drop_columns(read_lines(spark, data_dir)))


def _quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.build_quantity_panel(_read_valid_lines(spark, data_dir))
