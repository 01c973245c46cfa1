"""Build a dense daily panel from valid sales lines.

Lines are aggregated to daily rows before partitioning by series. That aggregation combines on the map side and
shuffles by series and day, which spreads out a skewed series, even one with a third of all lines, and leaves each
series with at most one row per calendar day. All later steps share a single partitioning by series.
"""

import datetime as dt
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillcast.columns import (
    DAY,
    LINE_NO,
    QUANTITY,
    SERIES_KEY,
    named,
    get_columns_except,
)
from tillcast.functions.aggregates import first_non_null, total
from tillcast.runtime import choose_num_partitions

IS_FILLED = "is_filled"


class DateRange(NamedTuple):
    """The earliest and latest day of a table; both None if it is empty."""

    first: dt.date | None
    last: dt.date | None


def get_date_range(df: DataFrame) -> DateRange:
    """Return the earliest and latest ``sale_day``."""
    return DateRange(*df.agg(F.min(DAY), F.max(DAY)).first())


def series_window(
    keys: Sequence[str] = SERIES_KEY, time_column: str = DAY
) -> WindowSpec:
    """Return a time-ordered window per series. The last key has the highest cardinality, so it leads to sort faster."""
    return Window.partitionBy(*reversed(keys)).orderBy(time_column)


def repartition_by_series(df: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Repartition by the series keys.

    The partition count is explicit because downstream work is far larger than the shuffle size suggests, and adaptive
    query execution (AQE) would coalesce partitions based on that size alone.
    """
    return df.repartition(choose_num_partitions(df), *keys)


def aggregate_daily(lines: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Sum the quantity per series and day, taking each other column's first non-null value by ``line_no``.

    Without ``line_no`` the minimum is used, so the result is deterministic regardless of row order.
    """
    has_line_no = LINE_NO in lines.columns
    attributes = get_columns_except(lines, (*keys, DAY, QUANTITY, LINE_NO))
    attribute_aggs = [
        (
            first_non_null(named(name), F.col(LINE_NO))
            if has_line_no
            else F.min(named(name))
        ).alias(name)
        for name in attributes
    ]
    daily_df = lines.groupBy(*reversed(keys), DAY).agg(
        total(QUANTITY).alias(QUANTITY), *attribute_aggs
    )
    return daily_df.select(*keys, DAY, QUANTITY, *map(named, attributes))


def fill_attributes(daily_df: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Forward-fill null attributes within each series, and backfill leading nulls from the first non-null value."""
    running_window = series_window(keys).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = series_window(keys).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return daily_df.withColumns(
        {
            name: F.coalesce(
                F.last(named(name), True).over(running_window),
                F.first(named(name), True).over(full_window),
            )
            for name in get_columns_except(daily_df, (*keys, DAY, QUANTITY))
        }
    )


def densify(daily_df: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Add the missing days within each series' date range, with quantity 0 and ``is_filled`` true.

    Each observed row is exploded over the gap that follows it, which also forward-fills its attributes without a join.
    """
    gap_days = F.datediff(F.lead(DAY).over(series_window(keys)), DAY) - 1
    exploded_df = daily_df.withColumn(
        "_gap", F.coalesce(gap_days, F.lit(0))
    ).withColumn("_offset", F.explode(F.sequence(F.lit(0), "_gap")))
    is_filled = F.col("_offset") > 0
    quantity = F.when(is_filled, 0.0).otherwise(F.col(QUANTITY))
    filled_df = exploded_df.withColumns(
        {DAY: F.date_add(DAY, "_offset"), QUANTITY: quantity, IS_FILLED: is_filled}
    )
    return filled_df.drop("_gap", "_offset")


def build_daily_panel(
    daily_df: DataFrame, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Build a dense panel with filled attributes from daily aggregates, partitioned by series."""
    return densify(
        fill_attributes(repartition_by_series(daily_df, keys), keys), keys
    ).drop(IS_FILLED)


def build_quantity_panel(
    lines: DataFrame, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Build a dense daily panel from valid lines, keeping only the keys, day and quantity."""
    return build_daily_panel(
        aggregate_daily(lines.select(*keys, DAY, QUANTITY), keys), keys
    )


def spans(lines: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Return each series' first and last day, its length in days and its number of missing days."""
    span_days = F.datediff(F.max(DAY), F.min(DAY)) + 1
    return lines.groupBy(*keys).agg(
        F.min(DAY).alias("first_day"),
        F.max(DAY).alias("last_day"),
        span_days.alias("span_days"),
        (span_days - F.count_distinct(DAY)).cast("int").alias("missing_days"),
    )


def build_date_spine(lines: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Generate a (keys, day) row for every day in each series' date range. Only one row per series is shuffled."""
    bounds = lines.groupBy(*keys).agg(
        F.min(DAY).alias("first_day"), F.max(DAY).alias("last_day")
    )
    # With only the keys, Spark would optimize this shuffle away and explode all series in a few coalesced partitions.
    repartitioned_df = repartition_by_series(bounds, (*keys, "first_day"))
    return repartitioned_df.select(
        *keys, F.explode(F.sequence("first_day", "last_day")).alias(DAY)
    )
