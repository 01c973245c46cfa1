"""Aggregate a daily panel into fixed periods."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

from tillcast.columns import (
    DAY,
    END,
    DAYS_SINCE_LAST_SALE,
    QUANTITY,
    SERIES_KEY,
    START,
    named,
    get_columns_except,
)
from tillcast.functions.dates import period_end, period_start
from tillcast.operators.cleaning import filter_valid_lines
from tillcast.operators.daily import get_date_range, build_quantity_panel
from tillcast.operators.features import add_daily_history
from tillcast.operators.holidays import IS_HOLIDAY
from tillcast.settings import HistorySpec, LineLayout, PeriodGrid

DAYS_COVERED = "days_covered"
LAST_DAY = "last_day"

_AVERAGED_PREFIXES = ("lag_", "rolling_", DAYS_SINCE_LAST_SALE)


def roll_up(
    panel_df: DataFrame, grid: PeriodGrid, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Aggregate to one row per series and period, adding ``days_covered`` and ``last_day``.

    The quantity is summed, history features are averaged, ``is_holiday`` is true if any day is a holiday, and every
    other column takes its latest non-null value. Partial periods are not rescaled.

    Aggregating string columns would force a sort aggregation over all daily rows. Instead, a first hash aggregation
    groups by the string columns, which rarely change within a period, and a second aggregation merges the few
    remaining rows. Neither requires a shuffle if the panel is partitioned by series.
    """
    dtypes = {field.name: field.dataType for field in panel_df.schema}
    string_cols = []
    partial_aggs = [
        F.count("*").alias(DAYS_COVERED),
        F.max(DAY).alias(LAST_DAY),
        F.sum(QUANTITY).alias(QUANTITY),
    ]
    final_aggs = []
    for index, name in enumerate(get_columns_except(panel_df, (*keys, DAY, QUANTITY))):
        column = named(name)
        if name == IS_HOLIDAY:
            partial_aggs.append(F.max(column).alias(name))
            final_aggs.append(F.max(column).alias(name))
        elif isinstance(dtypes[name], NumericType) and name.startswith(
            _AVERAGED_PREFIXES
        ):
            partial_aggs.append(F.sum(column).alias(name))
            final_aggs.append((F.sum(column) / F.sum(DAYS_COVERED)).alias(name))
        elif isinstance(dtypes[name], NumericType | BooleanType):
            value_date = F.when(column.isNotNull(), F.col(DAY))
            partial_aggs += [
                F.max_by(column, value_date).alias(name),
                F.max(value_date).alias(f"_known_on_{index}"),
            ]
            final_aggs.append(F.max_by(column, f"_known_on_{index}").alias(name))
        else:
            string_cols.append(column)
            final_aggs.append(
                F.max_by(column, F.when(column.isNotNull(), F.col(LAST_DAY))).alias(
                    name
                )
            )
    partial_df = panel_df.groupBy(
        *keys, period_start(F.col(DAY), grid).alias(START), *string_cols
    ).agg(*partial_aggs)
    return partial_df.groupBy(*keys, START).agg(
        period_end(F.col(START), grid).alias(END),
        F.sum(DAYS_COVERED).cast("int").alias(DAYS_COVERED),
        F.max(LAST_DAY).alias(LAST_DAY),
        F.sum(QUANTITY).alias(QUANTITY),
        *final_aggs,
    )


def period_features(
    lines_df: DataFrame,
    history: HistorySpec,
    grid: PeriodGrid,
    layout: LineLayout = LineLayout(),
) -> DataFrame:
    """Compute period totals and averaged history features for any transaction table.

    A grid without an anchor starts on the earliest date across all series.
    """
    valid_df = filter_valid_lines(lines_df, layout)
    if grid.anchor is None:
        grid = grid.or_anchored_at(get_date_range(valid_df).first)
    panel_df = add_daily_history(
        build_quantity_panel(valid_df, layout.keys), history, layout.keys
    )
    return roll_up(panel_df, grid, layout.keys).drop(LAST_DAY)
