"""End-to-end feature pipeline from cleaned sales lines to the daily feature panel or the period table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.columns import (
    DAY,
    DAYS_SINCE_LAST_SALE,
    ITEM,
    PERIOD_KEY,
    QUANTITY,
    SALE_DATE,
    SERIES_KEY,
    SITE,
    named,
    get_columns_except,
)
from tillcast.functions.dates import (
    CALENDAR_FEATURES,
    calendar_parts,
    period_end,
    period_start,
)
from tillcast.operators.cleaning import (
    parse_date_column,
    drop_columns,
    parse_percentages,
    filter_valid_lines,
)
from tillcast.operators.daily import (
    DateRange,
    series_window,
    repartition_by_series,
    aggregate_daily,
    build_daily_panel,
    densify,
    fill_attributes,
)
from tillcast.operators.features import IS_PROMO, add_sales_features
from tillcast.operators.holidays import HOLIDAY_FEATURES, HolidayDays, prepare_calendar
from tillcast.operators.lookup import Lookup
from tillcast.operators.names import (
    code_and_name_pairs,
    lookup_name_columns,
    build_name_lookups,
    with_names,
)
from tillcast.operators.packed_series import (
    ATTRIBUTES,
    fits_one_loop,
    packed_sales_features,
)
from tillcast.operators.periods import DAYS_COVERED, LAST_DAY, roll_up
from tillcast.runtime import checkpoint, run_concurrently
from tillcast.settings import HistorySpec, PeriodGrid


def generated_columns(history: HistorySpec = HistorySpec()) -> list[str]:
    """Return the names of the generated feature columns (27 with the default settings)."""
    return [
        *history.columns,
        DAYS_SINCE_LAST_SALE,
        *HOLIDAY_FEATURES,
        *CALENDAR_FEATURES,
        IS_PROMO,
    ]


@dataclass(frozen=True)
class DailySales:
    """Daily sales aggregates, with the chain-wide lookups and date range needed to build features.

    ``days`` omits store and item names, which depend only on the code and are joined from lookups.
    """

    days: DataFrame
    names: Sequence[Lookup]
    span: DateRange
    holidays: HolidayDays

    @classmethod
    def from_lines(cls, lines_df: DataFrame, holidays_df: DataFrame) -> DailySales:
        """Clean raw sales lines and aggregate them by day.

        Names and the date range come from one column-pruned scan; the daily aggregation is evaluated lazily.
        """
        cleaned_df = parse_percentages(drop_columns(lines_df))
        valid_df = filter_valid_lines(cleaned_df)
        stats_df = _aggregate_name_stats(cleaned_df)

        def build_calendar() -> tuple[DateRange, HolidayDays]:
            date_range = DateRange(
                *stats_df.agg(F.min("first_day"), F.max("last_day")).first()
            )
            return date_range, HolidayDays.of(prepare_calendar(holidays_df, date_range))

        def build_lookups() -> list[Lookup]:
            lookups = build_name_lookups(stats_df, weight="lines")
            return [
                replace(
                    lookup, key_weights=stats_df.select(*lookup.keys, "lines").dropna()
                )
                for lookup in lookups
            ]

        name_lookups, (date_range, holidays) = run_concurrently(
            lines_df.sparkSession, build_lookups, build_calendar
        )
        return cls(
            aggregate_daily(valid_df.drop(*lookup_name_columns(name_lookups))),
            name_lookups,
            date_range,
            holidays,
        )

    def daily_features(self, history: HistorySpec = HistorySpec()) -> DataFrame:
        """Build the gap-filled daily panel with filled attributes and all generated features."""
        panel_df = add_sales_features(
            build_daily_panel(with_names(self.days, self.names)), history
        )
        features_df = self.holidays.add_to_days(panel_df).withColumns(
            calendar_parts(F.col(DAY))
        )
        return self._in_order(features_df, (*SERIES_KEY, DAY), history)

    def period_table(
        self, history: HistorySpec = HistorySpec(), grid: PeriodGrid = PeriodGrid()
    ) -> DataFrame:
        """Roll the daily features up to periods, starting from the earliest date unless the grid is anchored.

        Names, holidays and calendar features depend only on a period's codes and last day, so they are added after the
        roll-up, when there are far fewer rows.
        """
        periods_df = self._rolled_up(
            history, grid.or_anchored_at(self.span.first)
        ).select("*", f"{ATTRIBUTES}.*")
        with_holidays_df = self.holidays.add_to_periods(
            periods_df, LAST_DAY, F.col(DAYS_COVERED)
        )
        features_df = with_names(
            with_holidays_df.withColumns(calendar_parts(F.col(LAST_DAY))), self.names
        )
        return self._in_order(features_df, PERIOD_KEY, history)

    def _rolled_up(self, history: HistorySpec, grid: PeriodGrid) -> DataFrame:
        """Compute the sales features and attributes struct for each period.

        Long rolling windows and wide tables fall back to the slower window function implementation.
        """
        filled_df = fill_attributes(repartition_by_series(self.days))
        attributes = self._attributes(history)
        if fits_one_loop(filled_df, history):
            return roll_up(
                packed_sales_features(filled_df, attributes, history, grid),
                grid,
                (*SERIES_KEY, ATTRIBUTES),
            )
        return roll_up(
            add_sales_features(
                _build_compact_panel(filled_df, attributes, grid), history
            ),
            grid,
        )

    def _attributes(self, history: HistorySpec) -> list[str]:
        """Return the attribute columns, excluding any whose name collides with a generated feature."""
        return get_columns_except(
            self.days, (*SERIES_KEY, DAY, QUANTITY, *generated_columns(history))
        )

    def _in_order(
        self, rows: DataFrame, key: Sequence[str], history: HistorySpec
    ) -> DataFrame:
        attributes = lookup_name_columns(self.names) + self._attributes(history)
        return rows.select(
            *key,
            QUANTITY,
            *[named(name) for name in attributes],
            *generated_columns(history),
        )


def _build_compact_panel(
    filled_df: DataFrame, attributes: Sequence[str], grid: PeriodGrid
) -> DataFrame:
    """Build the daily panel with an attributes struct that is populated only on each period's last day.

    After filling, the roll-up needs only that day's attributes, so other rows stay narrow for the window functions.
    """
    with_next_day_df = filled_df.withColumn(
        "_next_day", F.lead(DAY).over(series_window())
    )
    is_last_day = F.isnull("_next_day") | (
        F.col(DAY) == period_end(period_start(F.col(DAY), grid), grid)
    )
    attrs = F.when(is_last_day, F.struct([named(name) for name in attributes]))
    return densify(with_next_day_df).select(
        *SERIES_KEY, DAY, QUANTITY, attrs.alias(ATTRIBUTES)
    )


def _aggregate_name_stats(df: DataFrame) -> DataFrame:
    """For each code and name variant, count all lines and find the first and last date among the valid ones."""
    pairs = code_and_name_pairs(df) or [(SITE,)]
    parsed_df = df.withColumn(
        DAY,
        F.when(F.isnotnull(SITE) & F.isnotnull(ITEM), parse_date_column(df, SALE_DATE)),
    )
    grouped = parsed_df.groupingSets(
        pairs, *[column for pair in pairs for column in pair]
    )
    date_bounds = F.min(DAY).alias("first_day"), F.max(DAY).alias("last_day")
    return checkpoint(grouped.agg(F.count("*").alias("lines"), *date_bounds))
