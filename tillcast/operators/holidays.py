"""Holiday flags and distance features, precomputed per calendar day and joined as a lookup table."""

from __future__ import annotations

import datetime as dt
import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.columns import DAY
from tillcast.functions.dates import date_literal
from tillcast.operators.daily import DateRange
from tillcast.operators.lookup import Lookup, join_lookups
from tillcast.runtime import create_local_dataframe

HOLIDAY_DATE = "holiday_date"
IS_HOLIDAY = "is_holiday"
HOLIDAY_NAME = "holiday_name"
DAYS_TO_NEXT = "days_to_next_holiday"
DAYS_SINCE_LAST = "days_since_last_holiday"
HOLIDAY_FEATURES = (IS_HOLIDAY, HOLIDAY_NAME, DAYS_TO_NEXT, DAYS_SINCE_LAST)
NON_HOLIDAY_LABEL = "not_holiday"

_TRAILING_NUMBER = r"(?:\A| )[0-9]+\z"
_BYTES_PER_DAY = 96


def prepare_calendar(
    holidays_df: DataFrame, date_range: DateRange | None = None
) -> DataFrame:
    """Return one row per named holiday date, filtered to the calendar years of ``date_range`` if given.

    A trailing number (usually the year) is stripped from each name. Distinct names on the same date are sorted and
    concatenated.
    """
    valid_df = holidays_df.dropna(subset=[HOLIDAY_DATE, HOLIDAY_NAME])
    if date_range is not None:
        valid_df = valid_df.where(
            F.year(HOLIDAY_DATE).between(
                *[F.year(date_literal(day)) for day in date_range]
            )
        )
    names = F.sort_array(
        F.collect_set(F.regexp_replace(HOLIDAY_NAME, _TRAILING_NUMBER, ""))
    )
    return valid_df.groupBy(HOLIDAY_DATE).agg(
        F.array_join(names, "; ").alias(HOLIDAY_NAME)
    )


@dataclass(frozen=True)
class HolidayDays:
    """Lookup of the holiday name and the previous and next holidays for each day from the first holiday to the last.

    The table size depends only on the calendar, not on the sales data. ``fingerprint`` is the calendar's content hash.
    """

    lookup: Lookup
    first: dt.date | None
    last: dt.date | None
    fingerprint: str

    @classmethod
    def of(cls, calendar_df: DataFrame) -> HolidayDays:
        """Build the lookup from a prepared calendar with at most one row per date.

        Each holiday is exploded into one row per day up to, but not including, the next holiday.
        """
        entries = sorted(
            map(tuple, calendar_df.select(HOLIDAY_DATE, HOLIDAY_NAME).collect())
        )
        dates = [None, *(date for date, _ in entries), None]
        holidays_df = create_local_dataframe(
            calendar_df.sparkSession,
            [
                (*entry, dates[index], dates[index + 2])
                for index, entry in enumerate(entries)
            ],
            f"{HOLIDAY_DATE} date, {HOLIDAY_NAME} string, previous date, _next_holiday date",
        )
        date_sequence = F.sequence(
            HOLIDAY_DATE, F.coalesce(F.date_sub("_next_holiday", 1), HOLIDAY_DATE)
        )
        is_holiday = F.col("_day") == F.col(HOLIDAY_DATE)
        daily_df = holidays_df.withColumn("_day", F.explode(date_sequence)).select(
            "_day",
            F.when(is_holiday, F.col(HOLIDAY_NAME)).alias("_holiday_name"),
            F.when(is_holiday, F.col("previous"))
            .otherwise(F.col(HOLIDAY_DATE))
            .alias("_last_holiday"),
            "_next_holiday",
        )
        first = dates[1]
        last = dates[-2]
        serialized = repr(entries).encode()
        size_bytes = len(serialized) + _BYTES_PER_DAY * (
            (last - first).days if entries else 0
        )
        return cls(
            Lookup(daily_df, ["_day"], size_bytes),
            first,
            last,
            hashlib.sha256(serialized).hexdigest(),
        )

    def add_to_days(self, df: DataFrame, date_col: str = DAY) -> DataFrame:
        """Add the four holiday features for each row's date.

        Distances ignore a holiday on the date itself and are 0 when there is no previous or next holiday.
        """
        first = date_literal(self.first)
        last = date_literal(self.last)
        row_date = F.col(date_col)
        next_holiday = F.when(row_date < first, first).otherwise(F.col("_next_holiday"))
        last_holiday = F.when(row_date > last, last).otherwise(F.col("_last_holiday"))
        features = {
            IS_HOLIDAY: F.col("_holiday_name").isNotNull(),
            HOLIDAY_NAME: F.coalesce("_holiday_name", F.lit(NON_HOLIDAY_LABEL)),
            DAYS_TO_NEXT: F.coalesce(F.datediff(next_holiday, row_date), F.lit(0)),
            DAYS_SINCE_LAST: F.coalesce(F.datediff(row_date, last_holiday), F.lit(0)),
        }
        joined_df = join_lookups(df.withColumn("_day", row_date), self.lookup)
        return joined_df.withColumns(features).drop(*self.lookup.table.columns)

    def add_to_periods(
        self, df: DataFrame, last_day_col: str, num_days: Column
    ) -> DataFrame:
        """Add holiday features as of each period's last day; ``is_holiday`` considers all ``num_days`` days."""
        has_holiday = F.col(IS_HOLIDAY) | F.col(DAYS_SINCE_LAST).between(
            1, num_days - 1
        )
        return self.add_to_days(df, last_day_col).withColumn(IS_HOLIDAY, has_holiday)
