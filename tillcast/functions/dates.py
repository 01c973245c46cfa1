"""Calendar features and period arithmetic."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillcast.columns import END, START
from tillcast.errors import require_choice
from tillcast.settings import TIME_UNITS, PeriodGrid, Years

CALENDAR_FEATURES = ("cal_month", "iso_week", "cal_year", "is_payday_window")

# Salaries are paid from this day of the month through the first of the next month.
_PAYDAY = 25


def date_literal(day: dt.date | str | None) -> Column:
    """Return a date literal, or a null of type date if ``day`` is None."""
    return F.lit(None if day is None else str(day)).cast("date")


def calendar_parts(day: Column) -> dict[str, Column]:
    """Return a date's month, ISO week, calendar year (not ISO year) and payday window flag, keyed by feature name."""
    day_of_month = F.dayofmonth(day)
    is_payday_window = (day_of_month >= _PAYDAY) | (day_of_month == 1)
    return dict(
        zip(
            CALENDAR_FEATURES,
            (F.month(day), F.weekofyear(day), F.year(day), is_payday_window),
            strict=True,
        )
    )


def period_start(day: Column, grid: PeriodGrid) -> Column:
    """Return the start date of the period containing ``day``, which may be before or after the grid's anchor."""
    return F.date_sub(
        day, F.pmod(F.datediff(day, date_literal(grid.anchor)), grid.days)
    )


def period_end(start_date: Column, grid: PeriodGrid) -> Column:
    """Return the inclusive end date of the period that begins on ``start_date``."""
    return F.date_add(start_date, grid.days - 1)


def period_length() -> Column:
    """Return the number of days in a row's period."""
    return F.datediff(END, START) + 1


def subtract_interval(day: Column, length: int, unit: str) -> Column:
    """Subtract ``length`` months, weeks or years from a date, clamping to the end of the target month if needed."""
    require_choice(unit, TIME_UNITS, "time unit")
    if unit == "weeks":
        return F.date_sub(day, 7 * length)
    return F.add_months(day, -length * (12 if unit == "years" else 1))


def normalise_years(years: Years) -> list[int]:
    """Convert one or more years to a sorted, deduplicated list."""
    return [years] if isinstance(years, int) else sorted(set(years))


def in_years(day: Column, years: Years) -> Column:
    """Check whether a date is in one of ``years``. Uses date ranges so Parquet filter pushdown can skip row groups."""
    condition = F.lit(False)
    for year in normalise_years(years):
        condition |= day.between(
            date_literal(dt.date(year, 1, 1)), date_literal(dt.date(year, 12, 31))
        )
    return condition
