"""Time-based splits. Split labels go in the ``side`` column, so features, target and keys stay in one DataFrame."""

import datetime as dt
from collections.abc import Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.columns import (
    END,
    PERIOD_KEY,
    SERIES_NAMES,
    SPLIT,
    TEST,
    TRAIN,
    VALID,
    get_existing_columns,
)
from tillcast.errors import InputError, require_columns, require_count
from tillcast.functions.dates import (
    date_literal,
    in_years,
    subtract_interval,
    normalise_years,
)
from tillcast.operators.cleaning import parse_date_column
from tillcast.settings import Years


class Cutoffs(NamedTuple):
    """Start dates of the validation and test windows of a trailing split; None for an empty table."""

    valid: dt.date | None
    test: dt.date | None


def split_by_years(
    df: DataFrame, test_years: Years, valid_years: int = 0, date: str = END
) -> DataFrame:
    """Label rows as train, validation or test by year.

    Validation covers the ``valid_years`` years before the earliest test year. All remaining years are used for
    training, including those after a test year.
    """
    require_count(valid_years, "number of validation years", minimum=0)
    years = normalise_years(test_years)
    if not years:
        raise InputError("Give at least one test year.")
    date_col = _split_day(df, date)
    validation_years = range(years[0] - valid_years, years[0])
    label = (
        F.when(in_years(date_col, years), TEST)
        .when(in_years(date_col, validation_years), VALID)
        .otherwise(TRAIN)
    )
    return df.withColumn(SPLIT, label)


def trailing_cutoffs(
    df: DataFrame, lengths: Mapping[str, Sequence[int]], date: str = END
) -> dict[str, Cutoffs]:
    """Compute the cutoffs for each time unit's test and validation lengths in a single scan.

    The test window extends back from the table's latest date, and the validation window from the test cutoff.
    """
    max_date = F.max(_split_day(df, date))
    cutoffs = []
    for unit, (test_length, valid_length) in lengths.items():
        require_count(test_length, "test length", minimum=0)
        require_count(valid_length, "validation length", minimum=0)
        test_start = subtract_interval(max_date, test_length, unit)
        cutoffs.append(
            F.struct(subtract_interval(test_start, valid_length, unit), test_start)
        )
    return {
        unit: Cutoffs(*dates)
        for unit, dates in zip(lengths, df.agg(*cutoffs).first(), strict=True)
    }


def split_at_cutoffs(
    df: DataFrame, cutoffs: Cutoffs, date: str = END, split_col: str = SPLIT
) -> DataFrame:
    """Label rows as test or validation using the cutoffs as inclusive start dates, and earlier rows as train."""
    date_col = _split_day(df, date)
    label = F.when(date_col >= date_literal(cutoffs.test), TEST).when(
        date_col >= date_literal(cutoffs.valid), VALID
    )
    return df.withColumn(split_col, label.otherwise(TRAIN))


def filter_by_side(df: DataFrame, split: str) -> DataFrame:
    """Return the rows in the given split."""
    return df.where(F.col(SPLIT) == split)


def holdout_metadata(df: DataFrame) -> DataFrame:
    """Return the keys, start and end dates, and any available name columns of the test rows."""
    return filter_by_side(df, TEST).select(
        *PERIOD_KEY, *get_existing_columns(df, SERIES_NAMES)
    )


def summarize_sides(
    df: DataFrame, date: str = END, split_col: str = SPLIT
) -> dict[str, dict[str, Any]]:
    """Return the row count and distinct years of each non-empty split."""
    distinct_years = F.sort_array(F.collect_set(F.year(_split_day(df, date))))
    summary = df.groupBy(split_col).agg(F.count("*"), distinct_years).collect()
    return {
        split: {"rows": count, "years": years}
        for split, count, years in sorted(summary)
    }


def _split_day(df: DataFrame, date: str) -> Column:
    require_columns(df, [date], "the rows to split")
    return parse_date_column(df, date)
