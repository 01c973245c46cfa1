"""Jobs that split a period table into time-based train, validation and test sets. Periods are assigned by end date."""

from collections.abc import Mapping, Sequence
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession

from tillcast.columns import (
    END,
    PERIOD_KEY,
    QUANTITY,
    SERIES_NAMES,
    SPLIT,
    get_existing_columns,
)
from tillcast.operators import splits
from tillcast.runtime import run_concurrently
from tillcast.settings import TEST_YEARS, TIME_UNITS, Years
from tillcast.sources.outputs import publish
from tillcast.sources.split_files import (
    TEST_METADATA,
    read_split_files,
    write_split_files,
)
from tillcast.sources.tables import read_periods

_TEST_AND_VALID_LENGTHS = MappingProxyType(
    {"months": (2, 1), "weeks": (2, 4), "years": (1, 1)}
)


def split_years(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    test_years: Years = TEST_YEARS,
    date: str = END,
) -> DataFrame:
    """Hold out whole calendar years for testing, train on the rest, and write metadata identifying each test row."""
    df = splits.split_by_years(read_periods(spark, data_dir), test_years, date=date)
    with publish(spark, output_dir) as output:
        run_concurrently(
            spark,
            lambda: output.write_csv(TEST_METADATA, splits.holdout_metadata(df)),
            lambda: output.report(sides=splits.summarize_sides(df, date)),
        )
    return df.select(
        *PERIOD_KEY, *get_existing_columns(df, SERIES_NAMES), QUANTITY, SPLIT
    )


def split_years_valid(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    test_years: Years = 2024,
    valid_years: int = 1,
) -> DataFrame:
    """Split by calendar year, validating on the years just before the earliest test year."""
    df = splits.split_by_years(read_periods(spark, data_dir), test_years, valid_years)
    with publish(spark, output_dir) as output:
        output.report(sides=splits.summarize_sides(df))
    return df.select(*PERIOD_KEY, QUANTITY, SPLIT)


def split_trailing(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    test_length: int = 2,
    units: Sequence[str] = TIME_UNITS,
    date: str = END,
) -> DataFrame:
    """Hold out the table's last months, weeks or years as the test set. Each unit gets a ``side_<unit>`` column."""
    return split_trailing_valid(
        spark,
        data_dir,
        output_dir,
        lengths=dict.fromkeys(units, (test_length, 0)),
        date=date,
    )


def split_trailing_valid(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    lengths: Mapping[str, Sequence[int]] = _TEST_AND_VALID_LENGTHS,
    date: str = END,
) -> DataFrame:
    """Hold out a trailing test window and a validation window just before it, and report cutoffs and row counts.

    ``lengths`` maps each time unit to its test and validation lengths. Each unit gets a ``side_<unit>`` column.
    """
    df = read_periods(spark, data_dir)
    split_cols = [f"{SPLIT}_{unit}" for unit in lengths]
    cutoffs = splits.trailing_cutoffs(df, lengths, date)
    for split_col, unit_cutoffs in zip(split_cols, cutoffs.values(), strict=True):
        df = splits.split_at_cutoffs(df, unit_cutoffs, date, split_col)
    row_counts = (
        df.unpivot([], split_cols, "split", SPLIT)
        .groupBy("split", SPLIT)
        .count()
        .collect()
    )
    with publish(spark, output_dir) as output:
        output.report(
            cutoffs={
                unit: unit_cutoffs._asdict() for unit, unit_cutoffs in cutoffs.items()
            },
            rows={
                f"{col_name} {split_name}": count
                for col_name, split_name, count in sorted(row_counts)
            },
        )
    return df.select(*PERIOD_KEY, *split_cols)


def store_and_reload_splits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    test_years: Years = TEST_YEARS,
) -> DataFrame:
    """Export the period table to train and test CSV directories, and read it back as a downstream job would."""
    with publish(spark, output_dir) as output:
        write_split_files(
            output, splits.split_by_years(read_periods(spark, data_dir), test_years)
        )
    return read_split_files(spark, output.root).rows
