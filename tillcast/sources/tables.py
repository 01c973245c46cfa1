"""Readers for a data folder's input tables. Each is stored as ``<name>.parquet``, either a file or a folder."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tillcast.columns import (
    ACTUAL,
    PERIOD_KEY,
    PREDICTED,
    QUANTITY,
    SALE_DATE,
    SERIES_KEY,
    SPLIT,
)
from tillcast.errors import require_columns
from tillcast.sources.files import require_path

LINES_TABLE = "till_lines"
EXPORTS_TABLE = "export_files"
HOLIDAYS_TABLE = "holiday_dates"
PERIODS_TABLE = "period_rows"
SPLITS_TABLE = "split_rows"
FORECASTS_TABLE = "forecast_rows"

_BASE_REQUIRED_COLUMNS = {
    LINES_TABLE: (SALE_DATE, *SERIES_KEY, QUANTITY),
    EXPORTS_TABLE: ("file_id", "csv_text"),
    HOLIDAYS_TABLE: ("holiday_date", "holiday_name"),
    PERIODS_TABLE: (*PERIOD_KEY, QUANTITY),
    SPLITS_TABLE: ("row_no", "dataset", SPLIT, *PERIOD_KEY),
    FORECASTS_TABLE: (*PERIOD_KEY, "kind", ACTUAL, PREDICTED),
}


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, required_columns: Iterable[str] = ()
) -> DataFrame:
    """Read a table, raising a descriptive error if the table or a required column is missing."""
    df = spark.read.parquet(
        require_path(spark, get_table_path(data_dir, name), f"the table {name}")
    )
    require_columns(
        df,
        dict.fromkeys((*_BASE_REQUIRED_COLUMNS.get(name, ()), *required_columns)),
        f"the table {name}",
    )
    return df


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw sales lines."""
    return read_table(spark, data_dir, LINES_TABLE)


def read_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the store CSV exports, one row per delivered file."""
    return read_table(spark, data_dir, EXPORTS_TABLE)


def read_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the user-supplied holiday calendar."""
    return read_table(spark, data_dir, HOLIDAYS_TABLE)


def read_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the period table: one row per series and period, with its total quantity and features."""
    return read_table(spark, data_dir, PERIODS_TABLE)


def read_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the train and test sets submitted for audit."""
    return read_table(spark, data_dir, SPLITS_TABLE)


def read_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored one-step and recursive forecasts, with the actual quantities."""
    return read_table(spark, data_dir, FORECASTS_TABLE)
