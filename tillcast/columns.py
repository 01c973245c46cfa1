"""Shared column names and helpers for safely referencing columns whose names come from the data."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SITE = "site_no"
ITEM = "item_no"
SERIES_KEY = (SITE, ITEM)
SERIES_NAMES = ("site_name", "item_name")

LINE_NO = "line_no"
LOADED_AT = "loaded_at"
READ_ERRORS = "read_faults"
SALE_DATE = "sale_date"
DAY = "sale_day"
QUANTITY = "quantity"
DAYS_SINCE_LAST_SALE = "days_since_last_sale"

START = "start_date"
END = "end_date"
PERIOD_KEY = (*SERIES_KEY, START, END)

SPLIT = "side"
TRAIN, VALID, TEST = "train", "valid", "test"

ACTUAL = "actual_quantity"
PREDICTED = "predicted_quantity"
PREDICTED_ONE_STEP = "predicted_quantity_normal"
PREDICTED_RECURSIVE = "predicted_quantity_recursive"


def quote_identifier(name: str) -> str:
    """Quote a name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Return the column with this exact name, even if the name contains dots or backticks."""
    return F.expr(quote_identifier(name))


def get_columns_except(df: DataFrame, excluded: Iterable[str]) -> list[str]:
    """Return the DataFrame's column names in schema order, omitting those in ``excluded``."""
    excluded = set(excluded)
    return [name for name in df.columns if name not in excluded]


def get_existing_columns(df: DataFrame, requested: Iterable[str]) -> list[str]:
    """Return the requested column names that exist in the DataFrame, in the requested order."""
    available = set(df.columns)
    return [name for name in requested if name in available]
