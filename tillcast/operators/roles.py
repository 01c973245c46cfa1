"""Classify period table columns as date, numerical or categorical, and select the model features."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, TimestampNTZType, TimestampType

from tillcast.columns import DAY, END, QUANTITY, SERIES_KEY, SPLIT, START, named
from tillcast.functions.aggregates import estimate_distinct

# Codes are identifiers with no meaningful magnitude, so they are treated as categorical.
_CODES = (*SERIES_KEY, "vendor_no")
_DATE_TYPES = (DateType, TimestampType, TimestampNTZType)


@dataclass(frozen=True)
class ColumnRoles:
    """Column names grouped by role. Roles are inferred from the schema, never from the data."""

    date: Sequence[str]
    numerical: Sequence[str]
    categorical: Sequence[str]

    @classmethod
    def of(cls, df: DataFrame) -> ColumnRoles:
        """Classify a DataFrame's columns by name and data type."""
        date, numerical, categorical = [], [], []
        for field in df.schema:
            if field.name in (DAY, START, END) or isinstance(
                field.dataType, _DATE_TYPES
            ):
                date.append(field.name)
            elif isinstance(field.dataType, NumericType) and field.name not in _CODES:
                numerical.append(field.name)
            else:
                categorical.append(field.name)
        return cls(date, numerical, categorical)


def feature_columns(df: DataFrame, target: str = QUANTITY) -> list[str]:
    """Return the feature columns in schema order, excluding the series key, date, target and split columns."""
    excluded = {*SERIES_KEY, *ColumnRoles.of(df).date, target, SPLIT}
    return [name for name in df.columns if name not in excluded]


def numeric_features(df: DataFrame, target: str = QUANTITY) -> list[str]:
    """Return the numeric features to scale."""
    numerical = ColumnRoles.of(df).numerical
    return [name for name in feature_columns(df, target) if name in numerical]


def boolean_features(df: DataFrame) -> list[str]:
    """Return the boolean features, which pass through preprocessing unchanged."""
    return [name for name, dtype in df.dtypes if dtype == "boolean"]


def text_features(df: DataFrame) -> list[str]:
    """Return the non-boolean categorical features to encode."""
    cols_to_encode = set(ColumnRoles.of(df).categorical) - set(boolean_features(df))
    return [name for name in feature_columns(df) if name in cols_to_encode]


def describe_columns(df: DataFrame) -> DataFrame:
    """Return each column's role and null count."""
    role_by_column = {
        name: role for role, names in vars(ColumnRoles.of(df)).items() for name in names
    }

    def build_aggs(name: str) -> list[Column]:
        return [F.lit(role_by_column[name]), F.count_if(F.isnull(named(name)))]

    return aggregate_per_column(
        df, df.columns, build_aggs, ("column_name", "column_role", "null_rows")
    )


def estimate_levels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's exact non-null count and approximate distinct count."""

    def build_aggs(name: str) -> list[Column]:
        return [F.count(named(name)), estimate_distinct(named(name))]

    return aggregate_per_column(
        df, columns, build_aggs, ("column_name", "filled_rows", "level_count")
    )


def aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    build_aggs: Callable[[str], Sequence[Column]],
    output_cols: Sequence[str],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Compute the same aggregates for multiple columns in a single scan.

    Returns one row per group and column, with the column name and its aggregates in ``output_cols``.
    """
    entries = [F.struct(F.lit(name), *build_aggs(name)) for name in columns]
    stacked_df = (
        df.groupBy(*group_by)
        .agg(F.array(entries).alias("entries"))
        .select(*group_by, F.inline_outer("entries"))
    )
    return stacked_df.toDF(*group_by, *output_cols)
