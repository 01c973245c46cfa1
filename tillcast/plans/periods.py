"""Jobs that aggregate transactions to one row per series and period."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillcast.columns import DAY, END, SPLIT, START
from tillcast.operators.cleaning import count_validation_errors, find_invalid_lines
from tillcast.operators.daily import IS_FILLED
from tillcast.operators.features import PROMO_THRESHOLD
from tillcast.operators.period_table import DailySales, generated_columns
from tillcast.operators.periods import DAYS_COVERED, LAST_DAY, period_features
from tillcast.operators.roles import ColumnRoles
from tillcast.runtime import cached, run_concurrently
from tillcast.settings import (
    LAGS,
    METRICS,
    PERIOD_DAYS,
    WINDOWS,
    HistorySpec,
    LineLayout,
    PeriodGrid,
)
from tillcast.sources import exports
from tillcast.sources.outputs import Output, publish
from tillcast.sources.sales_csv import read_sales_lines
from tillcast.sources.tables import PERIODS_TABLE, read_holidays, read_lines, read_table


def build_period_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    lags: Sequence[int] = LAGS,
    windows: Sequence[int] = WINDOWS,
    metrics: Sequence[str] = METRICS,
    period_days: int = PERIOD_DAYS,
    lines_csv: str | None = None,
    csv_schema: str | None = None,
) -> DataFrame:
    """Aggregate raw sales lines into a table of demand per store, item and period, with all generated features.

    Reads the ``till_lines`` table, or the CSV files at ``lines_csv``, and writes the result as Parquet and CSV.
    Invalid lines are quarantined, and the report counts validation errors and lists the columns by role.
    """
    history = HistorySpec(lags, windows, metrics)
    grid = PeriodGrid(period_days)
    lines = read_sales_lines(spark, data_dir, lines_csv, csv_schema)
    with publish(spark, output_dir) as output:
        periods = write_period_table(
            output, lines, read_holidays(spark, data_dir), history, grid
        )
        output.write_csv("period_rows_csv", periods)
    return periods


def build_period_table_open_schema(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    csv_folder: str | None = None,
    history: HistorySpec = HistorySpec(),
    grid: PeriodGrid = PeriodGrid(),
) -> DataFrame:
    """Build the period table directly from the store exports, keeping the union of their columns.

    Unknown columns are named after their lowercased headers, with types inferred from all their values. They are then
    filled and aggregated like prices or discounts, and become additional features. Codes remain strings.
    """
    reserved = (
        DAY,
        START,
        END,
        SPLIT,
        IS_FILLED,
        PROMO_THRESHOLD,
        DAYS_COVERED,
        LAST_DAY,
        *generated_columns(history),
    )
    with publish(spark, output_dir) as output:
        with cached(
            exports.parse_export_source(spark, data_dir, csv_folder)
        ) as parsed_df:
            limited_df = exports.enforce_column_limit(parsed_df)
            lines = output.write_table(
                "sales_lines", exports.open_schema_lines(limited_df, reserved)
            )
            output.write_table("rejected_exports", exports.get_rejects(limited_df))
        return write_period_table(
            output, lines, read_holidays(spark, data_dir), history, grid
        )


def period_totals(
    spark: SparkSession, data_dir: str, *, period_days: int = PERIOD_DAYS
) -> DataFrame:
    """Return total units per series and period, with period averages of the 1-day lag and 28-day rolling mean."""
    history = HistorySpec(lags=(1,), windows=(28,), metrics=("mean",))
    return period_features(
        read_lines(spark, data_dir), history, PeriodGrid(period_days)
    )


def weekly_period_features(
    spark: SparkSession,
    data_dir: str,
    *,
    lags: Sequence[int] = (7, 364),
    windows: Sequence[int] = (56,),
    metrics: Sequence[str] = ("mean", "std"),
    period_days: int = 7,
    anchor: str = "2024-01-01",
) -> DataFrame:
    """Build period features aligned to a fixed anchor date.

    Defaults to weeks starting on Monday, one-week and one-year lags, and an eight-week rolling window.
    The fixed anchor keeps period boundaries stable when older lines are backfilled.
    """
    history = HistorySpec(lags, windows, metrics)
    grid = PeriodGrid(period_days, anchor)
    return period_features(read_lines(spark, data_dir), history, grid).drop(
        DAYS_COVERED
    )


def shipment_period_features(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = "lineitem",
    keys: Sequence[str] = ("l_suppkey",),
    date: str = "l_shipdate",
    quantity: str = "l_quantity",
) -> DataFrame:
    """Build demand features from any table's key, date and quantity columns (default: shipped units per supplier)."""
    df = read_table(spark, data_dir, table, (*keys, date, quantity))
    history = HistorySpec(lags=(1,), windows=(7,), metrics=("sum",))
    return period_features(
        df, history, PeriodGrid(), LineLayout(keys, date, quantity)
    ).drop(DAYS_COVERED)


def write_period_table(
    output: Output,
    lines: DataFrame,
    holiday_dates: DataFrame,
    history: HistorySpec,
    grid: PeriodGrid,
) -> DataFrame:
    """Write the period table, quarantine table and report for the raw lines, and return the stored period table."""
    sales = DailySales.from_lines(lines, holiday_dates)
    periods, error_counts = run_concurrently(
        output.spark,
        lambda: output.write_table(PERIODS_TABLE, sales.period_table(history, grid)),
        lambda: count_validation_errors(
            output.write_table("quarantine", find_invalid_lines(lines))
        ),
    )
    roles = ColumnRoles.of(periods)
    output.report(
        period_anchor=grid.or_anchored_at(sales.span.first).anchor,
        period_days=grid.days,
        last_day=sales.span.last,
        faults=error_counts,
        generated_columns=generated_columns(history),
        numerical_columns=roles.numerical,
        categorical_columns=roles.categorical,
    )
    return periods
