"""Jobs that forecast with a trained model, loaded from the ``tree_nodes`` table or from ``model_dir``."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.columns import END, PERIOD_KEY, PREDICTED, QUANTITY, START
from tillcast.errors import require_count, require_rows
from tillcast.functions.dates import date_literal, in_years
from tillcast.models import recursion
from tillcast.models.backtest import (
    run_one_step_backtest,
    run_combined_backtest,
    write_backtest,
)
from tillcast.models.demand import DemandModel, load_model
from tillcast.models.scoring import Features, Scorer
from tillcast.operators.evaluation import EXPORT_ORDER
from tillcast.operators.features import add_period_history
from tillcast.operators.holidays import HolidayDays, prepare_calendar
from tillcast.runtime import run_concurrently
from tillcast.settings import HORIZON, TEST_YEARS, HistorySpec, Years
from tillcast.sources.outputs import Output, publish
from tillcast.sources.tables import read_holidays, read_periods


def _damped_average(features: Features) -> np.ndarray:
    """Average the previous total and the rolling mean, with a volatility penalty and a small payday uplift."""
    level = 0.5 * features["lag_1"] + 0.5 * features["rolling_mean_28"]
    return (
        level - 0.25 * features["rolling_std_7"] + 0.125 * features["is_payday_window"]
    )


DAMPED_AVERAGE = Scorer(
    ("lag_1", "rolling_mean_28", "rolling_std_7", "is_payday_window"), _damped_average
)


def backtest_one_step(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    test_years: Years = TEST_YEARS,
    model_dir: str | None = None,
) -> DataFrame:
    """Score each test period on its observed features to measure the model's best-case accuracy.

    Writes error metrics, the first 100 data points and the predictions as CSV sorted by store, item and end date.
    """
    periods = read_periods(spark, data_dir)
    is_test = in_years(F.col(END), test_years)
    model = load_model(spark, data_dir, model_dir)
    require_rows(periods.where(is_test), "test rows")
    with publish(spark, output_dir) as output:
        return write_backtest(output, run_one_step_backtest(model, periods, is_test))


def backtest_recursive(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    test_years: Years = TEST_YEARS,
    model_dir: str | None = None,
) -> DataFrame:
    """Run a recursive backtest alongside the one-step backtest.

    As in production, each recursive forecast feeds into the next period. Writes error metrics for both methods, the
    first 100 data points and each method's predictions as sorted CSV.
    """
    periods = read_periods(spark, data_dir)
    is_test = in_years(F.col(END), test_years)
    model = load_model(spark, data_dir, model_dir)
    require_rows(periods.where(is_test), "test rows")
    with publish(spark, output_dir) as output:
        return write_backtest(output, run_combined_backtest(model, periods, is_test))


def forecast_seed(
    spark: SparkSession,
    data_dir: str,
    *,
    test_years: Years = TEST_YEARS,
    depth: int = HistorySpec().depth,
) -> DataFrame:
    """Return each test series' initial recursive forecast state: its latest training totals and idle counter."""
    require_count(depth, "history depth")
    is_test = in_years(F.col(END), test_years)
    return recursion.pack_series(
        read_periods(spark, data_dir), ~is_test, is_test, (), depth
    ).drop("steps")


def history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive lag and rolling features from earlier period totals only, avoiding target leakage.

    By contrast, the period table's lag and rolling features are means of daily values that overlap the target period.
    """
    return add_period_history(
        read_periods(spark, data_dir).select(*PERIOD_KEY, QUANTITY)
    )


def forecast_recursive_custom_scorer(
    spark: SparkSession,
    data_dir: str,
    *,
    scorer: Scorer = DAMPED_AVERAGE,
    test_years: Years = TEST_YEARS,
) -> DataFrame:
    """Run the recursive forecast with a custom scorer instead of the tree model, returning the state at each step."""
    steps = recursion.forecast_recursively(
        read_periods(spark, data_dir), in_years(F.col(END), test_years), scorer
    )
    return steps.select(
        *PERIOD_KEY, recursion.STEP_NO, "idle_before", "raw_score", PREDICTED
    )


def forecast_future_periods(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    horizon: int = HORIZON,
    model_dir: str | None = None,
) -> DataFrame:
    """Forecast ``horizon`` future periods for each series in the latest period, and write them as sorted CSV."""
    require_count(horizon, "horizon")
    periods = read_periods(spark, data_dir)
    model = load_model(spark, data_dir, model_dir)
    with publish(spark, output_dir) as output:
        return write_future_forecasts(
            output, model, periods, read_holidays(spark, data_dir), horizon
        )


def write_future_forecasts(
    output: Output,
    model: DemandModel,
    periods: DataFrame,
    holiday_dates: DataFrame,
    horizon: int,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Forecast the series present in the latest period, and write the result as a table and as sorted CSV."""
    holidays, latest_start = run_concurrently(
        output.spark,
        lambda: HolidayDays.of(prepare_calendar(holiday_dates)),
        lambda: periods.agg(F.max(START)).first()[0],
    )
    is_latest = F.col(START) == date_literal(latest_start)
    future_df = recursion.forecast_ahead(
        model.with_codes(periods), is_latest, model.scorer(), holidays, horizon, keep
    )
    forecasts = output.write_table("forecasts", future_df)
    output.write_csv("forecasts", forecasts.orderBy(*EXPORT_ORDER))
    return forecasts
