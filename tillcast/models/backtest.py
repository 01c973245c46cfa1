"""Backtest a demand model on the test rows of a period table and write the results."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.columns import (
    ACTUAL,
    PERIOD_KEY,
    PREDICTED,
    PREDICTED_ONE_STEP,
    PREDICTED_RECURSIVE,
    QUANTITY,
    SERIES_NAMES,
)
from tillcast.models.demand import DemandModel
from tillcast.models.recursion import fed_column, forecast_recursively
from tillcast.operators.evaluation import (
    EXPORT_ORDER,
    KIND,
    compute_error_metrics,
    unpivot_metrics,
    preview,
    unpivot_forecasts,
)
from tillcast.operators.names import with_name_columns
from tillcast.runtime import run_concurrently
from tillcast.sources.outputs import Output

_EXPORT_NAMES = {
    PREDICTED_ONE_STEP: "normal_predictions",
    PREDICTED_RECURSIVE: "recursive_predictions",
}


def run_one_step_backtest(
    model: DemandModel, periods: DataFrame, is_test: Column, keep: Sequence[str] = ()
) -> DataFrame:
    """Score test rows on observed features. Returns keys, names, actuals, unclipped scores and ``keep`` columns."""
    predictions_df = model.predict(
        with_name_columns(periods), is_test, PREDICTED_ONE_STEP
    )
    return predictions_df.select(
        *PERIOD_KEY,
        *SERIES_NAMES,
        F.col(QUANTITY).alias(ACTUAL),
        PREDICTED_ONE_STEP,
        *keep,
    )


def run_combined_backtest(
    model: DemandModel,
    periods: DataFrame,
    is_test: Column,
    keep: Sequence[str] = (),
    fed: Sequence[str] = (),
) -> DataFrame:
    """Run the one-step and recursive backtests. Both are computed on the same rows, which avoids a join."""
    inputs_df = model.with_inputs(with_name_columns(periods))
    forecasts_df = forecast_recursively(
        inputs_df,
        is_test,
        model.scorer(),
        (*SERIES_NAMES, QUANTITY, *keep),
        fed,
        one_step=True,
    )
    return forecasts_df.select(
        *PERIOD_KEY,
        *SERIES_NAMES,
        F.col(QUANTITY).alias(ACTUAL),
        F.col("one_step_score").alias(PREDICTED_ONE_STEP),
        F.col(PREDICTED).alias(PREDICTED_RECURSIVE),
        *keep,
        *map(fed_column, fed),
    )


def write_backtest(output: Output, backtest_df: DataFrame) -> DataFrame:
    """Write the backtest table, then metrics, a preview and a sorted CSV per forecast kind. Returns the saved table."""
    saved_df = output.write_table("predictions", backtest_df)

    def export_predictions(column: str) -> None:
        export_df = saved_df.select(*PERIOD_KEY, *SERIES_NAMES, ACTUAL, column)
        output.write_csv(_EXPORT_NAMES[column], export_df.orderBy(*EXPORT_ORDER))

    run_concurrently(
        output.spark,
        lambda: write_metrics(output, unpivot_forecasts(saved_df), KIND),
        lambda: output.write_csv("preview", preview(saved_df)),
        *[
            lambda column=column: export_predictions(column)
            for column in _EXPORT_NAMES
            if column in saved_df.columns
        ],
    )
    return saved_df


def write_metrics(
    output: Output, forecasts_df: DataFrame, *group_cols: str, prefix: str = ""
) -> None:
    """Report RMSE and MAE and write a ``Metric,Value`` CSV, overall or by low-cardinality keys such as kind or fold."""
    metrics_df = compute_error_metrics(forecasts_df, group_cols)
    output.write_csv(
        f"{prefix}metrics", unpivot_metrics(metrics_df, group_cols), group_cols
    )
    output.report(
        **{f"{prefix}errors": [row.asDict() for row in sorted(metrics_df.collect())]}
    )
