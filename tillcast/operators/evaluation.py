"""Forecast error metrics. Input has one row per series, period and ``kind``, with actual and predicted quantities."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.columns import (
    ACTUAL,
    END,
    ITEM,
    PERIOD_KEY,
    PREDICTED,
    PREDICTED_ONE_STEP,
    PREDICTED_RECURSIVE,
    QUANTITY,
    SERIES_KEY,
    SITE,
    START,
)
from tillcast.functions.aggregates import mae, rmse
from tillcast.functions.dates import period_length
from tillcast.operators.ranking import top_n_rows, top_n_per_group

KIND = "kind"
ONE_STEP, RECURSIVE = "normal", "recursive"
EXPORT_ORDER = (*SERIES_KEY, END, START)
PREVIEW_POINTS = 100
PAIRED_ERRORS = (f"{ONE_STEP}_error", f"{RECURSIVE}_error")
ERROR_SUMS = (
    "pair_count",
    "squared_standard",
    "absolute_standard",
    "squared_recursive",
    "absolute_recursive",
)

_KIND_TO_COLUMN = {ONE_STEP: PREDICTED_ONE_STEP, RECURSIVE: PREDICTED_RECURSIVE}


def deduplicate_forecasts(forecasts: DataFrame) -> DataFrame:
    """Select the forecast columns and drop duplicate rows from repeated deliveries."""
    return forecasts.select(*PERIOD_KEY, KIND, ACTUAL, PREDICTED).distinct()


def filter_scored_forecasts(forecasts: DataFrame) -> DataFrame:
    """Keep forecasts whose actual and predicted quantities are both non-null."""
    return forecasts.where(F.col(ACTUAL).isNotNull() & F.col(PREDICTED).isNotNull())


def unpivot_forecasts(predictions: DataFrame) -> DataFrame:
    """Unpivot backtest predictions from one column per forecast kind to one row per kind."""
    value_columns = [
        F.col(name).alias(kind)
        for kind, name in _KIND_TO_COLUMN.items()
        if name in predictions.columns
    ]
    return predictions.unpivot([*PERIOD_KEY, ACTUAL], value_columns, KIND, PREDICTED)


def pivot_forecasts(forecasts: DataFrame) -> DataFrame:
    """Pivot both forecast kinds into one row per series and period, preferring the one-step row's actual quantity."""
    actual = F.coalesce(
        *[_value_for_kind(kind, F.col(ACTUAL)) for kind in _KIND_TO_COLUMN]
    )
    predictions = [
        _value_for_kind(kind, F.col(PREDICTED)).alias(name)
        for kind, name in _KIND_TO_COLUMN.items()
    ]
    return (
        _filter_backtest_kinds(forecasts)
        .groupBy(*PERIOD_KEY)
        .agg(actual.alias(ACTUAL), *predictions)
    )


def preview(df: DataFrame, limit: int = PREVIEW_POINTS) -> DataFrame:
    """Return the first ``limit`` rows in export order, numbered by ``time_index``, for a comparison chart."""
    return top_n_rows(df, EXPORT_ORDER, limit, "time_index")


def compute_error_metrics(
    forecasts: DataFrame, group_columns: Sequence[str] = ()
) -> DataFrame:
    """Compute the scored row count, RMSE, MAE and bias (mean of predicted minus actual) per group."""
    return (
        filter_scored_forecasts(forecasts)
        .groupBy(*group_columns)
        .agg(
            F.count("*").alias("scored_rows"),
            rmse(_error()).alias("rmse"),
            mae(_error()).alias("mae"),
            F.avg(_error()).alias("bias"),
        )
    )


def unpivot_metrics(
    metrics_df: DataFrame, group_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``rmse`` and ``mae`` into rows of ``Metric`` and ``Value`` to match the metrics file schema."""
    return metrics_df.unpivot(
        list(group_columns),
        [F.col("rmse").alias("RMSE"), F.col("mae").alias("MAE")],
        "Metric",
        "Value",
    )


def summarize(
    forecasts: DataFrame, train_row_count: int, feature_count: int
) -> DataFrame:
    """Return one row with sample and feature counts, RMSE, MAE and the min, max and mean of actuals and predictions."""
    summary_stats = [
        agg_fn(column).alias(f"{label}_{name}")
        for label, column in (("actual", ACTUAL), ("predicted", PREDICTED))
        for name, agg_fn in (("min", F.min), ("max", F.max), ("mean", F.avg))
    ]
    return filter_scored_forecasts(forecasts).agg(
        F.lit(train_row_count).cast("long").alias("train_rows"),
        F.lit(feature_count).alias("feature_count"),
        F.count("*").alias("test_rows"),
        rmse(_error()).alias("rmse"),
        mae(_error()).alias("mae"),
        *summary_stats,
    )


def paired_errors(forecasts: DataFrame) -> DataFrame:
    """Return each forecast kind's error per series and period, or null if missing. Duplicate rows have no effect."""
    errors = [
        _value_for_kind(kind, _error()).alias(f"{kind}_error")
        for kind in _KIND_TO_COLUMN
    ]
    return (
        _filter_backtest_kinds(filter_scored_forecasts(forecasts))
        .groupBy(*PERIOD_KEY)
        .agg(*errors)
    )


def compute_error_sums(
    paired_df: DataFrame, group_columns: Sequence[str] = ()
) -> DataFrame:
    """Compute ``ERROR_SUMS`` over the periods that have both forecast kinds. The sums are additive across periods."""
    errors = [F.col(name) for name in PAIRED_ERRORS]
    sums = [
        F.count("*"),
        *(F.sum(term) for error in errors for term in (error * error, F.abs(error))),
    ]
    return (
        paired_df.dropna(subset=list(PAIRED_ERRORS))
        .groupBy(*group_columns)
        .agg(*sums)
        .toDF(*group_columns, *ERROR_SUMS)
    )


def compare_forecast_kinds(
    error_sums: DataFrame, group_columns: Sequence[str] = ()
) -> DataFrame:
    """Compute RMSE and MAE for both forecast kinds from the output of ``compute_error_sums``."""
    metrics = {}
    for label in ("standard", "recursive"):
        metrics[f"rmse_{label}"] = F.sqrt(
            F.try_divide(f"squared_{label}", "pair_count")
        )
        metrics[f"mae_{label}"] = F.try_divide(f"absolute_{label}", "pair_count")
    return error_sums.withColumns(metrics).select(
        *group_columns, "pair_count", *metrics
    )


def with_horizon(forecasts: DataFrame) -> DataFrame:
    """Add the forecast horizon in periods, starting at 1 for each series' earliest forecast."""
    days_ahead = F.datediff(START, F.min(START).over(Window.partitionBy(*SERIES_KEY)))
    return forecasts.withColumn(
        "horizon", (F.floor(days_ahead / period_length()) + 1).cast("int")
    )


def find_worst_series(forecasts: DataFrame, limit_per_site: int) -> DataFrame:
    """Return the series with the highest RMSE per site. RMSE is compared to six decimals, with ties broken by item."""
    sort_columns = [F.round("rmse", 6).desc(), ITEM]
    ranked_df = top_n_per_group(
        compute_error_metrics(forecasts, SERIES_KEY),
        [SITE],
        sort_columns,
        limit_per_site,
        "error_rank",
    )
    return ranked_df.select(SITE, "error_rank", ITEM, "scored_rows", "rmse", "mae")


def compute_skill_by_site(forecasts: DataFrame, periods: DataFrame) -> DataFrame:
    """Compare model MAE per kind and site with a naive baseline: the series' latest prior total, or 0 if none.

    Forecasts and totals are unioned into one timeline per series, so a window finds that total without a range join.
    """
    totals = periods.select(*SERIES_KEY, START, QUANTITY)
    timeline = filter_scored_forecasts(forecasts).unionByName(
        totals, allowMissingColumns=True
    )
    forecasts_first_window = Window.partitionBy(*SERIES_KEY).orderBy(
        START, F.col(KIND).asc_nulls_last()
    )
    running_window = forecasts_first_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    with_baseline = timeline.withColumn(
        "naive", F.coalesce(F.last(QUANTITY, True).over(running_window), F.lit(0.0))
    )
    by_site = with_baseline.dropna(subset=KIND).groupBy(KIND, SITE)
    return by_site.agg(
        F.count("*").alias("scored_rows"),
        mae(_error()).alias("model_mae"),
        mae(F.col("naive") - F.col(ACTUAL)).alias("naive_mae"),
    ).withColumn("mae_ratio", F.try_divide("model_mae", "naive_mae"))


def _error() -> Column:
    return F.col(PREDICTED) - F.col(ACTUAL)


def _value_for_kind(kind: str, value: Column) -> Column:
    return F.max(F.when(F.col(KIND) == kind, value))


def _filter_backtest_kinds(forecasts: DataFrame) -> DataFrame:
    return forecasts.where(F.col(KIND).isin(ONE_STEP, RECURSIVE))
