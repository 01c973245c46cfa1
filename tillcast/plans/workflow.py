"""End-to-end workflow from raw sales lines: four stages (dataset, audit, model, backtest) and the production run.

Each stage reads only the persisted outputs and settings of upstream stages, so it can also run independently.
"""

import json
from collections.abc import Callable
from dataclasses import asdict
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.columns import (
    ACTUAL,
    END,
    PERIOD_KEY,
    PREDICTED_ONE_STEP,
    PREDICTED_RECURSIVE,
    SERIES_NAMES,
    SPLIT,
    TEST,
    TRAIN,
    VALID,
    named,
    get_columns_except,
)
from tillcast.errors import MissingInputError, require_count
from tillcast.functions.dates import date_literal
from tillcast.models.backtest import (
    run_one_step_backtest,
    run_combined_backtest,
    write_backtest,
    write_metrics,
)
from tillcast.models.boosting import BoostingSettings
from tillcast.models.demand import DemandModel, load_model
from tillcast.models.recursion import fed_column
from tillcast.operators.audit import DATASET
from tillcast.operators.evaluation import unpivot_forecasts
from tillcast.operators.names import with_name_columns
from tillcast.operators.preparation import Preprocessor, validate_preparation_options
from tillcast.operators.splits import (
    Cutoffs,
    holdout_metadata,
    filter_by_side,
    split_at_cutoffs,
    split_by_years,
    summarize_sides,
    trailing_cutoffs,
)
from tillcast.plans.audits import write_audit
from tillcast.plans.forecasting import write_future_forecasts
from tillcast.plans.periods import write_period_table
from tillcast.plans.training import write_model
from tillcast.runtime import run_concurrently, new_folder, create_local_dataframe
from tillcast.settings import HORIZON, DatasetSettings
from tillcast.sources.files import files_digest
from tillcast.sources.outputs import Output, find_latest, latest, publish
from tillcast.sources.sales_csv import read_sales_lines
from tillcast.sources.split_files import TEST_METADATA
from tillcast.sources.tables import (
    HOLIDAYS_TABLE,
    LINES_TABLE,
    read_holidays,
    read_periods,
    read_table,
    get_table_path,
)

PREPARED = "prepared_rows"
WEEKLY_HOLDOUT = DatasetSettings(
    lags=(1, 7, 28),
    windows=(7, 56),
    metrics=("mean", "sum"),
    period_days=7,
    split_unit="months",
    valid_length=1,
)


def build_training_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: DatasetSettings = DatasetSettings(),
    lines_csv: str | None = None,
    csv_schema: str | None = None,
) -> DataFrame:
    """Build, save and return scaled and encoded train, validation and test sets from raw sales lines.

    Also saves the unscaled period table, the test metadata and the fitted preprocessor. The preprocessor is fitted on
    all splits; ``training_table_fit_on_train`` fits on the training split only, to avoid data leakage.
    """
    validate_preparation_options(settings.scaler, settings.encoding)
    inputs = _dataset_inputs(spark, data_dir, settings, lines_csv, csv_schema)
    lines = read_sales_lines(spark, data_dir, lines_csv, csv_schema)
    with publish(spark, output_dir) as output:
        periods = write_period_table(
            output,
            lines,
            read_holidays(spark, data_dir),
            settings.history,
            settings.grid,
        )
        output.report(made_from=inputs)
        if settings.split_unit:
            lengths = {
                settings.split_unit: (settings.test_length, settings.valid_length)
            }
            output.report(
                cutoffs=trailing_cutoffs(periods, lengths)[
                    settings.split_unit
                ]._asdict()
            )
        df = _apply_split(periods, output)
        preprocessor, split_summary, _ = run_concurrently(
            spark,
            lambda: Preprocessor.fit(df, settings.scaler, settings.encoding).save(
                output.folder
            ),
            lambda: summarize_sides(df),
            lambda: output.write_table(TEST_METADATA, holdout_metadata(df)),
        )
        output.report(sides=split_summary)
        prepared_df = preprocessor.apply(df)
        value_cols = [
            named(name)
            for name in get_columns_except(prepared_df, (*PERIOD_KEY, SPLIT))
        ]
        return output.write_table(
            PREPARED,
            prepared_df.select(*PERIOD_KEY, SPLIT, *value_cols),
            partition_by=[SPLIT],
        )


def audit_dataset(
    spark: SparkSession, dataset_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Audit the train and test sets saved by ``build_training_dataset``, and return the summary with its verdict."""
    dataset = latest(spark, dataset_dir, "a training dataset")
    with publish(spark, output_dir) as output:
        summary = write_audit(
            output,
            read_table(spark, dataset.folder, PREPARED).withColumn(
                DATASET, F.lit(PREPARED)
            ),
        )
        output.report(
            verdict=summary.first().verdict, made_from={"dataset": dataset.folder}
        )
    return summary


def train_on_dataset(
    spark: SparkSession,
    dataset_dir: str,
    output_dir: str | None = None,
    *,
    boosting: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Fit a model on a dataset's training split, save it with the dataset settings, and return feature importances."""
    dataset = latest(spark, dataset_dir, "a training dataset")
    train_df = filter_by_side(read_table(spark, dataset.folder, PREPARED), TRAIN)
    model = DemandModel.fit(
        train_df, Preprocessor.load(spark, dataset.folder), boosting
    )
    with publish(spark, output_dir) as output:
        write_model(output, model)
        inputs = {"dataset": dataset.folder, "boosting": vars(boosting)}
        output.report(
            made_from=inputs, dataset_settings=asdict(_get_dataset_settings(dataset))
        )
    return create_local_dataframe(
        spark, model.importance(), "feature string, importance double"
    )


def backtest_dataset(
    spark: SparkSession,
    dataset_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str,
) -> DataFrame:
    """Score a dataset's validation split with a saved model; run one-step and recursive backtests on its test split.

    The output includes the longest lag and rolling sum, plus the rolling sum used as input to the recursive forecast.
    """
    dataset = latest(spark, dataset_dir, "a training dataset")
    saved_model = latest(spark, model_dir, "a saved model")
    model = DemandModel.load(spark, saved_model.folder)
    df = _apply_split(read_periods(spark, dataset.folder), dataset)
    lag_cols, sum_cols = _longest_lag_and_sum(_get_dataset_settings(dataset))
    with publish(spark, output_dir) as output:
        output.report(
            made_from={"dataset": dataset.folder, "model": saved_model.folder}
        )
        if VALID in dataset.facts["sides"]:
            validation = run_one_step_backtest(
                model, df, F.col(SPLIT) == VALID, keep=lag_cols + sum_cols
            )
            write_metrics(
                output,
                unpivot_forecasts(output.write_table("validation", validation)),
                prefix="validation_",
            )
        return write_backtest(
            output,
            run_combined_backtest(
                model, df, F.col(SPLIT) == TEST, keep=lag_cols + sum_cols, fed=sum_cols
            ),
        )


def forecast_end_to_end(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: DatasetSettings = DatasetSettings(),
    boosting: BoostingSettings = BoostingSettings(),
    lines_csv: str | None = None,
    csv_schema: str | None = None,
) -> DataFrame:
    """Build the dataset from raw sales lines, audit it, train a model, and run one-step and recursive backtests.

    A rerun on the same ``output_dir`` skips every stage that has completed with the same input files and settings. The
    audit verdict is reported but does not block the workflow.
    """
    _, backtest = _run_stages(
        spark, data_dir, output_dir, settings, boosting, lines_csv, csv_schema
    )
    predictions = read_table(spark, backtest.folder, "predictions")
    return predictions.select(
        *PERIOD_KEY, *SERIES_NAMES, ACTUAL, PREDICTED_ONE_STEP, PREDICTED_RECURSIVE
    )


def forecast_trailing_holdout(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: DatasetSettings = WEEKLY_HOLDOUT,
    boosting: BoostingSettings = BoostingSettings(),
    lines_csv: str | None = None,
    csv_schema: str | None = None,
) -> DataFrame:
    """Run the workflow with a trailing split (default: weekly periods, one validation month, then two test months).

    Returns the validation and test rows. The recursive forecast uses the train and validation rows as history and
    covers only the test rows.
    """
    dataset, backtest = _run_stages(
        spark, data_dir, output_dir, settings, boosting, lines_csv, csv_schema
    )
    split_summary, (lag_cols, sum_cols) = dataset.facts["sides"], _longest_lag_and_sum(
        settings
    )
    predictions = read_table(spark, backtest.folder, "predictions").withColumn(
        SPLIT, F.lit(TEST)
    )
    if VALID in split_summary:
        validation = read_table(spark, backtest.folder, "validation").withColumn(
            SPLIT, F.lit(VALID)
        )
        predictions = predictions.unionByName(validation, allowMissingColumns=True)
    train_row_count = (
        F.lit(split_summary[TRAIN]["rows"]).cast("long").alias("train_rows")
    )
    prediction_cols = (
        PREDICTED_ONE_STEP,
        PREDICTED_RECURSIVE,
        *map(fed_column, sum_cols),
    )
    return predictions.select(
        *PERIOD_KEY,
        SPLIT,
        train_row_count,
        ACTUAL,
        *lag_cols,
        *sum_cols,
        *prediction_cols,
    )


def forecast_from_sales_lines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    horizon: int = HORIZON,
    model_dir: str | None = None,
    lines_csv: str | None = None,
    csv_schema: str | None = None,
) -> DataFrame:
    """Run the production forecast from raw sales lines and a saved model, including series names in the output.

    Periods are built with the model's dataset settings. The incomplete period is excluded so that its partial totals
    never enter the history features, and is forecast in full as the first step.
    """
    require_count(horizon, "horizon")
    model = load_model(spark, data_dir, model_dir)
    holiday_dates = read_holidays(spark, data_dir)
    settings = DatasetSettings(
        **(
            latest(spark, model_dir).facts.get("dataset_settings", {})
            if model_dir
            else {}
        )
    )
    lines = read_sales_lines(spark, data_dir, lines_csv, csv_schema)
    with publish(spark, output_dir) as output:
        periods = write_period_table(
            output, lines, holiday_dates, settings.history, settings.grid
        )
        complete_periods = with_name_columns(
            periods.where(F.col(END) <= date_literal(output.facts["last_day"]))
        )
        return write_future_forecasts(
            output, model, complete_periods, holiday_dates, horizon, keep=SERIES_NAMES
        )


def _run_stages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    settings: DatasetSettings,
    boosting: BoostingSettings,
    lines_csv: str | None,
    csv_schema: str | None,
) -> tuple[Output, Output]:
    """Run the stages whose outputs are missing or stale, and return the dataset and backtest outputs."""
    root = output_dir or new_folder(spark)

    def run_stage(
        name: str,
        inputs: dict[str, Any],
        job: Callable[..., DataFrame],
        source: str,
        **options: Any,
    ) -> Output:
        last_output = find_latest(spark, f"{root}/{name}")
        if not (last_output and last_output.facts.get("made_from") == inputs):
            job(spark, source, f"{root}/{name}", **options)
        return latest(spark, f"{root}/{name}")

    build_options = {
        "settings": settings,
        "lines_csv": lines_csv,
        "csv_schema": csv_schema,
    }
    dataset = run_stage(
        "dataset",
        _dataset_inputs(spark, data_dir, **build_options),
        build_training_dataset,
        data_dir,
        **build_options,
    )
    if TRAIN not in dataset.facts["sides"]:
        raise MissingInputError("There are no training rows: every period is held out.")
    inputs = {"dataset": dataset.folder}
    model_inputs = inputs | {"boosting": vars(boosting)}
    _, model = run_concurrently(
        spark,
        lambda: run_stage("audit", inputs, audit_dataset, dataset.root),
        lambda: run_stage(
            "model", model_inputs, train_on_dataset, dataset.root, boosting=boosting
        ),
    )
    inputs["model"] = model.folder
    return dataset, run_stage(
        "backtest", inputs, backtest_dataset, dataset.root, model_dir=model.root
    )


def _dataset_inputs(
    spark: SparkSession,
    data_dir: str,
    settings: DatasetSettings,
    lines_csv: str | None,
    csv_schema: str | None,
) -> dict[str, Any]:
    """Return a dataset's file digests, CSV schema and settings, JSON-normalized for comparison with a saved report."""
    sources = {
        LINES_TABLE: lines_csv or get_table_path(data_dir, LINES_TABLE),
        HOLIDAYS_TABLE: get_table_path(data_dir, HOLIDAYS_TABLE),
    }
    digests = {
        path: files_digest(spark, path, f"the table {name}")
        for name, path in sources.items()
    }
    return {
        "files": digests,
        "csv_schema": csv_schema,
        "settings": json.loads(json.dumps(asdict(settings))),
    }


def _get_dataset_settings(dataset: Output) -> DatasetSettings:
    return DatasetSettings(**dataset.facts["made_from"]["settings"])


def _apply_split(periods: DataFrame, dataset: Output) -> DataFrame:
    if "cutoffs" in dataset.facts:
        return split_at_cutoffs(periods, Cutoffs(**dataset.facts["cutoffs"]))
    settings = _get_dataset_settings(dataset)
    return split_by_years(periods, settings.test_years, settings.valid_length)


def _longest_lag_and_sum(settings: DatasetSettings) -> tuple[list[str], list[str]]:
    """Return the longest lag and rolling sum column names, each in a list that is empty if there is no such feature."""
    windows = settings.windows if "sum" in settings.metrics else ()
    return [f"lag_{lag}" for lag in sorted(settings.lags)[-1:]], [
        f"rolling_sum_{k}" for k in sorted(windows)[-1:]
    ]
