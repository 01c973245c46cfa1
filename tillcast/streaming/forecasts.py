"""Streaming jobs that score periods, refresh forecasts and monitor forecast accuracy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.columns import (
    ACTUAL,
    END,
    DAYS_SINCE_LAST_SALE,
    PERIOD_KEY,
    PREDICTED,
    QUANTITY,
    SERIES_KEY,
    START,
    named,
)
from tillcast.errors import InputError, require_columns, require_count
from tillcast.models import recursion
from tillcast.models.demand import load_model
from tillcast.operators import evaluation
from tillcast.operators.holidays import HolidayDays, prepare_calendar
from tillcast.runtime import run_concurrently, new_folder
from tillcast.settings import HORIZON
from tillcast.sources.stored_table import TableLayout, StoredTable
from tillcast.sources.tables import FORECASTS_TABLE, PERIODS_TABLE, read_holidays
from tillcast.streaming.feeds import StreamConfig, read_table_stream, run_micro_batches


def stream_score_periods(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    pace: StreamConfig = StreamConfig(),
) -> DataFrame:
    """Score incoming period rows with the saved model and append each prediction exactly once."""
    output_root = output_dir or new_folder(spark)
    model = load_model(spark, data_dir, model_dir)
    if model.history:
        raise InputError(
            "This model reads earlier period totals, which one row lacks; use stream_reforecast."
        )
    predictions_table = StoredTable(spark, f"{output_root}/predictions")
    stream_df = read_table_stream(spark, data_dir, PERIODS_TABLE, pace, model.features)
    require_columns(stream_df, model.features, "the feed")

    def process_batch(periods_df: DataFrame, batch_id: int) -> None:
        predictions_table.add(
            batch_id,
            model.predict(periods_df).select(
                *PERIOD_KEY, F.col(QUANTITY).alias(ACTUAL), PREDICTED
            ),
        )

    run_micro_batches(stream_df, output_root, pace, process_batch)
    return predictions_table.read()


def stream_reforecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    horizon: int = HORIZON,
    model_dir: str | None = None,
    pace: StreamConfig = StreamConfig(),
) -> DataFrame:
    """Upsert a series' recursive forecast whenever one of its periods arrives, even out of order.

    The totals and passthrough inputs of all periods are stored by series key. Each micro-batch reads the history of
    only the series it contains.
    """
    require_count(horizon, "horizon")
    output_root = output_dir or new_folder(spark)
    model, holidays = run_concurrently(
        spark,
        lambda: load_model(spark, data_dir, model_dir),
        lambda: HolidayDays.of(prepare_calendar(read_holidays(spark, data_dir))),
    )
    history_table = StoredTable(
        spark,
        f"{output_root}/periods",
        TableLayout((*SERIES_KEY, START), lookup_keys=SERIES_KEY),
    )
    forecasts_table = StoredTable(
        spark, f"{output_root}/forecasts", TableLayout((*SERIES_KEY, recursion.STEP_NO))
    )
    scorer = model.scorer()
    required_cols = dict.fromkeys(
        (
            *PERIOD_KEY,
            QUANTITY,
            DAYS_SINCE_LAST_SALE,
            *recursion.passthrough_inputs(scorer),
        )
    )

    def process_batch(periods_df: DataFrame, batch_id: int) -> None:
        history_table.add(
            batch_id,
            model.with_codes(periods_df.dropDuplicates([*SERIES_KEY, START])).select(
                [*map(named, required_cols)]
            ),
        )
        forecasts_table.add(
            batch_id,
            recursion.forecast_ahead(
                history_table.read_for(periods_df),
                F.lit(True),
                scorer,
                holidays,
                horizon,
            ),
        )

    run_micro_batches(
        read_table_stream(spark, data_dir, PERIODS_TABLE, pace, model.features),
        output_root,
        pace,
        process_batch,
    )
    return forecasts_table.read()


def stream_compare_forecasts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: StreamConfig = StreamConfig(),
) -> DataFrame:
    """Compare one-step and recursive accuracy per end date as the two forecast types arrive independently.

    Unmatched forecasts are buffered in a stored table with no timeout. A pair's errors are added to the running sums
    for its end date in the micro-batch that first completes the pair.
    """
    output_root = output_dir or new_folder(spark)
    arrival_batch_cols = {
        error_col: f"{error_col}_batch" for error_col in evaluation.PAIRED_ERRORS
    }
    min_aggs = {
        name: f"min({name})"
        for name in (*arrival_batch_cols, *arrival_batch_cols.values())
    }
    pairs_table = StoredTable(
        spark,
        f"{output_root}/paired_errors",
        TableLayout(PERIOD_KEY, min_aggs, lookup_keys=PERIOD_KEY),
    )
    sum_aggs = {name: f"sum({name})" for name in evaluation.ERROR_SUMS}
    metrics_table = StoredTable(
        spark, f"{output_root}/metrics", TableLayout([END], sum_aggs)
    )

    def process_batch(forecasts_df: DataFrame, batch_id: int) -> None:
        arrival_batch_exprs = {
            name: F.when(F.isnotnull(error_col), F.lit(batch_id).cast("long"))
            for error_col, name in arrival_batch_cols.items()
        }
        pairs_table.add(
            batch_id,
            evaluation.paired_errors(forecasts_df).withColumns(arrival_batch_exprs),
        )
        completed_pairs_df = pairs_table.read_for(forecasts_df).where(
            F.greatest(*arrival_batch_cols.values()) == batch_id
        )
        metrics_table.add(
            batch_id, evaluation.compute_error_sums(completed_pairs_df, [END])
        )

    run_micro_batches(
        read_table_stream(spark, data_dir, FORECASTS_TABLE, pace),
        output_root,
        pace,
        process_batch,
    )
    return evaluation.compare_forecast_kinds(metrics_table.read(), [END])
