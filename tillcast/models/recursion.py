"""Recursive forecasting: each forecast becomes history for the series' next period.

Steps within a series are sequential, but series are independent. A single shuffle packs each series into one row
containing its most recent totals and the periods to forecast. Tasks then advance all series in an Arrow batch together,
so the model is called once per step and batch, regardless of the number of series.
"""

import re
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from tillcast.columns import (
    END,
    DAYS_SINCE_LAST_SALE,
    PREDICTED,
    QUANTITY,
    SERIES_KEY,
    START,
    named,
)
from tillcast.errors import require_columns, require_count
from tillcast.functions.dates import calendar_parts, period_length
from tillcast.functions.moments import Moments, merge_moments, split_window
from tillcast.models.scoring import Features, Scorer, as_features, as_numbers
from tillcast.operators.daily import repartition_by_series
from tillcast.operators.holidays import HolidayDays

STEP_NO = "step_no"

_HISTORY_FEATURE = re.compile(
    r"(lag|rolling_mean|rolling_sum|rolling_std)_([1-9][0-9]*)"
)


def required_history_depth(features: Iterable[str]) -> int:
    """Return the longest lookback, in periods, of any lag or rolling feature, or 1 if there are none."""
    return max(
        (int(match[2]) for match in map(_HISTORY_FEATURE.fullmatch, features) if match),
        default=1,
    )


def fed_column(feature: str) -> str:
    """Return the output column name for a feature's recursively computed value, such as ``fed_sum_56``."""
    return f"fed_{feature.removeprefix('rolling_')}"


def passthrough_inputs(scorer: Scorer) -> list[str]:
    """Return the scorer inputs that recursive forecasting does not overwrite."""
    return [
        name
        for name in scorer.inputs
        if name != DAYS_SINCE_LAST_SALE and not _HISTORY_FEATURE.fullmatch(name)
    ]


def pack_series(
    df: DataFrame,
    is_observed: Column,
    is_step: Column,
    columns: Sequence[str],
    depth: int,
) -> DataFrame:
    """Aggregate each series that has ``is_step`` rows into one row with its observed state and its ordered steps.

    ``history`` holds the latest ``depth`` observed totals, oldest first and zero-padded; ``known_periods`` is its
    unpadded length; ``idle`` is the latest observed days since last sale; ``steps`` holds the step rows' ``columns``.
    """
    require_columns(
        df,
        (*SERIES_KEY, START, QUANTITY, DAYS_SINCE_LAST_SALE, *columns),
        "the period table",
    )
    past = F.struct(
        START,
        F.col(QUANTITY).cast("double").alias("total"),
        F.col(DAYS_SINCE_LAST_SALE).cast("double").alias("idle"),
    )
    step = F.struct([named(name) for name in dict.fromkeys((START, *columns))])
    structs_df = df.select(
        *SERIES_KEY,
        START,
        F.when(is_observed, past).alias("past"),
        F.when(is_step, step).alias("steps"),
    )
    recency_rank = F.count("past").over(
        Window.partitionBy(*SERIES_KEY).orderBy(F.desc(START))
    )
    agg_exprs = [
        F.sort_array(F.collect_list(name)).alias(name) for name in ("past", "steps")
    ]
    padded_history = F.concat(F.array_repeat(F.lit(0.0), depth), "past.total")
    return (
        repartition_by_series(structs_df)
        .withColumn("past", F.when(recency_rank <= depth, F.col("past")))
        .groupBy(*SERIES_KEY)
        .agg(*agg_exprs)
        .where(F.size("steps") > 0)
        .select(
            *SERIES_KEY,
            F.slice(padded_history, -depth, depth).alias("history"),
            F.size("past").alias("known_periods"),
            F.coalesce(F.try_element_at("past.idle", F.lit(-1)), F.lit(0.0)).alias(
                "idle"
            ),
            "steps",
        )
    )


def forecast_recursively(
    periods_df: DataFrame,
    is_test: Column,
    scorer: Scorer,
    keep_cols: Sequence[str] = (),
    fed_features: Sequence[str] = (),
    one_step: bool = False,
) -> DataFrame:
    """Forecast each series' test rows in date order, using its other rows as history. Test quantities are never read.

    Lag and rolling inputs come from past totals and predictions, ``days_since_last_sale`` from the idle counter, and
    all other inputs from the test row. ``keep_cols`` are returned unchanged, and each history feature in
    ``fed_features`` is returned under its ``fed_column`` name. If ``one_step`` is set, the same pass also scores each
    row on its original features, as ``one_step_score``.
    """
    columns = (
        END,
        *keep_cols,
        *(scorer.inputs if one_step else passthrough_inputs(scorer)),
    )
    series_df = pack_series(
        periods_df,
        ~is_test,
        is_test,
        columns,
        required_history_depth((*scorer.inputs, *fed_features)),
    )
    return _forecast_packed_series(series_df, scorer, fed_features, one_step)


def forecast_ahead(
    periods_df: DataFrame,
    is_current: Column,
    scorer: Scorer,
    holidays: HolidayDays,
    horizon: int,
    keep_cols: Sequence[str] = (),
) -> DataFrame:
    """Forecast the next ``horizon`` periods for each series whose latest period satisfies ``is_current``.

    Future periods have the same length as the latest period. Their calendar and holiday inputs are recomputed; all
    other inputs and ``keep_cols`` are carried forward.
    """
    require_count(horizon, "horizon")
    carried_cols = list(dict.fromkeys((END, *keep_cols, *passthrough_inputs(scorer))))
    series_df = pack_series(
        periods_df,
        F.lit(True),
        is_current,
        carried_cols,
        required_history_depth(scorer.inputs),
    )
    latest_df = series_df.select(
        *SERIES_KEY, "history", "idle", F.inline(F.slice("steps", -1, 1))
    )
    steps_df = latest_df.withColumn(
        "_ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon)))
    )
    shifted_df = steps_df.withColumns(
        {
            col: F.date_add(col, F.col("_ahead") * period_length())
            for col in (START, END)
        }
    )
    future_df = holidays.add_to_periods(shifted_df, END, period_length()).withColumns(
        calendar_parts(F.col(END))
    )
    packed_df = future_df.groupBy(*SERIES_KEY).agg(
        F.first("history").alias("history"),
        F.first("idle").alias("idle"),
        F.sort_array(F.collect_list(F.struct(START, *map(named, carried_cols)))).alias(
            "steps"
        ),
    )
    return _forecast_packed_series(packed_df, scorer).select(
        *SERIES_KEY, START, END, STEP_NO, *map(named, keep_cols), PREDICTED
    )


def _forecast_packed_series(
    series_df: DataFrame,
    scorer: Scorer,
    fed_features: Sequence[str] = (),
    one_step: bool = False,
) -> DataFrame:
    """Return one row per forecast step with ``step_no``, ``idle_before``, ``raw_score`` and the clipped forecast."""
    names = ["raw_score", "idle_before", *map(fed_column, fed_features)] + (
        ["one_step_score"] if one_step else []
    )

    @F.arrow_udf(
        ArrayType(StructType([StructField(name, DoubleType()) for name in names]))
    )
    def forecast_udf(history: pa.Array, idle: pa.Array, steps: pa.Array) -> pa.Array:
        lengths = steps.value_lengths().to_numpy()
        lag_matrix = as_numbers(history.flatten()).reshape(len(history), -1).T[::-1]
        inputs = as_features(steps.flatten(), passthrough_inputs(scorer))
        results = list(
            _forecast_batch(
                scorer,
                lag_matrix,
                as_numbers(idle),
                inputs,
                lengths,
                (DAYS_SINCE_LAST_SALE, *fed_features),
            )
        )
        if one_step:
            results.append(scorer.score(steps.flatten()))
        result_structs = pa.StructArray.from_arrays(results, names)
        return pa.ListArray.from_arrays(
            pa.array(np.append(0, lengths.cumsum()), pa.int32()), result_structs
        )

    scored_df = series_df.withColumn(
        "outcomes", forecast_udf("history", "idle", "steps")
    )
    # Series keys that are scorer inputs are already in the step structs, so avoid selecting them twice.
    keys = [key for key in SERIES_KEY if key not in scorer.inputs]
    steps_df = scored_df.select(
        *keys,
        F.posexplode_outer(F.arrays_zip("steps", "outcomes")).alias("position", "step"),
    )
    return steps_df.select(
        *keys,
        "step.steps.*",
        (F.col("position") + 1).alias(STEP_NO),
        "step.outcomes.*",
        F.greatest("step.outcomes.raw_score", F.lit(0.0)).alias(PREDICTED),
    )


def _forecast_batch(
    scorer: Scorer,
    history: np.ndarray,
    idle: np.ndarray,
    inputs: Features,
    lengths: np.ndarray,
    output_features: Sequence[str],
) -> np.ndarray:
    """Forecast every step for a batch of series, and return each step's raw score and ``output_features`` values.

    ``history`` has one column per series; ``inputs`` holds the per-step features, concatenated in series order.
    """
    end_offsets = lengths.cumsum()
    offsets = end_offsets - lengths
    results = np.empty((1 + len(output_features), lengths.sum()))
    while len(offsets):
        features = {name: values[offsets] for name, values in inputs.items()} | {
            DAYS_SINCE_LAST_SALE: idle
        }
        features |= {
            name: _history_feature(name, history)
            for name in (*scorer.inputs, *output_features)
            if name not in features
        }
        results[0, offsets] = scorer.predict(features)
        results[1:, offsets] = [features[name] for name in output_features]
        predictions = np.maximum(results[0, offsets], 0.0)
        has_next_step = offsets + 1 < end_offsets
        history = np.vstack([predictions, history[:-1]])[:, has_next_step]
        idle = np.where(predictions > 0, 0.0, idle + 1)[has_next_step]
        offsets, end_offsets = offsets[has_next_step] + 1, end_offsets[has_next_step]
    return results


def _history_feature(name: str, history: np.ndarray) -> np.ndarray:
    feature_type, lookback = _HISTORY_FEATURE.fullmatch(name).groups()
    if feature_type == "lag":
        return history[int(lookback) - 1]
    moments = _moments(history[: int(lookback)])
    if feature_type == "rolling_std":
        return np.sqrt(moments.squares / moments.size)
    return (
        moments.total if feature_type == "rolling_sum" else moments.total / moments.size
    )


def _moments(values: np.ndarray) -> Moments:
    if len(values) == 1:
        return Moments(1, values[0], np.zeros_like(values[0]))
    return merge_moments(
        [
            _moments(values[offset : offset + size])
            for offset, size in split_window(len(values))
        ]
    )
