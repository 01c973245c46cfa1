"""Tests for one-step, recursive and future forecasts against row-by-row reference implementations."""

import datetime as dt
from pathlib import Path

import pandas as pd
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import (
    assert_same_rows,
    copy_tables,
    day,
    read_arrow,
    values,
    write_arrow,
)
from tillcast.errors import InputError, MissingColumnsError, MissingInputError
from tillcast.models import trees
from tillcast.models.recursion import forecast_recursively
from tillcast.models.scoring import Scorer
from tillcast.operators.features import add_period_history
from tillcast.plans.forecasting import (
    backtest_one_step,
    backtest_recursive,
    forecast_future_periods,
)
from tillcast.runtime import create_local_dataframe
from tillcast.sources.outputs import latest

PERIODS_SCHEMA = "site_no long, item_no long, start_date date, end_date date, quantity double, days_since_last_sale double"
IS_TEST = "start_date >= DATE '2025-01-06'"


def create_periods_df(spark, series):
    """Create a period table from each item's (train totals, test totals), with days_since_last_sale set to 1.5."""
    rows = []
    for item, (train, test) in series.items():
        for offset, total in enumerate([*train, *test], start=-len(train)):
            start = day("2025-01-06") + dt.timedelta(14 * offset)
            rows.append((1, item, start, start + dt.timedelta(13), total, 1.5))
    return create_local_dataframe(spark, rows, PERIODS_SCHEMA)


def test_recursive_forecast_feeds_back_clipped_predictions_and_counts_idle_periods(
    spark,
):
    scorer = Scorer(
        ["lag_1", "rolling_sum_3"],
        lambda features: features["lag_1"] - 0.25 * features["rolling_sum_3"],
    )
    periods_df = create_periods_df(
        spark, {1: ([4, 8], [6, 1, 2, 2]), 2: ([], [9, 9]), 3: ([5], [])}
    )
    forecast_df = forecast_recursively(periods_df, F.expr(IS_TEST), scorer)
    assert sorted(
        forecast_df.select(
            "item_no", "step_no", "idle_before", "raw_score", "predicted_quantity"
        ).collect()
    ) == [
        (1, 1, 1.5, 5, 5),
        (1, 2, 0, 0.75, 0.75),
        (1, 3, 0, -2.6875, 0),
        (1, 4, 1, -1.4375, 0),
        (2, 1, 0, 0, 0),
        (2, 2, 1, 0, 0),
    ]


@pytest.mark.parametrize(
    "feature", ["rolling_sum_28", "rolling_mean_14", "rolling_std_28"]
)
def test_recursive_features_match_history_features_exactly(spark, feature):
    periods_df = create_periods_df(
        spark,
        {item: ([item * 0.1 + n / 7 for n in range(item)], [1]) for item in range(40)},
    )
    identity_scorer = Scorer([feature], lambda features: features[feature])
    first_steps_df = forecast_recursively(periods_df, F.expr(IS_TEST), identity_scorer)
    assert values(first_steps_df, "raw_score", "item_no") == values(
        add_period_history(periods_df).where(IS_TEST), feature, "item_no"
    )


def test_tree_splits_use_strict_comparison_and_default_branch_for_nulls(spark):
    nodes = [
        (70, 1, 0, False, "x", 2.0, 5, 9, False, 0.0),
        (5, 1, 1, True, "", 0.0, 5, 5, False, 1.0),
        (9, 1, 1, False, "flag", 1.0, 11, 12, True, 0.0),
        (11, 1, 2, True, "", 0.0, 11, 11, False, 2.0),
        (12, 1, 2, True, "", 0.0, 12, 12, False, 3.0),
        (13, 2, 0, True, "", 0.0, 13, 13, False, -10.0),
    ]
    nodes_pdf = pd.DataFrame(nodes, columns=trees.NODE_COLUMNS)
    df = create_local_dataframe(
        spark,
        [(1, True), (2, True), (None, False), (None, None)],
        "x int, flag boolean",
    )
    assert values(
        df.select(trees.build_tree_scorer(nodes_pdf).column().alias("score")), "score"
    ) == [-9, -7, -8, -8]
    assert (
        values(
            df.select(trees.build_tree_scorer(nodes_pdf[-1:]).column().alias("score")),
            "score",
        )
        == [-10] * 4
    )


def test_recursive_backtest_matches_reference_and_writes_outputs(
    spark, small_data, tmp_path
):
    reference_model = brute_force.Trees(small_data)
    expected = []
    for rows in brute_force.load_series(small_data):
        train_rows = [row for row in rows if row["end_date"].year != 2025]
        test_rows = [row for row in rows if row["end_date"].year == 2025]
        for row, recursive_score in zip(
            test_rows,
            brute_force.predict_recursively(reference_model, train_rows, test_rows),
        ):
            scores = {
                "predicted_quantity_normal": reference_model(row),
                "predicted_quantity_recursive": recursive_score,
            }
            expected.append(row | scores | {"actual_quantity": row["quantity"]})
    assert_same_rows(backtest_recursive(spark, small_data, str(tmp_path)), expected)

    output = latest(spark, str(tmp_path))

    def read_output(name):
        return pd.concat(
            map(pd.read_csv, sorted(Path(output.path(name)).glob("*.csv"))),
            ignore_index=True,
        )

    exported_pdf = read_output("recursive_predictions")
    keys = list(zip(exported_pdf.site_no, exported_pdf.item_no, exported_pdf.end_date))
    assert len(keys) == len(expected) and keys == sorted(keys)
    assert read_output("preview").predicted_quantity_recursive.equals(
        exported_pdf.predicted_quantity_recursive[:100]
    )
    errors = exported_pdf.predicted_quantity_recursive - exported_pdf.actual_quantity
    metrics = dict(read_output("metrics/kind=recursive")[["Metric", "Value"]].values)
    assert metrics == pytest.approx(
        {"RMSE": (errors**2).mean() ** 0.5, "MAE": errors.abs().mean()}
    )
    assert [entry["kind"] for entry in output.facts["errors"]] == [
        "normal",
        "recursive",
    ]


def test_future_forecasts_match_reference(spark, small_data):
    last_start = pc.max(read_arrow(small_data, "period_rows")["start_date"]).as_py()
    expected = [
        row
        for row in brute_force.compute_future_forecasts(small_data, horizon=8)
        if row["start_date"] == last_start + dt.timedelta(14 * row["step_no"])
    ]
    assert expected
    assert_same_rows(forecast_future_periods(spark, small_data, horizon=8), expected)


def test_results_are_independent_of_arrow_batch_size(spark, tiny_data):
    baseline_df = backtest_recursive(spark, tiny_data)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    try:
        assert_same_rows(backtest_recursive(spark, tiny_data), baseline_df)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


@pytest.mark.parametrize("backtest", [backtest_one_step, backtest_recursive])
def test_backtest_errors_identify_missing_inputs(spark, tiny_data, tmp_path, backtest):
    with pytest.raises(MissingInputError, match="period_rows"):
        backtest(spark, str(tmp_path))
    write_arrow(
        tmp_path,
        "period_rows",
        read_arrow(tiny_data, "period_rows").drop_columns("price_list"),
    )
    with pytest.raises(MissingInputError, match="tree_nodes"):
        backtest(spark, str(tmp_path))
    copy_tables(tiny_data, tmp_path, "tree_nodes")
    with pytest.raises(MissingColumnsError, match="price_list"):
        backtest(spark, str(tmp_path))
    with pytest.raises(MissingInputError, match="test rows"):
        backtest(spark, tiny_data, test_years=1999)


def test_model_over_node_limit_is_rejected(spark, tiny_data, monkeypatch):
    monkeypatch.setattr(trees, "MAX_NODES", 100)
    with pytest.raises(InputError, match="over 100 nodes"):
        backtest_one_step(spark, tiny_data)
