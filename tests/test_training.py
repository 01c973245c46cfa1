"""Tests for model training: holdout accuracy, persistence and data leakage."""

import subprocess
import sys
from pathlib import Path

import numpy as np
import pyarrow.compute as pc
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from tests.support import day, read_arrow, values, write_arrow
from tillcast.errors import InputError
from tillcast.models import linear
from tillcast.models.boosting import BoostingSettings, to_node_table
from tillcast.models.trees import build_tree_scorer
from tillcast.operators.preparation import Preprocessor
from tillcast.plans.forecasting import backtest_one_step, forecast_future_periods
from tillcast.sources.tables import read_periods, read_table
from tillcast.streaming.forecasts import stream_reforecast, stream_score_periods

FAST_SETTINGS = BoostingSettings(trees=5, depth=4)
KEY_COLUMNS = ["site_no", "item_no", "start_date"]
IS_TEST = "year(end_date) = 2025"


def copy_with_modified_test_quantities(source_dir, target_dir):
    periods = read_arrow(source_dir, "period_rows")
    quantities = pc.if_else(
        pc.greater_equal(periods["end_date"], day("2025-01-01")),
        999.0,
        periods["quantity"],
    )
    write_arrow(
        target_dir,
        "period_rows",
        periods.set_column(4, "quantity", quantities).sort_by(
            [("lag_1", "descending")]
        ),
    )
    return str(target_dir)


def test_node_table_predictions_match_mllib_model(spark, tiny_data):
    features = ["lag_1", "price_list", "is_holiday", "cal_month"]
    vector = array_to_vector(
        F.array(
            [F.coalesce(F.col(name).cast("double"), F.lit(0.0)) for name in features]
        )
    )
    periods_df = read_periods(spark, tiny_data).withColumn(
        "price_list", F.when(F.col("lag_2") > 1, F.col("price_list"))
    )
    features_df = periods_df.withColumn("features", vector)
    # Train on odd months only so that even months fall exactly on the split thresholds.
    model = GBTRegressor(labelCol="quantity", predictionCol="theirs", maxIter=5).fit(
        features_df.where("cal_month % 2 = 1")
    )
    scorer = build_tree_scorer(to_node_table(spark, model, features))
    scored_df = model.transform(features_df).withColumn("own", scorer.column())
    assert values(scored_df, "own") == pytest.approx(
        values(scored_df, "theirs"), abs=1e-9
    )


def test_high_cardinality_fit_matches_exact_ridge_solution_and_reports_convergence(
    spark,
):
    periods_df = spark.range(8000, numPartitions=2).selectExpr(
        *(
            "id % 7 AS site_no",
            "id % 1600 AS item_no",
            "current_date AS start_date",
            "current_date AS end_date",
        ),
        *(
            "sin(id) AS lag_1",
            "string(site_no) AS site_name",
            "string(item_no) AS item_name",
        ),
        "3 * lag_1 + site_no + item_no % 5 + cos(id * id) AS quantity",
    )
    features_df = linear.build_feature_matrix(
        periods_df, Preprocessor.fit(periods_df, encoding="onehot")
    )
    model = linear.fit_linear(features_df)
    assert model.numFeatures > 1500 and linear.get_convergence_info(model)["converged"]
    rows = model.transform(features_df).collect()
    inputs = np.array([row.features.toArray() for row in rows])
    target = np.array([row.quantity for row in rows])
    scaled = (inputs - inputs.mean(axis=0)) / inputs.std(axis=0, ddof=1)
    ridge_penalty = (
        len(rows)
        * linear.LinearSettings().penalty
        / target.std(ddof=1)
        * np.eye(model.numFeatures)
    )
    expected = target.mean() + scaled @ np.linalg.solve(
        scaled.T @ scaled + ridge_penalty, scaled.T @ target
    )
    np.testing.assert_allclose(
        [row.predicted_quantity for row in rows], expected, atol=1e-3
    )
    assert not linear.get_convergence_info(
        linear.fit_linear(features_df, linear.LinearSettings(iterations=2))
    )["converged"]


def test_rejects_oversized_models_before_training():
    with pytest.raises(InputError, match="nodes"):
        BoostingSettings(trees=1000, depth=20)
