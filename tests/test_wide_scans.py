"""Tests that scans over all feature columns use Spark's optimized execution paths and return exact results."""

import math

import numpy as np
from pyspark.sql import functions as F

from tillcast.operators import audit, quantiles


def test_first_quantile_scan_groups_by_non_null_integer_keys(spark, monkeypatch):
    magnitudes = [5e-324, 1e-300, 0.5, 1.0, 1.0001, 1.0002, 3.0, 1.7e308, math.inf]
    sorted_values = sorted(
        [
            0.0,
            0.0,
            *magnitudes,
            *np.negative(magnitudes).tolist(),
            *map(float, range(13)),
        ]
    )
    df = spark.createDataFrame(
        [(value, 7.0) for value in (math.nan, None, *reversed(sorted_values))],
        "a double, b double",
    )
    original_histograms = quantiles._histograms
    keys_per_scan = []

    def spy_histograms(values_df, *bin_keys):
        keys_per_scan.append(values_df.select(F.array(*bin_keys)).collect())
        return original_histograms(values_df, *bin_keys)

    monkeypatch.setattr(quantiles, "_histograms", spy_histograms)
    actual = quantiles.exact_quantiles(
        df, ["b", "a"], [rank / 32 for rank in range(33)]
    )
    np.testing.assert_equal(actual, {"a": sorted_values, "b": [7.0] * 33})
    assert {type(key) for (row_keys,) in keys_per_scan[0] for key in row_keys} == {int}


def test_wide_table_drift_uses_single_scan_with_whole_stage_codegen(spark):
    split_expr = "array('train', 'test', 'valid', NULL)[id % 4] AS side"
    feature_exprs = [
        f"if(id = 4, NULL, id * {factor}) AS f{factor}" for factor in range(34)
    ]
    drift_df = audit.feature_drift(
        spark.range(11).selectExpr(
            "if(id < 10, 'a', NULL) AS dataset", split_expr, *feature_exprs
        )
    )
    means = {
        (row.dataset, row.feature): (row.train_mean, row.test_mean)
        for row in drift_df.collect()
    }
    assert means == {
        **{("a", f"f{factor}"): (4 * factor, 5 * factor) for factor in range(34)},
        **{(None, f"f{factor}"): (None, None) for factor in range(34)},
    }
    plan = (
        drift_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
    [partial_agg] = [line for line in plan.splitlines() if "partial_avg" in line]
    assert partial_agg.lstrip(" +-").startswith("*")
