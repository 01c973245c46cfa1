"""Tests that approximate statistics are within tolerance of the exact values."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import read_arrow, write_with_reference_schema
from tillcast.operators.cleaning import filter_valid_lines
from tillcast.operators.scaling import Scaler
from tillcast.plans.sizing import (
    approx_active_series,
    approx_level_counts,
    approx_scaler_quartiles,
)
from tillcast.sources.outputs import latest
from tillcast.sources.tables import read_lines


def test_approx_quartile_rank_error_is_within_tolerance(spark, small_data, tmp_path):
    estimates = approx_scaler_quartiles(spark, small_data, str(tmp_path)).collect()
    scaler = Scaler.load(spark, latest(spark, str(tmp_path)).folder)
    periods = read_arrow(small_data, "period_rows")
    assert len(estimates) == 28
    for row in estimates:
        sorted_values = np.sort(periods[row.feature].drop_null().to_numpy())
        assert row.filled_rows == len(sorted_values)
        for p, estimate in {0.25: row.q1, 0.5: row.q2, 0.75: row.q3}.items():
            min_rank = math.floor((p - 0.001) * len(sorted_values))
            max_rank = math.ceil((p + 0.001) * len(sorted_values))
            assert sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank]
        assert scaler.scales[row.feature] == (row.q2, row.spread) and row.spread == (
            (row.q3 - row.q1) or 1
        )


def test_approx_level_counts_are_within_tolerance(spark, small_data):
    estimates = approx_level_counts(spark, small_data).collect()
    periods = read_arrow(small_data, "period_rows")
    assert len(estimates) == 6
    for name, non_null_count, level_count in estimates:
        non_null = periods[name].drop_null()
        assert (non_null_count, level_count) == (
            len(non_null),
            pytest.approx(len(non_null.unique()), rel=0.05),
        )


def test_estimates_count_empty_strings_and_ignore_nulls(spark, tiny_data, tmp_path):
    write_with_reference_schema(
        tmp_path, "period_rows", [{"site_name": ""}, {"site_name": ""}], tiny_data
    )
    levels = {
        row[0]: row[1:] for row in approx_level_counts(spark, str(tmp_path)).collect()
    }
    assert (levels["site_name"], levels["item_name"]) == ((2, 1), (0, 0))
    assert {
        row[1:] for row in approx_scaler_quartiles(spark, str(tmp_path)).collect()
    } == {(0, None, None, None, None)}


def test_approx_active_series_counts_are_within_tolerance(spark, small_data):
    lines_df = filter_valid_lines(read_lines(spark, small_data))
    lines_df = (
        lines_df.select("site_no", "item_no", F.unix_date("sale_day").alias("day"))
        .toArrow()
        .to_pandas()
    )
    periods = lines_df.groupby((lines_df.day - lines_df.day.min()) // 14)
    estimates = approx_active_series(spark, small_data).sort("start_date").collect()
    for row, (period_index, period_df) in zip(estimates, periods, strict=True):
        assert (row.end_date - estimates[0].start_date).days == 14 * period_index + 13
        assert row.line_count == len(period_df)
        assert row.active_series == pytest.approx(
            period_df.groupby(["site_no", "item_no"]).ngroups, rel=0.05
        )
        assert row.active_items == pytest.approx(period_df.item_no.nunique(), rel=0.05)
