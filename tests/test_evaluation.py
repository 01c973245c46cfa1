"""Tests for evaluating stored forecasts with duplicate rows, unmatched rows, null quantities and empty input."""

import datetime as dt

import pytest

from tests.support import assert_same_rows, day, run_sql, write_with_reference_schema
from tillcast.jobs import discover_jobs
from tillcast.operators.names import with_last_names, with_metadata_names
from tillcast.sources.tables import read_forecasts, read_periods

JOBS = {
    name: job
    for name, job in discover_jobs().items()
    if job.__module__ == "tillcast.plans.evaluation"
}


def keys(site, item, period_index):
    start = day("2025-01-06") + dt.timedelta(14 * period_index)
    return {
        "site_no": site,
        "item_no": item,
        "start_date": start,
        "end_date": start + dt.timedelta(13),
    }


def make_forecast_row(site, item, period_index, kind, actual, predicted):
    return keys(site, item, period_index) | {
        "kind": kind,
        "actual_quantity": actual,
        "predicted_quantity": predicted,
    }


EDGE_CASE_FORECASTS = [
    make_forecast_row(1, 10, 0, "normal", None, 1.0),
    make_forecast_row(1, 10, 0, "recursive", 4.0, 1.0),
    *[make_forecast_row(1, 10, 3, "normal", 5.0, -2.0)] * 3,
    make_forecast_row(1, 10, 3, "recursive", 6.0, 9.0),
    make_forecast_row(1, 9, 1, "recursive", 0.0, 3.0000001),
    make_forecast_row(1, 8, 1, "recursive", 0.0, 3.0),
    make_forecast_row(1, 7, 1, "recursive", 0.0, 1.0),
    make_forecast_row(2, 10, 0, "Normal", 0.0, 8.0),
    make_forecast_row(3, 99, 0, "recursive", 1.0, None),
]
EDGE_CASE_PERIODS = [
    keys(1, 10, -40) | {"quantity": 7.0, "site_name": "Old name", "item_name": "Tap"},
    keys(1, 10, 3) | {"quantity": 5.0, "item_name": "Tap"},
    keys(2, 10, 1) | {"quantity": 2.0, "site_name": "", "item_name": "Faucet"},
]


@pytest.mark.parametrize("forecasts", [EDGE_CASE_FORECASTS, []], ids=["odd", "none"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(spark, tiny_data, tmp_path, name, forecasts):
    write_with_reference_schema(tmp_path, "forecast_rows", forecasts, tiny_data)
    write_with_reference_schema(tmp_path, "period_rows", EDGE_CASE_PERIODS, tiny_data)
    assert_same_rows(JOBS[name](spark, str(tmp_path)), run_sql(name, tmp_path))


@pytest.mark.parametrize("with_names", [with_last_names, with_metadata_names])
def test_missing_name_column_defaults_to_unknown(spark, tiny_data, with_names):
    result_df = with_names(
        read_forecasts(spark, tiny_data),
        read_periods(spark, tiny_data).drop("site_name"),
    )
    assert result_df.select("site_name").distinct().collect() == [("Unknown",)]
