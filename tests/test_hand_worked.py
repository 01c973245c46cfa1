"""Tests for job results and output files, using hand-computed expected values."""

import pyarrow as pa
import pytest

from tests.support import (
    copy_tables,
    day,
    read_csv_folder,
    write_arrow,
    write_with_reference_schema,
)
from tillcast.plans import audits, daily, forecasting, periods, preparation, workflow
from tillcast.settings import DatasetSettings
from tillcast.sources.outputs import latest

WEEKS = [
    ("2024-12-23", "2024-12-29"),
    ("2025-01-06", "2025-01-12"),
    ("2025-01-20", "2025-01-26"),
]


def keys(item, week):
    return {
        "site_no": 1,
        "item_no": item,
        "start_date": day(WEEKS[week][0]),
        "end_date": day(WEEKS[week][1]),
    }


def collect_sorted_rows(df, *columns):
    return sorted(map(tuple, (df.select(*columns) if columns else df).collect()))


@pytest.fixture(scope="module")
def data(tiny_data, tmp_path_factory):
    """Write input tables with one-step errors (3, -4, 0), recursive errors (3, -6) and one duplicate forecast."""
    folder = tmp_path_factory.mktemp("hand_worked")
    forecasts = [
        (7, 1, "normal", 10.0, 13.0),
        (7, 1, "normal", 10.0, 13.0),
        (7, 2, "normal", 8.0, 4.0),
        (8, 2, "normal", 0.0, 0.0),
        (7, 1, "recursive", 10.0, 13.0),
        (7, 2, "recursive", 8.0, 2.0),
    ]
    totals = [(7, 0, 5.0, "Old"), (7, 1, 10.0, "Tap"), (7, 2, 8.0, "Faucet")]
    lines = [
        ("2024-12-23", 7.0, "Zinc"),
        ("2024-12-24", 1.0, "Zinc"),
        ("2024-12-31", 3.0, "Acme"),
    ]
    tables = {
        "forecast_rows": [
            keys(item, week)
            | {"kind": kind, "actual_quantity": actual, "predicted_quantity": predicted}
            for item, week, kind, actual, predicted in forecasts
        ],
        "period_rows": [
            keys(item, week)
            | {"quantity": total, "item_name": name, "days_since_last_sale": 2.5}
            for item, week, total, name in totals
        ],
        "till_lines": [
            {
                "line_no": line_no,
                "site_no": 1,
                "item_no": 7,
                "sale_date": date,
                "quantity": qty,
                "vendor_name": vendor,
            }
            for line_no, (date, qty, vendor) in enumerate(lines)
        ],
        "split_rows": [
            keys(7, week)
            | {
                "row_no": week,
                "dataset": "north",
                "side": split,
                "lag_1": lag,
                "lag_7": 1.0,
            }
            | attrs
            for week, split, lag, attrs in [
                (0, "train", 2.0, {"pack_size": "6"}),
                (1, "test", 8.0, {"shelf_zone": "A"}),
            ]
        ],
    }
    for name, records in tables.items():
        write_with_reference_schema(folder, name, records, tiny_data)
    copy_tables(tiny_data, folder, "holiday_dates")
    return str(folder)


def test_series_spans_and_weekly_features(spark, data):
    assert collect_sorted_rows(daily.series_spans(spark, data)) == [
        (1, 7, day("2024-12-23"), day("2024-12-31"), 9, 6)
    ]
    weekly_df = periods.weekly_period_features(spark, data)
    first_week_mean = (0 + 7 / 2 + 8 / 3 + 8 / 4 + 8 / 5 + 8 / 6 + 8 / 7) / 7
    assert collect_sorted_rows(
        weekly_df, "quantity", "lag_7", "lag_364", "rolling_mean_56"
    ) == [
        pytest.approx((3, 4, 0, (8 / 8 + 8 / 9) / 2)),
        pytest.approx((8, 0, 0, first_week_mean)),
    ]


def test_shipment_features(spark, tmp_path):
    shipments = {
        "l_suppkey": [5, 5],
        "l_shipdate": [day("1995-01-01"), day("1995-01-16")],
        "l_quantity": [14.0, 2.0],
    }
    write_arrow(tmp_path, "lineitem", pa.table(shipments))
    assert collect_sorted_rows(
        periods.shipment_period_features(spark, str(tmp_path))
    ) == [
        (5, day("1995-01-01"), day("1995-01-14"), 14, 1, 7),
        (5, day("1995-01-15"), day("1995-01-28"), 2, 0, 0),
    ]


def test_forecast_seed_and_column_roles(spark, data):
    assert collect_sorted_rows(forecasting.forecast_seed(spark, data, depth=3)) == [
        (1, 7, [0, 0, 5], 1, 2.5)
    ]
    roles = {
        name: (role, nulls)
        for name, role, nulls in collect_sorted_rows(
            preparation.classify_columns(spark, data)
        )
    }
    assert [
        roles[name]
        for name in (
            "site_no",
            "end_date",
            "quantity",
            "is_promo",
            "is_holiday",
            "item_name",
        )
    ] == [
        ("categorical", 0),
        ("date", 0),
        ("numerical", 0),
        ("numerical", 3),
        ("categorical", 3),
        ("categorical", 0),
    ]


def test_training_dataset(spark, data):
    """Two distinct values standardize to -1 and 1, and nulls are filled after scaling."""
    dataset_df = workflow.build_training_dataset(
        spark, data, settings=DatasetSettings(period_days=7)
    )
    assert collect_sorted_rows(
        dataset_df, "side", "quantity", "lag_1", "lag_7", "price_list", "vendor_name"
    ) == [
        ("test", 3, pytest.approx(-1), 1, 0, 0),
        ("train", 8, pytest.approx(1), -1, 0, 1),
    ]


def test_coercion_and_drift_reports(spark, data, tmp_path):
    preparation.coerce_features(spark, data, f"{tmp_path}/coerced")
    category_report = read_csv_folder(
        latest(spark, f"{tmp_path}/coerced").path("category_columns")
    )
    assert category_report.values.tolist() == [["north", "shelf_zone", 1]]
    audits.audit_feature_drift(spark, data, f"{tmp_path}/drift")
    drift_report = read_csv_folder(
        latest(spark, f"{tmp_path}/drift").path("largest_drifts")
    )
    assert drift_report[["feature", "train_mean", "test_mean"]].values.tolist() == [
        ["lag_1", 2, 8]
    ]


def test_one_step_backtest_writes_predictions_and_metrics(spark, tiny_data, tmp_path):
    sort_keys = ["site_no", "item_no", "end_date"]
    predictions_pdf = (
        forecasting.backtest_one_step(spark, tiny_data, str(tmp_path))
        .toPandas()
        .sort_values(sort_keys)
    )
    output = latest(spark, str(tmp_path))
    for name, row_count in (
        ("normal_predictions", len(predictions_pdf)),
        ("preview", 100),
    ):
        exported = read_csv_folder(output.path(name)).predicted_quantity_normal
        assert list(exported) == pytest.approx(
            list(predictions_pdf.predicted_quantity_normal)[:row_count]
        )
    errors = predictions_pdf.predicted_quantity_normal - predictions_pdf.actual_quantity
    metrics = dict(read_csv_folder(output.path("metrics/kind=normal")).values.tolist())
    assert metrics == pytest.approx(
        {"RMSE": (errors**2).mean() ** 0.5, "MAE": errors.abs().mean()}
    )
