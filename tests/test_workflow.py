"""Tests for the end-to-end jobs that produce forecasts from raw sales lines or user-supplied datasets."""

import datetime as dt

import pyarrow.compute as pc
import pytest

from tests import brute_force
from tests.support import (
    assert_same_rows,
    copy_tables,
    compute_error_ratio,
    read_arrow,
    read_csv_folder,
    run_sql,
    stop_before_finishing,
    values,
    write_arrow,
)
from tillcast.errors import InputError, MissingInputError
from tillcast.models.boosting import BoostingSettings
from tillcast.plans.handed_in import (
    fit_handed_in_sets,
    score_handed_in_sets,
    train_handed_in_sets,
)
from tillcast.plans.splits import store_and_reload_splits
from tillcast.plans.workflow import (
    forecast_end_to_end,
    forecast_from_sales_lines,
    forecast_trailing_holdout,
)
from tillcast.runtime import create_local_dataframe
from tillcast.settings import DatasetSettings
from tillcast.sources.csv_files import write_csv
from tillcast.sources.outputs import latest
from tillcast.sources.tables import read_periods

FAST_SETTINGS = BoostingSettings(trees=5, depth=4)
KEY_COLUMNS = ["site_no", "item_no", "start_date"]


def test_workflow_reuses_completed_stages_until_inputs_or_settings_change(
    spark, tiny_data, tmp_path
):
    data_dir = str(tmp_path / "data")
    output_dir = str(tmp_path / "out")
    copy_tables(tiny_data, data_dir, "till_lines", "holiday_dates")

    def get_stage_versions():
        return [
            latest(spark, f"{output_dir}/{stage}").version
            for stage in ("dataset", "audit", "model", "backtest")
        ]

    with stop_before_finishing("model/v000001"):
        forecast_end_to_end(spark, data_dir, output_dir, boosting=FAST_SETTINGS)
    predictions = forecast_end_to_end(
        spark, data_dir, output_dir, boosting=FAST_SETTINGS
    )
    assert get_stage_versions() == [1, 1, 2, 1]
    assert latest(spark, f"{output_dir}/audit").facts["verdict"] == "passed"

    periods_df = read_periods(spark, latest(spark, f"{output_dir}/dataset").folder)
    assert (
        compute_error_ratio(predictions, "predicted_quantity_normal", periods_df, 1) < 1
    )
    assert min(values(predictions, "predicted_quantity_recursive")) >= 0
    compared_columns = [*KEY_COLUMNS, "site_name", "item_name", "actual_quantity"]
    test_df = periods_df.where("year(end_date) = 2025").withColumnRenamed(
        "quantity", "actual_quantity"
    )
    assert_same_rows(
        predictions.select(compared_columns), test_df.select(compared_columns)
    )

    smaller_settings = BoostingSettings(trees=2, depth=2)
    forecast_end_to_end(spark, data_dir, output_dir, boosting=smaller_settings)
    assert get_stage_versions() == [1, 1, 3, 2]

    write_arrow(data_dir, "till_lines", read_arrow(tiny_data, "till_lines"), "again")
    doubled_df = forecast_end_to_end(
        spark, data_dir, output_dir, boosting=smaller_settings
    )
    assert get_stage_versions() == [2, 2, 4, 3]
    assert sum(values(doubled_df, "actual_quantity")) == pytest.approx(
        2 * sum(values(predictions, "actual_quantity"))
    )


def test_custom_settings_propagate_to_split_recursive_forecast_and_production_run(
    spark, tiny_data, tmp_path
):
    rows = forecast_trailing_holdout(
        spark, tiny_data, str(tmp_path), boosting=FAST_SETTINGS
    ).toPandas()
    dataset, model, backtest = (
        latest(spark, f"{tmp_path}/{stage}")
        for stage in ("dataset", "model", "backtest")
    )
    periods_df = read_periods(spark, dataset.folder)
    assert [
        name for name in periods_df.columns if name.startswith(("lag_", "rolling_"))
    ] == [
        *("lag_1", "lag_7", "lag_28"),
        *("rolling_mean_7", "rolling_sum_7", "rolling_mean_56", "rolling_sum_56"),
    ]
    assert dataset.facts["cutoffs"] == {"valid": "2025-09-21", "test": "2025-10-21"}
    assert model.facts["dataset_settings"]["lags"] == [1, 7, 28]

    periods = periods_df.toPandas().sort_values(KEY_COLUMNS)
    holdout = periods[periods.end_date >= dt.date(2025, 9, 21)]
    rows = rows.sort_values(KEY_COLUMNS)
    columns = [*KEY_COLUMNS, "end_date", "lag_28", "rolling_sum_56"]
    assert (
        rows[[*columns, "actual_quantity"]].values.tolist()
        == holdout[[*columns, "quantity"]].values.tolist()
    )
    assert set(rows.train_rows) == {len(periods) - len(holdout)}
    is_test = rows.end_date >= dt.date(2025, 10, 21)
    assert (
        (rows.side == "test") == is_test
    ).all() and rows.predicted_quantity_normal.notna().all()
    assert (rows.predicted_quantity_recursive.notna() == is_test).all() and (
        rows.fed_sum_56.notna() == is_test
    ).all()
    observed = periods[periods.end_date < dt.date(2025, 10, 21)]
    for (site, item), steps in rows[is_test].groupby(["site_no", "item_no"]):
        history = observed[
            (observed.site_no == site) & (observed.item_no == item)
        ].quantity.tolist()
        for step in steps.itertuples():
            assert step.fed_sum_56 == pytest.approx(sum(history[-56:]), abs=1e-6)
            history.append(step.predicted_quantity_recursive)
    errors = (rows.predicted_quantity_normal - rows.actual_quantity).abs()
    metrics = (
        read_csv_folder(backtest.path("validation_metrics")).set_index("Metric").Value
    )
    assert metrics["MAE"] == pytest.approx(errors[~is_test].mean())

    forecast_df = forecast_from_sales_lines(
        spark, tiny_data, horizon=2, model_dir=model.root
    )
    assert sorted(map(str, set(values(forecast_df, "end_date")))) == [
        "2025-12-21",
        "2025-12-28",
    ]


def test_rejects_unknown_split_unit():
    with pytest.raises(InputError, match="time unit"):
        DatasetSettings(split_unit="days")


def test_production_run_forecasts_from_complete_periods_only(
    spark, tiny_data, tmp_path
):
    last_day = pc.max(run_sql("series_spans", tiny_data)["last_day"])
    complete_periods = run_sql("build_period_table", tiny_data).filter(
        pc.field("end_date") <= last_day
    )
    write_arrow(tmp_path, "period_rows", complete_periods)
    copy_tables(tiny_data, tmp_path, "tree_nodes", "holiday_dates")
    current = complete_periods.filter(
        pc.field("start_date") == pc.max(complete_periods["start_date"])
    ).to_pylist()
    names = {
        (row["site_no"], row["item_no"]): {
            key: row[key] for key in ("site_name", "item_name")
        }
        for row in current
    }
    expected = [
        row | names[series_key]
        for row in brute_force.compute_future_forecasts(tmp_path)
        if (series_key := (row["site_no"], row["item_no"])) in names
    ]
    assert_same_rows(
        forecast_from_sales_lines(spark, tiny_data, f"{tmp_path}/out"), expected
    )
    written_keys = read_csv_folder(latest(spark, f"{tmp_path}/out").path("forecasts"))[
        KEY_COLUMNS
    ].values.tolist()
    assert (
        written_keys == sorted(written_keys) and len(written_keys) == len(expected) > 0
    )
    with pytest.raises(MissingInputError, match="saved model"):
        forecast_from_sales_lines(spark, tiny_data, model_dir=f"{tmp_path}/absent")


def test_audits_trains_and_scores_user_supplied_csv_datasets_with_saved_conversions(
    spark, tmp_path
):
    schema = (
        "row_no long, dataset string, site_no long, item_no long, start_date date, end_date date, quantity double, "
        "pack_size string, shelf_zone string, lag_1 double"
    )

    def make_row(row_no, dataset, year, quantity, pack_size, zone):
        return (
            row_no,
            dataset,
            1,
            row_no,
            dt.date(year, 1, 1),
            dt.date(year, 1, 14),
            quantity,
            pack_size,
            zone,
            None,
        )

    train_rows = [
        make_row(i, "north", 2024, 10.0 * (i % 2) + i % 3, str(i % 3), "AB"[i % 2])
        for i in range(300)
    ]
    train_rows.append(make_row(300, "north", 2024, None, "unlabelled", "0"))
    test_rows = [
        make_row(1000, "north", 2025, 12.0, "2", "B"),
        make_row(1001, "north", 2025, None, "large", "unseen"),
        make_row(1002, "north", 2025, 1.0, "1.25", None),
        make_row(1003, "south", 2025, 1.0, "6", "A"),
    ]
    source = {"sets_dir": f"{tmp_path}/sets", "csv_schema": schema}
    write_csv(create_local_dataframe(spark, test_rows, schema), f"{tmp_path}/sets/test")
    with pytest.raises(MissingInputError, match="train files"):
        fit_handed_in_sets(spark, "unused", **source)
    write_csv(
        create_local_dataframe(spark, train_rows, schema), f"{tmp_path}/sets/train"
    )

    scores = sorted(
        train_handed_in_sets(
            spark, "unused", f"{tmp_path}/out", boosting=FAST_SETTINGS, **source
        ).collect()
    )
    assert [score[1:7] for score in scores] == [
        ("north", "passed", 300, 2.0, 1.0, 12.0),
        ("north", "passed", 300, None, 2.0, None),
        ("north", "passed", 300, 1.25, 2.0, 1.0),
        ("south", "passed", 0, 6.0, None, 1.0),
    ]
    assert [score.predicted_quantity for score in scores] == [
        *map(pytest.approx, (12, 10, 11)),
        None,
    ]
    metrics = read_csv_folder(
        latest(spark, f"{tmp_path}/out/scores").path("metrics/dataset=north")
    )
    assert dict(metrics.values.tolist()) == pytest.approx({"RMSE": 50**0.5, "MAE": 5})
    (model,) = latest(spark, f"{tmp_path}/out/models").facts["models"]
    assert list(model["top_features"]) == ["shelf_zone", "pack_size", "lag_1"]


def test_trains_on_saved_split_files(spark, tiny_data, tmp_path):
    store_and_reload_splits(spark, tiny_data, f"{tmp_path}/sets")
    encodings = fit_handed_in_sets(
        spark,
        "unused",
        f"{tmp_path}/models",
        sets_dir=f"{tmp_path}/sets",
        boosting=FAST_SETTINGS,
    )
    assert sorted(values(encodings, "column_name")) == [
        "holiday_name",
        "item_name",
        "site_name",
        "vendor_name",
    ]
    scores = score_handed_in_sets(
        spark, "unused", model_dir=f"{tmp_path}/models", sets_dir=f"{tmp_path}/sets"
    )
    assert (
        compute_error_ratio(
            scores, "predicted_quantity", read_periods(spark, tiny_data), 1
        )
        < 0.8
    )
