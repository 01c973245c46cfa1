"""Tests that streaming results match batch results regardless of arrival order, micro-batch boundaries and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import (
    assert_same_rows,
    copy_tables,
    day,
    read_arrow,
    run_sql,
    stop_before_finishing,
    values,
    write_arrow,
    write_with_reference_schema,
)
from tillcast.errors import MissingColumnsError, MissingInputError
from tillcast.jobs import discover_jobs
from tillcast.operators.cleaning import filter_valid_lines
from tillcast.plans.forecasting import forecast_future_periods
from tillcast.plans.ingest import read_sales_csv
from tillcast.sources.stored_table import StoredTable
from tillcast.sources.tables import read_lines
from tillcast.streaming.features import stream_latest_features
from tillcast.streaming.feeds import StreamConfig
from tillcast.streaming.forecasts import (
    stream_compare_forecasts,
    stream_reforecast,
    stream_score_periods,
)
from tillcast.streaming.totals import (
    stream_collapse_daily,
    stream_ingest_exports,
    stream_period_totals,
)


@pytest.fixture
def replay(spark, tiny_data, tmp_path):
    """Stream a table as three files of shuffled rows over several runs, optionally failing one run mid-batch."""

    def run(job, table_name, interrupted_table=None, num_duplicates=0):
        table = read_arrow(tiny_data, table_name)
        table = pa.concat_tables([table, table.slice(0, num_duplicates)])
        row_indices = np.array_split(
            np.random.default_rng(7).permutation(table.num_rows), 3
        )
        copy_tables(tiny_data, tmp_path, "tree_nodes", "holiday_dates")

        def process_available_files():
            return job(
                spark,
                str(tmp_path),
                f"{tmp_path}/out",
                pace=StreamConfig(files_per_batch=1),
            )

        write_arrow(tmp_path, table_name, table.take(row_indices[0]), "first")
        process_available_files()
        write_arrow(tmp_path, table_name, table.take(row_indices[1]), "second")
        write_arrow(tmp_path, table_name, table.take(row_indices[2]), "third")
        if interrupted_table:
            with stop_before_finishing(f"{interrupted_table}/v000002"):
                process_available_files()
        process_available_files()
        # Delete the last batch's commit file so Spark replays it even though its output was already written.
        for commit_file in Path(tmp_path, "out/checkpoint/commits").glob("*2*"):
            commit_file.unlink()
        return process_available_files()

    return run


def count_quarantined_rows(spark, tmp_path):
    return StoredTable(spark, f"{tmp_path}/out/quarantine").read().count()


def test_exports_are_ingested_exactly_once(spark, tiny_data, tmp_path, replay):
    expected_df = (
        read_sales_csv(spark, tiny_data)
        .groupBy("site_no", "item_no", "sale_day")
        .agg(
            F.expr("coalesce(sum(quantity), 0) AS quantity"),
            F.count("*").alias("record_count"),
        )
    )
    assert_same_rows(
        replay(
            stream_ingest_exports, "export_files", "daily_totals", num_duplicates=15
        ),
        expected_df,
    )
    files = brute_force.read_exports(tiny_data).values()
    rejected_count = sum(
        (status != "accepted") + sum(bool(invalid) for invalid, _ in records)
        for status, _, records in files
    )
    assert count_quarantined_rows(spark, tmp_path) == rejected_count > 0


def test_daily_totals_match_batch_and_invalid_lines_are_quarantined(
    spark, tiny_data, tmp_path, replay
):
    totals_df = replay(stream_collapse_daily, "till_lines", "daily_totals")
    assert_same_rows(totals_df, run_sql("stream_collapse_daily", tiny_data))
    lines_df = read_lines(spark, tiny_data)
    assert (
        count_quarantined_rows(spark, tmp_path)
        == lines_df.count() - filter_valid_lines(lines_df).count()
        > 0
    )


def test_period_totals_match_batch(tiny_data, replay):
    totals_df = replay(stream_period_totals, "till_lines", "period_totals")
    assert_same_rows(totals_df, run_sql("stream_period_totals", tiny_data))


def test_latest_features_match_batch(tiny_data, replay):
    features_df = replay(stream_latest_features, "till_lines", "latest_features")
    assert_same_rows(features_df, run_sql("stream_latest_features", tiny_data))


def test_late_arriving_return_reverts_last_sale_date(spark, tiny_data, tmp_path):
    batches = [
        ([("2024-01-01", 1.0), ("2024-03-01", 2.0), ("2024-06-01", None)], 92),
        ([("2024-03-01", -2.0)], 152),
        ([("2024-01-01", -1.0)], 153),
    ]
    schema = read_arrow(tiny_data, "till_lines").schema
    for lines, expected_days in batches:
        records = [
            {"site_no": 1, "item_no": 1, "sale_date": date, "quantity": quantity}
            for date, quantity in lines
        ]
        write_arrow(
            tmp_path,
            "till_lines",
            pa.Table.from_pylist(records, schema),
            f"until_{expected_days}",
        )
        assert (
            stream_latest_features(spark, str(tmp_path), f"{tmp_path}/out")
            .first()
            .days_since_last_sale
            == expected_days
        )


def test_daily_history_is_read_only_when_last_sale_needs_recomputing(
    spark, tiny_data, tmp_path, monkeypatch
):
    schema = read_arrow(tiny_data, "till_lines").schema
    original_read_for = StoredTable.read_for
    fetched_items = set()

    def spy_read_for(table, keys_df):
        matched_df = original_read_for(table, keys_df)
        if "line_count" in matched_df.columns:
            fetched_items.update(values(matched_df, "item_no"))
        return matched_df

    def ingest_batch(name, lines):
        records = [
            dict(
                zip(("item_no", "sale_date", "quantity"), line, strict=True), site_no=1
            )
            for line in lines
        ]
        write_arrow(tmp_path, "till_lines", pa.Table.from_pylist(records, schema), name)
        return stream_latest_features(spark, str(tmp_path), f"{tmp_path}/out")

    monkeypatch.setattr(StoredTable, "read_for", spy_read_for)
    # As of June 30, the feature lookback window starts on June 2.
    history = [("2024-01-01", 1.0), ("2024-02-01", 1.0), ("2024-03-01", 2.0)]
    history += [("2024-06-01", -3.0), ("2024-06-02", -3.0), ("2024-06-30", 0.0)]
    ingest_batch("history", [(item, *line) for item in range(1, 7) for line in history])
    new_lines = [
        (1, "2024-07-01", 0.0),
        (2, "2024-06-02", 4.0),
        (3, "2024-03-01", -2.0),
        (3, "2024-07-02", 5.0),
    ]
    new_lines += [
        (4, "2024-06-01", 2.0),
        (5, "2024-06-01", 4.0),
        (6, "2024-03-01", -2.0),
        (7, "2024-01-01", 0.0),
    ]
    features_df = ingest_batch("news", new_lines)
    assert fetched_items == {4, 5, 6}
    assert values(features_df, "days_since_last_sale", "item_no") == [
        122,
        28,
        0,
        121,
        29,
        150,
        1,
    ]
    assert_same_rows(features_df, run_sql("stream_latest_features", str(tmp_path)))


def test_scores_are_appended_exactly_once(tiny_data, replay):
    scores_df = replay(stream_score_periods, "period_rows", "predictions")
    assert_same_rows(scores_df, run_sql("stream_score_periods", tiny_data))


def test_forecasts_are_replaced(tiny_data, replay):
    assert_same_rows(
        replay(stream_reforecast, "period_rows", "forecasts"),
        brute_force.compute_future_forecasts(tiny_data),
    )


def test_weekly_input_produces_contiguous_weekly_forecasts_in_batch_and_stream(
    spark, tiny_data, tmp_path
):
    row = read_arrow(tiny_data, "period_rows").to_pylist()[0]
    weeks = [("2025-12-08", "2025-12-14"), ("2025-12-15", "2025-12-21")]
    write_with_reference_schema(
        tmp_path,
        "period_rows",
        [
            row | {"start_date": day(start), "end_date": day(end)}
            for start, end in weeks
        ],
        tiny_data,
    )
    copy_tables(tiny_data, tmp_path, "tree_nodes", "holiday_dates")
    batch_df = forecast_future_periods(spark, str(tmp_path), horizon=2)
    dates = [
        (str(step.start_date), str(step.end_date))
        for step in batch_df.sort("step_no").collect()
    ]
    assert dates == [("2025-12-22", "2025-12-28"), ("2025-12-29", "2026-01-04")]
    assert_same_rows(stream_reforecast(spark, str(tmp_path), horizon=2), batch_df)


@pytest.mark.parametrize(
    "name", [name for name in discover_jobs() if name.startswith("stream_")]
)
def test_empty_source_produces_empty_output(spark, tiny_data, tmp_path, name):
    copy_tables(tiny_data, tmp_path, "tree_nodes", "holiday_dates")
    with pytest.raises(MissingInputError, match="the feed"):
        discover_jobs()[name](spark, str(tmp_path))
    for table in ("till_lines", "export_files", "period_rows", "forecast_rows"):
        write_arrow(tmp_path, table, read_arrow(tiny_data, table).slice(0, 0))
    assert discover_jobs()[name](spark, str(tmp_path)).isEmpty()


def test_rejects_model_feature_missing_from_schema(spark, tiny_data, tmp_path):
    nodes = read_arrow(tiny_data, "tree_nodes")
    renamed_features = pc.replace_substring(nodes["feature"], "price_list", "footfall")
    write_arrow(
        tmp_path,
        "tree_nodes",
        nodes.drop_columns("feature").append_column("feature", renamed_features),
    )
    copy_tables(tiny_data, tmp_path, "period_rows")
    with pytest.raises(MissingColumnsError, match="footfall"):
        stream_score_periods(spark, str(tmp_path))


def test_rejects_source_files_missing_schema_column(spark, tiny_data, tmp_path):
    write_arrow(
        tmp_path,
        "period_rows",
        read_arrow(tiny_data, "period_rows").drop_columns("lag_1"),
    )
    copy_tables(tiny_data, tmp_path, "tree_nodes")
    with pytest.raises(MissingColumnsError, match="lag_1"):
        stream_score_periods(spark, str(tmp_path))


def test_running_stream_processes_new_files(spark, tiny_data, tmp_path):
    (tmp_path / "till_lines.parquet").mkdir()
    copy_tables(tiny_data, tmp_path / "staging", "till_lines")

    def wait_until(condition):
        deadline = time.monotonic() + 120
        while not (condition() or future.done()) and time.monotonic() < deadline:
            time.sleep(0.2)

    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            stream_period_totals,
            spark,
            str(tmp_path),
            f"{tmp_path}/out",
            pace=StreamConfig(1, "1 second"),
        )
        try:
            wait_until(lambda: spark.streams.active)
            (tmp_path / "staging/till_lines.parquet/all.parquet").rename(
                tmp_path / "till_lines.parquet/all.parquet"
            )
            wait_until((tmp_path / "out/checkpoint/commits/0").exists)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert_same_rows(future.result(), run_sql("stream_period_totals", tiny_data))
