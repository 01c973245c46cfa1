"""Tests for the daily panel, its features and the period roll-up, using hand-computed examples."""

import datetime as dt
import statistics

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    copy_tables,
    day,
    run_sql,
    values,
    write_with_reference_schema,
)
from tillcast.errors import InputError, MissingColumnsError, MissingInputError
from tillcast.functions.dates import calendar_parts
from tillcast.operators import daily, features
from tillcast.operators.holidays import HolidayDays, prepare_calendar
from tillcast.operators.period_table import DailySales
from tillcast.operators.periods import roll_up
from tillcast.plans.periods import (
    build_period_table,
    shipment_period_features,
    weekly_period_features,
)
from tillcast.runtime import create_local_dataframe
from tillcast.settings import HistorySpec, PeriodGrid
from tillcast.sources.csv_files import read_csv
from tillcast.sources.outputs import latest
from tillcast.sources.tables import read_holidays, read_lines

LINES_SCHEMA = "site_no string, item_no string, sale_day date, quantity double"
FIRST_DAY = day("2024-12-23")


def create_sales_lines_df(spark, **items):
    """Create a sales lines DataFrame from each item's (day offset from FIRST_DAY, quantity) pairs."""
    rows = [
        ("S", item, FIRST_DAY + dt.timedelta(offset), qty)
        for item, lines in items.items()
        for offset, qty in lines
    ]
    return create_local_dataframe(spark, rows, LINES_SCHEMA)


@pytest.fixture(scope="module")
def panel(spark):
    lines_df = create_sales_lines_df(
        spark, A=[(0, 2), (0, 3), (3, 4), (4, -1), (7, 10)], B=[(12, None), (15, 6)]
    )
    return features.add_sales_features(
        daily.build_quantity_panel(lines_df), HistorySpec([1], [3])
    )


def test_features_handle_date_gaps_duplicate_dates_and_returns(panel):
    actual = panel.where("item_no = 'A'").sort("sale_day").toArrow().to_pydict()
    assert actual["quantity"] == [5, 0, 0, 4, -1, 0, 0, 10]
    assert actual["lag_1"] == [0, 5, 0, 0, 4, -1, 0, 0]
    assert actual["rolling_sum_3"] == [0, 5, 5, 5, 4, 3, 3, -1]
    assert actual["rolling_mean_3"] == pytest.approx(
        [0, 2.5, 5 / 3, 5 / 3, 4 / 3, 1, 1, -1 / 3]
    )
    assert actual["rolling_std_3"] == pytest.approx(
        [0, 3.536, 2.887, 2.887, 2.309, 2.646, 2.646, 0.577], abs=1e-3
    )
    assert actual["days_since_last_sale"] == [0, 1, 2, 0, 1, 2, 3, 0]
    assert actual["is_promo"] == [1, 0, 0, 0, 0, 0, 0, 1]


def test_days_since_last_sale_starts_at_one_when_first_day_has_no_sale(panel):
    assert values(panel.where("item_no = 'B'"), "days_since_last_sale", "sale_day") == [
        1,
        2,
        3,
        0,
    ]


@pytest.mark.parametrize("anchor", ["2024-12-23", "2025-06-09"])
def test_partial_periods_are_not_scaled_before_or_after_anchor(panel, anchor):
    periods_df = roll_up(panel, PeriodGrid(14, anchor)).select(
        "item_no", "end_date", "days_covered", "quantity", "lag_1"
    )
    assert sorted(periods_df.collect()) == [
        ("A", day("2025-01-05"), 8, 18, 1),
        ("B", day("2025-01-05"), 2, 0, 0),
        ("B", day("2025-01-19"), 2, 6, 0),
    ]


def test_roll_up_uses_last_non_null_value(spark):
    daily_attrs = [
        ("b", 1.0, False),
        ("a", 3.0, True),
        ("b", 2.0, False),
        ("a", None, False),
        (None, None, False),
    ]
    rows = [
        ("S", "A", FIRST_DAY + dt.timedelta(offset), 1.0, *attrs)
        for offset, attrs in enumerate(daily_attrs)
    ]
    panel_df = create_local_dataframe(
        spark, rows, f"{LINES_SCHEMA}, label string, price double, is_holiday boolean"
    )
    period_df = roll_up(panel_df, PeriodGrid(14, FIRST_DAY))
    assert period_df.select("label", "price", "is_holiday").collect() == [
        ("a", 2.0, True)
    ]


def test_attributes_use_first_non_null_value_then_forward_fill_and_backfill(spark):
    item_a_lines = [
        ("A", 0, 1, None),
        ("A", 1, 9, 5),
        ("A", 1, 3, 10),
        ("A", 1, 2, None),
        ("A", 3, 4, 20),
        ("A", 4, 5, None),
    ]
    rows = [
        ("S", item, FIRST_DAY + dt.timedelta(offset), 1.0, *rest)
        for item, offset, *rest in [*item_a_lines, ("B", 2, 6, None)]
    ]
    lines_df = create_local_dataframe(
        spark, rows, f"{LINES_SCHEMA}, line_no long, `pack.size` int"
    )
    for source_df, first in ((lines_df, 10), (lines_df.drop("line_no"), 5)):
        filled_df = daily.build_daily_panel(daily.aggregate_daily(source_df))
        assert values(filled_df, "pack.size", "item_no", "sale_day") == [
            first,
            first,
            first,
            20,
            20,
            None,
        ]


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 150), st.none() | st.floats(-1e3, 1e6)),
        min_size=1,
        max_size=40,
    )
)
def test_history_features_match_python_reference(spark, lines):
    spec = HistorySpec([2, 80], [1, 5, 15, 30, 120])
    offsets = range(
        min(line_offset for line_offset, _ in lines),
        max(line_offset for line_offset, _ in lines) + 1,
    )
    totals = [
        sum(qty or 0.0 for line_offset, qty in lines if line_offset == offset)
        for offset in offsets
    ]
    rows = (
        features.add_daily_history(
            daily.build_quantity_panel(create_sales_lines_df(spark, A=lines)), spec
        )
        .sort("sale_day")
        .collect()
    )
    assert [row.quantity for row in rows] == pytest.approx(totals, abs=1e-6)
    for position, row in enumerate(rows):
        expected = [
            totals[position - lag] if position >= lag else 0 for lag in spec.lags
        ]
        for size in spec.windows:
            window = [0.0, *totals[:position]][-size:]
            expected += [
                statistics.fmean(window),
                sum(window),
                statistics.stdev(window) if len(window) > 1 else 0,
            ]
        assert [row[name] for name in spec.columns] == pytest.approx(
            expected, rel=1e-9, abs=1e-6
        )


def test_rolling_std_is_numerically_stable_for_large_constant_values(spark):
    lines_df = create_sales_lines_df(
        spark, A=[(offset, 123456789.1) for offset in range(40)]
    )
    panel_df = features.add_daily_history(
        daily.build_quantity_panel(lines_df), HistorySpec()
    )
    assert values(panel_df, "rolling_std_28", "sale_day")[-1] < 1e-6


def test_holiday_and_calendar_features(spark):
    entries = [
        ("2024-12-25", "Feast 2024"),
        ("2024-12-25", "Feast"),
        ("2024-12-25", "Fair 50 2024"),
    ]
    entries += [
        ("2025-01-01", "2025"),
        ("2025-01-03", None),
        ("2026-01-01", "Outside the years"),
    ]
    holidays_df = create_local_dataframe(
        spark,
        [(day(date), name) for date, name in entries],
        "holiday_date date, holiday_name string",
    )
    expected = {
        "2024-12-23": (False, "not_holiday", 2, 0, 12, 52, 2024, False),
        "2024-12-25": (True, "Fair 50; Feast", 7, 0, 12, 52, 2024, True),
        "2024-12-30": (False, "not_holiday", 2, 5, 12, 1, 2024, True),
        "2025-01-01": (True, "", 0, 7, 1, 1, 2025, True),
        "2025-01-04": (False, "not_holiday", 0, 3, 1, 1, 2025, False),
    }
    days_df = create_local_dataframe(
        spark, [(day(date),) for date in expected], "sale_day date"
    )
    enriched_df = HolidayDays.of(
        prepare_calendar(holidays_df, daily.get_date_range(days_df))
    ).add_to_days(days_df)
    assert {
        str(row[0]): row[1:]
        for row in enriched_df.withColumns(calendar_parts(F.col("sale_day"))).collect()
    } == expected

    no_holidays_df = HolidayDays.of(prepare_calendar(holidays_df.limit(0))).add_to_days(
        days_df
    )
    assert {row[1:] for row in no_holidays_df.collect()} == {
        (False, "not_holiday", 0, 0)
    }


def test_period_table_matches_rolled_up_daily_panel(spark, tiny_data):
    sales = DailySales.from_lines(
        read_lines(spark, tiny_data), read_holidays(spark, tiny_data)
    )
    history = HistorySpec([4], [5], ["std"])
    grid = PeriodGrid(10, "2024-03-01")
    periods_df = sales.period_table(history, grid)
    assert_same_rows(
        periods_df,
        roll_up(sales.daily_features(history), grid).select(periods_df.columns),
    )


@pytest.mark.parametrize("extra", [[], ["7 AS is_promo", "'x' AS holiday_name"]])
def test_minimal_schema_is_accepted_and_generated_columns_take_precedence(
    spark, tiny_data, extra
):
    lines_df = read_lines(spark, tiny_data)
    holidays_df = read_holidays(spark, tiny_data)
    sales = DailySales.from_lines(
        lines_df.selectExpr("sale_date", "site_no", "item_no", "quantity", *extra),
        holidays_df,
    )
    periods_df = sales.period_table()
    assert len(periods_df.columns) == 5 + 27
    assert_same_rows(
        periods_df, run_sql("build_period_table", tiny_data).select(periods_df.columns)
    )


def test_period_table_is_built_from_csv_and_replaced_on_rerun(
    spark, tiny_data, tmp_path
):
    # Synthetic sales lines; the last one has a deliberately invalid date.
    (tmp_path / "data.csv").write_text(
        "Date,Site_No,Item_No,Quantity,PriceList,Periodic_Disc_Percentage,Item_Name,kode_item_m10(cons)\n"
        '2024-01-01,01,7,2,9.5,3%,"Tap, ""large""\nbrass",x\n'
        "2024-01-01,01,7,3,1.5,4%,,x\n"
        "2024-01-09,01,7,1,,junk,,x\n"
        "2024-02-30,01,7,99,,,,x\n"
    )
    copy_tables(tiny_data, tmp_path, "holiday_dates")
    job_kwargs = {
        "data_dir": str(tmp_path),
        "output_dir": f"{tmp_path}/out",
        "lines_csv": f"{tmp_path}/data.csv",
    }
    inferred_df = build_period_table(spark, **job_kwargs)
    assert inferred_df.columns[4:9] == [
        "quantity",
        "item_name",
        "price_list",
        "periodic_disc_percentage",
        "lag_1",
    ]
    assert [row[4:8] for row in inferred_df.collect()] == [
        (6.0, 'Tap, "large"\nbrass', 9.5, 0.03)
    ]

    schema = (
        "Date string, Site_No string, Item_No string, Quantity double, PriceList double, "
        "Periodic_Disc_Percentage string, Item_Name string, `kode_item_m10(cons)` string"
    )
    weekly_df = build_period_table(
        spark, **job_kwargs, csv_schema=schema, lags=[1], windows=[], period_days=7
    )
    output = latest(spark, job_kwargs["output_dir"])
    assert sorted(weekly_df.select("site_no", "quantity").collect()) == [
        ("01", 1.0),
        ("01", 5.0),
    ]
    assert_same_rows(
        read_csv(spark, output.path("period_rows_csv"), weekly_df.schema, "the table"),
        weekly_df,
    )
    assert output.facts["faults"] == {
        "invalid periodic_disc_percentage": 1,
        "invalid sale_date": 1,
    }
    assert len(output.facts["generated_columns"]) == 11
    assert (
        "site_no" in output.facts["categorical_columns"]
        and "is_promo" in output.facts["numerical_columns"]
    )


@pytest.mark.usefixtures("no_broadcast")
def test_period_table_matches_sql_without_broadcast(spark, tiny_data):
    periods_df = DailySales.from_lines(
        read_lines(spark, tiny_data), read_holidays(spark, tiny_data)
    ).period_table()
    assert_same_rows(periods_df, run_sql("build_period_table", tiny_data))


def test_period_table_is_empty_without_valid_lines(spark, tiny_data, tmp_path):
    write_with_reference_schema(tmp_path, "till_lines", [{"line_no": 1}], tiny_data)
    copy_tables(tiny_data, tmp_path, "holiday_dates")
    periods_df = build_period_table(spark, str(tmp_path))
    assert periods_df.isEmpty() and len(periods_df.columns) == 39


@pytest.mark.parametrize(
    "setting",
    [{"lags": [0]}, {"windows": [-1]}, {"metrics": ["median"]}, {"period_days": 0}],
)
def test_invalid_settings_are_rejected(spark, tiny_data, setting):
    with pytest.raises(InputError):
        weekly_period_features(spark, tiny_data, **setting)


def test_errors_identify_missing_inputs(spark, tiny_data, tmp_path):
    with pytest.raises(MissingColumnsError, match="l_depot"):
        shipment_period_features(spark, tiny_data, keys=["l_depot"])
    with pytest.raises(MissingInputError, match="till_lines"):
        build_period_table(spark, str(tmp_path))
