"""Tests that period tables built from packed series exactly match those built with window functions."""

import pytest

from tests.support import get_physical_plan
from tillcast.operators import period_table
from tillcast.operators.packed_series import fits_one_loop
from tillcast.operators.period_table import DailySales
from tillcast.plans.workflow import WEEKLY_HOLDOUT
from tillcast.runtime import session_setting, create_local_dataframe
from tillcast.settings import HistorySpec, PeriodGrid


@pytest.fixture(scope="module")
def sales(spark):
    """Build synthetic sales with returns, nulls, fractions, a single-day series and gaps longer than any window."""
    lines_df = spark.range(1200).selectExpr(
        *("id AS line_no", "id % 2 AS site_no", "id % 30 AS item_no"),
        "string(date_add(DATE '2024-01-03', int(id div 30 * (id div 30) * item_no div 20 + item_no))) AS sale_date",
        "if(id % 13 = 0 OR item_no = 5, NULL, (id * id % 17 - 3) / 10D) AS quantity",
        "if(id % 7 < 3 OR item_no = 9, NULL, id / 4D) AS price_list",
        "if(id % 11 < 6, NULL, string(id % 7)) AS vendor_name",
    )
    return DailySales.from_lines(
        lines_df,
        create_local_dataframe(spark, [], "holiday_date date, holiday_name string"),
    )


@pytest.mark.parametrize(
    ("history", "grid"),
    [
        (HistorySpec(), PeriodGrid()),
        (WEEKLY_HOLDOUT.history, PeriodGrid(7, "2024-06-01")),
        (HistorySpec([2, 364], [1, 15]), PeriodGrid(1)),
    ],
)
def test_packed_path_matches_fallback_without_window_or_sort_after_explode(
    sales, monkeypatch, history, grid
):
    packed_df = sales.period_table(history, grid)
    downstream_plan, explode_match, _ = get_physical_plan(packed_df).partition(
        "Generate explode(sequence"
    )
    assert (
        explode_match
        and "Window" not in downstream_plan
        and "Sort" not in downstream_plan
    )
    monkeypatch.setattr(period_table, "fits_one_loop", lambda *_: False)
    sort_keys = [(name, "ascending") for name in ("item_no", "start_date")]
    assert (
        packed_df.toArrow()
        .sort_by(sort_keys)
        .equals(sales.period_table(history, grid).toArrow().sort_by(sort_keys))
    )


def test_falls_back_to_window_functions_when_whole_stage_codegen_is_not_possible(
    spark, sales
):
    assert fits_one_loop(sales.days, HistorySpec())
    assert not fits_one_loop(sales.days, HistorySpec(windows=[365]))
    assert not fits_one_loop(
        sales.days.selectExpr("*", *[f"1 AS extra_{n}" for n in range(60)]),
        HistorySpec(),
    )
    with session_setting(spark, "spark.sql.codegen.wholeStage", "false"):
        assert not fits_one_loop(sales.days, HistorySpec())
