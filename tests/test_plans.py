"""Tests for the physical plan properties that scalability depends on."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, get_physical_plan, values
from tillcast.operators.daily import build_quantity_panel
from tillcast.operators.period_table import DailySales
from tillcast.operators.preparation import Preprocessor
from tillcast.plans.daily import holiday_features, rolling_features
from tillcast.plans.forecasting import forecast_recursive_custom_scorer
from tillcast.runtime import session_setting
from tillcast.sources.tables import read_holidays, read_lines, read_periods


def get_shuffle_keys(plan):
    return [
        re.findall(r"(\w+)#", keys)
        for keys in re.findall(r"Exchange hashpartitioning\((.*?)\)", plan)
    ]


def test_period_table_uses_two_shuffles_and_no_python_udfs(spark, tiny_data):
    plan = get_physical_plan(
        DailySales.from_lines(
            read_lines(spark, tiny_data), read_holidays(spark, tiny_data)
        ).period_table()
    )
    assert get_shuffle_keys(plan) == [
        ["site_no", "item_no"],
        ["item_no", "site_no", "sale_day"],
    ]
    assert not re.search(
        "Python|Cartesian|NestedLoop|SinglePartition|SortMergeJoin", plan
    )


def test_rolling_features_use_column_pruning_and_predicate_pushdown(spark, tiny_data):
    plan = get_physical_plan(rolling_features(spark, tiny_data))
    assert (
        "struct<sale_date:string,site_no:bigint,item_no:bigint,quantity:double>" in plan
    )
    assert "PushedFilters: [IsNotNull(site_no), IsNotNull(item_no)]" in plan


def test_recursive_forecast_uses_one_shuffle_and_one_python_stage(spark, tiny_data):
    plan = get_physical_plan(forecast_recursive_custom_scorer(spark, tiny_data))
    assert (get_shuffle_keys(plan), plan.count("ArrowEvalPython")) == (
        [["site_no", "item_no"]],
        1,
    )


def test_date_expansion_uses_all_partitions(spark, small_data):
    num_partitions = (
        holiday_features(spark, small_data)
        .select(F.spark_partition_id())
        .distinct()
        .count()
    )
    assert num_partitions == min(8, spark.sparkContext.defaultParallelism)


def test_hot_key_does_not_cause_partition_skew(spark):
    lines_df = spark.range(600_000).selectExpr(
        "if(id % 3 = 0, -1, id % 10) AS site_no",
        "if(id % 3 = 0, -1, id % 2000) AS item_no",
        "date_add(DATE '2024-01-01', int(id / 6000)) AS sale_day",
        "1D AS quantity",
    )
    partition_sizes_df = (
        build_quantity_panel(lines_df)
        .groupBy(F.spark_partition_id())
        .agg(F.count("*").alias("rows"))
    )
    assert values(partition_sizes_df, "rows") == pytest.approx(
        [2001 * 100 / 8] * 8, rel=0.2
    )

    with session_setting(spark, "spark.sql.adaptive.enabled", "false"):
        hot_key_df = build_quantity_panel(lines_df.where("site_no = -1"))
        assert len(hot_key_df.collect()) == 100
    node = hot_key_df._jdf.queryExecution().executedPlan()
    shuffle_row_counts = []
    while node.children().nonEmpty():
        if node.nodeName() == "Exchange":
            shuffle_row_counts.append(
                node.metrics().apply("shuffleRecordsWritten").value()
            )
        node = node.children().head()
    assert (
        len(shuffle_row_counts) == 2 and max(shuffle_row_counts) < 1000
    ), "the 200,000 lines must be summed before any shuffle"


def test_fitted_state_survives_cache_eviction(spark, tiny_data):
    periods_df = read_periods(spark, tiny_data)
    prepared_df = Preprocessor.fit(periods_df).apply(periods_df)
    expected = prepared_df.toArrow()
    block_manager_master = spark.sparkContext._jsc.sc().env().blockManager().master()
    latest_rdd_id = spark.sparkContext.emptyRDD().id()
    for rdd_id in range(max(latest_rdd_id - 200, 0), latest_rdd_id):
        block_manager_master.removeRdd(rdd_id, True)
    assert_same_rows(prepared_df.select("*"), expected)
