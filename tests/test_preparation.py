"""Tests for quantiles, scalers, encoders and lookup joins."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import assert_same_rows, get_physical_plan, run_sql, values
from tillcast.errors import InputError, MissingColumnsError
from tillcast.jobs import discover_jobs
from tillcast.operators.coercion import NumericCoercer
from tillcast.operators.encoding import Vocabulary
from tillcast.operators.lookup import Lookup, join_lookups
from tillcast.operators.preparation import Preprocessor
from tillcast.operators.quantiles import exact_quantiles
from tillcast.operators.ranking import add_global_row_number
from tillcast.operators.scaling import Scaler
from tillcast.plans.preparation import training_table_linear
from tillcast.runtime import create_local_dataframe
from tillcast.sources.outputs import latest

PROBABILITIES = [0, 0.25, 0.5, 0.75, 0.999, 1]


def test_quantiles_are_exact_for_edge_case_distributions(spark):
    rng, size = np.random.default_rng(3), 30_002
    columns = {
        "normal": rng.normal(size=size),
        "mostly_zero": rng.poisson(0.2, size).astype(float),
        "all_magnitudes": rng.choice([-1, 1], size)
        * 10.0 ** rng.uniform(-300, 300, size),
        "neighbouring_doubles": 1 + rng.integers(0, 3, size) * np.finfo(float).eps,
        "nested_clusters": 1e9 + rng.random(size) ** 40,
        "signed_zeros": rng.choice([0.0, -0.0], size),
    }
    df = spark.createDataFrame(pa.table(columns)).withColumn(
        "empty", F.lit(None).cast("double")
    )
    actual = exact_quantiles(df, df.columns, PROBABILITIES)
    assert list(actual) == list(columns)
    for name, column in columns.items():
        assert actual[name] == pytest.approx(
            np.quantile(column, PROBABILITIES), rel=1e-15, abs=0
        ), name


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.floats(-1e12, 1e12), min_size=1, max_size=30))
def test_quantiles_ignore_nulls(spark, numbers):
    df = create_local_dataframe(
        spark, [(number,) for number in [*numbers, None]], "x double"
    )
    expected = np.quantile(numbers, PROBABILITIES)
    assert exact_quantiles(df, ["x"], PROBABILITIES)["x"] == pytest.approx(
        expected, rel=1e-9, abs=1e-3
    )


def test_quantiles_reject_nondeterministic_input(spark):
    nondeterministic_df = spark.range(100).select(
        (F.col("id") + F.unix_micros(F.current_timestamp())).alias("x")
    )
    with pytest.raises(InputError, match="changed between two scans"):
        exact_quantiles(nondeterministic_df, ["x"], [0.5])


@pytest.mark.parametrize(
    ("kind", "expected"),
    [
        ("minmax", [0, 0.125, 0.375, 1]),
        ("standard", [-0.9733, -0.6489, 0, 1.6222]),
        ("robust", [-0.5714, -0.2857, 0.2857, 1.7143]),
    ],
)
def test_scaler_output_after_save_and_load(spark, tmp_path, kind, expected):
    df = create_local_dataframe(
        spark,
        [(x, 0.1, None) for x in (1, 2, 4, 9, None)],
        "x int, constant double, empty double",
    )
    Scaler.fit(df, df.columns, kind).save(spark, str(tmp_path))
    scaled = Scaler.load(spark, str(tmp_path)).apply(df).toArrow().to_pydict()
    assert scaled == {
        "x": pytest.approx([*expected, None], abs=1e-4),
        "constant": [0] * 5,
        "empty": [None] * 5,
    }


def test_rows_are_numbered_across_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbered_df = add_global_row_number(
            spark.range(5000).select((F.col("id") * 7919 % 5000).alias("key")),
            ["key"],
            "number",
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert numbered_df.select(F.spark_partition_id()).distinct().count() > 1
    assert numbered_df.where("key = number").count() == 5000


def test_large_lookup_join_distributes_skewed_key_across_partitions(
    spark, no_broadcast
):
    skewed_df = spark.range(30_000, numPartitions=32).withColumn(
        "key", F.when(F.col("id") % 3 > 0, F.col("id") % 1000)
    )
    lookup_df = spark.range(900).select(
        F.nullif("id", F.lit(0)).alias("key"), (F.col("id") * 2).alias("value")
    )
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined_df = join_lookups(skewed_df, Lookup.measure(lookup_df, ["key"]))
        assert "SortMergeJoin" in get_physical_plan(joined_df)
        assert (
            max(values(joined_df.groupBy(F.spark_partition_id()).count(), "count"))
            < 30_000 / 4
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    expected_value = F.when(F.col("key").isNull(), 0).when(
        F.col("key").between(1, 899), F.col("key") * 2
    )
    assert_same_rows(joined_df, skewed_df.withColumn("value", expected_value))


def test_label_and_onehot_encoding(spark):
    schema = "k string, single string, empty string"
    train_df = create_local_dataframe(
        spark, [(k, "x", None) for k in ("b", "", "b", "B")], schema
    )
    vocabulary = Vocabulary.fit(train_df, train_df.columns)
    df = create_local_dataframe(
        spark, [(k, "x", None) for k in ("", "B", "b", None, "unseen")], schema
    )
    assert vocabulary.encode_labels(df).collect() == [
        (code, 0, 0) for code in (0, 1, 2, 3, 3)
    ]
    assert vocabulary.encode_onehot(df).collect() == [
        ([], []),
        ([0], ["k_B"]),
        ([1], ["k_b"]),
        ([], []),
        ([], []),
    ]
    assert sorted(vocabulary.flags().collect()) == [(0, "k_B"), (1, "k_b")]
    dense = vocabulary.encode_flag_columns(df).toArrow().to_pydict()
    assert dense == {
        "k_B": [False, True, False, False, False],
        "k_b_1": [False, False, True, False, False],
    }


@pytest.mark.parametrize("encoding", ["label", "onehot"])
@pytest.mark.parametrize(
    "feature", ["`net.kg` double", "`net.kg` string", "vendor_no long"]
)
def test_preprocessor_handles_single_feature_of_any_type(
    spark, tmp_path, encoding, feature
):
    df = create_local_dataframe(
        spark, [(1, 5.0, None)], f"site_no long, quantity double, {feature}"
    )
    Preprocessor.fit(df, encoding=encoding).save(str(tmp_path))
    preprocessor = Preprocessor.load(spark, str(tmp_path))
    row = preprocessor.apply(df).first()
    assert row[:2] == (1, 5.0) and all(value in (0, []) for value in row[2:])
    with pytest.raises(MissingColumnsError):
        preprocessor.apply(df.select("site_no"))


def test_strings_are_coerced_per_dataset(spark):
    sizes_by_dataset = {
        "numbers": ["024", "2.5", None],
        "words": ["10", "9", " 9", None],
        "blank": [None],
    }
    rows = [
        (dataset, size, True)
        for dataset, sizes in sizes_by_dataset.items()
        for size in sizes
    ]
    df = create_local_dataframe(
        spark, rows, "dataset string, size string, flag boolean"
    )
    coercer = NumericCoercer.fit(df, ["size", "flag"], "dataset")
    assert values(coercer.apply(df), "size") == [24, 2.5, None, 1, 2, 0, 3, None]
    assert coercer.categories().collect() == [("words", "size", 3)]


@pytest.mark.parametrize(
    "name", ["encode_labels", "encode_onehot", "coerce_features", "build_period_table"]
)
def test_jobs_match_reference_sql_with_broadcast_disabled(
    spark, tiny_data, no_broadcast, name
):
    assert_same_rows(discover_jobs()[name](spark, tiny_data), run_sql(name, tiny_data))


def test_linear_training_table_reports_filled_nulls_and_rejects_unknown_scaler(
    spark, small_data, tmp_path
):
    training_table_linear(spark, small_data, str(tmp_path), scaler="minmax")
    filled_nulls = latest(spark, str(tmp_path)).facts["filled_nulls"]
    assert filled_nulls["price_list"] > 0 and "lag_1" not in filled_nulls
    with pytest.raises(InputError, match="Unknown scaler 'log'"):
        training_table_linear(spark, small_data, scaler="log")
