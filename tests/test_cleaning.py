"""Tests for parsing, validation and canonical names."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    day,
    run_sql,
    values,
    write_with_reference_schema,
)
from tillcast.errors import InputError, MissingColumnsError
from tillcast.functions.parsing import parse_day, parse_percentage
from tillcast.operators.cleaning import (
    count_validation_errors,
    find_invalid_lines,
    parse_percentages,
    filter_valid_lines,
)
from tillcast.operators.names import build_name_lookups, with_names
from tillcast.plans.ingest import canonical_names, clean_lines, validate_lines
from tillcast.settings import LineLayout
from tillcast.sources.outputs import latest


def parse_values(spark, parse, texts):
    return dict(
        spark.createDataFrame(texts, "string")
        .select("value", parse(F.col("value")))
        .collect()
    )


def test_parse_day_accepts_only_well_formed_calendar_dates(spark):
    valid = {"2024-02-29": day("2024-02-29"), "2024-03-31 23:59:59": day("2024-03-31")}
    invalid = [
        *(
            None,
            "",
            "2023-02-29",
            "2024-13-01",
            "0000-01-01",
            "2024-3-1",
            "17/03/2024",
            "٢٠٢٤-03-01",
        ),
        *(
            " 2024-03-01",
            "2024-03-01 ",
            "2024-03-01\n",
            "2024-03-01T10:00:00",
            "2024-03-01 10:00",
        ),
        *(
            "2024-03-01 24:00:00",
            "2024-03-01 10:60:00",
            "2024-03-01 10:00:60",
            "2024-03-01 10:00:00.5",
        ),
    ]
    assert parse_values(spark, parse_day, [*valid, *invalid]) == valid | dict.fromkeys(
        invalid
    )


def test_parse_percentage_returns_fraction_or_null_if_invalid(spark):
    valid = {"3%": 0.03, "": 0.0, "2.5%%": 0.025, "7": 0.07, " 5 %": 0.05, "-2%": -0.02}
    invalid = [
        None,
        "%",
        " ",
        "3,5%",
        " 5% ",
        "5\t%",
        "5\n",
        "+5",
        ".5",
        "5.",
        "1e2",
        "%5",
        "NaN",
    ]
    assert parse_values(
        spark, parse_percentage, [*valid, *invalid]
    ) == valid | dict.fromkeys(invalid)


def test_numeric_percentages_are_scaled_regardless_of_magnitude(spark):
    lines = spark.createDataFrame(
        [(5.0,), (0.05,), (None,)], "discount_tambahan_percentage double"
    )
    assert values(parse_percentages(lines), "discount_tambahan_percentage") == [
        0.05,
        0.0005,
        None,
    ]


def test_filter_valid_lines_supports_custom_layout(spark):
    timestamp = dt.datetime(2024, 1, 5, 23, 30)
    rows = [(1, timestamp, float("nan")), (None, timestamp, 1.0), (1, None, 1.0)]
    df = spark.createDataFrame(rows, "depot int, sent timestamp_ntz, units double")
    assert filter_valid_lines(df, LineLayout(["depot"], "sent", "units")).collect() == [
        (1, day("2024-01-05"), None)
    ]
    with pytest.raises(
        MissingColumnsError, match="site_no, item_no, sale_date, quantity"
    ):
        filter_valid_lines(df)


def test_reports_all_validation_errors_per_line(spark):
    rows = [
        (None, 1, "", "n/a"),
        (1, 1, "2024-01-05", "3,5%"),
        (1, 1, "2024-01-05", None),
    ]
    lines = spark.createDataFrame(
        rows,
        "site_no long, item_no long, sale_date string, periodic_disc_percentage string",
    )
    invalid_df = find_invalid_lines(lines)
    assert values(invalid_df, "is_usable") == [False, True]
    assert count_validation_errors(invalid_df) == {
        "missing site_no": 1,
        "invalid sale_date": 1,
        "invalid periodic_disc_percentage": 2,
    }


def test_strict_validation_fails_on_invalid_values_after_quarantining_them(
    spark, tiny_data, tmp_path
):
    with pytest.raises(InputError, match="invalid sale_date"):
        validate_lines(spark, tiny_data, f"{tmp_path}/out", strict=True)
    assert latest(spark, f"{tmp_path}/out").facts["faults"]["invalid sale_date"] > 0

    write_with_reference_schema(
        tmp_path,
        "till_lines",
        [{"line_no": 1, "item_no": 2, "sale_date": "2024-01-05"}],
        tiny_data,
    )
    assert validate_lines(spark, str(tmp_path), strict=True).collect() == [
        (1, "site_no", "missing", None)
    ]


def test_dropped_columns_are_configurable(spark, tiny_data):
    columns = clean_lines(
        spark, tiny_data, drop=["price_list", "no_such_column"]
    ).columns
    assert "price_list" not in columns and "category" in columns


def test_selects_most_frequent_name_and_breaks_ties_lexicographically(spark):
    spellings = {
        1: ["x", "y", "y"],
        2: ["b", "B", None, None],
        3: [None],
        None: ["z"],
        4: ["\U0001f6d2", "\uffee"],
    }
    rows = [(code, name, "kept") for code, names in spellings.items() for name in names]
    lines = spark.createDataFrame(
        rows, "item_no long, item_name string, vendor_name string"
    )
    result_df = with_names(lines, build_name_lookups(lines))
    assert result_df.where("vendor_name = 'kept'").count() == len(rows)
    expected = {(1, "y"), (2, "B"), (3, None), (None, None), (4, "\uffee")}
    assert set(result_df.select("item_no", "item_name").collect()) == expected


def test_canonical_names_match_sql_without_broadcast(spark, tiny_data, no_broadcast):
    assert_same_rows(
        canonical_names(spark, tiny_data), run_sql("canonical_names", tiny_data)
    )
