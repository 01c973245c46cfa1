"""Tests for time-based splits and the audits that detect data leakage and drift."""

import datetime as dt

import pytest

from tests.support import assert_same_rows, day, run_sql, values
from tillcast.errors import InputError, MissingColumnsError, MissingInputError
from tillcast.operators import audit, splits
from tillcast.plans.audits import audit_duplicate_rows, audit_split_report
from tillcast.plans.splits import split_trailing, split_years
from tillcast.runtime import create_local_dataframe
from tillcast.sources.outputs import latest
from tillcast.sources.tables import read_table

DATASETS_SCHEMA = "dataset string, side string, site_no long, item_no long, start_date date, end_date date, x double, zone string"


def test_month_end_clamping_carries_over_between_cutoffs(spark):
    dates = ["2025-01-27", "2025-01-28", "2025-02-27", "2025-02-28", "2025-04-30"]
    df = create_local_dataframe(spark, [(date,) for date in dates], "end_date string")
    cutoffs = splits.trailing_cutoffs(df, {"months": (2, 1)})["months"]
    assert cutoffs == (day("2025-01-28"), day("2025-02-28"))
    assert values(splits.split_at_cutoffs(df, cutoffs), "side") == [
        "train",
        "valid",
        "valid",
        "test",
        "test",
    ]


def test_years_after_test_years_are_assigned_to_train(spark):
    df = create_local_dataframe(
        spark, [(dt.date(year, 12, 31),) for year in range(2021, 2027)], "end_date date"
    )
    assert values(splits.split_by_years(df, 2024, 1), "side") == [
        "train",
        "train",
        "valid",
        "test",
        "train",
        "train",
    ]
    assert splits.summarize_sides(splits.split_by_years(df, [2025, 2023], 2)) == {
        "test": {"rows": 2, "years": [2023, 2025]},
        "train": {"rows": 2, "years": [2024, 2026]},
        "valid": {"rows": 2, "years": [2021, 2022]},
    }


def test_splits_report_cutoffs_and_reject_invalid_settings(spark, tiny_data, tmp_path):
    split_df = split_trailing(spark, tiny_data, str(tmp_path), units=["weeks"])
    report = latest(spark, str(tmp_path)).facts
    assert report["cutoffs"]["weeks"]["test"] == str(
        max(values(split_df, "end_date")) - dt.timedelta(14)
    )
    assert (
        report["rows"]["side_weeks test"]
        == split_df.where("side_weeks = 'test'").count()
    )
    with pytest.raises(InputError, match="Unknown time unit 'days'"):
        split_trailing(spark, tiny_data, units=["days"])
    for job in (split_years, split_trailing):
        with pytest.raises(MissingColumnsError, match="closing_date"):
            job(spark, tiny_data, date="closing_date")


def period(split, period_index, x=None, site=1, item=1):
    start = day("2024-01-01") + dt.timedelta(14 * period_index)
    return split, site, item, start, start + dt.timedelta(13), x, None


def test_each_injected_issue_triggers_expected_checks(spark):
    train = period("train", 0, 10)
    test = period("test", 1, 5)
    datasets = {
        "clean": (
            [train, test, period("valid", 1, 5)],
            "passed",
            "pass pass pass pass pass",
        ),
        "copied": (
            [train, test, test, period("train", 1, 5)],
            "critical",
            "fail fail fail fail pass",
        ),
        "trains later": (
            [test, period("train", 2, 5)],
            "failed",
            "pass pass fail fail pass",
        ),
        "other series later": (
            [test, period("train", 2, 5, item=2)],
            "failed",
            "pass pass fail pass pass",
        ),
        "drifted": (
            [train, period("test", 1, 4)],
            "passed",
            "pass pass pass pass warning",
        ),
        "all zero": (
            [period("train", 0, 0), period("test", 1, 0)],
            "passed",
            "pass pass pass pass pass",
        ),
        "no codes": (
            [train, period("test", 0, 10, site=None)],
            "failed",
            "skipped fail skipped skipped pass",
        ),
        "no test": ([train], "passed", "skipped pass skipped skipped pass"),
        "no train": ([test], "passed", "pass pass pass pass pass"),
        "only valid": (
            [period("valid", 0)],
            "passed",
            "skipped pass skipped skipped pass",
        ),
    }
    df = create_local_dataframe(
        spark,
        [(name, *row) for name, (rows, _, _) in datasets.items() for row in rows],
        DATASETS_SCHEMA,
    )
    findings = audit.SplitAudit.run(df)
    summary = {row.dataset: row for row in findings.summary().collect()}
    statuses = {
        row[:2]: row.check_status
        for row in audit.get_check_statuses(findings.summary()).collect()
    }
    for name, (_, verdict, expected) in datasets.items():
        assert (
            summary[name].verdict,
            " ".join(statuses[name, check] for check in audit.CHECKS),
        ) == (verdict, expected)
    assert (summary["copied"].key_overlaps, summary["copied"].duplicate_rows) == (1, 2)
    assert findings.examples()["largest_drifts"].select(
        "dataset", "difference_pct"
    ).collect() == [("drifted", 60)]


def test_duplicate_detection_compares_selected_columns_by_value(spark):
    rows = [
        period("train", 0, -0.0),
        period("train", 1, 0.0),
        period("test", 2, 0.0),
        period("test", 3, None),
    ]
    df = create_local_dataframe(
        spark, [("team", *row) for row in rows], DATASETS_SCHEMA
    )
    assert audit.find_duplicate_test_rows(df).isEmpty()
    assert audit.find_duplicate_test_rows(df, ["x", "zone"]).count() == 1
    assert audit.find_duplicate_test_rows(df, ["zone"]).count() == 2


def test_duplicate_audit_matches_reference_sql_with_broadcast_disabled(
    spark, small_data, no_broadcast
):
    assert_same_rows(
        audit_duplicate_rows(spark, small_data),
        run_sql("audit_duplicate_rows", small_data),
    )


def test_audit_report_contains_statuses_and_capped_examples(
    spark, small_data, tmp_path
):
    summary = audit_split_report(spark, small_data, str(tmp_path)).collect()
    output = latest(spark, str(tmp_path))
    assert spark.read.csv(output.path("checks"), header=True).count() == 5 * len(
        summary
    )
    example_limits = {"overlapping_keys": 3, "duplicate_rows": 5, "largest_drifts": 5}
    for (table, limit), count_col in zip(
        example_limits.items(), ["key_overlaps", "duplicate_rows", "drifted_features"]
    ):
        expected = sum(min(row[count_col] or 0, limit) for row in summary)
        assert read_table(spark, output.folder, table).count() == expected > 0
    with pytest.raises(MissingInputError, match="split_rows"):
        audit_split_report(spark, str(tmp_path))
