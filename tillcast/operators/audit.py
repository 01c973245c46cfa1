"""Leakage and drift checks on train and test sets. Each ``dataset`` is audited independently.

The checks count both splits in a single aggregation and never join train rows to test rows, so heavily duplicated
keys or rows are reduced by map-side aggregation and do not cause skew.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

from tillcast.columns import (
    END,
    PERIOD_KEY,
    QUANTITY,
    SERIES_KEY,
    SPLIT,
    START,
    TEST,
    TRAIN,
    named,
    get_columns_except,
    get_existing_columns,
)
from tillcast.errors import InputError, require_columns
from tillcast.operators.lookup import filter_by_keys
from tillcast.operators.ranking import top_n_per_group
from tillcast.operators.roles import aggregate_per_column
from tillcast.runtime import checkpoint, run_concurrently

DATASET = "dataset"
ROW_NO = "row_no"
PASS = "pass"
FAIL = "fail"
WARNING = "warning"
SKIPPED = "skipped"

# A feature has drifted if its train and test means differ by more than this fraction of the larger absolute mean.
DRIFT_THRESHOLD = 0.5

# Maps each check to the summary column that counts its findings.
CHECKS = {
    "key_overlap": "key_overlaps",
    "duplicate_rows": "duplicate_rows",
    "time_separation": "time_violations",
    "series_order": "series_violations",
    "feature_drift": "drifted_features",
}


def audited_features(df: DataFrame) -> list[str]:
    """Return the feature columns to audit: everything except metadata, keys, dates and the target."""
    return get_columns_except(df, (ROW_NO, DATASET, SPLIT, *PERIOD_KEY, QUANTITY))


def filter_shared_periods(df: DataFrame) -> DataFrame:
    """Keep rows whose period occurs in both splits of their dataset, as only these can match on keys or dates.

    A valid split has none, so this filter avoids most of the checks' shuffle. Its key set is bounded by the calendar.
    """
    return filter_by_keys(
        df, _find_train_test_overlap(df, (START, END)).select(DATASET, START, END)
    )


def key_overlaps(df: DataFrame) -> DataFrame:
    """Return the (series, period) keys found in both splits, with row counts. Null series keys never match."""
    return _find_train_test_overlap(df.where(_has_series_keys()), PERIOD_KEY)


def find_duplicate_test_rows(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return test rows with a null-safe match in train on ``columns`` (default: both dates and all features)."""
    match_columns = list(columns or (START, END, *audited_features(df)))
    require_columns(df, match_columns, "the rows to audit")
    return filter_by_keys(
        df.where(_is_side(TEST)),
        _find_train_test_overlap(df, match_columns).drop("train_rows", "test_rows"),
    )


def time_separation(df: DataFrame) -> DataFrame:
    """Count train rows ending on or after their dataset's first test day. Skipped if no test row has series keys."""
    by_end_date = df.groupBy(DATASET, END).agg(
        *_side_counts(),
        F.min(F.when(_is_side(TEST), F.col(START))).alias("test_start"),
        F.bool_or(_is_side(TEST) & _has_series_keys()).alias("has_metadata"),
    )
    # Each dataset now has one row per end date, so window partitions are bounded by the number of calendar days.
    with_test_start = by_end_date.withColumn(
        "test_start", F.min("test_start").over(Window.partitionBy(DATASET))
    )
    overlap_count = F.sum(
        F.when(F.col(END) >= F.col("test_start"), F.col("train_rows")).otherwise(0)
    )
    by_dataset = with_test_start.groupBy(DATASET).agg(
        F.min("test_start").alias("earliest_test_start"),
        F.max(F.when(F.col("train_rows") > 0, F.col(END))).alias("latest_train_end"),
        F.when(F.bool_or("has_metadata"), overlap_count).alias("overlapping_rows"),
        F.sum("train_rows").alias("train_rows"),
        F.sum("test_rows").alias("test_rows"),
    )
    return by_dataset.withColumn(
        "check_status", _status(F.col("overlapping_rows"), FAIL)
    )


def series_order(df: DataFrame) -> DataFrame:
    """Return the series found in both splits, flagging those whose train periods do not all end before any test end."""
    latest_train = F.max(F.when(_is_side(TRAIN), F.col(END)))
    earliest_test = F.min(F.when(_is_side(TEST), F.col(END)))
    by_series = df.where(_has_series_keys()).groupBy(DATASET, *SERIES_KEY)
    return by_series.agg(
        latest_train.alias("latest_train_end"),
        earliest_test.alias("earliest_test_end"),
        (latest_train >= earliest_test).alias("out_of_order"),
    ).dropna(subset="out_of_order")


def feature_drift(df: DataFrame) -> DataFrame:
    """Compute the train and test means and their relative difference per dataset and numeric or boolean feature."""
    supported_types = NumericType | BooleanType
    features = [
        name
        for name in audited_features(df)
        if isinstance(df.schema[name].dataType, supported_types)
    ]
    if not features:
        raise InputError("The rows to audit have no numeric or boolean feature.")

    def build_mean_agg(name: str) -> list[Column]:
        return [F.avg(named(name).cast("double"))]

    # Aggregating both splits' means in one group would exceed Spark's whole-stage codegen field limit.
    by_split = aggregate_per_column(
        df, features, build_mean_agg, ("feature", "mean"), [DATASET, SPLIT]
    )
    pivot_exprs = [
        F.max(F.when(_is_side(split), F.col("mean"))).alias(f"{split}_mean")
        for split in (TRAIN, TEST)
    ]
    means = by_split.groupBy(DATASET, "feature").agg(*pivot_exprs)
    difference = F.abs(F.col("train_mean") - F.col("test_mean"))
    max_abs_mean = F.greatest(F.abs("train_mean"), F.abs("test_mean"))
    return means.withColumns(
        {
            "difference_pct": F.when(difference == 0, 0.0).otherwise(
                F.try_divide(100 * difference, max_abs_mean)
            ),
            "drifted": F.coalesce(
                difference > DRIFT_THRESHOLD * max_abs_mean, F.lit(False)
            ),
        }
    )


def largest_drifts(drift: DataFrame, limit: int = 5) -> DataFrame:
    """Return the features with the largest drift in each dataset."""
    return top_n_per_group(
        drift.where("drifted"),
        [DATASET],
        [F.desc("difference_pct"), "feature"],
        limit,
        "drift_rank",
    )


@dataclass(frozen=True)
class SplitAudit:
    """Results of all five checks. Findings are returned as data, so a failed check never stops the others."""

    overlaps: DataFrame
    duplicates: DataFrame
    separation: DataFrame
    disordered: DataFrame
    drift: DataFrame

    @classmethod
    def run(cls, df: DataFrame) -> SplitAudit:
        """Run the checks concurrently."""
        shared_periods_df = filter_shared_periods(df)
        findings = run_concurrently(
            df.sparkSession,
            lambda: checkpoint(key_overlaps(shared_periods_df)),
            lambda: checkpoint(find_duplicate_test_rows(shared_periods_df)),
            lambda: checkpoint(time_separation(df)),
            lambda: checkpoint(series_order(df).where("out_of_order")),
            lambda: checkpoint(feature_drift(df)),
        )
        return cls(*findings)

    def summary(self) -> DataFrame:
        """Return each dataset's finding count per check (null if skipped) and its overall verdict."""
        check_dfs = (
            self.separation.selectExpr(
                DATASET,
                "train_rows",
                "test_rows",
                "overlapping_rows AS time_violations",
            ),
            self.overlaps.selectExpr(DATASET, "1 AS key_overlaps"),
            self.duplicates.selectExpr(DATASET, "1 AS duplicate_rows"),
            self.disordered.selectExpr(DATASET, "1 AS series_violations"),
            self.drift.where("drifted").selectExpr(DATASET, "1 AS drifted_features"),
        )
        findings = reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            check_dfs,
        )
        counts = {
            name: F.coalesce(F.sum(name), F.lit(0))
            for name in ("train_rows", "test_rows", *CHECKS.values())
        }
        has_metadata = F.count("time_violations") > 0
        for name in ("key_overlaps", "time_violations", "series_violations"):
            counts[name] = F.when(has_metadata, counts[name])
        verdict = (
            F.when(F.col("key_overlaps") > 0, "critical")
            .when(
                F.greatest("duplicate_rows", "time_violations", "series_violations")
                > 0,
                "failed",
            )
            .otherwise("passed")
        )
        counts_df = findings.groupBy(DATASET).agg(
            *[count.alias(name) for name, count in counts.items()]
        )
        return counts_df.withColumn("verdict", verdict)

    def examples(self) -> dict[str, DataFrame]:
        """Return a few example findings per dataset for debugging."""
        sort_columns = get_existing_columns(self.duplicates, (ROW_NO, *PERIOD_KEY))
        return {
            "overlapping_keys": top_n_per_group(
                self.overlaps, [DATASET], PERIOD_KEY, 3, "example"
            ),
            "duplicate_rows": top_n_per_group(
                self.duplicates, [DATASET], sort_columns, 5, "example"
            ),
            "largest_drifts": largest_drifts(self.drift),
        }


def get_check_statuses(summary: DataFrame) -> DataFrame:
    """Unpivot a summary to one status per dataset and check: pass, fail, warning or skipped. Drift only warns."""
    counts = [F.col(column).alias(check) for check, column in CHECKS.items()]
    checks = summary.unpivot(DATASET, counts, "check_name", "findings")
    severity = F.when(F.col("check_name") == "feature_drift", WARNING).otherwise(FAIL)
    return checks.withColumn("check_status", _status(F.col("findings"), severity))


def _is_side(split: str) -> Column:
    return F.col(SPLIT) == split


def _has_series_keys() -> Column:
    site, item = map(F.col, SERIES_KEY)
    return site.isNotNull() & item.isNotNull()


def _side_counts() -> list[Column]:
    return [
        F.count_if(_is_side(split)).alias(f"{split}_rows") for split in (TRAIN, TEST)
    ]


def _find_train_test_overlap(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    grouped = df.where(F.col(SPLIT).isin(TRAIN, TEST)).groupBy(
        DATASET, *[named(name) for name in columns]
    )
    return grouped.agg(*_side_counts()).where("train_rows > 0 AND test_rows > 0")


def _status(finding_count: Column, severity: Column | str) -> Column:
    return (
        F.when(finding_count.isNull(), SKIPPED)
        .when(finding_count > 0, severity)
        .otherwise(PASS)
    )
