"""Jobs that audit user-supplied train and test sets for leakage and drift. Validation rows are ignored."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillcast.columns import END, START
from tillcast.operators import audit
from tillcast.runtime import run_concurrently
from tillcast.sources.outputs import Output, publish
from tillcast.sources.split_files import read_sets
from tillcast.sources.tables import read_splits


def audit_key_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that appear in both the train and test sets. Any overlap invalidates the evaluation."""
    return audit.key_overlaps(audit.filter_shared_periods(read_splits(spark, data_dir)))


def audit_duplicate_rows(
    spark: SparkSession, data_dir: str, *, columns: Sequence[str] | None = None
) -> DataFrame:
    """Find test rows that duplicate a train row on ``columns`` (default: start date, end date and all features)."""
    splits = read_splits(spark, data_dir)
    if not columns or {START, END} <= set(columns):
        splits = audit.filter_shared_periods(splits)
    return audit.find_duplicate_test_rows(splits, columns).select(
        audit.ROW_NO, audit.DATASET
    )


def audit_time_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each dataset's training periods all end before its test set begins."""
    return audit.time_separation(read_splits(spark, data_dir)).drop(
        "train_rows", "test_rows"
    )


def audit_series_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the series in both splits, and flag those whose train data does not end before their test data starts."""
    return audit.series_order(read_splits(spark, data_dir))


def audit_feature_drift(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag features whose train and test means differ by more than 50%, and write the top five per dataset."""
    with publish(spark, output_dir) as output:
        drift = output.write_table(
            "feature_drift", audit.feature_drift(read_splits(spark, data_dir))
        )
        output.write_csv("largest_drifts", audit.largest_drifts(drift))
    return drift


def audit_split_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    sets_dir: str | None = None,
    csv_schema: str | None = None,
) -> DataFrame:
    """Run all five checks and return a verdict per dataset.

    Key overlap is ``critical``, any other leakage is ``failed``, and drift is only a warning. Checks that need store
    and item codes are skipped for datasets whose test rows lack them. Also writes check statuses and sample findings.
    Reads the ``split_rows`` table in ``data_dir``, or the CSV files in ``sets_dir``.
    """
    with publish(spark, output_dir) as output:
        return write_audit(output, read_sets(spark, data_dir, sets_dir, csv_schema))


def write_audit(output: Output, splits: DataFrame) -> DataFrame:
    """Audit each dataset, write the summary, check statuses and examples, and return the summary."""
    findings = audit.SplitAudit.run(splits)

    def write_summary() -> DataFrame:
        summary = output.write_table("audit_summary", findings.summary())
        output.write_csv("checks", audit.get_check_statuses(summary))
        return summary

    example_writers = [
        partial(output.write_table, name, df)
        for name, df in findings.examples().items()
    ]
    return run_concurrently(output.spark, write_summary, *example_writers)[0]
