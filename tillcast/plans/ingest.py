"""Jobs that ingest, validate and clean store sales exports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.columns import (
    DAY,
    LINE_NO,
    QUANTITY,
    SERIES_KEY,
    named,
    get_columns_except,
    get_existing_columns,
)
from tillcast.errors import InputError
from tillcast.operators import cleaning
from tillcast.operators.names import CODE_TO_NAME_COLUMN, build_name_lookups, with_names
from tillcast.runtime import cached
from tillcast.sources import exports
from tillcast.sources.outputs import publish
from tillcast.sources.tables import read_exports, read_lines


def read_sales_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    csv_folder: str | None = None,
) -> DataFrame:
    """Read store CSV exports with varying schemas into a typed table of sales lines.

    The exports come from the ``export_files`` table, or from the files under ``csv_folder``. Skipped files and bad
    records are quarantined with a rejection reason, so one store's bad data does not block the others.
    """
    parsed_df = exports.parse_export_source(spark, data_dir, csv_folder)
    with publish(spark, output_dir) as output, cached(parsed_df):
        records = output.write_table("sales_records", exports.good_records(parsed_df))
        output.write_table("quarantine", exports.get_rejects(parsed_df))
    return records


def validate_export_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each store export's acceptance status, missing columns and record rejection reasons."""
    report = exports.build_file_report(
        exports.parse_exports(read_exports(spark, data_dir))
    )
    with publish(spark, output_dir) as output:
        return output.write_table("export_report", report)


def infer_export_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each column of the accepted exports, how often it is populated and the type inferred from all its values."""
    return exports.infer_schema(exports.parse_exports(read_exports(spark, data_dir)))


def validate_lines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """List all missing codes, missing or invalid dates and malformed percentages, and quarantine the affected lines.

    With ``strict``, any invalid value fails the job after the quarantine table is written.
    """
    with publish(spark, output_dir) as output:
        quarantine = output.write_table(
            "quarantine", cleaning.find_invalid_lines(read_lines(spark, data_dir))
        )
        error_counts = cleaning.count_validation_errors(quarantine)
        output.report(faults=error_counts)
    invalid = {
        error: count
        for error, count in error_counts.items()
        if error.startswith(cleaning.INVALID)
    }
    if strict and invalid:
        raise InputError(
            f"The sales lines have invalid values: {invalid}. See the quarantine in {output.folder}."
        )
    return quarantine.select(LINE_NO, F.inline("faults"))


def clean_lines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    drop: Sequence[str] = cleaning.DEFAULT_DROP_COLUMNS,
) -> DataFrame:
    """Drop unwanted columns, parse dates and convert discounts to fractions, keeping every line.

    Unparseable values become null and are counted in the report.
    """
    lines = read_lines(spark, data_dir)
    with publish(spark, output_dir) as output:
        output.report(
            faults=cleaning.count_validation_errors(cleaning.find_invalid_lines(lines))
        )
    cleaned_df = cleaning.parse_percentages(
        cleaning.parse_dates(cleaning.drop_columns(lines, drop))
    )
    leading_cols = get_existing_columns(
        cleaned_df, (LINE_NO, *SERIES_KEY, DAY, QUANTITY)
    )
    return cleaned_df.select(
        *leading_cols,
        *[named(name) for name in get_columns_except(cleaned_df, leading_cols)],
    )


def canonical_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize each line's store, item and vendor names to their most frequent spelling."""
    lines = read_lines(spark, data_dir)
    columns = get_existing_columns(
        lines,
        [LINE_NO, *(column for pair in CODE_TO_NAME_COLUMN.items() for column in pair)],
    )
    return with_names(lines.select(columns), build_name_lookups(lines)).select(columns)
