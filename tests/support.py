"""Test helpers for building small tables and comparing results."""

import datetime as dt
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tillcast.sources import files
from tillcast.statements import JOB_PACKAGES, build_sql_statement


def day(text):
    return dt.date.fromisoformat(text)


def read_arrow(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet")


def write_arrow(data_dir, table, rows, part="all"):
    """Write an Arrow table as a single Parquet file in the table's directory."""
    table_dir = Path(data_dir, f"{table}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(rows, table_dir / f"{part}.parquet")


def write_with_reference_schema(data_dir, table, records, reference_dir):
    """Write dict records using the schema of the same table in ``reference_dir``. Missing fields become null."""
    write_arrow(
        data_dir,
        table,
        pa.Table.from_pylist(records, read_arrow(reference_dir, table).schema),
    )


def copy_tables(source, target, *tables):
    for table in tables:
        write_arrow(target, table, read_arrow(source, table))


def run_sql(name, data_dir, packages=JOB_PACKAGES):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                f"{path}/*.parquet" if path.is_dir() else str(path)
            ).create_view(path.stem)
        return connection.sql(build_sql_statement(name, packages)).to_arrow_table()


def read_csv_folder(folder):
    """Read a directory's CSV files into one pandas DataFrame, in filename order."""
    parts = [pd.read_csv(path) for path in sorted(Path(folder).glob("*.csv"))]
    return pd.concat([part for part in parts if len(part)], ignore_index=True)


def count_parquet_rows(folder):
    """Count the rows in all Parquet part files under a directory, across all output versions."""
    return sum(
        pq.read_metadata(path).num_rows for path in Path(folder).rglob("part-*.parquet")
    )


def compute_error_ratio(predictions, column, periods, power):
    """Return the ratio of model to baseline MAE (``power=1``) or RMSE (``power=2``) on 2025 data.

    The baseline always predicts the mean training quantity.
    """
    mean = periods.where("year(end_date) < 2025").agg(F.avg("quantity")).first()[0]
    errors = [
        F.avg(F.abs(pred - F.col("actual_quantity")) ** power)
        for pred in (F.col(column), F.lit(mean))
    ]
    assert (
        predictions.dropna(subset=column).count()
        == periods.where("year(end_date) = 2025").count()
    )
    model_error, baseline_error = predictions.agg(*errors).first()
    return (model_error / baseline_error) ** (1 / power)


def values(df, column, *order_by):
    return [
        row[column] for row in (df.orderBy(*order_by) if order_by else df).collect()
    ]


def assert_same_rows(df, expected):
    """Assert that a DataFrame matches an Arrow table, another DataFrame or a list of dicts.

    Row order is ignored, and floating-point columns are compared with a tolerance of 1e-6.
    """
    actual = df.toArrow()
    if isinstance(expected, list):
        expected = pa.Table.from_pylist(
            expected, pa.schema([field.with_nullable(True) for field in actual.schema])
        )
    elif not isinstance(expected, pa.Table):
        expected = expected.toArrow()
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    scalar_fields = [
        field for field in actual.schema if not pa.types.is_nested(field.type)
    ]
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(
            scalar_fields, key=lambda field: pa.types.is_floating(field.type)
        )
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.null_count == expected_col.null_count, field.name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-6,
                err_msg=field.name,
            )
        elif pa.types.is_nested(field.type):
            assert actual_col.to_pylist() == expected_col.to_pylist(), field.name
        else:
            assert actual_col.equals(expected_col), field.name


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def stop_before_finishing(version):
    """Inject a failure between writing an output version's data and committing it, and expect the block to raise."""
    original_write_json = files.write_json

    def fail_on_report_write(spark, path, value):
        if path.endswith(f"{version}/_report.json"):
            raise RuntimeError("stopped by the test")
        original_write_json(spark, path, value)

    with mock.patch.object(files, "write_json", fail_on_report_write), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield
