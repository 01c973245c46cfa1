"""Read and write train and test sets as CSV folders. Rows include their keys, so file and row order do not matter."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillcast.columns import PERIOD_KEY, QUANTITY, SPLIT, TEST, TRAIN, named
from tillcast.errors import require_columns
from tillcast.operators.audit import DATASET, ROW_NO
from tillcast.operators.ranking import add_global_row_number
from tillcast.operators.splits import holdout_metadata, filter_by_side
from tillcast.runtime import run_concurrently
from tillcast.sources.csv_files import read_csv
from tillcast.sources.files import exists
from tillcast.sources.outputs import Output, latest
from tillcast.sources.tables import read_splits

TEST_METADATA = "test_metadata"


@dataclass(frozen=True)
class SplitFiles:
    """Train and test rows labeled by the ``side`` column, with optional test metadata."""

    rows: DataFrame
    test_metadata: DataFrame | None


def write_split_files(output: Output, df: DataFrame) -> None:
    """Write each split and the test metadata to separate folders, and record their schemas in the report."""
    tables = {split: filter_by_side(df, split).drop(SPLIT) for split in (TRAIN, TEST)}
    tables[TEST_METADATA] = holdout_metadata(df)
    run_concurrently(
        output.spark,
        *[lambda name=name: output.write_csv(name, tables[name]) for name in tables],
    )
    output.facts["schemas"] = {
        name: table.schema.jsonValue() for name, table in tables.items()
    }


def read_split_files(spark: SparkSession, root: str) -> SplitFiles:
    """Read the latest train and test sets under ``root``. Both splits are required; the metadata is optional."""
    output = latest(spark, root, "stored train and test sets")

    def read_folder(name: str) -> DataFrame:
        schema = StructType.fromJson(output.facts["schemas"][name])
        return read_csv(spark, output.path(name), schema, f"the {name} folder")

    train, test = (
        read_folder(split).withColumn(SPLIT, F.lit(split)) for split in (TRAIN, TEST)
    )
    metadata = (
        read_folder(TEST_METADATA)
        if exists(spark, output.path(TEST_METADATA))
        else None
    )
    return SplitFiles(train.unionByName(test), metadata)


def read_sets(
    spark: SparkSession, data_dir: str, sets_dir: str | None, schema: str | None
) -> DataFrame:
    """Read submitted train and test sets from CSV files in ``sets_dir``, or from ``split_rows`` in ``data_dir``.

    ``sets_dir`` is a folder written by ``write_split_files`` or, if ``schema`` is given, any folder containing
    ``train`` and ``test``. Without a ``dataset`` column, all rows form one dataset. Without a ``row_no`` column, rows
    are numbered in split and key order.
    """
    if not sets_dir:
        return read_splits(spark, data_dir)
    if schema:
        train, test = (
            read_csv(spark, f"{sets_dir}/{split}", schema, f"the {split} files")
            for split in (TRAIN, TEST)
        )
        df = train.withColumn(SPLIT, F.lit(TRAIN)).union(
            test.withColumn(SPLIT, F.lit(TEST))
        )
    else:
        df = read_split_files(spark, sets_dir).rows
    require_columns(df, (*PERIOD_KEY, QUANTITY), "the handed-in sets")
    df = df if DATASET in df.columns else df.withColumn(DATASET, F.lit("handed_in"))
    sort_keys = [SPLIT, *PERIOD_KEY, F.xxhash64(*map(named, df.columns))]
    return df if ROW_NO in df.columns else add_global_row_number(df, sort_keys, ROW_NO)
