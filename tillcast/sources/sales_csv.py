"""Sales lines from CSV files that share one header, such as ``Date,Site_No,Item_No,Quantity``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    NumericType,
    StringType,
    StructType,
)

from tillcast.columns import LINE_NO, QUANTITY, READ_ERRORS, SALE_DATE
from tillcast.errors import InputError, MissingInputError
from tillcast.functions.csv_text import split_fields
from tillcast.functions.parsing import is_number, is_plain_integer
from tillcast.operators.cleaning import (
    INVALID,
    MALFORMED,
    PERCENTAGE_COLUMNS,
    WHOLE_RECORD,
    make_validation_error,
)
from tillcast.operators.names import CODE_TO_NAME_COLUMN
from tillcast.runtime import materialize
from tillcast.sources.csv_files import column_names
from tillcast.sources.csv_records import read_records
from tillcast.sources.files import require_path
from tillcast.sources.tables import read_lines

# Keep codes and names as strings even if they look numeric, to preserve leading zeros.
_TEXT_COLUMNS = (
    *CODE_TO_NAME_COLUMN,
    *CODE_TO_NAME_COLUMN.values(),
    *PERCENTAGE_COLUMNS,
    SALE_DATE,
)


def read_sales_lines(
    spark: SparkSession, data_dir: str, csv_path: str | None, csv_schema: str | None
) -> DataFrame:
    """Read sales lines from the CSV files at ``csv_path`` if given, otherwise from the table in ``data_dir``."""
    return (
        read_lines_csv(spark, csv_path, csv_schema)
        if csv_path
        else read_lines(spark, data_dir)
    )


def read_lines_csv(
    spark: SparkSession, path: str, schema: str | None = None
) -> DataFrame:
    """Parse the CSV files once and materialize them as a typed table in the shared folder.

    Without a schema, codes and names are strings and other column types are inferred from all values. The date stays a
    string regardless of its declared type, so it gets the same strict validation as other sales lines. Values that fail
    to cast become null, as do whole records with the wrong field count; both are flagged in ``read_faults`` for
    quarantine. If there is no ``line_no`` column, it is derived from each record's file and position.
    """
    headers, records = read_records(spark, require_path(spark, path, "the sales lines"))
    header = _require_common_header(headers, path)
    names = list(column_names(header).values())
    records = records.withColumn("fields", split_fields(F.col("record")))
    records = records.withColumn(
        "fields", F.when(F.size("fields") == len(header), F.col("fields"))
    )
    raw_cols = {
        name: F.nullif(F.col("fields")[position], F.lit(""))
        for position, name in enumerate(names)
    }
    types = (
        _declared_types(schema, header, names)
        if schema
        else _infer_types(records, raw_cols)
    )

    values = {
        name: _try_cast(raw_col, types[name]) for name, raw_col in raw_cols.items()
    }
    errors = [
        F.when(
            F.isnull("fields"),
            make_validation_error(WHOLE_RECORD, MALFORMED, F.col("record")),
        )
    ]
    errors += [
        F.when(
            raw_cols[name].isNotNull() & values[name].isNull(),
            make_validation_error(name, INVALID, raw_cols[name]),
        )
        for name in names
        if types[name] != StringType()
    ]
    values.setdefault(LINE_NO, F.struct("file_id", "record_no"))
    values[READ_ERRORS] = F.array_compact(F.array(errors))
    return materialize(
        records.select([value.alias(name) for name, value in values.items()])
    )


def _require_common_header(headers: DataFrame, path: str) -> list[str]:
    variants = [
        row[0]
        for row in headers.dropna()
        .select(split_fields(F.col("header_line")))
        .distinct()
        .take(2)
    ]
    if not variants:
        raise MissingInputError(f"The CSV files at {path} have no header.")
    if len(variants) > 1 or len(set(variants[0])) < len(variants[0]):
        raise InputError(
            f"The CSV files at {path} must share one header without repeated names. Found: {variants}."
        )
    return variants[0]


def _declared_types(
    schema: str, header: Sequence[str], names: Sequence[str]
) -> dict[str, DataType]:
    declared = {
        field.name.lower(): field.dataType for field in StructType.fromDDL(schema)
    }
    if set(declared) != {name.lower() for name in header}:
        raise InputError(
            f"The schema declares {list(declared)}, but the header has {list(header)}."
        )
    types = {
        name: declared[raw_name.lower()]
        for raw_name, name in zip(header, names, strict=True)
    }
    return types | {SALE_DATE: StringType()}


def _infer_types(records: DataFrame, cols: dict[str, Column]) -> dict[str, DataType]:
    types: dict[str, DataType] = dict.fromkeys(_TEXT_COLUMNS, StringType()) | {
        QUANTITY: DoubleType()
    }
    untyped = [name for name in cols if name not in types]
    if untyped:
        type_checks = [
            F.array(
                F.bool_and(is_plain_integer(cols[n])), F.bool_and(is_number(cols[n]))
            )
            for n in untyped
        ]
        for name, (all_integers, all_numeric) in zip(
            untyped, records.agg(*type_checks).first(), strict=True
        ):
            types[name] = (
                LongType()
                if all_integers
                else StringType() if all_numeric is False else DoubleType()
            )
    return types


def _try_cast(text: Column, dtype: DataType) -> Column:
    return (
        F.when(is_number(text), text.try_cast(dtype))
        if isinstance(dtype, NumericType)
        else text.try_cast(dtype)
    )
