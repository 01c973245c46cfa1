"""Cleaning and validation of raw sales lines."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.columns import (
    DAY,
    LOADED_AT,
    QUANTITY,
    READ_ERRORS,
    SALE_DATE,
    SERIES_KEY,
    named,
    get_columns_except,
    get_existing_columns,
)
from tillcast.errors import require_columns
from tillcast.functions.parsing import parse_day, parse_percentage
from tillcast.settings import LineLayout

# Point-of-sale columns excluded from features: monetary amounts, which leak the quantity, and catalogue metadata.
DEFAULT_DROP_COLUMNS = (
    "total_sales_incl_ppn_idr",
    "selling_price_incl_ppn_idr",
    "periodic_disc_amount_incl_ppn_idr",
    "add_periodic_disc_amount_idr",
    "amount_discount_tambahan_incl_ppn_idr",
    "vendor_no",
    "master_brand_name",
    "unit_of_measure",
    "item_mitra_10",
    "kode_item_m10",
    "kode_item_m10(cons)",
    "item_mitra_10(cons)",
    "kode_item_onda",
    "mapping_nama_item_onda",
    "produksi",
    "benchmark_new_item",
    "dus",
    "category",
)

# Promotion, card and extra discounts, which the source data reports as percentages.
PERCENTAGE_COLUMNS = (
    "periodic_disc_percentage",
    "periodic_disc_cc_percentage",
    "discount_tambahan_percentage",
)

MISSING = "missing"
INVALID = "invalid"
MALFORMED = "malformed"
WHOLE_RECORD = "record"


def drop_columns(
    lines: DataFrame, columns: Iterable[str] = DEFAULT_DROP_COLUMNS
) -> DataFrame:
    """Drop the load timestamp, the read errors and the given columns, ignoring any that are absent."""
    return lines.drop(LOADED_AT, READ_ERRORS, *columns)


def parse_percentages(
    lines: DataFrame, columns: Iterable[str] = PERCENTAGE_COLUMNS
) -> DataFrame:
    """Convert string or numeric percentage columns, if present, to fractions. Unparseable values become null."""
    dtypes = dict(lines.dtypes)
    return lines.withColumns(
        {
            name: (
                parse_percentage(named(name))
                if dtypes[name] == "string"
                else named(name).cast("double") / 100
            )
            for name in get_existing_columns(lines, columns)
        }
    )


def parse_dates(lines: DataFrame, date_column: str = SALE_DATE) -> DataFrame:
    """Replace a string, timestamp or date column with ``sale_day``. Invalid date strings become null."""
    return lines.withColumn(
        date_column, parse_date_column(lines, date_column)
    ).withColumnRenamed(date_column, DAY)


def parse_date_column(df: DataFrame, date_column: str) -> Column:
    """Convert a string, timestamp or date column to a date."""
    return (
        parse_day(named(date_column))
        if dict(df.dtypes)[date_column] == "string"
        else named(date_column).cast("date")
    )


def filter_valid_lines(
    lines: DataFrame, layout: LineLayout = LineLayout()
) -> DataFrame:
    """Keep lines with non-null keys and a valid date, selecting keys, ``sale_day``, ``quantity``, then the rest."""
    required_columns = (*layout.keys, layout.date, layout.quantity)
    require_columns(lines, required_columns, "the sales lines")
    quantity = F.nanvl(named(layout.quantity).try_cast("double"), F.lit(None))
    valid_df = lines.select(
        *[named(key) for key in layout.keys],
        parse_date_column(lines, layout.date).alias(DAY),
        quantity.alias(QUANTITY),
        *[
            named(name)
            for name in get_columns_except(lines, (*required_columns, DAY, QUANTITY))
        ],
    )
    for name in (*layout.keys, DAY):
        valid_df = valid_df.where(named(name).isNotNull())
    return valid_df


def find_invalid_lines(lines: DataFrame) -> DataFrame:
    """Return the raw lines with a missing key or date, an invalid date, an unparseable number or a read error.

    ``faults`` lists each failing column with its error type and raw value. ``is_usable`` is true if the line can still
    be processed because its keys and date are valid.
    """
    dtypes = dict(lines.dtypes)
    checks = [
        (name, MISSING, F.col(name).isNull()) for name in (*SERIES_KEY, SALE_DATE)
    ]
    checks.append(
        (
            SALE_DATE,
            INVALID,
            F.col(SALE_DATE).isNotNull() & parse_date_column(lines, SALE_DATE).isNull(),
        )
    )
    is_usable = ~F.greatest(*[failed for _, _, failed in checks])
    parsers = dict.fromkeys(PERCENTAGE_COLUMNS, parse_percentage) | {
        QUANTITY: lambda column: column.try_cast("double")
    }
    checks += [
        (name, INVALID, F.col(name).isNotNull() & parse(F.col(name)).isNull())
        for name, parse in parsers.items()
        if dtypes.get(name) == "string"
    ]
    results = F.array(
        [
            F.when(failed, make_validation_error(name, error_type, F.col(name)))
            for name, error_type, failed in checks
        ]
    )
    errors = F.array_compact(results)
    has_errors = F.greatest(*[failed for _, _, failed in checks])
    if READ_ERRORS in dtypes:
        # A value with a read error is null, but must not be reported again as missing.
        read_error_columns = F.col(READ_ERRORS)["column_name"]
        new_errors = F.filter(
            errors,
            lambda error: ~F.arrays_overlap(
                read_error_columns, F.array(error.column_name, F.lit(WHOLE_RECORD))
            ),
        )
        errors = F.concat(READ_ERRORS, new_errors)
        has_errors = has_errors | (F.size(READ_ERRORS) > 0)
    return (
        lines.where(has_errors)
        .withColumns({"faults": errors, "is_usable": is_usable})
        .drop(READ_ERRORS)
    )


def count_validation_errors(invalid_df: DataFrame) -> dict[str, int]:
    """How often each fault occurs, such as ``{"invalid sale_date": 12}``."""
    counts = (
        invalid_df.select(F.inline("faults"))
        .groupBy("problem", "column_name")
        .count()
        .collect()
    )
    return {
        f"{error_type} {column}": count for error_type, column, count in sorted(counts)
    }


def make_validation_error(name: str, error_type: str, value: Column) -> Column:
    """Build one error struct for a line's ``faults`` array."""
    raw_value = value.cast("string")
    return F.struct(
        F.lit(name).alias("column_name"),
        F.lit(error_type).alias("problem"),
        raw_value.alias("raw_value"),
    )
