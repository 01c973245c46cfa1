"""Resolve a canonical name for each store, item or vendor code."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.columns import (
    ITEM,
    PERIOD_KEY,
    SERIES_KEY,
    SERIES_NAMES,
    SITE,
    START,
    get_columns_except,
    get_existing_columns,
)
from tillcast.operators.lookup import Lookup, join_lookups
from tillcast.runtime import run_concurrently

CODE_TO_NAME_COLUMN = {SITE: "site_name", ITEM: "item_name", "vendor_no": "vendor_name"}
UNKNOWN = "Unknown"


def code_and_name_pairs(
    df: DataFrame, code_to_name: Mapping[str, str] = CODE_TO_NAME_COLUMN
) -> list[tuple[str, str]]:
    """Return the (code column, name column) pairs for which both columns exist in ``df``."""
    return [pair for pair in code_to_name.items() if set(pair) <= set(df.columns)]


def build_name_lookups(
    df: DataFrame,
    code_to_name: Mapping[str, str] = CODE_TO_NAME_COLUMN,
    weight: str | None = None,
) -> list[Lookup]:
    """Build lookups that map each code to its most frequent non-null name.

    Ties go to the name that sorts first, and pairs with a missing column are skipped. For pre-aggregated input,
    ``weight`` is the column that holds the line counts.
    """

    def build_lookup(code: str, name: str) -> Lookup:
        frequency = F.sum(weight) if weight else F.count("*")
        counts_df = (
            df.dropna(subset=[code, name])
            .groupBy(code, name)
            .agg(frequency.alias("uses"))
        )
        return Lookup.measure(
            counts_df.groupBy(code).agg(most_frequent(name, F.col("uses")).alias(name)),
            [code],
        )

    pairs = code_and_name_pairs(df, code_to_name)
    return run_concurrently(
        df.sparkSession, *[partial(build_lookup, *pair) for pair in pairs]
    )


def most_frequent(name_col: str, frequency: Column) -> Column:
    """Return an aggregate expression for the most frequent non-null name.

    Ties go to the name that sorts first. The result is null if no name has a positive frequency.
    """
    return F.min_by(
        name_col,
        F.when(F.isnotnull(name_col) & (frequency > 0), F.struct(-frequency, name_col)),
    )


def lookup_name_columns(lookups: Sequence[Lookup]) -> list[str]:
    """Return the name columns provided by the lookups."""
    return [
        column
        for lookup in lookups
        for column in get_columns_except(lookup.table, lookup.keys)
    ]


def with_names(rows: DataFrame, lookups: Sequence[Lookup]) -> DataFrame:
    """Join the name columns from the lookups, replacing any that already exist."""
    return join_lookups(rows.drop(*lookup_name_columns(lookups)), *lookups)


def with_last_names(rows: DataFrame, periods: DataFrame) -> DataFrame:
    """Add names from each code's last row in the period table, defaulting to ``Unknown``."""

    def build_lookup(code: str) -> Lookup:
        last_name = F.max_by(CODE_TO_NAME_COLUMN[code], F.struct(*SERIES_KEY, START))
        return Lookup.measure(
            periods.groupBy(code).agg(last_name.alias(CODE_TO_NAME_COLUMN[code])),
            [code],
        )

    code_cols = [
        code for code in SERIES_KEY if CODE_TO_NAME_COLUMN[code] in periods.columns
    ]
    lookups = run_concurrently(
        rows.sparkSession, *[partial(build_lookup, code) for code in code_cols]
    )
    return with_name_columns(with_names(rows, lookups)).fillna(
        UNKNOWN, list(SERIES_NAMES)
    )


def with_metadata_names(rows: DataFrame, metadata: DataFrame) -> DataFrame:
    """Join names from metadata with one row per series and period. Unmatched rows get null names."""
    names_df = metadata.select(
        *PERIOD_KEY, *get_existing_columns(metadata, SERIES_NAMES)
    )
    return with_name_columns(
        rows.drop(*SERIES_NAMES).join(names_df.hint("merge"), list(PERIOD_KEY), "left")
    )


def with_name_columns(rows: DataFrame) -> DataFrame:
    """Add any missing store or item name column with the value ``Unknown``."""
    return rows.withColumns(
        {name: F.lit(UNKNOWN) for name in SERIES_NAMES if name not in rows.columns}
    )
