"""Lookup joins that handle large lookup tables and skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.columns import named
from tillcast.runtime import checkpoint, get_shuffle_partitions

BROADCAST_SETTING = "spark.tillcast.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 128 * 2**20

_SALTS_PER_TASK = 4


@dataclass(frozen=True)
class Lookup:
    """A lookup table with at most one row per join key, and its estimated size in bytes.

    ``key_weights`` optionally holds the key columns followed by a row count, so hot keys can be identified without
    scanning the left side of the join.
    """

    table: DataFrame
    keys: Sequence[str]
    size: int
    key_weights: DataFrame | None = None

    @classmethod
    def measure(cls, df: DataFrame, keys: Sequence[str]) -> Lookup:
        """Build a lookup by checkpointing the DataFrame and estimating its size."""
        lookup_df = checkpoint(df)
        return cls(
            lookup_df,
            keys,
            lookup_df.agg(F.sum(estimate_row_bytes(lookup_df))).first()[0] or 0,
        )

    @property
    def fits_broadcast(self) -> bool:
        """Whether the table is within the session's broadcast threshold."""
        return self.size <= int(
            self.table.sparkSession.conf.get(
                BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)
            )
        )


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate a row's size in a hash table. Supports strings, fixed-width types and arrays of fixed-width types."""
    string_sizes = [
        F.octet_length(named(name)) for name, dtype in df.dtypes if dtype == "string"
    ]
    array_sizes = [
        8 * F.array_size(named(name)).cast("long")
        for name, dtype in df.dtypes
        if dtype.startswith("array")
    ]
    fixed_size = F.lit(32 + 16 * len(df.columns)).cast("long")
    return sum(
        (F.coalesce(size, F.lit(0)) for size in string_sizes + array_sizes), fixed_size
    )


def join_lookups(df: DataFrame, *lookups: Lookup) -> DataFrame:
    """Left join each lookup using null-safe key equality. Lookup columns are null for unmatched rows.

    Small lookups are broadcast. Large ones use a shuffle join with salting for hot keys.
    """
    joined_df = df
    for lookup in lookups:
        if lookup.fits_broadcast:
            joined_df = _left_join(joined_df, F.broadcast(lookup.table), lookup.keys)
        else:
            joined_df = _salted_join(
                joined_df, lookup, _allocate_hot_key_salts(df, lookup)
            )
    return joined_df


def filter_by_keys(
    df: DataFrame, keys_df: DataFrame, present: bool = True
) -> DataFrame:
    """Semi join against ``keys_df``, or anti join if ``present=False``. The keys must be distinct."""
    flagged_df = join_lookups(
        df, Lookup.measure(keys_df.withColumn("_found", F.lit(True)), keys_df.columns)
    )
    return flagged_df.where(
        F.isnotnull("_found") if present else F.isnull("_found")
    ).drop("_found")


def _allocate_hot_key_salts(df: DataFrame, lookup: Lookup) -> DataFrame:
    """Allocate a fixed number of salt buckets to the most frequent keys, in proportion to their row counts.

    The number of hot keys equals the number of shuffle partitions, so no unsalted key can have more rows than an
    average partition.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    key_cols = [named(key) for key in lookup.keys]
    weights_df = (
        df.select(*key_cols, F.lit(1))
        if lookup.key_weights is None
        else lookup.key_weights
    )
    counts_df = (
        weights_df.toDF(*lookup.keys, "_rows")
        .groupBy(key_cols)
        .agg(F.sum("_rows").alias("_rows"))
    )
    hot_keys_df = checkpoint(counts_df.orderBy(F.desc("_rows")).limit(num_partitions))
    rows_per_salt = (hot_keys_df.agg(F.sum("_rows")).first()[0] or 1) / (
        _SALTS_PER_TASK * num_partitions
    )
    return hot_keys_df.withColumn(
        "_salts", F.ceil(F.col("_rows") / rows_per_salt)
    ).drop("_rows")


def _salted_join(df: DataFrame, lookup: Lookup, hot_keys_df: DataFrame) -> DataFrame:
    """Left join on salted keys, replicating each hot key's lookup row once per salt.

    Every salt matches the same lookup values, so input rows can safely derive their salt from the partition ID.
    """
    left_df, right_df = (
        _left_join(side, F.broadcast(hot_keys_df), lookup.keys)
        for side in (df, lookup.table)
    )
    num_salts = F.coalesce("_salts", F.lit(1))
    left_df = left_df.withColumn("_salt", F.spark_partition_id() % num_salts).drop(
        "_salts"
    )
    right_df = right_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    ).drop("_salts")
    return _left_join(left_df, right_df.hint("merge"), [*lookup.keys, "_salt"]).drop(
        "_salt"
    )


def _left_join(
    left_df: DataFrame, right_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    aliases = {key: f"_key_{index}" for index, key in enumerate(join_keys)}
    join_conditions = [
        named(key).eqNullSafe(named(alias)) for key, alias in aliases.items()
    ]
    return left_df.join(
        right_df.withColumnsRenamed(aliases), join_conditions, "left"
    ).drop(*aliases.values())
