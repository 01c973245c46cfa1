"""Aggregate expressions shared across operators."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2**14 registers give a standard error of 0.8%, and small counts are practically exact.
_SKETCH_BITS = 14


def total(quantity: Column | str) -> Column:
    """Return the sum, or 0 if every value is null."""
    return F.coalesce(F.sum(quantity), F.lit(0.0))


def first_non_null(value: Column, order_by: Column) -> Column:
    """Return the first non-null value when sorted by ``order_by``."""
    return F.min_by(value, F.when(value.isNotNull(), order_by))


def rmse(error: Column) -> Column:
    """Return the root mean squared error."""
    return F.sqrt(F.avg(error * error))


def mae(error: Column) -> Column:
    """Return the mean absolute error."""
    return F.avg(F.abs(error))


def estimate_distinct(value: Column) -> Column:
    """Estimate the distinct count of non-null values of any type, using a fixed-size, mergeable HyperLogLog sketch."""
    hashed = F.when(value.isNotNull(), F.xxhash64(value))
    return F.hll_sketch_estimate(F.hll_sketch_agg(hashed, _SKETCH_BITS))
