"""Bounded samples for fitting models and indexes."""

from pyspark.sql import DataFrame

from tillcast.llm.expressions import uniform


def hash_sample(df: DataFrame, size: int, *keys: str) -> DataFrame:
    """Return the ``size`` rows with the lowest key hashes, in hash order, regardless of partitioning or row order.

    The rows are counted first, so that only about twice the sample size needs to be sorted.
    """
    key_hash = uniform(0, *keys)
    return (
        df.where(key_hash * df.count() < 2 * size + 100).orderBy(key_hash).limit(size)
    )
