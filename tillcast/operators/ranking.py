"""Row numbering and top-N selection that avoid shuffling a whole table or group into a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.runtime import checkpoint, create_local_dataframe

# monotonically_increasing_id stores the row number within each partition in its lower 33 bits.
_ROWS_PER_PARTITION = 2**33


def add_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a zero-based global row number in the given sort order.

    Rows are range-partitioned, sorted and numbered within each partition, then offset using per-partition row counts.
    The checkpoint fixes the partition boundaries, which Spark would otherwise resample for each action.
    """
    id_cols = {
        "_partition": F.spark_partition_id(),
        output_col: F.monotonically_increasing_id() % _ROWS_PER_PARTITION,
    }
    sorted_df = checkpoint(df.orderBy(*order_by).withColumns(id_cols))
    partition_sizes = dict(sorted(sorted_df.groupBy("_partition").count().collect()))
    offsets = zip(
        partition_sizes, accumulate(partition_sizes.values(), initial=0), strict=False
    )
    offsets_df = create_local_dataframe(
        df.sparkSession, offsets, "_partition int, _offset long"
    )
    numbered_df = sorted_df.join(F.broadcast(offsets_df), "_partition").withColumn(
        output_col, F.col(output_col) + F.col("_offset")
    )
    return numbered_df.drop("_partition", "_offset")


def top_n_rows(
    df: DataFrame, order_by: Sequence[str], n: int, output_col: str
) -> DataFrame:
    """Return the first ``n`` rows in ascending order, with a zero-based row number."""
    top_df = df.orderBy(*order_by).limit(n)
    packed_df = top_df.agg(
        F.sort_array(
            F.collect_list(F.struct(*order_by, F.struct("*").alias("row")))
        ).alias("head")
    )
    return packed_df.select(F.posexplode("head").alias(output_col, "entry")).select(
        output_col, "entry.row.*"
    )


def top_n_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    output_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per group, ranked from 1. Spark applies the limit per partition before shuffling."""
    rank = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(output_col, rank).where(F.col(output_col) <= n)
