"""Mix sources to target weights using a multivariate hypergeometric splitting tree.

Each source's documents are concatenated in pseudo-random order, repeated if the target exceeds the source size,
truncated at the target and split into equal-sized blocks. The block count is the source's quota. A binary tree over the
output shards splits the quotas: each node divides its blocks between its children with one multivariate hypergeometric
draw, matching the distribution of a full shuffle of the blocks. Each shard then takes a contiguous range of each
source's permuted blocks and is shuffled independently.

The driver plans only one count per source and shard. No source is ever collected or sorted in a single task.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcast.errors import InputError, require_columns, require_count
from tillcast.llm.arrays import counts_to_offsets, from_list_array, to_list_array
from tillcast.llm.expressions import uniform
from tillcast.llm.sharding import repartition_by_shard
from tillcast.llm.words import word_count
from tillcast.runtime import get_shuffle_partitions, create_local_dataframe, materialize

# Limit the size of the plan because it is broadcast.
MAX_SOURCES = 100_000
MAX_SOURCES_TIMES_SHARDS = 2**24

# NumPy's sampler requires fewer than a billion items, so the block size grows if a mix would exceed this many blocks.
_MAX_BLOCKS = 9 * 10**8
_PLAN_COLUMNS = ("doc_id", "source", "size", "source_size", "target")

Source = str | None
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]


@dataclass(frozen=True)
class MixSettings:
    """Settings for a mix of ``scale`` times the corpus word count, reading each source at most ``max_epochs`` times."""

    scale: float = 1.0
    max_epochs: int = 2
    shards: int = 64
    block_words: int = 2048
    seed: int = 0

    def __post_init__(self) -> None:
        if not self.scale > 0:
            raise InputError(
                f"The scale of a mix must be positive, not {self.scale!r}."
            )
        require_count(self.max_epochs, "number of epochs")
        require_count(self.shards, "number of shards")
        require_count(self.block_words, "block size")


def round_robin_weights(weights: Sequence[float]) -> Weights:
    """Assign the weights round-robin to the sources, in code point order with nulls last."""
    return lambda sources: dict(zip(sources, cycle(weights)))


def plan_mix(
    documents: DataFrame, weights: Weights, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Return ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``shards`` for each input row.

    Sizes and targets are in words. ``shards`` lists the output shard of each sampled copy of the document. Documents
    are never split, so a source misses its target by at most half a document. Null is treated as a separate source.
    Documents without words and sources without a weight are never sampled. Duplicate rows and rows with a null id count
    as separate documents. Other columns are ignored, and empty input produces empty output.
    """
    return _assign_rows_to_shards(documents, weights, settings).select(
        *_PLAN_COLUMNS, "shards"
    )


def mix_documents(
    documents: DataFrame,
    weights: Weights,
    settings: MixSettings = MixSettings(),
    shard_column: str | None = None,
) -> DataFrame:
    """Return one row per copy sampled by ``plan_mix``, with all input columns, shuffled within each shard.

    If ``shard_column`` is given, the shard id is written to it, replacing any existing column of that name.
    """
    sampled_df = _sample_into_shards(
        _assign_rows_to_shards(documents, weights, settings), settings
    )
    if shard_column:
        sampled_df = sampled_df.withColumn(
            "row", F.col("row").withField(shard_column, F.col("shard"))
        )
    return sampled_df.select("row.*")


def compute_mix_stats(
    documents: DataFrame,
    weights: Weights,
    settings: MixSettings = MixSettings(),
    store: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Sample and shuffle the mix, then return the ``plan_mix`` rows with their output word counts as ``taken``.

    The optional ``store`` callback writes the mix and returns the stored data, which is counted instead. It receives
    ``doc_id``, ``source``, ``text``, ``shard`` and ``offset``. The offset is the number of words preceding the document
    in its source, and distinguishes duplicate rows.
    """
    assigned_df = _assign_rows_to_shards(documents, weights, settings)
    sampled_df = _sample_into_shards(assigned_df, settings).select(
        "doc_id", "source", "row.text", "shard", "offset"
    )
    sampled_df = store(sampled_df) if store else sampled_df
    counts_df = materialize(
        sampled_df.select(
            F.struct("source", "offset", word_count("text").alias("size")).alias("key"),
            "shard",
        )
    )
    totals_df = counts_df.groupBy("key").agg(
        F.sum("key.size").alias("taken"), F.collect_list("shard").alias("shards")
    )
    stats_df = assigned_df.select(
        *_PLAN_COLUMNS, F.struct("source", "offset", "size").alias("key")
    ).join(totals_df, "key", "left")
    shards = F.coalesce(F.sort_array("shards"), F.array())
    return stats_df.select(
        *_PLAN_COLUMNS,
        shards.alias("shards"),
        F.coalesce("taken", F.lit(0)).alias("taken"),
    )


def compute_capped_targets(
    sizes: np.ndarray, weights: np.ndarray, total: float, max_epochs: int
) -> np.ndarray:
    """Allocate ``total`` by weight, cap each source at ``max_epochs`` times its size and redistribute the excess."""
    targets = np.where(weights > 0, max_epochs * sizes, 0).astype(float)
    below_cap = weights > 0
    while below_cap.any():
        allocations = (
            (total - targets[~below_cap].sum()) * weights / weights[below_cap].sum()
        )
        over_cap = below_cap & (allocations > targets)
        if not over_cap.any():
            return np.where(below_cap, allocations, targets)
        below_cap &= ~over_cap
    return targets


def split_quotas(quotas: np.ndarray, shards: range, seed: int) -> np.ndarray:
    """Return a source-by-shard matrix of block counts whose rows sum to the quotas, with balanced column totals."""
    if len(shards) == 1:
        return quotas[:, None]
    left = shards[: len(shards) // 2]
    right = shards[len(shards) // 2 :]
    rng = np.random.default_rng([seed, shards.start, shards.stop])
    left_quotas = rng.multivariate_hypergeometric(
        quotas, quotas.sum() * len(left) // len(shards)
    )
    return np.hstack(
        [
            split_quotas(left_quotas, left, seed),
            split_quotas(quotas - left_quotas, right, seed),
        ]
    )


@dataclass(frozen=True)
class _MixPlan:
    """Source sizes and targets in words, and block counts per source and shard."""

    sources: Sequence[Source]
    sizes: np.ndarray
    targets: np.ndarray
    block_words: int
    quotas: np.ndarray

    def table(self, spark: SparkSession, seed: int) -> DataFrame:
        """Return one row per source. Its block b has rank ``first_rank + (b * stride + turn) % blocks`` in the mix."""
        rng = np.random.default_rng(seed)
        block_counts = self.quotas.sum(axis=1)
        moduli = np.maximum(block_counts, 1).tolist()
        strides = [
            _next_coprime(int(rng.integers(modulus)), modulus) for modulus in moduli
        ]
        shifts = [int(rng.integers(modulus)) for modulus in moduli]
        source_columns = (
            self.sources,
            self.sizes.tolist(),
            self.targets.tolist(),
            counts_to_offsets(block_counts)[:-1].tolist(),
        )
        schema = "planned string, source_size long, target double, first_rank long, blocks long, stride long, turn long"
        return create_local_dataframe(
            spark, zip(*source_columns, moduli, strides, shifts, strict=True), schema
        )

    def shards_of(self, ranks: Column) -> Column:
        """Map block ranks to shard ids. The rank ranges are ordered by source, then by shard."""
        range_ends = np.cumsum(self.quotas)
        num_shards = self.quotas.shape[1]

        def lookup_shards(rank_lists: pa.Array) -> pa.Array:
            values, offsets = from_list_array(rank_lists)
            return to_list_array(
                (np.searchsorted(range_ends, values, side="right") % num_shards).astype(
                    np.int32
                ),
                offsets,
            )

        return F.arrow_udf(lookup_shards, "array<int>")(ranks)


def _sample_into_shards(assigned_df: DataFrame, settings: MixSettings) -> DataFrame:
    """Explode to one row per sampled copy, repartition by ``shard`` and shuffle within each shard."""
    exploded_df = assigned_df.select(
        "row",
        "doc_id",
        "source",
        "offset",
        "place",
        F.posexplode("shards").alias("epoch", "shard"),
    )
    return repartition_by_shard(exploded_df, settings.shards, "place", "epoch")


def _assign_rows_to_shards(
    documents: DataFrame, weights: Weights, settings: MixSettings
) -> DataFrame:
    """Return each input row as a ``row`` struct, with its id, size, source plan and assigned shards."""
    require_columns(documents, ("doc_id", "text", "source"), "the documents")
    bucketed_df = documents.select(
        F.struct("*").alias("row"),
        "doc_id",
        F.col("source").cast("string"),
        word_count("text").alias("size"),
        uniform(settings.seed, "doc_id", "text").alias("place"),
    ).withColumn(
        "stretch",
        F.floor(F.col("place") * 4 * get_shuffle_partitions(documents.sparkSession)),
    )
    bucket_sizes_df = materialize(
        bucketed_df.groupBy("source", "stretch").agg(F.sum("size").alias("size"))
    )
    plan = _build_plan(bucket_sizes_df, weights, settings)
    plan_df = F.broadcast(plan.table(documents.sparkSession, settings.seed))
    joined_df = _with_offsets(bucketed_df, bucket_sizes_df).join(
        plan_df, F.col("source").eqNullSafe(F.col("planned"))
    )

    # In each epoch, a document is assigned to the block that contains its midpoint.
    midpoint = F.col("offset") + F.col("size") / 2
    midpoints = F.array(
        [
            midpoint + epoch * F.col("source_size")
            for epoch in range(settings.max_epochs)
        ]
    )
    sampled_midpoints = F.filter(
        midpoints, lambda pos: (pos < F.col("target")) & (F.col("size") > 0)
    )
    permuted_blocks = F.transform(
        sampled_midpoints,
        lambda pos: F.floor(pos / plan.block_words) * F.col("stride") + F.col("turn"),
    )
    joined_df = joined_df.withColumn(
        "ranks",
        F.transform(
            permuted_blocks, lambda block: F.col("first_rank") + block % F.col("blocks")
        ),
    )
    return joined_df.withColumn("shards", plan.shards_of(F.col("ranks")))


def _build_plan(
    bucket_sizes_df: DataFrame, weights: Weights, settings: MixSettings
) -> _MixPlan:
    source_limit = min(MAX_SOURCES, MAX_SOURCES_TIMES_SHARDS // settings.shards)
    totals = dict(
        bucket_sizes_df.groupBy("source")
        .sum("size")
        .orderBy(F.asc_nulls_last("source"))
        .take(source_limit + 1)
    )
    if len(totals) > source_limit:
        raise InputError(
            f"A mix into {settings.shards} shards takes at most {source_limit} sources; group them first."
        )
    sources = list(totals)
    sizes = np.array(list(totals.values()), np.int64)
    weights_by_source = weights(sources) if callable(weights) else weights
    source_weights = np.array(
        [weights_by_source.get(source, 0) for source in sources], float
    )
    if not np.isfinite(source_weights).all() or (source_weights < 0).any():
        raise InputError("The weights of a mix must be finite and not negative.")
    targets = compute_capped_targets(
        sizes, source_weights, settings.scale * sizes.sum(), settings.max_epochs
    )
    block_words = max(settings.block_words, math.ceil(targets.sum() / _MAX_BLOCKS))
    quotas = np.ceil(targets / block_words).astype(np.int64)
    return _MixPlan(
        sources,
        sizes,
        targets,
        block_words,
        split_quotas(quotas, range(settings.shards), settings.seed),
    )


def _with_offsets(bucketed_df: DataFrame, bucket_sizes_df: DataFrame) -> DataFrame:
    """Add ``offset``, the number of words preceding each row in its source.

    The running sum is computed per hash bucket (``stretch``). Each bucket starts with a sentinel row whose size is the
    total of all preceding buckets.
    """

    def sum_preceding_sizes(partition_cols: Sequence[str], *order_cols: str) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return F.sum("size").over(window) - F.col("size")

    sentinels_df = bucket_sizes_df.withColumn(
        "size", sum_preceding_sizes(["source"], "stretch")
    )
    combined_df = bucketed_df.unionByName(sentinels_df, allowMissingColumns=True)
    return combined_df.withColumn(
        "offset", sum_preceding_sizes(["source", "stretch"], "place", "size")
    ).dropna(subset="place")


def _next_coprime(number: int, modulus: int) -> int:
    while math.gcd(number, modulus) != 1:
        number += 1
    return number
