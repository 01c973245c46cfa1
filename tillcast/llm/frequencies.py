"""Count hashed keys, such as shingles, across a corpus and join the counts back to the documents that contain them.

A corpus has about as many keys as words, and most occur once, so one row per key would be many times the corpus size.
Instead, documents are hash-partitioned into blocks and keys into buckets. Each block pre-aggregates its keys and sends
one row of arrays to each bucket; the bucket sums the partial counts and returns totals for repeated keys only. Blocks
and buckets are both bounded in size, and even a hot key present in every document costs only one entry per block.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillcast.llm.arrays import (
    from_list_array,
    is_run_start,
    owners,
    find_sorted_indices,
    to_list_array,
)
from tillcast.llm.words import iter_text_chunks
from tillcast.runtime import choose_num_partitions

BLOCK_BYTES = 2**23

_ROW_BYTES = 64
_SLOTS = 2**21
_MESSAGE_SCHEMA = "block int, bucket int, cells array<int>, counts array<int>"


@dataclass(frozen=True)
class Frequencies:
    """A lookup table of corpus-wide counts for the keys in one block.

    Within a bucket, each key is identified by a 32-bit cell. Fewer than one key in a thousand collides with another and
    is overcounted, consistently across blocks. Keys are never undercounted.
    """

    buckets: int
    repeated_cells: np.ndarray
    counts: np.ndarray

    def of(self, keys: np.ndarray) -> np.ndarray:
        """Return the corpus-wide count of each key, capped at the int32 maximum."""
        candidate_indices = np.flatnonzero(self._taken_slots[_keys_to_slots(keys)])
        positions = find_sorted_indices(
            self.repeated_cells, _keys_to_cells(keys[candidate_indices], self.buckets)
        )
        counts = np.ones(len(keys), np.int64)
        counts[candidate_indices[positions >= 0]] = self.counts[
            positions[positions >= 0]
        ]
        return counts

    @cached_property
    def _taken_slots(self) -> np.ndarray:
        """A mask of slots holding a repeated cell. Most keys occur once, and those in an empty slot skip the search."""
        occupied = np.zeros(_SLOTS, bool)
        occupied[_keys_to_slots(self.repeated_cells)] = True
        return occupied


def map_with_frequencies(
    documents: DataFrame,
    extract_keys: Callable[[list[bytes]], np.ndarray],
    map_chunk: Callable[[pa.ChunkedArray, list[bytes], Frequencies], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Count the 64-bit keys extracted from all texts, then call ``map_chunk(doc_ids, texts, frequencies)`` per chunk."""
    total_bytes = documents.agg(
        F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + _ROW_BYTES)
    ).first()[0]
    n_partitions = choose_num_partitions(documents)
    n_groups = n_partitions * math.ceil(
        (total_bytes or 1) / (n_partitions * BLOCK_BYTES)
    )

    def partition_and_group(df: DataFrame, group_col: str) -> GroupedData:
        """Group by ``group_col``, assigning groups to partitions round-robin. Hashing so few would cause heavy skew."""
        return df.repartitionById(n_partitions, group_col).groupBy(group_col)

    def count_block_keys(block: pa.Table) -> pa.Table:
        cells = np.concatenate(
            [
                _keys_to_cells(extract_keys(texts), n_groups)
                for _, texts in iter_text_chunks(block["text"])
            ]
        )
        return _build_count_requests(
            block["block"][0], *np.unique(cells, return_counts=True)
        )

    def map_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        frequencies = _build_frequencies(responses, n_groups)
        chunks = iter_text_chunks(block["text"])
        return pa.concat_tables(
            [
                map_chunk(block["doc_id"][rows], texts, frequencies)
                for rows, texts in chunks
            ]
        )

    blocks = partition_and_group(
        documents.withColumn(
            "block", F.pmod(F.xxhash64("doc_id", "text"), n_groups).cast("int")
        ),
        "block",
    )
    responses_df = partition_and_group(
        blocks.applyInArrow(count_block_keys, _MESSAGE_SCHEMA), "bucket"
    ).applyInArrow(_build_count_responses, _MESSAGE_SCHEMA)
    return blocks.cogroup(partition_and_group(responses_df, "block")).applyInArrow(
        map_block, schema
    )


def _keys_to_cells(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Encode each key with its bucket in the high 32 bits and its cell within that bucket in the low 32 bits."""
    return keys % np.uint64(buckets << 32)


def _keys_to_slots(keys: np.ndarray) -> np.ndarray:
    """Return slot indices from the low bits, which are the same for a key and its cell."""
    return keys.view(np.int64) & (_SLOTS - 1)


def _build_count_requests(
    block: pa.Scalar, cells: np.ndarray, counts: np.ndarray
) -> pa.Table:
    buckets = (cells >> np.uint64(32)).astype(np.int32)
    starts = np.flatnonzero(is_run_start(buckets))
    offsets = np.append(starts, len(cells))
    list_columns = {
        "cells": to_list_array(cells.astype(np.int32), offsets),
        "counts": to_list_array(counts.astype(np.int32), offsets),
    }
    return pa.table(
        {
            "block": pa.repeat(block, len(starts)),
            "bucket": buckets[starts],
            **list_columns,
        }
    )


def _build_count_responses(questions: pa.Table) -> pa.Table:
    (cells, offsets), (counts, _) = from_list_array(
        questions["cells"]
    ), from_list_array(questions["counts"])
    # Packing each cell's position into the low bits and sorting is several times faster than argsort.
    sorted_packed = np.sort(cells.astype(np.int64) << 32 | np.arange(len(cells)))
    positions = sorted_packed & 0xFFFFFFFF
    group_ids = np.cumsum(is_run_start(sorted_packed >> 32))
    totals = np.empty(len(cells), np.int32)
    totals[positions] = np.minimum(
        np.bincount(group_ids, counts[positions]), np.iinfo(np.int32).max
    )[group_ids]
    repeated_indices = np.flatnonzero(totals > 1)
    offsets = np.searchsorted(repeated_indices, offsets)
    list_columns = {
        "cells": to_list_array(cells[repeated_indices], offsets),
        "counts": to_list_array(totals[repeated_indices], offsets),
    }
    return pa.table(
        {"block": questions["block"], "bucket": questions["bucket"], **list_columns}
    ).filter(np.diff(offsets) > 0)


def _build_frequencies(responses: pa.Table, buckets: int) -> Frequencies:
    responses = responses.sort_by("bucket")
    (cells, offsets), (counts, _) = from_list_array(
        responses["cells"]
    ), from_list_array(responses["counts"])
    high_bits = responses["bucket"].to_numpy().astype(np.uint64) << np.uint64(32)
    return Frequencies(
        buckets, high_bits[owners(offsets)] | cells.view(np.uint32), counts
    )
