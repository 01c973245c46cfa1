"""Sharding by consistent hashing with a permutation-based lookup table (Eisenbud et al., "Maglev", NSDI 2016).

Each shard has its own preference order over the slots of a prime-sized table. The shards claim their most preferred
free slot round-robin, so their slot counts differ by at most one, and adding or removing a shard reassigns few slots
among the others. A row is assigned to the shard that owns the slot its key hashes to.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import cycle, islice
from typing import Self

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.columns import named
from tillcast.errors import InputError, require_columns
from tillcast.llm.expressions import uniform
from tillcast.runtime import get_shuffle_partitions, create_local_dataframe

# Limit the size of the lookup table because it is broadcast.
MAX_SLOTS = 2**21


@dataclass(frozen=True)
class ShardTable:
    """A lookup table mapping a prime number of slots to shard ids. 100 slots per shard balances them within 1%."""

    shards: Sequence[int]
    slots: int = 65_537

    def __post_init__(self) -> None:
        if not self.shards or len(set(self.shards)) < len(self.shards):
            raise InputError("Name at least one shard, and none twice.")
        if not len(self.shards) <= self.slots <= MAX_SLOTS or not _is_prime(self.slots):
            raise InputError(
                f"The slots must be a prime from {len(self.shards)} to {MAX_SLOTS}, not {self.slots}."
            )

    @classmethod
    def of(cls, num_shards: int) -> Self:
        """Create a table with shard ids from 0 to ``num_shards - 1``."""
        return cls(range(num_shards))

    def owners(self) -> list[int]:
        """Return the shard that owns each slot. The result does not depend on the order of ``shards``."""
        slot_to_shard: dict[int, int] = {}
        round_robin = cycle(
            [(shard, self._preferences(shard)) for shard in sorted(self.shards)]
        )
        for shard, preferences in islice(round_robin, self.slots):
            slot_to_shard[
                next(slot for slot in preferences if slot not in slot_to_shard)
            ] = shard
        return [slot_to_shard[slot] for slot in range(self.slots)]

    def _preferences(self, shard: int) -> Iterator[int]:
        """Return all slots in the shard's preference order. The table size is prime, so any stride visits each once."""
        offset = xxhash.xxh64_intdigest(str(shard).encode(), seed=0) % self.slots
        stride = (
            xxhash.xxh64_intdigest(str(shard).encode(), seed=1) % (self.slots - 1) + 1
        )
        return ((offset + step * stride) % self.slots for step in range(self.slots))


def assign_shards(
    df: DataFrame, table: ShardTable, keys: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Add ``slot`` and ``shard`` columns without a shuffle, replacing any existing columns with those names.

    Assignment depends only on the keys cast to strings: rows with equal keys, including nulls, go to the same shard
    regardless of their other columns. Empty input produces empty output.
    """
    require_columns(df, keys, "the rows to shard")
    lookup_df = create_local_dataframe(
        df.sparkSession, enumerate(table.owners()), "slot int, shard int"
    )
    slot = F.pmod(
        F.xxhash64(*[named(key).cast("string") for key in keys]), table.slots
    ).cast("int")
    passthrough_cols = [named(name) for name in df.drop("slot", "shard").columns]
    return (
        df.select(*passthrough_cols, slot.alias("slot"))
        .join(F.broadcast(lookup_df), "slot")
        .select(*passthrough_cols, "slot", "shard")
    )


def shard_rows(
    df: DataFrame, table: ShardTable, keys: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Apply ``assign_shards``, then repartition by shard and shuffle within each shard, ready for writing."""
    return repartition_by_shard(
        assign_shards(df, table, keys), len(table.shards), *map(named, keys)
    )


def repartition_by_shard(
    df: DataFrame, num_shards: int, *keys: Column | str
) -> DataFrame:
    """Repartition by ``shard`` and sort each shard's rows by a hash of the keys.

    If the session has more shuffle partitions than there are shards, each shard is split evenly by key hash.
    """
    partitions_per_shard = math.ceil(
        get_shuffle_partitions(df.sparkSession) / num_shards
    )
    key_hash = uniform(0, *keys)
    partition_id = F.pmod(F.col("shard"), num_shards) * partitions_per_shard + F.floor(
        key_hash * partitions_per_shard
    )
    return df.repartitionById(
        num_shards * partitions_per_shard, partition_id.cast("int")
    ).sortWithinPartitions("shard", key_hash)


def _is_prime(number: int) -> bool:
    return number > 1 and all(
        number % divisor for divisor in range(2, math.isqrt(number) + 1)
    )
