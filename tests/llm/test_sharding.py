from collections import Counter

import pytest

from tests.llm.corpora import create_documents_df, with_conflicting_columns
from tests.support import get_physical_plan
from tillcast.errors import InputError
from tillcast.llm.sharding import ShardTable, assign_shards


def test_slot_assignment_is_balanced_and_independent_of_shard_order():
    owners = ShardTable([7, 3, 11, 0, 5], slots=1009).owners()
    assert set(Counter(owners).values()) == {201, 202}
    assert owners == ShardTable([0, 3, 5, 7, 11], slots=1009).owners()


def test_adding_shard_reassigns_few_slots_between_existing_shards():
    before = ShardTable.of(64).owners()
    after = ShardTable.of(65).owners()
    moved_between_existing = sum(
        old != new and new != 64 for old, new in zip(before, after, strict=True)
    )
    assert moved_between_existing < 0.01 * len(before)


@pytest.mark.parametrize(
    ("shards", "slots"),
    [([], 7), ([1, 1], 7), ([1, 2], 9), (range(9), 7), ([1], 2**31 - 1)],
)
def test_rejects_invalid_shard_tables(shards, slots):
    with pytest.raises(InputError):
        ShardTable(shards, slots)


def test_assigns_rows_evenly_to_slot_owners_without_shuffle(spark):
    table = ShardTable(range(8), slots=1009)
    assigned = assign_shards(spark.range(40_000).toDF("doc_id"), table)
    owners = table.owners()
    assert all(
        owners[slot] == shard
        for slot, shard in assigned.select("slot", "shard").distinct().collect()
    )
    assert all(
        4700 < count < 5300 for _, count in assigned.groupBy("shard").count().collect()
    )
    assert "Exchange hashpartitioning" not in get_physical_plan(assigned)


def test_handles_edge_case_rows(spark):
    rows = [(1, None), (1, ""), (None, "a"), (None, "b" * 5_000_000)]
    documents = with_conflicting_columns(create_documents_df(spark, rows))
    table = ShardTable(range(50), slots=101)
    assigned = assign_shards(documents, table)
    assert (
        sorted(assigned.columns) == sorted(documents.columns)
        and dict(assigned.dtypes)["shard"] == "int"
    )
    assert (
        assigned.count() == 4
        and assigned.select("doc_id", "shard").distinct().count() == 2
    )
    assert assign_shards(create_documents_df(spark, []), table).isEmpty()
