import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import with_conflicting_columns
from tillcast.errors import InputError
from tillcast.llm.mixing import (
    MixSettings,
    compute_capped_targets,
    round_robin_weights,
    mix_documents,
    plan_mix,
    split_quotas,
)
from tillcast.runtime import session_setting, create_local_dataframe

SETTINGS = MixSettings(scale=1.0, shards=4, block_words=40)
WEIGHTS = {"large": 1, "small": 1, "tiny": 2}


def create_documents_df(spark, rows):
    return create_local_dataframe(
        spark, rows, "doc_id long, text string, source string"
    ).repartition(3)


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(0)
    sources = ["large"] * 2000 + ["small"] * 900 + ["tiny"] * 100 + ["unwanted"] * 50
    return create_documents_df(
        spark,
        [(i, "w " * rng.randint(1, 20), source) for i, source in enumerate(sources)],
    )


def test_redistributes_excess_until_all_targets_are_within_caps():
    sizes = np.array([5, 40, 155, 0])
    weights = np.array([3.0, 1.0, 2.0, 3.0])
    assert compute_capped_targets(sizes, weights, 300, 2).tolist() == [10, 80, 210, 0]
    assert compute_capped_targets(sizes, weights, 999, 2).tolist() == [10, 80, 310, 0]


def test_split_quotas_preserves_totals_with_hypergeometric_distribution():
    quotas = np.array([600, 0, 300, 101])
    splits = np.array([split_quotas(quotas, range(7), seed) for seed in range(500)])
    assert (splits.sum(axis=2) == quotas).all() and (splits.sum(axis=1) == 143).all()
    proportion = 600 / 1001
    np.testing.assert_allclose(splits[:, 0].mean(axis=0), 143 * proportion, rtol=0.02)
    np.testing.assert_allclose(
        splits[:, 0].var(), 143 * proportion * (1 - proportion) * 858 / 1000, rtol=0.1
    )


def test_sources_meet_targets_without_repeats_within_an_epoch(documents):
    rows = plan_mix(documents, WEIGHTS, SETTINGS).collect()
    sample_counts = {
        source: {len(row.shards) for row in rows if row.source == source}
        for source in (*WEIGHTS, "unwanted")
    }
    assert sample_counts == {
        "large": {0, 1},
        "small": {1, 2},
        "tiny": {2},
        "unwanted": {0},
    }
    targets = {row.source: row.target for row in rows}
    assert (
        sum(targets.values()) == sum(row["size"] for row in rows)
        and targets["large"] == targets["small"]
    )
    for source, target in targets.items():
        assert (
            abs(
                sum(
                    row["size"] * len(row.shards)
                    for row in rows
                    if row.source == source
                )
                - target
            )
            <= 10
        )


def test_shards_are_balanced_mixed_and_shuffled(documents):
    mixed_rows = mix_documents(
        documents, WEIGHTS, SETTINGS, shard_column="shard"
    ).collect()
    plan_rows = plan_mix(documents, WEIGHTS, SETTINGS).collect()
    assert Counter((row.doc_id, row.shard) for row in mixed_rows) == Counter(
        (row.doc_id, shard) for row in plan_rows for shard in row.shards
    )
    word_counts = [
        sum(len(row.text) // 2 for row in mixed_rows if row.shard == shard)
        for shard in range(4)
    ]
    assert max(word_counts) < 1.05 * min(word_counts)
    for shard in range(4):
        assert set(
            [row.source for row in mixed_rows if row.shard == shard][:100]
        ) == set(WEIGHTS)


def test_mix_depends_on_seed_but_not_partitioning(spark, documents):
    plan_rows = sorted(plan_mix(documents, WEIGHTS, SETTINGS).collect())
    with session_setting(spark, "spark.sql.shuffle.partitions", "3"):
        assert (
            sorted(plan_mix(documents.repartition(5), WEIGHTS, SETTINGS).collect())
            == plan_rows
        )
    assert (
        sorted(
            plan_mix(
                documents, WEIGHTS, MixSettings(shards=4, block_words=40, seed=1)
            ).collect()
        )
        != plan_rows
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, "a"),
        (2, " ", "empty"),
        (3, "x y", None),
        (3, "x y", None),
        (None, "w " * 500_000, "a"),
    ]
    input_df = with_conflicting_columns(create_documents_df(spark, rows))
    settings = MixSettings(scale=2.0)
    plan_rows = plan_mix(input_df, round_robin_weights([1]), settings).collect()
    assert Counter(
        (row.doc_id, row["size"], row.target, len(row.shards)) for row in plan_rows
    ) == {
        (1, 0, 1_000_000, 0): 1,
        (2, 0, 0, 0): 1,
        (3, 2, 8, 2): 2,
        (None, 500_000, 1_000_000, 2): 1,
    }
    mixed_df = mix_documents(input_df, round_robin_weights([1]), settings)
    assert (
        mixed_df.columns == input_df.columns
        and mixed_df.where("size = 'own' AND shard = 'own'").count() == 6
    )
    assert mix_documents(
        create_documents_df(spark, []), round_robin_weights([1])
    ).isEmpty()


def test_rejects_negative_weights(documents):
    with pytest.raises(InputError, match="not negative"):
        plan_mix(documents, {"large": -1})
