import random
from itertools import pairwise

import pytest

from tests.llm.corpora import brute_force_components
from tillcast.llm.components import connected_components
from tillcast.runtime import create_local_dataframe


@pytest.mark.parametrize("batch_edges", [16, 100_000])
def test_labels_chains_stars_and_cycles_with_min_node_id(spark, batch_edges):
    rng = random.Random(0)
    edges = [
        *pairwise(range(-50, 50)),
        *pairwise(rng.sample(range(100, 200), 100)),
        *[(2**62, node) for node in range(300, 400)],
        *[tuple(rng.sample(range(500, 700), 2)) for _ in range(120)],
    ]
    edges_df = create_local_dataframe(
        spark, [*edges, *edges[:10], (900, 900), (901, None)], "one long, other long"
    )
    expected = brute_force_components({node for edge in edges for node in edge}, edges)
    assert dict(connected_components(edges_df, batch_edges).collect()) == expected


def test_empty_input_returns_no_components(spark):
    assert connected_components(
        create_local_dataframe(spark, [], "one long, other long")
    ).isEmpty()
