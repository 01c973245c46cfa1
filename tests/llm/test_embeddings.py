import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    collect_by_id,
    brute_force_components,
    with_conflicting_columns,
)
from tillcast.llm import embeddings
from tillcast.llm.embeddings import CosineRule, count_exact_links, link_embeddings
from tillcast.llm.quantisation import Quantiser, learn_rotation, l2_normalise
from tillcast.runtime import create_local_dataframe


def create_embeddings_df(spark, rows):
    return create_local_dataframe(
        spark, rows, "vec_id long, embedding array<double>"
    ).repartition(3)


def rotate_vectors(vectors, cosines, rng):
    noise = rng.normal(size=vectors.shape)
    orthogonal = l2_normalise(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosines[:, None] * vectors + np.sqrt(1 - cosines**2)[:, None] * orthogonal


def brute_force_links(vectors):
    return (vectors @ vectors.T >= 0.9) & ~np.eye(len(vectors), dtype=bool)


@pytest.mark.parametrize(("dimension", "offset"), [(64, 0.0), (200, 1.0)])
def test_high_recall_and_no_false_positives_near_threshold(spark, dimension, offset):
    rng = np.random.default_rng(0)
    bases = l2_normalise(rng.normal(offset, 1, (1000, dimension)))
    vectors = np.vstack(
        [bases, rotate_vectors(bases, rng.uniform(0.88, 0.92, len(bases)), rng)]
    )
    df = create_embeddings_df(
        spark, enumerate((vectors * rng.uniform(0.1, 9, (len(vectors), 1))).tolist())
    )
    actual = np.array(
        [
            row.n_links
            for row in sorted(link_embeddings(df, CosineRule(bucket_rows=16)).collect())
        ]
    )
    expected = brute_force_links(vectors).sum(axis=1)
    assert (actual <= expected).all() and actual.sum() >= 0.95 * expected.sum()
    exact_counts_df = count_exact_links(
        df, F.col("vec_id") % 100 == 0, block_bytes=80 * dimension
    )
    assert dict(exact_counts_df.collect()) == {
        vec_id: expected[vec_id] for vec_id in range(0, len(vectors), 100)
    }


def test_dense_clusters_match_brute_force_with_bounded_tile_size(spark, monkeypatch):
    rng = np.random.default_rng(1)
    centre = l2_normalise(rng.normal(size=(1, 32))).repeat(500, axis=0)
    cluster = rotate_vectors(
        centre, np.append(rng.uniform(0.98, 1, 440), rng.uniform(0.9, 0.98, 60)), rng
    )
    unrelated = l2_normalise(rng.normal(size=(300, 32)))
    vectors = rng.permutation(
        np.vstack([cluster, cluster[-50:], centre[:100], unrelated])
    )
    max_tile_sizes = []
    original_tiles = embeddings._tiles

    def spy_tiles(encoded_df, tile_rows):
        tiles = original_tiles(encoded_df, tile_rows)
        max_tile_sizes.append(
            tiles.groupBy(embeddings._TILE_KEY).count().agg(F.max("count")).first()[0]
        )
        return tiles

    monkeypatch.setattr(embeddings, "_tiles", spy_tiles)
    rule = CosineRule(recall=1 - 1e-9, bucket_rows=64, tile_rows=64)
    rows = sorted(
        link_embeddings(
            create_embeddings_df(spark, enumerate(vectors.tolist())), rule
        ).collect()
    )
    adjacency = brute_force_links(vectors)
    components = brute_force_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    actual = np.array([row.n_links for row in rows])
    assert (
        actual <= adjacency.sum(axis=1)
    ).all() and actual.sum() >= 0.9999 * adjacency.sum()
    assert [(row.component_id, row.kept) for row in rows] == [
        (root, root == i) for i, root in components.items()
    ]
    assert max_tile_sizes[0] < 3 * rule.tile_rows


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        *enumerate(2 * invalid_vectors, 100),
        (1, [1.0, 0.0]),
        (2, [1.0, -0.0]),
        (3, [1e300, 1e299]),
        (4, [-1e-300, 0.0]),
        (4, [-1e-300, 0.0]),
        (5, [1.0, 0.0, 0.0]),
        (6, [2.0, 0.0, 0.1]),
        (None, [1.0, 0.0]),
    ]
    result_df = link_embeddings(
        with_conflicting_columns(create_embeddings_df(spark, rows))
    ).checkpoint()
    assert result_df.count() == len(rows)
    assert {
        vec_id: tuple(row)[1:]
        for vec_id, row in collect_by_id(result_df, "vec_id").items()
    } == {
        **{vec_id: (0, vec_id, True) for vec_id in range(100, 112)},
        1: (2, 1, True),
        2: (2, 1, False),
        3: (2, 1, False),
        4: (1, 4, True),
        5: (1, 5, True),
        6: (1, 5, False),
        None: (0, None, True),
    }


def test_empty_input_returns_empty_output(spark):
    assert link_embeddings(create_embeddings_df(spark, [])).isEmpty()


def test_learned_rotation_reduces_quantisation_error_and_balances_bits():
    rng = np.random.default_rng(2)
    vertices = rng.choice([-1.0, 1.0], (2000, 8)) + rng.normal(0, 0.1, (2000, 8))
    points = vertices @ np.linalg.qr(rng.normal(size=(8, 8)))[0]
    initial, learned = (
        points @ learn_rotation(points, np.random.default_rng(3), n_iter)
        for n_iter in (0, 50)
    )
    assert (
        np.square(learned - np.sign(learned)).mean()
        < 0.8 * np.square(initial - np.sign(initial)).mean()
    )

    uncentred = l2_normalise(rng.normal(0.7, 1, (2000, 16)))
    quantiser = Quantiser.fit(
        uncentred, buckets=256, cosine=0.9, recall=0.99, max_tables=128, seed=0
    )
    bits = np.unpackbits(
        quantiser.encode(uncentred).view(np.uint8),
        axis=1,
        count=quantiser.projection.shape[1],
    )
    assert np.abs(bits.mean(axis=0) - 0.5).max() < 0.1
