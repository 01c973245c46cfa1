import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    brute_force_components,
    create_documents_df,
    generate_text,
    generate_words,
    build_shingles,
    replace_random_words,
    with_conflicting_columns,
    words_of,
)
from tillcast.llm.jaccard import (
    JaccardJoin,
    JaccardRule,
    drop_near_duplicates,
    hamming_lower_bound,
)


def brute_force_similarities(texts, rule):
    shingle_sets = [
        frozenset(build_shingles(words_of(text), rule.shingle_words)) for text in texts
    ]
    pairs = [
        (i, j) for i, j in combinations(range(len(shingle_sets)), 2) if shingle_sets[i]
    ]
    scores = {
        (i, j): Fraction(
            len(shingle_sets[i] & shingle_sets[j]),
            len(shingle_sets[i] | shingle_sets[j]),
        )
        for i, j in pairs
    }
    return shingle_sets, {
        pair: float(score)
        for pair, score in scores.items()
        if score >= Fraction(str(rule.threshold))
    }


def generate_similar_texts():
    """Generate chained edits, nested prefixes and small-vocabulary texts so many pairs fall near any threshold."""
    rng, texts = random.Random(0), []
    for seed in range(6):
        texts.append(generate_text(rng.randint(40, 150), seed))
        for step in range(12):
            texts.append(
                replace_random_words(
                    rng.choice(texts[-step - 1 :]), step % 3, len(texts)
                )
            )
    texts += [" ".join(generate_words(60, 99)[:length]) for length in range(1, 60, 2)]
    texts += [
        " ".join(rng.choices("abcdefgh", k=rng.randint(1, 12))) for _ in range(60)
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "rule", [JaccardRule(4, 0.85), JaccardRule(), JaccardRule(1, 0.75)]
)
def test_pairs_and_components_match_brute_force(spark, rule):
    texts = generate_similar_texts()
    shingle_sets, edges = brute_force_similarities(texts, rule)
    join = JaccardJoin.of(create_documents_df(spark, texts), rule)

    components = brute_force_components(range(len(texts)), edges)
    assert sorted(join.components().collect()) == [
        (i, len(shingle_sets[i]), components[i]) for i in range(len(texts))
    ]
    canonical_pairs = {
        pair: score
        for pair, score in edges.items()
        if all(shingle_sets.index(shingle_sets[i]) == i for i in pair)
    }
    assert sorted(join.pairs().collect()) == sorted(
        (*pair, score) for pair, score in canonical_pairs.items()
    )
    assert all(
        canonical_id == shingle_sets.index(shingle_sets[doc_id])
        for doc_id, canonical_id in join.membership().collect()
    )


def test_handles_edge_case_rows(spark):
    words = generate_words(23, 1)
    long_text = generate_text(200_000, 2)
    rows = [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, "Two  WORDS"),
        (4, "Two  WORDS"),
        (5, "two\nwords"),
        (None, "two words"),
        (6, "É"),
        (7, "é"),
        (8, " ".join(words)),
        (9, " ".join(words[:20])),
        (10, long_text),
        (11, long_text + " more"),
        (12, long_text[: len(long_text) // 2]),
    ]
    documents = with_conflicting_columns(create_documents_df(spark, rows))
    actual = JaccardJoin.of(documents, JaccardRule(4, 0.85)).components().collect()
    assert len(actual) == len(rows)
    expected = {
        1: 1,
        2: 2,
        3: 3,
        4: 4,
        5: 4,
        None: None,
        6: 6,
        7: 7,
        8: 8,
        9: 8,
        10: 10,
        11: 10,
        12: 12,
    }
    assert {row.doc_id: row.component_id for row in actual} == expected
    shingle_counts = {row.doc_id: row.n_shingles for row in actual}
    assert [shingle_counts[doc_id] for doc_id in (1, 2, 3, 4, 8, 9)] == [
        0,
        0,
        0,
        1,
        20,
        17,
    ]


def test_large_near_duplicate_cluster_verifies_few_pairs_without_repeats(
    spark, monkeypatch
):
    base = generate_text(200, 0)
    texts = [replace_random_words(base, 1 + seed % 3, seed) for seed in range(900)] + [
        base
    ] * 300
    verified_pairs = []
    original_verify = JaccardJoin._verified

    def spy_verify(self, pairs):
        verified_pairs.extend(pairs.select("doc_id", "other_id").collect())
        return original_verify(self, pairs)

    monkeypatch.setattr(JaccardJoin, "_verified", spy_verify)
    components = JaccardJoin.of(create_documents_df(spark, texts)).components()
    assert components.select("component_id").distinct().collect() == [(0,)]
    assert len(set(verified_pairs)) == len(verified_pairs) < 3 * len(texts)


def test_exact_duplicates_store_no_shingles_and_remain_connected(spark):
    texts = [generate_text(30 + seed, seed) for seed in range(5)]
    rows = [*enumerate(texts * 4), (20, texts[0] + " more"), (1, texts[2])]
    join = JaccardJoin.of(create_documents_df(spark, rows))
    assert sorted(row.doc_id for row in join.sets.collect() if row.shared) == [0, 20]
    expected = [
        (doc_id, 26 + doc_id % 5, (0, 1, 1, 3, 4)[doc_id % 5]) for doc_id in range(20)
    ]
    assert sorted(join.components().collect()) == sorted(
        [*expected, (20, 27, 0), (1, 28, 1)]
    )


def test_prunes_below_threshold_candidates_before_fetching_shingles(spark, monkeypatch):
    rng = random.Random(0)
    lines = [generate_text(12, seed) for seed in range(24)]
    texts = [
        " ".join(lines[i] for i in sorted(rng.sample(range(24), 16)))
        for _ in range(400)
    ]
    candidate_counts = []
    original_verify = JaccardJoin._verified

    def spy_verify(self, pairs):
        candidate_counts.append(pairs.count())
        return original_verify(self, pairs)

    monkeypatch.setattr(JaccardJoin, "_verified", spy_verify)
    result_df = (
        JaccardJoin.of(create_documents_df(spark, texts))
        .components()
        .select("doc_id", "component_id")
    )
    _, edges = brute_force_similarities(texts, JaccardRule())
    assert edges and dict(result_df.collect()) == brute_force_components(
        range(len(texts)), edges
    )
    assert candidate_counts[-1] < len(texts)


def test_deduplication_keeps_one_row_per_cluster_with_all_columns(spark):
    text = generate_text(100, 0)
    rows = [
        (3, text),
        (1, text + " x"),
        (1, text + " x"),
        (2, None),
        (4, None),
        (None, text),
    ]
    documents = with_conflicting_columns(create_documents_df(spark, rows))
    deduplicated_df = drop_near_duplicates(documents)
    assert deduplicated_df.columns == documents.columns
    assert sorted(row.doc_id or 0 for row in deduplicated_df.collect()) == [0, 1, 2, 4]


def test_empty_input_returns_empty_output(spark):
    assert JaccardJoin.of(create_documents_df(spark, [])).components().isEmpty()


@settings(deadline=None)
@given(st.sets(st.integers(0, 40)), st.sets(st.integers(0, 40)))
def test_suffix_filter_is_lower_bound_and_exact_at_sufficient_depth(left, right):
    arrays = [np.array(sorted(values)) for values in (left, right)]
    assert (
        abs(len(left) - len(right)) <= hamming_lower_bound(*arrays) <= len(left ^ right)
    )
    assert hamming_lower_bound(*arrays, depth=10) == len(left ^ right)
