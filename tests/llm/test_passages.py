import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    collect_by_id,
    create_documents_df,
    generate_text,
    generate_words,
    build_shingles,
    replace_random_words,
    with_conflicting_columns,
    words_of,
)
from tillcast.llm import crowds
from tillcast.llm.arrays import counts_to_offsets
from tillcast.llm.compact_windows import build_compact_windows
from tillcast.llm.passages import PassageRule, remove_duplicate_passages
from tillcast.llm.words import mix64


def wrap_in_filler(passage, seed):
    return f"{generate_text(20 + seed % 30, 1000 + seed)} <{seed} {passage} {seed}> {generate_text(25, 2000 + seed)}"


def brute_force_duplicate_words(texts, rule):
    """Return, for each text, the word positions in passages that are near duplicates of an earlier text's passage.

    Each match spans from the first to the last shared shingle.
    """
    seen_passages, duplicate_positions = [], []
    for text in texts:
        shingles = build_shingles(words_of(text), rule.shingle_words)
        passages = [
            set(shingles[start : start + rule.length])
            for start in range(len(shingles) - rule.length + 1)
        ]
        candidates = [
            other for other in seen_passages if not other.isdisjoint(shingles)
        ]
        positions = set()
        for start, passage in enumerate(passages):
            for other in candidates:
                if len(passage & other) / len(passage | other) >= rule.threshold:
                    shared = [
                        i
                        for i in range(start, start + rule.length)
                        if shingles[i] in other
                    ]
                    positions.update(range(shared[0], shared[-1] + rule.shingle_words))
        seen_passages += passages
        duplicate_positions.append(positions)
    return duplicate_positions


def find_exact_duplicate_words(texts, size):
    """Return, for each text, the word positions in every run of ``size`` words that also occurs in an earlier text."""
    seen_passages, duplicate_positions = set(), []
    for words in map(words_of, texts):
        passages = [
            tuple(words[start : start + size]) for start in range(len(words) - size + 1)
        ]
        starts = [
            start for start, passage in enumerate(passages) if passage in seen_passages
        ]
        duplicate_positions.append(
            {position for start in starts for position in range(start, start + size)}
        )
        seen_passages.update(passages)
    return duplicate_positions


def get_removed_word_positions(text, row):
    spans = [
        [text[:offset].count(" ") for offset in span] for span in row.removed_spans
    ]
    return {position for first, last in spans for position in range(first, last + 1)}


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(1, 12), max_size=40), max_size=4), st.integers(2, 9)
)
def test_compact_windows_assign_each_passage_its_minhash_exactly_once(texts, length):
    tokens = mix64(np.array([token for text in texts for token in text], np.uint64))
    offsets = counts_to_offsets([len(text) for text in texts])
    windows = build_compact_windows(tokens, offsets, length, hashes=1)
    actual = [
        (start, token)
        for _, token, first, last in zip(*windows, strict=True)
        for start in range(first, last + 1)
    ]
    hashes = tokens * (mix64(np.ones(1, np.uint64)) | np.uint64(1))
    starts = [
        i
        for start, end in zip(offsets[:-1], offsets[1:], strict=True)
        for i in range(start, end - length + 1)
    ]
    assert actual == [
        (start, tokens[start + hashes[start : start + length].argmin()])
        for start in starts
    ]


def test_removes_exact_duplicate_spans_and_keeps_short_duplicates(spark):
    passages = {
        length: generate_text(length, length) for length in (30, 49, 50, 51, 200)
    }
    lengths = [length for _ in range(40) for length in passages]
    texts = [
        wrap_in_filler(passages[length], seed) for seed, length in enumerate(lengths)
    ]
    for doc_id, row in collect_by_id(
        remove_duplicate_passages(create_documents_df(spark, texts))
    ).items():
        passage, original = passages[lengths[doc_id]], texts[doc_id]
        if doc_id < len(passages) or lengths[doc_id] < 50:
            assert (row.text, row.n_removed_words, row.source_ids) == (original, 0, [])
        else:
            assert [original[start:end] for start, end in row.removed_spans] == [
                passage
            ]
            assert (row.text, row.n_removed_words) == (
                original.replace(passage, ""),
                lengths[doc_id],
            )
            earlier_copies = range(doc_id % len(passages), doc_id, len(passages))
            assert row.source_ids[0] == earlier_copies[0] and set(
                row.source_ids
            ) <= set(earlier_copies)


def test_detects_exact_duplicates_despite_earlier_partial_matches(spark):
    passages = [generate_text(80, seed) for seed in range(10)]
    distractors = [
        " ".join(text.split()[start : start + 30])
        for text in passages
        for start in (0, 25, 50)
    ]
    distractors += [
        replace_random_words(text, 10, seed) for seed, text in enumerate(passages)
    ]
    texts = [
        wrap_in_filler(text, seed)
        for seed, text in enumerate([*distractors, *passages, *passages])
    ]
    results = sorted(
        remove_duplicate_passages(create_documents_df(spark, texts)).collect()
    )
    assert all(
        row.n_removed_words == 80 and row.doc_id - 10 in row.source_ids
        for row in results[-10:]
    )


def replace_word_at(text, position):
    return " ".join(
        "changed" if i == position else word for i, word in enumerate(text.split(" "))
    )


@pytest.mark.parametrize("part_windows", [crowds.PART_WINDOWS, 1])
def test_detects_near_duplicates_despite_earlier_partial_matches(
    spark, monkeypatch, part_windows
):
    monkeypatch.setattr(crowds, "PART_WINDOWS", part_windows)
    # The fragments and near duplicates are synthetic test data.
    passages = [generate_text(80, seed) for seed in range(10)]
    distractors = [
        " ".join(text.split()[start : start + 30])
        for text in passages
        for start in (0, 25, 50)
    ]
    distractors += [
        replace_random_words(text, 10, seed) for seed, text in enumerate(passages)
    ]
    near_duplicates = [replace_word_at(text, 40) for text in passages]
    texts = [
        wrap_in_filler(text, seed)
        for seed, text in enumerate([*distractors, *passages, *near_duplicates])
    ]
    results = sorted(
        remove_duplicate_passages(create_documents_df(spark, texts)).collect()
    )
    assert [
        (row.n_removed_words, row.doc_id - 10 in row.source_ids)
        for row in results[-10:]
    ] == [(80, True)] * 10


def test_removes_every_occurrence_of_near_duplicate_in_document(spark):
    # The fragments and the near duplicate are synthetic test data.
    passage = generate_text(300, 0)
    variant = passage
    for position in range(25, 300, 50):
        variant = replace_word_at(variant, position)
    distractors = [
        " ".join(passage.split()[start : start + 30]) for start in range(0, 300, 25)
    ]
    texts = [
        wrap_in_filler(text, seed)
        for seed, text in enumerate(
            [*distractors, passage, f"{wrap_in_filler(variant, 90)} {variant}"]
        )
    ]
    assert (
        max(
            remove_duplicate_passages(create_documents_df(spark, texts)).collect()
        ).n_removed_words
        == 600
    )


def test_removes_all_exact_duplicates_from_overlapping_and_repetitive_text(spark):
    rng, texts = random.Random(0), []
    originals = [generate_words(200, seed) for seed in range(8)]
    originals += [
        (generate_words(period, 100 + period) * 200)[:200]
        for period in (1, 2, 7, 23, 46, 60)
    ]
    originals += [
        rng.choices(generate_words(2, 99), weights=(9, 1), k=200) for _ in range(4)
    ]
    for seed in range(400):
        words = []
        for original in rng.choices(originals, k=rng.randint(1, 2)):
            start = rng.randrange(150)
            words += original[start : start + rng.randint(30, 52 + seed // 4)]
        texts.append(
            wrap_in_filler(" ".join(words), seed) if seed % 3 else " ".join(words)
        )
    expected = find_exact_duplicate_words(texts, 50)
    assert sum(map(bool, expected)) > 150
    for doc_id, row in collect_by_id(
        remove_duplicate_passages(create_documents_df(spark, texts))
    ).items():
        assert expected[doc_id] <= get_removed_word_positions(texts[doc_id], row)
        assert bool(row.source_ids) == bool(row.n_removed_words)


def test_near_duplicate_removal_matches_brute_force(spark):
    rng, texts = random.Random(0), []
    for seed in range(60):
        words = replace_random_words(
            generate_text(160, seed % 15), rng.choice([0, 1, 2, 30]), seed
        ).split(" ")
        words.insert(rng.randrange(160), "inserted")
        texts.append(wrap_in_filler(" ".join(words), seed))
    expected = brute_force_duplicate_words(texts, PassageRule())
    removed_count = 0
    for doc_id, row in collect_by_id(
        remove_duplicate_passages(create_documents_df(spark, texts))
    ).items():
        words = get_removed_word_positions(texts[doc_id], row)
        assert words <= expected[doc_id]
        removed_count += len(words)
    assert removed_count >= 0.95 * sum(map(len, expected)) > 1000


def test_removes_all_near_duplicates_among_many_variants(spark):
    # The variants are synthetic test data, with the most heavily edited first.
    original = generate_text(80, 0)
    rule = PassageRule()
    texts = [replace_random_words(original, 6 - seed // 5, seed) for seed in range(30)]
    expected = brute_force_duplicate_words(texts, rule)
    result_df = remove_duplicate_passages(create_documents_df(spark, texts))
    assert sum(len(positions) >= 50 for positions in expected) > 5
    for doc_id, row in collect_by_id(result_df).items():
        passages = [set(range(start, start + 50)) for start in expected[doc_id]]
        required_positions = set().union(
            *(passage for passage in passages if passage <= expected[doc_id])
        )
        assert required_positions <= get_removed_word_positions(texts[doc_id], row)


def test_handles_edge_case_rows(spark):
    text = generate_text(60, 0)
    unshared_text = generate_text(60, 1)
    long_text = generate_text(100_000, 2)
    rows = [
        (1, None),
        (2, ""),
        (3, "too short"),
        (4, "too short"),
        (5, text),
        (5, text),
        (None, text),
        (6, text.replace("a", "A").replace(" ", "\n ")),
        (7, f"{unshared_text} {unshared_text}"),
        (8, long_text),
        (9, f"start {long_text}"),
        (10, "la " * 50),
        (11, "la " * 50_000),
        (12, "la " * 50_000),
    ]
    results = remove_duplicate_passages(
        with_conflicting_columns(create_documents_df(spark, rows))
    ).collect()
    assert len(results) == len(rows)
    assert {row.doc_id: row.text for row in results} == dict(rows) | {
        6: "",
        9: "start ",
        11: " ",
        12: " ",
    }


def test_empty_input_returns_empty_output(spark):
    assert remove_duplicate_passages(create_documents_df(spark, [])).isEmpty()
