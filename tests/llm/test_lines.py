import random

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    collect_by_id,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tillcast.llm import lines
from tillcast.llm.edit_distance import edit_distance
from tillcast.llm.lines import LineRule, drop_duplicate_lines
from tillcast.runtime import create_local_dataframe


def add_typos(text, n_edits, rng, alphabet):
    """Simulate typos by applying random character insertions, deletions and substitutions."""
    for _ in range(n_edits):
        position = rng.randint(0, len(text))
        text = (
            text[:position]
            + rng.choice(["", *alphabet])
            + text[position + rng.randint(0, 1) :]
        )
    return text


def brute_force_duplicates(all_lines, rule):
    """Return the positions of lines that are exact or near duplicates of an earlier line. Assumes ASCII input."""
    with duckdb.connect() as connection:
        connection.register(
            "numbered", pa.table({"position": range(len(all_lines)), "line": all_lines})
        )
        result = connection.execute(
            """
            SELECT DISTINCT b.position FROM numbered a JOIN numbered b ON a.position < b.position
            WHERE trim(b.line) <> '' AND (
                a.line = b.line OR least(len(a.line), len(b.line)) >= ? AND levenshtein(a.line, b.line) <= ?
            )
            """,
            [rule.min_chars, rule.max_edits],
        )
        return {position for (position,) in result.fetchall()}


def assert_equals_brute_force(spark, all_lines, rule):
    texts = [
        "\n".join(all_lines[start : start + 10])
        for start in range(0, len(all_lines), 10)
    ]
    result_df = drop_duplicate_lines(create_documents_df(spark, texts), rule)
    duplicates = brute_force_duplicates(all_lines, rule)
    assert 0 < len(duplicates) < len(all_lines)
    rows = sorted(result_df.collect())
    assert {
        10 * row.doc_id + line_no for row in rows for line_no in row.removed_lines
    } == duplicates
    output_lines = [
        line
        for row in rows
        if row.n_removed < row.n_lines
        for line in row.text.split("\n")
    ]
    assert output_lines == [
        line for position, line in enumerate(all_lines) if position not in duplicates
    ]


@pytest.mark.parametrize("limit", [0, 1, 2, 5, 30])
def test_bit_parallel_distance_matches_levenshtein_within_limit(spark, limit):
    rng = random.Random(limit)
    texts = [
        "".join(rng.choices("ab😀é", k=rng.choice([0, 1, 3, 8, 20, 90])))
        for _ in range(1000)
    ]
    pairs = [
        (text, add_typos(text, rng.randint(0, 2 * limit + 2), rng, "ab😀é"))
        for text in texts
    ]
    df = create_local_dataframe(
        spark, [*pairs, (None, "a")], "one string, other string"
    ).repartition(2)
    expected = F.least(F.levenshtein("one", "other"), F.lit(limit + 1))
    assert (
        df.where(
            ~edit_distance(F.col("one"), F.col("other"), limit).eqNullSafe(expected)
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    "rule",
    [LineRule(), LineRule(max_edits=3, min_chars=4), LineRule(1, 2, bucket_lines=6)],
)
def test_removed_lines_match_brute_force(spark, rule):
    rng = random.Random(0)
    base_lines = [
        "".join(rng.choices("abc d", k=rng.choice([0, 3, 7, 9, 16, 40])))
        for _ in range(60)
    ]
    all_lines = [
        add_typos(rng.choice(base_lines), rng.randint(0, 5), rng, "abcx")
        for _ in range(500)
    ]
    assert_equals_brute_force(spark, all_lines, rule)


def test_splits_skewed_buckets_without_missing_duplicates(spark, monkeypatch):
    rng = random.Random(0)
    codes = [
        "".join(rng.choices("0123456789", k=rng.randint(7, 8))) for _ in range(1200)
    ]
    all_lines = [
        f"This page was generated automatically for request {code} by the archive."
        for code in codes
    ]
    max_bucket_sizes = []
    original_compare = lines._near_an_earlier_entry

    def spy_compare(entries, rule):
        max_bucket_sizes.append(
            entries.groupBy("bucket").count().agg(F.max("count")).first()[0] or 0
        )
        return original_compare(entries, rule)

    monkeypatch.setattr(lines, "_near_an_earlier_entry", spy_compare)
    assert_equals_brute_force(spark, all_lines, LineRule(bucket_lines=100))
    assert len(max_bucket_sizes) > 1 and max(max_bucket_sizes) <= 100


@pytest.mark.usefixtures("no_broadcast")
def test_handles_edge_case_rows(spark):
    long_line = generate_text(30_000, 0)
    rows = [
        (None, "the very first line"),
        (1, None),
        (2, ""),
        (3, "\n \nthe very first line!\n \ncat\ncot\ncat\n"),
        (4, "a row that comes twice"),
        (4, "a row that comes twice"),
        (5, long_line),
        (6, f"#{long_line}#"),
        (7, f"%%{long_line}%"),
    ]
    result_df = drop_duplicate_lines(
        with_conflicting_columns(create_documents_df(spark, rows))
    ).checkpoint()
    assert result_df.count() == len(rows)
    assert {
        doc_id: (row.text, row.n_lines, row.removed_lines)
        for doc_id, row in collect_by_id(result_df).items()
    } == {
        None: ("the very first line", 1, []),
        1: (None, 0, []),
        2: ("", 1, []),
        3: ("\n \n \ncat\ncot\n", 8, [2, 6]),
        4: ("a row that comes twice", 1, []),
        5: (long_line, 1, []),
        6: ("", 1, [0]),
        7: (f"%%{long_line}%", 1, []),
    }


def test_empty_input_returns_empty_output(spark):
    assert drop_duplicate_lines(create_documents_df(spark, [])).isEmpty()
