"""Helpers for building small test corpora. All text is synthetic, generated from random syllables."""

import random
import re

from tillcast.runtime import create_local_dataframe

_SYLLABLES = [
    consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiouéß"
]
_UPPER_TO_LOWER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    row size block bucket shard slot score matches node component_id line place offset shards first count
    _found _key_0 text_id spans n_shingles number rule
""".split()


def generate_words(count, seed):
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 6))) for _ in range(count)]


def generate_text(count, seed):
    return " ".join(generate_words(count, seed))


def replace_random_words(text, n_replacements, seed):
    words, rng = text.split(" "), random.Random(seed)
    for position in rng.sample(range(len(words)), n_replacements):
        words[position] = f"x{rng.randrange(10**9)}"
    return " ".join(words)


def create_documents_df(spark, rows):
    """Create a multi-partition DataFrame from ``(doc_id, text)`` pairs, or from texts with IDs assigned from 0."""
    pairs = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    return create_local_dataframe(spark, pairs, "doc_id long, text string").repartition(
        3
    )


def with_conflicting_columns(df):
    return df.selectExpr("*", *[f"'own' AS `{name}`" for name in CONFLICTING_COLUMNS])


def collect_by_id(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}


def words_of(text, pattern=r"[^\x20\x09-\x0D]+"):
    return re.findall(pattern, (text or "").translate(_UPPER_TO_LOWER))


def build_shingles(words, size):
    return [
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    ]


def brute_force_components(nodes, edges):
    """Map each node to the smallest node in its connected component, merging components one edge at a time."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
