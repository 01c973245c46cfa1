"""An exact Jaccard similarity join on word shingles using prefix filtering (PPJoin+, Xiao et al., 2008).

Every set is sorted in the same global order, rarest shingle first. Two sets that meet the threshold must then share a
shingle within short prefixes, so candidates come from a join on prefix shingles, with the length and positional filters
as join conditions. Each remaining pair is fetched once, checked by the suffix filter and verified by exact overlap.

Shingles are compared by 56-bit hashes and texts by 128-bit hashes. Identical texts are shingled only once, and
identical sets are joined through a single representative.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.errors import require_count, require_share
from tillcast.llm.arrays import (
    counts_to_offsets,
    distinct,
    from_list_array,
    owners,
    to_list_array,
)
from tillcast.llm.components import connected_components
from tillcast.llm.documents import select_id_and_text, filter_by_ids
from tillcast.llm.frequencies import Frequencies, map_with_frequencies
from tillcast.llm.words import WHITESPACE_TOKEN_CLASSES, TokenBatch
from tillcast.operators.lookup import Lookup, join_lookups, filter_by_keys
from tillcast.runtime import materialize

_SETS_SCHEMA = (
    "doc_id long, text_high long, text_low long, is_copied boolean, "
    "n_shingles long, set_id binary, n_shared long, shared array<long>, parity array<long>"
)
_TEXT_HASH_COLUMNS = ["text_high", "text_low"]
_PAIR_KEY = ["doc_id", "other_id"]
_PARITY_WORDS = 8
_SUFFIX_DEPTH = 3


@dataclass(frozen=True)
class JaccardRule:
    """Documents match if the Jaccard similarity of their ``shingle_words``-word shingle sets is at least ``threshold``.

    Text is split on ASCII whitespace and only A-Z is lowercased. A text with fewer words forms a single shingle.
    """

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        require_count(self.shingle_words, "shingle length")
        require_share(self.threshold, "similarity threshold")

    @cached_property
    def exact_threshold(self) -> Fraction:
        """The threshold as a fraction, which avoids rounding errors at the boundary."""
        return Fraction(self.threshold).limit_denominator()

    def is_enough(
        self, overlap: Column | int, total_size: Column | int
    ) -> Column | bool:
        """Return whether two sets with this overlap, whose sizes sum to ``total_size``, meet the threshold."""
        numerator, denominator = self.exact_threshold.as_integer_ratio()
        return overlap * denominator >= (total_size - overlap) * numerator


@dataclass(frozen=True)
class JaccardJoin:
    """A Jaccard similarity self-join over a table of documents.

    ``sets`` has one row per input row. Shingles unique to one text sort first and cannot match, so ``shared`` omits
    them. It lists no shingles if the whole prefix is unique or if a smaller id has the same text.

    A null or wordless text has an empty set and never matches, nor does a row with a null id. Rows with the same id are
    one document with the matches of all its texts. Other columns are ignored; empty input gives empty results.
    """

    rule: JaccardRule
    sets: DataFrame
    representatives: DataFrame

    @classmethod
    def of(cls, documents: DataFrame, rule: JaccardRule = JaccardRule()) -> Self:
        """Count shingles across distinct texts and materialize each text's set, sorted rarest first."""
        originals, duplicates = _split_exact_duplicates(select_id_and_text(documents))
        sets = map_with_frequencies(
            originals.select(
                F.struct("doc_id", *_TEXT_HASH_COLUMNS, "is_copied").alias("doc_id"),
                "text",
            ),
            lambda texts: np.concatenate(_build_shingle_sets(texts, rule)),
            lambda ids, texts, frequencies: _build_ordered_sets(
                ids, _build_shingle_sets(texts, rule), frequencies, rule
            ),
            _SETS_SCHEMA,
        )
        sets = materialize(sets)
        duplicated_sets = (
            sets.where("is_copied")
            .select(*_TEXT_HASH_COLUMNS, "n_shingles", "set_id")
            .distinct()
        )
        duplicates = materialize(duplicates.join(duplicated_sets, _TEXT_HASH_COLUMNS))
        sets = sets.unionByName(duplicates, allowMissingColumns=True).drop(
            *_TEXT_HASH_COLUMNS, "is_copied"
        )
        comparable_sets = sets.dropna(subset=["doc_id", "set_id"])
        return cls(
            rule,
            sets,
            materialize(
                comparable_sets.groupBy("set_id").agg(
                    F.min("doc_id").alias("representative_id")
                )
            ),
        )

    def membership(self) -> DataFrame:
        """Map each ``doc_id`` that could match to its ``representative_id``, the smallest id with an identical set."""
        return (
            self.sets.join(self.representatives, "set_id")
            .select("doc_id", "representative_id")
            .dropna()
        )

    def pairs(self) -> DataFrame:
        """Return all matching pairs of representatives: ``doc_id``, the larger ``other_id`` and ``similarity``."""
        postings = materialize(
            self._postings().withColumn("component_id", F.col("entry.doc_id"))
        )
        return self._verified(
            self._screened(self._candidates_between_components(postings))
        )

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the component's smallest id) for each input row.

        To avoid generating all pairs in a large near-duplicate cluster, each document is first compared with one pivot
        per prefix shingle, which connects most of the cluster. The full join then covers only the pairs still in
        different components, so the result is the same as if every matching pair had been found.
        """
        postings = self._postings_with_pivots()
        pivot_pairs = materialize(
            _find_distinct_pairs(
                postings, "entry", "pivot", self._may_link("entry", "pivot")
            )
        )
        labels = connected_components(
            self.membership().union(self._verified(pivot_pairs).select(_PAIR_KEY))
        )

        labelled_postings = materialize(
            _with_components(postings.drop("pivot"), "entry.doc_id", labels)
        )
        remaining_pairs = self._candidates_between_components(labelled_postings).join(
            pivot_pairs, _PAIR_KEY, "left_anti"
        )
        new_edges = self._verified(self._screened(remaining_pairs)).select(_PAIR_KEY)
        if not new_edges.isEmpty():
            labels = connected_components(labels.union(new_edges))
        return _with_components(
            self.sets.select("doc_id", "n_shingles"), "doc_id", labels
        )

    @property
    def _sharing(self) -> DataFrame:
        """The sets with enough shared shingles to potentially match another text."""
        return self.sets.where(F.col("n_shared") > 0)

    def _postings(self) -> DataFrame:
        """Build an inverted index of the shared shingles in each representative's prefix.

        Each ``entry`` holds the document id, the set size and the number of shingles from that ``shingle`` onward.
        """
        numerator, denominator = self.rule.exact_threshold.as_integer_ratio()
        min_overlap = F.expr(
            f"(n_shingles * {numerator} + {denominator - 1}) div {denominator}"
        )
        prefixes = self._sharing.select(
            "doc_id",
            "set_id",
            F.col("n_shingles").alias("size"),
            "n_shared",
            F.slice("shared", 1, F.size("shared") - min_overlap + 1).alias("prefix"),
        )
        representatives = self.representatives.withColumnRenamed(
            "representative_id", "doc_id"
        )
        postings = prefixes.join(representatives, representatives.columns).select(
            "*", F.posexplode("prefix").alias("at", "shingle")
        )
        entry = F.struct(
            "doc_id", "size", (F.col("n_shared") - F.col("at")).alias("remaining")
        )
        return postings.select("shingle", entry.alias("entry"))

    def _postings_with_pivots(self) -> DataFrame:
        """Return the postings of shingles found in multiple prefixes, with a ``pivot`` for each shingle.

        The pivot is the entry whose set has the smallest fraction of rarer shingles.
        """
        postings = materialize(self._postings())
        sort_key = F.struct(-F.col("entry.remaining") / F.col("entry.size"), "entry")
        pivots = postings.groupBy("shingle").agg(
            F.min(sort_key)["entry"].alias("pivot"), F.count("*").alias("entries")
        )
        return materialize(
            postings.join(
                materialize(pivots.where(F.col("entries") > 1).drop("entries")),
                "shingle",
            )
        )

    def _may_link(self, left_col: str, right_col: str) -> Column:
        """Build the length and positional filters. They never reject a true match at its first shared shingle."""
        sizes = F.col(f"{left_col}.size"), F.col(f"{right_col}.size")
        passes_length_filter = self.rule.is_enough(F.least(*sizes), sum(sizes))
        return passes_length_filter & self.rule.is_enough(
            F.least(f"{left_col}.remaining", f"{right_col}.remaining"), sum(sizes)
        )

    def _candidates_between_components(self, postings: DataFrame) -> DataFrame:
        """Return all pairs from different components that pass the filters on at least one prefix shingle.

        The larger set probes and the smaller is indexed, which allows a shorter index prefix. Probes are first joined
        to the best-case entry for each component and size, so they never scan the members of their own component.
        """
        group_keys = ["shingle", "indexed_component", "size"]
        indexed = postings.where(
            self.rule.is_enough(F.col("entry.remaining"), 2 * F.col("entry.size"))
        ).select(
            "shingle",
            F.col("component_id").alias("indexed_component"),
            "entry.size",
            F.col("entry").alias("indexed"),
        )
        best_entry = F.struct("size", F.max("indexed.remaining").alias("remaining"))
        best_per_group = materialize(
            indexed.groupBy(group_keys).agg(best_entry.alias("best"))
        )
        should_probe = (F.col("component_id") != F.col("indexed_component")) & (
            F.col("size") <= F.col("entry.size")
        )
        probes = postings.join(best_per_group, "shingle").where(
            should_probe & self._may_link("entry", "best")
        )
        return _find_distinct_pairs(
            probes.join(indexed, group_keys),
            "entry",
            "indexed",
            self._may_link("entry", "indexed"),
        )

    def _screened(self, pairs: DataFrame) -> DataFrame:
        """Materialize the candidate pairs that pass the parity bitmap filter.

        Each differing bit implies a shingle found in only one of the sets, so there are no false negatives. The filter
        prunes the many near misses around a large near-duplicate cluster before their sets are fetched.
        """
        sketches = self._sharing.select(
            "doc_id", F.struct("n_shingles", "n_shared", "parity").alias("one")
        )
        joined = pairs.join(sketches, "doc_id").join(
            sketches.toDF("other_id", "other"), "other_id"
        )
        left, right = F.col("one"), F.col("other")
        hamming_distance = sum(
            F.bit_count(left.parity[word].bitwiseXOR(right.parity[word]))
            for word in range(_PARITY_WORDS)
        )
        max_overlap = F.shiftright(left.n_shared + right.n_shared - hamming_distance, 1)
        candidates = joined.where(
            self.rule.is_enough(max_overlap, left.n_shingles + right.n_shingles)
        )
        return materialize(candidates.select(*_PAIR_KEY, "shingle").distinct())

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Verify materialized pairs and return the matches with their similarity. Only referenced sets are fetched."""
        rule = self.rule

        def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                similarities = _compute_similarities(batch, rule)
                yield batch.select(_PAIR_KEY).append_column(
                    "similarity", pa.array(similarities)
                ).filter(similarities > 0)

        candidate_ids = pairs.select(
            F.explode(F.array(*_PAIR_KEY)).alias("doc_id")
        ).distinct()
        sets = filter_by_keys(
            self._sharing.select("doc_id", "n_shingles", "shared"), candidate_ids
        )
        joined = pairs.join(sets, "doc_id").join(
            sets.toDF("other_id", "other_size", "other_shared"), "other_id"
        )
        return materialize(
            joined.mapInArrow(verify, "doc_id long, other_id long, similarity double")
        )


def drop_near_duplicates(
    documents: DataFrame, rule: JaccardRule = JaccardRule()
) -> DataFrame:
    """Keep the full row with the smallest id in each component, and deduplicate rows with the same id and text."""
    components = JaccardJoin.of(documents, rule).components()
    deduplicated = filter_by_ids(
        documents,
        components.where(F.col("doc_id") != F.col("component_id")),
        present=False,
    )
    ids_are_unique = (
        components.groupBy("doc_id").count().where(F.col("count") > 1).isEmpty()
    )
    return (
        deduplicated
        if ids_are_unique
        else deduplicated.dropDuplicates(["doc_id", "text"])
    )


def hamming_lower_bound(
    left: np.ndarray, right: np.ndarray, depth: int = _SUFFIX_DEPTH
) -> int:
    """Return the suffix filter's lower bound on the size of the symmetric difference of two ascending arrays.

    Both arrays are recursively partitioned at the middle value of ``right``. Each pair of corresponding partitions
    differs by at least the difference of their lengths.
    """
    if not (depth and len(left) and len(right)):
        return abs(len(left) - len(right))
    middle = len(right) // 2
    split = int(left.searchsorted(right[middle]))
    found = int(split < len(left) and left[split] == right[middle])
    low_distance = hamming_lower_bound(left[:split], right[:middle], depth - 1)
    return (
        low_distance
        + 1
        - found
        + hamming_lower_bound(left[split + found :], right[middle + 1 :], depth - 1)
    )


def _split_exact_duplicates(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split documents into originals and exact duplicates, which have the same text as a smaller id.

    Originals get an ``is_copied`` flag, and duplicates are returned without their text.
    """
    hashed = documents.withColumns(
        {name: F.xxhash64(F.lit(name), "text") for name in _TEXT_HASH_COLUMNS}
    )
    doc_hashes = materialize(hashed.dropna(subset="doc_id").drop("text"))
    id_ranges = doc_hashes.groupBy(_TEXT_HASH_COLUMNS).agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
    )
    duplicate_lookup = Lookup.measure(
        id_ranges.where(F.col("first_id") < F.col("last_id")).drop("last_id"),
        _TEXT_HASH_COLUMNS,
    )
    is_duplicate = F.coalesce(F.col("doc_id") > F.col("first_id"), F.lit(False))
    originals = (
        join_lookups(hashed, duplicate_lookup)
        .where(~is_duplicate)
        .withColumn("is_copied", F.isnotnull("first_id"))
    )
    return originals, join_lookups(doc_hashes, duplicate_lookup).where(
        is_duplicate
    ).drop("first_id")


def _build_shingle_sets(texts: list[bytes], rule: JaccardRule) -> list[np.ndarray]:
    shingles, offsets = TokenBatch.of(texts, WHITESPACE_TOKEN_CLASSES).ngrams(
        rule.shingle_words
    )
    return [
        distinct(doc_shingles) for doc_shingles in np.split(shingles, offsets[1:-1])
    ]


def _build_ordered_sets(
    ids: pa.ChunkedArray,
    sets: list[np.ndarray],
    frequencies: Frequencies,
    rule: JaccardRule,
) -> pa.Table:
    """Build rows of ``JaccardJoin.sets``. A shingle's rank packs its log document frequency above 56 hash bits."""
    sizes = [len(shingle_set) for shingle_set in sets]
    shingles = np.concatenate(sets)
    threshold = rule.exact_threshold
    counts = frequencies.of(shingles)
    repeated_indices = np.flatnonzero(counts > 1)
    log_counts = (4 * np.log2(counts[repeated_indices])).astype(np.int64)
    ranks = log_counts << 56 | (shingles[repeated_indices] >> np.uint64(8)).view(
        np.int64
    )
    shared = [
        (
            np.sort(doc_ranks)
            if len(doc_ranks) >= math.ceil(threshold * size)
            else doc_ranks[:0]
        )
        for doc_ranks, size in zip(
            np.split(
                ranks, np.searchsorted(repeated_indices, counts_to_offsets(sizes)[1:-1])
            ),
            sizes,
            strict=True,
        )
    ]
    columns = {
        field.name: column
        for field, column in zip(ids.type, ids.flatten(), strict=True)
    }
    set_ids = [
        (
            xxhash.xxh3_128_digest(shingle_set)
            if len(shingle_set if has_duplicates else doc_ranks)
            else None
        )
        for shingle_set, doc_ranks, has_duplicates in zip(
            sets, shared, columns["is_copied"].to_pylist(), strict=True
        )
    ]
    ranks, offsets = np.concatenate(shared), counts_to_offsets(
        [len(doc_ranks) for doc_ranks in shared]
    )
    columns |= {
        "n_shingles": sizes,
        "set_id": pa.array(set_ids, pa.binary()),
        "n_shared": np.diff(offsets),
    }
    return pa.table(
        columns
        | {
            "shared": to_list_array(ranks, offsets),
            "parity": _compute_parity_bitmaps(ranks, offsets),
        }
    )


def _compute_parity_bitmaps(ranks: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Return a fixed-width bitmap for each set, in which every shingle toggles one bit."""
    bitmap_words = np.zeros((len(offsets) - 1) * _PARITY_WORDS, np.int64)
    np.bitwise_xor.at(
        bitmap_words,
        owners(offsets) * _PARITY_WORDS + (ranks >> 6) % _PARITY_WORDS,
        1 << (ranks & 63),
    )
    return to_list_array(bitmap_words, np.arange(len(offsets)) * _PARITY_WORDS)


def _compute_similarities(batch: pa.RecordBatch, rule: JaccardRule) -> np.ndarray:
    """Return each pair's Jaccard similarity, or 0 if it is below the threshold."""
    list_columns = (from_list_array(batch[name]) for name in ("shared", "other_shared"))
    left_sets, right_sets = (
        np.split(values, offsets[1:-1]) for values, offsets in list_columns
    )
    total_sizes = (
        batch["n_shingles"].to_numpy() + batch["other_size"].to_numpy()
    ).tolist()
    similarities = np.zeros(len(batch))
    for row, (shingle, total_size) in enumerate(
        zip(batch["shingle"].to_numpy(), total_sizes, strict=True)
    ):
        left, right = left_sets[row], right_sets[row]
        left_split = left.searchsorted(shingle, "right")
        right_split = right.searchsorted(shingle, "right")
        left_suffix = left[left_split:]
        right_suffix = right[right_split:]
        max_suffix_overlap = (
            len(left_suffix)
            + len(right_suffix)
            - hamming_lower_bound(left_suffix, right_suffix)
        ) // 2
        if rule.is_enough(
            min(left_split, right_split) + max_suffix_overlap, total_size
        ):
            overlap = len(np.intersect1d(left, right, assume_unique=True))
            if rule.is_enough(overlap, total_size):
                similarities[row] = overlap / (total_size - overlap)
    return similarities


def _find_distinct_pairs(
    matches: DataFrame, left_col: str, right_col: str, condition: Column
) -> DataFrame:
    """Return distinct pairs of different documents, each with the first shingle at which ``condition`` holds."""
    ids = F.col(f"{left_col}.doc_id"), F.col(f"{right_col}.doc_id")
    pair_key = F.least(*ids).alias("doc_id"), F.greatest(*ids).alias("other_id")
    return (
        matches.where((ids[0] != ids[1]) & condition)
        .groupBy(*pair_key)
        .agg(F.min("shingle").alias("shingle"))
    )


def _with_components(df: DataFrame, id_col: str, labels: DataFrame) -> DataFrame:
    labelled = df.join(labels, F.col(id_col) == F.col("node"), "left")
    return labelled.withColumn("component_id", F.coalesce("component_id", id_col)).drop(
        "node"
    )
