"""Substring deduplication: remove passages that are near-duplicates of a passage in an earlier document.

Tokens are word shingles. Compact windows give the min-hashes of every passage under several hash functions, and each
window is joined with all earlier windows that share its signature. A match is an interval of passage start positions on
one alignment of two documents. Where intervals from enough hash functions overlap, the aligned passages are verified by
exact Jaccard similarity. Signatures with more than two windows are hot keys, whose windows are verified during the join
(see ``crowds``), so fragments and less similar variants cannot mask a source, and only required sources become matches.

Exact duplicates use a fast path. The windows of the first hash function are trimmed to *stretches*: runs of consecutive
passages that occur more than once. Identical stretches are deduplicated, and distinct stretches with the same signature
are joined passage by passage, so every exact duplicate is matched with its first occurrence. Nothing is removed without
verification, but as with any min-hash search, a near-duplicate is missed if too few of its min-hashes match the source's.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillcast.errors import require_count, require_share
from tillcast.llm.arrays import (
    is_run_start,
    find_sorted_indices,
    concat_ranges,
    to_list_array,
    find_true_runs,
)
from tillcast.llm.compact_windows import (
    Passages,
    Windows,
    build_compact_windows,
    fingerprint_passages,
)
from tillcast.llm.crowds import (
    MEMBER_TYPE,
    POSITION_COLUMNS,
    jaccard_similarity,
    pack_window_runs,
    pair_hot_key_windows,
    representatives,
    hash_spans,
)
from tillcast.llm.documents import select_id_and_text
from tillcast.llm.frequencies import Frequencies, map_with_frequencies
from tillcast.llm.words import WHITESPACE_TOKEN_CLASSES, TokenBatch
from tillcast.runtime import materialize

_WINDOWS_SCHEMA = pa.schema(
    {
        "signature": pa.int64(),
        "doc_id": pa.int64(),
        **dict.fromkeys(POSITION_COLUMNS, pa.int32()),
        "min_hash": pa.int64(),
        "passages": pa.list_(pa.int64()),
        "members": pa.list_(MEMBER_TYPE),
        "tokens": pa.binary(),
    }
)
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.binary(),
        "n_removed_words": pa.int64(),
        "removed_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "source_ids": pa.list_(pa.int64()),
    }
)
_PASSAGE_BATCH_SIZE = 2**13
_DOCUMENT_BATCH_SIZE = 256


@dataclass(frozen=True)
class PassageRule:
    """Two passages of ``passage_words`` words are duplicates if their Jaccard similarity is at least ``threshold``.

    Words are split on ASCII whitespace, with A to Z lowercased. Passages are verified around any position where
    ``votes`` of their ``hashes`` min-hashes match.
    """

    passage_words: int = 50
    shingle_words: int = 5
    threshold: float = 0.8
    hashes: int = 8
    votes: int = 3

    def __post_init__(self) -> None:
        require_count(self.shingle_words, "shingle length")
        require_count(
            self.passage_words, "passage length", minimum=self.shingle_words + 1
        )
        require_share(self.threshold, "similarity threshold")
        require_count(self.votes, "number of votes")
        require_count(self.hashes, "number of hash functions", minimum=self.votes)

    @property
    def length(self) -> int:
        """The number of shingles in a passage."""
        return self.passage_words - self.shingle_words + 1


def remove_duplicate_passages(
    documents: DataFrame, rule: PassageRule = PassageRule()
) -> DataFrame:
    """Remove passages duplicated from a document with a smaller id, keeping the first occurrence.

    Returns one row per input row: ``doc_id``, the remaining ``text``, ``n_removed_words``, ``removed_spans`` as
    half-open character ranges in the original text, and the ``source_ids`` of the matched documents. A removed span runs
    from the first to the last shared shingle of overlapping duplicate passages, and is never shorter than one passage.

    Null, empty and short texts are unchanged, as are rows with a null id. Rows with the same id are not compared
    with each other. Other columns are ignored, and empty input produces empty output.
    """
    documents = select_id_and_text(documents)
    windows_df = map_with_frequencies(
        documents.dropna(),
        lambda texts: _extract_frequency_keys(texts, rule),
        lambda doc_ids, texts, frequencies: _find_duplicate_windows(
            doc_ids, texts, frequencies, rule
        ),
        from_arrow_schema(_WINDOWS_SCHEMA),
    )
    runs_df = materialize(
        _merge_and_filter_runs(_find_matches(materialize(windows_df), rule), rule.votes)
    )
    encoded_df = documents.withColumn("text", F.col("text").cast("binary"))

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _DOCUMENT_BATCH_SIZE):
                rows = batch.slice(start, _DOCUMENT_BATCH_SIZE).to_pylist()
                yield pa.RecordBatch.from_pylist(
                    [_deduplicate_document(rule=rule, **row) for row in rows],
                    _RESULT_SCHEMA,
                )

    joined_df = encoded_df.join(
        materialize(_build_candidates(runs_df, encoded_df)), "doc_id", "left"
    )
    return joined_df.mapInArrow(
        deduplicate_batches, from_arrow_schema(_RESULT_SCHEMA)
    ).withColumn("text", F.col("text").cast("string"))


def _extract_frequency_keys(texts: list[bytes], rule: PassageRule) -> np.ndarray:
    """Return all window signatures and passage fingerprints."""
    tokens, offsets = TokenBatch.of(texts, WHITESPACE_TOKEN_CLASSES).ngrams(
        rule.shingle_words
    )
    windows = build_compact_windows(tokens, offsets, rule.length, rule.hashes)
    return np.concatenate(
        [
            windows.signature,
            fingerprint_passages(tokens, offsets, rule.length).fingerprint,
        ]
    )


def _find_duplicate_windows(
    doc_ids: pa.ChunkedArray,
    texts: list[bytes],
    frequencies: Frequencies,
    rule: PassageRule,
) -> pa.Table:
    """Return the candidate windows and stretches to join. Only stretches have ``min_hash`` and ``passages``.

    Both include their word positions and byte range within the text. A stretch is padded by half a passage on each
    side, so that passages around a changed word are verified along with the adjacent exact duplicates. Hot-key
    windows are packed into rows of ``members`` and ``tokens`` with a null ``signature``.
    """
    words = TokenBatch.of(texts, WHITESPACE_TOKEN_CLASSES)
    tokens, offsets = words.ngrams(rule.shingle_words)

    def build_window_table(
        signature: np.ndarray,
        centre: np.ndarray,
        first: np.ndarray,
        last: np.ndarray,
        **extra_columns: Any
    ) -> pa.Table:
        text_idx = np.searchsorted(offsets, centre, side="right") - 1
        first = np.maximum(first - offsets[text_idx], 0)
        last = np.minimum(last, offsets[text_idx + 1] - rule.length) - offsets[text_idx]
        from_byte = (
            words.starts[words.bounds[text_idx] + first] - words.text_starts[text_idx]
        )
        to_byte = (
            words.ends[words.bounds[text_idx] + last + rule.passage_words - 1]
            - words.text_starts[text_idx]
        )
        positions = dict(
            zip(
                POSITION_COLUMNS,
                (centre - offsets[text_idx], first, last, from_byte, to_byte),
                strict=True,
            )
        )
        return pa.table(
            {
                "signature": signature.view(np.int64),
                "doc_id": doc_ids.take(text_idx),
                **positions,
                **extra_columns,
            }
        )

    windows = build_compact_windows(tokens, offsets, rule.length, rule.hashes)
    passages = fingerprint_passages(tokens, offsets, rule.length)
    passage_counts = np.zeros(len(tokens), np.int32)
    passage_counts[passages.start] = frequencies.of(passages.fingerprint)
    starts, fingerprints = _find_duplicate_passages(passages, passage_counts)
    # In repetitive text one window can contain many copies of a passage, so the count says nothing about other windows.
    first_occurrence_counts = np.zeros_like(passage_counts)
    first_occurrence_counts[starts] = passage_counts[starts]
    candidates = _filter_candidate_windows(
        windows, frequencies.of(windows.signature), first_occurrence_counts, rule.votes
    )
    is_hot_key = frequencies.of(candidates.signature) > 2
    paired_windows = candidates.where(~is_hot_key)
    paired_table = build_window_table(
        paired_windows.signature,
        paired_windows.centres(tokens, rule.length),
        paired_windows.first,
        paired_windows.last,
    )

    token_doc_ids = np.repeat(doc_ids.to_numpy(), np.diff(offsets))
    hot_windows, centres, content_hashes = representatives(
        candidates.where(is_hot_key), tokens, token_doc_ids, rule.length
    )
    member_columns = {
        "content": content_hashes.view(np.int64),
        "occurrences": frequencies.of(hot_windows.signature),
    }
    members = build_window_table(
        hot_windows.signature,
        centres,
        hot_windows.first,
        hot_windows.last,
        **member_columns
    )
    hot_key_table = pack_window_runs(
        members, hot_windows.first, hot_windows.last + rule.length, tokens
    )

    stretch_offsets, min_hashes = _stretches(starts, windows)
    first = starts[stretch_offsets[:-1]]
    last = starts[stretch_offsets[1:] - 1]
    padding = (rule.passage_words + 1) // 2
    stretch_table = build_window_table(
        np.add.reduceat(fingerprints, stretch_offsets[:-1]),
        first,
        first - padding,
        last + padding,
        min_hash=min_hashes.view(np.int64),
        passages=to_list_array(fingerprints.view(np.int64), stretch_offsets),
    )
    return pa.concat_tables(
        [paired_table, stretch_table, hot_key_table], promote_options="default"
    ).cast(_WINDOWS_SCHEMA)


def _filter_candidate_windows(
    windows: Windows,
    signature_counts: np.ndarray,
    passage_counts: np.ndarray,
    min_votes: int,
) -> Windows:
    """Keep the windows that could yield a near-duplicate, based on signature and passage frequencies.

    A signature that is no more frequent than each passage in its window yields only exact duplicates, which the
    stretches already cover. A passage also cannot get more votes than it has repeated signatures.
    """
    repeated = windows.where(signature_counts > 1)
    signature_counts = signature_counts[signature_counts > 1]
    start_counts, end_counts = (
        np.bincount(positions, minlength=len(passage_counts))
        for positions in (repeated.first, repeated.last + 1)
    )
    max_votes = repeated.reduced(np.maximum, np.cumsum(start_counts - end_counts))
    return repeated.where(
        (signature_counts > repeated.reduced(np.minimum, passage_counts))
        & (max_votes >= min_votes)
    )


def _find_duplicate_passages(
    passages: Passages, passage_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start positions and fingerprints of duplicate passages, keeping the first occurrence per text."""
    duplicate_idx = np.flatnonzero(passage_counts[passages.start] > 1)
    dedup_keys = passages.fingerprint[duplicate_idx] + passages.text[
        duplicate_idx
    ].view(np.uint64)
    first_idx = duplicate_idx[np.sort(np.unique(dedup_keys, return_index=True)[1])]
    return passages.start[first_idx], passages.fingerprint[first_idx]


def _stretches(starts: np.ndarray, windows: Windows) -> tuple[np.ndarray, np.ndarray]:
    """Group consecutive starts within each window of the first hash function. Return run offsets and signatures."""
    window_idx = np.searchsorted(np.maximum.accumulate(windows.last), starts)
    run_starts = np.flatnonzero(
        is_run_start(window_idx) | is_run_start(starts - np.arange(len(starts)))
    )
    return np.append(run_starts, len(starts)), windows.signature[window_idx[run_starts]]


def _find_source_windows(windows_df: DataFrame) -> DataFrame:
    """Return the source positions to match for each ``signature`` that occurs in a later document.

    Except for stretches, a signature has at most two windows here, so the first is the only possible source.
    """
    is_earlier = F.col("source.doc_id") < F.col("latest")
    is_stretch = F.col("min_hash").isNotNull()
    earliest = F.min(F.struct("doc_id", *POSITION_COLUMNS, "passages"))
    earliest_df = windows_df.groupBy("signature", "min_hash").agg(
        earliest.dropFields("passages").alias("source"),
        earliest["passages"].alias("passages"),
        F.max("doc_id").alias("latest"),
    )
    earliest_df = materialize(earliest_df.where(is_earlier | is_stretch))
    stretch_sources_df = (
        _find_first_occurrences(earliest_df.where(is_stretch))
        .where(is_earlier)
        .select("signature", "source")
    )
    return (
        earliest_df.where(~is_stretch)
        .select("signature", "source")
        .union(materialize(stretch_sources_df.distinct()))
    )


def _find_first_occurrences(stretches_df: DataFrame) -> DataFrame:
    """For each distinct stretch, return the earliest ``source`` of each of its passages.

    Identical passages have the same min-hash, so a stretch with a unique min-hash need not be fully exploded.
    """
    collisions_df = stretches_df.groupBy("min_hash").agg(
        (F.count("*") > 1).alias("has_rivals")
    )
    passages_to_compare = F.when(F.col("has_rivals"), F.col("passages")).otherwise(
        F.slice("passages", 1, 1)
    )
    passages_df = stretches_df.join(collisions_df.hint("merge"), "min_hash").select(
        "signature",
        "source",
        "latest",
        F.posexplode(passages_to_compare).alias("at", "passage"),
    )

    def shift_source_centre(word_offset: Column) -> Column:
        return F.col("source").withField("centre", F.col("source.centre") + word_offset)

    earliest_df = passages_df.groupBy("passage").agg(
        F.min(shift_source_centre(F.col("at"))).alias("source")
    )
    return (
        passages_df.drop("source")
        .join(earliest_df.hint("merge"), "passage")
        .withColumn("source", shift_source_centre(-F.col("at")))
    )


def _find_matches(df: DataFrame, rule: PassageRule) -> DataFrame:
    """Find intervals of passage starts, ``first`` to ``last``, that share a min-hash with a source at offset ``shift``.

    The shift is in words. A window match gets one vote. A stretch or verified hot-key match gets all required ``votes``.
    """
    shift = F.col("source.centre") - F.col("centre")
    windows_df = df.where(F.col("signature").isNotNull()).drop("members", "tokens")
    verified_df = materialize(
        pair_hot_key_windows(
            df.where(F.col("signature").isNull()), rule.length, rule.threshold
        )
    )
    verified_df = verified_df.withColumn("votes", F.lit(rule.votes))
    votes_df = windows_df.withColumn(
        "votes", F.when(F.col("min_hash").isNull(), 1).otherwise(rule.votes)
    )
    pairs_df = (
        votes_df.join(_find_source_windows(windows_df), "signature")
        .select(verified_df.columns)
        .union(verified_df)
    )
    matches_df = pairs_df.select(
        "doc_id",
        "votes",
        F.col("source.doc_id").alias("source_id"),
        shift.alias("shift"),
        F.greatest("first", F.col("source.first") - shift).alias("first"),
        F.least("last", F.col("source.last") - shift).alias("last"),
        (F.col("source.first") - shift).alias("excerpt_start"),
        "source.from_byte",
        "source.to_byte",
    )
    return matches_df.where(
        (F.col("source_id") < F.col("doc_id")) & (F.col("first") <= F.col("last"))
    )


def _merge_and_filter_runs(matches_df: DataFrame, min_votes: int) -> DataFrame:
    """Merge each alignment's intervals into runs of passage starts, keeping runs that reach ``min_votes`` anywhere.

    Intervals from the same hash function are disjoint, so the sweep-line depth is the number of matching min-hashes.
    """
    alignment_keys = ("doc_id", "source_id", "shift")
    start_event = F.struct(F.col("first").alias("at"), F.col("votes").alias("step"))
    end_event = F.struct(
        (F.col("last") + 1).alias("at"), (-F.col("votes")).alias("step")
    )
    sweep_window = Window.partitionBy(*alignment_keys).orderBy("at")
    events_df = matches_df.select("*", F.inline(F.array(start_event, end_event))).drop(
        "first", "last", "votes"
    )
    events_df = events_df.withColumn("depth", F.sum("step").over(sweep_window))
    run_id = F.count_if(F.col("depth") == 0).over(
        sweep_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    runs = events_df.withColumn("run", run_id).groupBy(*alignment_keys, "run")
    runs = runs.agg(
        F.max("depth").alias("depth"),
        F.min("at").alias("start"),
        F.max("at").alias("end"),
        F.min("excerpt_start").alias("excerpt_start"),
        F.min("from_byte").alias("from_byte"),
        F.max("to_byte").alias("to_byte"),
    )
    return runs.where(F.col("depth") >= min_votes).drop("shift", "run", "depth")


def _build_candidates(runs_df: DataFrame, encoded_df: DataFrame) -> DataFrame:
    """Collect each document's runs with their source excerpts. The list size is bounded by the document's length."""
    excerpt = F.substr(
        F.col("text"), F.col("from_byte") + 1, F.col("to_byte") - F.col("from_byte")
    )
    candidate = F.struct(
        "source_id", "start", "end", "excerpt_start", excerpt.alias("excerpt")
    )
    candidates_df = runs_df.join(
        encoded_df.withColumnRenamed("doc_id", "source_id"), "source_id"
    )
    candidates_df = candidates_df.select(
        "doc_id", candidate.alias("candidate")
    ).repartition("doc_id")
    return candidates_df.groupBy("doc_id").agg(
        F.collect_list("candidate").alias("candidates")
    )


def _deduplicate_document(
    doc_id: int | None,
    text: bytes | None,
    candidates: list[dict[str, Any]] | None,
    rule: PassageRule,
) -> dict[str, Any]:
    if not (text and candidates):
        return {
            "doc_id": doc_id,
            "text": text,
            "n_removed_words": 0,
            "removed_spans": [],
            "source_ids": [],
        }
    words = TokenBatch.of(
        [text, *(candidate["excerpt"] for candidate in candidates)],
        WHITESPACE_TOKEN_CLASSES,
    )
    removal_mask, source_ids = _find_duplicate_words(words, candidates, rule)
    starts, ends = find_true_runs(removal_mask).T
    removed_spans = np.column_stack([words.starts[starts], words.ends[ends - 1]])
    retained_spans = np.concatenate(
        [[0], removed_spans.ravel() - words.text_starts[0], [len(text)]]
    ).reshape(-1, 2)
    return {
        "doc_id": doc_id,
        "text": b"".join(text[start:end] for start, end in retained_spans),
        "n_removed_words": int(removal_mask.sum()),
        "removed_spans": [
            tuple(span) for span in words.character_offsets(0, removed_spans).tolist()
        ],
        "source_ids": source_ids,
    }


def _find_duplicate_words(
    words: TokenBatch, candidates: list[dict[str, Any]], rule: PassageRule
) -> tuple[np.ndarray, list[int]]:
    """Return the first text's word removal mask and matched source ids. The other texts are candidate excerpts."""
    tokens, offsets = words.ngrams(rule.shingle_words)
    doc_tokens, *excerpts = np.split(tokens, offsets[1:-1])
    is_covered = np.zeros(len(doc_tokens), bool)
    is_shared = np.zeros(len(doc_tokens), bool)
    source_matches = []
    is_verified = np.zeros(max(len(doc_tokens) - rule.length + 1, 0), bool)
    for candidate, excerpt in zip(candidates, excerpts, strict=True):
        start = candidate["start"]
        source_tokens = excerpt[start - candidate["excerpt_start"] :]
        is_similar = _compute_similarity_mask(
            doc_tokens[start : candidate["end"] + rule.length - 1], source_tokens, rule
        )
        is_verified[start : start + len(is_similar)] |= is_similar
        for first, end in start + find_true_runs(is_similar) + [0, rule.length - 1]:
            shared_positions = first + np.flatnonzero(
                find_sorted_indices(np.sort(excerpt), doc_tokens[first:end]) >= 0
            )
            is_covered[first:end] = is_shared[shared_positions] = True
            source_matches.append((candidate["source_id"], shared_positions))

    # In repetitive text, a passage can occur at more positions than a single alignment covers.
    text_idx, _, fingerprints = fingerprint_passages(tokens, offsets, rule.length)
    is_exact_match = (
        find_sorted_indices(
            np.sort(fingerprints[text_idx > 0]), fingerprints[text_idx == 0]
        )
        >= 0
    )
    for first, end in find_true_runs(is_exact_match) + [0, rule.length - 1]:
        is_covered[first:end] = is_shared[first:end] = True
    copy_positions, original_positions = _align_identical_passages(
        doc_tokens,
        is_verified & ~is_exact_match,
        ~is_verified & ~is_exact_match,
        rule.length,
    )
    is_covered[copy_positions] = is_shared[
        copy_positions[is_shared[original_positions]]
    ] = True

    removal_mask = np.zeros(words.counts[0], bool)
    for start, end in find_true_runs(is_covered):
        first, last = start + np.flatnonzero(is_shared[start:end])[[0, -1]]
        if last - first + 1 >= rule.length:
            removal_mask[first : last + rule.shingle_words] = True
    return removal_mask, sorted(
        {
            source_id
            for source_id, positions in source_matches
            if removal_mask[positions].any()
        }
    )


def _align_identical_passages(
    tokens: np.ndarray, matched: np.ndarray, unmatched: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return aligned token positions of ``unmatched`` passages and identical ``matched`` passages in the same text."""
    matched = np.flatnonzero(matched)
    unmatched = np.flatnonzero(unmatched)
    if not (len(matched) and len(unmatched)):
        return matched[:0], matched[:0]
    starts = np.append(matched, unmatched)
    matched_hashes, unmatched_hashes = np.split(
        hash_spans(tokens, starts, starts + length), [len(matched)]
    )
    order = np.argsort(matched_hashes)
    match_idx = find_sorted_indices(matched_hashes[order], unmatched_hashes)
    sizes = np.full((match_idx >= 0).sum(), length)
    return concat_ranges(unmatched[match_idx >= 0], sizes), concat_ranges(
        matched[order[match_idx[match_idx >= 0]]], sizes
    )


def _compute_similarity_mask(
    doc_tokens: np.ndarray, source_tokens: np.ndarray, rule: PassageRule
) -> np.ndarray:
    """Return a mask of the passage starts at which two aligned token sequences meet the similarity threshold."""
    size = min(len(doc_tokens), len(source_tokens))
    if size < rule.length:
        return np.zeros(0, bool)
    mismatches = np.cumsum(np.append(False, doc_tokens[:size] != source_tokens[:size]))
    is_similar = mismatches[rule.length :] == mismatches[: -rule.length]
    inexact_starts = np.flatnonzero(~is_similar)
    for offset in range(0, len(inexact_starts), _PASSAGE_BATCH_SIZE):
        starts = inexact_starts[offset : offset + _PASSAGE_BATCH_SIZE]
        doc_passages, source_passages = (
            sliding_window_view(tokens, rule.length)[starts]
            for tokens in (doc_tokens, source_tokens)
        )
        is_similar[starts] = (
            jaccard_similarity(doc_passages, source_passages) >= rule.threshold
        )
    return is_similar
