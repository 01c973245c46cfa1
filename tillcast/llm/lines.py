"""Line deduplication by a segment-partition edit join (Pass-Join of Li et al., 2011), in built-in expressions only.

A line is indexed by ``max_edits + 1`` segments, so a line within that many edits contains one of them unchanged. Each
line probes the indexes of its own and slightly shorter lengths with the few substrings where such a segment can lie.
Lines that meet in a bucket are verified by banded bit-parallel edit distance.

Only hashes are shuffled until a line is known to share a bucket. Exact copies take part once, and a crowded bucket,
such as that of a template's fixed part, is split by applying the same scheme to what is left of its lines.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.errors import InputError, require_count
from tillcast.llm.documents import select_id_and_text
from tillcast.llm.edit_distance import (
    MAX_EDITS,
    common_affix_lengths,
    edit_distance,
    strip_affixes,
)
from tillcast.llm.expressions import bind, fingerprint
from tillcast.runtime import materialize

# The hash of the text tells apart, and orders, rows whose id is null or repeated.
_DOCUMENT_KEY = ("doc_id", "text_hash")
_POSITION_COLUMNS = (*_DOCUMENT_KEY, "line_no")
_LINE_HASH_COLUMNS = ["high", "low"]


class Probe(NamedTuple):
    """Look for a ``segment`` of a line that is ``gap`` characters shorter, ``shift`` characters after its own start."""

    gap: int
    segment: int
    shift: int


@dataclass(frozen=True)
class LineRule:
    """Lines repeat each other if they are within ``max_edits`` insertions, deletions or changes of a character.

    So few edits turn any short word into another, so a line under ``min_chars`` repeats only its exact copies. Buckets
    of more than ``bucket_lines`` are split further, which changes the cost but not the result.
    """

    max_edits: int = 2
    min_chars: int = 8
    bucket_lines: int = 1000

    def __post_init__(self) -> None:
        require_count(self.max_edits, "number of edits", minimum=0)
        require_count(self.min_chars, "shortest near copy", minimum=self.max_edits + 1)
        require_count(self.bucket_lines, "bucket size", minimum=2)
        if self.max_edits > MAX_EDITS:
            raise InputError(
                f"At most {MAX_EDITS} edits are supported, not {self.max_edits}."
            )

    @property
    def probes(self) -> list[Probe]:
        """Some segment i matches with at most i edits before it and ``max_edits - i`` after it, bounding its shift."""
        edits = self.max_edits
        return [
            Probe(gap, segment, shift)
            for gap in range(edits + 1)
            for segment in range(edits + 1)
            for shift in range(
                max(-segment, gap - edits + segment),
                min(segment, gap + edits - segment) + 1,
            )
        ]


def drop_duplicate_lines(
    documents: DataFrame, rule: LineRule = LineRule()
) -> DataFrame:
    """Remove every line that repeats an earlier line of the corpus, in the order of ``doc_id`` and line number.

    One row per input row: ``doc_id``, the remaining ``text``, ``n_lines``, ``n_removed`` and ``removed_lines``, which
    are numbered from 0. Lines end at line feeds, and blank ones always stay. A null text stays null and has no lines.
    A null id comes first. Rows that are equal in id and text are one document and get the same result; different texts
    under one id are ordered by their hash. Other columns are ignored, and an empty table stays empty.
    """
    documents = select_id_and_text(documents).withColumn(
        "text_hash", F.xxhash64("text")
    )
    lines = _explode_lines(documents)
    distinct = materialize(_aggregate_distinct_lines(lines, rule))
    repeats = [
        _exact_repeats(lines, distinct),
        *_find_near_duplicates(
            _build_candidate_entries(documents, distinct, rule), rule
        ),
    ]
    removed = F.coalesce("line_nos", F.array().cast("array<int>"))
    marked = _with_line_numbers(documents, reduce(DataFrame.union, repeats))
    marked = marked.select(
        "doc_id", F.split("text", "\n").alias("lines"), removed.alias("removed_lines")
    )
    kept = F.array_except(
        F.sequence(F.lit(0), F.array_size("lines") - 1), "removed_lines"
    )
    return marked.select(
        "doc_id",
        F.array_join(
            F.transform(kept, lambda line_no: F.get("lines", line_no)), "\n"
        ).alias("text"),
        F.coalesce(F.array_size("lines"), F.lit(0)).alias("n_lines"),
        F.size("removed_lines").alias("n_removed"),
        "removed_lines",
    )


def _locate_segment(
    text_length: Column, probe: Column, rule: LineRule
) -> tuple[Column, Column, Column]:
    """The indexed length that a probe is meant for, and the position and length of the probe's substring."""
    width = text_length - probe["gap"]
    segments = rule.max_edits + 1
    start, end = (
        (width.cast("long") * (probe["segment"] + step) / segments).cast("int")
        for step in (0, 1)
    )
    return width, start + probe["shift"] + 1, end - start


def _bucket(text: Column, text_length: Column, probe: Column, rule: LineRule) -> Column:
    width, position, length = _locate_segment(text_length, probe, rule)
    return F.xxhash64(width, probe["segment"], F.substr(text, position, length))


def _build_probe_literals(rule: LineRule) -> list[Column]:
    return [
        F.struct([F.lit(value).alias(name) for name, value in probe._asdict().items()])
        for probe in rule.probes
    ]


def _is_index_segment(probe: Column) -> Column:
    return (probe["gap"] == 0) & (probe["shift"] == 0)


def _explode_lines(documents: DataFrame) -> DataFrame:
    """Every ``line`` that is not blank, with its ``place`` and fingerprint."""
    lines = documents.select(
        *_DOCUMENT_KEY, F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    lines = lines.where(F.col("line").rlike(r"\S")).withColumn(
        "id", fingerprint("line")
    )
    return lines.select(F.struct(*_POSITION_COLUMNS).alias("place"), "id.*", "line")


def _aggregate_distinct_lines(lines: DataFrame, rule: LineRule) -> DataFrame:
    """Each different line's ``first`` place, its number of ``copies`` and the bucket of each of its probes."""
    length = F.col("length")
    buckets = F.array(
        [
            _bucket(F.col("line"), length, probe, rule)
            for probe in _build_probe_literals(rule)
        ]
    )
    measured = lines.withColumn("length", F.length("line"))
    hashed = measured.select(
        *_LINE_HASH_COLUMNS,
        "place",
        F.when(length >= rule.min_chars, buckets).alias("buckets"),
    )
    return hashed.groupBy(_LINE_HASH_COLUMNS).agg(
        F.min("place").alias("first"),
        F.count("*").alias("copies"),
        F.first("buckets").alias("buckets"),
    )


def _exact_repeats(lines: DataFrame, distinct: DataFrame) -> DataFrame:
    copied = distinct.where(F.col("copies") > 1)
    return (
        lines.join(copied, _LINE_HASH_COLUMNS)
        .where(F.col("first") < F.col("place"))
        .select("place")
    )


def _with_line_numbers(documents: DataFrame, places: DataFrame) -> DataFrame:
    """Add each document's sorted ``line_nos`` among the places; null if it has none.

    The lists grow with the corpus, so they are joined by shuffle at every size.
    """
    document = F.struct(*_DOCUMENT_KEY)
    line_nos = F.array_sort(F.collect_set("line_no"))
    lists = (
        places.select("place.*")
        .groupBy(document.alias("document"))
        .agg(line_nos.alias("line_nos"))
    )
    return documents.withColumn("document", document).join(
        materialize(lists).hint("merge"), "document", "left"
    )


def _find_matching_probes(distinct: DataFrame, rule: LineRule) -> DataFrame:
    """The probes that find another line in the index, and the index entries that they find.

    A line's own segments are among its probes, so the entries of a bucket with several find each other.
    """
    probes = distinct.select(
        "high", F.posexplode("buckets").alias("probe_no", "bucket")
    )
    is_own = _is_index_segment(F.array(_build_probe_literals(rule))[F.col("probe_no")])
    one_entry = F.min("high").alias("found_high"), F.min_by("probe_no", "high").alias(
        "found_no"
    )
    index = materialize(
        probes.where(is_own)
        .groupBy("bucket")
        .agg((F.count("*") > 1).alias("several"), *one_entry)
    )
    hits = probes.join(index, "bucket").where(F.col("several") | ~is_own)
    found = F.struct(
        F.col("found_high").alias("high"), F.col("found_no").alias("probe_no")
    )
    return hits.select(
        "bucket", F.inline(F.array(F.struct("high", "probe_no"), found))
    ).distinct()


def _build_candidate_entries(
    documents: DataFrame, distinct: DataFrame, rule: LineRule
) -> DataFrame:
    """The index entries and probes that meet, each with its ``line``, which is also its ``rest`` to cut."""
    places = distinct.select("high", F.col("first").alias("place"))
    meeting = materialize(_find_matching_probes(distinct, rule).join(places, "high"))

    def wanted(lines: Column) -> Column:
        return F.transform(
            "line_nos",
            lambda at: F.struct(at.alias("line_no"), F.get(lines, at).alias("line")),
        )

    holders = _with_line_numbers(documents, meeting).dropna(subset="line_nos")
    texts = holders.select(
        *_DOCUMENT_KEY, F.inline(bind(F.split("text", "\n"), wanted))
    )
    texts = texts.select(
        F.struct(*_POSITION_COLUMNS).alias("place"),
        "line",
        _compute_parity_sketch(F.col("line")).alias("sketch"),
    )
    probe = F.array(_build_probe_literals(rule))[F.col("probe_no")]
    entries = meeting.join(texts, "place").select(
        "bucket", "place", "line", "sketch", probe.alias("probe")
    )
    return entries.withColumns(
        {"indexed": _is_index_segment(F.col("probe")), "rest": F.col("line")}
    )


def _filter_shared_buckets(entries: DataFrame) -> DataFrame:
    """The entries of buckets that hold an indexed segment and something else, with the ``bucket_size``."""
    buckets = entries.groupBy("bucket").agg(
        F.count("*").alias("bucket_size"), F.bool_or("indexed").alias("in_index")
    )
    shared = buckets.where(F.col("in_index") & (F.col("bucket_size") > 1)).drop(
        "in_index"
    )
    return entries.join(materialize(shared), "bucket")


def _compute_parity_sketch(line: Column) -> Column:
    """64 bits, each the parity of the character pairs that hash to it. One edit flips at most four."""

    def of_characters(characters: Column) -> Column:
        def bit(character: Column, at: Column) -> Column:
            return F.call_function(
                "shiftleft",
                F.lit(1).cast("long"),
                F.hash(character, F.get(characters, at + 1)),
            )

        return F.aggregate(
            F.transform(characters, bit),
            F.lit(0).cast("long"),
            lambda bits, one: bits.bitwiseXOR(one),
        )

    return bind(F.split(line, ""), of_characters)


def _find_near_duplicates(entries: DataFrame, rule: LineRule) -> Iterator[DataFrame]:
    """The places of lines that are near an earlier one, level by level until no bucket is crowded.

    What is left of the lines shrinks with every level. Once it is too short to cut, the size of a bucket is bounded by
    the alphabet rather than by the corpus.
    """
    can_be_cut = F.length("rest") - F.col("probe.gap") > rule.max_edits
    crowded = (F.col("bucket_size") > rule.bucket_lines) & can_be_cut
    while True:
        entries = materialize(_filter_shared_buckets(materialize(entries)))
        yield _near_an_earlier_entry(entries.where(~crowded), rule)
        if entries.where(crowded).isEmpty():
            return
        entries = _split_oversized_buckets(entries.where(crowded), rule)


def _near_an_earlier_entry(entries: DataFrame, rule: LineRule) -> DataFrame:
    """A semi join stops at a line's first match and never emits pairs."""
    is_candidate = (
        (F.col("earlier.indexed") | F.col("later.indexed"))
        & (
            F.bit_count(F.col("earlier.sketch").bitwiseXOR(F.col("later.sketch")))
            <= 4 * rule.max_edits
        )
        & (F.col("earlier.place") < F.col("later.place"))
    )
    is_near = (
        edit_distance(F.col("earlier.line"), F.col("later.line"), rule.max_edits)
        <= rule.max_edits
    )
    matches = (F.col("earlier.bucket") == F.col("later.bucket")) & F.when(
        is_candidate, is_near
    )
    return (
        entries.alias("later")
        .join(entries.alias("earlier"), matches, "left_semi")
        .select("place")
    )


def _split_oversized_buckets(crowded: DataFrame, rule: LineRule) -> DataFrame:
    """Take out what all the entries of a bucket have in common, and index and probe the rest within that bucket.

    If the shared segment is the one that an alignment leaves unchanged, the rests are as close as the lines are.
    """
    rest, probe = F.col("rest"), F.col("probe")
    _, position, length = _locate_segment(F.length(rest), probe, rule)
    remains = crowded.withColumn(
        "rest", F.overlay(rest, F.lit(""), position, length)
    ).drop("bucket_size")
    by_start = F.min(rest), F.max(rest)
    by_end = F.reverse(F.min(F.reverse(rest))), F.reverse(F.max(F.reverse(rest)))
    ends = remains.groupBy("bucket").agg(
        common_affix_lengths(by_start, by_end, F.min(F.length(rest))).alias("ends")
    )
    trimmed = remains.join(materialize(ends), "bucket").withColumn(
        "rest", strip_affixes(rest, F.col("ends"))
    )
    same_gap = F.filter(
        F.array(_build_probe_literals(rule)),
        lambda candidate: candidate["gap"] == probe["gap"],
    )
    probed = trimmed.drop("ends").withColumn("probe", F.explode(same_gap))
    bucket = F.xxhash64("bucket", _bucket(rest, F.length(rest), probe, rule))
    return probed.withColumns(
        {"bucket": bucket, "indexed": F.col("indexed") & _is_index_segment(probe)}
    )
