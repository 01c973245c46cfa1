"""Benchmark decontamination: find passages of test items in documents with an Aho-Corasick automaton.

Items and documents are normalised the same way: A to Z are lower-cased, and every run of non-alphanumeric ASCII
characters becomes one space. The automaton contains every window (word n-gram) of the items, so a single pass over a
text finds them all. Matches are mapped back to word and character offsets in the original text.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.columns import named
from tillcast.errors import require_columns, require_count, require_share
from tillcast.llm.documents import select_id_and_text
from tillcast.llm.expressions import fingerprint, lower_ascii
from tillcast.llm.words import ALPHANUMERIC_TOKEN_CLASSES, TokenBatch, make_text_udf
from tillcast.runtime import materialize

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_SEPARATORS_TO_SPACES = bytes(
    byte if token_class else ord(" ")
    for byte, token_class in enumerate(ALPHANUMERIC_TOKEN_CLASSES)
)

_SPANS_TYPE = "array<struct<first_word long, end_word long, start long, end long>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        [(name, pa.int64()) for name in ("first_word", "end_word", "start", "end")]
    )
)
_MATCHES_TYPE = f"struct<n_words long, spans {_SPANS_TYPE}, item_ids array<string>>"


@dataclass(frozen=True)
class ContaminationRule:
    """Configuration for contamination detection.

    A window is ``window_words`` consecutive words in one of an item's ``fields``, such as its question or its answer.
    A shorter field with at least one word forms a single window. A document is contaminated if the fraction of its
    words covered by matching windows is at least ``share``.

    An automaton uses about 60 bytes of worker memory per byte of windows. A benchmark with more than
    ``automaton_bytes`` of windows is sharded across several automata, each of which costs one more scan.
    """

    fields: Sequence[str] = ("text",)
    window_words: int = 13
    share: float = 0.05
    automaton_bytes: int = 2**22

    def __post_init__(self) -> None:
        require_count(self.window_words, "window length")
        require_share(self.share, "contaminated share")
        require_count(self.automaton_bytes, "automaton size")


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``item_ids``, ``spans`` and ``contaminated`` for each input row.

    ``spans`` holds the matches as half-open word and character ranges in the original text. ``item_ids`` holds the ids
    of the matched items as sorted strings. A null or empty text has no words and is clean, as is every document if the
    benchmark is empty. Rows with a null or duplicate id are evaluated normally, and other columns are ignored.
    Duplicate items count once. An item with a null id contributes matched words but is omitted from ``item_ids``.
    """
    return _with_matches(select_id_and_text(documents), benchmark, rule).select(
        "row.doc_id",
        "matches.n_words",
        _count_matched_words().alias("n_hit"),
        "matches.item_ids",
        "matches.spans",
        _is_contaminated(rule).alias("contaminated"),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags as contaminated, preserving all input columns."""
    return (
        _with_matches(documents, benchmark, rule)
        .where(~_is_contaminated(rule))
        .select("row.*")
    )


def _count_matched_words() -> Column:
    lengths = F.transform(
        "matches.spans", lambda span: span["end_word"] - span["first_word"]
    )
    return F.aggregate(
        lengths, F.lit(0).cast("long"), lambda total, length: total + length
    )


def _is_contaminated(rule: ContaminationRule) -> Column:
    threshold = Fraction(rule.share).limit_denominator()
    return threshold.denominator * _count_matched_words() >= F.greatest(
        threshold.numerator * F.col("matches.n_words"), F.lit(1)
    )


def _with_matches(
    documents: DataFrame, benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Return each input row as a ``row`` struct with its ``matches``. A single automaton needs no document shuffle."""
    windows = materialize(_build_benchmark_windows(benchmark, rule))
    total_bytes = (
        windows.agg(
            F.sum(F.octet_length(F.concat_ws(" ", "window", "item_id")))
        ).first()[0]
        or 1
    )
    n_shards = math.ceil(total_bytes / rule.automaton_bytes)
    first_shard, *extra_shards = (
        windows.where(F.pmod(F.xxhash64("window", "item_id"), n_shards) == i)
        for i in range(n_shards)
    )
    rows = documents.select(
        F.struct("*").alias("row"),
        _scan(_broadcast_automaton(first_shard)).alias("matches"),
    )
    if not extra_shards:
        return rows
    extra_matches = _find_matches_by_text(documents, extra_shards)
    rows = rows.withColumn("text_id", fingerprint("row.text")).join(
        extra_matches, "text_id", "left"
    )
    spans, item_ids = (
        F.concat(f"matches.{name}", F.coalesce(name, F.array()))
        for name in ("spans", "item_ids")
    )
    matches = F.struct(
        "matches.n_words",
        F.arrow_udf(_merge_span_lists, _SPANS_TYPE)(spans).alias("spans"),
        F.array_sort(F.array_distinct(item_ids)).alias("item_ids"),
    )
    return rows.select("row", matches.alias("matches"))


def _build_benchmark_windows(
    benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    require_columns(benchmark, ("item_id", *rule.fields), "the benchmark")
    fields = F.explode(F.array([named(field).cast("string") for field in rule.fields]))
    items = benchmark.select(F.col("item_id").cast("string"), fields.alias("field"))
    items = items.select(
        "item_id",
        F.regexp_extract_all(lower_ascii("field"), F.lit(_WORD_PATTERN), 0).alias(
            "words"
        ),
    )
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - rule.window_words + 1, F.lit(1))
    )
    windows = F.transform(
        starts,
        lambda start: F.array_join(F.slice("words", start, rule.window_words), " "),
    )
    return (
        items.where(F.size("words") > 0)
        .select("item_id", F.explode(windows).alias("window"))
        .distinct()
    )


def _broadcast_automaton(windows: DataFrame) -> Broadcast:
    """Build and broadcast an automaton over UTF-8 bytes that maps each window to its word count and item ids."""
    automaton = ahocorasick.Automaton()
    for window, item_ids in (
        windows.groupBy(F.col("window").cast("binary"))
        .agg(F.collect_list("item_id"))
        .collect()
    ):
        automaton.add_word(
            f" {window.decode('latin-1')} ", (window.count(b" ") + 1, item_ids)
        )
    automaton.make_automaton()
    return windows.sparkSession.sparkContext.broadcast(automaton)


def _find_matches_by_text(
    documents: DataFrame, shards: Sequence[DataFrame]
) -> DataFrame:
    """Return the spans and item ids of every matching text, keeping only one automaton in memory at a time."""
    shard_matches = []
    for windows in shards:
        automaton = _broadcast_automaton(windows)
        scanned = documents.select(
            fingerprint("text").alias("text_id"), F.inline(F.array(_scan(automaton)))
        )
        shard_matches.append(materialize(scanned.where(F.size("spans") > 0).distinct()))
        automaton.destroy()
    agg_exprs = [
        F.flatten(F.collect_list(name)).alias(name) for name in ("spans", "item_ids")
    ]
    return materialize(
        reduce(DataFrame.union, shard_matches).groupBy("text_id").agg(*agg_exprs)
    )


def _scan(automaton: Broadcast) -> Column:
    return make_text_udf(
        lambda texts: _match_texts(texts, automaton.value), _MATCHES_TYPE
    )("text")


def _match_texts(
    texts: list[bytes], automaton: ahocorasick.Automaton
) -> pa.StructArray:
    words = TokenBatch.of(texts, ALPHANUMERIC_TOKEN_CLASSES)
    matches = list(automaton.iter(_normalise_words(words))) if len(automaton) else []
    word_end_offsets = np.cumsum(words.ends - words.starts + 1)
    last_words = np.searchsorted(
        word_end_offsets, [position for position, _ in matches]
    )
    text_indices = np.searchsorted(words.bounds, last_words, side="right") - 1

    word_ranges = defaultdict(list)
    item_ids = [set() for _ in texts]
    for text_idx, last, (_, (length, items)) in zip(
        text_indices.tolist(), last_words.tolist(), matches, strict=True
    ):
        if last - length + 1 >= words.bounds[text_idx]:
            word_ranges[text_idx].append((last - length + 1, last))
            item_ids[text_idx].update(items)
    spans = [
        _to_original_spans(words, i, word_ranges[i]) if i in word_ranges else []
        for i in range(len(texts))
    ]
    columns = [
        words.counts,
        pa.array(spans, _SPANS_ARROW_TYPE),
        pa.array(map(sorted, item_ids), pa.list_(pa.string())),
    ]
    return pa.StructArray.from_arrays(columns, ["n_words", "spans", "item_ids"])


def _normalise_words(words: TokenBatch) -> str:
    """Return all words separated and surrounded by single spaces, decoded as one character per byte."""
    normalised = np.frombuffer(words.data.translate(_SEPARATORS_TO_SPACES), np.uint8)
    keep_mask = normalised != ord(" ")
    keep_mask[0] = keep_mask[words.ends] = True
    return normalised[keep_mask].tobytes().decode("latin-1")


def _to_original_spans(
    words: TokenBatch, text_idx: int, word_ranges: list[tuple[int, int]]
) -> list[tuple[int, ...]]:
    first_words, last_words = np.array(word_ranges).T
    word_offsets = [
        first_words - words.bounds[text_idx],
        last_words + 1 - words.bounds[text_idx],
    ]
    char_offsets = words.character_offsets(
        text_idx, np.stack([words.starts[first_words], words.ends[last_words]])
    )
    return _merged(np.column_stack([*word_offsets, *char_offsets]).tolist())


def _merge_span_lists(lists: pa.Array) -> pa.Array:
    return pa.array(
        [
            _merged(tuple(span.values()) for span in spans)
            for spans in lists.to_pylist()
        ],
        _SPANS_ARROW_TYPE,
    )


def _merged(spans: Iterable[Sequence[int]]) -> list[tuple[int, ...]]:
    """Merge overlapping or adjacent spans."""
    merged: list[tuple[int, ...]] = []
    for first_word, end_word, start, end in sorted(spans):
        if not merged or first_word > merged[-1][1]:
            merged.append((first_word, end_word, start, end))
        elif end_word > merged[-1][1]:
            merged[-1] = (merged[-1][0], end_word, merged[-1][2], end)
    return merged
