"""Interval join over the distinct windows of a hot key: a signature shared by more than two windows.

Windows are deduplicated by content, aligned on their min-hash token, and compared with the windows of all earlier
documents. Every passage in a window contains that token, so the window's duplicated text forms one interval around it.
Two sources are enough to cover that interval: those whose matches extend furthest to the left and to the right.

Candidate pairs come from an inverted index of tokens to windows, with each posting list ordered earliest first. An
unvisited source cannot contain a token whose posting list is exhausted, so the search for a window stops once the
remaining tokens cannot form a similar passage that extends the match. Posting lists are never truncated before then.
A very frequent signature is split into partitions, and each pair of partitions is compared in one tile.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillcast.llm.arrays import (
    counts_to_offsets,
    distinct,
    is_run_start,
    owners,
    chunk_by_size,
    concat_ranges,
    to_list_array,
)
from tillcast.llm.compact_windows import Windows
from tillcast.llm.words import mix64

POSITION_COLUMNS = ("centre", "first", "last", "from_byte", "to_byte")
MEMBER_TYPE = pa.struct(
    {
        "signature": pa.int64(),
        "content": pa.int64(),
        "occurrences": pa.int32(),
        **dict.fromkeys(POSITION_COLUMNS, pa.int32()),
    }
)
PART_WINDOWS = 2**13

_LOCATION_FIELDS = {"doc_id": pa.int64(), **dict.fromkeys(POSITION_COLUMNS, pa.int32())}
_PAIRS_SCHEMA = pa.schema({**_LOCATION_FIELDS, "source": pa.struct(_LOCATION_FIELDS)})
_TOKEN_BYTES = 4
_WINDOW_BATCH_SIZE = 2**11
_PASSAGE_BATCH_SIZE = 2**13
_ROUNDING_TOLERANCE = 1e-9
_HASH_BASE = np.uint64(0xD1342543DE82EF95)


def hash_spans(tokens: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return an order-sensitive 64-bit hash of the tokens in each ``[start, end)`` span."""
    powers = np.cumprod(np.full(len(tokens), _HASH_BASE))
    prefix_sums = np.cumsum(np.append(np.uint64(0), tokens * powers))
    return mix64((prefix_sums[ends] - prefix_sums[starts]) * powers[::-1][starts])


def jaccard_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the row-wise Jaccard similarity of two matrices."""
    union_size = _count_distinct_per_row(np.hstack([left, right]))
    return (
        _count_distinct_per_row(left) + _count_distinct_per_row(right) - union_size
    ) / union_size


def representatives(
    windows: Windows, tokens: np.ndarray, doc_ids: np.ndarray, length: int
) -> tuple[Windows, np.ndarray, np.ndarray]:
    """Deduplicate windows by content, returning the earliest of each in text order with its centre and content hash.

    ``doc_ids`` gives each token's document. A window that contains its min-hash token more than once is split first,
    so that the centre is the token's first occurrence in each of the window's passages.
    """
    sizes = windows.last - windows.first + length
    positions = concat_ranges(windows.first, sizes)
    window_idx = owners(counts_to_offsets(sizes))
    is_centre = tokens[positions] == windows.token[window_idx]
    centre = positions[is_centre]
    window_idx = window_idx[is_centre]
    first = np.where(
        is_run_start(window_idx), windows.first[window_idx], np.roll(centre, 1) + 1
    )
    split = windows.where(window_idx)._replace(
        first=first, last=np.minimum(windows.last[window_idx], centre)
    )
    split, centre = split.where(first <= split.last), centre[first <= split.last]
    content_hash = (
        hash_spans(tokens, split.first, split.last + length) + split.signature
    )
    doc_order = np.lexsort((split.first, doc_ids[centre]))
    unique_idx = doc_order[np.unique(content_hash[doc_order], return_index=True)[1]]
    unique_idx = unique_idx[np.argsort(split.first[unique_idx], kind="stable")]
    return split.where(unique_idx), centre[unique_idx], content_hash[unique_idx]


def pack_window_runs(
    members: pa.Table, starts: np.ndarray, ends: np.ndarray, tokens: np.ndarray
) -> pa.Table:
    """Pack each run of overlapping windows into one row: its ``members`` and its ``tokens``, stored once at 32 bits each."""
    run_starts = np.flatnonzero(
        starts >= np.append(0, np.maximum.accumulate(ends))[:-1]
    )
    spans = zip(starts[run_starts], np.maximum.reduceat(ends, run_starts), strict=True)
    fields = [
        members[field.name].combine_chunks().cast(field.type) for field in MEMBER_TYPE
    ]
    return pa.table(
        {
            "doc_id": members["doc_id"].take(run_starts),
            "members": to_list_array(
                pa.StructArray.from_arrays(fields, fields=MEMBER_TYPE),
                np.append(run_starts, len(starts)),
            ),
            "tokens": pa.array(
                [tokens[start:end].astype("<u4").tobytes() for start, end in spans],
                pa.binary(),
            ),
        }
    )


def pair_hot_key_windows(runs: DataFrame, length: int, threshold: float) -> DataFrame:
    """Pair each window from ``pack_window_runs`` with every ``source`` needed to cover its near-duplicate text.

    Exact duplicates do not need a source here.
    """
    offset = F.col("first") - F.col("run_first")
    size = F.col("last") - F.col("first") + length
    windows = runs.select(
        "doc_id",
        "tokens",
        F.col("members")[0]["first"].alias("run_first"),
        F.inline("members"),
    )
    windows = windows.withColumn(
        "tokens",
        F.substr(F.col("tokens"), offset * _TOKEN_BYTES + 1, size * _TOKEN_BYTES),
    )
    n_parts = F.ceil(F.col("occurrences") / PART_WINDOWS)
    part = F.pmod("content", n_parts)
    other_part = F.col("other")
    # Sort by signature so that similar windows are adjacent and compress well in the shuffle.
    tiled = windows.sortWithinPartitions("signature").withColumn(
        "other", F.explode(F.sequence(F.lit(0), n_parts - 1))
    )
    tile = F.xxhash64(
        "signature", F.least(part, other_part), F.greatest(part, other_part)
    )
    tiled = tiled.where((other_part != part) | (n_parts == 1)).select(
        tile.alias("tile"), "content", "tokens", *_LOCATION_FIELDS
    )

    def find_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tiles in _rebatch_by_tile(batches):
            dedup_keys = tiles["content"].to_numpy() + tiles["tile"].to_numpy()
            tiles = tiles.take(np.sort(np.unique(dedup_keys, return_index=True)[1]))
            targets, sources = map(
                tiles.select(list(_LOCATION_FIELDS)).take,
                _TileSearch(tiles, length, threshold).pairs(),
            )
            if len(targets):
                yield from targets.append_column(
                    "source", sources.to_struct_array()
                ).cast(_PAIRS_SCHEMA).to_batches()

    tiled = tiled.repartition("tile").sortWithinPartitions(
        "tile", "doc_id", "first", "content"
    )
    return tiled.mapInArrow(find_pairs, from_arrow_schema(_PAIRS_SCHEMA))


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch rows sorted by ``tile`` into small tables without splitting any tile."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        tile_starts = np.flatnonzero(is_run_start(batch["tile"].to_numpy()))[1:]
        start = 0
        for end in tile_starts[is_run_start(tile_starts // _WINDOW_BATCH_SIZE)]:
            yield pa.Table.from_batches([*buffered, batch[start:end]])
            buffered, start = [], end
        buffered.append(batch[start:])
    if sum(map(len, buffered)):
        yield pa.Table.from_batches(buffered)


class _TileSearch:
    """Near-duplicate search over complete tiles, sorted by tile and document.

    Matrices have one row per window and one column per token. Centres are aligned in column ``length - 1``, and each
    passage is indexed by its start column.
    """

    def __init__(self, tiles: pa.Table, length: int, threshold: float) -> None:
        self.length = length
        self.threshold = threshold
        self.width = 2 * length - 1
        tile, doc_id, centre, first, last = (
            tiles[name].to_numpy() for name in ("tile", "doc_id", *POSITION_COLUMNS[:3])
        )
        positions = (centre - length + 1)[:, None] + np.arange(
            self.width, dtype=np.int32
        )
        in_window = (positions >= first[:, None]) & (
            positions < (last + length)[:, None]
        )
        self.is_passage = in_window[:, :length] & in_window[:, length - 1 :]
        self.tokens = np.zeros(in_window.shape, np.uint32)
        self.tokens[in_window] = np.frombuffer(
            b"".join(tiles["tokens"].to_numpy()), "<u4"
        )
        is_tile_start = is_run_start(tile)
        tile = np.cumsum(is_tile_start) - 1
        document = np.cumsum(is_tile_start | is_run_start(doc_id))
        self._list_holders(np.flatnonzero(in_window), tile, document)

        # Bound how many of a passage's distinct tokens a match can miss, given the smallest token set in the tile.
        min_size = np.where(self.is_passage, self.sizes, length).min(axis=1)
        min_size = np.minimum.reduceat(min_size, np.flatnonzero(is_tile_start))[
            tile, None
        ]
        min_overlap = threshold * np.maximum(
            self.sizes, (self.sizes + min_size) / (1 + threshold)
        )
        self.slack = (self.sizes - min_overlap + _ROUNDING_TOLERANCE).astype(np.int32)

        # Per side and window, track the known match extent (in columns from the centre) and the source of that match.
        self.reach = self._reach(self._exact_repeats(tile, document), in_window)
        self.source = np.full(self.reach.shape, -1)

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Pair each near-duplicate row with the one or two rows from earlier documents whose matches extend furthest."""
        n_rows, offset = len(self.tokens), 0
        rows = np.arange(n_rows)
        while len(
            rows := rows[self._promising(rows, self.earlier[rows] > offset).any(axis=1)]
        ):
            row, column = np.nonzero(
                self.has_own_list[rows] & (self.earlier[rows] > offset)
            )
            row, step = rows[row], offset + 1
            starts = self.list_start[row, column] + offset
            sizes = np.minimum(self.earlier[row, column] - offset, step)
            for chunk in chunk_by_size(sizes, 4 * _WINDOW_BATCH_SIZE):
                pairs = (
                    np.repeat(row[chunk], sizes[chunk]) * n_rows
                    + self.holders[concat_ranges(starts[chunk], sizes[chunk])]
                )
                self._compare(*np.divmod(distinct(pairs), n_rows))
            offset += step
        return np.divmod(
            distinct((np.arange(n_rows) * n_rows + self.source)[self.source >= 0]),
            n_rows,
        )

    def _list_holders(
        self, cells: np.ndarray, tile: np.ndarray, document: np.ndarray
    ) -> None:
        """Build the inverted index ``holders``, with one posting list per token and tile.

        For each cell, ``earlier`` counts the leading entries of its posting list that come from earlier documents.
        """
        self.keys = np.sort(_pack_keys(self.tokens.ravel()[cells], cells))
        cells = self.keys.astype(np.uint32).astype(np.int64)
        rows = cells // self.width
        is_list_start = is_run_start(self.keys >> np.uint64(32)) | is_run_start(
            tile[rows]
        )
        is_first = is_list_start | is_run_start(rows)
        self.holders, posting_idx = (
            rows[is_first],
            np.cumsum(is_first, dtype=np.int32) - 1,
        )

        def to_matrix(values: np.ndarray) -> np.ndarray:
            matrix = np.zeros(self.tokens.size, values.dtype)
            matrix[cells] = values
            return matrix.reshape(self.tokens.shape)

        list_start = np.maximum.accumulate(posting_idx * is_list_start)
        document_start = np.maximum.accumulate(
            posting_idx * (is_list_start | is_run_start(document[rows]))
        )
        self.list_start, self.earlier, self.is_first = map(
            to_matrix, (list_start, document_start - list_start, is_first)
        )

        # Adjacent tokens usually have identical posting lists, in which case only one needs to be scanned.
        row_hashes = mix64(np.arange(1, len(tile) + 1, dtype=np.uint64))[self.holders]
        list_hashes = to_matrix(
            np.add.reduceat(row_hashes, posting_idx[is_list_start])[
                np.cumsum(is_list_start) - 1
            ]
        )
        self.has_own_list = np.diff(list_hashes, prepend=np.uint64(0)) != 0

        # A token repeated within a window counts only once toward the size of passages that contain both occurrences.
        repeats = np.flatnonzero(~is_first)
        n_cols = self.length + 1
        first = np.maximum(cells[repeats] % self.width - self.length + 1, 0)
        end = np.clip(cells[repeats - 1] % self.width + 1, first, self.length)
        n_starts, n_ends = (
            np.bincount(rows[repeats] * n_cols + col, minlength=len(tile) * n_cols)
            for col in (first, end)
        )
        self.sizes = (
            self.length
            - np.cumsum(
                (n_starts - n_ends).reshape(-1, n_cols), axis=1, dtype=np.int32
            )[:, :-1]
        )

    def _exact_repeats(self, tile: np.ndarray, document: np.ndarray) -> np.ndarray:
        """Return a mask of the passages that also occur in an earlier document of the same tile."""
        prefix_sums = np.zeros((len(tile), self.width + 1), np.uint64)
        np.cumsum(
            mix64(_pack_keys(self.tokens, tile[:, None])),
            axis=1,
            out=prefix_sums[:, 1:],
        )
        hashes = (prefix_sums[:, self.length :] - prefix_sums[:, : self.length])[
            self.is_passage
        ]
        order = np.argsort(hashes)
        documents = np.repeat(document, self.is_passage.sum(axis=1))[order]
        is_group_start = is_run_start(hashes[order])
        earliest = np.minimum.reduceat(documents, np.flatnonzero(is_group_start))[
            np.cumsum(is_group_start) - 1
        ]
        is_duplicate = np.zeros(self.is_passage.size, bool)
        is_duplicate[np.flatnonzero(self.is_passage)[order]] = documents > earliest
        return is_duplicate.reshape(self.is_passage.shape)

    def _promising(self, rows: np.ndarray, shared: np.ndarray) -> np.ndarray:
        """Flag passages that could meet the threshold and extend the match, given a source with only ``shared`` tokens."""
        offsets = np.arange(self.length)
        left, right = (
            np.logical_or.accumulate(side & (offsets >= extent[rows, None]), axis=1)
            for side, extent in zip(self._sides(shared), self.reach, strict=True)
        )
        n_missing = self._per_passage(self.is_first[rows] & ~shared)
        return (
            self.is_passage[rows]
            & (left[:, ::-1] | right)
            & (n_missing <= self.slack[rows])
        )

    def _compare(self, rows: np.ndarray, sources: np.ndarray) -> None:
        """Verify the aligned passages of candidate pairs and record the sources that extend the best match so far."""
        row_tokens = self.tokens[rows]
        source_tokens = self.tokens[sources]
        mismatch = row_tokens != source_tokens
        seen_earlier = self.earlier[rows] > 0
        shared = seen_earlier & ~mismatch
        # Tokens with identical posting lists always occur together in a source, so one lookup covers them all.
        needs_lookup = seen_earlier & mismatch
        is_probe = needs_lookup & (
            self.has_own_list[rows] | ~np.roll(needs_lookup, 1, axis=1)
        )
        probe_keys = _pack_keys(
            row_tokens[is_probe], np.repeat(sources, is_probe.sum(axis=1)) * self.width
        )
        in_source = (
            self.keys.take(np.searchsorted(self.keys, probe_keys), mode="clip")
            - probe_keys
            < self.width
        )
        shared[needs_lookup] = in_source[np.cumsum(is_probe[needs_lookup]) - 1]

        similar = self._promising(rows, shared) & self.is_passage[sources]
        candidates = np.flatnonzero(similar.any(axis=1))
        rows = rows[candidates]
        sources = sources[candidates]
        similar = similar[candidates]
        shared = shared[candidates]
        n_mismatches = self._per_passage(mismatch[candidates])
        size = self.sizes[rows]
        pair_idx, starts = np.nonzero(
            similar & ((size - n_mismatches) / (size + n_mismatches) < self.threshold)
        )
        passages = sliding_window_view(self.tokens, self.length, axis=1)
        for offset in range(0, len(pair_idx), _PASSAGE_BATCH_SIZE):
            idx, col = (
                values[offset : offset + _PASSAGE_BATCH_SIZE]
                for values in (pair_idx, starts)
            )
            similar[idx, col] = (
                jaccard_similarity(
                    passages[rows[idx], col], passages[sources[idx], col]
                )
                >= self.threshold
            )

        for extent, best_extent, best_source in zip(
            self._reach(similar, shared), self.reach, self.source, strict=True
        ):
            order = np.lexsort((sources, -extent, rows))
            order = order[
                is_run_start(rows[order]) & (extent > best_extent[rows])[order]
            ]
            best_extent[rows[order]], best_source[rows[order]] = (
                extent[order],
                sources[order],
            )

    def _reach(self, similar: np.ndarray, shared: np.ndarray) -> np.ndarray:
        """Return the left and right match extents: columns from the centre to a similar passage's outermost shared token."""
        distances = np.arange(1, self.length + 1, dtype=np.int32)
        extents = []
        for passages, side in zip(
            (similar[:, ::-1], similar), self._sides(shared), strict=True
        ):
            in_passage = distances <= (passages * distances).max(axis=1, keepdims=True)
            extents.append(((side & in_passage) * distances).max(axis=1))
        return np.stack(extents)

    def _sides(self, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return cells[:, self.length - 1 :: -1], cells[:, self.length - 1 :]

    def _per_passage(self, mask: np.ndarray) -> np.ndarray:
        counts = np.cumsum(mask, axis=1, dtype=np.int32)
        return (
            counts[:, self.length - 1 :]
            - counts[:, : self.length]
            + mask[:, : self.length]
        )


def _pack_keys(tokens: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    return tokens.astype(np.uint64) << np.uint64(32) | numbers.astype(np.uint64)


def _count_distinct_per_row(rows: np.ndarray) -> np.ndarray:
    sorted_rows = np.sort(rows, axis=1)
    return 1 + (sorted_rows[:, 1:] != sorted_rows[:, :-1]).sum(axis=1)
