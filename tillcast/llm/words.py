"""Vectorised tokenisation and word n-gram hashing for batches of texts.

Texts are processed as UTF-8 bytes. Only ASCII characters delimit tokens and only A to Z are lower-cased, so results
are independent of locale and Unicode version.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillcast.llm.arrays import counts_to_offsets, chunk_by_size, concat_ranges

# Intermediate arrays use about 30x the memory of the text, so each task processes it in chunks of this size.
MAX_CHUNK_BYTES = 2**19

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def _build_byte_classes(*patterns: str) -> bytes:
    """Build a lookup table from each byte to the 1-based index of its first matching pattern, or 0 if none match."""
    indexed_patterns = list(enumerate(patterns, 1))
    return bytes(
        next(
            (
                class_id
                for class_id, pattern in indexed_patterns
                if re.match(pattern, chr(byte))
            ),
            0,
        )
        for byte in range(256)
    )


# Tokenisation tables for lower-cased text. A token is a run of bytes of the same class; class 0 marks delimiters.
WHITESPACE_TOKEN_CLASSES = _build_byte_classes(r"[^ \t-\r]")
ALPHANUMERIC_TOKEN_CLASSES = _build_byte_classes(r"[0-9a-z\x80-\xff]")
WORD_PUNCT_TOKEN_CLASSES = _build_byte_classes(r"[0-9a-z\x80-\xff]", r"[^ \t-\r]")


@dataclass(frozen=True)
class TokenBatch:
    """The tokens of a batch of texts.

    ``data`` holds the lower-cased, newline-delimited texts, with text i starting at ``text_starts[i]``. Token t is
    ``data[starts[t]:ends[t]]``, and text i spans tokens ``bounds[i]`` to ``bounds[i + 1]`` (exclusive).
    """

    data: bytes
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes], byte_classes: bytes) -> Self:
        """Tokenise texts using a byte-class lookup table."""
        data = b"\n".join([b"", *texts, b""]).lower()
        class_ids = np.frombuffer(data.translate(byte_classes), np.uint8)
        boundaries = np.flatnonzero(class_ids[1:] != class_ids[:-1]) + 1
        start_indices = np.flatnonzero(class_ids[boundaries] != 0)
        starts = boundaries[start_indices]
        text_starts = 1 + counts_to_offsets([len(text) + 1 for text in texts])
        return cls(
            data,
            text_starts,
            starts,
            boundaries[start_indices + 1],
            np.searchsorted(starts, text_starts),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each token: the sum of its 8-byte chunks, each hashed with the remaining byte count."""
        chunks = np.ndarray(len(self.data), "<u8", self.data + bytes(8), strides=(1,))

        def hash_chunks(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            remaining_bytes = (ends - starts).view(np.uint64)
            return mix64(
                (chunks[starts] << (64 - 8 * np.minimum(remaining_bytes, 8)))
                + remaining_bytes * _GOLDEN_RATIO
            )

        hashes = hash_chunks(self.starts, self.ends)
        long_tokens = np.flatnonzero(self.ends - self.starts > 8)
        extra_chunks = (self.ends[long_tokens] - self.starts[long_tokens] - 1) // 8
        token_indices = np.repeat(long_tokens, extra_chunks)
        np.add.at(
            hashes,
            token_indices,
            hash_chunks(
                self.starts[token_indices] + 8 * concat_ranges(1, extra_chunks),
                self.ends[token_indices],
            ),
        )
        return hashes

    def ngrams(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the 64-bit hashes of all n-grams of ``size`` tokens, and each text's offsets into them.

        A non-empty token sequence shorter than ``size`` produces a single n-gram of all its tokens.
        """
        counts = self.counts
        padded_offsets = counts_to_offsets(counts + size - 1)
        padded = np.zeros(padded_offsets[-1] + size, np.uint64)
        padded[concat_ranges(padded_offsets[:-1], counts)] = self.hashes
        combined = padded[:-size].copy()
        for offset in range(1, size):
            combined *= _GOLDEN_RATIO
            combined += padded[offset : offset - size]
        ngram_counts = np.maximum(counts - size + 1, counts > 0)
        return mix64(
            combined[concat_ranges(padded_offsets[:-1], ngram_counts)]
        ), counts_to_offsets(ngram_counts)

    def character_offsets(
        self, text_index: int, byte_offsets: np.ndarray
    ) -> np.ndarray:
        """Convert byte offsets in ``data`` to character offsets in the original text at ``text_index``."""
        start, end = self.text_starts[text_index : text_index + 2]
        continuations = np.flatnonzero(
            np.frombuffer(self.data[start:end], np.uint8) >> 6 == 0b10
        )
        return (
            byte_offsets - start - np.searchsorted(continuations, byte_offsets - start)
        )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def iter_text_chunks(
    texts: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[slice, list[bytes]]]:
    """Yield the row slice and texts of each size-bounded chunk. Texts are never split; nulls are treated as empty."""
    encoded = texts.cast(pa.large_binary())
    sizes = pc.binary_length(encoded).fill_null(0).to_numpy()
    for row_slice in chunk_by_size(sizes, MAX_CHUNK_BYTES):
        yield row_slice, [text or b"" for text in encoded[row_slice].to_pylist()]


def make_text_udf(
    batch_fn: Callable[[list[bytes]], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``batch_fn`` to size-bounded chunks of texts, returning one value per text."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [batch_fn(chunk) for _, chunk in iter_text_chunks(texts)]
        )

    return F.arrow_udf(apply, return_type)


def word_count(text: Column | str) -> Column:
    """Count words delimited by ASCII whitespace. Returns 0 for null."""
    return make_text_udf(
        lambda texts: pa.array(TokenBatch.of(texts, WHITESPACE_TOKEN_CLASSES).counts),
        "long",
    )(text)
