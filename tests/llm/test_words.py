import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    create_documents_df,
    generate_text,
    build_shingles,
    words_of,
)
from tillcast.llm import frequencies, words
from tillcast.llm.words import (
    WHITESPACE_TOKEN_CLASSES,
    ALPHANUMERIC_TOKEN_CLASSES,
    WORD_PUNCT_TOKEN_CLASSES,
    TokenBatch,
    iter_text_chunks,
)

PATTERNS = {
    WHITESPACE_TOKEN_CLASSES: r"[^\x20\x09-\x0D]+",
    ALPHANUMERIC_TOKEN_CLASSES: r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
    WORD_PUNCT_TOKEN_CLASSES: r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+|[\x00.!_]+",
}
TEXTS = st.lists(st.text("aAb1éÉ😀\u00a0 \n\t\x0b\x00.!_", max_size=40), max_size=6)


@settings(deadline=None)
@given(TEXTS, st.sampled_from(list(PATTERNS)), st.integers(1, 4))
def test_ngram_hashes_match_if_and_only_if_tokens_match(texts, token_classes, size):
    hashes, offsets = TokenBatch.of(
        [text.encode() for text in texts], token_classes
    ).ngrams(size)
    expected = [
        build_shingles(words_of(text, PATTERNS[token_classes]), size) for text in texts
    ]
    assert np.diff(offsets).tolist() == [len(shingles) for shingles in expected]
    flattened = [shingle for shingles in expected for shingle in shingles]
    assert (
        len(set(zip(flattened, hashes.tolist(), strict=True)))
        == len(set(flattened))
        == len(set(hashes.tolist()))
    )


def test_long_token_hashes_depend_on_every_byte_and_its_position():
    variants = [
        b"a" * position + b"b" + b"a" * (40 - position) for position in range(41)
    ]
    variants += [b"a" * length for length in range(1, 42)]
    assert len(
        set(TokenBatch.of(variants, WHITESPACE_TOKEN_CLASSES).hashes.tolist())
    ) == len(variants)


def test_byte_offsets_map_to_character_offsets():
    batch = TokenBatch.of([b"first", "é😀 Zß x".encode()], WHITESPACE_TOKEN_CLASSES)
    assert batch.character_offsets(1, batch.starts[1:]).tolist() == [0, 3, 6]
    assert batch.character_offsets(1, batch.ends[1:]).tolist() == [2, 5, 7]


def test_chunks_keep_texts_intact_and_in_order():
    texts = [
        "a" * words.MAX_CHUNK_BYTES * 3,
        None,
        "b",
        "c" * words.MAX_CHUNK_BYTES,
        "d",
    ]
    chunks = [chunk for _, chunk in iter_text_chunks(pa.array(texts))]
    assert len(chunks) == 3
    assert [text for chunk in chunks for text in chunk] == [
        (text or "").encode() for text in texts
    ]


def test_each_block_receives_corpus_wide_key_counts(spark, monkeypatch):
    monkeypatch.setattr(frequencies, "BLOCK_BYTES", 1000)
    texts = [f"everywhere {generate_text(20, seed % 70)}" for seed in range(100)] + [
        None,
        "",
    ]

    def extract_keys(chunk):
        return TokenBatch.of(chunk, WHITESPACE_TOKEN_CLASSES).hashes

    def lookup_counts(doc_ids, chunk, key_counts):
        counts = [key_counts.of(extract_keys([text])).tolist() for text in chunk]
        return pa.table(
            {"doc_id": doc_ids, "counts": pa.array(counts, pa.list_(pa.int64()))}
        )

    schema = "doc_id long, counts array<long>"
    result_df = frequencies.map_with_frequencies(
        create_documents_df(spark, texts), extract_keys, lookup_counts, schema
    )
    corpus = [word for text in texts for word in words_of(text)]
    assert dict(result_df.collect()) == {
        doc_id: [corpus.count(word) for word in words_of(text)]
        for doc_id, text in enumerate(texts)
    }
