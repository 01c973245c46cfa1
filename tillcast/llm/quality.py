"""Quality selection by importance resampling (Xie et al., "Data Selection via Importance Resampling", 2023).

Two bag-of-n-grams models are fitted on hashed unigrams and bigrams, one on text of the target quality and one on
the raw corpus. A document's importance weight is its likelihood ratio under the two models. Adding Gumbel noise to
the log weights and taking the top k samples k documents without replacement, each in proportion to its weight.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.errors import InputError, require_share
from tillcast.llm.arrays import owners
from tillcast.llm.documents import select_id_and_text
from tillcast.llm.expressions import uniform
from tillcast.llm.words import (
    WORD_PUNCT_TOKEN_CLASSES,
    TokenBatch,
    make_text_udf,
    iter_text_chunks,
)
from tillcast.operators.ranking import add_global_row_number
from tillcast.runtime import materialize

# Limit the number of buckets because their counts are collected to the driver and their ratios are sent to every task.
MAX_BUCKETS = 2**22

_NGRAM_SIZES = (1, 2)


@dataclass(frozen=True)
class ImportanceModel:
    """Log ratios of target probability to raw probability for each n-gram hash bucket."""

    log_ratios: np.ndarray

    @classmethod
    def fit(
        cls,
        target_df: DataFrame,
        raw_df: DataFrame,
        buckets: int = 2**14,
        smoothing: float = 0.01,
    ) -> Self:
        """Fit the target and raw models on the full ``text`` of every row in their DataFrames.

        The target model is interpolated with the raw model using weight ``smoothing``, so that no n-gram has zero
        probability. If either DataFrame has no words, all documents get the same weight.
        """
        if not 0 < buckets <= MAX_BUCKETS:
            raise InputError(
                f"The buckets must number from 1 to {MAX_BUCKETS}, not {buckets}."
            )
        require_share(smoothing, "smoothing")
        target_counts, raw_counts = (
            _count_ngrams(df, buckets) for df in (target_df, raw_df)
        )
        if not target_counts.any() or not raw_counts.any():
            return cls(np.zeros(buckets))
        ratios = (target_counts / target_counts.sum()) / (
            np.maximum(raw_counts, 1) / raw_counts.sum()
        )
        return cls(np.log((1 - smoothing) * ratios + smoothing))

    def weigh(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``log_weight`` for each input row. Null or empty text has a log weight of 0."""
        log_weight = make_text_udf(self._log_weights, "double")("text")
        return select_id_and_text(documents).select(
            "doc_id", log_weight.alias("log_weight")
        )

    def _log_weights(self, texts: list[bytes]) -> pa.Array:
        log_weights = np.zeros(len(texts))
        for bucket_ids, offsets in _hash_ngrams(texts, len(self.log_ratios)):
            log_weights += np.bincount(
                owners(offsets), self.log_ratios[bucket_ids], len(texts)
            )
        return pa.array(log_weights)


def resample(
    documents: DataFrame, model: ImportanceModel, share: float, seed: int = 0
) -> DataFrame:
    """Sample a fraction ``share`` of the rows by importance weight.

    Returns ``doc_id``, ``log_weight``, ``draw_key``, ``draw_no`` and ``selected`` for every input row. Rows are
    numbered from 0 in sampling order, so the sample can be resized afterwards. The noise depends only on the seed and
    id. Rows with duplicate or null ids get the same noise but are counted separately, and ties go to the lower id.
    Other columns are ignored, and empty input produces empty output.
    """
    require_share(share, "share to select")
    gumbel_noise = -F.log(-F.log(uniform(seed, "doc_id")))
    scored_df = materialize(
        model.weigh(documents).withColumn(
            "draw_key", F.col("log_weight") + gumbel_noise
        )
    )
    ranked_df = add_global_row_number(
        scored_df, [F.desc("draw_key"), "doc_id"], "draw_no"
    )
    return ranked_df.withColumn(
        "selected", F.col("draw_no") < round(share * scored_df.count())
    )


def _hash_ngrams(
    texts: list[bytes], buckets: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    words = TokenBatch.of(texts, WORD_PUNCT_TOKEN_CLASSES)
    for size in _NGRAM_SIZES:
        hashes, offsets = words.ngrams(size)
        yield (hashes % np.uint64(buckets)).astype(np.int64), offsets


def _count_ngrams(documents: DataFrame, buckets: int) -> np.ndarray:
    """Count the n-grams in each bucket. Each task emits at most one count per bucket, regardless of input size."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, texts in iter_text_chunks(batch["text"]):
                for bucket_ids, _ in _hash_ngrams(texts, buckets):
                    counts += np.bincount(bucket_ids, minlength=buckets)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "ngrams": counts[counts > 0]}
        )

    partial_counts_df = documents.select(F.col("text").cast("string")).mapInArrow(
        count_partition, "bucket long, ngrams long"
    )
    totals = (
        partial_counts_df.groupBy("bucket")
        .agg(F.sum("ngrams").alias("ngrams"))
        .toArrow()
    )
    return np.bincount(
        totals["bucket"].to_numpy(), totals["ngrams"].to_numpy(), buckets
    )
