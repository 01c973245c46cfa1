"""Toxicity scoring with a factorization machine over hashed terms.

In addition to per-term weights, the model learns pairwise interactions, such as an insult combined with the mention of
a group. It is trained on a bounded sample of labelled documents. Scoring scans each full text once, without a shuffle.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.errors import require_columns, require_count
from tillcast.llm.arrays import (
    counts_to_offsets,
    distinct,
    from_list_array,
    find_sorted_indices,
    to_list_array,
)
from tillcast.llm.documents import select_id_and_text
from tillcast.llm.factorization import FactorizationMachine, FactorizationSettings
from tillcast.llm.sampling import hash_sample
from tillcast.llm.words import ALPHANUMERIC_TOKEN_CLASSES, TokenBatch, make_text_udf
from tillcast.runtime import materialize
from tillcast.sources.files import read_json, write_json

TOXICITY_THRESHOLD = 0.5

# Log-likelihood ratio above which a term-label association is unlikely to be chance, given thousands of terms.
_LOG_LIKELIHOOD_THRESHOLD = 8.0


@dataclass(frozen=True)
class ToxicityTrainingSettings:
    """Training settings for the toxicity model.

    Whole labelled documents are sampled in id-hash order, up to ``max_documents`` documents and ``max_bytes`` of text.
    The ``max_terms`` most informative terms in the sample are selected as features.
    """

    max_documents: int = 20_000
    max_bytes: int = 2**27
    max_terms: int = 4096
    machine: FactorizationSettings = FactorizationSettings()

    def __post_init__(self) -> None:
        require_count(self.max_documents, "number of training documents")
        require_count(self.max_bytes, "size of the training text")
        require_count(self.max_terms, "number of terms")


@dataclass(frozen=True)
class ToxicityModel:
    """A vocabulary of term hashes, sorted ascending, and the factorization machine that uses them as features."""

    terms: np.ndarray
    machine: FactorizationMachine

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        settings: ToxicityTrainingSettings = ToxicityTrainingSettings(),
    ) -> Self:
        """Fit ``labels.toxic`` from text only. Skips null labels; with no labels, the model flags nothing as toxic."""
        sample = _sample_labelled_terms(select_id_and_text(documents), labels, settings)
        if not len(sample):
            return cls(
                np.empty(0, np.int32),
                FactorizationMachine(-1.0, np.empty(0), np.empty((1, 0))),
            )
        terms, llr_scores = _select_informative_terms(sample, settings.max_terms)
        features = pa.chunked_array(
            [
                to_list_array(*_lookup_feature_indices(terms, chunk))
                for chunk in sample["terms"].chunks
            ]
        )
        order = np.argsort(sample["place"].to_numpy())
        term_confidence = np.maximum(llr_scores / _LOG_LIKELIHOOD_THRESHOLD, 0.01) ** 2
        is_toxic = sample["toxic"].to_numpy()[order]
        return cls(
            terms,
            FactorizationMachine.fit(
                *from_list_array(features.take(order)),
                is_toxic,
                term_confidence,
                settings.machine,
            ),
        )

    def score(self, text: Column | str) -> Column:
        """Return the toxicity probability. Null or empty text scores the same as text with no vocabulary terms."""
        terms, machine = self.terms, self.machine

        def predict_probabilities(texts: list[bytes]) -> pa.Array:
            return pa.array(
                machine.probabilities(
                    *_lookup_feature_indices(terms, _hash_terms(texts))
                )
            )

        return make_text_udf(predict_probabilities, "double")(text)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a new JSON file."""
        params = {"terms": self.terms, **vars(self.machine)}
        write_json(
            spark,
            path,
            {name: np.asarray(values).tolist() for name, values in params.items()},
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Read a saved model."""
        params = read_json(spark, path, "the toxicity model")
        machine = FactorizationMachine(
            params["bias"],
            np.array(params["weights"]),
            np.array(params["factors"], ndmin=2),
        )
        return cls(np.array(params["terms"], np.int32), machine)


def score_documents(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 for toxic) for each input row.

    Scores depend only on the text, so ids may be null or duplicated and other columns are ignored. A score of exactly
    0.5 is classified as toxic. Empty input produces empty output.
    """
    scored_df = select_id_and_text(documents).select(
        "doc_id", model.score("text").alias("score")
    )
    return scored_df.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def drop_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out rows that ``score_documents`` classifies as toxic, preserving all columns."""
    return documents.where(model.score("text") < TOXICITY_THRESHOLD)


def _hash_terms(texts: list[bytes]) -> pa.ListArray:
    """Return the distinct 32-bit token hashes of each text."""
    tokens = TokenBatch.of(texts, ALPHANUMERIC_TOKEN_CLASSES)
    term_sets = [
        distinct(hashes)
        for hashes in np.split(tokens.hashes.astype(np.int32), tokens.bounds[1:-1])
    ]
    return to_list_array(
        np.concatenate(term_sets),
        counts_to_offsets([len(hashes) for hashes in term_sets]),
    )


def _lookup_feature_indices(
    vocabulary: np.ndarray, term_lists: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return feature indices and list offsets for the term hashes, dropping those not in ``vocabulary``."""
    hashes, offsets = from_list_array(term_lists)
    indices = find_sorted_indices(vocabulary, hashes)
    matched_positions = np.flatnonzero(indices >= 0)
    return indices[matched_positions].astype(np.int32), np.searchsorted(
        matched_positions, offsets
    )


def _sample_labelled_terms(
    documents: DataFrame, labels: DataFrame, settings: ToxicityTrainingSettings
) -> pa.Table:
    """Collect a training sample of ``terms``, ``toxic`` and ``place``, a sort key independent of the storage layout."""
    require_columns(labels, ("doc_id", "toxic"), "the labels")
    labels = labels.select("doc_id", F.col("toxic").cast("boolean")).dropna()
    sizes_df = documents.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).alias("bytes")
    )
    candidates = hash_sample(
        materialize(sizes_df.join(labels, "doc_id")), settings.max_documents, "doc_id"
    ).toArrow()
    sampled_labels = candidates.filter(
        np.cumsum(candidates["bytes"].to_numpy()) <= settings.max_bytes
    ).select(["doc_id", "toxic"])
    sampled_labels = documents.sparkSession.createDataFrame(
        sampled_labels.group_by(sampled_labels.column_names).aggregate([])
    )
    terms = make_text_udf(_hash_terms, "array<int>")("text")
    sort_key = F.xxhash64("doc_id", "text", "toxic")
    sample_df = documents.join(F.broadcast(sampled_labels), "doc_id")
    return sample_df.select(
        terms.alias("terms"), "toxic", sort_key.alias("place")
    ).toArrow()


def _select_informative_terms(
    sample: pa.Table, max_terms: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top terms and their scores, ranked by log-likelihood ratio against the base toxicity rate."""
    terms, doc_counts = np.unique(
        from_list_array(sample["terms"])[0], return_counts=True
    )
    toxic_docs = sample["terms"].filter(sample["toxic"])
    toxic_doc_counts = np.bincount(
        np.searchsorted(terms, from_list_array(toxic_docs)[0]), minlength=len(terms)
    )
    base_rate = (len(toxic_docs) + 1) / (len(sample) + 2)
    toxic_rate = (toxic_doc_counts + base_rate) / (doc_counts + 1)
    llr_scores = doc_counts * (
        toxic_rate * np.log(toxic_rate / base_rate)
        + (1 - toxic_rate) * np.log((1 - toxic_rate) / (1 - base_rate))
    )
    top_indices = np.sort(np.argsort(-llr_scores, kind="stable")[:max_terms])
    return terms[top_indices], llr_scores[top_indices]
