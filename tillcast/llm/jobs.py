"""Jobs that run the corpus operators on the tables in a data directory, with production defaults."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm.decontamination import ContaminationRule, find_contamination
from tillcast.llm.documents import filter_by_ids
from tillcast.llm.embeddings import CosineRule, link_embeddings
from tillcast.llm.jaccard import JaccardJoin, JaccardRule
from tillcast.llm.lines import LineRule, drop_duplicate_lines
from tillcast.llm.mixing import MixSettings, round_robin_weights, compute_mix_stats
from tillcast.llm.passages import PassageRule, remove_duplicate_passages
from tillcast.llm.quality import ImportanceModel, resample
from tillcast.llm.sharding import ShardTable, shard_rows
from tillcast.llm.toxicity import (
    ToxicityModel,
    ToxicityTrainingSettings,
    score_documents,
)
from tillcast.llm.urls import (
    ALLOW,
    BLOCK,
    UrlClassifier,
    UrlRule,
    UrlTrainingSettings,
    classify_urls,
)
from tillcast.sources.outputs import publish
from tillcast.sources.tables import read_table

SHARDS = 64
MIX_SETTINGS = MixSettings(scale=1.5, max_epochs=2, shards=SHARDS)
SOURCE_WEIGHTS = (3, 1, 2)
URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)

_LABEL_FOLDS = 5


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``documents`` table from a data directory."""
    return read_table(spark, folder, "documents", ("doc_id", "text"))


def group_similar_documents(
    spark: SparkSession,
    data_dir: str,
    *,
    rule: JaccardRule = JaccardRule(shingle_words=4, threshold=0.85),
) -> DataFrame:
    """Cluster near-duplicate documents by shingle similarity and label each with the smallest id in its cluster."""
    return JaccardJoin.of(read_documents(spark, data_dir), rule).components()


def report_contamination(
    spark: SparkSession, data_dir: str, *, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Report each document's overlap with ``benchmark``, with the exact spans and a digest of the matched item ids."""
    contamination = find_contamination(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark"), rule
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        "spans",
    )


def shard_documents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    shards: int = SHARDS,
) -> DataFrame:
    """Write the documents as balanced shards with a manifest of shard sizes. Adding shards reassigns few documents."""
    sharded = shard_rows(read_documents(spark, data_dir), ShardTable.of(shards))
    with publish(spark, output_dir) as output:
        written_df = output.write_table("documents", sharded, partition_by=["shard"])
        size_aggs = F.count("*").alias("n_documents"), F.sum(
            F.octet_length("text")
        ).alias("n_bytes")
        output.write_table("manifest", written_df.groupBy("shard").agg(*size_aggs))
        output.report(shards=shards)
    return written_df


def filter_urls(
    spark: SparkSession,
    data_dir: str,
    *,
    training: UrlTrainingSettings = UrlTrainingSettings(),
) -> DataFrame:
    """Allow or block each URL in ``pages`` by rule, falling back to a classifier trained on ``url_labels``."""
    return compute_url_verdicts(
        read_table(spark, data_dir, "pages"),
        read_table(spark, data_dir, "url_labels"),
        training,
    )


def compute_url_verdicts(
    pages: DataFrame,
    url_labels: DataFrame,
    training: UrlTrainingSettings = UrlTrainingSettings(),
) -> DataFrame:
    """Compute the ``filter_urls`` result from DataFrames of pages and labelled URLs."""
    classified = classify_urls(
        pages, UrlClassifier.fit(url_labels, training), URL_RULES
    )
    return classified.select("page_id", "host", "path", "rule", "verdict", "score")


def dedup_lines(
    spark: SparkSession, data_dir: str, *, rule: LineRule = LineRule()
) -> DataFrame:
    """Remove lines within the configured edit distance of an earlier line in the corpus."""
    return drop_duplicate_lines(read_documents(spark, data_dir), rule)


def score_toxicity(
    spark: SparkSession,
    data_dir: str,
    *,
    training: ToxicityTrainingSettings = ToxicityTrainingSettings(),
) -> DataFrame:
    """Score every document for toxicity. One fifth of the ids are held out from training for evaluation."""
    scored = score_documents(
        read_documents(spark, data_dir), fit_toxicity(spark, data_dir, training)
    )
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def fit_toxicity(
    spark: SparkSession,
    folder: str,
    training: ToxicityTrainingSettings = ToxicityTrainingSettings(),
) -> ToxicityModel:
    """Fit a toxicity model on a data directory's ``labels`` table, excluding the holdout set."""
    labels = read_table(spark, folder, "labels", ("doc_id", "toxic")).where(
        ~_is_held_out()
    )
    return ToxicityModel.fit(read_documents(spark, folder), labels, training)


def mix_sources(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    weights: Sequence[float] = SOURCE_WEIGHTS,
    settings: MixSettings = MIX_SETTINGS,
) -> DataFrame:
    """Sample a weighted mix of the sources and return each document's sampled word count and shards.

    Weights are assigned to sources round-robin. If ``output_dir`` is set, the shuffled shards are written there along
    with this result.
    """
    mix_args = read_documents(spark, data_dir), round_robin_weights(weights), settings
    columns = ["doc_id", "size", "source_size", "target", "taken", "source", "shards"]
    if not output_dir:
        return compute_mix_stats(*mix_args).select(columns)
    with publish(spark, output_dir) as output:
        mix_stats = compute_mix_stats(
            *mix_args,
            store=lambda sampled: output.write_table(
                "documents", sampled, partition_by=["shard"]
            ),
        )
        return output.write_table("mix_sources", mix_stats.select(columns))


def dedup_passages(
    spark: SparkSession, data_dir: str, *, rule: PassageRule = PassageRule()
) -> DataFrame:
    """Remove long passages that are near duplicates of text in an earlier document."""
    return remove_duplicate_passages(read_documents(spark, data_dir), rule)


def dedup_embeddings(
    spark: SparkSession, data_dir: str, *, rule: CosineRule = CosineRule()
) -> DataFrame:
    """Cluster the vectors in ``embeddings`` by cosine similarity and keep one per cluster."""
    return link_embeddings(read_table(spark, data_dir, "embeddings"), rule)


def select_by_quality(
    spark: SparkSession, data_dir: str, *, share: float = 0.85, seed: int = 0
) -> DataFrame:
    """Select a fraction of the documents by importance resampling, targeting those ``labels`` marks as high quality."""
    documents = read_documents(spark, data_dir)
    positive_labels = read_table(
        spark, data_dir, "labels", ("doc_id", "quality")
    ).where(F.col("quality") == 1)
    return resample(
        documents,
        ImportanceModel.fit(filter_by_ids(documents, positive_labels), documents),
        share,
        seed,
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % _LABEL_FOLDS == 0
