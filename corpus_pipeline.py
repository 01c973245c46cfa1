"""Build training shards from raw documents: filter toxicity, deduplicate, decontaminate, mix sources, and shard.

Each stage takes a SparkSession, the previous stage's output, and the data directory containing the labels and
benchmark tables. All stages preserve the input columns, regardless of their names, and return an empty DataFrame for
empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from tillcast.llm import jobs
from tillcast.llm.decontamination import drop_contaminated
from tillcast.llm.jaccard import drop_near_duplicates
from tillcast.llm.mixing import round_robin_weights, mix_documents
from tillcast.llm.sharding import ShardTable, shard_rows
from tillcast.llm.toxicity import drop_toxic
from tillcast.runtime import materialize
from tillcast.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows classified as toxic by a model trained on the labels in ``sf_dir``. Null text is scored as empty."""
    return drop_toxic(docs, jobs.fit_toxicity(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ID in each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles).

    Rows with no words or a null ID are retained. Rows with the same ID and text are deduplicated to one row.
    """
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows where benchmark 13-grams cover at least 5% of the words. Rows with no words are retained."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample whole rows, each at most twice, to 150% of the word count with round-robin source weights 3, 1 and 2.

    Null counts as a separate source, duplicate rows are sampled separately, and rows with no words are excluded.
    """
    return mix_documents(
        docs, round_robin_weights(jobs.SOURCE_WEIGHTS), jobs.MIX_SETTINGS
    )


def split_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or overwrite the ``slot`` and ``shard`` columns. Rows with the same ID, including null, share a shard."""
    return shard_rows(docs, ShardTable.of(jobs.SHARDS))


STAGES = [
    ("toxicity", remove_toxic),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_to_weights),
    ("sharding", split_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to shared storage."""
    docs = jobs.read_documents(spark, sf_dir)
    for _, stage_fn in STAGES:
        docs = materialize(stage_fn(spark, docs, sf_dir))
    return docs
