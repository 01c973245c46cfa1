"""Tests for the corpus pipeline using synthetic documents and edge-case rows."""

from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from tests.llm.corpora import (
    generate_text,
    replace_random_words,
    with_conflicting_columns,
)
from tests.support import write_with_reference_schema
from tillcast.runtime import create_local_dataframe, materialize

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
QUESTION = generate_text(20, 999)
# Nonsense word used as a placeholder for an insult.
TOXIC_WORD = "grobnik"


@pytest.fixture(scope="module")
def folder(tiny_data, tmp_path_factory):
    """Write the input tables and return their directory.

    Documents 0 to 59 are clean. The rest are toxic, exact or near duplicates, or contain the benchmark question.
    """
    clean = [generate_text(120, seed) for seed in range(60)]
    toxic = [f"{generate_text(120, seed)} {TOXIC_WORD}" for seed in range(100, 130)]
    duplicates = [clean[0], clean[0], replace_random_words(clean[1], 1, 0), toxic[0]]
    texts = [*clean, *toxic, *duplicates, f"{generate_text(100, 200)} {QUESTION}"]
    tables = {
        "documents": [
            {"doc_id": i, "text": text, "source": "abc"[i % 3]}
            for i, text in enumerate(texts)
        ],
        "labels": [{"doc_id": i, "toxic": int(i >= 60)} for i in range(10, 85)],
        "benchmark": [{"item_id": 0, "text": QUESTION}],
    }
    path = tmp_path_factory.mktemp("corpus")
    for name, records in tables.items():
        write_with_reference_schema(path, name, records, tiny_data)
    return str(path)


@pytest.fixture(scope="module")
def rows(spark, folder):
    return corpus_pipeline.run(spark, folder).collect()


def test_shards_contain_only_clean_documents_in_target_mix(rows):
    sample_counts = Counter(row.doc_id for row in rows)
    assert set(sample_counts) <= set(range(60)) and max(sample_counts.values()) == 2
    assert Counter(row.source for row in rows) == {"a": 40, "b": 17, "c": 33}
    assert len({(row.doc_id, row.shard) for row in rows}) == len(sample_counts) == 57


def test_output_is_unchanged_by_executor_data_loss_before_each_write(
    spark, folder, rows, monkeypatch
):
    jsc = spark.sparkContext._jsc
    original_write = DataFrameWriter.parquet
    intercepted_paths = []

    def drop_executor_data_and_write(writer, path, **options):
        spark_env = jsc.sc().env()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in jsc.getPersistentRDDs():
            spark_env.blockManager().master().removeRdd(rdd_id, True)
        intercepted_paths.append(path)
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", drop_executor_data_and_write)
    assert Counter(corpus_pipeline.run(spark, folder).collect()) == Counter(rows)
    assert len(intercepted_paths) > len(corpus_pipeline.STAGES)


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_edge_case_rows_and_empty_input(spark, folder, name):
    duplicate_row = (3, generate_text(30, 0), "en", "a", 1)
    rows = [
        (None,) * 5,
        (1, None, None, "a", None),
        (2, "", "", "", 0),
        duplicate_row,
        duplicate_row,
    ]
    rows += [
        (4, " ".join(map(str, range(200_000))), "en", None, -1),
        (None, "nameless", "en", "a", 8),
    ]
    input_df = with_conflicting_columns(create_local_dataframe(spark, rows, SCHEMA))
    run_stage = dict(corpus_pipeline.STAGES)[name]
    expected = {
        "jaccard_join": {None: 2, 1: 1, 2: 1, 3: 1, 4: 1},
        "mixing": {None: 2, 3: 4, 4: 1},
    }.get(name, Counter(row[0] for row in rows))

    result_df = materialize(run_stage(spark, input_df, folder))
    assert sorted(result_df.columns) == sorted(input_df.columns)
    assert Counter(row.doc_id for row in result_df.collect()) == expected
    assert materialize(run_stage(spark, input_df.limit(0), folder)).isEmpty()
