"""Integration tests for the corpus jobs, checked against reference SQL where possible and held-out labels otherwise."""

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import generate_text, words_of
from tests.support import (
    assert_same_rows,
    copy_tables,
    read_arrow,
    run_sql,
    write_arrow,
)
from tillcast.cli import DEFAULT_SPARK_CONF, main
from tillcast.jobs import get_module_jobs
from tillcast.llm import jobs
from tillcast.llm.mixing import round_robin_weights, plan_mix
from tillcast.sources.outputs import latest
from tillcast.sources.tables import read_table

JOBS_BY_STATEMENT = {
    "similar_document_groups": jobs.group_similar_documents,
    "contamination_report": jobs.report_contamination,
    "source_targets": jobs.mix_sources,
}


@pytest.mark.parametrize("name", JOBS_BY_STATEMENT)
def test_job_matches_reference_sql(spark, small_data, name):
    expected = run_sql(name, small_data, packages=["llm"])
    assert_same_rows(
        JOBS_BY_STATEMENT[name](spark, small_data).select(expected.column_names),
        expected,
    )


def test_sampled_words_per_source_are_within_half_a_document_of_target(
    spark, small_data
):
    sources = jobs.mix_sources(spark, small_data).groupBy("source", "target")
    for source in sources.agg(
        F.sum("taken"), F.max("size"), F.bool_and(F.expr("taken <= 2 * size"))
    ).collect():
        _, target, sampled_words, max_doc_words, within_two_epochs = source
        assert abs(sampled_words - target) <= max_doc_words / 2 and within_two_epochs


def test_mix_report_matches_written_shards_and_plan(spark, tmp_path):
    rows = [
        (
            doc_id,
            generate_text(100 + doc_id, doc_id),
            ("web", "books", None)[doc_id % 3],
        )
        for doc_id in range(60)
    ]
    rows += [
        rows[0],
        rows[0],
        (None, "no id", "web"),
        (60, None, "web"),
        (61, "", None),
    ]
    write_arrow(
        tmp_path,
        "documents",
        pa.table(list(zip(*rows, strict=True)), ["doc_id", "text", "source"]),
    )
    report_df = jobs.mix_sources(spark, str(tmp_path), f"{tmp_path}/out")
    written_rows = read_table(
        spark, latest(spark, f"{tmp_path}/out").folder, "documents"
    ).collect()
    report_rows = report_df.collect()
    assert (
        sum(row.taken for row in report_rows)
        == sum(len(words_of(row.text)) for row in written_rows)
        > 0
    )
    assert sorted(shard for row in report_rows for shard in row.shards) == sorted(
        row.shard for row in written_rows
    )

    plan_df = plan_mix(
        jobs.read_documents(spark, str(tmp_path)),
        round_robin_weights(jobs.SOURCE_WEIGHTS),
        jobs.MIX_SETTINGS,
    )
    plan_df = plan_df.withColumns(
        {"taken": F.col("size") * F.size("shards"), "shards": F.sort_array("shards")}
    )
    assert sorted(report_rows, key=str) == sorted(
        plan_df.select(report_df.columns).collect(), key=str
    )


def test_shards_contain_each_document_once_and_match_manifest(
    spark, tiny_data, tmp_path
):
    main(
        [
            "shard_documents",
            tiny_data,
            "--output-dir",
            str(tmp_path),
            "--shards",
            "4",
            "--show",
            "0",
        ],
        get_module_jobs(jobs),
    )
    for key in DEFAULT_SPARK_CONF:
        spark.conf.unset(key)
    output_dir = latest(spark, str(tmp_path)).folder
    written_df = read_table(spark, output_dir, "documents")
    assert_same_rows(
        written_df.drop("slot", "shard"), read_arrow(tiny_data, "documents")
    )
    assert sorted(
        read_table(spark, output_dir, "manifest").drop("n_bytes").collect()
    ) == [
        (shard, written_df.where(F.col("shard") == shard).count()) for shard in range(4)
    ]


def test_toxicity_model_is_accurate_on_holdout_without_label_leakage(
    spark, large_data, tmp_path
):
    scores = jobs.score_toxicity(spark, large_data).checkpoint()
    eval_df = scores.where("held_out").join(
        read_table(spark, large_data, "labels"), "doc_id"
    )
    positive_rates = dict(eval_df.groupBy("toxic").avg("predicted").collect())
    assert positive_rates[1] > 0.8 and positive_rates[0] < 0.01

    labels = read_arrow(large_data, "labels")
    is_held_out = pc.is_in(labels["doc_id"], eval_df.toArrow()["doc_id"])
    flipped = pc.if_else(is_held_out, pc.subtract(1, labels["toxic"]), labels["toxic"])
    write_arrow(
        tmp_path, "labels", labels.drop_columns("toxic").append_column("toxic", flipped)
    )
    copy_tables(large_data, tmp_path, "documents")
    assert_same_rows(jobs.score_toxicity(spark, str(tmp_path)), scores)


def test_resampling_prefers_high_quality_documents_in_holdout(
    spark, large_data, tmp_path
):
    labels = read_arrow(large_data, "labels")
    write_arrow(tmp_path, "labels", labels[: len(labels) // 2])
    copy_tables(large_data, tmp_path, "documents")
    holdout_df = spark.createDataFrame(labels[len(labels) // 2 :])
    eval_df = jobs.select_by_quality(spark, str(tmp_path)).join(holdout_df, "doc_id")
    selection_rates = dict(
        eval_df.groupBy("quality").agg(F.avg(F.col("selected").cast("int"))).collect()
    )
    assert selection_rates[1] > 0.9 and selection_rates[0] < 0.4


def test_url_filter_uses_stored_labels(spark, small_data, tmp_path):
    urls = read_arrow(small_data, "pages").select(["url"])[:150]
    write_arrow(
        tmp_path,
        "url_labels",
        urls.append_column("blocked", pc.match_substring(urls["url"], "//blog.")),
    )
    copy_tables(small_data, tmp_path, "pages")
    actual = jobs.filter_urls(spark, str(tmp_path)).collect()
    assert len(actual) == len(read_arrow(small_data, "pages"))
    assert all(
        (row.verdict == "block") == row.host.startswith("blog.")
        for row in actual
        if row.host and not row.rule
    )
