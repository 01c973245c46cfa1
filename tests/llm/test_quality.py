import math
from collections import Counter

import pytest

from tests.llm.corpora import (
    collect_by_id,
    create_documents_df,
    generate_text,
    build_shingles,
    with_conflicting_columns,
)
from tillcast.llm.quality import ImportanceModel, resample


def extract_ngrams(text):
    return [
        (size, gram) for size in (1, 2) for gram in build_shingles(text.split(), size)
    ]


def test_log_weights_equal_target_to_raw_log_likelihood_ratio(spark):
    target = ["a b a", "b c"]
    raw = [*target, "c c d", "d a b e"]
    model = ImportanceModel.fit(
        create_documents_df(spark, target),
        create_documents_df(spark, raw),
        buckets=2**18,
        smoothing=0.1,
    )
    target_counts, raw_counts = (
        Counter(gram for text in texts for gram in extract_ngrams(text))
        for texts in (target, raw)
    )
    ratios = {
        gram: 0.9
        * (target_counts[gram] / target_counts.total())
        / (raw_counts[gram] / raw_counts.total())
        + 0.1
        for gram in raw_counts
    }
    expected = {
        doc_id: sum(math.log(ratios[gram]) for gram in extract_ngrams(text))
        for doc_id, text in enumerate(raw)
    }
    assert dict(
        model.weigh(create_documents_df(spark, raw)).collect()
    ) == pytest.approx(expected)


def test_samples_documents_in_proportion_to_weight(spark):
    documents = create_documents_df(spark, ["good", "poor"] * 20_000)
    model = ImportanceModel.fit(
        create_documents_df(spark, ["good", "good", "poor"]), documents, smoothing=1e-9
    )
    sample = resample(documents, model, share=0.025).where("selected").collect()
    assert len(sample) == 1000
    assert sum(row.doc_id % 2 == 0 for row in sample) == pytest.approx(800, abs=40)
    repartitioned_sample = (
        resample(documents.repartition(5), model, share=0.025)
        .where("selected")
        .collect()
    )
    assert sorted(repartitioned_sample) == sorted(sample)


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "same"),
        (3, "same"),
        (None, "nameless"),
        (4, generate_text(200_000, 0)),
    ]
    documents = with_conflicting_columns(create_documents_df(spark, rows))
    result_df = resample(
        documents,
        ImportanceModel.fit(documents.where("doc_id = 3"), documents),
        share=0.5,
    )
    rows_by_id = collect_by_id(result_df)
    assert rows_by_id[1].log_weight == rows_by_id[2].log_weight == 0
    assert (
        sorted(row.draw_no for row in result_df.collect()) == list(range(6))
        and result_df.where("selected").count() == 3
    )
    assert rows_by_id[3].selected and rows_by_id[4].draw_no == 5


def test_handles_empty_input(spark):
    empty_df = create_documents_df(spark, [])
    documents = create_documents_df(spark, ["a", "b"])
    model = ImportanceModel.fit(empty_df, documents)
    assert not model.log_ratios.any()
    assert resample(documents, model, share=0.5).where("selected").count() == 1
    assert resample(
        empty_df, ImportanceModel.fit(empty_df, empty_df), share=0.5
    ).isEmpty()
