import pytest

from tests.llm.corpora import (
    collect_by_id,
    create_documents_df,
    generate_text,
    generate_words,
    with_conflicting_columns,
)
from tillcast.llm.decontamination import (
    ContaminationRule,
    drop_contaminated,
    find_contamination,
)
from tillcast.runtime import create_local_dataframe

QUESTION = [f"{word}{index}" for index, word in enumerate(generate_words(30, 0))]


def create_benchmark_df(spark, rows):
    return create_local_dataframe(spark, rows, "item_id long, text string")


@pytest.mark.parametrize("automaton_bytes", [2**22, 1200])
def test_span_offsets_refer_to_original_text(spark, automaton_bytes):
    reformatted = " ,\n".join(word.replace("a", "A") for word in QUESTION[2:17])
    texts = [
        f"😀é «x» {reformatted}! and Short-Item.",
        " ".join(QUESTION[:12]),
        " ".join(QUESTION[12:20]),
        "unshort item, short items",
        " ".join(QUESTION + QUESTION),
    ]
    items = [
        (2, " ".join(QUESTION)),
        (10, "short item"),
        (10, "short item"),
        (3, " ".join(QUESTION[3:16])),
    ]
    rule = ContaminationRule(automaton_bytes=automaton_bytes)
    actual = collect_by_id(
        find_contamination(
            create_documents_df(spark, texts).coalesce(1),
            create_benchmark_df(spark, items),
            rule,
        )
    )
    assert [texts[0][span.start : span.end] for span in actual[0].spans] == [
        reformatted,
        "Short-Item",
    ]
    assert (actual[0].n_words, actual[0].n_hit, actual[0].item_ids) == (
        20,
        17,
        ["10", "2", "3"],
    )
    assert [actual[doc_id].n_hit for doc_id in (1, 2, 3)] == [0, 0, 0]
    assert actual[4].spans == [(0, 60, 0, len(texts[4]))]


def test_ngrams_do_not_cross_document_boundaries(spark):
    documents = create_local_dataframe(
        spark, [(1, "a short"), (2, "item b")], "doc_id long, text string"
    ).coalesce(1)
    result_df = find_contamination(
        documents, create_benchmark_df(spark, [(1, "short item")])
    )
    assert [row.n_hit for row in result_df.collect()] == [0, 0]


def test_ngrams_do_not_cross_benchmark_field_boundaries(spark):
    benchmark = create_local_dataframe(
        spark,
        [("q1", "what is it", "a pear")],
        "item_id string, question string, answer string",
    )
    documents = create_documents_df(spark, ["A pear!", "it a"])
    actual = collect_by_id(
        find_contamination(
            documents, benchmark, ContaminationRule(fields=("question", "answer"))
        )
    )
    assert (actual[0].item_ids, actual[1].item_ids) == (["q1"], [])


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "needle " + "hay " * 19),
        (4, "needle " + "hay " * 20),
        (5, generate_text(300_000, 1) + " needle"),
        (6, "nameless"),
        (6, "nameless"),
        (None, "needle"),
    ]
    documents = with_conflicting_columns(create_documents_df(spark, rows))
    benchmark = create_benchmark_df(
        spark, [(1, "needle"), (2, None), (3, "?!"), (None, "nameless")]
    )
    result_df = find_contamination(documents, benchmark)
    assert result_df.count() == len(rows)
    assert {
        row.doc_id: (row.n_words, row.n_hit, row.item_ids, row.contaminated)
        for row in result_df.collect()
    } == {
        1: (0, 0, [], False),
        2: (0, 0, [], False),
        3: (20, 1, ["1"], True),
        4: (21, 1, ["1"], False),
        5: (300_001, 1, ["1"], False),
        6: (1, 1, [], True),
        None: (1, 1, ["1"], True),
    }
    clean_df = drop_contaminated(documents, benchmark)
    assert clean_df.columns == documents.columns and sorted(
        collect_by_id(clean_df)
    ) == [1, 2, 4, 5]


def test_handles_empty_inputs(spark):
    assert find_contamination(
        create_documents_df(spark, []), create_benchmark_df(spark, [(1, "a")])
    ).isEmpty()
    assert (
        drop_contaminated(
            create_documents_df(spark, ["a"]), create_benchmark_df(spark, [])
        ).count()
        == 1
    )
