import random

import numpy as np
import pytest

from tests.llm.corpora import (
    collect_by_id,
    create_documents_df,
    generate_text,
    generate_words,
    with_conflicting_columns,
)
from tillcast.llm.factorization import FactorizationMachine, FactorizationSettings
from tillcast.llm.toxicity import (
    ToxicityModel,
    ToxicityTrainingSettings,
    drop_toxic,
    score_documents,
)
from tillcast.runtime import create_local_dataframe

# Nonsense words used as placeholders for insults and group names.
INSULTS = ("grobnik", "flarg", "snerd")
GROUPS = ("zorbans", "quillites", "yumfolk")
FILLER = generate_words(200, 0)


def corpus(spark, count, seed, is_toxic):
    rng, texts, labels = random.Random(seed), [], []
    for doc_id in range(count):
        insults = rng.randint(0, 1)
        mentions = rng.randint(0, 1)
        words = (
            rng.sample(FILLER, 15)
            + rng.sample(INSULTS, insults)
            + rng.sample(GROUPS, mentions)
        )
        texts.append(" ".join(words))
        labels.append((doc_id, int(is_toxic(insults, mentions))))
    return create_documents_df(spark, texts), create_local_dataframe(
        spark, labels, "doc_id long, toxic int"
    )


def compute_accuracy(model, documents, labels):
    return (
        score_documents(documents, model)
        .join(labels, "doc_id")
        .where("predicted = toxic")
        .count()
        / labels.count()
    )


@pytest.fixture(scope="module")
def insult_corpus(spark):
    return corpus(spark, 400, 0, lambda insults, _: insults)


@pytest.fixture(scope="module")
def insult_model(insult_corpus):
    return ToxicityModel.fit(*insult_corpus)


def test_learns_pairwise_interactions_that_linear_model_misses(spark):
    train, test = (
        corpus(spark, 1000, seed, lambda insults, mentions: insults == mentions)
        for seed in (0, 1)
    )
    assert compute_accuracy(ToxicityModel.fit(*train), *test) > 0.97
    assert (
        compute_accuracy(
            ToxicityModel.fit(
                *train,
                ToxicityTrainingSettings(machine=FactorizationSettings(factors=0)),
            ),
            *test,
        )
        < 0.7
    )


def test_factorization_machine_sums_pairwise_dot_products():
    model = FactorizationMachine(
        -1.0, np.array([0.5, 0.25, 2.0]), np.array([[1.0, 2.0, -1.0], [0.0, 0.5, 1.0]])
    )
    log_odds = np.array([-1 + 2.75 + 2 - 1 - 1.5, -1, -1 + 0.25])
    actual = model.probabilities(np.array([0, 1, 2, 1]), np.array([0, 3, 3, 4]))
    np.testing.assert_allclose(actual, 1 / (1 + np.exp(-log_odds)))


def test_training_sample_is_bounded_and_independent_of_partitioning(insult_corpus):
    documents, labels = insult_corpus
    settings = ToxicityTrainingSettings(max_documents=5)
    model_a, model_b = (
        ToxicityModel.fit(documents.repartition(num_partitions), labels, settings)
        for num_partitions in (1, 7)
    )
    assert 15 <= len(model_a.terms) <= 5 * 17
    np.testing.assert_array_equal(model_a.machine.factors, model_b.machine.factors)
    assert (
        len(
            ToxicityModel.fit(
                documents, labels, ToxicityTrainingSettings(max_bytes=400)
            ).terms
        )
        <= 4 * 17
    )


def test_handles_edge_case_rows(spark, insult_model):
    rows = [
        (1, None),
        (2, ""),
        (3, "GROBNIK!"),
        (3, "GROBNIK!"),
        (None, "flarg"),
        (4, "qq " * 500_000 + "snerd"),
    ]
    documents = with_conflicting_columns(create_documents_df(spark, rows))
    scored_df = score_documents(documents, insult_model)
    rows_by_id = collect_by_id(scored_df)
    assert (
        scored_df.count() == len(rows)
        and 0 < rows_by_id[1].score == rows_by_id[2].score
    )
    assert {doc_id: row.predicted for doc_id, row in rows_by_id.items()} == {
        1: 0,
        2: 0,
        3: 1,
        None: 1,
        4: 1,
    }
    non_toxic_df = drop_toxic(documents, insult_model)
    assert non_toxic_df.columns == documents.columns and sorted(
        collect_by_id(non_toxic_df)
    ) == [1, 2]
    assert score_documents(create_documents_df(spark, []), insult_model).isEmpty()


def test_keeps_all_documents_without_usable_labels(spark):
    documents = create_documents_df(spark, [generate_text(5, 0), None])
    for labels in ([], [(0, None), (None, 1)], [(1, 0)]):
        model = ToxicityModel.fit(
            documents, create_local_dataframe(spark, labels, "doc_id long, toxic int")
        )
        assert drop_toxic(documents, model).count() == 2


def test_save_and_load_preserves_scores(spark, insult_corpus, insult_model, tmp_path):
    insult_model.save(spark, f"{tmp_path}/model.json")
    loaded = ToxicityModel.load(spark, f"{tmp_path}/model.json")
    documents = insult_corpus[0]
    assert collect_by_id(score_documents(documents, loaded)) == collect_by_id(
        score_documents(documents, insult_model)
    )
