import random

from tests.llm.corpora import collect_by_id, generate_words, with_conflicting_columns
from tests.support import get_physical_plan
from tillcast.llm.jobs import URL_RULES
from tillcast.llm.urls import (
    ALLOW,
    BLOCK,
    UrlClassifier,
    UrlRule,
    UrlTrainingSettings,
    classify_urls,
)
from tillcast.runtime import create_local_dataframe

BLOCK_ALL_CLASSIFIER = UrlClassifier((3,), [0.0, 0.0, 1.0])


def create_pages_df(spark, urls):
    return create_local_dataframe(spark, enumerate(urls), "page_id long, url string")


def generate_labelled_urls(spark, count, seed):
    """Generate synthetic URLs with unique hosts, labelled blocked for "casino" in the host or "warez" in the path."""
    rng, rows = random.Random(seed), []
    for name in generate_words(count, seed):
        host_keyword, path_keyword = rng.choices(
            ["casino", "warez", "garden", "news", "wiki"], k=2
        )
        url = f"https://{name}{host_keyword}{rng.randrange(99)}.example/{path_keyword}/{rng.randrange(999)}"
        rows.append((url, host_keyword == "casino" or path_keyword == "warez"))
    return create_local_dataframe(spark, rows, "url string, blocked boolean")


def test_classifier_is_accurate_on_unseen_urls_and_runs_in_jvm(spark):
    edge_cases_df = create_local_dataframe(
        spark,
        [(None, True), ("https://a.example/", None), ("", False)],
        "url string, blocked boolean",
    )
    classifier = UrlClassifier.fit(
        generate_labelled_urls(spark, 900, 0).union(edge_cases_df),
        UrlTrainingSettings(buckets=4096, max_examples=500),
    )
    classified_df = classify_urls(
        generate_labelled_urls(spark, 400, 1).checkpoint(), classifier
    )
    assert classified_df.where("(verdict = 'block') = blocked").count() >= 392
    assert not any(
        operator in get_physical_plan(classified_df)
        for operator in ("Python", "Arrow", "Exchange")
    )


def test_applies_longest_matching_rule_and_handles_edge_case_urls(spark):
    long_path = "/" + "é" * 500_000
    expected = {
        "http://WWW.Example.ORG/es/A?q#f": (
            "www.example.org",
            "/es/A",
            "example.org/es/",
            BLOCK,
        ),
        "https://example.org/en/19": (
            "example.org",
            "/en/19",
            "example.org/en/1",
            BLOCK,
        ),
        "https://example.org/en/2#/en/1": ("example.org", "/en/2", "org/", ALLOW),
        "https://notexample.org/es/": ("notexample.org", "/es/", "org/", ALLOW),
        "https://example.org?/es/": ("example.org", "", None, BLOCK),
        "x://É.com/fr/x://b.org/": ("É.com", "/fr/x://b.org/", "com/fr/", ALLOW),
        "https://a.com/FR/": ("a.com", "/FR/", None, BLOCK),
        "https://a.org:80/": ("a.org:80", "/", None, BLOCK),
        f"https://a.org{long_path}": ("a.org", long_path, "org/", ALLOW),
        "example.org/es/": ("", "", None, BLOCK),
        "": ("", "", None, BLOCK),
        None: ("", "", None, BLOCK),
    }
    results = classify_urls(
        with_conflicting_columns(create_pages_df(spark, [*expected, *expected])),
        BLOCK_ALL_CLASSIFIER,
        URL_RULES,
    ).collect()
    assert len(results) == 2 * len(expected)
    assert all(
        (row.host, row.path, row.rule, row.verdict) == expected[row.url]
        for row in results
    )


def test_block_rule_takes_precedence_on_tie(spark):
    rules = [UrlRule(ALLOW, "a.net", "/"), UrlRule(BLOCK, "net", "/xy")]
    assert (
        classify_urls(
            create_pages_df(spark, ["http://a.net/xy"]), BLOCK_ALL_CLASSIFIER, rules
        )
        .first()
        .rule
        == "net/xy"
    )


def test_handles_empty_input(spark):
    classifier = UrlClassifier.fit(generate_labelled_urls(spark, 0, 0))
    rows_by_id = collect_by_id(
        classify_urls(create_pages_df(spark, ["http://a.net/"]), classifier), "page_id"
    )
    assert (rows_by_id[0].score, rows_by_id[0].verdict) == (0.5, ALLOW)
    assert classify_urls(create_pages_df(spark, []), classifier).isEmpty()
