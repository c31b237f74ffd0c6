"""Tests for rule-based URL classification with a model fallback. All URLs are synthetic."""

import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import assert_single_native_scan, with_conflicting_columns, words
from tests.support.comparing import assert_rows_equal
from tickdock.llm.datasets import read_corpus
from tickdock.llm.urls import ALLOW, BLOCK, UrlModel, UrlRule, classify_urls

RULES = [
    UrlRule(BLOCK, "net"),
    UrlRule.parse(ALLOW, "example.net/en/"),
    UrlRule.parse(BLOCK, "example.com/de/"),
]
ALLOW_ALL = UrlModel(-1.0, (0.0,))


def labelled(spark, rows):
    return spark.createDataFrame(rows, "url string, blocked boolean")


def generate_labeled_urls(seed):
    for name in words(60, seed):
        yield f"https://{name}-casino.example/{name}", True
        yield f"https://{name}.example/keygen/{name}", True
        yield f"https://{name}-library.example/{name}", False
        yield f"https://{name}.example/recipes/{name}", False


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = [
        (
            "https://WWW.Example.NET/en/x?y=/z",
            "www.example.net",
            "/en/x",
            "example.net/en/",
            ALLOW,
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", BLOCK),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", BLOCK),
        ("http://net/", "net", "/", "net/", BLOCK),
        ("http://net/", "net", "/", "net/", BLOCK),
        ("http://planet/", "planet", "/", None, ALLOW),
        ("http://a.net", "a.net", "", None, ALLOW),
        ("http://a.net?x=/", "a.net", "", None, ALLOW),
        (
            "x://Ä.example.com/de/\n#a://b",
            "Ä.example.com",
            "/de/\n",
            "example.com/de/",
            BLOCK,
        ),
        ("http://example.com:80/de/", "example.com:80", "/de/", None, ALLOW),
        ("http://a.net/" + "é" * 200_000, "a.net", "/" + "é" * 200_000, "net/", BLOCK),
        ("example.net/", "", "", None, ALLOW),
        ("", "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
    ]
    pages = spark.createDataFrame([case[:1] for case in cases], "url string")
    result_df = classify_urls(
        with_conflicting_columns(pages, "host", "Verdict"), ALLOW_ALL, RULES
    )
    assert_rows_equal(result_df.select("url", "host", "path", "rule", "verdict"), cases)
    assert classify_urls(pages.limit(0), ALLOW_ALL).collect() == []


def test_model_classifies_unseen_sites_by_host_and_path(spark):
    model = UrlModel.fit(
        labelled(
            spark, [*generate_labeled_urls("seen"), (None, True), ("http://a/", None)]
        )
    )
    held_out = labelled(spark, list(generate_labeled_urls("unseen")))
    result_df = classify_urls(held_out, model)
    assert result_df.filter((col("verdict") == BLOCK) != col("blocked")).count() == 0
    overridden_df = classify_urls(held_out, model, [UrlRule(ALLOW, "example")])
    assert overridden_df.filter(col("verdict") == BLOCK).count() == 0


@pytest.mark.parametrize(
    ("rows", "verdict"), [([], ALLOW), ([("http://a.example/", True)], BLOCK)]
)
def test_too_few_labels_produce_constant_model(spark, rows, verdict):
    pages = spark.createDataFrame([("http://b.example/",)], "url string")
    assert (
        classify_urls(pages, UrlModel.fit(labelled(spark, rows))).first().verdict
        == verdict
    )


def test_classification_uses_single_native_scan(spark, sample_data):
    assert_single_native_scan(
        classify_urls(read_corpus(spark, sample_data, "pages"), ALLOW_ALL, RULES)
    )
