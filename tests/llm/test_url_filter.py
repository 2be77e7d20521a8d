"""Tests for URL filtering. All hosts, allowlists and blocklists here are synthetic."""

import random

import pytest

from rotorwatch.llm.queries import ALLOWED_URLS, BLOCKED_URLS, url_verdicts
from rotorwatch.llm.queries_sql import URL_VERDICTS
from rotorwatch.llm.url_filter import classify_urls, build_rule_table
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    sorted_rows,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, get_physical_plan

LONG_HOST = "a." * 50_000 + "net"
LONG_PATH = "/es" * 50_000
CASES = [
    (
        "https://WWW.Example.com/en/Page?x=/y#z",
        "www.example.com",
        "/en/Page",
        "www.example.com/en/",
        "allow",
    ),
    ("http://m.example.com/en/", "m.example.com", "/en/", "example.com/en/", "block"),
    ("http://example.com/en", "example.com", "/en", "com/", "allow"),
    ("http://example.com/EN/1", "example.com", "/EN/1", "com/", "allow"),
    ("http://notexample.com/en/1", "notexample.com", "/en/1", "com/", "allow"),
    ("http://example.com?next=/en/", "example.com", "", None, "allow"),
    ("http://example.com:8080/en/1", "example.com:8080", "/en/1", None, "allow"),
    ("x://Ä.NET/fr/a://b\n", "Ä.net", "/fr/a://b\n", "net/fr/", "block"),
    (f"://{LONG_HOST}{LONG_PATH}", LONG_HOST, LONG_PATH, "net/es/", "block"),
    ("file:///en/", "", "/en/", None, "allow"),
    ("example.com/en/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def make_pages_df(spark, urls):
    return spark.createDataFrame([(url,) for url in urls], "url string")


def test_classifies_pages_without_shuffling_or_reading_html(spark, corpus_dir):
    verdicts_df = url_verdicts(spark, str(corpus_dir))
    assert_matches_sql(verdicts_df, URL_VERDICTS, corpus_dir)
    assert "Exchange" not in get_physical_plan(
        verdicts_df
    ) and "html" not in get_physical_plan(verdicts_df)


def test_handles_edge_case_urls_and_conflicting_columns(spark):
    pages = with_conflicting_columns(
        make_pages_df(spark, [case[0] for case in CASES]), "HOST", "verdict"
    )
    classified_df = classify_urls(
        pages, build_rule_table(spark, ALLOWED_URLS, BLOCKED_URLS)
    )
    assert sorted_rows(
        classified_df.select("url", "host", "path", "rule", "verdict")
    ) == sorted_rows(CASES)
    assert_conflicting_columns_preserved(classified_df)


@pytest.mark.parametrize("trie_bytes", [1 << 20, 400])
def test_single_and_multiple_tries_match_brute_force_reference(spark, trie_bytes):
    rng = random.Random(1)

    def make_host_and_path() -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, 3)))
        return host, "".join(rng.choices(["/", "/x", "/xy"], k=rng.randrange(4)))

    rules = [
        (*make_host_and_path(), rng.choice(["allow", "block"])) for _ in range(100)
    ]
    expected = []
    for host, path in (make_host_and_path() for _ in range(500)):
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        best_rule = max(
            matching_rules,
            key=lambda rule: (len(rule[0] + rule[1]), len(rule[0]), rule[2] == "block"),
            default=None,
        )
        expected.append(
            (
                f"s://{host}{path}",
                *(
                    (best_rule[0] + best_rule[1], best_rule[2])
                    if best_rule
                    else (None, "block")
                ),
            )
        )
    incomplete_rules = [(None, "/", "block"), ("a", "/", None)]
    rules_df = spark.createDataFrame(
        rules + incomplete_rules, "host string, path string, verdict string"
    )
    classified_df = classify_urls(
        make_pages_df(spark, [url for url, *_ in expected]),
        rules_df,
        "block",
        trie_bytes=trie_bytes,
    )
    assert sorted_rows(classified_df.select("url", "rule", "verdict")) == sorted_rows(
        expected
    )


def test_handles_empty_rules_empty_input_and_invalid_verdict(spark):
    pages = make_pages_df(spark, ["http://a.com/"])
    assert sorted_rows(
        classify_urls(pages, build_rule_table(spark)).select("rule", "verdict")
    ) == [(None, "allow")]
    assert (
        classify_urls(pages.limit(0), build_rule_table(spark, ["com"])).collect() == []
    )
    with pytest.raises(ValueError, match="'maybe'"):
        classify_urls(
            pages,
            spark.createDataFrame([("com", "/", "maybe")], ["host", "path", "verdict"]),
        )
