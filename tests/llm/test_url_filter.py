"""Tests for URL filtering with rules indexed in sorted digest arrays."""

import random

import pytest

from rollbook.llm import url_filter
from rollbook.llm.queries import URL_RULES, page_verdicts
from rollbook.llm.sql import PAGE_VERDICTS
from rollbook.llm.url_filter import index_url_rules, with_url_verdicts
from tests.llm.support import with_conflicting_columns
from tests.support import assert_matches_sql, to_multiset

RULES_SCHEMA = "host string, path string, verdict string"

# Synthetic URLs with their expected host, path, rule and verdict.
CASES = [
    ("https://example.com/en/1", "example.com", "/en/1", "example.com/en/", "block"),
    (
        "HTTP://A.B.Example.COM/en/?x",
        "a.b.example.com",
        "/en/",
        "example.com/en/",
        "block",
    ),
    (
        "http://www.example.com/en/#top",
        "www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("http://example.com/en", "example.com", "/en", "com/", "allow"),
    ("http://example.com", "example.com", "", None, "allow"),
    ("http://example.net?to=/es/", "example.net", "", None, "allow"),
    ("http://example.net:80/es/", "example.net:80", "/es/", None, "allow"),
    ("x://É.net/fr/a://b.com/\n", "É.net", "/fr/a://b.com/\n", "net/fr/", "block"),
    (
        "://" + "a." * 50_000 + "net/es/",
        "a." * 50_000 + "net",
        "/es/",
        "net/es/",
        "block",
    ),
    ("example.com/en/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def create_urls_df(spark, urls):
    return spark.createDataFrame([(url,) for url in urls], "url string")


def test_default_rules_handle_edge_case_urls_and_conflicting_columns(spark):
    index = index_url_rules(spark.createDataFrame(URL_RULES, RULES_SCHEMA))
    urls_df = with_conflicting_columns(
        create_urls_df(spark, [case[0] for case in CASES]), "host", "rule", "best"
    )
    verdicts_df = with_url_verdicts(urls_df, index).select(
        "url", "host", "path", "rule", "verdict", "best"
    )
    assert to_multiset(verdicts_df) == to_multiset((*case, "extra") for case in CASES)
    assert not with_url_verdicts(create_urls_df(spark, []), index).collect()


@pytest.mark.parametrize("digest_bits", [64, 2])
def test_multi_file_index_matches_brute_force_even_with_digest_collisions(
    spark, monkeypatch, digest_bits
):
    monkeypatch.setattr(url_filter, "RULES_PER_FILE", 30)
    rng = random.Random(1)

    def generate_host_and_path(max_labels: int, max_path_chars: int) -> tuple[str, str]:
        host = ".".join(rng.choices("abcd", k=rng.randint(2, max_labels)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, max_path_chars)))

    rules = {
        generate_host_and_path(3, 4): rng.choice(["allow", "block"]) for _ in range(100)
    }
    expected = []
    for host, path in (generate_host_and_path(5, 6) for _ in range(500)):
        matches = [
            (h, p)
            for h, p in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        best_match = max(
            matches, key=lambda rule: (len("".join(rule)), len(rule[0])), default=None
        )
        expected.append(
            (
                f"http://{host}{path}",
                best_match and "".join(best_match),
                rules.get(best_match, "block"),
            )
        )
    rules_df = spark.createDataFrame(
        [(*rule, verdict) for rule, verdict in rules.items()], RULES_SCHEMA
    )
    urls_df = create_urls_df(spark, [url for url, _, _ in expected])
    verdicts_df = with_url_verdicts(
        urls_df, index_url_rules(rules_df, digest_bits), default="block"
    )
    assert to_multiset(verdicts_df.select("url", "rule", "verdict")) == to_multiset(
        expected
    )


def test_handles_edge_case_rules_and_empty_rule_set(spark):
    rules = [
        ("Both.org", "/", "allow"),
        ("both.org", "/", "block"),
        ("whole.org", None, "block"),
    ]
    rules += [("bare.org", "ads", "block"), (None, "/", "block"), ("org", "/", None)]
    urls_df = create_urls_df(
        spark, ["x://both.org/", "x://whole.org", "x://bare.org/ads/1", "x://else.org/"]
    )
    for rule_set, expected in ((rules, ["block"] * 3 + ["allow"]), ([], ["allow"] * 4)):
        verdicts_df = with_url_verdicts(
            urls_df, index_url_rules(spark.createDataFrame(rule_set, RULES_SCHEMA))
        )
        assert [row.verdict for row in verdicts_df.collect()] == expected


def test_sample_page_verdicts_match_sql(spark, sample):
    assert_matches_sql(page_verdicts(spark, sample), sample, PAGE_VERDICTS)
