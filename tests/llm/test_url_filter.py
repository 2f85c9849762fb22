"""Tests for URL parsing, rule matching and vocabulary matching. All URLs are synthetic."""

import re
from random import Random

from ordermart.llm.queries import URL_RULES, url_verdicts
from ordermart.llm.tables import read_corpus_table
from ordermart.llm.url_filter import Rule, Vocabulary, classify_urls
from ordermart.workspace import create_local_dataframe
from tests.llm.corpus import collect_sorted_rows


def collect_url_verdicts(spark, urls, *columns, **options):
    pages_df = create_local_dataframe(
        spark, list(enumerate(urls)), "page_id bigint, url string"
    )
    return [
        row[1:]
        for row in collect_sorted_rows(
            classify_urls(pages_df, **options), "page_id", *columns
        )
    ]


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "https://WWW.Example.COM/en/1?x=/#y": (
            "www.example.com",
            "/en/1",
            "www.example.com/en/",
            "allow",
        ),
        "https://awww.example.com/en/": (
            "awww.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "https://notexample.com/en/casino": (
            "notexample.com",
            "/en/casino",
            "com/",
            "allow",
        ),
        "https://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "https://example.com?q=/en/": ("example.com", "", None, "allow"),
        "http://net/fr/a://b.com/": ("net", "/fr/a://b.com/", "net/fr/", "block"),
        "http://É.net:80/es/": ("É.net:80", "/es/", None, "allow"),
        "://a\nb.net/es/\n#": ("a\nb.net", "/es/\n", "net/es/", "block"),
        "casino.example.com/en/": ("", "", None, "block"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    assert collect_url_verdicts(
        spark, cases, "host", "path", "rule", "verdict", rules=URL_RULES
    ) == list(cases.values())


def test_block_rule_takes_precedence_on_tie(spark):
    rules = [Rule("block", "org"), Rule("allow", "org")]
    assert collect_url_verdicts(
        spark, ["http://a.org/"], "verdict", rules=rules, vocabulary=Vocabulary((), ())
    ) == [("block",)]


def test_blocks_on_one_strict_term_or_multiple_distinct_soft_terms(spark):
    cases = {
        "http://CASINO24.example/": (1, 0, "block"),
        "http://a.example/%63asino": (1, 0, "block"),
        "http://free-bets.example/": (0, 2, "block"),
        "http://free.example/free/free": (0, 1, "allow"),
        "http://essex.example/specialist/freeé": (0, 0, "allow"),
        "http://a.example/" + "x-" * 200_000 + "viagra": (1, 0, "block"),
    }
    assert collect_url_verdicts(
        spark, cases, "strict_hits", "soft_hits", "verdict"
    ) == list(cases.values())


def test_overlapping_terms_match_per_term_regex_search(spark):
    rng = Random(4)
    vocabulary = Vocabulary(
        ["abab"], ["a", "ab", "ba", "b-a", "abab"], blocking_weight=3
    )
    urls = ["".join(rng.choices("ab-1", k=14)) for _ in range(300)]
    expected = []
    for url in urls:
        terms = sorted(
            term
            for term in vocabulary.soft
            if re.search(f"(?<![ab]){term}(?![ab])", url)
        )
        expected.append(
            (terms, "block" if "abab" in terms or len(terms) >= 3 else "allow")
        )
    assert (
        collect_url_verdicts(spark, urls, "terms", "verdict", vocabulary=vocabulary)
        == expected
    )


def test_classifies_every_sample_page(spark, sample_dir):
    verdicts_df = url_verdicts(spark, sample_dir)
    assert collect_sorted_rows(verdicts_df, "page_id") == collect_sorted_rows(
        read_corpus_table(spark, sample_dir, "pages"), "page_id"
    )
    assert set(collect_sorted_rows(verdicts_df, "verdict")) == {("allow",), ("block",)}
