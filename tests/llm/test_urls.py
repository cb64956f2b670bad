"""URL filtering and token rule mining tests. All URLs are synthetic."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest

from rookery.llm import queries
from rookery.llm.urls import SiteRule, TokenRule, filter_urls, mine_token_rules
from tests.llm.support import check_and_collect, stored, with_conflicting_columns
from tests.support.frames import frame, collect_sorted_rows

LABELLED_URLS_SCHEMA = "url string, is_bad boolean"


def pages(spark, urls):
    return with_conflicting_columns(
        frame(spark, "url string, Host bigint", [(url, 1) for url in urls])
    )


def test_longest_matching_site_rule_takes_precedence(spark):
    cases = [
        ("http://a.com/x?y#z", "a.com", "/x", "com/", "allow"),
        (
            "http://Blog.EXAMPLE.com/en/1",
            "blog.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        (
            "ftp://m.www.example.com/en/",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://net/es/\n?u=http://a.com/", "net", "/es/\n", "net/es/", "block"),
        ("http://É.net:80/fr/", "É.net:80", "/fr/", None, "allow"),
        ("http://a.com?/", "a.com", "", None, "allow"),
        ("a.net/es/", "", "", None, "allow"),
        (f"x://h/{'a/' * 50_000}", "h", f"/{'a/' * 50_000}", None, "allow"),
        *[(None, "", "", None, "allow")] * 2,
    ]
    verdicts_df = filter_urls(
        pages(spark, [case[0] for case in cases]), queries.SITE_RULES
    )
    assert check_and_collect(
        verdicts_df, "url", "host", "path", "rule", "verdict"
    ) == Counter(cases)


def test_mining_finds_minimal_high_confidence_token_sets(tiny_tasks):
    long_path = "/".join(a + b for a in "abcdefgh" for b in "abcde")
    rows = [
        *[(f"http://pills.org/{i}", i > 0) for i in range(10)],
        *[(f"http://free.org/bets/{i}", True) for i in range(8)],
        *[(f"http://free.org/books/{i}", False) for i in range(20)],
        *[(f"http://news.org/bets/{i}", False) for i in range(20)],
        *[("http://rare.org/", True)] * 2,
        *[(f"http://news.org/{long_path}", i % 2 == 0) for i in range(40)],
        *[(None, True), ("http://pills.org/", None)],
    ]
    rules = mine_token_rules(
        with_conflicting_columns(frame(tiny_tasks, LABELLED_URLS_SCHEMA, rows))
    )
    assert rules == [(("host:free", "path:bets"), 8, 1.0), (("host:pills",), 9, 0.9)]


@pytest.mark.parametrize("mined_tokens", [1, 4, 10])
def test_mining_matches_brute_force_regardless_of_mined_tokens(
    tiny_tasks, mined_tokens
):
    rng = random.Random(3)
    paths = [
        set(rng.sample("abcdefghijklmn", rng.randint(1, 13))) for _ in range(150)
    ] * 2
    cases = [(path, path >= set("abc") or path >= set("mn")) for path in paths]
    coverage, support = Counter(), Counter()
    for path, is_bad in cases:
        tokens = sorted(["host:h", *(f"path:{word}" for word in path)])
        subsets = [
            subset for n in range(len(tokens)) for subset in combinations(tokens, n + 1)
        ]
        coverage.update(subsets)
        support.update(subsets if is_bad else [])
    confident_sets = [
        x for x, n in support.items() if n >= 5 and n / coverage[x] >= 0.8
    ]
    minimal_sets = []
    for tokens in sorted(confident_sets, key=len):
        if not any(map(set(tokens).issuperset, minimal_sets)):
            minimal_sets.append(tokens)
    assert {2, 3, 4} <= set(map(len, minimal_sets))

    rows = [(f"http://h/{'/'.join(path)}", is_bad) for path, is_bad in cases]
    rules = mine_token_rules(
        frame(tiny_tasks, LABELLED_URLS_SCHEMA, rows), mined_tokens=mined_tokens
    )
    assert sorted(rules) == sorted(
        (x, support[x], support[x] / coverage[x]) for x in minimal_sets
    )


@pytest.mark.parametrize("mined_tokens", [1, 10])
def test_mined_rule_length_is_not_capped(spark, mined_tokens):
    bad_url = "http://h/a/b/c/d/e"
    good_urls = [f"http://h/{'/'.join(path)}" for path in combinations("abcde", 4)]
    rows = [(url, url == bad_url) for url in [bad_url, *good_urls]] * 6
    rules = mine_token_rules(
        frame(spark, LABELLED_URLS_SCHEMA, rows), mined_tokens=mined_tokens
    )
    assert rules == [(tuple(f"path:{word}" for word in "abcde"), 6, 1.0)]
    verdicts = check_and_collect(
        filter_urls(pages(spark, [bad_url, *good_urls]), [], rules), "url", "verdict"
    )
    assert set(verdicts) == {(bad_url, "block"), *((url, "allow") for url in good_urls)}


def test_token_rules_decide_verdict_when_no_site_rule_matches(spark):
    rules = [TokenRule(("host:free", "path:bets"), 8, 1.0)]
    urls = [
        "http://FREE-stuff.io/x/bets",
        "http://free.io/books",
        "http://free.org/bets",
    ]
    verdicts_df = filter_urls(pages(spark, urls), [SiteRule("allow", "org")], rules)
    assert set(check_and_collect(verdicts_df, "url", "verdict", "token_rule")) == {
        (urls[0], "block", "host:free path:bets"),
        (urls[1], "allow", None),
        (urls[2], "allow", "host:free path:bets"),
    }


def test_empty_tables(spark):
    assert mine_token_rules(frame(spark, LABELLED_URLS_SCHEMA, [])) == []
    assert not filter_urls(pages(spark, [])).collect()


def test_url_verdicts_query_applies_site_rules(spark, corpus):
    urls = dict(stored(corpus, "pages", "page_id", "url"))
    rows = collect_sorted_rows(queries.url_verdicts(spark, corpus))
    assert [row[0] for row in rows] == sorted(urls)
    for page_id, host, path, rule, verdict, token_rule in rows:
        assert (
            host + path
            == re.split("[?#]", urls[page_id].partition("://")[2])[0].lower()
        )
        matching_rules = [
            (x.host + x.path, x.verdict)
            for x in queries.SITE_RULES
            if (host == x.host or host.endswith("." + x.host))
            and path.startswith(x.path)
        ]
        fallback = (None, "block" if token_rule else "allow")
        assert (rule, verdict) == max(
            matching_rules, key=lambda x: len(x[0]), default=fallback
        )
