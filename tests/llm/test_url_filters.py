"""Test URL filtering by site rules and patterns, and check that the token index misses no matches."""

import random
import re

import pytest
from pyspark.sql import functions as F

from meterlake.llm import queries
from meterlake.llm.url_filters import compile_patterns, index_rules, evaluate_urls
from meterlake.operators import lookup
from meterlake.sources.literals import literal_table
from tests.llm.brute_force import site_verdict
from tests.llm.corpus import PAGE_SCHEMA, read_shared_rows, table, with_clashing_columns
from tests.support import assert_same_rows, get_data_dir, make_df, collect_sorted_rows

EDGE_CASE_URLS = [
    None,
    "",
    "example.net/en/",
    "://net/",
    "http://example.net",
    "http://example.net?next=/en/",
    "HTTP://WWW.Example.NET/en/1#top",
    "http://example.net/EN/",
    "http://notexample.net/en/",
    "http://example.network/",
    "http://example.net:8080/",
    "http://examplexcom/de/",
    "http://É.org/fr/\nline",
    "http://a.com/?to=http://b.net/",
    "http://a.com/b.net/",
    "http://a.com#.net/",
    "http://" + "sub." * 20_000 + "example.com/de/" + "x/" * 20_000,
]


def run_url_filters(spark, pages_df, site_rules=(), patterns=()):
    site_rules_df = literal_table(
        spark, site_rules, "host string, path string, action string"
    )
    return evaluate_urls(
        pages_df,
        site_rules_df,
        literal_table(spark, patterns, "pattern string, action string"),
    )


def make_pages_df(spark, urls):
    return table(spark, [(n, url, None) for n, url in enumerate(urls)], PAGE_SCHEMA)


def test_applies_site_rules_then_falls_back_to_patterns_on_shared_pages(spark):
    expected = []
    for page_id, url in read_shared_rows("sf0.01", "pages", "page_id", "url"):
        host, path, rule, action = site_verdict(url, queries.SITE_RULES)
        blocklist_match = re.search(r"\b(casino|bets|adult|pills|spam|ads)\b", host)
        expected.append(
            (
                page_id,
                host,
                path,
                rule,
                action or ("block" if blocklist_match else "allow"),
            )
        )
    assert_same_rows(
        collect_sorted_rows(
            queries.url_verdicts(spark, get_data_dir("sf0.01")).drop("pattern")
        ),
        expected,
    )


@pytest.mark.parametrize("urls", [EDGE_CASE_URLS, []], ids=["odd", "empty"])
def test_handles_edge_case_urls_and_duplicate_pages(spark, urls):
    rows = [(n or None, url, None) for n, url in enumerate(urls)] * 2
    site_rules = [
        *queries.SITE_RULES,
        *queries.SITE_RULES,
        (None, "/", "block"),
        ("com", "/", None),
    ]
    result_df = run_url_filters(
        spark,
        with_clashing_columns(table(spark, rows, PAGE_SCHEMA)),
        site_rules,
        [(None, "block")],
    )
    verdicts = [
        (page_id, *site_verdict(url, queries.SITE_RULES)) for page_id, url, _ in rows
    ]
    expected = [(*row, action or "allow") for *row, action in verdicts]
    assert_same_rows(
        collect_sorted_rows(result_df, "page_id", "host", "path", "rule", "verdict"),
        expected,
    )


@pytest.mark.parametrize("broadcast_bytes", [lookup.BROADCAST_LIMIT_BYTES, 0])
def test_token_index_matches_brute_force(spark, monkeypatch, broadcast_bytes):
    def matches_pattern(pattern: str, target: str) -> bool:
        body = pattern.removeprefix("||").removesuffix("|")
        regex = "".join(
            {"*": ".*", "^": r"(^|$|[\W_])"}.get(character, re.escape(character))
            for character in body
        )
        start = r"^([^/?]*\.)?" * pattern.startswith("||")
        end = "$" * pattern.endswith("|")
        return bool(re.search(start + regex + end, target, re.IGNORECASE))

    monkeypatch.setattr(lookup, "BROADCAST_LIMIT_BYTES", broadcast_bytes)
    rng = random.Random(3)
    parts = ["ad", "Ads", "x1", "shop", ".", ".", "/", "-", "_", "+"]
    targets = ["".join(rng.choices(parts, k=8)) for _ in range(400)]
    bodies = (
        "".join(rng.choices([*parts, "*", "^", "^"], k=rng.randint(3, 5)))
        for _ in range(200)
    )
    patterns = [
        rng.choice(["", "", "||"]) + body + rng.choice(["", "", "|"]) for body in bodies
    ]
    pages_df = make_pages_df(spark, [f"http://{target}" for target in targets])
    result_df = run_url_filters(
        spark, pages_df, patterns=[(pattern, "block") for pattern in patterns]
    )
    longest_matches = [
        max(
            ((len(p), p) for p in patterns if matches_pattern(p, target)),
            default=(0, None),
        )[1]
        for target in targets
    ]
    assert (
        collect_sorted_rows(result_df, "page_id", "pattern")
        == list(enumerate(longest_matches))
        and len(set(longest_matches)) > 30
    )


def test_precedence_is_site_rule_then_longest_pattern_then_block(spark):
    pages_df = make_pages_df(
        spark,
        [
            "http://good.org/casino/",
            "http://b.org/casino/royale",
            "http://b.org/one/two",
        ],
    )
    patterns = [
        ("^casino^", "block"),
        ("^casino^royale|", "allow"),
        ("/two", "allow"),
        ("/one", "block"),
    ]
    result_df = run_url_filters(spark, pages_df, [("good.org", "/", "allow")], patterns)
    assert collect_sorted_rows(result_df, "page_id", "verdict") == [
        (0, "allow"),
        (1, "allow"),
        (2, "block"),
    ]


def test_indexes_each_rule_by_its_rarest_complete_token(spark):
    rules_df = compile_patterns(
        make_df(
            spark, pattern=["||www.shop.com/never", "never*seen"], action=["block"] * 2
        )
    )
    tokens_df = make_df(spark, token=["www"] * 3 + ["com"] * 5 + ["shop"] * 2 + [""])
    index_df = index_rules(rules_df, tokens_df)
    assert collect_sorted_rows(index_df, "rule", "token") == [
        ("never*seen", ""),
        ("||www.shop.com/never", "shop"),
    ]


def test_rejects_unknown_action(spark):
    with pytest.raises(Exception, match="must allow or block"):
        run_url_filters(
            spark, make_pages_df(spark, ["http://a.org/"]), [("org", "/", "deny")]
        ).select(F.max("verdict")).collect()
