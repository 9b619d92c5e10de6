"""Tests for token-indexed URL filtering against brute-force rule matching. URLs are synthetic."""

import random
import re

import pytest

from rowtide.llm import plans, plans_sql
from rowtide.llm.url_filter import index_rules, classify_urls, build_rule_table
from rowtide.operators import small_side
from tests.llm.corpus import (
    sort_rows,
    query_sorted_rows,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support.builders import frame
from tests.support.results import collect_sorted_rows

PAGE_SCHEMA = "page_id bigint, url string"
EDGE_CASE_URLS = [
    None,
    "",
    "example.net/en/",
    "http://net/",
    "http://example.net",
    "http://EXAMPLE.Net/en/x",
    "http://example.net/EN/x",
    "http://example.net?/en/",
    "http://badexample.net/en/",
    "http://example.net:80/en/",
    "http://a.example.com/de/#x",
    "http://É\n.org/fr/\n",
    "http://a.example/?to=http://b.net/",
    "http://casino.org/fr/",
    "http://casino.org/de/" + "long/" * 50_000,
]


def lowercase_ascii(text):
    return text.encode().lower().decode()


def brute_force_url_filter(url, sites, patterns):
    parts = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (lowercase_ascii(parts[1]), parts[2]) if parts else ("", "")
    matches = []
    for rule, verdict in sites.items():
        rule_host, slash, rule_path = rule.partition("/")
        if f".{host}".endswith(f".{lowercase_ascii(rule_host)}") and path.startswith(
            slash + rule_path
        ):
            matches.append((True, len(rule), verdict == "block", rule, verdict))
    for rule, verdict in patterns.items():
        wildcards = {"*": ".*", "^": r"(?:\A|\Z|[^a-z0-9])"}
        regex = "".join(
            wildcards.get(char, re.escape(char)) for char in lowercase_ascii(rule)
        )
        if re.search(regex, lowercase_ascii(url or ""), re.DOTALL):
            matches.append((False, len(rule), verdict == "block", rule, verdict))
    return host, path, *(max(matches)[3:] if matches else (None, "allow"))


@pytest.mark.parametrize("broadcast_limit", [small_side.MAX_BROADCAST_ROWS, 1])
def test_verdicts_match_brute_force(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(small_side, "MAX_BROADCAST_ROWS", broadcast_limit)
    rng = random.Random(2)
    tokens = ["a", "ab", "B", "ads", "net", "x1"]

    def generate_fragment(separators, max_tokens):
        parts = (rng.choice(tokens) + rng.choice(separators) for _ in range(max_tokens))
        return "".join(parts)[: rng.randint(2 * max_tokens, 4 * max_tokens)]

    def assign_random_verdicts(rules):
        return {rule: rng.choice(["allow", "block"]) for rule in rules}

    sites = assign_random_verdicts(
        generate_fragment(".", 2).strip(".")
        + rng.choice(["", "/" + generate_fragment("/", 1)])
        for _ in range(30)
    )
    patterns = assign_random_verdicts(
        rng.choice("^/*.") + generate_fragment("^*./?+", 2) for _ in range(80)
    )
    urls = [
        f"http://{generate_fragment('.', 3).strip('.')}/{generate_fragment('/.?+', 3)}"
        for _ in range(400)
    ]
    pages = [
        *enumerate([*urls, *EDGE_CASE_URLS[:-1]]),
        (0, urls[0]),
        (0, urls[1]),
        (None, urls[2]),
    ]
    classified_df = classify_urls(
        with_conflicting_columns(frame(spark, PAGE_SCHEMA, *pages)),
        build_rule_table(spark, sites, patterns),
    )
    expected = [
        (page_id, *brute_force_url_filter(url, sites, patterns))
        for page_id, url in pages
    ]
    assert collect_sorted_rows(
        classified_df, "page_id", "host", "path", "rule", "verdict"
    ) == sort_rows(expected)
    assert len({row[3] for row in expected}) > 40


def test_indexes_rule_by_rarest_complete_token(spark):
    tokens_df = frame(
        spark, "token string", *zip(["example"] * 9 + ["net"] * 5 + ["en"] * 3)
    )
    rules_df = build_rule_table(
        spark, {"example.net/en/": "allow", "example.net/en": "allow"}, {"ad*": "block"}
    )
    assert collect_sorted_rows(index_rules(rules_df, tokens_df), "rule", "token") == [
        ("ad*", ""),
        ("example.net/en", "net"),
        ("example.net/en/", "en"),
    ]


def test_ignores_invalid_rules_and_handles_empty_input(spark):
    invalid_rules = [
        ("site", None, "block"),
        (None, "net/", "block"),
        ("site", "net/"),
        ("pattern", "", "block"),
    ]
    rules_df = frame(spark, "kind string, rule string, verdict string", *invalid_rules)
    assert collect_sorted_rows(
        classify_urls(frame(spark, PAGE_SCHEMA, (1, "http://net/")), rules_df),
        "verdict",
    ) == [("allow",)]
    assert classify_urls(
        frame(spark, PAGE_SCHEMA), build_rule_table(spark, {}, {})
    ).isEmpty()


def test_plan_prioritizes_site_rules_over_patterns(spark, busy_shop, tmp_path):
    urls = [
        *EDGE_CASE_URLS,
        *(url for (url,) in read_table_rows(busy_shop, "pages", "url")),
    ]
    frame(spark, PAGE_SCHEMA, *enumerate(urls)).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    classified_df = plans.url_verdicts(spark, str(tmp_path))
    site_verdicts_df = classified_df.selectExpr(
        "page_id", "host", "path", "rule", "if(rule IS NULL, NULL, verdict)"
    )
    assert collect_sorted_rows(site_verdicts_df) == query_sorted_rows(
        plans_sql.URL_VERDICTS_SQL, tmp_path
    )
    pattern_verdicts = set(
        collect_sorted_rows(classified_df.where("rule IS NULL"), "pattern", "verdict")
    )
    assert {(None, "allow"), ("^casino^", "block")} <= pattern_verdicts
    assert all(
        (verdict == "block") == bool(pattern) for pattern, verdict in pattern_verdicts
    )
