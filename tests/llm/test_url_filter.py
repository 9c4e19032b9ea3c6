import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scenelake.llm import queries
from scenelake.llm.globs import GlobAutomaton, escape
from scenelake.llm.url_filter import (
    SiteRule,
    UrlPolicy,
    canonical_url,
    drop_blocked,
    judge_urls,
)
from tests.llm import brute_force
from tests.llm.support import (
    collect_sorted_by_id,
    read_sample_column,
    with_clashing_columns,
)
from tests.support import find_exchanges, physical_plan

GLOB_TO_REGEX = {
    "a": "a",
    "é": "é",
    "/": "/",
    "?": "[^/]",
    "a*": "a[^/]*",
    "/**": "/.*",
    "[a-c]": "[a-c]",
    "[!a]": "[^a]",
}
POLICY = UrlPolicy(queries.SITE_RULES)


def pages(spark, urls):
    return spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")


@settings(deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(list(GLOB_TO_REGEX)), max_size=5), max_size=60),
    st.lists(st.text("abé/", max_size=7), max_size=20),
)
def test_glob_automaton_matches_equivalent_regexes(patterns, texts):
    regexes = ["".join(map(GLOB_TO_REGEX.get, tokens)) for tokens in patterns]
    expected = [
        next((i for i, regex in enumerate(regexes) if re.fullmatch(regex, text)), -1)
        for text in texts
    ]
    assert (
        GlobAutomaton(["".join(tokens) for tokens in patterns])
        .first_match(texts)
        .tolist()
        == expected
    )


def test_automaton_states_carry_across_bitset_words():
    hosts = [f"host{i}" + "x" * (i % 150) for i in range(500)]
    automaton = GlobAutomaton([f"*.{host}/**" for host in hosts])
    assert automaton.words > 500
    assert automaton.first_match(
        [*(f"www.{host}/a/b" for host in hosts), "host1x/"]
    ).tolist() == [*range(500), -1]


def test_escaped_pattern_matches_literally():
    assert GlobAutomaton([escape("a*[b]?\\")]).first_match(
        ["a*[b]?\\", "aabc\\"]
    ).tolist() == [0, -1]


@pytest.mark.parametrize(
    ("host", "path", "canonical"),
    [
        ("user:pw@site.example.:8080", "", "site.example/"),
        ("site.example", "//a/./b/../%57p-admin/", "site.example/a/wp-admin/"),
        ("site.example", "/../../x", "site.example/x"),
    ],
)
def test_canonical_url_normalizes_obfuscated_urls(host, path, canonical):
    assert canonical_url(host, path) == canonical


def test_applies_longest_matching_site_rule_and_falls_back_to_patterns(spark):
    cases = {
        "https://WWW.Example.NET/en/1?x=/de/#y": ("example.net/en/", "allow"),
        "https://example.net/EN/1": ("net/", "block"),
        "https://myexample.net/en/1": ("net/", "block"),
        "https://example.net": (None, "allow"),
        "https://example.net:80/": (None, "allow"),
        "https://planet/": (None, "allow"),
        "x://org/fr/": ("org/fr/", "allow"),
        "https://a.example?next=://b.net/": (None, "allow"),
        "https://casino.example.org/fr/": ("org/fr/", "allow"),
        "https://CASINO.example.org/en/": (None, "block"),
        "https://a.example/casino": (None, "allow"),
        f"https://a.example/{'é/' * 20_000}setup.%45XE?v=1": (None, "block"),
        "example.net/en/": (None, "allow"),
        "": (None, "allow"),
        None: (None, "allow"),
    }
    result_df = judge_urls(with_clashing_columns(pages(spark, cases)), POLICY)
    assert collect_sorted_by_id(result_df, "rule", "verdict", key="page_id") == list(
        cases.values()
    )
    expected = [
        brute_force.match_site_rule(url, queries.SITE_RULES)[:3] for url in cases
    ]
    assert (
        collect_sorted_by_id(result_df, "host", "path", "rule", key="page_id")
        == expected
    )


def test_block_rule_wins_length_tie_and_allowed_rows_are_unchanged(spark):
    policy = UrlPolicy(
        [SiteRule("allow", "a.org", "/"), SiteRule("block", "org", "/x/")], blocked=()
    )
    pages_df = with_clashing_columns(
        pages(spark, ["http://a.org/x/", "http://a.org/y/", None])
    )
    assert (
        drop_blocked(pages_df.union(pages_df), policy).collect()
        == pages_df.collect()[1:] * 2
    )
    assert judge_urls(pages(spark, []), policy).collect() == []


def test_sample_report_matches_brute_force_without_reading_html_or_shuffling(
    spark, sample_dir
):
    report_df = queries.url_verdicts(spark, sample_dir)
    rows = collect_sorted_by_id(
        report_df, "host", "path", "rule", "verdict", key="page_id"
    )
    for url, (*actual, verdict) in zip(
        read_sample_column(sample_dir, "pages", "url", "page_id"), rows, strict=True
    ):
        *expected, rule_verdict = brute_force.match_site_rule(url, queries.SITE_RULES)
        assert actual == expected and verdict == (rule_verdict or verdict)
    assert "html" not in physical_plan(report_df) and not find_exchanges(
        physical_plan(report_df)
    )
