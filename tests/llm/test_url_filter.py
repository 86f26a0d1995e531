from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quejario import duckdb_sql
from quejario.llm import queries
from quejario.llm.url_filter import ALLOW, BLOCK, Rule, RuleTrie, apply_url_rules
from tests.builders import make_df
from tests.comparing import assert_matches_sql, assert_same_rows

HOSTS = st.text("ab.", min_size=1, max_size=5)
PATHS = st.text("ab/", max_size=5)
RULES = st.builds(Rule, st.sampled_from([ALLOW, BLOCK]), HOSTS, PATHS)


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(RULES, max_size=40), st.lists(st.tuples(HOSTS, PATHS), max_size=20))
def test_trie_lookup_matches_brute_force(rules, urls):
    def get_precedence(rule: Rule) -> tuple:
        return len(rule.host), len(rule.path), rule.verdict == BLOCK

    trie = RuleTrie(rules)
    for host, path in urls + [(f"a.{rule.host}", f"{rule.path}a/") for rule in rules]:
        matches = [
            r
            for r in rules
            if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)
        ]
        assert trie.longest_match(host, path) == max(
            matches, key=get_precedence, default=None
        )


def test_applies_url_rules_to_known_examples(spark):
    deep_path = "/en/" + "x/" * 50_000
    expected = [
        (
            "http://A.Example.COM/en/1?x",
            "a.example.com",
            "/en/1",
            "example.com/en/",
            BLOCK,
        ),
        (
            "x://m.www.example.com/en/",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        ("http://example.com/en", "example.com", "/en", "com/", ALLOW),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", ALLOW),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", ALLOW),
        ("http://example.com?to=http://net/es/", "example.com", "", None, ALLOW),
        ("http://É.net:80/es/#/", "É.net:80", "/es/", None, ALLOW),
        ("://net/fr/\nx", "net", "/fr/\nx", "net/fr/", BLOCK),
        (
            f"http://example.com{deep_path}",
            "example.com",
            deep_path,
            "example.com/en/",
            BLOCK,
        ),
        ("example.net/es/", "", "", None, ALLOW),
        ("", "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
    ]
    pages_df = make_df(
        spark, "url string, host int", [(url, 1) for url, *_ in expected]
    )
    assert_same_rows(apply_url_rules(pages_df, queries.URL_RULES), expected)
    assert apply_url_rules(pages_df, [], BLOCK).where(
        "verdict = 'block'"
    ).count() == len(expected)
    assert apply_url_rules(pages_df.limit(0), queries.URL_RULES).collect() == []


def test_huge_path_segment_is_compared_only_up_to_rule_length():
    rules = [Rule(ALLOW, "com", "/"), Rule(BLOCK, "com", "/xx")]
    assert RuleTrie(rules).longest_match("a.com", "/" + "x" * 5_000_000) == rules[1]


def test_rejects_rule_with_unknown_verdict():
    with pytest.raises(ValueError):
        RuleTrie([Rule("deny", "example.com")])


def test_query_matches_reference_sql(spark, sample_dir):
    result_df = queries.url_verdicts(spark, sample_dir)
    assert_matches_sql(result_df, duckdb_sql.load_statement("url_verdicts"), sample_dir)
