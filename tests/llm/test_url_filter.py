"""Tests for URL rules and their propagation across aliases, using synthetic sites and pages."""

import re

from offermill.llm import queries
from offermill.llm.url_filter import apply_url_rules, extract_page_aliases
from tests.builders import collect_sorted

RULES_SCHEMA = "host STRING, path STRING, verdict STRING"
ALIASES_SCHEMA = "url STRING, target STRING"


def reference_url_verdict(url, rules):
    url_match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (
        (url_match[1].encode().lower().decode(), url_match[2])
        if url_match
        else ("", "")
    )
    matching_rules = [
        (len(domain + prefix), domain + prefix, verdict)
        for domain, prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return host, path, *max(matching_rules, default=(0, None, "allow"))[1:]


def test_url_verdicts_match_reference(spark, corpus_dir):
    pages = collect_sorted(
        queries.read_table(spark, corpus_dir, "pages"), "page_id", "url"
    )
    expected = [
        (page_id, *reference_url_verdict(url, queries.URL_RULES), None)
        for page_id, url in pages
    ]
    assert collect_sorted(queries.url_verdicts(spark, corpus_dir)) == expected


def test_apply_url_rules_handles_edge_cases(spark):
    urls = [
        None,
        None,
        "",
        "example.org/es/",
        "://",
        "http://example.org",
        "http://org/",
    ]
    urls += [
        "HTTP://A.Example.ORG/en/10?x=/es/#y",
        "x://notexample.org/es/",
        "x://example.org/ES/",
    ]
    urls += ["x://É.com/de/\n", "x://a.com:80/de/", "x://a.com?u=x://b.com/de/"]
    urls += [f"x://{'a.' * 9000}com/de/"] * 2
    pages_df = spark.createDataFrame([(url,) for url in urls], "url STRING")
    pages_df = pages_df.selectExpr("*", "1 AS rule", "2 AS _key", "3 AS node")
    rules_df = spark.createDataFrame(
        [*queries.URL_RULES * 2, (None, "/", "block")], RULES_SCHEMA
    )
    aliases_df = spark.createDataFrame(
        [(None, "x://a.com/de/"), ("", "x://a.com/de/")], ALIASES_SCHEMA
    )
    actual = apply_url_rules(pages_df, rules_df, aliases_df).collect()
    assert len(actual) == len(urls)
    for row in actual:
        assert (row.host, row.path, row.rule, row.verdict) == reference_url_verdict(
            row.url, queries.URL_RULES
        )
        assert (row["_key"], row.node) == (2, 3)
    assert (
        apply_url_rules(
            pages_df.limit(0), rules_df.limit(0), aliases_df.limit(0)
        ).collect()
        == []
    )


def test_blocks_propagate_to_aliases_unless_explicitly_allowed(spark):
    rules = [
        ("bad.test", None, "block"),
        ("good.test", "/", "allow"),
        ("good.test", "/", "block"),
    ]
    chain = [f"http://hop.test/{n}" for n in range(200)]
    edges = [*zip(chain, chain[1:]), (chain[-1], "https://BAD.test/x#top")]
    edges += [
        ("http://good.test/", chain[0]),
        ("http://beyond.test/", "http://good.test/"),
    ]
    edges += [
        ("http://a.test/", "http://b.test/"),
        ("http://b.test/", "http://a.test/"),
    ]
    expected = {
        "https://hop.test/0#part": ("block", "bad.test"),
        "http://hop.test/0?other": ("allow", None),
        "http://good.test/": ("allow", None),
        "http://beyond.test/": ("block", "bad.test"),
        "http://a.test/": ("allow", None),
    }
    pages_df = spark.createDataFrame([(url,) for url in expected], "url STRING")
    aliases_df = spark.createDataFrame(edges, ALIASES_SCHEMA)
    verdicts_df = apply_url_rules(
        pages_df, spark.createDataFrame(rules, RULES_SCHEMA), aliases_df
    )
    assert {
        row.url: (row.verdict, row.alias_rule) for row in verdicts_df.collect()
    } == expected


def test_extracts_aliases_from_html(spark):
    expected_targets = {
        '<link rel="canonical" href="https://b.test/?a=1&amp;b=2">': "https://b.test/?a=1&b=2",
        "<LINK href='../up' REL=Canonical>": "http://a.test/up",
        '<meta content="0; URL=\'//c.test/\'" http-equiv="Refresh">': "http://c.test/",
        "<link rel=stylesheet href=s.css><link rel=canonical href=page>": "http://a.test/dir/page",
        '<link rel="canonical" href="http://[broken">': None,
    }
    html_without_aliases = [
        None,
        "",
        "a canonical refresh",
        '<meta http-equiv="refresh" content="30">',
    ]
    link = "<link rel=canonical href=x>"
    html_without_aliases += [f"<!-- {link} -->", f"<script>'{link}'</script>"]
    rows = [
        (f"http://a.test/dir/{n}", html)
        for n, html in enumerate([*expected_targets, *html_without_aliases])
    ]
    aliases_df = extract_page_aliases(
        spark.createDataFrame(rows, "url STRING, html STRING")
    )
    assert [target for _, target in collect_sorted(aliases_df)] == list(
        expected_targets.values()
    )
