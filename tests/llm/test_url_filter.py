"""Test URL filter rules and their propagation to aliases. All pages are synthetic."""

import random
import re
from urllib.parse import urljoin

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from coverlake.llm import queries
from coverlake.llm.url_filter import filter_urls, build_rule_table
from coverlake.llm.urls import extract_alias_links, resolve_url
from tests.llm.corpus import stored_rows
from tests.llm.test_simhash import ASCII_LOWERCASE_TABLE, find_connected_components
from tests.support import data_dir, evaluate, sort_rows, collect_sorted_rows

VERDICT_COLUMNS = ("page_id", "host", "path", "rule", "verdict")


def make_pages_df(spark, rows):
    schema = pa.schema({"page_id": pa.int64(), "url": pa.string(), "html": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    conflicting_columns = dict.fromkeys(
        ["host", "rule", "verdict", "node"], lit("extra")
    )
    return spark.createDataFrame(table).withColumns(conflicting_columns)


def expected_verdict(url: str | None, rules=queries.URL_RULES) -> tuple:
    match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (
        (match[1].translate(ASCII_LOWERCASE_TABLE), match[2]) if match else ("", "")
    )
    matching_rules = [
        rule
        for rule, (domain, slash, path_prefix) in (
            (rule, rule.partition("/")) for rule in rules
        )
        if f".{host}".endswith(f".{domain}") and path.startswith(slash + path_prefix)
    ]
    rule = max(
        matching_rules,
        key=lambda rule: (len(rule), rules[rule] == "allow"),
        default=None,
    )
    return host, path, rule, rules.get(rule, "allow")


def make_canonical_link(url: str) -> str:
    return f'<link rel="canonical" href="{url}">'


def test_rules_match_brute_force_on_edge_case_urls(spark):
    rules = queries.URL_RULES | {"a.b.net/x": "block", "b.net/x/y": "allow"}
    rules["deep.a.b.net"] = "block"
    urls = [None, "", "example.org/es/", "://", "http://org", "http://ORG/"]
    urls += ["x://Ä.EXAMPLE.org/es/1"]
    urls += [
        "http://badexample.org/es/",
        "http://example.org/ES/",
        "http://example.org:80/es/",
    ]
    urls += [
        "http://a.com?u=http://b.com/de/",
        "http://a.com/de/#x",
        "http://a.b.net/x/y",
    ]
    urls += [
        "http://deep.a.b.net",
        f"http://{'a.' * 20_000}com/de/{'x' * 99_999}",
        "a://com/de/\n",
    ]
    rows = [*((n, url, None) for n, url in enumerate(urls)), *[(None, urls[6], "")] * 2]
    verdicts_df = filter_urls(
        make_pages_df(spark, rows), build_rule_table(spark, rules)
    )
    assert collect_sorted_rows(verdicts_df, *VERDICT_COLUMNS) == sort_rows(
        (id, *expected_verdict(url, rules)) for id, url, _ in rows
    )


def test_extracts_links_from_tags_ignoring_comments_and_scripts(spark):
    cases = {
        "<LINK href='/a?x=1&amp;y=2' REL=canonical>": ["/a?x=1&y=2"],
        """<meta http-equiv="Refresh" content="0; URL='/b'">""": ["/b"],
        '<link rel="stylesheet" href="/canonical"><meta http-equiv=refresh content=5>': [],
        f"<!-- {make_canonical_link('/c')} --><script>'{make_canonical_link('/d')}'</script>{make_canonical_link('/e')}": [
            "/e"
        ],
        f"<!--{'x' * 500_000}": [],
    }
    assert evaluate(spark, lambda html: extract_alias_links(col(html)), cases) == list(
        cases.values()
    )


def test_relative_link_resolution_matches_urljoin(spark):
    base_url = "https://example.net/a/b/c.html?q=1"
    links = ["d", "../d?x=1", "./d/", "/d", "//example.com/d", "?p=2", "../../../d"]
    links.append("http://example.com/")
    resolved = evaluate(
        spark, lambda link: resolve_url(lit(base_url), col(link)), links
    )
    assert resolved == [urljoin(base_url, link) for link in links]


def test_block_propagates_to_aliases_unless_one_is_allowed(spark):
    rows = [
        (
            1,
            "http://mirror.net/a",
            make_canonical_link("https://example.org/es/uncrawled"),
        ),
        (2, "https://mirror.net/a?utm_source=feed#top", None),
        (3, "http://mirror.net/a?page=2", None),
        (4, None, make_canonical_link("http://mirror.net/a")),
        (5, None, None),
        (6, "http://shop.com/de/x", make_canonical_link("http://mirror.net/b")),
        (7, "http://shop.com/fr/x", make_canonical_link("http://mirror.net/b")),
        (8, "http://mirror.net/b", make_canonical_link("b")),
    ]
    verdicts_df = filter_urls(
        make_pages_df(spark, rows), build_rule_table(spark, queries.URL_RULES)
    )
    assert collect_sorted_rows(verdicts_df, "page_id", "verdict", "inherited_rule") == [
        (1, "block", "example.org/es/"),
        (2, "block", "example.org/es/"),
        (3, "allow", None),
        (4, "block", "example.org/es/"),
        (5, "allow", None),
        (6, "block", None),
        (7, "allow", None),
        (8, "allow", "com/fr/"),
    ]


def test_redirect_chains_cycles_and_hub_match_brute_force(spark):
    rng = random.Random(1)
    hosts = rng.choices(["a.net/", "a.com/de/", "a.org/"], [40, 3, 1], k=400)
    urls = [f"http://{host}{n}" for n, host in enumerate(hosts)]
    edges = [(rng.choice(urls[:300]), rng.choice(urls[:300])) for _ in range(170)]
    edges += [(url, urls[-1]) for url in urls[300:]]
    redirects_df = spark.createDataFrame(
        pa.table(list(zip(*edges)), ["url", "target_url"])
    )
    pages_df = make_pages_df(spark, [(n, url, None) for n, url in enumerate(urls)])
    verdicts_df = filter_urls(
        pages_df, build_rule_table(spark, queries.URL_RULES), redirects_df
    )

    direct_verdicts = {
        url: verdict
        for url in urls
        for *_, rule, verdict in [expected_verdict(url)]
        if rule
    }
    assert dict(collect_sorted_rows(verdicts_df, "url", "verdict")) == {
        url: direct_verdicts.get(url)
        or min(
            map(direct_verdicts.get, component & direct_verdicts.keys()),
            default="allow",
        )
        for url, component in find_connected_components(urls, edges).items()
    }


def test_accepts_empty_tables_but_rejects_unknown_verdict(spark):
    pages_df = make_pages_df(spark, [(1, "http://a.com/de/", None)])
    assert (
        filter_urls(
            pages_df.limit(0), build_rule_table(spark, queries.URL_RULES)
        ).collect()
        == []
    )
    unmatched_df = filter_urls(pages_df, build_rule_table(spark, {}))
    assert collect_sorted_rows(unmatched_df, "rule", "verdict") == [(None, "allow")]
    with pytest.raises(ValueError, match="verdict"):
        filter_urls(pages_df, build_rule_table(spark, {"com/": "deny"}))


def test_report_matches_brute_force(spark):
    source_rows = sorted(stored_rows("pages", "page_id", "url", scale="sf0.01"))
    report_df = queries.url_verdicts(spark, data_dir("sf0.01"))
    assert collect_sorted_rows(report_df, *VERDICT_COLUMNS) == [
        (page_id, *expected_verdict(url)) for page_id, url in source_rows
    ]
