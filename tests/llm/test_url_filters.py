"""Tests for URL rules and their propagation across aliases. All URLs and pages are synthetic."""

import re
from urllib.parse import urljoin

from pyspark.sql import functions as F

from spendloom.llm import queries, urls
from spendloom.llm.url_filters import RESULT_COLUMNS, filter_urls, create_rules_df
from tests.llm.support import assert_extra_columns_preserved, with_clashing_columns
from tests.support import assert_same_rows, create_df, read_raw_rows

PAGE_SCHEMA = "page_id BIGINT, url STRING, html STRING"


def reference_rule_match(url: str | None) -> tuple:
    parts = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (parts[1].encode().lower().decode(), parts[2]) if parts else ("", "")
    matching_rules = [
        (domain + prefix, verdict)
        for verdict, domain, prefix in queries.URL_RULES
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return (
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, "allow")),
    )


def make_canonical_html(target: str) -> str:
    return f'<head><link href="{target}" rel="canonical"></head>'


def test_edge_case_urls_use_longest_matching_rule(spark):
    page_urls = [None, "", "example.org/es/", "://", "x://org/", "x://org", "x:///es/"]
    page_urls += [
        "HTTP://A.Example.ORG/es/1?q#f",
        "x://example.org/ES/",
        "x://example.org/en/12",
    ]
    page_urls += ["x://notexample.org/es/", "x://example.org:80/es/"]
    page_urls += ["x://É.com/de/", "x://com?/de/"]
    page_urls += [
        "x://a.net/go?to=x://b.com/de/",
        "x://a.com/de/" + "long" * 50_000,
        "x://org/",
    ]
    pages_df = with_clashing_columns(
        create_df(spark, PAGE_SCHEMA, [(None, url, None) for url in page_urls])
    )
    result_df = filter_urls(pages_df, create_rules_df(spark, queries.URL_RULES))
    assert_extra_columns_preserved(result_df, RESULT_COLUMNS)
    expected = [(url, *reference_rule_match(url), None) for url in page_urls]
    assert_same_rows(result_df.select("url", *RESULT_COLUMNS), expected)


def test_blocks_propagate_to_aliases_unless_one_is_explicitly_allowed(
    spark, nothing_is_small
):
    rules = [("block", "bad.test", "/"), ("allow", "good.test", "/")]
    rules += [("block", "tie.test", "/"), ("allow", "tie.test", "/")]
    meta_refresh = "<META content='0; URL=//hop.test/0' http-equiv=Refresh>"
    ignored_links = f"<!-- {make_canonical_html('x://bad.test/')} --><script>{make_canonical_html('x://bad.test/')}</script>"
    cases = {
        "http://a.test/1": (
            "x" * 500_000 + make_canonical_html("https://BAD.test/x#top"),
            "block",
        ),
        "http://a.test/in/2": (make_canonical_html("../1"), "block"),
        "http://a.test/1?other": ("", "allow"),
        "http://b.test/": (meta_refresh, "block"),
        "http://c.test/": (
            make_canonical_html("http://bad.test/y")
            + make_canonical_html("//good.test/"),
            "allow",
        ),
        "http://bad.test/y": (None, "block"),
        "http://good.test/": (make_canonical_html("http://bad.test/y"), "allow"),
        "http://d.test/": (ignored_links, "allow"),
        "http://tie.test/": (make_canonical_html("/"), "allow"),
        None: (make_canonical_html("http://bad.test/"), "allow"),
    }
    cases |= {
        f"http://hub.test/{n}": (make_canonical_html("http://b.test/"), "block")
        for n in range(900)
    }
    hops = [(f"http://hop.test/{n}", f"/{n + 1}") for n in range(12)]
    redirects_df = create_df(
        spark,
        "url STRING, target STRING",
        [*hops, ("x://bad.test/z", "x://hop.test/12")],
    )
    pages_df = create_df(
        spark, PAGE_SCHEMA, [(n, url, cases[url][0]) for n, url in enumerate(cases)]
    )
    result_df = filter_urls(pages_df, create_rules_df(spark, rules), redirects_df)
    assert_same_rows(
        result_df.select("url", "verdict"), [(url, cases[url][1]) for url in cases]
    )
    assert result_df.where("url = 'http://c.test/'").first().alias_rule == "good.test/"


def test_relative_url_resolution_matches_urljoin(spark):
    base_url = "http://a.test/b/c/d?q"
    relative_urls = "g ./g g/ /g //g/h ?y #s . .. ../g?x/../y ../../../g".split()
    cases_df = create_df(
        spark,
        "given STRING, url STRING",
        [(url, urljoin(base_url, url)) for url in relative_urls],
    )
    resolved_url = urls.normalize_url(urls.resolve_url(F.col("given"), F.lit(base_url)))
    assert_same_rows(
        cases_df.select("given", resolved_url),
        cases_df.select("given", urls.normalize_url(cases_df.url)),
    )


def test_empty_tables(spark):
    assert (
        filter_urls(
            create_df(spark, PAGE_SCHEMA, []), create_rules_df(spark, [])
        ).collect()
        == []
    )


def test_query_on_sample_data(spark, sample):
    pages = read_raw_rows(sample, "pages")
    expected = [
        (page["page_id"], *reference_rule_match(page["url"]), None) for page in pages
    ]
    assert_same_rows(queries.url_verdicts(spark, sample), expected)
