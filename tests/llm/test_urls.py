"""Tests for URL rule matching and propagation across aliases. All URLs and pages are synthetic test data."""

import random
from collections import Counter

import pyarrow as pa
import pytest

from caregraph.llm.queries import URL_RULES
from caregraph.llm.urls import UrlRules, apply_url_rules, extract_page_links
from tests.helpers import to_multiset
from tests.llm.corpora import create_df


def create_pages_df(spark, rows):
    return create_df(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())


def make_canonical_link(url):
    return f'<link rel="canonical" href="{url}">'


@pytest.fixture(scope="module")
def rules(spark):
    return UrlRules.of(spark, URL_RULES)


def test_longest_matching_rule_takes_precedence(spark, rules):
    cases = {
        "https://A.Example.NET/de/x?y=/en/#z": (
            "a.example.net",
            "/de/x",
            "net/",
            "block",
        ),
        "http://example.net/en/": ("example.net", "/en/", "example.net/en/", "allow"),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "http://magnet/": ("magnet", "/", None, "allow"),
        "x://net/": ("net", "/", "net/", "block"),
        "http://É.org/fr/é": ("É.org", "/fr/é", "org/fr/", "allow"),
        "http://example.com/de": ("example.com", "/de", None, "allow"),
        "http://a.com?to=http://b.net/": ("a.com", "", None, "allow"),
        "http://"
        + "a." * 20_000
        + "net/": ("a." * 20_000 + "net", "/", "net/", "block"),
        "example.net/de/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "http://example.net": ("example.net", "", None, "block"),
        "https://me@example.com.:443/de/1": (
            "me@example.com.:443",
            "/de/1",
            None,
            "block",
        ),
    }
    rows = [(page_id, url, None) for page_id, url in enumerate(cases)]
    rows += [rows[0], (None, "x://net/", "")]
    verdicts_df = apply_url_rules(create_pages_df(spark, rows), rules).drop(
        "alias_rule"
    )
    assert to_multiset(verdicts_df) == to_multiset(
        [(page_id, *cases[url]) for page_id, url, _ in rows]
    )


def test_ties_resolve_to_allow_and_invalid_rules_are_ignored(spark):
    rule_rows = [
        ("a.com", "/x", "block"),
        ("A.com", "/x", "allow"),
        ("b.com", None, "block"),
        (None, "/", "block"),
    ]
    pages_df = create_pages_df(
        spark,
        [
            (1, "http://a.com/x", None),
            (2, "http://b.com", None),
            (3, "http://c.com/", None),
        ],
    )
    verdicts_df = apply_url_rules(
        pages_df, UrlRules.of(spark, [*rule_rows, ("c.com", "/", None)])
    )
    assert to_multiset(verdicts_df.select("page_id", "verdict")) == to_multiset(
        [(1, "allow"), (2, "block"), (3, "allow")]
    )


def test_extracts_links_from_markup_variants_and_ignores_comments_and_scripts(spark):
    cases = {
        make_canonical_link("https://b.com/1?a=1&amp;b=2"): "https://b.com/1?a=1&b=2",
        "<LINK HREF='../up' REL='alternate Canonical'/>": "http://a.com/up",
        "<link\nrel=canonical href=//c.com/x>": "http://c.com/x",
        '<meta content="0; URL=\'/moved\'" http-equiv="Refresh">': "http://a.com/moved",
        "<p>long</p>" * 50_000 + make_canonical_link("end"): "http://a.com/dir/end",
        '<meta http-equiv="refresh" content="30">': None,
        '<link rel="stylesheet" href="canonical.css">': None,
        f"<!-- {make_canonical_link('no')} --><script>'{make_canonical_link('no')}'</script><!-- {make_canonical_link('no')}": None,
        make_canonical_link("http://[broken"): None,
    }
    links_df = extract_page_links(
        create_pages_df(spark, [(1, "http://a.com/dir/page", html) for html in cases])
    )
    assert Counter(row.target for row in links_df.collect() if row.target) == Counter(
        filter(None, cases.values())
    )


def test_relative_links_resolve_against_first_valid_base(spark):
    cases = {
        '<base href="https://b.net/docs/">'
        + make_canonical_link("x"): "https://b.net/docs/x",
        make_canonical_link("x")
        + '<base target="_top"><BASE HREF=/one/><base href="/two/">': "http://a.com/one/x",
        '<base href="https://b.net/">'
        + make_canonical_link("http://c.com/x"): "http://c.com/x",
        '<!-- <base href="https://b.net/"> -->'
        + make_canonical_link("x"): "http://a.com/dir/x",
        '<base href="http://[broken">' + make_canonical_link("y"): "http://a.com/dir/y",
        '<base href="JavaScript:void(0)">'
        + make_canonical_link("z"): "http://a.com/dir/z",
        '<base href="//b.net/"><meta http-equiv="refresh" content="0; url=moved">': "http://b.net/moved",
    }
    links_df = extract_page_links(
        create_pages_df(spark, [(1, "http://a.com/dir/page", html) for html in cases])
    )
    assert Counter(row.target for row in links_df.collect()) == Counter(cases.values())


def test_block_propagates_through_base_url_only_if_page_has_link(spark, rules):
    base_tag = '<base href="https://b.net/docs/">'
    pages_df = create_pages_df(
        spark,
        [
            (1, "http://a.com/dir/page", base_tag + make_canonical_link("x")),
            (2, "http://a.com/other", base_tag),
        ],
    )
    verdicts_df = apply_url_rules(pages_df, rules).select(
        "page_id", "verdict", "alias_rule"
    )
    assert to_multiset(verdicts_df) == to_multiset(
        [(1, "block", "net/"), (2, "allow", None)]
    )


def test_verdicts_on_random_link_graph_match_reference_implementation(spark, rules):
    rng = random.Random(0)
    direct_verdicts = {
        "http://a.com/": None,
        "http://b.net/": "block",
        "http://c.org/fr/": "allow",
    }
    sites = rng.choices(list(direct_verdicts), weights=[90, 7, 3], k=400)
    urls = [f"{site}{page_id}" for page_id, site in enumerate(sites)]
    targets = {
        page_id: rng.randrange(len(urls))
        for page_id in rng.sample(range(len(urls)), 280)
    }

    aliases = {page_id: {page_id} for page_id in range(len(urls))}
    for page_id, target in targets.items():
        merged = aliases[page_id] | aliases[target]
        aliases |= dict.fromkeys(merged, merged)

    def get_expected_verdict(page_id):
        alias_verdicts = {
            direct_verdicts[sites[alias]] for alias in aliases[page_id]
        } - {None}
        return direct_verdicts[sites[page_id]] or (
            "block" if alias_verdicts == {"block"} else "allow"
        )

    rows = [
        (
            page_id,
            url,
            make_canonical_link(urls[targets[page_id]]) if page_id in targets else "",
        )
        for page_id, url in enumerate(urls)
    ]
    verdicts_df = apply_url_rules(create_pages_df(spark, rows), rules)
    assert to_multiset(verdicts_df.select("page_id", "verdict")) == to_multiset(
        [(page_id, get_expected_verdict(page_id)) for page_id in aliases]
    )


def test_blocks_propagate_to_all_aliases_unless_one_is_explicitly_allowed(spark, rules):
    chain = [
        (
            page_id,
            f"http://hop{page_id}.com/",
            make_canonical_link(f"https://hop{page_id + 1}.com#top"),
        )
        for page_id in range(6)
    ]
    mirrors = [
        (
            page_id,
            f"http://mirror.com/{page_id}",
            make_canonical_link("http://hop3.com/"),
        )
        for page_id in range(100, 400)
    ]
    edge_cases = [
        (
            20,
            "http://example.net/en/ok",
            make_canonical_link("http://example.net/de/bad"),
        ),
        (21, "http://example.net/de/bad", None),
        (22, "http://shielded.com/", make_canonical_link("http://example.net/de/bad")),
        (23, "http://loop.com/a", make_canonical_link("b")),
        (24, "http://loop.com/b", make_canonical_link("a") + make_canonical_link("b")),
        (25, None, make_canonical_link("http://unfetched.net/")),
    ]
    redirect_rows = [("http://hop6.com", "http://unfetched.net/"), (None, None)]
    redirects_df = create_df(spark, redirect_rows, url=pa.string(), target=pa.string())
    verdicts_df = apply_url_rules(
        create_pages_df(spark, chain + mirrors + edge_cases), rules, redirects_df
    )
    assert {
        row.page_id: (row.verdict, row.alias_rule) for row in verdicts_df.collect()
    } == {
        **{page_id: ("block", "net/") for page_id, _, _ in chain + mirrors},
        20: ("allow", None),
        21: ("block", None),
        22: ("allow", "example.net/en/"),
        **dict.fromkeys([23, 24, 25], ("allow", None)),
    }


def test_handles_empty_pages_or_rules(spark, rules):
    assert apply_url_rules(create_pages_df(spark, []), rules).collect() == []
    pages_df = create_pages_df(spark, [(1, "http://a.net/", make_canonical_link("/b"))])
    assert apply_url_rules(pages_df, UrlRules.of(spark, [])).first().verdict == "allow"
