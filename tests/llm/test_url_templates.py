"""URL rules take precedence, and the tree learns which path templates to block for each host."""

from random import Random

import pytest

from nightrate.llm.corpus import URL_RULES
from nightrate.llm.url_templates import Rule, classify_urls
from nightrate.session import create_small_dataframe
from tests.llm.support import collect_sorted_by_id


def make_pages(spark, labelled_urls):
    rows = [(page_id, url, bad) for page_id, (url, bad) in enumerate(labelled_urls)]
    return create_small_dataframe(
        spark, rows, "page_id bigint, url string, bad boolean"
    )


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = {
        "https://A.Example.ORG/es/1?x=/y#z": (
            "a.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/17#top": (
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://example.org?to=http://a.com/de/": ("example.org", "", None, "allow"),
        "http://a.com:80/de/": ("a.com:80", "/de/", None, "allow"),
        "://É.com/de/a\nb": ("É.com", "/de/a\nb", "com/de/", "block"),
        "a.com/de/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    actual = collect_sorted_by_id(
        classify_urls(make_pages(spark, [(url, None) for url in cases]), URL_RULES)
    )
    assert [tuple(row)[1:5] for row in actual] == list(cases.values())


def test_unlabelled_urls_inherit_template_verdict(spark, without_broadcasts):
    rng = Random(1)
    labelled = []
    for number in range(600):
        user = "".join(rng.choices("ghijklmnop", k=8))
        labelled += [
            (
                f"http://a.net/{rng.choice(['news', 'docs', 'blog'])}/{number}/text",
                rng.random() < 0.05,
            ),
            (
                f"http://a.net/{rng.choice(['news', 'docs', 'blog'])}/{number}/print",
                rng.random() < 0.95,
            ),
            (f"http://b.net/{user}/{rng.getrandbits(64):x}0", rng.random() < 0.05),
            (f"http://b.net/tag/{user}", rng.random() < 0.9),
        ]
    cases = {
        "http://a.net/docs/9999/text": ("allow", "/*/{n}/text"),
        "http://a.net/wiki/9999/print": ("block", "/*/{n}/print"),
        "http://b.net/newcomer/0123abcd-ef01": ("allow", "/*/{id}"),
        "http://b.net/tag/unseen": ("block", "/tag/*"),
        "http://b.net/tag/wanted": ("allow", "/tag/*"),
        "http://c.net/tag/unseen": ("allow", "/*/*"),
    }
    pages_df = make_pages(spark, [(url, None) for url in cases] + labelled)
    actual = collect_sorted_by_id(
        classify_urls(pages_df, [Rule("allow", "b.net", "/tag/wanted")])
    )
    assert [(row.verdict, row.template) for row in actual[: len(cases)]] == list(
        cases.values()
    )


def test_smooths_small_samples_and_preserves_duplicate_rows(spark):
    pages_df = make_pages(
        spark,
        2 * [("http://a.net/" + "x" * 200_000, True)] + 18 * [("http://b.net/", False)],
    )
    actual = classify_urls(
        pages_df.selectExpr(
            "bigint(null) AS page_id", "url", "bad", "1 AS host", "2 AS shape"
        )
    ).collect()
    host_bad_rate = (2 + 5 * 0.1) / 7
    assert [row.purity for row in actual if row.host == "a.net"] == 2 * [
        pytest.approx((2 + 5 * host_bad_rate) / 7)
    ]
    assert [row.verdict for row in actual] == 20 * ["allow"]


@pytest.mark.parametrize("depth", [8, 2_000])
def test_distinguishes_urls_at_any_path_depth(spark, depth):
    prefix = "/x" * depth
    labelled = 20 * [
        (f"http://a.net{prefix}/print", True),
        (f"http://a.net{prefix}/text", False),
    ]
    actual = collect_sorted_by_id(classify_urls(make_pages(spark, labelled)))[:2]
    assert [(row.verdict, row.template) for row in actual] == [
        ("block", f"{prefix}/print"),
        ("allow", f"{prefix}/text"),
    ]


def test_segments_without_enough_labels_become_wildcards(spark):
    prefix = "/a/b/c/d/e/f/g/h/i"
    labelled = 20 * [(f"{prefix}/print", True), (f"{prefix}/text", False)] + [
        ("/a/b", False)
    ]
    cases = {
        (f"{prefix}/print", None): f"{prefix}/print",
        (f"{prefix}/text" + "/y" * 3_000, False): f"{prefix}/text" + "/*" * 3_000,
        ("/a/b/c/d/other/f/g", None): "/a/b/c/d/*/*/*",
        ("/a/b/c/d/e", None): "/a/b/c/d/e",
        ("", None): "",
    }
    actual = collect_sorted_by_id(
        classify_urls(
            make_pages(
                spark,
                [(f"http://a.net{path}", bad) for path, bad in [*cases, *labelled]],
            )
        )
    )
    assert len(actual) == len(cases) + len(labelled)
    assert [row.template for row in actual[: len(cases)]] == list(cases.values())
