"""Tests for URL rules on example cases and path templates on held-out pages. All URLs are synthetic."""

import re

from pyspark.sql.functions import col, lit, when

from martwright.llm.queries import URL_RULES
from martwright.llm.urls import classify_urls
from tests.comparison import assert_same_rows, get_physical_plan
from tests.llm.corpus import words

DEEP_PATH = "/a" * 5000
URL_CASES = [
    (
        "https://WWW.Example.ORG/es/Página?x=/#y",
        "www.example.org",
        "/es/Página",
        "example.org/es/",
        "block",
    ),
    (
        "http://example.org/en/17#top",
        "example.org",
        "/en/17",
        "example.org/en/1",
        "block",
    ),
    ("http://example.org/en/27", "example.org", "/en/27", "org/", "allow"),
    ("http://notexample.org/es/1", "notexample.org", "/es/1", "org/", "allow"),
    ("http://org/", "org", "/", "org/", "allow"),
    ("http://example.org?next=http://a.com/de/", "example.org", "", None, "allow"),
    ("ftp://Ä.com/de/", "Ä.com", "/de/", "com/de/", "block"),
    ("http://a.com:80/de/1", "a.com:80", "/de/1", None, "allow"),
    ("http://a.com/DE/1", "a.com", "/DE/1", None, "allow"),
    (f"http://deep.net{DEEP_PATH}", "deep.net", DEEP_PATH, None, "allow"),
    ("example.org/es/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_applies_longest_matching_rule_to_edge_case_and_duplicate_rows(table):
    rows = [(index or None, *case) for index, case in enumerate(URL_CASES)] * 2
    pages = table("page_id LONG, url STRING", [row[:2] for row in rows])
    pages = pages.withColumns(
        {
            name: lit(1)
            for name in ("host", "path", "shape", "is_bad", "verdict", "template")
        }
    )
    classified_df = classify_urls(pages, URL_RULES, max_depth=2)
    assert_same_rows(
        classified_df.drop("template", "purity"), [(row[0], *row[2:]) for row in rows]
    )
    assert classified_df.where("host = 'deep.net'").first().template == "/a/a/**"
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_physical_plan(classified_df)
    )


def test_templates_generalize_merge_and_classify_held_out_pages(table):
    # Each entry is a URL pattern, a label function, and the expected template and verdict for its unlabelled pages.
    sections = [
        ("shop.test/tag/{word}{word}", lambda n: True, "/{search..tag}/*", "block"),
        ("shop.test/search/{word}", lambda n: n != 8, "/{search..tag}/*", "block"),
        ("shop.test/item/{n}/reviews", lambda n: False, "/item/{n}/reviews", "allow"),
        ("shop.test/item/{n}/print", lambda n: True, "/item/{n}/print", "block"),
        ("shop.test/new/{n:032x}", lambda n: None, "/new/{id}", "allow"),
        ("blog.test/tag/{word}", lambda n: n % 4 == 0, "/tag/*", "allow"),
        ("thin.test/{n}.html", lambda n: n < 2 or None, "/{n}.html", "allow"),
    ]
    rows = [
        (
            section,
            "https://" + pattern.format(n=n, word=word),
            n % 2 == 1,
            None if n % 2 else is_bad(n),
        )
        for section, (pattern, is_bad, *_) in enumerate(sections)
        for n, word in enumerate(words(120, section))
    ]
    rows = [
        (section if is_held_out else None, url, spam)
        for section, url, is_held_out, spam in rows
    ]
    classified_df = classify_urls(
        table("page_id LONG, url STRING, spam BOOLEAN", rows), is_bad=col("spam")
    )
    held_out_df = (
        classified_df.dropna(subset="page_id")
        .groupBy("page_id", "template", "verdict")
        .count()
    )
    assert_same_rows(
        held_out_df,
        [(section, *expected[2:], 60) for section, expected in enumerate(sections)],
    )


def test_distinguishes_path_branches_at_any_depth(table):
    prefixes = ["/a/b/c/d/e/f/g/h", DEEP_PATH]
    paths = [
        f"{prefix}/{leaf}" for prefix in prefixes for leaf in ("spam", "news")
    ] * 20
    paths += [DEEP_PATH[: 2 * depth] for depth in range(20, 60)]
    rows = [
        (page_id, f"https://deep.test{path}", path.endswith("spam"))
        for page_id, path in enumerate(paths)
    ]
    labels = when(col("page_id") < 80, col("spam"))
    classified_df = classify_urls(
        table("page_id LONG, url STRING, spam BOOLEAN", rows), is_bad=labels
    )
    expected = [
        (n, "block" if spam else "allow", url.count("/") - 2, url.split("/")[-1])
        for n, url, spam in rows
    ]
    depth = "size(split(template, '/')) - 1"
    leaf = "substring_index(template, '/', -1)"
    assert_same_rows(
        classified_df.selectExpr("page_id", "verdict", depth, leaf), expected
    )


def test_empty_input_returns_no_rows(table):
    assert (
        classify_urls(table("page_id LONG, url STRING", []), URL_RULES).collect() == []
    )
