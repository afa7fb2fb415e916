"""Tests for main-text extraction on synthetic pages, and for the suffix array against a brute-force reference."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from martwright.llm.html_text import RepetitionThresholds, extract_main_text
from martwright.llm.suffix_array import find_repeated_ngrams, build_suffix_array
from tests.comparison import assert_same_rows, get_physical_plan
from tests.llm.corpus import LONG_TEXT, generate_text

COLUMNS = "page_id LONG, url STRING, html STRING"
SINGLE_PAGE_CASES = [
    (None, ""),
    ("", ""),
    ("just  text", "just text"),
    (
        "<p>a&amp;b &lt;i&gt; &#233;\n\tc<b>d</b><br>e<p> f </p><hr>g",
        "a&b <i> é cd e\nf\ng",
    ),
    (
        "<title>t</title><style>p{}</style><script>'</p>'</script><!-- c --><![x[ y ]]><p hidden>h<p>seen",
        "seen",
    ),
    (
        "<nav>n</nav><div class='top-ad'>a</div>b<article><h1>T</h1>c<form>f</form></article><footer>f",
        "T\nc",
    ),
    (
        "<header><h1>Site</h1></header><article><header><h1>T</h1><p>by me</header><p>c</article>",
        "T\nc",
    ),
    (
        "<main><p>c<span class=share>s</span>d<div id=comments><article>r</article></div></main>",
        "cd",
    ),
    (
        "<body class=sidebar><div class='has-sidebar'><ul><li class=ad>a<li>c</ul><aside>s</aside>",
        "c",
    ),
    ("<table><tr><td role=navigation>n<td>c<tr><td>d</table></i></div>", "c\nd"),
    (
        "<div class='post comments-open'><h2 id=related-work>T</h2><pre><i class=comment>#c</i></pre></div>x",
        "T\n#c",
    ),
    (
        f"<p>c &#{'9' * 5000};<noscript><p>n</p></noscript>",
        "c \N{REPLACEMENT CHARACTER}",
    ),
    ('<p>cut <a href="x', "cut"),
    ("c" + "<a " * 50_000, "c"),
    ("<div>" * 5000 + LONG_TEXT, LONG_TEXT),
]


@pytest.fixture(scope="module")
def site(table):
    """Return a factory that creates a DataFrame of pages on one host from a list of HTML strings."""
    return lambda html_pages: table(
        COLUMNS,
        [(n, f"https://site.test/{n}", html) for n, html in enumerate(html_pages)],
    )


@settings(max_examples=200)
@given(
    streams=st.lists(st.lists(st.integers(0, 2), max_size=25), min_size=1, max_size=4),
    depth=st.integers(1, 7),
)
def test_suffix_array_and_repeated_ngrams_match_brute_force(streams, depth):
    tokens = [
        token
        for page_id, stream in enumerate(streams)
        for token in [*stream, 10 + page_id]
    ]
    page_ids = [
        page_id
        for page_id, stream in enumerate(streams)
        for _ in range(len(stream) + 1)
    ]
    ngrams = [tokens[start : start + depth] for start in range(len(tokens))]
    assert build_suffix_array(np.array(tokens), depth)[0].tolist() == sorted(
        range(len(tokens)), key=ngrams.__getitem__
    )
    page_counts = [
        len({page_id for page_id, other in zip(page_ids, ngrams) if other == ngram})
        for ngram in ngrams
    ]
    expected = {
        ngrams.index(ngram): count
        for ngram, count in zip(ngrams, page_counts)
        if count > 1
    }
    assert (
        dict(zip(*find_repeated_ngrams(np.array(tokens), np.array(page_ids), depth)))
        == expected
    )


@pytest.mark.parametrize("shard_pages", [512, 20], ids=["one shard", "a large host"])
def test_removes_repeated_boilerplate_without_markup_hints(site, shard_pages):
    menu = "".join(f"<div>{item}</div>" for item in ("Home", "News", "About us"))
    articles = [
        [
            generate_text(4, f"t{n}"),
            generate_text(40, f"p{n}"),
            "Yes.",
            generate_text(9, f"q{n}"),
        ]
        for n in range(90)
    ]
    articles += [articles[0]] * 40
    html_pages = [
        f"{menu}<p>{'<p>'.join(article)}<div>{generate_text(12, 'legal')} {len(article[1])}</div>"
        for article in articles
    ]
    extracted_df = extract_main_text(site(html_pages), shard_pages=shard_pages).drop(
        "url"
    )
    assert_same_rows(
        extracted_df,
        [(n, "\n".join(article), 4, 0) for n, article in enumerate(articles)],
    )


def test_boilerplate_removal_is_consistent_across_shards_and_reads_pages_once(site):
    notice = generate_text(10, "notice")
    quotation = generate_text(10, "quotation")
    pages = [
        [generate_text(20, n), *[notice] * (n % 5 < 3), *[quotation] * (n % 5 >= 3)]
        for n in range(200)
    ]
    pages_df = site([f"<p>{'<p>'.join(page)}" for page in pages])
    extracted_df = extract_main_text(
        pages_df, RepetitionThresholds(page_share=0.5), shard_pages=12
    ).select("page_id", "text")
    assert_same_rows(
        extracted_df,
        [
            (n, "\n".join(page).removesuffix(f"\n{notice}"))
            for n, page in enumerate(pages)
        ],
    )
    assert get_physical_plan(extracted_df).count("MapInArrow") == 1


@pytest.mark.parametrize("shard_pages", [5000, 512], ids=["one shard", "many shards"])
def test_duplicate_pages_with_different_ads_count_once(site, shard_pages):
    articles = [
        [generate_text(60, n % 2), generate_text(20, "shared")] for n in range(3000)
    ]
    html_pages = [
        f"<aside>ad {n}</aside><article><p>{'<p>'.join(article)}</article>"
        for n, article in enumerate(articles)
    ]
    extracted_df = extract_main_text(
        site(html_pages).repartition(7), shard_pages=shard_pages
    ).select("page_id", "text")
    assert_same_rows(extracted_df, enumerate(map("\n".join, articles)))


@pytest.mark.parametrize(
    "shard_bytes",
    [2**24, 2**15, 2**11],
    ids=["one shard", "large pages", "a page a shard"],
)
def test_ngram_counts_include_shards_with_one_matching_page(
    site, monkeypatch, shard_bytes
):
    monkeypatch.setattr("martwright.llm.html_text._SHARD_BYTES", shard_bytes)
    at_threshold = generate_text(8, "notice")
    below_threshold = generate_text(8, "quotation")
    pages = [
        [
            generate_text(200, n),
            *[at_threshold] * (n < 10),
            *[below_threshold] * (n > 90),
        ]
        for n in range(100)
    ]
    extracted_df = extract_main_text(
        site([f"<p>{'<p>'.join(page)}" for page in pages]),
        RepetitionThresholds(page_share=0.1),
    )
    expected = [
        (n, "\n".join(page).removesuffix(f"\n{at_threshold}"))
        for n, page in enumerate(pages)
    ]
    assert_same_rows(extracted_df.select("page_id", "text"), expected)


@pytest.mark.parametrize("section_pages, shard_pages", [(2, 512), (2, 5), (20, 512)])
def test_removes_boilerplate_specific_to_small_site_sections(
    site, section_pages, shard_pages
):
    menus = [
        "".join(f"<div>{generate_text(2, (section, item))}</div>" for item in range(5))
        for section in range(60)
    ]
    articles = [generate_text(40, n) for n in range(60 * section_pages)]
    html_pages = [
        f"{menus[n % 60]}<p>{text}<div>{generate_text(12, f'notice{n % 60}')}</div>"
        for n, text in enumerate(articles)
    ]
    extracted_df = extract_main_text(
        site(html_pages * 2), shard_pages=shard_pages
    ).select("page_id", "text")
    assert_same_rows(extracted_df, enumerate(articles * 2))


def test_preserves_short_incidental_repeats_and_unmarked_near_duplicates_on_large_host(
    site,
):
    pages = [
        [generate_text(30, n), *[generate_text(7, "saying")] * (n < 3)]
        for n in range(300)
    ]
    pages += [[f"Issue {n}", generate_text(50, "reprinted")] for n in range(3)]
    extracted_df = extract_main_text(
        site([f"<p>{'<p>'.join(page)}" for page in pages]), shard_pages=50
    )
    assert_same_rows(
        extracted_df.select("page_id", "text"), enumerate(map("\n".join, pages))
    )


def test_removes_sitewide_boilerplate_from_articles_but_keeps_shared_quotes(site):
    articles = [
        [generate_text(60, n), *([generate_text(20, "quoted")] if n % 3 == 0 else [])]
        for n in range(30)
    ]
    html_pages = [
        f"<article><p>{'<p>'.join(article)}<div>{generate_text(8, 'follow us')}</div></article>"
        for article in articles
    ]
    extracted_df = extract_main_text(site(html_pages)).select("page_id", "text")
    assert_same_rows(extracted_df, enumerate(map("\n".join, articles)))


def test_preserves_full_text_of_near_duplicate_articles(site):
    html_pages = [
        f"<article><h1>Issue {n}</h1><p>{generate_text(50, 1)}</article>"
        for n in range(30)
    ]
    extracted_df = extract_main_text(site(html_pages)).select("page_id", "text")
    assert_same_rows(
        extracted_df, [(n, f"Issue {n}\n{generate_text(50, 1)}") for n in range(30)]
    )


def test_extracts_duplicated_single_page_edge_cases_using_markup(table):
    rows = [
        (n or None, f"http://host{n}.test/" if n > 2 else None, *page)
        for n, page in enumerate(SINGLE_PAGE_CASES)
    ] * 2
    pages_df = table(COLUMNS, [row[:3] for row in rows]).coalesce(1)
    pages_df = pages_df.withColumns(
        {name: lit(1) for name in ("text", "host", "shards", "copies", "content")}
    )
    expected = [(page_id, url, text) for page_id, url, _, text in rows]
    assert_same_rows(
        extract_main_text(pages_df).select("page_id", "url", "text"), expected
    )


def test_empty_input_returns_no_rows(site):
    assert extract_main_text(site([])).collect() == []
