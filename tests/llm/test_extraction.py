"""Tests for main text extraction from web pages. All pages are synthetic."""

from __future__ import annotations

import html
import random
import re
import time
from os.path import commonprefix

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit, regexp_replace

from staywatch.llm.extraction import lcs_indices, extract_main_text, extract_page_text
from staywatch.llm.queries import page_texts
from staywatch.llm.storage import read_corpus
from staywatch.session import settings
from tests.tables import collect_sorted_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"
SEQUENCES = st.lists(st.integers(0, 3), max_size=70)


@given(SEQUENCES, SEQUENCES)
def test_alignment_is_longest_common_subsequence(left, right):
    row = [0] * (len(right) + 1)
    for left_item in left:
        prev_row, row = row, [0]
        for column, right_item in enumerate(right):
            row.append(
                prev_row[column] + 1
                if left_item == right_item
                else max(prev_row[column + 1], row[-1])
            )
    indices = sorted(lcs_indices(left, right))
    right_iter = iter(right)
    assert len(indices) == row[-1] and all(left[i] in right_iter for i in indices)


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        (
            "<p>a &amp; <b>b</b>c\n\t d<br>e<p>&lt;p&gt; &#x41;&copy;",
            "a & bc d e\n\n<p> A©",
        ),
        (
            "<title>t</title><script>x='</p>'</script><style>p{}</style><!-- <p>no --><P title='>'>1 < 2",
            "1 < 2",
        ),
        (
            "<header>h</header><nav>n</nav><div class='top-ad'>a</div><div class=read>b</div><form>f</form>",
            "b",
        ),
        (
            "<p>x<article><header><h1>T</h1></header>b<button>like</button><aside>s</aside></article>",
            "T\n\nb",
        ),
        (
            "<main><p>b<section id=comments><article>c</article></section><p hidden>h<p>d</main>",
            "b\n\nd",
        ),
        (
            "<body class='sidebar'><div class='has-sidebar'><ul><li class=menu>m<li>i</ul></div></span>",
            "i",
        ),
        ("<p>kept<script>never closed", "kept"),
        ("<p>&#" + "9" * 5000 + ";<a href='", "\ufffd"),
        ("", ""),
    ],
)
def test_extracts_text_using_markup_only(markup, text):
    assert extract_page_text(markup)[:2] == (text, 0)


@pytest.mark.parametrize(
    "unit",
    ["<div>", "<a b='", "<!--", "<", "<p><b>x", "<script ", "</i>", "<div class=ad>x"],
)
def test_parses_pathological_markup_in_linear_time(unit):
    def measure_cpu_seconds(repeats):
        start = time.process_time()
        extract_page_text(unit * repeats)
        return time.process_time() - start

    assert measure_cpu_seconds(48_000) < 64 * measure_cpu_seconds(3_000) + 0.5


def extract_article_text(markup):
    blocks = re.split(
        "</?(?:p|h1)>", re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
    )
    lines = (
        " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
        for block in blocks
    )
    return "\n\n".join(filter(None, lines))


def test_query_extracts_sample_articles(spark, sample_dir):
    pages = read_corpus(spark, sample_dir, "pages").collect()
    expected = [
        (page.page_id, page.url, text := extract_article_text(page.html), len(text))
        for page in pages
    ]
    assert collect_sorted_rows(
        page_texts(spark, sample_dir), "page_id", "url", "text", "n_chars"
    ) == sorted(expected)


def test_page_diffing_alone_removes_sample_menus_and_footers(spark, sample_dir):
    """With semantic tags replaced by plain divs, the markup rules match only the single ad on each page."""
    pages = read_corpus(spark, sample_dir, "pages")
    plain_pages = pages.withColumn(
        "html", regexp_replace("html", "<(/?)(nav|article|footer)>", "<$1div>")
    )
    articles = {
        page.page_id: extract_article_text(page.html) for page in pages.collect()
    }
    result = extract_main_text(plain_pages).filter("n_template_lines > 0").collect()
    assert (
        len(result) > 0.95 * len(articles)
        and max(page.n_marked_lines for page in result) == 1
    )
    assert all(page.text == articles[page.page_id] for page in result)


@pytest.mark.parametrize("pages", [2, 5])
def test_preserves_articles_and_removes_boilerplate_across_layouts(spark, pages):
    article_html = (
        "<h1>Title {n}</h1><p>The story of page {n}, told at some length.</p>"
    )
    article_text = "Title {n}\n\nThe story of page {n}, told at some length."
    layouts = {
        f"<div class=content-sidebar-wrap><article>{article_html}</article><div class=sidebar>Also {{n}}</div></div>": article_text,
        f"<form><article>{article_html}</article><label>Search {{n}}</label></form>": article_text,
        f"<div>{article_html}</div><article>Teaser {{n}}</article>": article_text,
        f"<div class='post comments-open'>{article_html}</div><div id=comments>{'<p>Reader {n} says' * 9}</div>": article_text,
        f"<article>{article_html}<p>Subscribe to read on, wherever you are and whenever you like, for a year</article>": article_text,
        "<div class=widget><article>Short {n}</article></div>": "Short {n}",
        "<article><h2 id=social-history>Past {n}</h2>See <a class=related>{n}</a></article>": "Past {n}\n\nSee {n}",
        f"<article>{article_html}<p>Thanks for reading</article>": article_text
        + "\n\nThanks for reading" * (pages == 2),
    }
    cases = [
        (f"//site{site}.example/{n}", n, *layout_case)
        for site, layout_case in enumerate(layouts.items())
        for n in range(pages)
    ]
    rows = [
        (0, url, make_page_html("news", layout.format(n=n)))
        for url, n, layout, _ in cases
    ]
    result = collect_sorted_rows(
        extract_main_text(spark.createDataFrame(rows, PAGES_SCHEMA)), "url", "text"
    )
    assert result == [(url, text.format(n=n)) for url, n, _, text in cases]


def test_preserves_near_duplicate_articles_and_shared_quotes(spark):
    articles = [["One long story.", "It goes on.", f"{n}."] for n in range(3)]
    articles += [[f"Story {n} has more to say.", "A quote."] for n in range(3, 6)] + [
        ["Alone."]
    ]
    rows = [
        (n, f"//a.example/{n}", make_page_html("news", "<p>".join(["", *lines])))
        for n, lines in enumerate(articles)
    ]
    result = collect_sorted_rows(
        extract_main_text(spark.createDataFrame(rows, PAGES_SCHEMA)), "page_id", "text"
    )
    assert result == [(n, "\n\n".join(lines)) for n, lines in enumerate(articles)]


def longest_common_subsequences(left, right):
    row = [[]] * (len(right) + 1)
    for line in left:
        prev_row, row = row, [[]]
        for column, right_line in enumerate(right):
            row.append(
                [*prev_row[column], line]
                if line == right_line
                else max(prev_row[column + 1], row[-1], key=len)
            )
    return set(row[-1])


def test_extraction_matches_brute_force_pairing_and_alignment(spark):
    """A line at the top of one page and the bottom of another is shared but cannot be aligned."""
    rng = random.Random(1)
    sites = {"big": {}, "small": {}, "pair": {}, "lone": {}}
    for page_number, host in enumerate(
        ["big"] * 60 + ["small"] * 4 + ["pair"] * 2 + ["lone"]
    ):
        lines = [
            "head",
            "menu",
            *(f"box {n}" for n in range(8) if rng.random() < 0.7),
            f"story {page_number}",
            "foot",
        ]
        lines.insert(rng.choice([0, len(lines)]), "roaming")
        sites[host][f"/{rng.choice('abc')}/{rng.choice('xy')}{page_number}"] = lines

    expected = []
    for host, pages in sites.items():
        paths = sorted(pages)
        for i, path in enumerate(paths):
            neighbors = [j for j in range(len(paths)) if 0 < abs(j - i) <= 4]
            neighbors.sort(
                key=lambda j: (-len(commonprefix([path, paths[j]])), abs(j - i), j)
            )
            shared_lines = [
                longest_common_subsequences(pages[path], pages[paths[j]])
                for j in neighbors[:2]
            ] or [set()]
            content_lines = [
                line
                for line in pages[path]
                if line not in set.intersection(*shared_lines)
            ]
            expected.append((f"//{host}{path}", "\n\n".join(content_lines)))
    rows = [
        (0, f"//{host}{path}", "<hr>".join(page_lines))
        for host, pages in sites.items()
        for path, page_lines in pages.items()
    ]
    small_partitions_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "23",
    }
    with settings(spark, small_partitions_conf):
        assert collect_sorted_rows(
            extract_main_text(spark.createDataFrame(rows, PAGES_SCHEMA)), "url", "text"
        ) == sorted(expected)


def test_long_pages_are_not_truncated(spark):
    articles = [[f"page {n} line {line}" for line in range(30_000)] for n in range(3)]
    rows = [
        (n, f"//a.example/{n}", make_page_html("news", "<p>".join(lines)))
        for n, lines in enumerate(articles)
    ]
    result = collect_sorted_rows(
        extract_main_text(spark.createDataFrame(rows, PAGES_SCHEMA)),
        "text",
        "n_template_lines",
    )
    assert result == [("\n\n".join(lines), 3) for lines in articles]


def make_page_html(section, body):
    return f"<div>Home</div><div>All {section}</div><div>{body}</div><div>Imprint</div>"


@pytest.mark.parametrize("coalesce", ["true", "false"])
def test_page_diffing_removes_template_without_semantic_markup(spark, coalesce):
    """Each section has its own template, so only diffing against the most similar URL removes all of it."""
    pages = [
        (section, page_number)
        for section in ("news", "shop", "sport")
        for page_number in range(5)
    ]
    rows = [
        (
            0,
            f"https://Site.example/{section}/{n}",
            make_page_html(section, f"{section} {n}"),
        )
        for section, n in pages
    ]
    pages_df = (
        spark.createDataFrame(rows, PAGES_SCHEMA)
        .repartition(3)
        .withColumn("host", lit("clash"))
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": coalesce}):
        result = collect_sorted_rows(
            extract_main_text(pages_df), "text", "n_template_lines"
        )
    assert result == [(f"{section} {n}", 3) for section, n in pages]


def test_handles_duplicates_unpaired_pages_and_nulls(spark):
    page_html = make_page_html("news", "one")
    full_text = "Home\n\nAll news\n\none\n\nImprint"
    rows = [
        (1, "http://a.example/1", page_html),
        (1, "http://a.example/1", page_html),
        (2, "http://a.example/1/?utm_source=x#top", page_html),
        (3, "http://a.example/2", make_page_html("news", "two")),
        (4, "http://b.example/1", page_html),
        (5, "http://b.example/mirror", page_html),
        (6, None, page_html),
        (None, "not a url", None),
    ]
    result = collect_sorted_rows(
        extract_main_text(spark.createDataFrame(rows, PAGES_SCHEMA)), "page_id", "text"
    )
    assert result == [
        (None, ""),
        (1, "one"),
        (1, "one"),
        (2, "one"),
        (3, "two"),
        (4, full_text),
        (5, full_text),
        (6, full_text),
    ]
    assert extract_main_text(spark.createDataFrame([], PAGES_SCHEMA)).collect() == []
