"""Test main text extraction from web pages. All sites and pages are synthetic."""

import html
import math
import re
from itertools import count, islice

import pytest

from chainsieve.llm import jobs
from chainsieve.llm.html_outline import Outline
from chainsieve.llm.style_tree import (
    PruningSettings,
    extract_main_text,
    page_summaries,
    build_site_style_tree,
)
from tests.llm.support import generate_text, sort_rows, with_conflicting_columns
from tests.support import create_df


def create_pages_df(spark, rows):
    return with_conflicting_columns(
        create_df(spark, rows, "page_id long, url string, html string").repartition(3)
    )


def extract_texts(
    spark, html_pages, host=lambda number: "site.example", **options
) -> list[str]:
    rows = [
        (page_id, f"https://{host(page_id)}/{page_id}", markup)
        for page_id, markup in enumerate(html_pages)
    ]
    return [
        text
        for _, text in sorted(
            extract_main_text(create_pages_df(spark, rows), **options)
            .select("page_id", "text")
            .collect()
        )
    ]


@pytest.mark.parametrize(
    "markup, blocks",
    [
        (
            "<p>a <b>b</b>c\n &amp;&nbsp;&#233;&lt;p&gt;<p>d<br>e<br> <br>f",
            ["a bc & é<p>", "d e", "f"],
        ),
        (
            '<title>t</title><script>x="</p><p>y"</script><!-- <p>z --><STYLE>p{}</STYLE>a',
            ["a"],
        ),
        ('<div title="1 > 0">a<p>b</div>c < d', ["a", "b", "c < d"]),
        (
            "<ul><li>a<li>b<ul><li>c</ul></ul><table><tr><td>d<td>e</table>",
            ["a", "b", "c", "d", "e"],
        ),
        (
            "<p>a<span hidden>x<span>y</span>z</span>b<button>go</button></span></p></p>",
            ["ab"],
        ),
        ("<p>a<script>never closed", ["a"]),
    ],
)
def test_outline_extracts_text_blocks(markup, blocks):
    assert [text for _, text in Outline(markup).blocks] == blocks


def anonymous_page(number: int) -> tuple[str, str]:
    """Return a page with no semantic tags or class names, and its expected article text."""
    paragraphs = [generate_text(10 * number + i, 12) for i in range(2 + number % 3)] + [
        "The same closing line."
    ]
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    header = f'<div class="q"><div class="r">{generate_text(9000, 200)}</div><div class="s">Day {number}</div></div>'
    page = f'{header}<div class="t">{body}<div class="u">Tell your friends</div></div><div class="v">All rights kept</div>'
    return page, "\n".join(paragraphs)


def test_detects_template_from_entropy_alone(spark, large_scale):
    html_pages, articles = zip(*map(anonymous_page, range(50)))
    assert extract_texts(
        spark, html_pages, pruning=PruningSettings(markup_prior=1.0)
    ) == list(articles)


def test_hosts_do_not_share_a_template(spark):
    html_pages, _ = zip(*map(anonymous_page, range(4)))
    assert all(
        "All rights kept" in text
        for text in extract_texts(
            spark, html_pages, host=lambda number: f"{number}.example"
        )
    )


def test_importance_scores_are_entropy_based(spark):
    html_pages = [
        "<p>same</p><!-- 1 -->",
        "<p>same</p><!-- 2 -->",
        "<p>else</p>",
        "<p>more</p><h2>x</h2>",
    ]
    summaries = page_summaries(
        create_pages_df(
            spark, [(0, "http://a.example", markup) for markup in html_pages * 2]
        )
    )
    paragraph, root = sorted(
        build_site_style_tree(summaries)
        .select("styles", "pages", "presentation", "content")
        .collect()
    )
    assert tuple(paragraph) == pytest.approx((1, 4, 0.0, 1 - math.log(2, 4) / 3))
    assert tuple(root) == pytest.approx(
        (2, 4, -0.75 * math.log(0.75, 4) - 0.25 * math.log(0.25, 4), 1.0)
    )


def test_single_page_sites_use_markup_heuristics(spark):
    noise = generate_text(1, 300)
    article_html = "<h1>Title</h1><p>First <a href='/'>link</a> and more.</p><ul><li>Point</li></ul>"
    layouts = [
        f"<header><h1>Site</h1></header><nav>{noise}</nav><article>{article_html}<aside>{noise}</aside></article>",
        f"<div id='cookie-notice'>{noise}</div><main>{article_html}<form><p>{noise}</p></form></main><footer>c</footer>",
        f"<article>{article_html}</article><section class='comments'><article><p>{noise}</p></article></section>",
        f"<form><div class='page has-sidebar'><div>{article_html}</div><div class='sidebarLeft'>{noise}</div></div></form>",
        f"<div><a href='/a'>Home</a> <a href='/b'>News</a></div><div class='x'>{article_html}</div><div class='y'>Hi</div>",
        f"<div class='z'>{generate_text(2, 30)}</div><article><header><h1>Title</h1></header>{article_html[14:]}</article>",
    ]
    actual = extract_texts(spark, layouts, host=lambda number: f"{number}.example")
    assert actual == ["Title\nFirst link and more.\nPoint"] * len(layouts)


def test_removing_ad_preserves_enclosing_section(spark):
    section = (
        f"<div class='b'><p>Last words.</p><aside>{generate_text(2, 99)}</aside></div>"
    )
    markup = f"<article><div class='a'><p>{generate_text(1, 50)}</p></div>{section}</article>"
    assert extract_texts(spark, [markup]) == [f"{generate_text(1, 50)}\nLast words."]


def build_noisy_page(layout: str, number: int) -> tuple[str, str]:
    """Return a page with varying ads, teasers and long comments under opaque class names, and its expected article text."""
    texts = (generate_text(1000 * number + i, 25) for i in count())
    blocks = [generate_text(number, 4), *islice(texts, 2 + number % 3)]
    comments = "".join(
        f"<div class='k'><b>Reader</b><p>{next(texts)}</p></div>"
        for _ in range(number % 5 * 2)
    )
    parts = {
        "title": f"<h1>{blocks[0]}</h1>",
        "body": "".join(f"<p>{paragraph}</p>" for paragraph in blocks[1:]),
        "comments": (
            f"<div class='j'><h3>{number} voices</h3>{comments}</div>"
            if comments
            else ""
        ),
        "advert": f"<div class='m'>{next(texts)}</div>",
        "teasers": "".join(
            f"<div class='n'><a href='/'>More</a><p>{text}</p></div>"
            for text in islice(texts, 6)
        ),
    }
    return layout.format(**parts), "\n".join(blocks)


@pytest.mark.parametrize("hosts_per_layout", [1, 10])
def test_removes_comments_teasers_and_ads_without_semantic_markup(
    spark, hosts_per_layout
):
    layouts = [
        "{advert}<div class='a'>{title}{body}</div>{comments}<div class='b'>{teasers}</div>",
        "<div class='b'>{teasers}</div><div class='a'>{title}<div class='c'>{body}</div>{comments}</div>{advert}",
        "<div class='d'><h1><a href='/'>Site</a></h1></div><main><div>{title}{body}</div>{comments}</main>{advert}",
        "<table><tr><td class='e'>{teasers}{advert}<td class='f'>{title}{body}</table>{comments}",
    ]
    html_pages, articles = zip(
        *(
            build_noisy_page(layout, number)
            for layout in layouts
            for number in range(10)
        )
    )
    assert extract_texts(
        spark, html_pages, lambda number: f"{number * hosts_per_layout // 10}.example"
    ) == list(articles)


def test_duplicated_article_is_not_treated_as_boilerplate(spark):
    html_pages = [
        f"<nav>{i}</nav><article><h1>Title</h1><p class='lead'>Text</p></article>"
        for i in range(5)
    ]
    assert extract_texts(spark, html_pages * 2) == ["Title\nText"] * 10


def test_edge_case_pages(spark):
    paragraphs = [f"Paragraph {i}" for i in range(100_000)]
    rows = [
        (1, None, None),
        (2, "no url", ""),
        (None, None, "bare text"),
        *[(3, "http://a.example", "<p>twice")] * 2,
    ]
    rows += [
        (4, "", "<div>" * 5000 + "deep"),
        (5, None, "<p>".join(["", *paragraphs])),
        (6, None, "<nav>menu</nav>"),
    ]
    expected = [
        (1, ""),
        (2, ""),
        (None, "bare text"),
        (3, "twice"),
        (3, "twice"),
        (4, "deep"),
        (6, ""),
    ]
    result_df = extract_main_text(create_pages_df(spark, rows)).select(
        "page_id", "text"
    )
    assert sort_rows(result_df) == sort_rows([*expected, (5, "\n".join(paragraphs))])
    assert extract_main_text(create_pages_df(spark, [])).collect() == []


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    def extract_article(markup: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
                    for block in blocks
                ),
            )
        )

    rows = jobs.read_corpus_table(spark, sample_dir, "pages").collect()
    expected = [
        (page_id, url, extract_article(markup), len(extract_article(markup)))
        for page_id, url, markup in rows
    ]
    assert sort_rows(jobs.page_texts(spark, sample_dir)) == sort_rows(expected)
