"""Tests for main-text extraction on sample and synthetic HTML pages."""

from __future__ import annotations

import html
import re
from collections import Counter
from itertools import product

import pytest
from pyspark.sql.functions import lit

from tallyhouse.llm import corpus, html_text, queries
from tallyhouse.llm.html_text import extract_main_text, extract_page_text
from tests.llm.samples import CONFLICTING_COLUMNS, LONG_TEXT, with_conflicting_columns
from tests.support import collect_multiset, make_df

PROSE = " ".join(["The harbour was full of boats, and the market opened at dawn."] * 4)
KEYWORDS = " ".join(["cheap flights hotel deals casino bonus"] * 7)
LINKS = '<a href="/a">Home page</a> | <a href="/b">All sections</a>'


def article(page: str) -> str:
    inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
    return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    pages = collect_multiset(
        corpus.read_table(spark, sample_dir, "pages"), "page_id", "url", "html"
    )
    assert collect_multiset(queries.page_main_texts(spark, sample_dir)) == Counter(
        (page_id, url, article(page), len(article(page)))
        for page_id, url, page in pages
    )


@pytest.mark.parametrize(
    ("blocks", "kept"),
    [
        ([PROSE, "Short.", PROSE], [PROSE, "Short.", PROSE]),
        ([LINKS, "Short.", LINKS, PROSE], [PROSE]),
        (["Top.", PROSE, "Short.", LINKS, "End."], [PROSE]),
        ([PROSE, KEYWORDS, LINKS], [PROSE]),
        ([PROSE, KEYWORDS, "Short.", PROSE], [PROSE, PROSE]),
        (
            [f"<p>{PROSE}<p>{KEYWORDS}", "Short.", PROSE],
            [PROSE, KEYWORDS, "Short.", PROSE],
        ),
        ([PROSE, f"<a href=x>{PROSE}</a>", PROSE], [PROSE, PROSE]),
        ([LINKS, KEYWORDS, "End."], [KEYWORDS]),
        ([LINKS], []),
    ],
)
def test_plain_blocks_are_classified_by_text_metrics_and_neighbours(blocks, kept):
    assert extract_page_text(
        "".join(f"<div>{block}</div>" for block in blocks)
    ) == " ".join(kept)


def test_keeps_short_blocks_that_share_a_parent_with_content():
    content = f"<div><h1>Title</h1><p>{PROSE}<p>Last line.</div>"
    page = f"<div>{LINKS}</div><div>Buy now</div>{content}<div>(c) 2020 Somebody</div>"
    assert extract_page_text(page) == f"Title {PROSE} Last line."


@pytest.mark.parametrize(
    "furniture",
    [
        "<nav>{}</nav>",
        "<aside><p>{}</p></aside>",
        "<footer>{}</footer>",
        "<form><label>{}</label><input value='>'></form>",
        '<div id="cookieNotice"><div>{}</div></div>',
        "<span class='ad-slot'>{}</span>",
        '<section class="comments"><article><p>{}</article></section>',
        "<div hidden>{}</div>",
        "<SCRIPT>let tag = '</p>{}';</SCRIPT>",
        "<!-- <p>{} -->",
        "<ul><li><a href=x>{}</a></ul>",
    ],
)
def test_removes_boilerplate_that_resembles_prose(furniture):
    boilerplate = furniture.format(f"Unwanted. {PROSE}")
    for page in (
        f"{boilerplate}<p>{PROSE}</p>{boilerplate}",
        f"<article><p>{PROSE}</p>{boilerplate}</article>",
    ):
        assert extract_page_text(page) == PROSE


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p>a&amp;lt;b &#233;&#xE9;&eacute; 1 < 2 &unknown;",
            "a&lt;b ééé 1 < 2 &unknown;",
        ),
        ("<p> in<b>li</b>ne\n\t<i>x</i><br>y </p><p>z", "inline x y z"),
        ("<header>Site</header><article><header><h1>T</h1></header>x</article>", "T x"),
        ('<div class="has-sidebar"><main><p>x</p></main></div><p>y', "x"),
        ('<article><p>see <a href="x">the notes</a></p></article>', "see the notes"),
        ("<article><b><p>x</b> y</article>z", "x y"),
        ("<form><header>Site<main>x</main></form>", "x"),
        ("<p>x<script>never closed", "x"),
        ('<p>x<a href="never closed', "x"),
        ("<p>&#" + "9" * 5_000 + ";&#000000065;", "\N{REPLACEMENT CHARACTER}A"),
    ],
)
def test_handles_entities_whitespace_and_malformed_markup(page, text):
    assert extract_page_text(page) == text


def test_deep_or_unclosed_markup_takes_linear_time():
    assert (
        extract_page_text("<div><b>" * 50_000 + "x" + "</i>" * 50_000 + "<a " * 50_000)
        == "x"
    )


def test_extracts_text_for_every_edge_case_page(spark):
    rows = [(1, None), (2, ""), (None, "<p>x"), (None, "<p>x"), (3, f"<p>{LONG_TEXT}")]
    pages = make_df(spark, "page_id long, html string", rows)
    extra_columns = {"text": lit(1), "url": lit(None).cast("string")}
    texts = extract_main_text(
        with_conflicting_columns(pages.withColumns(extra_columns))
    )
    assert texts.columns == ["page_id", "url", *CONFLICTING_COLUMNS, "text"]
    assert collect_multiset(texts, "page_id", "url", "text") == Counter(
        (page_id, None, (page or "").removeprefix("<p>")) for page_id, page in rows
    )
    assert extract_main_text(pages.limit(0)).isEmpty()


def test_pages_without_semantic_markup_require_both_passes(
    spark, sample_dir, monkeypatch
):
    pages = [
        page
        for (page,) in collect_multiset(
            corpus.read_table(spark, sample_dir, "pages"), "html"
        )
    ]
    plain_pages = [
        re.sub(r"<(/?)(?:nav|article|footer|div)\b[^>]*>", r"<\1div>", page)
        for page in pages
    ]

    def compute_accuracy() -> float:
        return sum(
            extract_page_text(plain) == article(page)
            for plain, page in zip(plain_pages, pages)
        ) / len(pages)

    def keep_first_pass_content(blocks, labels, _):
        return [block for block, label in zip(blocks, labels) if label]

    assert compute_accuracy() > 0.95
    with monkeypatch.context() as patch:
        patch.setattr(html_text, "first_pass", lambda blocks, *_: [True] * len(blocks))
        assert compute_accuracy() == 0
    monkeypatch.setattr(html_text, "second_pass", keep_first_pass_content)
    assert compute_accuracy() < 0.05


def test_five_block_sequences_match_reference_rules():
    label_by_block = {PROSE: True, KEYWORDS: False, LINKS: False, "Short.": None}
    for blocks in filter(
        lambda blocks: PROSE in blocks, product(label_by_block, repeat=5)
    ):
        labels = [False, *map(label_by_block.get, blocks), False]
        expected = [
            block
            for i, block in enumerate(blocks, 1)
            if all(
                next(label for label in side if label is not None)
                for side in (labels[i:], labels[i::-1])
            )
        ]
        assert extract_page_text(
            "".join(f"<div>{block}</div>" for block in blocks)
        ) == " ".join(expected)


@pytest.mark.parametrize(
    "layout",
    [
        '<div class="content-sidebar-wrap">{}</div>',
        '<div class="content-sidebar-wrap"><article>{}</article><p class=sidebar>ASIDE</div>',
        '<div class="site-content sidebar-right">{}</div>',
        '<div class="sidebar-right"><article>{}</article></div>',
        '<div class="widget Blog">{}</div><div class="widget Text">ASIDE</div>',
        '<article class="post comments-open">{}</article>',
        "<form><article>{}</article></form>",
        "<header>Site<article>{}</article>",
        "<div>{}</div><article>Next: cats</article>",
        '<article>{}</article><div class="vendor-comments">ASIDE ASIDE ASIDE ASIDE</div>',
        '<article>{}<div id="comments">ASIDE ASIDE ASIDE ASIDE</div></article>',
    ],
)
@pytest.mark.parametrize("heading", ["h1", "h2"])
def test_extracts_article_despite_misleading_class_or_tag(layout, heading):
    content = layout.format(
        f"<{heading}>Title</{heading}><p>{PROSE}<p>Short.<p>{PROSE}</p>"
    )
    page = f"<nav>{LINKS}</nav>{content}<footer>ASIDE</footer>".replace(
        "ASIDE", f"Unwanted. {PROSE}"
    )
    assert extract_page_text(page) == f"Title {PROSE} Short. {PROSE}"


@pytest.mark.parametrize(
    "page",
    [
        '<article><h1>Title</h1><p>{0}</p><section id="social-history"><p>{0}</section></article>',
        '<article><h1>Title</h1><div class="binary-search"><p>{0}</div><p>{0}</article>',
        '<div><h1>Title</h1><p>{0}</p><section id="binary-search"><p>{0}</section></div>',
        "<main><h1>Title</h1><p>{0}</p><article><p>{0}</article><div>Unwanted. {0}</div></main>",
    ],
)
def test_keeps_article_sections_and_lead_paragraphs(page):
    assert extract_page_text(page.format(PROSE)) == f"Title {PROSE} {PROSE}"


def test_boilerplate_only_page_returns_empty_text():
    assert (
        extract_page_text(
            f"<p class=ad>{PROSE}</p><article></article><footer>{PROSE}</footer>"
        )
        == ""
    )
