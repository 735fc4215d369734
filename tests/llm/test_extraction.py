"""Test main-text extraction on synthetic pages with a variety of layouts."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fieldbrief.llm import queries
from fieldbrief.llm.block_features import extract_block_features
from fieldbrief.llm.extraction import (
    TokenWeights,
    find_max_sum_range,
    extract_main_text,
    fit_token_weights,
    extract_page_text,
)
from fieldbrief.llm.layouts import made_up_page
from fieldbrief.llm.markup import ParsedPage
from tests.llm.inputs import collect_by_id, with_conflicting_columns

FIRST_PARAGRAPH = "Rain came late this spring and the growers of the valley had to wait for their fields."
SECOND_PARAGRAPH = "When it did come, the maize rose within a week and made up for most of the lost time."
BODY_HTML = (
    f"<p>{FIRST_PARAGRAPH}<h2>What followed</h2><p>{SECOND_PARAGRAPH.replace('the maize', '<a href=/m>the maize</a>')}"
    "</p><ul><li>Early sowing<li>Late <b>har</b>vest</ul><blockquote>Luck.</blockquote><p>End.</p>"
)
EXPECTED_ARTICLE = "\n\n".join(
    [
        "Late rain",
        FIRST_PARAGRAPH,
        "What followed",
        SECOND_PARAGRAPH,
        "Early sowing",
        "Late harvest",
        "Luck.",
        "End.",
    ]
)
TITLE_HTML = "<h1>Late rain</h1>"
NAV_LINKS_HTML = "<ul>" + "<li><a href=/x>Some other page</a></li>" * 6 + "</ul>"
USER_COMMENT_HTML = (
    "<p>I read all of this and must say that it was quite different where we farm.</p>"
)
COOKIE_NOTICE = (
    "We use cookies to give you the best experience, and by going on you agree to them."
)

LAYOUTS = {
    "semantic": f"""<header><h1>Farm news</h1></header><nav>{NAV_LINKS_HTML}</nav><main><article><header>
        {TITLE_HTML}</header>{BODY_HTML}<footer>Filed under weather</footer></article><section id=comments>
        <article>{USER_COMMENT_HTML * 9}</article></section></main><aside>{USER_COMMENT_HTML}</aside>""",
    "named": f"""<div class="page has-sidebar"><div id="cookieBar">{COOKIE_NOTICE}</div><div class=post>
        {TITLE_HTML}{BODY_HTML}</div><div class="side-bar widget">{USER_COMMENT_HTML}</div></div>""",
    "anonymous": f"""<div>{NAV_LINKS_HTML}</div><div>{COOKIE_NOTICE}</div><div><div>{TITLE_HTML}{BODY_HTML}</div><div>
        <h3>Readers say</h3>{f"<div><span>Kim</span>{USER_COMMENT_HTML}</div>" * 8}</div></div>
        <div>{COOKIE_NOTICE}</div>""",
    "table": f"<table><tr><td>{NAV_LINKS_HTML}<td>{TITLE_HTML}{BODY_HTML}<td>{USER_COMMENT_HTML}<tr><td>{COOKIE_NOTICE}</table>",
    "headline apart": f"<div>{NAV_LINKS_HTML}</div><div>{TITLE_HTML}<div>{BODY_HTML}</div></div><p>{COOKIE_NOTICE}</p>",
    "one big form": f"<form><div>{NAV_LINKS_HTML}</div><div>{TITLE_HTML}{BODY_HTML}</div><button>Go</button></form>",
    "interrupted": "<div class=c1>"
    + TITLE_HTML
    + BODY_HTML.replace(
        "<h2>",
        f"""<div class="ad-slot">{COOKIE_NOTICE}</div><script>write("<p>no</p>")</script><!-- <p>no -->
        <form><p>Sign up now</p><input></form><div><a href=/a>Share</a> | <a href=/b>Print</a></div>
        <p hidden>Unseen</p><h2>""",
    ),
    "bare": f"<div>{COOKIE_NOTICE}</div>{NAV_LINKS_HTML}{TITLE_HTML}{BODY_HTML}<div>{COOKIE_NOTICE}</div>",
    "outtalked": f"<div>{TITLE_HTML}<div>{BODY_HTML}</div><div>{USER_COMMENT_HTML * 5}</div></div>",
    "named header": f"""{NAV_LINKS_HTML * 9}<div class="post has-comments"><div class=post-header>{TITLE_HTML}
        </div>{BODY_HTML}</div>""",
    "tagged": f'{NAV_LINKS_HTML}{TITLE_HTML}<article class="post tag-social category-legal">{BODY_HTML}</article>',
    "beside a sidebar": f'{NAV_LINKS_HTML}{TITLE_HTML}<div class="content sidebar-right">{BODY_HTML}</div>',
    "with a discussion": f"<article>{TITLE_HTML}{BODY_HTML.replace('<h2>', '<section id=discussion><h2>')}",
    "marked words": f"<article>{TITLE_HTML}{BODY_HTML}".replace(
        "valley had",
        "<span class=search-term>valley</span> <code class=comment>had</code>",
    ),
    "unmarked comments": f"<div>{TITLE_HTML}{BODY_HTML}<h3>3 Comments</h3>{USER_COMMENT_HTML * 3}</div>",
}


@pytest.fixture(scope="module")
def weights(corpus):
    return fit_token_weights(corpus.pages)


def extract_reference_article(page_html: str) -> str:
    article_html = re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
    blocks = (
        re.sub("<[^>]*>", "", block)
        for block in re.split("<p>|</p>|</h1>", article_html)
    )
    return "\n\n".join(
        filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
    )


def test_corpus_main_texts_match_reference(spark, corpus):
    results = collect_by_id(queries.page_main_texts(spark, corpus.folder), "page_id")
    for page in corpus.pages.collect():
        text = extract_reference_article(page.html)
        assert results[page.page_id] == (page.page_id, page.url, text, len(text))


def test_weights_generalize_to_pages_without_semantic_markup(corpus, weights):
    is_correct = []
    for page in corpus.pages.collect():
        generic_html = re.sub(
            r'(?<=[</])(article|nav|footer|div class="ad")>', "div>", page.html
        )
        is_correct.append(
            extract_page_text(generic_html, weights)
            == extract_reference_article(page.html)
        )
    assert sum(is_correct) >= 0.98 * len(is_correct)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_unseen_layouts(weights, layout):
    page_html = f"<html><head><title>Late rain</title></head><body>{LAYOUTS[layout]}</body></html>"
    assert extract_page_text(page_html, weights) == EXPECTED_ARTICLE


def test_prefers_cjk_article_over_cookie_notice(weights):
    article = "春雨来得很晚农民只好等待。" * 15
    page_html = f"<div>We use cookies to improve your experience here.</div><div><p>{article}</p></div>"
    assert extract_page_text(page_html, weights) == article


def test_words_score_positive_and_tags_negative(weights):
    for features in extract_block_features(ParsedPage(LAYOUTS["anonymous"])):
        tag_score, word_score = weights.scores(features)
        assert tag_score < 0 < word_score


def test_training_and_max_sum_scan_both_improve_held_out_accuracy(weights):
    held_out = [made_up_page(seed) for seed in range(2_000_000, 2_000_400)]

    def compute_accuracy(extract_blocks) -> float:
        is_correct = [
            set(extract_blocks(page_html)) == set(text.split("\n\n"))
            for page_html, text in held_out
        ]
        return sum(is_correct) / len(is_correct)

    def extract_without_scan(page_html: str) -> list[str]:
        page = ParsedPage(page_html)
        word_scores = (
            weights.scores(features)[1] for features in extract_block_features(page)
        )
        return [
            block.text for block, score in zip(page.blocks, word_scores) if score >= 0.3
        ]

    trained_accuracy = compute_accuracy(
        lambda page_html: extract_page_text(page_html, weights).split("\n\n")
    )
    untrained_accuracy = compute_accuracy(
        lambda page_html: extract_page_text(page_html, TokenWeights()).split("\n\n")
    )
    assert untrained_accuracy < 0.1 and trained_accuracy > max(
        0.85, compute_accuracy(extract_without_scan)
    )


def test_training_on_labelled_pages_changes_extracted_region(spark, weights):
    page_html = f"<div><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</div><p>A closing note.</p><div><div>{COOKIE_NOTICE}</div></div>"
    expected = f"{FIRST_PARAGRAPH}\n\n{SECOND_PARAGRAPH}\n\nA closing note."
    rows = [(f"{page_html}<!-- {i} -->", expected) for i in range(200)]
    labelled_df = spark.createDataFrame(rows, "html string, gold string")
    assert (
        extract_page_text(page_html, weights)
        == f"{FIRST_PARAGRAPH}\n\n{SECOND_PARAGRAPH}"
    )
    assert (
        extract_page_text(
            page_html, fit_token_weights(labelled_df, main_text_col="gold")
        )
        == expected
    )


@settings(database=None)
@given(st.lists(st.integers(-5, 5), max_size=20))
def test_max_sum_range_matches_brute_force(scores):
    max_sum = max(
        sum(scores[a:b])
        for a in range(len(scores) + 1)
        for b in range(a, len(scores) + 1)
    )
    assert sum(scores[i] for i in find_max_sum_range(scores)) == max_sum


def test_handles_edge_case_pages(spark, weights):
    cases = [
        (None, ""),
        ("", ""),
        ("<nav>Only a menu</nav><script>let a", ""),
        ("No markup,\n 1 < 2", "No markup, 1 < 2"),
        (
            "<P title='a>b'>A &amp;amp; b&nbsp;&#x41;&eacute;<br>c<a href=",
            "A &amp; b Aé c",
        ),
        (
            "</div></p><div>One<br> <br>Two &#" + "9" * 5_000,
            "One\n\nTwo \N{REPLACEMENT CHARACTER}",
        ),
        ("<div>" * 20_000 + "Deep", "Deep"),
        ("<article>" + "<p>Again.</p>" * 30_000, "\n\n".join(["Again."] * 30_000)),
    ]
    rows = [(page_id, page_html) for page_id, (page_html, _) in enumerate(cases)]
    pages_df = spark.createDataFrame(rows * 2, "page_id long, html string")
    pages_df = with_conflicting_columns(pages_df, "text")
    results = extract_main_text(pages_df, fit_token_weights(pages_df)).collect()
    assert len(results) == 2 * len(cases)
    assert [row.text for row in results] == [cases[row.page_id][1] for row in results]
    assert (
        extract_main_text(
            pages_df.limit(0), fit_token_weights(pages_df.limit(0))
        ).collect()
        == []
    )
