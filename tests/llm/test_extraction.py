"""Tests for extracting a page's full article text without boilerplate. The pages are synthetic."""

from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from smeltery.llm.web.extraction import extract_main_text, extract_article_text
from tests.llm.corpus import prose
from tests.support import collect_multiset, make_df

A, B, C, OTHER = (prose(seed, 40).replace(".", ",", 2) for seed in range(4))
BODY = f"<p>{A}</p><p>{B}</p><p>{C}</p>"
ARTICLE = f"{A} {B} {C}"
LINKS = "".join(f'<li><a href="/{n}">Another story, number {n}</a>' for n in range(30))
FRAGMENTS = [*"<>/=\"' a,&;!-", "<p>", "</div>", "<div ", "<li>", "<h1>", "<body>"]
FRAGMENTS += ["<article>", "<header>", "<td>", "<form>", "<a href=x>"]

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article>{BODY}</article>"
    f"<aside><p>{OTHER}</p></aside></main><footer>{OTHER}</footer>",
    "nameless": f"<div><ul>{LINKS}</ul></div><div><div>{BODY}</div></div><div>All rights.</div>",
    "long comments": f'<div class="post">{BODY}</div><div id="userComments">'
    + f"<article><p>{OTHER}</p></article>" * 20,
    "nameless comments": f"<article>{BODY}</article><div>"
    + f"<div><p>{OTHER}</p></div>" * 8,
    "clutter inside": f'<article><p>{A}</p><div class="ad-slot">{OTHER}</div><p>{B}<span hidden>x'
    f'</span></p><ul>{LINKS}</ul><form>{OTHER}</form><p style="display: none">x<p>{C}</article>',
    "sections": f"<div><section><p>{A}</p><p>{B}</p></section><section><p>{C}</p></section></div>",
    "lead beside body": f"<div><p>{A}</p><div><p>{B}</p><p>{C}</p></div></div><div>Imprint</div>",
    "table": f"<table><tr><td><ul>{LINKS}</ul><td>{A}<br><br>{B}<br>{C}<tr><td>Imprint</table>",
    "wrapped in a form": f'<form><div class="has-sidebar"><main>{BODY}</main>'
    f'<div class="sidebar">{OTHER}</div></div></form>',
    "unclosed": f"<head><title>x</title><div><p><b>{A}<br><p>{B}</i></span><p>{C}<!-- cut off",
    "scripts": f'<script>a = "</p><p>" < 1</script><style>p>b{{}}</style><div title="a>b">{BODY}',
    "all nameless": f"<div>{BODY}</div><div>" + f"<div><p>{OTHER}</p></div>" * 4,
    "doubtful names": f'<div>{BODY}</div><div class="right-rail">' + f"<p>{OTHER}" * 5,
    "source code": f'<div><p>{A}<pre><span class="comment">{B}</span></pre><p>{C}</div>',
    "long header": "<header><h1>Site</h1>"
    + f"<p>{OTHER}" * 9
    + f"</header><div>{BODY}</div>",
    "comment list": f'<div class="post">{BODY}<ol class="commentlist">'
    + f"<li>{OTHER}" * 6,
    "article named for its extras": f'<article class="post share-enabled comments-open">{BODY}',
    "wrapper named for its sidebar": f'<div class="content-sidebar-wrap"><article>{BODY}</article>'
    f'<div class="sidebar">{OTHER}</div></div>',
    "main by role": f'<div role="main">{BODY}</div><div>' + f"<p>{OTHER}" * 4,
    "notices inside": f'<article><div class="alert">{OTHER}</div>{BODY}<video>No video.</video>'
    f'<p style="Visibility : hidden">{OTHER}</article>',
    "one long comment": f'<div class="post">{BODY}</div><div id="comments"><article>{OTHER * 9}',
    "no markup": ARTICLE,
}

TITLE = "<h1>Title</h1>"
POST = f'<div><a href="/ann">ann</a> says<p>{OTHER * 3}</p></div>'
TITLED_LAYOUTS = {
    "own header": f"<article><header>{TITLE}<p>By Ann</p></header>{BODY}</article>",
    "named header": f'<div><div class="entry-header">{TITLE}</div><div class="entry-body">{BODY}',
    "site header too": f"<header><h1>Site</h1></header><article><header>{TITLE}</header>{BODY}",
    "wrapped title": f'<div class="a"><div class="b">{TITLE}</div><div class="c">{BODY}</div>',
    "nested replies": f"<article>{TITLE}{BODY}<section><h2>Your views</h2>"
    + f"<article><header><h3>Ann</h3></header><p>{OTHER}</p></article>" * 5,
    "nested parts": f"<article>{TITLE}"
    + "".join(f"<article>{p}</article>" for p in (A, B, C)),
    "nameless thread": f"<div>{TITLE}{BODY}</div><div><h2>Your views</h2>{POST * 30}</div>",
    "cell of a table": f"<div>{TITLE}<p>" + ARTICLE.replace(" ", "<table><tr><td>", 1),
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert extract_article_text(LAYOUTS[layout]) == ARTICLE


@pytest.mark.parametrize("layout", TITLED_LAYOUTS)
def test_keeps_title_and_drops_replies(layout):
    assert extract_article_text(TITLED_LAYOUTS[layout]) == f"Title {ARTICLE}"


def test_keeps_attributed_posts_embedded_in_article():
    quoted = f"ann says {OTHER * 3}"
    page = f"<div>{TITLE}{BODY}<div>{POST * 2}</div></div>"
    assert extract_article_text(page) == f"Title {ARTICLE} {quoted} {quoted}"


def test_keeps_short_blocks_and_links_and_decodes_html_entities():
    page = (
        f"<article><h1>T&amp;C</h1><p>{A}<h2>Two</h2><ul><li>one<li>t<b>w</b>o</ul>"
        "<pre> a\n\tb </pre>"
        '<p><a href="x">All link</a><p>1 < 2 &lt;p&gt; &#233;&#x1F600; &amp;lt;</article>'
    )
    assert (
        extract_article_text(page)
        == f"T&C {A} Two one two a b All link 1 < 2 <p> é😀 &lt;"
    )


def test_keeps_sibling_div_paragraphs_together():
    page = f"<ul>{LINKS}</ul><div><div>{ARTICLE}</div><div>The end.</div></div><div>Imprint</div>"
    assert extract_article_text(page) == f"{ARTICLE} The end."


@pytest.mark.parametrize(
    "piece", ["<div>", "<article>", "<p><b>", "<a b='", "<!--", "</p>", "<", "&#1", "9"]
)
def test_parses_adversarial_pages_in_linear_time_without_recursion(piece):
    assert (
        extract_article_text(f"<article>{BODY}</article><footer>&#" + piece * 50_000)
        == ARTICLE
    )


@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_normalizes_whitespace_for_any_input(fragments):
    text = extract_article_text("".join(fragments))
    assert text == " ".join(text.split())


def test_handles_edge_case_rows(spark):
    cases = [(1, None, ""), (2, "", ""), (3, f"<nav>{OTHER}</nav><ul>{LINKS}", "")]
    cases += [(None, BODY * 500, " ".join([ARTICLE] * 500))] * 2
    rows = [(page_id, None, html, "unrelated") for page_id, html, _ in cases]
    pages = make_df(spark, "page_id long, url string, html string, text string", rows)
    assert collect_multiset(extract_main_text(pages)) == Counter(
        (i, None, text) for i, _, text in cases
    )
