"""Test article extraction on synthetic HTML pages with a range of layouts."""

import html
import re

import pyarrow.parquet as pq
import pytest

from ratinglens.llm import queries
from ratinglens.llm.html_text import extract_articles
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import assert_rows, make_df, collect_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"

ARTICLE_PARAGRAPHS = [
    f"{generate_text(seed, 20)}, {generate_text(-seed, 15)}. {generate_text((seed,), 12)}."
    for seed in range(1, 5)
]
ARTICLE_TEXT = "\n".join(["Headline", *ARTICLE_PARAGRAPHS])
ARTICLE_HTML = "<h1>Headline</h1>" + "".join(
    f"<p>{paragraph}</p>" for paragraph in ARTICLE_PARAGRAPHS
)
LINKS_HTML = (
    "<ul>"
    + "".join(f'<li><a href="/{i}">{generate_text(i, 4)}</a>' for i in range(30))
    + "</ul>"
)
BOILERPLATE_HTML = (
    f"<p>{generate_text('chatter', 60)}, {generate_text('more', 40)}.</p>" * 8
)
HTML_PARAGRAPHS = [f"<p>{paragraph}</p>" for paragraph in ARTICLE_PARAGRAPHS]
READER_COMMENTS_HTML = "".join(
    f'<div class="e"><b>Reader {i}</b>{BOILERPLATE_HTML}</div>' for i in range(20)
)
ARTICLE_LIST_HTML = f"<article>{BOILERPLATE_HTML}</article>" * 3

PAGE_LAYOUTS = {
    "semantic tags": (
        f"<header>Site</header><nav>{LINKS_HTML}</nav><main><article>{ARTICLE_HTML}</article></main><aside>{BOILERPLATE_HTML}</aside>"
        "<form><label>Name</label></form><footer>The end, really.</footer>",
        ARTICLE_TEXT,
    ),
    "telling class names": (
        f'<div class="cookie-notice">We use cookies.</div><div class="post has-sidebar">{ARTICLE_HTML}'
        f'<div class="ad">Buy this, now.</div></div><div id="readerComments">{BOILERPLATE_HTML}</div>',
        ARTICLE_TEXT,
    ),
    "no hints at all": (
        f'<div class="a">{LINKS_HTML}</div><div class="b"><p>Sign in.</p></div><div class="c">{ARTICLE_HTML}</div>'
        '<div class="d"><p>Some small print, and more.</p><p>Imprint</p></div>',
        ARTICLE_TEXT,
    ),
    "numbered class names": (
        f'<div class="x1"><p>Sign in.</p></div><div class="x2">{ARTICLE_HTML}</div><div class="x3"><p>Small print.</p></div>',
        ARTICLE_TEXT,
    ),
    "bare containers": (
        f"<div><p>Sign in.</p></div><div>{ARTICLE_HTML}</div><div>{LINKS_HTML}</div><div><p>Small print.</p></div>",
        ARTICLE_TEXT,
    ),
    "a layout table": (
        f"<table><tr><td>{LINKS_HTML}<td>{ARTICLE_HTML}<tr><td><p>Small print.</p></table>",
        ARTICLE_TEXT,
    ),
    "a container per paragraph": (
        "<div><h1>Headline</h1>"
        + "".join(
            f'<div class="t"><p>{text}</p></div>'
            for text in [*ARTICLE_PARAGRAPHS, "Yes."]
        ),
        f"{ARTICLE_TEXT}\nYes.",
    ),
    "a form around the page": (
        f"<form>{LINKS_HTML}<div>{ARTICLE_HTML}</div><div>Small print.</div></form>",
        ARTICLE_TEXT,
    ),
    "only a form": ("<form><h1>Sign in</h1><p>Enter your name, please.</p></form>", ""),
    "a wrapper named after its sidebar": (
        f'<div class="content-sidebar-wrap"><div>{ARTICLE_HTML}</div><div class="sidebar">{BOILERPLATE_HTML}</div></div><p>Imprint',
        ARTICLE_TEXT,
    ),
    "an article that invites comments": (
        f'<article class="comments-open">{ARTICLE_HTML}</article><p>Imprint',
        ARTICLE_TEXT,
    ),
    "a menu that is never closed": (
        f"<nav>{LINKS_HTML}<article>{ARTICLE_HTML}</article>",
        ARTICLE_TEXT,
    ),
    "comments under a headline of their own": (
        f'{ARTICLE_HTML}<div id="comments"><h1>Yours</h1>{BOILERPLATE_HTML}</div>',
        ARTICLE_TEXT,
    ),
    "long unnamed comments": (
        f'<div class="a">{ARTICLE_HTML}</div><div class="b"><h3>Yours</h3>{READER_COMMENTS_HTML}</div>',
        ARTICLE_TEXT,
    ),
    "unnamed comments in the main part": (
        f"<main><div>{ARTICLE_HTML}</div><div>{READER_COMMENTS_HTML}</div></main>",
        ARTICLE_TEXT,
    ),
    "comments as further articles": (
        f"<article>{ARTICLE_HTML}</article>{ARTICLE_LIST_HTML}",
        ARTICLE_TEXT,
    ),
    "comments as inner articles": (
        f"<article>{ARTICLE_HTML}<section>{ARTICLE_LIST_HTML}</section></article>",
        ARTICLE_TEXT,
    ),
    "only the teasers are articles": (
        f'<div class="a">{ARTICLE_HTML}</div><div class="b">{ARTICLE_LIST_HTML}</div>',
        ARTICLE_TEXT,
    ),
    "the site's name as first heading": (
        f"<div><h1>Site</h1>{BOILERPLATE_HTML}</div><article>{ARTICLE_HTML.replace('h1', 'h2')}</article>",
        ARTICLE_TEXT,
    ),
    "a header of the article's own": (
        f'<div class="post"><div class="post-header"><h1>Headline</h1>By Ann</div><div>{"".join(HTML_PARAGRAPHS)}</div>',
        ARTICLE_TEXT,
    ),
    "an advert between two parts": (
        f'<div><h1>Headline</h1><div class="a">{"".join(HTML_PARAGRAPHS[:2])}</div><div class="ad">Buy this, now.</div>'
        f'<div class="b">{"".join(HTML_PARAGRAPHS[2:])}</div></div>',
        ARTICLE_TEXT,
    ),
    "a lead beside rows of paragraphs": (
        f'<div class="a"><h1>Headline</h1>{HTML_PARAGRAPHS[0]}</div>'
        + f'<div class="r">{HTML_PARAGRAPHS[1] * 2}</div>' * 2,
        "\n".join(["Headline", ARTICLE_PARAGRAPHS[0], *[ARTICLE_PARAGRAPHS[1]] * 4]),
    ),
    "mixed blocks": (
        f"<article><header><h1>Headline</h1>By Ann</header><p>{ARTICLE_PARAGRAPHS[0]}<h2>Part</h2><ul><li>one<li>two</ul>"
        f"<blockquote>Quoted.</blockquote><p>See <a href='/x'>this</a> <b>no</b>w.</article>",
        f"Headline\n{ARTICLE_PARAGRAPHS[0]}\nPart\none\ntwo\nQuoted.\nSee this now.",
    ),
    "references and hidden text": (
        '<title>T</title><script>x = "</p>a"</script><style>p{}</style><!-- <p>gone</p> -->'
        '<p title="a > b"> &lt;b&gt; &amp;amp;\n\t caf&eacute; &#128218; 1 < 2 <span hidden>no</span></p>',
        "<b> &amp; café \U0001f4da 1 < 2",
    ),
    "endless references": (
        f"<p>&#{'0' * 5000}65; &#{'9' * 5000}; &#0;",
        "A \ufffd \ufffd",
    ),
    "cut short": ("<article><p>First.<p>Second <a href=", "First.\nSecond"),
    "plain text": ("just  words", "just words"),
    "deeply nested": ("<div>" * 5000 + "Deep.", "Deep."),
    "very long": (
        "<p>Again, again.</p>" * 30_000,
        "\n".join(["Again, again."] * 30_000),
    ),
    "very many articles": (
        "<article><h1>Again</h1></article>" * 30_000,
        "\n".join(["Again"] * 30_000),
    ),
    "only a menu": (LINKS_HTML, ""),
    "empty": ("", ""),
    "null": (None, ""),
}


@pytest.fixture(scope="module")
def extracted(spark):
    pages_df = make_df(
        spark,
        PAGES_SCHEMA,
        [(None, name, page) for name, (page, _) in PAGE_LAYOUTS.items()] * 2,
    )
    return collect_rows(extract_articles(with_conflicting_columns(pages_df)))


@pytest.mark.parametrize("layout", PAGE_LAYOUTS)
def test_extracts_only_article_text(extracted, layout):
    assert [text for _, url, text in extracted if url == layout] == [
        PAGE_LAYOUTS[layout][1]
    ] * 2


def test_query_returns_article_element_text_for_each_sample_page(
    spark, larger_data_dir
):
    expected = []
    for page in pq.read_table(f"{larger_data_dir}/pages.parquet").to_pylist():
        article_html = re.search("(?s)<article>(.*)</article>", page["html"])[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article_html)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows(queries.article_texts(spark, larger_data_dir), expected)


def test_empty_input_returns_no_articles(spark):
    assert extract_articles(make_df(spark, PAGES_SCHEMA, [])).collect() == []
