"""Test main text extraction from HTML. All pages are synthetic."""

from __future__ import annotations

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmill.llm import jobs
from starmill.llm.main_text import extract_main_text, main_text, page_lines, window_sums
from starmill.session import create_local_df
from tests.comparing import sort_rows, collect_rows
from tests.llm import corpus
from tests.llm.corpus import generate_prose

BLOCKS = [
    "A headline",
    "Short.",
    generate_prose(1, 80),
    "Yes.",
    "No.",
    "Why?",
    generate_prose(2, 50),
    "The end.",
]
HEADLINE = f"<h1>{BLOCKS[0]}</h1>"
BODY = "".join(f"<p>{block}</p>" for block in BLOCKS[1:])
STORY = HEADLINE + BODY
LINKS = "".join(f'<li><a href="/{n}">{generate_prose(n, 6)}</a></li>' for n in range(5))
BOILERPLATE = f"<p>{generate_prose('noise', 200)}</p>"
COOKIE_NOTICE = "This site stores small files on your device."


def insert_into_story(markup: str) -> str:
    return STORY.replace("<p>No.</p>", f"{markup}<p>No.</p>")


LAYOUTS = {
    "semantic tags": f"""<header><h1>Site</h1>{BOILERPLATE}</header><nav><ul>{LINKS}</ul></nav>
        <main><article>{STORY}</article><aside>{BOILERPLATE}</aside></main><footer>{BOILERPLATE}</footer>""",
    "class names": f"""<div id=cookieBanner>{BOILERPLATE}</div><div class="page has-sidebar">
        <div class=content>{STORY}</div><div class='left sidebar'>{BOILERPLATE}</div>
        <section id="comments"><article>{BOILERPLATE * 3}</article></section></div>""",
    "meaningless names": f"""<div class=a1>{COOKIE_NOTICE}</div><div class=a2><ul>{LINKS}</ul></div>
        <div class=a3>{STORY}</div><div class=a4><div class=a5>{BOILERPLATE}</div></div>
        <div class=a6>{COOKIE_NOTICE}</div>""",
    "no names": f"<div>{COOKIE_NOTICE}</div><div>{STORY}</div><div>{BOILERPLATE}</div><div>{COOKIE_NOTICE}</div>",
    "loose text": f"<p>{COOKIE_NOTICE}</p><div>{STORY}</div><p>{COOKIE_NOTICE}</p>",
    "layout table": f"<table><tr><td><ul>{LINKS}</ul><td>{STORY}<td>{COOKIE_NOTICE}<br>{COOKIE_NOTICE}</table>",
    "advert inside": f"<div>{insert_into_story(f'<div class=ad-slot>{BOILERPLATE}</div>')}</div>",
    "form inside": f"<article>{insert_into_story('<form><p>Join<input><button>Go</form>')}</article>",
    "links inside": f"<article>{insert_into_story(f'<ul>{LINKS}</ul>')}</article>",
    "hidden inside": insert_into_story(
        '<p hidden>a</p><div style="display: none"><p>b</div>'
    ),
    "sections": f"<section>{insert_into_story('</section><section>')}</section><div>{COOKIE_NOTICE}</div>",
    "unlike parts": f"""<div>{HEADLINE}<div class=a>
        {BODY.replace("<p>No.", "</div><div class=b><p>No.")}</div></div><div>{BOILERPLATE}</div>""",
    "unnamed comments": f"<article>{STORY}<div><h3>12 Comments</h3>{BOILERPLATE}</div></article>",
    "title apart": f"<div class=t>{HEADLINE}</div><div class=b>{BODY}</div><div>{COOKIE_NOTICE}</div>",
    "own header": f"<article><header>{HEADLINE}</header>{BODY}<footer>Tags</footer></article>",
    "form around all": f"<form><div class=menu>{COOKIE_NOTICE}</div><div>{STORY}</div></form>",
    "teasers": f"<article>{STORY}</article>"
    + f"<article><h3>More</h3>{BOILERPLATE}</article>" * 2,
    "paragraph divs": f"<div>{STORY.replace('p>', 'div>')}</div>",
    "no end tags": f"<body><p class=notice>{COOKIE_NOTICE}<article>{STORY.replace('</p>', '<b>')}",
    "scripts": f"""<head><title>T</title><style>p>a{{}}</style></head><!-- <p>old</p> -->
        {insert_into_story('<SCRIPT>if (a<b) write("</p><p>x")</SCRIPT >')}<script>never closed""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert main_text(LAYOUTS[layout]).split("\n") == BLOCKS


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p> a \n\t b<i>c</i> <a href='x>y'>d</a>&nbsp;</p>", "a bc d"),
        ("<p>&lt;p&gt; &amp;lt; &#x1F600; &eacute; 1 < 2</p>", "<p> &lt; 😀 é 1 < 2"),
        (
            "<p>a<br>b</p><ul><li>c<li>d</ul><table><tr><td>e<td>f</table>",
            "a\nb\nc\nd\ne\nf",
        ),
        (f"<div>{COOKIE_NOTICE}</div><article><h1>Hi</h1><p>Hi</article>", "Hi\nHi"),
        (f"<nav><ul>{LINKS}</ul></nav><div class=comments>{BOILERPLATE}</div>", ""),
        ("<div><p>first</div><div><p>other</div>", "first"),
        ("<h2 id=related-work>a</h2><pre><i class=comment># b</i></pre>", "a\n# b"),
        ("no markup", "no markup"),
    ],
)
def test_extracts_text_from_small_pages(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize("words", [80, 3_000])
@pytest.mark.parametrize("container", ["main", "div role=main", "div id=content"])
@pytest.mark.parametrize("part", ["div", "article"])
def test_extracts_full_article_split_across_elements(container, part, words):
    lead = generate_prose("lead", 12)
    body = generate_prose("body", words)
    page = f"""<{container}><div class=intro>{HEADLINE}<p>{lead}</p></div>
        <{part} class=text>{body}</{part}><div class=a1>{COOKIE_NOTICE}</div><aside>{BOILERPLATE}</aside>
        </{container.split()[0]}><div class=a2>{BOILERPLATE}</div>"""
    assert main_text(page).split("\n") == [BLOCKS[0], lead, body]


@pytest.mark.parametrize("tag", ["div", "article"])
def test_excludes_teasers_in_same_container(tag):
    teasers = f"<article><h3>More</h3>{BOILERPLATE}</article>" * 2
    assert (
        main_text(f"<main><{tag}>{STORY}</{tag}>{teasers}</main>").split("\n") == BLOCKS
    )


def test_window_sums_drop_to_zero_between_containers():
    lines = page_lines("<div><p>abc<p>de</div><div><p>f</div>")
    assert window_sums(lines) == [3, 5, 5, 2, 0, 1, 1, 1]


@pytest.mark.parametrize(
    "opening", ["<p>", "<div>", "<ul><li>", "<p><b>", "<b></i><br>"]
)
def test_long_and_deeply_nested_pages_are_not_truncated(opening):
    assert main_text(f"{opening}word" * 30_000).count("word") == 30_000


HTML_FRAGMENTS = '<p> </p> <div> </div> <a\thref=x> </a> <article> <h1> <td> <nav> <b> </b> <!-- < & =" é'


@given(
    st.lists(
        st.sampled_from([*HTML_FRAGMENTS.split(" "), generate_prose(0, 15)]),
        max_size=30,
    )
)
@settings(deadline=None, max_examples=500)
def test_malformed_html_yields_whitespace_normalized_text(fragments):
    text = main_text("".join(fragments))
    assert not text or all(
        line == " ".join(line.split()) != "" for line in text.split("\n")
    )


def test_page_texts_job_extracts_articles(spark, source_dir):
    expected = []
    for page_id, url, page in corpus.read_rows(
        source_dir, "pages", "page_id", "url", "html"
    ):
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )
        expected.append((page_id, url, text, len(text)))
    assert collect_rows(jobs.page_texts(spark, source_dir)) == sort_rows(expected)


def test_handles_nulls_duplicates_and_column_name_collisions(spark):
    rows = [
        (None, None, "old"),
        (1, "", None),
        (2, "<p>é😀", "old"),
        (2, "<p>é😀", "old"),
    ]
    pages_df = create_local_df(spark, rows, "page_id long, html string, Text string")
    result_df = extract_main_text(corpus.with_clashing_columns(pages_df))
    expected = [(None, "", 0), (1, "", 0), (2, "é😀", 2), (2, "é😀", 2)]
    assert collect_rows(result_df.select("page_id", "text", "n_chars")) == expected
    assert extract_main_text(pages_df.limit(0)).isEmpty()
