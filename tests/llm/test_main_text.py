"""Tests for main text extraction. All pages are synthetic, and some are deliberately malformed."""

import html
import random
import re

import numpy as np
import pytest

from tests.builders import read_rows
from tests.compare import collect_rows
from tests.llm.corpus import generate_prose, table, with_conflicting_columns
from threadmill.llm import queries
from threadmill.llm.main_text import (
    cluster_threshold,
    gaussian_smooth,
    extract_main_text,
    with_main_text,
)

BLOCKS = [
    "A headline",
    generate_prose(0, 60),
    "Short.",
    generate_prose(1, 90),
    "The end.",
]
ARTICLE = f"<h1>{BLOCKS[0]}</h1>" + "".join(f"<p>{block}</p>" for block in BLOCKS[1:])
MENU = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{generate_prose(n, 2)}</a>' for n in range(8))
    + "</ul>"
)
COMMENT_HTML = f"<p>{generate_prose(2, 200)}</p>"

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1>{MENU}</header><main><article>{ARTICLE}</article>
        <section id="comments"><article>{COMMENT_HTML}</article></section></main>
        <aside>{COMMENT_HTML}</aside><form><label>Mail</label><input></form><footer>Ours</footer>""",
    "named boxes": f"""<div class="page has-sidebar"><div class="cookieNotice">{COMMENT_HTML}</div>
        <div class="top-menu">{MENU}</div><div class="story">{ARTICLE}</div>
        <div class="comment_list">{COMMENT_HTML}</div><div id="sidebar">{COMMENT_HTML}</div></div>""",
    "bare boxes": f"""<div>We use cookies.</div><div>{MENU}</div><div>{ARTICLE}</div>
        <div><b>Ann</b><p>{generate_prose(3, 20)}</p></div><div>{MENU}</div><div>All rights kept.</div>""",
    "table": f"<table><tr><td>{MENU}<td>{ARTICLE}<td>Buy now<tr><td>Imprint</table>",
    "boxes as paragraphs": f"{MENU}<div>{''.join(f'<div>{b}</div>' for b in BLOCKS)}</div>{MENU}",
    "line breaks": f"{MENU}<div>{'<br> <br>'.join(BLOCKS)}</div>",
    "interrupted": f"""<article><header><h1>{BLOCKS[0]}</h1><span>By us</span></header>
        <p>{BLOCKS[1]}<div class="ad">{COMMENT_HTML}</div><p>{BLOCKS[2]}<button>Like</button>{MENU}
        <blockquote>{BLOCKS[3]}</blockquote><p hidden>Unseen<p>{BLOCKS[4]}</article>""",
    "lead in its own box": f"""<div id="topnav">Hello</div>
        <div><h1 id="social-life">{BLOCKS[0]}</h1><div class="lead">{BLOCKS[1]}</div>
        <div class="rest"><p>{"<p>".join(BLOCKS[2:])}</div></div>""",
    "misleading wrappers": f"""<form><div class="sidebar-left"><div>{ARTICLE}</div>
        <div class="comments">{COMMENT_HTML}</div></div></form>""",
    "long comments in bare boxes": f"""<div>{MENU}</div><div>{ARTICLE}</div>
        <div><h3>2 Comments</h3>{f"<div><b>Ann</b>{COMMENT_HTML * 9}</div>" * 2}</div>""",
    "comments as articles": f"""<article>{ARTICLE}</article><h2>Replies (1)</h2>
        <article>{COMMENT_HTML * 9}</article>""",
    "comments inside the article": f"""<article>{ARTICLE}<section><h2>Comments</h2>
        <article>{COMMENT_HTML}</article><article>{COMMENT_HTML}</article></section></article>""",
    "microdata": f'<article>{ARTICLE}<div itemprop="comment">{COMMENT_HTML}</div></article>',
    "teaser as the only article": f"""{MENU}<div class="story">{ARTICLE}</div>
        <div class="more"><article><p>One line.</p></article></div>""",
    "story outside main": f'<main><p>One line.</p></main>{MENU}<div class="story">{ARTICLE}</div>',
    "nothing else": ARTICLE,
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    head = '<head><title>T</title><style>p{}</style><script>var p = "<p>no</p>";</script></head>'
    assert (
        extract_main_text(f"<html>{head}<body>{LAYOUTS[layout]}</body></html>").split(
            "\n\n"
        )
        == BLOCKS
    )


@pytest.mark.parametrize(
    "n_words", [[70] * 10, [300, 10, 70, 1, 10], [10, 300, 20]], ids=range(3)
)
@pytest.mark.parametrize(
    "section",
    [
        "<div>{heading}{body}</div>",
        '<div class="part{n}">{heading}{body}</div>',
        '<div><div>{heading}{body}</div></div><div class="ad">Buy now</div>',
        '<div>{heading}<div class="text">{body}</div></div>',
        "<div>{heading}{body}</div><div>{menu}</div>",
    ],
    ids=["bare", "named", "wrapped", "nested", "between links"],
)
def test_keeps_all_article_sections(section, n_words):
    article_html, blocks = "", []
    for n, length in enumerate(n_words):
        title, *texts = (
            f"Part {n}",
            generate_prose(2 * n, length),
            generate_prose(2 * n + 1, length),
        )
        heading = f"<h2>{title}</h2>" if n else f"<h1>{title}</h1>"
        body = "".join(f"<p>{text}</p>" for text in texts)
        article_html += section.format(n=n, heading=heading, body=body, menu=MENU)
        blocks += [title, *texts]
    page = f"""<div>We use cookies.</div><div>{MENU}</div>{article_html}
        <div><b>Ann</b><p>{generate_prose(3, 20)}</p></div><div>All rights kept.</div>"""
    assert extract_main_text(page).split("\n\n") == blocks


@pytest.mark.parametrize(
    "box, opening, n_words",
    [("div", "p", 15), ("div", "b", 150), ("article", "h2", 150)],
)
def test_keeps_siblings_of_headline_container(box, opening, n_words):
    sibling_html = f"<{box}><{opening}>Further</{opening}><p>{generate_prose(4, n_words)}</p></{box}>"
    page = f"{MENU}<{box}>{ARTICLE}</{box}>{sibling_html * 3}{MENU}"
    assert (
        extract_main_text(page).split("\n\n")
        == BLOCKS + ["Further", generate_prose(4, n_words)] * 3
    )


@pytest.mark.parametrize(
    "start",
    [
        f"<div><b>News</b>{ARTICLE}</div><div>",
        f'<div>{ARTICLE}</div><div class="caption">A photo</div><div>',
        f"<div>{ARTICLE}</div><div>{'<div>1<div>2</div></div>' * 2}</div><div><h2>B</h2>",
    ],
    ids=["kicker", "caption", "grid"],
)
def test_keeps_last_section_after_short_lines(start):
    blocks = extract_main_text(
        f"{start}<p>{generate_prose(4, 15)}<p>{generate_prose(5, 15)}</div>"
    ).split("\n\n")
    assert set(BLOCKS) < set(blocks) and blocks[-2:] == [
        generate_prose(4, 15),
        generate_prose(5, 15),
    ]


@pytest.mark.parametrize("box", ["article", "div"])
def test_keeps_article_section_titled_comments(box):
    page = f"<div><h3>Comments</h3>{MENU}</div><{box}>{ARTICLE}<h2>Comments</h2>{COMMENT_HTML}</{box}>"
    assert extract_main_text(page).split("\n\n") == [
        *BLOCKS,
        "Comments",
        generate_prose(2, 200),
    ]


@pytest.mark.parametrize(
    "page, text",
    [
        ("<p> a\n\t<b>b</b>c &amp; &#233;&nbsp;d<br>e <!-- no --></p>", "a bc & é d e"),
        ("<p><b>one<br><p>two</b> three</i></div>", "one\n\ntwo three"),
        ("no markup < at all", "no markup < at all"),
        (f"<p>a&#{'9' * 5000};</p>", "a\ufffd"),
        ("<div>" * 20_000 + "deep", "deep"),
        (f"<nav>{MENU}</nav><script>never closed", ""),
        (MENU, ""),
        ("<![odd section]><![]><p>after&#xD800;", "after\ufffd"),
        ("<p>cut off" + "<a " * 100_000, "cut off"),
    ],
    ids=range(9),
)
def test_handles_malformed_and_minimal_pages(page, text):
    assert extract_main_text(page) == text


def test_tag_soup_never_raises():
    fragments = "< > </ <! <![ <? <!-- --> ]]> / = ' \" & &# &#x ; p a h1 div li td br script".split()
    fragments += [
        " ",
        "\x00",
        "<p>",
        "</p>",
        "<h1>",
        "<article>",
        "<form>",
        "<div class",
        "some text",
    ]
    rng = random.Random(0)
    for _ in range(5000):
        text = extract_main_text("".join(rng.choices(fragments, k=25)))
        assert text == text.strip() and "\n\n\n" not in text


def test_smoothing_and_clustering():
    assert gaussian_smooth(np.full(3, 2.0), 1.5) == pytest.approx([2, 2, 2])
    assert gaussian_smooth(np.eye(21)[10], 1)[9:12] == pytest.approx(
        [0.242, 0.399, 0.242], 0.01
    )
    assert cluster_threshold(np.array([5.0, 0.2, 4.0, 0.0, 0.9, 6.0])) == 4.0
    assert cluster_threshold(np.array([5.0, 4.0, 6.0])) == 4.0


def test_handles_edge_cases_and_very_long_page(spark):
    blocks = [generate_prose(n, 20) for n in range(10_000)]
    pages = [(None, None, None), (1, None, ""), (2, "u", "<p>" + "<p>".join(blocks))]
    pages_df = with_conflicting_columns(table(spark, "pages", pages + pages[1:2]))
    extracted_df = with_main_text(pages_df.selectExpr("*", "0 AS text"))
    expected = [(None, ""), (1, ""), (1, ""), (2, "\n\n".join(blocks))]
    assert collect_rows(extracted_df, "page_id", "text") == expected


def test_extracts_article_element_from_realistic_pages(spark, data_dir):
    def extract_article_text(page):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", b)).split()) for b in blocks
        )
        return "\n\n".join(filter(None, texts))

    assert collect_rows(queries.page_texts(spark, data_dir)) == sorted(
        (
            page["page_id"],
            page["url"],
            text := extract_article_text(page["html"]),
            len(text),
        )
        for page in read_rows(data_dir, "pages")
    )
