"""Tests for HTML text extraction. All pages are synthetic, and some are deliberately malformed."""

from __future__ import annotations

import html
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quejario.llm import queries
from quejario.llm.html_text import (
    cluster_threshold,
    extract_main_text,
    main_text,
    smooth,
)
from tests.builders import make_df
from tests.comparing import assert_same_rows, to_tuples
from tests.llm.corpora import generate_text

BLOCKS = [
    "Headline",
    generate_text(60, 1),
    "Short.",
    "Subheading",
    "item",
    generate_text(50, 2),
    "The end.",
]
ARTICLE_HTML = (
    "<h1>{}</h1><p>{}</p><p>{}<h2>{}</h2><ul><li>{}</ul><p>{}</p><p>{}</p>".format(
        *BLOCKS
    )
)
LINKS = "".join(f'<li><a href="/{n}">{generate_text(3, n)}</a></li>' for n in range(6))
NOISE = generate_text(12, "noise")
RANT = generate_text(300, "rant")
REPLY = f'<div><div><a href="/u">user</a> <i>today</i></div><p>{generate_text(25, "reply")}</p></div>'

LAYOUTS = {
    "semantic tags": (
        f"<header><h1>Site</h1>{NOISE}</header><nav>{LINKS}</nav><main><article>{ARTICLE_HTML}"
        f"<aside>{RANT}</aside><form><p>{NOISE}</form></article><p>{NOISE}</main><footer>{RANT}"
    ),
    "class names": (
        f'<body class="has-sidebar"><div id="cookieNotice">{RANT}</div><div class="post">{ARTICLE_HTML}'
        f'<div class="ad-slot">{NOISE}</div></div><div id="comments"><article><p>{RANT}</div>'
    ),
    "no hints": (
        f"<div><ul>{LINKS}</ul></div><div>{NOISE}</div><div><div>{ARTICLE_HTML}</div>"
        f"<div><p>{NOISE}</p><ul>{LINKS}</ul></div></div><div>{REPLY * 4}</div><div>{NOISE}</div>"
    ),
    "teasers beside": (
        f"<div>{ARTICLE_HTML}</div><div>{f'<article><h3>{NOISE}</h3><ul>{LINKS}</ul></article>' * 2}</div>"
    ),
    "table": f"<table><tr><td><ul>{LINKS}</ul>{NOISE}<td>{ARTICLE_HTML}<tr><td>{NOISE}</table>",
    "bare body": f"<ul>{LINKS}</ul>{ARTICLE_HTML}<ul>{LINKS}</ul><div><b>©</b> <i>2020</i></div>",
    "inside a form": f"<form><nav>{LINKS}</nav><div>{ARTICLE_HTML}</div><footer>{NOISE}</footer></form>",
    "comments as inner articles": (
        f"<article>{ARTICLE_HTML}<section>{f'<article><p>{RANT}</article>' * 2}</section></article>"
    ),
    "labels and roles": (
        f'<article><div aria-label="How to share a file">{ARTICLE_HTML}</div><p role="alert">{NOISE}'
        f'<div aria-label="Advertisement">{NOISE}</div><div itemprop="comment"><p>{RANT}</div>'
    ),
    "article named like furniture": (
        f'<nav>{LINKS}</nav><article class="post comments-open">{ARTICLE_HTML}</article><footer>{RANT}'
    ),
    "wrapper outweighed by comments": (
        f'<div class="layout-sidebar"><article>{ARTICLE_HTML}</article></div><div id="comments">{RANT}'
    ),
    "wrapper without a headline": (
        f'<div class="content-sidebar-wrap"><article>{ARTICLE_HTML.replace("h1>", "h2>")}</article>'
        f"<aside>{NOISE}</aside></div>"
    ),
    "a lone comment as the only article": (
        f'<div>{ARTICLE_HTML.replace("h1>", "h2>")}</div><div id="comments"><article><p>{RANT}</div>'
    ),
    "media": f"<article>{ARTICLE_HTML}<video>{NOISE}</video><audio>{NOISE}</audio></article>",
    "cut off in a tag": f'<article>{ARTICLE_HTML}<p><a href="/{NOISE}',
    "cut off in a comment": f"<article>{ARTICLE_HTML}<!-- <p>{NOISE}</p>",
    "unseen": (
        f"<title>{NOISE}</title><style>{NOISE}</style><div>{ARTICLE_HTML}<script>'<p>{RANT}'</script>"
        f'<!-- {NOISE} --><p hidden>{RANT}</p><p style="display: none">{RANT}</p></div>'
    ),
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert main_text(LAYOUTS[layout]).split("\n\n") == BLOCKS


def test_decodes_html_entities_and_collapses_whitespace():
    page = "<p> caf&eacute;\n&amp;&nbsp;<b>t</b>ea<br>&#8364;5 &lt;b&gt; </p><p> </p><p>x<br><br>y"
    assert main_text(page) == "café & tea €5 <b>\n\nx\n\ny"


def test_treats_nested_article_after_header_as_body():
    page = f"<article><header><h1>Headline</h1><p>Lead</p></header><article><p>{RANT}"
    assert main_text(page).split("\n\n") == ["Headline", "Lead", RANT]


@pytest.mark.parametrize(
    ("unit", "n_blocks"),
    [("<blockquote>word", 30_000), ("<a ", 0), ("<!--", 0), ("<!-- >", 0)],
)
def test_unclosed_markup_does_not_hang(unit, n_blocks):
    assert main_text(unit * 30_000).split() == ["word"] * n_blocks


def test_smoothing_keeps_short_line_and_threshold_separates_clusters():
    smoothed = smooth(np.array([0, 0, 0, 0, 6, 6, 1, 6, 6, 0, 0, 0, 2, 0.0]))
    assert np.flatnonzero(smoothed >= cluster_threshold(smoothed)).tolist() == [
        4,
        5,
        6,
        7,
        8,
    ]


FRAGMENTS = (
    "<p>|</p>|<div>|</div>|<article>|</article>|<main>|<h1>|</h2>|<li>|<td>|<a href=x>|</a>|<br>|"
    "<form>|<span role=main>|</span>|<script>|<![x[|<!--|<|&#|&#99999999999;|</html>|text | "
).split("|")


@settings(deadline=None, database=None, max_examples=1000)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_arbitrary_markup_returns_trimmed_blocks(page):
    assert all(
        block == " ".join(block.split()) for block in main_text(page).split("\n\n")
    )


def test_handles_edge_case_rows(spark):
    long_text = generate_text(300_000, "long")
    expected = {
        None: "",
        "": "",
        "plain text": "plain text",
        f"<nav>{LINKS}</nav><article></article><footer>{NOISE}</footer>": "",
        "<div>" * 20_000 + "deep &#" + "9" * 5000: "deep \ufffd",
        f"<p>{long_text}": long_text,
    }
    pages_df = make_df(
        spark,
        "html string, text int, page_id int",
        [(page, 1, None) for page in expected] * 2,
    )
    expected_rows = [(text, None, len(text)) for text in expected.values()] * 2
    assert_same_rows(extract_main_text(pages_df), expected_rows)
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_query_extracts_article_from_every_sample_page(spark, sample_dir):
    expected = []
    for page_id, url, page in to_tuples(pq.read_table(f"{sample_dir}/pages.parquet")):
        parts = re.split("<p>", re.search("(?s)<article>(.*)</article>", page)[1])
        blocks = [
            " ".join(html.unescape(re.sub("<[^>]*>", "", part)).split())
            for part in parts
        ]
        text = "\n\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(queries.main_texts(spark, sample_dir), expected)
