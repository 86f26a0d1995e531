"""Extract the title, links and all visible text from an HTML page.

Unlike main text extraction, this needs no element tree, so a few regex passes replace the parser
at a fifth of the cost. Every pattern can terminate at the end of the input and never backtracks,
so malformed HTML is also processed in linear time.
"""

from __future__ import annotations

import re
from html import unescape
from typing import NamedTuple

from quejario.llm.html_lines import BLOCK_TAGS, sanitize_for_unescape

_REST_OF_TAG = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?+)*+>?"""
_NON_TEXT_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(title|script|style|noscript|template)\b{_REST_OF_TAG}(.*?)(?=</\1|\Z)",
    re.IGNORECASE | re.DOTALL,
)
_TAG = re.compile(rf"<(?=[A-Za-z/!?])/?+(\w*+)({_REST_OF_TAG})")
_HREF = re.compile(r"""\shref\s*+=\s*+(?:"([^"]*)|'([^']*)|([^\s>]*))""", re.IGNORECASE)
_BREAKS = dict.fromkeys([*BLOCK_TAGS, "br"], "\0")


class Outline(NamedTuple):
    """A page's title, links and text. `text` has one line per block, with whitespace collapsed."""

    title: str
    links: list[str]
    text: str


def extract_outline(html: str) -> Outline:
    parts = _NON_TEXT_MARKUP.split(sanitize_for_unescape(html).replace("\0", ""))
    titles = [
        text
        for tag, text in zip(parts[1::3], parts[2::3])
        if tag and tag.lower() == "title"
    ]

    parts = _TAG.split("".join(parts[::3]))
    tags = [tag.lower() for tag in parts[1::3]]
    href_matches = (
        _HREF.search(attrs) for tag, attrs in zip(tags, parts[2::3]) if tag == "a"
    )
    links = [
        unescape(match[match.lastindex]).strip() for match in href_matches if match
    ]
    visible = "".join(
        [text + _BREAKS.get(tag, "") for text, tag in zip(parts[::3], [*tags, ""])]
    )
    lines = filter(None, map(_clean_text, filter(None, visible.split("\0"))))
    return Outline(_clean_text("".join(titles[:1])), links, "\n".join(lines))


def _clean_text(text: str) -> str:
    return " ".join(unescape(text).split())
