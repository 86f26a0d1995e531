"""Parse an HTML page into lines of text with tag counts, using `html.parser`.

A line is the text between two block-level tags, so minified and formatted pages parse the same.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tags grouped by layout behaviour.
PROSE_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 hgroup ul ol li dl dt dd blockquote pre address figure figcaption "
    "details summary table caption thead tbody tfoot tr th td".split()
)
BLOCK_TAGS = PROSE_TAGS | frozenset(
    "html body main article section div center header footer nav aside form fieldset legend "
    "dialog menu hr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "title script style noscript template iframe object svg canvas audio video".split()
)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, roles and class name keywords that identify boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "nav footer aside form dialog menu button select textarea".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert adverts advertisement advertising alert alertdialog banner "
    "breadcrumb breadcrumbs comment commentlist comments complementary consent contentinfo cookie "
    "cookiebar cookies copyright dialog disqus footer gdpr masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies reply respond search "
    "share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
_STATE_CLASS_PREFIXES = ("has-", "no-", "with-", "category-", "tag-")
_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop")

# A longer aria-label describes an element's content rather than its role.
_MAX_LABEL_WORDS = 2

_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{100,};?")
_TAG_START = re.compile(r"<[A-Za-z/!?]")
_COMMENT_START = re.compile(r"<!--(?!-?>)")
_FEED_CHARS = 1 << 20


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element. `first` and `last` are the pre-order indexes that bound its subtree.

    `block` is the nearest block-level element, and `container` is the nearest non-prose block or
    `td`. Either may be the element itself.
    """

    tag: str
    first: int
    parent: Element | None = None
    block: Element | None = None
    article: Element | None = None
    container: Element | None = None
    has_paragraph: bool = False
    is_unseen: bool = False
    is_furniture: bool = False
    is_link: bool = False
    last: int = 0
    chars: int = 0

    def holds(self, other: Element) -> bool:
        return self.first <= other.first <= self.last


class Line(NamedTuple):
    """A line of page text. `content` is `text` with boilerplate removed."""

    text: str
    content: str
    link_chars: int
    tags: int
    block: Element


class Page(HTMLParser):
    """Parses a page into lines. Accepts any text, including malformed HTML.

    A form or an element with a boilerplate class name sometimes wraps the whole page. `wrappers`
    returns the indexes of these elements; pass them as `unmarked` to reparse without marking them
    as boilerplate. A tag or comment truncated at the end of the page is dropped, as in browsers.
    """

    def __init__(self, html: str, unmarked: frozenset[int] = frozenset()) -> None:
        super().__init__()
        self.lines: list[Line] = []
        self.articles: list[Element] = []
        self.headlines: list[Element] = []
        self.root = Element("html", 0)
        self.root.block = self.root.container = self.root
        self._unmarked, self._marked = unmarked, []
        self._open = [self.root]
        self._open_tags = Counter()
        self._parts: list[tuple[str, Element]] = []
        self._elements = self._tags = 0
        self._after_break = False

        html = sanitize_for_unescape(html)
        if truncated_tag := _TAG_START.search(html, html.rfind(">") + 1):
            html = html[: truncated_tag.start()]
        for start in range(0, len(html), _FEED_CHARS):
            self.feed(html[start : start + _FEED_CHARS])
        if not _COMMENT_START.match(self.rawdata):
            self.close()
        while len(self._open) > 1:
            self._close_innermost()
        self._end_line()
        self.root.last = self._elements

    @property
    def wrappers(self) -> frozenset[int]:
        main_elements = [element for element in self.articles if element.tag == "main"]
        landmarks = sorted(
            element.first for element in [*self.headlines, *main_elements]
        )
        article = self._buried_article()

        def is_wrapper(element: Element) -> bool:
            n_landmarks = bisect_right(landmarks, element.last) - bisect_left(
                landmarks, element.first
            )
            is_most_of_page = n_landmarks > 0 and 2 * element.chars > self.root.chars
            return is_most_of_page or (article is not None and element.holds(article))

        return frozenset(
            element.first for element in self._marked if is_wrapper(element)
        )

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS or (tag == "br" and self._after_break):
            self._end_line()
        if tag in BLOCK_TAGS:
            tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
            while (
                block := self._open[-1].block
            ).tag == "p" or block.tag in tags_to_close:
                self._close(block.tag)
        self._tags += 1
        if tag == "br":
            self._parts.append((" ", self._open[-1]))
            self._after_break = True
        elif tag not in _VOID_TAGS:
            self._open_element(tag, dict(attrs))

    def handle_endtag(self, tag: str) -> None:
        if tag in _HEADINGS and self._open[-1].block.tag in _HEADINGS:
            tag = self._open[-1].block.tag
        self._tags += 1
        if self._open_tags[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.is_unseen:
            self._parts.append((data, element))
            if not data.isspace():
                element.chars += len(data)
                self._after_break = False

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Skip `<![...]>` as browsers do; the base class raises on unknown section types."""
        return self.parse_bogus_comment(start)

    def _buried_article(self) -> Element | None:
        """Find the main article when every article and headline is marked as boilerplate."""
        articles = [element for element in self.articles if element.tag == "article"]
        if not all(element.is_furniture for element in [*articles, *self.headlines]):
            return None
        for headline in self.headlines:
            if (
                headline.chars
                and headline.article
                and headline.article.tag == "article"
            ):
                return headline.article
        has_other_text = any(len(line.content) > line.link_chars for line in self.lines)
        return articles[0] if len(articles) == 1 and not has_other_text else None

    def _open_element(self, tag: str, attributes: dict[str, str | None]) -> None:
        parent = self._open[-1]
        self._elements += 1
        element = Element(tag, self._elements, parent, parent.block, parent.article)
        element.container = parent.container
        element.is_unseen = (
            parent.is_unseen or tag in _NON_TEXT_TAGS or _is_hidden(attributes)
        )
        element.is_link = parent.is_link or (tag == "a" and "href" in attributes)
        element.is_furniture = parent.is_furniture
        if element.first not in self._unmarked and _is_boilerplate(
            tag, attributes, parent
        ):
            element.is_furniture = True
            if tag in ("form", "div", "section", "table", "article"):
                self._marked.append(element)
        if tag in BLOCK_TAGS:
            element.block = element
            if tag == "td" or tag not in PROSE_TAGS:
                element.container = element
        if tag in ("article", "main") or attributes.get("role") == "main":
            element.article = element
            self.articles.append(element)
        elif tag == "h1":
            self.headlines.append(element)
        elif tag == "p" and element.article and not element.is_furniture:
            element.article.has_paragraph |= parent.block.tag != "header"
        self._open.append(element)
        self._open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        while self._close_innermost().tag != tag:
            pass

    def _close_innermost(self) -> Element:
        element = self._open.pop()
        if element.block is element:
            self._end_line()
        element.last = self._elements
        element.parent.chars += element.chars
        self._open_tags[element.tag] -= 1
        return element

    def _end_line(self) -> None:
        parts, self._parts, self._after_break = self._parts, [], False
        if not parts or not (text := _join_text_parts(parts)):
            return
        content_parts = [part for part in parts if not part[1].is_furniture]
        content = (
            text
            if len(content_parts) == len(parts)
            else _join_text_parts(content_parts)
        )
        link_chars = len(
            _join_text_parts([part for part in content_parts if part[1].is_link])
        )
        self.lines.append(
            Line(text, content, link_chars, self._tags, parts[0][1].block)
        )
        self._tags = 0


def sanitize_for_unescape(html: str) -> str:
    """Strip the BOM and replace numeric character references too long for `html.unescape`."""
    return _OVERSIZED_CHAR_REF.sub(
        "\N{REPLACEMENT CHARACTER}", html.removeprefix("\N{BOM}")
    )


def _join_text_parts(parts: list[tuple[str, Element]]) -> str:
    return " ".join("".join([data for data, _ in parts]).split())


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    style = attributes.get("style")
    return "hidden" in attributes or bool(style and _HIDDEN_STYLE.search(style))


def _is_boilerplate(
    tag: str, attributes: dict[str, str | None], parent: Element
) -> bool:
    """Return whether an element is boilerplate.

    A header inside an article is not, since it contains the headline. A nested article that follows
    the outer article's text is, since that is the HTML convention for user comments.
    """
    if tag in _BOILERPLATE_TAGS or (tag == "header" and parent.article is None):
        return True
    if (
        parent.article
        and tag == parent.article.tag == "article"
        and parent.article.has_paragraph
    ):
        return True
    if not attributes or tag in ("html", "body", "main") or tag in _HEADINGS:
        return False
    names = " ".join([attributes.get(key) or "" for key in _NAMING_ATTRIBUTES]).split()
    label_words = (attributes.get("aria-label") or "").split()
    if tag in BLOCK_TAGS and len(label_words) <= _MAX_LABEL_WORDS:
        names += label_words
    words = {
        word.lower()
        for name in names
        if not name.startswith(_STATE_CLASS_PREFIXES) and parent.block.tag != "pre"
        for word in _NAME_WORD.findall(name)
    }
    return bool(words & _BOILERPLATE_WORDS) or (
        "header" in words and parent.article is None
    )
