"""Split HTML into text lines using the standard library's event-based parser.

A line is the text a browser renders as one block, so minified and formatted pages parse alike. No
DOM tree is built: only a stack of open elements is kept. Unclosed or unmatched tags are tolerated.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection
from html.parser import HTMLParser
from itertools import count
from typing import NamedTuple

# HTML tags, grouped by how they affect text extraction.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = frozenset("article body center div main td".split())
_BLOCK_TAGS = (
    HEADING_TAGS
    | CONTAINER_TAGS
    | set(
        "address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer "
        "form header hgroup hr li menu nav ol p pre section summary table th tr ul".split()
    )
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = frozenset(
    "aside audio button canvas datalist dialog footer iframe menu nav noscript object script "
    "select style svg template textarea title video".split()
)
# Class names and ids on these tags describe the page or section topic, not the element's role.
_NAME_FILTER_EXEMPT_TAGS = HEADING_TAGS | {"html", "body"}
# Maps a start tag to the elements it implicitly closes when one of them is the innermost block.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dd", "dt"},
    "dd": {"dd", "dt"},
    "tr": {"td", "th", "tr"},
}
_IMPLIED_END_TAGS |= dict.fromkeys(("td", "th"), {"td", "th"})

_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop")
# Attribute tokens that indicate boilerplate, and tokens that only indicate a layout modifier.
_BOILERPLATE_WORDS = frozenset(
    "ad adbox ads adsbygoogle adslot advert alert alertdialog aside banner breadcrumb comment "
    "comments complementary consent contentinfo cookie copyright dialog disclaimer disqus foot "
    "footer gdpr login masthead menu modal nav navbar navigation newsletter notice pager "
    "pagination popup promo related replies reply search share sharing side sidebar signup social "
    "sponsor subscribe toolbar topbar widget".split()
)
_MODIFIER_WORDS = frozenset("category has layout no tag with without".split())
# These also match as substrings, e.g. in `leftsidebar` or `topnav`.
_BOILERPLATE_SUBSTRINGS = re.compile(
    r"advert|banner|breadcrumb|cookie|footer|menu|nav$|sidebar|sponsor"
)
# Comment section headings, such as "Comments (3)", "2 replies to ..." or "Leave a reply".
_COMMENTS_HEADING = re.compile(
    r"(?i)(reader |user )?(comments|replies|responses)[ :(\d)]*"
    r"|(\d+|one) (comments?|repl(y|ies)|responses?)( (on|to) .*|:)?"
    r"|(add|leave|post|write) a (comment|reply)"
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")
_TAG_START = re.compile(r"<[a-zA-Z/!?]")


class Line(NamedTuple):
    """A single text block of a page. Boilerplate lines have a tag count but empty text.

    `box` is the id of the enclosing layout container. `article` is the id of the outermost
    enclosing `<article>`, falling back to `<main>`, or 0 if there is neither.
    """

    text: str
    n_tags: int
    n_link_chars: int
    tag: str
    box: int
    article: int

    @property
    def opens_discussion(self) -> bool:
        """Whether this line is a subheading that starts a comment section."""
        return (
            self.tag in HEADING_TAGS
            and self.tag != "h1"
            and bool(_COMMENTS_HEADING.fullmatch(self.text))
        )


class _OpenElement(NamedTuple):
    tag: str = ""
    block: str = ""
    box: int = 0
    article: int = 0
    hidden: bool = False
    furniture: bool = False
    header: bool = False
    number: int = -1


class LineParser(HTMLParser):
    """Parse one page into `lines`. `boxes` holds each container's parent id and CSS class.

    `around_headline` holds the ancestor element ids of a headline classified as boilerplate. Pass
    them as `wrappers` to a second parse to exempt those elements from boilerplate detection.
    """

    def __init__(self, html: str, wrappers: Collection[int] = ()):
        super().__init__()
        self.around_headline: set[int] = set()
        self._wrappers, self._numbers = wrappers, count()
        self.lines: list[Line] = []
        self.boxes: list[tuple[int, str | None]] = [(0, None)]
        self._stack = [_OpenElement()]
        self._n_open = Counter()
        self._parts: list[str] = []
        self._n_tags = self._n_link_chars = 0
        self._after_break = False
        self._discussed: set[int] = set()
        self.feed(_sanitize_html(html))
        self.close()
        self._end_line()

    def handle_starttag(self, tag, attrs):
        if tag in _BLOCK_TAGS:
            self._end_line()
            while (
                block := self._stack[-1].block
            ) == "p" or block in _IMPLIED_END_TAGS.get(tag, ()):
                self._close(block)
        elif tag == "a" and self._n_open["a"]:
            self._close("a")
        elif tag == "br":
            self._line_break()
        self._n_tags += 1
        if tag not in _VOID_TAGS:
            self._stack.append(self._opened(tag, dict(attrs)))
            self._n_open[tag] += 1

    def handle_endtag(self, tag):
        self._n_tags += 1
        if self._n_open[tag] and (tag in _BLOCK_TAGS or self._inline_may_close(tag)):
            self._close(tag)

    def handle_data(self, data):
        element = self._stack[-1]
        if not data.isspace():
            self._after_break = False
            if (
                element.hidden
                or element.furniture
                or element.header
                and element.block not in HEADING_TAGS
            ):
                data = ""
            elif self._n_open["a"]:
                self._n_link_chars += len(data.strip())
        elif not self._parts:
            return
        self._parts.append(data)

    def parse_marked_section(self, i, report=1):
        """Skip `<![...>` sections as browsers do. The standard library raises on most of them."""
        return self.parse_bogus_comment(i, report)

    def _opened(self, tag: str, attributes: dict[str, str | None]) -> _OpenElement:
        _, block, box, article, hidden, boilerplate, in_header, _ = self._stack[-1]
        element_id = next(self._numbers)
        is_main = tag == "main" or attributes.get("role") == "main"
        check_names = (
            attributes
            and tag not in _NAME_FILTER_EXEMPT_TAGS
            and not self._n_open["pre"]
        )
        tokens = _tokenize_attributes(attributes) if check_names else set()
        if (
            tag == "h1"
            and boilerplate
            and not (hidden or in_header or self.around_headline)
        ):
            self.around_headline = {element.number for element in self._stack}
        if tag in CONTAINER_TAGS:
            self.boxes.append((box, attributes.get("class")))
            box = len(self.boxes) - 1
        if is_main or tag == "article" and not self._n_open["article"]:
            article = box
        elif tag == "article" and article in self._discussed:
            # Standard HTML marks up a comment as an `<article>` nested in the one it replies to.
            boilerplate = True
        if tag == "header" or "header" in tokens:
            # An article header contains the title, while a page header has no article content.
            in_header = True
            boilerplate = boilerplate or not (
                article or tokens & {"article", "entry", "post"}
            )
        boilerplate = (
            boilerplate or tag == "form" or not tokens.isdisjoint(_BOILERPLATE_WORDS)
        )
        hidden = (
            hidden
            or tag in _NON_CONTENT_TAGS
            or bool(attributes)
            and _is_hidden(attributes)
        )
        boilerplate = boilerplate and not is_main and element_id not in self._wrappers
        block = tag if tag in _BLOCK_TAGS else block
        return _OpenElement(
            tag, block, box, article, hidden, boilerplate, in_header, element_id
        )

    def _inline_may_close(self, tag: str) -> bool:
        """Check if an inline tag can close. A late `</b>` must not end a paragraph opened inside it."""
        return (
            tag == "a"
            or tag in _NON_CONTENT_TAGS
            or self._stack[-1].tag not in _BLOCK_TAGS
        )

    def _close(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag:
            if (closed_tag := self._stack[-1].tag) in _BLOCK_TAGS:
                self._end_line()
            self._stack.pop()
            self._n_open[closed_tag] -= 1

    def _line_break(self) -> None:
        """Treat a single `<br>` as whitespace and two in a row as a paragraph break."""
        if self._after_break:
            self._end_line()
        self.handle_data(" ")
        self._after_break = True

    def _end_line(self) -> None:
        if self._parts:
            element = self._stack[-1]
            text = " ".join("".join(self._parts).split())
            location = element.block, element.box, element.article
            self.lines.append(Line(text, self._n_tags, self._n_link_chars, *location))
            self._parts, self._n_tags, self._n_link_chars = [], 0, 0
            if self.lines[-1].opens_discussion:
                self._discussed.add(element.article)


def _sanitize_html(html: str) -> str:
    """Remove or replace input that the standard library's parser cannot handle.

    The parser raises on character references with thousands of digits, and takes quadratic time on
    a truncated tag at the end of the page, which browsers drop.
    """
    if truncated_tag := _TAG_START.search(html, html.rfind(">") + 1):
        html = html[: truncated_tag.start()]
    return _OVERLONG_REFERENCE.sub("\ufffd", html.removeprefix("\ufeff"))


def _tokenize_attributes(attributes: dict[str, str | None]) -> set[str]:
    tokens: set[str] = set()
    for name in " ".join(
        attributes.get(key) or "" for key in _NAMING_ATTRIBUTES
    ).split():
        words = [word.lower() for word in _NAME_WORD.findall(name)]
        if _MODIFIER_WORDS.isdisjoint(words):
            tokens.update(words, _BOILERPLATE_SUBSTRINGS.findall(name.lower()))
    return tokens


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or _HIDDEN_STYLE.search(attributes.get("style") or "") is not None
    )
