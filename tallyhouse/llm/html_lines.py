"""Split an HTML page into text lines with tag counts, using a streaming parser.

A line is the text between two block-level tags, so minified and indented pages produce the same
lines. No DOM tree is built: the parser tracks open elements, and each line references its block.
"""

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser
from itertools import accumulate

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that can contain a whole article, followed by the other elements that start a new line.
CONTAINER_TAGS = frozenset("html body main article section div td center form".split())
_BLOCK_TAGS = CONTAINER_TAGS.union(
    HEADING_TAGS,
    "address aside blockquote details dialog figcaption figure footer header hgroup hr".split(),
    "dd dl dt fieldset legend li menu nav ol p pre summary ul".split(),
    "caption table tbody tfoot th thead tr".split(),
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose contents are not body text.
_IGNORED_TAGS = frozenset(
    """audio button canvas datalist iframe noembed noframes noscript object script select style svg
    template textarea title video""".split()
)
# Maps a start tag to the elements it implicitly closes when they are the innermost open block.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Boilerplate is detected by tag, by ARIA role, and by keywords in class names and ids.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    """alert alertdialog banner complementary contentinfo dialog menu menubar navigation
    search""".split()
)
_BOILERPLATE_WORD_PATTERN = re.compile(
    """ads?|advert.*|banner|breadcrumbs?|comments?|commentlist|consent|cookies?|copyright
    |foot|footer|gdpr|header|masthead|menu|menubar|modal|nav|navbar|navigation|newsletter
    |notices?|pager|pagination|popup|promo|promoted|related|replies|reply|share|sharing|sidebar
    |signup|social|sponsor.*|subscribe|toolbar|topbar|widgets?""",
    re.VERBOSE,
)
# Class names that describe a layout or a topic, such as has-sidebar or tag-cookies.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(^|[-_])(has|with|without|no)[-_]|^(tag|category)-"
)
_ARTICLE_HEADER_PATTERN = re.compile(
    r"(article|entry|post|story)[-_]*header", re.IGNORECASE
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element spanning lines `first_line` (inclusive) to `end_line` (exclusive)."""

    tag: str
    parent: "Element | None"
    first_line: int
    end_line: int = 0
    # Hash of the block tags and classes on the path from the root.
    path: int = 0
    unseen: bool = False
    furniture: bool = False
    # Inside an article header, headings count as content but the byline does not.
    in_article_header: bool = False
    # The innermost block, and the innermost element marked as the article or main content.
    block: "Element | None" = None
    article: "Element | None" = None


@dataclass(slots=True)
class Line:
    """A line of block text, with the tag count since the previous line and its link density."""

    text: str
    tags: int
    link_share: float
    block: Element


def parse_lines(html: str) -> list[Line]:
    """Return a page's non-blank lines in order. Nested blocks inherit the boilerplate flag."""
    parser = _LineParser()
    # HTMLParser fails on unknown marked sections, which browsers treat as comments, and on
    # character references with thousands of digits. Eight digits are already out of range.
    parser.feed(re.sub(r"&#0*([0-9]{8})[0-9]*", r"&#\1", html.replace("<![", "<! [")))
    parser.close()
    _unflag_content_wrappers(parser.blocks, parser.lines)
    for block in parser.blocks:
        block.furniture = block.furniture or block.parent.block.furniture
    for block in parser.blocks:
        block.furniture = (
            block.furniture or block.in_article_header and block.tag not in HEADING_TAGS
        )
    return parser.lines


def _unflag_content_wrappers(blocks: list[Element], lines: list[Line]) -> None:
    """Clear the boilerplate flag on blocks with an h1, paragraphs and most of the non-link text.

    These are typically page-wide forms, layout wrappers named after a sidebar, or unclosed tags.
    """
    cum_chars = [
        0,
        *accumulate(len(line.text) * (1 - line.link_share) for line in lines),
    ]
    cum_headlines, cum_paragraphs = (
        [0, *accumulate(line.block.tag == tag for line in lines)] for tag in ("h1", "p")
    )
    for block in blocks:
        start, end = block.first_line, block.end_line
        if block.furniture and 2 * (cum_chars[end] - cum_chars[start]) > cum_chars[-1]:
            block.furniture = any(
                counts[end] == counts[start]
                for counts in (cum_headlines, cum_paragraphs)
            )


class _LineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.blocks: list[Element] = []
        self._current = Element("html", None, 0)
        self._current.block = self._current
        self._open = Counter()
        self._pieces: list[str] = []
        self._tags = self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
            tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
            while (
                innermost_tag := self._current.block.tag
            ) == "p" or innermost_tag in tags_to_close:
                self._close(innermost_tag)
        self._tags += not self._current.unseen
        if tag == "br":
            self.handle_data(" ")
        elif tag not in _VOID_TAGS:
            self._enter(tag, dict(attrs))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in _VOID_TAGS:
            self._close(tag)

    def handle_endtag(self, tag: str) -> None:
        self._tags += not self._current.unseen
        if tag in _BLOCK_TAGS:
            self._end_line()
        elif tag == "br":
            self.handle_data(" ")
        if self._open[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._current.unseen:
            self._pieces.append(data)
            if self._open["a"]:
                self._link_chars += len("".join(data.split()))

    def close(self) -> None:
        # Discard leftover markup if the page is truncated inside a tag or comment.
        if re.match(r"<[a-zA-Z/!?]", self.rawdata):
            self.rawdata = ""
        super().close()
        self._end_line()
        while self._current is not None:
            self._current.end_line = len(self.lines)
            self._current = self._current.parent

    def _enter(self, tag: str, attributes: dict[str, str | None]) -> None:
        if tag == "a" and self._current.tag == "a":
            self._close("a")
        parent = self._current
        classes = attributes.get("class") or ""
        element = Element(
            tag, parent, len(self.lines), block=parent.block, article=parent.article
        )
        role = attributes.get("role")
        is_main = tag == "main" or role == "main"
        has_boilerplate_hint = role in _BOILERPLATE_ROLES or _has_boilerplate_name(
            classes, attributes.get("id") or ""
        )
        element.unseen = parent.unseen or tag in _IGNORED_TAGS or _is_hidden(attributes)
        if tag in _BLOCK_TAGS:
            element.block, element.path = element, hash(
                (parent.block.path, tag, classes)
            )
            is_article_header = tag == "header" and parent.article is not None
            is_article_header = (
                is_article_header or _ARTICLE_HEADER_PATTERN.search(classes) is not None
            )
            is_exempt = is_article_header or is_main or tag in ("html", "body")
            element.furniture = (
                tag in _BOILERPLATE_TAGS or has_boilerplate_hint
            ) and not is_exempt
            element.in_article_header = (
                is_article_header or parent.block.in_article_header
            )
            if (
                is_main
                or tag == "article"
                or attributes.get("itemprop") == "articleBody"
            ):
                element.article = element
            self.blocks.append(element)
        else:
            element.unseen = (
                element.unseen or has_boilerplate_hint and not self._open["pre"]
            )
        self._current = element
        self._open[tag] += 1

    def _close(self, tag: str) -> None:
        """Close the innermost `tag` element and any unclosed descendants."""
        closed_tag = None
        while closed_tag != tag:
            element = self._current
            if element.block is element:
                self._end_line()
            element.end_line = len(self.lines)
            self._open[element.tag] -= 1
            self._current, closed_tag = element.parent, element.tag

    def _end_line(self) -> None:
        if words := "".join(self._pieces).split():
            text = " ".join(words)
            link_density = self._link_chars / (len(text) - len(words) + 1)
            self.lines.append(Line(text, self._tags, link_density, self._current.block))
            self._tags = 0
        self._pieces, self._link_chars = [], 0


@lru_cache(maxsize=4096)
def _has_boilerplate_name(classes: str, element_id: str) -> bool:
    names = (
        name
        for name in [*classes.split(), element_id]
        if not _MODIFIER_CLASS_PATTERN.search(name)
    )
    words = re.findall(r"[A-Z]?[a-z]+|[A-Z]+", " ".join(names))
    return any(_BOILERPLATE_WORD_PATTERN.fullmatch(word.lower()) for word in words)


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
    )
