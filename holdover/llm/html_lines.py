"""Extract lines from HTML with a streaming parser. A line is a block of text that a browser would render separately."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import takewhile

# Tags grouped by their role in text extraction. Containers hold blocks; both add a line break before and after.
CONTAINER_TAGS = frozenset(
    "html body main article section div td center form header footer nav aside".split()
)
_BLOCK_TAGS = CONTAINER_TAGS | frozenset(
    "p h1 h2 h3 h4 h5 h6 hgroup ul ol li menu dl dt dd blockquote pre address figure figcaption hr "
    "table caption thead tbody tfoot tr th fieldset legend details summary dialog".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "script style title template noscript iframe object svg canvas select textarea button".split()
)
# Maps each start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Boilerplate indicators: tags, ARIA roles, and keywords in class names and ids.
_BOILERPLATE_TAGS = frozenset("nav header footer aside form menu dialog".split())
_BOILERPLATE_ROLES = frozenset(
    "navigation banner contentinfo complementary search form dialog alert alertdialog menu menubar".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies copyright crumbs disclaimer discussion foot footer gdpr header legal login masthead menu modal nav navbar "
    "navigation newsletter notice pager pagination popup promo recommended related replies reply respond responses "
    "share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar trending widget".split()
)
# Words after a qualifier describe an element's content or topic, not its role, as in "has-sidebar" or "tag-cookies".
_QUALIFIERS = frozenset("has with without no tag category".split())
# A header with one of these keywords in its class or id is part of the article.
_ARTICLE_WORDS = frozenset("article entry post story".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Python limits integer string conversion length, so long character references are shortened to an equivalent first.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{16})0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False)
class Element:
    """An HTML element spanning the lines from ``first`` (inclusive) to ``end`` (exclusive)."""

    tag: str
    classes: str
    parent: Element | None
    first: int
    end: int = 0
    is_furniture: bool = False
    is_unread: bool = False
    is_link: bool = False


@dataclass
class Line:
    """A line of text, with ``link_chars`` characters inside links and ``n_tags`` start tags since the previous line."""

    text: str
    link_chars: int
    n_tags: int


def parse_lines(html: str) -> tuple[list[Line], list[Element]]:
    """Return a page's lines and its block elements in document order, starting with the root."""
    parser = _LineParser()
    parser.feed(_LONG_CHAR_REFERENCE.sub(r"&#\1", html))
    parser.close()
    return parser.lines, parser.blocks


def _extract_class_keywords(names: str) -> set[str]:
    """Split class names and ids into lowercase keywords, truncating each name at its first qualifier."""
    tokenized = (map(str.lower, _NAME_WORD.findall(name)) for name in names.split())
    return {
        word
        for words in tokenized
        for word in takewhile(lambda word: word not in _QUALIFIERS, words)
    }


class _LineParser(HTMLParser):
    """Lenient HTML parser: unmatched end tags are ignored, and an end tag also closes any open descendants."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.blocks = [Element("html", "", None, 0)]
        self._open = self.blocks[0]
        self._open_tags = Counter()
        self._pieces: list[str] = []
        self._link_chars = self._n_tags = 0
        self._follows_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._close("p")
            while self._open.tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close(self._open.tag)
            self._end_line()
        elif tag == "br":
            self._break_line()
        self._n_tags += 1
        if tag not in _VOID_TAGS:
            self._enter(tag, {name: value or "" for name, value in attrs})

    def handle_endtag(self, tag: str) -> None:
        self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._open.is_unread:
            self._pieces.append(data)
            self._follows_break &= data.isspace()
            if self._open.is_link:
                self._link_chars += len(data.strip())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i)

    def close(self) -> None:
        """Drop an unterminated tag or comment, as browsers do, so the parser does not repeatedly scan for its end."""
        if self.rawdata.startswith("<") and self.rawdata != "<":
            self.rawdata = ""
        super().close()
        self._end_line()
        while self._open is not None:
            self._leave()

    def _enter(self, tag: str, attributes: dict[str, str]) -> None:
        element = Element(tag, attributes.get("class", ""), self._open, len(self.lines))
        is_boilerplate = self._is_furniture(tag, attributes)
        is_hidden = "hidden" in attributes or (
            "style" in attributes and _HIDDEN_STYLE.search(attributes["style"])
        )
        element.is_unread = bool(
            self._open.is_unread or tag in _SKIPPED_TAGS or is_hidden
        )
        element.is_link = (
            self._leads_away(attributes) if tag == "a" else self._open.is_link
        )
        if tag in _BLOCK_TAGS:
            element.is_furniture = is_boilerplate
            self.blocks.append(element)
        elif is_boilerplate and not (self._open_tags["pre"] or self._open_tags["code"]):
            element.is_unread = True
        self._open = element
        self._open_tags[tag] += 1

    def _leads_away(self, attributes: dict[str, str]) -> bool:
        """Return whether an anchor counts as a link. Named anchors and heading or article title permalinks do not."""
        if "href" not in attributes:
            return "name" not in attributes and "id" not in attributes
        if self._open.tag not in _HEADING_TAGS:
            return True
        return not (
            attributes["href"].startswith("#")
            or (self._open.tag == "h1" and self._open_tags["article"])
        )

    def _is_furniture(self, tag: str, attributes: dict[str, str]) -> bool:
        # Articles nested in a section of another article are the standard markup for user comments.
        if (
            tag == "article"
            and self._open.tag == "section"
            and self._open_tags["article"]
        ):
            return True
        indicators = _BOILERPLATE_TAGS & {tag}
        keywords = set()
        if attributes and tag not in ("html", "body", "main"):
            # Ignore heading ids, which are anchors generated from the heading text.
            element_id = "" if tag in _HEADING_TAGS else attributes.get("id", "")
            keywords = _extract_class_keywords(
                f"{attributes.get('class', '')} {element_id}"
            )
            indicators |= _BOILERPLATE_WORDS & keywords | _BOILERPLATE_ROLES & {
                attributes.get("role")
            }
        # An article's header contains its title, so it is not boilerplate.
        is_in_article = (
            self._open_tags["article"]
            or self._open_tags["main"]
            or keywords & _ARTICLE_WORDS
        )
        return bool(indicators - {"header"} if is_in_article else indicators)

    def _close(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._leave().tag != tag:
                pass

    def _leave(self) -> Element:
        element, self._open = self._open, self._open.parent
        if element.tag in _BLOCK_TAGS:
            self._end_line()
        element.end = len(self.lines)
        self._open_tags[element.tag] -= 1
        return element

    def _break_line(self) -> None:
        """Treat a single ``<br>`` as whitespace and two in a row as a paragraph break."""
        if self._follows_break:
            self._end_line()
        self._pieces.append(" ")
        self._follows_break = True

    def _end_line(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.lines.append(
                Line(text, min(self._link_chars, len(text)), self._n_tags)
            )
            self._n_tags = 0
        self._pieces, self._link_chars = [], 0
