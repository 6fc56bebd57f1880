"""Parse an HTML page into a tree of block elements with text blocks as leaves."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

TEXT_TAG = "#text"

# Element roles, inferred from the tag and attributes. FURNITURE marks boilerplate.
NEUTRAL, MAIN, ARTICLE, FURNITURE = range(4)

# HTML elements without an end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# HTML elements that do not interrupt a block of text.
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt "
    "ruby s samp small span strike strong sub sup time tt u var wbr".split()
)

# HTML elements whose content is not rendered as body text.
IGNORED_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template "
    "textarea title video".split()
)

# Open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, and keywords in class, id and role attributes, that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog discussion footer login "
    "masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo "
    "related replies reply search share sharing side sidebar signup social sponsor sponsored "
    "subscribe toolbar widget".split()
)

# Keywords that indicate an article or the main content region that contains it.
ARTICLE_WORDS = frozenset("article articlebody entry post story".split())
MAIN_WORDS = frozenset("content main".split())

# Classes like "has-sidebar" or "tag-social" describe the page, not the element itself.
DESCRIPTIVE_CLASS = re.compile(r"(?<!\S)(?:category|has|no|tag|with)[-_]\S*")
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# A numeric character reference too long to be a valid code point.
OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")


@dataclass(slots=True)
class Node:
    """An element or text block. ``linked`` counts the characters of ``text`` inside links."""

    tag: str
    parent: int
    depth: int
    role: int = NEUTRAL
    text: str = ""
    linked: int = 0


def parse_page(html: str | None) -> list[Node]:
    """Parse HTML into nodes in document order, parents before children. Accepts any string."""
    builder = _TreeBuilder()
    builder.feed(OVERLONG_REFERENCE.sub("�", html or ""))
    builder.close()
    return builder.nodes


def _role(tag: str, attributes: dict[str, str | None]) -> int:
    if tag in BOILERPLATE_TAGS:
        return FURNITURE
    words = set()
    if attributes:
        attribute_text = " ".join(
            attributes.get(name) or "" for name in ("class", "id", "role", "itemprop")
        )
        words = {
            word.lower()
            for word in NAME_WORD.findall(DESCRIPTIVE_CLASS.sub("", attribute_text))
        }
    if words & BOILERPLATE_WORDS or "header" in words and not words & ARTICLE_WORDS:
        return FURNITURE
    if tag == "article" or words & ARTICLE_WORDS:
        return ARTICLE
    return MAIN if tag == "main" or words & MAIN_WORDS else NEUTRAL


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or HIDDEN_STYLE.search(attributes.get("style") or "") is not None
    )


@dataclass(slots=True)
class _OpenElement:
    """Parser state for an open element: its target node, visibility and link context."""

    tag: str
    node: int
    owns_node: bool
    unseen: bool = False
    in_link: bool = False


class _TreeBuilder(HTMLParser):
    """Build the node tree, tolerating missing and unmatched end tags as browsers do."""

    def __init__(self):
        super().__init__()
        self.nodes = [Node("body", -1, 0)]
        self._open = [_OpenElement("body", 0, True)]
        self._open_tags = Counter()
        self._pieces, self._linked = [], 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in VOID_TAGS:
            if tag == "br":
                self.handle_data(" ")
            elif tag == "hr":
                self._end_block()
            return
        attributes = dict(attrs)
        is_hidden = tag in IGNORED_TAGS or bool(attrs) and _is_hidden(attributes)
        if tag not in INLINE_TAGS and tag not in IGNORED_TAGS:
            self._end_implied(tag)
        parent = self._open[-1]
        role = _role(tag, attributes)
        if tag == "header" and self._open_tags["article"]:
            role = NEUTRAL
        element = _OpenElement(
            tag,
            parent.node,
            False,
            is_hidden or parent.unseen,
            tag == "a" or parent.in_link,
        )
        if not element.unseen and (
            tag not in INLINE_TAGS or role == FURNITURE and not self._pieces
        ):
            self._end_block()
            element.node, element.owns_node = len(self.nodes), True
            self.nodes.append(
                Node(tag, parent.node, self.nodes[parent.node].depth + 1, role)
            )
        self._open.append(element)
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._pop() != tag:
                pass

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.unseen and (self._pieces or not data.isspace()):
            self._pieces.append(data)
            self._linked += element.in_link * len(data.strip())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class may raise an error."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._end_block()

    def _end_implied(self, tag: str) -> None:
        while not self._open[-1].unseen:
            enclosing_tag = self.nodes[self._open[-1].node].tag
            if enclosing_tag != "p" and enclosing_tag not in IMPLIED_END_TAGS.get(
                tag, ()
            ):
                return
            self.handle_endtag(enclosing_tag)
        if self._open[-1].tag == "p" or self._open[-1].tag in IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self._pop()

    def _pop(self) -> str:
        if self._open[-1].owns_node:
            self._end_block()
        tag = self._open.pop().tag
        self._open_tags[tag] -= 1
        return tag

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            parent = self._open[-1].node
            depth = self.nodes[parent].depth + 1
            link_chars = min(self._linked, len(text))
            self.nodes.append(Node(TEXT_TAG, parent, depth, NEUTRAL, text, link_chars))
        self._pieces, self._linked = [], 0
