"""Parse HTML into blocks of visible text and their element tree, tolerating malformed markup."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tag categories: block-level, inline, void (no end tag), and skipped (content that is not
# readable text).
BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol p pre search section summary
    table tbody td tfoot th thead tr ul""".split()
)
INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark nobr picture q
    rp rt ruby s samp small source span strike strong sub sup time tt u var wbr""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
SKIPPED_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
# Open elements that each start tag implicitly closes. Any block tag also closes an open paragraph or heading.
IMPLICIT_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
IMPLICIT_END_TAGS |= {"tr": {"td", "th", "tr"}, "body": {"head"}}
HEADING_TAGS = frozenset(f"h{level}" for level in range(1, 7))

_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_COMMENT_RE = re.compile(r"<!--(?:-?>|.*?(?:--!?>|\Z))", re.DOTALL)
_MARKUP_START_RE = re.compile(r"<[A-Za-z/!?]")
# Truncate long character references: int() rejects thousands of digits, and eight already exceed the Unicode range.
_LONG_CHARREF_RE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False)
class Element:
    """A block-level element. ``names`` holds the words in its class, id, role and itemprop attributes."""

    tag: str
    names: frozenset[str]
    parent: Element | None
    depth: int


@dataclass(frozen=True)
class Block:
    """Text between block-level tags, with character references decoded and whitespace collapsed."""

    text: str
    link_share: float
    element: Element


def parse_blocks(html: str) -> tuple[list[Block], list[Element]]:
    """Return the non-empty text blocks and all block-level elements, both in document order.

    Two consecutive ``<br>`` tags end a block. Custom and foreign elements are inline within a line of text and
    block-level elsewhere. As in browsers, an unterminated tag or comment is not treated as text.
    """
    parser = _BlockParser()
    parser.feed(_LONG_CHARREF_RE.sub(r"&#\1", html.lstrip("\ufeff")))
    if not _MARKUP_START_RE.match(parser.rawdata):
        parser.close()
    parser.end_block()
    return parser.blocks, parser.elements


class _OpenTag(NamedTuple):
    name: str
    is_block: bool = False
    is_hidden: bool = False
    is_link: bool = False


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.element = Element("", frozenset(), None, 0)
        self.elements, self.blocks = [self.element], []
        self.pieces = []
        self.link_chars = 0
        self.after_break = False
        self.has_text = False
        self.open = [_OpenTag("")]
        self.n_open = Counter()
        self.n_unread = 0

    def handle_starttag(self, tag, attrs):
        attributes = {name: value or "" for name, value in attrs}
        in_text = (
            self.has_text or self.element.tag == "p" or self.element.tag in HEADING_TAGS
        )
        is_block = not self.n_unread and (
            tag in BLOCK_TAGS
            if in_text
            else tag not in INLINE_TAGS and tag not in SKIPPED_TAGS
        )
        if tag == "br" and not self.after_break:
            self.pieces.append(" ")
            self.after_break = True
        elif is_block or tag == "br":
            self.end_block()
        while is_block and self.element.tag in (
            "p",
            *HEADING_TAGS,
            *IMPLICIT_END_TAGS.get(tag, ()),
        ):
            self.handle_endtag(self.element.tag)
        if tag in VOID_TAGS:
            return
        if is_block:
            names = " ".join(
                attributes.get(name, "") for name in ("class", "id", "role", "itemprop")
            )
            words = frozenset(map(str.lower, re.findall("[A-Z]?[a-z]+|[A-Z]+", names)))
            self.element = Element(tag, words, self.element, self.element.depth + 1)
            self.elements.append(self.element)
        is_hidden = (
            tag in SKIPPED_TAGS
            or "hidden" in attributes
            or _HIDDEN_STYLE_RE.search(attributes.get("style", ""))
        )
        parent = self.open[-1]
        self.open.append(
            _OpenTag(
                tag,
                is_block,
                parent.is_hidden or bool(is_hidden),
                parent.is_link or "href" in attributes,
            )
        )
        self.n_open[tag] += 1
        self.n_unread += tag in SKIPPED_TAGS

    def handle_endtag(self, tag):
        if tag == "br":
            self.pieces.append(" ")
        elif tag == "p" and not self.n_unread:
            self.end_block()
        closed_tag = None if self.n_open[tag] else tag
        while closed_tag != tag:
            closed_tag, is_block, *_ = self.open.pop()
            self.n_open[closed_tag] -= 1
            self.n_unread -= closed_tag in SKIPPED_TAGS
            if is_block:
                self.end_block()
                self.element = self.element.parent

    def handle_data(self, data):
        if not self.open[-1].is_hidden:
            self.pieces.append(data)
            if not data.isspace():
                self.after_break, self.has_text = False, True
            if self.open[-1].is_link:
                self.link_chars += sum(map(len, data.split()))

    def parse_comment(self, i, report=1):
        # Browsers also end a comment at "--!>" and treat "<!-->" as a complete comment.
        return _COMMENT_RE.match(self.rawdata, i).end()

    def parse_marked_section(self, i, report=1):
        # Browsers parse "<![...>" as a comment, whereas the base class raises on unknown keywords.
        return self.parse_bogus_comment(i, report)

    def end_block(self):
        if words := "".join(self.pieces).split():
            self.blocks.append(
                Block(
                    " ".join(words),
                    self.link_chars / sum(map(len, words)),
                    self.element,
                )
            )
        self.pieces, self.link_chars, self.after_break, self.has_text = (
            [],
            0,
            False,
            False,
        )
