"""A lenient, linear-time HTML parser that builds a tree of block elements and text blocks from any markup."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

LABEL_ATTRIBUTE = "data-main"

# HTML elements grouped by their effect on text flow.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark nobr picture q rp rt"
    " ruby s samp small source span strike strong sub sup time tt u var wbr".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
IMPLIED_TAGS = frozenset(("html", "head", "body"))
HEADING_TAGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))

# Maps each start tag to the open elements it implicitly closes, in addition to <p>.
CLOSED_BY = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
CLOSED_BY |= {
    "tr": ("td", "th", "tr"),
    **dict.fromkeys(HEADING_TAGS, tuple(HEADING_TAGS)),
}

# Tokens in class, id and role attributes, grouped by the content type they indicate.
ATTRIBUTE_TOKENS = {
    "content": "article body content entry main post story text",
    "frame": "banner bottom complementary contentinfo foot footer head header masthead menu nav navbar navigation"
    " rail side sidebar toolbar topbar",
    "insert": "ad ads advert advertisement alert breadcrumb breadcrumbs consent cookie cookies copyright gdpr login"
    " modal newsletter notice pagination popup promo recommended related search share signup social sponsor sponsored"
    " subscribe widget",
    "comment": "comment comments discussion feedback replies reply respond responses",
}

_TOKEN_BITS = {
    word: 1 << i
    for i, words in enumerate(ATTRIBUTE_TOKENS.values())
    for word in words.split()
}
_INSERT_BIT = _TOKEN_BITS["ad"]
_MARKUP = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?"""
    r"|<!--(?:-?>|.*?(?:-->|\Z))"
    r"|<[!?/][^>]*+>?",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_TOKEN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_NUMBER = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?![^\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in RAW_TEXT_TAGS
}


class Node(NamedTuple):
    """A block element or, if ``text`` is set, a text block that inherits its parent element's tag.

    ``tokens`` is a bitmask of ``ATTRIBUTE_TOKENS`` groups. ``is_main`` is the main-content label on annotated pages.
    """

    parent: int
    depth: int
    tag: str
    tokens: int = 0
    text: str = ""
    link_chars: int = 0
    is_main: bool = False


class _OpenElement(NamedTuple):
    """An open element: the node and stack indices of its nearest block (self or ancestor), and flags text inherits."""

    tag: str
    block: int
    block_level: int
    in_link: bool = False
    in_insert: bool = False
    is_hidden: bool = False
    is_main: bool = False


def parse_page(html: str) -> list[Node]:
    """Parse HTML into nodes in document order, starting with a root that is its own parent.

    Text in scripts, styles, comments, controls and hidden elements is dropped. Character references are decoded,
    whitespace is collapsed, and ``<br>`` ends a text block. Unmatched end tags are ignored; unclosed elements are
    closed with their parent.
    """
    builder, pos = _TreeBuilder(), 0
    while match := _MARKUP.search(html, pos):
        builder.add_text(html[pos : match.start()])
        (is_end_tag, tag, attributes), pos = match.groups(), match.end()
        if tag is None or (tag := tag.lower()) in IMPLIED_TAGS:
            continue
        if is_end_tag:
            builder.close(tag)
        elif tag not in RAW_TEXT_TAGS:
            builder.open(tag, attributes)
        elif not attributes.endswith("/"):
            pos = _RAW_TEXT_END[tag].search(html, pos).end()
    builder.add_text(html[pos:])
    builder.end_block()
    return builder.nodes


class _TreeBuilder:
    def __init__(self) -> None:
        self.nodes = [Node(0, 0, "body")]
        self.stack = [_OpenElement("body", 0, 0)]
        self.n_open: Counter[str] = Counter()
        self.pending: list[tuple[str, _OpenElement]] = []

    def add_text(self, raw: str) -> None:
        if raw and not self.stack[-1].is_hidden:
            self.pending.append(
                (
                    unescape(_OVERLONG_NUMBER.sub(r"&#\1", raw)) if "&" in raw else raw,
                    self.stack[-1],
                )
            )

    def end_block(self) -> None:
        if not self.pending:
            return
        pending, self.pending = self.pending, []
        if text := " ".join("".join([part for part, _ in pending]).split()):
            non_blank = [(part, element) for part, element in pending if part.strip()]
            element = non_blank[0][1]
            tokens = _INSERT_BIT * all(element.in_insert for _, element in non_blank)
            link_chars = min(
                sum(len(part) for part, element in non_blank if element.in_link),
                len(text),
            )
            block = self.nodes[element.block]
            self.nodes.append(
                Node(
                    element.block,
                    block.depth + 1,
                    block.tag,
                    tokens,
                    text,
                    link_chars,
                    element.is_main,
                )
            )

    def open(self, tag: str, raw_attributes: str) -> None:
        is_block = tag not in INLINE_TAGS and tag not in NON_TEXT_TAGS
        if is_block and tag not in VOID_TAGS:
            while (
                open_tag := self.stack[self.stack[-1].block_level].tag
            ) == "p" or open_tag in CLOSED_BY.get(tag, ()):
                self.close(open_tag)
        parent = self.stack[-1]
        if is_block and not parent.is_hidden:
            self.end_block()
        if tag in VOID_TAGS or (
            raw_attributes.endswith("/") and (tag in NON_TEXT_TAGS or parent.is_hidden)
        ):
            return
        tokens, is_hidden, label = (
            _read_attributes(raw_attributes) if raw_attributes else (0, False, None)
        )
        block, level = parent.block, parent.block_level
        if is_block:
            block, level = len(self.nodes), len(self.stack)
            self.nodes.append(
                Node(parent.block, self.nodes[parent.block].depth + 1, tag, tokens)
            )
        in_insert = not is_block and (parent.in_insert or bool(tokens & _INSERT_BIT))
        is_hidden = is_hidden or parent.is_hidden or tag in NON_TEXT_TAGS
        is_main = parent.is_main if label is None else label != "0"
        self.stack.append(
            _OpenElement(
                tag,
                block,
                level,
                parent.in_link or tag == "a",
                in_insert,
                is_hidden,
                is_main,
            )
        )
        self.n_open[tag] += 1

    def close(self, tag: str) -> None:
        block = self.stack[-1].block
        is_open = self.n_open[tag] > 0
        while is_open:
            closed_tag = self.stack.pop().tag
            self.n_open[closed_tag] -= 1
            is_open = closed_tag != tag
        if (self.stack[-1].block != block or tag == "p") and not self.stack[
            -1
        ].is_hidden:
            self.end_block()


def _read_attributes(raw_attributes: str) -> tuple[int, bool, str | None]:
    """Parse an element's attributes and return its token bitmask, hidden flag and annotation label."""
    attrs = {
        name.lower(): "".join(groups)
        for name, *groups in _ATTRIBUTE.findall(raw_attributes)
    }
    tokens = 0
    for word in _TOKEN.findall(
        f"{attrs.get('class', '')} {attrs.get('id', '')} {attrs.get('role', '')}"
    ):
        tokens |= _TOKEN_BITS.get(word.lower(), 0)
    return (
        tokens,
        "hidden" in attrs or bool(_HIDDEN_STYLE.search(attrs.get("style", ""))),
        attrs.get(LABEL_ATTRIBUTE),
    )
