"""A lenient, single-pass HTML parser that extracts a page's block structure in linear time on any input."""

import enum
import html
import re
from collections import Counter
from functools import lru_cache


class NodeKind(enum.IntEnum):
    """The type of a node. ``TEXT`` nodes represent one text block; all others are elements."""

    (
        PAGE,
        TEXT,
        BOX,
        ARTICLE,
        MAIN,
        TITLE,
        HEADING,
        PARAGRAPH,
        LIST,
        ITEM,
        QUOTE,
        TABLE,
    ) = range(12)
    HEADER, FOOTER, NAVIGATION, ASIDE, FORM = range(12, 17)


# Tags that start a new text block, grouped by node kind.
_BLOCK_TAGS = {
    NodeKind.BOX: "center details div figure hgroup section",
    NodeKind.ARTICLE: "article",
    NodeKind.MAIN: "main",
    NodeKind.TITLE: "h1",
    NodeKind.HEADING: "h2 h3 h4 h5 h6 summary",
    NodeKind.PARAGRAPH: "address caption figcaption p pre",
    NodeKind.LIST: "dl ol ul",
    NodeKind.ITEM: "dd dt li",
    NodeKind.QUOTE: "blockquote",
    NodeKind.TABLE: "table tbody td tfoot th thead tr",
    NodeKind.HEADER: "header",
    NodeKind.FOOTER: "footer",
    NodeKind.NAVIGATION: "menu nav",
    NodeKind.ASIDE: "aside dialog",
    NodeKind.FORM: "fieldset form",
}

# Common keywords in class, id and role attributes, grouped by the page section they indicate.
HINT_WORDS = {
    "content": "article body content entry main post prose story text",
    "header": "branding header logo masthead topbar",
    "footer": "colophon contentinfo copyright foot footer legal",
    "menu": "breadcrumb breadcrumbs crumbs menu nav navbar navigation pager pagination toolbar",
    "sidebar": "aside complementary popular rail recommended related side sidebar trending widget",
    "advert": "ad ads adsbygoogle advert advertisement adverts banner promo sponsor sponsored",
    "notice": "alert alertdialog consent cookie cookies dialog disclaimer gdpr modal notice overlay paywall popup",
    "comments": "comment commentlist comments discussion replies reply respond responses",
    "extras": "byline login meta newsletter search share sharing signup social subscribe tags",
}

# Each section gets one hint bit, in HINT_WORDS order.
CONTENT_HINT = 1

# Void elements (no end tag), elements whose content is not page text, and form controls.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist label object select svg template video".split()
)

# Open elements that each start tag implicitly closes, innermost first. Any block tag also closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

_KIND_BY_TAG = {
    tag: int(kind) for kind, tags in _BLOCK_TAGS.items() for tag in tags.split()
}
_HINT_BITS = {
    word: 1 << bit
    for bit, words in enumerate(HINT_WORDS.values())
    for word in words.split()
}
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in _RAW_TEXT_TAGS
}

_MARKUP = re.compile(
    r"""<(?: (/?) ([a-zA-Z][^\s/>]*+) ((?: [^>=]++ | =\s*+ (?:"[^"]*+"|'[^']*+')? )*+) >?
           | !-- (?: -?> | .*? (?:--!?>|\Z) )
           | [!?/] [^>]*+ >? )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_PART = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z0-9]+")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#0*+(\d{0,8}+)\d*+(?<=\d)")


class Forest:
    """The nodes of multiple pages in document order. Parents precede their children, and a root is its own parent."""

    def __init__(self):
        self.nodes: list[tuple[int, int, int, int, int, int]] = []
        """One tuple per node: (parent index, depth, kind, hint bits, text length, link text length)."""
        self.blocks: list[str] = []
        """The text of each text node."""
        self.roots: list[int] = []

    def add_page(self, source: str) -> None:
        """Parse a page and append its nodes, recovering from missing and unmatched end tags much like a browser."""
        stack, pos = _OpenElementStack(self), 0
        while match := _MARKUP.search(source, pos):
            if match.start() > pos:
                stack.add_text(source[pos : match.start()])
            pos = match.end()
            is_end_tag, tag, attributes = match.groups()
            if tag is None:
                continue
            tag = tag.lower()
            if is_end_tag:
                stack.close(tag)
            elif tag in _RAW_TEXT_TAGS:
                pos = _RAW_TEXT_END_PATTERNS[tag].search(source, pos).end()
            else:
                stack.open(tag, attributes)
        stack.add_text(source[pos:])
        stack.end_block()


class _OpenElementStack:
    """Tracks the open elements while a page is being parsed."""

    def __init__(self, forest: Forest):
        self._nodes = forest.nodes
        self._blocks = forest.blocks
        self._node = len(forest.nodes)
        self._depth = 0
        self._block_tag = ""
        self._hidden = False
        self._stack: list[tuple[str, int, int, str, bool]] = []
        self._open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0
        forest.roots.append(self._node)
        self._nodes.append((self._node, 0, NodeKind.PAGE.value, 0, 0, 0))

    def add_text(self, text: str) -> None:
        if not self._hidden:
            if "&" in text:
                text = html.unescape(_OVERLONG_CHAR_REFERENCE.sub(r"&#0\1", text))
            self._pieces.append(text)
            if self._open.get("a"):
                self._link_chars += len(text.strip())

    def end_block(self) -> None:
        if self._pieces and not self._hidden:
            if text := " ".join("".join(self._pieces).split()):
                self._blocks.append(text)
                link_chars = min(self._link_chars, len(text))
                self._nodes.append(
                    (
                        self._node,
                        self._depth + 1,
                        NodeKind.TEXT.value,
                        0,
                        len(text),
                        link_chars,
                    )
                )
            self._pieces, self._link_chars = [], 0

    def open(self, tag: str, attributes: str) -> None:
        if (
            tag in _VOID_TAGS
            or tag in ("html", "head", "body")
            or tag == "svg"
            and attributes.endswith("/")
        ):
            if tag == "br":
                self.add_text(" ")
            elif tag == "hr":
                self.end_block()
            return
        hints, hidden = _parse_attributes(attributes) if attributes else (0, False)
        hidden = hidden or tag in _IGNORED_TAGS
        kind = _KIND_BY_TAG.get(tag)
        if kind is not None:
            for implied_end_tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                if self._block_tag == implied_end_tag:
                    self.close(implied_end_tag)
            self.end_block()
        elif hints > CONTENT_HINT and self._between_blocks():
            kind = NodeKind.BOX.value
        elif not (hidden or tag == "a" or self._open.get(tag)):
            return

        self._stack.append(
            (tag, self._node, self._depth, self._block_tag, self._hidden)
        )
        self._open[tag] += 1
        self._hidden = self._hidden or hidden
        if kind is not None:
            self._block_tag = tag
            if not self._hidden:
                self._nodes.append((self._node, self._depth + 1, kind, hints, 0, 0))
                self._node, self._depth = len(self._nodes) - 1, self._depth + 1

    def close(self, tag: str) -> None:
        if not self._open.get(tag):
            if tag == "p":
                self.end_block()
            return
        closed_tag = None
        while closed_tag != tag:
            if self._stack[-1][1] != self._node:
                self.end_block()
            closed_tag, self._node, self._depth, self._block_tag, self._hidden = (
                self._stack.pop()
            )
            self._open[closed_tag] -= 1

    def _between_blocks(self) -> bool:
        """Return whether an inline element here would be standalone (e.g. an ad in a span) rather than mid-sentence."""
        in_container = _KIND_BY_TAG.get(self._block_tag, NodeKind.BOX) in (
            NodeKind.BOX,
            NodeKind.ARTICLE,
            NodeKind.MAIN,
        )
        if in_container and all(
            fragment.isspace() for fragment in reversed(self._pieces)
        ):
            self.end_block()
            return True
        return False


def _parse_attributes(attributes: str) -> tuple[int, bool]:
    """Return an element's hint bits and whether it is hidden."""
    hints, hidden = 0, False
    for name, *value_groups in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(value_groups)
        if name in ("class", "id", "role", "itemprop"):
            hints |= _hint_bits(value)
        elif name == "hidden" or name == "style" and _INVISIBLE_STYLE.search(value):
            hidden = True
    return hints, hidden


@lru_cache(maxsize=4096)
def _hint_bits(names: str) -> int:
    return sum({_HINT_BITS.get(part.lower(), 0) for part in _NAME_PART.findall(names)})
