"""A lenient parser that turns raw HTML into elements and text nodes, in document order.

Each element spans a range of the page's text nodes. Parsing is iterative, so there is no limit on
nesting depth.
"""

import html
import re
from collections import defaultdict
from dataclasses import dataclass, field

# Element categories of the HTML standard.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = "script style title textarea noscript iframe noframes noembed".split()
_FORMATTING_TAGS = frozenset(
    "b big code em font i nobr s small span strike strong tt u".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre section "
    "summary table tbody td tfoot th thead tr ul".split()
)
# Start tag -> (tags it implicitly closes, scope boundaries that stop the search for an open one).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
    "a": ({"a"}, {"table"}),
}

_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?"""
    r"|!--.*?(?:-->|\Z)|[!?/][^>]*+>?)",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}\b[^>]*>|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}


@dataclass(eq=False)
class Element:
    """An HTML element spanning the text nodes in `Page.pieces[start:end]`."""

    tag: str
    attributes: dict[str, str]
    parent: "Element | None"
    start: int
    end: int = 0


@dataclass
class Page:
    """A parsed page: elements in start-tag order, and text nodes paired with their parent element.

    Character references are decoded. Block boundaries and line breaks are represented as spaces.
    """

    elements: list[Element] = field(default_factory=list)
    pieces: list[tuple[str, Element]] = field(default_factory=list)


def parse_page(markup: str) -> Page:
    """Parse any string as HTML. Unmatched end tags are ignored, and missing ones are implied."""
    builder, position = _TreeBuilder(), 0
    while match := _MARKUP.search(markup, position):
        builder.text(markup[position : match.start()])
        position = match.end()
        closing_slash, name, attributes = match.groups()
        if name is None:
            continue
        tag = name.lower()
        if closing_slash:
            builder.end_tag(tag)
        elif tag in _RAW_TEXT_END and not attributes.endswith("/"):
            position = _RAW_TEXT_END[tag].search(markup, position).end()
        else:
            builder.start_tag(tag, attributes)
    builder.text(markup[position:])
    return builder.finish()


class _TreeBuilder:
    def __init__(self) -> None:
        root = Element("html", {}, None, 0)
        self._page = Page([root])
        self._open = [root]
        self._depths: defaultdict[str, list[int]] = defaultdict(list)

    def text(self, text: str) -> None:
        if text:
            self._page.pieces.append((_decode_char_refs(text), self._open[-1]))

    def start_tag(self, tag: str, attribute_text: str) -> None:
        if tag in _IMPLIED_END_TAGS:
            self._end_implied(*_IMPLIED_END_TAGS[tag])
        if tag in BLOCK_TAGS and self._depths["p"]:
            self.end_tag("p")
        if tag in BLOCK_TAGS or tag == "br":
            self._separate()
        is_self_closing = attribute_text.endswith("/") and tag in ("svg", "math")
        if tag in _VOID_TAGS or tag == "head" or is_self_closing:
            return
        matches = _ATTRIBUTE.findall(attribute_text)
        attributes = {name.lower(): "".join(values) for name, *values in matches}
        element = Element(tag, attributes, self._open[-1], len(self._page.pieces))
        self._page.elements.append(element)
        self._depths[tag].append(len(self._open))
        self._open.append(element)

    def end_tag(self, tag: str) -> None:
        if not self._depths[tag]:
            if tag in ("p", "br"):
                self._separate()
        elif tag not in _FORMATTING_TAGS or self._open[-1].tag not in BLOCK_TAGS:
            while self._close_innermost() != tag:
                pass

    def finish(self) -> Page:
        while len(self._open) > 1:
            self._close_innermost()
        self._open[0].end = len(self._page.pieces)
        return self._page

    def _end_implied(self, tags: set[str], scope_tags: set[str]) -> None:
        nearest = max(tags | scope_tags, key=lambda tag: self._depths[tag][-1:])
        if nearest in tags:
            self.end_tag(nearest)

    def _close_innermost(self) -> str:
        element = self._open.pop()
        element.end = len(self._page.pieces)
        self._depths[element.tag].pop()
        if element.tag in BLOCK_TAGS:
            self._separate()
        return element.tag

    def _separate(self) -> None:
        self._page.pieces.append((" ", self._open[-1]))


def _decode_char_refs(text: str) -> str:
    """Decode character references. Out-of-range code points of any length become U+FFFD."""
    if "&#" in text:
        text = re.sub(r"&#[0-9]{8,};?", "\ufffd", re.sub(r"&#0+(?=[0-9])", "&#", text))
    return html.unescape(text)
