"""Single-pass, linear-time parser that splits possibly malformed HTML into text blocks."""

import html
import re
from collections import Counter
from dataclasses import dataclass

# Tags grouped by how browsers render them.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADING_TAGS | set(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre search
    section summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_FORMATTING_TAGS = frozenset(
    "b big code em font i mark s small strike strong sub sup tt u".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist label object select svg template video".split()
)

# Maps each start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "a": {"a"},
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
      | (script|style|title|textarea|noscript|iframe)(?=[\s/>]) [^>]*+
        (?:(?<=/)>|.*?(?:</\1\s*+>|\Z))
      | (/?) ([a-z][^\s/>]*+) ((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+) (?:>|\Z)
      | [!?/][^>]*+ (?:>|\Z) )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_ATTRIBUTES = frozenset(["class", "id", "role", "itemprop"])
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")

# Names such as ``has-sidebar`` or ``tag-social`` do not describe the element's own role.
_QUALIFIER = re.compile(r"(?<![a-z])(?:has|with|without|no|tag|category)[-_]\S*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Truncate to avoid Python's int parsing limit; eight digits already exceed the Unicode range.
_NUMERIC_CHAR_REF = re.compile("&#0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False, slots=True)
class Element:
    """A DOM node. ``names`` holds the tokens of its class, id, role and itemprop attributes.

    For an inline element, ``box`` is the nearest block-level ancestor.
    """

    tag: str
    parent: "Element | None"
    depth: int
    names: frozenset[str] = frozenset()
    hidden: bool = False
    in_link: bool = False
    box: "Element | None" = None


@dataclass(slots=True)
class Block:
    """Text between two block-level tags. ``distance`` counts tree edges from the previous block.

    ``holder`` is either the block-level ``element`` or an inline element containing the text.
    """

    text: str
    element: Element
    holder: Element
    link_share: float
    distance: int


def parse_html(page: str) -> tuple[list[Element], list[Block]]:
    """Return the page's elements, parents first, and its visible blocks in document order."""
    parser = _BlockParser()
    parts = _MARKUP.split(page)
    parser.read(parts[0])
    for closing, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if tag and (tag := tag.lower()) not in _FORMATTING_TAGS:
            if tag in _BLOCK_TAGS:
                parser.end_block()
            if tag == "br":
                parser.read(" ")
            elif closing:
                parser.close(tag)
            elif tag not in _VOID_TAGS:
                parser.open(tag, attributes)
        if text:
            parser.read(text)
    parser.end_block()
    return parser.elements, parser.blocks


class _BlockParser:
    """Track open elements and buffer the text of the current block."""

    def __init__(self) -> None:
        self._top = self._holder = Element("", None, 0)
        self.elements, self.blocks = [self._top], []
        self._open = Counter()
        self._texts = []
        self._link_chars = 0
        self._last_depth = self._shallowest = 0

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS and self._open["p"]:
            self.close("p")
        while self._top.tag in _IMPLIED_END_TAGS.get(tag, ()):
            self.close(self._top.tag)
        if attributes.endswith(('"/', "'/", " /")) or attributes == "/":
            return
        parent = self._top
        block_ancestor = None if tag in _BLOCK_TAGS else parent.box or parent
        element = Element(tag, parent, parent.depth + 1, box=block_ancestor)
        element.hidden, element.in_link = (
            parent.hidden or tag in _IGNORED_TAGS,
            parent.in_link,
        )
        for name, value in _ATTRIBUTE.findall(attributes) if attributes else ():
            name = name.lower()
            if name in _NAME_ATTRIBUTES:
                element.names |= set(
                    map(str.lower, _NAME_WORD.findall(_QUALIFIER.sub("", value)))
                )
            elif name == "href":
                element.in_link = True
            elif name == "hidden" or (name == "style" and _HIDDEN_STYLE.search(value)):
                element.hidden = True
        self._top = element
        self._open[tag] += 1
        self.elements.append(element)

    def close(self, tag: str) -> None:
        """Close the innermost matching element and its descendants; ignore unmatched end tags."""
        closed_tag = None
        while closed_tag != tag and self._open[tag]:
            closed_tag, self._top = self._top.tag, self._top.parent
            self._open[closed_tag] -= 1
        self._shallowest = min(self._shallowest, self._top.depth)

    def read(self, text: str) -> None:
        if self._top.hidden or (not self._texts and text.isspace()):
            return
        if "&" in text:
            text = html.unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", text))
        # The holder is the outermost element that directly contains some of the block's text.
        if not self._texts or (
            self._top.depth < self._holder.depth and not text.isspace()
        ):
            self._holder = self._top
        self._texts.append(text)
        if self._top.in_link:
            self._link_chars += len(text.strip())

    def end_block(self) -> None:
        if not self._texts:
            return
        if text := " ".join("".join(self._texts).split()):
            element = self._holder.box or self._holder
            depth = element.depth
            distance = self._last_depth + depth - 2 * min(self._shallowest, depth)
            link_density = min(1.0, self._link_chars / len(text))
            self.blocks.append(
                Block(text, element, self._holder, link_density, distance)
            )
            self._last_depth = self._shallowest = depth
        self._texts, self._link_chars = [], 0
