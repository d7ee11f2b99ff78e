"""Parse real-world HTML into an element tree, inferring omitted start and end tags.

Implements the subset of the HTML standard's tree construction rules that determines what is rendered and in
which block. Parsing accepts any input, runs in linear time and does not use recursion.
"""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

# Element categories of the HTML standard.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "header hgroup hr legend li listing main menu nav ol p pre search section summary table ul xmp".split()
)
ROW_GROUP_TAGS = frozenset(["tbody", "tfoot", "thead"])
CELL_TAGS = frozenset(["td", "th"])
_VOID_TAGS = frozenset(
    "area base br col embed frame hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = (
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
_FOREIGN_TAGS = ("math", "svg")
_SCOPE_TAGS = CELL_TAGS | {
    "applet",
    "button",
    "caption",
    "marquee",
    "object",
    "table",
    "template",
}
_TABLE_STRUCTURE_TAGS = ROW_GROUP_TAGS | {"table", "tr"}
_TABLE_TAGS = _TABLE_STRUCTURE_TAGS | CELL_TAGS | {"caption"}

# An end tag, implied or explicit, cannot close elements beyond the nearest open boundary element of its scope.
_SCOPE_BOUNDARIES = {
    "#table": {"table", "template"},
    "#scope": _SCOPE_TAGS,
    "#list": _SCOPE_TAGS | {"dl", "menu", "ol", "ul"},
    "#block": _SCOPE_TAGS | _TABLE_TAGS | BLOCK_TAGS,
}
_SCOPES_BY_BOUNDARY_TAG = {
    tag: [scope for scope, tags in _SCOPE_BOUNDARIES.items() if tag in tags]
    for tag in _SCOPE_BOUNDARIES["#block"]
}
# Maps a start tag to the open elements it implicitly closes and the scope in which it closes them.
_IMPLIED_END_TAGS = {
    "a": (["a"], "#block"),
    "li": (["li"], "#list"),
    "option": (["option"], "#block"),
    "optgroup": (["option", "optgroup"], "#block"),
    **dict.fromkeys(["dd", "dt"], (["dd", "dt"], "#list")),
    **dict.fromkeys(["rp", "rt"], (["rp", "rt"], "#block")),
    **dict.fromkeys(HEADING_TAGS, (HEADING_TAGS, "#block")),
}

_MARKUP_PATTERN = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))"""
    r"""|(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:=\s*+(?:"[^"]*+"?|'[^']*+'?)|[^>])*+)>?"""
    r"""|[!?/][^>]*+>?)""",
    re.DOTALL | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)|'([^']*+)|(\S*+)))?""", re.ASCII
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE | re.ASCII)
    for tag in _RAW_TEXT_TAGS
}
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False)
class Element:
    """A tree node whose children are elements or text strings."""

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list = field(default_factory=list)


class Page(NamedTuple):
    """A parsed page: its element tree and its active ``style`` elements."""

    body: Element
    sheets: list[Element]


def parse(html: str) -> Page:
    """Parse an HTML page. Head content is placed in the body as non-rendered elements."""
    builder, position = _TreeBuilder(), 0
    html = (
        html.removeprefix("\N{BYTE ORDER MARK}")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
    )
    while match := _MARKUP_PATTERN.search(html, position):
        builder.text(html[position : match.start()])
        position = match.end()
        tag = (match["tag"] or "").lower()
        if match["end"]:
            builder.end(tag)
        elif tag:
            builder.start(tag, match["attributes"])
            if tag in _RAW_TEXT_END_PATTERNS and not builder.in_foreign_content:
                position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
                builder.text(html[match.end() : position])
    builder.text(html[position:])
    return Page(builder.body, builder.sheets)


class _TreeBuilder:
    def __init__(self) -> None:
        self.body = Element("body")
        self.sheets: list[Element] = []
        self._open = [self.body]
        # Stack depths of the open elements, indexed by tag and by the scopes they bound.
        self._depths: dict[str, list[int]] = defaultdict(lambda: [0])

    @property
    def current(self) -> Element:
        return self._open[-1]

    @property
    def in_foreign_content(self) -> bool:
        return any(map(self._depth, _FOREIGN_TAGS))

    def text(self, content: str) -> None:
        if "&" in content and self.current.tag != "xmp":
            content = unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", content))
        if content:
            self.current.children.append(content)

    def start(self, tag: str, raw_attributes: str) -> None:
        attributes = {
            name.lower(): "".join(value)
            for name, *value in reversed(_ATTRIBUTE_PATTERN.findall(raw_attributes))
        }
        if tag in ("body", "html"):
            self.body.attributes = attributes | self.body.attributes
        elif tag not in ("colgroup", "head") and self._make_room(tag):
            self._push(Element(tag, attributes))
            if tag == "style" and not self._depth("template"):
                self.sheets.append(self.current)
            if tag in _VOID_TAGS or (
                raw_attributes.endswith("/") and self.in_foreign_content
            ):
                self._close(len(self._open) - 1)

    def end(self, tag: str) -> None:
        if tag in _TABLE_TAGS or tag == "template":
            self._end(tag, "template" if tag == "template" else "#table")
        elif tag in HEADING_TAGS:
            self._end(max(HEADING_TAGS, key=self._depth), "#scope")
        elif tag not in _SCOPES_BY_BOUNDARY_TAG and tag != "br":
            self._end(tag, "#block")
        elif not self._end(tag, "#list" if tag == "li" else "#scope") and tag in (
            "br",
            "p",
        ):
            self.current.children.append(Element(tag))

    def _make_room(self, tag: str) -> bool:
        """Close and open the elements implied by a start tag. Return False for table parts outside a table."""
        if tag in _TABLE_TAGS and tag != "table":
            table_depth = self._depth("#table")
            if self._open[table_depth].tag != "table":
                return False
            parent_tags = (
                _TABLE_STRUCTURE_TAGS
                if tag in CELL_TAGS
                else ROW_GROUP_TAGS if tag == "tr" else ()
            )
            self._close(max([table_depth, *map(self._depth, parent_tags)]) + 1)
            if parent_tags and self.current.tag == "table":
                self._push(Element("tbody"))
            if tag in CELL_TAGS and self.current.tag != "tr":
                self._push(Element("tr"))
            return True
        tags_to_close, scope = _IMPLIED_END_TAGS.get(tag, ((), ""))
        for tag_to_close in tags_to_close:
            self._end(tag_to_close, scope)
        if tag == "table":
            self._end("table", "#scope")
        if tag in BLOCK_TAGS:
            self._end("p", "#scope")
        return True

    def _depth(self, name: str) -> int:
        return self._depths[name][-1]

    def _end(self, tag: str, scope: str) -> bool:
        in_scope = self._depth(tag) >= max(self._depth(scope), 1)
        if in_scope:
            self._close(self._depth(tag))
        return in_scope

    def _push(self, element: Element) -> None:
        self.current.children.append(element)
        for name in (element.tag, *_SCOPES_BY_BOUNDARY_TAG.get(element.tag, ())):
            self._depths[name].append(len(self._open))
        self._open.append(element)

    def _close(self, depth: int) -> None:
        while len(self._open) > depth:
            tag = self._open.pop().tag
            for name in (tag, *_SCOPES_BY_BOUNDARY_TAG.get(tag, ())):
                self._depths[name].pop()
