"""Convert HTML pages to plain text with a browser-like layout.

All visible text is kept, including navigation and footers. Block elements start new lines, paragraphs are
separated by blank lines, list items are indented and bulleted or numbered, and table cells are aligned in columns.
Visibility follows the default styles of elements, the ``hidden`` attribute, inline styles and simple rules
in embedded style sheets. External style sheets and scripts aren't evaluated.
"""

import re
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame

from labtally.llm.html_styles import StyleIndex
from labtally.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    ROW_GROUP_TAGS,
    Element,
    parse,
)
from labtally.llm.texts import select_id_and_text, map_texts

# Default rendering of elements in the HTML standard.
_HIDDEN_TAGS = frozenset(
    "audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style template title "
    "video".split()
)
_LIST_TAGS = frozenset(["dir", "menu", "ol", "ul"])
_PREFORMATTED_TAGS = frozenset(["listing", "pre", "textarea", "xmp"])
_PARAGRAPH_BREAK_TAGS = (
    HEADING_TAGS
    | _LIST_TAGS
    | {"blockquote", "dl", "figure", "hr", "listing", "p", "pre", "table", "xmp"}
)
_LINE_BREAK_TAGS = BLOCK_TAGS | {"caption", "optgroup", "option"}

_LINE, _PARAGRAPH = 1, 2
# These limits apply only to padding and keep output size linear in input size. Text is never truncated.
_WIDEST_INDENT = 40
_WIDEST_COLUMN = 40
_WIDEST_GAP = 200
_WIDEST_SPAN = 100
_DEEPEST_TABLE = 8
_COLUMN_GAP = 2
_WHITESPACE_PATTERN = re.compile(r"[\t-\r][ \t-\r]*| [ \t-\r]+")
_INTEGER_PATTERN = re.compile(r"\s*+(-?[0-9]{1,9})")


def extract_text(
    pages: DataFrame,
    *,
    id_column: str = "page_id",
    html_column: str = "html",
    carried: Sequence[Column] = (),
) -> DataFrame:
    """Return each page's id, the ``carried`` passthrough columns and its full ``text``, without a shuffle.

    Null HTML yields null text, and a page without visible text yields an empty string. Malformed, truncated
    and deeply nested markup are all supported. Null and duplicate ids pass through, empty input yields no
    rows, and other columns are ignored.
    """

    def render_batch(html_batch: pa.Array) -> list[pa.Array]:
        raw_pages = html_batch.cast(pa.large_binary()).to_pylist()
        rendered = [
            None if page is None else render(page.decode(errors="replace"))
            for page in raw_pages
        ]
        return [pa.array(rendered, pa.string())]

    texts = map_texts(
        select_id_and_text(pages, id_column, html_column, *carried),
        render_batch,
        "text string",
    )
    return texts.withColumnRenamed("id", id_column)


def render(html: str) -> str:
    """Return the visible text of an HTML page."""
    page, buffer = parse(html), _TextBuffer()
    stack = [
        _layout_element(page.body, _LayoutContext(buffer, StyleIndex(page.sheets)))
    ]
    while stack:
        if child_args := next(stack[-1], None):
            stack.append(_layout_element(*child_args))
        else:
            stack.pop()
    return "\n".join(buffer.lines())


@dataclass
class _TextBuffer:
    """Buffer of output lines. Line breaks and list markers are deferred until the next text is written."""

    rows: list[list[str]] = field(default_factory=list)
    breaks: int = _LINE
    indent: int = 0
    marker: str = ""

    def separate(self, breaks: int) -> None:
        self.breaks = max(self.breaks, breaks)

    def write_collapsed(self, text: str) -> None:
        text = _WHITESPACE_PATTERN.sub(" ", text)
        self.write(
            text.lstrip(" ") if self.breaks or self.rows[-1][-1].endswith(" ") else text
        )

    def write(self, text: str) -> None:
        for index, line in enumerate(text.split("\n")):
            self.breaks += index > 0
            if line and self.breaks:
                self.rows += [[""]] * (self.breaks - 1 if self.rows else 0)
                self.rows.append(
                    [self.marker.rjust(min(self.indent, _WIDEST_INDENT)), line]
                )
                self.breaks, self.marker = 0, ""
            elif line:
                self.rows[-1].append(line)

    def lines(self) -> list[str]:
        text = "\n".join(
            "".join(row).replace("\N{NO-BREAK SPACE}", " ").rstrip(" \t")
            for row in self.rows
        ).strip("\n")
        return text.split("\n") if text else []


@dataclass
class _ListState:
    """Counter for a list's next item. ``number`` is None for unordered lists."""

    number: int | None
    step: int = 1

    def marker(self, item: Element) -> str:
        if self.number is None:
            return "* "
        number = _parse_int_attribute(item, "value", self.number)
        self.number = number + self.step
        return f"{number}. "


class _LayoutContext(NamedTuple):
    """The output buffer and the layout state inherited from ancestor elements."""

    flow: _TextBuffer
    styles: StyleIndex
    visible: bool = True
    preformatted: bool = False
    in_list: _ListState | None = None
    in_table: "_Table | None" = None
    table_depth: int = 0


class _Table:
    """Table cells grouped by row, each with its start column and column span."""

    def __init__(self) -> None:
        self.rows: list[list[tuple[int, int, _TextBuffer]]] = []
        self._taken_until: dict[int, int] = {}

    def add_cell(self, cell: Element) -> _TextBuffer:
        row = self.rows[-1]
        column = sum(row[-1][:2]) if row else 0
        while self._taken_until.get(column, 0) > len(self.rows):
            column += 1
        span = max(
            min(_parse_int_attribute(cell, "colspan", 1), _WIDEST_SPAN - column), 1
        )
        end_row = len(self.rows) + _parse_int_attribute(cell, "rowspan", 1)
        self._taken_until |= dict.fromkeys(
            range(column, min(column + span, _WIDEST_SPAN)), end_row
        )
        row.append((column, span, _TextBuffer()))
        return row[-1][2]

    def lines(self) -> Iterator[str]:
        rows = [
            [(column, span, buffer.lines()) for column, span, buffer in row]
            for row in self.rows
        ]
        cells = sorted((cell for row in rows for cell in row), key=lambda cell: cell[1])
        widths = [0] * max((column + span for column, span, _ in cells), default=0)
        for column, span, lines in cells:
            required_width = (
                min(max(map(_display_width, lines)), _WIDEST_COLUMN) + _COLUMN_GAP
                if lines
                else 0
            )
            widths[column + span - 1] += max(
                required_width - sum(widths[column : column + span]), 0
            )
        starts = [0, *accumulate(widths)]
        for row in rows:
            height = max((len(lines) for _, _, lines in row), default=0)
            parts = [[] for _ in range(height)]
            line_widths = [0] * height
            for column, _, lines in row:
                for index, line in enumerate(lines):
                    gap = max(
                        min(starts[column] - line_widths[index], _WIDEST_GAP),
                        _COLUMN_GAP if line_widths[index] else 0,
                    )
                    parts[index] += " " * gap, line
                    line_widths[index] += gap + _display_width(line)
            yield from map("".join, parts)


def _layout_element(
    element: Element, context: _LayoutContext
) -> Iterator[tuple[Element, _LayoutContext]]:
    """Lay out one element, yielding its child elements to the caller to avoid recursion on deeply nested markup."""
    tag = element.tag
    attributes = element.attributes
    buffer = context.flow
    style = context.styles.of(element)
    closed = tag in ("details", "dialog") and "open" not in attributes
    if (
        tag in _HIDDEN_TAGS
        or "hidden" in attributes
        or style.get("display") == "none"
        or closed
        and tag == "dialog"
    ):
        return
    breaks = _count_line_breaks(tag, style.get("display", ""), context)
    child_context = _build_child_context(element, style, context)
    marker = (
        (context.in_list or _ListState(None)).marker(element)
        if tag == "li"
        else "  " * (tag in ("blockquote", "dd"))
    )
    pending_marker = buffer.marker

    buffer.separate(breaks)
    buffer.breaks += tag == "br"
    buffer.indent, buffer.marker = (
        buffer.indent + len(marker),
        (pending_marker + marker)[-_WIDEST_INDENT:],
    )
    for index, child in enumerate(element.children):
        if isinstance(child, Element):
            if not closed or child.tag == "summary":
                yield child, child_context
        elif child_context.visible and not closed and child_context.preformatted:
            child_context.flow.write(
                child.removeprefix("\n")
                if index == 0 and tag in _PREFORMATTED_TAGS
                else child
            )
        elif child_context.visible and not closed:
            child_context.flow.write_collapsed(child)
    if tag == "table" and child_context.in_table:
        buffer.separate(_LINE)
        buffer.write("\n".join(child_context.in_table.lines()))
    buffer.indent, buffer.marker = (
        buffer.indent - len(marker),
        buffer.marker and pending_marker,
    )
    buffer.separate(breaks)


def _count_line_breaks(tag: str, display: str, context: _LayoutContext) -> int:
    if tag in CELL_TAGS or tag in ROW_GROUP_TAGS or tag == "tr":
        return 0 if context.in_table else _LINE
    if display.startswith("inline") and tag != "table":
        return 0
    if tag in _PARAGRAPH_BREAK_TAGS:
        return _LINE if tag in _LIST_TAGS and context.in_list else _PARAGRAPH
    return (
        _LINE
        if tag in _LINE_BREAK_TAGS
        or display in ("block", "flex", "grid", "list-item", "table")
        else 0
    )


def _build_child_context(
    element: Element, style: dict[str, str], context: _LayoutContext
) -> _LayoutContext:
    tag, table = element.tag, context.in_table
    if style.get("visibility") in ("collapse", "hidden", "visible"):
        context = context._replace(visible=style["visibility"] == "visible")
    if tag in _PREFORMATTED_TAGS or "white-space" in style:
        context = context._replace(
            preformatted=style.get("white-space", "pre").startswith(("break", "pre"))
        )
    if tag == "ol" and "reversed" in element.attributes:
        item_count = sum(
            isinstance(child, Element) and child.tag == "li"
            for child in element.children
        )
        return context._replace(
            in_list=_ListState(_parse_int_attribute(element, "start", item_count), -1)
        )
    if tag in _LIST_TAGS:
        return context._replace(
            in_list=_ListState(
                _parse_int_attribute(element, "start", 1) if tag == "ol" else None
            )
        )
    if tag == "table":
        depth = context.table_depth + 1
        return context._replace(
            in_table=_Table() if depth <= _DEEPEST_TABLE else None, table_depth=depth
        )
    if table and tag == "tr":
        table.rows.append([])
    return (
        context._replace(flow=table.add_cell(element), in_list=None)
        if table and tag in CELL_TAGS
        else context
    )


def _parse_int_attribute(element: Element, name: str, default: int) -> int:
    match = _INTEGER_PATTERN.match(element.attributes.get(name, ""))
    return int(match[1]) if match else default


def _display_width(line: str) -> int:
    """Return the width in monospace columns, counting wide characters as two and combining characters as zero."""
    if line.isascii():
        return len(line)
    return sum(
        (
            0
            if unicodedata.combining(char)
            else 1 + (unicodedata.east_asian_width(char) in "WF")
        )
        for char in line
    )
