"""Layout-aware extraction of all visible text from a web page.

Blocks start new lines and paragraphs are separated by blank lines. List items get markers and hanging indents, and
table cells are padded into columns. There is no boilerplate removal: menus and footers are visible, so they are kept.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Collection, Iterable, Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from reelmart.llm.documents import map_texts
from reelmart.llm.html_lists import BULLET, ListMarkers
from reelmart.llm.html_style import Selector, Styles
from reelmart.llm.html_tree import CELLS, HEADINGS, LISTS, ROW_GROUPS, Element, parse

COLUMN_GAP = 2
# Columns are aligned up to this many characters from the left; beyond that, padding would only bloat the text.
MAX_ALIGNED_WIDTH = 200

_PARAGRAPHS = (
    HEADINGS | LISTS | {"p", "blockquote", "pre", "table", "dl", "figure", "hr"}
)
_INDENTED = {"blockquote": "  ", "dd": "  "}
_VISIBILITY = {"visible": True, "hidden": False, "collapse": False}
_SPACES = re.compile(r"[ \t\n\f]{2,}|[\t\n\f]")


class _RenderContext(NamedTuple):
    """Rendering state that an element inherits from its parent."""

    visible: bool = True
    white_space: str = "normal"
    # Markers of the innermost enclosing list; None outside of lists.
    markers: ListMarkers | None = None
    begun: Collection[Selector] = ()


class _LineBuffer:
    """Accumulates output lines. Line breaks are deferred until more text is written, so adjacent ones collapse."""

    def __init__(self) -> None:
        self._lines: list[list[str]] = []
        self._breaks, self._space = 1, False

    def separate(self, min_breaks: int) -> None:
        self._breaks = max(self._breaks, min_breaks)

    def line_break(self) -> None:
        self._breaks += 1

    def write(self, text: str) -> None:
        if not text:
            return
        if self._breaks:
            self._lines += [[] for _ in range(self._breaks if self._lines else 1)]
        elif self._space:
            self._lines[-1].append(" ")
        self._lines[-1].append(text)
        self._breaks, self._space = 0, False

    def text(self, text: str, white_space: str) -> None:
        preserve_spaces = white_space in ("pre", "pre-wrap", "break-spaces")
        for i, line in enumerate(
            text.split("\n") if preserve_spaces or white_space == "pre-line" else [text]
        ):
            self._breaks += i > 0
            if preserve_spaces:
                self.write(line)
            else:
                line = _SPACES.sub(" ", line)
                self._space |= line.startswith(" ")
                self.write(line.strip(" "))
                self._space |= line.endswith(" ")

    def block(self, lines: Iterable[str]) -> None:
        self.separate(1)
        for line in lines:
            self.write(line)
            self.line_break()

    def lines(self) -> list[str]:
        return [
            "".join(parts).replace("\xa0", " ").replace("\xad", "").rstrip(" ")
            for parts in self._lines
        ]


class _Cell(NamedTuple):
    column: int
    span: int
    lines: list[str]


def _display_width(line: str) -> int:
    """Return the width of a line in monospace columns."""
    if line.isascii():
        return len(line)
    return sum(
        1 + (unicodedata.east_asian_width(c) in "WF")
        for c in line
        if not unicodedata.combining(c)
    )


def _align_columns(rows: list[list[_Cell]]) -> Iterator[str]:
    """Yield padded table lines, placing each column at the smallest offset that clears the cells ending before it."""
    cells_by_end: dict[int, list[_Cell]] = {}
    for cell in (cell for row in rows for cell in row):
        cells_by_end.setdefault(cell.column, [])
        cells_by_end.setdefault(cell.column + cell.span, []).append(cell)
    offsets, offset = {}, 0
    for column, cells in sorted(cells_by_end.items()):
        min_offsets = (
            offsets[cell.column] + max(map(_display_width, cell.lines)) + COLUMN_GAP
            for cell in cells
        )
        offsets[column] = offset = max([offset, *min_offsets])
    for row in rows:
        height = max((len(cell.lines) for cell in row), default=0)
        lines = [[] for _ in range(height)]
        line_widths = [0] * height
        for cell in row:
            start = (
                offsets[cell.column] if offsets[cell.column] <= MAX_ALIGNED_WIDTH else 0
            )
            for i, text in enumerate(cell.lines):
                padding = max(
                    start - line_widths[i], COLUMN_GAP if line_widths[i] else 0
                )
                lines[i].append(" " * padding + text)
                line_widths[i] += padding + _display_width(text)
        yield from map("".join, lines)


class _Renderer:
    def __init__(self, styles: Styles):
        self._styles = styles

    def _shown(
        self, parent: Element, context: _RenderContext
    ) -> Iterator[tuple[Element | str, str, _RenderContext]]:
        """Yield ``(child, display, context)`` for each child that participates in layout."""
        children = parent.children
        if parent.tag == "details" and "open" not in parent.attributes:
            children = [
                child
                for child in children
                if isinstance(child, Element) and child.tag == "summary"
            ][:1]
        for child in children:
            if isinstance(child, str):
                yield child, "inline", context
                continue
            style, partial_matches = self._styles.of(child, context.begun)
            if style["display"] != "none":
                visible = _VISIBILITY.get(style.get("visibility"), context.visible)
                white_space = style.get("white-space", context.white_space)
                yield child, style["display"], _RenderContext(
                    visible, white_space, context.markers, partial_matches
                )

    def lines(self, element: Element, context: _RenderContext) -> list[str]:
        buffer = _LineBuffer()
        for child in self._shown(element, context):
            self._place(buffer, *child)
        return buffer.lines()

    def _place(
        self,
        buffer: _LineBuffer,
        node: Element | str,
        display: str,
        context: _RenderContext,
    ) -> None:
        if isinstance(node, str):
            buffer.text(
                *((node, context.white_space) if context.visible else (" ", "normal"))
            )
            return
        is_sublist = node.tag in LISTS and context.markers is not None
        is_inline = display.startswith("inline") or display == "contents"
        margin = (
            0 if is_inline else 2 if node.tag in _PARAGRAPHS and not is_sublist else 1
        )
        if node.tag in LISTS:
            context = context._replace(
                markers=ListMarkers(
                    node, (child for child, _, _ in self._shown(node, context))
                )
            )
        buffer.separate(margin)
        if node.tag == "br":
            buffer.line_break()
        elif node.tag == "table":
            self._table(buffer, node, context)
        elif margin and (node.tag == "li" or node.tag in _INDENTED):
            marker = _INDENTED.get(node.tag) or (
                context.markers.take(node) if context.markers else BULLET
            )
            lines = self.lines(node, context)
            buffer.block(
                (" " * len(marker) if i else marker) + line
                for i, line in enumerate(lines)
            )
        else:
            for child in self._shown(node, context):
                self._place(buffer, *child)
        buffer.separate(margin)

    def _parts(
        self,
        buffer: _LineBuffer,
        parent: Element,
        context: _RenderContext,
        tags: Iterable[str],
    ) -> list[tuple[Element, _RenderContext]]:
        """Return the children matching ``tags``. Captions and misplaced content are rendered before the table."""
        parts = []
        for child, display, child_context in self._shown(parent, context):
            if isinstance(child, Element) and child.tag in tags:
                parts.append((child, child_context))
            else:
                self._place(buffer, child, display, child_context)
        return parts

    def _table(
        self, buffer: _LineBuffer, table: Element, context: _RenderContext
    ) -> None:
        rows: list[list[_Cell]] = []
        groups = self._parts(buffer, table, context, ROW_GROUPS)
        for group in sorted(
            groups, key=lambda part: {"thead": -1, "tfoot": 1}.get(part[0].tag, 0)
        ):
            # Maps each cell's start column to its (exclusive end row, colspan).
            occupied: dict[int, tuple[int, int]] = {}
            for row_idx, row in enumerate(self._parts(buffer, *group, {"tr"})):
                cells, column = [], 0
                for cell, cell_context in self._parts(buffer, *row, CELLS):
                    while column in occupied and occupied[column][0] > row_idx:
                        column += occupied[column][1]
                    colspan = max(cell.integer("colspan", 1), 1)
                    occupied[column] = row_idx + cell.integer("rowspan", 1), colspan
                    if lines := self.lines(cell, cell_context):
                        cells.append(_Cell(column, colspan, lines))
                    column += colspan
                rows.append(cells)
        # Multi-paragraph cells indicate a layout table rather than data. Stack them so their text does not interleave.
        is_layout = any("" in cell.lines for row in rows for cell in row)
        buffer.block(
            (line for row in rows for cell in row for line in cell.lines)
            if is_layout
            else _align_columns(rows)
        )


def render(markup: str) -> str:
    """Return the visible text of an HTML page."""
    body, sheets = parse(markup)
    styles = Styles(sheets)
    return "\n".join(
        _Renderer(styles).lines(body, _RenderContext(begun=styles.begun_by(body)))
    ).strip("\n")


def extract_text(
    pages: DataFrame, *, html_column: str = "html", into: str = "text"
) -> DataFrame:
    """Add a column with each page's visible text: null for null HTML, and empty if nothing is visible.

    Malformed markup is repaired as a browser would. Pages are rendered independently without a shuffle, so ids and
    duplicate rows do not matter. Scripts are not executed and external stylesheets are not fetched.
    """
    return pages.withColumn(
        into,
        when(col(html_column).isNotNull(), map_texts(render, html_column, "string")),
    )
