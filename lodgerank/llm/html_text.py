"""Convert HTML pages to plain text, preserving their layout. Requires no shuffle."""

from __future__ import annotations

import re
import unicodedata
from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import DataFrame

from lodgerank.llm.columns import add_text_fields
from lodgerank.llm.html_tree import (
    BLOCKS,
    CELLS,
    LISTS,
    PARAGRAPHS,
    PREFORMATTED,
    ROW_GROUPS,
    Element,
    parse,
)

_SPACE = re.compile(r"[ \t\n\f\r](?:[ \t\n\f\r]+|(?<! ))")
_GUTTER = "  "

# Cap padding so that a single outlier cell cannot inflate a page's output size. Text is never truncated.
_MAX_COLUMN_WIDTH = 60
_MAX_SPAN = 50
_MAX_PADDING = 500


def extract_text(pages: DataFrame) -> DataFrame:
    """Add the ``title`` and all visible ``text`` extracted from each page's full ``html``.

    Paragraphs, headings, lists and tables are separated by a blank line, and other blocks start a new line.
    List items get a dash or their number and are indented by depth, table cells are padded into columns, and
    preformatted text keeps its whitespace. Scripts, styles, comments, closed dialogs and details are omitted, as
    is anything unconditionally hidden by the ``hidden`` attribute, an inline style or the page's style elements.
    External stylesheets are not fetched.

    Malformed markup is parsed on a best-effort basis. A null or empty page yields empty text, and a missing
    title is null. Rows are neither dropped nor merged.
    """
    return add_text_fields(pages, "text string, title string", render, "html")


def render(html: str) -> tuple[str, str | None]:
    """Return the plain text and title of a single page."""
    body, title = parse(
        html.removeprefix("\N{BYTE ORDER MARK}").replace("\r\n", "\n").replace("\0", "")
    )
    return "\n".join(_render_lines(body, False, False)), title


class _LineBuilder:
    """Accumulates output lines. Inline text extends the current line; blocks add a line break or a blank line."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self._pieces: list[str] = []
        self._wants_blank = False

    def write(self, text: str, preformatted: bool) -> None:
        if preformatted:
            *complete_lines, text = text.split("\n")
            for line in complete_lines:
                self._pieces.append(line)
                self.end_line()
        else:
            text = _SPACE.sub(" ", text)
            if not self._pieces or self._pieces[-1].endswith(" "):
                text = text.lstrip(" ")
        if text:
            self._pieces.append(text)

    def end_line(self) -> None:
        line, self._pieces = "".join(self._pieces).replace("\xa0", " ").rstrip(), []
        if line or (self.lines and not self._wants_blank):
            self.add([line])

    def end_block(self, blank_line: bool = False) -> None:
        if self._pieces:
            self.end_line()
        self._wants_blank |= blank_line

    def add(self, lines: list[str]) -> None:
        if lines:
            if self._wants_blank and self.lines and self.lines[-1]:
                self.lines.append("")
            self.lines += lines
            self._wants_blank = False


def _render_lines(parent: Element, preformatted: bool, in_list: bool) -> list[str]:
    builder = _LineBuilder()
    _render_children(parent, builder, preformatted, in_list)
    builder.end_block()
    while builder.lines and not builder.lines[-1]:
        builder.lines.pop()
    return builder.lines


def _render_children(
    parent: Element, builder: _LineBuilder, preformatted: bool, in_list: bool
) -> None:
    preformatted = (
        preformatted
        or parent.tag in PREFORMATTED
        or parent.style.get("white-space") in ("pre", "pre-wrap")
    )
    item_number = _get_int_attribute(parent, "start", 1)
    for node in parent.children:
        if isinstance(node, str):
            builder.write(node, preformatted)
        elif node.tag == "br":
            builder.end_line()
        elif not _is_block(node):
            _render_children(node, builder, preformatted, in_list)
        else:
            needs_blank_line = node.tag in PARAGRAPHS and not (
                in_list and node.tag in LISTS
            )
            builder.end_block(needs_blank_line)
            if node.tag == "table":
                builder.add(_render_table(node, preformatted))
            elif node.tag == "li":
                item_number = _get_int_attribute(node, "value", item_number)
                builder.add(
                    _indent_lines(
                        _render_lines(node, preformatted, True),
                        f"{item_number}. " if parent.tag == "ol" else "- ",
                    )
                )
                item_number += 1
            elif node.tag in ("blockquote", "dd") or (
                node.tag in LISTS and parent.tag in LISTS
            ):
                builder.add(
                    _indent_lines(_render_lines(node, preformatted, in_list), "  ")
                )
            else:
                _render_children(
                    node, builder, preformatted, in_list or node.tag in LISTS
                )
            builder.end_block(needs_blank_line)


def _is_block(node: Element) -> bool:
    display = node.style.get("display")
    if display in (None, "revert") or node.tag == "table":
        return node.tag in BLOCKS
    return not display.startswith(("inline", "contents"))


def _get_int_attribute(node: Element, attribute: str, default: int) -> int:
    value = node.attributes.get(attribute)
    return int(value) if value and re.fullmatch(r"-?[0-9]{1,9}", value) else default


def _indent_lines(lines: list[str], marker: str) -> list[str]:
    return [
        line and (" " * len(marker) if index else marker) + line
        for index, line in enumerate(lines)
    ]


@dataclass(frozen=True)
class _Cell:
    column: int
    span: int
    lines: list[str]


def _render_table(table: Element, preformatted: bool) -> list[str]:
    """Render a table, moving the caption and any content outside the cells above the rows, as browsers do."""
    non_cell_content = Element("div")

    def extract_children(
        parent: Element, tags: frozenset[str] | set[str]
    ) -> list[Element]:
        non_cell_content.children += [
            node
            for node in parent.children
            if isinstance(node, str) or node.tag not in tags
        ]
        return [
            node
            for node in parent.children
            if not isinstance(node, str) and node.tag in tags
        ]

    rows: list[list[_Cell]] = []
    for group in extract_children(table, ROW_GROUPS):
        next_free_row: dict[int, int] = {}
        for row in extract_children(group, {"tr"}):
            cells, column = [], 0
            for cell in extract_children(row, CELLS):
                while column < _MAX_PADDING and next_free_row.get(column, 0) > len(
                    rows
                ):
                    column += 1
                span = min(max(_get_int_attribute(cell, "colspan", 1), 1), _MAX_SPAN)
                next_free_row |= dict.fromkeys(
                    range(column, column + span),
                    len(rows) + _get_int_attribute(cell, "rowspan", 1),
                )
                if lines := _render_lines(cell, preformatted, False):
                    cells.append(_Cell(column, span, lines))
                column += span
            rows.append(cells)
    starts = _column_starts([cell for cells in rows for cell in cells])
    return _render_lines(non_cell_content, preformatted, False) + [
        line for cells in rows for line in _render_row(cells, starts)
    ]


def _column_starts(cells: list[_Cell]) -> list[int]:
    """Return each column's start offset, placed after the widest cell that ends before it."""
    cells_by_end = defaultdict(list)
    for cell in cells:
        cells_by_end[cell.column + cell.span].append(cell)
    starts = [0]
    for column in range(1, max(cells_by_end, default=0)):
        ends = (
            starts[cell.column]
            + min(max(map(_display_width, cell.lines)), _MAX_COLUMN_WIDTH)
            for cell in cells_by_end[column]
        )
        starts.append(max(starts[-1], max(ends, default=-len(_GUTTER)) + len(_GUTTER)))
    return starts


def _render_row(cells: list[_Cell], starts: list[int]) -> list[str]:
    height = max((len(cell.lines) for cell in cells), default=0)
    fragments = [[] for _ in range(height)]
    widths = [0] * height
    for cell in cells:
        for index, line in enumerate(cell.lines):
            if line:
                padding = min(
                    max(
                        starts[cell.column] - widths[index],
                        len(_GUTTER) if widths[index] else 0,
                    ),
                    _MAX_PADDING,
                )
                fragments[index] += (" " * padding, line)
                widths[index] += padding + _display_width(line)
    return ["".join(line) for line in fragments]


def _display_width(line: str) -> int:
    """Return the width in terminal columns, counting wide characters as two and combining characters as zero."""
    if line.isascii():
        return len(line)
    return sum(
        1 + (unicodedata.east_asian_width(char) in "WF")
        for char in line
        if not unicodedata.combining(char)
    )
