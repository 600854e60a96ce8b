"""Render a parsed HTML tree as plain text."""

from __future__ import annotations

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

from rackrank.llm.html.tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    ROW_GROUP_TAGS,
    TABLE_PART_TAGS,
    Element,
)

PREFORMATTED_TAGS = frozenset(("pre", "listing", "xmp", "textarea"))
INDENTED_TAGS = ("blockquote", "dd")
# Blocks with a blank line above and below, and elements that only force a line break before and after.
SPACED_TAGS = frozenset(
    (
        "p",
        "blockquote",
        "dl",
        "figure",
        "hr",
        "table",
        *HEADING_TAGS,
        *LIST_TAGS,
        *PREFORMATTED_TAGS,
    )
)
OWN_LINE_TAGS = BLOCK_TAGS | SPACED_TAGS | TABLE_PART_TAGS | {"option", "optgroup"}

INDENT = "  "
BULLET = "- "
COLUMN_GAP = 2
# Wider cells are not truncated, but the rest of their column is not padded to match them.
MAX_COLUMN_WIDTH = 60
MAX_COLUMN_SPAN = 100
REPEATED_SPACES = re.compile(r"  +")
INTEGER_PATTERN = re.compile(r"\s*+(-?[0-9]{1,9})")


class _Cell(NamedTuple):
    column: int
    span: int
    lines: list[str]


def render(body: Element) -> str:
    """Render a tree as text, without leading or trailing blank lines."""
    return "\n".join(_TextFlow.lines_of(body)).strip("\n")


class _TextFlow:
    """Accumulates the rendered lines of a page or a single table cell."""

    def __init__(self) -> None:
        self._lines: list[str] = []
        self._inline: list[str] = []
        self._wants_gap = False
        self._preformatted = 0
        self._indent = ""
        # Prefix for the next line when pending list markers replace part of the indent.
        self._markers = ""
        # The next item number of each open list, or None for unordered lists.
        self._numbers: list[int | None] = []

    @classmethod
    def lines_of(cls, element: Element) -> list[str]:
        flow = cls()
        flow._add_all(element.children)
        flow._end_line()
        return flow._lines

    def _add_all(self, nodes: list[Element | str]) -> None:
        for node in nodes:
            if isinstance(node, str):
                self._inline.append(node)
            elif node.tag in OWN_LINE_TAGS or node.styled_as_block:
                self._add_block(node)
            elif node.tag == "br" and self._preformatted:
                self._inline.append("\n")
            elif node.tag == "br":
                self._wants_gap = not self._end_line()
            else:
                self._add_all(node.children)

    def _add_block(self, block: Element) -> None:
        tag, outer_indent = block.tag, self._indent
        has_margin = tag in SPACED_TAGS and not (tag in LIST_TAGS and self._numbers)
        self._end_line()
        self._wants_gap |= has_margin
        self._preformatted += tag in PREFORMATTED_TAGS
        if tag in LIST_TAGS:
            self._numbers.append(
                _get_int_attribute(block, "start", 1) if tag == "ol" else None
            )
        elif tag == "li":
            self._start_item(block)
        elif tag in INDENTED_TAGS:
            self._indent += INDENT

        if tag == "table":
            self._add_table(block)
        else:
            self._add_all(block.children)

        self._end_line()
        self._wants_gap |= has_margin
        self._preformatted -= tag in PREFORMATTED_TAGS
        self._indent, self._markers = outer_indent, self._markers[: len(outer_indent)]
        if tag in LIST_TAGS:
            self._numbers.pop()

    def _start_item(self, item: Element) -> None:
        marker = BULLET
        if self._numbers and self._numbers[-1] is not None:
            number = _get_int_attribute(item, "value", self._numbers[-1])
            marker, self._numbers[-1] = f"{number}. ", number + 1
        self._markers = self._markers.ljust(len(self._indent)) + marker
        self._indent += " " * len(marker)

    def _add_table(self, table: Element) -> None:
        rows = list(self._table_rows(table))
        self._end_line()
        for line in _render_aligned_rows(_place_cells(rows)):
            self._write(line)

    def _table_rows(self, parent: Element) -> Iterator[list[Element]]:
        """Yield the cells of each row. Captions and other content outside cells are written above the table."""
        cells = []
        for node in sorted(parent.children, key=lambda node: _get_tag(node) == "tfoot"):
            if _get_tag(node) in CELL_TAGS:
                cells.append(node)
            elif _get_tag(node) in ("tr", *ROW_GROUP_TAGS):
                yield from self._table_rows(node)
            else:
                self._add_all([node])
        if cells or parent.tag == "tr":
            yield cells

    def _end_line(self) -> bool:
        """Flush the buffered inline text and return whether anything was written."""
        if not self._inline:
            return False
        text = "".join(self._inline).replace("\xad", "")
        self._inline.clear()
        if not text or text.isspace():
            return False
        if self._preformatted:
            lines = text.strip("\n").split("\n")
        else:
            lines = [
                REPEATED_SPACES.sub(
                    " ", text.replace("\n", " ").replace("\t", " ").replace("\f", " ")
                ).strip()
            ]
        for line in lines:
            self._write(line.replace("\xa0", " "))
        return True

    def _write(self, line: str) -> None:
        if self._wants_gap and self._lines:
            self._lines.append("")
        self._lines.append((self._markers.ljust(len(self._indent)) + line).rstrip())
        self._wants_gap, self._markers = False, ""


def _get_tag(node: Element | str) -> str:
    return "" if isinstance(node, str) else node.tag


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = INTEGER_PATTERN.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


def _display_width(text: str) -> int:
    """Return the number of columns `text` occupies in a monospace font."""
    if text.isascii():
        return len(text)
    return sum(
        1 + (unicodedata.east_asian_width(char) in "WF")
        for char in text
        if not unicodedata.combining(char)
    )


def _place_cells(rows: list[list[Element]]) -> list[list[_Cell]]:
    """Assign each cell to the first column not covered by an earlier cell's colspan or rowspan."""
    next_free_row: dict[int, int] = {}
    placed_rows = []
    for row_idx, cells in enumerate(rows):
        column, row = 0, []
        for cell in cells:
            while next_free_row.get(column, 0) > row_idx:
                column += 1
            colspan = min(
                max(_get_int_attribute(cell, "colspan", 1), 1), MAX_COLUMN_SPAN
            )
            rowspan = _get_int_attribute(cell, "rowspan", 1) or len(rows)
            next_free_row.update(
                dict.fromkeys(range(column, column + colspan), row_idx + rowspan)
            )
            row.append(_Cell(column, colspan, _TextFlow.lines_of(cell)))
            column += colspan
        placed_rows.append([cell for cell in row if cell.lines])
    return placed_rows


def _compute_column_offsets(rows: list[list[_Cell]]) -> list[int]:
    """Return each column's smallest start offset that leaves room for the cells ending before it."""
    cells_by_end_column = defaultdict(list)
    for cell in (cell for row in rows for cell in row):
        width = min(max(map(_display_width, cell.lines)), MAX_COLUMN_WIDTH)
        cells_by_end_column[cell.column + cell.span].append(
            (cell.column, width + COLUMN_GAP)
        )
    offsets = [0]
    for column in range(1, max(cells_by_end_column, default=0)):
        offsets.append(
            max(
                [
                    offsets[-1],
                    *(
                        offsets[start] + width
                        for start, width in cells_by_end_column.get(column, ())
                    ),
                ]
            )
        )
    return offsets


def _render_aligned_rows(rows: list[list[_Cell]]) -> Iterator[str]:
    offsets = _compute_column_offsets(rows)
    for row in rows:
        height = max((len(cell.lines) for cell in row), default=0)
        parts = [[] for _ in range(height)]
        line_widths = [0] * height
        for cell in row:
            for line_idx, text in enumerate(cell.lines):
                padding = max(
                    offsets[cell.column] - line_widths[line_idx],
                    COLUMN_GAP if line_widths[line_idx] else 0,
                )
                parts[line_idx].append(" " * padding + text)
                line_widths[line_idx] += padding + _display_width(text)
        yield from map("".join, parts)
