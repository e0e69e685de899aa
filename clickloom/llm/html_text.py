"""Render HTML pages as plain text, preserving block spacing, list markers and table alignment."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from itertools import zip_longest
from typing import NamedTuple
from unicodedata import combining, east_asian_width

import pyarrow as pa
from pyspark.sql import DataFrame

from clickloom.llm.corpus import (
    PASSTHROUGH_COL,
    pack_passthrough,
    passthrough_schema,
    map_chunks,
    sanitize_text,
    unpack_passthrough,
)
from clickloom.llm.html_styles import StyleSheet
from clickloom.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    LIST_TAGS,
    RAW_TEXT_TAGS,
    SPACED_BLOCK_TAGS,
    Element,
    parse,
)

# Elements whose content browsers do not render.
NON_RENDERED_TAGS = (RAW_TEXT_TAGS - {"textarea"}) | frozenset(
    "audio canvas datalist defs desc metadata rp template video".split()
)

# Cap the padded cell width and the number of aligned columns so that padding cannot blow up the output size.
MAX_CELL_WIDTH, MAX_ALIGNED_COLUMNS = 60, 40

_COLLAPSIBLE_WHITESPACE = re.compile(r"[ \t\r\n\f]+")


def extract_text(pages_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Extract the ``title`` and all visible ``text`` from each page (``page_id``, ``html``) without a shuffle.

    Paragraphs and headings are separated by blank lines, list items are marked and indented, preformatted text keeps
    its whitespace and table cells are padded to the column width. Scripts, templates and closed dialogs are excluded,
    as is content hidden by the ``hidden`` attribute or by an inline or embedded ``display`` or ``visibility`` style.

    Returns one row per input row, including duplicates and rows with a null id. Empty input gives empty output.
    Malformed markup is repaired rather than rejected, long pages are not truncated, and null or empty HTML yields
    empty text. A missing title is null. Extra columns not listed in ``keep`` are ignored, regardless of their names.
    """
    input_df = pages_df.select(pack_passthrough(keep, "page_id"), sanitize_text("html"))
    return unpack_passthrough(
        map_chunks(
            input_df,
            _render_chunk,
            passthrough_schema(input_df, "title string, text string"),
        )
    )


def render(html: str) -> tuple[str | None, str]:
    """Return the title and visible text of one page."""
    root = parse(html)
    titles = (
        child
        for child in root.children
        if isinstance(child, Element) and child.tag == "title"
    )
    title = next(
        (" ".join("".join(element.children).split()) for element in titles), None
    )
    return title, "\n".join(_render_lines(root, _RenderContext(StyleSheet(root))))


def _render_chunk(chunk: pa.Table) -> list:
    titles, texts = zip(*map(render, chunk["text"].to_pylist()), strict=True)
    return [chunk[PASSTHROUGH_COL], titles, texts]


class _RenderContext(NamedTuple):
    """Rendering state inherited by an element's children."""

    sheet: StyleSheet
    visible: bool = True
    preformatted: bool = False
    markers: _ListMarkers | None = None


class _ListMarkers:
    """Generates the bullets or numbers for one list."""

    def __init__(self, element: Element):
        self._number = _number(element, "start", 1) if element.tag == "ol" else None

    def take(self, item: Element) -> str:
        if self._number is None:
            return "- "
        self._number = _number(item, "value", self._number) + 1
        return f"{self._number - 1}. "


class _TextFlow:
    """A buffer of output lines that collapses the margins of adjacent blocks into one blank line."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self._pieces: list[str] = []
        self._gap = False

    def write(self, text: str, preformatted: bool) -> None:
        if preformatted:
            *complete_lines, text = text.replace("\r\n", "\n").expandtabs().split("\n")
            for line in complete_lines:
                self._pieces.append(line)
                self.break_line()
        else:
            if "  " in text or not text.isprintable():
                text = _COLLAPSIBLE_WHITESPACE.sub(" ", text)
            if not self._pieces or self._pieces[-1].endswith(" "):
                text = text.lstrip(" ")
        if text:
            self._pieces.append(text)

    def break_line(self) -> None:
        self.add(["".join(self._pieces).replace("\xa0", " ").rstrip()])
        self._pieces = []

    def end_block(self, spaced: bool = False) -> None:
        if self._pieces:
            self.break_line()
        self._gap |= spaced

    def add(self, lines: Sequence[str]) -> None:
        if lines:
            if self._gap and self.lines and self.lines[-1] and lines[0]:
                self.lines.append("")
            self.lines.extend(lines)
            self._gap = False


def _render_lines(element: Element, context: _RenderContext) -> list[str]:
    """Render the element's content as a standalone block, without leading or trailing blank lines."""
    flow = _TextFlow()
    _lay_out(element.children, context, flow)
    flow.end_block()
    text = "\n".join(flow.lines).strip("\n")
    return text.split("\n") if text else []


def _lay_out(
    nodes: Sequence[Element | str], parent_context: _RenderContext, flow: _TextFlow
) -> None:
    for node in nodes:
        if isinstance(node, str):
            if parent_context.visible:
                flow.write(node, parent_context.preformatted)
        elif context := _resolve_context(node, parent_context):
            if node.tag == "br":
                flow.break_line()
            elif node.tag in BLOCK_TAGS or node.tag in CELL_TAGS:
                spaced = node.tag in SPACED_BLOCK_TAGS and not (
                    node.tag in LIST_TAGS and parent_context.markers
                )
                flow.end_block(spaced)
                _lay_out_block(node, context, flow)
                flow.end_block(spaced)
            else:
                _lay_out(node.children, context, flow)


def _lay_out_block(block: Element, context: _RenderContext, flow: _TextFlow) -> None:
    if block.tag == "table":
        rows = list(_iter_table_rows(block, context, flow))
        flow.end_block()
        flow.add(_align_columns(_build_grid(rows)))
    elif block.tag == "li":
        flow.add(
            _indent(
                _render_lines(block, context),
                context.markers.take(block) if context.markers else "- ",
            )
        )
    elif block.tag in ("blockquote", "dd"):
        flow.add(_indent(_render_lines(block, context), "  "))
    elif block.tag == "details" and block.attribute("open") is None:
        summaries = [
            child
            for child in block.children
            if isinstance(child, Element) and child.tag == "summary"
        ]
        _lay_out(summaries[:1], context, flow)
    else:
        _lay_out(block.children, context, flow)


def _resolve_context(
    element: Element, context: _RenderContext
) -> _RenderContext | None:
    """Return the render context for the element's children, or None if the element is not displayed."""
    if (
        element.tag in NON_RENDERED_TAGS
        or element.tag == "dialog"
        and element.attribute("open") is None
    ):
        return None
    if element.tag in LIST_TAGS:
        context = context._replace(markers=_ListMarkers(element))
    elif element.tag in ("pre", "textarea"):
        context = context._replace(preformatted=True)
    style = context.sheet.style_of(element)
    if not (style or element.markup):
        return context
    if (
        style.get(
            "display", "inline" if element.attribute("hidden") is None else "none"
        )
        == "none"
    ):
        return None
    if style.get("visibility") in ("visible", "hidden", "collapse"):
        context = context._replace(visible=style["visibility"] == "visible")
    if "white-space" in style:
        context = context._replace(preformatted=style["white-space"].startswith("pre"))
    return context


def _number(element: Element, attr_name: str, default: int) -> int:
    match = re.match(r"\s*-?[0-9]{1,9}", element.attribute(attr_name) or "", re.ASCII)
    return int(match[0]) if match else default


def _indent(lines: Sequence[str], marker: str) -> list[str]:
    return [
        line and (" " * len(marker) if i else marker) + line
        for i, line in enumerate(lines)
    ]


class _Cell(NamedTuple):
    lines: Sequence[str] = ()
    alignment: str | None = None
    columns: int = 1
    rows: int = 1


def _iter_table_rows(
    element: Element,
    parent_context: _RenderContext,
    flow: _TextFlow,
    cells: list | None = None,
) -> Iterator[list[_Cell]]:
    """Yield each row's cells. Content outside cells, including captions, is written to ``flow`` above the table."""
    for node in element.children:
        if isinstance(node, str) or node.tag in ("br", "caption", "table"):
            _lay_out([node], parent_context, flow)
        elif not (context := _resolve_context(node, parent_context)):
            continue
        elif node.tag == "tr":
            row: list[_Cell] = []
            yield from _iter_table_rows(node, context, flow, row)
            yield row
        elif node.tag in CELL_TAGS and cells is not None:
            alignment = parent_context.sheet.style_of(node).get(
                "text-align"
            ) or node.attribute("align")
            spans = (max(1, _number(node, name, 1)) for name in ("colspan", "rowspan"))
            cells.append(
                _Cell(
                    _render_lines(node, context._replace(markers=None)),
                    alignment,
                    *spans,
                )
            )
        else:
            if node.tag in BLOCK_TAGS:
                flow.end_block()
            yield from _iter_table_rows(node, context, flow, cells)


def _build_grid(rows: Sequence[Sequence[_Cell]]) -> list[list[_Cell]]:
    """Build the table grid, inserting empty cells at positions covered by a colspan or rowspan."""
    grid, covered_until = [], {}
    for row_idx, cells in enumerate(rows):
        row: list[_Cell] = []
        for cell in cells:
            while covered_until.get(len(row), 0) > row_idx:
                row.append(_Cell())
            for col_idx in range(
                len(row), min(len(row) + cell.columns, MAX_ALIGNED_COLUMNS)
            ):
                covered_until[col_idx] = row_idx + cell.rows
            row.append(cell)
        grid.append(row)
    return grid


def _align_columns(grid: Sequence[Sequence[_Cell]]) -> list[str]:
    widths = [0] * MAX_ALIGNED_COLUMNS
    for row in grid:
        for col_idx, cell in enumerate(row[:MAX_ALIGNED_COLUMNS]):
            widths[col_idx] = min(
                max([widths[col_idx], *map(_display_width, cell.lines)]), MAX_CELL_WIDTH
            )
    lines = []
    for row in grid:
        aligned, overflow = row[:MAX_ALIGNED_COLUMNS], [
            " ".join(cell.lines) for cell in row[MAX_ALIGNED_COLUMNS:]
        ]
        for *texts, rest in zip_longest(
            *(cell.lines for cell in aligned),
            [overflow] if overflow else [],
            fillvalue="",
        ):
            padded = (_pad(*args) for args in zip(texts, widths, aligned, strict=False))
            lines.append(" | ".join([*padded, *rest]).rstrip())
    return lines


def _pad(text: str, width: int, cell: _Cell) -> str:
    padding = max(0, width - _display_width(text))
    left_padding = {"right": padding, "center": padding // 2}.get(cell.alignment, 0)
    return " " * left_padding + text + " " * (padding - left_padding)


def _display_width(text: str) -> int:
    """Return the width of the text in monospace columns."""
    if text.isascii():
        return len(text)
    return sum(
        0 if combining(char) else 2 if east_asian_width(char) in "WF" else 1
        for char in text
    )
