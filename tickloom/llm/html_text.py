"""Extract the visible text of web pages, laid out as a text browser would render it.

No boilerplate removal is applied. Blocks start new lines, paragraphs and headings are separated by a blank line,
list items are marked and indented, preformatted text keeps its whitespace, and table cells are aligned in columns.
Visibility follows element defaults, the ``hidden`` and ``open`` attributes, and inline styles; style sheets and
scripts are not evaluated.
"""

import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from tickloom.llm.batches import Fields, annotate
from tickloom.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    ROW_GROUP_TAGS,
    Element,
    parse_html,
    tag_set,
)

# Default styles from the rendering section of the HTML standard.
_HIDDEN_TAGS = tag_set(
    "annotation audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style template "
    "title video"
)
_LIST_TAGS = tag_set("dir menu ol ul")
_PREFORMATTED_TAGS = tag_set("listing plaintext pre textarea xmp")
_BLANK_LINE_TAGS = (
    HEADING_TAGS
    | _LIST_TAGS
    | tag_set("blockquote dl figure hr listing p plaintext pre table xmp")
)
_LINE_BREAK_TAGS = BLOCK_TAGS | tag_set("caption optgroup option")
_INDENTED_TAGS = tag_set("blockquote dd")

_BLOCK_DISPLAYS = (
    "block",
    "flex",
    "flow-root",
    "grid",
    "list-item",
    "table",
    "table-row",
)
_CSS_DECLARATION_PATTERN = re.compile(
    r"(?:^|;)\s*+(display|visibility|white-space)\s*+:\s*+([a-z-]+)"
)
_COLLAPSIBLE_WHITESPACE_PATTERN = re.compile(r"[\t\n\f\r][ \t\n\f\r]*| [ \t\n\f\r]+")
_INTEGER_PATTERN = re.compile(r"\s*+([+-]?[0-9]{1,9})")
_INDENT = "  "
_COLUMN_GAP = 2
# Padding limits keep the output size linear in the page size. Content is never truncated.
_MAX_INDENT_LEVELS = 32
_MAX_PADDED_WIDTH = 120
_MAX_ALIGNED_COLUMNS = 64


def extract_text(pages: DataFrame) -> DataFrame:
    """Add or replace the ``title`` and visible ``text`` columns, parsed from the full ``html`` without a shuffle.

    A null, empty or invisible page yields empty text, and a page without a title element yields a null title.
    Malformed, truncated and very deeply nested markup is accepted. Each input row produces one output row.
    """
    return annotate(pages, _extract_batch, "title string, text string", "html")


def _extract_batch(sources: list[bytes]) -> Fields:
    titles, texts = zip(
        *(render_page(source.decode(errors="replace")) for source in sources)
    )
    return {"title": titles, "text": texts}


def render_page(source: str) -> tuple[str | None, str]:
    """Return the title and visible text of one page."""
    renderer, buffer = _Renderer(), _TextBuffer()
    # Each element's generator yields its children's generators, so deep nesting cannot hit the recursion limit.
    stack = [renderer.render(parse_html(source), buffer, _Style())]
    while stack:
        if (child := next(stack[-1], None)) is None:
            stack.pop()
        else:
            stack.append(child)
    return renderer.title, "\n".join(buffer.lines())


class _TextBuffer:
    """A text buffer that collapses spaces and line breaks by deferring them until visible text follows."""

    def __init__(self):
        self._parts: list[str] = []
        self._breaks = 0
        self._space = False
        self._margins: list[str] = []

    def write(self, text: str, white_space: str) -> None:
        """Append text according to the given CSS ``white-space`` value."""
        if white_space in ("normal", "nowrap"):
            self._write_words(text)
            return
        for line_index, line in enumerate(text.split("\n")):
            if line_index:
                self.break_line()
            if white_space == "pre-line":
                self._write_words(line)
            elif line:
                self._put(line)

    def break_line(self) -> None:
        """End the current line, even if it is empty."""
        self._breaks += 1

    def separate(self, min_breaks: int) -> None:
        """Ensure at least ``min_breaks`` line breaks before the next text."""
        self._breaks = max(self._breaks, min_breaks)

    def indent(self, marker: str) -> None:
        """Prefix the next line with ``marker`` and indent subsequent lines by its width."""
        self._margins.append(marker)

    def outdent(self) -> None:
        """Undo the last :meth:`indent`."""
        self._margins.pop()

    def lines(self) -> list[str]:
        """Return the lines written so far."""
        return "".join(self._parts).split("\n") if self._parts else []

    def _write_words(self, text: str) -> None:
        text = _COLLAPSIBLE_WHITESPACE_PATTERN.sub(" ", text)
        self._space |= text.startswith(" ")
        if words := text.strip(" "):
            self._put(words)
            self._space = text.endswith(" ")

    def _put(self, text: str) -> None:
        if self._breaks or not self._parts:
            margins = self._margins[-_MAX_INDENT_LEVELS:]
            self._parts += ["\n" * self._breaks if self._parts else "", *margins]
            self._margins[-_MAX_INDENT_LEVELS:] = [
                " " * len(margin) for margin in margins
            ]
        elif self._space:
            self._parts.append(" ")
        self._parts.append(text.replace("\xa0", " ").replace("\xad", ""))
        self._breaks, self._space = 0, False


@dataclass
class _Numbering:
    """The counter that generates a list's item markers; ``step`` is 0 for bulleted lists."""

    number: int = 1
    step: int = 0

    @classmethod
    def of(cls, element: Element) -> "_Numbering":
        if element.tag != "ol":
            return cls()
        if "reversed" not in element.attributes:
            return cls(_parse_int_attribute(element, "start", 1), 1)
        return cls(
            _parse_int_attribute(
                element,
                "start",
                sum(child.tag == "li" for child in _child_elements(element)),
            ),
            -1,
        )

    def mark(self, item: Element) -> str:
        number = _parse_int_attribute(item, "value", self.number)
        self.number = number + self.step
        return f"{number}. " if self.step else "* "


class _Style(NamedTuple):
    """Style properties that an element inherits from its parent."""

    visible: bool = True
    white_space: str = "normal"
    numbering: _Numbering | None = None


class _Cell(NamedTuple):
    column: int
    columns: int
    lines: list[str]


class _Renderer:
    """Renders an element tree into text buffers: one for the page and one for each table cell."""

    def __init__(self):
        self.title: str | None = None
        self._open_tables = 0

    def render(
        self, element: Element, buffer: _TextBuffer, parent_style: _Style
    ) -> Iterator[Iterator]:
        """Render an element, yielding a generator per child element that the caller must exhaust before resuming."""
        tag = element.tag
        if tag == "title" and self.title is None:
            self.title = _COLLAPSIBLE_WHITESPACE_PATTERN.sub(
                " ", "".join(element.children)
            ).strip(" ")
        style, breaks = _computed_style(element, parent_style)
        if style is None:
            return
        buffer.separate(breaks)
        marker = _INDENT if breaks and tag in _INDENTED_TAGS else ""
        if tag == "li" and breaks:
            marker = (style.numbering or _Numbering()).mark(element)
        if marker:
            buffer.indent(marker)

        if tag == "table" and self._open_tables < _MAX_INDENT_LEVELS:
            yield from self._render_table(element, buffer, style)
        else:
            for child in _visible_children(element):
                if isinstance(child, Element):
                    yield self.render(child, buffer, style)
                elif style.visible:
                    buffer.write(child, style.white_space)
                else:
                    buffer.write(" ", "normal")

        if tag == "br":
            buffer.break_line()
        if marker:
            buffer.outdent()
        buffer.separate(breaks)

    def _render_table(
        self, table: Element, buffer: _TextBuffer, style: _Style
    ) -> Iterator[Iterator]:
        self._open_tables += 1
        yield from (
            self.render(child, buffer, style)
            for child in _child_elements(table)
            if child.tag not in ROW_GROUP_TAGS
        )
        rows = []
        groups = [
            child for child in _child_elements(table) if child.tag in ROW_GROUP_TAGS
        ]
        groups.sort(key=lambda group: ("thead", "tbody", "tfoot").index(group.tag))
        for group, group_style in _displayed_elements(groups, style):
            rowspan_ends = [0] * _MAX_ALIGNED_COLUMNS
            for row, row_style in _displayed_elements(
                _child_elements(group), group_style
            ):
                cells, column = [], 0
                for cell, _ in _displayed_elements(_child_elements(row), row_style):
                    cell_buffer = _TextBuffer()
                    yield self.render(cell, cell_buffer, row_style)
                    while column < _MAX_ALIGNED_COLUMNS and rowspan_ends[column] > len(
                        rows
                    ):
                        column += 1
                    colspan = min(
                        max(_parse_int_attribute(cell, "colspan", 1), 1),
                        _MAX_ALIGNED_COLUMNS - column,
                    )
                    rowspan = _parse_int_attribute(cell, "rowspan", 1) or len(
                        group.children
                    )
                    rowspan_ends[column : column + colspan] = [
                        len(rows) + rowspan
                    ] * colspan
                    cells.append(_Cell(column, colspan, cell_buffer.lines()))
                    column += colspan
                rows.append(cells)
        self._open_tables -= 1
        buffer.write("\n".join(_align_columns(rows)), "pre")


def _computed_style(element: Element, style: _Style) -> tuple[_Style | None, int]:
    """Return an element's computed style (None if not displayed) and the number of line breaks around it."""
    tag, attributes = element.tag, element.attributes
    inline_style = (
        dict(_CSS_DECLARATION_PATTERN.findall(attributes["style"].lower()))
        if "style" in attributes
        else {}
    )
    is_hidden = "hidden" in attributes or (tag == "dialog" and "open" not in attributes)
    display = inline_style.get("display", "none" if is_hidden else "")
    if display == "none" or tag in _HIDDEN_TAGS:
        return None, 0

    breaks = (
        2
        if tag in _BLANK_LINE_TAGS
        else int(
            tag in _LINE_BREAK_TAGS or tag in CELL_TAGS or display in _BLOCK_DISPLAYS
        )
    )
    if tag in _LIST_TAGS:
        breaks = 1 if style.numbering else 2
        style = style._replace(numbering=_Numbering.of(element))
    if white_space := inline_style.get(
        "white-space", "pre" if tag in _PREFORMATTED_TAGS else None
    ):
        if white_space in (
            "normal",
            "nowrap",
            "pre",
            "pre-line",
            "pre-wrap",
            "break-spaces",
        ):
            style = style._replace(white_space=white_space)
    if (visibility := inline_style.get("visibility")) in (
        "visible",
        "hidden",
        "collapse",
    ):
        style = style._replace(visible=visibility == "visible")
    return style, 0 if display.startswith("inline") else breaks


def _displayed_elements(
    elements: list[Element], parent_style: _Style
) -> list[tuple[Element, _Style]]:
    return [
        (element, style)
        for element in elements
        if (style := _computed_style(element, parent_style)[0])
    ]


def _child_elements(parent: Element) -> list[Element]:
    return [child for child in parent.children if isinstance(child, Element)]


def _visible_children(element: Element) -> list[Element | str]:
    tag, children = element.tag, element.children
    if tag == "details" and "open" not in element.attributes:
        return [child for child in _child_elements(element) if child.tag == "summary"][
            :1
        ]
    if tag in _PREFORMATTED_TAGS and children and isinstance(children[0], str):
        return [children[0].removeprefix("\n"), *children[1:]]
    return children


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = _INTEGER_PATTERN.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


def _align_columns(rows: list[list[_Cell]]) -> Iterator[str]:
    """Yield the lines of a table, padded so that its columns are left-aligned."""
    cells_by_end_column = [[] for _ in range(_MAX_ALIGNED_COLUMNS + 1)]
    for cell in (cell for row in rows for cell in row if cell.lines and cell.columns):
        cells_by_end_column[cell.column + cell.columns].append(cell)
    starts = [0]
    for cells in cells_by_end_column[1:]:
        ends = (
            starts[c.column]
            + min(max(map(_display_width, c.lines)), _MAX_PADDED_WIDTH)
            + _COLUMN_GAP
            for c in cells
        )
        starts.append(max([starts[-1], *ends]))

    for cells in rows:
        line_index = 0
        while cells := [cell for cell in cells if len(cell.lines) > line_index]:
            parts, line_width = [], 0
            for cell in cells:
                padding = max(
                    starts[cell.column] - line_width, _COLUMN_GAP if parts else 0
                )
                parts += [" " * padding, cell.lines[line_index]]
                line_width += padding + _display_width(cell.lines[line_index])
            yield "".join(parts).rstrip(" ")
            line_index += 1


def _display_width(text: str) -> int:
    """Return the number of columns that ``text`` occupies in a monospace font."""
    if text.isascii():
        return len(text)
    return sum(
        0 if unicodedata.combining(c) else 1 + (unicodedata.east_asian_width(c) in "WF")
        for c in text
    )
