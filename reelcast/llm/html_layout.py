"""Render the visible content of an HTML tree as plain text."""

import re
import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import zip_longest

from reelcast.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    ROW_GROUP_TAGS,
    Element,
    ParsedPage,
)

# Wider cells overflow their column, so one long cell cannot force padding onto all other rows.
MAX_COLUMN_WIDTH = 80

_COLUMN_GAP = 2
_MAX_COLUMN_SPAN = 1000

# Browser stylesheet defaults: which tags are hidden, have margins or preserve whitespace.
_HIDDEN_TAGS = frozenset(
    """audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style
    template title video""".split()
)
_BLANK_LINE_TAGS = (
    HEADING_TAGS | LIST_TAGS | {"blockquote", "dl", "figure", "hr", "p", "pre", "table"}
)
_LINE_BREAK_TAGS = BLOCK_TAGS | CELL_TAGS | {"caption", "optgroup", "option", "tr"}
_PREFORMATTED_TAGS = {"listing", "pre", "textarea", "xmp"}
_INDENTS = {"blockquote": "  ", "dd": "  "}
_TEXT_VALUE_INPUT_TYPES = {
    "button",
    "email",
    "reset",
    "search",
    "submit",
    "tel",
    "text",
    "url",
}

_COLLAPSIBLE_WHITESPACE = re.compile(r"[\t\n\f][ \t\n\f]*| [ \t\n\f]+")
_CSS_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
_CSS_DECLARATION = re.compile(
    r"(?<![\w-])(display|visibility|white-space)\s*:\s*([a-z-]+)"
)


@dataclass(frozen=True, slots=True)
class _InheritedStyle:
    """Style properties that an element's children inherit."""

    visible: bool = True
    preformatted: bool = False
    in_list: bool = False


class _LineBuffer:
    """Output buffer that collapses spaces and margins, emitting them only between text runs."""

    def __init__(self):
        self._parts: list[str] = []
        self._space = ""
        self._breaks = 0

    def write(self, text: str, preformatted: bool = False) -> None:
        if preformatted:
            self._append(text)
            return
        text = _COLLAPSIBLE_WHITESPACE.sub(" ", text)
        if text.startswith(" "):
            self._space = " "
        self._append(text.strip(" "))
        if text.endswith(" "):
            self._space = " "

    def line_break(self) -> None:
        self._breaks += 1

    def margin(self, num_breaks: int) -> None:
        self._breaks = max(self._breaks, num_breaks)

    def text(self) -> str:
        return "".join(self._parts).strip("\n")

    def _append(self, text: str) -> None:
        if text:
            if self._parts:
                at_line_start = self._parts[-1].endswith("\n")
                newlines = "\n" * (self._breaks - at_line_start)
                self._parts.append(
                    newlines if self._breaks or at_line_start else self._space
                )
            self._parts.append(text)
            self._space, self._breaks = "", 0


def render(page: ParsedPage) -> str:
    """Render a page's visible text, preserving block spacing, list markers and table columns."""
    return (
        _Renderer(page.styles)
        .boxed(page.body.children, _InheritedStyle())
        .replace("\xa0", " ")
    )


class _Renderer:
    def __init__(self, stylesheets: Iterable[str]):
        self._rules: dict[str, dict[str, str]] = {}
        for selector, declarations in (
            rule for stylesheet in stylesheets for rule in _rules(stylesheet)
        ):
            self._rules.setdefault(selector, {}).update(declarations)

    def boxed(self, nodes: Iterable[Element | str], inherited: _InheritedStyle) -> str:
        """Render the nodes into a separate buffer and return its text."""
        buffer = _LineBuffer()
        self._place_all(nodes, inherited, buffer)
        return buffer.text()

    def _place_all(
        self,
        nodes: Iterable[Element | str],
        inherited: _InheritedStyle,
        buffer: _LineBuffer,
    ):
        for node in nodes:
            if not isinstance(node, str):
                self._place(node, inherited, buffer)
            elif inherited.visible:
                buffer.write(node, inherited.preformatted)

    def _place(
        self,
        element: Element,
        parent_style: _InheritedStyle,
        buffer: _LineBuffer,
        marker: str = "- ",
    ) -> None:
        tag, style = element.tag, self._style(element)
        if style.get("display") == "none":
            return
        inherited = _inherit_style(parent_style, tag, style)
        margin = _count_margin_breaks(parent_style, tag, style)
        children = _get_visible_children(element)
        buffer.margin(margin)
        if tag == "br":
            buffer.line_break()
        elif tag == "table":
            self._place_table(element, inherited, buffer)
        elif tag == "ol":
            self._place_numbered(element, inherited, buffer)
        elif tag == "li" or tag in _INDENTS:
            buffer.write(
                _apply_hanging_indent(
                    _INDENTS.get(tag, marker), self.boxed(children, inherited)
                ),
                True,
            )
        else:
            self._place_all(children, inherited, buffer)
        buffer.margin(margin)

    def _place_numbered(
        self, element: Element, inherited: _InheritedStyle, buffer: _LineBuffer
    ) -> None:
        item_mask = [self._is_shown(node, {"li"}) for node in element.children]
        step = -1 if "reversed" in element.attributes else 1
        number = _parse_int_attribute(
            element, "start", 1 if step > 0 else sum(item_mask)
        )
        for node, is_item in zip(element.children, item_mask):
            if is_item:
                number = _parse_int_attribute(node, "value", number)
                self._place(node, inherited, buffer, f"{number}. ")
                number += step
            else:
                self._place_all([node], inherited, buffer)

    def _place_table(
        self, table: Element, inherited: _InheritedStyle, buffer: _LineBuffer
    ) -> None:
        """Render the cells as a grid, with the caption and any non-cell content above it."""
        grid, spans_by_column = [], {}
        for row_index, (row, row_style) in enumerate(
            self._parts(table, {"tr"}, inherited, buffer)
        ):
            cells, column = [], 0
            for cell, cell_style in self._parts(row, CELL_TAGS, row_style, buffer):
                while (span_end := spans_by_column.get(column)) and span_end[
                    0
                ] > row_index:
                    column = span_end[1]
                end_column = column + min(
                    max(_parse_int_attribute(cell, "colspan", 1), 1), _MAX_COLUMN_SPAN
                )
                spans_by_column[column] = (
                    row_index + _parse_int_attribute(cell, "rowspan", 1),
                    end_column,
                )
                if text := self.boxed(cell.children, cell_style):
                    cells.append((column, end_column, text.split("\n")))
                column = end_column
            grid.append(cells)
        buffer.margin(1)
        buffer.write("\n".join(_format_table_lines(grid)), True)

    def _parts(
        self,
        parent: Element,
        tags: Iterable[str],
        inherited: _InheritedStyle,
        buffer: _LineBuffer,
    ) -> Iterator[tuple[Element, _InheritedStyle]]:
        """Yield the displayed rows or cells of ``parent``, writing other content to ``buffer``."""
        for node in parent.children:
            if self._is_shown(node, tags):
                yield node, _inherit_style(inherited, node.tag, self._style(node))
            elif self._is_shown(node, ROW_GROUP_TAGS | {"form"}):
                group_style = _inherit_style(inherited, node.tag, self._style(node))
                yield from self._parts(node, tags, group_style, buffer)
            else:
                self._place_all([node], inherited, buffer)

    def _is_shown(self, node: Element | str, tags: Iterable[str]) -> bool:
        matches_tag = not isinstance(node, str) and node.tag in tags
        return matches_tag and self._style(node).get("display") != "none"

    def _style(self, element: Element) -> dict[str, str]:
        """Resolve the CSS cascade: browser defaults, then tag, class and id rules, then ``style``."""
        tag, attributes = element.tag, element.attributes
        if tag in _HIDDEN_TAGS or (tag == "dialog" and "open" not in attributes):
            return {"display": "none"}
        style = {"display": "none"} if "hidden" in attributes else {}
        if self._rules:
            names = [f".{name}" for name in attributes.get("class", "").split()]
            names.append(f"#{attributes.get('id', '')}")
            for selector in (
                tag,
                *(prefix + name for name in names for prefix in ("", tag)),
            ):
                style.update(self._rules.get(selector, ()))
        if "style" in attributes:
            style.update(_CSS_DECLARATION.findall(attributes["style"].lower()))
        return style


def _rules(stylesheet: str) -> Iterator[tuple[str, list[tuple[str, str]]]]:
    """Yield each selector and its layout declarations from a stylesheet's top-level rules."""
    depth, selectors = 0, ""
    for text, brace in re.findall(
        r"([^{}]*)([{}]|\Z)", _CSS_COMMENT.sub("", stylesheet)
    ):
        if brace == "{" and not depth:
            selectors = text.rpartition(";")[2]
        elif (
            brace == "}"
            and depth == 1
            and (declarations := _CSS_DECLARATION.findall(text.lower()))
        ):
            yield from (
                (selector.strip(), declarations) for selector in selectors.split(",")
            )
        depth = depth + 1 if brace == "{" else max(depth - 1, 0)


def _inherit_style(
    parent_style: _InheritedStyle, tag: str, style: dict[str, str]
) -> _InheritedStyle:
    if not style and tag != "li" and tag not in _PREFORMATTED_TAGS:
        return parent_style
    visibility = {"visible": True, "hidden": False, "collapse": False}
    default_white_space = (
        "pre" if parent_style.preformatted or tag in _PREFORMATTED_TAGS else "normal"
    )
    return _InheritedStyle(
        visible=visibility.get(style.get("visibility"), parent_style.visible),
        preformatted=style.get("white-space", default_white_space).startswith("pre"),
        in_list=parent_style.in_list or tag == "li",
    )


def _count_margin_breaks(
    parent_style: _InheritedStyle, tag: str, style: dict[str, str]
) -> int:
    """Count the line breaks around an element: 0 if inline, 1 for a new line, 2 for a blank line."""
    display = style.get("display", "")
    if display.startswith("inline"):
        return 0
    if tag in _BLANK_LINE_TAGS and not (parent_style.in_list and tag in LIST_TAGS):
        return 2
    return int(
        tag in _LINE_BREAK_TAGS
        or display in ("block", "flex", "grid", "list-item", "table")
    )


def _get_visible_children(element: Element) -> list[Element | str]:
    tag = element.tag
    attributes = element.attributes
    children = element.children
    if tag == "details" and "open" not in attributes:
        return [node for node in children if getattr(node, "tag", None) == "summary"][
            :1
        ]
    if (
        tag == "input"
        and attributes.get("type", "text").lower() in _TEXT_VALUE_INPUT_TYPES
    ):
        return [f" {attributes.get('value', '')} "]
    if tag in _PREFORMATTED_TAGS and children and isinstance(children[0], str):
        return [children[0].removeprefix("\n"), *children[1:]]
    return children


def _apply_hanging_indent(marker: str, text: str) -> str:
    """Prefix the text with a marker and indent continuation lines by the marker's width."""
    return text and marker + re.sub(r"\n(?=.)", "\n" + " " * len(marker), text)


def _format_table_lines(grid: list[list[tuple[int, int, list[str]]]]) -> Iterator[str]:
    """Yield aligned table lines from rows of (start column, end column, lines) cells."""
    min_widths: dict[int, dict[int, int]] = {}
    for column, end_column, lines in (cell for row in grid for cell in row):
        width = min(max(map(_display_width, lines)), MAX_COLUMN_WIDTH) + _COLUMN_GAP
        min_widths.setdefault(column, {})
        min_widths.setdefault(end_column, {})[column] = max(
            width, min_widths.get(end_column, {}).get(column, 0)
        )
    offsets, offset = {}, 0
    for end_column in sorted(min_widths):
        offsets[end_column] = offset = max(
            [
                offset,
                *(
                    offsets[start] + width
                    for start, width in min_widths[end_column].items()
                ),
            ]
        )

    for row in grid:
        for cell_texts in zip_longest(*(lines for _, _, lines in row)):
            parts, line_width = [], 0
            for (column, _, _), text in zip(row, cell_texts):
                if text:
                    padding = max(
                        offsets[column] - line_width, _COLUMN_GAP if parts else 0
                    )
                    parts += [" " * padding, text]
                    line_width += padding + _display_width(text)
            yield "".join(parts)


def _display_width(text: str) -> int:
    """Return the width in terminal columns, counting wide characters as 2 and combining marks as 0."""
    if text.isascii():
        return len(text)
    base_chars = (char for char in text if not unicodedata.combining(char))
    return sum(1 + (unicodedata.east_asian_width(char) in "WF") for char in base_chars)


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = re.match(r"\s*([-+]?[0-9]{1,9})", element.attributes.get(attribute, ""))
    return int(match[1]) if match else default
