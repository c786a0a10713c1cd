"""Helpers for extracting elements and text from a stored HTML page.

Spark's built-in functions cannot decode entities and would scan a page once per field, so these
helpers run in Python on Arrow batches. The patterns use possessive quantifiers, and an unclosed tag
matches to the end of the page. This avoids rescanning, so malformed pages parse in linear time.
"""

import html
import re

from boxspark.functions.text import WHITE_SPACE

_TAG_BODY_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""

# Matches comments, scripts and styles. This and TABLE_TAG behave the same in Spark and Python.
HIDDEN_MARKUP_PATTERN = r"(?is)<(?:!--.*?(?:-->|$)|(script|style)\b.*?(?:</\1\s*>|$))"
# Captures the closing bracket. The group is empty if the page is truncated inside the tag.
TABLE_TAG = rf"<(?i:table)(?=[\s/>]){_TAG_BODY_PATTERN}(>?)"


def _compile_tag_pattern(tag_names: str) -> re.Pattern:
    """Compile a start/end tag regex capturing the slash, name, attributes and closing bracket."""
    return re.compile(rf"<(/?)((?i:{tag_names}))(?=[\s/>])({_TAG_BODY_PATTERN})(>?)")


_TABLE_PARTS = _compile_tag_pattern("table|t[dhr]")
_SPANS = _compile_tag_pattern("span")
_LINKS = _compile_tag_pattern("a")
# Cell end tags are optional in HTML. Cells truncated by the end of the page are discarded.
_CELL = re.compile(
    rf"<(?i:td)(?=[\s/>])({_TAG_BODY_PATTERN})>?((?:[^<]++|<(?!(?i:/?t[dhr]|/table)[\s/>]))*+)(?=(<?))"
)
_ATTRIBUTE = re.compile(
    r"""([^\s=]++)(?:\s*+(=)\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?+"""
)
_ANY_TAG = re.compile(rf"</?[A-Za-z]{_TAG_BODY_PATTERN}>?")
_ENTITY = re.compile(r"&#?\w{1,32};?")


def strip_hidden_markup(page: str) -> str:
    return re.sub(HIDDEN_MARKUP_PATTERN, "", page)


def plain_text(markup: str) -> str:
    """Convert HTML to plain text by stripping tags, decoding entities and trimming whitespace."""
    text = _ANY_TAG.sub("", markup) if "<" in markup else markup
    return (_decode_entities(text) if "&" in text else text).strip(WHITE_SPACE)


def table_cells(page: str) -> list[list[str]]:
    """Return the inner HTML of each td, grouped by table. Nested tables get their own lists."""
    tables, table_stack, cell_starts = [], [], []
    for tag in _TABLE_PARTS.finditer(page):
        name = tag[1] + tag[2].lower()
        if name == "table":
            tables.append([])
            table_stack.append(tables[-1])
            cell_starts.append(None)
        elif table_stack:
            if cell_starts[-1] is not None:
                table_stack[-1].append(page[cell_starts[-1] : tag.start()])
            cell_starts[-1] = tag.end() if name == "td" else None
            if name == "/table":
                del table_stack[-1], cell_starts[-1]
    return tables


def classed_cells(page: str) -> list[tuple[str, str]]:
    """Return the class and inner HTML of every td element with a class attribute."""
    cells = [
        (attributes, content)
        for attributes, content, terminator in _CELL.findall(page)
        if terminator
    ]
    classes = {
        attributes: _get_attribute(attributes, "class") for attributes in dict(cells)
    }
    return [
        (classes[attrs], content)
        for attrs, content in cells
        if classes[attrs] is not None
    ]


def span_by_id(page: str, element_id: str) -> str:
    """Return the inner HTML of the first span with this id, including nested spans.

    Returns an empty string if no span matches.
    """
    start, depth = len(page), 0
    for tag in _SPANS.finditer(page):
        if depth:
            depth += -1 if tag[1] else 1
            if not depth:
                return page[start : tag.start()]
        elif (
            not tag[1]
            and element_id in tag[3]
            and _get_attribute(tag[3], "id") == element_id
        ):
            start, depth = tag.end(), 1
    return page[start:]


def first_link(markup: str) -> str | None:
    """Return the decoded href of the first link, or None if there is none."""
    hrefs = (
        _get_attribute(tag[3], "href") for tag in _LINKS.finditer(markup) if tag[4]
    )
    return next((_decode_entities(href) for href in hrefs if href is not None), None)


def _get_attribute(attributes: str, attribute_name: str) -> str | None:
    for name, has_value, *values in _ATTRIBUTE.findall(attributes):
        if has_value and name.lower() == attribute_name:
            return "".join(values)
    return None


def _decode_entities(text: str) -> str:
    return _ENTITY.sub(lambda entity: html.unescape(entity[0]), text)
