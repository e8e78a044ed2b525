"""HTML expressions for saved issue-navigator pages.

Pages are HTML, not XML, so they are read with regular expressions rather
than an XML parser.  A cell is found by a whole class token of its ``td``;
its text is every text node with entities decoded, trimmed of Unicode white
space (no-break space included) and joined with nothing.

The larger expressions are written as Spark SQL text and turned into one
Column each, which keeps plan construction cheap.
"""

from __future__ import annotations

import json
from html.entities import entitydefs, html5

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Named character references decoded in cell text: the standard HTML names.
NAMED_ENTITIES = {name: html5[name + ";"] for name in [*entitydefs, "apos"]}

#: A ``td`` cell: group 1 its attributes, group 2 its inner HTML.
TD_CELL = r"(?is)<td\b([^>]*)>(.*?)</td\s*>"
_CLASS_ATTR = r"(?i)\bclass\s*=\s*[\"']([^\"']*)[\"']"
_TAG = r"(?s)<!--.*?-->|<[^>]*>"
_TRIM = r"(?U)^\s+|\s+$"
_DEC = r"^&#([0-9]{1,7});"
_HEX = r"^&#[xX]([0-9a-fA-F]{1,6});"
_NAME = r"^&([A-Za-z][A-Za-z0-9]*);"


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sql_str(text: str) -> str:
    """A Spark SQL string literal holding ``text``."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _ref(name: str) -> str:
    return f"`{name}`"


def first_tbody(html) -> Column:
    """Inner HTML of the first ``tbody`` ('' when there is none)."""
    return F.regexp_extract(_c(html), r"(?is)<tbody\b[^>]*>(.*?)</tbody\s*>", 1)


def table_rows(fragment) -> Column:
    """Inner HTML of every ``tr`` of a fragment, in order."""
    return F.regexp_extract_all(_c(fragment), F.lit(r"(?is)<tr\b[^>]*>(.*?)</tr\s*>"), 1)


def row_cells_sql(row_sql: str) -> tuple[str, str]:
    """SQL of ``(classes, inner)`` arrays of a row's ``td`` cells, in order.

    ``classes`` holds each cell's class list padded with single spaces
    (``" summary nav "``), so a whole class token is found with a plain
    substring test.
    """
    attrs = f"regexp_extract_all({row_sql}, {sql_str(TD_CELL)}, 1)"
    inner = f"regexp_extract_all({row_sql}, {sql_str(TD_CELL)}, 2)"
    classes = (f"transform({attrs}, a -> concat(' ', trim(regexp_replace("
               f"regexp_extract(a, {sql_str(_CLASS_ATTR)}, 1), {sql_str(r'\s+')}, ' ')), ' '))")
    return classes, inner


def row_cells(row: str) -> tuple[Column, Column]:
    """``(classes, inner)`` of the row HTML in column ``row`` (see :func:`row_cells_sql`)."""
    classes, inner = row_cells_sql(_ref(row))
    return F.expr(classes), F.expr(inner)


def cell_by_class_sql(classes_sql: str, inner_sql: str, css_class: str) -> str:
    """SQL of the inner HTML of the first cell whose class list holds ``css_class``."""
    token = sql_str(f" {css_class} ")
    return (f"get({inner_sql}, cast(array_position(transform({classes_sql}, "
            f"c -> contains(c, {token})), true) - 1 AS INT))")


def cell_by_class(classes: str, inner: str, css_class: str) -> Column:
    """Inner HTML of the first cell of class ``css_class`` (NULL when absent)."""
    return F.expr(cell_by_class_sql(_ref(classes), _ref(inner), css_class))


def decode_entities_sql(x: str, var: str = "p") -> str:
    """SQL decoding named (see :data:`NAMED_ENTITIES`) and numeric references in ``x``.

    The text is split before every ``&`` and each piece decoded once, so
    ``&amp;lt;`` becomes ``&lt;``.
    """
    # One literal instead of a map() of hundreds keeps plans small.
    names = f"from_json({sql_str(json.dumps(NAMED_ENTITIES))}, 'map<string,string>')"
    named = f"try_element_at({names}, regexp_extract({var}, {sql_str(_NAME)}, 1))"

    def codepoint(hex_digits: str) -> str:
        """The character, or U+FFFD where no character has that number."""
        padded = f"lpad(upper({hex_digits}), 8, '0')"
        real = f"{padded} between '00000001' and '0010FFFF' and {padded} not between '0000D800' and '0000DFFF'"
        return f"decode(unhex(if({real}, {padded}, '0000FFFD')), 'utf-32')"

    piece = (
        f"CASE WHEN {var} rlike {sql_str(_DEC)} THEN concat("
        f"{codepoint(f'hex(cast(regexp_extract({var}, {sql_str(_DEC)}, 1) AS INT))')}, "
        f"regexp_replace({var}, {sql_str(_DEC)}, '')) "
        f"WHEN {var} rlike {sql_str(_HEX)} THEN concat("
        f"{codepoint(f'regexp_extract({var}, {sql_str(_HEX)}, 1)')}, "
        f"regexp_replace({var}, {sql_str(_HEX)}, '')) "
        f"WHEN {named} IS NOT NULL THEN concat({named}, regexp_replace({var}, {sql_str(_NAME)}, '')) "
        f"ELSE {var} END")
    return (f"CASE WHEN instr({x}, '&') > 0 THEN "
            f"array_join(transform(split({x}, '(?=&)'), {var} -> {piece}), '') ELSE {x} END")


def decode_entities(name: str) -> Column:
    """Decode the character references of column ``name``."""
    return F.expr(decode_entities_sql(_ref(name)))


def trim_unicode(c) -> Column:
    """Trim Unicode white space (no-break space included) at both ends."""
    return F.regexp_replace(_c(c), _TRIM, "")


def cell_text_sql(fragment_sql: str) -> str:
    """SQL of a fragment's text: text nodes decoded, trimmed, joined; '' becomes NULL."""
    node = f"regexp_replace({decode_entities_sql('t')}, {sql_str(_TRIM)}, '')"
    return f"nullif(array_join(transform(split({fragment_sql}, {sql_str(_TAG)}), t -> {node}), ''), '')"


def cell_text(fragment: str) -> Column:
    """Text of the HTML fragment in column ``fragment``."""
    return F.expr(cell_text_sql(_ref(fragment)))
