"""Render text templates with ``{name}`` placeholders, and parse values from rendered text."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_PLACEHOLDER = re.compile(r"\{(\w+)\}")

# Escape the ampersand first to avoid double-escaping the other entities.
_HTML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "'": "&#x27;"}


def replace_each(text: Column, replacements: Iterable[tuple[str, str]]) -> Column:
    """Apply literal string replacements in order."""
    for old, new in replacements:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def render_template(template: str, **values: Column) -> Column:
    """Render a constant template. Unknown placeholders are left as is; a null value makes the result null."""
    names_pattern = "|".join(values) or "(?!)"
    tokens = re.split(rf"\{{({names_pattern})\}}", template)
    parts = [
        values[token] if index % 2 else F.lit(token)
        for index, token in enumerate(tokens)
        if token
    ]
    return F.concat(*parts) if parts else F.lit("")


def render_template_column(template: Column, **values: Column) -> Column:
    """Like ``render_template``, but for a template that varies by row.

    The template is converted to a printf format string, so all values are substituted in a single
    pass and customer-supplied text is never scanned for placeholders.
    """
    replacements = [
        (f"{{{name}}}", f"%{index}$s") for index, name in enumerate(values, 1)
    ]
    return F.printf(
        replace_each(template, [("%", "%%"), *replacements]), *values.values()
    )


def match_template(text: Column, template: str) -> tuple[Column, dict[str, Column]]:
    """Return whether the text matches the template, and the placeholder values if it does.

    Each value extends to the first occurrence of the literal that follows it, or to the end of the text.
    """
    prefix, *tokens = _PLACEHOLDER.split(template)
    if not tokens:
        return text == prefix, {}
    is_match, values = text.startswith(prefix), {}
    remainder = F.substr(text, F.lit(len(prefix) + 1))
    for name, delimiter in zip(tokens[::2], tokens[1::2]):
        if not delimiter:
            return is_match, values | {name: remainder}
        is_match &= remainder.contains(delimiter)
        values[name] = F.substring_index(remainder, delimiter, 1)
        remainder = F.substr(remainder, F.instr(remainder, delimiter) + len(delimiter))
    return is_match & (remainder == ""), values


def format_nullable(text: Column) -> Column:
    """Replace null with the string ``None``, which emails and logs print for missing values."""
    return F.coalesce(text, F.lit("None"))


def escape_html(text: Column) -> Column:
    """Escape text for use in an HTML element or attribute."""
    return replace_each(text, _HTML_ENTITIES.items())
