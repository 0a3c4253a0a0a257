"""Text column expressions: line cleanup, field splitting and line formatting.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_cr(c: Column | str) -> Column:
    """Remove one trailing carriage return, as left by CRLF line ends.

    A suffix test and a substring, no regular expression: this runs on every
    raw line, and the optimizer may inline it more than once.
    """
    c = _col(c)
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def fields(c: Column | str, sep: str) -> Column:
    """Split on a literal separator, keeping empty fields (also trailing ones).

    There is no quoting: a separator inside quotes still splits.
    """
    return F.split(_col(c), re.escape(sep), -1)


def field_count(arr: Column) -> Column:
    return F.size(arr)


def field(arr: Column, position: int) -> Column:
    """One-based field of a split line; null when the line is shorter."""
    return F.get(arr, position - 1)


def blank(c: Column | str) -> Column:
    """True when the value is null or the empty string."""
    return F.coalesce(_col(c), F.lit("")) == ""


def utf16_length(c: Column | str) -> Column:
    """Length in UTF-16 code units: a character outside the BMP counts 2."""
    return (F.octet_length(F.encode(_col(c), "UTF-16BE")) / 2).cast("int")


def upper_full(c: Column | str) -> Column:
    """Full Unicode upper-case mapping, independent of the JVM locale.

    The ICU root collation gives the locale-free full mapping ('ß' -> 'SS');
    the result is returned with the default binary collation.
    """
    return F.collate(F.upper(F.collate(_col(c), "UNICODE")), "UTF8_BINARY")


def lower_full(c: Column | str) -> Column:
    """Full Unicode lower-case mapping, independent of the JVM locale; accents stay."""
    return F.collate(F.lower(F.collate(_col(c), "UNICODE")), "UTF8_BINARY")


def _text_or_null(c: Column | str) -> Column:
    return F.coalesce(_col(c).cast("string"), F.lit("null"))


def export_delimited(cols: list[Column | str], sep: str = ",") -> Column:
    """Join fields with a separator, unquoted; a null field prints as 'null'."""
    return F.concat_ws(sep, *[_text_or_null(c) for c in cols])


def labelled(type_name: str, pairs: list[tuple[str, Column | str]]) -> Column:
    """Format 'Type(a=1, b=x)', printing null fields as 'null'."""
    parts: list[Column] = [F.lit(f"{type_name}(")]
    for i, (label, c) in enumerate(pairs):
        parts.append(F.lit(("" if i == 0 else ", ") + f"{label}="))
        parts.append(_text_or_null(c))
    parts.append(F.lit(")"))
    return F.concat(*parts)
