"""Rendering of report values as the published tuple-style text lines.

A text item is quoted the way a Python 2 byte string prints: single quotes,
or double quotes when the text holds a single quote and no double quote.
Backslashes double, the chosen quote is escaped when both quotes occur, and
every UTF-8 byte outside printable ASCII prints as ``\\xNN``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def quote_text(value: Column | str, none_text: str = "None") -> Column:
    """Quoted, escaped form of a string column; null prints as ``None``."""
    value = _col(value)
    has_single = F.instr(value, "'") > 0
    has_double = F.instr(value, '"') > 0
    use_double = has_single & ~has_double
    chars = F.regexp_extract_all(value, F.lit("(?s)."), 0)

    def escape(ch: Column) -> Column:
        code = F.ascii(ch)
        printable = (code >= 32) & (code <= 126)
        hex_bytes = F.regexp_replace(F.lower(F.hex(F.encode(ch, "UTF-8"))), "(..)", "\\\\x$1")
        return (
            F.when(ch == F.lit("\\"), F.lit("\\\\"))
            .when((ch == F.lit("'")) & ~use_double, F.lit("\\'"))
            .when(printable, ch)
            .otherwise(hex_bytes)
        )

    body = F.array_join(F.transform(chars, escape), "")
    quote = F.when(use_double, F.lit('"')).otherwise(F.lit("'"))
    return F.when(value.isNull(), F.lit(none_text)).otherwise(F.concat(quote, body, quote))


def whole_number_text(value: Column | str) -> Column:
    """A whole-valued double printed as digits followed by ``.0``, e.g. ``16.0``."""
    return F.concat(_col(value).cast("long").cast("string"), F.lit(".0"))


def decimal_label(value: Column | str, suffix: str = "") -> Column:
    """Shortest decimal form with at least one fractional digit (``58.7``, ``100.0``).

    Meant for values already rounded to two places; ``suffix`` is appended,
    e.g. ``%``.
    """
    fixed = _col(value).cast("decimal(38,2)").cast("string")
    short = F.regexp_replace(fixed, "(\\.\\d)0$", "$1")
    return F.concat(short, F.lit(suffix)) if suffix else short
