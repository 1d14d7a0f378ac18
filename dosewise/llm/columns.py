"""Column expressions shared by the text operators."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"
SPANS = "array<struct<start:int,rank:int,kind:string,end:int>>"
#: Values that are joined before others are added.
BLOCK = 64


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; every other character stays."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def words(text: Column) -> Column:
    """Words between ASCII white space, in order; null and blank texts have none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACES), lambda w: w != "")


def count_chars(text: Column, chars: str) -> Column:
    """How many characters of ``text`` are among ``chars``."""
    return F.length(text) - F.length(F.translate(text, chars, ""))


def before(values: Column, join: Callable[[Column, Column], Column]) -> Column:
    """For each of ``values``, which are not negative, the ``join`` of all earlier ones; 0 for the first.

    Whole blocks are joined first, so that the work grows with the number of
    values and not with its square.
    """
    over = lambda array, at, n, start=F.lit(0): F.aggregate(F.slice(array, at + 1, n), start, join)
    block = lambda i: F.floor(i / BLOCK).cast("int")

    def within(v: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(0), block(F.size(v))), lambda j: over(v, j * BLOCK, F.lit(BLOCK)))
        starts = bind(blocks, lambda b: F.transform(b, lambda _, j: over(b, F.lit(0), j)))
        return bind(starts, lambda s: F.transform(v, lambda _, i: over(v, block(i) * BLOCK, i % BLOCK, F.get(s, block(i)))))

    return bind(values, within)


def match_spans(text: Column, pattern: str, kind: str, rank: int, accept: Callable[[Column], Column]) -> Column:
    """Spans of the leftmost non-overlapping matches of ``pattern`` that pass ``accept``.

    Returns an array of ``struct(start, rank, kind, end)`` in code points, end
    exclusive. The pieces between matches give the offsets, so texts without
    a match cost one pass.
    """

    def located(found: Column) -> Column:
        gaps = F.slice(F.transform(F.split(text, pattern, -1), F.length), 1, F.size(found))
        steps = F.arrays_zip(gaps.alias("gap"), F.transform(found, F.length).alias("size"), F.transform(found, accept).alias("ok"))

        def placed(steps: Column) -> Column:
            starts = before(F.transform(steps, lambda i: i["gap"] + i["size"]), lambda a, b: a + b)
            return F.zip_with(steps, starts, lambda i, at: F.when(i["ok"], F.struct(
                (at + i["gap"]).alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), (at + i["gap"] + i["size"]).alias("end"))))

        return F.filter(bind(steps, placed), lambda s: s.isNotNull())

    return bind(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda found: F.when(F.size(found) > 0, located(found)).otherwise(F.array().cast(SPANS)),
    )


def replace_matches(text: Column, pattern: str, accept: Callable[[Column], Column], mark: str) -> Column:
    """``text`` with ``mark`` in place of the matches of ``pattern`` that pass ``accept``."""

    def replaced(whole: Column) -> Column:
        def joined(found: Column) -> Column:
            kept = F.transform(found, lambda m: F.when(accept(m), F.lit(mark)).otherwise(m))
            parts = F.zip_with(F.split(whole, pattern, -1), kept, lambda gap, m: F.array(gap, F.coalesce(m, F.lit(""))))
            return F.array_join(F.flatten(parts), "")

        return bind(F.regexp_extract_all(whole, F.lit(pattern), F.lit(0)), lambda found: F.when(F.size(found) > 0, joined(found)).otherwise(whole))

    return bind(text, replaced)


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, by start and then kind, comma-joined."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )
