"""Matches of a pattern with their positions, as one Spark SQL expression.

A pattern cuts a text into what lies between its matches and the matches
themselves; the lengths add up to the positions. Spark copies what an aggregate has gathered
at every step, so lengths are added up in blocks, and then the blocks. The work so grows with
the text, not with the square of its matches.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

CONTEXT_CHARS = 40
BLOCK = 64
SPANS = "array<struct<start:long,kind:int,end:long,score:double>>"


def parts(text: Column, pattern: str) -> Column:
    """The text as an array of (between, match): what lies before each match, and the match; none after the last."""
    return F.arrays_zip(F.split(text, pattern, -1).alias("between"),
                        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _running(numbers: Column) -> Column:
    """Running totals of an array, a zero first."""
    return F.aggregate(numbers, F.array(F.lit(0).cast("long")), lambda sums, n: F.concat(sums, F.array(F.element_at(sums, -1) + n)))


def running_totals(numbers: Column) -> Column:
    """The total of each element of a non-empty array and all before it."""
    def in_blocks(all_: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.floor((F.size(all_) - 1) / BLOCK).cast("int")),
                           lambda number: _running(F.slice(all_, number * BLOCK + 1, F.lit(BLOCK))))

    def shifted(blocks: Column) -> Column:
        before = _running(F.transform(blocks, lambda block: F.element_at(block, -1)))
        return bind(before, lambda before: F.flatten(F.transform(blocks, lambda block, number: F.transform(
            F.slice(block, F.lit(2), F.lit(BLOCK)), lambda total: total + F.get(before, number)))))

    return bind(bind(numbers, in_blocks), shifted)


def matches(text: Column, pattern: str) -> Column:
    """All matches in order: start, end (code points, exclusive), the match and the text just before it."""
    def span(part: Column, end: Column) -> Column:
        return F.struct((end - F.length(part["match"])).alias("start"), end.alias("end"), part["match"].alias("match"),
                        F.right(part["between"], F.lit(CONTEXT_CHARS)).alias("before"))

    def placed(cut: Column) -> Column:
        lengths = F.transform(cut, lambda part: (F.length(part["between"]) + F.coalesce(F.length(part["match"]), F.lit(0))).cast("long"))
        return F.filter(F.zip_with(cut, running_totals(lengths), span), lambda span: span["match"].isNotNull())

    return bind(parts(text, pattern), placed)


def listed(spans: Column, names: Sequence[str]) -> Column:
    """Spans as kind:start:end, by start and then by kind, joined by commas."""
    kinds = F.array(*[F.lit(name) for name in names])
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", F.element_at(kinds, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")
