"""Array expressions for texts, built from Spark's own functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def split_words(text: Column) -> Column:
    """Runs of characters other than ASCII white space."""
    return F.array_remove(F.split(text, SPACE + "+"), "")


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """``combine`` over each element and all before it, such as running sums; works in ``log2(n)`` passes over the array.

    Each pass doubles the stretch that an element covers. Building the result one element at a time would copy it each time.
    """
    steps = F.ceil(F.log2(F.greatest(F.size(values), F.lit(1)))).cast("int")
    wider = lambda done, k: F.transform(done, lambda x, i: F.when(i < k, x).otherwise(
        combine(x, F.get(done, i - k))))
    strides = F.transform(F.sequence(F.lit(0), steps), lambda k: F.pow(F.lit(2), k).cast("int"))
    return F.aggregate(strides, values, wider)


def match_spans(text: Column, pattern: str) -> Column:
    """``start``, ``end`` (code points, end exclusive) and ``found`` of each leftmost non-overlapping match."""
    gaps, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def place(found: Column) -> Column:
        lengths = let(gaps, lambda g: F.transform(found, lambda match, i: F.length(F.get(g, i)) + F.length(match)))
        ends = let(lengths, lambda n: running(n, lambda a, b: a + b))
        return let(ends, lambda e: F.transform(found, lambda match, i: F.struct(
            (F.get(e, i) - F.length(match)).alias("start"), F.get(e, i).alias("end"), match.alias("found"))))

    return let(found, place)


def without_spans(text: Column, spans: Column, mask: str) -> Column:
    """``text`` with ``mask`` for every span (``start``, ``end``; sorted by start); overlapping spans are replaced as one.

    The text is cut into pieces once, so that no place has to be searched from its beginning.
    """
    size = 1024

    def between(pieces: Column, start: Column, end: Column) -> Column:
        part = lambda k: F.substring(F.get(pieces, k), F.greatest(start - k * size, F.lit(0)) + 1,
                                     end - F.greatest(start, k * size))
        held = F.sequence(F.floor(start / size).cast("int"), F.floor((end - 1) / size).cast("int"))
        return F.when(end > start, F.array_join(F.transform(held, part), "")).otherwise("")

    def cut(pieces: Column, reach: Column) -> Column:
        before = lambda i: F.coalesce(F.get(reach, i - 1), F.lit(0))
        first = F.filter(F.transform(spans, lambda s, i: F.struct(before(i).alias("from"), s["start"].alias("to"))),
                         lambda gap: gap["to"] >= gap["from"])
        rest = F.struct(F.element_at(reach, -1).alias("from"), F.length(text).alias("to"))
        return F.array_join(F.transform(F.concat(first, F.array(rest)), lambda gap: between(pieces, gap["from"], gap["to"])), mask)

    reach = running(F.transform(spans, lambda s: s["end"]), F.greatest)
    return let(F.regexp_extract_all(text, F.lit(f"(?s).{{1,{size}}}"), F.lit(0)), lambda p: let(reach, lambda r: cut(p, r)))
