"""Places of pattern matches in a text column, with SQL functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), 0)


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0), lambda total, x: total + x)


def match_spans(text: Column, pattern: Column) -> Column:
    """All non-overlapping matches from left to right, as structs ``start``, ``end`` (code points, end exclusive) and ``hit``.

    ``pattern`` must not match the empty string. Lengths are added up in blocks
    of about the square root of their number, so a text may have many matches.
    """
    hits = F.regexp_extract_all(text, pattern, F.lit(0))
    gaps = F.transform(F.split(text, pattern, -1), F.char_length)

    def placed(hit: Column, gap: Column) -> Column:
        steps = F.transform(hit, lambda h, i: F.get(gap, i) + F.char_length(h))
        block = F.ceil(F.sqrt(F.size(hit))).cast("int")
        return _with(F.struct(hit.alias("hit"), gap.alias("gap"), steps.alias("steps"), block.alias("block")), blocked)

    def blocked(v: Column) -> Column:
        first = F.sequence(F.lit(1), F.size(v["hit"]), v["block"])
        sums = F.transform(first, lambda at: _total(F.slice(v["steps"], at, v["block"])))
        return _with(sums, lambda s: _with(F.transform(s, lambda _, k: _total(F.slice(s, 1, k))), lambda before: spans(v, before)))

    def spans(v: Column, before: Column) -> Column:
        def span(hit: Column, i: Column) -> Column:
            k = F.floor(i / v["block"]).cast("int")
            start = F.get(before, k) + _total(F.slice(v["steps"], k * v["block"] + 1, i % v["block"])) + F.get(v["gap"], i)
            return _with(start, lambda at: F.struct(at.alias("start"), (at + F.char_length(hit)).alias("end"), hit.alias("hit")))

        return F.transform(v["hit"], span)

    none = F.array().cast("array<struct<start:int,end:int,hit:string>>")
    return _with(hits, lambda hit: F.when(F.size(hit) == 0, none).otherwise(_with(gaps, lambda gap: placed(hit, gap))))
