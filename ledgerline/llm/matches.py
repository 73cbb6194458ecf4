"""Regular-expression matches with their positions, as column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


#: Lengths are summed in groups of so many, as each sum copies those before it in its group.
GROUP = 256


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, where ``value`` is computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def running_spans(lengths: Column) -> Column:
    """``start, end`` of each match from its ``size`` and the ``gap`` before it."""
    none = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def place(done: Column, x: Column) -> Column:
        start = done["at"] + x["gap"]
        end = start + x["size"]
        span = F.struct(start.alias("start"), end.alias("end"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    def groups(x: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.greatest(F.size(x), F.lit(1)), F.lit(GROUP))
        return F.transform(firsts, lambda i: F.aggregate(F.slice(x, i, F.lit(GROUP)), none, place))

    def shifted(spans: Column, by: Column) -> Column:
        return F.transform(spans, lambda x: F.struct((x["start"] + by).alias("start"), (x["end"] + by).alias("end")))

    def joined(x: Column) -> Column:
        starts = F.aggregate(
            x, F.array(F.lit(0)), lambda done, group: F.concat(done, F.array(F.element_at(done, -1) + group["at"]))
        )
        starts = F.slice(starts, F.lit(1), F.size(x))
        return F.flatten(F.zip_with(x, starts, lambda group, at: shifted(group["spans"], at)))

    return let(let(lengths, groups), joined)


def located(text: Column, pattern: str, group: int = 0) -> Column:
    """All matches of ``pattern`` from left to right, without overlap.

    An array of ``start, end, value``: code points from 0, the end exclusive,
    and what ``group`` matched.  A match starts where the text before it ends,
    so the texts between the matches give the positions.
    """
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    lengths = F.zip_with(
        F.slice(F.split(text, pattern, -1), F.lit(1), F.size(whole)),
        whole,
        lambda gap, match: F.struct(F.char_length(gap).alias("gap"), F.char_length(match).alias("size")),
    )
    return F.zip_with(
        running_spans(lengths),
        value,
        lambda span, found: F.struct(
            span["start"].alias("start"), span["end"].alias("end"), found.alias("value")
        ),
    )
