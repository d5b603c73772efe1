"""Arrays of (start, end) spans."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<start:int,end:int>>"


def merged_spans(spans: Column) -> Column:
    """The spans in order, with those that touch or overlap made one."""

    def add(done: Column, span: Column) -> Column:
        last = F.element_at(done, -1)
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        joined = F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer))
        return F.when((F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["end"] >= span["start"]), joined).otherwise(F.concat(done, F.array(span)))

    return F.aggregate(F.sort_array(spans), F.expr(f"cast(array() as {SPANS})"), add)


def covered(spans: str) -> Column:
    """How much the spans of a column cover, if none overlap."""
    return F.aggregate(spans, F.lit(0).cast("bigint"), lambda n, span: n + span["end"] - span["start"])
