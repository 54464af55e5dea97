"""Positions of regular-expression matches inside texts, with DataFrame functions only.

Spark returns matches without their positions. The text between the matches
gives them back: a match ends where the lengths of everything up to it add up
to. Positions count code points from 0, and an end is exclusive.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BLOCK = 512
_NEXT_CHARS = 200

SPANS = "array<struct<start:bigint,rank:int,end:bigint,kind:string,value:string,before:string,after:string>>"


@dataclass(frozen=True)
class Kind:
    """A kind of span: its name, the Java pattern that finds it, and texts of which every match holds one.

    Texts without any of the ``marks`` are not searched. The pattern may be a
    column; rows where it is null have no match.
    """

    name: str
    pattern: str | Column
    marks: tuple[str, ...] = ()


def running_total(lengths: Column) -> Column:
    """Sums of the first 1, 2, ... elements of an integer array.

    The fold appends to short blocks that are joined at the end, so that a text
    with very many matches does not copy its whole array for each of them.
    """
    empty = F.array().cast("array<bigint>")
    start = F.struct(F.lit(0).cast("bigint").alias("total"), empty.alias("block"),
                     F.array().cast("array<array<bigint>>").alias("done"))

    def add(state: Column, length: Column) -> Column:
        total = state["total"] + length
        full = F.size(state["block"]) >= _BLOCK
        return F.struct(
            total.alias("total"),
            F.when(full, F.array(total)).otherwise(F.concat(state["block"], F.array(total))).alias("block"),
            F.when(full, F.concat(state["done"], F.array(state["block"]))).otherwise(state["done"]).alias("done"),
        )

    return F.aggregate(lengths, start, add, lambda s: F.flatten(F.concat(s["done"], F.array(s["block"]))))


def find_spans(df: DataFrame, text: str, kinds: list[Kind]) -> DataFrame:
    """Add one array column per kind, named after it, with all its matches in ``text``.

    Matches of a kind are leftmost and do not overlap. An element holds
    ``start``, ``end``, ``rank`` (the kind's place in ``kinds``), ``kind``,
    ``value``, and the characters next to it up to the neighbouring match:
    ``before`` and ``after``, 200 at most. ``text`` must not be null.
    """
    found = {k.name: f"_found_{k.name}" for k in kinds}
    parts = {k.name: f"_parts_{k.name}" for k in kinds}
    ends = {k.name: f"_ends_{k.name}" for k in kinds}
    df = df.withColumns({
        found[k.name]: F.regexp_extract_all(_searched(F.col(text), k), _column(k.pattern), F.lit(0)) for k in kinds
    })
    df = df.withColumns({
        parts[k.name]: F.when(F.size(found[k.name]) > 0, F.split(text, k.pattern, -1)) for k in kinds
    })
    df = df.withColumns({
        ends[k.name]: running_total(F.zip_with(
            F.slice(parts[k.name], 1, F.size(found[k.name])), found[k.name],
            lambda part, value: (F.length(part) + F.length(value)).cast("bigint")))
        for k in kinds
    })
    spans = {k.name: F.when(
        F.size(found[k.name]) > 0,
        _spans(rank, k.name, F.col(found[k.name]), F.col(parts[k.name]), F.col(ends[k.name])),
    ).otherwise(F.array().cast(SPANS)) for rank, k in enumerate(kinds)}
    return df.withColumns(spans).drop(*found.values(), *parts.values(), *ends.values())


def _column(pattern: str | Column) -> Column:
    return F.lit(pattern) if isinstance(pattern, str) else pattern


def _searched(text: Column, kind: Kind) -> Column:
    if not kind.marks:
        return text
    return F.when(reduce(or_, [F.contains(text, F.lit(m)) for m in kind.marks]), text)


def _spans(rank: int, kind: str, found: Column, parts: Column, ends: Column) -> Column:
    cells = F.arrays_zip(found.alias("value"), ends.alias("stop"), F.slice(parts, 1, F.size(found)).alias("before"),
                         F.slice(parts, 2, F.size(found)).alias("after"))
    return F.transform(cells, lambda c: F.struct(
        (c["stop"] - F.length(c["value"])).alias("start"),
        F.lit(rank).alias("rank"),  # second, as spans sort by their fields
        c["stop"].alias("end"),
        F.lit(kind).alias("kind"),
        c["value"].alias("value"),
        F.right(c["before"], F.lit(_NEXT_CHARS)).alias("before"),
        F.left(c["after"], F.lit(_NEXT_CHARS)).alias("after"),
    ))


def replace_spans(text: Column, spans: Column, replacement: Callable[[Column], Column]) -> Column:
    """``text`` with each span, in order, replaced by ``replacement(span)``; overlapping later spans are left out."""
    none = F.array().cast("array<string>")
    start = F.struct(F.lit(0).cast("bigint").alias("at"), none.alias("parts"))

    def cut(s: Column, span: Column) -> Column:
        kept = F.substring(text, (s["at"] + 1).cast("int"), (span["start"] - s["at"]).cast("int"))
        return F.when(span["start"] < s["at"], s).otherwise(F.struct(
            span["end"].alias("at"), F.concat(s["parts"], F.array(kept, replacement(span))).alias("parts")))

    return F.aggregate(spans, start, cut, lambda s: F.concat(
        F.array_join(s["parts"], ""), F.substring(text, (s["at"] + 1).cast("int"), F.length(text))))


def in_order(*spans: Column) -> Column:
    """All spans of several arrays by start, then by the rank of their kind."""
    return F.array_sort(F.concat(*spans))


def written(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
