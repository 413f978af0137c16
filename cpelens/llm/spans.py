"""Spans of characters found in texts, and how tables show them."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<kind:string,start:long,end:long,base:boolean>>"


class Span(NamedTuple):
    """Characters ``start`` to ``end`` (exclusive); ``base`` tells plain pattern matches from what a method adds."""

    kind: str
    start: int
    end: int
    base: bool = True


def in_order(found: list[Span], kinds: tuple[str, ...]) -> list[Span]:
    return sorted(set(found), key=lambda s: (s.start, kinds.index(s.kind), s.end, not s.base))


def overlap(a: Span, b: Span) -> bool:
    return a.start < b.end and b.start < a.end


def written(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def summary(spans: Column, kinds: tuple[str, ...]) -> list[Column]:
    """Matches of the base patterns by kind, a digest of them, and all spans as text."""
    base = F.filter(spans, lambda s: s["base"])
    named = F.transform(base, lambda s: s["kind"])
    counts = [(F.size(named) - F.size(F.array_remove(named, kind))).cast("long").alias(f"n_{kind}") for kind in kinds]
    return [*counts, F.sha2(written(base), 256).alias("base_sha256"), written(spans).alias("spans")]
