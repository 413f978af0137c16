"""Personal data in texts: patterns with checks, and a trained character tagger.

The patterns find e-mail and IP addresses, payment cards and phone numbers in their usual
form. The tagger learns from labelled spans how such data look and what surrounds them,
and adds forms that the patterns miss. It reads overlapping windows; what they say is
reconciled over the whole text, so no span is counted twice or cut at a window's edge.

All these data hold a digit, an @, or an @ and dots in words ("ann at mail dot example").
Text without any of these needs no closer look.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cpelens.llm.columns import in_batches
from cpelens.llm.spans import SPANS, Span, in_order, overlap
from cpelens.llm.tagger import Tagger, encode

KINDS = ("email", "ip", "card", "phone")
MARK = re.compile(r"[0-9@]+|[ (\[]at[ )\]]+[a-z0-9-]+[ (\[]+dot(?=[ )\]])", re.IGNORECASE)
#: Texts without a match of this have no mark either.
MARKED = r"[0-9@]|(?i:[ (\[]dot[ )\]])"
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: Each starts where a run of digits does, which is where a match from the left would.
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Windows that a model is trained on, at most; they are drawn from the whole table.
SAMPLE = 4000
WIDTH = 96
#: Least mean chance of a span's tags for the tagger to add it.
SURE = 0.9


def _luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    """Read outwards from each @, which costs no more for long words without one."""
    after = 0
    at = text.find("@")
    while at >= 0:
        start = after + len(text[after:at].rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        after = domain.end() if domain else at + 1
        if domain:
            yield Span("email", start, after)
        at = text.find("@", after)


def matches(text: str) -> tuple[list[Span], list[Span]]:
    """Matches of the patterns, and those that fail their kind's check."""
    found, failed = list(_emails(text)), []
    for kind, pattern in (("ip", IP), ("card", CARD), ("phone", PHONE)):
        for m in pattern.finditer(text):
            digits = re.sub("[^0-9]", "", m[0])
            if kind == "ip":
                good = all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split("."))
            else:
                good = 14 <= len(digits) <= 19 and _luhn(digits) if kind == "card" else 10 <= len(digits) <= 15
            (found if good else failed).append(Span(kind, *m.span()))
    return found, failed


def label(docs: DataFrame, text: str = "text") -> DataFrame:
    """``(text, spans)`` of the texts that hold a mark, labelled by the patterns: examples to train on."""

    def of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[s._asdict() for s in in_order(matches(t.as_py())[0], KINDS)] for t in batch.column(0)]
            yield pa.record_batch([batch.column(0), pa.array(spans, _SPAN_LIST)], ["text", "spans"])

    return in_batches(docs.select(F.col(text).cast("string").alias("text")).where(F.col("text").rlike(MARKED)), of, f"text string, spans {SPANS}")


_SPAN_LIST = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("base", pa.bool_())]))


def _forms(kind: str, value: str) -> list[str]:
    """The datum and how people also write it: a number without country code, an address with spaces or in words."""
    if kind == "phone":
        return [value, re.sub(r"^\+[0-9]{1,3}[ -]?", "", value)]
    if kind == "email":
        name, _, host = value.partition("@")
        return [value, f"{name} @ {host}", f"{name} at {host.replace('.', ' dot ')}", f"{name} [at] {host.replace('.', ' [dot] ')}"]
    return [value]


def examples(text: str, spans: list[Span]) -> Iterator[tuple[str, list[int]]]:
    """Windows around each span, in each of its forms, and around other digits, with a tag for each character.

    Tag 0 is none; each kind has one tag for its first character and one for the others.
    """
    by_start = sorted(spans, key=lambda s: s.start)
    marks = [m.span() for m in MARK.finditer(text)]
    alone = [m for m in marks if not any(overlap(Span("", *m), s) for s in by_start[max(0, bisect_right(by_start, m[0], key=lambda s: s.start) - 4) :][:8])]
    for start, end, kind in [(s.start, s.end, s.kind) for s in by_start] + [(*m, "") for m in alone]:
        lead = (start * 7919 + end) % (WIDTH // 2)  # so that spans lie anywhere in a window
        for value in dict.fromkeys(_forms(kind, text[start:end])):
            before, after = text[max(0, start - lead) : start], text[end : end + WIDTH]
            tags = [0] * WIDTH
            first = max(0, start - lead)
            for s in by_start:
                shift = len(value) - (end - start) if s.start >= end else 0
                reach = s.end - s.start if s.start != start else len(value)
                for k in range(max(0, s.start + shift - first), min(WIDTH, s.start + shift - first + reach)):
                    tags[k] = 1 + 2 * KINDS.index(s.kind) + (k > s.start + shift - first)
                if s.start - first > WIDTH:
                    break
            yield (before + value + after)[:WIDTH], tags


def train(labelled: DataFrame, sample: int = SAMPLE, steps: int = 250) -> Tagger | None:
    """A tagger trained on texts with labelled spans; none if there are no spans to learn from.

    Windows from the whole table are dealt to ``sample`` buckets by hash, and one of each
    bucket comes to the driver, so what it receives stays the same for any table.
    """

    def of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)
            windows = [w for text, spans in pairs for w in examples(text, [Span(**s) for s in spans])]
            yield pa.record_batch([pa.array([w[0] for w in windows], pa.string()), pa.array([w[1] for w in windows], pa.list_(pa.int32()))], ["text", "tags"])

    windows = in_batches(labelled.select("text", "spans"), of, "text string, tags array<int>")
    draw = F.xxhash64("text")
    rows = windows.groupBy(F.pmod(draw, F.lit(sample))).agg(F.min(F.struct(draw.alias("draw"), "text", "tags")).alias("w")).orderBy("w.draw").select("w.*").collect()
    if not any(any(r["tags"]) for r in rows):
        return None
    chars = np.stack([encode(r["text"], WIDTH) for r in rows])
    return Tagger(1 + 2 * len(KINDS)).fit(chars, np.array([r["tags"] for r in rows]), steps)


def _tagged(texts: list[str], model: Tagger) -> list[list[tuple[float, Span]]]:
    """Spans that the tagger sees in each text's windows, with their mean chance."""
    places = [(k, start) for k, text in enumerate(texts) for start in sorted({max(0, half) * (WIDTH // 2) for m in MARK.finditer(text) for half in range(m.start() // (WIDTH // 2) - 1, (m.end() - 1) // (WIDTH // 2) + 1)})]
    found: list[list[tuple[float, Span]]] = [[] for _ in texts]
    for at in range(0, len(places), 512):
        part = places[at : at + 512]
        tags, chances = model.decode(np.stack([encode(texts[k][start : start + WIDTH], WIDTH) for k, start in part]))
        for (k, start), line, chance in zip(part, tags, chances, strict=True):
            size = min(WIDTH, len(texts[k]) - start)
            opens = [i for i in range(size) if line[i] and (line[i] % 2 or i == 0 or line[i - 1] not in (line[i], line[i] - 1))]
            for i in opens:
                end = i + 1
                while end < size and line[end] == 2 * ((line[i] + 1) // 2):
                    end += 1
                cut = (i == 0 and start > 0) or (end == WIDTH and start + end < len(texts[k]))
                weight = float(chance[i:end].mean()) * (0.5 if cut else 1.0)
                found[k].append((weight, Span(KINDS[(line[i] - 1) // 2], start + i, start + end, False)))
    return found


def reconcile(found: list[tuple[float, Span]]) -> list[tuple[float, Span]]:
    """The spans without overlap whose chances, by length, add up to the most over the whole text."""
    found = sorted(set(found), key=lambda f: (f[1].end, f[1].start))
    ends, best = [f[1].end for f in found], [(0.0, None, 0)]
    for k, (weight, span) in enumerate(found):
        before = bisect_right(ends, span.start, 0, k)
        with_it = best[before][0] + weight * (span.end - span.start)
        best.append((with_it, k, before) if with_it > best[-1][0] else (best[-1][0], None, k))
    chosen, at = [], len(found)
    while at:
        _, k, before = best[at]
        if k is not None:
            chosen.append(found[k])
        at = before
    return chosen[::-1]


def _apart(text: str, span: Span) -> bool:
    """Whether a span is not a part of a longer word, such as digits within a key."""
    return not (text[max(0, span.start - 1) : span.start].isalnum() or text[span.end : span.end + 1].isalnum())


def spans_of(texts: list[str | None], model: Tagger | None) -> list[list[Span]]:
    """Personal data of each text: the patterns' matches, and what the tagger is sure of and no pattern has taken or ruled out."""
    marked = [t if t and MARK.search(t) else "" for t in texts]
    judged = [matches(t) if t else ([], []) for t in marked]
    tagged = _tagged(marked, model) if model else [[] for _ in texts]
    out = []
    for text, (good, failed), seen in zip(marked, judged, tagged, strict=True):
        # A failed check tells only that a span is not of that kind: a national phone number is no card.
        free = [s for weight, s in reconcile(seen) if weight >= SURE and MARK.search(text, s.start, s.end) and _apart(text, s)]
        added = [s for s in free if not any(overlap(s, t) for t in good) and not any(s.kind == f.kind and f.end - f.start > 7 and overlap(s, f) for f in failed)]
        out.append(in_order(good + added, KINDS))
    return out


def find(docs: DataFrame, model: Tagger | None, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``(doc_id, spans)`` of every document, repeated rows too. Null and empty texts have no spans."""

    def of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[s._asdict() for s in found] for found in spans_of(batch.column(1).to_pylist(), model)]
            yield pa.record_batch([batch.column(0), pa.array(spans, _SPAN_LIST)], ["doc_id", "spans"])

    marked = F.when(F.col(text).rlike(MARKED), F.col(text).cast("string"))
    return in_batches(docs.select(F.col(doc_id).cast("long").alias("doc_id"), marked.alias("text")), of, f"doc_id long, spans {SPANS}")


def redact(docs: DataFrame, model: Tagger | None, text: str = "text") -> DataFrame:
    """The documents with each span replaced by its kind in brackets, all other columns as they are.

    Of overlapping spans, the part not yet replaced goes with the first.
    """

    def clean(value: str | None, spans: list[Span]) -> str | None:
        parts, at = [], 0
        for s in spans:
            if s.start >= at:
                parts += [value[at : s.start], f"[{s.kind.upper()}]"]
            at = max(at, s.end)
        return "".join([*parts, value[at:]]) if spans else value

    def of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(text)
            texts = batch.column(at).to_pylist()
            cleaned = [clean(t, found) for t, found in zip(texts, spans_of(texts, model), strict=True)]
            yield batch.set_column(at, batch.schema.field(at), pa.array(cleaned, batch.schema.field(at).type))

    return in_batches(docs, of, docs.schema)
