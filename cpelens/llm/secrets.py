"""Secret scans through nested encodings.

A text is a layer of its own. Each layer is scanned for secrets and for encoded parts:
URL escapes, Unicode escapes, base64, and compressed data inside base64. Each part,
decoded, becomes a new layer on the worklist, until no layer yields a new one. A layer
seen before in the same place is not entered again, so data that decodes to itself ends.
The worklist holds layers that are still being read, innermost last, and data come out of
them block by block, so memory doesn't grow with what they expand to.
What is found in a layer is reported where its encoded form stands in the original text.
"""

from __future__ import annotations

import base64
import bz2
import codecs
import lzma
import re
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate, chain
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cpelens.llm.columns import in_batches
from cpelens.llm.spans import SPANS, Span, in_order, overlap

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")

URL = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
UNICODE = re.compile(r"(?:\\u[0-9A-Fa-f]{4}|\\x[0-9A-Fa-f]{2})+")
ESCAPE = re.compile(r"\\[ux]([0-9A-Fa-f]+)")
#: Base64 digits, also on several lines.
BASE64 = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}(?:[ \t\r]*\n[ \t]*[A-Za-z0-9+/_-]+)*={0,2}")
PIECE = re.compile(r"[A-Za-z0-9+]*[/_-]|[A-Za-z0-9+]+")
#: How compressed data begins in base64.
ZIPPED = re.compile(r"H4s|e[A-P]|Qlpo|/Td6WFoA")
#: No secret, encoded or not, is shorter than this.
READABLE = re.compile(rb"[\t\n\r -~]{14}")
UTF8 = codecs.getincrementaldecoder("utf-8")

#: Decompressed data is scanned in blocks of this many bytes that overlap by the second figure, however far it expands.
BLOCK, SHARED = 1 << 23, 1 << 12
DIGITS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-="


class Part(NamedTuple):
    """Where the characters of a layer from ``at`` on come from: one by one from ``start`` on if ``plain``, else all from the same place."""

    at: int
    start: int
    end: int
    plain: bool = False


class Layer(NamedTuple):
    """Decoded text, and its parts in order of their place in it."""

    text: str
    parts: list[Part]

    def part(self, at: int) -> int:
        return bisect_right(self.parts, at, key=lambda p: p.at) - 1

    def place(self, start: int, end: int) -> tuple[int, int]:
        """Where characters come from in the original text."""
        first, last = self.parts[self.part(start)], self.parts[self.part(max(start, end - 1))]
        return first.start + (start - first.at) * first.plain, last.start + end - last.at if last.plain else last.end

    def moved(self, start: int, end: int, to: int) -> list[Part]:
        """The parts of some of the characters, as they are in a layer that has these from ``to`` on."""
        if start == end:
            return []
        held = self.parts[self.part(start) : self.part(end - 1) + 1]
        return [Part(to + max(0, p.at - start), p.start + max(0, start - p.at) * p.plain, p.end, p.plain) for p in held]


def secrets_in(text: str) -> list[Span]:
    """Matches of the base patterns, per kind leftmost and not overlapping."""
    found = [Span("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[1]) >= 8]
    found += [Span("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    return found + [Span("hex", *m.span()) for m in HEX.finditer(text)]


def _from_url(run: str) -> list[tuple[str, int]]:
    """Characters of a run of URL escapes, each with the length of its own escapes."""
    text = bytes.fromhex(run.replace("%", "")).decode("utf-8", "surrogateescape")
    return [(c, 3 * len(c.encode("utf-8", "surrogateescape"))) for c in text]


def _from_unicode(run: str) -> list[tuple[str, int]]:
    out: list[tuple[str, int]] = []
    for m in ESCAPE.finditer(run):
        code = int(m[1], 16)
        if 0xDC00 <= code < 0xE000 and out and 0xD800 <= ord(out[-1][0]) < 0xDC00:
            high, width = out.pop()
            out.append((chr(0x10000 + ((ord(high) - 0xD800) << 10) + code - 0xDC00), width + len(m[0])))
        else:
            out.append((chr(code), len(m[0])))
    return out


def _without(pattern: re.Pattern, decode: Callable[[str], list[tuple[str, int]]], layer: Layer) -> Layer:
    """A layer as it reads without its escapes."""
    chars, parts, size, at = [], [], 0, 0
    for run in pattern.finditer(layer.text):
        chars.append(layer.text[at : run.start()])
        parts += layer.moved(at, run.start(), size)
        size, at = size + run.start() - at, run.start()
        for char, width in decode(run[0]):
            chars.append(char)
            parts.append(Part(size, *layer.place(at, at + width)))
            size, at = size + 1, at + width
    return Layer("".join([*chars, layer.text[at:]]), parts + layer.moved(at, len(layer.text), size))


def _unescaped(layer: Layer) -> Iterator[Layer]:
    """The whole layer without its escapes of each kind, so that a key and its value stay together."""
    for pattern, decode in ((URL, _from_url), (UNICODE, _from_unicode)):
        if pattern.search(layer.text):
            yield _without(pattern, decode, layer)


def _tool(data: bytes) -> Any:
    """A decompressor for data that begin like these."""
    return bz2.BZ2Decompressor() if data[:3] == b"BZh" else lzma.LZMADecompressor() if data[:1] == b"\xfd" else zlib.decompressobj(zlib.MAX_WBITS | 32)


def _unpacked(tool: Any, data: bytes) -> Iterator[bytes]:
    """What a decompressor makes of some more data, a block at a time."""
    block = tool.decompress(data, BLOCK)
    while block:
        yield block
        rest = getattr(tool, "unconsumed_tail", b"")
        block = b"" if tool.eof or not rest and getattr(tool, "needs_input", True) else tool.decompress(rest, BLOCK)


def _blocks(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """What compressed data holds, up to where it breaks off; the data come in chunks."""
    tool = None
    try:
        for data in chunks:
            tool = tool or _tool(data)
            yield from _unpacked(tool, data)
            if tool.eof:
                return
        if hasattr(tool, "flush") and (block := tool.flush()):
            yield block
    except (zlib.error, OSError, lzma.LZMAError, EOFError):
        return


def _length(data: bytes) -> int:
    """Bytes of compressed data up to its end, without what follows."""
    tool = _tool(data)
    try:
        for at in range(0, len(data), SHARED):
            for _ in _unpacked(tool, data[at : at + SHARED]):
                pass
            if tool.eof:
                return min(len(data), at + SHARED) - len(tool.unused_data)
    except (zlib.error, OSError, lzma.LZMAError):
        pass
    return len(data)


def _zipped(data: bytes) -> bool:
    return data[:2] == b"\x1f\x8b" or (data[:1] == b"\x78" and int.from_bytes(data[:2], "big") % 31 == 0) or data[:3] == b"BZh" or data[:6] == b"\xfd7zXZ\x00"


def _run_start(data: bytes) -> int:
    """Where the base64 run begins that goes on to the end of the data, over its lines, as far back as a block."""
    begin, end = len(data), len(data)
    while end > 0 and len(data) - end <= BLOCK:
        start = data.rfind(b"\n", 0, end) + 1
        line = data[start:end].rstrip(b" \t\r")
        other = len(line.rstrip(DIGITS))
        if other == len(line) and end < len(data):
            break
        begin = start + other
        if line[:other].strip(b" \t"):
            break
        end = start - 1
    return begin


def _next_start(data: bytes) -> int:
    """Where the next block has to begin: before what both share, and before an encoded run that this one cuts.

    A run longer than a block goes on at a digit with which a group of four begins.
    """
    shared, run = max(0, len(data) - SHARED), _run_start(data)
    if len(data) - run <= BLOCK:
        return min(shared, run)
    digits = len(data[run:shared].translate(None, b" \t\r\n"))
    while digits % 4:
        shared -= 1
        digits -= data[shared : shared + 1] not in (b" ", b"\t", b"\r", b"\n")
    return shared


def _expanded(data: bytes) -> Iterator[bytes]:
    """The data itself, or what it holds if it is compressed, once or several times over.

    Each decompressor feeds the next one block by block. Data that hold themselves end.
    """
    chunks, seen = iter([data]), set()
    while True:
        head, more = next(chunks, b""), next(chunks, None)
        if not _zipped(head):
            break
        if head in seen:
            return
        seen.add(head)
        chunks = _blocks([head] if more is None else chain([head, more], chunks))
    kept = b""
    for block in chain([head], [] if more is None else [more], chunks):
        block = kept + block
        yield block
        kept = block[_next_start(block) :]


def _bytes(digits: str) -> bytes:
    """What base64 digits stand for; a last one that makes no byte is left out."""
    digits = digits[:-1] if len(digits) % 4 == 1 else digits
    return base64.b64decode(digits + "=" * (-len(digits) % 4))


def _in_step(layer: Layer, pieces: list[tuple[int, int]], at: list[int], data: bytes) -> Layer:
    """The text of base64 data, each character with the stretch of readable pieces on its line.

    ``at`` counts the digits before each piece and, last, all digits.
    """
    decoder, chars, stretches, size, readable = UTF8("replace"), [], [], 0, False
    for k, (start, end) in enumerate(pieces):
        low, high = (-(-3 * (n - at[0]) // 4) for n in at[k : k + 2])
        text = decoder.decode(data[low:high], k == len(pieces) - 1)
        before, readable = readable, text.count("\ufffd") * 20 <= len(text)
        joined = k > 0 and pieces[k - 1][1] == start
        if joined and before and readable:
            stretches[-1][2] = end
        else:
            if joined and before:
                stretches[-1][2] -= 1  # the separator
            stretches.append([size, start, end])
        chars.append(text)
        size += len(text)
    return Layer("".join(chars), [Part(n, *layer.place(start, end)) for n, start, end in stretches])


def _decoded(layer: Layer) -> Iterator[Layer]:
    """What base64 in a layer holds, as text or compressed.

    Lines that follow each other are read as one. Data may begin with any line, and after
    any ``/``, ``-`` or ``_``, since these also separate it from a path or a prefix. Data that
    begin a multiple of four digits apart are in step, so four readings show them all.
    """
    for run in BASE64.finditer(layer.text):
        pieces = [m.span() for m in PIECE.finditer(layer.text, *run.span())]
        digits = "".join([layer.text[a:b] for a, b in pieces]).translate({ord("-"): "+", ord("_"): "/"})
        at = [0, *accumulate(b - a for a, b in pieces)]
        pieces[-1] = pieces[-1][0], run.end()
        for k in {n % 4: k for k, n in reversed([*enumerate(at[:-1])])}.values():
            data = _bytes(digits[at[k] :])
            if READABLE.search(data):
                yield _in_step(layer, pieces[k:], at[k:], data)
        for k, n in enumerate(at[:-1]):
            if ZIPPED.match(digits, n) and _zipped(_bytes(digits[n : n + 8])):
                data = _bytes(digits[n:])
                last = bisect_left(at, n + -(-4 * _length(data) // 3), k + 1) - 1
                place = layer.place(pieces[k][0], pieces[last][1])
                for block in _expanded(data):
                    if READABLE.search(block):
                        yield Layer(block.decode("utf-8", "replace"), [Part(0, *place)])


def scan_text(text: str) -> list[Span]:
    """All secrets of a text: the base patterns' own, and those under encodings that no secret of their kind overlaps yet."""
    inside_of = lambda layer: chain(_unescaped(layer), _decoded(layer))
    found, work, seen = secrets_in(text), [inside_of(Layer(text, [Part(0, 0, len(text), True)]))], set()
    while work:
        layer = next(work[-1], None)
        if layer is None:
            work.pop()
            continue
        key = (hash(layer.text), len(layer.text), layer.place(0, len(layer.text))) if layer.text else None
        if key is None or key in seen:
            continue
        seen.add(key)
        for inside in secrets_in(layer.text):
            hidden = Span(inside.kind, *layer.place(inside.start, inside.end), False)
            if not any(hidden.kind == s.kind and overlap(hidden, s) for s in found):
                found.append(hidden)
        work.append(inside_of(layer))
    return in_order(found, KINDS)


def scan(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``(doc_id, spans)``: the secrets of every document, in order of their place.

    Null and empty texts have none. Every row gets a row of its own, repeated ones too.
    """

    def of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("base", pa.bool_())]))
        for batch in batches:
            spans = [[s._asdict() for s in scan_text(t.as_py() or "")] for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(spans, kind)], ["doc_id", "spans"])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return in_batches(rows, of, f"doc_id long, spans {SPANS}")
