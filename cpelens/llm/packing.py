"""Packing documents into training sequences of several lengths.

A document goes to the shortest context size that holds it; what is longer than the
longest size is cut into full sequences and a rest. Each size is packed on its own, from
the longest down: a sequence opens with a document of its size, and the gap is filled with
the largest documents of shorter sizes that fit. Where none fits exactly, one is cut at
the end of the sequence and its rest goes back to the size it now has.

Every task packs its own share of the documents, so no token is shuffled. Only a task's
last sequences can have padding.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cpelens.llm.columns import in_batches
from cpelens.llm.vocabulary import default_path, vocabulary

SIZES = (256, 512, 1024, 2048)
#: Tokens that wait in a task for a good place, so that its memory stays the same for any input.
WAITING = 1 << 20
#: Sequences of a step group hold this many tokens together, whatever their size.
STEP_TOKENS = 1 << 14

PIECES = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("doc_tokens", pa.int64()),
        ("start", pa.int64()),
        ("ids", pa.binary()),
        ("length", pa.int64()),
        ("sequence_id", pa.int64()),
        ("offset", pa.int64()),
        ("context", pa.int64()),
        ("step_group", pa.int64()),
    ]
)


class Piece(NamedTuple):
    """Consecutive ids of a document, as little-endian 32-bit integers, and how many precede them."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: bytes

    def cut(self, length: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[: 4 * length]), self._replace(start=self.start + length, ids=self.ids[4 * length :])


class Packer:
    """Packs the documents of one task; ``first`` numbers its sequences apart from those of other tasks."""

    def __init__(self, sizes: tuple[int, ...], first: int):
        self.sizes, self.next, self.rows = sorted(sizes), first, []
        #: Waiting pieces by (length, serial), in order, so that the longest that fits is found at once.
        self.waiting: list[tuple[int, int]] = []
        self.pieces: dict[int, Piece] = {}
        self.serial = self.tokens = 0
        self.steps = {size: (first + k, 0) for k, size in enumerate(self.sizes)}

    def add(self, doc_id: int | None, ids: bytes) -> None:
        longest = self.sizes[-1]
        rest = Piece(doc_id, len(ids) // 4, 0, ids)
        for start in range(0, rest.doc_tokens - longest + 1, longest):
            self._emit(longest, [Piece(doc_id, rest.doc_tokens, start, ids[4 * start : 4 * (start + longest)])])
        over = rest.doc_tokens % longest
        if over:
            self._wait(rest.cut(rest.doc_tokens - over)[1])
        if self.tokens > WAITING:
            self.pack(WAITING // 2)

    def _wait(self, piece: Piece) -> None:
        self.serial += 1
        self.pieces[self.serial] = piece
        insort(self.waiting, (len(piece.ids) // 4, self.serial))
        self.tokens += len(piece.ids) // 4

    def _take(self, most: int) -> Piece | None:
        """The longest waiting piece of at most so many tokens."""
        at = bisect_right(self.waiting, (most, self.serial)) - 1
        if at < 0:
            return None
        length, serial = self.waiting.pop(at)
        self.tokens -= length
        return self.pieces.pop(serial)

    def pack(self, leave: int = 0) -> None:
        """Packs waiting pieces, the longest first, until at most ``leave`` tokens wait."""
        while self.tokens > leave:
            longest = self.waiting[-1][0]
            size = next(s for s in self.sizes if s >= longest)
            # At the end of a task, a size that the remaining tokens can't fill gives way to a shorter one.
            size = max((s for s in self.sizes if s <= min(size, self.tokens)), default=size)
            held, gap = [], size
            while gap and self.tokens:
                piece = self._take(gap) or self._take(longest)
                if len(piece.ids) > 4 * gap:
                    piece, rest = piece.cut(gap)
                    self._wait(rest)
                held.append(piece)
                gap -= len(piece.ids) // 4
            self._emit(size, held)

    def _emit(self, size: int, held: list[Piece]) -> None:
        group, tokens = self.steps[size]
        if tokens + size > max(STEP_TOKENS, size):
            group, tokens = group + len(self.sizes), 0
        self.steps[size] = group, tokens + size
        offset = 0
        for piece in held:
            length = len(piece.ids) // 4
            self.rows.append((*piece, length, self.next, offset, size, group))
            offset += length
        self.next += 1


def pack(docs: DataFrame, tokenizer: str | None = None, text: str = "text", doc_id: str = "doc_id", sizes: tuple[int, ...] = SIZES, end_id: int = 1) -> DataFrame:
    """One row for each piece of a document, with its token ids and its place in a sequence.

    A document's ids are those of its text and ``end_id``; ``start`` counts the ids before
    the piece, and ``ids`` holds the piece as little-endian unsigned 32-bit integers.
    ``context`` is the sequence's size, and the sequences of a ``step_group`` have one size
    and at most ``STEP_TOKENS`` tokens in all. A null or empty text is packed as its end id
    alone; repeated rows are packed each for itself. ``sizes`` are powers of two.
    """
    path = tokenizer or default_path()

    def of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab, end = vocabulary(path), end_id.to_bytes(4, "little")
        packer = Packer(sizes, TaskContext.get().partitionId() << 36)

        def rows() -> pa.RecordBatch:
            columns = list(zip(*packer.rows, strict=True)) or [()] * len(PIECES)
            packer.rows = []
            return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, PIECES, strict=True)], schema=PIECES)

        for batch in batches:
            for key, text in zip(batch.column(0), batch.column(1), strict=True):
                packer.add(key.as_py(), vocab.ids(text.as_py() or "") + end)
                if len(packer.rows) >= 2000:
                    yield rows()
        packer.pack()
        yield rows()

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return in_batches(rows, of, ", ".join(f"{f.name} {'binary' if f.name == 'ids' else 'long'}" for f in PIECES))
