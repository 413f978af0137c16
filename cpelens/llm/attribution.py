"""Token counts of a document's sections.

A document is encoded once, as the whole it is trained on, and its tokens are then dealt
to sections by their place in the text. Encoding each section alone would count other
tokens, since one may reach over a boundary.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cpelens.llm.columns import in_batches
from cpelens.llm.vocabulary import Vocabulary, default_path, vocabulary

COUNTS = {"doc_id": "long", "section": "long", "start": "long", "end": "long", "tokens": "long", "crossing": "long", "doc_tokens": "long"}
#: Sections of an output batch, so that texts with very many lines need little memory.
BATCH = 100_000


def lines(text: str = "text") -> Column:
    """A text's lines, each with its line break; the last section ends the text."""
    return F.split(F.coalesce(F.col(text), F.lit("")), r"(?<=\n)")


def attribute(vocab: Vocabulary, sections: list[str | None], rule: str) -> np.ndarray:
    """For each section: where it starts and ends in the document, its tokens, and those that cross into the next.

    A token reaches from the first character that begins in it to the last; one that only
    continues a character lies where that character does. Both ends are sought among the
    sorted section ends, and a token that crosses a boundary counts for the section of its
    ``first`` or ``last`` character, as ``rule`` says.
    """
    ends = np.cumsum([len(s or "") for s in sections])
    widths = vocab.widths("".join(s or "" for s in sections)).astype(np.int64)
    after = np.cumsum(widths)
    last = np.maximum(after - 1, 0)
    first = np.where(widths > 0, after - widths, last)
    first, last = np.searchsorted(ends, first, "right"), np.searchsorted(ends, last, "right")
    tokens = np.bincount(first if rule == "first" else last, minlength=len(ends))
    crossing = np.bincount(first[first < last], minlength=len(ends))
    return np.stack([np.concatenate([[0], ends[:-1]]), ends, tokens, crossing])


def count_tokens(docs: DataFrame, sections: Column | None = None, tokenizer: str | None = None, rule: str = "first", doc_id: str = "doc_id") -> DataFrame:
    """Tokens of each section of each document.

    ``sections`` is an array of strings that make up the document when joined: by default
    the lines of ``text``; an array of columns counts fields. A null section is empty; an
    empty document has one section without tokens. ``section`` counts from 0, ``start`` and
    ``end`` are characters, and ``crossing`` says how many tokens begin in the section and
    end in a later one. The tokens of a document's sections add up to ``doc_tokens``.
    """
    if rule not in ("first", "last"):
        raise ValueError(f"rule is 'first' or 'last', not {rule!r}")
    path = tokenizer or default_path()

    def of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab, held, waiting = vocabulary(path), [], 0

        def rows() -> pa.RecordBatch:
            keys = pa.array([k for k, found in held for _ in range(found.shape[1])], pa.int64())
            columns = np.concatenate([np.vstack([np.arange(f.shape[1]), f, np.full(f.shape[1], f[2].sum())]) for _, f in held], axis=1)
            held.clear()
            return pa.record_batch([keys, *map(pa.array, columns.astype(np.int64))], list(COUNTS))

        for batch in batches:
            for key, parts in zip(batch.column(0), batch.column(1), strict=True):
                held.append((key.as_py(), attribute(vocab, parts.as_py() or [""], rule)))
                waiting += held[-1][1].shape[1]
                if waiting >= BATCH:
                    yield rows()
                    waiting = 0
        if held:
            yield rows()

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), (lines() if sections is None else sections).alias("sections"))
    return in_batches(rows, of, ", ".join(map(" ".join, COUNTS.items())))
