"""Words of texts as Arrow arrays, for operators that count or look up every word."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Everything but digits, lower-case letters and characters beyond ASCII separates words.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Bytes of text worked on at a time; a longer text is taken alone.
SLICE = 1 << 22


def sliced(batches: Iterable[pa.RecordBatch], column: int, most: int = SLICE) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose texts hold about ``most`` bytes, so that memory doesn't follow the batch size."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < len(batch):
            before = ends[at - 1] if at else 0
            after = max(at + 1, int(np.searchsorted(ends, before + most, "right")))
            yield batch.slice(at, after - at)
            at = after


def words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Every word of the texts with A-Z lower-cased, and the number of the text it stands in. A null text has none."""
    split = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(texts, "")), pattern=BETWEEN)
    found = pc.list_flatten(split)
    there = pc.greater(pc.binary_length(found), 0)
    return pc.list_parent_indices(split).filter(there).to_numpy().astype(np.int64), found.filter(there)
