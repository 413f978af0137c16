"""Passages of benchmark items in documents, by a positional inverted index.

The index holds, for every document, where each benchmark word stands. It is written
once, beside the documents it describes, so each task searches its own part of it. A
passage is looked up from its rarest word: that word's places, moved back by its offset
in the passage, are the possible beginnings, and the lists of the other words, rarest
first, strike out those where they don't fit. Very frequent words are only asked about
the few beginnings that are left.

Besides exact passages, near ones are found: all words are there, each at most a few
places from where the passage has it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cpelens.llm.columns import in_batches
from cpelens.llm.graph import stored
from cpelens.llm.terms import BETWEEN, sliced, words

WINDOW = 10
SLACK = 2
#: Benchmark windows sent to every task at a time; a larger benchmark is searched in several parts.
PART = 500_000
#: Possible beginnings held in memory at a time.
HELD = 1 << 21

FOUND = "doc_id long, text_hash long, n_words long, hits array<int>, items array<string>, near_items array<string>"


def windows(items: DataFrame, text: str = "text", item_id: str = "item_id", width: int = WINDOW) -> DataFrame:
    """``(item_id, window)``: each run of ``width`` words of an item; a shorter item is one window, one without words has none."""
    lowered = F.translate(F.coalesce(F.col(text).cast("string"), F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    listed = items.select(F.col(item_id).cast("string").alias("item_id"), F.array_remove(F.split(lowered, BETWEEN), "").alias("_w")).where(F.size("_w") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("_w") - (width - 1), F.lit(1)))
    return listed.select("item_id", F.explode(F.transform(starts, lambda at: F.slice("_w", at, width))).alias("window")).distinct()


@dataclass
class Phrases:
    """Distinct windows as word numbers, and the items that hold them."""

    vocabulary: pa.Array
    terms: np.ndarray  # one row per window, -1 behind a short one
    offsets: np.ndarray
    item_ids: np.ndarray
    holders: np.ndarray  # item numbers, window by window
    ends: np.ndarray

    @classmethod
    def of(cls, rows: list[tuple[str | None, list[str]]]) -> Phrases:
        held: dict[tuple[str, ...], list[int]] = {}
        item_ids = sorted({item for item, _ in rows if item is not None})
        number = {item: k for k, item in enumerate(item_ids)}
        for item, window in rows:
            held.setdefault(tuple(window), []).extend([number[item]] if item is not None else [])
        vocabulary = sorted({word for window in held for word in window})
        place = {word: k for k, word in enumerate(vocabulary)}
        terms = np.full((len(held), max(map(len, held), default=1)), -1, np.int64)
        for k, window in enumerate(held):
            terms[k, : len(window)] = [place[word] for word in window]
        offsets = np.broadcast_to(np.arange(terms.shape[1]), terms.shape)
        return cls(pa.array(vocabulary, pa.string()), terms, offsets, np.array(item_ids, object), np.array([i for held_by in held.values() for i in held_by], np.int64), np.cumsum([len(h) for h in held.values()], dtype=np.int64))

    def rarest_first(self, counts: np.ndarray) -> Phrases:
        """The same windows with the words of each ordered by how often documents hold them."""
        often = np.where(self.terms < 0, np.iinfo(np.int64).max, counts[self.terms])
        order = np.argsort(often, axis=1, kind="stable")
        return Phrases(self.vocabulary, np.take_along_axis(self.terms, order, 1), np.take_along_axis(self.offsets, order, 1), self.item_ids, self.holders, self.ends)


def index(docs: DataFrame, vocabulary: pa.Array, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row per document: its words, the vocabulary terms it holds, and each term's places (``ends`` cuts ``places`` by term)."""

    def of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, 2):
            owner, found = words(batch.column(2))
            n_words = np.bincount(owner, minlength=len(batch))
            place = np.arange(len(owner)) - np.repeat(np.cumsum(n_words) - n_words, n_words)
            term = pc.fill_null(pc.index_in(found, value_set=vocabulary), -1).to_numpy().astype(np.int64)
            known = np.flatnonzero(term >= 0)
            key = owner[known] * len(vocabulary) + term[known]
            order = np.argsort(key, kind="stable")
            last = np.flatnonzero(np.diff(key[order], append=-1))
            doc, terms = np.divmod(key[order][last], max(len(vocabulary), 1))
            kept = np.bincount(owner[known], minlength=len(batch))
            before = np.cumsum(kept) - kept
            cut = np.concatenate([[0], np.cumsum(np.bincount(doc, minlength=len(batch)))]).astype(np.int32)
            lists = [pa.ListArray.from_arrays(cut, pa.array(v.astype(np.int32))) for v in (terms, last + 1 - before[doc])]
            places = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(kept)]).astype(np.int32), pa.array(place[known][order].astype(np.int32)))
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(n_words), *lists, places], ["doc_id", "text_hash", "n_words", "terms", "ends", "places"])

    body = F.col(text).cast("string")
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.xxhash64(body).alias("text_hash"), body.alias("text"))
    return in_batches(rows, of, "doc_id long, text_hash long, n_words long, terms array<int>, ends array<int>, places array<int>")


def _list(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The values of a list column and how many each row has."""
    return pc.list_flatten(column).to_numpy().astype(np.int64), pc.list_value_length(column).to_numpy().astype(np.int64)


def _per_term(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each term of each document: the row, the term, and the number of its places."""
    terms, held = _list(batch.column("terms"))
    ends, _ = _list(batch.column("ends"))
    row = np.repeat(np.arange(len(batch)), held)
    return row, terms, np.where(np.diff(row, prepend=-1) > 0, ends, np.diff(ends, prepend=0))


def term_counts(indexed: DataFrame, terms: int) -> np.ndarray:
    """How often each term stands in all documents."""

    def of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(terms, np.int64)
        for batch in batches:
            _, term, n = _per_term(batch)
            total += np.bincount(term, n, terms).astype(np.int64)
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], ["term", "n"])

    counts = np.zeros(terms, np.int64)
    for term, n in in_batches(indexed.select("terms", "ends"), of, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        counts[term] = n
    return counts


def _matches(phrases: Phrases, lists: np.ndarray, span: int, slack: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``(window, beginning, exact)`` of every match; ``lists`` holds ``term * span + place`` in order, then a sentinel."""
    rarest = phrases.terms[:, 0]
    first = np.searchsorted(lists, rarest * span)
    many = np.searchsorted(lists, (rarest + 1) * span) - first
    there = np.flatnonzero(many)
    while len(there):
        some = there[: max(1, int(np.searchsorted(np.cumsum(many[there]), HELD)))]
        there = there[len(some) :]
        window = np.repeat(some, many[some])
        within = np.arange(len(window)) - np.repeat(np.cumsum(many[some]) - many[some], many[some])
        begin = lists[first[window] + within] % span - phrases.offsets[window, 0]
        exact = np.ones(len(window), bool)
        for k in range(1, phrases.terms.shape[1]):
            term = phrases.terms[window, k]
            wanted = term * span + begin + phrases.offsets[window, k]
            here = lists[np.searchsorted(lists, wanted)] == wanted
            near = here | (lists[np.searchsorted(lists, wanted - slack)] <= wanted + slack) | (term < 0)
            exact &= here | (term < 0)
            window, begin, exact = window[near], begin[near], exact[near]
        yield window, begin, exact


def search(indexed: DataFrame, phrases: Phrases, slack: int = SLACK) -> DataFrame:
    """Documents with the places that exact passages cover, and the items found exactly and nearly."""
    lengths = (phrases.terms >= 0).sum(axis=1)

    def pairs(row: np.ndarray, window: np.ndarray, n: int) -> pa.Array:
        """For each row the distinct items that hold its windows."""
        many = np.diff(phrases.ends, prepend=0)[window]
        at = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many) + np.repeat(phrases.ends[window] - many, many)
        key = np.unique(np.repeat(row, many) * max(len(phrases.item_ids), 1) + phrases.holders[at])
        row, item = np.divmod(key, max(len(phrases.item_ids), 1))
        return pa.ListArray.from_arrays(np.searchsorted(row, np.arange(n + 1)).astype(np.int32), pa.array(phrases.item_ids[item], pa.string()))

    def of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, n_words = len(batch), batch.column("n_words").to_numpy()
            # Documents stand one behind the other, with gaps that no passage can bridge.
            gap = WINDOW + phrases.terms.shape[1] + 2 * slack
            base = np.cumsum(n_words + gap) - n_words
            span = int(base[-1] + n_words[-1] + gap) if n else 1
            row, terms, many = _per_term(batch)
            places, held = _list(batch.column("places"))
            lists = np.repeat(terms, many) * span + places + np.repeat(base, held)
            lists = np.append(np.sort(lists), np.iinfo(np.int64).max)
            found = list(_matches(phrases, lists, span, slack))
            window, begin, exact = (np.concatenate([f[k] for f in found]) if found else np.zeros(0, np.int64) for k in range(3))
            exact = exact.astype(bool)
            row = np.searchsorted(base, begin + slack, "right") - 1
            near_items, items = pairs(row, window, n), pairs(row[exact], window[exact], n)
            ends = begin[exact] + lengths[window[exact]]
            covered = np.unique(np.concatenate([np.minimum(begin[exact] + k, ends - 1) for k in range(phrases.terms.shape[1])]))
            of_row = np.searchsorted(base, covered, "right") - 1
            hits = pa.ListArray.from_arrays(np.searchsorted(of_row, np.arange(n + 1)).astype(np.int32), pa.array((covered - base[of_row]).astype(np.int32)))
            yield pa.record_batch([batch.column("doc_id"), batch.column("text_hash"), batch.column("n_words"), hits, items, near_items], ["doc_id", "text_hash", "n_words", "hits", "items", "near_items"])

    return in_batches(indexed, of, FOUND)


def _merged(found: list[DataFrame]) -> DataFrame:
    """The parts' results by document. Rows that repeat a document are counted, so as many come out."""
    if len(found) == 1:
        return found[0]
    every = found[0]
    for part in found[1:]:
        every = every.union(part)
    joined = [F.array_distinct(F.flatten(F.collect_set(c))).alias(c) for c in ("hits", "items", "near_items")]
    rows = every.groupBy("doc_id", "text_hash", "n_words").agg(*joined, F.count("*").alias("_n"))
    return rows.withColumn("_n", F.explode(F.sequence(F.lit(1), F.expr(f"int(_n div {len(found)})")))).drop("_n")


def _id_digest(items: str) -> Column:
    return F.sha2(F.array_join(F.array_sort(items), ","), 256)


def contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", doc_id: str = "doc_id", item_id: str = "item_id", width: int = WINDOW, slack: int = SLACK, part: int = PART) -> DataFrame:
    """How much of each document stands in benchmark passages of ``width`` words, and which items they come from.

    ``hits`` lists the places of the words covered, ``items`` the items found, and
    ``near_items`` also those whose words are all there but up to ``slack`` places off.
    A null text has no words; items without words are never found; a passage of an item
    without an id covers words but lists no item. Repeated documents each keep a row. An
    empty benchmark leaves all documents clean, an empty table gives an empty result.
    """
    listed = stored(windows(benchmark, text, item_id, width))
    parts = max(1, -(-listed.count() // part))
    found = []
    for k in range(parts):
        rows = listed.where(F.pmod(F.xxhash64("window"), F.lit(parts)) == k).collect()
        phrases = Phrases.of([(r["item_id"], r["window"]) for r in rows])
        indexed = stored(index(docs, phrases.vocabulary, text, doc_id))
        found.append(search(indexed, phrases.rarest_first(term_counts(indexed, len(phrases.vocabulary))), slack))
    n_hit = F.size("hits").cast("long")
    return _merged(found).select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        _id_digest("items").alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
        "items",
        "near_items",
        "hits",
    )
