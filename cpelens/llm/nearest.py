"""Approximate nearest neighbours by an inverted index with an adaptive dimension scan.

Vectors are dealt to lists by their nearest centre, and a query looks into the lists whose
centres are nearest to it. There, randomly rotated vectors are compared one block of
columns after another. After each block a hypothesis test asks whether the whole distance
can still be among the nearest, given the part seen, and most candidates are given up early.

Equal vectors are one candidate that carries its smallest ids, and equal queries are
searched once. So however often a vector is repeated, no list grows by it and no neighbour
is lost.
"""

from __future__ import annotations

from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cpelens.llm.columns import in_batches
from cpelens.llm.graph import stored

#: The index is fitted on at most this many distinct vectors, and has at most this many lists.
SAMPLE, MOST_LISTS = 1 << 15, 1 << 12
#: Share of a sampled vector's neighbours that its probed lists must hold.
RECALL = 0.97
#: Vectors, and queries, that meet in one task at a time.
BLOCK = 1 << 14
#: Columns compared between two tests, and how sure a test must be before it gives up a candidate.
COLUMNS, DOUBT = 16, 2.1


def usable(vector: Column) -> Column:
    """Neither null nor zero, and without null or non-finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1)


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a**2).sum(1)[:, None] - 2 * a @ b.T + (b**2).sum(1)


def centres(sample: np.ndarray, lists: int, rounds: int = 8, seed: int = 0) -> np.ndarray:
    """Centres of so many clusters of the sample, by Lloyd's algorithm."""
    found = sample[np.random.default_rng(seed).permutation(len(sample))[:lists]].copy()
    for _ in range(rounds):
        own = np.concatenate([_squares(part, found).argmin(1) for part in np.array_split(sample, ceil(len(sample) / 4096))])
        size = np.bincount(own, minlength=len(found))
        sums = np.zeros_like(found)
        np.add.at(sums, own, sample)
        found[size > 0] = sums[size > 0] / size[size > 0, None]
    return found


def probes(sample: np.ndarray, middle: np.ndarray, k: int, queries: int = 256) -> int:
    """How many lists to look into, in order of nearness, to meet ``RECALL`` for vectors of the sample.

    The whole table is denser than its sample, so its neighbours lie nearer and in fewer lists.
    """
    asked = sample[:queries]
    near = _squares(asked, sample).argsort(1)[:, 1 : k + 1]
    own = np.concatenate([_squares(part, middle).argmin(1) for part in np.array_split(sample, ceil(len(sample) / 4096))])
    rank = _squares(asked, middle).argsort(1).argsort(1)
    return 1 + int(np.quantile(np.take_along_axis(rank, own[near], 1), RECALL)) if near.size else len(middle)


def scan(query: np.ndarray, vectors: np.ndarray, wanted: int) -> np.ndarray:
    """Rows of the vectors nearest to the query, at least ``wanted`` if there are as many.

    Both are rotated, so a part of the columns is a fair sample of the distance. The first
    rows are compared in full and set the bound; it tightens as further rows come in.
    """
    width, rows, best = vectors.shape[1], np.empty(0, np.int64), np.empty(0, np.float32)
    step = max(4 * wanted, 256)
    for at in range(0, len(vectors), step):
        bound = np.partition(best, wanted - 1)[wanted - 1] if len(best) >= wanted else np.inf
        left, seen = np.arange(at, min(at + step, len(vectors))), np.zeros(min(step, len(vectors) - at), np.float32)
        for first in range(0, width, COLUMNS):
            last = min(first + COLUMNS, width)
            seen = seen + ((vectors[left, first:last] - query[first:last]) ** 2).sum(1)
            allowed = bound * (1 + 1e-5) if last == width else bound * last / width * (1 + DOUBT / sqrt(last)) ** 2
            stays = seen <= allowed
            left, seen = left[stays], seen[stays]
        rows, best = np.concatenate([rows, left]), np.concatenate([best, seen])
        step = min(2 * step, 4096)
    return rows[best <= np.partition(best, wanted - 1)[wanted - 1] * (1 + 1e-5)] if len(best) > wanted else rows


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest vectors found for each query: ``(query_id, rank, vec_id, score)``.

    ``score`` is the Euclidean distance of the original vectors in double precision; ties go
    to the smaller id. A query's own id is no neighbour of it. Vectors that are not
    ``usable``, have no id, or have another length than most take no part, as candidate or
    query. With fewer candidates than ``k``, all are returned.
    """
    own = lambda df: df.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).alias("v")).where(F.col("id").isNotNull() & usable(F.col("v"))).distinct()
    rows = own(vectors)
    lengths = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").head()
    width = lengths["n"] if lengths else 0
    low = Window.partitionBy("v").orderBy("id")
    few = rows.where(F.size("v") == width).withColumn("at", F.row_number().over(low)).where(F.col("at") <= k + 1)
    base = stored(few.groupBy("v").agg(F.sort_array(F.collect_list("id")).alias("ids")))
    asked = own(queries).where(F.size("v") == width)
    distinct = stored(asked.groupBy("v").agg(F.min("id").alias("q")))

    total = base.count()
    sample = base.select("v").orderBy(F.xxhash64("v"), "v").limit(SAMPLE).toArrow()
    if not total or distinct.isEmpty():
        return asked.select(F.col("id").alias("query_id"), F.lit(1).alias("rank"), F.col("id").alias("vec_id"), F.lit(0.0).alias("score")).where(F.lit(False))
    learned = _matrix(sample["v"]).astype(np.float32)
    middle = centres(learned, max(1, min(MOST_LISTS, len(learned) // 8, round(sqrt(total)))))
    probed = probes(learned, middle, k)
    turn = np.linalg.qr(np.random.default_rng(1).standard_normal((width, width)))[0].astype(np.float32)

    def listed(batches):
        for batch in batches:
            if batch.num_rows:
                own = _squares(_matrix(batch.column(0)).astype(np.float32), middle).argmin(1)
                yield pa.record_batch([*batch.columns, pa.array(own.astype(np.int32))], [*batch.schema.names, "list"])

    kind = rows.schema["v"].dataType.simpleString()
    placed = stored(in_batches(base, listed, f"v {kind}, ids array<long>, list int"))
    sizes = np.zeros(len(middle), np.int64)
    for at, n in placed.groupBy("list").count().collect():
        sizes[at] = n

    def visits(queries: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Each query's row with each list it looks into; it goes on beyond the usual number until there are enough candidates."""
        order = _squares(_matrix(queries).astype(np.float32), middle).argsort(1)
        before = np.cumsum(sizes[order], axis=1) - sizes[order]
        row, rank = np.nonzero((np.arange(len(middle)) < probed) | (before <= k))
        return row, order[row, rank]

    def counted(batches):
        visitors = np.zeros(len(middle), np.int64)
        for batch in batches:
            if batch.num_rows:
                visitors += np.bincount(visits(batch.column(0))[1], minlength=len(middle))
        used = np.flatnonzero(visitors)
        yield pa.record_batch([pa.array(used), pa.array(visitors[used])], ["list", "n"])

    def probing(batches):
        for batch in batches:
            if batch.num_rows:
                row, at = visits(batch.column(0))
                yield pa.record_batch([*[c.take(pa.array(row)) for c in batch.columns], pa.array(at.astype(np.int32))], [*batch.schema.names, "list"])

    # Queries may crowd around one centre, so each list is cut by its own numbers of vectors and of queries.
    visitors = np.zeros(len(middle), np.int64)
    for at, n in in_batches(distinct.select("v"), counted, "list long, n long").groupBy("list").agg(F.sum("n")).collect():
        visitors[at] = n
    cut = lambda rows: F.element_at(F.lit(np.maximum(1, -(-rows // BLOCK)).tolist()), F.col("list") + 1).cast("int")
    parts, blocks = cut(sizes), cut(visitors)

    def compared(left: pa.Table, right: pa.Table) -> pa.Table:
        out: list[tuple[int, int, float]] = []
        if len(left) and len(right):
            vectors, ids = _matrix(left["v"]), left["ids"].to_pylist()
            turned, asked = vectors.astype(np.float32) @ turn, _matrix(right["v"])
            for q, query, rotated in zip(right["q"].to_pylist(), asked, asked.astype(np.float32) @ turn, strict=True):
                near = scan(rotated, turned, k + 1)
                exact = np.sqrt(((vectors[near].astype(np.float64) - query.astype(np.float64)) ** 2).sum(1))
                out += [(q, i, d) for d, i in sorted((d, i) for row, d in zip(near.tolist(), exact.tolist(), strict=True) for i in ids[row])[: k + 1]]
        columns = list(zip(*out, strict=True)) or [(), (), ()]
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()), strict=True)], ["q", "vec_id", "score"])

    every = lambda n: F.explode(F.sequence(F.lit(0), n - 1))
    candidates = placed.withColumn("part", F.pmod(F.xxhash64("v"), parts).cast("int")).withColumn("block", every(blocks))
    looks = in_batches(distinct, probing, f"v {kind}, q long, list int")
    looks = looks.withColumn("part", every(parts)).withColumn("block", F.pmod(F.xxhash64("q"), blocks).cast("int"))
    keys = ["list", "part", "block"]
    found = candidates.groupBy(*keys).cogroup(looks.groupBy(*keys)).applyInArrow(compared, "q long, vec_id long, score double")

    order = Window.partitionBy("q").orderBy("score", "vec_id")
    best = found.withColumn("at", F.row_number().over(order)).where(F.col("at") <= k + 1)
    best = best.groupBy("q").agg(F.sort_array(F.collect_list(F.struct("score", "vec_id"))).alias("near"))
    named = asked.join(distinct, "v").select("id", "q").join(best, "q")
    others = F.slice(F.filter("near", lambda e: e["vec_id"] != F.col("id")), 1, k)
    return named.select(F.col("id").alias("query_id"), F.posexplode(others).alias("at", "e")).select("query_id", (F.col("at") + 1).alias("rank"), F.col("e.vec_id").alias("vec_id"), F.col("e.score").alias("score"))
