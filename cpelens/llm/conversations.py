"""The prefix trie of conversations: which beginnings they share, and what sharing saves.

A node is a distinct sequence of first turns. It is known by a 128-bit digest that joins
one hash per place and turn, so the digests of all beginnings of a conversation come
from a running exclusive-or, and no task has to hold a conversation. Conversations are
cut into blocks by a range partitioning; what earlier blocks add up to is carried over.

Totals over subtrees are rolled up in bands of equal depth. Each node adds its own
values to its ancestors within its band. Then, from the deepest band up, the completed
totals of band roots are added to their ancestors in the band above. With a band height
near the square root of the depth, both the rows of the first step and the number of
rounds of the second stay small. A beginning that only one conversation has is a plain
chain with one leaf and nothing to save, so it only counts as a leaf of its parent.
"""

from __future__ import annotations

import hashlib
import math
import uuid
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cpelens.llm.columns import in_batches
from cpelens.llm.graph import stored
from cpelens.session import shared_dir

KEY = ["a", "b"]


def _carried(totals: DataFrame, **sums: Column) -> DataFrame:
    """Per conversation and block, what its earlier blocks add up to; no row for a first block.

    A block goes on with at most one conversation of an earlier one, so there are at most as many rows as blocks.
    """
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    rows = totals.select("conv_id", "block", F.lag("block").over(Window.partitionBy("conv_id").orderBy("block")).alias("_later"), *[c.over(before).alias(name) for name, c in sums.items()])
    return F.broadcast(rows.where(F.col("_later").isNotNull()).drop("_later"))


def numbered(turns: DataFrame) -> DataFrame:
    """``(conv_id, place, role, text, block)``: turns with their place in their conversation, from 1.

    Turns are ordered by ``turn``, null first; equal ones by role and then text. Null roles
    and texts are empty. However long a conversation is, its turns are spread over blocks.
    """
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")])
    spread = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = stored(rows.repartitionByRange(spread, "conv_id", "turn", "role", F.substring("text", 1, 64)).withColumn("block", F.spark_partition_id()))
    here = ranged.withColumn("place", F.row_number().over(Window.partitionBy("conv_id", "block").orderBy("turn", "role", "text")).cast("long"))
    earlier = _carried(ranged.groupBy("conv_id", "block").agg(F.count("*").alias("n")), before=F.sum("n"))
    return here.join(earlier, ["conv_id", "block"], "left").select("conv_id", (F.col("place") + F.coalesce("before", F.lit(0))).alias("place"), "role", "text", "block")


def _beginnings(turns: DataFrame) -> DataFrame:
    """One row per turn: conversation, depth, the digest ``a, b`` of the turns so far, that of the turns before, and the turn's length."""
    turn = F.xxhash64("role", "text"), F.xxhash64(F.lit(1), "text", "role")
    slim = numbered(turns).select("conv_id", "block", "place", F.length("text").cast("long").alias("chars"), turn[0].alias("s"), turn[1].alias("t"))
    placed = stored(slim.select("conv_id", "block", "place", "chars", F.xxhash64("place", "s", "t").alias("s"), F.xxhash64("t", "place", "s").alias("t")))
    both = placed.groupBy("conv_id", "block").agg(F.bit_xor("s").alias("s"), F.bit_xor("t").alias("t"))
    earlier = _carried(both, a0=F.bit_xor("s"), b0=F.bit_xor("t"))
    upto = Window.partitionBy("conv_id", "block").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    rows = placed.withColumn("a", F.bit_xor("s").over(upto)).withColumn("b", F.bit_xor("t").over(upto)).join(earlier, ["conv_id", "block"], "left")
    whole = [F.col(k).bitwiseXOR(F.coalesce(f"{k}0", F.lit(0).cast("long"))).alias(k) for k in KEY]
    return rows.select("conv_id", F.col("place").alias("depth"), *whole, "chars", "s", "t").select("conv_id", "depth", *KEY, F.col("a").bitwiseXOR(F.col("s")).alias("up_a"), F.col("b").bitwiseXOR(F.col("t")).alias("up_b"), "chars")


def _joined_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of conversations that end at one node, as text; a long run gives several rows."""
    for batch in batches:
        a, b, conv = (c.to_pylist() for c in batch.columns)
        runs = [(*key, ids[0], ",".join(map(str, ids))) for key, run in groupby(zip(a, b, conv), key=lambda r: r[:2]) for ids in [[r[2] for r in run]]]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*runs), (pa.int64(), pa.int64(), pa.int64(), pa.string()))] if runs else [pa.array([], t) for t in (pa.int64(), pa.int64(), pa.int64(), pa.string())], ["a", "b", "first", "ids"])


def _digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's runs, one after the other; only the hash's state is held."""
    key, state = None, None

    def closed() -> pa.RecordBatch:
        return pa.record_batch([pa.array([key[0]], pa.int64()), pa.array([key[1]], pa.int64()), pa.array([state.hexdigest()])], ["a", "b", "ends_sha256"])

    for batch in batches:
        a, b, _, ids = (c.to_pylist() for c in batch.columns)
        done = []
        for node, text in zip(zip(a, b), ids):
            if node == key:
                state.update(b"," + text.encode())
                continue
            if key is not None:
                done.append(closed())
            key, state = node, hashlib.sha256(text.encode())
        if done:
            yield pa.Table.from_batches(done).combine_chunks().to_batches()[0]
    if key is not None:
        yield closed()


def _end_digests(ends: DataFrame) -> DataFrame:
    """``(a, b, ends_sha256)`` of nodes at which conversations end: the digest of their ids in order."""
    spread = int(ends.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    runs = in_batches(ends.select(*KEY, "conv_id").repartitionByRange(spread, *KEY, "conv_id").sortWithinPartitions(*KEY, "conv_id"), _joined_ids, "a long, b long, first long, ids string")
    return in_batches(runs.repartition(*KEY).sortWithinPartitions(*KEY, "first"), _digests, "a long, b long, ends_sha256 string")


def _rolled_up(shared: DataFrame, beginnings: DataFrame) -> DataFrame:
    """``(a, b, n_leaves, saved_tokens)``: the nodes' own values summed over their subtrees, by depth bands."""
    spark = shared.sparkSession
    deepest = shared.agg(F.max("depth")).first()[0] or 0
    height = max(4, math.isqrt(deepest) + 1)
    band = lambda depth: F.floor(F.col(depth) / height).cast("int")
    to = F.explode(F.sequence(band("depth") * height, F.col("depth"))).alias("to")
    wanted = shared.select("conv_id", to, band("depth").alias("band"), *KEY, "leaves", "saved")
    reached = beginnings.where(F.col("depth") <= deepest).select("conv_id", F.col("depth").alias("to"), F.col("a").alias("over_a"), F.col("b").alias("over_b"), "up_a", "up_b")
    folder = f"{shared_dir(spark).rstrip('/')}/bands-{uuid.uuid4().hex}"
    paths = wanted.join(reached, ["conv_id", "to"]).drop("conv_id")
    paths.write.partitionBy("band").parquet(folder)
    paths = spark.read.schema(paths.schema).parquet(folder)

    over = [F.col("over_a").alias("a"), F.col("over_b").alias("b")]
    sums = [F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved")]
    done, lower = [], None
    for k in reversed(range(deepest // height + 1)):
        here = paths.where(F.col("band") == k)
        added = here.select(*over, "to", "up_a", "up_b", "leaves", "saved")
        if lower is not None:
            roots = lower.where(F.col("to") == (k + 1) * height).groupBy(F.col("up_a").alias("a"), F.col("up_b").alias("b")).agg(*sums)
            added = added.union(here.drop("leaves", "saved").join(roots, KEY).select(*over, "to", "up_a", "up_b", "leaves", "saved"))
        lower = stored(added.groupBy(*KEY, "to", "up_a", "up_b").agg(*sums))
        done.append(lower.select(*KEY, F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens")))
    every = done[0]
    for part in done[1:]:
        every = every.union(part)
    return every


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of conversations, the empty one (depth 0) included.

    ``conv_id`` is the smallest conversation with that beginning and, with ``depth``, names
    the node; ``parent_conv_id`` names its parent. ``n_convs`` counts the conversations that
    begin so, ``n_children`` their different next turns, ``n_leaves`` the nodes below (or
    the node itself) without any. ``saved_tokens`` is what storing each shared turn of the
    subtree once saves, in characters. ``ends_sha256`` is the digest of the ids of the
    conversations that end here, ascending and joined by commas.

    ``turns`` has conv_id, turn, role and text, ordered as ``numbered`` says; rows without a
    conversation are left out. ``conversations`` may name more conv_ids, which have no turns.
    Without any conversation the result is empty.
    """
    beginnings = stored(_beginnings(turns.where("conv_id IS NOT NULL")))
    ids = beginnings.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.select(F.col("conv_id").cast("long")).where("conv_id IS NOT NULL"))
    none = F.lit(0).cast("long")
    starts = ids.distinct().select("conv_id", none.alias("depth"), none.alias("a"), none.alias("b"), F.lit(None).cast("long").alias("up_a"), F.lit(None).cast("long").alias("up_b"), none.alias("chars"))
    beginnings = stored(beginnings.union(starts))

    nodes = stored(beginnings.groupBy(*KEY, "up_a", "up_b", "depth", "chars").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")))
    children = nodes.where("depth > 0").groupBy(F.col("up_a").alias("a"), F.col("up_b").alias("b")).agg(F.count("*").alias("n_children"), F.count_if(F.col("n_convs") == 1).alias("alone"))
    nodes = stored(nodes.join(children, KEY, "left").fillna(0, ["n_children", "alone"]))

    leaves = F.col("alone") + (F.col("n_children") == 0).cast("long")
    shared = nodes.where("n_convs > 1 OR depth = 0").select("conv_id", "depth", *KEY, leaves.alias("leaves"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"))
    last = beginnings.groupBy("conv_id").agg(F.max(F.struct("depth", *KEY)).alias("_end")).select("conv_id", "_end.*")
    parents = nodes.where("n_children > 0").select(F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv_id").alias("parent_conv_id"))
    out = nodes.join(_rolled_up(stored(shared), beginnings), KEY, "left").join(_end_digests(last), KEY, "left").join(parents, ["up_a", "up_b"], "left")
    return out.select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        F.coalesce("n_leaves", F.lit(1)).cast("long").alias("n_leaves"),
        F.coalesce("saved_tokens", F.lit(0)).cast("long").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )
