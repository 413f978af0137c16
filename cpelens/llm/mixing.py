"""Mixing sources to target weights by Pareto order sampling.

A source whose target is ``r`` times its size contributes every document ``floor(r)``
times for certain. For the rest, documents are ranked by random odds divided by the odds
of being included, and the first ones that fill the remaining words are taken once more.
The odds of a document grow with its size, relative to the mean of its source: what is
taken beyond whole copies then comes in long, connected texts rather than in many scraps.
Each rank comes from a hash of the document itself, so reruns agree and any task can
decide about a document on its own, given its source's cut-off.

The cut-off is found without sorting a source: documents are counted into rank bins, and
only the bin in which the words run out is ordered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cpelens.llm.columns import fresh
from cpelens.llm.graph import stored

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
BINS = 1 << 16
#: A table of sources up to this long is sent to every task; a longer one is joined by shuffling.
BROADCAST_SOURCES = 50_000


def size(text: Column) -> Column:
    """Number of words."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Adds ``target`` to a table of ``(source, source_size)``.

    Sources in code-point order, null last, take the weights in turn and share the words
    of all sources. No target exceeds ``most`` times its source; the excess is shared by
    weight among the others. That settles at one level of words per unit of weight: with
    sources ordered by the level at which they fill up, it is the first level that the
    next source does not reach. One row per source, so a single window can order them.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    room = F.col("source_size") * most
    weighed = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")).cast("double"))
    filling = Window.orderBy(room / F.col("weight"), F.col("source").asc_nulls_last())
    before, every = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(every) - F.coalesce(F.sum(room).over(before), F.lit(0))) / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    levels = weighed.withColumn("level", level).withColumn("holds", F.col("level") * F.col("weight") <= room)
    settled = F.min(F.when(F.col("holds"), F.struct(room / F.col("weight"), "level"))).over(Window.partitionBy())["level"]
    return levels.withColumn("settled", settled).select(*sizes.columns, F.least(room.cast("double"), F.coalesce(F.col("settled") * F.col("weight"), room.cast("double"))).alias("target"))


def _ranked(rows: DataFrame) -> DataFrame:
    """Adds the Pareto rank (smaller is taken first) and its bin; needs ``part``, ``mean``, ``size`` and ``draw``.

    A document of mean size has the odds at which its source's missing part is filled.

    The odds lie in (0, oo); their share ``q / (1 + q)`` keeps the order and can be binned.
    """
    chance = (F.shiftrightunsigned("draw", 11) + 0.5) / float(1 << 53)
    included = F.col("part") / (1 - F.col("part")) * F.col("size") / F.col("mean")
    odds = (chance / (1 - chance)) / included
    # A text without words adds nothing, so it comes last.
    share = F.when((F.col("part") > 0) & (F.col("size") > 0), odds / (1 + odds)).otherwise(F.lit(1.0))
    return rows.withColumn("rank", F.struct(share.alias("share"), F.col("draw").alias("draw"))).withColumn("bin", F.floor(share * BINS).cast("int"))


def cut_offs(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """For each source of ``(source, size, draw)``: its target, its whole copies, and which ranks get one more.

    Ranks up to ``last`` do, and the rank ``extra``: the one document further down whose
    size comes nearest the words still missing, if it brings the source nearer its target.
    """
    sizes = stored(sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.avg("size").alias("mean")))
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    plan = stored(targets(sizes, weights, most).withColumn("whole", F.floor(ratio + 1e-12)).withColumn("part", F.greatest(ratio - F.col("whole"), F.lit(0.0))).withColumn("left", F.col("target") - F.col("whole") * F.col("source_size")))
    ranked = _ranked(with_sources(sized, plan.select("source", "part", "mean", "left"))).where("part > 0")

    bins = ranked.groupBy("source", "left", "bin").agg(F.sum("size").alias("size"))
    upto = F.sum("size").over(Window.partitionBy("source").orderBy("bin"))
    full = bins.withColumn("upto", upto).where(F.col("upto") > F.col("left")).groupBy("source").agg(F.min(F.struct("bin", (F.col("upto") - F.col("size")).alias("before"))).alias("edge"))
    edge = stored(full.select("source", F.col("edge.bin").alias("edge_bin"), F.col("edge.before").alias("before")))

    placed = with_sources(ranked, edge)
    in_edge = placed.where("bin = edge_bin").withColumn("taken", F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("rank")))
    last = in_edge.where("taken <= left").groupBy("source").agg(F.max("rank").alias("last"), F.max("taken").alias("taken"))
    reached = stored(edge.join(last, edge["source"].eqNullSafe(last["source"]), "left").select(edge["source"], F.coalesce("last", F.struct((F.col("edge_bin") / BINS).alias("share"), F.lit(-(1 << 63)).alias("draw"))).alias("last"), F.coalesce("taken", "before").alias("taken")))

    missing = F.col("left") - F.col("taken")
    off = F.abs(F.col("size") - missing)
    extra = with_sources(ranked, reached).where((F.col("rank") > F.col("last")) & (off < missing)).groupBy("source").agg(F.min(F.struct(off.alias("off"), F.col("rank").alias("rank")))["rank"].alias("extra"))
    found = reached.join(extra, reached["source"].eqNullSafe(extra["source"]), "left").select(reached["source"], "last", "extra")
    return stored(plan.join(found, plan["source"].eqNullSafe(found["source"]), "left").select(plan["source"], "source_size", "target", "mean", "whole", "part", "last", "extra"))


def with_sources(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Rows joined to a stored table with one row per source, matching null to null."""
    few = sources.count() <= BROADCAST_SOURCES
    renamed = sources.withColumnRenamed("source", "_of")
    return rows.join(F.broadcast(renamed) if few else renamed, rows["source"].eqNullSafe(renamed["_of"])).drop("_of")


def _sized(docs: DataFrame, text: str, doc_id: str, source: str, seed: int) -> list[Column]:
    return [F.col(source).cast("string").alias("source"), size(F.col(text)).alias("size"), F.xxhash64(F.lit(seed), F.col(doc_id), F.col(text)).alias("draw")]


def _copies(sized: DataFrame, cuts: DataFrame) -> DataFrame:
    again = (F.col("part") > 0) & ((F.col("rank") <= F.col("last")) | (F.col("rank") == F.coalesce("extra", F.struct(F.lit(-1.0).alias("share"), F.lit(0).cast("long").alias("draw")))))
    return _ranked(with_sources(sized, cuts)).withColumn("copies", (F.col("whole") + F.coalesce(again, F.lit(False)).cast("long")).cast("long"))


def mix(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", source: str = "source", weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES, seed: int = 0) -> DataFrame:
    """How often each document enters the mix, and its words there.

    A null text has no words, null is a source of its own, and identical rows are decided
    alike. Texts are read once; the rest works on a few numbers per document.
    """
    sized = stored(docs.select(F.col(doc_id).alias("doc_id"), *_sized(docs, text, doc_id, source, seed)))
    chosen = _copies(sized, cut_offs(sized, weights, most))
    return chosen.select("doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))


def mixed(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", source: str = "source", weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES, seed: int = 0) -> DataFrame:
    """The mix itself: documents with all their columns, each as often as it is taken."""
    row = fresh(docs, "_row")
    whole = docs.select(F.struct("*").alias(row), *_sized(docs, text, doc_id, source, seed))
    cuts = cut_offs(stored(whole.drop(row)), weights, most)
    return _copies(whole, cuts).where("copies > 0").select(row, F.explode(F.sequence(F.lit(1), F.col("copies")))).select(f"{row}.*")
