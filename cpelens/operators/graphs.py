"""Iterative graph jobs: replacement chains and connected components.

Both run as a loop of DataFrame joins on the driver, one join round per step,
until nothing changes. Each round's result is checkpointed into the session's
shared checkpoint folder, which keeps the lineage (and the plan) short and lets a
lost executor's work be recomputed from the last round rather than from the start.
Only a row count per round reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cpelens.operators.dictionary import first_name
from cpelens.schemas import TRIPLE
from cpelens.session import shared_dir


def _cut(df: DataFrame) -> DataFrame:
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def deprecation_chains(dictionary: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """Resolve each deprecated name to the current names reachable through replacements.

    A name is current when some entry carrying it is not deprecated. Links go from
    the name of each deprecated entry to each of its replacements and are followed
    onward only from names that are not current. A breadth-first search over
    (start, reached) pairs keeps the fewest links per pair and never revisits a
    pair, so cycles end. Columns: name, resolved (ascending), hops (null when none).
    """
    rows = dictionary.select(first_name().alias("name"), "deprecated", "deprecated_by").where(F.col("name").isNotNull())
    current = rows.where(F.col("deprecated").isNull() | (F.col("deprecated") == F.lit(False))).select(F.col("name").alias("node")).distinct()
    current = current.withColumn("_current", F.lit(True))
    dep = rows.where(F.col("deprecated") == F.lit(True))
    starts = dep.select("name").distinct()
    links = dep.select(F.col("name").alias("src"), F.explode("deprecated_by").alias("dst")).where(F.col("dst").isNotNull()).distinct()
    links = _cut(links)

    frontier = _cut(links.select(F.col("src").alias("start"), F.col("dst").alias("node"), F.lit(1).alias("hops")).distinct())
    visited = frontier
    rounds = 0
    while True:
        rounds += 1
        if max_rounds is not None and rounds > max_rounds:
            break
        onward = frontier.join(current, "node", "left_anti")
        step = onward.join(links, onward["node"] == links["src"]).select("start", F.col("dst").alias("node"), (F.col("hops") + 1).alias("hops"))
        step = step.groupBy("start", "node").agg(F.min("hops").alias("hops"))
        new = _cut(step.join(visited.select("start", "node"), ["start", "node"], "left_anti"))
        if new.isEmpty():
            break
        visited = _cut(visited.unionByName(new))
        frontier = new
    reached = visited.join(current, "node").groupBy("start").agg(
        F.sort_array(F.collect_set("node")).alias("resolved"), F.max("hops").cast("int").alias("hops")
    )
    out = starts.join(reached, starts["name"] == reached["start"], "left_outer")
    return out.select(
        "name",
        F.coalesce("resolved", F.array().cast("array<string>")).alias("resolved"),
        "hops",
    )


def connected_components(edges: DataFrame, group: str, vertex_cols: list[str]) -> DataFrame:
    """Components of the graph joining vertices that share a ``group`` value.

    Instead of emitting all vertex pairs within a group, the graph is kept
    bipartite (group - vertex). Labels start as the vertex itself; each round a
    group takes the smallest label of its vertices, each vertex the smallest label
    of its groups, and each vertex then jumps to its label's own label. The loop
    ends when no label changes. Columns: vertex columns, ``label`` (the smallest
    vertex of the component, as a struct) and ``size``.
    """
    v = F.struct(*[F.col(c) for c in vertex_cols])
    e = _cut(edges.select(group, v.alias("v")).distinct())
    labels = _cut(e.select("v").distinct().withColumn("label", F.col("v")))
    while True:
        g = e.join(labels, "v").groupBy(group).agg(F.min("label").alias("glabel"))
        prop = e.join(g, group).groupBy("v").agg(F.min("glabel").alias("cand"))
        nxt = labels.join(prop, "v", "left_outer").select("v", F.least("label", F.coalesce("cand", "label")).alias("label"))
        jump = nxt.select(F.col("v").alias("lv"), F.col("label").alias("ll"))
        nxt = nxt.join(jump, nxt["label"] == jump["lv"], "left_outer").select("v", F.least("label", F.coalesce("ll", "label")).alias("label"))
        nxt = _cut(nxt)
        changed = nxt.join(labels.withColumnRenamed("label", "old"), "v").where(F.col("label") != F.col("old")).limit(1).count()
        labels = nxt
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    out = labels.join(sizes, "label")
    return out.select(*[F.col(f"v.{c}").alias(c) for c in vertex_cols], "label", "size")


def product_components(mentions: DataFrame) -> DataFrame:
    """Triples grouped into components linked by vulnerabilities naming them together."""
    cc = connected_components(mentions.select("cve_id", *TRIPLE), "cve_id", TRIPLE)
    label = F.concat_ws(":", F.col("label.part"), F.col("label.vendor"), F.col("label.product"))
    return cc.select(*TRIPLE, label.alias("component"), F.col("size").cast("bigint"))
