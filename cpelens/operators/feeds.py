"""Structure checks and profiles of the delivered feed items."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cpelens.functions.names import NAME_TOKENS, plain_tokens
from cpelens.operators import items as I
from cpelens.operators import trees


def feed_completeness(feed_files: DataFrame, items: DataFrame) -> DataFrame:
    """Per feed name in either table: listed, delivered rows, distinct ids, complete."""
    per = items.groupBy("feed_name", "cve_id").agg(F.count(F.lit(1)).alias("n"))
    delivered = per.groupBy("feed_name").agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_ids"))
    listed = feed_files.select("feed_name").distinct().withColumn("listed", F.lit(True))
    j = listed.join(delivered, "feed_name", "full_outer")
    rows = F.coalesce("rows", F.lit(0)).cast("bigint")
    is_listed = F.coalesce("listed", F.lit(False))
    return j.select(
        "feed_name",
        is_listed.alias("listed"),
        rows.alias("rows"),
        F.coalesce("distinct_ids", F.lit(0)).cast("bigint").alias("distinct_ids"),
        (is_listed & (rows > 0)).alias("complete"),
    )


def _string_uris(node_matches):
    return F.filter(node_matches, lambda m: F.coalesce(F.schema_of_variant(F.try_variant_get(m, "$.cpe23Uri", "variant")) == "STRING", F.lit(False)))


def node_facts(items: DataFrame, keys: list[str]) -> DataFrame:
    """Per reached node: keys, root_pos, depth, is_leaf and structural facts.

    ``children_array``/``match_array`` say whether those keys hold arrays;
    ``matches`` and ``string_uris`` count the elements of a leaf's ``cpe_match``
    and those with a string ``cpe23Uri``; ``operator`` is the node's operator.
    """
    nodes = trees.reached_nodes(items, keys)
    node = F.col("node")
    m = trees.matches(node)
    leaf = F.col("is_leaf")
    return nodes.select(
        *keys,
        "root_pos",
        "depth",
        "is_leaf",
        trees.children(node).isNotNull().alias("children_array"),
        m.isNotNull().alias("match_array"),
        F.when(leaf, F.coalesce(F.array_size(m), F.lit(0))).otherwise(0).alias("matches"),
        F.when(leaf, F.coalesce(F.array_size(_string_uris(m)), F.lit(0))).otherwise(0).alias("string_uris"),
        F.try_variant_get(node, "$.operator", "string").alias("operator"),
    )


def feed_gaps(items: DataFrame, feed_files: DataFrame) -> DataFrame:
    """Structural gaps met by the feed walk, per yearly feed file and kind: feed_name, kind, count."""
    yearly = I.yearly_items(items, ["nodes_json"])
    no_nodes = yearly.where(F.col("nodes_json").isNull()).groupBy("feed_name").agg(F.count(F.lit(1)).alias("count")).withColumn(
        "kind", F.lit("item_without_nodes")
    )
    facts = node_facts(yearly.where(F.col("nodes_json").isNotNull()), ["feed_name"] + [k for k in I.ROW_KEY if k != "feed_name"])
    per_node = facts.groupBy("feed_name").agg(
        F.count(F.when(~F.col("children_array"), 1)).alias("children_not_array"),
        F.count(F.when(F.col("is_leaf") & ~F.col("match_array"), 1)).alias("cpe_match_not_array"),
        F.sum(F.col("matches") - F.col("string_uris")).alias("match_without_uri"),
    )
    roots = facts.groupBy(*I.ROW_KEY, "root_pos").agg(F.sum("string_uris").alias("u"))
    empty_roots = roots.where(F.col("u") == 0).groupBy("feed_name").agg(F.count(F.lit(1)).alias("count")).withColumn(
        "kind", F.lit("root_without_names")
    )
    kinds = ["children_not_array", "cpe_match_not_array", "match_without_uri"]
    stacked = per_node.select(
        "feed_name",
        F.explode(F.array(*[F.struct(F.lit(k).alias("kind"), F.col(k).cast("bigint").alias("count")) for k in kinds])).alias("r"),
    ).select("feed_name", "r.kind", "r.count")
    delivered = yearly.select("feed_name").distinct()
    missing = (
        feed_files.where(F.col("kind") == "yearly")
        .select("feed_name")
        .distinct()
        .join(delivered, "feed_name", "left_anti")
        .select("feed_name", F.lit("feed_without_items").alias("kind"), F.lit(1).cast("bigint").alias("count"))
    )
    out = (
        no_nodes.select("feed_name", "kind", "count")
        .unionByName(empty_roots.select("feed_name", "kind", "count"))
        .unionByName(stacked)
        .unionByName(missing)
    )
    return out.where(F.col("count") > 0)


def node_tree_profile(items: DataFrame) -> DataFrame:
    """Per feed file: items, roots, nodes, leaves, deepest level, AND roots, leaf matches."""
    rows = I.distinct_rows(items, ["nodes_json"]).where(F.col("nodes_json").isNotNull())
    per_items = rows.groupBy("feed_name").agg(F.count(F.lit(1)).alias("items"))
    facts = node_facts(rows, I.ROW_KEY)
    per_nodes = facts.groupBy("feed_name").agg(
        F.count(F.when(F.col("depth") == 1, 1)).alias("roots"),
        F.count(F.lit(1)).alias("nodes"),
        F.count(F.when(F.col("is_leaf"), 1)).alias("leaves"),
        F.max("depth").cast("int").alias("max_depth"),
        F.count(F.when((F.col("depth") == 1) & (F.col("operator") == "AND"), 1)).alias("and_roots"),
        F.sum("matches").cast("bigint").alias("matches"),
    )
    j = per_items.join(per_nodes, "feed_name", "left_outer")
    zero = F.lit(0).cast("bigint")
    return j.select(
        "feed_name",
        "items",
        F.coalesce("roots", zero).alias("roots"),
        F.coalesce("nodes", zero).alias("nodes"),
        F.coalesce("leaves", zero).alias("leaves"),
        "max_depth",
        F.coalesce("and_roots", zero).alias("and_roots"),
        F.coalesce("matches", zero).alias("matches"),
    )


def validate_feed_items(items: DataFrame) -> DataFrame:
    """Item versions that cannot be loaded as they are: cve_id, feed_name, last_modified, reason."""
    rows = I.distinct_rows(items, ["nodes_json"])
    missing = rows.where(F.col("nodes_json").isNull()).select("cve_id", "feed_name", "last_modified", F.lit("nodes_missing").alias("reason"))
    m = trees.leaf_matches(rows.where(F.col("nodes_json").isNotNull()), I.ROW_KEY)
    no_uri = m.where(~F.col("uri_ok")).select("cve_id", "feed_name", "last_modified", F.lit("match_without_uri").alias("reason"))
    short = m.where(F.col("uri_ok") & (F.size(plain_tokens(F.col("uri"))) < NAME_TOKENS)).select(
        "cve_id", "feed_name", "last_modified", F.lit("short_name").alias("reason")
    )
    return missing.unionByName(no_uri).unionByName(short).distinct()


def feed_item_changes(items: DataFrame) -> DataFrame:
    """Names added or removed between consecutive versions of each vulnerability.

    A version is a distinct last_modified of an id, represented by its row with the
    largest ingested_at, ties by content. Versions are numbered per id after that reduction, so the
    window only orders an id's distinct versions, not its raw deliveries.
    """
    versions = items.groupBy("cve_id", "last_modified").agg(F.max_by("nodes_json", F.struct("ingested_at", I.row_digest())).alias("nodes_json"))
    w = Window.partitionBy("cve_id").orderBy("last_modified")
    numbered = versions.withColumn("v", F.row_number().over(w))
    present = numbered.where(F.col("nodes_json").isNotNull())
    m = trees.item_matches(present, ["cve_id", "v"])
    names = m.select("cve_id", "v", F.col("uri").alias("name")).distinct()
    stamps = numbered.select("cve_id", "v", "last_modified")
    cur = names.withColumn("_cur", F.lit(True))
    prev = names.select("cve_id", (F.col("v") + 1).alias("v"), "name").withColumn("_prev", F.lit(True))
    j = cur.join(prev, ["cve_id", "v", "name"], "full_outer").join(stamps, ["cve_id", "v"])
    change = F.when(F.col("_prev").isNull(), "added").when(F.col("_cur").isNull(), "removed")
    return j.where(F.col("v") >= 2).select("cve_id", "last_modified", "name", change.alias("change")).where(F.col("change").isNotNull())
