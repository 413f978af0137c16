"""Walk the configuration trees of vulnerability items.

An item's ``nodes_json`` holds a forest of configuration nodes. A node with a
non-empty ``children`` array stands for its children ("children win": its own
``cpe_match`` is ignored); any other node is a leaf, and the ``cpe23Uri`` of each
element of its ``cpe_match`` array is a platform name.

Trees nest to any depth, which a fixed struct schema cannot express. The text is
parsed once into a VARIANT, and the walk runs inside the row as a fold
(``aggregate``) over tree levels: each step replaces the frontier by the children
of its followed nodes and keeps the nodes it leaves behind. The number of steps is
bounded per row by the text itself: every level below the roots needs one
``children`` key, and such a key appears in the text either literally or with at
least one ``\\u`` escape, so ``1 + count('"children"') + count('\\u')`` steps always
reach the bottom (steps after the frontier empties are no-ops).

Because an item's whole tree stays in its row, per-item decisions (an item with
one bad match loads nothing) need no regrouping shuffle, and everything runs in
the JVM. ``reached_nodes_recursive`` expresses the same walk as a recursive CTE
(one row per node, one job per level); it serves as an independent check.
"""

from __future__ import annotations

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cpelens.session import prepare

_NODE = "array<struct<r:int,d:int,n:variant>>"


def children(node: Column) -> Column:
    """The node's ``children`` as array<variant>; null when missing or not an array."""
    return F.try_variant_get(node, "$.children", "array<variant>")


def matches(node: Column) -> Column:
    """The node's ``cpe_match`` as array<variant>; null when missing or not an array."""
    return F.try_variant_get(node, "$.cpe_match", "array<variant>")


def followed(node: Column) -> Column:
    """True when the walk descends into the node's children (a non-empty array)."""
    return F.coalesce(F.array_size(children(node)), F.lit(0)) > 0


def roots(tree: Column) -> Column:
    """Root nodes of a tree text; empty when null, not valid JSON or not an array."""
    return F.coalesce(F.try_variant_get(F.try_parse_json(tree), "$", "array<variant>"), F.array().cast("array<variant>"))


def unreadable(tree: Column) -> Column:
    """Whether a tree text is there but holds no JSON array that can be parsed."""
    return tree.isNotNull() & F.try_variant_get(F.try_parse_json(tree), "$", "array<variant>").isNull()


def _occurrences(text: Column, needle: str) -> Column:
    return F.floor((F.length(text) - F.length(F.replace(text, F.lit(needle), F.lit("")))) / len(needle))


def depth_bound(tree: Column) -> Column:
    """An upper bound on the depth of the tree in ``tree`` (see the module docs)."""
    return (F.lit(1) + _occurrences(tree, '"children"') + _occurrences(tree, "\\u")).cast("int")


def tree_nodes(tree: Column) -> Column:
    """Every node the walk reaches, as array<struct<r: root position, d: depth, n: node>>."""
    start = F.transform(roots(tree), lambda n, i: F.struct(i.alias("r"), F.lit(1).alias("d"), n.alias("n")))
    init = F.struct(start.alias("f"), F.array().cast(_NODE).alias("a"))

    def step(state, _level):
        below = F.flatten(
            F.transform(
                F.filter(state["f"], lambda x: followed(x["n"])),
                lambda x: F.transform(children(x["n"]), lambda c: F.struct(x["r"].alias("r"), (x["d"] + 1).alias("d"), c.alias("n"))),
            )
        )
        grown = F.struct(below.alias("f"), F.concat(state["a"], state["f"]).alias("a"))
        return F.when(F.size(state["f"]) == 0, state).otherwise(grown)

    return F.aggregate(F.sequence(F.lit(1), depth_bound(tree)), init, step, lambda s: s["a"])


def _uri_ok(m: Column) -> Column:
    return F.coalesce(F.schema_of_variant(F.try_variant_get(m, "$.cpe23Uri", "variant")) == F.lit("STRING"), F.lit(False))


def tree_matches(nodes: Column) -> Column:
    """The ``cpe_match`` elements of the leaves among ``nodes``, with their fields."""

    def fields(x, m, j):
        uri_ok = _uri_ok(m)
        uri_text = F.try_variant_get(m, "$.cpe23Uri", "string")
        return F.struct(
            x["r"].alias("root_pos"),
            x["d"].alias("depth"),
            j.alias("match_pos"),
            F.when(uri_ok, uri_text).alias("uri"),
            uri_text.alias("uri_text"),
            uri_ok.alias("uri_ok"),
            F.try_variant_get(m, "$.vulnerable", "boolean").alias("vulnerable"),
            F.try_variant_get(m, "$.versionStartIncluding", "string").alias("start_including"),
            F.try_variant_get(m, "$.versionStartExcluding", "string").alias("start_excluding"),
            F.try_variant_get(m, "$.versionEndIncluding", "string").alias("end_including"),
            F.try_variant_get(m, "$.versionEndExcluding", "string").alias("end_excluding"),
        )

    leaves = F.filter(nodes, lambda x: ~followed(x["n"]))
    per_leaf = F.transform(leaves, lambda x: F.transform(F.coalesce(matches(x["n"]), F.array().cast("array<variant>")), lambda m, j: fields(x, m, j)))
    return F.flatten(per_leaf)


def reached_nodes(items: DataFrame, keys: list[str], tree: str = "nodes_json") -> DataFrame:
    """One row per reached node: ``keys``, root_pos, depth (roots are 1), node, is_leaf."""
    prepare(items.sparkSession)
    out = items.select(*keys, F.inline(tree_nodes(F.col(tree))))
    out = out.select(*keys, F.col("r").alias("root_pos"), F.col("d").alias("depth"), F.col("n").alias("node"))
    return out.withColumn("is_leaf", ~followed(F.col("node")))


#: Type of the array of reached matches.
MATCH_TYPE = (
    "array<struct<root_pos:int,depth:int,match_pos:int,uri:string,uri_text:string,uri_ok:boolean,vulnerable:boolean,"
    "start_including:string,start_excluding:string,end_including:string,end_excluding:string>>"
)

MATCH_FIELDS = [
    "root_pos",
    "depth",
    "match_pos",
    "uri",
    "uri_text",
    "uri_ok",
    "vulnerable",
    "start_including",
    "start_excluding",
    "end_including",
    "end_excluding",
]


_BUILT: dict[str, tuple[SparkContext, Column]] = {}


def walk(tree: str = "nodes_json") -> Column:
    """The reached matches of the tree in column ``tree`` (an unresolved expression).

    The expression is large, and building it costs many calls into the JVM, so it
    is built once per Spark context and column name and reused by every query.
    """
    context = SparkContext._active_spark_context
    if tree not in _BUILT or _BUILT[tree][0] is not context:
        _BUILT[tree] = context, tree_matches(tree_nodes(F.col(tree)))
    return _BUILT[tree][1]


def with_matches(items: DataFrame, tree: str = "nodes_json", name: str = "_m") -> DataFrame:
    """Add the array of reached matches of each item as column ``name``."""
    return items.withColumn(name, walk(tree))


def leaf_matches(items: DataFrame, keys: list[str], tree: str = "nodes_json") -> DataFrame:
    """One row per reached match of every item (no item is dropped): keys and match fields.

    ``uri`` is the name when ``cpe23Uri`` is a JSON string (else null), ``uri_text``
    is ``cpe23Uri`` as text (numbers included), ``uri_ok`` says it is a string.
    """
    prepare(items.sparkSession)
    return with_matches(items.select(*keys, tree), tree).select(*keys, F.inline("_m"))


def item_matches(items: DataFrame, keys: list[str], tree: str = "nodes_json") -> DataFrame:
    """Reached matches of the items that load whole.

    An item loads only when every match the walk reaches carries a string
    ``cpe23Uri``; one bad match drops all of the item's names. The test runs on the
    item's own row, so no shuffle is involved.
    """
    prepare(items.sparkSession)
    m = with_matches(items.select(*keys, tree), tree)
    # The test is inside the generator's argument: a filter would be pushed below
    # the projection with the walk substituted into it, running the walk twice.
    whole = F.when(F.forall("_m", lambda x: x["uri_ok"]), F.col("_m")).otherwise(F.array().cast(MATCH_TYPE))
    return m.select(*keys, F.inline(whole))


def bad_items(items: DataFrame, keys: list[str], tree: str = "nodes_json") -> DataFrame:
    """Keys of items with a reached match lacking a string ``cpe23Uri``."""
    m = items.select(*keys, F.exists(walk(tree), lambda x: ~x["uri_ok"]).alias("_bad"))
    return m.where("_bad").select(*keys)


def reached_nodes_recursive(items: DataFrame, keys: list[str], tree: str = "nodes_json") -> DataFrame:
    """The same walk as ``reached_nodes``, as a recursive CTE: one row per node, one step per level."""
    prepare(items.sparkSession)
    k = ", ".join("`" + c.replace("`", "``") + "`" for c in keys)
    source = items.select(*keys, roots(F.col(tree)).alias("_roots"))
    walked = items.sparkSession.sql(
        f"""
        WITH RECURSIVE walk AS (
          SELECT {k}, r.root_pos AS root_pos, 1 AS depth, r.node AS node
          FROM {{source}} LATERAL VIEW posexplode(_roots) r AS root_pos, node
          UNION ALL
          SELECT {k}, root_pos, depth + 1 AS depth, c.child AS node
          FROM walk LATERAL VIEW explode(try_variant_get(node, '$.children', 'array<variant>')) c AS child
        )
        SELECT {k}, root_pos, depth, node FROM walk
        """,
        source=source,
    )
    return walked.withColumn("is_leaf", ~followed(F.col("node")))
