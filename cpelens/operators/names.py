"""Build the two name tables and the rows they reject.

*Dictionary names* are the values of every attribute of every ``cpe23-item`` of the
dictionary (deprecated entries included). *Feed names* are the ``cpe23Uri`` values the
configuration-tree walk reaches in the distinct rows of the yearly feeds; an item with
a reached match lacking a string ``cpe23Uri`` contributes nothing. Each name is split
into the eleven table columns (see ``cpelens.functions.names``); names with fewer than
thirteen tokens go to a quarantine instead of the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cpelens.functions.names import (
    NAME_TOKENS,
    PLAIN_POSITIONS,
    SPEC_POSITIONS,
    name_columns,
    plain_tokens,
    spec_tokens,
    triple_columns,
)
from cpelens.operators import items as I
from cpelens.operators import trees
from cpelens.schemas import NAME_COLUMNS


def cpe_columns(df: DataFrame, col: str = "uri", dialect: str = "compat", keep: list[str] | None = None) -> DataFrame:
    """Turn a column of 2.3 names into the eleven name-table columns.

    ``dialect="compat"`` splits on every ':' and keeps names of thirteen tokens or
    more (later tokens dropped), with token 10 in target_hw and 11 in target_sw.
    ``dialect="spec"`` honours backslash escapes, keeps names of exactly thirteen
    tokens and uses the specification's target order. ``keep`` columns ride along.
    """
    keep = keep or []
    if dialect == "compat":
        tokens, positions = plain_tokens(F.col(col)), PLAIN_POSITIONS
    elif dialect == "spec":
        tokens, positions = spec_tokens(F.col(col)), SPEC_POSITIONS
    else:
        raise ValueError(f"unknown dialect {dialect!r}")
    staged = df.select(*keep, tokens.alias("_t"))
    size = F.size("_t")
    ok = size >= NAME_TOKENS if dialect == "compat" else size == NAME_TOKENS
    return staged.where(ok).select(*keep, *name_columns(F.col("_t"), positions))


def dictionary_values(dictionary: DataFrame) -> DataFrame:
    """One row per attribute of a ``cpe23-item``: item_no, attr_pos (1-based), attr, value."""
    return dictionary.select("item_no", F.posexplode("cpe23_attrs").alias("_p", "_a")).select(
        "item_no",
        (F.col("_p") + 1).alias("attr_pos"),
        F.col("_a.name").alias("attr"),
        F.col("_a.value").alias("value"),
    )


def dictionary_names(dictionary: DataFrame, dialect: str = "compat", keep: list[str] | None = None) -> DataFrame:
    """The dictionary names table: one row per loadable attribute value."""
    values = dictionary_values(dictionary).withColumnRenamed("value", "uri")
    return cpe_columns(values, "uri", dialect, keep)


def dictionary_quarantine(dictionary: DataFrame) -> DataFrame:
    """Attribute values that are not loaded: item_no, value and reason."""
    values = dictionary_values(dictionary)
    short = F.size(plain_tokens(F.col("value"))) < NAME_TOKENS
    return values.where(F.col("value").isNull() | short).select(
        "item_no",
        "value",
        F.when(F.col("value").isNull(), "null_value").otherwise("short_name").alias("reason"),
    )


def dictionary_triples(dictionary: DataFrame) -> DataFrame:
    """part, vendor and product of every loadable dictionary name (repeats kept)."""
    values = dictionary_values(dictionary)
    t = plain_tokens(F.col("value"))
    return values.where(F.size(t) >= NAME_TOKENS).select(*triple_columns(t))


def walked_yearly(items: DataFrame, keep: list[str] | None = None, distinct: bool = True) -> DataFrame:
    """Distinct yearly rows with their reached matches.

    The walk runs before the deduplicating shuffle, in the scan stage, so it is
    spread over the input splits, and the shuffle carries the compact match arrays
    instead of the tree text. The deduplication is an aggregate with map-side
    combining, so even a very large group of copies of one row is reduced in each
    task before the shuffle; ``distinct=False`` keeps repeated rows. Columns:
    ``ROW_KEY``, ``keep``, ``_null`` (nodes missing), ``_bad`` (nodes that are no JSON
    array) and ``_m`` (the reached matches).
    """
    keep = [c for c in (keep or []) if c not in I.ROW_KEY]
    yearly = I.with_row_hash(items.where(F.col("feed_name") != F.lit(I.MODIFIED_FEED)))
    walked = trees.with_matches(yearly.select(*I.ROW_KEY, *keep, "nodes_json"))
    bad = F.when(F.size("_m") == 0, trees.unreadable(F.col("nodes_json"))).otherwise(F.lit(False))
    rows = walked.select(*I.ROW_KEY, *keep, F.col("nodes_json").isNull().alias("_null"), bad.alias("_bad"), "_m")
    return rows.distinct() if distinct else rows


def loadable(walked: DataFrame) -> Column:
    """Rows whose names load: nodes present and every reached match has a string uri."""
    return ~F.col("_null") & F.forall("_m", lambda x: x["uri_ok"])


def loadable_matches() -> Column:
    """``_m`` when the row loads, else no matches.

    The test sits inside the generator's argument rather than in a filter: a
    filter on the walked matches would be pushed below the projection computing
    them, with the walk substituted into it, and the walk would run twice.
    """
    return F.when(loadable(None), F.col("_m")).otherwise(F.array().cast(trees.MATCH_TYPE))


def feed_uris(items: DataFrame, keep: list[str] | None = None, walked: DataFrame | None = None) -> DataFrame:
    """Feed names before splitting: one row per reached match of a loadable yearly item.

    Columns: the item key (``ROW_KEY``), ``keep`` columns and the match fields of
    ``trees.tree_matches`` (``uri`` and friends). ``walked`` may pass the output of
    ``walked_yearly`` computed once for several uses.
    """
    keep = [c for c in (keep or []) if c not in I.ROW_KEY]
    w = walked if walked is not None else walked_yearly(items, keep)
    return w.select(*I.ROW_KEY, *keep, F.inline(loadable_matches()))


def feed_names(items: DataFrame, dialect: str = "compat", keep: list[str] | None = None, walked: DataFrame | None = None) -> DataFrame:
    """The feed names table: one row per feed name, repeats kept."""
    return cpe_columns(feed_uris(items, keep, walked), "uri", dialect, keep)


def feed_triples(items: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """part, vendor and product of every loadable feed name (repeats kept)."""
    uris = feed_uris(items, keep)
    t = plain_tokens(F.col("uri"))
    return uris.where(F.size(t) >= NAME_TOKENS).select(*(keep or []), *triple_columns(t))


def feed_quarantine(items: DataFrame, walked: DataFrame | None = None) -> DataFrame:
    """Yearly items and names that are not loaded: cve_id, feed_name, reason, value.

    Reasons: ``nodes_missing`` (null nodes), ``nodes_unreadable`` (nodes that are
    broken JSON, nested too deep, or no array), ``match_without_uri`` (a reached match
    without a string ``cpe23Uri``; the whole item is rejected) and ``short_name``
    (a name under thirteen tokens; only that name is rejected). One pass: each row
    yields its own quarantine records.
    """
    w = walked if walked is not None else walked_yearly(items)
    record = "struct<reason:string,value:string>"
    none = F.lit(None).cast("string").alias("value")
    short = F.transform(
        F.filter("_m", lambda x: F.size(plain_tokens(x["uri"])) < NAME_TOKENS),
        lambda x: F.struct(F.lit("short_name").alias("reason"), x["uri"].alias("value")),
    )
    records = (
        F.when(F.col("_null"), F.array(F.struct(F.lit("nodes_missing").alias("reason"), none)))
        .when(F.col("_bad"), F.array(F.struct(F.lit("nodes_unreadable").alias("reason"), none)))
        .when(F.exists("_m", lambda x: ~x["uri_ok"]), F.array(F.struct(F.lit("match_without_uri").alias("reason"), none)))
        .otherwise(short.cast(f"array<{record}>"))
    )
    return w.select("cve_id", "feed_name", F.inline(records))


def load_audit(items: DataFrame) -> DataFrame:
    """What became of the distinct yearly items: feed_name, outcome, items, names, short_names.

    The outcome is the first that applies of ``nodes_missing``, ``nodes_invalid`` (broken
    JSON, nested too deep, or no array), ``match_without_uri``, ``without_names`` (no match
    reached) and ``loaded``. ``names`` counts the names loaded, ``short_names`` those under
    thirteen tokens, which are not; both are 0 for items that are not loaded.
    """
    outcome = (
        F.when(F.col("_null"), "nodes_missing")
        .when(F.col("_bad"), "nodes_invalid")
        .when(F.exists("_m", lambda x: ~x["uri_ok"]), "match_without_uri")
        .when(F.size("_m") == 0, "without_names")
        .otherwise("loaded")
    )
    short = F.size(F.filter("_m", lambda x: F.size(plain_tokens(x["uri"])) < NAME_TOKENS))
    rows = walked_yearly(items).select("feed_name", outcome.alias("outcome"), F.size("_m").alias("reached"), short.alias("short"))
    loaded = F.col("outcome") == "loaded"
    return rows.groupBy("feed_name", "outcome").agg(
        F.count(F.lit(1)).alias("items"),
        F.sum(F.when(loaded, F.col("reached") - F.col("short")).otherwise(0)).alias("names"),
        F.sum(F.when(loaded, F.col("short")).otherwise(0)).alias("short_names"),
    )


#: Item columns the current-mention views carry along with each name.
MENTION_ITEM_COLUMNS = [
    "published",
    "last_modified",
    "ingested_at",
    "cwe_ids",
    "cvss3_base_score",
    "cvss3_severity",
    "description",
]


def current_matches(items: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Reached matches of the current version of every vulnerability.

    Every delivered row is walked in the scan stage (spread over the input
    splits); the newest version per id is then chosen with its matches. Items with
    null nodes, or with a reached match lacking a string ``cpe23Uri``, yield
    nothing. Columns: cve_id, ``carry`` item columns and the match fields.
    """
    carry = list(carry if carry is not None else ["published"])
    payload = [c for c in carry if c not in ("last_modified", "ingested_at")]
    base = items.select("cve_id", "last_modified", "ingested_at", "nodes_json", *payload, I.row_digest().alias("_digest"))
    walked = trees.with_matches(base).withColumn("_null", F.col("nodes_json").isNull()).drop("nodes_json")
    latest = I.latest_items(walked, ["cve_id", "last_modified", "ingested_at", *payload, "_null", "_m"])
    return latest.select("cve_id", *carry, F.inline(loadable_matches()))


def current_mentions(items: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Platform mentions of current versions, with their triple.

    One row per reached match whose name has at least thirteen tokens: cve_id,
    ``carry`` columns, name (raw ``cpe23Uri``), part, vendor, product, vulnerable.
    """
    carry = list(carry if carry is not None else ["published"])
    m = current_matches(items, carry)
    t = plain_tokens(F.col("uri"))
    return m.where(F.size(t) >= NAME_TOKENS).select(
        "cve_id", *carry, F.col("uri").alias("name"), *triple_columns(t), "vulnerable"
    )


__all__ = [
    "NAME_COLUMNS",
    "cpe_columns",
    "current_matches",
    "current_mentions",
    "dictionary_names",
    "dictionary_quarantine",
    "dictionary_triples",
    "dictionary_values",
    "feed_names",
    "feed_quarantine",
    "feed_triples",
    "feed_uris",
]
