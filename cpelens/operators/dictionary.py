"""Checks and views over the product dictionary itself."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cpelens.functions.names import NAME_TOKENS, plain_tokens, token
from cpelens.operators.names import dictionary_values


def first_name(attrs: str = "cpe23_attrs"):
    """Value of the first ``cpe23_attrs`` element whose attribute name is 'name'."""
    return F.get(F.filter(F.col(attrs), lambda a: a["name"] == F.lit("name")), 0)["value"]


def validate_dictionary(dictionary: DataFrame) -> DataFrame:
    """One row per failed shape check per attribute value: item_no, attr_pos, reason, value.

    Checks on the plain split: too_few_tokens (under 13), bad_prefix (tokens 0 and 1
    not 'cpe' and '2.3'), bad_part (token 2 absent or not a, o or h) and empty_token
    (an empty token among the first 13). A null value has no tokens.
    """
    v = dictionary_values(dictionary)
    t = F.coalesce(plain_tokens(F.col("value")), F.array().cast("array<string>"))
    checks = [
        ("too_few_tokens", F.size(t) < NAME_TOKENS),
        ("bad_prefix", ~F.coalesce((token(t, 0) == "cpe") & (token(t, 1) == "2.3"), F.lit(False))),
        ("bad_part", ~F.coalesce(token(t, 2).isin("a", "o", "h"), F.lit(False))),
        ("empty_token", F.exists(F.slice(t, 1, NAME_TOKENS), lambda x: x == F.lit(""))),
    ]
    failed = F.filter(
        F.array(*[F.when(cond, F.lit(reason)) for reason, cond in checks]),
        lambda r: r.isNotNull(),
    )
    return v.select("item_no", "attr_pos", F.explode(failed).alias("reason"), "value")


def duplicate_names(dictionary: DataFrame) -> DataFrame:
    """Names listed more than once: name, occurrences, item_nos (distinct, ascending).

    Occurrences are counted per (name, item) first, so a name repeated many times
    inside few items is reduced map-side before the per-name grouping.
    """
    v = dictionary_values(dictionary).where(F.col("value").isNotNull())
    per_item = v.groupBy("value", "item_no").agg(F.count(F.lit(1)).alias("n"))
    g = per_item.groupBy("value").agg(F.sum("n").alias("occurrences"), F.sort_array(F.collect_list("item_no")).alias("item_nos"))
    return g.where(F.col("occurrences") >= 2).select(F.col("value").alias("name"), "occurrences", "item_nos")


def legacy_only_items(dictionary: DataFrame) -> DataFrame:
    """Entries without any 2.3 name: item_no, item_name and the first en-US title."""
    no_attrs = F.coalesce(F.size("cpe23_attrs"), F.lit(0)) <= 0
    title = F.get(F.filter("titles", lambda t: t["lang"] == F.lit("en-US")), 0)["text"]
    return dictionary.where(F.col("cpe23_attrs").isNull() | no_attrs).select("item_no", "item_name", title.alias("title"))


def legacy_name_mismatch(dictionary: DataFrame) -> DataFrame:
    """Entries whose legacy name disagrees (lower-cased) with their 2.3 name.

    Legacy fields: part (token 1 less its leading '/'), vendor, product, version
    (tokens 2-4). 2.3 fields: tokens 2-5 of the plain split. Missing tokens compare
    as empty strings. ``mismatched`` lists differing fields in that order.
    """
    name23 = first_name()
    d = dictionary.select("item_no", "item_name", name23.alias("cpe23_name")).where(
        F.col("item_name").isNotNull() & F.col("cpe23_name").isNotNull()
    )
    lt = F.split(F.col("item_name"), ":", -1)
    nt = plain_tokens(F.col("cpe23_name"))

    def part_of(tokens, i):
        return F.lower(F.coalesce(token(tokens, i), F.lit("")))

    legacy = [F.lower(F.regexp_replace(F.coalesce(token(lt, 1), F.lit("")), "^/", ""))] + [part_of(lt, i) for i in (2, 3, 4)]
    modern = [part_of(nt, i) for i in (2, 3, 4, 5)]
    fields = ["part", "vendor", "product", "version"]
    diffs = F.filter(F.array(*[F.when(a != b, F.lit(f)) for f, a, b in zip(fields, legacy, modern)]), lambda x: x.isNotNull())
    return d.select("item_no", "item_name", "cpe23_name", diffs.alias("mismatched")).where(F.size("mismatched") > 0)


def deprecated_entries(dictionary: DataFrame) -> DataFrame:
    """Deprecated entries with each named replacement and whether the dictionary has it."""
    dep = dictionary.where(F.col("deprecated") == F.lit(True)).select(
        "item_no", first_name().alias("name"), "deprecation_date", "deprecated_by"
    )
    with_repl = dep.where(F.coalesce(F.size("deprecated_by"), F.lit(0)) > 0).select(
        "item_no", "name", "deprecation_date", F.posexplode("deprecated_by").alias("_p", "replacement")
    ).select("item_no", (F.col("_p") + 1).cast("int").alias("position"), "name", "deprecation_date", "replacement")
    without = dep.where(F.coalesce(F.size("deprecated_by"), F.lit(0)) <= 0).select(
        "item_no", F.lit(None).cast("int").alias("position"), "name", "deprecation_date", F.lit(None).cast("string").alias("replacement")
    )
    names = dictionary_values(dictionary).where(F.col("value").isNotNull()).select(F.col("value").alias("replacement")).distinct()
    known = names.withColumn("_found", F.lit(True))
    rows = with_repl.unionByName(without)
    j = rows.join(known, "replacement", "left_outer")
    found = F.when(F.col("replacement").isNull(), F.lit(None).cast("boolean")).otherwise(F.coalesce("_found", F.lit(False)))
    return j.select("item_no", "position", "name", "deprecation_date", "replacement", found.alias("replacement_found"))


def deprecated_names(dictionary: DataFrame) -> DataFrame:
    """Deprecated 2.3 names with their replacements: name, replacements (distinct, ascending)."""
    dep = dictionary.where(F.col("deprecated") == F.lit(True)).select(first_name().alias("name"), "deprecated_by")
    dep = dep.where(F.col("name").isNotNull())
    pairs = dep.select("name", F.explode_outer("deprecated_by").alias("r"))
    return pairs.groupBy("name").agg(F.sort_array(F.collect_set("r")).alias("replacements"))
