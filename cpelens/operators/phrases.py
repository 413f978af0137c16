"""Products that free text names: whole phrases of a large table found in many texts.

A phrase is a vendor's words followed by a product's. Looking up every run of words of a
text would be wasteful, so the first two words decide: only where some phrase begins with
them are runs tried, and only of the lengths that such phrases have. A run is then one
exact lookup, however many products a vendor has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def words(text: Column) -> Column:
    """The runs of letters and decimal digits of a text, lower-cased; null has none."""
    found = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"([\p{L}\p{Nd}]+)"), 1)
    return F.transform(found, F.lower)


def _spelled(listed: DataFrame) -> DataFrame:
    """``(vendor, product)`` with their words joined by spaces as ``_v`` and ``_p``; both need a word."""
    each = listed.select("vendor", "product").distinct().select("vendor", "product", F.array_join(words(F.col("vendor")), " ").alias("_v"), F.array_join(words(F.col("product")), " ").alias("_p"))
    return each.where("_v != '' AND _p != ''")


def described(texts: DataFrame, listed: DataFrame, key: str = "cve_id", text: str = "description") -> DataFrame:
    """``(key, vendor, product)`` of the listed products that each text describes, once each.

    A product is described where its vendor's words, directly followed by its own, stand in
    the text. Of phrases that begin at the same word only the longest counts; all vendors
    and products that spell it are given. ``texts`` has one row per key.
    """
    phrases = _spelled(listed).withColumn("phrase", F.concat_ws(" ", "_v", "_p"))
    size = F.size(F.split("phrase", " "))
    lengths = phrases.select(F.substring_index("phrase", " ", 2).alias("start"), size.alias("n")).groupBy("start").agg(F.collect_set("n").alias("lengths"))

    split = texts.select(key, words(F.col(text)).alias("_w"))
    pairs = F.transform(F.sequence(F.lit(1), F.greatest(F.size("_w") - 1, F.lit(1))), lambda at: F.struct(at.alias("at"), F.array_join(F.slice("_w", at, 2), " ").alias("start")))
    begun = split.select(key, F.inline(pairs)).join(lengths, "start").groupBy(key).agg(F.collect_list(F.struct("at", "lengths")).alias("_begun"))
    runs = split.join(begun, key).select(key, "_w", F.inline("_begun")).select(key, "_w", "at", F.explode("lengths").alias("n"))
    runs = runs.where(F.col("at") + F.col("n") - 1 <= F.size("_w")).select(key, "at", "n", F.array_join(F.slice("_w", F.col("at"), F.col("n")), " ").alias("phrase"))

    there = runs.join(phrases.select("phrase").distinct(), "phrase")
    longest = there.withColumn("_most", F.max("n").over(Window.partitionBy(key, "at"))).where("n = _most").select(key, "phrase").distinct()
    return longest.join(phrases, "phrase").select(key, "vendor", "product")


def configured(found: DataFrame, mentions: DataFrame, key: str = "cve_id") -> DataFrame:
    """Adds whether the same item's ``mentions`` name the product too, in words that are the same."""
    spelled = lambda c: F.array_join(words(F.col(c)), " ")
    named = mentions.select(F.col(key).alias("_k"), spelled("vendor").alias("_nv"), spelled("product").alias("_np")).distinct()
    asked = found.withColumn("_v", spelled("vendor")).withColumn("_p", spelled("product"))
    same = (F.col(key) == F.col("_k")) & (F.col("_v") == F.col("_nv")) & (F.col("_p") == F.col("_np"))
    return asked.join(named, same, "left").select(key, "vendor", "product", F.col("_k").isNotNull().alias("configured"))
