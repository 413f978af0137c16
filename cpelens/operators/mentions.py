"""Analytics over platform mentions.

*Current mentions* are the names reached in the newest version of every
vulnerability (see ``names.current_mentions``); *feed names* are those of the
distinct yearly feed rows. Distinct counts are written as two aggregation levels:
first down to distinct (group, cve_id) with map-side combining, then a count per
group, so a hot vendor or product never ships all its raw rows to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cpelens.operators.catalogs import top_ranked
from cpelens.schemas import TRIPLE


def with_ids(mentions: DataFrame) -> DataFrame:
    """cve_id, published, name, part, vendor, product, vulnerable."""
    return mentions.select("cve_id", "published", "name", *TRIPLE, "vulnerable")


def product_cve_counts(mentions: DataFrame) -> DataFrame:
    """Per triple: distinct current vulnerabilities, earliest published, latest last_modified."""
    per_cve = mentions.groupBy(*TRIPLE, "cve_id").agg(F.min("published").alias("p"), F.max("last_modified").alias("m"))
    return per_cve.groupBy(*TRIPLE).agg(
        F.count(F.lit(1)).alias("cves"), F.min("p").alias("first_published"), F.max("m").alias("last_modified")
    )


def new_products_by_year(counts: DataFrame) -> DataFrame:
    """Triples by the UTC year of their first publication, with a per-class breakdown."""
    y = counts.select(F.year("first_published").alias("year"), "part")
    return y.groupBy("year").agg(
        F.count(F.lit(1)).alias("new_products"),
        F.count(F.when(F.col("part") == "a", 1)).alias("apps"),
        F.count(F.when(F.col("part") == "o", 1)).alias("systems"),
        F.count(F.when(F.col("part") == "h", 1)).alias("hardware"),
    )


def distinct_per(mentions: DataFrame, keys: list[str], name: str = "cves") -> DataFrame:
    """Distinct cve_id per group of ``keys``."""
    return mentions.select(*keys, "cve_id").distinct().groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def top_vendors_by_cves(mentions: DataFrame, k: int = 25) -> DataFrame:
    """The k vendors named by the most distinct current vulnerabilities."""
    return top_ranked(distinct_per(mentions, ["vendor"]), "cves", "vendor", k)


def severity_by_vendor(mentions: DataFrame) -> DataFrame:
    """Distinct current vulnerabilities per vendor and severity (null is its own group)."""
    return distinct_per(mentions.withColumnRenamed("cvss3_severity", "severity"), ["vendor", "severity"])


def vendor_score_stats(mentions: DataFrame) -> DataFrame:
    """Per vendor: vulnerabilities, how many are scored, mean and largest score."""
    per = mentions.select("vendor", "cve_id", "cvss3_base_score").distinct()
    return per.groupBy("vendor").agg(
        F.count(F.lit(1)).alias("cves"),
        F.count("cvss3_base_score").alias("scored"),
        F.avg("cvss3_base_score").alias("avg_score"),
        F.max("cvss3_base_score").alias("max_score"),
    )


def weakness_by_vendor(mentions: DataFrame) -> DataFrame:
    """Distinct current vulnerabilities per vendor and weakness id."""
    per = mentions.select("vendor", "cve_id", "cwe_ids").distinct()
    exploded = per.select("vendor", "cve_id", F.explode("cwe_ids").alias("cwe_id"))
    return distinct_per(exploded, ["vendor", "cwe_id"])


def vulnerable_products(mentions: DataFrame) -> DataFrame:
    """Triples some current vulnerability marks vulnerable: distinct cve_id among those."""
    return distinct_per(mentions.where(F.col("vulnerable") == F.lit(True)), TRIPLE)


def cves_per_year(latest: DataFrame, mentions: DataFrame) -> DataFrame:
    """Per UTC publication year: current items, with names, scored, rejected."""
    named = mentions.select("cve_id").distinct().withColumn("_named", F.lit(1))
    j = latest.join(named, "cve_id", "left_outer")
    return j.groupBy(F.year("published").alias("year")).agg(
        F.count(F.lit(1)).alias("cves"),
        F.count("_named").alias("with_names"),
        F.count("cvss3_base_score").alias("scored"),
        F.count(F.when(F.col("description").startswith("** REJECT **"), 1)).alias("rejected"),
    )


def cves_naming_deprecated(mentions: DataFrame, deprecated: DataFrame) -> DataFrame:
    """Current vulnerabilities naming a deprecated name, with its replacements."""
    pairs = mentions.select("cve_id", "name").distinct()
    return pairs.join(deprecated, "name").select("cve_id", "name", "replacements")


def version_range_criteria(matches: DataFrame) -> DataFrame:
    """Reached matches that carry any version range bound."""
    bounds = ["start_including", "start_excluding", "end_including", "end_excluding"]
    any_bound = F.col(bounds[0]).isNotNull()
    for b in bounds[1:]:
        any_bound = any_bound | F.col(b).isNotNull()
    return matches.where(any_bound).select("cve_id", F.col("uri_text").alias("name"), *bounds)


def product_mentions(names: DataFrame) -> DataFrame:
    """Per triple of the feed names: mentions (repeats counted) and distinct cve_id."""
    per = names.groupBy(*TRIPLE, "cve_id").agg(F.count(F.lit(1)).alias("n"))
    return per.groupBy(*TRIPLE).agg(F.sum("n").alias("mentions"), F.count(F.lit(1)).alias("cves"))


def products_per_feed_year(names: DataFrame, feeds: DataFrame) -> DataFrame:
    """Per feed file of ``feeds``: names, distinct triples and distinct vendors; all zero where no name loads."""
    per = names.groupBy("feed_name", *TRIPLE).agg(F.count(F.lit(1)).alias("n"))
    counts = per.groupBy("feed_name").agg(
        F.sum("n").alias("names"), F.count(F.lit(1)).alias("products"), F.count_distinct("vendor").alias("vendors")
    )
    return feeds.select("feed_name").distinct().join(counts, "feed_name", "left").fillna(0, ["names", "products", "vendors"])


def top_vendors_by_products(cve_catalog: DataFrame, k: int = 20) -> DataFrame:
    """The k vendors with the most distinct (part, product) in the feed catalog."""
    per = cve_catalog.groupBy("vendor").agg(F.count(F.lit(1)).alias("products"))
    return top_ranked(per, "products", "vendor", k)


def vendors_not_in_dictionary(cve_names: DataFrame, dict_names: DataFrame) -> DataFrame:
    """Feed vendors no dictionary name has: mentions and distinct products."""
    per = cve_names.groupBy("vendor", "product").agg(F.count(F.lit(1)).alias("n"))
    known = dict_names.select("vendor").distinct()
    missing = per.join(known, "vendor", "left_anti")
    return missing.groupBy("vendor").agg(F.sum("n").alias("mentions"), F.count(F.lit(1)).alias("products"))


#: Company suffixes a feed vendor may add to a dictionary vendor.
COMPANY_SUFFIXES = ["_inc", "_corp", "_co", "_ltd", "_llc", "_gmbh"]


def vendor_alias_candidates(cve_names: DataFrame, dict_names: DataFrame) -> DataFrame:
    """Feed vendors missing from the dictionary that extend a dictionary vendor by a suffix."""
    per = cve_names.groupBy("vendor").agg(F.count(F.lit(1)).alias("mentions"))
    known = dict_names.select("vendor").distinct()
    missing = per.join(known, "vendor", "left_anti")
    stems = F.filter(
        F.array(*[F.when(F.col("vendor").endswith(s), F.expr(f"substring(vendor, 1, length(vendor) - {len(s)})")) for s in COMPANY_SUFFIXES]),
        lambda x: x.isNotNull(),
    )
    cand = missing.select("vendor", "mentions", F.explode(stems).alias("dict_vendor")).distinct()
    return cand.join(known.withColumnRenamed("vendor", "dict_vendor"), "dict_vendor", "left_semi").select("vendor", "dict_vendor", "mentions")


def case_variant_products(dict_catalog: DataFrame, cve_catalog: DataFrame) -> DataFrame:
    """(vendor, product) spellings that differ only in letter case across both sources."""
    d = dict_catalog.select("vendor", "product").distinct().withColumn("in_dict", F.lit(True))
    c = cve_catalog.select("vendor", "product").distinct().withColumn("in_cve", F.lit(True))
    s = d.join(c, ["vendor", "product"], "full_outer").select(
        F.lower("vendor").alias("vendor_key"),
        F.lower("product").alias("product_key"),
        "vendor",
        "product",
        F.coalesce("in_dict", F.lit(False)).alias("in_dict"),
        F.coalesce("in_cve", F.lit(False)).alias("in_cve"),
    )
    groups = s.groupBy("vendor_key", "product_key").agg(F.count(F.lit(1)).alias("_n")).where("_n >= 2").drop("_n")
    return s.join(groups, ["vendor_key", "product_key"], "left_semi")


def version_coverage(dict_names: DataFrame, cve_names: DataFrame) -> DataFrame:
    """Per triple on both sides: feed versions (not '*' or '-') and those the dictionary lacks."""
    sides = dict_names.select(*TRIPLE, "version", F.lit(True).alias("_d"), F.lit(False).alias("_c")).union(
        cve_names.select(*TRIPLE, "version", F.lit(False), F.lit(True))
    )
    versions = sides.groupBy(*TRIPLE, "version").agg(F.bool_or("_d").alias("_d"), F.bool_or("_c").alias("_c"))
    stated = F.col("_c") & ~F.col("version").isin("*", "-")
    out = versions.groupBy(*TRIPLE).agg(
        F.count_if(stated).alias("cve_versions"), F.count_if(stated & ~F.col("_d")).alias("unlisted"), F.bool_or("_d").alias("_d"), F.bool_or("_c").alias("_c")
    )
    return out.where("_d AND _c").drop("_d", "_c")


def vendor_name_clusters(dict_names: DataFrame, cve_names: DataFrame) -> DataFrame:
    """Vendor spellings grouped by a key that ignores case, escapes and company suffixes.

    The key lower-cases the spelling, drops the backslash of every escape and then
    one trailing company suffix. One row per spelling in a key shared by two or
    more spellings: cluster_key, vendor, in_dict, in_cve, dict_names, cve_names and
    spellings (the cluster's size).
    """
    d = dict_names.groupBy("vendor").agg(F.count(F.lit(1)).alias("dict_names"))
    c = cve_names.groupBy("vendor").agg(F.count(F.lit(1)).alias("cve_names"))
    s = d.join(c, "vendor", "full_outer")
    suffix = "(" + "|".join(COMPANY_SUFFIXES) + ")$"
    key = F.regexp_replace(F.regexp_replace(F.lower("vendor"), r"\\(.)", "$1"), suffix, "")
    s = s.select(
        key.alias("cluster_key"),
        "vendor",
        F.col("dict_names").isNotNull().alias("in_dict"),
        F.col("cve_names").isNotNull().alias("in_cve"),
        F.coalesce("dict_names", F.lit(0)).alias("dict_names"),
        F.coalesce("cve_names", F.lit(0)).alias("cve_names"),
    )
    sizes = s.groupBy("cluster_key").agg(F.count(F.lit(1)).alias("spellings")).where("spellings >= 2")
    return s.join(sizes, "cluster_key")


def platform_pairs(latest_walked: DataFrame) -> DataFrame:
    """Pairs of a vulnerable triple and a platform triple under one AND root.

    ``latest_walked`` holds one row per current item with ``_roots`` (root
    operators by position) and ``_m`` (its reached matches, already limited to
    loadable items). The pairs are formed inside each item's row, from the
    distinct triples of each AND root, so no join or shuffle builds them; only
    the resulting (pair, cve_id) rows are deduplicated and counted.
    """
    from cpelens.functions.names import NAME_TOKENS, plain_tokens

    def triple(uri):
        t = plain_tokens(uri)
        return F.struct(F.get(t, 2).alias("part"), F.get(t, 3).alias("vendor"), F.get(t, 4).alias("product"))

    def side(r, flag):
        chosen = F.filter(
            "_m",
            lambda m: (m["root_pos"] == r) & (m["vulnerable"] == F.lit(flag)) & (F.size(plain_tokens(m["uri"])) >= NAME_TOKENS),
        )
        return F.array_distinct(F.transform(chosen, lambda m: triple(m["uri"])))

    positions = F.filter(F.sequence(F.lit(0), F.size("_roots") - 1), lambda r: F.get(F.col("_roots"), r) == F.lit("AND"))
    sides = F.transform(positions, lambda r: F.struct(side(r, True).alias("products"), side(r, False).alias("platforms")))
    per_root = F.transform(
        sides,
        lambda s: F.flatten(F.transform(s["products"], lambda a: F.transform(s["platforms"], lambda b: F.struct(a.alias("a"), b.alias("b"))))),
    )
    pairs = latest_walked.where(F.size("_roots") > 0).select("cve_id", F.explode(F.flatten(per_root)).alias("p"))
    flat = pairs.select(
        "cve_id",
        F.col("p.a.part").alias("product_part"),
        F.col("p.a.vendor").alias("product_vendor"),
        F.col("p.a.product").alias("product"),
        F.col("p.b.part").alias("platform_part"),
        F.col("p.b.vendor").alias("platform_vendor"),
        F.col("p.b.product").alias("platform"),
    )
    keys = ["product_part", "product_vendor", "product", "platform_part", "platform_vendor", "platform"]
    return distinct_per(flat, keys)
