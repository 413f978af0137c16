"""Nearest dictionary product by edit distance, within the same part and vendor.

Comparing every feed product with every dictionary product of its vendor is
quadratic in the vendor's size, and one vendor can hold a large share of all
products. The candidates are found instead with the partition-based filter of
PassJoin: cut each dictionary product of length L into ``tau + 1`` segments; any
string within edit distance ``tau`` contains one of those segments unchanged, at a
position shifted by at most ``tau``. Dictionary products emit their segments,
feed products emit the substrings that could match them, and an equi-join on
(part, vendor, length, segment number, text) yields every pair that can be within
``tau`` - no pair is missed - after which ``levenshtein`` with a threshold checks
each candidate exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest edit distance for which a suggestion is made.
MAX_DISTANCE = 3


def _segment(length, i, parts):
    """Start (0-based) and length of segment ``i`` of an even cut of ``length`` into ``parts``."""
    short = F.floor(length / parts)
    n_short = parts - (length - short * parts)
    start = F.when(F.lit(i) < n_short, short * i).otherwise(short * n_short + (short + 1) * (i - n_short))
    seg_len = F.when(F.lit(i) < n_short, short).otherwise(short + 1)
    return start.cast("int"), seg_len.cast("int")


def _cut_at(i: int, seg_len):
    def key(q):
        return F.struct(F.lit(i).alias("i"), F.substring(F.col("product"), q + 1, seg_len).alias("seg"))

    return key


def nearest_products(probes: DataFrame, catalog: DataFrame, tau: int = MAX_DISTANCE) -> DataFrame:
    """For each probe triple, the catalog products of its part and vendor at the smallest distance <= tau.

    Columns: part, vendor, product, dict_product, distance (all ties kept).
    """
    parts = tau + 1
    cat = catalog.select("part", "vendor", F.col("product").alias("dict_product")).distinct()
    cat = cat.withColumn("_len", F.length("dict_product"))
    segs = []
    for i in range(parts):
        start, seg_len = _segment(F.col("_len"), i, parts)
        segs.append(F.struct(F.lit(i).alias("i"), F.substring("dict_product", start + 1, seg_len).alias("seg")))
    index = cat.select("part", "vendor", "dict_product", "_len", F.explode(F.array(*segs)).alias("s")).select(
        "part", "vendor", "dict_product", "_len", F.col("s.i").alias("_i"), F.col("s.seg").alias("_seg")
    )

    pr = probes.select("part", "vendor", "product").distinct().withColumn("_plen", F.length("product"))
    # Every (length L, segment i, start q) whose substring of the probe could equal segment i
    # of a dictionary product of length L: |plen - L| <= tau and |q - start_i(L)| <= tau.
    lengths = F.sequence(F.greatest(F.col("_plen") - tau, F.lit(0)), F.col("_plen") + tau)
    with_len = pr.select("part", "vendor", "product", "_plen", F.explode(lengths).alias("_len"))
    keys = []
    for i in range(parts):
        start, seg_len = _segment(F.col("_len"), i, parts)
        lo = F.greatest(start - tau, F.lit(0))
        hi = F.least(start + tau, F.col("_plen") - seg_len)
        keys.append(F.transform(F.when(hi >= lo, F.sequence(lo, hi)).otherwise(F.array().cast("array<int>")), _cut_at(i, seg_len)))
    probe_keys = with_len.select("part", "vendor", "product", "_len", F.explode(F.flatten(F.array(*keys))).alias("s")).select(
        "part", "vendor", "product", "_len", F.col("s.i").alias("_i"), F.col("s.seg").alias("_seg")
    ).distinct()

    cand = probe_keys.join(index, ["part", "vendor", "_len", "_i", "_seg"]).select("part", "vendor", "product", "dict_product").distinct()
    scored = cand.select("part", "vendor", "product", "dict_product", F.levenshtein("product", "dict_product", tau).alias("distance"))
    scored = scored.where(F.col("distance") >= 0)
    best = scored.groupBy("part", "vendor", "product").agg(F.min("distance").alias("_best"))
    out = scored.join(best, ["part", "vendor", "product"]).where(F.col("distance") == F.col("_best"))
    return out.select("part", "vendor", "product", "dict_product", F.col("distance").cast("int"))




def normalized(df: DataFrame, suffixes: list[str]) -> DataFrame:
    """Add vendor and product keys: lower-cased, escapes dropped, one company suffix cut from the vendor."""
    suffix = "(" + "|".join(suffixes) + ")$"

    def plain(c):
        return F.regexp_replace(F.lower(c), r"\\(.)", "$1")

    return df.withColumn("_vkey", F.regexp_replace(plain(F.col("vendor")), suffix, "")).withColumn("_pkey", plain(F.col("product")))


def match_products(cve_catalog: DataFrame, dict_catalog: DataFrame, suffixes: list[str], tau: int = 2) -> DataFrame:
    """Map feed triples missing from the dictionary to the dictionary entries they denote.

    Both sides are normalised (case, escapes, company suffix of the vendor); the
    candidate join of ``nearest_products`` then runs on the normalised forms, and
    the matches are mapped back to the original spellings. ``reason`` says what
    separates the spellings: 'case_or_escape' (only case or escapes), 'vendor_suffix'
    (also a company suffix) or 'spelling' (edit distance 1 to ``tau`` on the
    normalised product). Every probe with its nearest normalised candidates is kept.
    """
    probes = normalized(cve_catalog.join(dict_catalog, ["part", "vendor", "product"], "left_anti"), suffixes)
    cat = normalized(dict_catalog, suffixes)
    p_keys = probes.select("part", F.col("_vkey").alias("vendor"), F.col("_pkey").alias("product")).distinct()
    c_keys = cat.select("part", F.col("_vkey").alias("vendor"), F.col("_pkey").alias("product")).distinct()
    exact = p_keys.join(c_keys, ["part", "vendor", "product"], "left_semi").select(
        "part", "vendor", "product", F.col("product").alias("dict_product"), F.lit(0).alias("distance")
    )
    near = nearest_products(p_keys.join(c_keys, ["part", "vendor", "product"], "left_anti"), c_keys, tau)
    keys = exact.unionByName(near).withColumnRenamed("vendor", "_vkey").withColumnRenamed("product", "_pkey")
    left = probes.select("part", "vendor", "product", "_vkey", "_pkey")
    right = cat.select("part", F.col("vendor").alias("dict_vendor"), F.col("product").alias("dict_name"), "_vkey", F.col("_pkey").alias("dict_product"))
    out = left.join(keys, ["part", "_vkey", "_pkey"]).join(right, ["part", "_vkey", "dict_product"])
    reason = (
        F.when(F.col("distance") > 0, "spelling")
        .when(F.lower(F.regexp_replace("vendor", r"\\(.)", "$1")) == F.lower(F.regexp_replace("dict_vendor", r"\\(.)", "$1")), "case_or_escape")
        .otherwise("vendor_suffix")
    )
    return out.select(
        "part", "vendor", "product", "dict_vendor", F.col("dict_name").alias("dict_product"), F.col("distance").cast("int"), reason.alias("reason")
    )
