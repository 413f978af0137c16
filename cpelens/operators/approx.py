"""Estimates that stay cheap at any scale.

Sketches are aggregation buffers of fixed size: each task folds its rows into a
sketch, and only sketches cross the shuffle, so memory and network per group do not
grow with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cpelens.schemas import TRIPLE

#: HyperLogLog++ relative standard deviation for the per-vendor product estimate:
#: a 1% deviation keeps the 5% bound beyond four deviations.
DISTINCT_RSD = 0.01

#: Theta-sketch size (log2 of nominal entries) for the overlap estimate; 2^16
#: entries give a relative error near 0.4% for the set sizes and their union.
THETA_LG_ENTRIES = 16

#: Rank accuracy of percentile_approx: rank error is at most 1/ACCURACY of the group.
QUANTILE_ACCURACY = 10000


def distinct_products_per_vendor(names: DataFrame) -> DataFrame:
    """Per vendor: an HLL++ estimate of its distinct product values."""
    return names.groupBy("vendor").agg(F.approx_count_distinct("product", rsd=DISTINCT_RSD).cast("bigint").alias("products"))


def mention_quantiles(mentions_per_triple: DataFrame) -> DataFrame:
    """Per part: approximate median, 90th and 99th percentile of mentions per triple."""
    q = F.percentile_approx("mentions", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    g = mentions_per_triple.groupBy("part").agg(q.alias("q"))
    return g.select("part", *[F.col("q")[i].cast("bigint").alias(n) for i, n in enumerate(["q50", "q90", "q99"])])


def top_products(mentions_per_triple: DataFrame, k: int = 50) -> DataFrame:
    """The k triples with the most mentions (counts are exact, ties broken by triple)."""
    order = [F.col("mentions").desc()] + [F.col(c) for c in TRIPLE]
    return mentions_per_triple.orderBy(*order).limit(k).select(*TRIPLE, "mentions")


def product_overlap(dict_products: DataFrame, cve_products: DataFrame) -> DataFrame:
    """Jaccard similarity of two product sets, and their sizes, from theta sketches."""
    lg = THETA_LG_ENTRIES
    d = dict_products.select(F.col("product").alias("d"), F.lit(None).cast("string").alias("c"))
    c = cve_products.select(F.lit(None).cast("string").alias("d"), F.col("product").alias("c"))
    both = d.unionByName(c).agg(
        F.expr(f"theta_sketch_agg(d, {lg})").alias("p"),
        F.expr(f"theta_sketch_agg(c, {lg})").alias("q"),
    )
    union = F.expr(f"theta_sketch_estimate(theta_union(p, q, {lg}))")
    inter = F.expr("theta_sketch_estimate(theta_intersection(p, q))")
    return both.select(
        F.when(union > 0, inter / union).otherwise(F.lit(0.0)).cast("double").alias("jaccard"),
        F.expr("theta_sketch_estimate(p)").cast("bigint").alias("dict_products"),
        F.expr("theta_sketch_estimate(q)").cast("bigint").alias("cve_products"),
    )
