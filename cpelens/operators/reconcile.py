"""Compare the dictionary with the feeds.

The membership tests compare ``product`` alone, ignoring part and vendor, and keep
the left side's repeats. They are written as semi and anti joins against the
distinct keys of the right side: deduplicating the right side first bounds a hot
product to one row there, and a plain ``left_anti`` avoids the null-aware anti join
that ``NOT IN`` plans (which would broadcast the right side whatever its size).
Adaptive execution splits a skewed left partition and turns the join into a
broadcast when the distinct right side proves small at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cpelens.schemas import TRIPLE


def _keys(right: DataFrame, on: tuple[str, ...]) -> DataFrame:
    return right.select(*on).where(" AND ".join(f"`{c}` IS NOT NULL" for c in on)).distinct()


def present_in(left: DataFrame, right: DataFrame, on: tuple[str, ...] = ("product",)) -> DataFrame:
    """Rows of ``left`` whose ``on`` values occur in ``right`` (left columns, repeats kept)."""
    return left.join(_keys(right, on), list(on), "left_semi").select(*left.columns)


def absent_from(left: DataFrame, right: DataFrame, on: tuple[str, ...] = ("product",)) -> DataFrame:
    """Rows of ``left`` whose ``on`` values never occur in ``right``."""
    return left.join(_keys(right, on), list(on), "left_anti").select(*left.columns)


def membership_counts(dict_names: DataFrame, cve_names: DataFrame, dict_catalog: DataFrame, cve_catalog: DataFrame) -> DataFrame:
    """Row counts of the six membership listings and the two catalog sizes: name, count.

    The name-level counts come from one aggregation per side: names are reduced to
    (product, count) and outer-joined on product, so each side is scanned and
    shuffled once instead of once per listing.
    """
    d = dict_names.groupBy("product").agg(F.count(F.lit(1)).alias("d"))
    c = cve_names.groupBy("product").agg(F.count(F.lit(1)).alias("c"))
    by_product = d.join(c, "product", "full_outer").select(F.coalesce("d", F.lit(0)).alias("d"), F.coalesce("c", F.lit(0)).alias("c"))
    names = by_product.agg(
        F.sum(F.when(F.col("d") == 0, F.col("c")).otherwise(0)).alias("cve_names_not_in_dict"),
        F.sum(F.when(F.col("c") == 0, F.col("d")).otherwise(0)).alias("dict_names_not_in_cve"),
        F.sum(F.when(F.col("d") > 0, F.col("c")).otherwise(0)).alias("cve_names_in_dict"),
        F.sum(F.when(F.col("c") > 0, F.col("d")).otherwise(0)).alias("dict_names_in_cve"),
    )
    dc = dict_catalog.groupBy("product").agg(F.count(F.lit(1)).alias("d"))
    cc = cve_catalog.groupBy("product").agg(F.count(F.lit(1)).alias("c"))
    cats = (
        dc.join(cc, "product", "full_outer")
        .select(F.coalesce("d", F.lit(0)).alias("d"), F.coalesce("c", F.lit(0)).alias("c"))
        .agg(
            F.sum(F.when(F.col("d") == 0, F.col("c")).otherwise(0)).alias("cve_catalog_not_in_dict"),
            F.sum(F.when(F.col("c") == 0, F.col("d")).otherwise(0)).alias("dict_catalog_not_in_cve"),
            F.sum("d").alias("dict_catalog_size"),
            F.sum("c").alias("cve_catalog_size"),
        )
    )
    def stack(df: DataFrame, cols: list[str]) -> DataFrame:
        rows = F.array(*[F.struct(F.lit(n).alias("name"), F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias("count")) for n in cols])
        return df.select(F.explode(rows).alias("r")).select("r.name", "r.count")

    return stack(
        names, ["cve_names_not_in_dict", "dict_names_not_in_cve", "cve_names_in_dict", "dict_names_in_cve"]
    ).unionByName(stack(cats, ["cve_catalog_not_in_dict", "dict_catalog_not_in_cve", "dict_catalog_size", "cve_catalog_size"]))


def product_reconciliation(dict_names: DataFrame, cve_names: DataFrame) -> DataFrame:
    """Per product in either source: names on each side and where it is present."""
    d = dict_names.groupBy("product").agg(F.count(F.lit(1)).alias("dict_names"))
    c = cve_names.groupBy("product").agg(F.count(F.lit(1)).alias("cve_names"))
    j = d.join(c, "product", "full_outer")
    dn = F.coalesce("dict_names", F.lit(0))
    cn = F.coalesce("cve_names", F.lit(0))
    return j.select(
        "product",
        dn.alias("dict_names"),
        cn.alias("cve_names"),
        F.when((dn > 0) & (cn > 0), "both").when(dn > 0, "dict_only").otherwise("cve_only").alias("presence"),
    )


def triple_reconciliation(dict_catalog: DataFrame, cve_catalog: DataFrame) -> DataFrame:
    """Every triple of either catalog with whether each holds that exact triple."""
    d = dict_catalog.select(*TRIPLE, F.lit(True).alias("in_dict"))
    c = cve_catalog.select(*TRIPLE, F.lit(True).alias("in_cve"))
    return d.join(c, TRIPLE, "full_outer").select(
        *TRIPLE, F.coalesce("in_dict", F.lit(False)).alias("in_dict"), F.coalesce("in_cve", F.lit(False)).alias("in_cve")
    )


def vendor_coverage(dict_catalog: DataFrame, cve_catalog: DataFrame) -> DataFrame:
    """Per feed vendor: its (part, product) pairs and how many the dictionary lists exactly."""
    listed = dict_catalog.select(*TRIPLE, F.lit(1).alias("_in"))
    j = cve_catalog.join(listed, TRIPLE, "left_outer")
    g = j.groupBy("vendor").agg(
        F.count(F.lit(1)).alias("cve_products"),
        F.count("_in").alias("listed"),
    )
    return g.select("vendor", "cve_products", "listed", (F.col("listed") / F.col("cve_products")).alias("share"))
