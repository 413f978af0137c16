"""Product catalogs and the counts reported over them.

A catalog is the set of distinct (part, vendor, product) triples of a name table.
``distinct`` and ``groupBy`` both aggregate map-side before the shuffle, so a vendor
holding a large share of all names is reduced to its distinct triples locally.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cpelens.schemas import TRIPLE


def catalog(names: DataFrame) -> DataFrame:
    """Distinct (part, vendor, product) of a name table."""
    return names.select(*TRIPLE).distinct()


def count_by(catalog_df: DataFrame, keys: list[str]) -> DataFrame:
    """Catalog rows per group: ``keys`` and ``count`` (bigint)."""
    return catalog_df.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))


def order_by_count(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Largest count first; equal counts ordered by the group keys, ascending."""
    return counts.orderBy(F.col("count").desc(), *[F.col(k).asc() for k in keys])


def product_listing(catalog_df: DataFrame) -> DataFrame:
    """The whole catalog, ascending by part, vendor and product."""
    return catalog_df.orderBy(*TRIPLE)


def catalog_sizes(**catalogs: DataFrame) -> DataFrame:
    """Row count of each named catalog (0 when empty): name, count."""
    parts = [df.agg(F.count(F.lit(1)).alias("count")).select(F.lit(name).alias("name"), "count") for name, df in catalogs.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dictionary_summary(triples: DataFrame) -> DataFrame:
    """Per part: distinct vendors, distinct (vendor, product) and names (repeats counted).

    One pass of aggregation per level: names are first reduced to distinct
    (part, vendor, product) with their name counts, then summarised per part.
    """
    per_triple = triples.groupBy(*TRIPLE).agg(F.count(F.lit(1)).alias("n"))
    return per_triple.groupBy("part").agg(
        F.count_distinct("vendor").alias("vendors"),
        F.count(F.lit(1)).alias("products"),
        F.sum("n").alias("entries"),
    )


def top_ranked(df: DataFrame, value: str, key: str, k: int) -> DataFrame:
    """Rows ranked by ``value`` descending, ties by ``key`` ascending; ranks 1..k.

    The global order is taken with ``orderBy().limit(k)``, which Spark runs as a
    per-partition top-k followed by a merge of k rows per partition, never a full
    sort in one task.
    """
    top = df.orderBy(F.col(value).desc(), F.col(key).asc()).limit(k)
    # Rank among at most k rows: a single-partition window over k rows.
    w = Window.orderBy(F.col(value).desc(), F.col(key).asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), key, value)
