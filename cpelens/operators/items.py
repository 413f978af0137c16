"""Selections of vulnerability feed items.

Two views of the delivered items drive everything downstream:

* the *yearly* items: distinct rows of the 21 yearly feed files (the modified feed is
  left out), which is what the name tables are built from;
* the *current* items: for every vulnerability id the newest delivered version, by
  ``last_modified`` and then ``ingested_at``, whatever order the files arrived in.

Both are aggregations with map-side partial combining, so an id delivered many times
(or a hot feed file) is reduced before the shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: File name of the daily modified feed; every other feed file is a yearly one.
MODIFIED_FEED = "nvdcve-1.1-modified.json"

#: Years covered by the yearly feed files.
FEED_YEARS = range(2002, 2023)


def yearly_feed_name(year: int) -> str:
    """File name of the yearly feed for ``year``."""
    return f"nvdcve-1.1-{year}.json"


ITEM_COLUMNS = [
    "cve_id",
    "feed_name",
    "published",
    "last_modified",
    "ingested_at",
    "assigner",
    "description",
    "cwe_ids",
    "cvss3_base_score",
    "cvss3_severity",
    "cvss2_base_score",
    "nodes_json",
]

#: Columns that tell delivered rows apart without their long text: the identity
#: columns plus a 64-bit hash of every other column (nodes included).
ROW_KEY = ["cve_id", "feed_name", "published", "last_modified", "ingested_at", "row_hash"]

_HASHED = [c for c in ITEM_COLUMNS if c not in ROW_KEY]


def row_digest(columns: list[str] = ITEM_COLUMNS) -> Column:
    """A 64-bit hash by which rows differ if any column does.

    Hashing skips nulls, also within arrays, so each column's own null flag goes in
    with it, and an array goes in as JSON text.
    """
    values = [F.to_json(c, {"ignoreNullFields": "false"}) if c == "cwe_ids" else F.col(c) for c in columns]
    return F.xxhash64(*[part for v in values for part in (v.isNull(), v)])


def with_row_hash(items: DataFrame) -> DataFrame:
    """Add ``row_hash``, a 64-bit hash over the non-identity columns of a row."""
    return items.withColumn("row_hash", row_digest(_HASHED))


def distinct_rows(items: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Distinct delivered rows, keyed by ``ROW_KEY`` and carrying ``keep`` columns.

    Rows compare on their identity columns and a hash of all other columns, so only
    the columns a job needs travel through the shuffle; rows that are exact repeats
    collapse into one. The kept columns are part of the grouping key (they are fixed
    by the row hash), which makes this a key-only hash aggregate with map-side
    combining rather than a sort.
    """
    keep = [c for c in (keep or ["nodes_json"]) if c not in ROW_KEY]
    return with_row_hash(items).select(*ROW_KEY, *keep).distinct()


def yearly_items(items: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Distinct rows of the yearly feeds (every feed but the modified one)."""
    return distinct_rows(items.where(F.col("feed_name") != F.lit(MODIFIED_FEED)), keep)


def latest_items(items: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``cve_id``: the version with the largest last_modified, then ingested_at.

    Arrival order does not matter, and exact repeats collapse. Versions that tie on
    both timestamps are ordered by a digest of the whole row, so the kept row depends
    on content alone, and every query keeps the same one, whatever columns it asks for.
    ``items`` that lack some item columns bring that digest as ``_digest``. ``max_by`` is a declarative aggregate, so each task keeps
    only the newest version per id before the shuffle.
    """
    columns = columns or ITEM_COLUMNS
    payload = [c for c in columns if c != "cve_id"]
    digest = F.col("_digest") if "_digest" in items.columns else row_digest()
    newest = F.max_by(F.struct(*payload), F.struct("last_modified", "ingested_at", digest))
    return items.groupBy("cve_id").agg(newest.alias("_v")).select("cve_id", *[F.col(f"_v.{c}").alias(c) for c in payload])
