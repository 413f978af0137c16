"""Keyed upsert of the current version of each vulnerability.

The table has one partition per upsert, holding the versions that were newer than the
stored ones. Nothing is rewritten, so a stop at any point leaves the earlier table whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cpelens.operators.items import ITEM_COLUMNS, latest_items, row_digest
from cpelens.schemas import CVE_ITEMS
from cpelens.sinks.batches import Batches


def upsert_latest(spark: SparkSession, updates: DataFrame, root: str, name: str) -> DataFrame:
    """Merge ``updates`` into table ``name`` and return it: a row is replaced only by a newer version.

    Running the same updates again changes nothing, since none of them is newer.
    """
    table = Batches(spark, root, name, CVE_ITEMS, latest_items)
    number = max(table.ids(), default=-1) + 1
    newer = updates.select(*CVE_ITEMS.fieldNames())
    if number:
        version = F.struct("last_modified", "ingested_at", row_digest().alias("digest"))
        stored = table.merged().select(F.col("cve_id").alias("_id"), version.alias("_stored"))
        newer = latest_items(newer).withColumn("_version", version).join(stored, F.col("cve_id").eqNullSafe(F.col("_id")), "left")
        newer = newer.where(F.col("_stored").isNull() | (F.col("_version") > F.col("_stored")))
    table.write(newer, number)
    if number and table.of(number).isEmpty():
        table.drop(number)
    return table.merged().select(*ITEM_COLUMNS)
