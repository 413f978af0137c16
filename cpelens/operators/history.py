"""Periods in which each version of a vulnerability was the current one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cpelens.operators.items import ITEM_COLUMNS, row_digest


def version_periods(items: DataFrame) -> DataFrame:
    """One row per vulnerability and version that was ever current: the item, valid_from and valid_to.

    Rows arrive at their ``ingested_at``. One becomes current if no row that came before it
    has a larger ``last_modified``, and stays so until the next one does; the last has a
    null ``valid_to``. Of rows that arrive together, the newest counts, ties by content as
    in ``latest_items``. So the rows valid at a time are the current items of that time.
    """
    values = [c for c in ITEM_COLUMNS if c not in ("cve_id", "ingested_at")]
    newest = F.max_by(F.struct(*values), F.struct("last_modified", row_digest()))
    arrived = items.groupBy("cve_id", "ingested_at").agg(newest.alias("_v")).select("cve_id", F.col("ingested_at").alias("valid_from"), "_v.*")
    order = Window.partitionBy("cve_id").orderBy("valid_from")
    before = F.max("last_modified").over(order.rowsBetween(Window.unboundedPreceding, -1))
    current = arrived.withColumn("_before", before).where(F.col("_before").isNull() | (F.col("last_modified") >= F.col("_before")))
    return current.select("cve_id", "valid_from", F.lead("valid_from").over(order).alias("valid_to"), *values)


def as_of(periods: DataFrame, moment) -> DataFrame:
    """The items that were current at a moment, from a table of ``version_periods``."""
    return periods.where((F.col("valid_from") <= F.lit(moment)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(moment))))
