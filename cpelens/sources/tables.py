"""Readers for the stored tables, always with an explicit schema.

The dictionary, feed-item and feed-file tables are Parquet. Reading with the declared
schema keeps the plan independent of file footers and lets Catalyst prune columns and
push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cpelens.schemas import INPUTS


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root`` (a folder of ``<name>.parquet``)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one of the input tables (cpe_dictionary, cve_items, feed_files)."""
    return spark.read.schema(INPUTS[name]).parquet(table_path(root, name))


def read_dictionary_table(spark: SparkSession, root: str) -> DataFrame:
    return read_input(spark, root, "cpe_dictionary")


def read_items_table(spark: SparkSession, root: str) -> DataFrame:
    return read_input(spark, root, "cve_items")


def read_feed_files_table(spark: SparkSession, root: str) -> DataFrame:
    return read_input(spark, root, "feed_files")


def read_table(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read a table the jobs wrote (a Parquet folder), whole or by column."""
    df = spark.read.parquet(f"{root.rstrip('/')}/{name}")
    return df.select(*columns) if columns else df
