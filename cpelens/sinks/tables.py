"""Writers: replace or append Parquet tables, and write ordered text reports.

Every writer goes through Spark's file committers, so a task lost half-way is
re-run without leaving partial output behind, and a rerun of a job replaces what
the previous run wrote.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cpelens.session import shared_dir


def table_location(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def exists(spark: SparkSession, path: str) -> bool:
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(found)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what a folder holds; none if it isn't there."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath().getName() for status in files.listStatus(found)] if files.exists(found) else []


def replace_table(df: DataFrame, root: str, name: str, partition_by: list[str] | None = None) -> str:
    """Drop-and-load: write ``df`` as table ``name`` under ``root``, replacing it."""
    path = table_location(root, name)
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def append_table(df: DataFrame, root: str, name: str, columns: list[str]) -> str:
    """Append rows to a table, matching its columns by name."""
    path = table_location(root, name)
    df.select(*columns).write.mode("append").parquet(path)
    return path


def replace_partition(df: DataFrame, root: str, name: str, partition: str) -> str:
    """Load rows as one partition (such as ``feed_year=2010``) in place of its earlier rows.

    Loads can be repeated and resumed in any order without duplicating rows, and a
    load without rows leaves the partition empty.
    """
    df.write.mode("overwrite").parquet(f"{table_location(root, name)}/{partition}")
    return table_location(root, name)


def empty_like(df: DataFrame, columns: list[str]) -> DataFrame:
    """An empty table with the schema of a projection of ``df``."""
    return df.select(*columns).limit(0)


def report_lines(df: DataFrame, columns: list[str]) -> DataFrame:
    """Comma-joined lines of ``columns``, verbatim: no header, quoting or escaping."""
    return df.select(F.concat_ws(",", *[F.col(c).cast("string") for c in columns]).alias("value"))


def publish_lines(lines: DataFrame, path: str) -> str:
    """Write a one-column table, partition by partition, as the single file ``path``, each line ended by a line feed.

    Spark writes into a new folder beside it. Only the finished file takes the name, in
    place of an earlier one, so readers never see half a report. No lines give an empty file.
    """
    spark = lines.sparkSession
    folder, _, name = path.rpartition("/")
    made = f"{folder}/_{name}-{uuid.uuid4().hex}"
    lines.coalesce(1).write.option("lineSep", "\n").text(made)
    hadoop, conf = spark.sparkContext._jvm.org.apache.hadoop.fs, spark.sparkContext._jsc.hadoopConfiguration()
    target, source = hadoop.Path(path), hadoop.Path(made)
    files = source.getFileSystem(conf)
    (part,) = [f.getPath() for f in files.listStatus(source) if f.getPath().getName().startswith("part-")]
    how = spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 1)
    how[0] = getattr(hadoop, "Options$Rename").OVERWRITE
    hadoop.FileContext.getFileContext(files.getUri(), conf).rename(files.makeQualified(part), files.makeQualified(target), how)
    files.delete(source, True)
    return path


def read_bytes(spark: SparkSession, paths: list[str]) -> DataFrame:
    """``(name, bytes)`` of each file: its name without folder and its whole content. Every file must be there.

    Spark's reader leaves out files without any bytes, so the names come from ``paths``.
    """
    wanted = spark.createDataFrame([(path.rpartition("/")[2],) for path in paths], "name string")
    found = spark.read.format("binaryFile").load(paths).select(F.element_at(F.split("path", "/"), -1).alias("name"), "content")
    return wanted.join(found, "name", "left").select("name", F.coalesce("content", F.lit(b"")).alias("bytes"))


def write_report(df: DataFrame, path: str, columns: list[str], order: list, single_file: bool = True) -> str:
    """Write ordered comma-joined lines ending in a newline, replacing earlier output.

    ``order`` holds the sort expressions. The sort always runs in parallel: rows are
    range-partitioned and each partition sorted. With ``single_file`` (a report is
    one file) the sorted partitions are checkpointed to the shared checkpoint
    folder and concatenated in partition order by ``coalesce(1)``, so the one
    writing task only streams lines. Otherwise each range partition writes its own
    part file, and the part files in name order hold the lines in order.
    """
    spark = df.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    if single_file:
        shared_dir(spark)
        return publish_lines(report_lines(ordered.checkpoint(eager=True), columns), path)
    report_lines(ordered, columns).write.mode("overwrite").option("lineSep", "\n").text(path)
    return path


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a written report, as one string column ``line``."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def number_rows(df: DataFrame, order: list[str], partitions: int | None = None, name: str = "line_no") -> DataFrame:
    """Add a 1-based position in ``order`` without moving all rows into one task.

    Rows are range-partitioned and sorted on ``order`` (which must identify a row),
    each partition numbers its rows locally, and a prefix sum over the per-partition
    counts (one row per partition, so its size is bounded by the partition count)
    gives each partition its offset.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    # Stored once, since a second evaluation could draw other range bounds.
    shared_dir(spark)
    ids = ranged.withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    ids = ids.withColumn("_pid", F.shiftright("_mid", 33)).withColumn("_local", F.col("_mid").bitwiseAND((1 << 33) - 1))
    counts = ids.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_off"))
    out = ids.join(F.broadcast(offsets), "_pid")
    return out.withColumn(name, F.col("_off") + F.col("_local") + 1).drop("_mid", "_pid", "_local", "_off")


def write_numbered_report(df: DataFrame, path: str, columns: list[str], order: list) -> DataFrame:
    """Write a report as one file and return its lines with 1-based numbers.

    One range partitioning serves both: rows are numbered on the sorted range
    partitions that ``number_rows`` stores, and the file is streamed from that copy by
    a single writing task in partition order. Returns line_no and line.
    """
    text = F.concat_ws(",", *[F.col(c).cast("string") for c in columns])
    numbered = number_rows(df, order).select(F.col("line_no").cast("bigint").alias("line_no"), text.alias("line"))
    publish_lines(numbered.select(F.col("line").alias("value")), path)
    return numbered
