"""Session helpers: settings the jobs rely on and the shared working folder."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app_name: str = "cpelens", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    On a cluster pass the cluster's master and let its defaults stand; the settings
    below are the ones that matter for correctness and plan shape.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        # Broadcast only what adaptive execution has measured at run time to be small;
        # plan-time estimates can be far off for derived tables.
        .config("spark.sql.autoBroadcastJoinThreshold", "-1")
        .config("spark.sql.adaptive.autoBroadcastJoinThreshold", "32MB")
        .config("spark.ui.enabled", "false")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    spark = builder.getOrCreate()
    prepare(spark)
    return spark


def prepare(spark: SparkSession) -> None:
    """Apply the session settings the tree walk and timestamp handling need.

    The configuration-tree walk is a recursive CTE whose total row count grows with
    the data, so the default row cap of the recursion is lifted; the depth cap is
    raised well beyond any real configuration tree. Timestamps are read and
    bucketed in UTC.
    """
    spark.conf.set("spark.sql.cteRecursionRowLimit", "-1")
    spark.conf.set("spark.sql.cteRecursionLevelLimit", "1000")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    # A key repeated in a JSON object is read as other parsers do: the last value counts.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def shared_dir(spark: SparkSession) -> str:
    """Folder on storage that every executor shares: the session's checkpoint folder.

    On a cluster ``spark.checkpoint.dir`` names it. Only a local session without the
    setting gets a fresh folder of its own, which is then also registered as the
    checkpoint folder.
    """
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
        if found:
            spark.sparkContext.setCheckpointDir(found)
    if not found:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        found = tempfile.mkdtemp(prefix="cpelens-")
        spark.sparkContext.setCheckpointDir(found)
        found = spark.sparkContext.getCheckpointDir() or found
    return found


def _path(spark: SparkSession, path: str) -> tuple:
    """A path in full, with its storage, and the file system that holds it."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.makeQualified(found), files


def qualified(spark: SparkSession, path: str) -> str:
    """A path in full, with its storage, such as ``file:/data/x``."""
    return _path(spark, path)[0].toString()


def input_version(spark: SparkSession, path: str) -> str:
    """A digest that changes when the files of an input table are replaced, added to or removed."""
    found, files = _path(spark, path)
    size = files.getContentSummary(found)
    facts = found, files.getFileStatus(found).getModificationTime(), size.getLength(), size.getFileCount()
    return hashlib.sha1(":".join(map(str, facts)).encode()).hexdigest()[:12]


def warehouse_for(spark: SparkSession, data_dir: str, job: str) -> str:
    """Deterministic output folder for one job over one input folder.

    Reruns of a job over the same input land in the same folder, also from a later
    session, so their writes replace the earlier ones instead of piling up. The folder
    lies under ``spark.checkpoint.dir`` itself, not under the session's own part of it.
    """
    digest = hashlib.sha1(qualified(spark, data_dir).encode()).hexdigest()[:12]
    base = (spark.conf.get("spark.checkpoint.dir", None) or shared_dir(spark)).rstrip("/")
    return f"{base}/cpelens-warehouse/{digest}/{job}"
