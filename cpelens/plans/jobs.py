"""Batch jobs that load, rebuild and report, writing tables as they go.

* ``ingest``: the two input tables to the ``dict_names`` and ``cve_names`` tables
  (plus their quarantines), dictionary first, after checking every input.
* ``summarize``: the name tables to both catalogs and the three ordered reports.
* ``reconcile``: rebuild both catalogs and count what each source holds.
* ``append_feed_year``: load one feed year into ``cve_names``, idempotently.

Every write replaces the earlier contents of its target, so a job rerun after a
failure leaves the same tables as an uninterrupted run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cpelens.operators import catalogs as C
from cpelens.operators import items as I
from cpelens.operators import names as N
from cpelens.operators import reconcile as R
from cpelens.schemas import NAME_COLUMNS, TRIPLE
from cpelens.session import shared_dir
from cpelens.sinks import tables as S
from cpelens.sources import tables as T

REPORTS = ("group_by_part.csv", "group_by_part_vendor.csv", "part_vendor_product.csv")


class InputError(RuntimeError):
    """An input is missing or incomplete; nothing has been written."""


def check_yearly_feeds(items: DataFrame, years=I.FEED_YEARS) -> None:
    """Fail unless every yearly feed of ``years`` delivered at least one row.

    The check aggregates to one row per feed file, so only that bounded summary
    reaches the driver.
    """
    wanted = {I.yearly_feed_name(y) for y in years}
    seen = {r["feed_name"] for r in items.where(F.col("feed_name").isin(*sorted(wanted))).groupBy("feed_name").count().collect()}
    missing = sorted(wanted - seen)
    if missing:
        raise InputError(f"yearly feeds without rows: {', '.join(missing)}")


def check_dictionary(dictionary: DataFrame) -> None:
    """Fail when the dictionary table cannot be read with its schema."""
    dictionary.select("item_no").limit(1).collect()


def ingest_dictionary(spark: SparkSession, data_dir: str, root: str, dialect: str = "compat") -> DataFrame:
    """Load the dictionary names table and its quarantine under ``root``.

    ``dialect="compat"`` splits names as the stored tables always have (every ':',
    targets swapped); ``dialect="spec"`` honours escapes and the standard order.
    """
    dictionary = T.read_dictionary_table(spark, data_dir)
    check_dictionary(dictionary)
    S.replace_table(N.dictionary_names(dictionary, dialect), root, "dict_names")
    S.replace_table(N.dictionary_quarantine(dictionary), root, "dict_names_quarantine")
    return T.read_table(spark, root, "dict_names")


def load_feed_names(spark: SparkSession, items: DataFrame, root: str, dialect: str = "compat", distinct: bool = True) -> None:
    """Write ``cve_names`` and its quarantine from one walk of the yearly items.

    The walked rows (keys and compact match arrays) are checkpointed to the shared
    checkpoint folder once; both tables are derived from that copy, so the trees
    are parsed a single time and a lost executor recomputes from the copy.
    """
    shared_dir(spark)
    walked = N.walked_yearly(items, distinct=distinct).checkpoint(eager=True)
    S.replace_table(N.feed_names(items, dialect, walked=walked).select(*NAME_COLUMNS), root, "cve_names")
    S.replace_table(N.feed_quarantine(items, walked=walked), root, "cve_names_quarantine")


def ingest_feeds(spark: SparkSession, data_dir: str, root: str, dialect: str = "compat") -> DataFrame:
    """Load the feed names table and its quarantine under ``root`` (``dialect`` as for the dictionary)."""
    items = T.read_items_table(spark, data_dir)
    check_yearly_feeds(items)
    load_feed_names(spark, items, root, dialect)
    return T.read_table(spark, root, "cve_names")


def ingest(spark: SparkSession, data_dir: str, root: str, dialect: str = "compat") -> DataFrame:
    """Check both inputs, then load both name tables, dictionary first.

    Returns the written rows with a ``source`` column ('dict' or 'cve').
    ``dialect`` chooses the name split (see ``ingest_dictionary``).
    """
    dictionary = T.read_dictionary_table(spark, data_dir)
    items = T.read_items_table(spark, data_dir)
    T.read_feed_files_table(spark, data_dir).select("feed_name").limit(1).collect()
    check_dictionary(dictionary)
    check_yearly_feeds(items)
    S.replace_table(N.dictionary_names(dictionary, dialect), root, "dict_names")
    S.replace_table(N.dictionary_quarantine(dictionary), root, "dict_names_quarantine")
    load_feed_names(spark, items, root, dialect)
    d = T.read_table(spark, root, "dict_names").select(F.lit("dict").alias("source"), *NAME_COLUMNS)
    c = T.read_table(spark, root, "cve_names").select(F.lit("cve").alias("source"), *NAME_COLUMNS)
    return d.unionByName(c)


def rebuild_catalogs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Rebuild dict_catalog and cve_catalog from the name tables under ``root``."""
    for side in ("dict", "cve"):
        names = T.read_table(spark, root, f"{side}_names", TRIPLE)
        S.replace_table(C.catalog(names), root, f"{side}_catalog")
    return T.read_table(spark, root, "dict_catalog"), T.read_table(spark, root, "cve_catalog")


def report_frames(cve_catalog: DataFrame) -> dict[str, tuple[DataFrame, list[str], list]]:
    """The three reports: name -> (rows, columns, order)."""
    by_part = C.count_by(cve_catalog, ["part"])
    by_vendor = C.count_by(cve_catalog, ["part", "vendor"])
    return {
        "group_by_part.csv": (by_part, ["part", "count"], [F.col("count").desc(), F.col("part")]),
        "group_by_part_vendor.csv": (by_vendor, ["part", "vendor", "count"], [F.col("count").desc(), F.col("part"), F.col("vendor")]),
        "part_vendor_product.csv": (cve_catalog, TRIPLE, [F.col(c) for c in TRIPLE]),
    }


def summarize(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Catalogs and the three reports from the name tables under ``root``.

    Returns one row per report line: report, line_no (1-based), line.
    """
    _, cve_catalog = rebuild_catalogs(spark, root)
    out = None
    for report, (rows, columns, order) in report_frames(cve_catalog).items():
        numbered = S.write_numbered_report(rows, f"{out_dir.rstrip('/')}/{report}", columns, order)
        numbered = numbered.select(F.lit(report).alias("report"), "line_no", "line")
        out = numbered if out is None else out.unionByName(numbered)
    return out


def reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild both catalogs and count the membership listings: name, count."""
    dict_catalog, cve_catalog = rebuild_catalogs(spark, root)
    dict_names = T.read_table(spark, root, "dict_names", ["product"])
    cve_names = T.read_table(spark, root, "cve_names", ["product"])
    return R.membership_counts(dict_names, cve_names, dict_catalog, cve_catalog)


def append_feed_year(spark: SparkSession, items: DataFrame, root: str, year: int) -> None:
    """Load the names of one yearly feed into ``cve_names``, tagged ``feed_year``.

    The table is partitioned by ``feed_year`` and the load replaces only that
    year's partition, so years can be loaded one at a time, in any order, and a
    year loaded again (after a stop) replaces its rows instead of adding to them.
    """
    one = items.where(F.col("feed_name") == F.lit(I.yearly_feed_name(year)))
    rows = N.feed_names(one)
    S.replace_partition(rows.select(*NAME_COLUMNS), root, "cve_names", f"feed_year={year}")


def feed_items_from_files(items: DataFrame) -> DataFrame:
    """Feed items read from JSON files, shaped like the ``cve_items`` table.

    ``items`` is the output of ``sources.feeds.read_feed`` (feed_name, item text).
    The configuration nodes stay raw JSON text, so the same tree walk applies.
    """
    from cpelens.operators.items import ITEM_COLUMNS
    from cpelens.schemas import CVE_ITEMS
    from cpelens.sources.feeds import feed_time

    j = F.col("item")
    cols = {
        "cve_id": F.get_json_object(j, "$.cve.CVE_data_meta.ID"),
        "feed_name": F.col("feed_name"),
        "published": feed_time(F.get_json_object(j, "$.publishedDate")),
        "last_modified": feed_time(F.get_json_object(j, "$.lastModifiedDate")),
        "nodes_json": F.get_json_object(j, "$.configurations.nodes"),
    }
    types = {f.name: f.dataType for f in CVE_ITEMS.fields}
    return items.select(*[cols.get(c, F.lit(None)).cast(types[c]).alias(c) for c in ITEM_COLUMNS])


def ingest_files(
    spark: SparkSession,
    dictionary_paths: list[str],
    feed_dir: str,
    root: str,
    years=I.FEED_YEARS,
    on_error: str = "fail",
    dialect: str = "compat",
) -> DataFrame:
    """The load command from raw files: zipped/gzipped/plain XML dictionary and zipped yearly feeds.

    Every input is checked (dictionary documents complete, every yearly feed file
    present, every item readable) before either table is written; items that a file
    repeats are loaded each time; names are split and quarantined as
    in ``ingest``. Returns the written rows with a ``source`` column.
    """
    from cpelens.sources.archives import missing
    from cpelens.sources.dictionary_xml import read_dictionary
    from cpelens.sources.feeds import feed_archive, read_feed

    uris = read_dictionary(spark, dictionary_paths, on_error=on_error)
    uris = uris.checkpoint(eager=True)  # parsed once; also proves the documents are whole
    paths = [feed_archive(feed_dir, y) for y in years]
    if absent := missing(spark, paths):
        raise InputError(f"missing feed files: {', '.join(absent)}")
    raw, _ = read_feed(spark, paths)
    items = feed_items_from_files(raw).checkpoint(eager=True)
    S.replace_table(N.cpe_columns(uris, "uri", dialect), root, "dict_names")
    short = uris.where(F.coalesce(F.size(F.split("uri", ":", -1)) < 13, F.lit(True)))
    S.replace_table(short.select(F.lit(None).cast("long").alias("item_no"), F.col("uri").alias("value"), F.lit("short_name").alias("reason")), root, "dict_names_quarantine")
    load_feed_names(spark, items, root, dialect, distinct=False)
    d = T.read_table(spark, root, "dict_names").select(F.lit("dict").alias("source"), *NAME_COLUMNS)
    c = T.read_table(spark, root, "cve_names").select(F.lit("cve").alias("source"), *NAME_COLUMNS)
    return d.unionByName(c)
