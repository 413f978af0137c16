"""Named queries: each takes a session and the folder holding the input tables.

The input folder holds ``cpe_dictionary.parquet``, ``cve_items.parquet`` and
``feed_files.parquet``. Queries that must leave tables behind write them to a
folder derived from the session's shared checkpoint folder and the input folder,
so reruns replace their earlier output. Every function returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cpelens.operators import catalogs as C
from cpelens.operators import dictionary as D
from cpelens.operators import feeds as FE
from cpelens.operators import history as H
from cpelens.operators import items as I
from cpelens.operators import mentions as M
from cpelens.operators import names as N
from cpelens.operators import phrases as P
from cpelens.operators import reconcile as R
from cpelens.operators import trees
from cpelens.plans import jobs
from cpelens.schemas import NAME_COLUMNS, TRIPLE
from cpelens.session import input_version, prepare, shared_dir, warehouse_for
from cpelens.sinks import tables as S
from cpelens.sinks.upsert import upsert_latest
from cpelens.sources import tables as T


def _dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return T.read_dictionary_table(spark, data_dir)


def _items(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return T.read_items_table(spark, data_dir)


def _dict_names(spark, data_dir):
    return N.dictionary_names(_dictionary(spark, data_dir)).select(*NAME_COLUMNS)


def _cve_names(spark, data_dir, keep=None):
    return N.feed_names(_items(spark, data_dir), keep=keep)


# ---------------------------------------------------------------- loading


def ingest_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dictionary names table: one row per 2.3 name attribute, eleven columns."""
    return jobs.ingest_dictionary(spark, data_dir, warehouse_for(spark, data_dir, "ingest_dictionary"))


def ingest_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed names table: one row per reached leaf match of the yearly feeds."""
    return jobs.ingest_feeds(spark, data_dir, warehouse_for(spark, data_dir, "ingest_feeds"))


def ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both name tables, dictionary first, tagged by source."""
    prepare(spark)
    return jobs.ingest(spark, data_dir, warehouse_for(spark, data_dir, "ingest"))


def feed_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items of each yearly feed by what became of them: loaded, without names, or set aside and why."""
    return N.load_audit(_items(spark, data_dir))


def append_feed_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every feed year one at a time (a year loaded again replaces its rows)."""
    prepare(spark)
    root = warehouse_for(spark, data_dir, "append_feed_year")
    items = _items(spark, data_dir)
    jobs.check_yearly_feeds(items)
    for year in I.FEED_YEARS:
        jobs.append_feed_year(spark, items, root, year)
    return T.read_table(spark, root, "cve_names").select(F.col("feed_year").cast("int"), *NAME_COLUMNS)


# ---------------------------------------------------------------- catalogs and reports


def dict_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (part, vendor, product) of the dictionary names, stored as a table."""
    root = warehouse_for(spark, data_dir, "dict_catalog")
    S.replace_table(C.catalog(N.dictionary_triples(_dictionary(spark, data_dir))), root, "dict_catalog")
    return T.read_table(spark, root, "dict_catalog")


def cve_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (part, vendor, product) of the feed names, stored as a table."""
    root = warehouse_for(spark, data_dir, "cve_catalog")
    S.replace_table(C.catalog(N.feed_triples(_items(spark, data_dir))), root, "cve_catalog")
    return T.read_table(spark, root, "cve_catalog")


def dict_count_by_part(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct dictionary products per platform class."""
    return C.count_by(C.catalog(N.dictionary_triples(_dictionary(spark, data_dir))), ["part"])


def dict_count_by_part_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct dictionary products per platform class and vendor."""
    return C.count_by(C.catalog(N.dictionary_triples(_dictionary(spark, data_dir))), ["part", "vendor"])


def cve_count_by_part_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct feed products per platform class and vendor, largest first."""
    return C.order_by_count(C.count_by(C.catalog(N.feed_triples(_items(spark, data_dir))), ["part", "vendor"]), ["part", "vendor"])


def dictionary_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendors, products and names per platform class in the dictionary."""
    return C.dictionary_summary(N.dictionary_triples(_dictionary(spark, data_dir)))


def summarize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the name tables, then write both catalogs and the three reports."""
    prepare(spark)
    root = warehouse_for(spark, data_dir, "summarize")
    jobs.ingest(spark, data_dir, root)
    return jobs.summarize(spark, root, f"{root}/reports")


def end_to_end_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The load and report commands in one run, from the raw tables to the reports."""
    prepare(spark)
    root = warehouse_for(spark, data_dir, "end_to_end_reports")
    jobs.ingest(spark, data_dir, root)
    return jobs.summarize(spark, root, f"{root}/reports")


def report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three report files, byte for byte as they are in storage."""
    prepare(spark)
    root = warehouse_for(spark, data_dir, "report_files")
    jobs.ingest(spark, data_dir, root)
    jobs.summarize(spark, root, f"{root}/reports")
    return S.read_bytes(spark, [f"{root}/reports/{name}" for name in jobs.REPORTS])


def reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild both catalogs and count what is in one source, the other or both."""
    prepare(spark)
    root = warehouse_for(spark, data_dir, "reconcile")
    jobs.ingest(spark, data_dir, root)
    return jobs.reconcile(spark, root)


# ---------------------------------------------------------------- membership listings


def cve_names_not_in_dict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed name rows whose product no dictionary name has (product compared alone)."""
    return R.absent_from(_cve_names(spark, data_dir), _dict_names(spark, data_dir))


def dict_names_not_in_cve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dictionary name rows whose product no feed name has."""
    return R.absent_from(_dict_names(spark, data_dir), _cve_names(spark, data_dir))


def cve_names_in_dict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed name rows whose product some dictionary name has, under any vendor."""
    return R.present_in(_cve_names(spark, data_dir), _dict_names(spark, data_dir))


def dict_names_in_cve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dictionary name rows whose product some feed name has."""
    return R.present_in(_dict_names(spark, data_dir), _cve_names(spark, data_dir))


def _catalogs(spark, data_dir):
    return C.catalog(N.dictionary_triples(_dictionary(spark, data_dir))), C.catalog(N.feed_triples(_items(spark, data_dir)))


def cve_catalog_not_in_dict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed catalog triples whose product is missing from the dictionary catalog."""
    d, c = _catalogs(spark, data_dir)
    return R.absent_from(c, d)


def dict_catalog_not_in_cve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dictionary catalog triples whose product is missing from the feed catalog."""
    d, c = _catalogs(spark, data_dir)
    return R.absent_from(d, c)


def triple_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every triple of either catalog, with which catalogs hold that exact triple."""
    d, c = _catalogs(spark, data_dir)
    return R.triple_reconciliation(d, c)


def product_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product of either source, its name counts on each side and where it is present."""
    return R.product_reconciliation(_dict_names(spark, data_dir).select("product"), _cve_names(spark, data_dir).select("product"))


def vendor_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed vendor: its (part, product) pairs and the share the dictionary lists exactly."""
    d, c = _catalogs(spark, data_dir)
    return R.vendor_coverage(d, c)


# ---------------------------------------------------------------- splitting variants


def cve_names_spec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed names split by the specification: escapes honoured, standard target order."""
    return N.feed_names(_items(spark, data_dir), dialect="spec").select(*NAME_COLUMNS)


def dict_names_spec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dictionary names split by the specification."""
    return N.dictionary_names(_dictionary(spark, data_dir), dialect="spec").select(*NAME_COLUMNS)


def escape_affected_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names whose fields shift when escapes are honoured."""
    from cpelens.functions.names import plain_tokens, spec_tokens, token

    d = N.dictionary_values(_dictionary(spark, data_dir)).where(F.col("value").isNotNull()).select(F.lit("dict").alias("source"), F.col("value").alias("name"))
    c = N.feed_uris(_items(spark, data_dir)).select(F.lit("cve").alias("source"), F.col("uri").alias("name"))
    names = d.unionByName(c).distinct()
    p, s = plain_tokens(F.col("name")), spec_tokens(F.col("name"))
    out = names.select(
        "source",
        "name",
        F.size(p).cast("int").alias("plain_tokens"),
        F.size(s).cast("int").alias("spec_tokens"),
        token(p, 3).alias("plain_vendor"),
        token(p, 4).alias("plain_product"),
        token(s, 3).alias("spec_vendor"),
        token(s, 4).alias("spec_product"),
    )
    differs = (
        (F.col("plain_tokens") != F.col("spec_tokens"))
        | ~F.col("plain_vendor").eqNullSafe(F.col("spec_vendor"))
        | ~F.col("plain_product").eqNullSafe(F.col("spec_product"))
    )
    return out.where(differs)


# ---------------------------------------------------------------- dictionary checks


def validate_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dictionary names failing the basic shape checks, one row per failed check."""
    return D.validate_dictionary(_dictionary(spark, data_dir))


def duplicate_dictionary_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names listed more than once, with the entries holding them."""
    return D.duplicate_names(_dictionary(spark, data_dir))


def legacy_only_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dictionary entries without any 2.3 name."""
    return D.legacy_only_items(_dictionary(spark, data_dir))


def legacy_name_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries whose legacy name disagrees with their 2.3 name, and in which fields."""
    return D.legacy_name_mismatch(_dictionary(spark, data_dir))


def deprecated_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deprecated entries with each replacement and whether the dictionary has it."""
    return D.deprecated_entries(_dictionary(spark, data_dir))


# ---------------------------------------------------------------- current versions


def latest_cve_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current version of every vulnerability, upserted into a table keyed by cve_id.

    The table belongs to one state of the input, so ids that a changed input lacks don't stay.
    """
    version = input_version(spark, f"{data_dir}/cve_items.parquet")
    root = warehouse_for(spark, data_dir, f"latest_cve_items/{version}")
    return upsert_latest(spark, _items(spark, data_dir), root, "latest_cve_items")


def cve_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every period in which a version of a vulnerability was current, stored as a table."""
    root = warehouse_for(spark, data_dir, "cve_history")
    S.replace_table(H.version_periods(_items(spark, data_dir)), root, "cve_history")
    return T.read_table(spark, root, "cve_history")


def cve_names_with_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Platform mentions of current versions with id, publication date and vulnerable flag."""
    return M.with_ids(N.current_mentions(_items(spark, data_dir)))


def product_cve_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per triple: distinct current vulnerabilities, first publication and latest change."""
    return M.product_cve_counts(N.current_mentions(_items(spark, data_dir), ["published", "last_modified"]))


def new_products_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triples by the year a current vulnerability first named them."""
    return M.new_products_by_year(M.product_cve_counts(N.current_mentions(_items(spark, data_dir), ["published", "last_modified"])))


def top_vendors_by_cves(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 25 vendors named by the most distinct current vulnerabilities."""
    return M.top_vendors_by_cves(N.current_mentions(_items(spark, data_dir), []))


def severity_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct current vulnerabilities per vendor and severity."""
    return M.severity_by_vendor(N.current_mentions(_items(spark, data_dir), ["cvss3_severity"]))


def vendor_score_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vendor: vulnerabilities, scored ones, mean and largest score."""
    return M.vendor_score_stats(N.current_mentions(_items(spark, data_dir), ["cvss3_base_score"]))


def weakness_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct current vulnerabilities per vendor and weakness id."""
    return M.weakness_by_vendor(N.current_mentions(_items(spark, data_dir), ["cwe_ids"]))


def vulnerable_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triples that some current vulnerability marks as vulnerable."""
    return M.vulnerable_products(N.current_mentions(_items(spark, data_dir), []))


def cves_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per publication year: current vulnerabilities, those naming platforms, scored, rejected."""
    items = _items(spark, data_dir)
    latest = I.latest_items(items, ["cve_id", "published", "cvss3_base_score", "description"])
    return M.cves_per_year(latest, N.current_mentions(items, []))


def cves_naming_deprecated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current vulnerabilities naming a deprecated name, with its replacements."""
    return M.cves_naming_deprecated(N.current_mentions(_items(spark, data_dir), []), D.deprecated_names(_dictionary(spark, data_dir)))


def version_range_criteria(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches of current vulnerabilities that carry version range bounds."""
    latest = I.latest_items(_items(spark, data_dir), ["cve_id", "nodes_json"]).where(F.col("nodes_json").isNotNull())
    return M.version_range_criteria(trees.leaf_matches(latest, ["cve_id"]))


# ---------------------------------------------------------------- feed names


def cve_product_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed triple: mentions (repeats counted) and distinct vulnerabilities."""
    return M.product_mentions(N.feed_triples(_items(spark, data_dir), keep=["cve_id"]))


def products_per_feed_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per yearly feed file: names, distinct triples and distinct vendors."""
    items = _items(spark, data_dir)
    return M.products_per_feed_year(N.feed_triples(items, keep=["feed_name"]), items.where(F.col("feed_name") != I.MODIFIED_FEED))


def top_vendors_by_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 vendors with the most distinct products in the feed catalog."""
    return M.top_vendors_by_products(C.catalog(N.feed_triples(_items(spark, data_dir))))


def vendors_not_in_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed vendors no dictionary name has, with mentions and products."""
    return M.vendors_not_in_dictionary(N.feed_triples(_items(spark, data_dir)), N.dictionary_triples(_dictionary(spark, data_dir)))


def vendor_alias_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed vendors missing from the dictionary that extend a dictionary vendor by a company suffix."""
    return M.vendor_alias_candidates(N.feed_triples(_items(spark, data_dir)), N.dictionary_triples(_dictionary(spark, data_dir)))


def case_variant_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendor and product spellings that differ only in letter case across both sources."""
    d, c = _catalogs(spark, data_dir)
    return M.case_variant_products(d, c)


def version_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per triple on both sides: feed versions and those the dictionary does not list."""
    return M.version_coverage(_dict_names(spark, data_dir), _cve_names(spark, data_dir))


# ---------------------------------------------------------------- feed structure


def feed_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed file: listed, delivered rows, distinct ids, complete."""
    return FE.feed_completeness(T.read_feed_files_table(spark, data_dir), _items(spark, data_dir))


def feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Structural gaps the tree walk meets, per yearly feed file and kind."""
    return FE.feed_gaps(_items(spark, data_dir), T.read_feed_files_table(spark, data_dir))


def node_tree_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape of the configuration trees per feed file."""
    return FE.node_tree_profile(_items(spark, data_dir))


def validate_feed_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item versions that cannot be loaded as they are, with the reason."""
    return FE.validate_feed_items(_items(spark, data_dir))


def feed_item_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names added or removed between consecutive versions of each vulnerability."""
    return FE.feed_item_changes(_items(spark, data_dir))


__all__ = [n for n in dir() if not n.startswith("_")]


# ---------------------------------------------------------------- estimates, graphs, fuzzy matching


def approx_distinct_products_per_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """HLL++ estimate of distinct products per feed vendor."""
    from cpelens.operators import approx as A

    return A.distinct_products_per_vendor(N.feed_triples(_items(spark, data_dir)))


def approx_mention_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of mentions per triple, per class."""
    from cpelens.operators import approx as A

    per = N.feed_triples(_items(spark, data_dir)).groupBy(*TRIPLE).agg(F.count(F.lit(1)).alias("mentions"))
    return A.mention_quantiles(per)


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 most mentioned feed triples with their mention counts."""
    from cpelens.operators import approx as A

    per = N.feed_triples(_items(spark, data_dir)).groupBy(*TRIPLE).agg(F.count(F.lit(1)).alias("mentions"))
    return A.top_products(per)


def approx_product_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Theta-sketch estimate of the Jaccard similarity of the two product sets."""
    from cpelens.operators import approx as A

    return A.product_overlap(N.dictionary_triples(_dictionary(spark, data_dir)), N.feed_triples(_items(spark, data_dir)))


def deprecation_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each deprecated name resolved to the current names its replacement links reach."""
    from cpelens.operators import graphs as G

    return G.deprecation_chains(_dictionary(spark, data_dir))


def product_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triples clustered through vulnerabilities that name them together."""
    from cpelens.operators import graphs as G

    return G.product_components(N.current_mentions(_items(spark, data_dir), []))


def fuzzy_product_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest dictionary product (edit distance at most 3, same part and vendor) for feed products the dictionary lacks."""
    from cpelens.operators import fuzzy as Z

    d, c = _catalogs(spark, data_dir)
    return Z.nearest_products(R.absent_from(c, d), d)


def described_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed products that a vulnerability's description names, and whether its configuration does."""
    items = _items(spark, data_dir)
    found = P.described(I.latest_items(items, ["cve_id", "description"]), N.dictionary_triples(_dictionary(spark, data_dir)))
    return P.configured(found, N.current_mentions(items, []))


def vendor_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendor spellings of both sources that differ only by case, escapes or a company suffix."""
    return M.vendor_name_clusters(N.dictionary_triples(_dictionary(spark, data_dir)), N.feed_triples(_items(spark, data_dir)))


def platform_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vulnerable products paired with the platforms they need, from AND roots of current items."""
    items = _items(spark, data_dir)
    base = items.select("cve_id", "last_modified", "ingested_at", "nodes_json", I.row_digest().alias("_digest"))
    ops = F.transform(trees.roots(F.col("nodes_json")), lambda r: F.try_variant_get(r, "$.operator", "string"))
    walked = trees.with_matches(base).select("cve_id", "last_modified", "ingested_at", F.col("nodes_json").isNull().alias("_null"), ops.alias("_roots"), "_m", "_digest")
    latest = I.latest_items(walked, ["cve_id", "last_modified", "ingested_at", "_null", "_roots", "_m"])
    loadable = latest.select("cve_id", "_roots", N.loadable_matches().alias("_m"))
    return M.platform_pairs(loadable)


# ---------------------------------------------------------------- single operators as queries
#
# Each building block of the jobs above, run on its own over the input tables.


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """A stored table read back by column: the product column of the loaded dictionary names."""
    root = warehouse_for(spark, data_dir, "table_scan")
    jobs.ingest_dictionary(spark, data_dir, root)
    return T.read_table(spark, root, "dict_names", ["part", "vendor", "product"])


def config_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per root configuration node of the distinct yearly items (node as JSON text)."""
    rows = I.yearly_items(_items(spark, data_dir)).where(F.col("nodes_json").isNotNull())
    roots = rows.select("feed_name", "cve_id", F.posexplode(trees.roots(F.col("nodes_json"))).alias("root_pos", "node"))
    return roots.select("feed_name", "cve_id", F.col("root_pos").cast("int"), F.to_json("node").alias("node"))


def leaf_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reached leaf of the distinct yearly items, at any depth (leaf as JSON text)."""
    rows = I.yearly_items(_items(spark, data_dir)).where(F.col("nodes_json").isNotNull())
    nodes = trees.reached_nodes(rows, ["feed_name", "cve_id", "row_hash"])
    return nodes.where("is_leaf").select("feed_name", "cve_id", "root_pos", "depth", F.to_json("node").alias("leaf"))


def match_uris(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cpe23Uri of every match in a reached leaf of a loadable yearly item, repeats kept."""
    return N.feed_uris(_items(spark, data_dir)).select("feed_name", "cve_id", "uri")


def cpe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed names split into the eleven name-table columns."""
    return N.feed_names(_items(spark, data_dir)).select(*NAME_COLUMNS)


def feed_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bag union of the 21 yearly feeds, named one by one (each must have delivered rows)."""
    items = _items(spark, data_dir)
    jobs.check_yearly_feeds(items)
    names = [I.yearly_feed_name(y) for y in I.FEED_YEARS]
    return I.distinct_rows(items.where(F.col("feed_name").isin(*names)), ["nodes_json"]).drop("row_hash")


def count_by_part(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed catalog triples per platform class (the group_by_part report's rows)."""
    return C.count_by(C.catalog(N.feed_triples(_items(spark, data_dir))), ["part"])


def count_by_part_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed catalog triples per platform class and vendor."""
    return C.count_by(C.catalog(N.feed_triples(_items(spark, data_dir))), ["part", "vendor"])


def order_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class counts of the feed catalog, largest first, ties by part."""
    return C.order_by_count(count_by_part(spark, data_dir), ["part"])


def product_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole feed catalog, ascending by part, vendor and product."""
    return C.product_listing(C.catalog(N.feed_triples(_items(spark, data_dir))))


def catalog_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of each catalog: name, count."""
    d, c = _catalogs(spark, data_dir)
    return C.catalog_sizes(dict_catalog=d, cve_catalog=c)


def coverage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the six membership listings: name, count."""
    d, c = _catalogs(spark, data_dir)
    counts = R.membership_counts(_dict_names(spark, data_dir).select("product"), _cve_names(spark, data_dir).select("product"), d, c)
    return counts.where(~F.col("name").endswith("_size"))


def empty_like(spark: SparkSession, data_dir: str) -> DataFrame:
    """An empty catalog table created from a projection of the name table (LIMIT 0), stored and read back."""
    root = warehouse_for(spark, data_dir, "empty_like")
    S.replace_table(S.empty_like(N.dictionary_triples(_dictionary(spark, data_dir)), TRIPLE), root, "dict_catalog")
    return T.read_table(spark, root, "dict_catalog")


def replace_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop-and-load of the dictionary catalog, twice: the second load replaces the first."""
    root = warehouse_for(spark, data_dir, "replace_table")
    cat = C.catalog(N.dictionary_triples(_dictionary(spark, data_dir)))
    S.replace_table(cat, root, "dict_catalog")
    S.replace_table(cat, root, "dict_catalog")
    return T.read_table(spark, root, "dict_catalog")


def insert_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create an empty catalog table, then append the distinct triples to it by column name."""
    root = warehouse_for(spark, data_dir, "insert_select")
    triples = N.dictionary_triples(_dictionary(spark, data_dir))
    S.replace_table(S.empty_like(triples, TRIPLE), root, "dict_catalog")
    S.append_table(C.catalog(triples).select("product", "vendor", "part"), root, "dict_catalog", TRIPLE)
    return T.read_table(spark, root, "dict_catalog")


def write_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ordered product listing written as a report file and read back: one row per line."""
    root = warehouse_for(spark, data_dir, "write_report")
    cat = C.catalog(N.feed_triples(_items(spark, data_dir)))
    path = S.write_report(cat, f"{root}/part_vendor_product.csv", TRIPLE, [F.col(c) for c in TRIPLE])
    return S.read_report(spark, path)


# ---------------------------------------------------------------- learned classifiers


def titled_names(dictionary: DataFrame) -> DataFrame:
    """Title, part, vendor and product of each dictionary name."""
    from cpelens.functions.names import NAME_TOKENS, plain_tokens, triple_columns

    title = F.get(F.filter("titles", lambda t: t["lang"] == F.lit("en-US")), 0)["text"]
    values = dictionary.select(title.alias("title"), F.explode("cpe23_attrs").alias("a")).select("title", plain_tokens(F.col("a.value")).alias("t"))
    return values.where(F.size("t") >= NAME_TOKENS).select("title", *triple_columns(F.col("t")))


def part_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Platform class of each feed product, as predicted by a classifier trained on dictionary names."""
    from cpelens.operators import models

    products = C.catalog(N.feed_triples(_items(spark, data_dir)))
    predictions, _ = models.part_classifier(titled_names(_dictionary(spark, data_dir)), products)
    return predictions


def severity_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted severity of current vulnerabilities that carry no score."""
    from cpelens.operators import models

    items = _items(spark, data_dir)
    latest = I.latest_items(items, ["cve_id", "cvss3_severity", "description"])
    platforms = N.current_mentions(items, []).groupBy("cve_id").agg(
        F.concat_ws(" ", F.collect_set(F.concat_ws(" ", "vendor", "product"))).alias("platforms")
    )
    predictions, _ = models.severity_classifier(latest.join(platforms, "cve_id", "left_outer"))
    return predictions


def learned_matcher(spark: SparkSession, data_dir: str):
    """Candidate pairs of feed and dictionary products, and a matcher that descriptions have taught to judge them."""
    from cpelens.operators import fuzzy as Z
    from cpelens.operators import models

    items = _items(spark, data_dir)
    d, c = _catalogs(spark, data_dir)
    shared_dir(spark)
    pairs = Z.match_products(c, d, M.COMPANY_SUFFIXES, tau=Z.MAX_DISTANCE).checkpoint()
    described = P.described(I.latest_items(items, ["cve_id", "description"]), d.union(c))
    same = models.told_apart(pairs, N.current_mentions(items, []), described)
    return pairs, models.Matcher(pairs, same.checkpoint())


def product_matcher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dictionary entries that feed triples missing from the dictionary denote, by a trained matcher.

    Candidates agree in the vendor but for company suffixes, letter case and escapes, and
    in the product but for these and up to three spelling edits; ``reason`` says which
    separates the names. ``confidence`` is the learned chance that both are one product;
    pairs that more likely differ are left out.
    """
    pairs, matcher = learned_matcher(spark, data_dir)
    return matcher.score(pairs).where("confidence >= 0.5")
