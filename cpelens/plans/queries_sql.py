"""Reference SQL (DuckDB dialect) for the named queries, used to test them.

Each constant states what one query returns over the input tables registered as
views named ``cpe_dictionary``, ``cve_items`` and ``feed_files``. The SQL is written
independently of the Spark plans (DuckDB's JSON functions walk the trees, a
recursive CTE descends them), so agreement between the two is a real check.
"""

from __future__ import annotations

_COLS = "part, vendor, product, version, update_, edition, language, sw_edition, target_sw, target_hw, other"

_SPLIT = """t[3] AS part, t[4] AS vendor, t[5] AS product, t[6] AS version, t[7] AS update_,
       t[8] AS edition, t[9] AS language, t[10] AS sw_edition, t[12] AS target_sw, t[11] AS target_hw, t[13] AS other"""


def walk_ctes(items_cte: str) -> str:
    """CTEs walking the trees of ``items_cte`` (needs iid and nodes_json) to good matches ``gm``."""
    return f"""
walk AS (
  SELECT iid, unnest(CASE WHEN json_type(nodes_json) = 'ARRAY' THEN json_extract(nodes_json, '$[*]') ELSE []::JSON[] END) AS node
  FROM {items_cte}
  UNION ALL
  SELECT iid, unnest(CASE WHEN json_type(node, '$.children') = 'ARRAY' THEN json_extract(node, '$.children[*]') ELSE []::JSON[] END) AS node
  FROM walk
),
lm AS (
  SELECT iid, unnest(CASE WHEN json_type(node, '$.cpe_match') = 'ARRAY' THEN json_extract(node, '$.cpe_match[*]') ELSE []::JSON[] END) AS m
  FROM walk
  WHERE NOT (coalesce(json_type(node, '$.children'), '') = 'ARRAY' AND json_array_length(node, '$.children') > 0)
),
bad AS (SELECT DISTINCT iid FROM lm WHERE coalesce(json_type(m, '$.cpe23Uri'), '') <> 'VARCHAR'),
gm AS (
  SELECT iid, json_extract_string(m, '$.cpe23Uri') AS uri, TRY_CAST(json_extract(m, '$.vulnerable') AS BOOLEAN) AS vulnerable
  FROM lm WHERE iid NOT IN (SELECT iid FROM bad)
)"""


#: Prefix defining dict_names and cve_names (with cve_id and feed_name) as CTEs.
NAME_TABLES = f"""
WITH RECURSIVE
dv AS (SELECT item_no, unnest(cpe23_attrs) AS a FROM cpe_dictionary),
dt AS (SELECT item_no, string_split(a.value, ':') AS t FROM dv),
dict_names AS (SELECT item_no, {_SPLIT} FROM dt WHERE len(t) >= 13),
yi AS MATERIALIZED (
  SELECT row_number() OVER () AS iid, cve_id, feed_name, nodes_json
  FROM (SELECT DISTINCT * FROM cve_items WHERE feed_name <> 'nvdcve-1.1-modified.json') d
  WHERE nodes_json IS NOT NULL
),
{walk_ctes("yi")},
ft AS (SELECT yi.cve_id, yi.feed_name, string_split(gm.uri, ':') AS t FROM gm JOIN yi USING (iid)),
cve_names AS (SELECT cve_id, feed_name, {_SPLIT} FROM ft WHERE len(t) >= 13),
dict_catalog AS (SELECT DISTINCT part, vendor, product FROM dict_names),
cve_catalog AS (SELECT DISTINCT part, vendor, product FROM cve_names)
"""

#: Prefix defining the current mentions (newest version of every id) as ``mentions``.
MENTIONS = f"""
WITH RECURSIVE
li AS MATERIALIZED (
  SELECT row_number() OVER () AS iid, * FROM (
    SELECT * FROM cve_items
    QUALIFY row_number() OVER (PARTITION BY cve_id ORDER BY last_modified DESC, ingested_at DESC) = 1
  ) x
),
lin AS (SELECT * FROM li WHERE nodes_json IS NOT NULL),
{walk_ctes("lin")},
mt AS (SELECT li.*, gm.uri AS name, gm.vulnerable, string_split(gm.uri, ':') AS t FROM gm JOIN li USING (iid)),
mentions AS (
  SELECT cve_id, published, last_modified, cvss3_severity, cvss3_base_score, cwe_ids, name,
         t[3] AS part, t[4] AS vendor, t[5] AS product, vulnerable
  FROM mt WHERE len(t) >= 13
)
"""

DICT_CATALOG = NAME_TABLES + "SELECT * FROM dict_catalog"
CVE_CATALOG = NAME_TABLES + "SELECT * FROM cve_catalog"
INGEST_DICTIONARY = NAME_TABLES + f"SELECT {_COLS} FROM dict_names"
INGEST_FEEDS = NAME_TABLES + f"SELECT {_COLS} FROM cve_names"
INGEST = NAME_TABLES + f"SELECT 'dict' AS source, {_COLS} FROM dict_names UNION ALL SELECT 'cve' AS source, {_COLS} FROM cve_names"
DICT_COUNT_BY_PART = NAME_TABLES + "SELECT part, count(*) AS count FROM dict_catalog GROUP BY part"
DICT_COUNT_BY_PART_VENDOR = NAME_TABLES + "SELECT part, vendor, count(*) AS count FROM dict_catalog GROUP BY part, vendor"
DICTIONARY_SUMMARY = NAME_TABLES + """SELECT part, count(DISTINCT vendor) AS vendors,
  count(DISTINCT (vendor, product)) AS products, count(*) AS entries FROM dict_names GROUP BY part"""

CVE_NAMES_NOT_IN_DICT = NAME_TABLES + f"SELECT {_COLS} FROM cve_names WHERE product NOT IN (SELECT product FROM dict_names)"
DICT_NAMES_NOT_IN_CVE = NAME_TABLES + f"SELECT {_COLS} FROM dict_names WHERE product NOT IN (SELECT product FROM cve_names)"
CVE_NAMES_IN_DICT = NAME_TABLES + f"SELECT {_COLS} FROM cve_names WHERE product IN (SELECT product FROM dict_names)"
DICT_NAMES_IN_CVE = NAME_TABLES + f"SELECT {_COLS} FROM dict_names WHERE product IN (SELECT product FROM cve_names)"
CVE_CATALOG_NOT_IN_DICT = NAME_TABLES + "SELECT * FROM cve_catalog WHERE product NOT IN (SELECT product FROM dict_catalog)"
DICT_CATALOG_NOT_IN_CVE = NAME_TABLES + "SELECT * FROM dict_catalog WHERE product NOT IN (SELECT product FROM cve_catalog)"

RECONCILE = NAME_TABLES + """
SELECT 'cve_names_not_in_dict' AS name, (SELECT count(*) FROM cve_names WHERE product NOT IN (SELECT product FROM dict_names)) AS count
UNION ALL SELECT 'dict_names_not_in_cve', (SELECT count(*) FROM dict_names WHERE product NOT IN (SELECT product FROM cve_names))
UNION ALL SELECT 'cve_names_in_dict', (SELECT count(*) FROM cve_names WHERE product IN (SELECT product FROM dict_names))
UNION ALL SELECT 'dict_names_in_cve', (SELECT count(*) FROM dict_names WHERE product IN (SELECT product FROM cve_names))
UNION ALL SELECT 'cve_catalog_not_in_dict', (SELECT count(*) FROM cve_catalog WHERE product NOT IN (SELECT product FROM dict_catalog))
UNION ALL SELECT 'dict_catalog_not_in_cve', (SELECT count(*) FROM dict_catalog WHERE product NOT IN (SELECT product FROM cve_catalog))
UNION ALL SELECT 'dict_catalog_size', (SELECT count(*) FROM dict_catalog)
UNION ALL SELECT 'cve_catalog_size', (SELECT count(*) FROM cve_catalog)
"""

PRODUCT_RECONCILIATION = NAME_TABLES + """,
d AS (SELECT product, count(*) AS n FROM dict_names GROUP BY product),
c AS (SELECT product, count(*) AS n FROM cve_names GROUP BY product)
SELECT coalesce(d.product, c.product) AS product, coalesce(d.n, 0) AS dict_names, coalesce(c.n, 0) AS cve_names,
       CASE WHEN d.n IS NOT NULL AND c.n IS NOT NULL THEN 'both' WHEN d.n IS NOT NULL THEN 'dict_only' ELSE 'cve_only' END AS presence
FROM d FULL OUTER JOIN c ON d.product = c.product
"""

TRIPLE_RECONCILIATION = NAME_TABLES + """
SELECT part, vendor, product, bool_or(src = 'd') AS in_dict, bool_or(src = 'c') AS in_cve FROM (
  SELECT *, 'd' AS src FROM dict_catalog UNION ALL SELECT *, 'c' AS src FROM cve_catalog
) GROUP BY part, vendor, product
"""

VENDOR_COVERAGE = NAME_TABLES + """
SELECT c.vendor, count(*) AS cve_products, count(d.product) AS listed, count(d.product) / count(*) AS share
FROM cve_catalog c LEFT JOIN dict_catalog d ON c.part = d.part AND c.vendor = d.vendor AND c.product = d.product
GROUP BY c.vendor
"""

CVE_PRODUCT_MENTIONS = NAME_TABLES + """
SELECT part, vendor, product, count(*) AS mentions, count(DISTINCT cve_id) AS cves FROM cve_names GROUP BY part, vendor, product
"""

PRODUCTS_PER_FEED_YEAR = NAME_TABLES + """
SELECT f.feed_name, count(c.feed_name) AS names,
       count(DISTINCT (part, vendor, product)) FILTER (WHERE c.feed_name IS NOT NULL) AS products, count(DISTINCT vendor) AS vendors
FROM (SELECT DISTINCT feed_name FROM cve_items WHERE feed_name <> 'nvdcve-1.1-modified.json') f
LEFT JOIN cve_names c ON c.feed_name = f.feed_name GROUP BY f.feed_name
"""

TOP_VENDORS_BY_PRODUCTS = NAME_TABLES + """
SELECT CAST(row_number() OVER (ORDER BY products DESC, vendor) AS INTEGER) AS rank, vendor, products FROM (
  SELECT vendor, count(*) AS products FROM cve_catalog GROUP BY vendor
) QUALIFY rank <= 20
"""

VENDORS_NOT_IN_DICTIONARY = NAME_TABLES + """
SELECT vendor, count(*) AS mentions, count(DISTINCT product) AS products FROM cve_names
WHERE vendor NOT IN (SELECT vendor FROM dict_names) GROUP BY vendor
"""

VERSION_COVERAGE = NAME_TABLES + """,
both_t AS (SELECT DISTINCT part, vendor, product FROM dict_catalog INTERSECT SELECT part, vendor, product FROM cve_catalog),
cv AS (SELECT DISTINCT part, vendor, product, version FROM cve_names WHERE version NOT IN ('*', '-')),
dvv AS (SELECT DISTINCT part, vendor, product, version FROM dict_names)
SELECT b.part, b.vendor, b.product,
  (SELECT count(*) FROM cv WHERE cv.part = b.part AND cv.vendor = b.vendor AND cv.product = b.product) AS cve_versions,
  (SELECT count(*) FROM cv WHERE cv.part = b.part AND cv.vendor = b.vendor AND cv.product = b.product
     AND NOT EXISTS (SELECT 1 FROM dvv WHERE dvv.part = cv.part AND dvv.vendor = cv.vendor AND dvv.product = cv.product AND dvv.version = cv.version)) AS unlisted
FROM both_t b
"""

CVE_NAMES_WITH_IDS = MENTIONS + "SELECT cve_id, published, name, part, vendor, product, vulnerable FROM mentions"

PRODUCT_CVE_COUNTS = MENTIONS + """
SELECT part, vendor, product, count(DISTINCT cve_id) AS cves, min(published) AS first_published, max(last_modified) AS last_modified
FROM mentions GROUP BY part, vendor, product
"""

NEW_PRODUCTS_BY_YEAR = MENTIONS + """,
pc AS (SELECT part, vendor, product, min(published) AS fp FROM mentions GROUP BY part, vendor, product)
SELECT CAST(year(fp AT TIME ZONE 'UTC') AS INTEGER) AS year, count(*) AS new_products,
  count(*) FILTER (WHERE part = 'a') AS apps, count(*) FILTER (WHERE part = 'o') AS systems,
  count(*) FILTER (WHERE part = 'h') AS hardware
FROM pc GROUP BY 1
"""

TOP_VENDORS_BY_CVES = MENTIONS + """
SELECT CAST(row_number() OVER (ORDER BY cves DESC, vendor) AS INTEGER) AS rank, vendor, cves FROM (
  SELECT vendor, count(DISTINCT cve_id) AS cves FROM mentions GROUP BY vendor
) QUALIFY rank <= 25
"""

SEVERITY_BY_VENDOR = MENTIONS + "SELECT vendor, cvss3_severity AS severity, count(DISTINCT cve_id) AS cves FROM mentions GROUP BY 1, 2"

VENDOR_SCORE_STATS = MENTIONS + """
SELECT vendor, count(*) AS cves, count(s) AS scored, avg(s) AS avg_score, max(s) AS max_score FROM (
  SELECT DISTINCT vendor, cve_id, cvss3_base_score AS s FROM mentions
) GROUP BY vendor
"""

WEAKNESS_BY_VENDOR = MENTIONS + """
SELECT vendor, cwe_id, count(DISTINCT cve_id) AS cves FROM (
  SELECT vendor, cve_id, unnest(cwe_ids) AS cwe_id FROM mentions
) GROUP BY vendor, cwe_id
"""

VULNERABLE_PRODUCTS = MENTIONS + """
SELECT part, vendor, product, count(DISTINCT cve_id) AS cves FROM mentions WHERE vulnerable GROUP BY part, vendor, product
"""

CVES_PER_YEAR = MENTIONS + """
SELECT CAST(year(published AT TIME ZONE 'UTC') AS INTEGER) AS year, count(*) AS cves,
  count(*) FILTER (WHERE cve_id IN (SELECT cve_id FROM mentions)) AS with_names,
  count(cvss3_base_score) AS scored,
  count(*) FILTER (WHERE starts_with(description, '** REJECT **')) AS rejected
FROM li GROUP BY 1
"""

LATEST_CVE_ITEMS = """
SELECT DISTINCT cve_id, feed_name, published, last_modified, ingested_at, assigner, description, cwe_ids,
  cvss3_base_score, cvss3_severity, cvss2_base_score, nodes_json
FROM cve_items
QUALIFY row_number() OVER (
  PARTITION BY cve_id
  ORDER BY last_modified DESC, ingested_at DESC, feed_name DESC NULLS LAST, published DESC NULLS LAST,
    assigner DESC NULLS LAST, description DESC NULLS LAST, cwe_ids DESC NULLS LAST, cvss3_base_score DESC NULLS LAST,
    cvss3_severity DESC NULLS LAST, cvss2_base_score DESC NULLS LAST, nodes_json DESC NULLS LAST
) = 1
"""

FEED_COMPLETENESS = """
SELECT coalesce(f.feed_name, i.feed_name) AS feed_name, f.feed_name IS NOT NULL AS listed,
  coalesce(i.n, 0) AS rows, coalesce(i.ids, 0) AS distinct_ids, f.feed_name IS NOT NULL AND coalesce(i.n, 0) > 0 AS complete
FROM (SELECT DISTINCT feed_name FROM feed_files) f
FULL OUTER JOIN (SELECT feed_name, count(*) AS n, count(DISTINCT cve_id) AS ids FROM cve_items GROUP BY feed_name) i
ON f.feed_name = i.feed_name
"""

DUPLICATE_DICTIONARY_NAMES = """
SELECT a.value AS name, count(*) AS occurrences, list_sort(list_distinct(list(item_no))) AS item_nos
FROM (SELECT item_no, unnest(cpe23_attrs) AS a FROM cpe_dictionary)
WHERE a.value IS NOT NULL GROUP BY a.value HAVING count(*) >= 2
"""

LEGACY_ONLY_ITEMS = """
SELECT item_no, item_name, list_filter(titles, lambda x: x.lang = 'en-US')[1].text AS title
FROM cpe_dictionary WHERE cpe23_attrs IS NULL OR len(cpe23_attrs) = 0
"""

#: Query name -> reference SQL.
BY_QUERY = {
    "dict_catalog": DICT_CATALOG,
    "cve_catalog": CVE_CATALOG,
    "ingest_dictionary": INGEST_DICTIONARY,
    "ingest_feeds": INGEST_FEEDS,
    "ingest": INGEST,
    "dict_count_by_part": DICT_COUNT_BY_PART,
    "dict_count_by_part_vendor": DICT_COUNT_BY_PART_VENDOR,
    "dictionary_summary": DICTIONARY_SUMMARY,
    "cve_names_not_in_dict": CVE_NAMES_NOT_IN_DICT,
    "dict_names_not_in_cve": DICT_NAMES_NOT_IN_CVE,
    "cve_names_in_dict": CVE_NAMES_IN_DICT,
    "dict_names_in_cve": DICT_NAMES_IN_CVE,
    "cve_catalog_not_in_dict": CVE_CATALOG_NOT_IN_DICT,
    "dict_catalog_not_in_cve": DICT_CATALOG_NOT_IN_CVE,
    "reconcile": RECONCILE,
    "product_reconciliation": PRODUCT_RECONCILIATION,
    "triple_reconciliation": TRIPLE_RECONCILIATION,
    "vendor_coverage": VENDOR_COVERAGE,
    "cve_product_mentions": CVE_PRODUCT_MENTIONS,
    "products_per_feed_year": PRODUCTS_PER_FEED_YEAR,
    "top_vendors_by_products": TOP_VENDORS_BY_PRODUCTS,
    "vendors_not_in_dictionary": VENDORS_NOT_IN_DICTIONARY,
    "version_coverage": VERSION_COVERAGE,
    "cve_names_with_ids": CVE_NAMES_WITH_IDS,
    "product_cve_counts": PRODUCT_CVE_COUNTS,
    "new_products_by_year": NEW_PRODUCTS_BY_YEAR,
    "top_vendors_by_cves": TOP_VENDORS_BY_CVES,
    "severity_by_vendor": SEVERITY_BY_VENDOR,
    "vendor_score_stats": VENDOR_SCORE_STATS,
    "weakness_by_vendor": WEAKNESS_BY_VENDOR,
    "vulnerable_products": VULNERABLE_PRODUCTS,
    "cves_per_year": CVES_PER_YEAR,
    "latest_cve_items": LATEST_CVE_ITEMS,
    "feed_completeness": FEED_COMPLETENESS,
    "duplicate_dictionary_names": DUPLICATE_DICTIONARY_NAMES,
    "legacy_only_items": LEGACY_ONLY_ITEMS,
}

PLATFORM_PAIRS = f"""
WITH RECURSIVE
li AS MATERIALIZED (
  SELECT row_number() OVER () AS iid, * FROM (
    SELECT * FROM cve_items
    QUALIFY row_number() OVER (PARTITION BY cve_id ORDER BY last_modified DESC, ingested_at DESC) = 1
  ) x WHERE nodes_json IS NOT NULL
),
roots AS (
  SELECT iid, cve_id, r.i - 1 AS root_pos, r.node
  FROM li, LATERAL (SELECT unnest(json_extract(nodes_json, '$[*]')) AS node, generate_subscripts(json_extract(nodes_json, '$[*]'), 1) AS i) r
  WHERE json_type(nodes_json) = 'ARRAY'
),
walk AS (
  SELECT iid, cve_id, root_pos, node FROM roots
  UNION ALL
  SELECT iid, cve_id, root_pos, unnest(CASE WHEN json_type(node, '$.children') = 'ARRAY' THEN json_extract(node, '$.children[*]') ELSE []::JSON[] END) FROM walk
),
lm AS (
  SELECT iid, cve_id, root_pos, unnest(CASE WHEN json_type(node, '$.cpe_match') = 'ARRAY' THEN json_extract(node, '$.cpe_match[*]') ELSE []::JSON[] END) AS m
  FROM walk WHERE NOT (coalesce(json_type(node, '$.children'), '') = 'ARRAY' AND json_array_length(node, '$.children') > 0)
),
bad AS (SELECT DISTINCT iid FROM lm WHERE coalesce(json_type(m, '$.cpe23Uri'), '') <> 'VARCHAR'),
am AS (
  SELECT lm.cve_id, lm.root_pos, string_split(json_extract_string(m, '$.cpe23Uri'), ':') AS t,
         TRY_CAST(json_extract(m, '$.vulnerable') AS BOOLEAN) AS vul
  FROM lm JOIN roots r ON lm.iid = r.iid AND lm.root_pos = r.root_pos
  WHERE lm.iid NOT IN (SELECT iid FROM bad) AND json_extract_string(r.node, '$.operator') = 'AND'
),
v AS (SELECT DISTINCT cve_id, root_pos, t[3] AS p, t[4] AS ve, t[5] AS pr FROM am WHERE len(t) >= 13 AND vul),
p AS (SELECT DISTINCT cve_id, root_pos, t[3] AS p, t[4] AS ve, t[5] AS pr FROM am WHERE len(t) >= 13 AND NOT vul)
SELECT v.p AS product_part, v.ve AS product_vendor, v.pr AS product, p.p AS platform_part, p.ve AS platform_vendor, p.pr AS platform,
       count(DISTINCT v.cve_id) AS cves
FROM v JOIN p ON v.cve_id = p.cve_id AND v.root_pos = p.root_pos
GROUP BY 1, 2, 3, 4, 5, 6
"""

BY_QUERY["platform_pairs"] = PLATFORM_PAIRS

BY_QUERY.update(
    {
        "match_uris": NAME_TABLES + "SELECT yi.feed_name, yi.cve_id, gm.uri FROM gm JOIN yi USING (iid)",
        "cpe_columns": INGEST_FEEDS,
        "count_by_part": NAME_TABLES + "SELECT part, count(*) AS count FROM cve_catalog GROUP BY part",
        "count_by_part_vendor": NAME_TABLES + "SELECT part, vendor, count(*) AS count FROM cve_catalog GROUP BY part, vendor",
        "order_by_count": NAME_TABLES + "SELECT part, count(*) AS count FROM cve_catalog GROUP BY part",
        "product_listing": CVE_CATALOG,
        "catalog_sizes": NAME_TABLES
        + "SELECT 'dict_catalog' AS name, count(*) AS count FROM dict_catalog UNION ALL SELECT 'cve_catalog', count(*) FROM cve_catalog",
        "replace_table": DICT_CATALOG,
        "insert_select": DICT_CATALOG,
        "write_report": NAME_TABLES + "SELECT part || ',' || vendor || ',' || product AS line FROM cve_catalog",
        "table_scan": NAME_TABLES + "SELECT part, vendor, product FROM dict_names",
        "feed_union": """SELECT cve_id, feed_name, published, last_modified, ingested_at, nodes_json
FROM (SELECT DISTINCT * FROM cve_items WHERE feed_name <> 'nvdcve-1.1-modified.json')""",
    }
)

_DICT_VALUES = """
dv2 AS (SELECT item_no, generate_subscripts(cpe23_attrs, 1) AS attr_pos, unnest(cpe23_attrs) AS a FROM cpe_dictionary),
dt2 AS (SELECT item_no, attr_pos, a.value AS value, coalesce(string_split(a.value, ':'), []) AS t FROM dv2)
"""

VALIDATE_DICTIONARY = f"""
WITH {_DICT_VALUES}
SELECT item_no, CAST(attr_pos AS INTEGER) AS attr_pos, reason, value FROM (
  SELECT item_no, attr_pos, value, 'too_few_tokens' AS reason FROM dt2 WHERE len(t) < 13
  UNION ALL SELECT item_no, attr_pos, value, 'bad_prefix' FROM dt2 WHERE NOT coalesce(t[1] = 'cpe' AND t[2] = '2.3', false)
  UNION ALL SELECT item_no, attr_pos, value, 'bad_part' FROM dt2 WHERE NOT coalesce(t[3] IN ('a', 'o', 'h'), false)
  UNION ALL SELECT item_no, attr_pos, value, 'empty_token' FROM dt2 WHERE list_contains(t[1:13], '')
)
"""

LEGACY_NAME_MISMATCH = """
WITH d AS (
  SELECT item_no, item_name, list_filter(cpe23_attrs, lambda a: a.name = 'name')[1].value AS cpe23_name FROM cpe_dictionary
), s AS (
  SELECT *, string_split(item_name, ':') AS l, string_split(cpe23_name, ':') AS n FROM d
  WHERE item_name IS NOT NULL AND cpe23_name IS NOT NULL
), f AS (
  SELECT item_no, item_name, cpe23_name,
    [CASE WHEN lower(regexp_replace(coalesce(l[2], ''), '^/', '')) <> lower(coalesce(n[3], '')) THEN 'part' END,
     CASE WHEN lower(coalesce(l[3], '')) <> lower(coalesce(n[4], '')) THEN 'vendor' END,
     CASE WHEN lower(coalesce(l[4], '')) <> lower(coalesce(n[5], '')) THEN 'product' END,
     CASE WHEN lower(coalesce(l[5], '')) <> lower(coalesce(n[6], '')) THEN 'version' END] AS m
  FROM s
)
SELECT item_no, item_name, cpe23_name, list_filter(m, lambda x: x IS NOT NULL) AS mismatched FROM f
WHERE len(list_filter(m, lambda x: x IS NOT NULL)) > 0
"""

DEPRECATED_ENTRIES = """
WITH d AS (
  SELECT item_no, list_filter(cpe23_attrs, lambda a: a.name = 'name')[1].value AS name, deprecation_date, deprecated_by
  FROM cpe_dictionary WHERE deprecated
), names AS (SELECT DISTINCT unnest(cpe23_attrs).value AS v FROM cpe_dictionary),
r AS (
  SELECT item_no, CAST(generate_subscripts(deprecated_by, 1) AS INTEGER) AS position, name, deprecation_date, unnest(deprecated_by) AS replacement
  FROM d WHERE len(deprecated_by) > 0
  UNION ALL
  SELECT item_no, NULL, name, deprecation_date, NULL FROM d WHERE deprecated_by IS NULL OR len(deprecated_by) = 0
)
SELECT item_no, position, name, deprecation_date, replacement,
  CASE WHEN replacement IS NULL THEN NULL ELSE replacement IN (SELECT v FROM names WHERE v IS NOT NULL) END AS replacement_found
FROM r
"""

CVES_NAMING_DEPRECATED = MENTIONS + """,
dn AS (
  SELECT list_filter(cpe23_attrs, lambda a: a.name = 'name')[1].value AS name, deprecated_by FROM cpe_dictionary WHERE deprecated
), rep AS (
  SELECT name, list_sort(list_distinct(flatten(list(coalesce(deprecated_by, []))))) AS replacements FROM dn WHERE name IS NOT NULL GROUP BY name
)
SELECT DISTINCT m.cve_id, m.name, rep.replacements FROM mentions m JOIN rep ON m.name = rep.name
"""

CASE_VARIANT_PRODUCTS = NAME_TABLES + """,
s AS (
  SELECT vendor, product, bool_or(src = 'd') AS in_dict, bool_or(src = 'c') AS in_cve FROM (
    SELECT DISTINCT vendor, product, 'd' AS src FROM dict_catalog UNION ALL SELECT DISTINCT vendor, product, 'c' FROM cve_catalog
  ) GROUP BY vendor, product
), k AS (SELECT lower(vendor) AS vendor_key, lower(product) AS product_key, * FROM s)
SELECT vendor_key, product_key, vendor, product, in_dict, in_cve FROM k
WHERE (vendor_key, product_key) IN (SELECT (vendor_key, product_key) FROM k GROUP BY 1 HAVING count(*) >= 2)
"""

VENDOR_ALIAS_CANDIDATES = NAME_TABLES + """,
missing AS (SELECT vendor, count(*) AS mentions FROM cve_names WHERE vendor NOT IN (SELECT vendor FROM dict_names) GROUP BY vendor),
suffixes AS (SELECT unnest(['_inc', '_corp', '_co', '_ltd', '_llc', '_gmbh']) AS s)
SELECT DISTINCT m.vendor, d.vendor AS dict_vendor, m.mentions
FROM missing m, suffixes x, (SELECT DISTINCT vendor FROM dict_names) d
WHERE m.vendor = d.vendor || x.s
"""

VERSION_RANGE_CRITERIA = """
WITH RECURSIVE
li AS MATERIALIZED (
  SELECT * FROM cve_items
  QUALIFY row_number() OVER (PARTITION BY cve_id ORDER BY last_modified DESC, ingested_at DESC) = 1
),
walk AS (
  SELECT cve_id, unnest(CASE WHEN json_type(nodes_json) = 'ARRAY' THEN json_extract(nodes_json, '$[*]') ELSE []::JSON[] END) AS node
  FROM li WHERE nodes_json IS NOT NULL
  UNION ALL
  SELECT cve_id, unnest(CASE WHEN json_type(node, '$.children') = 'ARRAY' THEN json_extract(node, '$.children[*]') ELSE []::JSON[] END) FROM walk
),
lm AS (
  SELECT cve_id, unnest(CASE WHEN json_type(node, '$.cpe_match') = 'ARRAY' THEN json_extract(node, '$.cpe_match[*]') ELSE []::JSON[] END) AS m
  FROM walk WHERE NOT (coalesce(json_type(node, '$.children'), '') = 'ARRAY' AND json_array_length(node, '$.children') > 0)
)
SELECT cve_id, json_extract_string(m, '$.cpe23Uri') AS name,
  json_extract_string(m, '$.versionStartIncluding') AS start_including, json_extract_string(m, '$.versionStartExcluding') AS start_excluding,
  json_extract_string(m, '$.versionEndIncluding') AS end_including, json_extract_string(m, '$.versionEndExcluding') AS end_excluding
FROM lm
WHERE json_extract(m, '$.versionStartIncluding') IS NOT NULL OR json_extract(m, '$.versionStartExcluding') IS NOT NULL
   OR json_extract(m, '$.versionEndIncluding') IS NOT NULL OR json_extract(m, '$.versionEndExcluding') IS NOT NULL
"""

NODE_TREE_PROFILE = """
WITH RECURSIVE
r AS MATERIALIZED (SELECT row_number() OVER () AS iid, feed_name, nodes_json FROM (SELECT DISTINCT * FROM cve_items) WHERE nodes_json IS NOT NULL),
walk AS (
  SELECT iid, 1 AS depth, unnest(CASE WHEN json_type(nodes_json) = 'ARRAY' THEN json_extract(nodes_json, '$[*]') ELSE []::JSON[] END) AS node FROM r
  UNION ALL
  SELECT iid, depth + 1, unnest(CASE WHEN json_type(node, '$.children') = 'ARRAY' THEN json_extract(node, '$.children[*]') ELSE []::JSON[] END) FROM walk
),
n AS (
  SELECT r.feed_name, w.depth, w.node,
    NOT (coalesce(json_type(w.node, '$.children'), '') = 'ARRAY' AND json_array_length(w.node, '$.children') > 0) AS leaf
  FROM walk w JOIN r USING (iid)
),
per AS (
  SELECT feed_name, count(*) FILTER (WHERE depth = 1) AS roots, count(*) AS nodes, count(*) FILTER (WHERE leaf) AS leaves,
    CAST(max(depth) AS INTEGER) AS max_depth,
    count(*) FILTER (WHERE depth = 1 AND json_extract_string(node, '$.operator') = 'AND') AS and_roots,
    CAST(coalesce(sum(CASE WHEN leaf AND json_type(node, '$.cpe_match') = 'ARRAY' THEN json_array_length(node, '$.cpe_match') ELSE 0 END), 0) AS BIGINT) AS matches
  FROM n GROUP BY feed_name
)
SELECT i.feed_name, i.items, coalesce(per.roots, 0) AS roots, coalesce(per.nodes, 0) AS nodes, coalesce(per.leaves, 0) AS leaves,
  per.max_depth, coalesce(per.and_roots, 0) AS and_roots, coalesce(per.matches, 0) AS matches
FROM (SELECT feed_name, count(*) AS items FROM r GROUP BY feed_name) i LEFT JOIN per USING (feed_name)
"""

VALIDATE_FEED_ITEMS = """
WITH RECURSIVE
r AS MATERIALIZED (SELECT row_number() OVER () AS iid, * FROM (SELECT DISTINCT * FROM cve_items)),
walk AS (
  SELECT iid, unnest(CASE WHEN json_type(nodes_json) = 'ARRAY' THEN json_extract(nodes_json, '$[*]') ELSE []::JSON[] END) AS node
  FROM r WHERE nodes_json IS NOT NULL
  UNION ALL
  SELECT iid, unnest(CASE WHEN json_type(node, '$.children') = 'ARRAY' THEN json_extract(node, '$.children[*]') ELSE []::JSON[] END) FROM walk
),
lm AS (
  SELECT iid, unnest(CASE WHEN json_type(node, '$.cpe_match') = 'ARRAY' THEN json_extract(node, '$.cpe_match[*]') ELSE []::JSON[] END) AS m
  FROM walk WHERE NOT (coalesce(json_type(node, '$.children'), '') = 'ARRAY' AND json_array_length(node, '$.children') > 0)
),
reasons AS (
  SELECT iid, 'nodes_missing' AS reason FROM r WHERE nodes_json IS NULL
  UNION ALL SELECT iid, 'match_without_uri' FROM lm WHERE coalesce(json_type(m, '$.cpe23Uri'), '') <> 'VARCHAR'
  UNION ALL SELECT iid, 'short_name' FROM lm
    WHERE json_type(m, '$.cpe23Uri') = 'VARCHAR' AND len(string_split(json_extract_string(m, '$.cpe23Uri'), ':')) < 13
)
SELECT DISTINCT r.cve_id, r.feed_name, r.last_modified, reasons.reason FROM reasons JOIN r USING (iid)
"""

BY_QUERY.update(
    {
        "validate_dictionary": VALIDATE_DICTIONARY,
        "legacy_name_mismatch": LEGACY_NAME_MISMATCH,
        "deprecated_entries": DEPRECATED_ENTRIES,
        "cves_naming_deprecated": CVES_NAMING_DEPRECATED,
        "case_variant_products": CASE_VARIANT_PRODUCTS,
        "vendor_alias_candidates": VENDOR_ALIAS_CANDIDATES,
        "version_range_criteria": VERSION_RANGE_CRITERIA,
        "node_tree_profile": NODE_TREE_PROFILE,
        "validate_feed_items": VALIDATE_FEED_ITEMS,
    }
)

FEED_GAPS = """
WITH RECURSIVE
y AS MATERIALIZED (
  SELECT row_number() OVER () AS iid, feed_name, nodes_json
  FROM (SELECT DISTINCT * FROM cve_items WHERE feed_name <> 'nvdcve-1.1-modified.json')
),
roots AS (
  SELECT iid, r.i AS root_pos, r.node
  FROM y, LATERAL (SELECT unnest(json_extract(nodes_json, '$[*]')) AS node, generate_subscripts(json_extract(nodes_json, '$[*]'), 1) AS i) r
  WHERE nodes_json IS NOT NULL AND json_type(nodes_json) = 'ARRAY'
),
walk AS (
  SELECT iid, root_pos, node FROM roots
  UNION ALL
  SELECT iid, root_pos, unnest(CASE WHEN json_type(node, '$.children') = 'ARRAY' THEN json_extract(node, '$.children[*]') ELSE []::JSON[] END) FROM walk
),
facts AS (
  SELECT iid, root_pos, node,
    coalesce(json_type(node, '$.children'), '') = 'ARRAY' AS ch_arr,
    coalesce(json_type(node, '$.children'), '') = 'ARRAY' AND json_array_length(node, '$.children') > 0 AS followed,
    coalesce(json_type(node, '$.cpe_match'), '') = 'ARRAY' AS m_arr
  FROM walk
),
lm AS (
  SELECT iid, root_pos, unnest(CASE WHEN m_arr THEN json_extract(node, '$.cpe_match[*]') ELSE []::JSON[] END) AS m
  FROM facts WHERE NOT followed
),
per_root AS (
  SELECT r.iid, r.root_pos, count(lm.m) FILTER (WHERE json_type(lm.m, '$.cpe23Uri') = 'VARCHAR') AS good
  FROM roots r LEFT JOIN lm ON r.iid = lm.iid AND r.root_pos = lm.root_pos GROUP BY 1, 2
),
k AS (
  SELECT feed_name, 'item_without_nodes' AS kind, count(*) AS c FROM y WHERE nodes_json IS NULL GROUP BY 1
  UNION ALL SELECT y.feed_name, 'children_not_array', count(*) FROM facts JOIN y USING (iid) WHERE NOT ch_arr GROUP BY 1
  UNION ALL SELECT y.feed_name, 'cpe_match_not_array', count(*) FROM facts JOIN y USING (iid) WHERE NOT followed AND NOT m_arr GROUP BY 1
  UNION ALL SELECT y.feed_name, 'match_without_uri', count(*) FROM lm JOIN y USING (iid)
    WHERE coalesce(json_type(m, '$.cpe23Uri'), '') <> 'VARCHAR' GROUP BY 1
  UNION ALL SELECT y.feed_name, 'root_without_names', count(*) FROM per_root JOIN y USING (iid) WHERE good = 0 GROUP BY 1
  UNION ALL SELECT DISTINCT feed_name, 'feed_without_items', 1 FROM feed_files
    WHERE kind = 'yearly' AND feed_name NOT IN (SELECT feed_name FROM y)
)
SELECT feed_name, kind, CAST(c AS BIGINT) AS count FROM k WHERE c > 0
"""

BY_QUERY["feed_gaps"] = FEED_GAPS
