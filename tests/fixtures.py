"""Small hand-made input tables (all values are invented for the tests)."""

from __future__ import annotations

import datetime as dt
import json

from cpelens.operators.items import FEED_YEARS, MODIFIED_FEED, yearly_feed_name
from cpelens.schemas import CPE_DICTIONARY, CVE_ITEMS, FEED_FILES

T0 = dt.datetime(2023, 1, 2, 0, 0)

DICTIONARY_NAMES = [
    ["cpe:2.3:a:acme:widget:1.0:*:*:*:*:linux:x64:*"],
    ["cpe:2.3:a:acme:widget:2.0:*:*:*:*:*:*:*"],
    ["cpe:2.3:o:globex:core_os:-:*:*:*:*:*:*:*"],
    ["cpe:2.3:h:initech:router:1:*:*:*:*:*:*:*"],
    ["cpe:2.3:h:initech:router:2:*:*:*:*:*:*:*"],
    ["cpe:2.3:a:acme:foo\\:bar:1.0:*:*:*:*:*:*:*"],
    ["cpe:2.3:a:b\\&c:dialer:1.0:*:*:*:*:*:*:*"],
    [],
]


def dictionary_rows():
    rows = []
    for i, names in enumerate(DICTIONARY_NAMES, start=1):
        attrs = [{"name": "name", "value": n} for n in names] or None
        rows.append((i, None, attrs, [{"lang": "en-US", "text": f"title {i}"}], None, i == 2 or None, None, None, None))
    return rows


def node(children=None, matches=None, **extra):
    n = dict(extra)
    if children is not None:
        n["children"] = children
    if matches is not None:
        n["cpe_match"] = [m if isinstance(m, dict) else {"vulnerable": True, "cpe23Uri": m} for m in matches]
    return n


#: Items per yearly feed: (cve_id, nodes) with nodes as Python data (None = no nodes).
FEED_ITEMS = {
    2002: [
        ("CVE-2002-0001", [node([], ["cpe:2.3:a:acme:widget:1.0:*:*:*:*:linux:x64:*"] * 2, operator="OR")]),
        (
            "CVE-2002-0002",
            [
                node(
                    [
                        node([], ["cpe:2.3:a:acme:gadget:3.1:*:*:*:*:*:*:*", "cpe:2.3:a:acme:gadget:3.2:*:*:*:*:*:*:*"]),
                        node([], [{"vulnerable": False, "cpe23Uri": "cpe:2.3:o:globex:core_os:-:*:*:*:*:*:*:*"}]),
                    ],
                    ["cpe:2.3:a:acme:skipped:1:*:*:*:*:*:*:*"],
                    operator="AND",
                )
            ],
        ),
        ("CVE-2002-0003", []),
    ],
    2003: [
        (
            "CVE-2003-0001",
            [
                node([node([node([], ["cpe:2.3:a:other_co:widget:9:*:*:*:*:*:*:*"])])]),
                node([], []),
                node(None, ["cpe:2.3:a:acme:foo\\:baz:2.0:*:*:*:*:*:*:*", "cpe:2.3:a:acme:x\\,y:1:*:*:*:*:*:*:*"]),
            ],
        )
    ],
    # Odd items: a bad match drops the whole item; children as an object is a leaf;
    # [{}] beside a match yields nothing; a short name is dropped alone; null nodes.
    2004: [
        ("CVE-2004-0001", [node([], ["cpe:2.3:a:bad:one:1:*:*:*:*:*:*:*", {"vulnerable": True}])]),
        ("CVE-2004-0002", [node({"x": 1}, ["cpe:2.3:a:odd:leaf:1:*:*:*:*:*:*:*"])]),
        ("CVE-2004-0003", [node([{}], ["cpe:2.3:a:odd:hidden:1:*:*:*:*:*:*:*"])]),
        ("CVE-2004-0004", [node([], ["cpe:2.3:a:short:name", "cpe:2.3:a:odd:kept:1:*:*:*:*:*:*:*"])]),
        ("CVE-2004-0005", None),
        ("CVE-2004-0006", [node([], [{"vulnerable": True, "cpe23Uri": 7}])]),
    ],
}

#: Products of the feed names the fixture must yield (repeats counted).
EXPECTED_FEED_PRODUCTS = sorted(
    ["widget", "widget", "gadget", "gadget", "core_os", "widget", "foo\\", "x\\,y", "leaf", "kept"]
)


def item_row(cve_id, feed, nodes, ingested=T0, last_modified=None, published=None, severity=None, score=None):
    return (
        cve_id,
        feed,
        published or dt.datetime(int(cve_id[4:8]), 1, 1),
        last_modified or dt.datetime(2022, 12, 1),
        ingested,
        "a@b.example",
        "made-up description",
        ["CWE-79"],
        score,
        severity,
        None,
        None if nodes is None else json.dumps(nodes),
    )


def item_rows():
    rows = []
    for year in FEED_YEARS:
        listed = FEED_ITEMS.get(year, [(f"CVE-{year}-9999", [])])
        for cve_id, nodes in listed:
            rows.append(item_row(cve_id, yearly_feed_name(year), nodes))
    # An exact repeat collapses; the modified feed is not part of the feed names.
    rows.append(rows[0])
    rows.append(item_row("CVE-2002-0001", MODIFIED_FEED, [node([], ["cpe:2.3:a:acme:newer:1:*:*:*:*:*:*:*"])], last_modified=dt.datetime(2023, 2, 1)))
    return rows


def feed_file_rows():
    rows = [(yearly_feed_name(y), y, "yearly", T0, 1, 1, 1, "AB") for y in FEED_YEARS]
    rows.append((MODIFIED_FEED, None, "modified", T0, 1, 1, 1, "CD"))
    return rows


def write_tables(spark, folder):
    spark.createDataFrame(dictionary_rows(), CPE_DICTIONARY).write.mode("overwrite").parquet(f"{folder}/cpe_dictionary.parquet")
    spark.createDataFrame(item_rows(), CVE_ITEMS).write.mode("overwrite").parquet(f"{folder}/cve_items.parquet")
    spark.createDataFrame(feed_file_rows(), FEED_FILES).write.mode("overwrite").parquet(f"{folder}/feed_files.parquet")
    return folder
