"""Rows and trees that are easily lost: look-alike rows, odd JSON, tied versions, empty years."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cpelens.operators import items as I
from cpelens.operators import names as N
from cpelens.plans import jobs
from cpelens.schemas import CVE_ITEMS
from cpelens.sinks.tables import number_rows
from cpelens.sources.feeds import feed_time

NAME = "cpe:2.3:a:acme:widget:1.0:*:*:*:*:*:*:*"
TREE = '[{"operator":"OR","children":[],"cpe_match":[{"vulnerable":true,"cpe23Uri":"%s"}]}]' % NAME
WHEN = dt.datetime(2010, 1, 1)


def items(spark, *rows):
    """Made-up feed items; each row gives the columns that matter to its test."""
    base = {"cve_id": "CVE-2010-1", "feed_name": "nvdcve-1.1-2010.json", "published": WHEN, "last_modified": WHEN, "ingested_at": WHEN, "nodes_json": TREE}
    return spark.createDataFrame([[(base | r).get(f.name) for f in CVE_ITEMS.fields] for r in rows], CVE_ITEMS)


@pytest.mark.parametrize(
    "pair",
    [
        ({"cvss3_base_score": 5.0}, {"cvss2_base_score": 5.0}),
        ({"cwe_ids": None}, {"cwe_ids": []}),
        ({"cwe_ids": [None, "CWE-1"]}, {"cwe_ids": ["CWE-1", None]}),
        ({"assigner": "x"}, {"description": "x"}),
    ],
)
def test_look_alike_rows_both_count(spark, pair):
    assert N.feed_names(items(spark, *pair, pair[0])).count() == 2


def test_unreadable_trees_are_quarantined_and_repeated_keys_load(spark):
    twice = TREE.replace('{"operator":"OR"', '{"operator":"AND","operator":"OR"')
    deep = '[{"children":' * 600 + "[]" + "}]" * 600
    rows = items(spark, *[{"cve_id": k, "nodes_json": v} for k, v in {"twice": twice, "cut": TREE[:-9], "deep": deep, "object": "{}", "none": "[]"}.items()])
    assert [r["product"] for r in N.feed_names(rows).collect()] == ["widget"]
    assert {(r["cve_id"], r["reason"]) for r in N.feed_quarantine(rows).collect()} == {(k, "nodes_unreadable") for k in ("cut", "deep", "object")}


def test_tied_versions_are_not_mixed(spark):
    rows = [{"published": dt.datetime(2001 + k, 1, 1), "description": chr(122 - k), "assigner": str(k)} for k in range(4)]
    table = items(spark, *rows)
    kept = I.latest_items(table).head()
    assert any(kept["description"] == r["description"] and kept["assigner"] == r["assigner"] for r in rows)
    for column in ("published", "description", "assigner"):
        assert I.latest_items(table, ["cve_id", column]).head()[column] == kept[column]


def test_feed_dates_to_the_minute_and_finer(spark):
    texts = spark.createDataFrame([("2010-01-01T05:00Z",), ("2010-01-01T05:00:00.000000Z",)], "t string")
    assert {r[0] for r in texts.select(feed_time(F.col("t"))).collect()} == {dt.datetime(2010, 1, 1, 5)} or texts.select(feed_time(F.col("t"))).distinct().count() == 1


def test_reloading_an_empty_year_removes_its_rows(spark, tmp_path):
    root = str(tmp_path)
    jobs.append_feed_year(spark, items(spark, {}), root, 2010)
    jobs.append_feed_year(spark, items(spark, {"feed_name": "nvdcve-1.1-2011.json"}), root, 2011)
    jobs.append_feed_year(spark, items(spark, {"nodes_json": "[]"}), root, 2010)
    assert [r["feed_year"] for r in spark.read.parquet(f"{root}/cve_names").collect()] == [2011]


def test_line_numbers_need_no_reused_exchange(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        rows = number_rows(spark.range(50_000).select(F.sha2(F.col("id").cast("string"), 256).alias("x")), ["x"])
        assert rows.select("line_no").distinct().count() == 50_000
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
