import json

from pyspark.sql import functions as F

import fixtures
from cpelens.operators import items as I
from cpelens.operators import names as N
from cpelens.operators import trees
from cpelens.schemas import CVE_ITEMS
from cpelens.sources.tables import read_items_table


def items(spark):
    return spark.createDataFrame(fixtures.item_rows(), CVE_ITEMS)


def test_feed_names_follow_children_and_drop_bad_items(spark):
    got = sorted(r["product"] for r in N.feed_names(items(spark)).collect())
    assert got == fixtures.EXPECTED_FEED_PRODUCTS


def test_quarantine_reasons(spark):
    q = {(r["cve_id"], r["reason"]) for r in N.feed_quarantine(items(spark)).collect()}
    assert ("CVE-2004-0001", "match_without_uri") in q
    assert ("CVE-2004-0006", "match_without_uri") in q
    assert ("CVE-2004-0005", "nodes_missing") in q
    assert ("CVE-2004-0004", "short_name") in q
    assert len(q) == 4


def test_walk_reaches_any_depth(spark):
    deep = fixtures.node([], ["cpe:2.3:a:deep:bottom:1:*:*:*:*:*:*:*"])
    for _ in range(40):
        deep = fixtures.node([deep], ["cpe:2.3:a:deep:ignored:1:*:*:*:*:*:*:*"])
    df = spark.createDataFrame([("CVE-1", json.dumps([deep]))], "cve_id string, nodes_json string")
    rows = trees.item_matches(df, ["cve_id"]).collect()
    assert [(r["uri"], r["depth"]) for r in rows] == [("cpe:2.3:a:deep:bottom:1:*:*:*:*:*:*:*", 41)]


def test_escaped_children_key_is_still_followed(spark):
    text = '[{"\\u0063hildren": [{"cpe_match": [{"cpe23Uri": "x"}]}], "cpe_match": [{"cpe23Uri": "top"}]}]'
    df = spark.createDataFrame([("CVE-1", text)], "cve_id string, nodes_json string")
    assert [r["uri"] for r in trees.item_matches(df, ["cve_id"]).collect()] == ["x"]


def test_fold_equals_recursive_cte_on_real_items(spark, sf_small):
    y = I.yearly_items(read_items_table(spark, sf_small)).where(F.col("nodes_json").isNotNull())
    cols = I.ROW_KEY + ["root_pos", "depth"]
    a = trees.reached_nodes(y, I.ROW_KEY).select(*cols, F.to_json("node").alias("n"))
    b = trees.reached_nodes_recursive(y, I.ROW_KEY).select(*cols, F.to_json("node").alias("n"))
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
