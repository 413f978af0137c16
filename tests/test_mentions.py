"""Counts and pairs of platform mentions on small made-up names."""

from cpelens.operators import mentions as M

NAMES = "feed_name string, part string, vendor string, product string"


def test_a_feed_without_names_counts_zero(spark):
    names = spark.createDataFrame([("a.json", "a", "acme", "x"), ("a.json", "a", "acme", "x"), ("a.json", "o", "acme", "y")], NAMES)
    feeds = spark.createDataFrame([("a.json",), ("b.json",), ("b.json",)], "feed_name string")
    assert sorted(map(tuple, M.products_per_feed_year(names, feeds).collect())) == [("a.json", 3, 2, 1), ("b.json", 0, 0, 0)]


def test_vendor_aliases_include_the_empty_vendor(spark):
    feed = spark.createDataFrame([("", "a", "_inc", "x"), ("", "a", "acme_co", "x"), ("", "a", "acme_co", "y"), ("", "a", "other_co", "x")], NAMES)
    listed = spark.createDataFrame([("", "a", "", "x"), ("", "a", "acme", "x")], NAMES)
    assert sorted(map(tuple, M.vendor_alias_candidates(feed, listed).collect())) == [("_inc", "", 1), ("acme_co", "acme", 2)]


def test_vendor_spellings_cluster_by_case_escape_and_suffix(spark):
    listed = spark.createDataFrame([("", "a", "acme", "x"), ("", "a", "lone", "x")], NAMES)
    feed = spark.createDataFrame([("", "a", "Acme_inc", "x"), ("", "a", "Acme_inc", "y"), ("", "a", "ac\\me", "x")], NAMES)
    found = {(r["cluster_key"], r["vendor"], r["in_dict"], r["in_cve"], r["dict_names"], r["cve_names"], r["spellings"]) for r in M.vendor_name_clusters(listed, feed).collect()}
    assert found == {("acme", "acme", True, False, 1, 0, 3), ("acme", "Acme_inc", False, True, 0, 2, 3), ("acme", "ac\\me", False, True, 0, 1, 3)}
