from pyspark.sql import functions as F

from cpelens.plans import queries as Q


def test_distinct_products_per_vendor_within_bound(spark, sf_small):
    est = {r["vendor"]: r["products"] for r in Q.approx_distinct_products_per_vendor(spark, sf_small).collect()}
    names = Q.N.feed_triples(Q._items(spark, sf_small))
    exact = {r["vendor"]: r["n"] for r in names.groupBy("vendor").agg(F.count_distinct("product").alias("n")).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[v] - exact[v]) <= 0.05 * exact[v] for v in exact)


def test_overlap_close_to_exact(spark, sf_small):
    (row,) = Q.approx_product_overlap(spark, sf_small).collect()
    d = {r["product"] for r in Q.N.dictionary_triples(Q._dictionary(spark, sf_small)).collect()}
    c = {r["product"] for r in Q.N.feed_triples(Q._items(spark, sf_small)).collect()}
    assert abs(row["jaccard"] - len(d & c) / len(d | c)) <= 0.02
    assert abs(row["dict_products"] - len(d)) <= 0.02 * len(d)
    assert abs(row["cve_products"] - len(c)) <= 0.02 * len(c)


def test_top_products_are_the_largest_counts(spark, sf_small):
    top = Q.approx_top_products(spark, sf_small).collect()
    per = Q.cve_product_mentions(spark, sf_small).collect()
    counts = sorted((r["mentions"] for r in per), reverse=True)
    assert len(top) == min(50, len(per))
    assert min(r["mentions"] for r in top) >= counts[min(50, len(counts)) - 1]
