"""Classifiers judged on held-out rows."""

import random

from pyspark.sql import functions as F

from cpelens.operators import catalogs as C
from cpelens.operators import items as I
from cpelens.operators import models
from cpelens.operators import names as N
from cpelens.plans import queries as Q


def test_part_classifier_beats_the_majority_class(spark, data_root):
    d = f"{data_root}/sf0.01"
    products = C.catalog(N.feed_triples(Q._items(spark, d)))
    predicted, held_out = models.part_classifier(Q.titled_names(Q._dictionary(spark, d)), products)
    scores = {r["cls"]: r for r in held_out.collect()}
    overall = scores["all"]
    majority = max(r["rows"] for c, r in scores.items() if c != "all") / overall["rows"]
    assert overall["recall"] >= 0.9 and overall["recall"] > majority
    assert predicted.count() == products.count() and predicted.where("predicted_part NOT IN ('a', 'o', 'h')").isEmpty()


def test_severity_classifier_predicts_every_unscored_item(spark, data_root):
    d = f"{data_root}/sf0.01"
    items = Q._items(spark, d)
    latest = I.latest_items(items, ["cve_id", "cvss3_severity", "description"])
    platforms = N.current_mentions(items, []).groupBy("cve_id").agg(F.concat_ws(" ", F.collect_set("vendor")).alias("platforms"))
    preds, held_out = models.severity_classifier(latest.join(platforms, "cve_id", "left_outer"))
    unscored = latest.where(F.col("cvss3_severity").isNull()).count()
    got = preds.collect()
    assert len(got) == unscored and len({r["cve_id"] for r in got}) == unscored
    assert {r["predicted_severity"] for r in got} <= {"LOW", "MEDIUM", "HIGH", "CRITICAL"}
    scores = {r["cls"]: r for r in held_out.collect()}
    majority = max(r["rows"] for c, r in scores.items() if c != "all") / scores["all"]["rows"]
    assert scores["all"]["recall"] >= majority - 0.02


def test_weighed_evidence_counts_where_words_tell_the_class(spark):
    """Made-up texts: in one table a word tells the class in four of five rows, in the other the words are drawn at random."""
    draw = random.Random(5)
    words = [f"word{k}" for k in range(40)]
    telling, random_words = [], []
    for k in range(1500):
        label = draw.choices("xyz", weights=(5, 3, 2))[0]
        filler = " ".join(draw.choices(words, k=12))
        telling.append((k, label, f"{filler} sign{label if draw.random() < 0.8 else draw.choice('xyz')}"))
        random_words.append((k, label, filler))

    def recall(rows):
        clf = models.Classifier(spark.createDataFrame(rows, "id long, label string, text string"), "text", "label", ["id"], weighed=True)
        scores = {r["cls"]: r for r in clf.held_out().collect()}
        return scores["all"]["recall"], scores["x"]["rows"] / scores["all"]["rows"]

    found, majority = recall(telling)
    assert found > majority + 0.2
    found, majority = recall(random_words)
    assert found == majority


def test_descriptions_tell_pairs_apart(spark):
    """Made-up products: one is another spelling of a listed one, one is a product of its own, and of one nothing is told."""
    pairs = [("a", "acme_inc", "kit", "acme", "kit", 0), ("a", "acme", "bit", "acme", "kit", 1), ("a", "acme", "kid", "acme", "kit", 1)]
    p = spark.createDataFrame(pairs, "part string, vendor string, product string, dict_vendor string, dict_product string, distance int")
    mentions = spark.createDataFrame([("c1", "acme_inc", "kit"), ("c2", "acme_inc", "kit"), ("c3", "acme", "bit"), ("c4", "acme", "kid")], "cve_id string, vendor string, product string")
    described = spark.createDataFrame([("c1", "acme", "kit"), ("c2", "acme_inc", "kit"), ("c3", "acme", "bit"), ("c4", "other", "tool")], "cve_id string, vendor string, product string")
    told = models.told_apart(p, mentions, described)
    assert {(r["vendor"], r["product"], r["same"]) for r in told.collect()} == {("acme_inc", "kit", 1.0), ("acme", "bit", 0.0)}
    # Too little to learn from: every pair gets the share of pairs that are the same.
    nothing = models.Matcher(p, told.where("same = 2")).score(p)
    assert {r["confidence"] for r in nothing.collect()} == {1.0}


def test_product_matcher_beats_a_fixed_distance_on_held_out_products(spark, data_root):
    pairs, matcher = Q.learned_matcher(spark, f"{data_root}/sf0.1")
    yes = (F.col("confidence") >= 0.5).cast("double")
    rule = (F.col("distance") <= 2).cast("double")
    n, learned, fixed = matcher.score(matcher.test).agg(F.count("*"), F.avg((yes == F.col("same")).cast("double")), F.avg((rule == F.col("same")).cast("double"))).first()
    assert n >= 30 and learned >= 0.95 and learned > fixed
