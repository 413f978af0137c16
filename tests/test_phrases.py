"""Described products against a plain scan of every text for every phrase."""

import random

import regex

from cpelens.operators import phrases


def words(text):
    return [w.lower() for w in regex.findall(r"[\p{L}\p{Nd}]+", text or "")]


def test_longest_phrases(spark):
    """Made-up vendors, products and sentences over few words, so that phrases overlap."""
    draw = random.Random(11)
    part = lambda: draw.choice("_ . \\: - & /".split()).join(draw.choices(["acme", "Web", "server", "éa", "2", "pro"], k=draw.randint(1, 3)))
    listed = [(part(), part()) for _ in range(120)] + [("*", "acme"), ("acme", "-"), ("acme", "web"), ("acme_web", "server"), ("acme", "web_server"), ("ACME", "web")]
    texts = {f"c{k}": " ".join(draw.choices(["Acme", "web", "SERVER,", "éa", "2", "pro.", "the", "(x)"], k=draw.randint(0, 40))) for k in range(60)} | {"none": None, "empty": "", "one": "acme"}
    found = phrases.described(spark.createDataFrame(list(texts.items()), "cve_id string, description string"), spark.createDataFrame(listed * 2, "vendor string, product string"))
    expected = set()
    for key, text in texts.items():
        split = words(text)
        for at in range(len(split)):
            fits = [(v, p) for v, p in set(listed) if words(v) and words(p) and split[at : at + len(words(v) + words(p))] == words(v) + words(p)]
            most = max((len(words(v) + words(p)) for v, p in fits), default=0)
            expected |= {(key, v, p) for v, p in fits if len(words(v) + words(p)) == most}
    rows = [tuple(r) for r in found.collect()]
    assert sorted(rows) == sorted(expected) and len(rows) > 100


def test_configured(spark):
    found = spark.createDataFrame([("a", "acme", "web_server"), ("a", "acme_web", "server"), ("b", "acme", "web_server")], "cve_id string, vendor string, product string")
    named = spark.createDataFrame([("a", "ACME", "web-server"), ("a", "acme", "web server")], "cve_id string, vendor string, product string")
    assert sorted(tuple(r) for r in phrases.configured(found, named).collect()) == [("a", "acme", "web_server", True), ("a", "acme_web", "server", False), ("b", "acme", "web_server", False)]
