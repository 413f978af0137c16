"""Importance resampling against a count feature by feature."""

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

from cpelens.llm import importance

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, [crc32(f.encode()) % 10_000 for f in [*words, *map(" ".join, zip(words, words[1:]))]]


def test_weights_scores_and_ranks(spark):
    base = "The river ran PAST the old mill, and Élan-vital met İstanbul at noon in 1999 again and again"
    texts = [f"{base} {' word' * (k % 5)} n{k} {base if k % 3 else 'stone light'}" for k in range(90)]
    texts += [None, "", " .,;\0 ", "one", "a " * 70_000, texts[0], texts[1]]
    rows = [(k, t, 1.5) for k, t in enumerate(texts)]
    targets = ["old mill at noon", None, "", "the river"]
    docs, target = spark.createDataFrame(rows, "doc_id long, text string, weight double"), spark.createDataFrame([(t,) for t in targets], "text string")
    found = {r["doc_id"]: (r["n_features"], r["weight"], r["score"], r["rank"]) for r in importance.resample(docs, target).collect()}

    corpus, wanted = (Counter(b for t in some for b in features(t)[1]) for some in (texts, targets))
    total, total_wanted = corpus.total() + 10_000, wanted.total() + 10_000
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * total / ((corpus[b] + 1) * total_wanted)))
    plain, able = {}, []
    for k, text in enumerate(texts):
        words, buckets = features(text)
        weight = sum(map(gain, buckets)) // max(len(buckets), 1)
        draw = int(hashlib.sha256(f"7:{k}".encode()).hexdigest()[:8], 16)
        plain[k] = len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((draw + 0.5) / 2**32)))
        able += [k] if len(words) >= 20 else []
    drawn = sorted(able, key=lambda k: (-plain[k][2], k))[: 25 * len(able) // 100]
    assert found == {k: (*v, drawn.index(k) + 1 if k in drawn else None) for k, v in plain.items()}


def test_repeated_rows_and_ids(spark):
    """Rows without an id and rows that repeat one each take part."""
    text = "some words " * 15
    docs = spark.createDataFrame([(None, text), (None, text), (5, text), (5, text)], "doc_id long, text string")
    found = importance.resample(docs, docs, percent=50).collect()
    assert len(found) == 4 and sorted(r["rank"] for r in found if r["rank"]) == [1, 2]
    assert importance.resample(docs.limit(0), docs).count() == 0
    assert all(r["weight"] <= 0 for r in importance.resample(docs, docs.limit(0)).collect())
