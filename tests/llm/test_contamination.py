"""Benchmark passages in documents against a plain search of every window at every place."""

import hashlib
import random
import re

import pytest

from cpelens.llm import contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ITEMS = "item_id long, text string"
DOCS = "doc_id long, text string, n_hit int"


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(text, items, width=10):
    found, held, hits = words(text), set(), set()
    for item, passage in items:
        listed = words(passage)
        for k in range(max(1, len(listed) - width + 1) if listed else 0):
            window = listed[k : k + width]
            for at in range(len(found) - len(window) + 1):
                if found[at : at + len(window)] == window:
                    held.add(str(item))
                    hits.update(range(at, at + len(window)))
    return len(found), len(hits), len(held), hashlib.sha256(",".join(sorted(held)).encode()).hexdigest(), bool(hits)


@pytest.mark.parametrize("part", [500_000, 20])
def test_exact_passages(spark, part):
    draw = random.Random(3)
    some = lambda n, of="the of and stone river light ünd 42".split(): " ".join(draw.choices(of, k=n))
    items = [(k, some(n)) for k, n in enumerate([10, 14, 25, 9, 3, 1, 40])] + [(7, None), (8, ""), (9, " ?! "), (10, "the of the of the of the of the of the of")]
    items += [items[2], (100, items[1][1])]
    texts = [some(60) for _ in range(30)] + [None, "", "the", "The-OF, " * 3000, items[0][1].upper().replace(" ", " -- "), items[6][1][:-1]]
    texts += [f"{some(5)} {items[k][1]} {some(5)} {items[6][1]}" for k in (0, 1, 2, 3)]
    rows = [(k, t, 1) for k, t in enumerate(texts)]
    found = contamination.contaminated(spark.createDataFrame([*rows, rows[-1]], DOCS), spark.createDataFrame(items, ITEMS), part=part).collect()
    assert len(found) == len(rows) + 1
    for r in found:
        assert (r["n_words"], r["n_hit"], r["n_items"], r["items_sha256"], r["contaminated"]) == plain(texts[r["doc_id"]], items)
        assert set(r["items"]) <= set(r["near_items"])


def test_near_passages(spark):
    item = "one two three four five six seven eight nine ten"
    texts = {1: item.replace("five six", "six five"), 2: item.replace("five", "five extra"), 3: item.replace("five", "other"), 4: " ".join(reversed(item.split())), 5: f"{item} {item}"}
    docs = spark.createDataFrame([(k, t, 1) for k, t in texts.items()], DOCS)
    found = {r["doc_id"]: (r["near_items"], r["n_hit"]) for r in contamination.contaminated(docs, spark.createDataFrame([(6, item)], ITEMS)).collect()}
    assert found == {1: (["6"], 0), 2: (["6"], 0), 3: ([], 0), 4: ([], 0), 5: (["6"], 20)}


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b c", 1)], DOCS), spark.createDataFrame([(1, "a b")], ITEMS)
    assert contamination.contaminated(docs.limit(0), items).count() == 0
    (row,) = contamination.contaminated(docs, items.limit(0)).collect()
    assert (row["n_words"], row["contaminated"]) == (3, False)
