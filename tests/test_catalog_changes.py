"""The log of catalog changes against the catalog recomputed after every delivery."""

import datetime as dt
import random
import tempfile
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException

import fixtures
from cpelens.operators.names import current_mentions
from cpelens.schemas import CVE_ITEMS
from cpelens.streaming import deliveries as D
from test_batches import stop_at
from test_streaming import deliveries, stream


def made_up():
    """Deliveries with late versions, repeats, versions that tie and items that can't be loaded."""
    draw, day = random.Random(8), lambda n: dt.datetime(2023, 1, 1 + n)
    name = lambda: f"cpe:2.3:a:acme:{draw.choice('abcd')}:{draw.randint(1, 2)}:*:*:*:*:*:*:*"
    nodes = lambda: draw.choice([None, [], [fixtures.node([], [name() for _ in range(draw.randint(1, 3))])], [fixtures.node([], [name()])], [fixtures.node([], [name(), {"vulnerable": True}])]])
    rows = [fixtures.item_row(f"CVE-2010-{draw.randint(1, 5):04}", "nvdcve-1.1-modified.json", nodes(), ingested=day(draw.randint(0, 5)), last_modified=day(draw.randint(0, 5))) for _ in range(40)]
    return rows + rows[:4]


@pytest.mark.parametrize("stop", [None, 3, 4])
def test_changes_after_every_delivery(spark, monkeypatch, stop):
    rows = made_up()
    source, run = deliveries(spark, tempfile.mkdtemp(prefix="run-"), rows), tempfile.mkdtemp(prefix="run-")
    if stop:
        with monkeypatch.context() as patch:
            stop_at(patch, stop, True)
            with pytest.raises(StreamingQueryException):
                D.stream_catalog_changes(stream(spark, source), f"{run}/out", f"{run}/cp")
    found = sorted(map(tuple, D.stream_catalog_changes(stream(spark, source), f"{run}/out", f"{run}/cp").collect()))

    items, expected, before = spark.createDataFrame(rows, CVE_ITEMS).cache(), [], Counter()
    for at in sorted({r[4] for r in rows}):
        pairs = {(m["cve_id"], m["part"], m["vendor"], m["product"]) for m in current_mentions(items.where(items["ingested_at"] <= at), []).collect()}
        now = Counter(p[1:] for p in pairs)
        expected += [(*t, at, "added" if now[t] else "removed", now[t]) for t in now.keys() | before.keys() if bool(now[t]) != bool(before[t])]
        before = now
    assert found == sorted(expected)
    assert {"added", "removed"} == {r[4] for r in found}
    assert {tuple(r) for r in D.listed_products(spark, f"{run}/out").collect()} == {(*t, n) for t, n in before.items()}
