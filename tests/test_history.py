import datetime as dt
import random

import fixtures
from cpelens.operators.history import as_of, version_periods
from cpelens.operators.items import ITEM_COLUMNS, latest_items
from cpelens.schemas import CVE_ITEMS


def test_every_moment_shows_the_items_current_then(spark):
    """Made-up deliveries with late versions, repeats and ties."""
    draw, day = random.Random(5), lambda n: dt.datetime(2023, 1, 1 + n)
    rows = [fixtures.item_row(f"CVE-2010-{draw.randint(1, 6):04}", "nvdcve-1.1-modified.json", [], ingested=day(draw.randint(0, 9)), last_modified=day(draw.randint(0, 5)), score=float(draw.randint(0, 3))) for _ in range(80)]
    items = spark.createDataFrame(rows + rows[:9], CVE_ITEMS).cache()
    periods = version_periods(items).cache()
    columns = [c for c in ITEM_COLUMNS if c != "ingested_at"]
    for n in range(10):
        now = as_of(periods, day(n)).select(*columns)
        then = latest_items(items.where(items["ingested_at"] <= day(n))).select(*columns)
        assert sorted(map(str, now.collect())) == sorted(map(str, then.collect()))
    ends = {(r["cve_id"], r["valid_to"]) for r in periods.collect() if r["valid_to"]}
    assert ends <= {(r["cve_id"], r["valid_from"]) for r in periods.collect()}
    assert periods.count() > 15
