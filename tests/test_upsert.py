import datetime as dt
import os
import tempfile

import fixtures
from cpelens.schemas import CVE_ITEMS
from cpelens.sinks.upsert import upsert_latest


def test_newest_version_wins_whatever_the_arrival_order(spark):
    root = tempfile.mkdtemp(prefix="run-")
    new = fixtures.item_row("CVE-2010-0001", "nvdcve-1.1-modified.json", [], ingested=dt.datetime(2023, 1, 5), last_modified=dt.datetime(2023, 1, 4))
    old = fixtures.item_row("CVE-2010-0001", "nvdcve-1.1-modified.json", [], ingested=dt.datetime(2023, 1, 9), last_modified=dt.datetime(2022, 1, 1))
    upsert_latest(spark, spark.createDataFrame([new], CVE_ITEMS), root, "latest")
    out = upsert_latest(spark, spark.createDataFrame([old], CVE_ITEMS), root, "latest")
    (row,) = out.collect()
    assert row["last_modified"] == dt.datetime(2023, 1, 4)
    again = upsert_latest(spark, spark.createDataFrame([old, new], CVE_ITEMS), root, "latest").collect()
    assert [tuple(r) for r in again] == [tuple(row)]
    assert len(os.listdir(f"{root}/latest")) == 1  # neither the older version nor the repeat wrote anything


def test_ids_that_left_the_input_leave_the_result(spark):
    from cpelens.plans.queries import latest_cve_items

    folder = tempfile.mkdtemp(prefix="run-")
    for ids in (range(40), range(30, 50), range(30, 50)):
        items = [fixtures.item_row(f"CVE-2010-{k:04}", "nvdcve-1.1-2010.json", []) for k in ids]
        spark.createDataFrame(items, CVE_ITEMS).write.mode("overwrite").parquet(f"{folder}/cve_items.parquet")
        assert {r["cve_id"][-4:] for r in latest_cve_items(spark, folder).collect()} == {f"{k:04}" for k in ids}
