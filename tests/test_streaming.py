"""Stream jobs on made-up deliveries: final state, and a stop and restart."""

import datetime as dt
import os
import tempfile


import fixtures
from cpelens.schemas import CVE_ITEMS
from cpelens.streaming import deliveries as D
from test_plans import plan


def deliveries(spark, folder, rows):
    """Write one folder per ingested_at, modification times in delivery order."""
    stamps = sorted({r[4] for r in rows})
    for i, ts in enumerate(stamps):
        part = [r for r in rows if r[4] == ts]
        path = os.path.join(folder, f"d{i:04d}")
        spark.createDataFrame(part, CVE_ITEMS).coalesce(1).write.parquet(path)
        for f in os.listdir(path):
            os.utime(os.path.join(path, f), (1_600_000_000 + i, 1_600_000_000 + i))
    return folder


def stream(spark, folder):
    return spark.readStream.schema(CVE_ITEMS).option("maxFilesPerTrigger", 1).parquet(f"{folder}/d*")


def rows():
    t = dt.datetime(2023, 1, 2)
    w = ["cpe:2.3:a:acme:widget:1:*:*:*:*:*:*:*"]
    g = ["cpe:2.3:a:acme:gadget:1:*:*:*:*:*:*:*"]
    def n(m):
        return [fixtures.node([], m)]

    return [
        fixtures.item_row("CVE-2020-0001", "nvdcve-1.1-2020.json", n(w), ingested=t, last_modified=dt.datetime(2022, 1, 1), published=dt.datetime(2022, 6, 1)),
        fixtures.item_row("CVE-2020-0002", "nvdcve-1.1-2020.json", n(w + w), ingested=t, last_modified=dt.datetime(2022, 1, 1), published=dt.datetime(2022, 6, 8)),
        # A newer version of 0001 replaces its names.
        fixtures.item_row("CVE-2020-0001", "nvdcve-1.1-modified.json", n(g), ingested=t + dt.timedelta(days=1), last_modified=dt.datetime(2023, 1, 2), published=dt.datetime(2022, 6, 1)),
        # An older version arriving later loses; its published date is too late for the week count.
        fixtures.item_row("CVE-2020-0001", "nvdcve-1.1-modified.json", n(w), ingested=t + dt.timedelta(days=2), last_modified=dt.datetime(2021, 1, 1), published=dt.datetime(2022, 1, 1)),
        fixtures.item_row("CVE-2020-0003", "nvdcve-1.1-modified.json", n(g), ingested=t + dt.timedelta(days=3), last_modified=dt.datetime(2023, 1, 5), published=dt.datetime(2022, 6, 2)),
    ]


def test_latest_items_and_names_survive_a_restart(spark):
    all_rows = rows()
    full = tempfile.mkdtemp(prefix="run-")
    src = deliveries(spark, tempfile.mkdtemp(prefix="run-"), all_rows)
    latest = {r["cve_id"]: r["last_modified"] for r in D.stream_latest_items(stream(spark, src), f"{full}/out", f"{full}/cp").collect()}
    assert latest == {"CVE-2020-0001": dt.datetime(2023, 1, 2), "CVE-2020-0002": dt.datetime(2022, 1, 1), "CVE-2020-0003": dt.datetime(2023, 1, 5)}

    # Stop after the first two deliveries, then restart on the same checkpoint with all of them.
    part_src = deliveries(spark, tempfile.mkdtemp(prefix="run-"), [r for r in all_rows if r[4] <= dt.datetime(2023, 1, 3)])
    run = tempfile.mkdtemp(prefix="run-")
    D.stream_cve_names(stream(spark, part_src), f"{run}/out", f"{run}/cp")
    extra = [r for r in all_rows if r[4] > dt.datetime(2023, 1, 3)]
    stamps = sorted({r[4] for r in all_rows})
    for i, ts in enumerate(stamps):
        if ts > dt.datetime(2023, 1, 3):
            path = os.path.join(part_src, f"d{i:04d}")
            spark.createDataFrame([r for r in extra if r[4] == ts], CVE_ITEMS).coalesce(1).write.parquet(path)
            for f in os.listdir(path):
                os.utime(os.path.join(path, f), (1_600_000_000 + i, 1_600_000_000 + i))
    resumed = sorted(map(tuple, D.stream_cve_names(stream(spark, part_src), f"{run}/out", f"{run}/cp").collect()))
    once = tempfile.mkdtemp(prefix="run-")
    straight = sorted(map(tuple, D.stream_cve_names(stream(spark, src), f"{once}/out", f"{once}/cp").collect()))
    assert resumed == straight
    assert ("CVE-2020-0001", "cpe:2.3:a:acme:gadget:1:*:*:*:*:*:*:*", 1) in straight
    assert ("CVE-2020-0002", "cpe:2.3:a:acme:widget:1:*:*:*:*:*:*:*", 2) in straight
    assert not any(r[0] == "CVE-2020-0001" and "widget" in r[1] for r in straight)


def test_weekly_counts_drop_late_rows(spark):
    run = tempfile.mkdtemp(prefix="run-")
    src = deliveries(spark, tempfile.mkdtemp(prefix="run-"), rows())
    got = {r["week_start"]: r["cves"] for r in D.stream_weekly_published_counts(stream(spark, src), f"{run}/out", f"{run}/cp").collect()}
    # 2022-06-01 and 06-02 fall in the week of Monday 2022-05-30, 06-08 in the next;
    # the row published 2022-01-01 arrives after 06-08 was seen and is dropped.
    assert got == {dt.datetime(2022, 5, 30): 2, dt.datetime(2022, 6, 6): 1}


def test_new_products_once_at_first_sighting(spark):
    run = tempfile.mkdtemp(prefix="run-")
    src = deliveries(spark, tempfile.mkdtemp(prefix="run-"), rows())
    got = {r["product"]: (r["first_seen"], r["first_cve_id"]) for r in D.stream_new_products(stream(spark, src), f"{run}/out", f"{run}/cp").collect()}
    assert got == {"widget": (dt.datetime(2023, 1, 2), "CVE-2020-0001"), "gadget": (dt.datetime(2023, 1, 3), "CVE-2020-0001")}


def test_known_products_are_not_broadcast_for_each_batch(spark, monkeypatch):
    """Also where Spark takes every table for small enough."""
    plans, write = [], D.Batches.write

    def written(table, rows, batch_id):
        plans.append(plan(rows))
        write(table, rows, batch_id)

    monkeypatch.setattr(D.Batches, "write", written)
    run = tempfile.mkdtemp(prefix="run-")
    src = deliveries(spark, tempfile.mkdtemp(prefix="run-"), rows())
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1g")
    try:
        alerts = D.stream_unknown_product_alerts(stream(spark, src), spark.createDataFrame([("widget",)], "product string"), f"{run}/out", f"{run}/cp")
        plans.append(plan(alerts))
        assert [tuple(r) for r in alerts.collect()] == [("gadget", dt.datetime(2023, 1, 3), "CVE-2020-0001", 2)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert sum("SortMergeJoin" in p for p in plans) >= 9
    assert not any("Broadcast" in p for p in plans)
