import os
import tempfile

import pytest

import fixtures
from cpelens.plans import jobs
from cpelens.sources import tables as T


@pytest.fixture(scope="module")
def tables(spark):
    return fixtures.write_tables(spark, tempfile.mkdtemp(prefix="run-"))


def lines(path):
    with open(path, encoding="utf-8") as fh:
        return fh.read()


def test_ingest_then_summarize_writes_exact_reports(spark, tables):
    root = tempfile.mkdtemp(prefix="run-")
    jobs.ingest(spark, tables, root)
    assert T.read_table(spark, root, "dict_names").count() == 7
    assert T.read_table(spark, root, "cve_names").count() == len(fixtures.EXPECTED_FEED_PRODUCTS)
    out = jobs.summarize(spark, root, f"{root}/reports").collect()
    assert lines(f"{root}/reports/group_by_part.csv") == "a,7\no,1\n"
    listing = lines(f"{root}/reports/part_vendor_product.csv").splitlines()
    assert listing == sorted(listing, key=lambda s: s.encode())
    assert "a,acme,x\\,y" in listing and "a,acme,foo\\" in listing
    by_vendor = lines(f"{root}/reports/group_by_part_vendor.csv").splitlines()
    assert by_vendor[0] == "a,acme,4"
    assert sum(int(x.rsplit(",", 1)[1]) for x in by_vendor) == len(listing)
    numbered = sorted((r["report"], r["line_no"], r["line"]) for r in out if r["report"] == "part_vendor_product.csv")
    assert [n for _, n, _ in numbered] == list(range(1, len(listing) + 1))
    assert [l for _, _, l in numbered] == listing


def test_rerun_gives_identical_tables(spark, tables):
    root = tempfile.mkdtemp(prefix="run-")
    first = sorted(map(tuple, jobs.ingest(spark, tables, root).collect()))
    second = sorted(map(tuple, jobs.ingest(spark, tables, root).collect()))
    assert first == second


def test_reconcile_laws(spark, tables):
    root = tempfile.mkdtemp(prefix="run-")
    jobs.ingest(spark, tables, root)
    c = {r["name"]: r["count"] for r in jobs.reconcile(spark, root).collect()}
    assert c["cve_names_in_dict"] + c["cve_names_not_in_dict"] == len(fixtures.EXPECTED_FEED_PRODUCTS)
    assert c["dict_names_in_cve"] + c["dict_names_not_in_cve"] == 7
    assert c["dict_names_in_cve"] == 4  # widget twice, core_os, foo\ (the escaped colon splits)


def test_missing_year_fails_before_writing(spark):
    from cpelens.schemas import CVE_ITEMS

    folder = tempfile.mkdtemp(prefix="run-")
    fixtures.write_tables(spark, folder)
    rows = [r for r in fixtures.item_rows() if r[1] != "nvdcve-1.1-2010.json"]
    spark.createDataFrame(rows, CVE_ITEMS).write.mode("overwrite").parquet(f"{folder}/cve_items.parquet")
    root = tempfile.mkdtemp(prefix="run-")
    with pytest.raises(jobs.InputError):
        jobs.ingest(spark, folder, root)
    assert not os.path.exists(f"{root}/dict_names")


def test_append_feed_year_is_idempotent(spark, tables):
    root = tempfile.mkdtemp(prefix="run-")
    items = T.read_items_table(spark, tables)
    for year in (2004, 2002, 2003, 2002):
        jobs.append_feed_year(spark, items, root, year)
    got = T.read_table(spark, root, "cve_names")
    assert got.where("feed_year = 2002").count() == 5
    assert got.count() == 5 + 3 + 2


def test_spec_dialect_keeps_escaped_colons(spark, tables):
    root = tempfile.mkdtemp(prefix="run-")
    jobs.ingest(spark, tables, root, dialect="spec")
    products = {r["product"] for r in T.read_table(spark, root, "dict_names").collect()}
    assert "foo\\:bar" in products and "foo\\" not in products
    widget = T.read_table(spark, root, "dict_names").where("product = 'widget' AND version = '1.0'").collect()[0]
    assert (widget["target_sw"], widget["target_hw"]) == ("linux", "x64")


def test_report_files_keep_every_byte(spark, tables):
    from cpelens.sinks.tables import publish_lines, read_bytes

    root = tempfile.mkdtemp(prefix="run-")
    jobs.ingest(spark, tables, root)
    for _ in range(2):  # a second run replaces the files
        jobs.summarize(spark, root, f"{root}/reports")
    found = {r["name"]: bytes(r["bytes"]) for r in read_bytes(spark, [f"{root}/reports/{name}" for name in jobs.REPORTS]).collect()}
    assert found["group_by_part.csv"] == b"a,7\no,1\n"
    assert b"\na,acme,x\\,y\n" in found["part_vendor_product.csv"] and len(found) == 3
    publish_lines(spark.createDataFrame([], "value string"), f"{root}/reports/group_by_part.csv")
    ((name, content),) = read_bytes(spark, [f"{root}/reports/group_by_part.csv"]).collect()
    assert (name, bytes(content)) == ("group_by_part.csv", b"")
    assert sorted(f for f in os.listdir(f"{root}/reports") if not f.startswith(".")) == sorted(jobs.REPORTS)
