"""File readers on small made-up dictionary and feed files."""

import gzip
import io
import itertools
import json
import os
import tempfile
import zipfile

import pytest
from pyspark.sql import functions as F

from cpelens.sources.archives import ArchiveError
from cpelens.sources.dictionary_xml import read_dictionary
from cpelens.sources.feeds import read_feed, read_feeds
from test_plans import plan

# A made-up dictionary: namespaced items, a nested deprecation record, an item
# with two attributes, escaped characters and a legacy-only entry.
DICTIONARY = """<?xml version="1.0" encoding="UTF-8"?>
<cpe-list xmlns="http://cpe.mitre.org/dictionary/2.0" xmlns:cpe-23="http://scap.nist.gov/schema/cpe-extension/2.3">
  <cpe-item name="cpe:/a:acme:widget:1.0">
    <title xml:lang="en-US">Acme Widget 1.0</title>
    <cpe-23:cpe23-item name="cpe:2.3:a:acme:widget:1.0:*:*:*:*:linux:x64:*"/>
  </cpe-item>
  <cpe-item deprecated="true">
    <cpe-23:cpe23-item name="cpe:2.3:a:acme:widget:2.0:*:*:*:*:*:*:*">
      <cpe-23:deprecation>
        <cpe-23:deprecated-by name="cpe:2.3:a:acme:skipped:1:*:*:*:*:*:*:*"/>
      </cpe-23:deprecation>
    </cpe-23:cpe23-item>
  </cpe-item>
  <cpe-item><cpe-23:cpe23-item name="cpe:2.3:o:globex:core_os:-:*:*:*:*:*:*:*" alt-name=" spaced &amp; kept "/></cpe-item>
  <cpe-item><cpe-23:cpe23-item name="cpe:2.3:a:acme:foo\\:bar:1.0:*:*:*:*:*:*:*"/></cpe-item>
  <cpe-item><cpe-23:cpe23-item name="cpe:2.3:a:b\\&amp;c:dialer:1.0:*:*:*:*:*:*:*"/></cpe-item>
  <cpe-item name="cpe:/a:acme:legacy_only"/>
</cpe-list>
"""

EXPECTED = sorted(
    [
        "cpe:2.3:a:acme:widget:1.0:*:*:*:*:linux:x64:*",
        "cpe:2.3:a:acme:widget:2.0:*:*:*:*:*:*:*",
        "cpe:2.3:o:globex:core_os:-:*:*:*:*:*:*:*",
        " spaced & kept ",
        "cpe:2.3:a:acme:foo\\:bar:1.0:*:*:*:*:*:*:*",
        "cpe:2.3:a:b\\&c:dialer:1.0:*:*:*:*:*:*:*",
    ]
)


def uris(df):
    return sorted(r["uri"] for r in df.collect())


@pytest.fixture(scope="module")
def folder():
    return tempfile.mkdtemp(prefix="run-")


def test_plain_gzip_and_zip_dictionaries(spark, folder):
    plain = os.path.join(folder, "dict.xml")
    with open(plain, "w", encoding="utf-8") as fh:
        fh.write(DICTIONARY)
    gz = os.path.join(folder, "dict.xml.gz")
    with gzip.open(gz, "wt", encoding="utf-8") as fh:
        fh.write(DICTIONARY)
    zp = os.path.join(folder, "official-cpe-dictionary_v2.3.xml.zip")
    with zipfile.ZipFile(zp, "w") as z:
        z.writestr("official-cpe-dictionary_v2.3.xml", DICTIONARY)
    for path in (plain, gz, zp):
        assert uris(read_dictionary(spark, [path])) == EXPECTED


def test_names_of_a_dictionary_are_dealt_out_unsorted(spark, folder):
    """Dealt round-robin, all names of a file would first be sorted in the memory of one task."""
    path = os.path.join(folder, "many.xml")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("<l>" + "".join(f'<cpe23-item name="{k % 7}"/>' for k in range(4000)) + "</l>")
    names = read_dictionary(spark, [path], partitions=8)
    assert "RoundRobinPartitioning" not in plan(names)
    assert uris(names) == sorted(str(k % 7) for k in range(4000))
    sizes = [r["count"] for r in names.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == 8 and max(sizes) < 750


def test_truncated_dictionary_fails_unless_prefix_is_kept(spark, folder):
    cut = DICTIONARY[: DICTIONARY.index("<cpe-item><cpe-23:cpe23-item name=\"cpe:2.3:a:acme:foo")]
    path = os.path.join(folder, "cut.xml")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(cut)
    with pytest.raises(Exception):
        read_dictionary(spark, [path]).collect()
    assert len(uris(read_dictionary(spark, [path], on_error="keep_prefix"))) == 4


def test_zip_without_member_fails(spark, folder):
    path = os.path.join(folder, "other.xml.zip")
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("something-else.xml", DICTIONARY)
    with pytest.raises(Exception, match="has no member"):
        read_dictionary(spark, [path]).collect()


def feed_zip(folder, year, doc):
    name = f"nvdcve-1.1-{year}.json"
    with zipfile.ZipFile(os.path.join(folder, name + ".zip"), "w") as z:
        z.writestr(name, doc if isinstance(doc, str) else json.dumps(doc))


def item(cve_id, nodes=None):
    i = {"cve": {"CVE_data_meta": {"ID": cve_id}}, "lastModifiedDate": "2022-01-02T03:04:05.000006Z", "configurations": {}}
    if nodes is not None:
        i["configurations"]["nodes"] = nodes
    return i


def test_feeds_by_explicit_years(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    feed_zip(folder, 2002, {"CVE_Items": [item("CVE-2002-1", [{}, {}]), item("CVE-2002-2", [])]})
    feed_zip(folder, 2003, {"CVE_Items": [item("CVE-2003-1")]})
    feed_zip(folder, 2004, {"CVE_data_type": "CVE"})
    feed_zip(folder, 2005, {"CVE_Items": {"not": "an array"}})
    rows = sorted((r["feed_name"], r["cve_id"], r["roots"]) for r in read_feeds(spark, folder, range(2002, 2006)).collect())
    assert rows == [
        ("nvdcve-1.1-2002.json", "CVE-2002-1", 2),
        ("nvdcve-1.1-2002.json", "CVE-2002-2", 0),
        ("nvdcve-1.1-2003.json", "CVE-2003-1", None),
    ]
    with pytest.raises(ArchiveError):
        read_feeds(spark, folder, range(2002, 2007))


def test_items_of_a_feed_are_dealt_out_unsorted(spark):
    """As the names of a dictionary are; a repeated item stays repeated."""
    folder = tempfile.mkdtemp(prefix="run-")
    feed_zip(folder, 2002, {"CVE_Items": [item(f"CVE-2002-{k % 7}") for k in range(4000)]})
    items, _ = read_feed(spark, [os.path.join(folder, "nvdcve-1.1-2002.json.zip")], partitions=8)
    assert "RoundRobinPartitioning" not in plan(items)
    sizes = [r["count"] for r in items.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == 8 and max(sizes) < 750 and sum(sizes) == 4000


def test_invalid_json_fails(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    feed_zip(folder, 2002, '{"CVE_Items": [ {"cve": ')
    with pytest.raises(Exception):
        items, _ = read_feed(spark, [os.path.join(folder, "nvdcve-1.1-2002.json.zip")])
        items.collect()


def plain_items(doc):
    """What the reader should give for a valid document: the items as values, or None without an array."""
    found = json.loads(doc)
    return found["CVE_Items"] if isinstance(found, dict) and isinstance(found.get("CVE_Items"), list) else None


def test_items_are_split_wherever_reading_stops(monkeypatch):
    """Made-up documents read a few bytes at a time; every cut of a document fails."""
    from cpelens.sources import feeds

    class Slow(io.BytesIO):
        def read(self, size=-1):
            return super().read(min(size, 3))

    docs = ['{"a":{"CVE_Items":[9]},"CVE_Items" : [ {"x":"é\\u00e9 ]}, \\\\"} , 12345, "s,]", [1,[2]],true ,null ],"z":-1.5e3}', '{"CVE_Items":[]}', "{}", '{"CVE_Items":{"b":1}}', "[1]", ' {"CVE_Items":[1]} \n']
    read = lambda doc: [item for _, item in feeds._items("x.json", Slow(doc.encode()))]
    for doc in docs:
        items = plain_items(doc)
        assert [i if i is None else json.loads(i) for i in read(doc)] == ([None] if items is None else items)
    for cut in range(len(docs[0])):
        with pytest.raises(ValueError):
            read(docs[0][:cut])
    for bad in ('{"CVE_Items":[1 2]}', '{"CVE_Items":[1,]}', '{"CVE_Items":[1]} x', '{"CVE_Items":[tru]}', '{"a" 1}', '{"CVE_Items":[1]'):
        with pytest.raises(ValueError):
            read(bad)


def test_memory_does_not_follow_the_file():
    """A made-up feed and dictionary of 60 MB each are read with little memory."""
    import tracemalloc

    from cpelens.sources import dictionary_xml, feeds

    class Endless(io.RawIOBase):
        def __init__(self, head, body, times, tail):
            self.parts = itertools.chain([head], itertools.repeat(body, times), [tail])

        def read(self, size=-1):
            return next(self.parts, b"")

    body = b"".join(b'{"id": "%d", "text": "%s"},' % (k, b"x" * 900) for k in range(1000))
    names = b'<i><cpe23-item name="a"/></i>' * 30_000
    tracemalloc.start()
    assert sum(1 for _ in feeds._items("f.json", Endless(b'{"CVE_Items":[', body, 60, b"1]}"))) == 60_001
    assert sum(1 for _ in dictionary_xml._values("d.xml", Endless(b"<l>", names, 60, b"</l>"), False)) == 1_800_000
    assert tracemalloc.get_traced_memory()[1] < 20 << 20
    tracemalloc.stop()


def test_files_only_spark_can_reach(spark):
    """Storage that tasks can't open by themselves is read by Spark."""
    folder = tempfile.mkdtemp(prefix="run-")
    feed_zip(folder, 2002, {"CVE_Items": [item("CVE-2002-1", [{}])]})
    spark.sparkContext._jsc.hadoopConfiguration().set("fs.viewfs.mounttable.made.link./in", f"file://{folder}")
    items, skipped = read_feed(spark, ["viewfs://made/in/nvdcve-1.1-2002.json.zip"])
    assert (items.count(), skipped.count()) == (1, 0)
