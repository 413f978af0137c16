"""Result tables of streams: stops between and inside their writes."""

import tempfile

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from cpelens.sinks.batches import Batches
from cpelens.streaming import deliveries as D
from test_streaming import deliveries, rows, stream


class Stopped(Exception):
    pass


def stop_at(monkeypatch, write, inside):
    """Makes the given write fail: before it begins, or with only some of its rows written."""
    count = [0]
    real = Batches.write

    def stopping(self, found, batch_id):
        count[0] += 1
        if count[0] == write:
            if inside:
                real(self, found.limit(1), batch_id)
            raise Stopped
        real(self, found, batch_id)

    monkeypatch.setattr(Batches, "write", stopping)


def reports(spark, root, name):
    """Rows of the reports table, as its readers see them."""
    return sorted(map(tuple, spark.read.parquet(f"{root}/{name}").drop("batch_id").collect()))


@pytest.mark.parametrize("write, inside", [(1, True), (2, False), (4, True)])
def test_a_stopped_stream_goes_on_as_if_it_had_not_stopped(spark, monkeypatch, write, inside):
    source = deliveries(spark, tempfile.mkdtemp(prefix="run-"), rows())
    straight, run = tempfile.mkdtemp(prefix="run-"), tempfile.mkdtemp(prefix="run-")
    wanted = sorted(map(tuple, D.stream_new_products(stream(spark, source), f"{straight}/out", f"{straight}/cp").collect()))
    with monkeypatch.context() as patch:
        stop_at(patch, write, inside)
        with pytest.raises(StreamingQueryException):
            D.stream_new_products(stream(spark, source), f"{run}/out", f"{run}/cp")
    got = sorted(map(tuple, D.stream_new_products(stream(spark, source), f"{run}/out", f"{run}/cp").collect()))
    assert got == wanted and len(wanted) == 2
    assert reports(spark, f"{run}/out", "new_triples") == reports(spark, f"{straight}/out", "new_triples") == wanted


def test_row_counts_are_neither_lost_nor_repeated_after_a_stop(spark, monkeypatch):
    source, run = deliveries(spark, tempfile.mkdtemp(prefix="run-"), rows()), tempfile.mkdtemp(prefix="run-")
    with monkeypatch.context() as patch:
        stop_at(patch, 3, True)
        with pytest.raises(StreamingQueryException):
            D.stream_vendor_cve_counts(stream(spark, source), f"{run}/out", f"{run}/cp")
    assert [tuple(r) for r in D.stream_vendor_cve_counts(stream(spark, source), f"{run}/out", f"{run}/cp").collect()] == [("acme", 3, 5)]


def test_a_batch_replaces_its_own_rows_only(spark):
    table = Batches(spark, tempfile.mkdtemp(prefix="run-"), "t", "k string, n bigint", lambda r: r.groupBy("k").agg(F.sum("n").alias("n")))
    assert table.merged().count() == table.before(3).count() == 0
    for batch in (0, 1, 1, 2):
        table.write(spark.createDataFrame([("all", 1), ("all", 1), (str(batch), 10)], "k string, n bigint"), batch)
    assert {tuple(r) for r in table.merged().collect()} == {("all", 6), ("0", 10), ("1", 10), ("2", 10)}
    assert {tuple(r) for r in table.before(1).collect()} == {("all", 2), ("0", 10)}
    assert table.ids() == [0, 1, 2]


def test_tables_of_another_checkpoint_are_refused(spark):
    source, run = deliveries(spark, tempfile.mkdtemp(prefix="run-"), rows()), tempfile.mkdtemp(prefix="run-")
    D.stream_latest_items(stream(spark, source), f"{run}/out", f"{run}/cp")
    with pytest.raises(ValueError, match="another checkpoint"):
        D.stream_latest_items(stream(spark, source), f"{run}/out", f"{run}/other")
