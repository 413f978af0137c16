"""Read files of any size on the executors: plain, gzipped, or a named member of a zip archive.

Spark has no reader for ``.zip``, and its XML and JSON readers hold a whole document in
one row. Here only paths are dealt to the tasks. Each task opens its file where it lies
in shared storage, seeks to the member, and reads it as a stream, so memory doesn't grow
with the file. Storage that only Spark can reach is read by Spark first, which takes
whole files of up to 2 GB.
"""

from __future__ import annotations

import gzip
import io
import shutil
import sys
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cpelens.session import qualified, shared_dir

#: Storage that tasks can open and seek in by themselves.
SEEKABLE = ("file", "s3", "s3a", "gs")
#: Rows handed over at a time.
ROWS = 10_000


class ArchiveError(RuntimeError):
    """An archive is missing or lacks its member."""


def file_name(path: str) -> str:
    return path.rstrip("/").rpartition("/")[2]


def member_name(archive_path: str) -> str:
    """The member read from an archive: its file name without the ``.zip`` suffix."""
    return file_name(archive_path).removesuffix(".zip")


def located(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a full path such as ``file:/x`` or ``s3a://bucket/x``, and the path in it."""
    scheme, _, rest = path.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{rest}")


def opened(path: str, content: bytes | None = None) -> io.IOBase:
    """The data of a file as a stream, unpacked by its suffix; ``content`` stands for a file that was read already."""
    if content is None:
        system, inner = located(path)
        content = system.open_input_file(inner)
    else:
        content = io.BytesIO(content)
    if path.endswith(".zip"):
        archive, member = zipfile.ZipFile(content), member_name(path)
        if member not in archive.namelist():
            raise ArchiveError(f"{path} has no member {member}")
        return archive.open(member)
    return gzip.GzipFile(fileobj=content) if path.endswith(".gz") else content


def missing(spark: SparkSession, paths: list[str]) -> list[str]:
    """Those of the paths where nothing is."""
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    found = [spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p) for p in paths]
    return [p for p, f in zip(paths, found) if not f.getFileSystem(conf).exists(f)]


def from_files(spark: SparkSession, paths: list[str], read: Callable[[str, io.IOBase], Iterable[tuple]], schema: str) -> DataFrame:
    """The rows that ``read(path, stream)`` makes of each file; one task a file, and all files at once."""
    if absent := missing(spark, paths):
        raise ArchiveError(f"files not found: {', '.join(absent)}")
    full = [qualified(spark, p) for p in paths]
    empty = spark.createDataFrame([], schema)
    columns = list(zip(*[(field.name, field.type) for field in empty.toArrow().schema]))

    def of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch(rows: list[tuple]) -> pa.RecordBatch:
            return pa.record_batch([pa.array(values, kind) for values, kind in zip(zip(*rows), columns[1])], list(columns[0]))

        for each in batches:
            for path, content in zip(*(c.to_pylist() for c in each.columns)):
                rows = []
                with opened(path, content) as stream:
                    for row in read(path, stream):
                        rows.append(row)
                        if len(rows) == ROWS:
                            yield batch(rows)
                            rows = []
                if rows:
                    yield batch(rows)

    # Ship the readers' code with the tasks, so executors need no installed package.
    for module in {__name__, read.__module__}:
        cloudpickle.register_pickle_by_value(sys.modules[module])
    near = [p for p in full if p.partition(":")[0] in SEEKABLE]
    far = [p for p in full if p.partition(":")[0] not in SEEKABLE]
    out = empty
    if near:
        each = F.element_at(F.lit(near), (F.col("id") + 1).cast("int"))
        listed = spark.range(0, len(near), 1, len(near)).select(each.alias("path"), F.lit(None).cast("binary").alias("content"))
        out = out.union(listed.mapInArrow(of, schema))
    if far:
        out = out.union(spark.read.format("binaryFile").load(far).select("path", "content").mapInArrow(of, schema))
    return out


def spread(rows: DataFrame, partitions: int | None = None) -> DataFrame:
    """Deals the rows of a few large files out over the cluster, by their position.

    Without a key, Spark would first sort each task's rows, here those of a whole file, so
    that a task that runs again deals them the same way.
    """
    n = partitions or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(n, F.monotonically_increasing_id())


def staging_folder(spark: SparkSession) -> str:
    """A fresh folder for this run's staged members, on the shared checkpoint storage."""
    return f"{shared_dir(spark).rstrip('/')}/staged-{uuid.uuid4().hex}"


def stage_archives(spark: SparkSession, paths: list[str], stage_dir: str | None = None) -> DataFrame:
    """Copy the named member of every zip in ``paths`` into shared storage: archive, member, path.

    Fails when an archive is missing or lacks its member. The result is
    materialised (checkpointed) so the members are extracted exactly once.
    """
    folder = qualified(spark, stage_dir or staging_folder(spark))

    def copied(path: str, stream: io.IOBase) -> Iterator[tuple]:
        target = f"{folder}/{uuid.uuid4().hex}/{member_name(path)}"
        system, inner = located(target)
        system.create_dir(inner.rpartition("/")[0], recursive=True)
        with system.open_output_stream(inner) as out:
            shutil.copyfileobj(stream, out, 1 << 20)
        yield path, member_name(path), target

    shared_dir(spark)
    return from_files(spark, paths, copied, "archive string, member string, path string").checkpoint(eager=True)
