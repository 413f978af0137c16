"""Read yearly vulnerability feeds: zipped, gzipped or plain JSON documents.

Each feed file is one JSON document ``{"CVE_Items": [...]}``. One task reads it, as a
stream, and hands on the text of one item after the other, so neither the document nor
its items are ever whole in memory. Invalid JSON fails the job. A file whose ``CVE_Items``
is missing or not an array is skipped and reported.
"""

from __future__ import annotations

import codecs
import io
import json
import logging
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cpelens.operators.items import FEED_YEARS
from cpelens.session import shared_dir
from cpelens.sources.archives import ArchiveError, file_name, from_files, missing, spread

log = logging.getLogger(__name__)


def feed_archive(folder: str, year: int) -> str:
    """Path of the zipped yearly feed for ``year`` in ``folder``."""
    return f"{folder.rstrip('/')}/nvdcve-1.1-{year}.json.zip"


class _Text:
    """A JSON text read piece by piece."""

    def __init__(self, stream: io.IOBase):
        self.stream, self.decoder, self.parser = stream, codecs.getincrementaldecoder("utf-8-sig")(), json.JSONDecoder()
        self.text, self.at, self.ended = "", 0, False

    def more(self) -> None:
        """Drops what is done with and reads on, further each time a value doesn't end."""
        self.text, self.at = self.text[self.at :], 0
        data = self.stream.read(max(1 << 20, len(self.text)))
        self.ended = not data
        self.text += self.decoder.decode(data, final=self.ended)

    def next(self) -> str:
        """The next character that is no white space, not yet taken; empty at the end."""
        while True:
            while self.at < len(self.text) and self.text[self.at] in " \t\r\n":
                self.at += 1
            if self.at < len(self.text) or self.ended:
                return self.text[self.at : self.at + 1]
            self.more()

    def take(self, of: str) -> str:
        """Takes the next character, which must be one of these."""
        found = self.next()
        if not found or found not in of:
            raise ValueError(f"invalid JSON: {found or 'the end'!r} instead of one of {of}")
        self.at += 1
        return found

    def value(self) -> str:
        """Takes the next value whole and gives its text."""
        self.next()
        while True:
            try:
                _, end = self.parser.raw_decode(self.text, self.at)
            except json.JSONDecodeError as error:
                # Only an error at the end of what was read can come from reading too little.
                cut = error.pos > len(self.text) - 12 or error.msg.startswith("Unterminated string")
                if self.ended or not cut:
                    raise
            else:
                if end < len(self.text) or self.ended:
                    found, self.at = self.text[self.at : end], end
                    return found
            self.more()


def _items(path: str, stream: io.IOBase) -> Iterator[tuple[str, str | None]]:
    """The file's name with the text of each element of ``CVE_Items``; with null if there is no such array."""
    text, name, listed = _Text(stream), file_name(path).removesuffix(".zip").removesuffix(".gz"), False
    if text.next() != "{":
        text.value()
    else:
        text.take("{")
        after = text.take("}") if text.next() == "}" else ","
        while after == ",":
            key = json.loads(text.value())
            text.take(":")
            if key == "CVE_Items" and text.next() == "[":
                text.take("[")
                listed, then = True, text.take("]") if text.next() == "]" else ","
                while then == ",":
                    yield name, text.value()
                    then = text.take(",]")
            else:
                text.value()
            after = text.take(",}")
    if text.next():
        raise ValueError(f"{path} goes on after its JSON document")
    if not listed:
        yield name, None


def feed_time(text: Column) -> Column:
    """A feed's date, to the minute (``2010-01-01T05:00Z``) or finer; any other text is an error."""
    return F.coalesce(F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mmX")), F.to_timestamp(text))


def read_feed(spark: SparkSession, paths: list[str], partitions: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Items of the feed files: (items[feed_name, item], skipped[feed_name]).

    ``item`` is the raw JSON text of one element of ``CVE_Items``; ``skipped``
    lists the files without a ``CVE_Items`` array.
    """
    shared_dir(spark)
    read = from_files(spark, list(paths), _items, "feed_name string, item string").checkpoint(eager=True)
    return spread(read.where("item IS NOT NULL"), partitions), read.where("item IS NULL").select("feed_name")


def read_feeds(spark: SparkSession, folder: str, years=FEED_YEARS) -> DataFrame:
    """Items of the zipped yearly feeds in ``folder`` for every year of ``years``.

    The files are named explicitly (a glob would hide a missing year); a missing
    year fails before anything is read. Files without items are logged and skipped.
    Columns: feed_name, cve_id, last_modified, roots (null when nodes are missing).
    """
    paths = [feed_archive(folder, y) for y in years]
    if absent := missing(spark, paths):
        raise ArchiveError(f"missing feed files: {', '.join(absent)}")
    items, skipped = read_feed(spark, paths)
    for r in skipped.collect():  # one row per skipped file
        log.warning("feed without a CVE_Items array skipped: %s", r["feed_name"])
    return items.select(
        "feed_name",
        F.get_json_object("item", "$.cve.CVE_data_meta.ID").alias("cve_id"),
        feed_time(F.get_json_object("item", "$.lastModifiedDate")).alias("last_modified"),
        F.json_array_length(F.get_json_object("item", "$.configurations.nodes")).alias("roots"),
    )
