"""Read the product dictionary from XML: zipped, gzipped or plain.

Every attribute of every ``cpe23-item`` element becomes one value, whatever the
attribute's name, matched by local name (namespaces ignored). Values keep their
text exactly (entities decoded, spaces kept). Elements nested inside a
``cpe23-item`` (deprecation records) contribute nothing.

A dictionary file is one XML document, so one task reads it, as a stream: values leave
while the parser goes on, and at the end it has seen that the document is whole. The
names are spread over the cluster right after the read.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from xml.parsers import expat

from pyspark.sql import DataFrame, SparkSession

from cpelens.sources.archives import from_files, spread


def _values(path: str, stream: io.IOBase, keep_prefix: bool) -> Iterator[tuple[str]]:
    """Attribute values of the document's items; an error ends the reading or, with ``keep_prefix``, only the values."""
    found: list[tuple[str]] = []

    def start(tag: str, attributes: list[str]) -> None:
        if tag.rpartition(" ")[2] == "cpe23-item":
            found.extend((value,) for value in attributes[1::2])

    parser = expat.ParserCreate(namespace_separator=" ")
    parser.ordered_attributes, parser.StartElementHandler = True, start
    more = True
    while more:
        try:
            chunk = stream.read(1 << 20)
            parser.Parse(chunk, not chunk)
            more = bool(chunk)
        except (expat.ExpatError, EOFError) as error:
            if not keep_prefix:
                raise ValueError(f"{path} is no complete XML document: {error}") from error
            more = False
        yield from found
        found.clear()


def read_dictionary(spark: SparkSession, paths: list[str], on_error: str = "fail", partitions: int | None = None) -> DataFrame:
    """One row (``uri``) per attribute value of every ``cpe23-item`` element.

    ``on_error="fail"`` rejects truncated or malformed documents;
    ``on_error="keep_prefix"`` keeps the elements read before the error.
    """
    if on_error not in ("fail", "keep_prefix"):
        raise ValueError(f"unknown on_error {on_error!r}")
    keep_prefix = on_error == "keep_prefix"
    uris = from_files(spark, list(paths), lambda path, stream: _values(path, stream, keep_prefix), "uri string")
    return spread(uris, partitions)
