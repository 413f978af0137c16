"""Importance resampling: draw the documents that most resemble a target text set.

Words and word pairs are hashed into buckets. Comparing how often the target and the
corpus fill each bucket gives every bucket a gain, and a document's weight is the mean
gain of its features. Adding Gumbel noise to the weights and taking the highest scores
draws without replacement, in proportion to the likelihood ratio.

Texts are read twice, once for the counts and once for the weights. Each time, whole
batches go through Arrow kernels: words become dictionary indices, shifted indices form
pairs, and only distinct pairs are hashed. Between the passes, only the bucket counts
reach the calling program.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cpelens.llm.columns import in_batches
from cpelens.llm.graph import stored
from cpelens.llm.terms import sliced, words
from cpelens.sinks.tables import number_rows

BUCKETS = 10_000


def features(texts: pa.Array, buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each word and each pair of neighbouring words: the text it stands in and its bucket; also the words per text.

    A feature's bucket is the CRC-32 of its UTF-8 bytes, a pair joined by one space.
    """
    owner, found = words(texts)
    per_text = np.bincount(owner, minlength=len(texts))
    if not len(found):
        return owner, owner, per_text
    encoded = found.dictionary_encode()
    known = encoded.dictionary.cast(pa.binary()).to_pylist()
    single = np.fromiter(map(crc32, known), np.int64, len(known))
    place = encoded.indices.to_numpy().astype(np.int64)

    inside = owner[:-1] == owner[1:]
    pairs = pa.array((place[:-1] * len(known) + place[1:])[inside]).dictionary_encode()
    first, second = np.divmod(pairs.dictionary.to_numpy(), len(known))
    tails = np.array([b" " + word for word in known], object)
    double = np.fromiter(map(crc32, tails[second].tolist(), single[first].tolist()), np.int64, len(first))
    return np.concatenate([owner, owner[:-1][inside]]), np.concatenate([single[place], double[pairs.indices.to_numpy()]]) % buckets, per_text


def bucket_counts(texts: DataFrame, text: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in sliced(batches, 0):
            total += np.bincount(features(batch.column(0), buckets)[1], minlength=buckets)
        yield pa.record_batch([pa.array([total])], ["counts"])

    counts = in_batches(texts.select(F.col(text).cast("string")), of, "counts array<long>").select(F.posexplode("counts").alias("bucket", "n"))
    found = np.zeros(buckets, np.int64)
    for bucket, n in counts.groupBy("bucket").agg(F.sum("n")).collect():
        found[bucket] = n
    return found


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target and in the corpus, one added to every count."""
    ratio = (target + 1.0) * float(corpus.sum() + len(corpus)) / ((corpus + 1.0) * float(target.sum() + len(target)))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weights(docs: DataFrame, gain: np.ndarray, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``(doc_id, n_words, n_features, weight)`` of each row; the weight is the floored mean gain of its features, 0 without any."""

    def of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, 1):
            owner, bucket, n_words = features(batch.column(1), len(gain))
            n_features = n_words + np.maximum(n_words - 1, 0)
            total = np.zeros(len(batch), np.int64)
            # Features come text by text, first all words and then all pairs.
            for part in np.split(np.arange(len(owner)), [int(n_words.sum())]):
                if len(part):
                    starts = np.flatnonzero(np.diff(owner[part], prepend=-1))
                    total[owner[part][starts]] += np.add.reduceat(gain[bucket[part]], starts)
            yield pa.record_batch([batch.column(0), pa.array(n_words), pa.array(n_features), pa.array(total // np.maximum(n_features, 1))], ["doc_id", "n_words", "n_features", "weight"])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return in_batches(rows, of, "doc_id long, n_words long, n_features long, weight long")


def resample(docs: DataFrame, target: DataFrame, text: str = "text", doc_id: str = "doc_id", percent: int = 25, least_words: int = 20, seed: int = 7, buckets: int = BUCKETS) -> DataFrame:
    """Each document's weight and noisy score, and its rank among the documents drawn.

    Of the documents with ``least_words`` or more, ``percent`` in a hundred are drawn, those
    with the highest scores; equal scores go by the smaller id. The others have a null rank.
    The noise comes from a hash of the seed and the id, so reruns agree. A null text has no
    words, a null id draws as an empty one, repeated rows each take part, and an empty
    table gives an empty result. ``target`` needs the column ``text`` only.
    """
    gain = gains(bucket_counts(docs, text, buckets), bucket_counts(target, text, buckets))
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((draw + 0.5) / 4294967296.0)))
    scored = stored(weights(docs, gain, text, doc_id).withColumn("score", (F.col("weight") + noise).cast("long")))
    able = scored.where(F.col("n_words") >= least_words)
    drawn = percent * able.count() // 100
    ranked = number_rows(able.withColumn("_low", -F.col("score")).withColumn("_row", F.monotonically_increasing_id()), ["_low", "doc_id", "_row"], name="rank")
    rank = F.when(F.col("rank") <= drawn, F.col("rank"))
    rest = scored.where(F.col("n_words") < least_words).withColumn("rank", F.lit(None).cast("long"))
    return ranked.withColumn("rank", rank.cast("long")).select(rest.columns).union(rest).select("doc_id", "n_features", "weight", "score", "rank", "n_words")
