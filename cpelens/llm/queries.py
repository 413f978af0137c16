"""The corpus operators applied to whole tables.

Each function takes ``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cpelens.llm import attribution, contamination, importance, licences, mixing, nearest, packing, pages, personal, quality, secrets, simhash
from cpelens.llm.columns import table
from cpelens.llm.spans import summary


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, quality verdict and broken rules of each document."""
    return quality.judge(table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    return simhash.near_duplicates(table(spark, data_dir, "documents"), shingle=3, distance=2)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document stands in the training sequences, with a checksum of its token ids."""
    pieces = packing.pack(table(spark, data_dir, "documents"))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visible text of each web page."""
    return pages.extract(table(spark, data_dir, "pages"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors found for every hundredth vector."""
    vectors = table(spark, data_dir, "embeddings")
    return nearest.nearest(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of each document: counts by kind, and where they stand."""
    docs = table(spark, data_dir, "documents")
    found = personal.find(docs, personal.train(personal.label(docs)))
    return found.select("doc_id", *summary(F.col("spans"), personal.KINDS))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known licences among whole documents and their notice lines."""
    return licences.scan(table(spark, data_dir, "documents"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of each document, plain and under encodings: counts by kind, and where they stand."""
    found = secrets.scan(table(spark, data_dir, "documents"))
    return found.select("doc_id", *summary(F.col("spans"), secrets.KINDS))


def line_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each line of each document, as the whole document is encoded."""
    return attribution.count_tokens(table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of sources by weight takes."""
    return mixing.mix(table(spark, data_dir, "documents"))


def benchmark_like_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight, score and rank of each document when a quarter is drawn for its likeness to the benchmark texts."""
    return importance.resample(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document stands in ten-word passages of benchmark items, and in which."""
    found = contamination.contaminated(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return found.drop("items", "near_items", "hits")
