"""Explicit schemas of the input tables and of the tables the jobs write."""

from __future__ import annotations

from pyspark.sql import types as T

#: The eleven columns of a name table, in table order.
NAME_COLUMNS = [
    "part",
    "vendor",
    "product",
    "version",
    "update_",
    "edition",
    "language",
    "sw_edition",
    "target_sw",
    "target_hw",
    "other",
]

TRIPLE = ["part", "vendor", "product"]

CPE_DICTIONARY = T.StructType(
    [
        T.StructField("item_no", T.LongType()),
        T.StructField("item_name", T.StringType()),
        T.StructField(
            "cpe23_attrs",
            T.ArrayType(T.StructType([T.StructField("name", T.StringType()), T.StructField("value", T.StringType())])),
        ),
        T.StructField(
            "titles",
            T.ArrayType(T.StructType([T.StructField("lang", T.StringType()), T.StructField("text", T.StringType())])),
        ),
        T.StructField(
            "references",
            T.ArrayType(T.StructType([T.StructField("href", T.StringType()), T.StructField("text", T.StringType())])),
        ),
        T.StructField("deprecated", T.BooleanType()),
        T.StructField("deprecation_date", T.TimestampType()),
        T.StructField("deprecated_by", T.ArrayType(T.StringType())),
        T.StructField("modified_at", T.TimestampType()),
    ]
)

CVE_ITEMS = T.StructType(
    [
        T.StructField("cve_id", T.StringType()),
        T.StructField("feed_name", T.StringType()),
        T.StructField("published", T.TimestampType()),
        T.StructField("last_modified", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("assigner", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("cwe_ids", T.ArrayType(T.StringType())),
        T.StructField("cvss3_base_score", T.DoubleType()),
        T.StructField("cvss3_severity", T.StringType()),
        T.StructField("cvss2_base_score", T.DoubleType()),
        T.StructField("nodes_json", T.StringType()),
    ]
)

FEED_FILES = T.StructType(
    [
        T.StructField("feed_name", T.StringType()),
        T.StructField("feed_year", T.IntegerType()),
        T.StructField("kind", T.StringType()),
        T.StructField("last_modified", T.TimestampType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("zip_bytes", T.LongType()),
        T.StructField("gz_bytes", T.LongType()),
        T.StructField("sha256", T.StringType()),
    ]
)

NAMES = T.StructType([T.StructField(c, T.StringType(), nullable=False) for c in NAME_COLUMNS])

INPUTS = {"cpe_dictionary": CPE_DICTIONARY, "cve_items": CVE_ITEMS, "feed_files": FEED_FILES}
