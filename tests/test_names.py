from pyspark.sql import functions as F

from cpelens.operators.names import cpe_columns


def split(spark, names, dialect):
    df = spark.createDataFrame([(n,) for n in names], "uri string")
    return [tuple(r) for r in cpe_columns(df, "uri", dialect).collect()]


def test_plain_split_shifts_on_escaped_colon_and_swaps_targets(spark):
    rows = split(spark, ["cpe:2.3:a:acme:foo\\:bar:1.0:u:e:l:s:tsw:thw:o"], "compat")
    assert rows == [("a", "acme", "foo\\", "bar", "1.0", "u", "e", "l", "tsw", "s", "thw")]


def test_plain_split_target_order(spark):
    (row,) = split(spark, ["cpe:2.3:a:acme:widget:1.0:*:*:*:*:linux:x64:*"], "compat")
    assert row[8:10] == ("x64", "linux")  # target_sw gets token 11, target_hw token 10


def test_short_names_are_dropped_and_long_ones_truncated(spark):
    rows = split(spark, ["cpe:2.3:a:x", "a:b:c:d:e:f:g:h:i:j:k:l:m:n", ":::::::::::::"], "compat")
    assert ("c", "d", "e", "f", "g", "h", "i", "j", "l", "k", "m") in rows
    assert ("",) * 11 in rows
    assert len(rows) == 2


def test_spec_split_honours_escapes(spark):
    rows = split(
        spark,
        ["cpe:2.3:a:acme:foo\\:bar:1.0:*:*:*:*:linux:x64:*", "cpe:2.3:a:v:p\\\\:1:*:*:*:*:*:*:x\\", "cpe:2.3:a:acme:foo\\:bar:1.0"],
        "spec",
    )
    assert ("a", "acme", "foo\\:bar", "1.0", "*", "*", "*", "*", "linux", "x64", "*") in rows
    assert ("a", "v", "p\\\\", "1", "*", "*", "*", "*", "*", "*", "x\\") in rows
    assert len(rows) == 2


def test_null_names_are_dropped(spark):
    df = spark.createDataFrame([(None,)], "uri string")
    assert cpe_columns(df, "uri").count() == 0
    assert cpe_columns(df.select(F.lit("cpe:2.3:a:b:c:d:e:f:g:h:i:j:k").alias("uri")), "uri").count() == 1
