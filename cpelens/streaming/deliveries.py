"""Streaming jobs over feed deliveries.

Each job reads a stream of ``cve_items`` rows (in ``ingested_at`` order; one micro-
batch may hold several deliveries, and a delivery may span batches) and maintains
its result in tables under ``root``. ``checkpoint`` keeps the stream's progress, so
a stopped job resumes where it stopped, and a batch repeated after a stop neither
loses nor repeats rows. Each job returns its final table after the stream has been
processed to its end.

Keys seen so far grow with the stream, and every batch is joined with them. Such joins are
merge joins: a broadcast would send all keys through the driver again for each batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cpelens.functions.names import NAME_TOKENS, plain_tokens, triple_columns, token
from cpelens.operators import trees
from cpelens.operators.items import latest_items, row_digest
from cpelens.schemas import TRIPLE
from cpelens.session import shared_dir
from cpelens.sinks.batches import Batches
from cpelens.streaming.state import run_to_end

LATEST_SCHEMA = (
    "cve_id string, feed_name string, published timestamp, last_modified timestamp, ingested_at timestamp, "
    "cvss3_base_score double, cvss3_severity string, nodes_json string"
)


def _newest(columns: list[str]) -> Callable[[DataFrame], DataFrame]:
    """The current version per cve_id; ``_digest`` breaks ties as it does outside of streams."""
    return lambda rows: latest_items(rows, [*columns, "_digest"])


def stream_latest_items(stream: DataFrame, root: str, checkpoint: str) -> DataFrame:
    """Current version per cve_id, upserted as deliveries arrive (late versions lose)."""
    columns = [c.split()[0] for c in LATEST_SCHEMA.split(", ")]
    latest = Batches(stream.sparkSession, root, "latest_items", f"{LATEST_SCHEMA}, _digest bigint", _newest(columns))

    def handle(batch: DataFrame, batch_id: int) -> None:
        latest.write(batch.select(*columns, row_digest().alias("_digest")), batch_id)

    run_to_end(stream, checkpoint, [latest], handle)
    return latest.merged().select(*columns)


def _mention_names(rows: DataFrame) -> DataFrame:
    """Per row: the names its walk yields (empty when nodes are null or a match is bad)."""
    m = trees.with_matches(rows)
    ok = F.col("nodes_json").isNotNull() & F.forall("_m", lambda x: x["uri_ok"])
    uris = F.transform(F.filter("_m", lambda x: F.size(plain_tokens(x["uri"])) >= NAME_TOKENS), lambda x: x["uri"])
    return m.withColumn("_names", F.when(ok, uris).otherwise(F.array().cast("array<string>"))).drop("_m")


def stream_cve_names(stream: DataFrame, root: str, checkpoint: str) -> DataFrame:
    """Names of each vulnerability's current version; a newer version replaces them."""
    versions = ["cve_id", "last_modified", "ingested_at"]
    schema = "cve_id string, last_modified timestamp, ingested_at timestamp, names array<string>, _digest bigint"
    current = Batches(stream.sparkSession, root, "current_names", schema, _newest([*versions, "names"]))

    def handle(batch: DataFrame, batch_id: int) -> None:
        newest = _newest([*versions, "nodes_json"])(batch.withColumn("_digest", row_digest()))
        current.write(_mention_names(newest).select(*versions, F.col("_names").alias("names"), "_digest"), batch_id)

    run_to_end(stream, checkpoint, [current], handle)
    exploded = current.merged().select("cve_id", F.explode("names").alias("name"))
    return exploded.groupBy("cve_id", "name").agg(F.count(F.lit(1)).alias("occurrences"))


class Sightings:
    """When each key was first seen, and a report of each key in the batch that first saw it."""

    def __init__(self, spark: SparkSession, root: str, name: str, key: list[str]):
        first = F.min(F.struct("first_seen", "first_cve_id"))
        schema = ", ".join([*(f"{k} string" for k in key), "first_seen timestamp, first_cve_id string"])
        self.key = key
        self.seen = Batches(spark, root, f"seen_{name}", schema, lambda rows: rows.groupBy(*key).agg(first.alias("_f")).select(*key, "_f.*"))
        self.reports = Batches(spark, root, f"new_{name}", schema, lambda rows: rows)

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Adds ``(key, cve_id, ingested_at)``. The report is made from what is stored, so the rows are computed once."""
        self.seen.write(rows.select(*self.key, F.col("ingested_at").alias("first_seen"), F.col("cve_id").alias("first_cve_id")), batch_id)
        here, known = self.seen.of(batch_id), self.seen.before(batch_id).select(*self.key)
        new = here.join(known.hint("merge"), [here[k].eqNullSafe(known[k]) for k in self.key], "left_anti")
        self.reports.write(new, batch_id)


def stream_new_products(stream: DataFrame, root: str, checkpoint: str) -> DataFrame:
    """Each triple once, at its first sighting: first_seen and the smallest cve_id then."""
    triples = Sightings(stream.sparkSession, root, "triples", TRIPLE)

    def handle(batch: DataFrame, batch_id: int) -> None:
        named = _mention_names(batch.select("cve_id", "ingested_at", "nodes_json")).select("cve_id", "ingested_at", F.explode("_names").alias("name"))
        triples.add(named.select("cve_id", "ingested_at", *triple_columns(plain_tokens(F.col("name")))), batch_id)

    run_to_end(stream, checkpoint, [triples.seen, triples.reports], handle)
    return triples.seen.merged()


def _row_counts(spark: SparkSession, root: str, name: str, key: str) -> Batches:
    return Batches(spark, root, name, f"{key} string, rows bigint", lambda rows: rows.groupBy(key).agg(F.sum("rows").alias("rows")))


def stream_unknown_product_alerts(stream: DataFrame, dict_products: DataFrame, root: str, checkpoint: str) -> DataFrame:
    """Alerts for products the (static) dictionary lacks, with delivered rows naming them."""
    spark = stream.sparkSession
    shared_dir(spark)
    known = dict_products.select("product").distinct().checkpoint()
    products, counts = Sightings(spark, root, "products", ["product"]), _row_counts(spark, root, "product_rows", "product")

    def handle(batch: DataFrame, batch_id: int) -> None:
        named = _mention_names(batch.select("cve_id", "ingested_at", "nodes_json"))
        each = F.explode(F.array_distinct(F.transform("_names", lambda n: token(plain_tokens(n), 4))))
        unknown = named.select("cve_id", "ingested_at", each.alias("product")).join(known.hint("merge"), "product", "left_anti")
        counts.write(unknown.select("product", F.lit(1).cast("long").alias("rows")), batch_id)
        products.add(unknown, batch_id)

    run_to_end(stream, checkpoint, [products.seen, products.reports, counts], handle)
    return products.seen.merged().join(counts.merged().hint("merge"), "product").select("product", "first_seen", "first_cve_id", "rows")


def stream_vendor_cve_counts(stream: DataFrame, root: str, checkpoint: str) -> DataFrame:
    """Running distinct vulnerabilities and delivered rows per vendor."""
    spark = stream.sparkSession
    pairs = Batches(spark, root, "vendor_cves", "vendor string, cve_id string, rows bigint", lambda rows: rows.groupBy("vendor", "cve_id").agg(F.sum("rows").alias("rows")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        named = _mention_names(batch.select("cve_id", "nodes_json"))
        vendors = F.explode(F.array_distinct(F.transform("_names", lambda n: token(plain_tokens(n), 3))))
        pairs.write(named.select("cve_id", vendors.alias("vendor"), F.lit(1).cast("long").alias("rows")), batch_id)

    run_to_end(stream, checkpoint, [pairs], handle)
    return pairs.merged().groupBy("vendor").agg(F.count("cve_id").alias("cves"), F.sum("rows").alias("rows"))


#: A row is late when published lies more than this before the newest published of
#: earlier deliveries.
LATE_AFTER = "30 days"


def _peaks(rows: DataFrame) -> DataFrame:
    """Largest published of the newest delivery, and of all before it together.

    Deliveries arrive in order, so later ones need no more than these two rows.
    """
    newest = rows.withColumn("_newest", F.col("ingested_at") == F.max("ingested_at").over(Window.partitionBy()))
    return newest.groupBy("_newest").agg(F.max("ingested_at").alias("ingested_at"), F.max("published").alias("published")).drop("_newest")


def stream_weekly_published_counts(stream: DataFrame, root: str, checkpoint: str) -> DataFrame:
    """Distinct vulnerabilities per Monday-started UTC week, dropping late rows.

    The bar for a delivery is the largest published among all rows of strictly
    earlier deliveries (stored ones and earlier ones in the same batch) minus 30
    days.
    """
    spark = stream.sparkSession
    peaks = Batches(spark, root, "peaks", "ingested_at timestamp, published timestamp", _peaks)
    weeks = Batches(spark, root, "week_cves", "week_start timestamp, cve_id string", lambda rows: rows.distinct())

    def handle(batch: DataFrame, batch_id: int) -> None:
        per_delivery = lambda rows: rows.groupBy("ingested_at").agg(F.max("published").alias("published"))
        here = per_delivery(batch)
        # One row per delivery of this batch, and two for all before it.
        known = per_delivery(_peaks(peaks.before(batch_id)).unionByName(here))
        before = Window.orderBy("ingested_at").rowsBetween(Window.unboundedPreceding, -1)
        bars = known.select("ingested_at", F.max("published").over(before).alias("_prior"))
        judged = batch.join(F.broadcast(bars), "ingested_at", "left_outer")
        kept = judged.where(F.col("_prior").isNull() | (F.col("published") >= F.col("_prior") - F.expr(f"INTERVAL {LATE_AFTER}")))
        weeks.write(kept.select(F.date_trunc("week", "published").alias("week_start"), "cve_id"), batch_id)
        peaks.write(here, batch_id)

    run_to_end(stream, checkpoint, [peaks, weeks], handle)
    return weeks.merged().groupBy("week_start").agg(F.count("cve_id").alias("cves"))


_TRIPLES = "array<struct<part:string,vendor:string,product:string>>"


def _became_current(rows: DataFrame) -> DataFrame:
    """Rows that were the current version of their vulnerability for a time, with what was named before them as ``_old``.

    ``_known`` rows come before all others of their vulnerability, the rest as they arrived.
    """
    order = Window.partitionBy("cve_id").orderBy(F.col("_known").desc(), "ingested_at")
    version = F.struct("last_modified", "ingested_at", "_digest")
    best = F.max(version).over(order.rowsBetween(Window.unboundedPreceding, -1))
    current = rows.withColumn("_best", best).where(F.col("_best").isNull() | (version > F.col("_best")))
    return current.withColumn("_old", F.coalesce(F.lag("triples").over(order), F.array().cast(_TRIPLES))).where(~F.col("_known"))


def stream_catalog_changes(stream: DataFrame, root: str, checkpoint: str) -> DataFrame:
    """When each product triple enters or leaves the list of those that current vulnerabilities name.

    A newly current version adds 1 to each triple that its predecessor didn't name and takes
    1 from each that only the predecessor named. These steps are kept as a table, and a
    triple is listed while its steps add up to more than 0 (``listed_products``). Columns:
    part, vendor, product, changed_at, change (``added`` or ``removed``), and cves, the
    number of vulnerabilities naming it then.
    """
    spark = stream.sparkSession
    columns = ["cve_id", "last_modified", "ingested_at", "triples"]
    current = Batches(spark, root, "current_triples", f"cve_id string, last_modified timestamp, ingested_at timestamp, triples {_TRIPLES}, _digest bigint", _newest(columns))
    steps = catalog_steps(spark, root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        newest = F.max_by("nodes_json", F.struct("last_modified", "_digest")), F.max(F.struct("last_modified", "_digest"))
        arrived = batch.withColumn("_digest", row_digest()).groupBy("cve_id", "ingested_at").agg(newest[0].alias("nodes_json"), newest[1].alias("_v")).select("cve_id", "ingested_at", "nodes_json", "_v.*")
        named = F.array_distinct(F.transform("_names", lambda n: F.struct(*triple_columns(plain_tokens(n)))))
        arrived = _mention_names(arrived).select("cve_id", "last_modified", "ingested_at", named.alias("triples"), "_digest", F.lit(False).alias("_known"))
        before = current.merge(current.before(batch_id).join(batch.select("cve_id").distinct(), "cve_id", "left_semi")).withColumn("_known", F.lit(True))
        shared_dir(spark)
        changed = _became_current(arrived.unionByName(before)).checkpoint()
        step = lambda some, by: F.transform(some, lambda t: F.struct(t.alias("t"), F.lit(by).cast("long").alias("step")))
        each = F.inline(F.concat(step(F.array_except("triples", "_old"), 1), step(F.array_except("_old", "triples"), -1)))
        steps.write(changed.select(F.col("ingested_at").alias("changed_at"), each).select("t.*", "changed_at", "step"), batch_id)
        current.write(changed, batch_id)

    run_to_end(stream, checkpoint, [current, steps], handle)
    upto = Window.partitionBy(*TRIPLE).orderBy("changed_at").rowsBetween(Window.unboundedPreceding, 0)
    counted = steps.merged().withColumn("cves", F.sum("step").over(upto))
    flips = counted.where((F.col("cves") == 0) != (F.col("cves") == F.col("step")))
    return flips.select(*TRIPLE, "changed_at", F.when(F.col("cves") > 0, "added").otherwise("removed").alias("change"), "cves")


def catalog_steps(spark: SparkSession, root: str) -> Batches:
    """The steps that ``stream_catalog_changes`` keeps under ``root``: one row per triple and delivery."""
    by = [*TRIPLE, "changed_at"]
    return Batches(spark, root, "catalog_steps", "part string, vendor string, product string, changed_at timestamp, step bigint", lambda rows: rows.groupBy(*by).agg(F.sum("step").alias("step")))


def listed_products(spark: SparkSession, root: str) -> DataFrame:
    """Triples that current vulnerabilities name, and how many do, by the steps kept under ``root``."""
    return catalog_steps(spark, root).merged().groupBy(*TRIPLE).agg(F.sum("step").alias("cves")).where("cves > 0")
