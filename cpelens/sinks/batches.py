"""Result tables of streams: plain Parquet tables with one partition per batch.

A batch that runs again replaces its own partition and reads only those of earlier
batches, so a stop at any point neither loses nor repeats rows. What several batches say
about one key is put together when the table is read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cpelens.sinks.tables import folder_names, replace_partition


class Batches:
    """The table ``name`` under ``root``.

    ``merge`` reduces rows to the ones that still matter, such as the newest of each key.
    It must give the same result in one go as in parts.
    """

    def __init__(self, spark: SparkSession, root: str, name: str, schema: str | StructType, merge: Callable[[DataFrame], DataFrame]):
        self.spark, self.root, self.name, self.merge = spark, root, name, merge
        self.path, self.empty = f"{root}/{name}", spark.createDataFrame([], schema)

    def write(self, rows: DataFrame, batch_id: int) -> None:
        replace_partition(self.merge(rows).select(*self.empty.columns), self.root, self.name, f"batch_id={batch_id}")

    def drop(self, batch_id: int) -> None:
        """Takes back what this run has just written as a batch."""
        made = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/batch_id={batch_id}")
        made.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(made, True)

    def ids(self) -> list[int]:
        """Numbers of the batches written so far."""
        return sorted(int(name.removeprefix("batch_id=")) for name in folder_names(self.spark, self.path) if name.startswith("batch_id="))

    def _stored(self) -> DataFrame:
        if not self.ids():
            return self.empty.withColumn("batch_id", F.lit(0).cast("long"))
        schema = self.empty.withColumn("batch_id", F.lit(0).cast("long")).schema
        return self.spark.read.schema(schema).parquet(self.path)

    def before(self, batch_id: int) -> DataFrame:
        """Rows of earlier batches, not merged."""
        return self._stored().where(F.col("batch_id") < batch_id).drop("batch_id")

    def of(self, batch_id: int) -> DataFrame:
        """Rows of one batch."""
        return self._stored().where(F.col("batch_id") == batch_id).drop("batch_id")

    def merged(self) -> DataFrame:
        rows = self._stored().drop("batch_id")
        return rows if len(self.ids()) == 1 else self.merge(rows)
