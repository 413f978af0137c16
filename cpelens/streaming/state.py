"""Running a stream to its end, with results that survive a stop at any point.

Structured Streaming repeats the micro-batch in which a job stopped. Each batch writes one
partition of every result table (see ``cpelens.sinks.batches``), numbered by the batch, and
reads only those of earlier batches. So a repeated batch computes what it did before and
replaces what it had written.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from cpelens.sinks.batches import Batches
from cpelens.sinks.tables import exists


def run_to_end(stream: DataFrame, checkpoint: str, tables: list[Batches], handler: Callable[[DataFrame, int], None]) -> None:
    """Process everything the source holds now, batch by batch, then stop.

    ``checkpoint`` keeps the progress: a restart resumes at the first batch not yet
    committed. Batches are numbered by it, so its tables can't go on with another one.
    """
    spark = stream.sparkSession
    if not exists(spark, f"{checkpoint}/metadata"):
        for table in tables:
            if exists(spark, table.path):
                raise ValueError(f"{table.path} belongs to another checkpoint than {checkpoint}")
    query = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
