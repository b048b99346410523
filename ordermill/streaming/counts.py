"""The streaming job: per-product order counts in event-time windows.

Records arrive from a topic (Kafka, or a folder of topic records), are
decoded with the declared payload schema, get an event-time watermark, and
are counted per tumbling window and product in Spark's state store. Offsets
and state are kept in the checkpoint folder, so a stopped query resumes
where it left off without losing or double-counting records.

Output modes:

* ``complete`` (the default): every window is re-emitted each batch and
  late events still count; the state is never evicted.
* ``update``: only changed windows are emitted; events behind the
  watermark are dropped and old state is evicted.
* ``append``: each window is emitted once, after the watermark passes its
  end; the newest windows stay pending.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordermill.functions.jsoncodec import decode_order_events
from ordermill.operators.windows import windowed_order_counts

KEY = ["window_start", "product_id"]


def windowed_count_stream(records: DataFrame, size: str = "1 minute", watermark: str = "2 minutes") -> DataFrame:
    """Decode topic records and count orders per window and product, with a watermark."""
    return windowed_order_counts(decode_order_events(records, keep=()), size, watermark)


class ResultTable:
    """A ``foreachBatch`` sink keeping the latest count per window and product in Parquet.

    In complete mode each batch holds the whole result and replaces the
    table. In update and append mode each batch's rows go to their own
    folder (``batch=N``), overwritten if the batch is replayed after a
    failure, and :meth:`read` keeps the last emitted row per key.
    """

    def __init__(self, path: str, mode: str = "complete"):
        self.path = path.rstrip("/")
        self.mode = mode

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.mode == "complete":
            batch.write.mode("overwrite").parquet(os.path.join(self.path, "current"))
        else:
            batch.write.mode("overwrite").parquet(os.path.join(self.path, f"batch={batch_id}"))

    def read(self, spark: SparkSession) -> DataFrame:
        if self.mode == "complete":
            return spark.read.parquet(os.path.join(self.path, "current"))
        rows = spark.read.parquet(self.path)
        latest = rows.groupBy(*KEY).agg(F.max_by(F.struct("window_end", "order_count"), "batch").alias("r"))
        return latest.select("window_start", F.col("r.window_end").alias("window_end"), "product_id", F.col("r.order_count").alias("order_count"))


def start_counts(
    counts: DataFrame,
    checkpoint: str,
    sink="console",
    mode: str = "complete",
    available_now: bool = False,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start the count query with its checkpoint and sink.

    ``sink`` is ``"console"`` (cells untruncated), ``"memory"`` (a table
    named ``query_name``), or a ``foreachBatch`` callable such as
    :class:`ResultTable`. ``available_now`` processes what is there and stops.
    """
    writer = counts.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if callable(sink):
        writer = writer.foreachBatch(sink)
    elif sink == "console":
        writer = writer.format("console").option("truncate", False)
    else:
        writer = writer.format(sink)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_until_caught_up(counts: DataFrame, checkpoint: str, sink, mode: str = "complete", timeout_s: float | None = None) -> dict:
    """Run the count query over everything available now, then stop (a restartable step).

    Returns what the run's micro-batches report: input rows, and rows the
    state store dropped as later than the watermark (always 0 in complete
    mode, which keeps every window).
    """
    query = start_counts(counts, checkpoint, sink, mode, available_now=True)
    # Without a time limit this waits for as long as catching up takes.
    finished = query.awaitTermination(timeout_s)
    if timeout_s is not None and not finished:
        query.stop()
        raise TimeoutError("count stream did not catch up in time")
    if query.exception() is not None:
        raise query.exception()
    progress = query.recentProgress
    return {
        "batches": len(progress),
        "input_rows": sum(p.numInputRows for p in progress),
        "dropped_by_watermark": sum(op.numRowsDroppedByWatermark for p in progress for op in p.stateOperators),
    }


class ConsoleTable(ResultTable):
    """A :class:`ResultTable` that also prints each micro-batch, cells untruncated.

    Like Spark's console sink it prints the first ``num_rows`` rows of each
    batch on the driver; the table keeps every row.
    """

    def __init__(self, path: str, mode: str = "complete", num_rows: int = 20):
        super().__init__(path, mode)
        self.num_rows = num_rows

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        print(f"-- batch {batch_id}")
        batch.show(self.num_rows, truncate=False)
        super().__call__(batch, batch_id)
