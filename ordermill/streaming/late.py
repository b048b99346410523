"""Minute counts of the order topic that keep the messages which come too late for them.

A windowed stream drops what is behind its watermark. Here such messages go to a
table of their own, so that the counts and the late messages together hold all of
the topic. Spark moves its watermark between batches, which makes lateness depend
on where they begin. This one belongs to each message: the greatest event time
that the topic had shown before the message's broker time, less the delay.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermill.functions.jsoncodec import decode_order_events
from ordermill.operators.windows import windowed_order_counts
from ordermill.plans.topic_reports import ORDER_EVENT_DECODE_SQL
from ordermill.session import checkpointed

DELAY_SECONDS = 120


def event_clock(events: DataFrame) -> DataFrame:
    """For each broker time (``timestamp``), the greatest event time at it (``at``) and before it (``before``).

    Broker times are whole milliseconds, so a minute of them fits into one task
    however many messages it has. What the minutes before it had is added from a
    second, small pass.
    """
    minute = F.date_trunc("minute", "timestamp")
    times = events.groupBy("timestamp").agg(F.max("order_timestamp").alias("at")).withColumn("minute", minute)
    earlier = Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = times.groupBy("minute").agg(F.max("at").alias("top")).select("minute", F.max("top").over(earlier).alias("carried"))
    within = Window.partitionBy("minute").orderBy("timestamp").rowsBetween(Window.unboundedPreceding, -1)
    return times.withColumn("before", F.max("at").over(within)).join(minutes, "minute").select("timestamp", "at", F.greatest("before", "carried").alias("before"))


class LateMessages:
    """A ``foreachBatch`` sink for topic records in order of broker time.

    Below ``path``, each batch writes its part of three tables, and writes it again
    if it is repeated: ``counts`` of the messages in time, ``late`` messages with
    their raw value, and the ``clock``, from which the next batch goes on.
    Messages with the same broker time may come in different batches.
    """

    def __init__(self, spark: SparkSession, path: str, delay_seconds: int = DELAY_SECONDS):
        self.spark, self.path, self.delay = spark, path.rstrip("/"), delay_seconds

    def _write(self, rows: DataFrame, table: str, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(os.path.join(self.path, table, f"batch={batch_id}"))

    def _seen_before(self, batch_id: int) -> DataFrame:
        """What earlier batches showed, as two event times: the greatest before their last broker time, and at it."""
        last = self.spark.read.parquet(os.path.join(self.path, "clock", f"batch={batch_id - 1}"))
        before = F.struct(F.timestamp_add("MICROSECOND", F.lit(-1), F.col("timestamp")).alias("timestamp"), F.col("before").alias("order_timestamp"))
        return last.select(F.inline(F.array(before, F.struct("timestamp", F.col("at").alias("order_timestamp")))))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        events = checkpointed(decode_order_events(batch, keep=("partition", "offset", "timestamp", "value"))).where(F.col("order_timestamp").isNotNull())
        times = events.select("timestamp", "order_timestamp")
        clock = checkpointed(event_clock(times.unionByName(self._seen_before(batch_id)) if batch_id else times))
        self._write(clock.orderBy(F.desc("timestamp")).limit(1), "clock", batch_id)

        watermark = F.timestamp_add("SECOND", F.lit(-self.delay), F.col("before"))
        closed = F.timestamp_add("MINUTE", F.lit(1), F.date_trunc("minute", "order_timestamp")) <= F.col("watermark")
        told = events.join(clock.select("timestamp", watermark.alias("watermark")), "timestamp").withColumn("is_late", F.coalesce(closed, F.lit(False)))
        self._write(told.where("is_late").drop("is_late"), "late", batch_id)
        self._write(windowed_order_counts(told.where(~F.col("is_late"))), "counts", batch_id)

    def late(self) -> DataFrame:
        """The late messages, decoded, with their raw ``value`` and the watermark that they missed."""
        return self.spark.read.parquet(os.path.join(self.path, "late")).drop("batch").withColumnRenamed("order_timestamp", "event_time")

    def counts(self) -> DataFrame:
        """Orders per product and minute, late messages left out."""
        parts = self.spark.read.parquet(os.path.join(self.path, "counts"))
        return parts.groupBy("window_start", "window_end", "product_id").agg(F.sum("order_count").alias("order_count"))


LATE_MESSAGES_SQL = f"""
WITH e AS (SELECT d.*, m."timestamp" AS arrived FROM ({ORDER_EVENT_DECODE_SQL}) d JOIN order_messages m USING ("partition", "offset")
           WHERE order_timestamp IS NOT NULL),
w AS (SELECT *, MAX(order_timestamp) OVER (ORDER BY arrived RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
                - INTERVAL 2 MINUTE AS watermark FROM e)
SELECT "partition", "offset", order_id, product_id, order_timestamp AS event_time, watermark FROM w
WHERE date_trunc('minute', order_timestamp) + INTERVAL 1 MINUTE <= watermark
"""
