"""Orders of the topic priced as they arrive, by a second stream of price changes.

Either stream may be ahead. An order is priced by the changes known so far; a
change that arrives later prices the orders again for which it held. New prices
are added as further rows, so nothing that was written is changed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.jsoncodec import decode_order_events
from ordermill.operators.asof import with_price_at
from ordermill.plans.topic_reports import ORDER_EVENT_DECODE_SQL

_ORDER = ("partition", "offset", "order_id", "event_time", "product_id", "quantity", "status")


def orders_and_prices(records: DataFrame, changes: DataFrame) -> DataFrame:
    """Both streams as one, so that one checkpoint holds how far each of them is.

    A row has either ``message`` or ``change``. Price changes hold times without a zone, read as UTC.
    """
    message = decode_order_events(records).withColumnRenamed("order_timestamp", "event_time").select(F.struct(*_ORDER).alias("message"))
    since_1970 = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("valid_from"))
    change = F.struct("product_id", F.timestamp_micros(since_1970).alias("valid_from"), "price")
    return message.unionByName(changes.select(change.alias("change")), allowMissingColumns=True)


class PricedOrders:
    """A ``foreachBatch`` sink for :func:`orders_and_prices`.

    Below ``path``, each batch writes its ``orders``, its ``changes`` and the
    ``priced`` orders that follow from them, and writes them again if it is repeated.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _write(self, rows: DataFrame, table: str, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(os.path.join(self.path, table, f"batch={batch_id}"))

    def _table(self, table: str) -> DataFrame:
        return self.spark.read.parquet(os.path.join(self.path, table))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self._write(batch.where(F.col("message").isNotNull()).select("message.*"), "orders", batch_id)
        self._write(batch.where(F.col("change").isNotNull()).select("change.*"), "changes", batch_id)
        orders = self._table("orders").where(F.col("order_id").isNotNull() & F.col("event_time").isNotNull())
        changes = self._table("changes")
        came = changes.where(F.col("batch") == batch_id)
        asked = orders.where(F.col("batch") == batch_id)
        since = came.agg(F.min("valid_from")).first()[0]
        if since is not None:
            # Only orders placed since the earliest new change can have a new price.
            earlier = orders.where((F.col("batch") < batch_id) & (F.col("event_time") >= F.lit(since)))
            asked = asked.unionByName(earlier.join(came.select("product_id").distinct(), "product_id", "left_semi"))
        priced = with_price_at(asked, "event_time", changes)
        news = (F.col("batch") == batch_id) | (F.col("held.batch") == batch_id)
        self._write(priced.where(news).select(*_ORDER, F.col("held.price").alias("price")), "priced", batch_id)

    def read(self) -> DataFrame:
        """Every order message with the price that held when it was placed, and its revenue."""
        row = F.struct(*(c for c in (*_ORDER, "price") if c not in ("partition", "offset")))
        latest = self._table("priced").groupBy("partition", "offset").agg(F.max_by(row, "batch").alias("row"))
        return latest.select("partition", "offset", "row.*").withColumn("revenue", (F.col("quantity") * F.col("price")).cast("decimal(21,2)"))


LIVE_PRICED_ORDERS_SQL = f"""
WITH e AS (SELECT "partition", "offset", order_id, order_timestamp AS event_time, product_id, quantity, status
           FROM ({ORDER_EVENT_DECODE_SQL}) WHERE order_id IS NOT NULL AND order_timestamp IS NOT NULL)
SELECT e.*, price, (quantity * price)::DECIMAL(21, 2) AS revenue
FROM e ASOF LEFT JOIN price_history h ON e.product_id = h.product_id AND e.event_time >= h.valid_from
"""
