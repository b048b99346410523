"""Daily category sales that follow the order topic.

A topic carries several messages for one order: retries, and later ones with
another status. The stream keeps each order's latest message as state, so every
micro-batch brings the current rows of the orders it touched, however late a
message is and in whatever order they arrive. These rows replace the ones in the
order table, and the sales of the days involved are computed from it again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill import schemas
from ordermill.functions.jsoncodec import decode_order_events
from ordermill.operators.marts import daily_category_orders
from ordermill.plans.loads import touched_days, upsert_orders
from ordermill.plans.warehouse import ORDER_TABLE, Warehouse
from ordermill.session import checkpointed

SALES_TABLE = "daily_category_orders"


def current_orders(records: DataFrame) -> DataFrame:
    """One row per order id of a topic: its latest message by broker time, then partition, then offset.

    Messages without an order id or a readable event time are left out. That is
    decided after the aggregation: a filter on decoded values would be pushed
    below the decoding and parse every payload twice.
    """
    events = decode_order_events(records, keep=("timestamp", "partition", "offset"))
    message = F.struct("timestamp", "partition", "offset", *(c for c in schemas.ORDER_COLUMNS if c != "order_id"))
    latest = events.groupBy("order_id").agg(F.max(F.when(F.col("order_timestamp").isNotNull(), message)).alias("latest"))
    kept = latest.where(F.col("order_id").isNotNull() & F.col("latest").isNotNull()).select("order_id", "latest.*")
    # The order table holds times without a zone; event times are UTC whatever the session's zone.
    since_1970 = F.timestamp_add("SECOND", F.unix_seconds("order_timestamp"), F.lit("1970-01-01").cast("timestamp_ntz"))
    return kept.withColumn("order_timestamp", since_1970).select(*schemas.ORDER_COLUMNS)


class CategorySales:
    """A ``foreachBatch`` sink for :func:`current_orders` in update mode: the order table and its daily category sales.

    A batch may be delivered again after a failure, when the table no longer
    shows which days its orders had left. The days are therefore noted below
    ``journal`` before the table changes.
    """

    def __init__(self, warehouse: Warehouse, products: DataFrame, journal: str):
        self.warehouse = warehouse
        self.products = products
        self.journal = journal
        warehouse.ensure((ORDER_TABLE, SALES_TABLE))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        orders = checkpointed(Warehouse.with_order_date(batch))
        noted = os.path.join(self.journal, f"batch={batch_id}")
        touched_days(self.warehouse, orders).write.mode("append").parquet(noted)
        days = [r.order_date for r in orders.sparkSession.read.parquet(noted).distinct().collect()]
        upsert_orders(self.warehouse, orders, set(days))
        self.restate(days)

    def restate(self, days: list) -> None:
        """Compute the sales of these days from the order table."""
        on_days = self.warehouse.table(ORDER_TABLE).where(F.col("order_date").isin(days))
        written = self.warehouse.overwrite_partitions(SALES_TABLE, daily_category_orders(on_days, self.products))
        for day in set(days) - written:
            self.warehouse.clear_date(SALES_TABLE, day)

    def read(self) -> DataFrame:
        return self.warehouse.table(SALES_TABLE).drop("created_at")
