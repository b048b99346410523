"""Category sales kept current from the topic, over batches and restarts. The orders are made up for the test."""

from __future__ import annotations

import datetime as dt
import json
import os

from ordermill import schemas
from ordermill.plans.warehouse import Warehouse
from ordermill.sources.topics import folder_topic_stream
from ordermill.streaming.counts import run_until_caught_up
from ordermill.streaming.sales import CategorySales, current_orders

#: Per batch: broker minute, order id, event time, product, quantity, status.
BATCHES = [
    [(1, "S1", "2024-01-01 10:00:00", "A", 2, "COMPLETE"), (2, "S2", "2024-01-01 11:00:00", "A", 1, "PENDING"), (3, None, "2024-01-01 11:00:00", "A", 1, "COMPLETE")],
    [(5, "S2", "2024-01-01 11:00:00", "A", 1, "COMPLETE"), (6, "S1", "2024-01-02 00:00:00", "B", 1, "COMPLETE"), (7, "S1", "junk", "A", 9, "COMPLETE")],
    [(4, "S1", "2024-01-03 10:00:00", "A", 5, "COMPLETE"), (8, "S2", "2024-01-01 11:00:00", "A", 1, "CANCEL"), (9, "S3", "2024-01-02 09:00:00", "B", None, "COMPLETE")],
]
AFTER = [
    {("2024-01-01", "food", 1, 2, "20.00")},
    {("2024-01-01", "food", 1, 1, "10.00"), ("2024-01-02", None, 1, 1, "3.00")},
    {("2024-01-02", None, 2, 1, "3.00")},
]


def _records(spark, batch, first_offset):
    rows = []
    for i, (minute, *order) in enumerate(batch):
        payload = dict(zip(("order_id", "order_timestamp", "product_id", "quantity", "status"), order, strict=True), user_id="U1")
        rows.append((None, json.dumps(payload).encode(), "orders", 0, first_offset + i, dt.datetime(2024, 1, 5, 0, minute), 0))
    return spark.createDataFrame(rows, schemas.TOPIC_RECORDS)


def _state(sales):
    return {(str(r.date), r.category, r.order_count, r.total_quantity, str(r.total_revenue)) for r in sales.read().collect()}


def test_sales_follow_the_latest_message_of_each_order(spark, workdir):
    products = spark.sql("SELECT 'A' product_id, 'a' product_name, 10.00BD price, 'food' category UNION ALL SELECT 'B', 'b', 3.00BD, NULL")
    products = products.withColumn("price", products.price.cast("decimal(10,2)"))
    sales = CategorySales(Warehouse(spark, os.path.join(workdir, "marts")), products, os.path.join(workdir, "journal"))
    for k, batch in enumerate(BATCHES):
        _records(spark, batch, 10 * k).coalesce(1).write.parquet(os.path.join(workdir, "source", f"b{k}"))
        run_until_caught_up(current_orders(folder_topic_stream(spark, os.path.join(workdir, "source"))), os.path.join(workdir, "cp"), sales, "update")
        assert _state(sales) == AFTER[k]
    assert sales.warehouse.orders().count() == 3


def test_a_batch_cut_short_is_made_good_when_it_comes_again(spark, workdir, monkeypatch):
    products = spark.createDataFrame([("A", "a", None, "food")], schemas.PRODUCTS)
    sales = CategorySales(Warehouse(spark, os.path.join(workdir, "marts")), products, os.path.join(workdir, "journal"))
    first, moved = (current_orders(_records(spark, [(1, "S1", f"2024-01-0{day} 10:00:00", "A", 2, "COMPLETE")], 0)) for day in (1, 2))
    sales(first, 0)
    with monkeypatch.context() as m:
        m.setattr(sales, "restate", lambda days: None)
        sales(moved, 1)
    sales(moved, 1)
    assert _state(sales) == {("2024-01-02", "food", 1, 2, "None")}


def test_the_order_table_is_searched_once_a_batch(spark, workdir, monkeypatch):
    """The days to rewrite are noted before the table changes, and not looked for again."""
    products = spark.createDataFrame([("A", "a", None, "food")], schemas.PRODUCTS)
    sales = CategorySales(Warehouse(spark, os.path.join(workdir, "marts")), products, os.path.join(workdir, "journal"))
    monkeypatch.setattr("ordermill.plans.loads.touched_days", None)
    for day in (1, 2):
        sales(current_orders(_records(spark, [(day, "S1", f"2024-01-0{day} 10:00:00", "A", 2, "COMPLETE")], 0)), day)
    assert _state(sales) == {("2024-01-02", "food", 1, 2, "None")}
