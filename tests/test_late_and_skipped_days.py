"""A returning buyer is never new again, whatever days were run before; only real, dated orders count."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fixture_data import frames
from ordermill.functions.jsoncodec import decode_order_events
from ordermill.functions.timeparse import format_event_time
from ordermill.operators.windows import windowed_order_counts
from ordermill.plans import reports
from ordermill.plans.daily import daily_run
from ordermill.plans.warehouse import ORDER_TABLE, Warehouse


def before(orders, day):
    return orders.where(F.col("order_timestamp") < F.lit(f"{day} 00:00:00").cast("timestamp_ntz"))


def new_customers(warehouse):
    return {r["date"]: r["new_customer_count"] for r in warehouse.table("daily_new_customers").collect()}


def test_a_skipped_day_does_not_make_returning_buyers_new(spark, workdir):
    orders, products = frames(spark)[:2]
    wh = Warehouse(spark, workdir)
    daily_run(wh, before(orders, "2024-01-03"), products, "2024-01-02")
    daily_run(wh, orders, products, "2024-01-04")
    assert dt.date(2024, 1, 4) not in new_customers(wh)


def test_replace_leaves_no_old_rows_in_dynamic_mode(spark, workdir):
    orders = frames(spark)[0]
    wh = Warehouse(spark, workdir)
    wh.ensure((ORDER_TABLE,))
    wh.replace(ORDER_TABLE, wh.with_order_date(orders))
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        wh.replace(ORDER_TABLE, wh.with_order_date(orders.limit(1)))
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert wh.orders().count() == 1


# Made-up payloads; each spoils a valid order in its own way.
GOOD = '{"order_id": "ORD-1", "order_timestamp": "1970-01-01 00:00:10", "product_id": "PROD-1", "quantity": 1}'
BAD = [GOOD + " junk", GOOD + GOOD, GOOD + "}", GOOD + ', "x": 2', GOOD.replace('"', "'"), GOOD[:-2] + "NaN}", "[" + GOOD + "]", "null", ""]
# These close what a parser may have wrapped around them, and open it again.
BAD += [GOOD + '], "end": 1, "x": [', GOOD + "]", GOOD + ', {"_end_of_payload": 1}]', GOOD + ', {"_end_of_payload": 1}], [', GOOD + "}, {"]


def messages(spark, payloads):
    rows = [(0, i, bytearray(p.encode())) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "partition int, offset long, value binary")


@pytest.mark.parametrize("payload", BAD)
def test_only_one_complete_object_is_an_order(spark, payload):
    good, bad = decode_order_events(messages(spark, [GOOD, payload])).orderBy("offset").collect()
    assert good.order_id == "ORD-1"
    assert [bad[c] for c in ("order_id", "order_timestamp", "product_id", "quantity")] == [None] * 4


def test_undated_orders_do_not_count_in_the_first_window_of_1970(spark):
    undated = GOOD.replace("1970-01-01 00:00:10", "soon")
    (row,) = windowed_order_counts(decode_order_events(messages(spark, [GOOD, undated, undated]))).collect()
    assert row.order_count == 1


def test_published_times_do_not_depend_on_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        ts = F.lit("2024-03-10 02:30:00.5").cast("timestamp_ntz")
        assert spark.range(1).select(format_event_time(ts)).first()[0] == "2024-03-10 02:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_the_whole_period_has_no_last_year(spark, workdir):
    orders = spark.createDataFrame(
        [("ORD-1", dt.datetime(9999, 12, 31, 5), "USER-1", "PROD-1", 1, "COMPLETE")],
        "order_id string, order_timestamp timestamp_ntz, user_id string, product_id string, quantity int, status string",
    )
    products = spark.createDataFrame([("PROD-1", "Tea", Decimal("2.00"), "Beverage")], "product_id string, product_name string, price decimal(10,2), category string")
    orders.write.parquet(f"{workdir}/order_records.parquet")
    products.write.parquet(f"{workdir}/products.parquet")
    assert [r.category for r in reports.run_category_avg_daily_orders(spark, workdir).collect()] == ["Beverage"]
