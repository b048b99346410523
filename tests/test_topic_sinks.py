"""Late messages and priced orders, over batches that begin anywhere. The orders are made up for the test."""

from __future__ import annotations

import datetime as dt
import json
import os
from decimal import Decimal

import pytest
from helpers import canonical

from ordermill import schemas
from ordermill.functions.jsoncodec import decode_order_events
from ordermill.operators.asof import with_price_at
from ordermill.operators.windows import windowed_order_counts
from ordermill.sources.topics import folder_topic_stream
from ordermill.streaming.counts import run_until_caught_up
from ordermill.streaming.late import LateMessages
from ordermill.streaming.prices import PricedOrders, orders_and_prices

NOON = dt.datetime(2024, 1, 1, 12, tzinfo=dt.UTC)
#: Broker time and event time in seconds after noon; None is a time that can't be read.
MESSAGES = [(0, 0), (1, -600), (1, 300), (1, 100), (2, 120), (2, 119), (3, None), (70, 240), (70, 4000), (70, 179), (71, 300), (200, 3840), (200, 3839)]


def _records(spark, messages, first=0):
    rows = []
    for i, (broker, event, *order) in enumerate(messages, first):
        time = "junk" if event is None else f"{NOON + dt.timedelta(seconds=event):%Y-%m-%d %H:%M:%S}"
        product, quantity = order or ("A", 1)
        payload = json.dumps({"order_id": f"O{i}", "order_timestamp": time, "product_id": product, "quantity": quantity})
        rows.append((None, payload.encode(), "orders", i % 2, i, NOON + dt.timedelta(seconds=broker), 0))
    return spark.createDataFrame(rows, schemas.TOPIC_RECORDS)


def _late() -> dict[int, int]:
    """Offsets of the late messages with their watermarks, each message compared with all others."""
    found = {}
    for i, (broker, event) in enumerate(MESSAGES):
        seen = [e for b, e in MESSAGES if b < broker and e is not None]
        if event is not None and seen and (event // 60 + 1) * 60 <= max(seen) - 120:
            found[i] = max(seen) - 120
    return found


@pytest.mark.parametrize("cuts", [[], [2, 8], [3, 4, 7, 12]])
def test_late_messages_are_kept_and_the_rest_counted(spark, workdir, cuts):
    sink = LateMessages(spark, workdir)
    for k, (start, end) in enumerate(zip([0, *cuts], [*cuts, len(MESSAGES)], strict=True)):
        batch = _records(spark, MESSAGES[start:end], start)
        sink(batch, k)
        sink(batch, k)  # as after a failure
    late = sink.late()
    assert {r.offset: r.watermark for r in late.select("offset", (late.watermark.cast("long") - int(NOON.timestamp())).alias("watermark")).collect()} == _late()
    assert len(_late()) >= 3 and json.loads(late.first().value)["product_id"] == "A"
    again = windowed_order_counts(late.withColumnRenamed("event_time", "order_timestamp"))
    both = sink.counts().unionByName(again).groupBy("window_start", "window_end", "product_id").sum("order_count")
    assert canonical(both.collect()) == canonical(windowed_order_counts(decode_order_events(_records(spark, MESSAGES))).collect())


#: Event time, product, quantity.
ORDERS = [(0, 50, "A", 2), (0, 100, "A", 1), (0, 199, "A", 3), (0, 200, "A", 1), (0, 300, "A", None), (0, 300, "B", 1), (0, 300, None, 1), (0, None, "A", 1)]
#: Time from which it holds, price.
CHANGES = [(100, "1.50"), (200, None), (250, "4.00")]
REVENUE = {0: None, 1: "1.50", 2: "4.50", 3: None, 4: None, 5: None, 6: None}


def _changes(spark, changes):
    rows = [("A", NOON.replace(tzinfo=None) + dt.timedelta(seconds=at), price and Decimal(price)) for at, price in changes]
    return spark.createDataFrame(rows, schemas.PRICE_HISTORY)


@pytest.mark.parametrize("steps", [[(ORDERS, CHANGES)], [(ORDERS, []), ([], CHANGES[1:]), ([], CHANGES[:1])], [([], CHANGES[:2]), (ORDERS[:5], []), (ORDERS[5:], CHANGES[2:])]])
def test_orders_get_the_price_of_their_time_whichever_stream_is_ahead(spark, workdir, steps):
    sink, first = PricedOrders(spark, os.path.join(workdir, "out")), 0
    topic, prices = os.path.join(workdir, "topic"), os.path.join(workdir, "prices")
    for k, (orders, changes) in enumerate(steps):
        _records(spark, orders, first).coalesce(1).write.parquet(os.path.join(topic, f"b{k}"))
        _changes(spark, changes).coalesce(1).write.parquet(os.path.join(prices, f"b{k}"))
        first += len(orders)
        both = orders_and_prices(folder_topic_stream(spark, topic), spark.readStream.schema(schemas.PRICE_HISTORY).parquet(f"{prices}/*"))
        run_until_caught_up(both, os.path.join(workdir, "cp"), sink, "append")
    got = {r.offset: r for r in sink.read().collect()}
    assert {k: r.revenue and str(r.revenue) for k, r in got.items()} == REVENUE
    assert got[4].price == Decimal("4.00") and got[3].price is None


def test_price_at_a_time_equals_a_search_through_all_changes(spark):
    changes = [(p, at, at * 10) for p, step in (("A", 7), ("B", 31)) for at in range(0, 100, step)]
    asked = [(i, p, at) for i, (p, at) in enumerate((p, at) for p in ("A", "B", "C", None) for at in (*range(-1, 101, 3), None))] * 2
    history = spark.createDataFrame(changes, "product_id string, valid_from int, price int")
    got = with_price_at(spark.createDataFrame(asked, "id int, product_id string, at int"), "at", history, splits=3).collect()
    expected = [(i, max((c[1:] for c in changes if at is not None and c[0] == p and c[1] <= at), default=None)) for i, p, at in asked]
    assert sorted((r.id, r.held and tuple(r.held)) for r in got) == sorted(expected)
