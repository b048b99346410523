"""Payload decoding and event-time parsing on made-up messages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ordermill import schemas
from ordermill.functions.jsoncodec import decode_order_events, order_payload
from ordermill.functions.timeparse import parse_event_time
from ordermill.operators.windows import undecodable_messages

GOOD = '{"order_id": "O1", "order_timestamp": "2024-01-01 10:00:00", "user_id": "Ü1", "product_id": "P1", "quantity": 2, "status": "PENDING"}'
# Made-up payloads: extra and missing fields, wrong JSON types, broken JSON.
PAYLOADS = [
    GOOD,
    GOOD[:-1] + ', "extra": true}',
    '{"order_id": "O2", "order_timestamp": "2024-01-01 10:00:00"}',
    '{"order_id": 7, "order_timestamp": "2024-01-01 10:00:00", "quantity": "2"}',
    '{"order_id": "O3", "order_timestamp": "2024-01-01 10:00:00", "quantity": 2.0}',
    '{"order_id": "O4", "order_timestamp": "2024-01-01 10:00:00", "quantity": 3000000000}',
    '{"order_id": "O5", "order_timestamp": "2024-01-01T10:00:00"',
    None,
    '[1, 2]',
    '{"order_id": "O6", "order_timestamp": "2024-01-01 10:00:00.5", "quantity": 1}',
    '{"order_id": "O7", "order_timestamp": null, "quantity": 1}',
]


def _messages(spark):
    rows = [(None, None if p is None else p.encode(), "orders", 0, i, dt.datetime(2024, 1, 1), 0) for i, p in enumerate(PAYLOADS)]
    return spark.createDataFrame(rows, schemas.TOPIC_RECORDS)


def test_decode_cases(spark):
    got = {r["offset"]: r for r in decode_order_events(_messages(spark)).collect()}
    assert got[0]["user_id"] == "Ü1" and got[0]["quantity"] == 2
    assert got[0]["order_timestamp"] == dt.datetime(2024, 1, 1, 10, 0)
    assert got[1]["order_id"] == "O1"
    assert got[2]["user_id"] is None and got[2]["order_id"] == "O2"
    assert got[3]["order_id"] == "7" and got[3]["quantity"] is None
    assert got[4]["quantity"] is None and got[5]["quantity"] is None
    for broken in (6, 7, 8):
        assert all(got[broken][c] is None for c in schemas.ORDER_COLUMNS)
    assert got[9]["order_timestamp"] is None and got[9]["order_id"] == "O6"


def test_undecodable_reasons(spark):
    got = {r["offset"]: r["reason"] for r in undecodable_messages(_messages(spark)).collect()}
    assert got == {6: "not_json", 7: "no_payload", 8: "not_json", 9: "bad_time", 10: "bad_time"}


def test_strict_event_time(spark):
    texts = ["2024-01-01 10:00:00", "2024-02-30 10:00:00", "12024-01-01 10:00:00", "2024-1-01 10:00:00",
             "2024-01-01 24:00:00", " 2024-01-01 10:00:00", "2024-01-01 10:00:00Z", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_event_time(F.col("t"))).collect()]
    assert got[0] == dt.datetime(2024, 1, 1, 10, 0) and all(v is None for v in got[1:])


def test_payload_round_trip(spark):
    orders = spark.createDataFrame(
        [("O1", dt.datetime(2024, 1, 1, 10, 0, 0, 500000), None, "P1", 2, "COMPLETE")], schemas.ORDERS
    )
    value = order_payload(orders).first()["value"]
    assert value == '{"order_id":"O1","order_timestamp":"2024-01-01 10:00:00","user_id":null,"product_id":"P1","quantity":2,"status":"COMPLETE"}'
