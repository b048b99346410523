"""Shopping sessions over batches and restarts, however late a message is. The orders are made up for the test."""

from __future__ import annotations

import datetime as dt
import json
import os

from helpers import canonical

from ordermill import schemas
from ordermill.sources.topics import folder_topic_stream
from ordermill.streaming.counts import ResultTable, run_until_caught_up
from ordermill.streaming.sessions import shopping_sessions

#: Per batch: user, event time, order id. The last batch closes the gap between two sessions of U1.
BATCHES = [
    [("U1", "10:00:00", "O1"), ("U1", "10:30:00", "O2"), ("U1", "10:30:00", "O2"), ("U2", "10:00:00", None), (None, "10:00:00", "O9")],
    [("U1", "11:01:00", "O3"), ("U2", "junk", "O4"), ("U2", "10:30:01", "O5")],
    [("U1", "10:45:00", "O1"), ("U1", "09:00:00", "O6")],
]
AFTER = [
    {("U1", "10:00", "10:30", 2), ("U2", "10:00", "10:00", 0)},
    {("U1", "10:00", "10:30", 2), ("U1", "11:01", "11:01", 1), ("U2", "10:00", "10:00", 0), ("U2", "10:30", "10:30", 1)},
    {("U1", "09:00", "09:00", 1), ("U1", "10:00", "11:01", 3), ("U2", "10:00", "10:00", 0), ("U2", "10:30", "10:30", 1)},
]


def _records(spark, batch, first_offset):
    rows = []
    for i, (user, time, order) in enumerate(batch):
        payload = json.dumps({"order_id": order, "order_timestamp": f"2024-01-01 {time}", "user_id": user})
        rows.append((None, payload.encode(), "orders", 0, first_offset + i, dt.datetime(2024, 1, 1), 0))
    return spark.createDataFrame(rows, schemas.TOPIC_RECORDS)


def test_sessions_grow_and_join_as_messages_arrive(spark, workdir):
    source, sink = os.path.join(workdir, "source"), ResultTable(os.path.join(workdir, "out"))
    for k, batch in enumerate(BATCHES):
        _records(spark, batch, 10 * k).coalesce(1).write.parquet(os.path.join(source, f"b{k}"))
        run_until_caught_up(shopping_sessions(folder_topic_stream(spark, source)), os.path.join(workdir, "cp"), sink)
        got = sink.read(spark).collect()
        assert {(r.user_id, f"{r.session_start:%H:%M}", f"{r.session_end:%H:%M}", r.order_count) for r in got} == AFTER[k]
    whole = shopping_sessions(spark.read.parquet(f"{source}/*"))
    assert canonical(whole.collect()) == canonical(got)


def test_finished_sessions_come_once_with_a_watermark(spark, workdir):
    source, rows = os.path.join(workdir, "source"), []
    later = [("U3", "15:00:00", "O7")]
    for k, batch in enumerate([BATCHES[0], later, [("U3", "20:00:00", "O8")]]):
        _records(spark, batch, 10 * k).coalesce(1).write.parquet(os.path.join(source, f"b{k}"))
        stream = shopping_sessions(folder_topic_stream(spark, source), watermark="10 minutes")
        run_until_caught_up(stream, os.path.join(workdir, "cp"), lambda batch, _: rows.extend(batch.collect()), "append")
    assert sorted((r.user_id, r.order_count) for r in rows) == [("U1", 2), ("U2", 0), ("U3", 1)]
