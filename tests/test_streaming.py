"""The count stream over three delivered batches, restarted from its checkpoint after each.

The events are made up for the test: a late event, a null order id, a
null product, and a malformed time.
"""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from helpers import canonical

from ordermill import schemas
from ordermill.functions.jsoncodec import decode_order_events
from ordermill.operators.windows import windowed_order_counts
from ordermill.sources.topics import folder_topic_stream
from ordermill.streaming.counts import ResultTable, run_until_caught_up, windowed_count_stream

BATCHES = [
    [("S1", "10:00:00", "A"), ("S2", "10:00:59", "A"), ("S3", "10:01:00", "A"), (None, "10:00:10", "B"), ("S4", "junk", "A")],
    [("S5", "10:05:00", "A")],
    [("S6", "10:00:30", "A"), ("S7", "10:03:30", "B"), ("S8", "10:05:10", None)],
]


def _records(spark, batch, first_offset):
    rows = []
    for i, (oid, t, pid) in enumerate(batch):
        text = t if t == "junk" else f"2024-01-01 {t}"
        payload = {"order_id": oid, "order_timestamp": text, "user_id": "U1", "product_id": pid, "quantity": 1, "status": "PENDING"}
        rows.append((None, json.dumps(payload).encode(), "orders", 0, first_offset + i, dt.datetime(2024, 1, 1), 0))
    return spark.createDataFrame(rows, schemas.TOPIC_RECORDS)


def _run(spark, root, mode):
    source = os.path.join(root, "source")
    sink = ResultTable(os.path.join(root, "out"), mode)
    offset, dropped = 0, 0
    for k, batch in enumerate(BATCHES):
        _records(spark, batch, offset).coalesce(1).write.parquet(os.path.join(source, f"b{k}"))
        offset += len(batch)
        report = run_until_caught_up(windowed_count_stream(folder_topic_stream(spark, source)), os.path.join(root, "cp"), sink, mode)
        assert report["input_rows"] == len(batch)
        dropped += report["dropped_by_watermark"]
    # Only the late event of the last batch is dropped, and only outside complete mode.
    assert dropped == (0 if mode == "complete" else 1)
    return {(r["window_start"].strftime("%H:%M"), r["product_id"]): r["order_count"] for r in sink.read(spark).collect()}


EXPECTED = {
    "complete": {("10:00", "A"): 3, ("10:00", "B"): 0, ("10:01", "A"): 1, ("10:03", "B"): 1, ("10:05", "A"): 1, ("10:05", None): 1},
    "update": {("10:00", "A"): 2, ("10:00", "B"): 0, ("10:01", "A"): 1, ("10:03", "B"): 1, ("10:05", "A"): 1, ("10:05", None): 1},
    "append": {("10:00", "A"): 2, ("10:00", "B"): 0, ("10:01", "A"): 1},
}


@pytest.mark.parametrize("mode", ["complete", "update", "append"])
def test_modes_across_restarts(spark, workdir, mode):
    assert _run(spark, workdir, mode) == EXPECTED[mode]


def test_complete_mode_equals_batch(spark, workdir):
    batch = windowed_order_counts(
        decode_order_events(
            _records(spark, [e for b in BATCHES for e in b], 0)
        )
    )
    got = {(r["window_start"].strftime("%H:%M"), r["product_id"]): r["order_count"] for r in batch.collect()}
    assert got == EXPECTED["complete"]


def test_stored_topic_replay_equals_batch(spark, small_dir, workdir):
    from ordermill.plans.topic_reports import run_windowed_order_counts
    from ordermill.sources.tables import read_topic_records

    records = read_topic_records(spark, small_dir)
    source = os.path.join(workdir, "source")
    sink = ResultTable(os.path.join(workdir, "out"), "complete")
    halves = records.randomSplit([0.5, 0.5], seed=7)
    for k, part in enumerate(halves):
        part.write.parquet(os.path.join(source, f"p{k}"))
        run_until_caught_up(windowed_count_stream(folder_topic_stream(spark, source)), os.path.join(workdir, "cp"), sink)
    assert canonical(sink.read(spark).collect()) == canonical(run_windowed_order_counts(spark, small_dir).collect())
